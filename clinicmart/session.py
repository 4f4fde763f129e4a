"""Session settings and shared scratch space for the jobs.

All calendar logic is defined in UTC, so every job pins the session time zone.
Jobs that cut lineage (exact table-wide ranks) or that write tables use the
folder named by ``spark.checkpoint.dir``, or the session's warehouse folder
where that setting is absent.  On a cluster both are shared storage, so what
is written there survives the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


# Generated methods above this many bytes of bytecode are not JIT-compiled by
# HotSpot and run interpreted; Spark then evaluates such a stage without
# whole-stage code generation instead, which is much faster.
HUGE_METHOD_LIMIT = 8000
# Rows that go to Python at once hold this much at most, or are one row.
BATCH_BYTES = "4m"


def utc_session(spark: SparkSession) -> SparkSession:
    """Job settings: UTC session time zone, adaptive execution with skew-join
    splitting, and the code-generation size limit above."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", str(HUGE_METHOD_LIMIT))
    return spark


def bounded_batches(spark: SparkSession) -> SparkSession:
    """Bounds by size what a task sends to Python at once.  Spark's 10,000 rows of
    whole texts would stand in the memory of both sides several times over."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and outputs without a path."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def subfolders(spark: SparkSession, folder: str, pattern: str = "v=*") -> list[str]:
    """Names in ``folder`` that match ``pattern``; none when the folder is missing."""
    files, where = _hadoop_path(spark, f"{folder}/{pattern}")
    return [found.getPath().getName() for found in files.globStatus(where) or []]


def run_folder(spark: SparkSession, name: str) -> str:
    """The name of a fresh, unique folder in the shared scratch space for one run."""
    return f"{scratch_root(spark)}/clinicmart-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the scratch space and read it back.

    Cuts lineage in one job (a reliable RDD checkpoint computes its input
    twice unless cached), and the written table survives lost executors.  The
    table is removed when the application ends, or earlier by :func:`release`.
    """
    spark = df.sparkSession
    path = run_folder(spark, "stage")
    df.write.parquet(path)
    files, where = _hadoop_path(spark, path)
    files.deleteOnExit(where)
    stage = spark.read.schema(df.schema).parquet(path)
    stage._stage_folder = path
    return stage


def release(stage: DataFrame) -> None:
    """Remove the table behind a frame that :func:`materialize` returned.

    Call it once nothing that is still to run reads the frame.
    """
    path = stage.__dict__.pop("_stage_folder")
    files, where = _hadoop_path(stage.sparkSession, path)
    files.delete(where, True)


def mark(spark: SparkSession, path: str) -> None:
    """Make an empty file that tells later runs how far this one came."""
    files, where = _hadoop_path(spark, path)
    files.create(where).close()


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller made in this run."""
    files, where = _hadoop_path(spark, folder)
    files.delete(where, True)
