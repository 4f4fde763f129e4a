"""Tables stored by one column, of which a run replaces single partitions.

A run first writes the new partitions beside the tables and only then puts
them in place.  Should it fail while doing so, :func:`finish_replacements`
puts them in place again from what was written, so no partition is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clinicmart.session import mark, remove_own, subfolders

_WRITTEN, _IN_PLACE = "_ALL_WRITTEN", "_IN_PLACE"


def read_partitions(spark: SparkSession, path: str, by: str) -> DataFrame | None:
    """The table at ``path``, its partition column ``by`` as text; None if there is none yet."""
    if not subfolders(spark, path, f"{by}=*"):
        return None
    found = spark.read.parquet(path).schema
    # Left to itself Spark reads a month such as 2025-01 as a date.
    schema = StructType([StructField(f.name, StringType()) if f.name == by else f for f in found])
    return spark.read.schema(schema).parquet(path)


def _put_in_place(spark: SparkSession, folder: str, staged: str, by: Mapping[str, str]) -> None:
    for name, column in by.items():
        rows = read_partitions(spark, f"{staged}/{name}", column)
        if rows is not None:
            writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(column).parquet(f"{folder}/{name}")
    mark(spark, f"{staged}/{_IN_PLACE}")


def replace_partitions(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame], by: Mapping[str, str]) -> None:
    """Replace the partitions of ``tables`` that their rows belong to; others keep their files.

    ``by`` names the partition column of each table in ``folder``.  Rows aren't
    shuffled: a task writes one file for each partition it has rows of.
    """
    staged = f"{folder}/_staged-{uuid.uuid4().hex[:12]}"
    for name, rows in tables.items():
        rows.write.partitionBy(by[name]).parquet(f"{staged}/{name}")
    mark(spark, f"{staged}/{_WRITTEN}")
    _put_in_place(spark, folder, staged, by)
    remove_own(spark, staged)


def finish_replacements(spark: SparkSession, folder: str, by: Mapping[str, str]) -> None:
    """Put in place what a failed run had written but not, or not wholly, put there."""
    for name in subfolders(spark, folder, "_staged-*"):
        staged = f"{folder}/{name}"
        if subfolders(spark, staged, _WRITTEN) and not subfolders(spark, staged, _IN_PLACE):
            _put_in_place(spark, folder, staged, by)
