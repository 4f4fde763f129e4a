"""Streaming jobs over landed export files.

All jobs run with ``availableNow`` by default: they process every file present
and stop, which suits scheduled runs; pass ``trigger={"processingTime": ...}``
for a continuously running query.  Per-batch state is kept in versioned
folders under ``out_dir`` (``<name>/v=<batch id>``): a batch reads the
version of the batch before it and overwrites its own, so replaying a batch
after a failure gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinicmart.functions import calendar
from clinicmart.functions import cleaning as C
from clinicmart.plans import enrichment, lateness, marts, patient_state, retention
from clinicmart.plans.reports import daily_attendance
from clinicmart.session import utc_session

STATE_SETTINGS = {
    # Keeps streaming de-duplication state off the JVM heap, so it can grow with the data.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch saves what it changed, not the whole state, and doesn't look up each key again to count keys.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def open_stream(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``landing_dir``, oldest first, as a stream."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _prepare(spark: SparkSession) -> None:
    """Job settings, plus those of the state store that the session doesn't set itself."""
    utc_session(spark)
    for name, value in STATE_SETTINGS.items():
        if not spark.conf.get(name, None):
            spark.conf.set(name, value)


def _run(query_builder, checkpoint: str, trigger: dict | None) -> None:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _version(path: str, batch_id: int) -> str:
    return f"{path}/v={batch_id}"


def _read_version(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame:
    """The state written by batch ``batch_id`` (empty before the first batch)."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_version(path, batch_id))


def latest_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest version folder written by a job."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    versions = [int(st.getPath().getName()[2:]) for st in fs.listStatus(jvm_path) if st.getPath().getName().startswith("v=")]
    return spark.read.parquet(_version(path, max(versions)))


def _foreach(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None, mode: str = "append"):
    _run(stream.writeStream.outputMode(mode).foreachBatch(fn), checkpoint, trigger)


# --- fact ---------------------------------------------------------------------


def stream_fact_appointments(
    spark: SparkSession, landing_dir: str, schema: StructType, clinics: DataFrame,
    out_dir: str, checkpoint: str, trigger: dict | None = None, files_per_batch: int | None = 1,
) -> DataFrame:
    """Append fact rows as enriched lines arrive.

    Copies are dropped by Spark's streaming de-duplication on appointment_id
    (state kept across restarts in the checkpoint); each fact row is a
    per-line transformation plus a lookup in the static clinic list, so the
    file sink appends each batch exactly once.
    """
    _prepare(spark)
    fact = marts.fact_appointments(open_stream(spark, landing_dir, schema, files_per_batch), clinics)
    _run(fact.writeStream.outputMode("append").format("parquet").option("path", out_dir), checkpoint, trigger)
    return spark.read.parquet(out_dir)


# --- enrichment -----------------------------------------------------------------

_FIRSTS_SCHEMA = StructType.fromJson(
    {"type": "struct", "fields": [
        {"name": "patient_id", "type": "long", "nullable": True, "metadata": {}},
        {"name": "source_line", "type": "long", "nullable": True, "metadata": {}},
    ]}
)


def stream_enrichment(
    spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str, checkpoint: str,
    seed: int = enrichment.DEFAULT_SEED, trigger: dict | None = None, files_per_batch: int | None = 1,
) -> DataFrame:
    """Enrich raw lines as they arrive (in file order), surviving restarts.

    The state is each known patient's first line.  A batch flags the lines of
    patients not seen before at their smallest source_line, writes its lines
    to ``lines/batch=<id>`` and the new state version; replays overwrite both.
    """
    _prepare(spark)
    lines_dir, state_dir = f"{out_dir}/lines", f"{out_dir}/first_lines"

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = _read_version(spark, state_dir, batch_id - 1, _FIRSTS_SCHEMA)
        mins = batch.groupBy("patient_id").agg(F.min("source_line").alias("source_line"))
        new = mins.join(seen.select(F.col("patient_id").alias("__p")), F.col("patient_id").eqNullSafe(F.col("__p")), "left_anti")
        state = seen.unionByName(new).cache()
        # Flag against the whole state, so a copy of a first line that arrives
        # in a later batch is flagged like the original.
        enriched = enrichment.enrich(batch, seed, first_lines=state)
        enriched.write.mode("overwrite").parquet(f"{lines_dir}/batch={batch_id}")
        state.write.mode("overwrite").parquet(_version(state_dir, batch_id))
        state.unpersist()

    _foreach(open_stream(spark, landing_dir, schema, files_per_batch), process, checkpoint, trigger)
    return spark.read.parquet(lines_dir).drop("batch")


# --- funnel and daily attendance ------------------------------------------------


def _complete_to_versions(result: DataFrame, out_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_version(out_dir, batch_id))

    return process


def stream_monthly_funnel(
    spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str, checkpoint: str,
    trigger: dict | None = None, files_per_batch: int | None = 1,
) -> DataFrame:
    """Maintain the monthly funnel: streaming de-duplication of lines, then a
    streaming aggregation whose complete result is written after every batch."""
    _prepare(spark)
    funnel = marts.monthly_funnel(open_stream(spark, landing_dir, schema, files_per_batch))
    _foreach(funnel, _complete_to_versions(funnel, out_dir), checkpoint, trigger, mode="complete")
    return latest_output(spark, out_dir)


def stream_daily_attendance(
    spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str, checkpoint: str,
    trigger: dict | None = None, files_per_batch: int | None = 1,
) -> DataFrame:
    _prepare(spark)
    counts = daily_attendance(open_stream(spark, landing_dir, schema, files_per_batch))
    _foreach(counts, _complete_to_versions(counts, out_dir), checkpoint, trigger, mode="complete")
    return latest_output(spark, out_dir)


# --- cohort retention -------------------------------------------------------------

_COHORT_SCHEMA = "patient_id bigint, __cohort int"
_ACTIVE_SCHEMA = "patient_id bigint, __month int"


def stream_cohort_retention(
    spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str, checkpoint: str,
    trigger: dict | None = None, files_per_batch: int | None = 1,
) -> DataFrame:
    """Maintain cohort retention, revising earlier cells when late lines arrive.

    State: each patient's cohort month and the distinct attended
    (patient, month) pairs.  Both merge by min / union, so repeated lines
    change nothing; cells are recomputed from the state after every batch.
    """
    _prepare(spark)
    cohort_dir, active_dir, cells_dir = f"{out_dir}/cohorts", f"{out_dir}/active", f"{out_dir}/cells"
    cohort_schema = StructType.fromDDL(_COHORT_SCHEMA)
    active_schema = StructType.fromDDL(_ACTIVE_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        typed = batch.where(F.col("patient_id").isNotNull()).select(
            "patient_id",
            calendar.month_index(C.parse_utc("appointment_day")).alias("__month"),
            C.no_show_flag("no_show").alias("no_show"),
            F.col("is_first_visit"),
        )
        cohorts = _read_version(spark, cohort_dir, batch_id - 1, cohort_schema).unionByName(
            typed.select("patient_id", F.when(F.col("is_first_visit"), F.col("__month")).alias("__cohort"))
        ).groupBy("patient_id").agg(F.min("__cohort").alias("__cohort"))
        active = _read_version(spark, active_dir, batch_id - 1, active_schema).unionByName(
            typed.where((F.col("no_show") == 0) & F.col("__month").isNotNull()).select("patient_id", "__month")
        ).distinct()
        cohorts.write.mode("overwrite").parquet(_version(cohort_dir, batch_id))
        active.write.mode("overwrite").parquet(_version(active_dir, batch_id))
        cohorts = spark.read.parquet(_version(cohort_dir, batch_id)).where(F.col("__cohort").isNotNull())
        active = spark.read.parquet(_version(active_dir, batch_id)).withColumn("has_attended", F.lit(True))
        retention.retention_cells(active, cohorts).write.mode("overwrite").parquet(_version(cells_dir, batch_id))

    _foreach(open_stream(spark, landing_dir, schema, files_per_batch), process, checkpoint, trigger)
    return latest_output(spark, cells_dir).orderBy("cohort_month_str", "period_number")


# --- patient dimension --------------------------------------------------------------


def stream_dim_patients(
    spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str, checkpoint: str,
    trigger: dict | None = None, files_per_batch: int | None = 1,
) -> DataFrame:
    """Keep the scored patient dimension current.

    Copies are dropped by streaming de-duplication; each batch merges its
    partial per-patient aggregates into the state (one row per patient, so
    the work per batch grows with patients, not with all lines seen) and
    re-scores every patient with exact table-wide ranks.
    """
    _prepare(spark)
    state_dir, dim_dir = f"{out_dir}/rollup_state", f"{out_dir}/dim_patients"
    state_schema = StructType.fromDDL(patient_state.STATE_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        previous = _read_version(spark, state_dir, batch_id - 1, state_schema)
        merged = patient_state.merge(previous.unionByName(patient_state.summarise(batch, deduplicated=True)))
        merged.write.mode("overwrite").parquet(_version(state_dir, batch_id))
        state = spark.read.parquet(_version(state_dir, batch_id))
        marts.score_rfm(patient_state.rollup(state)).write.mode("overwrite").parquet(_version(dim_dir, batch_id))

    # Only the columns of the roll-up go through the de-duplicating shuffle.
    lines = open_stream(spark, landing_dir, schema, files_per_batch).select("appointment_id", *marts.ROLLUP_SOURCE_COLUMNS)
    _foreach(lines.dropDuplicates(["appointment_id"]), process, checkpoint, trigger)
    return latest_output(spark, dim_dir)


# --- late lines ----------------------------------------------------------------------

_MAX_SCHEMA = "max_day timestamp"


def stream_late_lines(
    spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str, checkpoint: str,
    allowed_days: int = lateness.ALLOWED_LATENESS_DAYS, trigger: dict | None = None, files_per_batch: int | None = 1,
) -> DataFrame:
    """Route late raw lines to ``late/`` and on-time lines to ``on_time/``.

    The stream is read in file order; the latest visit day seen in earlier
    batches is a one-row state, combined with the running maximum inside
    each batch.  Copies of a line are dropped by streaming de-duplication on
    source_line, whichever batch they arrive in, so the result does not depend
    on how the input is split.
    """
    _prepare(spark)
    max_dir = f"{out_dir}/max_seen"

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = _read_version(spark, max_dir, batch_id - 1, StructType.fromDDL(_MAX_SCHEMA)).agg(F.max("max_day").alias("__prev"))
        prev_max = prev.first()["__prev"]
        earlier = F.lit(prev_max).cast("timestamp") if prev_max is not None else None
        assessed = lateness.assess_lines(batch, earlier, allowed_days).cache()
        late = assessed.where("__late").select(
            "source_line", "appointment_id", F.col("__day").alias("appointment_day"), "max_seen_day",
            calendar.floor_days_between(F.col("max_seen_day"), F.col("__day")).alias("days_late"),
        )
        late.write.mode("overwrite").parquet(f"{out_dir}/late/batch={batch_id}")
        assessed.where(~F.col("__late")).drop("__day", "__late", "max_seen_day").write.mode("overwrite").parquet(
            f"{out_dir}/on_time/batch={batch_id}"
        )
        assessed.agg(F.max("__day").alias("max_day")).unionByName(prev.select(F.col("__prev").alias("max_day"))).agg(
            F.max("max_day").alias("max_day")
        ).write.mode("overwrite").parquet(_version(max_dir, batch_id))
        assessed.unpersist()

    stream = open_stream(spark, landing_dir, schema, files_per_batch).dropDuplicates(["source_line"])
    _foreach(stream, process, checkpoint, trigger)
    return spark.read.parquet(f"{out_dir}/late").drop("batch")


# --- first visits ---------------------------------------------------------------


def stream_first_visits(
    spark: SparkSession, landing_dir: str, schema: StructType, out_dir: str, checkpoint: str,
    trigger: dict | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the list of every patient's first line while raw lines arrive, in any order.

    Spark's state store holds the first line of each patient and the time of
    the batch that brought it.  A batch writes only patients whose first line
    came with it: new ones, and those for whom an earlier line of the file
    arrived late.  Lines are merged before they are shuffled, so an account
    with very many lines is no burden.  Returns :func:`first_visits`.
    """
    _prepare(spark)
    lines = open_stream(spark, landing_dir, schema, files_per_batch).where(F.col("patient_id").isNotNull())
    lines = lines.select("patient_id", "source_line", "appointment_id", "appointment_day", F.current_timestamp().alias("came"))
    # A copy that comes later has a later time and so never replaces the line held.
    line = F.struct("source_line", "appointment_id", "appointment_day", "came")
    firsts = lines.groupBy("patient_id").agg(F.min(line).alias("first")).where(F.col("first.came") == F.current_timestamp())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("patient_id", "first.*").drop("came").write.mode("overwrite").parquet(_version(f"{out_dir}/changes", batch_id))

    _foreach(firsts, write, checkpoint, trigger, mode="update")
    return first_visits(spark, out_dir)


def first_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every patient's first line, from the changes that :func:`stream_first_visits` wrote."""
    changes = spark.read.parquet(f"{out_dir}/changes").groupBy("patient_id")
    first = changes.agg(F.min(F.struct("source_line", "appointment_id", "appointment_day")).alias("first"))
    return first.select("patient_id", "first.*")
