"""The patient dimension kept current from mergeable per-patient state.

Every measure of the patient roll-up is held in a form that merges (minimum,
maximum, sum, set), one row per patient.  New lines are summarised, merged
into the kept state and scored again, so a run reads its own lines and the
state, never the lines of earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinicmart.functions import calendar
from clinicmart.functions import cleaning as C
from clinicmart.plans import marts
from clinicmart.session import subfolders

STATE_SCHEMA = (
    "patient_id bigint, first_name struct<o:bigint,v:string>, last_name struct<o:bigint,v:string>, "
    "email struct<o:bigint,v:string>, gender struct<o:bigint,v:string>, age struct<o:bigint,v:int>, "
    "clinic_id struct<o:bigint,v:string>, acquisition_channel struct<o:bigint,v:string>, "
    "first_ts timestamp, last_ts timestamp, total bigint, attended bigint, revenue decimal(38,9), "
    "pos_revenue decimal(38,9), pos_count bigint, sat_sum double, sat_count bigint, categories array<string>"
)


def merge(parts: DataFrame) -> DataFrame:
    """Merge partial per-patient roll-ups (all merges are associative)."""
    return parts.groupBy("patient_id").agg(
        *[F.min(c).alias(c) for c in marts.ROLLUP_ATTRIBUTES],
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("total").alias("total"), F.sum("attended").alias("attended"),
        F.sum("revenue").alias("revenue"), F.sum("pos_revenue").alias("pos_revenue"),
        F.sum("pos_count").alias("pos_count"), F.sum("sat_sum").alias("sat_sum"),
        F.sum("sat_count").alias("sat_count"),
        F.array_distinct(F.flatten(F.collect_list("categories"))).alias("categories"),
    )


def summarise(lines: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Partial per-patient roll-ups of distinct lines, ready to be merged with others."""
    clean = marts.clean_enriched(lines, marts.ROLLUP_SOURCE_COLUMNS, deduplicated)
    rev = C.exact_money(F.col("revenue_usd"))
    return clean.groupBy("patient_id").agg(
        *[F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("source_line").alias("o"), F.col(c).alias("v")))).alias(c)
          for c in marts.ROLLUP_ATTRIBUTES],
        F.min("appointment_day").alias("first_ts"), F.max("appointment_day").alias("last_ts"),
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("no_show") == 0).alias("attended"),
        F.sum(rev).alias("revenue"), F.sum(F.when(F.col("revenue_usd") > 0, rev)).alias("pos_revenue"),
        F.count_if(F.col("revenue_usd") > 0).alias("pos_count"),
        F.sum("satisfaction_score").alias("sat_sum"), F.count("satisfaction_score").alias("sat_count"),
        F.collect_set("treatment_category").alias("categories"),
    )


def rollup(state: DataFrame) -> DataFrame:
    """The patient roll-up (as the batch job defines it) from merged partial state."""
    reference = state.agg(F.max("last_ts").alias("__ref"))
    rows = state.where(F.col("patient_id").isNotNull()).crossJoin(F.broadcast(reference))
    revenue = C.round_half_even(F.coalesce(F.col("revenue"), F.lit(0)).cast("double"), 2)
    return rows.select(
        "patient_id",
        *[F.col(f"{c}.v").alias(c) for c in marts.ROLLUP_ATTRIBUTES],
        F.to_date("first_ts").alias("first_visit_date"), F.to_date("last_ts").alias("last_visit_date"),
        F.col("total").alias("total_appointments"), F.col("attended").alias("attended_visits"),
        revenue.alias("lifetime_revenue"),
        C.round_half_even(F.try_divide(F.col("pos_revenue").cast("double"), F.col("pos_count").cast("double")), 2).alias("avg_spend_per_visit"),
        C.round_half_even(F.try_divide(F.col("sat_sum"), F.col("sat_count").cast("double")), 2).alias("avg_satisfaction"),
        F.size("categories").cast("bigint").alias("treatment_diversity"),
        calendar.floor_days_between(F.col("__ref"), F.col("last_ts")).alias("recency_days"),
        F.col("attended").alias("frequency"),
        revenue.alias("monetary"),
        calendar.floor_days_between(F.col("last_ts"), F.col("first_ts")).alias("tenure_days"),
    )


def _last_version(spark: SparkSession, folder: str) -> int:
    """The newest version whose write finished; 0 when there is none."""
    done = [v for v in subfolders(spark, folder) if subfolders(spark, f"{folder}/{v}", "_SUCCESS")]
    return max((int(v.removeprefix("v=")) for v in done), default=0)


def refresh_patient_dimension(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Bring the patient dimension in ``out_dir`` up to date with one delivery.

    Kept below ``out_dir``: the appointment ids taken in by each run
    (``delivered/v=<run>``), the merged per-patient state after each run
    (``patients/v=<run>``) and the current ``dim_patients``.  Lines whose
    appointment was delivered before add nothing, so deliveries may repeat,
    overlap and come in any order.

    A run counts once its ``patients`` version is complete.  A run that fails
    earlier leaves only files that the next run overwrites; one that fails
    later has its lines already, and repeating it writes the dimension again.
    """
    delivered, patients, dimension = f"{out_dir}/delivered", f"{out_dir}/patients", f"{out_dir}/dim_patients"
    last = _last_version(spark, patients)
    new = lines.select("appointment_id", *marts.ROLLUP_SOURCE_COLUMNS)
    if last:
        # Ids of an unfinished run have a higher number and are left out.
        seen = spark.read.parquet(*[f"{delivered}/v={run}" for run in range(1, last + 1)])
        new = new.join(seen.select("appointment_id"), "appointment_id", "left_anti")
    state = summarise(new)
    if last:
        state = merge(spark.read.parquet(f"{patients}/v={last}").unionByName(state))
    new.select("appointment_id").distinct().write.mode("overwrite").parquet(f"{delivered}/v={last + 1}")
    state.write.mode("overwrite").parquet(f"{patients}/v={last + 1}")
    state = spark.read.schema(StructType.fromDDL(STATE_SCHEMA)).parquet(f"{patients}/v={last + 1}")
    marts.score_rfm(rollup(state)).write.mode("overwrite").parquet(dimension)
    return spark.read.parquet(dimension)
