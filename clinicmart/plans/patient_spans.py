"""Distinct patients of any span of months, from one small sketch per month.

Sketches can be merged, so a patient seen in several months or exports counts
once, and a further export touches only the sketches of its own months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.functions import calendar
from clinicmart.functions import cleaning as C
from clinicmart.session import materialize, release
from clinicmart.sources.partitions import finish_replacements, read_partitions, replace_partitions

# A sketch has two to this power registers of a byte: a standard error of about 0.8%.
SKETCH_BITS = 14
STORED_BY = {"patients": "month"}


def add_export(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Merge the attending patients of an export into the monthly sketches in ``folder``.

    Lines without a patient or a valid visit day don't count.  Adding an export
    again changes nothing.
    """
    finish_replacements(spark, folder, STORED_BY)
    month = calendar.month_label(C.parse_utc("appointment_day"))
    lines = lines.where(F.col("patient_id").isNotNull() & C.attended("no_show")).select(month.alias("month"), "patient_id")
    sketches = lines.where("month is not null").groupBy("month").agg(
        F.hll_sketch_agg(F.col("patient_id").cast("bigint"), SKETCH_BITS).alias("sketch")
    )
    # One row per month.
    new = materialize(sketches)
    stored, merged = read_partitions(spark, f"{folder}/patients", STORED_BY["patients"]), new
    if stored is not None:
        merged = stored.join(new.select("month"), "month", "left_semi").unionByName(new)
        merged = merged.groupBy("month").agg(F.hll_union_agg("sketch").alias("sketch"))
    replace_partitions(spark, folder, {"patients": merged}, STORED_BY)
    release(new)


def patients_in_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct patients between every two months that have a sketch."""
    stored = read_partitions(spark, f"{folder}/patients", STORED_BY["patients"])
    if stored is None:
        return spark.createDataFrame([], "first_month string, last_month string, patients_estimate bigint")
    # A few hundred rows even for decades: each month with all that come before it.
    until = Window.orderBy("month")
    spans = stored.withColumn("months", F.collect_list("month").over(until)).withColumn("first_month", F.explode("months"))
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("sketch").over(so_far)
    return spans.select("first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate(merged).alias("patients_estimate"))
