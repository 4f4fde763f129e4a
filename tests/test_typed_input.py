"""Exports with typed columns and values out of range; the rows are made up for the test."""

from pyspark.sql import functions as F

from clinicmart.functions.cleaning import money_total, money_value, parse_utc
from clinicmart.plans.reports import preview


def test_text_and_timestamp_columns_parse_alike(spark):
    rows = spark.createDataFrame([("2024-05-01T10:20:30Z",), ("pending",), (None,)], "text string")
    typed = rows.select("text", parse_utc("text").alias("day"))
    assert [r.day is not None for r in typed.collect()] == [True, False, False]
    assert typed.where(~parse_utc("day").eqNullSafe(parse_utc("text"))).count() == 0


def test_amounts_beyond_the_range_count_as_junk(spark):
    rows = spark.createDataFrame([("10.25",), ("1e40",), ("abc",)], "paid string")
    assert rows.agg(money_total(money_value("paid"))).first()[0] == 10.25


def test_preview_takes_each_line_once(spark):
    rows = spark.createDataFrame([(k // 2, "x") for k in range(20)], "source_line long, note string").repartition(3)
    assert [r.source_line for r in preview(rows, 5).collect()] == [0, 1, 2, 3, 4]
    assert preview(rows.where(F.lit(False))).count() == 0
