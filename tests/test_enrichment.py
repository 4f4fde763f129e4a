"""Enrichment: determinism, laws of the drawn columns and shares of the draws."""

import pytest
from pyspark.sql import functions as F

from clinicmart.plans import enrichment
from clinicmart.sources.tables import read_table


@pytest.fixture(scope="module")
def raw_small(spark, sf_small):
    return read_table(spark, sf_small, "appointments_raw")


def test_enrich_keeps_rows_and_is_partition_independent(spark, raw_small):
    a = enrichment.enrich(raw_small)
    b = enrichment.enrich(raw_small.repartition(13, "age"))
    assert a.count() == raw_small.count()
    assert len(a.columns) == len(raw_small.columns) + 14
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_copies_get_equal_values(spark, raw_small):
    out = enrichment.enrich(raw_small)
    per_id = out.groupBy("appointment_id").agg(F.count_distinct(F.struct(*out.columns)).alias("v"))
    assert per_id.where("v > 1").count() == 0


def test_one_first_visit_and_one_clinic_per_patient(spark, raw_small):
    out = enrichment.enrich(raw_small).dropDuplicates(["source_line"])
    per = out.groupBy("patient_id").agg(F.count_if("is_first_visit").alias("f"), F.count_distinct("clinic_id").alias("c"))
    assert per.where("f <> 1").count() == 0
    assert per.where("patient_id IS NOT NULL AND c <> 1").count() == 0


def test_only_raw_columns_are_shuffled_to_flag_first_visits(spark, sf_tiny):
    raw = read_table(spark, sf_tiny, "appointments_raw")
    firsts = raw.groupBy("patient_id").agg(F.min("source_line").alias("source_line"))
    for enriched in (enrichment.enrich(raw), enrichment.enrich(raw, first_lines=firsts)):
        plan = enriched._jdf.queryExecution().optimizedPlan().toString()
        assert "__bucket" in plan and "__bucket" not in plan[plan.index("Join "):]
