"""Data-quality checks on the raw export: rule-based quarantine and copies."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.functions import cleaning as C
from clinicmart.operators.lines import distinct_lines
from clinicmart.session import materialize, run_folder

# Quarantine rules in reporting order: name and the failing condition.
def quarantine_rules() -> list[tuple[str, F.Column]]:
    age = F.col("age")
    return [
        ("null_patient", F.col("patient_id").isNull()),
        ("bad_appointment_day", C.parse_utc("appointment_day").isNull()),
        ("bad_scheduled_day", C.parse_utc("scheduled_day").isNull()),
        ("bad_age", age.isNull() | (age < 0) | (age > 120)),
        ("bad_no_show", ~F.coalesce(F.col("no_show").isin("Yes", "No"), F.lit(False))),
        ("bad_gender", ~F.coalesce(F.col("gender").isin("F", "M"), F.lit(False))),
    ]


def with_reasons(raw: DataFrame) -> DataFrame:
    """Distinct lines with ``reasons``: the names of the rules each line fails."""
    lines = distinct_lines(raw, "source_line")
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in quarantine_rules()]))
    return lines.withColumn("reasons", reasons)


def raw_quarantine(raw: DataFrame) -> DataFrame:
    """Failing lines: source_line, appointment_id and the failed rules."""
    checked = with_reasons(raw)
    return checked.where(F.size("reasons") > 0).select("source_line", "appointment_id", "reasons")


def split_clean_and_quarantine(spark: SparkSession, raw: DataFrame, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Write passing lines to ``clean`` and failing lines with reasons to ``quarantine``."""
    out_dir = out_dir or run_folder(spark, "quarantine")
    checked = with_reasons(raw)
    outputs = {
        "clean": checked.where(F.size("reasons") == 0).drop("reasons"),
        "quarantine": checked.where(F.size("reasons") > 0),
    }
    # Both outputs are written by concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(lambda item: item[1].write.mode("overwrite").parquet(f"{out_dir}/{item[0]}"), outputs.items()))
    return {
        "clean": spark.read.parquet(f"{out_dir}/clean"),
        "quarantine": spark.read.parquet(f"{out_dir}/quarantine"),
    }


def duplicate_line_report(raw: DataFrame, key: str = "appointment_id") -> DataFrame:
    """Ids delivered more than once: copies, whether all copies are identical, distinct lines."""
    # Ids seen once are the vast majority; drop them with a narrow aggregate
    # before the wide comparison of whole rows.
    repeated = raw.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    rows = raw.join(repeated.select(key), key, "left_semi")
    whole_row = F.struct(*[F.col(c) for c in raw.columns])
    out = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(whole_row).alias("__variants"),
        F.count_distinct("source_line").alias("distinct_lines"),
    )
    return out.select(key, "copies", (F.col("__variants") == 1).alias("identical"), "distinct_lines")


# Links between the BI tables: the table with the key, the key, the table it names a row of.
STAR_LINKS = (
    ("fact_appointments", "patient_id", "dim_patients"),
    ("fact_appointments", "clinic_id", "dim_clinics"),
    ("fact_appointments", "treatment_id", "dim_treatments"),
    ("dim_patients", "clinic_id", "dim_clinics"),
    ("agg_monthly_funnel", "clinic_id", "dim_clinics"),
)


def star_key_check(tables: Mapping[str, DataFrame], out_dir: str | None = None) -> DataFrame:
    """Rows of each link between the BI tables without a key, with a match, or
    with a key that the linked table lacks (an orphan).

    Keys are compared exactly.  Every orphan key is written with its link and
    number of rows to ``orphan_keys`` in ``out_dir``.
    """
    spark = tables[STAR_LINKS[0][0]].sparkSession
    link = ("from_table", "key_column", "to_table")

    def keys_of(from_table: str, key: str, to_table: str) -> DataFrame:
        # Rows are counted per key first, so that a frequent key joins as one row.
        counted = tables[from_table].groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
        known = tables[to_table].select(F.col(key).alias("key"), F.lit(True).alias("known")).distinct()
        return counted.join(known, "key", "left").select(
            *[F.lit(v).alias(n) for n, v in zip(link, (from_table, key, to_table))],
            F.col("key").cast("string").alias("key"), "rows",
            F.when(F.col("key").isNull(), "null_keys").when(F.col("known"), "matched").otherwise("orphans").alias("state"),
        )

    keys = materialize(reduce(DataFrame.unionByName, [keys_of(*names) for names in STAR_LINKS]))
    orphans = F.col("state") == "orphans"
    keys.where(orphans).select(*link, "key", "rows").write.mode("overwrite").parquet(
        f"{out_dir or run_folder(spark, 'star-keys')}/orphan_keys"
    )
    links = spark.createDataFrame(STAR_LINKS, ", ".join(f"{n} string" for n in link))

    def rows_in(state: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(state, F.col("rows"))), F.lit(0)).cast("bigint")

    return links.join(keys, list(link), "left").groupBy(*link).agg(
        rows_in(F.lit(True)).alias("row_count"),
        *[rows_in(F.col("state") == state).alias(state) for state in ("null_keys", "matched", "orphans")],
        F.count_if(orphans).alias("orphan_keys"),
    )
