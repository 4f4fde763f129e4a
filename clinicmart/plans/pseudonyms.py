"""A copy of the CRM tables for outside use, without real identities.

Stand-in keys link the copied visits to the copied patients; names and emails
are drawn from the seed, the patient's id and gender alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.functions import cleaning as C
from clinicmart.operators.ranking import global_rank
from clinicmart.plans import catalog as K
from clinicmart.plans.enrichment import DEFAULT_SEED, identity_of
from clinicmart.session import materialize, release, run_folder

KEPT_COLUMNS = ("gender", "age", "clinic_id", "acquisition_channel", "first_visit_date")


def pseudonymised_crm(
    spark: SparkSession,
    roster: DataFrame,
    visits: DataFrame,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    female_names: Sequence[str] = K.FEMALE_NAMES,
    male_names: Sequence[str] = K.MALE_NAMES,
    last_names: Sequence[str] = K.LAST_NAMES,
) -> DataFrame:
    """Write ``patient_roster`` and ``visit_history`` with stand-in identities to ``out_dir``.

    Patients are numbered by first visit day, ties by id.  Each distinct visit
    is copied once, without those of patients the roster lacks.  Returns the
    copied patients with the number and revenue of their copied visits.
    """
    out_dir = out_dir or run_folder(spark, "pseudonyms")
    numbered, _ = global_rank(roster.select("patient_id", *KEPT_COLUMNS), "first_visit_date", "patient_id", rank_col="__n")
    female = identity_of(F.col("patient_id"), seed, female_names, last_names)
    male = identity_of(F.col("patient_id"), seed, male_names, last_names)
    named = materialize(
        numbered.select(
            "patient_id",
            F.concat(F.lit("P"), F.format_string("%05d", F.col("__n"))).alias("patient_key"),
            *[F.when(F.col("gender") == "F", female[c]).otherwise(male[c]).alias(c) for c in female],
            *KEPT_COLUMNS,
        )
    )
    named.drop("patient_id").write.mode("overwrite").parquet(f"{out_dir}/patient_roster.parquet")
    copied = visits.distinct().join(named.select("patient_id", "patient_key"), "patient_id")
    copied = copied.select("patient_key", *[c for c in visits.columns if c != "patient_id"])
    copied.write.mode("overwrite").parquet(f"{out_dir}/visit_history.parquet")
    release(named)

    patients, copied = (spark.read.parquet(f"{out_dir}/{name}.parquet") for name in ("patient_roster", "visit_history"))
    totals = copied.groupBy("patient_key").agg(
        F.count(F.lit(1)).alias("visits"), C.money_total(F.col("revenue_usd")).alias("revenue_usd")
    )
    return patients.join(totals, "patient_key", "left").fillna(0, ["visits", "revenue_usd"])
