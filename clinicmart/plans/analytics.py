"""Analyses beyond the marts: CRM RFM, approximate dashboards and a no-show model."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicmart.functions import bands, calendar
from clinicmart.functions import cleaning as C
from clinicmart.operators.lines import distinct_lines
from clinicmart.plans.enrichment import hash_bucket, lead_days_of
from clinicmart.plans.marts import clean_enriched, patient_rollup, score_rfm
from clinicmart.session import materialize


def visit_history_rfm(visits: DataFrame) -> DataFrame:
    """RFM scores and value tiers for CRM patients from distinct visit records."""
    rows = distinct_lines(visits, "visit_id")
    reference = rows.agg(F.max("visit_date").alias("__ref"))
    per = rows.groupBy("patient_id").agg(
        F.max("visit_date").alias("__last"),
        F.count(F.lit(1)).alias("frequency"),
        C.money_total(F.col("revenue_usd")).alias("__money"),
    )
    per = per.crossJoin(F.broadcast(reference)).select(
        "patient_id",
        F.datediff("__ref", "__last").cast("int").alias("recency_days"),
        "frequency",
        C.round_half_even(F.col("__money"), 2).alias("monetary"),
    )
    return score_rfm(per)


def approx_monthly_patients(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct attending patients per month and clinic.

    Sketches merge across partitions, so repeated lines change nothing and no
    patient list is ever gathered.
    """
    ts = C.parse_utc("appointment_day")
    lines = enriched.where(
        F.col("patient_id").isNotNull() & F.col("clinic_id").isNotNull() & ts.isNotNull() & C.attended("no_show")
    )
    out = lines.groupBy(calendar.month_label(ts).alias("yearmonth"), "clinic_id").agg(
        F.approx_count_distinct("patient_id", rsd).alias("patients_estimate")
    )
    return out.orderBy("yearmonth", "clinic_id")


def approx_revenue_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of positive revenue per clinic."""
    lines = clean_enriched(enriched, ["clinic_id", "revenue_usd"]).where(
        F.col("clinic_id").isNotNull() & (F.col("revenue_usd") > 0)
    )
    out = lines.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("revenue_usd", [0.25, 0.5, 0.75, 0.9], accuracy).alias("__q"),
    )
    return out.select(
        "clinic_id", "lines", *[F.col("__q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))]
    ).orderBy("clinic_id")


def approx_rfm_scores(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """RFM scores from approximate quartile edges instead of an exact rank.

    Edges come from one ``percentile_approx`` pass over the patient roll-up;
    a measure's bin is 1 plus the number of edges it exceeds, so equal values
    always share a bin (unlike the exact-rank scores).  Much cheaper at scale:
    no range shuffle and no materialisation.
    """
    patients = patient_rollup(enriched)
    probs = [0.25, 0.5, 0.75]
    edges = patients.agg(
        F.percentile_approx("recency_days", probs, accuracy).alias("__re"),
        F.percentile_approx("frequency", probs, accuracy).alias("__fe"),
        F.percentile_approx("monetary", probs, accuracy).alias("__me"),
    )

    def bin_of(c: str, e: str) -> F.Column:
        return (F.lit(1) + sum((F.col(c) > F.col(e)[i]).cast("int") for i in range(3))).cast("int")

    scored = patients.crossJoin(F.broadcast(edges)).select(
        "patient_id", "clinic_id", "recency_days", "frequency", "monetary",
        (F.lit(5) - bin_of("recency_days", "__re")).alias("r_score"),
        bin_of("frequency", "__fe").alias("f_score"),
        bin_of("monetary", "__me").alias("m_score"),
    )
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.withColumns({"rfm_score": total.cast("int"), "ltv_tier": bands.ltv_tier(total)})


RISK_FLAGS = ("scholarship", "hypertension", "diabetes", "alcoholism", "handicap", "sms_received")
# Bookings whose hash bucket is at least this one, a fifth of all, are never trained on.
HELD_OUT_FROM_BUCKET = 80_000


def risk_features(raw: DataFrame) -> DataFrame:
    """Model rows: one per distinct appointment, whatever its outcome or dates.

    ``label`` is 1 for a no-show, 0 for a visit and NULL where the export says
    neither.  Age and lead time also enter as steps, so that the risk need not
    rise evenly with them.
    """
    columns = ("appointment_id", "no_show", "age", "scheduled_day", "appointment_day", *RISK_FLAGS)
    lines = distinct_lines(raw.select(*columns), "appointment_id")
    lead = lead_days_of(F.col("scheduled_day"), F.col("appointment_day")).cast("double")
    return lines.select(
        "appointment_id",
        F.when(F.col("no_show") == "Yes", 1.0).when(F.col("no_show") == "No", 0.0).alias("label"),
        (hash_bucket(F.col("appointment_id")) >= HELD_OUT_FROM_BUCKET).alias("held_out"),
        F.coalesce(C.clamp(F.col("age").cast("double"), 0.0, 120.0), F.lit(-1.0)).alias("age"),
        F.log1p(lead).alias("lead"),
        F.coalesce(F.dayofweek(C.parse_utc("appointment_day")), F.lit(0)).cast("double").alias("weekday"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in RISK_FLAGS],
    )


def score_no_shows(raw: DataFrame) -> DataFrame:
    """Score each booking that was held out of training or has no known outcome.

    A logistic regression learns from the other bookings.  Returns
    appointment_id, held_out, label and no_show_probability.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Bucketizer, OneHotEncoder, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Read by every pass of the training and again for scoring.
    rows = materialize(risk_features(raw))
    unbounded = float("inf")
    steps = {
        "age_step": Bucketizer(splits=[-unbounded, 0, 18, 30, 45, 60, unbounded], inputCol="age", outputCol="age_step"),
        "lead_step": Bucketizer(
            splits=[-unbounded, *[math.log1p(days) for days in (1, 3, 8, 15, 31)], unbounded],
            inputCol="lead", outputCol="lead_step",
        ),
    }
    coded = ["weekday", *steps]
    model = Pipeline(
        stages=[
            *steps.values(),
            OneHotEncoder(inputCols=coded, outputCols=[f"{c}_vec" for c in coded], handleInvalid="keep"),
            VectorAssembler(inputCols=["age", "lead", *[f"{c}_vec" for c in coded], *RISK_FLAGS], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.0001),
        ]
    ).fit(rows.where(~F.col("held_out") & F.col("label").isNotNull()))
    return model.transform(rows.where(F.col("held_out") | F.col("label").isNull())).select(
        "appointment_id", "held_out", "label", vector_to_array("probability")[1].alias("no_show_probability")
    )


def no_show_risk_model(raw: DataFrame) -> DataFrame:
    """Held-out bookings and those of unknown outcome with their chance of a no-show."""
    likely = (F.col("no_show_probability") > 0.5).cast("double")
    return score_no_shows(raw).drop("held_out").withColumn("predicted_no_show", likely)


CALIBRATION_BINS = 10


def no_show_model_quality(raw: DataFrame) -> DataFrame:
    """How well the no-show model ranks and rates held-out bookings of known outcome.

    One row per tenth of the predicted probability, with the share of no-shows
    seen there.  ``auc``, equal on all rows, is the chance that a no-show gets a
    higher probability than a visit, ties counting half.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = materialize(score_no_shows(raw).where(F.col("held_out") & F.col("label").isNotNull()))
    p = F.col("no_show_probability")
    bins = scored.groupBy(F.least(F.floor(p * CALIBRATION_BINS), F.lit(CALIBRATION_BINS - 1)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("label").cast("bigint").alias("no_shows"), F.avg(p).alias("mean_predicted")
    )
    auc = None
    if scored.select("label").distinct().count() == 2:
        # numBins=0 compares every distinct probability instead of a sample of thresholds.
        auc = BinaryClassificationEvaluator(rawPredictionCol="no_show_probability", numBins=0).evaluate(scored)
    every_bin = raw.sparkSession.range(CALIBRATION_BINS).select(F.col("id").cast("int").alias("bin"))
    return every_bin.join(bins, "bin", "left").select(
        "bin",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("bookings", "no_shows")],
        "mean_predicted",
        (F.col("no_shows") / F.col("bookings")).alias("observed_rate"),
        F.lit(auc).cast("double").alias("auc"),
    ).orderBy("bin")
