"""Enrichment of the raw booking export.

Adds clinic, treatment, price, channel, first-visit flag, satisfaction, lead
time and stand-in identity columns to every raw line.  Everything but the
first-visit flag is a per-row expression (hashes, keyed draws and literal
lookups inside whole-stage codegen); the flag needs one partially aggregated
``groupBy`` and a join on (patient_id, source_line).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicmart.functions import bands, calendar
from clinicmart.functions import cleaning as C
from clinicmart.functions import hashing as H
from clinicmart.operators.lines import distinct_lines, flag_first_in_order
from clinicmart.operators.ranking import ordered_keys
from clinicmart.plans import catalog as K
from clinicmart.sources.tables import RAW_COLUMNS, require_columns

DEFAULT_SEED = 42

NEW_COLUMNS = (
    "clinic_id", "clinic_name", "clinic_tier", "treatment_id", "treatment_name",
    "treatment_category", "revenue_usd", "acquisition_channel", "is_first_visit",
    "satisfaction_score", "booking_lead_days", "first_name", "last_name", "email",
)


def _lookup(rows: Sequence[tuple], column: int, key: Column, dtype: str = "string") -> Column:
    """Value of ``column`` in the catalogue row whose id is ``key``; NULL when absent."""
    return F.create_map(*[x for row in rows for x in (F.lit(row[0]), F.lit(row[column]).cast(dtype))])[key]


def id_text(c: Column) -> Column:
    """Decimal text of an integer id (no sign for non-negative, no padding)."""
    return c.cast("bigint").cast("string")


def hash_bucket(patient_id: Column) -> Column:
    """Bucket 0..99999 of the patient: MD5 of the id text as a 128-bit integer mod 100000."""
    return H.md5_bucket(id_text(patient_id))


def clinic_of_bucket(bucket: Column, patient_id: Column, catalogue: K.Catalogue = K.BUILT_IN) -> Column:
    """Stable weighted clinic from a patient's hash bucket (NULL patient gives NULL)."""
    choice = H.bucket_choice(bucket, [c[0] for c in catalogue.clinics], [c[5] for c in catalogue.clinics])
    return F.when(patient_id.isNotNull(), choice)


def clinic_of(patient_id: Column) -> Column:
    """Stable weighted clinic for a patient (NULL patient gives NULL)."""
    return clinic_of_bucket(hash_bucket(patient_id), patient_id)


def clinic_tier_of(clinic_id: Column, catalogue: K.Catalogue = K.BUILT_IN) -> Column:
    return _lookup(catalogue.clinics, 2, clinic_id)


def clinic_name_of(clinic_id: Column, catalogue: K.Catalogue = K.BUILT_IN) -> Column:
    return _lookup(catalogue.clinics, 1, clinic_id)


def treatment_of_draw(u: Column, age_group: Column, catalogue: K.Catalogue = K.BUILT_IN) -> Column:
    """Treatment for a uniform draw from its age group's weights; NULL group gives NULL."""
    return H.segmented_choice(u, age_group, [t[0] for t in catalogue.treatments], catalogue.treatment_weights)


def treatment_of(age: Column, appointment_id: Column, seed: int) -> Column:
    """Treatment drawn per line from age-group weights; NULL age gives NULL."""
    return treatment_of_draw(H.uniform(seed, "treatment", appointment_id), bands.age_group(age))


def treatment_category_of(treatment_id: Column, catalogue: K.Catalogue = K.BUILT_IN) -> Column:
    return _lookup(catalogue.treatments, 2, treatment_id)


def treatment_name_of(treatment_id: Column, catalogue: K.Catalogue = K.BUILT_IN) -> Column:
    return _lookup(catalogue.treatments, 1, treatment_id)


def base_price_of(treatment_id: Column, catalogue: K.Catalogue = K.BUILT_IN) -> Column:
    return _lookup(catalogue.treatments, 3, treatment_id, "int")


def segment_of(gender: Column, age: Column, scholarship: Column) -> Column:
    """First match wins: young_female (exactly 'F' and under 40), scholarship, default."""
    return (
        F.when((gender == "F") & (age < 40), F.lit("young_female"))
        .when(scholarship == 1, F.lit("scholarship"))
        .otherwise(F.lit("default"))
    )


def channel_of_draw(u: Column, segment: Column, catalogue: K.Catalogue = K.BUILT_IN) -> Column:
    return H.segmented_choice(u, segment, K.CHANNELS, catalogue.channel_weights)


def channel_of(segment: Column, appointment_id: Column, seed: int) -> Column:
    return channel_of_draw(H.uniform(seed, "channel", appointment_id), segment)


def price_noise(appointment_id: Column, seed: int) -> Column:
    lo, hi = K.PRICE_NOISE_RANGE
    z = H.standard_normal(seed, "price", appointment_id)
    return C.clamp(F.lit(1.0) + F.lit(K.PRICE_NOISE_SD) * z, lo, hi)


def revenue_of(base_price: Column, tier: Column, no_show: Column, appointment_id: Column, seed: int) -> Column:
    """round(base x tier multiplier x noise, 2); 0.0 for a no-show; NULL without a price."""
    mult = F.when(tier == "premium", F.lit(K.PREMIUM_MULTIPLIER)).otherwise(F.lit(1.0))
    priced = C.round_half_even(base_price.cast("double") * mult * price_noise(appointment_id, seed), 2)
    return F.when(base_price.isNull(), F.lit(None).cast("double")).when(no_show == "Yes", F.lit(0.0)).otherwise(priced)


def satisfaction_of_draw(no_show: Column, u: Column) -> Column:
    score = H.weighted_choice(u, [str(s) for s in K.SATISFACTION_SCORES], K.SATISFACTION_WEIGHTS).cast("double")
    return F.when(no_show == "Yes", F.lit(None).cast("double")).otherwise(score)


def satisfaction_of(no_show: Column, appointment_id: Column, seed: int) -> Column:
    return satisfaction_of_draw(no_show, H.uniform(seed, "satisfaction", appointment_id))


def lead_days_of(scheduled_day: Column, appointment_day: Column) -> Column:
    """|floor(visit - booking in days)|; 0 when either side does not parse."""
    days = calendar.floor_days_between(C.parse_utc(appointment_day), C.parse_utc(scheduled_day))
    return F.coalesce(F.abs(days), F.lit(0)).cast("int")


def _index(pool, u: Column) -> Column:
    """1-based position in ``pool`` for a uniform draw."""
    return (F.least(F.floor(u * F.lit(len(pool))), F.lit(len(pool) - 1)) + F.lit(1)).cast("int")


def _pick(pool, idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in pool]), idx)


def identity_of(
    key: Column, seed: int, first_names: Sequence[str] = K.FIRST_NAMES, last_names: Sequence[str] = K.LAST_NAMES
) -> dict[str, Column]:
    """Stand-in first name, last name and matching email, drawn per ``key`` from the given pools."""
    i_first = _index(first_names, H.uniform(seed, "first_name", key))
    i_last = _index(last_names, H.uniform(seed, "last_name", key))
    i_domain = _index(K.EMAIL_DOMAINS, H.uniform(seed, "email_domain", key))
    lo, hi = K.EMAIL_NUMBER_RANGE
    number = (F.lit(lo) + F.floor(H.uniform(seed, "email_number", key) * F.lit(hi - lo + 1))).cast("int")
    email = F.concat(
        _pick([n.lower() for n in first_names], i_first), F.lit("."),
        _pick([n.lower() for n in last_names], i_last),
        number.cast("string"), F.lit("@"), _pick(K.EMAIL_DOMAINS, i_domain),
    )
    return {"first_name": _pick(first_names, i_first), "last_name": _pick(last_names, i_last), "email": email}


def enrich(
    raw: DataFrame, seed: int = DEFAULT_SEED, first_lines: DataFrame | None = None, catalogue: K.Catalogue = K.BUILT_IN
) -> DataFrame:
    """All raw columns unchanged, then the 14 enrichment columns.

    Keeps every line, copies included; copies get equal values because every
    draw is keyed on (seed, appointment_id).  ``first_lines`` (patient_id,
    source_line) names each patient's first line when it is known from outside
    this input (an incremental run); by default it is found in ``raw``.
    ``catalogue`` names the clinics, treatments, prices and weights to draw from.
    """
    require_columns(raw, RAW_COLUMNS, "appointments_raw")
    aid = F.col("appointment_id")
    # Lines are flagged first, so that only their own columns are shuffled.
    if first_lines is None:
        flagged = flag_first_in_order(raw, "patient_id", "source_line", flag="__first")
    else:
        marks = first_lines.select(
            F.col("patient_id").alias("__fp"), F.col("source_line").alias("__fl"), F.lit(True).alias("__mark")
        )
        cond = F.col("patient_id").eqNullSafe(F.col("__fp")) & (F.col("source_line") == F.col("__fl"))
        flagged = raw.join(marks, cond, "left").withColumn("__first", F.coalesce(F.col("__mark"), F.lit(False)))
    # Hashes and draws are computed once as columns: each is read by many
    # branches of a choice, and Spark does not share work between branches.
    base = flagged.withColumns(
        {
            "__bucket": hash_bucket(F.col("patient_id")),
            "__u_treatment": H.uniform(seed, "treatment", aid),
            "__u_channel": H.uniform(seed, "channel", aid),
            "__u_satisfaction": H.uniform(seed, "satisfaction", aid),
            "__age_group": bands.age_group(F.col("age")),
            "__segment": segment_of(F.col("gender"), F.col("age"), F.col("scholarship")),
        }
    )
    base = base.withColumns(
        {
            "__clinic": clinic_of_bucket(F.col("__bucket"), F.col("patient_id"), catalogue),
            "__treatment": treatment_of_draw(F.col("__u_treatment"), F.col("__age_group"), catalogue),
        }
    )
    base = base.withColumns(
        {
            "__tier": clinic_tier_of(F.col("__clinic"), catalogue),
            "__price": base_price_of(F.col("__treatment"), catalogue),
        }
    )
    ident = identity_of(aid, seed)
    return base.select(
        *[F.col(c) for c in raw.columns],
        F.col("__clinic").alias("clinic_id"),
        clinic_name_of(F.col("__clinic"), catalogue).alias("clinic_name"),
        F.col("__tier").alias("clinic_tier"),
        F.col("__treatment").alias("treatment_id"),
        treatment_name_of(F.col("__treatment"), catalogue).alias("treatment_name"),
        treatment_category_of(F.col("__treatment"), catalogue).alias("treatment_category"),
        revenue_of(F.col("__price"), F.col("__tier"), F.col("no_show"), aid, seed).alias("revenue_usd"),
        channel_of_draw(F.col("__u_channel"), F.col("__segment"), catalogue).alias("acquisition_channel"),
        F.col("__first").alias("is_first_visit"),
        satisfaction_of_draw(F.col("no_show"), F.col("__u_satisfaction")).alias("satisfaction_score"),
        lead_days_of(F.col("scheduled_day"), F.col("appointment_day")).alias("booking_lead_days"),
        ident["first_name"].alias("first_name"),
        ident["last_name"].alias("last_name"),
        ident["email"].alias("email"),
    )


# --- single-column views of the enrichment, each over distinct lines --------


def patient_buckets(raw: DataFrame) -> DataFrame:
    patients = raw.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    return patients.select("patient_id", hash_bucket(F.col("patient_id")).alias("hash_bucket"))


def clinic_assignment(raw: DataFrame) -> DataFrame:
    patients = raw.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    patients = patients.withColumn("__bucket", hash_bucket(F.col("patient_id")))
    clinic = clinic_of_bucket(F.col("__bucket"), F.col("patient_id"))
    return patients.select("patient_id", clinic.alias("clinic_id")).withColumn(
        "clinic_tier", clinic_tier_of(F.col("clinic_id"))
    )


def first_visit_flag(raw: DataFrame) -> DataFrame:
    lines = distinct_lines(raw.select("source_line", "appointment_id", "patient_id"), "source_line")
    return flag_first_in_order(lines, "patient_id", "source_line")


def booking_lead_days(raw: DataFrame) -> DataFrame:
    lines = distinct_lines(raw.select("source_line", "appointment_id", "scheduled_day", "appointment_day"), "source_line")
    return lines.select(
        "source_line", "appointment_id",
        lead_days_of(F.col("scheduled_day"), F.col("appointment_day")).alias("booking_lead_days"),
    )


def treatment_assignment(raw: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    lines = distinct_lines(raw.select("appointment_id", "age"), "appointment_id").select(
        "appointment_id",
        bands.age_group(F.col("age")).alias("age_group"),
        H.uniform(seed, "treatment", F.col("appointment_id")).alias("__u"),
    )
    t = treatment_of_draw(F.col("__u"), F.col("age_group"))
    return lines.select("appointment_id", "age_group", t.alias("treatment_id")).withColumn(
        "treatment_category", treatment_category_of(F.col("treatment_id"))
    )


def channel_assignment(raw: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    lines = distinct_lines(raw.select("appointment_id", "gender", "age", "scholarship"), "appointment_id")
    seg = segment_of(F.col("gender"), F.col("age"), F.col("scholarship"))
    drawn = lines.select("appointment_id", seg.alias("segment"), H.uniform(seed, "channel", F.col("appointment_id")).alias("__u"))
    return drawn.select(
        "appointment_id", "segment", channel_of_draw(F.col("__u"), F.col("segment")).alias("acquisition_channel")
    )


def revenue_pricing(raw: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    lines = distinct_lines(raw.select("appointment_id", "patient_id", "no_show", "age"), "appointment_id")
    aid = F.col("appointment_id")
    staged = lines.select(
        "appointment_id", "patient_id", "no_show",
        hash_bucket(F.col("patient_id")).alias("__bucket"),
        H.uniform(seed, "treatment", aid).alias("__u"),
        bands.age_group(F.col("age")).alias("__group"),
    )
    out = staged.select(
        "appointment_id",
        "no_show",
        clinic_tier_of(clinic_of_bucket(F.col("__bucket"), F.col("patient_id"))).alias("clinic_tier"),
        treatment_of_draw(F.col("__u"), F.col("__group")).alias("treatment_id"),
    ).withColumn("base_price", base_price_of(F.col("treatment_id")).cast("int"))
    return out.select(
        "appointment_id", "clinic_tier", "treatment_id", "base_price",
        revenue_of(F.col("base_price"), F.col("clinic_tier"), F.col("no_show"), aid, seed).alias("revenue_usd"),
    )


def satisfaction_draw(raw: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    lines = distinct_lines(raw.select("appointment_id", "no_show"), "appointment_id").select(
        "appointment_id", "no_show", H.uniform(seed, "satisfaction", F.col("appointment_id")).alias("__u")
    )
    return lines.select("appointment_id", satisfaction_of_draw(F.col("no_show"), F.col("__u")).alias("satisfaction_score"))


def synthetic_identity(raw: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    lines = raw.select("appointment_id").distinct()
    ident = identity_of(F.col("appointment_id"), seed)
    return lines.select("appointment_id", *[v.alias(k) for k, v in ident.items()])


def surrogate_keys(raw: DataFrame, prefix: str = "P", width: int = 5) -> DataFrame:
    """Gap-free readable patient keys (P00001, ...) in order of first appearance.

    Numbers wider than ``width`` keep all their digits.
    """
    return ordered_keys(raw, "patient_id", "source_line", prefix, width, key_col="patient_key", first_col="first_line")
