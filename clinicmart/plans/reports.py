"""Profiles, KPI rows and mix reports over the raw export, the marts and the
CRM tables.  Each report is a DataFrame; grouped reports aggregate with
partial aggregation and only window over their small per-group results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicmart.functions import calendar
from clinicmart.functions import cleaning as C
from clinicmart.operators.lines import distinct_lines
from clinicmart.operators.quantiles import exact_quantiles
from clinicmart.plans.marts import clean_enriched

NUMERIC_RAW_COLUMNS = (
    "patient_id", "appointment_id", "age", "scholarship", "hypertension", "diabetes",
    "alcoholism", "handicap", "sms_received", "source_line",
)
TEXT_RAW_COLUMNS = ("gender", "scheduled_day", "appointment_day", "neighbourhood", "no_show")


def _whole() -> Window:
    # Used only over small per-group results (one row per tier, channel, clinic...).
    return Window.partitionBy(F.lit(1))


# --- raw export profiles ------------------------------------------------------


def preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct lines in file order (source_line)."""
    first = raw.select("source_line").distinct().orderBy("source_line").limit(n)
    lines = raw.join(first, "source_line", "left_semi").select(*raw.columns)
    return distinct_lines(lines, "source_line").orderBy("source_line")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: SQL type, non-null and null counts (one scan)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)], F.count(F.lit(1)).alias("__rows"))
    entries = [
        F.struct(
            F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    long = counts.select(F.col("__rows"), F.explode(F.array(*entries)).alias("e"))
    return long.select(
        "e.column_name", "e.data_type", F.col("e.non_null").cast("bigint").alias("non_null"),
        (F.col("__rows") - F.col("e.non_null")).cast("bigint").alias("nulls"), F.col("e.pos").alias("__pos"),
    ).orderBy("__pos").drop("__pos")


def _long_form(df: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(dtype).alias("value")) for c in columns])).alias("e")
    ).select("e.column_name", "e.value")


def describe_numeric(raw: DataFrame, columns: Sequence[str] = NUMERIC_RAW_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column (all lines)."""
    long = _long_form(raw, columns, "double")
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = exact_quantiles(long, "column_name", "value", (0.25, 0.5, 0.75), ("p25", "p50", "p75"))
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    out = stats.join(quarts, "column_name", "left").orderBy(order)
    return out.select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def describe_text(raw: DataFrame, columns: Sequence[str] = TEXT_RAW_COLUMNS) -> DataFrame:
    """Non-null count, distinct values, most frequent value (ties: smallest) and its count."""
    long = _long_form(raw, columns, "string").where(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").cast("bigint").alias("freq"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return out.orderBy(order)


def approx_describe(raw: DataFrame, columns: Sequence[str] = NUMERIC_RAW_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """Exact count, min and max with approximate quartiles (rank error about 1/accuracy)."""
    long = _long_form(raw, columns, "double")
    out = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("__q"),
        F.max("value").alias("max"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return out.orderBy(order).select(
        "column_name", "count", "min",
        F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"), "max",
    )


def table_manifest(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each table (every row counted)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"), F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- mart reports ---------------------------------------------------------------


def mart_kpis(fact: DataFrame, patients: DataFrame, funnel: DataFrame) -> DataFrame:
    """One row: show-up rate, attended revenue (total, mean), new-patient mix,
    Champion patients and share, first and last funnel month."""
    att = F.col("no_show") == 0
    f = fact.agg(
        F.avg(F.when(att, 1.0).otherwise(0.0)).alias("show_up_rate"),
        C.money_total(F.when(att, F.col("revenue_usd"))).alias("attended_revenue_total"),
        F.try_divide(F.sum(C.exact_money(F.when(att, F.col("revenue_usd")))).cast("double"), F.count_if(att).cast("double")).alias("attended_revenue_mean"),
        F.avg(F.col("is_first_visit").cast("double")).alias("new_patient_mix"),
    )
    p = patients.agg(
        F.count_if(F.col("ltv_tier") == "Champion").alias("champion_patients"),
        F.try_divide(F.count_if(F.col("ltv_tier") == "Champion").cast("double"), F.count(F.lit(1)).cast("double")).alias("champion_share"),
    )
    m = funnel.agg(F.min("yearmonth").alias("first_month"), F.max("yearmonth").alias("last_month"))
    return f.crossJoin(p).crossJoin(m)


def share_report(df: DataFrame, key: str, count_name: str, order_desc: bool = True) -> DataFrame:
    """Rows per ``key`` value with a percentage of all rows, largest first (ties by key)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    out = counts.withColumn("pct", C.percent(F.col(count_name), F.sum(count_name).over(_whole())))
    return out.orderBy(F.desc(count_name), F.asc(key)) if order_desc else out


def tier_distribution(patients: DataFrame) -> DataFrame:
    return share_report(patients.where(F.col("ltv_tier").isNotNull()), "ltv_tier", "patients").select(
        "ltv_tier", "patients", "pct"
    )


def tier_by_clinic(patients: DataFrame) -> DataFrame:
    """Value tiers within each patient's clinic (scores ranked over all patients)."""
    rows = patients.where(F.col("clinic_id").isNotNull())
    counts = rows.groupBy("clinic_id", "ltv_tier").agg(F.count(F.lit(1)).alias("patients"))
    total = F.sum("patients").over(Window.partitionBy("clinic_id"))
    return counts.withColumn("pct", C.percent(F.col("patients"), total)).orderBy("clinic_id", "ltv_tier")


def revenue_by_clinic(enriched: DataFrame) -> DataFrame:
    """Total revenue and appointments per clinic over distinct lines, largest first."""
    lines = clean_enriched(enriched, ["clinic_id", "revenue_usd"]).where(F.col("clinic_id").isNotNull())
    out = lines.groupBy("clinic_id").agg(
        C.money_total(F.col("revenue_usd")).alias("revenue_usd"), F.count(F.lit(1)).alias("appointments")
    )
    return out.orderBy(F.desc("revenue_usd"), F.asc("clinic_id"))


def attended_revenue_by_clinic(enriched: DataFrame) -> DataFrame:
    """Revenue and visits per clinic over every line marked exactly 'No' (copies included)."""
    lines = enriched.where((F.col("no_show") == "No") & F.col("clinic_id").isNotNull())
    out = lines.groupBy("clinic_id").agg(
        F.min("clinic_tier").alias("clinic_tier"),
        C.money_total(C.money_value("revenue_usd")).alias("revenue_usd"),
        F.count(F.lit(1)).alias("visits"),
    )
    return out.orderBy("clinic_id")


def enrichment_kpis(enriched: DataFrame) -> DataFrame:
    """Rows, show-up rate, first-visit share, attended revenue and mean lead days (all lines)."""
    att = F.col("no_show") == "No"
    rev = C.money_value("revenue_usd")
    return enriched.agg(
        F.count(F.lit(1)).alias("rows"),
        F.try_divide(F.count_if(att).cast("double"), F.count(F.lit(1)).cast("double")).alias("show_up_rate"),
        F.avg(F.col("is_first_visit").cast("double")).alias("first_visit_share"),
        C.money_total(F.when(att, rev)).alias("attended_revenue_total"),
        F.try_divide(F.sum(C.exact_money(F.when(att, rev))).cast("double"), F.count_if(att).cast("double")).alias("attended_revenue_mean"),
        F.avg(C.whole_days_value("booking_lead_days").cast("double")).alias("mean_lead_days"),
    )


def category_mix(enriched: DataFrame, column: str) -> DataFrame:
    """Distinct appointments per value of ``column`` with shares, largest first."""
    lines = distinct_lines(enriched.select("appointment_id", column), "appointment_id").where(F.col(column).isNotNull())
    return share_report(lines, column, "appointments").select(column, "appointments", "pct")


def no_show_by_lead_and_age(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("lead_time_bucket").isNotNull() & F.col("age_band").isNotNull())
    out = rows.groupBy("lead_time_bucket", "age_band").agg(
        F.count(F.lit(1)).alias("appointments"), F.sum("no_show").cast("bigint").alias("no_shows")
    )
    return out.withColumn("no_show_rate_pct", C.percent(F.col("no_shows"), F.col("appointments"))).orderBy(
        "lead_time_bucket", "age_band"
    )


def district_name(c: Column) -> Column:
    """District key: outer white space removed, upper case by full Unicode rules."""
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def district_no_show_rates(raw: DataFrame) -> DataFrame:
    lines = distinct_lines(raw.select("appointment_id", "patient_id", "neighbourhood", "no_show"), "appointment_id")
    lines = lines.withColumn("district", district_name(F.col("neighbourhood")))
    out = lines.groupBy("district").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.col("no_show") == "Yes").alias("no_shows"),
        F.count_distinct("patient_id").alias("patients"),
    )
    out = out.withColumn("no_show_rate_pct", C.percent(F.col("no_shows"), F.col("appointments")))
    return out.select("district", "appointments", "no_shows", "no_show_rate_pct", "patients").orderBy("district")


def revenue_to_rent(enriched: DataFrame, clinics: DataFrame) -> DataFrame:
    """Monthly revenue of each clinic against its monthly rent."""
    lines = clean_enriched(enriched, ["clinic_id", "appointment_day", "revenue_usd"]).where(
        F.col("clinic_id").isNotNull() & F.col("appointment_day").isNotNull()
    )
    monthly = lines.groupBy("clinic_id", calendar.month_label(F.col("appointment_day")).alias("yearmonth")).agg(
        C.money_total(F.col("revenue_usd")).alias("revenue_usd")
    )
    if "monthly_rent_usd" in clinics.columns:
        rent = clinics.select("clinic_id", F.col("monthly_rent_usd").cast("int").alias("monthly_rent_usd"))
        monthly = monthly.join(rent, "clinic_id", "left")
    else:
        monthly = monthly.withColumn("monthly_rent_usd", F.lit(None).cast("int"))
    ratio = F.when(F.col("monthly_rent_usd") != 0, F.col("revenue_usd") / F.col("monthly_rent_usd"))
    return monthly.select("clinic_id", "yearmonth", "revenue_usd", "monthly_rent_usd", ratio.alias("revenue_to_rent")).orderBy(
        "clinic_id", "yearmonth"
    )


def daily_attendance(lines: DataFrame) -> DataFrame:
    """Booked, attended and missed appointments per visit date and clinic."""
    clean = clean_enriched(lines, ["appointment_day", "clinic_id", "no_show"])
    clean = clean.where(F.col("appointment_day").isNotNull() & F.col("clinic_id").isNotNull())
    out = clean.groupBy(F.to_date("appointment_day").alias("visit_date"), "clinic_id").agg(
        F.count(F.lit(1)).alias("booked"), F.sum("no_show").cast("bigint").alias("no_shows")
    )
    out = out.withColumn("attended", F.col("booked") - F.col("no_shows"))
    return out.select(
        "visit_date", "clinic_id", "booked", "attended", "no_shows",
        C.percent(F.col("attended"), F.col("booked")).alias("show_up_rate_pct"),
    )


# --- grids ----------------------------------------------------------------------


def month_grid(enriched: DataFrame, clinics: DataFrame) -> DataFrame:
    """Every month from the first to the last visit month x every catalogue
    clinic x every channel seen.  All three sides are small dimension lists."""
    days = enriched.select(C.parse_utc("appointment_day").alias("ts")).where(F.col("ts").isNotNull())
    span = days.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    months = span.select(
        F.explode(F.sequence(F.trunc(F.to_date("lo"), "month"), F.trunc(F.to_date("hi"), "month"), F.expr("interval 1 month"))).alias("m")
    ).select(F.date_format("m", "yyyy-MM").alias("yearmonth"))
    clinic_ids = clinics.select("clinic_id").where(F.col("clinic_id").isNotNull()).distinct()
    channels = enriched.select("acquisition_channel").where(F.col("acquisition_channel").isNotNull()).distinct()
    grid = months.crossJoin(clinic_ids).crossJoin(channels)
    return grid.orderBy("yearmonth", "clinic_id", "acquisition_channel")


def funnel_full_grid(enriched: DataFrame, clinics: DataFrame) -> DataFrame:
    """The monthly funnel over the full grid; empty cells show zero activity."""
    from clinicmart.plans.marts import funnel_measures

    source = ["appointment_day", "clinic_id", "acquisition_channel", "is_first_visit", "no_show", "revenue_usd"]
    lines = clean_enriched(enriched, source).withColumn("yearmonth", calendar.month_label(F.col("appointment_day")))
    keys = ("yearmonth", "clinic_id", "acquisition_channel")
    cells = lines.groupBy(*keys).agg(
        *funnel_measures(F.col("no_show") == 0, F.col("is_first_visit"), F.col("revenue_usd"))
    )
    grid = month_grid(enriched, clinics)
    out = grid.join(cells, list(keys), "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("total_leads", "new_patients", "attended", "no_shows")}
    out = out.withColumns(zero).withColumn("total_revenue", F.coalesce(F.col("total_revenue"), F.lit(0.0)))
    out = out.withColumn("show_up_rate_pct", C.percent(F.col("attended"), F.col("total_leads")))
    return out.select(
        *keys, "total_leads", "new_patients", "attended", "no_shows", "total_revenue", "avg_revenue", "show_up_rate_pct"
    ).orderBy(*keys)


# --- CRM and marketing reports --------------------------------------------------


def visit_kpis(visits: DataFrame, roster: DataFrame) -> DataFrame:
    v = distinct_lines(visits, "visit_id").agg(
        F.count(F.lit(1)).alias("visits"), C.money_total(F.col("revenue_usd")).alias("total_revenue")
    )
    p = roster.agg(F.count(F.lit(1)).alias("patients"))
    return v.crossJoin(p).select(
        "visits", "patients",
        F.try_divide(F.col("visits").cast("double"), F.col("patients").cast("double")).alias("visits_per_patient"),
        "total_revenue",
    )


def normalised_month(c: Column) -> Column:
    """'2023-4' and '2023-04' both become '2023-04'."""
    parts = F.split(F.trim(c), "-")
    year = parts.getItem(0)
    month = parts.getItem(1).try_cast("int")
    return F.when(month.isNotNull(), F.format_string("%s-%02d", year, month))


def funnel_conversion(funnel: DataFrame) -> DataFrame:
    rows = distinct_lines(funnel, "campaign_id")
    out = rows.agg(
        F.count_distinct(normalised_month(F.col("month"))).alias("months"),
        F.sum("leads").cast("bigint").alias("leads"),
        F.sum("consultations").cast("bigint").alias("consultations"),
        F.sum("new_patients").cast("bigint").alias("new_patients"),
    )
    return out.withColumns(
        {
            "lead_to_consultation": F.try_divide(F.col("consultations").cast("double"), F.col("leads").cast("double")),
            "consultation_to_patient": F.try_divide(F.col("new_patients").cast("double"), F.col("consultations").cast("double")),
        }
    )


def marketing_cost_per_patient(funnel: DataFrame) -> DataFrame:
    rows = distinct_lines(funnel, "campaign_id").withColumn("month", normalised_month(F.col("month")))
    out = rows.groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("campaigns"),
        C.money_total(F.col("ad_spend_usd")).alias("ad_spend_usd"),
        F.sum("leads").cast("bigint").alias("leads"),
        F.sum("new_patients").cast("bigint").alias("new_patients"),
    )
    cost = F.when(F.col("new_patients") != 0, F.col("ad_spend_usd") / F.col("new_patients"))
    return out.withColumn("cost_per_new_patient", cost).orderBy("month", "channel")


def marketing_return(funnel: DataFrame, roster: DataFrame, visits: DataFrame) -> DataFrame:
    """Revenue of acquired patients against the ad spend that brought them in.

    One row per month, clinic and channel with a campaign or a new patient.  A
    patient counts where and when first seen; all of the patient's visits
    count, refunds included, whatever their clinic or date.
    """
    keys = ("month", "clinic_id", "channel")
    nothing = F.lit(0).cast(C.MONEY_SUM_TYPE)
    campaigns = distinct_lines(funnel.select("campaign_id", *keys, "new_patients", "ad_spend_usd"), "campaign_id")
    spent = campaigns.select(
        normalised_month(F.col("month")).alias("month"), "clinic_id", "channel",
        C.exact_money(F.col("ad_spend_usd")).alias("spend"), F.col("new_patients").alias("reported"),
        F.lit(0).alias("registered"), nothing.alias("revenue"),
    )
    paid = (
        distinct_lines(visits.select("visit_id", "patient_id", "revenue_usd"), "visit_id")
        .groupBy("patient_id")
        .agg(F.sum(C.exact_money(F.col("revenue_usd"))).alias("revenue"))
    )
    earned = roster.join(paid, "patient_id", "left").select(
        calendar.month_label(F.col("first_visit_date")).alias("month"), "clinic_id",
        F.col("acquisition_channel").alias("channel"),
        nothing.alias("spend"), F.lit(0).alias("reported"), F.lit(1).alias("registered"), "revenue",
    )
    # Both sides are stacked and summed, which needs no outer join on the cells.
    out = spent.unionByName(earned).groupBy(*keys).agg(
        F.coalesce(F.sum("spend"), nothing).cast("double").alias("ad_spend_usd"),
        F.coalesce(F.sum("reported"), F.lit(0)).cast("bigint").alias("reported_patients"),
        F.sum("registered").cast("bigint").alias("registered_patients"),
        F.coalesce(F.sum("revenue"), nothing).cast("double").alias("revenue_usd"),
    )
    rate = F.when(F.col("ad_spend_usd") != 0, F.col("revenue_usd") / F.col("ad_spend_usd"))
    return out.withColumn("return_on_spend", rate).orderBy(*keys)


def clinic_visit_mix(visits: DataFrame) -> DataFrame:
    return share_report(distinct_lines(visits, "visit_id"), "clinic_id", "visits").select("clinic_id", "visits", "pct")


def patient_channel_mix(roster: DataFrame) -> DataFrame:
    return share_report(roster, "acquisition_channel", "patients").select("acquisition_channel", "patients", "pct")


def clinic_utilisation(fact: DataFrame, clinics: DataFrame) -> DataFrame:
    """Attended visits per treatment chair and rent per attended visit, per clinic and month.

    Over fact rows with a clinic; chairs and rent come from the clinic list by
    exact clinic_id (NULL when absent), and the ratios are NULL without a
    positive divisor.
    """
    rows = fact.where(F.col("clinic_id").isNotNull())
    monthly = rows.groupBy("clinic_id", F.col("appt_yearmonth").alias("yearmonth")).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.col("no_show") == 0).alias("attended"),
    )
    info = clinics.select(
        "clinic_id", F.col("capacity_chairs").cast("int").alias("capacity_chairs"),
        F.col("monthly_rent_usd").cast("int").alias("monthly_rent_usd"),
    )
    out = monthly.join(info, "clinic_id", "left")
    return out.select(
        "clinic_id", "yearmonth", "appointments", "attended", "capacity_chairs",
        F.when(F.col("capacity_chairs") > 0, F.col("attended") / F.col("capacity_chairs")).alias("attended_per_chair"),
        F.when(F.col("attended") > 0, F.col("monthly_rent_usd") / F.col("attended")).alias("rent_per_attended_visit"),
    ).orderBy("clinic_id", "yearmonth")


def treatment_revenue_mix(fact: DataFrame) -> DataFrame:
    """Revenue, attended visits and revenue share per treatment category and clinic tier."""
    rows = fact.where(F.col("treatment_category").isNotNull() & F.col("clinic_tier").isNotNull())
    out = rows.groupBy("treatment_category", "clinic_tier").agg(
        C.money_total(F.col("revenue_usd")).alias("revenue_usd"),
        F.count_if(F.col("no_show") == 0).alias("attended"),
    )
    share = C.percent(F.col("revenue_usd"), F.sum("revenue_usd").over(_whole()))
    return out.withColumn("revenue_pct", share).orderBy(F.desc("revenue_usd"), "treatment_category", "clinic_tier")


def revenue_subtotals(fact: DataFrame) -> DataFrame:
    """Appointments, attendance, patients and revenue by month, clinic and
    treatment category, with every subtotal.

    ``all_months``, ``all_clinics`` and ``all_categories`` tell a total from a
    missing value.  Lines are first added up per cell and patient, so the eight
    groupings repeat these sums and not the lines.
    """
    cells = fact.groupBy("appt_yearmonth", "clinic_id", "treatment_category", "patient_id").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.col("no_show") == 0).alias("attended"),
        F.sum(C.exact_money(F.col("revenue_usd"))).alias("revenue"),
    )
    totals = cells.cube("appt_yearmonth", "clinic_id", "treatment_category").agg(
        (F.grouping("appt_yearmonth") == 1).alias("all_months"),
        (F.grouping("clinic_id") == 1).alias("all_clinics"),
        (F.grouping("treatment_category") == 1).alias("all_categories"),
        F.sum("appointments").alias("appointments"),
        F.sum("attended").alias("attended"),
        F.count_distinct("patient_id").alias("patients"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue_usd"),
    )
    # Over no lines Spark still gives the grand total.
    return totals.where("appointments is not null")


# Values that a column's sketch keeps track of: an error of about 0.02% of the lines.
TRACKED_VALUES = 10_000


def frequent_values(df: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Values that fill at least ``least_share`` of a column, null left out, from one scan.

    Each column has a sketch of bounded size (``approx_top_k``).  Every value
    with that share appears; one just below it, by less than a tenth, may.
    """
    most = int(1.2 / least_share) + 8

    def sketch(name: str) -> Column:
        value = f"cast(`{name}` as string)"
        return F.expr(f"approx_top_k({value}, {most}, {TRACKED_VALUES}) filter (where `{name}` is not null)")

    found = df.agg(
        *[F.struct(F.count(F.col(f"`{c}`")).alias("lines"), sketch(c).alias("top")).alias(f"c{k}") for k, c in enumerate(df.columns)]
    )
    columns = F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"c{k}").alias("found")) for k, c in enumerate(df.columns)])
    values = found.select(F.explode(columns).alias("c")).select("c.name", "c.found.lines", F.explode("c.found.top").alias("top"))
    return values.where(F.col("top.count") >= F.col("lines") * (least_share * 0.95)).select(
        F.col("name").alias("column_name"), F.col("top.item").alias("value"), F.col("top.count").alias("lines_estimate")
    )
