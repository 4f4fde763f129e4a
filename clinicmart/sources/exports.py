"""The booking system's CSV export as it is delivered: its own column names and
no line numbers.

Lines are numbered in file order over any number of file splits: each split
counts its own lines, and the counts of all splits before it are added.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicmart.functions import cleaning as C
from clinicmart.operators.lines import flag_first_in_order
from clinicmart.session import materialize, release, run_folder
from clinicmart.sources.tables import CSV_TYPES, RAW_COLUMNS, csv_reader, require_columns, strip_column_names, typed_columns

# Names that the booking system gives its columns; others may already have the table's.
EXPORT_NAMES = {
    "PatientId": "patient_id", "AppointmentID": "appointment_id", "Gender": "gender",
    "ScheduledDay": "scheduled_day", "AppointmentDay": "appointment_day", "Age": "age",
    "Neighbourhood": "neighbourhood", "Scholarship": "scholarship", "Hipertension": "hypertension",
    "Diabetes": "diabetes", "Alcoholism": "alcoholism", "Handcap": "handicap",
    "SMS_received": "sms_received", "No-show": "no_show",
}


def numbered_lines(
    spark: SparkSession, path: str, line_col: str = "source_line", fields_with_breaks: bool = False
) -> DataFrame:
    """The text columns of the CSV file or files at ``path`` and ``line_col``, the
    position of each line from 1 without gaps; header and blank lines don't count.

    Several files follow each other by path.  A file whose fields hold line
    breaks needs ``fields_with_breaks`` and is then read by one task.
    """
    lines = strip_column_names(csv_reader(spark.read, fields_with_breaks).csv(path))
    names = lines.columns
    # Written once, so that counts and numbers come from the same splits.
    stage = materialize(
        lines.select(
            *[F.col(f"`{name}`").alias(f"c{k}") for k, name in enumerate(names)],
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"),
        )
    )
    # One row per split: bounded by the size of the files over that of a split.
    splits = stage.groupBy("file", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("file", "block")) - F.col("n")
    splits = splits.select("file", "block", (before - F.col("first") + 1).alias("shift"))
    # Sent to the lines, so that no task gathers all lines of a split.
    numbered = stage.join(F.broadcast(splits), ["file", "block"])
    return numbered.select(
        *[F.col(f"c{k}").alias(name) for k, name in enumerate(names)], (F.col("at") + F.col("shift")).alias(line_col)
    )


def load_export(
    spark: SparkSession,
    path: str,
    names: Mapping[str, str] = EXPORT_NAMES,
    out_dir: str | None = None,
    fields_with_breaks: bool = False,
) -> DataFrame:
    """Load an export with its own header, number its lines and flag first visits.

    ``names`` maps the export's column names to those of ``appointments_raw``;
    a missing column is an error that names all of them.  Days become UTC
    timestamps, null where they don't parse; empty text becomes null.  The
    lines are written to ``out_dir`` as the table ``appointments_raw``, which
    the enrichment reads, and returned with ``is_first_visit``: true on each
    patient's first line, where lines without a patient count as one patient.
    """
    lines = numbered_lines(spark, path, fields_with_breaks=fields_with_breaks)
    lines = lines.toDF(*[names.get(name, name) for name in lines.columns])
    lines = require_columns(lines, RAW_COLUMNS, path).select(*RAW_COLUMNS)
    text = [f.name for f in lines.schema if f.dataType.simpleString() == "string"]
    lines = lines.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in text})
    lines = typed_columns(lines, {k: v for k, v in CSV_TYPES["appointments_raw"].items() if k != "source_line"})
    lines = lines.withColumns({day: C.parse_utc(day) for day in ("scheduled_day", "appointment_day")})
    written = f"{out_dir or run_folder(spark, 'export')}/appointments_raw.parquet"
    lines.write.mode("overwrite").parquet(written)
    return flag_first_in_order(spark.read.schema(lines.schema).parquet(written), "patient_id", "source_line")
