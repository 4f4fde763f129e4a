"""Loading the appointment tables with checks, and CSV export/import.

Tables are Parquet or CSV datasets named after the table inside one data
folder.  Loading is lazy; the checks only touch file metadata and schemas.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.utils import AnalysisException

from clinicmart.session import subfolders

# Columns each input table must carry for the jobs that read it.
RAW_COLUMNS = (
    "patient_id", "appointment_id", "gender", "scheduled_day", "appointment_day", "age",
    "neighbourhood", "scholarship", "hypertension", "diabetes", "alcoholism", "handicap",
    "sms_received", "no_show", "source_line",
)
ENRICHED_COLUMNS = RAW_COLUMNS + (
    "clinic_id", "clinic_name", "clinic_tier", "treatment_id", "treatment_name",
    "treatment_category", "revenue_usd", "acquisition_channel", "is_first_visit",
    "satisfaction_score", "booking_lead_days", "first_name", "last_name", "email",
)
CLINIC_REQUIRED = ("clinic_id", "clinic_name", "city", "state", "tier")
CLINIC_OPTIONAL = {"monthly_rent_usd": "int", "capacity_chairs": "int", "opened_date": "date"}
TREATMENT_COLUMNS = ("treatment_id", "treatment_name", "category", "base_price", "duration_min")


# Types of the columns that are not text, for tables read from CSV.
_LINE_TYPES = {
    "patient_id": "bigint", "appointment_id": "bigint", "source_line": "bigint", "age": "int",
    "scholarship": "int", "hypertension": "int", "diabetes": "int", "alcoholism": "int",
    "handicap": "int", "sms_received": "int", "is_first_visit": "boolean",
}
CSV_TYPES = {
    "appointments_raw": _LINE_TYPES,
    "appointments_prior": _LINE_TYPES,
    "appointments_enriched": _LINE_TYPES,
    "clinic_catalog": CLINIC_OPTIONAL,
    "treatment_catalog": {"base_price": "int", "duration_min": "int"},
    "patient_roster": {"age": "int", "first_visit_date": "date"},
    "visit_history": {"visit_date": "date", "revenue_usd": "double", "satisfaction": "int", "is_first_visit": "boolean"},
    "marketing_funnel": {
        "campaign_id": "bigint", "leads": "bigint", "consultations": "bigint", "new_patients": "bigint",
        "ad_spend_usd": "double",
    },
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, trimming column names.

    The table is ``<name>.parquet``, or else ``<name>.csv`` with a header.
    Raises ``FileNotFoundError`` naming the table when it is missing.
    """
    try:
        return strip_column_names(spark.read.parquet(table_path(data_dir, name)))
    except AnalysisException:
        pass
    try:
        return read_csv_table(spark, f"{data_dir.rstrip('/')}/{name}.csv", CSV_TYPES.get(name, {}))
    except AnalysisException as err:
        raise FileNotFoundError(f"missing input table {name} in {data_dir}") from err


def read_tables(spark: SparkSession, data_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Read several tables, failing once with every missing table named."""
    found, missing = {}, []
    for name in names:
        try:
            found[name] = read_table(spark, data_dir, name)
        except FileNotFoundError:
            missing.append(name)
    if missing:
        raise FileNotFoundError(f"missing input tables in {data_dir}: {', '.join(missing)}")
    return found


def strip_column_names(df: DataFrame) -> DataFrame:
    """Trim white space around column names (case is kept)."""
    names = [c.strip() for c in df.columns]
    return df if names == df.columns else df.toDF(*names)


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> DataFrame:
    """Raise ``ValueError`` listing every required column the table lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def add_missing_columns(df: DataFrame, optional: dict[str, str | DataType], table: str) -> DataFrame:
    """Add absent optional columns as typed NULLs, warning once per column."""
    for name, dtype in optional.items():
        if name not in df.columns:
            warnings.warn(f"{table} has no column {name}; filled with nulls", stacklevel=2)
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df


def read_export_folder(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """Read every export file matching ``pattern`` in ``folder`` as one table.

    A name may be that of a file, at any depth, or of a folder that holds a
    table's parts.  Parquet and CSV exports are supported (by the pattern's
    extension); CSV columns get the types of the raw export.  Raises
    ``FileNotFoundError`` when the folder holds no matching file.
    """
    tables = [f"{folder}/{name}" for name in subfolders(spark, folder, pattern)]
    # The part files of a folder that matches have names of their own.
    by_part = any(subfolders(spark, table, "*") for table in tables)
    reader = spark.read.option("recursiveFileLookup", "true")

    def read(reader: DataFrameReader, paths: list[str]) -> DataFrame:
        if pattern.endswith(".csv"):
            return typed_columns(strip_column_names(csv_reader(reader).csv(paths)), _LINE_TYPES)
        return strip_column_names(reader.parquet(*paths))

    try:
        df = read(reader, tables) if by_part else read(reader.option("pathGlobFilter", pattern), [folder])
    except AnalysisException as err:
        raise FileNotFoundError(f"no export file matching {pattern} in {folder}") from err
    if not df.inputFiles():
        raise FileNotFoundError(f"no export file matching {pattern} in {folder}")
    return df


CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
# Rows per written file.  A field may hold line breaks, so a file is read by one task.
CSV_ROWS_PER_FILE = 1_000_000
# On write NULL is an unquoted empty field and an empty text a quoted one ("").
# On read an unquoted empty field yields this marker, which is read as NULL,
# while a quoted empty field stays an empty text.
_CSV_NULL_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder with a header, replacing earlier output.

    NULL becomes an empty field and an empty text a quoted empty field, so both
    read back as they were; inner quotes are doubled; spaces are kept.
    ``single_file`` funnels the rows through one task to get one part file;
    use it only for small outputs such as dimensions and aggregates.
    """
    writer = (df.coalesce(1) if single_file else df).write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer = writer.option("maxRecordsPerFile", 0 if single_file else CSV_ROWS_PER_FILE)
    writer.option("nullValue", "").option("emptyValue", '""').csv(path)


def csv_reader(reader: DataFrameReader, fields_with_breaks: bool = True) -> DataFrameReader:
    """A reader for what :func:`write_csv` writes.  Without line breaks inside
    fields, several tasks can share a file."""
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.option("multiLine", fields_with_breaks).option("nullValue", _CSV_NULL_MARKER).option("emptyValue", "")


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`write_csv` with a declared schema."""
    return csv_reader(spark.read.schema(schema).option("mode", "FAILFAST")).csv(path)


def typed_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Text columns of ``df`` cast to ``types`` by name; text that does not fit is NULL.

    Whole numbers may be written with a fraction or an exponent (``2.5E3``),
    as spreadsheets write long ids.
    """
    def cast(name: str) -> Column:
        text = F.trim(F.col(name))
        if types[name] in ("int", "bigint"):
            text = text.try_cast("decimal(38,6)")
        return text.try_cast(types[name])

    return df.withColumns({name: cast(name) for name in types if name in df.columns})


def read_csv_table(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read CSV with a header, its columns in any order, as text but for ``types``."""
    return typed_columns(strip_column_names(csv_reader(spark.read).csv(path)), types)


def with_file_order(df: DataFrame, order_col: str = "source_line") -> DataFrame:
    """Add an order column that follows the files' line order, for exports
    that carry no line number.

    Orders by file path, then the split's byte offset inside the file, then
    the row's position inside its split (the lower bits of
    ``monotonically_increasing_id``), so the numbering follows file order over
    any number of splits.  Must be applied directly to a file scan.
    """
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return df.withColumn(
        order_col,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            position.alias("row"),
        ),
    )
