"""Loading customer CSV exports without losing a line.

A quick import that guesses column types from a sample silently drops lines whose blank
or odd fields do not fit the guessed type. The repairing load here reads every field as
text, turns blank fields into NULL, converts the typed fields with rules that never reject
a line, and records which fields failed. Reconciliation counts make any loss visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartwheel.functions.text import (
    blank_as_null,
    is_blank,
    is_whitespace_only,
    parse_id,
    parse_iso_date,
    parse_whole_number,
)
from cartwheel.schema import IMPORT_TEXT_FIELDS

CSV_COLUMNS = ["source_file", "line_no"] + IMPORT_TEXT_FIELDS
TYPED_FIELDS = {"customer_id": parse_id, "signup_date": parse_iso_date, "age": parse_whole_number}
HEADER_MARK = "customer_id"

# CSV dialect used both ways: RFC 4180 quoting with doubled quotes, spaces kept as they are,
# and empty fields written as nothing so that empty and NULL read back alike.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class LostLines(RuntimeError):
    """A load read back a different number of rows than were written or delivered."""


def write_export_csv(lines: DataFrame, path: str) -> int:
    """Write raw export lines as CSV files with a header; return the number of rows written."""
    out = lines.select(*[F.col(c).cast("string").alias(c) for c in CSV_COLUMNS])
    writer = out.write.mode("overwrite").options(**_CSV_OPTIONS).option("emptyValue", "").option("nullValue", "")
    writer.csv(path)
    return lines.count()


def csv_load_as_text(spark: SparkSession, path: str, columns: list[str] = CSV_COLUMNS) -> DataFrame:
    """Read CSV files with a header, every column as text, quoted line breaks included."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def csv_load_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read CSV files guessing column types from the text, as a quick import does."""
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .csv(path)
    )


def round_trip_as_text(lines: DataFrame, path: str) -> DataFrame:
    """Write lines as CSV, read them back as text, and fail if any line went missing."""
    written = write_export_csv(lines, path)
    back = csv_load_as_text(lines.sparkSession, path)
    read = back.count()
    if read != written:
        raise LostLines(f"wrote {written} CSV rows, read back {read}")
    return back


def blank_to_null(lines: DataFrame, fields: list[str] = IMPORT_TEXT_FIELDS) -> DataFrame:
    """Blank text fields become NULL; every other value is left exactly as it is."""
    return lines.select(*[blank_as_null(c).alias(c) if c in fields else F.col(c) for c in lines.columns])


def failed_fields(raw: dict[str, Column], parsed: dict[str, Column]) -> Column:
    """Names of typed fields whose non-blank text did not convert, in field order."""
    flags = [F.when(~is_blank(raw[name]) & parsed[name].isNull(), F.lit(name)) for name in TYPED_FIELDS]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def retype_columns(lines: DataFrame) -> DataFrame:
    """Convert id, signup date and age text to their types, never rejecting a line.

    Blank fields become NULL; a value that fails its rule becomes NULL and its field name
    is listed in ``failed_fields``. Other text fields keep their exact text.
    """
    raw = {name: F.col(name) for name in TYPED_FIELDS}
    parsed = {name: rule(F.col(name)) for name, rule in TYPED_FIELDS.items()}
    cols = []
    for c in lines.columns:
        if c in parsed:
            cols.append(parsed[c].alias(c))
        elif c in IMPORT_TEXT_FIELDS:
            cols.append(blank_as_null(c).alias(c))
        else:
            cols.append(F.col(c))
    return lines.select(*cols, failed_fields(raw, parsed).alias("failed_fields"))


def blank_profile(lines: DataFrame, fields: list[str] = IMPORT_TEXT_FIELDS) -> DataFrame:
    """NULL, empty and white-space-only counts per text field, in one pass over the lines."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in fields:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c) == "").alias(f"{c}__empty"),
            F.count_if(is_whitespace_only(c)).alias(f"{c}__ws"),
        ]
    wide = lines.agg(*aggs)
    rows = F.explode(
        F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("null_count"),
                F.col(f"{c}__empty").alias("empty_count"),
                F.col(f"{c}__ws").alias("whitespace_count"),
            )
            for c in fields
        ])
    )
    out = wide.select(rows.alias("r"), "row_count").select("r.*", "row_count")
    return out.withColumn("blank_count", F.col("null_count") + F.col("empty_count") + F.col("whitespace_count")).select(
        "column_name", "null_count", "empty_count", "whitespace_count", "blank_count", "row_count"
    )


def strict_rejection(field: str) -> Column:
    """Whether a strict typed load would reject the field: present but empty, white space
    only, or not convertible. A missing (NULL) field is not a rejection."""
    c = F.col(field)
    return c.isNotNull() & (is_blank(c) | TYPED_FIELDS[field](c).isNull())


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no) with the number of times it was delivered.

    Lines equal in file and line number are copies, so any one of them stands for all.
    """
    keep = [c for c in lines.columns if c not in ("source_file", "line_no")]
    return lines.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), *[F.first(c, ignorenulls=False).alias(c) for c in keep]
    )


def load_reconcile(lines: DataFrame) -> DataFrame:
    """Per export file: lines delivered, repeated lines, header lines, rows a repairing load
    keeps, and rows a strict typed load would lose. Loaded + header + repeats = delivered."""
    uniq = distinct_lines(lines)
    header = F.coalesce(F.col("customer_id") == HEADER_MARK, F.lit(False))
    rejected = strict_rejection("customer_id") | strict_rejection("signup_date") | strict_rejection("age")
    return uniq.groupBy("source_file").agg(
        F.sum("_copies").cast("bigint").alias("source_lines"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_lines"),
        F.count_if(header).alias("header_lines"),
        F.count_if(~header).alias("loaded_rows"),
        F.count_if(~header & rejected).alias("strict_rejected_rows"),
    )


def import_customer_lines(lines: DataFrame) -> DataFrame:
    """Typed customer rows from raw export lines: copies counted once, header lines dropped,
    blanks NULL, failed conversions flagged. One row per (source_file, line_no)."""
    uniq = distinct_lines(lines).drop("_copies")
    data = uniq.filter(~F.coalesce(F.col("customer_id") == HEADER_MARK, F.lit(False)))
    ordered = data.select("source_file", "line_no", "exported_at", *IMPORT_TEXT_FIELDS)
    return retype_columns(ordered)


def write_customer_import(lines: DataFrame, path: str) -> DataFrame:
    """Write the typed import table and check it against the delivered lines."""
    spark = lines.sparkSession
    import_customer_lines(lines).write.mode("overwrite").parquet(path)
    typed = spark.read.parquet(path)
    totals = load_reconcile(lines).agg(
        F.sum("source_lines").alias("lines"),
        F.sum("loaded_rows").alias("loaded"),
        F.sum("header_lines").alias("headers"),
        F.sum("duplicate_lines").alias("repeats"),
    ).first()
    written = typed.count()
    if totals["lines"] is not None and (
        written != totals["loaded"] or totals["loaded"] + totals["headers"] + totals["repeats"] != totals["lines"]
    ):
        raise LostLines(f"typed rows {written} do not reconcile with delivered lines {totals.asDict()}")
    return typed
