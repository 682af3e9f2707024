"""Keeping the customer master current from daily CSV exports.

Export lines are loaded with the repairing load (nothing rejected, failures flagged); the
newest version of each account wins and is merged into the master, and the fields an
export would change can be listed before merging. The history keeps every version instead,
with the time span in which it held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions import sqltext as Q
from cartwheel.schema import IMPORT_TEXT_FIELDS, SHOPPERS
from cartwheel.session import scratch_path
from cartwheel.sources import csv_ingest as C
from cartwheel.sources.tables import customer_import_in, customers_in

MASTER_FIELDS = [f.name for f in SHOPPERS.fields if f.name != "customer_id"]


def newest_import_rows(lines: DataFrame) -> DataFrame:
    """Per account, the import row with the latest export time, then line, then file name."""
    typed = C.import_customer_lines(lines).filter(F.col("customer_id").isNotNull())
    order = F.struct("exported_at", "line_no", "source_file")
    best = F.max_by(F.struct(*[F.col(c) for c in MASTER_FIELDS]), order)
    return typed.groupBy("customer_id").agg(best.alias("_row")).select("customer_id", "_row.*")


def customer_master_upsert(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Master rows with every account's newest export applied: new accounts inserted,
    exported accounts replaced whole (NULLs included), the rest unchanged.

    Re-running the merge on its own output with the same exports yields the same rows.
    """
    newest = newest_import_rows(lines).withColumn("_exported", F.lit(True))
    merged = customers.alias("m").join(newest.alias("x"), "customer_id", "full_outer")
    take = F.coalesce(F.col("x._exported"), F.lit(False))
    return merged.select(
        "customer_id", *[F.when(take, F.col(f"x.{c}")).otherwise(F.col(f"m.{c}")).alias(c) for c in MASTER_FIELDS]
    )


def write_customer_master(customers: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Write the merged master to ``path`` (replacing it whole) and read it back."""
    customer_master_upsert(customers, lines).write.mode("overwrite").parquet(path)
    return customers.sparkSession.read.parquet(path)


def _as_text(col: str) -> F.Column:
    dtype = dict((f.name, f.dataType.simpleString()) for f in SHOPPERS.fields)[col]
    if dtype == "date":
        return F.date_format(F.col(col), "yyyy-MM-dd")
    return F.col(col).cast("string")


def customer_change_diff(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """For existing accounts in the newest exports: each master field the export would change."""
    newest = newest_import_rows(lines)
    old = customers.select("customer_id", *[_as_text(c).alias(f"o_{c}") for c in MASTER_FIELDS],
                           *[F.col(c).alias(f"ov_{c}") for c in MASTER_FIELDS])
    new = newest.select("customer_id", *[_as_text(c).alias(f"n_{c}") for c in MASTER_FIELDS],
                        *[F.col(c).alias(f"nv_{c}") for c in MASTER_FIELDS])
    both = old.join(new, "customer_id", "inner")
    changes = F.array(*[
        F.when(
            ~F.col(f"ov_{c}").eqNullSafe(F.col(f"nv_{c}")),
            F.struct(F.lit(c).alias("column_name"), F.col(f"o_{c}").alias("old_value"), F.col(f"n_{c}").alias("new_value")),
        )
        for c in MASTER_FIELDS
    ])
    return (
        both.select("customer_id", F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("d"))
        .select("customer_id", "d.column_name", "d.old_value", "d.new_value")
    )


HISTORY_COLUMNS = ["customer_id", "version", "valid_from", "valid_to", *MASTER_FIELDS]


def customer_history(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version of each account, oldest first, with ``valid_from`` and ``valid_to``.

    The master row comes first and has no start; then one version per export time, its last line.
    A version equal to the one before it is merged into that one, and a value that comes back
    later is a new version. Only the last version has no end. An account holds one row per export
    time at most before its versions are ordered, however often files were delivered.
    """
    values = F.struct(*MASTER_FIELDS)
    typed = C.import_customer_lines(lines).filter(F.col("customer_id").isNotNull())
    exported = typed.groupBy("customer_id", F.col("exported_at").alias("valid_from")).agg(
        F.max_by(values, F.struct("line_no", "source_file")).alias("_values")
    )
    master = customers.select("customer_id", F.lit(None).cast("timestamp").alias("valid_from"), values.alias("_values"))
    in_time = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    before = F.lag("_values").over(in_time)
    versions = master.unionByName(exported).withColumn("_same", before.isNotNull() & before.eqNullSafe(F.col("_values")))
    return (
        versions.filter(~F.col("_same"))
        .select(
            "customer_id", F.row_number().over(in_time).alias("version"), "valid_from",
            F.lead("valid_from").over(in_time).alias("valid_to"), "_values.*",
        )
        .select(*HISTORY_COLUMNS)
    )


def customers_as_of(history: DataFrame, time: str) -> DataFrame:
    """The customer master as it stood at a moment, given as a timestamp text."""
    at = F.lit(time).cast("timestamp")
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    ended = F.coalesce(F.col("valid_to") <= at, F.lit(False))
    return history.filter(started & ~ended).select("customer_id", *MASTER_FIELDS)


def write_customer_history(customers: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Write the history to ``path`` (replacing it whole) and read it back; a rerun over the same
    exports leaves the same table."""
    customer_history(customers, lines).write.mode("overwrite").parquet(path)
    return customers.sparkSession.read.parquet(path)


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables


def run_csv_load_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.round_trip_as_text(customer_import_in(spark, data_dir), scratch_path(spark, "customer_export_csv"))


def run_csv_load_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "customer_export_csv")
    C.write_export_csv(customer_import_in(spark, data_dir), path)
    return C.csv_load_inferred(spark, path)


def run_blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.blank_to_null(customer_import_in(spark, data_dir))


def run_retype_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = C.retype_columns(customer_import_in(spark, data_dir))
    return typed.select("source_file", "line_no", *IMPORT_TEXT_FIELDS, "failed_fields")


def run_blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.blank_profile(customer_import_in(spark, data_dir))


def run_load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.load_reconcile(customer_import_in(spark, data_dir))


def run_customer_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.write_customer_import(customer_import_in(spark, data_dir), scratch_path(spark, "customer_import"))


def run_customer_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_customer_master(
        customers_in(spark, data_dir), customer_import_in(spark, data_dir), scratch_path(spark, "customer_master")
    )


def run_customer_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The history table, written to ``path``, by default a new folder under the checkpoint folder."""
    return write_customer_history(
        customers_in(spark, data_dir), customer_import_in(spark, data_dir), path or scratch_path(spark, "customer_history")
    )


def run_customer_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_change_diff(customers_in(spark, data_dir), customer_import_in(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return


def _blank(x: str) -> str:
    return f"({x} IS NULL OR regexp_full_match({x}, '\\s*'))"


def _id(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '\\s*[0-9]+\\s*') THEN TRY_CAST(regexp_extract({x}, '[0-9]+') AS BIGINT) END"


def _date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '\\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\s*') "
            f"THEN TRY_CAST(regexp_extract({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) END")


def _age(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '\\s*-?[0-9]+(\\.0+)?\\s*') "
            f"THEN TRY_CAST(regexp_extract({x}, '-?[0-9]+') AS INTEGER) END")


def _text(x: str) -> str:
    return f"CASE WHEN {_blank(x)} THEN NULL ELSE {x} END"


_PARSERS = {"customer_id": _id, "signup_date": _date, "age": _age}


def _typed_select() -> str:
    cols = []
    for c in IMPORT_TEXT_FIELDS:
        cols.append(f"{_PARSERS[c](c)} AS {c}" if c in _PARSERS else f"{_text(c)} AS {c}")
    failed = ", ".join(f"CASE WHEN NOT {_blank(c)} AND ({_PARSERS[c](c)}) IS NULL THEN '{c}' END" for c in _PARSERS)
    return ", ".join(cols) + f", list_filter([{failed}], lambda x: x IS NOT NULL) AS failed_fields"


CSV_LOAD_AS_TEXT_SQL = """
SELECT source_file, CAST(line_no AS VARCHAR) AS line_no,
""" + ",\n".join(f"CASE WHEN {c} = '' THEN NULL ELSE {c} END AS {c}" for c in IMPORT_TEXT_FIELDS) + """
FROM shopper_import
"""

BLANK_TO_NULL_SQL = "SELECT source_file, line_no, exported_at, " + ", ".join(
    f"{_text(c)} AS {c}" for c in IMPORT_TEXT_FIELDS
) + " FROM shopper_import"

RETYPE_COLUMNS_SQL = f"SELECT source_file, line_no, {_typed_select()} FROM shopper_import"

BLANK_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE {c} = '') AS empty_count,
       COUNT(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, '\\s*')) AS whitespace_count,
       COUNT(*) FILTER (WHERE {_blank(c)}) AS blank_count, COUNT(*) AS row_count FROM shopper_import"""
    for c in IMPORT_TEXT_FIELDS
)


def _rejected(c: str) -> str:
    return f"({c} IS NOT NULL AND ({_blank(c)} OR ({_PARSERS[c](c)}) IS NULL))"


LOAD_RECONCILE_SQL = f"""
WITH d AS (SELECT source_file, line_no, COUNT(*) AS copies, any_value(customer_id) AS customer_id,
                  any_value(signup_date) AS signup_date, any_value(age) AS age
           FROM shopper_import GROUP BY 1, 2)
SELECT source_file, CAST(SUM(copies) AS BIGINT) AS source_lines, CAST(SUM(copies) - COUNT(*) AS BIGINT) AS duplicate_lines,
       COUNT(*) FILTER (WHERE customer_id = 'customer_id') AS header_lines,
       COUNT(*) FILTER (WHERE customer_id IS DISTINCT FROM 'customer_id') AS loaded_rows,
       COUNT(*) FILTER (WHERE customer_id IS DISTINCT FROM 'customer_id'
                        AND ({_rejected('customer_id')} OR {_rejected('signup_date')} OR {_rejected('age')})) AS strict_rejected_rows
FROM d GROUP BY 1
"""

CUSTOMER_CSV_IMPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM shopper_import WHERE customer_id IS DISTINCT FROM 'customer_id')
SELECT source_file, line_no, exported_at, {_typed_select()} FROM d
"""

_NEWEST_SQL = f"""
SELECT * EXCLUDE (failed_fields) FROM ({CUSTOMER_CSV_IMPORT_SQL}) WHERE customer_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY exported_at DESC, line_no DESC, source_file DESC) = 1
"""

CUSTOMER_MASTER_UPSERT_SQL = f"""
WITH n AS ({_NEWEST_SQL})
SELECT coalesce(n.customer_id, s.customer_id) AS customer_id,
""" + ",\n".join(f"CASE WHEN n.customer_id IS NOT NULL THEN n.{c} ELSE s.{c} END AS {c}" for c in MASTER_FIELDS) + """
FROM shoppers s FULL OUTER JOIN n ON s.customer_id = n.customer_id
"""


def _render(prefix: str, c: str) -> str:
    return f"strftime({prefix}.{c}, '%Y-%m-%d')" if c == "signup_date" else f"CAST({prefix}.{c} AS VARCHAR)"


_SAME_SQL = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in MASTER_FIELDS)

CUSTOMER_HISTORY_SQL = f"""
WITH x AS (SELECT * EXCLUDE (failed_fields) FROM ({CUSTOMER_CSV_IMPORT_SQL}) WHERE customer_id IS NOT NULL
           QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, exported_at ORDER BY line_no DESC, source_file DESC) = 1),
v AS (SELECT customer_id, NULL AS valid_from, {', '.join(MASTER_FIELDS)} FROM shoppers
      UNION ALL SELECT customer_id, exported_at, {', '.join(MASTER_FIELDS)} FROM x),
c AS (SELECT * FROM v
      WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
      QUALIFY ROW_NUMBER() OVER w = 1 OR NOT ({_SAME_SQL}))
SELECT customer_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       {', '.join(MASTER_FIELDS)}
FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
"""

CUSTOMER_CHANGE_DIFF_SQL = f"""
WITH n AS ({_NEWEST_SQL})
""" + "\nUNION ALL\n".join(
    f"""SELECT s.customer_id, '{c}' AS column_name, {_render('s', c)} AS old_value, {_render('n', c)} AS new_value
FROM shoppers s JOIN n ON s.customer_id = n.customer_id WHERE s.{c} IS DISTINCT FROM n.{c}"""
    for c in MASTER_FIELDS
)

del Q
