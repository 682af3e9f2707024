"""Scans of the shop tables with declared schemas.

Each scan checks the column types of every file against the declared ones before reading, so
a table with a file whose columns do not match is an error rather than a silent cast. Reads are
plain Parquet scans: Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from cartwheel import schema as S


class SchemaMismatch(ValueError):
    """A table's stored columns differ from its declared schema."""


def _check(found: StructType, declared: StructType, path: str) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        got = stored.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(f"{field.name} is {got.simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


# Per type, a value below or above all real ones, as a SQL literal. It stands in for a column
# that a file does not have.
ABSENT = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "string": "'\U0010ffff'",
    "date": "DATE'0001-01-01'",
    "timestamp": "TIMESTAMP'0001-01-01 00:00:00'",
}


def _absent(kind: DataType) -> str:
    if isinstance(kind, DecimalType):
        return f"-{'9' * (kind.precision - kind.scale)}.{'9' * kind.scale}BD"
    return ABSENT[kind.simpleString()]


def _check_every_file(spark: SparkSession, path: str, declared: StructType) -> None:
    """Raise unless every file has all declared columns with their types.

    Both steps are Spark jobs over the file footers. Merging the schemas finds types that
    differ. For missing columns, the table is read with a default that no stored value has,
    and filtered for it: row statistics rule out all files that have the columns.
    """
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Py4JJavaError as e:
        raise SchemaMismatch(f"{path}: files differ in their column types") from e
    _check(merged, declared, path)
    marks = {f.name: _absent(f.dataType) for f in declared.fields}
    marked = StructType([StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": marks[f.name]}) for f in declared.fields])
    lacks = {name: F.col(name) == F.expr(mark) for name, mark in marks.items()}
    any_lacks = F.lit(False)
    for lack in lacks.values():
        any_lacks = any_lacks | lack
    found = (
        spark.read.schema(marked).parquet(path).filter(any_lacks)
        .agg(*[F.min(F.when(lack, F.col("_metadata.file_path"))).alias(name) for name, lack in lacks.items()])
        .first()
    )
    problems = [f"missing column {name} in {file}" for name, file in found.asDict().items() if file]
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


#: Sets of files that have passed the check, by application, path and file names.
_CHECKED: set[tuple] = set()


def read_declared(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read a Parquet table with a declared schema after checking that of its files.

    The same files are checked once per application.
    """
    table = spark.read.schema(declared).parquet(path)
    files = (spark.sparkContext.applicationId, path, hash(frozenset(table.inputFiles())))
    if files not in _CHECKED:
        _check_every_file(spark, path, declared)
        _CHECKED.add(files)
    return table


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_orders(spark: SparkSession, path: str) -> DataFrame:
    """The order feed, every delivered row, with its declared types."""
    return read_declared(spark, path, S.PURCHASES)


def scan_customers(spark: SparkSession, path: str) -> DataFrame:
    """The customer master with its declared types."""
    return read_declared(spark, path, S.SHOPPERS)


def scan_customer_import(spark: SparkSession, path: str) -> DataFrame:
    """Raw customer export lines; every exported field is text."""
    return read_declared(spark, path, S.SHOPPER_IMPORT)


def scan_status_updates(spark: SparkSession, path: str) -> DataFrame:
    """Order status change messages."""
    return read_declared(spark, path, S.STATUS_UPDATES)


def orders_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_orders(spark, table_path(data_dir, "purchases"))


def customers_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_customers(spark, table_path(data_dir, "shoppers"))


def customer_import_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_customer_import(spark, table_path(data_dir, "shopper_import"))


def status_updates_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_status_updates(spark, table_path(data_dir, "status_updates"))
