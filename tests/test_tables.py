"""Scans: a table with one file that does not match the declared columns is an error."""

import pytest
from pyspark.sql import functions as F

from cartwheel import schema as S
from cartwheel.session import scratch_path
from cartwheel.sources import tables as T

SCANS = {
    "purchases": (T.scan_orders, "order_status", "order_id"),
    "shoppers": (T.scan_customers, "state", "customer_id"),
    "shopper_import": (T.scan_customer_import, "age", "line_no"),
    "status_updates": (T.scan_status_updates, "changed_at", "update_id"),
}


def _table(spark, name, data_dir, change):
    """A table of two files, the second one altered by ``change``."""
    rows = spark.read.schema(S.TABLES[name]).parquet(T.table_path(data_dir, name)).limit(50)
    path = scratch_path(spark, "scan-test")
    rows.coalesce(1).write.parquet(path)
    change(rows).coalesce(1).write.mode("append").parquet(path)
    return path


@pytest.mark.parametrize("name", SCANS)
def test_second_file(spark, odd_dir, name):
    scan, dropped, narrowed = SCANS[name]
    assert scan(spark, _table(spark, name, odd_dir, lambda df: df)).count() == 100
    # columns without a value are not missing columns
    blank = _table(spark, name, odd_dir, lambda df: df.withColumn(dropped, F.lit(None).cast(df.schema[dropped].dataType)))
    assert scan(spark, blank).count() == 100
    with pytest.raises(T.SchemaMismatch, match=f"missing column {dropped}"):
        scan(spark, _table(spark, name, odd_dir, lambda df: df.drop(dropped)))
    with pytest.raises(T.SchemaMismatch):
        scan(spark, _table(spark, name, odd_dir, lambda df: df.withColumn(narrowed, F.col(narrowed).try_cast("int"))))
