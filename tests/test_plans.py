"""Physical plans keep their scale properties: narrow scans and no single-task exchanges."""

import re

from cartwheel.operators.aggregates import customer_order_stats
from cartwheel.operators.ranking import global_position
from cartwheel.plans import customer_value, outcomes, retention
from cartwheel.sources.tables import orders_in
from cartwheel.streaming.orders import mark_late_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_columns(df, table: str) -> list[set[str]]:
    """Columns read by each scan of ``table``, from the formatted plan's scan details."""
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    found = []
    for block in re.split(r"\n\(\d+\) ", text):
        if block.startswith("Scan parquet") and f"{table}.parquet" in block:
            schema = re.search(r"ReadSchema: struct<(.*)>", block).group(1)
            found.append(set(re.findall(r"(?:^|,)(\w+):", schema)))
    return found


def test_current_status_outcomes_reads_only_used_order_columns(spark, small_dir):
    scans = _read_columns(outcomes.run_current_status_outcomes(spark, small_dir), "purchases")
    assert scans == [{"order_id", "product_category", "discount_percent", "order_status", "recorded_at"}]


def test_customer_scale_rankings_avoid_single_partition(spark, small_dir):
    """Rankings over customers or orders never gather every row into one task.

    Positions and running maxima are windows per range, whatever the size of the input.
    """
    orders = orders_in(spark, small_dir)
    values = customer_order_stats(orders)
    for df in (
        customer_value.run_customer_value_segments(spark, small_dir),
        retention.run_order_sequence(spark, small_dir),
        global_position(values, customer_value.VALUE_ORDER, "position", rows_per_range=50),
        mark_late_rows(orders, None, rows_per_range=50),
    ):
        assert "SinglePartition" not in _plan(df)
