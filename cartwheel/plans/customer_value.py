"""Who the highest-value customers are, and whether their loyalty tier matches their spend.

Lifetime value sums the order totals of placed (non-cancelled) orders, returns included.
Customers are cut into four equal-count spend tiles by value (ties by id), given a
lifecycle status by days since their last order, and flagged when a top-tile spender sits
on a low loyalty tier. The roll-ups turn this into the re-tiering and win-back lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions import labels as L
from cartwheel.functions import sqltext as Q
from cartwheel.functions.dates import days_until
from cartwheel.functions.numeric import mean_money, percent
from cartwheel.operators import aggregates as A
from cartwheel.operators.ranking import equal_count_tiles, global_position
from cartwheel.session import materialized
from cartwheel.sources.tables import customers_in, orders_in

VALUE_ORDER = [("lifetime_value", True), ("customer_id", False)]

SEGMENT_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "loyalty_tier",
    "state",
    "total_orders",
    "lifetime_value",
    "avg_order_value",
    "last_order_date",
    "days_since_last_order",
    "spend_segment",
    "lifecycle_status",
    "tier_mismatch_flag",
]


def spend_segment_label(tile: Column) -> Column:
    """Name of a spend tile 1 to 4."""
    expr = F.when(tile == 1, L.SPEND_SEGMENTS[0])
    for i, name in enumerate(L.SPEND_SEGMENTS[1:-1], start=2):
        expr = expr.when(tile == i, name)
    return expr.otherwise(L.SPEND_SEGMENTS[-1])


def lifecycle_label(at_risk_days: int = L.AT_RISK_DAYS, churn_days: int = L.CHURN_DAYS) -> Column:
    """First match: no orders, over ``churn_days``, over ``at_risk_days``, otherwise active."""
    days = F.col("days_since_last_order")
    return (
        F.when(F.col("total_orders") == 0, L.NEVER_PURCHASED)
        .when(days > churn_days, L.CHURNED)
        .when(days > at_risk_days, L.AT_RISK)
        .otherwise(L.ACTIVE)
    )


def tier_mismatch_label(low_tiers=L.LOW_TIERS, tile_col: str = "value_quartile") -> Column:
    """'Under-tiered VIP' for a top-tile customer on a low tier; a NULL tier is 'Tier OK'."""
    low = F.coalesce(F.col("loyalty_tier").isin(list(low_tiers)), F.lit(False))
    return F.when((F.col(tile_col) == 1) & low, L.UNDER_TIERED).otherwise(L.TIER_OK)


def value_quartile(customer_values: DataFrame, n: int = 4, rows_per_range: int | None = None) -> DataFrame:
    """Add ``value_quartile``: equal-count tiles by lifetime value descending, then id.

    The per-customer input is written once to the checkpoint folder: the tile passes
    (count, sample, range counts, cut keys) and the labelled output then read that table
    instead of aggregating the orders again for each pass.
    """
    kwargs = {} if rows_per_range is None else {"rows_per_range": rows_per_range}
    values = materialized(customer_values, "customer_values")
    return equal_count_tiles(values, n, VALUE_ORDER, "value_quartile", **kwargs)


def customer_segments(customers: DataFrame, orders: DataFrame, as_of: str = L.AS_OF,
                      at_risk_days: int = L.AT_RISK_DAYS, churn_days: int = L.CHURN_DAYS,
                      low_tiers=L.LOW_TIERS, stats: DataFrame | None = None) -> DataFrame:
    """Every customer column plus order statistics, spend tile and the three labels.

    ``stats`` may carry precomputed per-customer statistics with the columns of
    ``customer_order_stats`` (and any extra ones, which are kept).
    """
    base = A.customer_base(customers, A.customer_order_stats(orders) if stats is None else stats, as_of)
    tiled = value_quartile(base)
    return (
        tiled.withColumn("spend_segment", spend_segment_label(F.col("value_quartile")))
        .withColumn("lifecycle_status", lifecycle_label(at_risk_days, churn_days))
        .withColumn("tier_mismatch_flag", tier_mismatch_label(low_tiers))
    )


def customer_value_segments(customers: DataFrame, orders: DataFrame, as_of: str = L.AS_OF) -> DataFrame:
    """The customer value report, highest lifetime value first."""
    return (
        customer_segments(customers, orders, as_of)
        .select(*SEGMENT_COLUMNS)
        .orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc())
    )


def under_tiered_summary(segments: DataFrame) -> DataFrame:
    """Count and share of under-tiered VIPs among all customers; exactly one row."""
    return segments.agg(
        F.count_if(F.col("tier_mismatch_flag") == L.UNDER_TIERED).alias("under_tiered_count"),
        F.count_if(F.col("spend_segment") == L.SPEND_SEGMENTS[0]).alias("vip_count"),
        F.count(F.lit(1)).alias("customer_count"),
    ).withColumn("under_tiered_pct", percent(F.col("under_tiered_count"), F.col("customer_count")))


def _ranked_list(df: DataFrame, k: int | None) -> DataFrame:
    ranked = global_position(df, VALUE_ORDER, "position")
    return ranked if k is None else ranked.filter(F.col("position") <= k)


def top_under_tiered(segments: DataFrame, k: int | None = None) -> DataFrame:
    """The re-tiering list: under-tiered VIPs by lifetime value, optionally the first ``k``."""
    picked = segments.filter(F.col("tier_mismatch_flag") == L.UNDER_TIERED).select(
        "customer_id", "first_name", "last_name", "loyalty_tier", "total_orders", "lifetime_value"
    )
    return _ranked_list(picked, k)


def winback_list(segments: DataFrame, k: int | None = None) -> DataFrame:
    """Top-tile customers gone quiet (At Risk or Churned), by lifetime value."""
    picked = segments.filter(
        (F.col("spend_segment") == L.SPEND_SEGMENTS[0]) & F.col("lifecycle_status").isin(L.AT_RISK, L.CHURNED)
    ).select("customer_id", "first_name", "last_name", "lifetime_value", "last_order_date",
             "days_since_last_order", "lifecycle_status")
    return _ranked_list(picked, k)


def customer_lifecycle(customers: DataFrame, orders: DataFrame, as_of: str = L.AS_OF) -> DataFrame:
    """Customers with their order statistics and lifecycle status, for reports without spend tiles."""
    base = A.customer_base(customers, A.customer_order_stats(orders), as_of)
    return base.withColumn("lifecycle_status", lifecycle_label())


def lifecycle_distribution(segments: DataFrame) -> DataFrame:
    """Count and share of customers per lifecycle status (at most four rows)."""
    counts = segments.groupBy("lifecycle_status").agg(F.count(F.lit(1)).alias("customer_count"))
    total = F.sum("customer_count").over(Window.partitionBy())
    return counts.withColumn("share_pct", percent(F.col("customer_count"), total))


def tier_spend_crosstab(segments: DataFrame) -> DataFrame:
    """Customers and value per loyalty tier and spend segment."""
    return segments.groupBy("loyalty_tier", "spend_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("lifetime_value").cast("decimal(22,2)").alias("lifetime_value_sum"),
    )


def channel_value_mix(segments: DataFrame) -> DataFrame:
    """Customers, value and mean value per acquisition channel and lifecycle status."""
    return (
        segments.groupBy("marketing_channel", "lifecycle_status")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.sum("lifetime_value").cast("decimal(22,2)").alias("lifetime_value_sum"),
        )
        .withColumn("avg_lifetime_value", mean_money(F.col("lifetime_value_sum"), F.col("customer_count")))
    )


def loyalty_retiering(customers: DataFrame, tiers=L.TIERS, rows_per_range: int | None = None) -> DataFrame:
    """Add ``proposed_tier`` and ``tier_change``: tiers by spend, each higher one as large as today.

    ``customers`` has a ``lifetime_value``. The customers who spent most get the highest tier, as
    many as hold it now, and so on down; all others get the lowest. ``tier_change`` counts the
    tiers moved up (negative: down), NULL for customers without a known tier today.
    """
    kwargs = {} if rows_per_range is None else {"rows_per_range": rows_per_range}
    customers = materialized(customers, "tiered-customers")
    held = dict(customers.filter(F.col("loyalty_tier").isin(*tiers)).groupBy("loyalty_tier").count().collect())
    proposed, last = F.lit(0), 0
    for tier in reversed(tiers[1:]):
        last += held.get(tier, 0)
        proposed += F.when(F.col("_place") <= last, 1).otherwise(0)
    names = F.array(*map(F.lit, tiers))
    placed = global_position(customers, VALUE_ORDER, "_place", **kwargs).withColumn("_tier", proposed)
    now = F.nullif(F.array_position(names, F.col("loyalty_tier")), F.lit(0))
    return placed.select(
        *customers.columns, F.get(names, F.col("_tier")).alias("proposed_tier"), (F.col("_tier") + 1 - now).cast("int").alias("tier_change")
    )


RFM_SCORES = 5
# Recency key for accounts whose placed orders carry no date: older than any real recency.
UNKNOWN_RECENCY = 2**31 - 1


def rfm_scores(orders: DataFrame, as_of: str = L.AS_OF, n: int = RFM_SCORES, rows_per_range: int | None = None) -> DataFrame:
    """Rule-based RFM scores per buying account, the companion of the k-means segments.

    Over placed orders: ``recency_days`` from the last order to ``as_of``, ``total_orders``
    and ``lifetime_value``. Each is cut into ``n`` equal-count tiles with ties broken by
    customer id, and scored 1 (weakest) to ``n`` (strongest): recent, frequent and
    high-value accounts score high; accounts whose placed orders have no date count as the
    least recent. ``rfm_cell`` joins the three scores (for instance ``"545"``) and
    ``rfm_total`` adds them.

    The per-account statistics are written once to the session's checkpoint folder, since
    the three distributed tile passes read them several times; each pass ranges rows by
    sampled split points instead of ordering all accounts in one task.
    """
    kwargs = {} if rows_per_range is None else {"rows_per_range": rows_per_range}
    stats = (
        A.customer_order_stats(orders)
        .filter(F.col("customer_id").isNotNull())
        .select(
            "customer_id",
            days_until(as_of, "last_order_date").alias("recency_days"),
            "total_orders",
            F.coalesce(F.col("lifetime_value"), F.lit(0).cast("decimal(22,2)")).alias("lifetime_value"),
        )
        .withColumn("_recency_key", F.coalesce(F.col("recency_days"), F.lit(UNKNOWN_RECENCY)))
    )
    stats = materialized(stats, "rfm_stats")
    scored = equal_count_tiles(stats, n, [("_recency_key", True), ("customer_id", False)], "r_score", **kwargs)
    scored = equal_count_tiles(scored, n, [("total_orders", False), ("customer_id", False)], "f_score", **kwargs)
    scored = equal_count_tiles(scored, n, [("lifetime_value", False), ("customer_id", False)], "m_score", **kwargs)
    return scored.select(
        "customer_id",
        "recency_days",
        "total_orders",
        "lifetime_value",
        "r_score",
        "f_score",
        "m_score",
        F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]).alias("rfm_cell"),
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).alias("rfm_total"),
    )


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_segments(customers_in(spark, data_dir), orders_in(spark, data_dir))


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id and lifetime value of every customer, without the other columns."""
    customers = customers_in(spark, data_dir).select("customer_id", "loyalty_tier")
    stats = A.customer_order_stats(orders_in(spark, data_dir)).select("customer_id", "lifetime_value")
    return customers.join(stats, "customer_id", "left").withColumn(
        "lifetime_value", F.coalesce(F.col("lifetime_value"), F.lit(0).cast("decimal(22,2)"))
    )


def run_loyalty_retiering(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty_retiering(_values(spark, data_dir).select("customer_id", "loyalty_tier", "lifetime_value"))


def run_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_scores(orders_in(spark, data_dir))


def run_customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.customer_order_stats(orders_in(spark, data_dir)).select(
        "customer_id", "total_orders", "lifetime_value", "avg_order_value", "first_order_date", "last_order_date"
    )


def run_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    base = A.customer_base(customers_in(spark, data_dir), A.customer_order_stats(orders_in(spark, data_dir)))
    return base.select(
        "customer_id", "first_name", "last_name", "loyalty_tier", "state", "total_orders", "lifetime_value",
        "avg_order_value", "last_order_date", "days_since_last_order",
    )


def run_customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_customer_base(spark, data_dir).select("customer_id", "last_order_date", "days_since_last_order")


def run_lifecycle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_customer_base(spark, data_dir)
    return base.select("customer_id", "total_orders", "days_since_last_order", lifecycle_label().alias("lifecycle_status"))


def run_value_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_quartile(_values(spark, data_dir)).select("customer_id", "lifetime_value", "value_quartile")


def run_spend_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    tiled = value_quartile(_values(spark, data_dir))
    return tiled.select("customer_id", "lifetime_value", spend_segment_label(F.col("value_quartile")).alias("spend_segment"))


def run_tier_mismatch_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    tiled = value_quartile(_values(spark, data_dir))
    return tiled.select("customer_id", "loyalty_tier", "value_quartile", tier_mismatch_label().alias("tier_mismatch_flag"))


def run_customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_value_segments(customers_in(spark, data_dir), orders_in(spark, data_dir))


def run_sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    segs = _segments(spark, data_dir).select("customer_id", "lifetime_value", "spend_segment")
    return global_position(segs, VALUE_ORDER, "position").orderBy("position")


def run_under_tiered_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return under_tiered_summary(_segments(spark, data_dir))


def run_top_under_tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_under_tiered(_segments(spark, data_dir))


def run_winback_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return winback_list(_segments(spark, data_dir))


def run_lifecycle_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle_distribution(customer_lifecycle(customers_in(spark, data_dir), orders_in(spark, data_dir)))


def run_tier_spend_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_spend_crosstab(_segments(spark, data_dir))


def run_channel_value_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_value_mix(customer_lifecycle(customers_in(spark, data_dir), orders_in(spark, data_dir)))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return

CUSTOMER_ORDER_STATS_SQL = f"""
SELECT customer_id, COUNT(*) AS total_orders,
       CAST(SUM(total_amount) AS DECIMAL(22,2)) AS lifetime_value,
       {Q.mean_money('SUM(total_amount)', 'COUNT(total_amount)')} AS avg_order_value,
       MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
FROM purchases WHERE {Q.NOT_CANCELLED}
GROUP BY customer_id
"""

CUSTOMER_BASE_SQL = f"""
SELECT c.customer_id, c.first_name, c.last_name, c.loyalty_tier, c.state,
       coalesce(o.total_orders, 0) AS total_orders,
       CAST(coalesce(o.lifetime_value, 0) AS DECIMAL(22,2)) AS lifetime_value,
       o.avg_order_value, o.last_order_date,
       CAST(DATE '{L.AS_OF}' - o.last_order_date AS INTEGER) AS days_since_last_order
FROM shoppers c LEFT JOIN ({CUSTOMER_ORDER_STATS_SQL}) o ON c.customer_id = o.customer_id
"""

CUSTOMER_RECENCY_SQL = f"SELECT customer_id, last_order_date, days_since_last_order FROM ({CUSTOMER_BASE_SQL})"

LIFECYCLE_STATUS_SQL = f"""
SELECT customer_id, total_orders, days_since_last_order,
       CASE WHEN total_orders = 0 THEN 'Never Purchased' WHEN days_since_last_order > 180 THEN 'Churned'
            WHEN days_since_last_order > 90 THEN 'At Risk' ELSE 'Active' END AS lifecycle_status
FROM ({CUSTOMER_BASE_SQL})
"""

_SEGMENTS_SQL = f"""
SELECT b.*, c.marketing_channel,
       CAST(NTILE(4) OVER (ORDER BY b.lifetime_value DESC, b.customer_id) AS INTEGER) AS value_quartile
FROM ({CUSTOMER_BASE_SQL}) b JOIN shoppers c ON b.customer_id = c.customer_id
"""

_LABELLED_SQL = f"""
SELECT *,
  CASE value_quartile WHEN 1 THEN 'Top 25% (VIP)' WHEN 2 THEN 'High Value' WHEN 3 THEN 'Mid Value'
       ELSE 'Low/No Value' END AS spend_segment,
  CASE WHEN total_orders = 0 THEN 'Never Purchased' WHEN days_since_last_order > 180 THEN 'Churned'
       WHEN days_since_last_order > 90 THEN 'At Risk' ELSE 'Active' END AS lifecycle_status,
  CASE WHEN value_quartile = 1 AND loyalty_tier IN ('Bronze', 'Silver') THEN 'Under-tiered VIP'
       ELSE 'Tier OK' END AS tier_mismatch_flag
FROM ({_SEGMENTS_SQL})
"""

VALUE_QUARTILE_SQL = f"SELECT customer_id, lifetime_value, value_quartile FROM ({_LABELLED_SQL})"
SPEND_SEGMENT_SQL = f"SELECT customer_id, lifetime_value, spend_segment FROM ({_LABELLED_SQL})"
TIER_MISMATCH_FLAG_SQL = f"SELECT customer_id, loyalty_tier, value_quartile, tier_mismatch_flag FROM ({_LABELLED_SQL})"

CUSTOMER_VALUE_SEGMENTS_SQL = f"""
SELECT {', '.join(SEGMENT_COLUMNS)} FROM ({_LABELLED_SQL})
ORDER BY lifetime_value DESC, customer_id
"""

SORT_REPORT_SQL = f"""
SELECT customer_id, lifetime_value, spend_segment,
       ROW_NUMBER() OVER (ORDER BY lifetime_value DESC, customer_id) AS position
FROM ({_LABELLED_SQL}) ORDER BY position
"""

UNDER_TIERED_SUMMARY_SQL = f"""
SELECT COUNT(*) FILTER (WHERE tier_mismatch_flag = 'Under-tiered VIP') AS under_tiered_count,
       COUNT(*) FILTER (WHERE spend_segment = 'Top 25% (VIP)') AS vip_count,
       COUNT(*) AS customer_count,
       {Q.pct("COUNT(*) FILTER (WHERE tier_mismatch_flag = 'Under-tiered VIP')", 'COUNT(*)')} AS under_tiered_pct
FROM ({_LABELLED_SQL})
"""

TOP_UNDER_TIERED_SQL = f"""
SELECT customer_id, first_name, last_name, loyalty_tier, total_orders, lifetime_value,
       ROW_NUMBER() OVER (ORDER BY lifetime_value DESC, customer_id) AS position
FROM ({_LABELLED_SQL}) WHERE tier_mismatch_flag = 'Under-tiered VIP'
"""

WINBACK_LIST_SQL = f"""
SELECT customer_id, first_name, last_name, lifetime_value, last_order_date, days_since_last_order,
       lifecycle_status, ROW_NUMBER() OVER (ORDER BY lifetime_value DESC, customer_id) AS position
FROM ({_LABELLED_SQL})
WHERE spend_segment = 'Top 25% (VIP)' AND lifecycle_status IN ('At Risk', 'Churned')
"""

LIFECYCLE_DISTRIBUTION_SQL = f"""
SELECT lifecycle_status, COUNT(*) AS customer_count,
       {Q.pct('COUNT(*)', 'SUM(COUNT(*)) OVER ()')} AS share_pct
FROM ({_LABELLED_SQL}) GROUP BY 1
"""

TIER_SPEND_CROSSTAB_SQL = f"""
SELECT loyalty_tier, spend_segment, COUNT(*) AS customer_count,
       CAST(SUM(lifetime_value) AS DECIMAL(22,2)) AS lifetime_value_sum
FROM ({_LABELLED_SQL}) GROUP BY 1, 2
"""

CHANNEL_VALUE_MIX_SQL = f"""
SELECT marketing_channel, lifecycle_status, COUNT(*) AS customer_count,
       CAST(SUM(lifetime_value) AS DECIMAL(22,2)) AS lifetime_value_sum,
       {Q.mean_money('SUM(lifetime_value)', 'COUNT(*)')} AS avg_lifetime_value
FROM ({_LABELLED_SQL}) GROUP BY 1, 2
"""

RFM_SCORES_SQL = f"""
WITH s AS (
  SELECT customer_id, COUNT(*) AS total_orders, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(22,2)) AS lifetime_value,
         CAST(DATE '{L.AS_OF}' - MAX(order_date) AS INTEGER) AS recency_days
  FROM purchases WHERE {Q.NOT_CANCELLED} AND customer_id IS NOT NULL
  GROUP BY customer_id
), t AS (
  SELECT customer_id, recency_days, total_orders, lifetime_value,
         CAST(NTILE({RFM_SCORES}) OVER (ORDER BY COALESCE(recency_days, {UNKNOWN_RECENCY}) DESC, customer_id) AS INTEGER) AS r_score,
         CAST(NTILE({RFM_SCORES}) OVER (ORDER BY total_orders, customer_id) AS INTEGER) AS f_score,
         CAST(NTILE({RFM_SCORES}) OVER (ORDER BY lifetime_value, customer_id) AS INTEGER) AS m_score
  FROM s
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell,
       r_score + f_score + m_score AS rfm_total
FROM t
"""

LOYALTY_RETIERING_SQL = f"""
WITH ranked AS (
  SELECT customer_id, loyalty_tier, lifetime_value, ROW_NUMBER() OVER (ORDER BY lifetime_value DESC, customer_id) AS place
  FROM ({CUSTOMER_BASE_SQL})
), held AS (
  SELECT COUNT(*) FILTER (WHERE loyalty_tier = 'Platinum') AS p, COUNT(*) FILTER (WHERE loyalty_tier = 'Gold') AS g,
         COUNT(*) FILTER (WHERE loyalty_tier = 'Silver') AS s
  FROM shoppers
), proposed AS (
  SELECT r.*, CASE WHEN place <= p THEN 'Platinum' WHEN place <= p + g THEN 'Gold' WHEN place <= p + g + s THEN 'Silver'
              ELSE 'Bronze' END AS proposed_tier
  FROM ranked r, held
)
SELECT customer_id, loyalty_tier, lifetime_value, proposed_tier,
       CAST(list_position(['Bronze', 'Silver', 'Gold', 'Platinum'], proposed_tier)
            - NULLIF(coalesce(list_position(['Bronze', 'Silver', 'Gold', 'Platinum'], loyalty_tier), 0), 0) AS INTEGER) AS tier_change
FROM proposed
"""
