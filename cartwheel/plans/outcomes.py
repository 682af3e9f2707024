"""Return and cancel rates on current order statuses.

The order feed keeps the status an order had when its row was delivered; returns reported
weeks later arrive only as status changes. Rates computed on feed rows therefore lag. Here
each order is counted once, as its newest delivery, with the latest status change applied,
and the lagging feed rate is kept beside the current one to show how far it trails.

The current row and the current status come from one aggregation keyed by order over the
deliveries and the status changes together, so the feed is shuffled once and an order's
history never leaves its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions import labels as L
from cartwheel.functions import sqltext as Q
from cartwheel.functions.dates import month_start, utc_date
from cartwheel.functions.numeric import percent, sum_money
from cartwheel.operators import aggregates as A
from cartwheel.operators.orders import discount_band, flag
from cartwheel.schema import PURCHASES
from cartwheel.sources.tables import orders_in, status_updates_in

ORDER_COLUMNS = [f.name for f in PURCHASES.fields]


def current_orders(orders: DataFrame, updates: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The newest delivery of every order with ``feed_status`` (its status as delivered)
    and ``order_status`` replaced by the current status.

    ``columns`` names the order columns to carry (all by default). The kept row travels
    through the aggregation as one struct, which Spark does not prune, so callers name only
    what they use and the scan reads only those columns.

    The current status is the latest of the deliveries (timed at ``recorded_at``) and the
    status changes (timed at ``changed_at``); at equal times a change beats a delivery, a
    larger update id beats a smaller one, and of tied deliveries the largest status wins.
    Changes for orders the feed never delivered are dropped, and a change delivered twice
    cannot alter the winner.
    """
    wanted = ORDER_COLUMNS if columns is None else columns
    keep = ["order_id"] + [c for c in ORDER_COLUMNS if c in wanted and c not in ("order_id", "recorded_at", "order_status")]
    keep += ["order_status", "recorded_at"]
    null_cols = {c: F.lit(None).cast(orders.schema[c].dataType) for c in keep}
    feed = orders.select(
        *keep,
        F.col("recorded_at").alias("status_time"),
        F.lit(0).alias("_from_update"),
        F.lit(None).cast("bigint").alias("update_id"),
    )
    changes = updates.filter(F.col("order_status").isNotNull()).select(
        *[F.col(c) if c in ("order_id", "order_status") else null_cols[c].alias(c) for c in keep],
        F.col("changed_at").alias("status_time"),
        F.lit(1).alias("_from_update"),
        "update_id",
    )
    others = [c for c in keep if c not in ("order_id", "recorded_at", "order_status")]
    delivery = F.when(F.col("_from_update") == 0, F.struct("recorded_at", "order_status", *others))
    status_rank = F.struct("status_time", "_from_update", "update_id", "order_status")
    won = (
        feed.unionByName(changes)
        .groupBy("order_id")
        .agg(
            F.max(delivery).alias("row"),
            F.max(status_rank).getField("order_status").alias("current_status"),
            F.min("_from_update").alias("_first_source"),
        )
    )
    return won.filter(F.col("_first_source") == 0).select(
        "order_id",
        *[F.col(f"row.{c}").alias("feed_status" if c == "order_status" else c) for c in keep if c != "order_id"],
        F.col("current_status").alias("order_status"),
    )


def current_status_outcomes(orders: DataFrame, updates: DataFrame, edges=L.DISCOUNT_EDGES) -> DataFrame:
    """Per product category and per discount band, on deduplicated orders with current
    statuses: orders, returned and cancelled orders with their rates, and the return rate
    the feed's own statuses would give.

    ``dimension`` names the breakdown (``product_category`` or ``discount_band``) and
    ``dimension_value`` its value. Both breakdowns come from one grouping-sets aggregation.
    """
    cur = current_orders(orders, updates, ["product_category", "discount_percent"]).select(
        "product_category",
        discount_band(edges).alias("discount_band"),
        flag(F.col("order_status") == L.RETURNED).alias("_ret"),
        flag(F.col("order_status") == L.CANCELLED).alias("_can"),
        flag(F.col("feed_status") == L.RETURNED).alias("_feed_ret"),
    )
    agg = cur.groupingSets([["product_category"], ["discount_band"]], "product_category", "discount_band").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_ret").alias("returned_orders"),
        F.sum("_can").alias("cancelled_orders"),
        F.sum("_feed_ret").alias("feed_returned_orders"),
    )
    by_category = F.col("_gid") == 1
    current_rate = percent(F.col("returned_orders"), F.col("orders"))
    feed_rate = percent(F.col("feed_returned_orders"), F.col("orders"))
    return agg.select(
        F.when(by_category, F.lit("product_category")).otherwise(F.lit("discount_band")).alias("dimension"),
        F.when(by_category, F.col("product_category")).otherwise(F.col("discount_band")).alias("dimension_value"),
        "orders",
        "returned_orders",
        "cancelled_orders",
        current_rate.alias("return_rate_pct"),
        percent(F.col("cancelled_orders"), F.col("orders")).alias("cancel_rate_pct"),
        "feed_returned_orders",
        feed_rate.alias("feed_return_rate_pct"),
        (current_rate - feed_rate).cast("decimal(6,2)").alias("return_rate_lag_pts"),
    )


def category_return_trend(orders: DataFrame) -> DataFrame:
    """Per product category and order month, over every order row as delivered: rows,
    returned and cancelled rows with their rates, and the change in return rate in points
    from the category's previous month with orders, to show whether returns are rising.

    Undated rows form their own month (NULL) and get no change. The change is a window
    over the aggregated category-month table, whose size the calendar bounds.
    """
    monthly = A.outcome_rates(orders.withColumn("order_month", month_start("order_date")), ["product_category", "order_month"])
    dated = F.col("order_month").isNotNull()
    previous = Window.partitionBy("product_category", dated).orderBy("order_month")
    change = F.when(dated, F.col("return_rate_pct") - F.lag("return_rate_pct").over(previous))
    return monthly.select(
        "product_category",
        "order_month",
        "order_count",
        "returned_orders",
        "cancelled_orders",
        "return_rate_pct",
        "cancel_rate_pct",
        change.cast("decimal(6,2)").alias("return_rate_change_pts"),
    )


def return_reserve(orders: DataFrame, updates: DataFrame, as_of: str = L.AS_OF) -> DataFrame:
    """Revenue of each order month that was reversed so far, and that may still be.

    Only what had arrived by the end of ``as_of`` counts. An order is reversed once any row says
    that it was returned or cancelled; its age then is the number of months since it was placed.
    For every age that a month has still ahead, older months tell which share of revenue is reversed
    at that age. The orders are read once; the shares come from a table with a row per month.
    """
    end = F.unix_micros(F.lit(f"{as_of} 00:00:00+00:00").cast("timestamp")) + 86_400_000_000
    reversal = lambda time: F.when(F.col("order_status").isin(L.RETURNED, L.CANCELLED), F.col(time)).alias("reversed_at")
    version = F.struct((-F.unix_micros("recorded_at")).alias("_age"), "order_date", "subtotal")
    feed = orders.filter(F.unix_micros("recorded_at") < end).select("order_id", version.alias("row"), reversal("recorded_at"))
    changes = updates.filter(F.unix_micros("received_at") < end).select("order_id", reversal("received_at")).filter("reversed_at IS NOT NULL")
    known = feed.unionByName(changes, allowMissingColumns=True).groupBy("order_id").agg(F.min("row").alias("row"), F.min("reversed_at").alias("reversed_at"))
    last = F.lit(as_of).cast("date")
    months = lambda later, earlier: F.months_between(month_start(later), month_start(earlier)).cast("int")
    placed = known.select("row.*", utc_date(F.col("reversed_at")).alias("back")).filter(F.col("subtotal").isNotNull() & (F.col("order_date") <= last))
    at = F.when(F.col("back").isNotNull(), F.greatest(months(F.col("back"), F.col("order_date")), F.lit(0)))
    sums = placed.groupBy(months(last, F.col("order_date")).alias("seen"), at.alias("at")).agg(sum_money(F.col("subtotal")).alias("placed"))
    # a month is named by the greatest age it has seen, so months and ages share one table
    none = F.lit(None).cast("decimal(22,2)")
    back = F.when(F.col("at").isNotNull(), F.col("placed")).otherwise(F.lit(0).cast("decimal(22,2)"))
    of_month = F.struct(F.col("seen").alias("age"), "placed", back.alias("reversed"), none.alias("at_age"))
    of_age = F.struct(F.col("at").alias("age"), none.alias("placed"), none.alias("reversed"), F.col("placed").alias("at_age"))
    by_age = sums.select(F.explode(F.array(of_month, of_age)).alias("r")).select("r.*").filter("age IS NOT NULL")
    by_age = by_age.groupBy("age").agg(*[F.sum(c).cast("decimal(22,2)").alias(c) for c in ("placed", "reversed", "at_age")])
    older = Window.orderBy(F.col("age").desc())
    seen = F.sum("placed").over(older.rangeBetween(Window.unboundedPreceding, 0)).cast("double")
    share = F.coalesce(F.try_divide(F.col("at_age").cast("double"), seen), F.lit(0.0))
    ahead = F.coalesce(F.sum("_share").over(older.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return by_age.withColumn("_share", share).withColumn("_ahead", ahead).filter("placed IS NOT NULL").select(
        F.add_months(month_start(last), -F.col("age")).alias("order_month"),
        F.col("placed").alias("placed_revenue"),
        F.col("reversed").alias("reversed_revenue"),
        (F.col("placed").cast("double") * F.col("_ahead")).alias("expected_reversals"),
    )


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables


def run_return_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_reserve(orders_in(spark, data_dir), status_updates_in(spark, data_dir))


def run_current_status_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_status_outcomes(orders_in(spark, data_dir), status_updates_in(spark, data_dir))


def run_category_return_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_return_trend(orders_in(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the job returns

CURRENT_STATUS_OUTCOMES_SQL = f"""
WITH newest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY recorded_at DESC) AS rn FROM purchases
  ) WHERE rn = 1
), candidates AS (
  SELECT order_id, order_status, recorded_at AS t, 0 AS src, CAST(NULL AS BIGINT) AS uid FROM purchases
  UNION ALL
  SELECT order_id, order_status, changed_at, 1, update_id FROM status_updates
  WHERE order_status IS NOT NULL AND order_id IN (SELECT order_id FROM purchases)
), status AS (
  SELECT order_id, order_status FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY t DESC, src DESC, uid DESC NULLS LAST) AS rn
    FROM candidates
  ) WHERE rn = 1
), cur AS (
  SELECT n.product_category, {Q.DISCOUNT_BAND} AS discount_band,
         CASE WHEN s.order_status = 'Returned' THEN 1 ELSE 0 END AS ret,
         CASE WHEN s.order_status = 'Cancelled' THEN 1 ELSE 0 END AS can,
         CASE WHEN n.order_status = 'Returned' THEN 1 ELSE 0 END AS feed_ret
  FROM newest n JOIN status s USING (order_id)
), agg AS (
  SELECT 'product_category' AS dimension, product_category AS dimension_value,
         COUNT(*) AS orders, SUM(ret) AS r, SUM(can) AS c, SUM(feed_ret) AS f FROM cur GROUP BY product_category
  UNION ALL
  SELECT 'discount_band', discount_band, COUNT(*), SUM(ret), SUM(can), SUM(feed_ret) FROM cur GROUP BY discount_band
)
SELECT dimension, dimension_value, orders, r AS returned_orders, c AS cancelled_orders,
       {Q.pct('r', 'orders')} AS return_rate_pct, {Q.pct('c', 'orders')} AS cancel_rate_pct,
       f AS feed_returned_orders, {Q.pct('f', 'orders')} AS feed_return_rate_pct,
       CAST({Q.pct('r', 'orders')} - {Q.pct('f', 'orders')} AS DECIMAL(6,2)) AS return_rate_lag_pts
FROM agg
"""

CATEGORY_RETURN_TREND_SQL = f"""
WITH m AS (
  SELECT product_category, {Q.month('order_date')} AS order_month, COUNT(*) AS order_count,
         COUNT(*) FILTER (WHERE order_status = 'Returned') AS returned_orders,
         COUNT(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders
  FROM purchases GROUP BY 1, 2
), r AS (
  SELECT *, {Q.pct('returned_orders', 'order_count')} AS return_rate_pct,
         {Q.pct('cancelled_orders', 'order_count')} AS cancel_rate_pct
  FROM m
)
SELECT *, CAST(CASE WHEN order_month IS NOT NULL THEN return_rate_pct - LAG(return_rate_pct) OVER (
              PARTITION BY product_category, order_month IS NOT NULL ORDER BY order_month) END AS DECIMAL(6,2))
          AS return_rate_change_pts
FROM r
"""

_AS_OF_END = f"TIMESTAMPTZ '{L.AS_OF} 00:00:00+00' + INTERVAL 1 DAY"

RETURN_RESERVE_SQL = f"""
WITH newest AS (
  SELECT order_id, subtotal, order_date FROM purchases WHERE recorded_at < {_AS_OF_END}
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY recorded_at DESC, order_date NULLS FIRST, subtotal NULLS FIRST) = 1
), reversals AS (
  SELECT order_id, MIN(t) AS t FROM (
    SELECT order_id, recorded_at AS t FROM purchases WHERE recorded_at < {_AS_OF_END} AND order_status IN ('Returned', 'Cancelled')
    UNION ALL
    SELECT order_id, received_at FROM status_updates WHERE received_at < {_AS_OF_END} AND order_status IN ('Returned', 'Cancelled')
  ) GROUP BY 1
), placed AS (
  SELECT {Q.month('n.order_date')} AS m, n.subtotal, r.t IS NOT NULL AS reversed,
         greatest(date_diff('month', n.order_date, CAST(r.t AT TIME ZONE 'UTC' AS DATE)), 0) AS age
  FROM newest n LEFT JOIN reversals r ON n.order_id = r.order_id
  WHERE n.subtotal IS NOT NULL AND n.order_date <= DATE '{L.AS_OF}'
), months AS (
  SELECT m, SUM(subtotal) AS placed, coalesce(SUM(subtotal) FILTER (WHERE reversed), 0) AS back,
         date_diff('month', m, DATE '{L.AS_OF}') AS seen
  FROM placed GROUP BY 1
), shares AS (
  SELECT a.age, coalesce(CAST(a.back AS DOUBLE) / NULLIF(CAST(SUM(m.placed) AS DOUBLE), 0), 0) AS share
  FROM (SELECT age, SUM(subtotal) AS back FROM placed WHERE reversed GROUP BY 1) a JOIN months m ON m.seen >= a.age
  GROUP BY a.age, a.back
)
SELECT m AS order_month, CAST(placed AS DECIMAL(22,2)) AS placed_revenue, CAST(back AS DECIMAL(22,2)) AS reversed_revenue,
       CAST(placed AS DOUBLE) * coalesce((SELECT SUM(share) FROM shares WHERE age > seen), 0) AS expected_reversals
FROM months
"""
