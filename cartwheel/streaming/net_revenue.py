"""Net revenue per category and order month, live from orders and status changes together.

Both feeds become one stream of changes per order. Each micro-batch writes the newest version and
the newest status change that it brought of every order into its own partition. What earlier
batches wrote of these orders tells what they counted for until now, whatever arrived first. That
is taken back and the new value is added: the result table gets only these differences, summed per
category and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from cartwheel.streaming.feeds import BATCH_COLUMN, ensure_table, read_table, write_batch

#: Sums of a micro-batch: orders, orders with a subtotal, and both revenues in cents.
SUMS = ("orders", "priced", "gross_cents", "net_cents")
DIFFERENCES = StructType(
    [StructField("product_category", StringType()), StructField("order_month", DateType()), *(StructField(c, LongType()) for c in SUMS)]
)
#: An order row, so that the smallest is the one kept: the latest, then missing and small values first.
VERSION = StructType([
    StructField("before_now", LongType()), StructField("product_category", StringType()), StructField("order_date", DateType()),
    StructField("cents", LongType()), StructField("order_status", StringType()),
])
#: A status change, so that the largest is the current one.
CHANGE = StructType([StructField("changed_at", LongType()), StructField("update_id", LongType()), StructField("order_status", StringType())])
NEWEST = StructType([StructField("order_id", LongType()), StructField("version", VERSION), StructField("change", CHANGE)])


def changes(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Order rows and status changes in one form: each row has a ``version`` or a ``change``."""
    version = F.struct(
        (-F.unix_micros("recorded_at")).alias("before_now"), "product_category", "order_date",
        (F.col("subtotal") * 100).cast("long").alias("cents"), "order_status",
    )
    change = F.struct(F.unix_micros("changed_at").alias("changed_at"), "update_id", "order_status")
    versions = orders.select("order_id", version.alias("version"), F.lit(None).cast(CHANGE).alias("change"))
    named = updates.filter(F.col("order_status").isNotNull())
    return versions.unionByName(named.select("order_id", F.lit(None).cast(VERSION).alias("version"), change.alias("change")))


def _newest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(F.min("version").alias("version"), F.max("change").alias("change"))


def _counted(version: Column, change: Column) -> Column:
    """What an order counts for; null if it does not count or only status changes have arrived."""
    status = F.when(change["changed_at"] >= -version["before_now"], change["order_status"]).otherwise(version["order_status"])
    returned = (status == "Returned").alias("returned")
    return F.when(status != "Cancelled", F.struct(*(version[c].alias(c) for c in ("product_category", "order_date", "cents")), returned))


def _differences(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """What the orders of ``new`` counted for before (``sign`` -1) and count for now (1), where that changed."""
    same = F.col("order_id").eqNullSafe(F.col("_id"))
    known = _newest(earlier.join(new.select(F.col("order_id").alias("_id")), same, "left_semi"))
    both = new.join(known.select(F.col("order_id").alias("_id"), F.col("version").alias("_version"), F.col("change").alias("_change")), same, "left")
    before = _counted(F.col("_version"), F.col("_change"))
    after = _counted(F.least("version", "_version"), F.greatest("change", "_change"))
    changed = both.select(before.alias("before"), after.alias("after")).filter(~F.col("before").eqNullSafe(F.col("after")))
    signed = F.array(*(F.struct(F.lit(sign).alias("sign"), F.col(c).alias("counted")) for c, sign in (("before", -1), ("after", 1))))
    return changed.select(F.inline(signed)).filter("counted IS NOT NULL").select("sign", "counted.*")


def start_net_revenue(orders: DataFrame, updates: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the table at ``table_path`` up to date with both feeds.

    What has arrived per order is kept beside it, in ``table_path`` with ``_orders`` added. A
    micro-batch that is run again reads only earlier partitions and replaces its own, so a stop
    and restart neither loses nor repeats revenue.
    """
    spark, newest_path = orders.sparkSession, f"{table_path}_orders"
    ensure_table(spark, table_path, DIFFERENCES)
    ensure_table(spark, newest_path, NEWEST)

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(_newest(batch), newest_path, batch_id)
        new = read_table(spark, newest_path, NEWEST).filter(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)
        cents = F.col("cents") * F.col("sign")
        month = F.trunc("order_date", "month").alias("order_month")
        sums = _differences(new, read_table(spark, newest_path, NEWEST, before_batch=batch_id)).groupBy("product_category", month).agg(
            F.sum("sign").alias("orders"),
            F.coalesce(F.sum(F.when(cents.isNotNull(), F.col("sign"))), F.lit(0)).alias("priced"),
            F.coalesce(F.sum(cents), F.lit(0)).alias("gross_cents"),
            F.coalesce(F.sum(F.when(~F.col("returned"), cents)), F.lit(0)).alias("net_cents"),
        )
        write_batch(sums, table_path, batch_id)

    return changes(orders, updates).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def net_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    """Per category and order month: ``order_count``, ``gross_revenue``, and ``net_revenue``
    without returned orders. Cancelled orders and those without a status do not count."""
    totals = read_table(spark, table_path, DIFFERENCES).groupBy("product_category", "order_month").agg(*(F.sum(c).alias(c) for c in SUMS))
    money = lambda cents: F.when(F.col("priced") > 0, (F.col(cents).cast("decimal(22,0)") / 100).cast("decimal(22,2)"))
    return totals.filter("orders > 0").select(
        "product_category", "order_month", F.col("orders").alias("order_count"),
        money("gross_cents").alias("gross_revenue"), money("net_cents").alias("net_revenue"),
    )
