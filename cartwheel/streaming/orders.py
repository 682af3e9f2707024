"""Streaming jobs over the order feed.

* daily revenue per category, kept current as rows arrive, late rows included;
* first-arrival dedup, passing each order once however late its re-deliveries come;
* quarantine of rows too late for the daily reports;
* incremental load of the newest version of every order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from cartwheel.operators.orders import exclude_cancelled
from cartwheel.operators.ranking import ROWS_PER_RANGE, last_step_before, max_before
from cartwheel.plans.feed import latest_per_key
from cartwheel.schema import PURCHASES
from cartwheel.streaming.feeds import BATCH_COLUMN, ensure_table, read_table, write_batch

ORDER_COLUMNS = [f.name for f in PURCHASES.fields]
ALLOWED_LATENESS_DAYS = 7


# ---------------------------------------------------------------------------------------
# Daily revenue per category


def daily_category_revenue(feed: DataFrame) -> DataFrame:
    """Placed order rows and gross revenue per order day and category (every delivery counts)."""
    return exclude_cancelled(feed).groupBy("order_date", "product_category").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("subtotal").alias("gross_revenue"),
    )


def start_daily_category_revenue(feed: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the revenue table current. There is no watermark, so no row is ever too late;
    the state holds one row per day and category. Each micro-batch replaces the table with
    the complete result, so a re-run batch rewrites the same table."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    return (
        daily_category_revenue(feed)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------------------------------
# First-arrival dedup


def start_first_arrival_dedup(feed: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Emit each order once, as its first-arriving row.

    The ids in the partitions that earlier micro-batches wrote are the orders seen so far; no other
    column of them is read again. A batch that is run again sees the same earlier partitions and
    replaces its own, so it passes on the same orders.
    """
    spark = feed.sparkSession
    ensure_table(spark, table_path, PURCHASES)
    others = [c for c in ORDER_COLUMNS if c not in ("order_id", "recorded_at")]

    def emit(batch: DataFrame, batch_id: int) -> None:
        seen = read_table(spark, table_path, PURCHASES, before_batch=batch_id).select(F.col("order_id").alias("_seen"))
        new = batch.join(seen, F.col("order_id").eqNullSafe(F.col("_seen")), "left_anti")
        first = new.groupBy("order_id").agg(F.min(F.struct("recorded_at", *others)).alias("_row"))
        write_batch(first.select("order_id", "_row.*").select(*ORDER_COLUMNS), table_path, batch_id)

    return feed.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def first_arrivals(spark: SparkSession, table_path: str) -> DataFrame:
    """The deduplicated feed written by :func:`start_first_arrival_dedup`."""
    return read_table(spark, table_path, PURCHASES).drop(BATCH_COLUMN)


# ---------------------------------------------------------------------------------------
# Late-row quarantine

QUARANTINE_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_date", DateType()),
        StructField("recorded_at", TimestampType()),
        StructField("watermark_date", DateType()),
    ]
)
# What a batch leaves for later ones: the latest arrival so far in microseconds, the latest order
# date up to and including that moment, and the latest order date of rows recorded before it.
PROGRESS_SCHEMA = StructType(
    [
        StructField("last_arrival", LongType()),
        StructField("max_order_date", DateType()),
        StructField("max_date_before_last", DateType()),
    ]
)


def order_days(batch: DataFrame) -> DataFrame:
    """Per order date of ``batch``, in microseconds, when it first and last arrived."""
    at = F.unix_micros("recorded_at")
    return batch.groupBy("order_date").agg(F.min(at).alias("first_arrival"), F.max(at).alias("last_arrival"))


def mark_late_rows(
    batch: DataFrame,
    carried: Row | None,
    lateness_days: int = ALLOWED_LATENESS_DAYS,
    rows_per_range: int = ROWS_PER_RANGE,
    days: DataFrame | None = None,
) -> DataFrame:
    """Add ``watermark_date`` and ``is_late`` to the rows of one micro-batch.

    A row's watermark is the latest order date among rows recorded strictly earlier (in
    earlier batches, summarised by ``carried``, or earlier in this batch), less
    ``lateness_days``. Rows recorded at the moment at which the earlier batches ended do not
    count each other. A row without an order date, or dated before its watermark, is late.

    The latest date only changes where a new latest date first arrives. So only the table of
    order dates (``days``, by default ``order_days(batch)``) is ranked, which the calendar
    bounds, and the rows of the batch are neither shuffled nor sorted.
    """
    arrived = (order_days(batch) if days is None else days).filter("order_date IS NOT NULL AND first_arrival IS NOT NULL")
    ranked = max_before(arrived, "first_arrival", "order_date", "_prior", rows_per_range)
    rises = ranked.filter("_prior IS NULL OR order_date > _prior").groupBy("first_arrival").agg(F.max("order_date"))
    with_arrival = batch.withColumn("_arrival", F.unix_micros(F.col("recorded_at")))
    dated = last_step_before(with_arrival, "_arrival", sorted(map(tuple, rises.collect())), "_prior", "date")
    prior = F.col("_prior")
    if carried is not None:
        later = F.col("_arrival") > F.lit(carried.last_arrival)
        before = F.when(later, F.lit(carried.max_order_date).cast("date"))
        prior = F.greatest(prior, before.otherwise(F.lit(carried.max_date_before_last).cast("date")))
    marked = dated.withColumn("watermark_date", F.date_sub(prior, lateness_days)).drop("_arrival", "_prior")
    late = F.col("order_date").isNull() | F.coalesce(F.col("order_date") < F.col("watermark_date"), F.lit(False))
    return marked.withColumn("is_late", late)


def _progress(days: DataFrame, carried: Row | None) -> tuple:
    """The progress row after a batch with these ``order_days``, in the order of ``PROGRESS_SCHEMA``."""
    last = days.agg(F.max("last_arrival")).first()[0]
    if carried is not None:
        last = max(last or carried.last_arrival, carried.last_arrival)
    earlier_date = F.when(F.col("first_arrival") < F.lit(last), F.col("order_date"))
    newest, before = days.agg(F.max("order_date"), F.max(earlier_date)).first()
    dates, earlier = [newest], [before]
    if carried is not None:
        dates.append(carried.max_order_date)
        earlier.append(carried.max_order_date if carried.last_arrival < last else carried.max_date_before_last)
    return last, *(max((d for d in ds if d is not None), default=None) for ds in (dates, earlier))


def start_late_order_quarantine(
    feed: DataFrame, out_dir: str, checkpoint: str, lateness_days: int = ALLOWED_LATENESS_DAYS
) -> StreamingQuery:
    """Split the feed into on-time rows (written onward) and late rows (quarantined).

    The latest order dates seen so far are carried between micro-batches in a one-row-per-
    batch progress table, so a restart resumes with the same split.
    """
    spark = feed.sparkSession
    onward_path, late_path, progress_path = f"{out_dir}/onward", f"{out_dir}/quarantine", f"{out_dir}/_progress"
    ensure_table(spark, progress_path, PROGRESS_SCHEMA)

    def split(batch: DataFrame, batch_id: int) -> None:
        earlier = read_table(spark, progress_path, PROGRESS_SCHEMA, before_batch=batch_id)
        carried = earlier.filter("last_arrival IS NOT NULL").orderBy(F.col(BATCH_COLUMN).desc()).first()
        days = order_days(batch).persist()
        marked = mark_late_rows(batch, carried, lateness_days, days=days)
        write_batch(marked.filter("is_late").select(*QUARANTINE_SCHEMA.fieldNames()), late_path, batch_id)
        write_batch(marked.filter("NOT is_late").select(*ORDER_COLUMNS), onward_path, batch_id)
        write_batch(spark.createDataFrame([_progress(days, carried)], PROGRESS_SCHEMA), progress_path, batch_id)
        days.unpersist()

    return feed.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def quarantined_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Late rows written by :func:`start_late_order_quarantine`."""
    return read_table(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).drop(BATCH_COLUMN)


def on_time_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, f"{out_dir}/onward", PURCHASES).drop(BATCH_COLUMN)


# ---------------------------------------------------------------------------------------
# Incremental load of the newest version of every order


def start_incremental_order_load(feed: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Upsert each micro-batch into the orders table by ``order_id``.

    A batch writes the newest version of each of its orders into its own partition; the
    table is read as the newest version per order across partitions (merge on read), so
    batch sizes, stops and restarts do not change it.
    """
    spark = feed.sparkSession
    ensure_table(spark, table_path, PURCHASES)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_per_key(batch, "order_id", "recorded_at", ORDER_COLUMNS), table_path, batch_id)

    return feed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per order: its newest version in the incrementally loaded table."""
    return latest_per_key(read_table(spark, table_path, PURCHASES), "order_id", "recorded_at", ORDER_COLUMNS)


def compact_orders(spark: SparkSession, table_path: str, out_path: str) -> DataFrame:
    """Write the current orders as a plain table (replacing ``out_path``) and read it back."""
    current_orders(spark, table_path).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
