"""Streaming current status of every order from the status-change messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from cartwheel.streaming.feeds import ensure_table, read_table, write_batch

STATUS_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_status", StringType()),
        StructField("changed_at", TimestampType()),
        StructField("update_id", LongType()),
    ]
)


def _latest(df: DataFrame) -> DataFrame:
    """Per order, the change with the latest ``changed_at``, ties to the larger update id."""
    rank = F.struct("changed_at", "update_id")
    return df.groupBy("order_id").agg(
        F.max_by(F.struct("order_status", "changed_at", "update_id"), rank).alias("s")
    ).select("order_id", "s.*")


def latest_status(updates: DataFrame) -> DataFrame:
    """Current status per order from status messages (streaming or batch); NULL statuses
    are ignored and an older change never replaces a newer one."""
    return _latest(updates.filter(F.col("order_status").isNotNull()))


def start_current_status(updates: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Maintain the status table. The aggregation state keeps one current row per order;
    each micro-batch upserts the orders it changed into its own partition."""
    spark = updates.sparkSession
    ensure_table(spark, table_path, STATUS_SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*STATUS_SCHEMA.fieldNames()), table_path, batch_id)

    return (
        latest_status(updates)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_status(spark: SparkSession, table_path: str) -> DataFrame:
    """The status table: per order, the newest change upserted by any batch."""
    return _latest(read_table(spark, table_path, STATUS_SCHEMA))
