"""Stream sources, triggers and the batch-partitioned sink shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"


def feed_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = 1) -> DataFrame:
    """A streaming read of the Parquet files landing in ``folder``, oldest first.

    ``files_per_batch`` bounds each micro-batch, which bounds the work of any step that
    must see a whole micro-batch in order.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that had arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def with_batch_column(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty batch-partitioned table at ``path`` unless one is there."""
    spark.createDataFrame([], with_batch_column(schema)).write.mode("ignore").partitionBy(BATCH_COLUMN).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the partition of one micro-batch with ``df``; re-running a batch is harmless."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: StructType, before_batch: int | None = None) -> DataFrame:
    """Rows of a batch-partitioned table, optionally only those of earlier batches."""
    df = spark.read.schema(with_batch_column(schema)).parquet(path)
    if before_batch is not None:
        df = df.filter(F.col(BATCH_COLUMN) < before_batch)
    return df
