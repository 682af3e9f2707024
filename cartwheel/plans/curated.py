"""One orders table that all reports can share.

Every order appears once, with the values of its newest delivery, uniform labels and the status it
has today. Deliveries and status changes meet in one aggregation by order, so the feed is shuffled
once, into parts of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartwheel.functions import labels as L
from cartwheel.functions.text import trimmed
from cartwheel.operators.orders import discount_or_zero, shipping_or_unknown
from cartwheel.plans.feed import dealt_by_key
from cartwheel.schema import PURCHASES
from cartwheel.session import scratch_path
from cartwheel.sources.tables import orders_in, status_updates_in

#: Known labels of each text column.
KNOWN_LABELS = {
    "product_category": L.PRODUCT_CATEGORIES,
    "order_status": L.CHANGE_STATUSES,
    "shipping_method": L.SHIPPING_METHODS,
    "payment_method": L.PAYMENT_METHODS,
}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def uniform_label(col: str, known: tuple[str, ...]) -> Column:
    """The text without outer white space, NULL if blank, in the spelling of the known label that
    differs from it in the case of A-Z only; other text stays."""
    text = F.nullif(trimmed(col), F.lit(""))
    spellings = F.create_map(*[F.lit(x) for label in known for x in (label.translate(str.maketrans(_UPPER, _LOWER)), label)])
    return F.coalesce(F.element_at(spellings, F.translate(text, _UPPER, _LOWER)), text)


def curated_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per order of the feed with cleaned columns and its current status.

    Of deliveries recorded at the same time the smallest by its cleaned columns is kept, so input
    order never matters. The latest status change replaces the delivered status unless it was
    dated before the delivery. Changes of orders that the feed never delivered are left out.
    """
    clean = {c: uniform_label(c, known) for c, known in KNOWN_LABELS.items()}
    names = PURCHASES.fieldNames()
    feed = orders.withColumns(clean).withColumns({"discount_percent": discount_or_zero(), "shipping_method": shipping_or_unknown()})
    # smallest first: the latest time, then the columns in turn
    row = F.struct((-F.unix_micros("recorded_at")).alias("_age"), *names)
    changes = updates.select("order_id", "changed_at", "update_id", clean["order_status"].alias("status")).filter("status IS NOT NULL")
    change = F.struct("changed_at", "update_id", "status")
    both = feed.select("order_id", row.alias("row")).unionByName(changes.select("order_id", change.alias("change")), allowMissingColumns=True)
    both = dealt_by_key(both, "order_id", orders.count() + updates.count())
    newest = both.groupBy("order_id").agg(F.min("row").alias("row"), F.max("change").alias("change")).filter("row IS NOT NULL")
    changed = F.col("change.changed_at") >= F.col("row.recorded_at")
    status = F.when(changed, F.col("change.status")).otherwise(F.col("row.order_status"))
    return newest.select(*[(status if c == "order_status" else F.col(f"row.{c}")).alias(c) for c in names])


def write_curated_orders(orders: DataFrame, updates: DataFrame, path: str) -> DataFrame:
    """Write the table to ``path`` as its next version, and read it back.

    Readers keep the version they opened while a new one is written, and nothing is removed.
    """
    spark = orders.sparkSession
    schema = StructType([*PURCHASES.fields, StructField("version", LongType())])
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("version").parquet(path)
    last = spark.read.schema(schema).parquet(path).agg(F.max("version")).first()[0]
    curated_orders(orders, updates).write.mode("append").parquet(f"{path}/version={(last or 0) + 1}")
    return read_curated_orders(spark, path)


def read_curated_orders(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the table at ``path``."""
    schema = StructType([*PURCHASES.fields, StructField("version", LongType())])
    table = spark.read.schema(schema).parquet(path)
    last = table.agg(F.max("version")).first()[0]
    return table.filter(F.col("version") == F.lit(last)).drop("version")


# ---------------------------------------------------------------------------------------
# Job over a folder of tables


def run_curated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_curated_orders(orders_in(spark, data_dir), status_updates_in(spark, data_dir), scratch_path(spark, "curated_orders"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the job returns

# Unicode white space, as a class of the regular expressions of DuckDB
_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _uniform_sql(col: str) -> str:
    text = f"NULLIF(regexp_replace(regexp_replace({col}, '^{_SPACE}', ''), '{_SPACE}$', ''), '')"
    cases = " ".join(f"WHEN '{label.lower()}' THEN '{label}'" for label in KNOWN_LABELS[col])
    return f"(CASE translate({text}, '{_UPPER}', '{_LOWER}') {cases} ELSE {text} END)"


CURATED_ORDERS_SQL = f"""
WITH clean AS (
  SELECT order_id, customer_id, order_date, {_uniform_sql('product_category')} AS product_category, quantity, unit_price,
         CAST(coalesce(discount_percent, 0) AS DECIMAL(5,2)) AS discount_percent, subtotal, shipping_cost, total_amount,
         {_uniform_sql('order_status')} AS order_status, coalesce({_uniform_sql('shipping_method')}, 'Unknown') AS shipping_method,
         {_uniform_sql('payment_method')} AS payment_method, recorded_at
  FROM purchases
), newest AS (
  SELECT * FROM clean QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY recorded_at DESC,
    {', '.join(f'{c} NULLS FIRST' for c in PURCHASES.fieldNames()[1:-1])}) = 1
), changes AS (
  SELECT order_id, {_uniform_sql('order_status')} AS status, changed_at, update_id FROM status_updates
), latest AS (
  SELECT n.order_id, c.status FROM newest n JOIN changes c ON n.order_id = c.order_id
  WHERE c.status IS NOT NULL AND c.changed_at >= n.recorded_at
  QUALIFY ROW_NUMBER() OVER (PARTITION BY n.order_id ORDER BY c.changed_at DESC, c.update_id DESC) = 1
)
SELECT n.* REPLACE (coalesce(l.status, n.order_status) AS order_status)
FROM newest n LEFT JOIN latest l ON n.order_id = l.order_id
"""
