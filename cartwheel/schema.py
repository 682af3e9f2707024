"""Declared schemas of the shop tables.

Types are declared, never inferred: money is ``decimal(12,2)``, percentages ``decimal(5,2)``,
days are ``date`` and feed times are UTC ``timestamp``.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
PERCENT = DecimalType(5, 2)

SHOPPERS = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("loyalty_tier", StringType()),
        StructField("state", StringType()),
        StructField("marketing_channel", StringType()),
        StructField("signup_date", DateType()),
        StructField("age", IntegerType()),
    ]
)

PURCHASES = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("order_date", DateType()),
        StructField("product_category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", MONEY),
        StructField("discount_percent", PERCENT),
        StructField("subtotal", MONEY),
        StructField("shipping_cost", MONEY),
        StructField("total_amount", MONEY),
        StructField("order_status", StringType()),
        StructField("shipping_method", StringType()),
        StructField("payment_method", StringType()),
        StructField("recorded_at", TimestampType()),
    ]
)

# Raw lines of the daily customer CSV exports: every exported field is text.
SHOPPER_IMPORT = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("exported_at", TimestampType()),
        StructField("customer_id", StringType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("loyalty_tier", StringType()),
        StructField("state", StringType()),
        StructField("marketing_channel", StringType()),
        StructField("signup_date", StringType()),
        StructField("age", StringType()),
    ]
)

STATUS_UPDATES = StructType(
    [
        StructField("update_id", LongType()),
        StructField("order_id", LongType()),
        StructField("order_status", StringType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)

# The exported text fields of a customer line, in file order.
IMPORT_TEXT_FIELDS = [
    "customer_id",
    "first_name",
    "last_name",
    "loyalty_tier",
    "state",
    "marketing_channel",
    "signup_date",
    "age",
]

TABLES = {
    "shoppers": SHOPPERS,
    "purchases": PURCHASES,
    "shopper_import": SHOPPER_IMPORT,
    "status_updates": STATUS_UPDATES,
}
