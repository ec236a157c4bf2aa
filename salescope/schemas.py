"""Declared schemas of the sales feed, its derived records and saved tables.

Schemas are fixed in code and passed to every reader, so a stray file can never
change a column's type by inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The sale event as produced on the topic, in declared field order.  The first
# seven fields are required by the record schema; the rest are optional.
SALE_EVENT = StructType(
    [
        StructField("order_id", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("product_id", StringType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("product_name", StringType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("price", DoubleType(), True),
        StructField("category", StringType(), True),
        StructField("country", StringType(), True),
        StructField("city", StringType(), True),
        StructField("latitude", DoubleType(), True),
        StructField("longitude", DoubleType(), True),
        StructField("card_number", StringType(), True),
        StructField("first_name", StringType(), True),
        StructField("last_name", StringType(), True),
        StructField("email", StringType(), True),
    ]
)

PAYLOAD_COLUMNS = [f.name for f in SALE_EVENT.fields]

# Required fields of the sale event, in the order rejects are checked.
REQUIRED_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "timestamp",
    "product_name",
    "quantity",
    "price",
]

# A message as read from the feed: log position, delivery batch, then payload.
SALES_MESSAGE = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("batch_id", LongType(), False),
    ]
    + SALE_EVENT.fields
)

MESSAGE_COLUMNS = [f.name for f in SALES_MESSAGE.fields]

# First version of the sale event: no category, coordinates, card or person.
LEGACY_SALES_MESSAGE = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("batch_id", LongType(), False),
        StructField("order_id", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("product_id", StringType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("product_name", StringType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("price", DoubleType(), True),
        StructField("country", StringType(), True),
        StructField("city", StringType(), True),
    ]
)

CUSTOMER = StructType(
    [
        StructField("customer_id", StringType(), False),
        StructField("first_name", StringType(), True),
        StructField("last_name", StringType(), True),
        StructField("country", StringType(), True),
        StructField("email", StringType(), True),
        StructField("city", StringType(), True),
    ]
)

CUSTOMER_COLUMNS = [f.name for f in CUSTOMER.fields]

TRANSACTION = StructType(
    [
        StructField("order_id", StringType(), False),
        StructField("customer_id", StringType(), False),
        StructField("product_id", StringType(), False),
        StructField("product_name", StringType(), True),
        StructField("quantity", IntegerType(), False),
        StructField("price", DoubleType(), False),
        StructField("timestamp", LongType(), False),
        StructField("card_masked", StringType(), False),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION.fields]

GEO_POINT = StructType(
    [
        StructField("lat", DoubleType(), True),
        StructField("lon", DoubleType(), True),
    ]
)

COUNTRY_COUNT = StructType(
    [
        StructField("country", StringType(), False),
        StructField("count", LongType(), False),
    ]
)

SPEND_STATE = StructType(
    [
        StructField("customer_id", StringType(), False),
        StructField("email", StringType(), False),
        StructField("total_spend", DoubleType(), False),
        StructField("rewarded", BooleanType(), False),
    ]
)

REWARD = StructType(
    [
        StructField("customer_id", StringType(), False),
        StructField("total_spent", DoubleType(), False),
        StructField("email", StringType(), False),
        StructField("discount_percentage", DoubleType(), False),
        StructField("coupon_code", StringType(), False),
        StructField("timestamp", LongType(), False),
    ]
)

REWARD_COLUMNS = [f.name for f in REWARD.fields]

OUTBOX_COLUMNS = ["customer_id", "sender", "recipient", "subject", "body"]

SEARCH_REQUEST = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("kind", StringType(), False),
        StructField("field", StringType(), True),
        StructField("text", StringType(), True),
        StructField("term_value", StringType(), True),
        StructField("gte", DoubleType(), True),
        StructField("lte", DoubleType(), True),
        StructField("days_back", IntegerType(), True),
        StructField("lat", DoubleType(), True),
        StructField("lon", DoubleType(), True),
        StructField("distance_km", DoubleType(), True),
        StructField("size", IntegerType(), False),
        StructField("now_ts", TimestampType(), False),
    ]
)

# The searchable transaction document, with the place fields kept.
TRANSACTION_DOCUMENT_COLUMNS = [
    "seq",
    "order_id",
    "customer_id",
    "product_name",
    "product_id",
    "quantity",
    "price",
    "timestamp",
    "country",
    "city",
    "location",
]
