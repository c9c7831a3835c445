"""Declared schemas of every table layer, and the model feature sets.

Layers, in the order the jobs build them:

raw export -> valid events -> cleaned (basic | daypart) -> features (basic | daypart)

The raw export is text in every column. Valid events keep the raw columns
with a parsed ``event_time`` and the price still as text; the partition column
``event_type`` reads back last from a table partitioned by it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the raw monthly export, in header order.
RAW_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

# Valid events as the partitioned table reads back: event_type last.
STORED_VALID_COLUMNS = tuple(c for c in RAW_COLUMNS if c != "event_type") + ("event_type",)

STORED_VALID_SCHEMA = T.StructType(
    [
        T.StructField(c, T.TimestampType() if c == "event_time" else T.StringType(), True)
        for c in STORED_VALID_COLUMNS
    ]
)

FEATURES_BASIC_COLUMNS = (
    "user_id",
    "product_id",
    "label",
    "is_weekend",
    "is_weekend_int",
    "day_of_week",
    "hour_of_day",
    "price",
    "log_price",
)

# Model feature sets; the order fixes positions in the feature vector.
BASIC = ("is_weekend_int", "day_of_week", "hour_of_day", "price", "log_price")
DAYPART = (
    "is_weekend_int",
    "day_of_week",
    "hour_of_day",
    "is_morning",
    "is_evening",
    "price",
    "log_price",
)
HOUR = ("hour_of_day",)

# Records of the event stream as they land from the message log.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_partition", T.IntegerType(), True),
        T.StructField("feed_offset", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

CURVE_SCHEMA = T.StructType(
    [
        T.StructField("data_fraction", T.DoubleType(), False),
        T.StructField("train_rows", T.LongType(), False),
        T.StructField("auc", T.DoubleType(), True),
        T.StructField("time_seconds", T.DoubleType(), False),
    ]
)

BOOSTED_CURVE_SCHEMA = T.StructType(
    list(CURVE_SCHEMA.fields)
    + [T.StructField(c, T.LongType(), False) for c in ("tn", "fp", "fn", "tp")]
)
