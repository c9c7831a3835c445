"""Cleaned event tables and labelled feature tables.

Each builder is one ``select`` over its input, so Catalyst collapses a chain
of them into a single projection inside the scan's code-generated stage.
``keep`` names extra input columns to carry through, such as a row key that
a later split needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.functions import columns as C


def _price(df: DataFrame):
    if isinstance(df.schema["price"].dataType, T.StringType):
        return C.price_number(F.col("price"))
    return F.col("price").cast("double")


def enrich_events(events: DataFrame, dayparts: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Valid events to the cleaned table.

    Basic: event_time, event_type, product_id, price (double), user_id,
    day_of_week (1 Sunday to 7 Saturday) and is_weekend, all in UTC.
    With ``dayparts`` also hour_of_day, is_morning and is_evening.
    """
    ts = F.col("event_time")
    hour = C.hour_of_day(ts)
    cols = [
        ts.alias("event_time"),
        F.col("event_type"),
        F.col("product_id"),
        _price(events).alias("price"),
        F.col("user_id"),
        C.day_of_week(ts).alias("day_of_week"),
    ]
    if dayparts:
        cols.append(hour.alias("hour_of_day"))
    cols.append(C.is_weekend(ts).alias("is_weekend"))
    if dayparts:
        cols.append(C.is_morning(hour).alias("is_morning"))
        cols.append(C.is_evening(hour).alias("is_evening"))
    cols.extend(F.col(k) for k in keep)
    return events.select(*cols)


def feature_table(enriched: DataFrame, dayparts: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One labelled feature row per cleaned event.

    Basic: user_id, product_id, label, is_weekend, is_weekend_int,
    day_of_week, hour_of_day, price, log_price. With ``dayparts`` the
    morning and evening flags follow hour_of_day; they and the hour are taken
    from the daypart cleaned table. The label is 1 when the row is a purchase.
    """
    have = set(enriched.columns)
    hour = F.col("hour_of_day") if "hour_of_day" in have else C.hour_of_day(F.col("event_time"))
    cols = [
        F.col("user_id"),
        F.col("product_id"),
        C.event_label(F.col("event_type")).alias("label"),
        F.col("is_weekend"),
        C.as_indicator(F.col("is_weekend")).alias("is_weekend_int"),
        F.col("day_of_week"),
        hour.alias("hour_of_day"),
    ]
    if dayparts:
        morning = F.col("is_morning") if "is_morning" in have else C.is_morning(hour)
        evening = F.col("is_evening") if "is_evening" in have else C.is_evening(hour)
        cols += [morning.alias("is_morning"), evening.alias("is_evening")]
    cols += [
        F.col("price").cast("double").alias("price"),
        C.log_price(F.col("price")).alias("log_price"),
    ]
    cols.extend(F.col(k) for k in keep)
    return enriched.select(*cols)
