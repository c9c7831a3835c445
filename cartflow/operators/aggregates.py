"""Counts, shares, funnels and rates over event and feature tables.

Every aggregate is a grouped or global ``agg`` with conditional counts, so
Spark combines map-side before the shuffle: a key holding a third of all rows
reaches the exchange as one partial row per task. Shares divide by a total
taken over the already aggregated groups, never over raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions import columns as C
from cartflow.session import ensure_checkpoint_dir


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """Total rows as a one-row table; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, *keys: str | Column, name: str = "count", order: bool = False) -> DataFrame:
    """Rows per combination of ``keys``; groups without rows are absent."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    if order:
        out = out.orderBy(*[k if isinstance(k, Column) else F.col(k) for k in keys])
    return out


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a top-n sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def funnel_counts(events: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Views, carts and purchases, overall or per ``by`` group; counts are never null."""
    et = F.col("event_type")
    aggs = [
        C.count_where(et == "view").alias("num_views"),
        C.count_where(et == "cart").alias("num_carts"),
        C.count_where(et == "purchase").alias("num_purchases"),
    ]
    if by:
        return events.groupBy(*by).agg(*aggs)
    return events.agg(*aggs)


def with_funnel_rates(counts: DataFrame) -> DataFrame:
    """Append the three conversion rates, in percent, 0.0 on a zero denominator.

    Rates compare event totals, so they may exceed 100; they are not clamped.
    """
    return counts.select(
        "*",
        C.safe_percent("num_carts", "num_views").alias("view_to_cart_rate"),
        C.safe_percent("num_purchases", "num_carts").alias("cart_to_purchase_rate"),
        C.safe_percent("num_purchases", "num_views").alias("view_to_purchase_rate"),
    )


def funnel_rates(events: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Funnel counts and conversion rates, overall or per ``by`` group."""
    return with_funnel_rates(funnel_counts(events, by))


def share_by(df: DataFrame, key: str | Column, name: str | None = None) -> DataFrame:
    """``key``, ``count`` and ``percentage`` (0-100) of all rows, largest first, ties by key."""
    k = F.col(key) if isinstance(key, str) else key
    key_name = name or (key if isinstance(key, str) else "key")
    counts = df.groupBy(k.alias(key_name)).agg(F.count(F.lit(1)).alias("count"))
    # The window runs over the grouped counts (a handful of rows), not over events.
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        key_name, "count", (F.col("count") / total * 100.0).alias("percentage")
    ).orderBy(F.col("count").desc(), F.col(key_name).asc())


def purchase_rate_by(features: DataFrame, key: str) -> DataFrame:
    """Mean label (a fraction) and row count per value of ``key``."""
    return features.groupBy(key).agg(
        F.avg(F.col("label").cast("double")).alias("purchase_rate"),
        F.count(F.lit(1)).alias("events"),
    )


def confusion_matrix(
    scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction"
) -> DataFrame:
    """One row per label with ``predicted_0`` and ``predicted_1`` counts, zero-filled.

    Conditional counts instead of a pivot, so no extra job discovers values
    and both columns exist even when a class is never predicted.
    """
    p = F.col(prediction_col)
    return scored.groupBy(F.col(label_col).cast("int").alias("label")).agg(
        C.count_where(p == 0).alias("predicted_0"),
        C.count_where(p == 1).alias("predicted_1"),
    )


def confusion_cells(
    scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction", weight_col: str | None = None
) -> DataFrame:
    """tn, fp, fn and tp in one row, from one global aggregate.

    With ``weight_col`` each row counts as many times as that column says.
    """
    y, p = F.col(label_col), F.col(prediction_col)
    times = F.lit(1) if weight_col is None else F.col(weight_col)
    cell = lambda label, predicted: F.coalesce(F.sum(F.when((y == label) & (p == predicted), times)), F.lit(0)).cast("bigint")
    return scored.agg(cell(0, 0).alias("tn"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(1, 1).alias("tp"))


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Events per UTC clock hour and event type; empty hours are absent."""
    return events.groupBy(
        C.hour_start(F.col("event_time")).alias("hour_start"), F.col("event_type")
    ).agg(F.count(F.lit(1)).alias("events"))


def product_funnel(events: DataFrame) -> DataFrame:
    """Per-product views, carts, purchases and view-to-purchase rate in percent."""
    return funnel_counts(events, ["product_id"]).select(
        "product_id",
        "num_views",
        "num_carts",
        "num_purchases",
        C.safe_percent("num_purchases", "num_views").alias("view_to_purchase_rate"),
    )


def section_counts(cleaned: DataFrame) -> DataFrame:
    """Totals and counts by event type, weekend flag and weekday from one scan.

    Events are first counted per combination of the three, a few dozen rows;
    grouping sets expand only those.
    """
    cells = cleaned.groupBy("event_type", "is_weekend", "day_of_week").agg(F.count(F.lit(1)).alias("n"))
    grouped = cells.groupingSets(
        [[], ["event_type"], ["is_weekend"], ["day_of_week"]],
        "event_type",
        "is_weekend",
        "day_of_week",
    ).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("count"), F.grouping_id().alias("gid"))
    # grouping_id bits, highest first: event_type, is_weekend, day_of_week (1 = absent).
    section = (
        F.when(F.col("gid") == 7, F.lit("total"))
        .when(F.col("gid") == 3, F.lit("event_type"))
        .when(F.col("gid") == 5, F.lit("is_weekend"))
        .otherwise(F.lit("day_of_week"))
    )
    value = (
        F.when(F.col("gid") == 7, F.lit("all"))
        .when(F.col("gid") == 3, F.col("event_type"))
        .when(F.col("gid") == 5, F.lower(F.col("is_weekend").cast("string")))
        .otherwise(F.col("day_of_week").cast("string"))
    )
    return grouped.select(section.alias("section"), value.alias("value"), F.col("count"))


def session_summary(events: DataFrame) -> DataFrame:
    """Per session: its user, event counts by type, first and last event, length and conversion.

    One grouped aggregate on ``user_session``; long crawler sessions fold
    map-side like any other key. Rows without a session are left out.
    """
    et = F.col("event_type")
    ts = F.col("event_time")
    agg = events.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.max("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("events"),
        C.count_where(et == "view").alias("num_views"),
        C.count_where(et == "cart").alias("num_carts"),
        C.count_where(et == "purchase").alias("num_purchases"),
        F.min(ts).alias("first_event"),
        F.max(ts).alias("last_event"),
    )
    return agg.select(
        "user_session",
        "user_id",
        "events",
        "num_views",
        "num_carts",
        "num_purchases",
        "first_event",
        "last_event",
        (C.epoch_seconds(F.col("last_event")) - C.epoch_seconds(F.col("first_event"))).alias("duration_seconds"),
        (F.col("num_purchases") > 0).alias("converted"),
    )


def brand_share(events: DataFrame) -> DataFrame:
    """Per brand (exact text, null as its own group): funnel counts and share of all purchases.

    The counts are checkpointed, so events are read once; the purchase total is
    then summed over brands and read back as a number, without a join and
    without a window that would put every brand in one task.
    """
    ensure_checkpoint_dir(events.sparkSession)
    counts = funnel_counts(events, ["brand"]).select(
        "brand", (F.col("num_views") + F.col("num_carts") + F.col("num_purchases")).alias("events"),
        "num_views", "num_carts", "num_purchases",
    ).checkpoint()
    total = counts.agg(F.coalesce(F.sum("num_purchases"), F.lit(0)).alias("n")).first()["n"]
    return counts.select(
        "*",
        C.safe_percent("num_purchases", "num_views").alias("view_to_purchase_rate"),
        C.safe_percent(F.col("num_purchases"), F.lit(total)).alias("purchase_share"),
    )
