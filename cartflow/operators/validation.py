"""Validation of raw shop events.

A raw row is valid when its event time parses with a zone, its event type,
product and user are present, the lower-cased type is an accepted one, and
its price is null or a finite number >= 0. Valid rows keep every column, with
``event_time`` parsed and ``event_type`` lower-cased; repeats stay repeated.
Rejected rows carry the first rule they break, so they can be inspected and
replayed. Everything here is a narrow projection or filter: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.functions.columns import (
    EVENT_TYPES,
    event_time_or_parse,
    is_valid_price,
    normalize_event_type,
)

# Rejection reasons in the order the rules are checked.
REASONS = (
    "bad_event_time",
    "missing_event_type",
    "missing_product_id",
    "missing_user_id",
    "bad_event_type",
    "bad_price",
)

VALID_OUTCOME = "valid"


def _time_is_text(df: DataFrame) -> bool:
    return isinstance(df.schema["event_time"].dataType, T.StringType)


def parsed_event_time(df: DataFrame) -> Column:
    """``event_time`` as an instant, parsed only when the column is text."""
    return event_time_or_parse(F.col("event_time"), _time_is_text(df))


def rejection_reason(df: DataFrame, types: Sequence[str] = EVENT_TYPES) -> Column:
    """The first validation rule a row of ``df`` breaks, null when it is valid."""
    ts = parsed_event_time(df)
    etype = F.col("event_type")
    return (
        F.when(ts.isNull(), F.lit(REASONS[0]))
        .when(etype.isNull(), F.lit(REASONS[1]))
        .when(F.col("product_id").isNull(), F.lit(REASONS[2]))
        .when(F.col("user_id").isNull(), F.lit(REASONS[3]))
        .when(~normalize_event_type(etype).isin(*types), F.lit(REASONS[4]))
        .when(~is_valid_price(F.col("price")), F.lit(REASONS[5]))
    )


def validate_events(raw: DataFrame, types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Valid events of ``raw``: parse, drop incomplete, normalise, allow-list, price check.

    Columns keep their names and order; other columns pass through unchanged.
    No de-duplication: there is no event key, and repeats are real rows.
    """
    ts = parsed_event_time(raw)
    etype = normalize_event_type(F.col("event_type"))
    keep = (
        ts.isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.coalesce(etype.isin(*types), F.lit(False))
        & is_valid_price(F.col("price"))
    )
    out = []
    for c in raw.columns:
        if c == "event_time":
            out.append(ts.alias(c))
        elif c == "event_type":
            out.append(etype.alias(c))
        else:
            out.append(F.col(c))
    return raw.where(keep).select(*out)


def quarantine_events(raw: DataFrame, types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Rejected rows of ``raw``, columns unchanged, plus the ``reason`` they fail."""
    reason = rejection_reason(raw, types)
    return raw.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())


def repaired_rows(raw: DataFrame) -> DataFrame:
    """``raw`` with known slips of format mended, each wherever it occurs.

    A time without a zone or in ISO form with 'Z' is taken as UTC, spaces around
    the event type go, and a decimal comma before two digits becomes a point.
    """
    time, price = F.col("event_time"), F.col("price")
    plain = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    iso = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})Z\z"
    mended = {
        "event_time": F.when(time.rlike(plain), F.concat(time, F.lit(" UTC"))).otherwise(F.regexp_replace(time, iso, "$1 $2 UTC")),
        "event_type": F.trim("event_type"),
        "price": F.regexp_replace(price, r"\A( *[0-9]+),([0-9]{2} *)\z", "$1.$2"),
    }
    return raw.withColumns(mended)


def validation_outcome(raw: DataFrame, types: Sequence[str] = EVENT_TYPES) -> Column:
    """'valid', or the first broken rule, for each row of ``raw``."""
    return F.coalesce(rejection_reason(raw, types), F.lit(VALID_OUTCOME))


def outcome_counts(raw: DataFrame, types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Rows per validation outcome; groups are at most seven, so the shuffle is tiny."""
    return (
        raw.select(validation_outcome(raw, types).alias("outcome"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def event_type_values(raw: DataFrame, types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Each raw spelling of the event type with its row count and whether it is accepted."""
    counts = raw.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
    norm = normalize_event_type(F.col("event_type"))
    return counts.select(
        "event_type",
        "rows",
        norm.alias("normalized"),
        F.coalesce(norm.isin(*types), F.lit(False)).alias("accepted"),
    )


def parse_event_times(raw: DataFrame) -> DataFrame:
    """Each raw event time text beside the instant it denotes, or null."""
    return raw.select(
        F.col("event_time").alias("event_time_text"),
        parsed_event_time(raw).alias("event_time"),
    )
