"""Event layers derived on the fly from a folder of landed tables.

A data folder holds ``shop_events.parquet`` (the raw January export),
``checked_events.parquet`` (December, already validated) and
``event_feed.parquet`` (the February stream as landed). These helpers chain
scan, validation, cleaning and feature building lazily, so a report over
valid events is one scan fused with its projection and partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators.enrichment import enrich_events, feature_table
from cartflow.operators.validation import validate_events
from cartflow.plans.layers import conform_valid
from cartflow.sources.tables import read_raw_export, read_table, table_path

SHOP_EVENTS = "shop_events"
CHECKED_EVENTS = "checked_events"
EVENT_FEED = "event_feed"

KEY = "row_key"


def raw_events(spark: SparkSession, data_dir: str, with_key: bool = False) -> DataFrame:
    """Every row of the raw export, all columns as text."""
    return read_raw_export(spark, table_path(data_dir, SHOP_EVENTS), with_key=with_key)


def valid_events(spark: SparkSession, data_dir: str, with_key: bool = False) -> DataFrame:
    """The valid events of the raw export."""
    return validate_events(raw_events(spark, data_dir, with_key=with_key))


def cleaned_events(
    spark: SparkSession, data_dir: str, dayparts: bool = False, with_key: bool = False
) -> DataFrame:
    """The cleaned table (basic or daypart) of the raw export's valid events."""
    keep = (KEY,) if with_key else ()
    return enrich_events(valid_events(spark, data_dir, with_key), dayparts=dayparts, keep=keep)


def feature_rows(
    spark: SparkSession, data_dir: str, dayparts: bool = False, with_key: bool = True
) -> DataFrame:
    """Labelled feature rows, carrying the raw row key for reproducible splits."""
    keep = (KEY,) if with_key else ()
    cleaned = cleaned_events(spark, data_dir, dayparts=dayparts, with_key=with_key)
    return feature_table(cleaned, dayparts=dayparts, keep=keep)


def merged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked month and the raw export's valid events as one table, repeats kept."""
    checked = read_table(spark, table_path(data_dir, CHECKED_EVENTS))
    return conform_valid(checked).unionByName(conform_valid(valid_events(spark, data_dir)))
