"""Building and refreshing the layer tables.

raw export --ingest--> valid events (partitioned by event_type)
           --clean---> cleaned basic, cleaned daypart
           --label---> features basic, features daypart

Each step reads the table the previous step wrote and replaces its own
table whole, so a rerun, or a rerun after a run stopped part way, leaves the
same tables. Monthly loads go into a table partitioned by event type and
load month; a reload replaces only its own month's partitions.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.operators.aggregates import count_by
from cartflow.operators.enrichment import enrich_events, feature_table
from cartflow.operators.validation import quarantine_events, rejection_reason, repaired_rows, validate_events
from cartflow.schemas import RAW_COLUMNS, STORED_VALID_COLUMNS, STORED_VALID_SCHEMA
from cartflow.sources.tables import read_raw_export, read_table, write_table

log = logging.getLogger(__name__)

PARTITION_COLUMN = "event_type"
LOAD_COLUMN = "load_month"

LAYERS = ("valid_events", "cleaned_basic", "cleaned_daypart", "features_basic", "features_daypart")


def ingest(spark: SparkSession, raw_path: str, out_path: str, fmt: str = "parquet") -> None:
    """Validate the raw export at ``raw_path`` and replace the valid-events table."""
    valid = validate_events(read_raw_export(spark, raw_path, fmt=fmt))
    write_table(valid, out_path, partition_by=[PARTITION_COLUMN])


def quarantine(spark: SparkSession, raw_path: str, out_path: str, fmt: str = "parquet") -> None:
    """Write every rejected raw row, unchanged, with its reason to a quarantine table."""
    write_table(quarantine_events(read_raw_export(spark, raw_path, fmt=fmt)), out_path)


def read_valid_events(spark: SparkSession, path: str) -> DataFrame:
    """The valid-events table in export column order; event_type from the partitions."""
    return read_table(spark, path, STORED_VALID_SCHEMA).select(*RAW_COLUMNS)


def build_cleaned(spark: SparkSession, valid_path: str, out_path: str, dayparts: bool = False) -> None:
    """Replace the cleaned table (basic or daypart) built from the valid-events table."""
    write_table(enrich_events(read_valid_events(spark, valid_path), dayparts=dayparts), out_path)


@dataclass
class FeatureLayerReport:
    """Distributions reported when a feature table is written."""

    label_balance: DataFrame
    weekend_by_label: DataFrame
    hour_or_daypart_by_label: DataFrame


def build_features(
    spark: SparkSession, cleaned_path: str, out_path: str, dayparts: bool = False
) -> FeatureLayerReport:
    """Replace the feature table built from a cleaned table, and report its distributions."""
    write_table(feature_table(read_table(spark, cleaned_path), dayparts=dayparts), out_path)
    written = read_table(spark, out_path)
    third = (
        count_by(written, "is_morning", "is_evening", "label")
        if dayparts
        else count_by(written, "hour_of_day", "label")
    )
    return FeatureLayerReport(
        label_balance=count_by(written, "label"),
        weekend_by_label=count_by(written, "is_weekend", "label"),
        hour_or_daypart_by_label=third,
    )


def log_report(report: FeatureLayerReport) -> None:
    """Log each distribution of a feature-table report (a few rows each)."""
    for name in ("label_balance", "weekend_by_label", "hour_or_daypart_by_label"):
        rows = [r.asDict() for r in getattr(report, name).collect()]
        log.info("%s: %s", name, rows)


def layer_paths(root: str) -> dict[str, str]:
    """Where each layer table lives under ``root``."""
    return {name: f"{root.rstrip('/')}/{name}" for name in LAYERS}


def refresh_layers(spark: SparkSession, raw_path: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Rebuild all five layers from the raw export, in dependency order.

    Returns ``layer`` and ``rows`` of each written table. Every step replaces
    its table whole, so reruns never double rows.
    """
    paths = layer_paths(root)
    ingest(spark, raw_path, paths["valid_events"], fmt=fmt)
    build_cleaned(spark, paths["valid_events"], paths["cleaned_basic"], dayparts=False)
    build_cleaned(spark, paths["valid_events"], paths["cleaned_daypart"], dayparts=True)
    log_report(build_features(spark, paths["cleaned_basic"], paths["features_basic"], dayparts=False))
    log_report(build_features(spark, paths["cleaned_daypart"], paths["features_daypart"], dayparts=True))
    schemas = {"valid_events": STORED_VALID_SCHEMA}  # a partitioned table without rows has no files
    counts = [(name, read_table(spark, paths[name], schemas.get(name)).count()) for name in LAYERS]
    return spark.createDataFrame(counts, "layer string, rows bigint")


def conform_valid(df: DataFrame) -> DataFrame:
    """Valid events in the stored column order (event_type last), price as text."""
    cols = []
    for c in STORED_VALID_COLUMNS:
        x = F.col(c)
        cols.append((x.cast("timestamp") if c == "event_time" else x.cast("string")).alias(c))
    return df.select(*cols)


def load_month(valid: DataFrame, table_path: str, month: str) -> None:
    """Write one month of valid events into the monthly table, replacing only that month.

    Each month has a folder of its own, partitioned by event type. A reload
    replaces that folder whole, event types without new rows included, and
    leaves every other month's files untouched.
    """
    month_path = f"{table_path.rstrip('/')}/{LOAD_COLUMN}={month}"
    write_table(conform_valid(valid), month_path, partition_by=[PARTITION_COLUMN])


def replay_quarantine(spark: SparkSession, quarantine_path: str, table_path: str, remaining_path: str, load: str) -> None:
    """Add quarantined rows that pass once repaired to the monthly table, and list the others.

    The added rows are a load of their own. It and the list of remaining rows
    are replaced whole, so a rerun adds no row twice; the quarantine itself stays as it is.
    """
    held = read_table(spark, quarantine_path)
    original = F.struct(*held.columns).alias("original")
    mended = repaired_rows(held.select(*RAW_COLUMNS, original))
    load_month(validate_events(mended), table_path, load)
    write_table(mended.where(rejection_reason(mended).isNotNull()).select("original.*"), remaining_path)


def read_monthly(spark: SparkSession, table_path: str) -> DataFrame:
    """All loaded months as one multiset of valid events, stored column order."""
    return read_table(spark, table_path, T.StructType([*STORED_VALID_SCHEMA, T.StructField(LOAD_COLUMN, T.StringType())])).select(*STORED_VALID_COLUMNS)


def load_raw_month(spark: SparkSession, raw_path: str, table_path: str, month: str, fmt: str = "parquet") -> None:
    """Validate a raw monthly export and load it as ``month``."""
    load_month(validate_events(read_raw_export(spark, raw_path, fmt=fmt)), table_path, month)
