"""Batch jobs over a data folder, one function per job: ``job(spark, data_dir)``.

Report jobs derive valid, cleaned or feature rows lazily from the raw export
(see ``cartflow.plans.inputs``) and aggregate them in the same stage. Layer
jobs write their tables into a fresh run folder under the cluster's shared
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions import columns as C
from cartflow.operators import aggregates as A
from cartflow.operators import users as U
from cartflow.operators import validation as V
from cartflow.operators.metrics import exact_auc
from cartflow.operators.sampling import (
    LEARNING_FRACTIONS,
    sample_rows,
    split_column,
    split_sizes as keyed_split_sizes,
)
from cartflow.operators.vectors import feature_ranges as ranges_of
from cartflow.operators.vectors import model_inputs, scale_features
from cartflow.plans import layers as L
from cartflow.plans.inputs import (
    CHECKED_EVENTS,
    KEY,
    SHOP_EVENTS,
    cleaned_events,
    feature_rows,
    raw_events,
    valid_events,
)
from cartflow.plans.reports import eda_report as build_eda_report
from cartflow.schemas import BASIC, FEATURES_BASIC_COLUMNS, RAW_COLUMNS
from cartflow.session import run_dir
from cartflow.sources.tables import read_table, table_path

# Months that the landed exports cover, used as their load labels.
EXPORT_MONTHS = {CHECKED_EVENTS: "2024-12", SHOP_EVENTS: "2025-01"}


# ---------------------------------------------------------------- layers


def ingest_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw export and write the valid-events table partitioned by event type."""
    out = run_dir(spark, "ingest") + "/valid_events"
    L.ingest(spark, table_path(data_dir, SHOP_EVENTS), out)
    return L.read_valid_events(spark, out)


def quarantine_invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected raw row with the first rule it breaks to a quarantine table."""
    out = run_dir(spark, "quarantine") + "/rejected_events"
    L.quarantine(spark, table_path(data_dir, SHOP_EVENTS), out)
    return read_table(spark, out).select(*RAW_COLUMNS, "reason")


def validation_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per validation outcome: 'valid' or the first broken rule."""
    return V.outcome_counts(raw_events(spark, data_dir))


def _ingested(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    root = run_dir(spark, job)
    valid = root + "/valid_events"
    L.ingest(spark, table_path(data_dir, SHOP_EVENTS), valid)
    return root, valid


def build_cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-events table to the basic cleaned table, written and read back."""
    root, valid = _ingested(spark, data_dir, "cleaned-basic")
    L.build_cleaned(spark, valid, root + "/cleaned_basic", dayparts=False)
    return read_table(spark, root + "/cleaned_basic")


def build_cleaned_events_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-events table to the daypart cleaned table, written and read back."""
    root, valid = _ingested(spark, data_dir, "cleaned-daypart")
    L.build_cleaned(spark, valid, root + "/cleaned_daypart", dayparts=True)
    return read_table(spark, root + "/cleaned_daypart")


def build_ml_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic cleaned table to the basic feature table, with its label reports logged."""
    root, valid = _ingested(spark, data_dir, "features-basic")
    L.build_cleaned(spark, valid, root + "/cleaned_basic", dayparts=False)
    L.log_report(L.build_features(spark, root + "/cleaned_basic", root + "/features_basic", dayparts=False))
    return read_table(spark, root + "/features_basic")


def build_ml_table_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daypart cleaned table to the daypart feature table, with its label reports logged."""
    root, valid = _ingested(spark, data_dir, "features-daypart")
    L.build_cleaned(spark, valid, root + "/cleaned_daypart", dayparts=True)
    L.log_report(L.build_features(spark, root + "/cleaned_daypart", root + "/features_daypart", dayparts=True))
    return read_table(spark, root + "/features_daypart")


def refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five layers from the raw export and report each table's rows."""
    return L.refresh_layers(spark, table_path(data_dir, SHOP_EVENTS), run_dir(spark, "layers"))


def merge_monthly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the checked December month, then the validated January export, into one table."""
    table = run_dir(spark, "monthly") + "/valid_events"
    checked = read_table(spark, table_path(data_dir, CHECKED_EVENTS))
    L.load_month(checked, table, EXPORT_MONTHS[CHECKED_EVENTS])
    L.load_raw_month(spark, table_path(data_dir, SHOP_EVENTS), table, EXPORT_MONTHS[SHOP_EVENTS])
    return L.read_monthly(spark, table)


def replay_quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined rows whose only fault is their format and add them to the valid events."""
    root = run_dir(spark, "replay")
    L.quarantine(spark, table_path(data_dir, SHOP_EVENTS), root + "/rejected_events")
    L.load_raw_month(spark, table_path(data_dir, SHOP_EVENTS), root + "/valid_events", EXPORT_MONTHS[SHOP_EVENTS])
    load = EXPORT_MONTHS[SHOP_EVENTS] + "-replayed"
    L.replay_quarantine(spark, root + "/rejected_events", root + "/valid_events", root + "/remaining_events", load)
    return L.read_valid_events(spark, f"{root}/valid_events/{L.LOAD_COLUMN}={load}")


# ---------------------------------------------------------------- raw checks


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw event time text with the instant it denotes, or null."""
    return V.parse_event_times(raw_events(spark, data_dir))


def event_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw spelling of the event type, its rows and whether it is accepted."""
    return V.event_type_values(raw_events(spark, data_dir))


# ---------------------------------------------------------------- event reports


def count_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of valid events."""
    return A.row_count(valid_events(spark, data_dir), name="events")


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events per event type."""
    return A.count_by(valid_events(spark, data_dir), "event_type")


def events_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events on weekend days against weekdays."""
    return A.count_by(cleaned_events(spark, data_dir), "is_weekend")


def events_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events per UTC weekday, Sunday (1) first."""
    return A.count_by(cleaned_events(spark, data_dir), "day_of_week", order=True)


def event_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of each event type, largest first."""
    return A.share_by(valid_events(spark, data_dir), "event_type")


def day_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of weekend against weekday events, largest first."""
    return A.share_by(cleaned_events(spark, data_dir), C.day_type(F.col("is_weekend")), name="day_type")


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts and purchases among valid events."""
    return A.funnel_counts(valid_events(spark, data_dir))


def funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts and conversion rates in percent."""
    return A.funnel_rates(valid_events(spark, data_dir))


def funnel_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts and rates per UTC weekday."""
    return A.funnel_rates(cleaned_events(spark, data_dir), by=["day_of_week"])


def funnel_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts and rates per UTC hour of day."""
    return A.funnel_rates(cleaned_events(spark, data_dir, dayparts=True), by=["hour_of_day"])


def funnel_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts and rates on weekend against weekday."""
    cleaned = cleaned_events(spark, data_dir)
    return A.funnel_rates(cleaned, by=[C.day_type(F.col("is_weekend")).alias("day_type")])


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts and rates per UTC calendar date."""
    events = valid_events(spark, data_dir)
    return A.funnel_rates(events, by=[C.event_date(F.col("event_time")).alias("event_date")])


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events per UTC clock hour and event type."""
    return A.hourly_event_counts(valid_events(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product views, carts, purchases and view-to-purchase rate."""
    return A.product_funnel(valid_events(spark, data_dir))


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts and rates per category path; events without one form a null group."""
    return A.funnel_rates(valid_events(spark, data_dir), by=["category_code"])


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-brand funnel counts, view-to-purchase rate and share of all purchases."""
    return A.brand_share(valid_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session counts by type, first and last event, length and whether it converted."""
    return A.session_summary(valid_events(spark, data_dir))


def approx_distinct_users_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per event type (HyperLogLog++, 1% relative error)."""
    return valid_events(spark, data_dir).groupBy("event_type").agg(
        F.approx_count_distinct("user_id", rsd=0.01).alias("users")
    )


def inspect_cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and counts by type, weekend flag and weekday of the cleaned table."""
    return A.section_counts(cleaned_events(spark, data_dir))


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 cleaned events in time order, for inspection."""
    cleaned = cleaned_events(spark, data_dir)
    return A.preview(cleaned, 20, order_by=["event_time", "user_id", "product_id", "event_type", "price"])


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory report over cleaned events, in long form."""
    return build_eda_report(cleaned_events(spark, data_dir))


# ---------------------------------------------------------------- users


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user counts by type and mean and max price."""
    return U.user_activity(valid_events(spark, data_dir))


def user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user event count, weekend share, purchase share and mean price."""
    return U.user_behavior(cleaned_events(spark, data_dir))


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity and behaviour in one row."""
    return U.user_profile(cleaned_events(spark, data_dir))


def returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the checked earlier month, of the raw export's valid events, and those in both."""
    earlier = read_table(spark, table_path(data_dir, CHECKED_EVENTS))
    return U.returning_users(earlier, valid_events(spark, data_dir))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who purchased in both the checked earlier month and the raw export, with both counts."""
    earlier = read_table(spark, table_path(data_dir, CHECKED_EVENTS))
    return U.repeat_buyers(earlier, valid_events(spark, data_dir))


def user_behavior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics over users' behaviour, approximate quartiles."""
    return U.summarize(U.user_behavior(cleaned_events(spark, data_dir)))


def user_behavior_summary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics over users' behaviour, exact quartiles."""
    return U.summarize(U.user_behavior(cleaned_events(spark, data_dir)), exact=True)


# ---------------------------------------------------------------- feature tables


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label value in the basic feature table."""
    return A.count_by(feature_rows(spark, data_dir, with_key=False), "label")


def weekend_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend flag against label."""
    return A.count_by(feature_rows(spark, data_dir, with_key=False), "is_weekend", "label")


def hour_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day against label, all hours."""
    return A.count_by(feature_rows(spark, data_dir, with_key=False), "hour_of_day", "label")


def daypart_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning and evening flags against label."""
    rows = feature_rows(spark, data_dir, dayparts=True, with_key=False)
    return A.count_by(rows, "is_morning", "is_evening", "label")


def purchase_rate_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rate and events on weekend against weekday."""
    return A.purchase_rate_by(feature_rows(spark, data_dir, dayparts=True, with_key=False), "is_weekend")


def purchase_rate_by_morning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rate and events for morning hours against the rest."""
    return A.purchase_rate_by(feature_rows(spark, data_dir, dayparts=True, with_key=False), "is_morning")


def purchase_rate_by_evening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rate and events for evening hours against the rest."""
    return A.purchase_rate_by(feature_rows(spark, data_dir, dayparts=True, with_key=False), "is_evening")


def rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the rule 'every evening event is a purchase'."""
    rows = feature_rows(spark, data_dir, dayparts=True, with_key=False)
    return A.confusion_matrix(rows.withColumn("prediction", F.col("is_evening")))


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each basic feature, null price as 0.0."""
    rows = model_inputs(feature_rows(spark, data_dir, with_key=False), BASIC)
    return ranges_of(rows, BASIC)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic features packed and min-max scaled with bounds from all rows."""
    rows = model_inputs(feature_rows(spark, data_dir, with_key=False), BASIC)
    return scale_features(rows, rows, BASIC, as_array=True).select("label", "features")


def price_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of price (null as 0.0) as a purchase score over all rows."""
    rows = model_inputs(feature_rows(spark, data_dir, with_key=False), ["price"])
    return exact_auc(rows, "price")


# ---------------------------------------------------------------- sampling


def sample_rows_job(spark: SparkSession, data_dir: str, fraction: float = 0.25) -> DataFrame:
    """A keyed Bernoulli sample of the basic feature rows (seed 13)."""
    rows = feature_rows(spark, data_dir)
    return sample_rows(rows, fraction, key=KEY).select(*FEATURES_BASIC_COLUMNS)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every basic feature row tagged 'train' (70%) or 'test', keyed and reproducible."""
    rows = feature_rows(spark, data_dir)
    return rows.select(split_column(KEY).alias("split"), *FEATURES_BASIC_COLUMNS)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test counts per learning-curve fraction, in one scan."""
    return keyed_split_sizes(feature_rows(spark, data_dir), LEARNING_FRACTIONS, key=KEY)
