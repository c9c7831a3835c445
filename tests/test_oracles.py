"""Batch jobs against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from cartflow.plans import batch_jobs as B
from cartflow.plans import batch_sql as SQL

from compare import assert_same_rows
from conftest import data_dir, duck

CASES = [
    ("ingest_raw_events", B.ingest_raw_events, SQL.INGEST_RAW_EVENTS, False),
    ("quarantine_invalid_events", B.quarantine_invalid_events, SQL.QUARANTINE_INVALID_EVENTS, False),
    ("validation_rejects_by_reason", B.validation_rejects_by_reason, SQL.VALIDATION_REJECTS_BY_REASON, False),
    ("parse_event_times", B.parse_event_times, SQL.PARSE_EVENT_TIMES, False),
    ("event_type_values", B.event_type_values, SQL.EVENT_TYPE_VALUES, False),
    ("build_cleaned_events", B.build_cleaned_events, SQL.BUILD_CLEANED_EVENTS, False),
    ("build_cleaned_events_daypart", B.build_cleaned_events_daypart, SQL.BUILD_CLEANED_EVENTS_DAYPART, False),
    ("build_ml_table", B.build_ml_table, SQL.BUILD_ML_TABLE, False),
    ("build_ml_table_daypart", B.build_ml_table_daypart, SQL.BUILD_ML_TABLE_DAYPART, False),
    ("refresh_all_layers", B.refresh_all_layers, SQL.REFRESH_ALL_LAYERS, False),
    ("merge_monthly_events", B.merge_monthly_events, SQL.MERGE_MONTHLY_EVENTS, False),
    ("count_valid_events", B.count_valid_events, SQL.COUNT_VALID_EVENTS, False),
    ("events_by_type", B.events_by_type, SQL.EVENTS_BY_TYPE, False),
    ("events_by_weekend", B.events_by_weekend, SQL.EVENTS_BY_WEEKEND, False),
    ("events_by_day_of_week", B.events_by_day_of_week, SQL.EVENTS_BY_DAY_OF_WEEK, True),
    ("event_type_share", B.event_type_share, SQL.EVENT_TYPE_SHARE, True),
    ("day_type_share", B.day_type_share, SQL.DAY_TYPE_SHARE, True),
    ("funnel_counts", B.funnel_counts, SQL.FUNNEL_COUNTS, False),
    ("funnel_rates", B.funnel_rates, SQL.FUNNEL_RATES, False),
    ("funnel_by_day_of_week", B.funnel_by_day_of_week, SQL.FUNNEL_BY_DAY_OF_WEEK, False),
    ("funnel_by_hour", B.funnel_by_hour, SQL.FUNNEL_BY_HOUR, False),
    ("funnel_by_day_type", B.funnel_by_day_type, SQL.FUNNEL_BY_DAY_TYPE, False),
    ("daily_funnel", B.daily_funnel, SQL.DAILY_FUNNEL, False),
    ("hourly_event_counts", B.hourly_event_counts, SQL.HOURLY_EVENT_COUNTS, False),
    ("product_funnel", B.product_funnel, SQL.PRODUCT_FUNNEL, False),
    ("category_funnel", B.category_funnel, SQL.CATEGORY_FUNNEL, False),
    ("session_summary", B.session_summary, SQL.SESSION_SUMMARY, False),
    ("brand_share", B.brand_share, SQL.BRAND_SHARE, False),
    ("inspect_cleaned_events", B.inspect_cleaned_events, SQL.INSPECT_CLEANED_EVENTS, False),
    ("user_activity", B.user_activity, SQL.USER_ACTIVITY, False),
    ("user_behavior", B.user_behavior, SQL.USER_BEHAVIOR, False),
    ("user_profile", B.user_profile, SQL.USER_PROFILE, False),
    ("returning_users", B.returning_users, SQL.RETURNING_USERS, False),
    ("repeat_buyers", B.repeat_buyers, SQL.REPEAT_BUYERS, False),
    ("user_behavior_summary_exact", B.user_behavior_summary_exact, SQL.USER_BEHAVIOR_SUMMARY_EXACT, False),
    ("label_balance", B.label_balance, SQL.LABEL_BALANCE, False),
    ("weekend_label_counts", B.weekend_label_counts, SQL.WEEKEND_LABEL_COUNTS, False),
    ("hour_label_counts", B.hour_label_counts, SQL.HOUR_LABEL_COUNTS, False),
    ("daypart_label_counts", B.daypart_label_counts, SQL.DAYPART_LABEL_COUNTS, False),
    ("purchase_rate_by_weekend", B.purchase_rate_by_weekend, SQL.PURCHASE_RATE_BY_WEEKEND, False),
    ("purchase_rate_by_morning", B.purchase_rate_by_morning, SQL.PURCHASE_RATE_BY_MORNING, False),
    ("purchase_rate_by_evening", B.purchase_rate_by_evening, SQL.PURCHASE_RATE_BY_EVENING, False),
    ("rule_confusion_matrix", B.rule_confusion_matrix, SQL.RULE_CONFUSION_MATRIX, False),
    ("feature_ranges", B.feature_ranges, SQL.FEATURE_RANGES, False),
    ("price_score_auc", B.price_score_auc, SQL.PRICE_SCORE_AUC, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql, ordered):
    d = data_dir(folder)
    got = job(spark, d)
    want, cols = duck(sql, d)
    assert got.columns == cols
    assert_same_rows(got.collect(), want, ordered=ordered, rel=1e-7)
