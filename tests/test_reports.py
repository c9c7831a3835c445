"""The exploratory report agrees with the single-purpose jobs it summarises."""

from __future__ import annotations

import pytest

from cartflow.plans import batch_jobs as B

from conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_eda_report_matches_jobs(spark, folder):
    d = data_dir(folder)
    report = {}
    for r in B.eda_report(spark, d).collect():
        report[(r["section"], r["item"], r["metric"])] = r["value"]
    assert report[("total", "all", "events")] == B.count_valid_events(spark, d).first()["events"]
    for r in B.event_type_share(spark, d).collect():
        assert report[("event_type_share", r["event_type"], "count")] == r["count"]
        assert report[("event_type_share", r["event_type"], "percentage")] == pytest.approx(r["percentage"])
    for r in B.day_type_share(spark, d).collect():
        assert report[("day_type_share", r["day_type"], "percentage")] == pytest.approx(r["percentage"])
    for r in B.events_by_day_of_week(spark, d).collect():
        assert report[("day_of_week", str(r["day_of_week"]), "count")] == r["count"]
    f = B.funnel_rates(spark, d).first().asDict()
    for k, v in f.items():
        assert report[("funnel", "all", k)] == pytest.approx(v)
    for u in B.user_activity(spark, d).collect():
        assert report[("user_activity", u["user_id"], "total_events")] == u["total_events"]
    summary = {r["statistic"]: r for r in B.user_behavior_summary(spark, d).collect()}
    for m in ("total_events", "weekend_ratio", "purchase_rate", "avg_price"):
        assert report[("user_behavior_summary", "mean", m)] == pytest.approx(summary["mean"][m])
        assert report[("user_behavior_summary", "max", m)] == pytest.approx(summary["max"][m])
