"""The exploratory report over cleaned events, in long form.

Rows are (section, item, metric, value). Totals, type and day-type shares,
weekday counts and the funnel all come from one grouping-sets aggregate over
the cleaned events, at most a dozen rows. The per-user table is one more
pass; it is written once, and the users' activity and the behaviour summary are
read from it. The report itself is a few hundred numbers,
assembled into a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.operators.aggregates import section_counts
from cartflow.operators.users import BEHAVIOR_MEASURES, summarize, user_profile
from cartflow.sources.tables import read_inferred_csv, staged

REPORT_DDL = "section string, item string, metric string, value double"
ACTIVITY_MEASURES = ("total_events", "num_views", "num_carts", "num_purchases", "avg_price", "max_price")


def _percent(num: float, den: float) -> float:
    return num / den * 100.0 if den > 0 else 0.0


def _num(v) -> float | None:
    return None if v is None else float(v)


def eda_report(cleaned: DataFrame) -> DataFrame:
    """Totals, shares, weekday counts, funnel, a user summary and every user's activity."""
    spark = cleaned.sparkSession
    counts = section_counts(cleaned).collect()
    by = {}
    for r in counts:
        by.setdefault(r["section"], {})[r["value"]] = r["count"]
    total = by.get("total", {}).get("all", 0)
    rows = [("total", "all", "events", float(total))]
    types = by.get("event_type", {})
    for value, n in sorted(types.items(), key=lambda kv: (-kv[1], kv[0])):
        rows += [("event_type_share", value, "count", float(n)), ("event_type_share", value, "percentage", _percent(n, total))]
    days = {("Weekend" if k == "true" else "Weekday"): n for k, n in by.get("is_weekend", {}).items()}
    for value, n in sorted(days.items(), key=lambda kv: (-kv[1], kv[0])):
        rows += [("day_type_share", value, "count", float(n)), ("day_type_share", value, "percentage", _percent(n, total))]
    for value, n in sorted(by.get("day_of_week", {}).items(), key=lambda kv: int(kv[0])):
        rows.append(("day_of_week", value, "count", float(n)))
    views, carts, purchases = (types.get(t, 0) for t in ("view", "cart", "purchase"))
    rows += [
        ("funnel", "all", "num_views", float(views)),
        ("funnel", "all", "num_carts", float(carts)),
        ("funnel", "all", "num_purchases", float(purchases)),
        ("funnel", "all", "view_to_cart_rate", _percent(carts, views)),
        ("funnel", "all", "cart_to_purchase_rate", _percent(purchases, carts)),
        ("funnel", "all", "view_to_purchase_rate", _percent(purchases, views)),
    ]

    users = staged(user_profile(cleaned), "user-profiles")
    summary = summarize(users.select(*BEHAVIOR_MEASURES)).collect()
    for r in summary:
        rows += [("user_behavior_summary", r["statistic"], m, _num(r[m])) for m in BEHAVIOR_MEASURES]
    measures = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ACTIVITY_MEASURES))
    activity = users.select(F.lit("user_activity").alias("section"), F.col("user_id").alias("item"), F.inline(measures))
    return spark.createDataFrame(rows, REPORT_DDL).unionByName(activity)


def csv_overview(spark, path: str, n: int = 5) -> DataFrame:
    """Smoke check of a headed CSV read with inferred types, in long form.

    Rows are (section, name, value): one 'column' row per column with its
    inferred type, one 'rows' row with the row count, and the first ``n``
    rows as read, as JSON.
    """
    df = read_inferred_csv(spark, path)
    schema_rows = [("column", f.name, f.dataType.simpleString()) for f in df.schema.fields]
    head = df.limit(n).select(F.to_json(F.struct(*df.columns)).alias("value"))
    head = head.select(F.lit("row").alias("section"), F.lit("").alias("name"), "value")
    count = df.agg(F.count(F.lit(1)).cast("string").alias("value")).select(
        F.lit("rows").alias("section"), F.lit("count").alias("name"), "value"
    )
    columns = spark.createDataFrame(schema_rows, "section string, name string, value string")
    return columns.unionByName(count).unionByName(head)
