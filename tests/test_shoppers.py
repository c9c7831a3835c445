"""Jobs about shoppers against their SQL statements, and on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from cartflow.operators import baskets, sales
from cartflow.plans import shopper_jobs as J
from cartflow.plans import shopper_sql as SQL
from compare import assert_same_rows
from conftest import data_dir, duck

JOBS = ("monthly_sales_report", "customer_value_segments", "abandoned_carts", "purchase_journeys", "also_viewed_products")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, folder, name):
    want, columns = duck(getattr(SQL, name.upper()), data_dir(folder))
    got = getattr(J, name)(spark, data_dir(folder))
    assert got.columns == columns
    assert_same_rows(got.collect(), want, rel=1e-7)


def events(spark, rows):
    """Made-up events: (second, type, product, price, user, session)."""
    start = dt.datetime(2025, 1, 31, 23, 59, 50)
    full = [(start + dt.timedelta(seconds=s), t, p, None, price, u, session) for s, t, p, price, u, session in rows]
    return spark.createDataFrame(full, "event_time timestamp, event_type string, product_id string, category_code string, price string, user_id string, user_session string")


def test_chunks_of_a_long_session_give_every_pair_once(spark):
    rows = [(i, "view", f"p{i:03}", "1", "u", "s") for i in range(50)] + [(1, "view", "p001", "1", "v", None)]
    views = baskets.session_views(events(spark, rows))
    got = sorted((r["a"], r["b"]) for r in baskets.viewed_pairs(views, chunk=7).collect())
    assert got == [(f"p{i:03}", f"p{j:03}") for i in range(50) for j in range(i + 1, 50)]
    assert baskets.also_viewed(events(spark, rows), most=3, chunk=7).count() == 150


def test_pairs_are_dealt_over_more_tasks_when_there_are_more(spark):
    rows = events(spark, [(i, "view", f"p{i:02}", "1", u, "s") for i in range(30) for u in "uv"])
    few, many = (baskets.also_viewed(rows, most=4, task_rows=n) for n in (1000, 100))
    assert [t.rdd.getNumPartitions() for t in (few, many)] == [1, 9]  # 870 pairs
    assert sorted(few.collect()) == sorted(many.collect())


def test_a_purchase_closes_carts_of_its_second_and_before(spark):
    rows = [(0, "cart", "a", "2", "u", "s"), (0, "purchase", "a", "2", "u", "t"), (0, "cart", "b", "2", "u", "s"), (0, "cart", "b", " 3 ", "u", "s"), (-5, "purchase", "b", "2", "u", "s"), (5, "view", "b", "9", "u", "s")]
    (got,) = sales.abandoned_carts(events(spark, rows)).collect()
    assert (got["product_id"], got["carts"], got["price"]) == ("b", 2, 3.0)


def test_journeys_split_at_earlier_purchases(spark):
    rows = [(0, "view", "a", "5", "u", "s"), (1, "purchase", "a", "6", "u", "s"), (1, "purchase", "a", "6", "u", "s"), (1, "view", "a", "9", "u", "s"), (2, "view", "a", None, "u", "s"), (3, "purchase", "a", None, "u", "s"), (4, "purchase", "a", "1", "u", "s")]
    got = sorted((r["purchased_at"].second, r["paid_price"], r["views"], r["first_price"], r["price_change"]) for r in sales.purchase_journeys(events(spark, rows)).where("paid_price is not null").collect())
    assert got == [(51, 6.0, 2, 5.0, 1.0), (51, 6.0, 2, 5.0, 1.0), (54, 1.0, 0, None, None)]


def test_journeys_of_odd_rows(spark):
    # Made-up events with null times and ids, repeats, and a price of minus zero.
    rows = [(1, "view", "a", "-0", "u", "s"), (1, "view", "a", None, "u", "s"), (2, "cart", "a", "7", "u", "s"), (3, "purchase", "a", "-0", "u", "s"), (3, "purchase", "a", "2", "u", "s"), (3, "view", "a", "8", "u", "s"), (4, "view", "a", "9", "u", "s")]
    rows += [(1, "view", None, None, None, "s"), (2, "purchase", None, "3", None, "s"), (2, "purchase", None, "3", None, "s"), (5, "view", "b", "1", "u", "s"), (5, "view", "c", "4", "u", None), (6, "purchase", "c", "5", "u", None)]
    untimed = [(0, "view", "a", "5", "u", "s"), (0, "purchase", "a", "6", "u", "s"), (0, "view", "c", "2", "u", "s")]
    both = events(spark, rows).unionByName(events(spark, untimed).withColumn("event_time", F.lit(None).cast("timestamp")))
    second = lambda t: t and (t.second + 10) % 60
    got = [(r["user_id"], r["product_id"], second(r["purchased_at"]), str(r["paid_price"]), r["views"], second(r["first_viewed_at"]), str(r["first_price"]), r["price_change"]) for r in sales.purchase_journeys(both).collect()]
    assert sorted(got, key=repr) == [
        ("u", "a", 3, "0.0", 3, 1, "0.0", 0.0),
        ("u", "a", 3, "2.0", 3, 1, "0.0", 2.0),
        ("u", "a", None, "6.0", 1, None, "None", None),
        ("u", "c", 6, "5.0", 2, 5, "4.0", 1.0),
        (None, None, 2, "3.0", 1, 1, "None", None),
        (None, None, 2, "3.0", 1, 1, "None", None),
    ]


def test_journeys_need_two_shuffles(spark):
    plan = sales.purchase_journeys(events(spark, [(0, "view", "a", "5", "u", "s")]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2  # one to fold equal events, one to bring a pair's events together


def test_frequent_paths_match_brute_force(spark):
    rng = random.Random(4)
    rows = [(rng.randint(0, 9), "view", rng.choice("abcde"), "1", f"u{rng.randint(0, 12)}", f"s{rng.randint(0, 1)}") for _ in range(260)]
    rows += [(1, "view", "a", "1", f"u{i}", None) for i in range(40)] + [(5, "cart", "e", "1", "u1", "s1")]
    sessions = {}
    for second, kind, product, _, user, session in rows:
        if kind == "view" and session:
            sessions.setdefault((user, session), set()).add((second, product))

    def follows(views, path):
        at = -1
        for product in path:
            later = [s for s, p in views if p == product and s > at]
            if not later:
                return False
            at = min(later)
        return True

    want = {}
    for n in range(2, 6):
        for path in itertools.permutations("abcde", n):
            users = {u for (u, _), views in sessions.items() if follows(views, path)}
            if len(users) >= 5:
                want[path] = len(users)
    got = {tuple(r["path"]): r["users"] for r in baskets.frequent_paths(events(spark, rows)).collect()}
    assert got == want and max(map(len, got)) > 2


def test_steps_of_paths_are_numbers(spark, monkeypatch):
    # Made-up sessions: six users view a, b and c one after another.
    kept = {}
    monkeypatch.setattr(baskets, "staged", lambda df, job: kept.setdefault((job, len(kept)), df.persist()))
    rows = [(i, "view", p, "1", f"u{u}", "a-long-session-id") for u in range(6) for i, p in enumerate("abc")]
    assert sorted("".join(r["path"]) for r in baskets.frequent_paths(events(spark, rows)).collect()) == ["ab", "abc", "ac", "bc"]
    steps = [df for (job, _), df in kept.items() if job == "path-steps"]
    assert steps and all({"session": "bigint", "before": "bigint", "next": "bigint"}.items() <= dict(df.dtypes).items() for df in steps)
    for df in kept.values():
        df.unpersist()


def test_no_events(spark):
    none = events(spark, [(0, "view", "a", "1", "u", None)])
    for table in (sales.monthly_sales(none), sales.with_value_scores(sales.buyer_values(none)), sales.abandoned_carts(none), sales.purchase_journeys(none), baskets.also_viewed(none), baskets.frequent_paths(none)):
        assert table.count() == 0
