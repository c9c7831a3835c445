"""Statistics over users: exact quartiles against a brute-force rank, sketches within bounds."""

from __future__ import annotations

import math
import random

from cartflow.operators.users import exact_quantiles, summarize


def _lower_quantile(values, p):
    v = sorted(x for x in values if x is not None)
    n = len(v)
    return v[max(1, math.ceil(p * n)) - 1] if n else None


def test_exact_quantiles_match_brute_force(spark):
    rnd = random.Random(7)
    # Made-up measures with many ties, long tails and nulls.
    rows = [
        (float(rnd.choice([1, 1, 2, 3, 5, 8, 100])), rnd.random() if rnd.random() > 0.1 else None)
        for _ in range(5000)
    ]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = (0.25, 0.5, 0.75, 0.0001, 1.0)
    got = exact_quantiles(df, ["a", "b"], probs)
    for i, p in enumerate(probs):
        assert got["a"][i] == _lower_quantile([r[0] for r in rows], p)
        assert got["b"][i] == _lower_quantile([r[1] for r in rows], p)


def test_approximate_quartiles_rank_error(spark):
    rnd = random.Random(3)
    values = [rnd.random() for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = {r["statistic"]: r["x"] for r in summarize(df, ["x"]).collect()}
    s = sorted(values)
    n = len(s)
    for p, name in ((0.25, "25%"), (0.5, "50%"), (0.75, "75%")):
        rank = s.index(rows[name]) + 1
        assert abs(rank - math.ceil(p * n)) <= max(1, 0.0001 * n)


def test_summary_of_empty_and_single_user(spark):
    one = spark.createDataFrame([(3.0, 0.5, 0.0, None)], "total_events double, weekend_ratio double, purchase_rate double, avg_price double")
    rows = {r["statistic"]: r for r in summarize(one, exact=True).collect()}
    assert rows["count"]["total_events"] == 1.0 and rows["stddev"]["total_events"] is None
    assert rows["count"]["avg_price"] == 0.0 and rows["50%"]["avg_price"] is None
    assert rows["50%"]["total_events"] == 3.0


def test_returning_users_counts_each_user_once(spark):
    from cartflow.operators.users import returning_users

    # Made-up users: a repeats many times in both periods, b only earlier, c only later;
    # a row without a user is not a user.
    earlier = spark.createDataFrame([("a",)] * 50 + [("b",), (None,)], "user_id string")
    later = spark.createDataFrame([("a",)] * 7 + [("c",), ("c",)], "user_id string")
    row = returning_users(earlier, later).first()
    assert (row["earlier_users"], row["later_users"], row["returning_users"]) == (2, 2, 1)
    assert abs(row["returning_rate"] - 50.0) < 1e-9
