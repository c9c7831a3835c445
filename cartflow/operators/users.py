"""Per-user activity and behaviour, and statistics over users.

The per-user tables are one ``groupBy("user_id")`` with partial aggregation:
a crawler holding a tenth of all rows is folded map-side into one partial row
per task before the shuffle, and is counted whole. Activity, behaviour and
the combined profile share that one pass.

Statistics over users weigh each user once. Quartiles are either approximate
(a Greenwald-Khanna sketch merged across tasks) or exact; the exact ones never
gather all values in one task: an approximate pass brackets the wanted rank,
and only the few values inside the bracket are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.functions import columns as C

BEHAVIOR_MEASURES = ("total_events", "weekend_ratio", "purchase_rate", "avg_price")
SUMMARY_STATISTICS = ("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")
QUARTILES = (0.25, 0.5, 0.75)

# Sketch accuracy of approximate quartiles: rank error at most n / accuracy.
APPROX_ACCURACY = 20_000


def _price_number(events: DataFrame):
    if isinstance(events.schema["price"].dataType, T.StringType):
        return C.price_number(F.col("price"))
    return F.col("price").cast("double")


def _weekend(events: DataFrame):
    if "is_weekend" in events.columns:
        return F.col("is_weekend")
    return C.is_weekend(F.col("event_time"))


def user_profile(events: DataFrame) -> DataFrame:
    """One row per user: counts by type, price mean and max, weekend share, purchase share."""
    et = F.col("event_type")
    price = _price_number(events)
    agg = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        C.count_where(et == "view").alias("num_views"),
        C.count_where(et == "cart").alias("num_carts"),
        C.count_where(et == "purchase").alias("num_purchases"),
        F.avg(price).alias("avg_price"),
        F.max(price).alias("max_price"),
        C.count_where(_weekend(events)).alias("_weekend_events"),
    )
    return agg.select(
        "user_id",
        "total_events",
        "num_views",
        "num_carts",
        "num_purchases",
        "avg_price",
        "max_price",
        (F.col("_weekend_events") / F.col("total_events")).alias("weekend_ratio"),
        (F.col("num_purchases") / F.col("total_events")).alias("purchase_rate"),
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Per user: total events, views, carts, purchases, mean and max of non-null prices."""
    return user_profile(events).select(
        "user_id", "total_events", "num_views", "num_carts", "num_purchases", "avg_price", "max_price"
    )


def user_behavior(events: DataFrame) -> DataFrame:
    """Per user: total events, weekend share, purchase share (fractions) and mean price."""
    return user_profile(events).select(
        "user_id", "total_events", "weekend_ratio", "purchase_rate", "avg_price"
    )


def _moment_aggs(measures: Sequence[str]) -> list:
    aggs = []
    for m in measures:
        x = F.col(m).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"{m}|count"),
            F.avg(x).alias(f"{m}|mean"),
            F.stddev_samp(x).alias(f"{m}|stddev"),
            F.min(x).alias(f"{m}|min"),
            F.max(x).alias(f"{m}|max"),
        ]
    return aggs


def _moments(df: DataFrame, measures: Sequence[str]) -> dict[str, dict[str, float | None]]:
    return _unflatten(df.agg(*_moment_aggs(measures)).first().asDict())


def _unflatten(row: dict) -> dict[str, dict[str, float | None]]:
    out: dict[str, dict[str, float | None]] = {}
    for key, value in row.items():
        m, stat = key.split("|")
        out.setdefault(m, {})[stat] = None if value is None or (isinstance(value, float) and math.isnan(value)) else float(value)
    return out


def exact_quantiles(
    df: DataFrame, measures: Sequence[str], probs: Sequence[float], accuracy: int = 10_000
) -> dict[str, list[float | None]]:
    """Exact lower quantiles: the smallest v with at least p*n values <= v.

    A sketch gives, for each measure and p, two values whose ranks enclose
    the wanted rank ceil(p*n); one aggregate checks that and counts the
    values below the lower bound. Only values inside the brackets (about
    4n/accuracy ranks per quantile) are then ranked, all brackets in one
    job, with tied values counted rather than listed. A
    bracket that fails to enclose its rank is widened and retried, until it
    spans all values; the sketch's rank guarantee makes a retry rare.
    """
    ns = df.agg(*[F.count(F.col(m)).alias(m) for m in measures]).first().asDict()
    wanted = {(m, i): max(1, math.ceil(p * ns[m] - 1e-9)) for m in measures if ns[m] for i, p in enumerate(probs)}
    results: dict[str, list[float | None]] = {m: [None] * len(probs) for m in measures}
    margin = 2.0 / accuracy
    while wanted:
        keys = sorted(wanted)
        # One sketch for each measure gives both bounds of all its quantiles.
        ends = {m: [q for i, p in enumerate(probs) if (m, i) in wanted for q in (max(0.0, p - margin), min(1.0, p + margin))] for m, _ in keys}
        sketched = df.agg(*(F.percentile_approx(F.col(m).cast("double"), qs, accuracy).alias(m) for m, qs in ends.items())).first()
        found = {m: iter(sketched[m]) for m in ends}
        bounds = {f"{end}{j}": next(found[m]) for j, (m, _) in enumerate(keys) for end in ("lo", "hi")}
        checks = []
        for j, (m, i) in enumerate(keys):
            x = F.col(m).cast("double")
            checks.append(C.count_where(x < bounds[f"lo{j}"]).alias(f"b{j}"))
            checks.append(C.count_where(x <= bounds[f"hi{j}"]).alias(f"u{j}"))
        counts = df.agg(*checks).first()
        enclosed = []
        for j, key in enumerate(keys):
            if counts[f"b{j}"] < wanted[key] <= counts[f"u{j}"]:
                enclosed.append((j, key))
        if enclosed:
            # One pass tags every value with the brackets that it lies in.
            tags = []
            for j, (m, i) in enclosed:
                x = F.col(m).cast("double")
                tag = F.struct(F.lit(j).alias("q"), x.alias("v"), F.lit(wanted[(m, i)] - counts[f"b{j}"]).cast("long").alias("target"))
                tags.append(F.when(x.between(bounds[f"lo{j}"], bounds[f"hi{j}"]), tag))
            inside = df.select(F.inline(F.array_compact(F.array(*tags))))
            # Tied values collapse to one row with its count before ranking, so
            # a value held by a third of all users is one row, and each bracket
            # has at most as many distinct values as it spans ranks.
            distinct = inside.groupBy("q", "v").agg(F.count(F.lit(1)).alias("c"), F.max("target").alias("target"))
            upto = F.sum("c").over(Window.partitionBy("q").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
            ranked = distinct.select("q", "v", "target", "c", upto.alias("upto"))
            hit = (F.col("upto") - F.col("c") < F.col("target")) & (F.col("upto") >= F.col("target"))
            hits = {row["q"]: row["v"] for row in ranked.where(hit).collect()}
            for j, (m, i) in enclosed:
                results[m][i] = float(hits[j])
                del wanted[(m, i)]
        margin *= 8
    return results


def summarize(
    df: DataFrame,
    measures: Sequence[str] = BEHAVIOR_MEASURES,
    exact: bool = False,
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """count, mean, stddev, min, quartiles and max of each measure, as doubles.

    One row per statistic and one double column per measure. Statistics run
    over non-null values; stddev is the sample one, null below two values.
    """
    spark = df.sparkSession
    if exact:
        base = df.select(*measures).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            moments = _moments(base, measures)
            quart = exact_quantiles(base, measures, QUARTILES)
        finally:
            base.unpersist()
    else:
        # Moments and sketches come from one aggregate, one pass over the input.
        sketches = [
            F.percentile_approx(F.col(m).cast("double"), list(QUARTILES), accuracy).alias(f"{m}|q") for m in measures
        ]
        row = df.agg(*_moment_aggs(measures), *sketches).first().asDict()
        quart = {m: list(row.pop(f"{m}|q") or [None] * len(QUARTILES)) for m in measures}
        moments = _unflatten(row)
    rows = []
    for stat in SUMMARY_STATISTICS:
        values = []
        for m in measures:
            if stat in ("25%", "50%", "75%"):
                v = quart[m][("25%", "50%", "75%").index(stat)]
                values.append(None if v is None else float(v))
            else:
                values.append(moments[m][stat])
        rows.append((stat, *values))
    schema = T.StructType(
        [T.StructField("statistic", T.StringType(), False)]
        + [T.StructField(m, T.DoubleType(), True) for m in measures]
    )
    return _small_frame(spark, rows, schema)


def _small_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def returning_users(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Users of an earlier period, of a later one, those seen in both, and the share returning.

    Rows without a user are not users and are left out. Each side is
    reduced to its distinct users first (partial aggregation
    folds a crawler's rows per task), then one full outer join on user_id
    marks where each user appears; a global count finishes it.
    """
    a = earlier.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("_a", F.lit(True))
    b = later.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("_b", F.lit(True))
    seen = a.join(b, "user_id", "full_outer")
    counts = seen.agg(
        C.count_where(F.col("_a").isNotNull()).alias("earlier_users"),
        C.count_where(F.col("_b").isNotNull()).alias("later_users"),
        C.count_where(F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("returning_users"),
    )
    return counts.select("*", C.safe_percent("returning_users", "earlier_users").alias("returning_rate"))


def repeat_buyers(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Users who purchased in both periods, with their purchase count in each.

    Purchases are counted per user on each side first, so the join on
    user_id meets one row per buyer and side, however active the user.
    """

    def buyers(df: DataFrame, name: str) -> DataFrame:
        counts = df.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
            C.count_where(F.col("event_type") == "purchase").alias(name)
        )
        return counts.where(F.col(name) > 0)

    return buyers(earlier, "earlier_purchases").join(buyers(later, "later_purchases"), "user_id", "inner")
