"""What users buy, leave behind and are worth, from valid events.

Events are first folded to one row per user, product and second (or per user,
or category), inside the tasks that read them. What crosses a shuffle is
therefore small even for a key that holds a large share of all events.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions import columns as C
from cartflow.operators.users import exact_quantiles

PAIR = ("user_id", "product_id")
#: Best score of a customer.
SCORES = 5


def _is(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _price() -> Column:
    return C.price_number(F.col("price").cast("string"))


def monthly_sales(events: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue per UTC month and category, with shares and the month before.

    Categories are compared as exact text, null being one of them. A null
    price adds nothing to the revenue. ``revenue_share`` is in percent of the
    month's revenue, 0 when there is none; ``previous_revenue`` is null when the
    category sold nothing in the calendar month before.
    """
    month = F.trunc(C.event_date("event_time"), "month").alias("month")
    sold = events.where(_is("purchase")).select(month, "category_code", "user_id", F.coalesce(_price(), F.lit(0.0)).alias("price"))
    by_buyer = sold.groupBy("month", "category_code", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue"))
    sales = by_buyer.groupBy("month", "category_code").agg(
        F.sum("n").cast("long").alias("purchases"), F.count("user_id").alias("buyers"), F.sum("revenue").alias("revenue")
    )
    whole = F.sum("revenue").over(Window.partitionBy("month"))
    earlier = Window.partitionBy("category_code").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    return sales.select(
        "month",
        "category_code",
        "purchases",
        "buyers",
        "revenue",
        C.safe_percent("revenue", whole).alias("revenue_share"),
        F.when(follows, F.lag("revenue").over(earlier)).alias("previous_revenue"),
    )


def buyer_values(events: DataFrame) -> DataFrame:
    """Per buyer: time of the last purchase, number of purchases and revenue, rounded to cents."""
    return events.where(_is("purchase") & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("event_time").alias("last_purchase_at"),
        F.count(F.lit(1)).alias("purchases"),
        F.round(F.coalesce(F.sum(_price()), F.lit(0.0)), 2).alias("revenue"),
    )


def with_value_scores(buyers: DataFrame) -> DataFrame:
    """``buyers`` with scores from 1 to 5 (best) for recency, frequency and revenue.

    A score is 1 plus the number of fifths of all buyers that lie strictly
    below, so equal values score alike. It follows from four exact quantiles of
    each measure; buyers are never ranked one by one. ``buyers`` is read several
    times and should be a written table.
    """
    measures = {"recency": F.unix_micros("last_purchase_at"), "frequency": F.col("purchases"), "revenue": F.col("revenue")}
    values = buyers.select(*(x.cast("double").alias(name) for name, x in measures.items()))
    fifths = exact_quantiles(values, list(measures), [Fraction(k, SCORES) for k in range(1, SCORES)])
    scores = []
    for name, x in measures.items():
        above = [(x.cast("double") > F.lit(q)).cast("int") for q in fifths[name] if q is not None]
        scores.append(sum(above, F.lit(1)).cast("int").alias(f"{name}_score"))
    return buyers.select("*", *scores)


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products that users put in the cart and did not buy then or later, in any session.

    ``carts`` counts a pair's cart events after its last purchase,
    ``last_cart_at`` is the latest of them and ``price`` the highest price seen
    in that second. A purchase in the same second closes a cart.
    """
    seconds = events.where(_is("cart") | _is("purchase")).groupBy(*PAIR, "event_time").agg(
        C.count_where(_is("cart")).alias("carts"), F.max(F.when(_is("cart"), _price())).alias("price"), F.max(_is("purchase")).alias("bought")
    )
    last_bought = F.max(F.when(F.col("bought"), F.col("event_time"))).over(Window.partitionBy(*PAIR))
    open_ = seconds.withColumn("closed", last_bought).where((F.col("carts") > 0) & (F.col("closed").isNull() | (F.col("event_time") > F.col("closed"))))
    return open_.groupBy(*PAIR).agg(F.sum("carts").alias("carts"), F.max("event_time").alias("last_cart_at"), F.max_by("price", "event_time").alias("price"))


def purchase_journeys(events: DataFrame) -> DataFrame:
    """Each purchase with the buyer's views of the product that led to it.

    A journey holds the views up to the purchase and after the pair's previous
    purchase at an earlier second. ``first_price`` is the highest price seen in
    the journey's first second; ``price_change`` is what the price rose by until the purchase.
    """
    kinds = events.where(_is("view") | _is("purchase")).groupBy(*PAIR, "event_time", _is("purchase").alias("bought"), _price().alias("price")).agg(F.count(F.lit(1)).alias("n"))
    # Rows with as many purchases in their own second or later share a journey; with none they led to no purchase.
    onwards = Window.partitionBy(*PAIR).orderBy(F.desc("event_time"))
    led = kinds.withColumn("journey", F.count_if(F.col("bought")).over(onwards)).where(F.col("journey") > 0)
    within = Window.partitionBy(*PAIR, "journey")
    viewed_at = F.when(~F.col("bought"), F.col("event_time"))
    journeys = led.withColumn("first_viewed_at", F.min(viewed_at).over(within)).select(
        *PAIR,
        F.col("event_time").alias("purchased_at"),
        F.col("price").alias("paid_price"),
        F.sum(F.when(F.col("bought"), 0).otherwise(F.col("n"))).over(within).alias("views"),
        "first_viewed_at",
        F.max(F.when(viewed_at == F.col("first_viewed_at"), F.col("price"))).over(within).alias("first_price"),
        "bought",
        "n",
    )
    paid = journeys.where("bought").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    return paid.drop("bought", "n", "copy").withColumn("price_change", F.col("paid_price") - F.col("first_price"))
