"""Which users buy next month, learned from how they behaved the month before."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions import columns as C
from cartflow.operators import models as M
from cartflow.operators.metrics import roc_auc
from cartflow.operators.sampling import split_column

log = logging.getLogger(__name__)

BEHAVIOUR = ("events", "carts", "purchases", "days", "sessions", "mean_price", "weekend_share", "evening_share", "last_day")


def in_month(month: dt.date) -> Column:
    """True for events of the UTC month that starts on ``month``."""
    return F.trunc(C.event_date("event_time"), "month") == F.lit(month)


def month_after(month: dt.date) -> dt.date:
    return (month + dt.timedelta(days=31)).replace(day=1)


def monthly_behaviour(events: DataFrame, month: dt.date) -> DataFrame:
    """One row per user with an event in ``month``: ``BEHAVIOUR``, counts on a logarithmic scale.

    Users' events are folded in the tasks that read them, so a crawler costs no more than others.
    """
    day = F.dayofmonth(C.event_date("event_time"))
    share = lambda condition: F.avg(condition.cast("int"))
    rows = events.where(in_month(month) & F.col("user_id").isNotNull())
    found = rows.groupBy("user_id").agg(
        F.log1p(F.count(F.lit(1))).alias("events"),
        F.log1p(C.count_where(F.col("event_type") == "cart")).alias("carts"),
        F.log1p(C.count_where(F.col("event_type") == "purchase")).alias("purchases"),
        F.size(F.collect_set(day)).cast("double").alias("days"),
        F.log1p(F.approx_count_distinct("user_session")).alias("sessions"),
        F.log1p(F.coalesce(F.avg(C.price_number(F.col("price").cast("string"))), F.lit(0.0))).alias("mean_price"),
        share(C.is_weekend("event_time")).alias("weekend_share"),
        share(C.is_evening(C.hour_of_day("event_time")) == 1).alias("evening_share"),
        F.max(day).cast("double").alias("last_day"),
    )
    return found


def forecast_buyers(events: DataFrame, root: str, month: dt.date) -> DataFrame:
    """user_id, split, bought and purchase_probability of every user of ``month``.

    ``bought`` says whether the user has a purchase in the following month. The
    model is fitted on training users only. Under ``root`` it leaves the model,
    these rows (``tested``), the held-out AUC (``accuracy``) and the following
    month's users with their chance to buy in the month after that (``upcoming``).
    """
    spark = events.sparkSession
    after = month_after(month)
    buyers = events.where(in_month(after) & (F.col("event_type") == "purchase")).select("user_id", F.lit(1).alias("bought")).distinct()
    users = monthly_behaviour(events, month).join(buyers, "user_id", "left").select("user_id", split_column("user_id").alias("split"), F.coalesce("bought", F.lit(0)).alias("bought"), *BEHAVIOUR)
    users.write.parquet(f"{root}/users")
    users = spark.read.parquet(f"{root}/users")
    train = users.where("split = 'train'")
    result = ["user_id", "split", "bought", "purchase_probability"]
    if train.isEmpty():
        return users.withColumn("purchase_probability", F.lit(0.0)).select(*result)

    model = M.fit_logistic(train, BEHAVIOUR, label_col="bought")
    model.write().save(f"{root}/model")
    scored = lambda rows: M.probability_column(M.score(model, rows)).withColumnRenamed("probability", "purchase_probability")
    scored(users).select(*result).write.parquet(f"{root}/tested")
    tested = spark.read.parquet(f"{root}/tested")
    auc = roc_auc(tested.where("split = 'test'"), score_col="purchase_probability", label_col="bought")
    log.info("held-out AUC of next month's buyers: %s", auc)
    spark.createDataFrame([(auc,)], "auc double").write.parquet(f"{root}/accuracy")
    scored(monthly_behaviour(events, after)).select("user_id", "purchase_probability").write.parquet(f"{root}/upcoming")
    return tested
