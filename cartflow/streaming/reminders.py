"""Reminders of products left in the cart, sent while the event stream runs.

Each user and product has a small state: carts that wait for their hour to
pass, and purchases. Time is when records arrive, so the stream's newest
arrival is the clock, and a timer wakes a state once its next hour is over.
Redelivered records change nothing, so none need to be remembered.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cartflow.plans.inputs import EVENT_FEED
from cartflow.session import run_dir
from cartflow.streaming import feed as FD
from cartflow.streaming.jobs import AVAILABLE_NOW, run_to_end

#: How long a user has to buy what is in the cart, in milliseconds.
WAIT = 3_600_000
REMINDERS = "user_id string, product_id string, cart_at timestamp, due_at timestamp"


def decide(carts: dict[int, int], purchases: list[list[int]], now: int) -> tuple[list[tuple[int, int]], dict[int, int], list[list[int]]]:
    """Reminders due before ``now`` as (cart_at, due_at), and what is still to be kept.

    ``carts`` maps arrival to the latest event time, ``purchases`` lists (arrival, event time).
    """
    out, arrivals = [], sorted(carts)
    for at, later in zip(arrivals, [*arrivals[1:], None]):
        due = at + WAIT
        if due < now and not (later is not None and later <= due) and not any(p <= due and t >= carts[at] for p, t in purchases):
            out.append((carts[at], due))
    past = [t for p, t in purchases if p <= now]
    kept = [[p, t] for p, t in purchases if p > now] + ([[min(p for p, _ in purchases), max(past)]] if past else [])
    return out, {at: t for at, t in carts.items() if at + WAIT >= now}, kept


def _remind(key: tuple[str, str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    carts, purchases = json.loads(state.get[0]) if state.exists else ({}, [])
    carts = {int(at): t for at, t in carts.items()}
    if not state.hasTimedOut:
        for batch in batches:
            for bought, arrived, happened in zip(batch["bought"], batch["arrived"], batch["happened"]):
                if not bought:
                    carts[int(arrived)] = max(int(happened), carts.get(int(arrived), int(happened)))
                elif [int(arrived), int(happened)] not in purchases:
                    purchases.append([int(arrived), int(happened)])
    now = state.getCurrentWatermarkMs()
    due, carts, purchases = decide(carts, purchases, now)
    if carts or purchases:
        state.update((json.dumps([carts, purchases]),))
        if carts:
            state.setTimeoutTimestamp(max(min(carts) + WAIT, now + 1))
    else:
        state.remove()
    if due:
        times = [pd.to_datetime([d[i] for d in due], unit="ms", utc=True) for i in (0, 1)]
        yield pd.DataFrame({"user_id": key[0], "product_id": key[1], "cart_at": times[0], "due_at": times[1]})


def cart_reminders(feed: DataFrame) -> DataFrame:
    """A stream of reminders from a stream of feed records; ``arrived_at`` is the clock."""
    events = FD.valid_feed_events(FD.parse_records(feed.withWatermark("arrived_at", "0 seconds"))).where(F.col("event_type") != "view")
    moves = events.select(
        "user_id", "product_id", "arrived_at", (F.col("event_type") == "purchase").alias("bought"), F.unix_millis("arrived_at").alias("arrived"), F.unix_millis("event_time").alias("happened")
    )
    return moves.groupBy("user_id", "product_id").applyInPandasWithState(_remind, REMINDERS, "kept string", "append", GroupStateTimeout.EventTimeTimeout)


def start_cart_reminders(
    spark: SparkSession, source_dir: str, table: str, checkpoint: str, file_glob: str = "*.parquet", trigger: dict = AVAILABLE_NOW, max_files: int | None = None
) -> StreamingQuery:
    """Append each reminder once to a Parquet table."""
    writer = cart_reminders(FD.read_feed_stream(spark, source_dir, file_glob, max_files)).writeStream
    return writer.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).trigger(**trigger).start(table)


def stream_cart_reminders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Reminders of products put in the cart and not bought within an hour, over the landed feed."""
    root = root or run_dir(spark, "cart-reminders")
    run_to_end(start_cart_reminders(spark, data_dir, root + "/reminders", root + "/checkpoint", f"{EVENT_FEED}.parquet"))
    return spark.read.schema(REMINDERS).parquet(root + "/reminders")
