"""Products that users view together, and in which order.

Sessions are compared inside themselves only. A session with very many
products, such as a crawler's, is cut into chunks, and each pair of chunks is
a row of its own, so no task holds all pairs of one session.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.sources.tables import staged

#: Products of one session that are paired within one row.
CHUNK = 64

#: Views, or pairs of products, that one task holds.
TASK_ROWS = 1_000_000

SESSION = ("user_id", "user_session")


def session_views(events: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Distinct (user_id, user_session, product_id) of view events in a session, whole sessions to a task."""
    keys = (*SESSION, "product_id")
    known = [F.col(c).isNotNull() for c in keys]
    views = staged(events.where((F.col("event_type") == "view") & known[0] & known[1] & known[2]).select(*keys), "session-views")
    return views.repartition(tasks_for(views.count(), task_rows), *SESSION).distinct()


def tasks_for(rows: float, task_rows: int = TASK_ROWS) -> int:
    """Tasks that hold about ``task_rows`` of ``rows`` each."""
    return max(1, math.ceil(rows / task_rows))


def view_blocks(views: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """(user_id, user_session, chunks, chunk, products): each session's products in blocks of about ``chunk``."""
    size = F.count(F.lit(1)).over(Window.partitionBy(*SESSION))
    sized = views.withColumn("chunks", F.ceil(size / chunk).cast("int"))
    sized = sized.withColumn("chunk", F.pmod(F.xxhash64("product_id"), F.col("chunks")).cast("int"))
    return sized.groupBy(*SESSION, "chunks", "chunk").agg(F.array_sort(F.collect_list("product_id")).alias("products"))


def viewed_pairs(views: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """(user_id, a, b) with a < b: products that a user viewed in one session, once for each session."""
    return block_pairs(view_blocks(views, chunk))


def block_pairs(blocks: DataFrame) -> DataFrame:
    """The pairs of ``viewed_pairs`` from the blocks of all sessions."""
    pair = lambda a, b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    rest = lambda i: F.slice("products", i + 2, F.size("products"))
    within = blocks.select("user_id", F.explode(F.flatten(F.transform("products", lambda a, i: F.transform(rest(i), lambda b: pair(a, b))))).alias("pair"))
    cut = blocks.where("chunks > 1")
    left = cut.where("chunk + 1 < chunks").select(*SESSION, F.explode(F.sequence(F.col("chunk") + 1, F.col("chunks") - 1)).alias("chunk"), F.col("products").alias("others"))
    met = cut.select(*SESSION, "chunk", "products").join(left, [*SESSION, "chunk"])
    across = met.select("user_id", F.explode(F.flatten(F.transform("products", lambda a: F.transform("others", lambda b: pair(a, b))))).alias("pair"))
    return within.unionByName(across).select("user_id", "pair.a", "pair.b")


def count_pairs(blocks: DataFrame) -> float:
    """How many rows ``block_pairs`` has."""
    sizes = blocks.groupBy(*SESSION).agg(F.sum(F.size("products")).cast("double").alias("n"))
    return sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0.0


def also_viewed(events: DataFrame, most: int = 10, chunk: int = CHUNK, task_rows: int = TASK_ROWS) -> DataFrame:
    """For each product the ``most`` others that the greatest number of users viewed in the same session.

    A user counts once for a pair, however often they saw both. Ties go to the
    smaller product id as text. Products never seen with another have no row.
    The number of tasks follows the number of views and pairs, so a task's memory
    does not grow with the table.
    """
    blocks = staged(view_blocks(session_views(events, task_rows), chunk), "view-blocks")
    tasks = tasks_for(count_pairs(blocks), task_rows)
    # Dealt by pair, all users of a pair meet in one task: they are told apart and counted there.
    pairs = block_pairs(blocks).repartition(tasks, "a", "b").distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_users"))
    sides = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("also_viewed")), F.struct(F.col("b").alias("product_id"), F.col("a").alias("also_viewed")))
    both = pairs.select(F.inline(sides), "shared_users").repartition(tasks, "product_id")
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("shared_users"), "also_viewed"))
    return both.withColumn("rank", rank).where(F.col("rank") <= most).select("product_id", "rank", "also_viewed", "shared_users")


def frequent_paths(events: DataFrame, least_users: int = 5, least_share: float = 1 / 2000) -> DataFrame:
    """(path, users): products that many users view in this order within a session.

    A path has two or more different products. A session follows it by viewing
    them one after another, each in a later second; other views may lie
    between. Listed are paths of at least ``least_users`` users and
    ``least_share`` of all. They grow product by product: a listed path is
    extended by a product only if the path without its first product, so
    extended, is listed too. Sessions, products and paths have numbers
    meanwhile, since the rows of a step are many.
    """
    spark = events.sparkSession
    keys = (*SESSION, "product_id")
    views = events.where((F.col("event_type") == "view") & F.col("user_session").isNotNull())
    views = staged(views.groupBy(*keys).agg(F.array_sort(F.collect_set("event_time")).alias("times")), "path-views")
    least = max(least_users, math.ceil(views.select("user_id").distinct().count() * least_share - 1e-9))

    def often(rows: DataFrame, *by: str) -> DataFrame:
        users = rows.select(*by, "user_id").distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("users"))
        return users.where(F.col("users") >= least)

    number = F.monotonically_increasing_id()
    products = staged(often(views, "product_id").where(F.col("product_id").isNotNull()).select("product_id", number.alias("next")), "path-products")
    seen = views.where(F.col("user_id").isNotNull()).join(products, "product_id").groupBy(*SESSION).agg(F.collect_list(F.struct("next", "times")).alias("views"))
    sessions = staged(seen.where(F.size("views") > 1).select(number.alias("session"), "user_id", "views"), "path-sessions")
    following = sessions.select("session", F.inline("views"))
    now = sessions.select("session", "user_id", F.inline("views")).select("session", "user_id", F.col("next").alias("before"), F.get("times", F.lit(0)).alias("end"))
    paths = products.select(F.col("next").alias("number"), F.array("next").alias("items"), F.array("product_id").alias("path"))
    found = None
    while True:
        if found is None:
            joined = now.join(following, "session").where(F.col("before") != F.col("next"))
        else:
            rest = paths.select("number", "items", F.slice("items", 2, F.size("items")).alias("shared"))
            ends = paths.select(F.slice("items", 1, F.size("items") - 1).alias("shared"), F.element_at("items", -1).alias("next"))
            steps = rest.join(ends, "shared").where(~F.array_contains("items", F.col("next"))).select(F.col("number").alias("before"), "next")
            joined = now.join(steps, "before").join(following, ["session", "next"])
        end = F.get(F.filter("times", lambda t: t > F.col("end")), F.lit(0))
        grown = joined.select("session", "user_id", "before", "next", end.alias("end")).where(F.col("end").isNotNull())
        grown = staged(grown, "path-steps")
        longer = often(grown, "before", "next").join(paths.withColumnRenamed("number", "before"), "before").join(products, "next")
        items, names = F.concat("items", F.array("next")), F.concat("path", F.array("product_id"))
        paths = staged(longer.select("before", "next", number.alias("number"), items.alias("items"), names.alias("path"), "users"), "paths")
        if paths.isEmpty():
            return found if found is not None else spark.createDataFrame([], "path array<string>, users bigint")
        listed = paths.select("path", "users")
        found = listed if found is None else found.unionByName(listed)
        now = grown.join(paths.select("before", "next", "number"), ["before", "next"]).select("session", "user_id", F.col("number").alias("before"), "end")
        paths = paths.select("number", "items", "path")
