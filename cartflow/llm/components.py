"""Connected components of a graph given as an edge table.

Edges shrink to stars: in every round each node first hands its larger
neighbours to the smallest node it knows, then its smaller ones. The number of
rounds grows with the logarithm of the longest chain, every round is a grouped
minimum (combined before the shuffle, so hubs cost no more than other nodes)
and a join whose large partitions Spark splits.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.tables import stored


def star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract links to one edge from every node to the smallest node it reaches.

    Linear output for any number of links, so that a dense group of n nodes
    leaves a task as n - 1 edges.
    """
    nodes, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = where[: len(a)], where[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if np.array_equal(before, label):
            break
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """One half round over ``edges`` (a > b): rewire neighbours to the smallest."""
    if larger:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
    else:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    low = near.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    joined = near.join(low, "u")
    if larger:
        out = joined.where("v > u").select(F.col("v").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.explode(F.array(F.struct(F.col("v").alias("a"), F.col("low").alias("b")), F.struct(F.col("u").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (two columns of one orderable type).

    ``root`` is the smallest node of the component; roots themselves and nodes
    without a link have no row. Null ends and self-links are ignored.
    """
    a, b = edges.columns
    now = stored(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "components",
    )
    digest = F.count("*").alias("n"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")), F.lit(0)).alias("h")
    seen = now.agg(*digest).first()
    while seen["n"]:
        now = stored(_toward_smallest(_toward_smallest(now, larger=True), larger=False), "components")
        found = now.agg(*digest).first()
        if found == seen:
            break
        seen = found
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
