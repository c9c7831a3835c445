"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors are rotated to their principal dimensions and sorted by the cells
of a grid whose width is the largest distance of a link. Intervals of that
sequence become blocks with a bounding box. Only blocks whose boxes come close
enough meet, and they are joined recursively: two intervals are skipped as
soon as their boxes prove them distant, and halved until they are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartflow.llm.components import components, star_edges
from cartflow.llm.tables import stored

#: Leading dimensions whose cells order the sequence and bound a block, and
#: those on whose cells blocks meet.
BOXED, MET = 12, 3
BLOCK, DIRECT = 512, 64
#: Neighbouring blocks whose partners travel together, and partners of one task at most.
NEIGHBOURS, PARTNERS = 16, 256


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows = flat.reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows / np.abs(rows).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(rows).max(1, keepdims=True)


def principal_dimensions(classes: DataFrame, width: int, max_rows: int = 10_000) -> np.ndarray:
    """Orthonormal basis, leading principal dimension first, from a bounded sample.

    Any basis gives the same links; a fitting one lets more blocks be skipped.
    """
    sample = classes.where(F.size("vector") == width).orderBy(F.xxhash64("vector")).limit(max_rows).select("vector").toArrow()
    rows = _unit(sample["vector"].combine_chunks())
    return np.linalg.eigh(np.cov(rows.T).reshape(width, width))[1][:, ::-1] if len(rows) > 1 else np.eye(width)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a sorted partition into blocks of one group each."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        groups = batch.column(0).to_numpy()
        cuts = np.flatnonzero(np.diff(groups)) + 1
        for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(groups)]):
            for at in range(start, end, BLOCK):
                part = batch.slice(at, min(BLOCK, end - at))
                if not part.num_rows:
                    continue
                turned = np.stack(part.column(3).to_numpy(zero_copy_only=False))
                low, high = turned[:, :BOXED].min(0), turned[:, :BOXED].max(0)
                columns = [
                    pa.array([number]), pa.array([int(groups[start])]), pa.array([low.tolist()]), pa.array([high.tolist()]),
                    pa.array([part.column(1).to_numpy().tobytes()]), pa.array([part.column(2).to_numpy().tobytes()]), pa.array([turned.astype("<f8").tobytes()], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "group", "low", "high", "nodes", "copies", "vectors"])
                number += 1


def _close(a: np.ndarray, b: np.ndarray, rows: np.ndarray, others: np.ndarray, reach: float, least: float, out: list) -> None:
    """Join two intervals of the sequence; appends index pairs of links."""
    if not len(a) or not len(b):
        return
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    if gap @ gap > reach * reach:
        return
    if max(len(a), len(b)) <= DIRECT:
        i, j = np.nonzero(a @ b.T >= least)
        out.append((rows[i], others[j]))
        return
    i, j = (len(a) + 1) // 2 if len(a) > DIRECT else len(a), (len(b) + 1) // 2 if len(b) > DIRECT else len(b)
    for x, r in ((a[:i], rows[:i]), (a[i:], rows[i:])):
        for y, o in ((b[:j], others[:j]), (b[j:], others[j:])):
            _close(x, y, r, o, reach, least, out)


def _joined(least: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per pair of blocks: (a, null, links of a) and star edges (a, b, null).

    Rows are sorted by unit, its own blocks before their partners: only a
    unit's own blocks are held while the partners pass.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * least)) + 1e-6
    unit, own = None, []
    for batch in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
        row = batch.to_pylist()[0]
        if row["unit"] != unit:
            unit, own = row["unit"], []
        nodes, copies = (np.frombuffer(row[k], np.int64) for k in ("nodes", "copies"))
        block = (row["block"], nodes, copies, np.frombuffer(row["vectors"], "<f8").reshape(len(nodes), -1))
        if not row["partner"]:
            own.append(block)
            continue
        for other in own:
            if other[0] <= block[0]:
                yield from _links(other, block, reach, least)


def _links(left: tuple, right: tuple, reach: float, least: float) -> Iterator[pa.RecordBatch]:
    """Links between two blocks (number, nodes, copies, vectors), or within one."""
    (a_block, a_nodes, a_copies, a), (b_block, b_nodes, b_copies, b) = left, right
    found: list = []
    _close(a, b, np.arange(len(a)), np.arange(len(b)), reach, least, found)
    i, j = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2
    if a_block == b_block:
        i, j = i[i != j], j[i != j]
        b_links = np.zeros(len(b))
    else:
        b_links = np.bincount(j, a_copies[i], len(b))
    if not len(i):
        return
    a_links = np.bincount(i, b_copies[j], len(a))
    one, two = star_edges(a_nodes[i], b_nodes[j])
    nodes = np.concatenate([a_nodes[a_links > 0], b_nodes[b_links > 0]])
    links = np.concatenate([a_links[a_links > 0], b_links[b_links > 0]]).astype(np.int64)
    columns = [
        pa.array(np.concatenate([nodes, one])),
        pa.concat_arrays([pa.nulls(len(nodes), pa.int64()), pa.array(two)]),
        pa.concat_arrays([pa.array(links), pa.nulls(len(one), pa.int64())]),
    ]
    yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "n"])


def _near_blocks(blocks: DataFrame, reach: float, width: int) -> DataFrame:
    """(left, right) of all blocks of one group whose boxes are within ``reach``, left <= right.

    Blocks meet in the cells of the first dimensions, each pair only in the
    lowest cell that both cover.
    """
    boxes = blocks.select("group", F.struct("block", "low", "high").alias("box"))
    cell = lambda side, k: F.floor(F.get(F.col(f"box.{side}"), F.lit(k)) / reach)
    dimensions = range(min(MET, width))

    def covered(name: str, margin: int) -> DataFrame:
        rows = boxes
        for k in dimensions:
            rows = rows.withColumn(f"cell{k}", F.explode(F.sequence(cell("low", k) - margin, cell("high", k) + margin)))
        lows = F.array(*(cell("low", k) - margin for k in dimensions))
        return rows.withColumn(f"{name}_lows", lows).withColumnRenamed("box", name)

    gaps = F.zip_with(F.zip_with("x.low", "y.high", lambda p, q: p - q), F.zip_with("y.low", "x.high", lambda p, q: p - q), lambda p, q: F.greatest(p, q, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, g: total + g * g)
    met = covered("x", 1).join(covered("y", 0), ["group", *(f"cell{k}" for k in dimensions)])
    for k in dimensions:
        met = met.where(F.col(f"cell{k}") == F.greatest(F.get("x_lows", F.lit(k)), F.get("y_lows", F.lit(k))))
    near = (F.col("x.block") <= F.col("y.block")) & (apart <= reach * reach)
    return met.where(near).select(F.col("x.block").alias("left"), F.col("y.block").alias("right"))


def _units(pairs: DataFrame) -> DataFrame:
    """(unit, partner, block): which blocks travel together.

    A unit is a run of neighbouring blocks with a share of the blocks near any
    of them, so a block is sent once for each run and not once for each pair.
    """
    run = F.shiftright("left", NEIGHBOURS.bit_length() - 1)
    near = pairs.select(run.alias("run"), "left", "right")
    partners = near.select("run", "right").distinct().select("run", "right", F.floor(F.row_number().over(Window.partitionBy("run").orderBy("right")) / PARTNERS).alias("share"))
    unit = F.struct("run", "share").alias("unit")
    own = near.join(partners, ["run", "right"]).select(unit, F.lit(False).alias("partner"), F.col("left").alias("block")).distinct()
    return own.unionByName(partners.select(unit, F.lit(True).alias("partner"), F.col("right").alias("block")))


def embedding_links(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links and component_id.

    Vectors with equal, non-null labels are linked when their cosine is at
    least ``least``; ``n_links`` counts the other vectors linked directly and
    ``component_id`` is the smallest id reachable. Equal vectors are compared
    once. Vectors that are null, empty or zero, hold null or non-finite
    components, or differ in length link with nothing. Repeated rows count as
    vectors of their own.
    """
    rows = vectors.select(F.col(id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0), F.lit(False)
    )
    rows = stored(rows.withColumn("sound", sound), "embeddings")
    good = rows.where("sound")
    classes = good.groupBy("label", "vector").agg(F.min("vec_id").alias("low"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "embedding-classes")
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-6
    links = None
    for (width,) in classes.select(F.size("vector")).distinct().collect():  # one pass for each vector length
        basis = principal_dimensions(classes, width)

        @F.arrow_udf("array<double>")
        def turn(vector: pa.Array) -> pa.Array:
            return pa.array(list(_unit(vector) @ basis), pa.list_(pa.float64()))

        turned = classes.where(F.size("vector") == width).select(F.xxhash64("label").alias("group"), "node", "copies", turn("vector").alias("turned"))
        cells = [F.floor(F.get("turned", F.lit(k)) / reach) for k in range(min(BOXED, width))]
        ordered = turned.repartitionByRange("group", *cells).sortWithinPartitions("group", *cells)
        blocks = stored(ordered.mapInArrow(_blocks, "block long, group long, low array<double>, high array<double>, nodes binary, copies binary, vectors binary"), "embedding-blocks")
        units = _units(stored(_near_blocks(blocks, reach, width), "embedding-pairs"))
        sent = units.join(blocks.select("block", "nodes", "copies", "vectors"), "block").repartition("unit").sortWithinPartitions("unit", "partner")
        found = sent.select("unit", "partner", "block", "nodes", "copies", "vectors").mapInArrow(partial(_joined, least), "a long, b long, n long")
        links = found if links is None else links.unionByName(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    links = stored(links, "embedding-links")
    counts = links.where("n is not null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    roots = components(links.where("b is not null").select("a", "b"))
    named = classes.join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lows = named.groupBy("root").agg(F.min("low").alias("component_id"))
    named = named.join(lows, "root").select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = good.select("vec_id", "label", "vector").join(named, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(rows.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
