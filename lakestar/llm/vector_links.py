"""Link embeddings of high cosine similarity, exactly, by joining low-dimensional blocks.

Unit vectors are rotated and split into blocks.  If two vectors are close, then
in at least one block their squared distance is within that block's share of
the budget.  So each block is joined by range on its own: its space is divided
into the cells around a few pivots, and a vector is sent to its own cell and to
those that a vector within range could lie in.  Where two vectors first meet
within a block's budget, their cosine is computed exactly and the link counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.components import connected_components
from lakestar.llm.tables import read_table, stored

BLOCKS = 4
#: Most pivots per block, and the vectors a pivot stands for until there are so many.
PIVOTS, PER_PIVOT = 256, 4096
#: Vectors that one unit of work holds in memory.
HOMES = 2048
SLACK = 1e-9


class Blocks:
    """Rotation, block limits and pivots; small enough to travel with every task."""

    def __init__(self, sample: np.ndarray, blocks: int, cosine: float, seed: int) -> None:
        size = sample.shape[1]
        self.rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
        cuts = np.linspace(0, size, min(blocks, size) + 1).astype(int)
        self.parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        self.budget = [2 * (1 - cosine) * (p.stop - p.start) / size + SLACK for p in self.parts]
        turned = unit(sample) @ self.rotation
        self.pivots = [np.unique(turned[:, p], axis=0) for p in self.parts]

    def cells(self, turned: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own cell, and which others a vector within range can lie in.

        A cell is out of range if the plane halfway to its pivot is.
        """
        pivots, mine = self.pivots[block], turned[:, self.parts[block]]
        apart = squares(mine, pivots)
        own = apart.argmin(axis=1)
        between = np.sqrt(squares(pivots, pivots))[own]
        nearest = np.take_along_axis(apart, own[:, None], 1)
        return own, apart - nearest <= 2 * between * np.sqrt(self.budget[block]) + SLACK


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def deal(vectors: DataFrame, blocks: Blocks, chunks: dict[tuple[int, int], int]) -> DataFrame:
    """A row for each unit of work that a vector takes part in: (unit, visitor, id, weight, vector).

    A large cell is several units.  All units of a block have an order; a vector
    has its home in one and visits later ones within range, so that two
    vectors meet once.
    """
    sizes = [np.array([chunks.get((b, c), 1) for c in range(len(p))]) for b, p in enumerate(blocks.pivots)]
    starts = [np.cumsum(n) - n for n in sizes]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            turned = unit(matrix(batch.column(2))) @ blocks.rotation
            for b in range(len(blocks.parts)):
                own, near = blocks.cells(turned, b)
                home = starts[b][own] + ids % sizes[b][own]
                of_cell = np.repeat(np.arange(len(sizes[b])), sizes[b])
                meets = near[:, of_cell] & (np.arange(len(of_cell)) >= home[:, None])
                row, at = np.nonzero(meets)
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(at * len(blocks.parts) + b), pa.array(at != home[row]), *taken.columns],
                                                 names=["unit", "visitor", "id", "weight", "vector"])

    return vectors.mapInArrow(send, f"unit long, visitor boolean, id long, weight long, vector {vectors.schema['vector'].dataType.simpleString()}")


def meet(dealt: DataFrame, blocks: Blocks, cosine: float) -> DataFrame:
    """(id, links, other) for each vector of a unit with links there.

    ``links`` counts vectors, copies included; ``other`` is the smallest id that
    the unit's links connect the vector with.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, homes, held = None, None, []
        for batch in batches:
            units, visitor = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((units[1:] != units[:-1]) | (visitor[1:] != visitor[:-1])) + 1
            for start, stop in zip([0, *edges], [*edges, len(units)]):
                if start == stop:
                    continue
                rows = batch.slice(start, stop - start)
                group = (rows.column(2).to_numpy(), rows.column(3).to_numpy(), unit(matrix(rows.column(4))))
                if units[start] != now:
                    if held:
                        homes = _stacked(held)
                        yield from _links(homes, homes, now, blocks, cosine)
                    now, homes, held = units[start], None, []
                if not visitor[start]:
                    held.append(group)
                    continue
                if held:
                    homes, held = _stacked(held), []
                    yield from _links(homes, homes, now, blocks, cosine)
                if homes is not None:
                    yield from _links(homes, group, now, blocks, cosine)
        if held:
            homes = _stacked(held)
            yield from _links(homes, homes, now, blocks, cosine)

    parts = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = dealt.repartition(parts, "unit").sortWithinPartitions("unit", "visitor")
    return ordered.mapInArrow(join, "id long, links long, other long")


def _stacked(groups: list[tuple]) -> tuple:
    return tuple(np.concatenate(column) for column in zip(*groups))


def _links(homes: tuple, guests: tuple, unit_id: int, blocks: Blocks, cosine: float) -> Iterator[pa.RecordBatch]:
    """Links between the vectors at home in a unit and some guests, or among the former."""
    block = unit_id % len(blocks.parts)
    turned = [group[2] @ blocks.rotation for group in (homes, guests)]
    count = [np.zeros(len(group[0]), np.int64) for group in (homes, guests)]
    pairs = []
    for start in range(0, len(guests[0]), 256):
        part = slice(start, start + 256)
        near = squares(turned[0][:, blocks.parts[block]], turned[1][part, blocks.parts[block]]) <= blocks.budget[block] + SLACK
        a, b = np.nonzero(near)
        b += start
        if homes is guests:
            a, b = a[a < b], b[a < b]
        for at in range(0, len(a), 1 << 16):
            x, y = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
            apart = (turned[0][x] - turned[1][y]) ** 2
            first = apart[:, blocks.parts[block]].sum(1) <= blocks.budget[block]
            for earlier in range(block):
                first &= apart[:, blocks.parts[earlier]].sum(1) > blocks.budget[earlier]
            linked = first & (np.einsum("ij,ij->i", homes[2][x], guests[2][y]) >= cosine)
            pairs.append((x[linked], y[linked]))
    if not pairs:
        return
    x, y = (np.concatenate(side) for side in zip(*pairs))
    if not len(x):
        return
    np.add.at(count[0], x, guests[1][y])
    np.add.at(count[1], y, homes[1][x])
    lowest = [group[0].copy() for group in (homes, guests)]
    if homes is guests:
        lowest[1], count[0] = lowest[0], count[0] + count[1]
    while True:  # pass the smallest id along the links until nothing changes
        low = np.minimum(lowest[0][x], lowest[1][y])
        if (low == lowest[0][x]).all() and (low == lowest[1][y]).all():
            break
        np.minimum.at(lowest[0], x, low)
        np.minimum.at(lowest[1], y, low)
    for side, group in enumerate((homes, guests)[:1 if homes is guests else 2]):
        found = count[side] > 0
        yield pa.RecordBatch.from_arrays([pa.array(group[0][found]), pa.array(count[side][found]), pa.array(lowest[side][found])],
                                         names=["id", "links", "other"])


def link_vectors(vectors: DataFrame, cosine: float = 0.95, blocks: int = BLOCKS, seed: int = 7) -> DataFrame:
    """vec_id, n_links, component_id and kept of each row of ``vectors`` (vec_id, embedding).

    n_links counts the other vectors with at least that cosine, component_id is
    the smallest vec_id that links reach.  Vectors that are null, empty or zero,
    hold a null or no finite number, or differ in length from most link with
    nothing.  Equal vectors are compared once and counted as often as they occur.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0)
    sizes = vectors.where(finite).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") == (sizes[0] if sizes else 0)) & F.col("vec_id").isNotNull())
    distinct = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
                      .select("id", "weight", F.col("embedding").alias("vector")), "distinct-vectors")
    total = distinct.count()
    if total:
        wanted = min(PIVOTS, total // PER_PIVOT + 1)
        sample = distinct.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(wanted).select("vector").toPandas()
        plan = Blocks(np.stack(sample["vector"].to_numpy()).astype(float), blocks, cosine, seed)
        chunks = {(r["block"], r["cell"]): -(-r["n"] // HOMES) for r in cell_sizes(distinct, plan).collect()}  # one row per cell
        found = stored(meet(deal(distinct, plan, chunks), plan, cosine), "vector-links")
    else:
        found = vectors.sparkSession.createDataFrame([], "id long, links long, other long")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id")
    classes = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        F.col("vector").alias("embedding"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id", "embedding").join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def cell_sizes(vectors: DataFrame, plan: Blocks) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                turned = unit(np.stack(batch["vector"].to_numpy()).astype(float)) @ plan.rotation
                own = [(b, *x) for b in range(len(plan.parts)) for x in zip(*np.unique(plan.cells(turned, b)[0], return_counts=True))]
                yield pd.DataFrame(own, columns=["block", "cell", "n"])

    return vectors.mapInPandas(count, "block int, cell int, n long").groupBy("block", "cell").agg(F.sum("n").alias("n"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings"))
