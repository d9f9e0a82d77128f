"""Mix sources to target weights without repeating any of them too often.

Every source gets a share of the words by its weight, but at most
``max_epochs`` times what it holds; what a full source cannot take goes to the
others by weight, until no target is above its limit (water-filling).  Each
document is then taken as many whole times as its source's target needs, and a
seeded part of the documents once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.llm.tables import DOCUMENT_COLUMNS, packed, read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source fall into 2^12 cells by their draw.
DRAW_BITS, CELL_BITS = 63, 12
CELL_SHIFT = DRAW_BITS - CELL_BITS


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Add each source's target to ``sources`` (source, source_size; one row each).

    Weights repeat over the sources in code point order, null last.  Full
    sources are those first in order of limit per weight; a running sum over
    that order gives the level at which the rest share what is left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    limit = max_epochs * F.col("source_size")
    table = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place))
             .withColumn("limit", limit).withColumn("fullness", F.col("limit") / F.col("weight")))
    by_limit = Window.orderBy("fullness", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    table = table.withColumn("level", left / F.sum("weight").over(after))
    free = F.col("level") <= F.col("fullness")
    shared = F.min_by(F.when(free, F.col("level")), F.when(free, F.struct("fullness", F.col("source").isNull(), "source"))).over(everything)
    return table.select("source", "source_size", F.least("limit", F.coalesce(shared * F.col("weight"), F.col("limit"))).alias("target"))


def draw(seed: int) -> Column:
    """A document's place in its source's order of draws: a hash of its id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)


def mixture_plan(documents: DataFrame, weights: Sequence[float], max_epochs: float, seed: int) -> DataFrame:
    """One row per source: source_size, target, whole repetitions and the last draw taken once more.

    The draw up to which a source's documents are taken once more is found in
    two steps, so that no task orders a whole source: sums over cells of the
    draw, then the documents of the one cell in which the target is reached.
    """
    sized = documents.select("source", draw(seed).alias("draw"), word_count(F.col("text")).alias("size"))
    cells = stored(sized.groupBy("source", F.shiftright("draw", CELL_SHIFT).alias("cell")).agg(F.sum("size").alias("size")), "mixture-cells")
    plan = fill_targets(cells.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = stored(plan.withColumn("whole", F.floor(epochs)).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
                  .withColumnRenamed("source", "of"), "mixture-targets")
    running = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    reached = (cells.withColumn("before", F.coalesce(F.sum("size").over(running), F.lit(0)))
               .join(plan, F.col("source").eqNullSafe(F.col("of")))
               .where("before <= rest and rest < before + size").select("of", "cell", F.col("rest") - F.col("before")))
    reached = stored(reached.toDF("of", "cell", "room"), "mixture-cells")
    in_cell = (documents.withColumns({"draw": draw(seed)}).select("source", "draw", "text")
               .join(reached, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("draw", CELL_SHIFT) == F.col("cell")))
               .select("of", "draw", "room", word_count(F.col("text")).alias("size")))
    running = Window.partitionBy("of").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    last = (in_cell.withColumn("through", F.sum("size").over(running)).where(F.col("through") - F.col("size") / 2 <= F.col("room"))
            .groupBy("of").agg(F.max("draw").alias("last")))
    start = F.shiftleft(F.col("cell").cast("long"), CELL_SHIFT) - 1
    cuts = reached.join(last.withColumnRenamed("of", "source"), F.col("of").eqNullSafe(F.col("source")), "left").select(
        F.col("of").alias("source"), F.coalesce("last", start).alias("last"))
    return stored(plan.join(cuts, F.col("of").eqNullSafe(F.col("source")), "left")
                  .select("of", "source_size", "target", "whole", F.coalesce("last", F.lit(-1)).alias("last")), "mixture-plan")


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 7) -> DataFrame:
    """``documents`` with copies: how often the mix takes each one.

    Needs doc_id, text and source.  Sizes are words; a null text has none.
    Repeated rows of one id are taken equally often.  Adds source_size, target
    and copies; no document is taken more than ``max_epochs`` times, and each
    source's words miss its target by about half a document.
    """
    plan, of = packed(mixture_plan(documents, weights, max_epochs, seed), documents)
    columns = [c for c in documents.columns if c not in ("source_size", "target", "copies")]
    again = (draw(seed) <= F.col(f"{of}.last")).cast("long")
    return (documents.select(columns).join(plan, F.col("source").eqNullSafe(F.col(f"{of}.of")), "left")
            .select(*[F.col(f"`{c}`") for c in columns], f"{of}.source_size", f"{of}.target", (F.col(f"{of}.whole") + again).alias("copies")))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    size = word_count(F.col("text"))
    return mixed.select("doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken"), "copies")


def mix_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Corpus stage: each document as often as the mix takes it."""
    copies = F.expr("explode(array_repeat(0, cast(copies as int)))")
    return mix_sources(docs.select(DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS, copies).select(DOCUMENT_COLUMNS)
