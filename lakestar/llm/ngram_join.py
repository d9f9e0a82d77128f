"""Find documents that share most of their word n-grams, exactly and without comparing all pairs.

Two sets can only be alike enough if they share one of their rarest n-grams:
each set is indexed by a short prefix of its n-grams, rarest first.  Pairs that
meet there must also pass filters on their sizes, on the places of the shared
n-gram and on how far their sketches differ, before their sets are
compared once.

Copies and near copies make groups in which every pair would be a link.  So
members of a prefix list are first compared with a few of their number.  Only
pairs that those links leave unconnected are compared in a second pass, which
loses no connection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.llm.arrays import scramble, small_batches, texts_of, word_shingles
from lakestar.llm.components import connected_components
from lakestar.llm.id_filter import only_likely
from lakestar.llm.meeting import connecting_links
from lakestar.llm.tables import DOCUMENT_COLUMNS, read_table, stored

#: Slots in which n-grams are counted; those of one slot pass for equally rare.
SLOTS = 1 << 18
#: A set's sketch deals its n-grams to 2^SKETCH_BITS slots and says which slots got an odd number.
SKETCH_BITS = 10


def slot_counts(documents: DataFrame, words: int) -> np.ndarray:
    """How many n-grams of all documents fall into each slot; one number per slot visits the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(SLOTS, np.int64)
        for batch in small_batches(batches):
            found = [word_shingles(text, words) % np.uint64(SLOTS) for text in texts_of(batch.column(0))]
            totals += np.bincount(np.concatenate(found).astype(np.int64), minlength=SLOTS)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(totals[seen])], names=["slot", "n"])

    found = documents.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def describe(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets), sketch and the prefix of each document."""
    counts = documents.sparkSession.sparkContext.broadcast(slot_counts(documents, words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                grams = word_shingles(text, words)
                size = len(grams)
                if not size:
                    rows.append((doc_id, 0, 0, [], []))
                    continue
                order = np.lexsort((grams, counts.value[(grams % np.uint64(SLOTS)).astype(np.int64)]))
                prefix = grams[order[:size - (percent * size + 99) // 100 + 1]]
                odd = np.bincount((grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=1 << SKETCH_BITS) & 1
                rows.append((doc_id, size, set_name(grams), np.packbits(odd.astype(np.uint8)).view(np.int64), prefix.view(np.int64)))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["doc_id", "n_shingles", "set_id", "sketch", "prefix"])

    return documents.select("doc_id", "text").mapInArrow(
        index, "doc_id long, n_shingles long, set_id long, sketch array<long>, prefix array<long>")


def shared_prefixes(sets: DataFrame) -> DataFrame:
    """(key, node, n, place, members) of prefix n-grams that at least two sets have; members says how many."""
    rows = sets.select(F.col("set_id").alias("node"), F.col("n_shingles").cast("int").alias("n"), F.posexplode("prefix").alias("place", "key"))
    same = Window.partitionBy("key")
    return rows.select("*", F.count("*").over(same).alias("members")).where("members > 1")


def needed(percent: int, sizes: Column) -> Column:
    """Shared n-grams that two sets of together ``sizes`` n-grams need."""
    return F.ceil(percent * sizes / F.lit(100.0 + percent) - 1e-9)


def may_link(percent: int) -> Column:
    """Length and positional filter on two entries a and b of one prefix list.

    At the first n-gram that two sets share, no more can follow than either has
    left behind it.
    """
    sizes = F.col("a.n") + F.col("b.n")
    rest = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    return (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")) & (rest >= needed(percent, sizes))


def candidates(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, sizes) of the pairs that pass the last filter.

    Where one sketch has an odd slot and the other an even one, at least one n-gram
    is in one set only.
    """
    both = pairs.join(sets.toDF("a", "n_a", "sketch_a"), "a").join(sets.toDF("b", "n_b", "sketch_b"), "b")
    apart = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    sizes = F.col("n_a") + F.col("n_b")
    return both.where(sizes - apart >= 2 * needed(percent, sizes)).select("a", "b", sizes.alias("sizes"))


def verified(pairs: DataFrame, first: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The candidate pairs whose sets are alike enough; only sets of such pairs are built and moved."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(first, "set_id").select("doc_id", "set_id")
    grams = stored(sets_of(documents, stored(ends, "ngram-members"), words), "ngram-members")
    both = pairs.join(grams.toDF("a", "grams_a"), "a").join(grams.toDF("b", "grams_b"), "b")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    return both.where(100 * shared >= percent * (F.col("sizes") - shared)).select("a", "b")


def set_name(grams: np.ndarray) -> int:
    """One number for a set of n-grams that is not empty."""
    name = np.bitwise_xor.reduce(scramble(grams + np.uint64(1))) ^ np.uint64(len(grams))
    return int(name.view(np.int64))


def sets_of(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(set_id, grams) of the documents in ``wanted`` (doc_id, set_id); other texts under the same id are left out."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [(name, grams.view(np.int64)) for name, grams in
                    zip(batch.column(0).to_pylist(), (word_shingles(text, words) for text in texts_of(batch.column(1))))
                    if len(grams) and set_name(grams) == name]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))],
                                             names=["set_id", "grams"])

    texts = only_likely(documents.select("doc_id", "text"), wanted).join(wanted, "doc_id")
    return texts.select("set_id", "text").mapInArrow(build, "set_id long, grams array<long>")


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of ``documents`` (doc_id, text).

    A document's set holds its distinct runs of ``words`` words, or all its words
    if they are fewer.  Documents link when the Jaccard similarity of their sets
    is at least ``percent``; component_id is the smallest doc_id that links
    reach.  Texts that are null or without words link with nothing.  Repeated
    rows of an id come back as often; rows without id have no component.
    """
    found = stored(describe(documents, words, percent), "ngram-sets")
    full = found.where("n_shingles > 0 and doc_id is not null")
    first = stored(full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "first-documents")
    sets = full.join(first, ["set_id", "doc_id"], "left_semi")
    entries = stored(shared_prefixes(sets), "shared-prefixes")
    light = sets.select("set_id", "n_shingles", "sketch")

    def compare(pairs: DataFrame) -> DataFrame:
        return verified(stored(candidates(pairs, light, percent), "ngram-pairs"), first, documents, words, percent)

    groups = connected_components(connecting_links(entries, may_link(percent), compare)).withColumnRenamed("node", "set_id")
    named = first.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = stored(named.join(lowest, "component").select("set_id", "component_id"), "ngram-components")
    empty = F.col("n_shingles") == 0
    return (found.select("doc_id", "n_shingles", F.when(~empty, F.col("set_id")).alias("set_id")).join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(empty, F.col("doc_id")).otherwise(F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).alias("component_id")))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of which 85% of the 4-word runs agree."""
    return similar_documents(read_table(spark, folder, "documents").select("doc_id", "text"), words=4, percent=85)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Corpus stage: keep the first document of each group of near copies, and all documents without id."""
    kept = similar_documents(docs.select("doc_id", "text")).where("doc_id = component_id")
    named = docs.join(stored(kept.select("doc_id").distinct(), "kept-documents"), "doc_id", "left_semi")
    return named.select(DOCUMENT_COLUMNS).union(docs.where("doc_id is null").select(DOCUMENT_COLUMNS))
