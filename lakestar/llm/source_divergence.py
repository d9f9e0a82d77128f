"""How far the sources of a corpus differ in their vocabulary, language by language.

Every source of a language is a distribution over the language's terms, in whole
parts per ``SCALE`` and smoothed by one, so that all arithmetic is exact.  The
divergence of source a from b sums ``(p - q)^2 / q``, rounded down, over all terms.

Terms are counted once and stored with their counts by source.  Tasks then take
blocks of terms; in a block each source is a sorted list of (term, share), and two
sources are merged by looking up the shorter list in the longer one.  Terms that
only one of them has are priced against the other's share of an absent term, and
terms that neither has are priced once and multiplied.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.llm.arrays import small_batches, texts_of
from lakestar.llm.tables import read_table, stored
from lakestar.llm.words import LETTERS, words_of

#: Shares are whole parts of this many; its two factors keep products within 64 bits.
FACTORS = (31_250, 32_000)
SCALE = FACTORS[0] * FACTORS[1]
#: Different terms of all sources that a task counts before it passes them on.
COUNTED_TERMS = 200_000

Shares = tuple[np.ndarray, np.ndarray]


def share(count: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(SCALE * (count + 1) / total)`` without overflow up to 2^48 counted words."""
    high, rest = np.divmod((np.asarray(count, np.int64) + 1) * FACTORS[0], max(total, 1))
    return 1 + high * FACTORS[1] + rest * FACTORS[1] // max(total, 1)


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q)^2 / q)``"""
    return (p - q) ** 2 // q


def diverge(one: Shares, other: Shares, absent_one: int, absent_other: int, terms: int) -> tuple[int, int]:
    """Divergence of one source from another and back over a block of ``terms`` terms.

    Sources are (term ids in order, shares) of the terms they have, and the share
    of a term that they lack.
    """
    if len(one[0]) > len(other[0]):
        return diverge(other, one, absent_other, absent_one, terms)[::-1]
    (ids, p), (other_ids, q) = one, other
    at = np.searchsorted(other_ids, ids)
    common = np.zeros(len(ids), bool)
    inside = at < len(other_ids)
    common[inside] = other_ids[at[inside]] == ids[inside]
    opposite = np.full(len(ids), absent_other)
    opposite[common] = q[at[common]]
    alone = np.ones(len(other_ids), bool)
    alone[at[common]] = False
    neither = terms - len(ids) - int(alone.sum())
    there = excess(p, opposite).sum() + excess(absent_one, q[alone]).sum() + neither * excess(absent_one, absent_other)
    back = excess(opposite, p).sum() + excess(q[alone], absent_one).sum() + neither * excess(absent_other, absent_one)
    return int(there), int(back)


def count_terms(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) of ``documents`` (lang, source, text), partly added up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, docs = defaultdict(Counter), defaultdict(Counter)
        for batch in small_batches(batches):
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns[:2]), texts_of(batch.column(2))):
                words = words_of(text, LETTERS)
                n[lang, source].update(words)
                docs[lang, source].update(set(words))
            if sum(map(len, n.values())) > COUNTED_TERMS:
                yield from counted(n, docs)
                n.clear(), docs.clear()
        yield from counted(n, docs)

    def counted(n: dict, docs: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in n.items():
            # both counters met the same words, in an order of their own
            seen = docs[lang, source]
            columns = [pa.array([lang] * len(counts)), pa.array([source] * len(counts)), pa.array(list(counts), pa.binary()).cast(pa.string()),
                       pa.array(list(counts.values()), pa.int64()), pa.array([seen[w] for w in counts], pa.int64())]
            if counts:
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    return documents.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")


def vocabulary(documents: DataFrame, min_documents: int) -> DataFrame:
    """(lang, term, sources, counts): the terms in at least ``min_documents`` documents of their language.

    A term's list has one entry per source that uses it.  Tasks count before the
    shuffle, so a frequent term or a large source is only a few rows there.
    """
    by_source = (count_terms(documents).repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    found = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
    return (found.where(F.col("docs") >= min_documents).sortWithinPartitions("lang", "term")
            .select("lang", "term", F.col("uses.source").alias("sources"), F.col("uses.n").alias("counts")))


def audit_sources(documents: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Divergence between the sources of each language, and the terms that mark each source.

    Needs lang, source and text; null counts as empty text in all three, and other
    columns are ignored.  Returns lang, source, part, item, value and rank (from 1,
    largest value first, ties in binary order of item).  Part ``pair`` has each other
    source of the language with the divergence from it; part ``term`` has up to
    ``top_terms`` terms that the source uses more than its language does, by what they
    add to the divergence from the language as a whole.  Sources without any counted
    term take part; a source that is alone in its language has no pairs, and an empty
    table gives no rows.

    The result has a row for every two sources, so the list of sources is small
    beside it; that list, with one number each, is all that visits the driver.
    """
    spark = documents.sparkSession
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = stored(vocabulary(documents, min_documents), "source-terms")
    sources = stored(documents.select("lang", "source").distinct(), "sources")
    sizes = terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("use")).groupBy("lang", F.col("use.sources").alias("source"))
    totals = {(r.lang, r.source): r.n for r in sizes.agg(F.sum("use.counts").alias("n")).toLocalIterator()}
    kept = dict(terms.groupBy("lang").count().toLocalIterator())
    by_lang: dict[str, dict[str, int]] = defaultdict(dict)
    for lang, source in sources.orderBy("lang", "source").toLocalIterator():
        by_lang[lang][source] = totals.get((lang, source), 0) + kept.get(lang, 0)
    shared = spark.sparkContext.broadcast((dict(by_lang), kept))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang, kept = shared.value
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                block = batch.filter(pc.equal(batch.column(0), lang))
                whole = sum(by_lang[lang].values()) - (len(by_lang[lang]) - 1) * kept[lang]
                rows = _price_block(block, by_lang[lang], whole, top_terms)
                source, part, item, value = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows)), pa.array(source), pa.array(part), pa.array(item), pa.array(value, pa.int64())],
                                                 names=["lang", "source", "part", "item", "value"])

    priced = stored(terms.mapInArrow(price, "lang string, source string, part string, item string, value long"), "priced-terms")
    others = sources.withColumnRenamed("source", "item")
    sums = priced.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (sources.join(others, "lang").where("source != item").join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value")))
    best = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    marks = priced.where("part = 'term'").withColumn("rank", best).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", best).unionByName(marks)


def _price_block(block: pa.RecordBatch, sources: dict[str, int], whole: int, top_terms: int) -> list[tuple]:
    """(source, part, item, value) for a block of terms (lang, term, sources, counts) of one language.

    ``sources`` has each source's smoothed number of words, ``whole`` that of the language.
    """
    names = list(sources)
    term = pc.list_parent_indices(block.column(2)).to_numpy()
    user = pc.index_in(block.column(2).flatten(), pa.array(names)).to_numpy()
    count = block.column(3).flatten().to_numpy()
    order = np.lexsort((term, user))
    term, count, edges = term[order], count[order], np.searchsorted(user[order], np.arange(len(names) + 1))
    together = np.zeros(block.num_rows, np.int64)
    np.add.at(together, term, count)
    usual = share(together, whole)
    rows, lists = [], []
    for i, (name, total) in enumerate(sources.items()):
        ids, p = term[edges[i]:edges[i + 1]], share(count[edges[i]:edges[i + 1]], total)
        lists.append((ids, p))
        more = p > usual[ids]
        value = excess(p[more], usual[ids[more]])
        # terms of a block are in binary order, so the smaller id wins ties
        best = np.lexsort((ids[more], -value))[:top_terms]
        rows += zip([name] * len(best), ["term"] * len(best), block.column(1).take(pa.array(ids[more][best])).to_pylist(), value[best].tolist())
    absent = [int(share(0, total)) for total in sources.values()]
    for i, j in combinations(range(len(names)), 2):
        there, back = diverge(lists[i], lists[j], absent[i], absent[j], block.num_rows)
        rows += [(names[i], "pair", names[j], there), (names[j], "pair", names[i], back)]
    return rows


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary divergence between all sources, and the terms that mark each."""
    return audit_sources(read_table(spark, folder, "documents"))
