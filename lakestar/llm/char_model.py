"""Quality classifier: how surprising a text's characters are to a model of trusted text.

The model is an interpolated Kneser-Ney model with modified discounts over
4-grams of characters of any script.  It counts every trusted document.  Counts
and chances are tables that grow with the corpus; each document's grams are added
up and joined with them.  A text is rejected when it is more surprising than nearly
all trusted texts of its language, with allowance for its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.llm.arrays import BASE, MIX, even_batches
from lakestar.llm.id_filter import only_likely
from lakestar.llm.tables import DOCUMENT_COLUMNS, packed, read_table, stored

ORDER = 4
#: Bits of a code point; the three characters before one fit a long.
POINT = 21
#: Grams that nearly every document has would make as many joined rows as there
#: are documents.  Tasks hold the chances of this many; all others are joined.
FREQUENT = 1 << 16
#: Bytes of text that a task handles at once; their grams take some 100 times the memory.
BATCH = 1 << 19
#: With little text a discount could be nothing, and unseen grams impossible.
LEAST_DISCOUNT = 0.05
#: The share of a language's trusted texts that must pass.
KEPT_SHARE = 0.99
#: Characters beyond which a longer text says little more about its perplexity.
STEADY_SIZE = 3000


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Each character, and the three before it as one number; the text starts after spaces."""
    points = np.frombuffer((" " * (ORDER - 1) + text).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return (points[:-3] << np.uint64(2 * POINT)) | (points[1:-2] << np.uint64(POINT)) | points[2:-1], points[3:]


def gram_codes(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One 64-bit number for each gram."""
    return before * BASE + last * MIX


def count_grams(texts: DataFrame) -> DataFrame:
    """(before, last, n) over all rows of ``texts`` (text); tasks add up half a megabyte of text at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in even_batches(batches, [0], 4096, BATCH):
            found = [grams(text) for text in batch.column(0).to_pylist() if text]
            if found:
                before, last = map(np.concatenate, zip(*found))
                _, at, n = np.unique(gram_codes(before, last), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (before[at], last[at], n)], names=["before", "last", "n"])

    return texts.select("text").mapInArrow(count, "before long, last long, n long").groupBy("before", "last").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``counts`` (before, last, n) with the bits (-log2 of the probability) of every gram; n is 0 for those not in the model's text.

    The highest order uses counts, lower ones the number of different
    characters seen before; discounts for one, two and more follow from how many
    grams were seen once to four times.
    """
    orders = [counts]
    for size in range(ORDER - 2, -1, -1):
        shorter = F.col("before").bitwiseAND(F.lit((1 << POINT * size) - 1))
        orders.append(orders[-1].groupBy(shorter.alias("before"), "last").agg(F.count_if(F.col("n") > 0).alias("n")))
    chances = None
    for size, level in enumerate(reversed(orders)):  # size: how many characters before the last count
        seen = level.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)), F.count("*")).first()
        times = [k + 1 for k in seen[:4]]
        base = times[0] / (times[0] + 2 * times[1])
        cuts = [min(max(k - (k + 1) * base * times[k] / times[k - 1], LEAST_DISCOUNT), k) for k in (1, 2, 3)]
        taken = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
        alike = Window.partitionBy("before")
        level = level.withColumn("taken", taken).select("*", F.sum("n").over(alike).alias("total"), F.sum("taken").over(alike).alias("free"))
        if chances is None:
            level = level.withColumn("lower", F.lit(1 / max(seen[4], 1)))
        else:
            shorter = F.col("before").bitwiseAND(F.lit((1 << POINT * (size - 1)) - 1))
            level = level.withColumn("shorter", shorter).join(chances.toDF("shorter", "last", "lower"), ["shorter", "last"])
        chance = F.when(F.col("total") > 0, (F.col("n") - F.col("taken") + F.col("free") * F.col("lower")) / F.col("total")).otherwise(F.col("lower"))
        chances = level.select("before", "last", chance.alias("chance"))
    return chances.select("before", "last", (-F.log2("chance")).alias("bits"))


def train(texts: DataFrame, trusted: DataFrame, but: DataFrame | None = None) -> DataFrame:
    """(before, last, uses, bits) of every gram in ``texts``, by a model of the texts in ``trusted``, without those of them in ``but``."""
    uses = count_grams(texts).select("before", "last", F.col("n").alias("uses"), F.lit(0).cast("long").alias("n"))
    known = count_grams(trusted)
    if but is not None:
        known = known.union(count_grams(but).select("before", "last", -F.col("n")))
    known = known.select("before", "last", F.lit(0).cast("long").alias("uses"), "n")
    counts = stored(uses.union(known).groupBy("before", "last").agg(F.sum("uses").alias("uses"), F.sum("n").alias("n")), "gram-counts")
    return stored(counts.drop("n").join(kneser_ney(counts.drop("uses")), ["before", "last"]), "gram-bits")


def perplexities(texts: DataFrame, model: DataFrame) -> DataFrame:
    """(text_key, perplexity) of every different text in ``texts`` (text, text_key) that is not empty, per character."""
    frequent = model.orderBy(F.desc("uses"), "before", "last").limit(FREQUENT).toPandas()
    codes = gram_codes(*(frequent[c].to_numpy(np.int64).astype(np.uint64) for c in ("before", "last")))
    order = np.argsort(codes)
    shared = texts.sparkSession.sparkContext.broadcast((codes[order], frequent["bits"].to_numpy(float)[order]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bits = shared.value
        for batch in even_batches(batches, [0], 1024, BATCH):
            sums, sizes, rare = [], [], []
            for text in batch.column(0).to_pylist():
                before, last = grams(text)
                wanted = gram_codes(before, last)
                at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
                known = held[at] == wanted
                sums.append(float(bits[at[known]].sum()))
                sizes.append(len(last))
                others = np.flatnonzero(~known)
                _, first, n = np.unique(wanted[others], return_index=True, return_counts=True)
                rare.append((before[others[first]], last[others[first]], n))
            ends = pa.array(np.cumsum([0, *(len(n) for *_, n in rare)]), pa.int32())
            parts = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*rare)]
            rows = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(parts, names=["before", "last", "n"]))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(sums, pa.float64()), pa.array(sizes, pa.int64()), rows],
                                             names=["text_key", "bits", "size", "rare"])

    added = texts.select("text", "text_key").where("text != ''").mapInArrow(
        add_up, "text_key long, bits double, size long, rare array<struct<before: long, last: long, n: long>>")
    added = stored(added, "document-grams")
    joined = (added.select("text_key", F.inline("rare")).join(model.select("before", "last", F.col("bits").alias("each")), ["before", "last"])
              .select("text_key", (F.col("n") * F.col("each")).alias("bits"), F.lit(0).cast("long").alias("size")))
    # copies of a text add as much to its bits as to its size
    return (added.select("text_key", "bits", "size").union(joined).groupBy("text_key")
            .agg(F.pow(F.lit(2.0), F.sum("bits") / F.sum("size")).alias("perplexity")))


def quality_filter(documents: DataFrame, trusted_ids: DataFrame, kept_share: float = KEPT_SHARE) -> DataFrame:
    """The documents that are no more surprising than trusted text of their language.

    ``trusted_ids`` has the doc_id of trusted documents.  A document's surprise
    is its bits per character above the median of its language, in units of the
    spread that its length leads one to expect.  Each language's limit is the
    quantile that ``kept_share`` of its trusted texts stay below, a little wider
    where they are few.  Adds perplexity, surprise and surprise_limit.

    Languages without trusted text (null counts as one) are held against all
    trusted text.  Null and empty texts are rejected; without any trusted text
    all others are kept.
    """
    added = ("perplexity", "surprise", "surprise_limit")
    columns = [c for c in documents.columns if c not in added]
    ids = trusted_ids.select("doc_id").where("doc_id is not null").distinct()
    # texts are counted where they lie: only the few that the filter lets through by chance have to move
    named = documents.select("doc_id", "text").where("doc_id is not null")
    likely = only_likely(named, ids)
    others = stored(likely.select("doc_id").distinct().join(ids, "doc_id", "left_anti"), "untrusted-ids")
    model = train(documents, likely, but=only_likely(named, others).join(others, "doc_id", "left_semi"))
    text_key = F.when(F.col("text") != "", F.xxhash64("text"))
    found, own = packed(stored(perplexities(documents.select("text", text_key.alias("text_key")), model), "text-perplexity"), documents)
    key, size = f"{own}key", f"{own}size"
    scored = (documents.select(*columns, text_key.alias(key), F.length("text").alias(size)).join(found, F.col(key) == F.col(f"{own}.text_key"))
              .select(*columns, size, F.col(f"{own}.perplexity").alias("perplexity")))
    trusted = stored(scored.select("doc_id", "lang", F.col(size).alias("size"), "perplexity"), "perplexity").join(ids, "doc_id", "left_semi")
    trusted = trusted.withColumn("bits", F.log2("perplexity"))
    usual = trusted.groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("bits", 0.5, 10000).alias("usual"))
    usual = stored(usual, "usual-bits")
    all_usual = trusted.agg(F.percentile_approx("bits", 0.5, 10000)).first()[0]
    surprise = _surprise(F.col("bits"), F.coalesce("usual", F.lit(all_usual)), F.col("size"))
    measured = trusted.join(usual, F.col("lang").eqNullSafe(F.col("of"))).select("of", "usual", surprise.alias("surprise"))
    limit = F.percentile_approx("surprise", kept_share, 10000) * (1 + F.lit(10) / F.count("*"))
    limits = stored(measured.groupBy("of", "usual").agg(limit.alias("own_limit")), "surprise-limits")
    all_limit = measured.agg(limit).first()[0] if all_usual is not None else None
    limits, own = packed(limits, scored)
    surprise = _surprise(F.log2("perplexity"), F.coalesce(f"{own}.usual", F.lit(all_usual)), F.col(size))
    return (scored.join(limits, F.col("lang").eqNullSafe(F.col(f"{own}.of")), "left")
            .withColumn("surprise", surprise).withColumn("surprise_limit", F.coalesce(f"{own}.own_limit", F.lit(all_limit).cast("double")))
            .where("surprise_limit is null or surprise <= surprise_limit").select(*columns, *added))


def _surprise(bits: Column, usual: Column, size: Column) -> Column:
    return (bits - usual.cast("double")) / F.sqrt(1 / size + F.lit(1 / STEADY_SIZE))


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return read_table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that the classifier keeps, with their perplexity and the limit of their language."""
    documents = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    return quality_filter(documents, trusted_documents(spark, folder)).drop("text")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Corpus stage: drop documents that the classifier rejects."""
    return quality_filter(docs, trusted_documents(spark, folder)).select(DOCUMENT_COLUMNS)
