"""Draw the documents that look most like a target text, by importance weights.

Features are runs of words, hashed into buckets.  A bucket is worth the logarithm
of how much more frequent it is in the target than in the corpus, a document the
mean over its features.  Random noise from a hash of the id turns the best scores
into a weighted draw without replacement.

Corpora repeat lines.  To count features, texts are therefore cut at line breaks;
the features of each different line are counted once and multiplied by how often
the line occurs.  Runs that go over a line break are added separately.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.llm.arrays import small_batches, texts_of
from lakestar.llm.tables import read_table, stored
from lakestar.llm.words import words_of

BUCKETS = 10_000
#: Weights and scores are whole numbers of this part of a natural logarithm.
PRECISION = 1000


class BucketOf(dict):
    """Bucket of each feature; remembers the first ones it meets."""

    def __init__(self, buckets: int, remembered: int = 1 << 18) -> None:
        super().__init__()
        self.buckets, self.remembered = buckets, remembered

    def __missing__(self, feature: bytes) -> int:
        bucket = crc32(feature) % self.buckets
        if len(self) < self.remembered:
            self[feature] = bucket
        return bucket


def features(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of one to ``longest`` words."""
    found = words
    for size in range(2, longest + 1):
        found = found + [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)]
    return found


def crossing_features(text: bytes, longest: int) -> list[bytes]:
    """The runs of two to ``longest`` words that go over a line break."""
    found, before = [], []
    for line in text.split(b"\n"):
        words = words_of(line)
        near = before + words[:longest - 1]
        for end in range(len(before) + 1, len(near) + 1):
            found += [b" ".join(near[start:end]) for start in range(max(0, end - longest), len(before))]
        before = (before + words)[1 - longest:]
    return found


def _add_up(rows: DataFrame, features_of: Callable[[bytes], list[bytes]], buckets: int) -> DataFrame:
    """(bucket, n): features of ``rows`` (text, n), each counted n times; a task sends one number per bucket."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, bucket_of = np.zeros(buckets, np.int64), BucketOf(buckets)
        for batch in small_batches(batches, 4096):
            found = [list(map(bucket_of.__getitem__, features_of(text))) for text in texts_of(batch.column(0))]
            times = np.repeat(batch.column(1).to_numpy(), [len(f) for f in found])
            np.add.at(totals, np.fromiter((b for f in found for b in f), np.int64, len(times)), times)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(totals)], names=["bucket", "n"])

    return rows.mapInArrow(add_up, "bucket long, n long")


def count_features(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of ``texts`` (text) fall into each bucket."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("n"))
    counts = _add_up(lines, lambda line: features(words_of(line), longest), buckets)
    if longest > 1:
        counts = counts.union(_add_up(texts.select("text", F.lit(1).cast("long")), lambda text: crossing_features(text, longest), buckets))
    totals = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of how much likelier each bucket is in the target, smoothed by one, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([floor(PRECISION * log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())])


def weigh(documents: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the mean gain over each document's features, rounded down."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain_of, bucket_of = shared.value, BucketOf(len(shared.value))
        for batch in small_batches(batches, 4096):
            sizes, counts, weights = [], [], []
            for text in texts_of(batch.column(1)):
                words = words_of(text)
                found = features(words, longest)
                total = int(gain_of[np.fromiter(map(bucket_of.__getitem__, found), np.int64, len(found))].sum())
                sizes.append(len(words)), counts.append(len(found)), weights.append(total // max(len(found), 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, counts, weights))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Gumbel noise from a hash of the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-PRECISION * F.log(-F.log((number + 0.5) / 2.0 ** 32)))


def importance_ranks(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
                     buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Score each of ``documents`` (doc_id, text) by its likeness to ``target`` (text) and rank those drawn.

    Of the documents with at least ``min_words`` words, the ``percent`` with the
    highest scores are drawn, equal scores in order of doc_id.  Returns doc_id,
    n_words, n_features, weight, score and rank; rank is null for the others.
    A null text is empty and weighs 0, repeated rows are drawn one by one, and
    other columns are ignored.  An empty target leaves all weights near those of
    an even one.

    Scores are whole numbers within a few ten thousand, and noise spreads even
    equal texts over thousands of them.  Ranks are therefore counted by score
    first; no task orders more than the documents of one score.
    """
    gains = bucket_gains(count_features(documents, longest, buckets), count_features(target, longest, buckets))
    scored = weigh(documents, gains, longest).withColumn("score", F.col("weight") + noise(seed))
    scored = stored(scored.withColumn("fits", F.col("n_words") >= min_words), "importance-scores")
    draws = scored.where("fits").count() * percent // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = scored.where("fits").groupBy("score").agg(F.count("*").alias("n")).select(
        "score", F.lit(True).alias("fits"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"))
    in_level = Window.partitionBy("score", "fits").orderBy("doc_id")
    rank = F.col("before") + F.row_number().over(in_level)
    return (scored.join(levels.where(F.col("before") < draws), ["score", "fits"], "left").withColumn("rank", rank)
            .select("doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= draws, F.col("rank")).alias("rank")))


def drawn_documents(documents: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The rows of ``documents`` that ``importance_ranks`` draws; rows with one doc_id come together."""
    ids = importance_ranks(documents, target, **options).where("rank is not null").select(F.col("doc_id").alias("drawn"))
    return documents.join(ids, F.col("doc_id").eqNullSafe(F.col("drawn")), "left_semi")


def target_like(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document and the ranks of the tenth most like the benchmark texts."""
    ranked = importance_ranks(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark").select("text"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
