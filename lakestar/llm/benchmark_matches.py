"""Find passages of test sets in documents.

Every run of ``words`` words of a test item is a pattern.  All patterns are looked
for at once, by the method of Wu and Manber: a table tells for the last characters
read how far the next possible match is, so that most of a text is skipped; where
the distance is none, a hash of these characters selects the patterns to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.arrays import small_batches, texts_of
from lakestar.llm.tables import read_table, stored
from lakestar.llm.words import words_of

#: Bytes that decide how far to skip; shorter patterns use fewer.
SUFFIX = 10
#: Bytes of patterns that a task holds at once; a larger test set is searched in several passes.
PATTERN_BYTES = 1 << 23


class Patterns(NamedTuple):
    """Patterns of similar length, and what it takes to find them by their first ``head`` bytes."""
    head: int
    suffix: int
    skip: dict[bytes, int]
    buckets: dict[bytes, dict[bytes, list[tuple[bytes, int]]]]


def plain(text: bytes) -> bytes:
    """Lower-case words between single blanks, one at either end."""
    return b" %b " % b" ".join(words_of(text))


def item_windows(items: DataFrame, words: int) -> DataFrame:
    """(pattern, items): all runs of ``words`` words of ``items`` (item_id, text); a shorter item is one run."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                found = words_of(text)
                rows += [(b" %b " % b" ".join(found[i:i + words]), item) for i in range(max(len(found) - words, 0) + 1) if found]
            if rows:
                pattern, item = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(pattern, pa.binary()), pa.array(item, pa.string())], names=["pattern", "item"])

    return (items.select(F.col("item_id").cast("string"), "text").mapInArrow(cut, "pattern binary, item string")
            .groupBy("pattern").agg(F.collect_set("item").alias("items")))


def prepare(patterns: list[bytes]) -> list[Patterns]:
    """Tables for the search.  Patterns are grouped by length, so that a short one doesn't slow down the rest."""
    groups: dict[int, list[int]] = {}
    for i, pattern in enumerate(patterns):
        groups.setdefault(len(pattern).bit_length() if len(pattern) < 32 else 6, []).append(i)
    tables = []
    for members in groups.values():
        head = min(len(patterns[i]) for i in members)
        suffix = min(SUFFIX, head)
        skip, buckets = {}, {}
        for i in members:
            start = patterns[i][:head]
            for end in range(suffix, head + 1):
                block = start[end - suffix:end]
                skip[block] = min(skip.get(block, head), head - end)
            buckets.setdefault(start[-suffix:], {}).setdefault(start, []).append((patterns[i], i))
        tables.append(Patterns(head, suffix, skip, buckets))
    return tables


def occurrences(text: bytes, patterns: Patterns) -> Iterator[tuple[int, int]]:
    """(start, number of the pattern) of every place where one occurs."""
    head, suffix, skip, buckets = patterns
    furthest, at = head - suffix + 1, head
    while at <= len(text):
        block = text[at - suffix:at]
        step = skip.get(block, furthest)
        if not step:
            for pattern, number in buckets[block].get(text[at - head:at], ()):
                if text.startswith(pattern, at - head):
                    yield at - head, number
        at += step or 1


def hit_words(text: bytes, found: list[tuple[int, int]], sizes: list[int]) -> list[tuple[int, int]]:
    """Runs (start, end) of words inside any of the places ``found``; ``sizes`` are the words of each pattern."""
    blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    starts = np.searchsorted(blanks, [start for start, _ in found])
    change = np.zeros(len(blanks) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + [sizes[number] for _, number in found], -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False, append=False))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def search(documents: DataFrame, patterns: list[tuple[bytes, list[str]]]) -> DataFrame:
    """``documents`` (doc_id, text, part) without text, with n_words, the spans of words hit, and the items found."""
    tables = prepare([pattern for pattern, _ in patterns])
    sizes = [pattern.count(b" ") - 1 for pattern, _ in patterns]
    shared = documents.sparkSession.sparkContext.broadcast((tables, sizes, [items for _, items in patterns]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, sizes, items_of = shared.value
        for batch in small_batches(batches):
            n_words, spans, items = [], [], []
            for text in map(plain, texts_of(batch.column(1))):
                found = [place for table in tables for place in occurrences(text, table)]
                n_words.append(text.count(b" ") - 1 if len(text) > 2 else 0)
                spans.append(hit_words(text, found, sizes) if found else [])
                items.append(sorted({item for _, number in found for item in items_of[number]}))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(n_words, pa.int64()), pa.array(spans, SPANS),
                                              pa.array(items, pa.list_(pa.string()))], names=["doc_id", "text_key", "n_words", "spans", "items"])

    return documents.mapInArrow(scan, "doc_id long, text_key string, n_words long, spans array<struct<start:long,end:long>>, items array<string>")


def find_items(documents: DataFrame, items: DataFrame, words: int = 10, pattern_bytes: int = PATTERN_BYTES) -> DataFrame:
    """Words of each of ``documents`` (doc_id, text) that lie in a passage of ``items`` (item_id, text).

    A passage is a run of ``words`` words of an item, or a whole shorter item.
    Returns doc_id, n_words, spans (start and end, counted in words from 0, end
    exclusive; ordered and apart) and items (the item_id of those found, as text in
    binary order).  Null and empty texts have no words and match nothing.  An item
    without id is looked for, but can't be named.  Repeated rows each keep their own.

    The patterns are measured before they are sent to tasks.  Test sets with more
    than ``pattern_bytes`` of them are searched in several passes, whose results
    are put together by document.
    """
    windows = stored(item_windows(items, words), "item-windows")
    size = windows.agg(F.sum(F.octet_length("pattern"))).first()[0] or 0
    passes = 1 + size // pattern_bytes
    key = F.lit("") if passes == 1 else F.sha2(F.coalesce("text", F.lit("")), 256)
    texts = documents.select("doc_id", "text", key.alias("text_key"))
    found = []
    for number in range(passes):
        chosen = windows.where(F.pmod(F.xxhash64("pattern"), F.lit(passes)) == number)
        found.append(search(texts, [(bytes(r.pattern), r["items"]) for r in chosen.toLocalIterator()]))
    if passes == 1:
        return found[0].drop("text_key")
    merged = reduce(DataFrame.union, found).groupBy("doc_id", "text_key").agg(
        F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.count("*").alias("n"))
    copies = F.expr(f"explode(array_repeat(0, cast(n div {passes} as int)))")
    merged = merged.select("doc_id", "n_words", "spans", "items", copies).drop("col")
    return merged.mapInArrow(_join_spans, merged.schema)


def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Order the spans of each row and join those that meet."""
    for batch in batches:
        rows = []
        for spans in batch.column(2).to_pylist():
            joined = []
            for start, end in sorted((s["start"], s["end"]) for s in spans):
                if joined and start <= joined[-1][1]:
                    start, end = joined[-1][0], max(end, joined.pop()[1])
                joined.append((start, end))
            rows.append(joined)
        yield batch.set_column(2, "spans", pa.array(rows, SPANS))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark texts, and a digest of which."""
    found = find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
