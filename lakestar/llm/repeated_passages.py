"""Remove every passage of at least ``LENGTH`` bytes that occurs more than once in a corpus.

Each string of that length is looked up under its anchor: the run of ``ANCHOR``
bytes in it with the least hash.  Equal strings have equal anchors, and
neighbouring strings mostly share theirs, so a document is a row of short
stretches with one anchor each.

1. Anchors are counted.  A filter of fixed size tells which occur again, and
   which of those in different stretches.
2. A stretch that occurs again as a whole does so with all its strings; names tell.
3. Only where stretches of one anchor differ are their bytes gathered, equal ones
   of a task as one row, and their strings compared.
4. Documents lose the bytes that those strings cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.arrays import BASE, run_hashes, small_batches, span_hashes, texts_of, window_argmin
from lakestar.llm.tables import read_table, stored

LENGTH, ANCHOR = 200, 32
#: Size of the anchor filter, as a power of two.  A full filter costs time, never results.
FILTER_BITS = 27
#: Bytes of stretches that a task holds at once, while it gathers and while it compares them.
#: A comparison takes some 100 times the memory.
GATHERED_BYTES, COMPARED_BYTES = 16 << 20, 1 << 20
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def stretches(data: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, anchor hash) of each run of starts whose strings share an anchor."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = run_hashes(data, anchor)
    at = window_argmin(hashes, length - anchor + 1)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return first, np.append(first[1:], len(at)) - 1, hashes[at[first]]


def repeated_anchors(documents: DataFrame, length: int, anchor: int) -> np.ndarray:
    """Two bits for each slot of anchor hashes: does one of its anchors occur again, and in different stretches?

    Each number holds the first bit of 32 slots, and above them their second.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2048):
            hashes, names = [], []
            for text in texts_of(batch.column(0)):
                data = np.frombuffer(text, np.uint8)
                first, last, found = stretches(data, length, anchor)
                hashes.append(found)
                names.append(span_hashes(data, first, last + length))
            hashes, names = np.concatenate(hashes), np.concatenate(names)
            _, at, n = np.unique(hashes + names * BASE, return_index=True, return_counts=True)
            columns = [hashes[at].view(np.int64), names[at].view(np.int64), np.minimum(n, 2).astype(np.int8)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "name", "n"])

    counts = (documents.select("text").mapInArrow(count, "anchor long, name long, n byte").groupBy("anchor")
              .agg(F.sum("n").alias("n"), (F.min("name") < F.max("name")).alias("differ")).where("n > 1"))
    slot = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(if(differ, 4294967297L, 1L), cast(shiftrightunsigned(anchor, {64 - FILTER_BITS}) & 31 as int))")
    words = counts.groupBy(F.shiftright(slot, 5).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 5), np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def gather(documents: DataFrame, length: int, anchor: int) -> DataFrame:
    """Stretches whose anchor may occur again, as two kinds of rows.

    Occurrences have doc_id, first, last and name; contents, one per name and
    task, have name, anchor, n and content.  Only stretches whose anchor may stand
    in different ones have contents.
    """
    marked = documents.sparkSession.sparkContext.broadcast(repeated_anchors(documents, length, anchor))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, list] = {}
        size = 0
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                first, last, hashes = stretches(np.frombuffer(text, np.uint8), length, anchor)
                slots = hashes >> np.uint64(64 - FILTER_BITS)
                bits = marked.value[(slots >> np.uint64(5)).astype(np.int64)] >> (slots & np.uint64(31))
                again, differ = bits & np.uint64(1) == 1, bits >> np.uint64(32) & np.uint64(1) == 1
                for a, b, key, compared in zip(first[again].tolist(), last[again].tolist(), hashes[again].view(np.int64).tolist(), differ[again].tolist()):
                    content = text[a:b + length]
                    name = int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "little", signed=True)
                    rows.append((doc_id, a, b, name))
                    if not compared:
                        continue
                    if name in seen:
                        seen[name][1] += 1
                    else:
                        seen[name] = [key, 1, content]
                        size += len(content)
            if rows:
                yield _rows(*zip(*rows))
            if size > GATHERED_BYTES:
                yield _contents(seen)
                seen, size = {}, 0
        if seen:
            yield _contents(seen)

    return documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        find, "doc_id long, first int, last int, name long, anchor long, n long, content binary")


def _rows(doc_id: tuple, first: tuple, last: tuple, name: tuple) -> pa.RecordBatch:
    none = pa.nulls(len(name), pa.int64())
    columns = [pa.array(doc_id, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(name, pa.int64()),
               none, none, pa.nulls(len(name), pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=GATHERED)


def _contents(seen: dict[int, list]) -> pa.RecordBatch:
    anchor, n, content = zip(*seen.values())
    none = pa.nulls(len(n), pa.int32())
    columns = [pa.nulls(len(n), pa.int64()), none, none, pa.array(list(seen), pa.int64()), pa.array(anchor, pa.int64()),
               pa.array(n, pa.int64()), pa.array(content, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=GATHERED)


GATHERED = ["doc_id", "first", "last", "name", "anchor", "n", "content"]


def compare(contents: DataFrame, length: int) -> DataFrame:
    """(name, runs): for each stretch the runs of its strings that occur again, as pairs of first and last."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in small_batches(batches, 1024):
            held.append(batch)
            size += batch.nbytes
            if size > COMPARED_BYTES and held[0]["anchor"][0] != batch["anchor"][-1]:  # compare whole anchors, keep the last one for what follows
                rows = pa.Table.from_batches(held).combine_chunks()
                anchors = rows["anchor"].to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))
                if cut:
                    yield from _repeats(rows.slice(0, cut), length)
                    held = rows.slice(cut).to_batches()
                    size = sum(b.nbytes for b in held)
        if held:
            yield from _repeats(pa.Table.from_batches(held), length)

    parts = int(contents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return contents.repartition(parts, "anchor").sortWithinPartitions("anchor").mapInArrow(match, "name long, runs array<int>")


def _repeats(rows: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    names, first, group = np.unique(rows["name"].to_numpy(), return_index=True, return_inverse=True)
    n = np.bincount(group, rows["n"].to_numpy())
    contents = rows["content"].take(pa.array(first)).to_pylist()
    sizes = np.array([len(c) for c in contents])
    starts = np.cumsum(sizes) - sizes
    strings = run_hashes(np.frombuffer(b"".join(contents), np.uint8), length)
    count = sizes - length + 1
    owner = np.repeat(np.arange(len(names)), count)
    ends = np.cumsum(count)
    place = np.arange(ends[-1]) - np.repeat(ends - count, count)
    _, which = np.unique(strings[starts[owner] + place], return_inverse=True)
    again = np.bincount(which, n[owner])[which] > 1
    change = np.flatnonzero(np.diff(again.astype(np.int8), prepend=0) | (place == 0))
    stop = np.append(change[1:], len(again)) - 1
    run = again[change]
    change, stop = change[run], stop[run]
    of, at = np.unique(owner[change], return_index=True)
    pairs = np.column_stack((place[change], place[stop])).astype(np.int32).ravel()
    if len(of):
        runs = pa.ListArray.from_arrays(pa.array(np.append(2 * at, len(pairs)).astype(np.int32)), pa.array(pairs))
        yield pa.RecordBatch.from_arrays([pa.array(names[of]), runs], names=["name", "runs"])


def remove_repeats(documents: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Each row of ``documents`` (doc_id, text) without the passages that occur again.

    Every string of ``length`` bytes that also starts anywhere else in the corpus,
    its own text included, goes from all its places.  Texts count as UTF-8, null
    as empty, so ``kept`` may cut characters.  Needs one row per doc_id; rows
    without id stay as they are.
    """
    gathered = stored(gather(documents, length, anchor), "passages")
    places = gathered.where("content is null").select("doc_id", "first", "last", "name")
    copied = places.groupBy("name").agg(F.count("*").alias("n"), F.max(F.col("last") - F.col("first")).alias("end")).where("n > 1")
    runs = compare(gathered.where("content is not null").select("name", "anchor", "n", "content"), length)
    runs = stored(runs.union(copied.select("name", F.array(F.lit(0), "end"))), "passage-runs")
    shift = F.transform("runs", lambda x: x + F.col("first"))
    spans = places.join(runs, "name").select("doc_id", shift.alias("runs"))
    spans = spans.groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [(doc_id, *_cut(text, runs, length)) for doc_id, text, runs in
                    zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), batch.column(2).to_pylist())]
            types = [*[pa.int64()] * 4, pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=NAMES)

    return documents.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(cut, RESULT)


NAMES = [field.split()[0] for field in RESULT.split(", ")]


def _cut(text: bytes, runs: list[int] | None, length: int) -> tuple[int, int, int, str, bytes]:
    covered = np.zeros(len(text) + 1, np.int32)
    if runs:
        pairs = np.array(runs).reshape(-1, 2)
        np.add.at(covered, pairs[:, 0], 1)
        np.add.at(covered, pairs[:, 1] + length, -1)
    gone = np.cumsum(covered)[:-1] > 0
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses, and a digest of what it keeps."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
