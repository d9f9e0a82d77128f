"""Pack tokenized documents into sequences of fixed length with little padding.

A document longer than a sequence fills whole sequences; what is left of each
document is placed by solving the cutting-stock problem over the histogram of
the left lengths.  A linear program finds how often to use each pattern of
lengths; its columns are generated by a knapsack dynamic program on the current
prices.  Patterns are rounded down, the few pieces over get patterns of their
own, and every piece finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakestar.llm.arrays import small_batches
from lakestar.llm.tables import read_table, stored

SEQUENCE = 2048
#: Lengths are planned in steps of this many tokens; pieces keep their own length.
STEP = 16
END_OF_TEXT = 1
#: How far the number of sequences may lie above the linear program's best.
NEAR_BEST = 0.001
#: Words whose ids a worker keeps at hand, each in some 350 bytes.  When there are more, it
#: goes on with the first of them: frequent words come early, most others never again.
KNOWN_WORDS, FIRST_WORDS = 200_000, 50_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordTokenizer:
    """The ids of a byte-level BPE tokenizer, remembered word by word.

    Such a tokenizer never joins what stands before a space with what follows,
    unless spaces repeat.  So a text can be split at single spaces, and words
    seen before need no second look.  Texts with repeated spaces or with special
    tokens go to the tokenizer whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [str(t) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.spelling = _Spelling(self.tokenizer)
        self.number_of: dict[str, int] = {}
        self.sizes, self.ids = np.empty(0, np.int64), np.empty(0, np.uint32)

    def forget(self, kept: int) -> None:
        """Forget all but the first ``kept`` words."""
        self.number_of = dict(islice(self.number_of.items(), kept))
        self.sizes = self.sizes[:kept].copy()
        self.ids = self.ids[:self.sizes.sum()].copy()

    def _letters(self, word: str) -> list[int]:
        """Ids of a word of letters only, with or without its space: one unit, so the merges apply at once."""
        return [t.id for t in self.model.tokenize(word.translate(self.spelling))]

    def _learn(self, words: list[str]) -> None:
        ids = [self._letters(w) if w.strip(" ").isalpha() else None for w in words]
        marks = {m: self.tokenizer.encode(m, add_special_tokens=False).ids for m in ".,"}
        for i, w in enumerate(words):
            if ids[i] is None and w[-1:] in marks and w[:-1].strip(" ").isalpha():
                ids[i] = self._letters(w[:-1]) + marks[w[-1]]
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            ids[i] = e.ids
        self.number_of.update(zip(words, range(len(self.sizes), len(self.sizes) + len(words))))
        self.sizes = np.concatenate((self.sizes, np.fromiter(map(len, ids), np.int64, len(ids))))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)))

    def _numbers(self, words: list[str]) -> np.ndarray:
        new = [w for w in dict.fromkeys(words) if w not in self.number_of]
        if new:
            self._learn(new)
        return np.fromiter(map(self.number_of.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """32-bit ids of each text; null is empty."""
        if len(self.number_of) > KNOWN_WORDS:
            self.forget(FIRST_WORDS)
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring(texts, "  ")
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words = split.flatten().dictionary_encode()
        first = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        distinct = words.dictionary.to_pylist()
        codes = words.indices.to_numpy()
        opening = [distinct[c] for c in codes[first]]
        numbers = self._numbers([" " + w for w in distinct])[codes]
        numbers[first] = self._numbers(opening)
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        starts = (np.cumsum(self.sizes) - self.sizes)[numbers]
        ids = self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]
        parts = np.split(ids, (ends - sizes)[first[1:]])
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            parts[i] = np.array(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
        return parts


class _Spelling(dict):
    """How the tokenizer spells each character's bytes, for str.translate."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.spell = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, point: int) -> str:
        self[point] = "".join(piece for piece, _ in self.spell(chr(point)))
        return self[point]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenizer_at(path: str) -> WordTokenizer:
    """The worker's tokenizer, kept from task to task."""
    if path not in _TOKENIZERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def token_pieces(documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and cut them at multiples of ``sequence``.

    A document's ids end with one more for the end of text; a null text is
    empty.  Every id lies in one piece.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokenizer_at(tokenizer), np.array([END_OF_TEXT], np.uint32)
        for batch in small_batches(batches, 1024):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.concatenate((ids, end))
                for start in range(0, len(ids), sequence):
                    piece = ids[start:start + sequence]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def solve_patterns(demand: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(times, {length: pieces}) that place ``demand[length]`` pieces in bins of ``capacity``.

    Work and memory depend on the number of lengths, not of pieces.
    """
    lengths = np.array(sorted(demand, reverse=True), int)
    if not len(lengths):
        return []
    need = np.array([demand[n] for n in lengths], float)
    patterns = np.diag(capacity // lengths).astype(float)  # one column per pattern in use
    inverse, times = np.diag(1 / np.diag(patterns)), need / np.diag(patterns)
    for _ in range(50 * len(lengths)):
        column, value = best_pattern(lengths, inverse.sum(axis=0), capacity)
        if value <= 1 + NEAR_BEST:  # no solution needs fewer bins than this one's number divided by value
            break
        step = inverse @ column
        ratio = np.where(step > 1e-9, np.maximum(times, 0) / np.where(step > 1e-9, step, 1), np.inf)
        out = int(np.argmin(ratio))
        step[out] -= 1
        patterns[:, out] = column
        row, count = inverse[out] / (step[out] + 1), times[out] / (step[out] + 1)
        inverse -= np.outer(step, row)
        times = times - step * count
    times = np.floor(np.maximum(np.linalg.solve(patterns, need), 0) + 1e-6).astype(int)
    left = need.astype(int)
    plan = []
    for count, column in zip(times, patterns.T.astype(int)):
        count = min([count, *(left[column > 0] // column[column > 0])])
        if count > 0:
            plan.append((int(count), column))
            left -= count * column
    while left.any():  # at most a few pieces for each length: fill one bin after the other, longest first
        column, room = np.zeros_like(left), capacity
        for i, n in enumerate(lengths):
            column[i] = min(left[i], room // n)
            room -= column[i] * n
        plan.append((1, column))
        left -= column
    return [(count, {int(n): int(c) for n, c in zip(lengths, column) if c}) for count, column in plan]


def best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The dearest set of pieces that fits, with repeats (unbounded knapsack)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(lengths.min(), capacity + 1):
        values = np.where(lengths <= room, best[np.maximum(room - lengths, 0)] + prices, -1)
        at = int(np.argmax(values))
        if values[at] > best[room - 1] + 1e-12:
            best[room], last[room] = values[at], at
        else:
            best[room] = best[room - 1]
    column, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if last[room] < 0 or best[room] == best[room - 1]:
            room -= 1
        else:
            column[last[room]] += 1
            room -= lengths[last[room]]
    return column, best[capacity]


def ranked(pieces: DataFrame, cells: int = 1024) -> DataFrame:
    """Number the pieces of each planned length from 0 (column place).

    Pieces of one length are numbered within cells of their id's hash, and the
    cells' sizes give the offsets, so no task orders a whole length.
    """
    pieces = pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "start"), F.lit(cells)))
    sizes = pieces.groupBy("planned", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("planned").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("planned", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("planned", "cell").orderBy("doc_id", "start")
    return (pieces.withColumn("place", F.row_number().over(within) - 1).join(offsets, ["planned", "cell"])
            .withColumn("place", F.col("place") + F.col("offset")).drop("cell", "offset"))


def pack(pieces: DataFrame, sequence: int = SEQUENCE, step: int = STEP) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, start, length and more).

    Pieces of one sequence follow each other without gaps.  Repeated rows are
    packed as often as they occur.
    """
    planned = stored(pieces.withColumn("planned", F.ceil(F.col("length") / step).cast("int")), "pieces")
    demand = {r["planned"]: r["count"] for r in planned.groupBy("planned").count().collect()}  # one row per length
    places, first_sequence, first_place = [], 0, Counter()
    for times, pattern in solve_patterns(demand, sequence // step):
        for length, count in pattern.items():
            places.append((length, first_place[length], count, first_sequence))
            first_place[length] += times * count
        first_sequence += times
    table = planned.sparkSession.createDataFrame(places, "planned int, from_place long, per_sequence long, from_sequence long")
    table = table.groupBy("planned").agg(F.sort_array(F.collect_list(F.struct("from_place", "per_sequence", "from_sequence"))).alias("slots"))
    slot = F.element_at(F.filter("slots", lambda s: s["from_place"] <= F.col("place")), -1)
    placed = (ranked(planned).join(stored(table, "slots"), "planned").withColumn("slot", slot).withColumn(
        "sequence_id", F.col("slot.from_sequence") + F.floor((F.col("place") - F.col("slot.from_place")) / F.col("slot.per_sequence"))))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("planned"), "place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack(token_pieces(read_table(spark, folder, "documents"), tokenizer_path()))


def pack_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Corpus stage: the pieces of all documents with their places."""
    return pack(token_pieces(docs, tokenizer_path()))
