"""Winnowing fingerprints, and how like a document is to its edited text and its neighbour.

The fingerprint keeps the least hash of every window of k-grams, with its
position.  Two texts that share a passage of at least ``GRAM + WINDOW - 1``
characters therefore share a hash.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.arrays import run_hashes, small_batches, window_minima
from lakestar.llm.tables import read_table

GRAM, WINDOW = 16, 48
SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def fingerprint(text: str, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """(position, hash) of the chosen k-grams; a text shorter than one is one gram, an empty one has none."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes = run_hashes(points, min(gram, len(points))) if len(points) else np.empty(0, np.uint64)
    at = window_minima(hashes, window)
    return np.column_stack((at, hashes[at] >> np.uint64(32))).astype("<u4")


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of hashes that two fingerprints have in common; 1 for two empty ones."""
    a, b = np.unique(one[:, 1]), np.unique(other[:, 1])
    both = len(np.intersect1d(a, b, assume_unique=True))
    total = len(a) + len(b) - both
    return both / total if total else 1.0


def written(marks: np.ndarray) -> str:
    """Base64 of little-endian 32-bit pairs of position and hash."""
    return base64.b64encode(marks.tobytes()).decode()


def beside_next(documents: DataFrame) -> DataFrame:
    """Deal rows into ranges of doc_id, each with the first row of the next range behind it.

    Range limits are ids of the table, four per shuffle partition; only they
    visit the driver.  Columns: part, ahead (0, or 1 for the borrowed row),
    doc_id, text.
    """
    spark = documents.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)])
    low, cuts = documents.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, F.lit(10 * parts))).first()
    limits = np.array(sorted({low, *(cuts or [])} - {None}), np.int64)

    @F.pandas_udf("array<int>")
    def parts_of(ids: pd.Series) -> pd.Series:
        part = np.searchsorted(limits, ids.to_numpy(), "right") - 1
        first = limits[part] == ids.to_numpy()
        return pd.Series([[p, (p - 1) % len(limits)] if f else [p] for p, f in zip(part.tolist(), first.tolist())])

    dealt = documents.where("doc_id is not null").select("doc_id", "text", parts_of("doc_id").alias("parts"))
    return (dealt.select(F.posexplode("parts").alias("ahead", "part"), "doc_id", "text").select("part", "ahead", "doc_id", "text")
            .repartition(parts // 4, "part").sortWithinPartitions("part", "ahead", "doc_id", "text"))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its edited text.

    The edited text has the last half of its characters replaced by as many from
    the start of the next document in order of doc_id; the last one's next is
    the first.  A null text is empty, rows of one id follow each other in order
    of text, and rows without id are left out.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row whose next one is still to come
        for batch in small_batches(batches):
            rows = []
            for part, ahead, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if ahead and (held is None or held[0] != part):
                    continue
                now = (part, doc_id, text or "", fingerprint(text or ""))
                if held is not None and held[0] == part:
                    rows.append(_compared(held, now))
                held = None if ahead else now
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=NAMES)

    return beside_next(documents).mapInArrow(compare, SCHEMA)


def _compared(row: tuple, following: tuple) -> tuple:
    _, doc_id, text, marks = row
    half = len(text) // 2
    edited = text[:len(text) - half] + following[2][:half]
    new = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), written(marks), written(new),
            likeness(marks, new), likeness(marks, following[3]))


NAMES = [field.split()[0] for field in SCHEMA.split(", ")]


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document."""
    return fingerprint_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
