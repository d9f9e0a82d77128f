"""Find credentials in texts, also those that only several parts together give away.

Three patterns are reported wherever they match.  Weaker candidates are
everyday strings by themselves: a user or client id, a random-looking string,
an address of a service.  They are reported only where parts that complete each
other meet: an identifier and a secret within one scope of text.  Endpoints
join in when such a pair is near.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakestar.llm.arrays import small_batches
from lakestar.llm.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings of which every assignment has one, to pass over most texts quickly.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.IGNORECASE | re.ASCII)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{16,}(?![A-Za-z0-9+/_-])")
ENDPOINT = re.compile(r"\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]{4,}", re.ASCII)
KINDS = ["assign", "access", "hex", "identifier", "random", "endpoint"]

SCHEMA = ("doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_linked long")
Span = tuple[int, int, int]


def plain_spans(text: str) -> list[Span]:
    """(start, kind, end) of the three patterns that count by themselves."""
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    low = text.lower()
    if any(word in low for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(spans)


def linked_spans(text: str, plain: list[Span], scope: int) -> list[Span]:
    """Weak candidates with a complementary part at most ``scope`` characters away.

    Each part covers its text and ``scope`` characters around it.  Both lists
    are in order, so each interval finds its partners by one search.
    """
    identifiers = [(m.start(), 3, m.end()) for m in IDENTIFIER.finditer(text)]
    weak = [(m.start(), 4, m.end()) for m in RANDOM.finditer(text)] if identifiers or any(k == 1 for _, k, _ in plain) else []
    keys = sorted(identifiers + [s for s in plain if s[1] == 1])
    secrets = sorted(weak + [s for s in plain if s[1] != 1])
    if not keys or not secrets:
        return []
    pairs = _near(keys, secrets, scope) + _near(secrets, keys, scope)
    ends = _near([(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)], sorted(pairs), scope)
    taken = [(start, end) for start, _, end in plain]
    return [s for s in sorted(set(pairs + ends)) if s[1] > 2 and not any(a < s[2] and s[0] < b for a, b in _around(taken, s))]


def _near(spans: list[Span], others: list[Span], scope: int) -> list[Span]:
    """Those of ``spans`` that have one of ``others`` within ``scope``, itself and what it overlaps aside."""
    if not others:
        return []
    starts = [o[0] for o in others]
    found = []
    for span in spans:
        after = bisect_left(starts, span[2])
        before = bisect_left(starts, span[0])
        # spans of one kind are apart, so at most one of each kind reaches into this span
        ended = any(0 <= span[0] - end <= scope for _, _, end in others[max(0, before - len(KINDS) - 1):before])
        if ended or (after < len(others) and starts[after] - span[2] <= scope):
            found.append(span)
    return found


def _around(taken: list[tuple[int, int]], span: Span) -> list[tuple[int, int]]:
    """The taken intervals next to a span, of which only these can overlap it."""
    at = bisect_left(taken, (span[0], 0))
    stop = bisect_left(taken, (span[2], 0))
    return taken[max(0, at - 3):stop]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(documents: DataFrame, scope: int = 200) -> DataFrame:
    """Spans of credentials for each row of ``documents`` (doc_id, text).

    Spans count characters from 0, end exclusive; a null text has none.
    ``spans`` lists all of them, ``base_sha256`` is a digest of those that count
    by themselves.  Rows stay as they are, repeated ones too.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                plain = plain_spans(text or "")
                linked = linked_spans(text or "", plain, scope)
                counts = [sum(kind == k for _, kind, _ in plain) for k in range(3)]
                rows.append((doc_id, *counts, hashlib.sha256(joined(plain).encode()).hexdigest(),
                             joined(sorted(plain + linked)), len(linked)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names=NAMES)

    return documents.select("doc_id", "text").mapInArrow(scan, SCHEMA)


NAMES = [field.split()[0] for field in SCHEMA.split(", ")]
TYPES = [pa.string() if field.endswith("string") else pa.int64() for field in SCHEMA.split(", ")]


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return find_secrets(read_table(spark, folder, "documents"))
