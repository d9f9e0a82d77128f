"""Code decoding, flags, fills, hashes and lookups."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Seconds per duration unit code: 1 day, 2 week, 3 month, 4 year.  Months and
# years are the mean Gregorian month and year (30.436875 and 365.2425 days).
DURATION_UNIT_SECONDS = {1: 86_400, 2: 604_800, 3: 2_629_746, 4: 31_556_952}


def coded_duration_seconds(amount, unit) -> Column:
    """Duration in seconds of ``amount`` units; null for other units or nulls."""
    unit = _col(unit)
    per_unit = F.lit(None).cast("long")
    for code in sorted(DURATION_UNIT_SECONDS, reverse=True):
        per_unit = F.when(unit == code, F.lit(DURATION_UNIT_SECONDS[code])).otherwise(per_unit)
    return _col(amount).cast("long") * per_unit


def binary_flag(c, yes=1) -> Column:
    """1 when the value equals ``yes``; 0 for anything else, null included."""
    return F.when(_col(c) == yes, F.lit(1)).otherwise(F.lit(0))


def map_values(c, mapping: dict, default=None) -> Column:
    """Look a value up in a literal mapping; ``default`` when absent."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    found = F.try_element_at(m, _col(c))
    return found if default is None else F.coalesce(found, F.lit(default))


def normalize_missing(c, fill=None) -> Column:
    """NaN becomes null; with ``fill`` nulls become that value."""
    c = F.nanvl(_col(c), F.lit(None).cast("double"))
    return c if fill is None else F.coalesce(c, F.lit(fill))


def hash_key(*cols) -> Column:
    """Lower-case hex MD5 of the columns as text, joined with no separator.

    A null part gives a null key.
    """
    return F.md5(F.concat(*[_col(c).cast("string") for c in cols]))


def numeric_or_null(c, to: str = "int") -> Column:
    """The integer value of digit-only text; null when blank or not a number."""
    c = _col(c)
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(c).try_cast(to))
