"""Compare names without regard to case, accents and spacing."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_spelling(text: str) -> str:
    """Lower case, no combining marks, single blanks; all other characters stay."""
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")
    return " ".join(text.lower().split())


def plain(name: str | Column) -> Column:
    """``plain_spelling`` of a column; null stays null.

    Spark has no function for Unicode decomposition, so this one runs in Arrow
    batches.  Apply it to distinct names, not to every event that bears them.
    """
    @F.pandas_udf("string")
    def spell(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for names in batches:
            yield names.map(plain_spelling, na_action="ignore")

    return spell(name)
