"""Pivot, unpivot, column families and normal forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_mean(df: DataFrame, index: list[str], column: str, values: dict[str, str],
               measure: str) -> DataFrame:
    """Long to wide: the mean of ``measure`` per index and pivot value.

    ``values`` maps each pivot value to its output column, so the pivot needs
    no extra pass to find its values and a value with no rows gives nulls.
    """
    wide = df.groupBy(*index).pivot(column, list(values)).agg(F.avg(measure))
    return wide.select(*index, *[F.col(f"`{v}`").alias(name) for v, name in values.items()])


def unpivot(df: DataFrame, ids: list[str], columns: list[str], variable: str = "variable",
            value: str = "value") -> DataFrame:
    """Wide to long; rows with null values stay."""
    return df.unpivot(ids, columns, variable, value)


def unpivot_families(df: DataFrame, ids: list[Column], families: list[dict[str, Column]],
                     position: str = "position") -> DataFrame:
    """One row per record and column family, with its 0-based position.

    Each family is a dict of output field -> Column (a flag with its amount
    and unit, say); all families share the same fields.  One ``posexplode``
    of an array of structs does it without a join.
    """
    arr = F.array(*[F.struct(*[c.alias(k) for k, c in fam.items()]) for fam in families])
    fields = list(families[0])
    return (df.select(*ids, F.posexplode(arr).alias(position, "_f"))
              .select(*[F.col(c) for c in df.select(*ids).columns],
                      F.col(position).cast("int").alias(position),
                      *[F.col(f"_f.{k}").alias(k) for k in fields]))


def normalize_1nf(df: DataFrame, array_column: str, position: str = "position",
                  element: str | None = None) -> DataFrame:
    """One row per array element, with its 0-based position; empty or null
    arrays give no rows."""
    others = [c for c in df.columns if c != array_column]
    return df.select(*others, F.posexplode(array_column).alias(position, element or array_column))


def split_table(df: DataFrame, key: list[str], attributes: list[str]) -> DataFrame:
    """Distinct (key, attributes) rows: one table of a normal-form split."""
    return df.select(*key, *attributes).distinct()
