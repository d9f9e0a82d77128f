"""Leave out most rows that a join would drop, before their texts are shuffled."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the filter as a power of two: 16 MB whatever the number of ids.
BITS = 27


def only_likely(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is in ``ids``, and a few others.

    Every id sets one bit by its hash, so no row with a wanted id is lost.  A join
    must follow; the fuller the filter, the more rows that join has to drop.
    """
    slot = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc_id), {64 - BITS}) & 31 as int))")
    words = ids.groupBy(F.shiftright(slot, 5).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(1 << (BITS - 5), np.uint32)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    shared = rows.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def likely(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy(np.int64)
        return pd.Series((shared.value[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1)

    return rows.where(likely(slot))
