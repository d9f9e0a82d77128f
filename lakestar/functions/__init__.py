"""Column expressions: time and calendar helpers, codes, keys and measures.

Every helper returns a native ``Column`` so it stays inside whole-stage code
generation; none of them evaluates Python per row.
"""

from lakestar.functions.calendar import (
    calendar_parts, date_key, epoch_ms_to_second, epoch_ms_to_timestamp,
    epoch_ms_to_utc_wallclock, is_weekend, month_index, weekday_number,
)
from lakestar.functions.codes import (
    binary_flag, coded_duration_seconds, hash_key, map_values,
    normalize_missing, numeric_or_null,
)

__all__ = [
    "binary_flag", "calendar_parts", "coded_duration_seconds", "date_key",
    "epoch_ms_to_second", "epoch_ms_to_timestamp", "epoch_ms_to_utc_wallclock", "hash_key",
    "is_weekend", "map_values", "month_index", "normalize_missing",
    "numeric_or_null", "weekday_number",
]
