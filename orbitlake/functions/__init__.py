"""Column expressions used by the stages: calendar fields and measures."""

from orbitlake.functions.dates import (
    date_part,
    epoch_ms_to_timestamp,
    month_of,
    time_part,
    week_of_month,
    year_of,
)
from orbitlake.functions.measures import albedo, count_matching, midpoint

__all__ = [
    "albedo",
    "count_matching",
    "date_part",
    "epoch_ms_to_timestamp",
    "midpoint",
    "month_of",
    "time_part",
    "week_of_month",
    "year_of",
]
