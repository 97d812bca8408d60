"""Date windows used by the questions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_last_days(date: Column, as_of: Column, days: int) -> Column:
    """"The last N days": date >= as_of - N, inclusive (N + 1 dates), no upper bound."""
    return date >= F.date_sub(as_of, days)


def month_periods(as_of: Column) -> tuple[Column, Column, Column]:
    """(start of as_of's month, start of the previous month, end of the previous month)."""
    cur_start = F.trunc(as_of, "month")
    prev_start = F.add_months(cur_start, -1)
    return cur_start, prev_start, F.date_sub(cur_start, 1)
