"""Nested calendar periods for partitioning time intervals and looking them up by any timestamp they contain.

Each interval is assigned to the shortest period that fully contains it, so a point-in-time lookup reads only the few
periods containing that timestamp. Only intervals that cross midnight are assigned to a period longer than a day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName

PERIOD_DAYS = (1, 32, 1024)
ALL_TIME = "all"


def _period_index(time_col: ColumnOrName, days: int) -> Column:
    return F.floor(F.unix_date(F.to_date(time_col)) / days)


def _period_name(time_col: ColumnOrName, days: int) -> Column:
    return F.concat(F.lit(f"{days}d"), _period_index(time_col, days).cast("string"))


def enclosing_period(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the name of the shortest period containing both bounds, or ``ALL_TIME`` if either is null (unbounded)."""
    candidates = (
        F.when(
            _period_index(start, days) == _period_index(end, days),
            _period_name(end, days),
        )
        for days in PERIOD_DAYS
    )
    return F.coalesce(*candidates, F.lit(ALL_TIME))


def periods_containing(time_col: ColumnOrName) -> Column:
    """Return the names of all periods containing the timestamp."""
    return F.array(
        *(_period_name(time_col, days) for days in PERIOD_DAYS), F.lit(ALL_TIME)
    )
