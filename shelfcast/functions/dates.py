"""Date expressions and the per-series window specification."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.numeric import flag
from shelfcast.schemas import SERIES_KEY

SATURDAY = 5


def series_window() -> WindowSpec:
    """Return a window partitioned by store and product and ordered by date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def weekend_flag(date: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return flag(F.weekday(date) >= SATURDAY)


def date_literal(date: dt.date | None, offset: int = 0) -> Column:
    """Return ``date`` plus ``offset`` days as a constant that allows predicate pushdown.

    ``None`` (the maximum date of an empty table) yields null, which matches no rows.
    """
    return F.date_add(F.lit(date).cast("date"), offset)
