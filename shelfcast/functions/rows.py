"""Expressions that reshape or compare whole rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack_rows(
    label_col: str,
    value_cols: Sequence[str],
    rows: Mapping[str, Sequence[Column | str]],
) -> Column:
    """Unpivot each input row into one row per entry of ``rows``; for use in ``select``.

    Each entry's key goes into ``label_col`` and its values into ``value_cols``. Unlike a union
    of selects, this scans the input only once.
    """

    def build_struct(label: str, values: Sequence[Column | str]) -> Column:
        exprs = [F.col(value) if isinstance(value, str) else value for value in values]
        fields = [
            expr.alias(col_name)
            for col_name, expr in zip(value_cols, exprs, strict=True)
        ]
        return F.struct(F.lit(label).alias(label_col), *fields)

    return F.inline(
        F.array(*[build_struct(label, values) for label, values in rows.items()])
    )


def differs(left: Column, right: Column, tolerance: float = 1e-6) -> Column:
    """Check whether two numbers differ by more than ``tolerance`` or exactly one is null."""
    return F.coalesce(F.abs(left - right) > tolerance, left.isNull() != right.isNull())
