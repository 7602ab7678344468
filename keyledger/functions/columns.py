"""Adding computed columns that later filters must not copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def settle(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added (or replaced), computed once per row.

    Catalyst pushes a filter through a projection by inlining the projected expressions into the filter,
    so an expensive column (a payload parse, a chain of regex matches) would be computed once in the filter
    and again in the projection. Columns that come out of a one-row generator are not inlined: a filter on
    them stays above the generator.
    """
    kept = [c for c in df.columns if c not in columns]
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(*kept, F.inline(F.array(values)))
