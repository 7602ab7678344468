"""Neighbours and running numbers of rows within groups of any size.

A window over a whole group would run in one task, however large the group is. Here each group is cut into parts of
``PART`` consecutive values of its first ordering column. Windows run over the parts, and only one row per part is put in
order over the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = 1_000_000


def _parted(rows: DataFrame, order: list[str]) -> DataFrame:
    return rows.withColumn("__part", F.floor(F.col(order[0]) / PART))


def with_neighbour(rows: DataFrame, group: list[str], order: list[str], values: list[str], name: str,
                   after: bool = False) -> DataFrame:
    """``rows`` plus the column ``name``: a struct with ``values`` of the row before (or ``after``) in the group, null for
    the first (or last). ``order`` begins with a whole-number column; ``rows`` is read twice."""
    def sort(columns: list[str]) -> list[Column]:
        return [F.col(c).desc() if after else F.col(c).asc() for c in columns]

    rows, value = _parted(rows, order), F.struct(*values)
    last = (F.min_by if after else F.max_by)(value, F.struct(*order))
    borders = (rows.groupBy(*group, "__part").agg(last.alias("__last"))
               .select(*group, "__part", F.lag("__last").over(Window.partitionBy(*group).orderBy(*sort(["__part"])))
                       .alias("__border")).where("__border is not null"))
    within = F.lag(value).over(Window.partitionBy(*group, "__part").orderBy(*sort(order)))
    return (rows.withColumn(name, within).join(borders, [*group, "__part"], "left")
            .withColumn(name, F.coalesce(name, "__border")).drop("__part", "__border"))


def numbered(rows: DataFrame, group: list[str], order: list[str], name: str, size: str | None = None,
             first_by: str | None = None) -> DataFrame:
    """``rows`` plus the column ``name``: the row's number in its group, from 0, and ``size``: the number of rows in the
    group. With ``first_by``, rows are ordered by that column before ``order``. ``rows`` is read twice."""
    rows = _parted(rows, order)
    part = [*([first_by] if first_by else []), "__part"]
    whole = Window.partitionBy(*group)
    starts = (rows.groupBy(*group, *part).agg(F.count(F.lit(1)).alias("__rows"))
              .select(*group, *part, F.sum("__rows").over(whole).alias("__size"), F.coalesce(F.sum("__rows").over(
                  whole.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__start")))
    within = F.row_number().over(Window.partitionBy(*group, *part).orderBy(*order)) - 1
    out = rows.withColumn(name, within).join(starts, [*group, *part]).withColumn(name, F.col(name) + F.col("__start"))
    return (out.withColumnRenamed("__size", size) if size else out.drop("__size")).drop("__part", "__start")
