"""Running totals within groups of any size, without a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, groups: Sequence[str], chunk: str, order: Sequence[str | Column],
                  value: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the rows before it in its group.

    Rows are ordered by ``chunk``, then by ``order``.  ``chunk`` cuts a group
    into parts small enough for one task each; the totals of the parts (one row
    per group and chunk) are summed first, so a group that holds most of all
    rows is still worked on in parallel.  ``groups`` and ``chunk`` must not be
    NULL.  ``rows`` is read twice: save it first if it is costly.
    """
    keys = [*groups, chunk]
    parts = rows.groupBy(*keys).agg(F.sum(value).alias("__part"))
    earlier = Window.partitionBy(*groups).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*keys, F.coalesce(F.sum("__part").over(earlier), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(offsets, keys)
            .withColumn(name, F.col("__offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("__offset"))
