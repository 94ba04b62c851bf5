"""Blank a set share of a column's values, to test how later steps cope with missing data.

Exactly the wanted number of rows is drawn without sorting the table: every row
has a random but repeatable priority, counts of priorities narrow down where the
last drawn row lies, and only the few rows around it are ever compared.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payflow.sources.scratch import Scratch

COPY = "_copy"
BITS = 16  # of a priority that one pass decides
COMPARED = 10_000  # rows whose order is found on the driver


def smallest(rows: DataFrame, priority: Column, keys: Sequence[str], wanted: int) -> Column:
    """A condition that holds for exactly the ``wanted`` rows with the smallest priority.

    ``priority`` is a number of 63 bits; ``keys`` tell rows with equal priorities apart.
    """
    if wanted <= 0:
        return F.lit(False)
    place = F.struct(priority.alias("priority"), *keys)
    left, shift, around = wanted, 63, rows
    while True:
        shift = max(0, shift - BITS)
        counts = around.groupBy(F.shiftright(priority, shift).alias("part")).count().sort("part").collect()  # 2 ** BITS rows at most
        for part, count in counts:
            if left <= count:
                break
            left -= count
        else:
            return F.lit(True)
        around = around.filter(F.shiftright(priority, shift) == part)
        if count <= COMPARED or not shift:
            last = around.select(place.alias("place")).sort("place").limit(left).agg(F.max("place")).first()[0]
            return place <= F.struct(*(F.lit(value).alias(name) for name, value in last.asDict().items()))


def inject_nulls(lines: DataFrame, shares: Mapping[str, float], seed: int = 0,
                 line_key: Sequence[str] = ("batch_file", "line_no")) -> DataFrame:
    """``lines`` with NULL in a random share of each column's values, and ``<column>_drawn`` telling where.

    Of ``n`` lines exactly ``n * share``, rounded down, are drawn per column,
    each as likely as any other, also if its value is NULL already.  The same
    seed draws the same lines, however they are stored or ordered.  ``line_key``
    has no NULLs; rows that are equal in it are copies, which are drawn one by one.
    """
    keys = [*line_key, COPY]
    scratch = Scratch(lines.sparkSession, "blanked")
    lines = scratch.save(lines.withColumn(COPY, F.row_number().over(Window.partitionBy(*line_key).orderBy(*line_key))))
    total, drawn = lines.count(), {}
    for column, share in shares.items():
        priority = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(column), *keys), 1)
        drawn[column] = smallest(lines, priority, keys, int(total * Fraction(str(share))))
    marked = lines.withColumns({f"{column}_drawn": condition for column, condition in drawn.items()}).drop(COPY)
    return marked.withColumns({column: F.when(~F.col(f"{column}_drawn"), F.col(column)) for column in shares})
