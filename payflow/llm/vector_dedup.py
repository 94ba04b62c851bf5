"""Link vectors of high cosine similarity by counting how often random projections bring them together.

Each table takes a few random one-dimensional projections of the normalized
vectors.  All but one are cut into cells at a random offset; within equal cells,
vectors are sorted by the last one and meet all others in a window around
their own value.  Similar vectors meet in many tables, others hardly ever, so
pairs are counted and only those that met often enough are compared.  The
number of projections grows with the logarithm of the number of vectors, and
the number of tables and the least count follow from the recall asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.llm.rows import ROW_KEY, with_row_key
from payflow.llm.shingles import mixed
from payflow.llm.vectors import comparable, matrix
from payflow.operators.graph import connected_components
from payflow.sources.scratch import Scratch

LEAST_COUNT = 2  # tables in which a pair must meet
CELL = 3.0  # width of a cell, in standard deviations of a linked pair's distance
WINDOW = 3.0  # half the width of the window around a value, likewise


def _chance_to_meet() -> float:
    """That the projections of a pair at the threshold fall into one cell: 1 - E|x| / width, and a bit for its tail."""
    x = np.linspace(0, CELL, 1000)
    density = np.sqrt(2 / np.pi) * np.exp(-x * x / 2)
    return float(np.sum((1 - x / CELL) * density) * (x[1] - x[0]))


def table_plan(vectors: int, recall: float) -> tuple[int, int]:
    """Projections per table, and tables, for this many vectors and this recall at the threshold."""
    cells = max(2, math.ceil(math.log(max(vectors, 2)) / 1.3))
    meet = _chance_to_meet() ** cells * math.erf(WINDOW / math.sqrt(2))
    tables = LEAST_COUNT
    while (1 - meet) ** tables + tables * meet * (1 - meet) ** (tables - 1) > 1 - recall:
        tables += 1
    return cells, tables


def _placed(cells: int, tables: int, spread: float, seed: int):
    """``table, cell, value, node``: where each vector falls in every table."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at:at + 1000]
                for size, own in rows.groupby(rows["embedding"].map(len)):
                    points = matrix(own["embedding"])
                    points /= np.abs(points).max(axis=1, keepdims=True)
                    points /= np.linalg.norm(points, axis=1, keepdims=True)
                    # A linked pair's projections differ by a normal deviation of ``spread`` at most.
                    random = np.random.default_rng(seed)
                    values = points @ random.normal(size=(size, tables * (cells + 1)))
                    values = values.reshape(len(own), tables, cells + 1) / spread
                    offsets = random.uniform(0, CELL, (tables, cells))
                    place = np.floor((values[:, :, :cells] + offsets) / CELL).astype(np.int64).view(np.uint64)
                    cell = np.full(place.shape[:2], size, np.uint64)
                    for k in range(cells):
                        cell = mixed(cell * np.uint64(31) + place[:, :, k])
                    yield pd.DataFrame({"table": np.tile(np.arange(tables), len(own)), "cell": cell.ravel().view(np.int64),
                                        "value": values[:, :, cells].ravel(), "node": np.repeat(own["node"].to_numpy(), tables)})

    return read


def _cosines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            a, b = matrix(batch["left"]), matrix(batch["right"])
            a, b = (x / np.abs(x).max(axis=1, keepdims=True) for x in (a, b))
            cosine = np.einsum("ij,ij->i", a, b) / np.sqrt(np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b))
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "cosine": cosine})


def similar_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.995, seed: int = 1) -> DataFrame:
    """Links and component of every vector of ``vectors`` (``vec_id, embedding``).

    One row per row: ``vec_id, n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` that links reach, itself included) and
    ``kept`` (``vec_id`` is the component's).  ``recall`` is the chance to find a
    pair just at the threshold; closer pairs are found more surely, and none
    below it is linked.  Equal vectors are compared once.  NULL, zero or
    non-finite vectors, and those of different length, are linked with nothing.
    """
    scratch = Scratch(vectors.sparkSession, "similar-vectors")
    keyed = with_row_key(vectors.select("vec_id", "embedding"))
    rows = scratch.save(comparable(keyed).select(ROW_KEY, "vec_id", F.xxhash64("embedding").alias("node"), "embedding"))
    nodes = scratch.save(rows.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")))
    cells, tables = table_plan(nodes.count(), recall)
    spread = math.sqrt(2 - 2 * threshold)
    placed = scratch.save(nodes.select("node", "embedding").mapInPandas(
        _placed(cells, tables, spread, seed), "table int, cell long, value double, node long"))
    other = placed.select("table", "cell", F.col("value").alias("other_value"), F.col("node").alias("b"))
    met = (placed.withColumnRenamed("node", "a").join(other, ["table", "cell"])
           .filter((F.col("a") < F.col("b")) & F.col("other_value").between(F.col("value") - WINDOW, F.col("value") + WINDOW))
           .groupBy("a", "b").agg(F.count(F.lit(1)).alias("times")).filter(F.col("times") >= LEAST_COUNT))
    left, right = (nodes.select(F.col("node").alias(x), F.col("embedding").alias(y)) for x, y in (("a", "left"), ("b", "right")))
    links = scratch.save(met.select("a", "b").join(left, "a").join(right, "b").mapInPandas(_cosines, "a long, b long, cosine double")
                         .filter(F.col("cosine") >= threshold).select("a", "b"))
    components = connected_components(links)

    linked = (links.union(links.select("b", "a")).toDF("node", "other")
              .join(nodes.select(F.col("node").alias("other"), "copies"), "other").groupBy("node").agg(F.sum("copies").alias("others")))
    found = (rows.select(ROW_KEY, "vec_id", "node").join(nodes.select("node", "copies"), "node")
             .join(linked, "node", "left").join(components, "node", "left").withColumn("class", F.coalesce("component", "node")))
    least = found.groupBy("class").agg(F.min("vec_id").alias("component_id"))
    found = found.join(least, "class").select(
        ROW_KEY, (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    return (keyed.select(ROW_KEY, "vec_id").join(found, ROW_KEY, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
