"""Approximate nearest neighbours along several shifted Hilbert curves.

Each curve projects the vectors to a few random directions, shifts them and
orders them by their place on a Hilbert curve, where neighbours in space are
mostly close.  Spark cuts each order into blocks.  A query is compared exactly
with the blocks around its own on every curve, and the best of all are merged.
Equal vectors are one point of the curves and one search; their ids are attached
to what was found, so a large group of copies neither fills blocks nor hides
its members from each other.

How many blocks that takes depends on the data, so it is measured: a bounded
sample of the queries is answered by comparing it with every vector, and the
window is the smallest that finds the wanted share of these neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payflow.llm.vectors import comparable, matrix
from payflow.operators.running import running_total
from payflow.sources.scratch import Scratch

DIRECTIONS, BITS = 6, 8  # of a curve: 48 bits of key
BLOCK = 4096  # vectors


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with integer coordinates below ``2**bits``."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):  # undo the rotations from the coarsest square on
        for i in range(n):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            x[i] ^= swap
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where((x[-1] & q) != 0, q - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> b & 1
    return key


def _curve_keys(curves: int, seed: int):
    """``curve, key, vec_id, embedding``: every vector's place on each curve."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in batch.groupby(batch["embedding"].map(len)):
                points, random = matrix(own["embedding"]), np.random.default_rng(seed)
                for curve in range(curves):
                    values = points @ random.normal(size=(size, DIRECTIONS)) * random.uniform(0.8, 1.2)
                    # Squashed to the unit interval, whatever the scale; most cells lie where most vectors do.
                    values = np.arctan(values + random.uniform(-0.3, 0.3, DIRECTIONS)) / np.pi + 0.5
                    keys = hilbert_keys(np.clip(values * (1 << BITS), 0, (1 << BITS) - 1), BITS)
                    yield pd.DataFrame({"curve": curve, "key": keys, "vec_id": own["vec_id"], "embedding": own["embedding"]})

    return read


def _nearest(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """``query_id, vec_id, score``: of these vectors, the ``k`` nearest to each query but itself."""
    found, ids = [], vectors["vec_id"].to_numpy()
    lengths = vectors["embedding"].map(len).to_numpy()
    for size in np.unique(lengths) if len(queries) else ():
        same = lengths == size
        points, own_ids = matrix(vectors["embedding"][same]), ids[same]
        squares = np.einsum("ij,ij->i", points, points)
        for query_id, query in zip(queries["query_id"], queries["query"], strict=True):
            if len(query) != size:
                continue
            query = np.asarray(query, np.float64)
            rough = squares - 2 * (points @ query)
            near = np.arange(len(rough))
            if len(rough) > k + 1:  # all that rounding could place among the nearest
                limit = np.partition(rough, k)[k]
                near = np.flatnonzero(rough <= limit + 1e-9 * (abs(limit) + squares.max() + query @ query))
            near = near[own_ids[near] != query_id]
            score = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((own_ids[near], score))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": own_ids[near][best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


FOUND = "query_id long, vec_id long, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _window(blocks: DataFrame, sample: DataFrame, vectors: DataFrame, k: int, recall: float) -> int:
    """The least distance in blocks within which ``recall`` of the sample's true neighbours lie."""
    queries = sample.toPandas()

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _nearest(queries, batch, k)

    true = _ranked(vectors.mapInPandas(exact, FOUND), k)
    own = blocks.select("curve", F.col("vec_id").alias("query_id"), F.col("block").alias("own"))
    apart = (true.join(blocks.select("curve", "vec_id", "block"), "vec_id").join(own, ["curve", "query_id"])
             .groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("block") - F.col("own"))).alias("apart")))
    return apart.agg(F.percentile("apart", F.lit(recall))).first()[0] or 0


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, curves: int = 4, recall: float = 0.95,
                       sample_queries: int = 100, seed: int = 1) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` chooses the rows
    to search for, among all others.  Returns ``query_id, rank, vec_id, score``,
    ties to the smaller id.  ``recall`` is what the window must reach on at most
    ``sample_queries`` queries.  NULL, zero and non-finite vectors and NULL ids take no
    part; of repeated ids one row does.
    """
    scratch = Scratch(vectors.sparkSession, "nearest")
    usable = comparable(vectors.filter(F.col("vec_id").isNotNull())).select("vec_id", "embedding", is_query.alias("asks"))
    usable = scratch.save(usable.groupBy("vec_id").agg(F.min(F.struct("embedding", "asks")).alias("v")).select("vec_id", "v.*")
                          .withColumn("copy_of", F.xxhash64("embedding")))
    # Of equal vectors, only the k + 1 smallest ids can be among the nearest of any query; the first stands for all.
    copies = Window.partitionBy("copy_of").orderBy("vec_id")
    ids = scratch.save(usable.select("copy_of", "vec_id").withColumn("copy", F.row_number().over(copies))
                       .filter(F.col("copy") <= k + 1))
    first = ids.filter("copy = 1").select("copy_of", F.col("vec_id").alias("first"))
    stored = scratch.save(usable.join(first.select(F.col("first").alias("vec_id")), "vec_id", "left_semi")
                          .select("vec_id", "embedding", "copy_of"))
    asks = usable.filter("asks").select(F.col("vec_id").alias("asked_by"), "copy_of")
    queries = scratch.save(stored.join(asks, "copy_of", "left_semi")
                           .select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), "copy_of"))
    stored = stored.drop("copy_of")

    placed = stored.mapInPandas(
        _curve_keys(curves, seed), "curve int, key long, vec_id long, embedding array<float>")
    placed = scratch.save(placed.select("curve", "key", "vec_id").withColumn("part", F.shiftright("key", DIRECTIONS * BITS - 12)))
    blocks = scratch.save(running_total(placed, ["curve"], "part", ["key", "vec_id"], F.lit(1), "place")
                          .select("curve", "vec_id", F.expr(f"place div {BLOCK}").alias("block")))
    queries, searches = queries.drop("copy_of"), queries.select("query_id", "copy_of")
    sample = queries.sort(F.xxhash64("query_id")).limit(sample_queries)
    reach = int(np.ceil(_window(blocks, sample, stored, k, recall)))

    own = blocks.withColumnRenamed("vec_id", "query_id").join(queries, "query_id")
    asked = own.withColumn("block", F.explode(F.sequence(F.col("block") - reach, F.col("block") + reach)))
    held = blocks.join(stored, "vec_id").select(F.col("curve").alias("on"), F.col("block").alias("at"), "vec_id", "embedding")

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        return _nearest(queries, vectors, k)

    found = asked.groupBy("curve", "block").cogroup(held.groupBy("on", "at")).applyInPandas(search, FOUND)
    itself = searches.select("query_id", F.col("query_id").alias("vec_id"), F.lit(0.0).alias("score"))
    copies = ids.join(first, "copy_of").select(F.col("first").alias("vec_id"), F.col("vec_id").alias("copy_id"))
    found = (_ranked(found, k).drop("rank").unionByName(itself).join(copies, "vec_id")
             .select("query_id", F.col("copy_id").alias("vec_id"), "score"))
    answers = (_ranked(found, k + 1).drop("rank").join(searches, "query_id").join(asks, "copy_of")
               .filter(F.col("vec_id") != F.col("asked_by")).select(F.col("asked_by").alias("query_id"), "vec_id", "score"))
    return _ranked(answers, k).select("query_id", "rank", "vec_id", "score")
