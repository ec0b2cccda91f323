"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it. Sorted by
that key, the vectors are cut into blocks: rings around a pivot. For a query q,
the triangle inequality bounds the distance to all vectors of a ring at distances
r1 to r2 from pivot p: at least d(q, p) - r2 and r1 - d(q, p). With the ring's
longest vector this bounds the inner product from above.

A query first visits its most promising rings, which gives it k good scores.
Then it visits those of the other rings that could still hold a better one.
Bounds are computed where the queries are, against the table of rings, which has
a row per few thousand vectors and is sent out in parts if it is large.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridership.session import broadcast_if_small, materialize

# Pivots grow with the square root of the data, between these numbers.
PIVOTS = (16, 256)
BLOCK_VECTORS = 4_096
# Rings that are sent to the queries at once.
BROADCAST_RINGS = 100_000
QUERIES_TOGETHER = 1_024
FIRST_RINGS = 2

_BLOCK = (
    "block long, pivot int, nearest double, farthest double, longest double, "
    "rows array<long>, ids array<long>, vectors binary"
)


def quantised(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """vec_id and vector, each component x as floor(steps * x).

    Leaves out vectors that are null or have a null or non-finite component.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("double"))
    usable = vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False))))
    return usable.select("vec_id", whole.alias("vector"))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def build_index(vectors: DataFrame, width: int, pivots: np.ndarray) -> DataFrame:
    """Blocks of vectors by nearest pivot and distance, with the bounds of each."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = _matrix(batch["vector"], width)
                squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
                nearest = squares.argmin(axis=1)
                distance = np.sqrt(((rows - pivots[nearest]) ** 2).sum(axis=1))
                yield pd.DataFrame({"row": batch["row"], "vec_id": batch["vec_id"], "pivot": nearest, "distance": distance,
                                    "vector": [r.tobytes() for r in rows]})

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, ring in batch.groupby("pivot", sort=True):
                for start in range(0, len(ring), BLOCK_VECTORS):
                    part = ring.iloc[start: start + BLOCK_VECTORS]
                    data = b"".join(part["vector"])
                    rows = np.frombuffer(data).reshape(len(part), width)
                    yield pd.DataFrame([(
                        0, int(part["pivot"].iloc[0]), part["distance"].min(), part["distance"].max(),
                        float(np.sqrt((rows**2).sum(axis=1).max())), part["row"].tolist(), part["vec_id"].tolist(), data,
                    )], columns=[c.split()[0] for c in _BLOCK.split(", ")])

    rows = vectors.mapInPandas(keyed, "row long, vec_id long, pivot int, distance double, vector binary")
    order = ["pivot", "distance", "row"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = ranged.mapInPandas(packed, _BLOCK)
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()), "vector-index")


def _rings_to_visit(queries: DataFrame, index: DataFrame, pivots: np.ndarray, later: bool) -> DataFrame:
    """Pairs of query row and block: the most promising blocks, or ``later`` the others that could hold better scores.

    ``queries`` has row, vector and reached, a score that k vectors have or null.
    """
    rings = index.select("block", "pivot", "nearest", "farthest", "longest")
    passes = -(-rings.count() // BROADCAST_RINGS) or 1

    def pairs(ring: pd.DataFrame) -> DataFrame:
        shared = queries.sparkSession.sparkContext.broadcast({c: ring[c].to_numpy() for c in ring})

        def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ring = shared.value
            together = max(1, 1_000_000 // max(1, len(ring["block"])))
            for batch in batches:
                for start in range(0, len(batch), together):
                    part = batch.iloc[start: start + together]
                    rows = _matrix(part["vector"], pivots.shape[1])
                    lengths = np.sqrt((rows**2).sum(axis=1))[:, None]
                    far = np.stack([np.sqrt(((rows - p) ** 2).sum(axis=1)) for p in pivots], axis=1)[:, ring["pivot"]]
                    gap = np.maximum(np.maximum(far - ring["farthest"], ring["nearest"] - far), 0)
                    # q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2, and never more than |q| |x|.
                    bound = np.minimum((lengths**2 + ring["longest"] ** 2 - gap**2) / 2, lengths * ring["longest"])
                    bound = bound * (1 + 1e-9 * np.sign(bound)) + 1e-6
                    best = np.argsort(-bound, axis=1, kind="stable")[:, :FIRST_RINGS]
                    visit = np.zeros(bound.shape, bool)
                    np.put_along_axis(visit, best, True, axis=1)
                    if later:
                        visit = ~visit & ~(bound < part["reached"].to_numpy(float)[:, None])
                    query, block = np.nonzero(visit)
                    yield pd.DataFrame({"query": part["row"].to_numpy()[query], "block": ring["block"][block]})

        return queries.mapInPandas(chosen, "query long, block long")

    found = [pairs(rings.where(F.pmod("block", F.lit(passes)) == i).orderBy("block").toPandas()) for i in range(passes)]
    return materialize(reduce(DataFrame.unionByName, found), "rings-to-visit")


def _visit(pairs: DataFrame, queries: DataFrame, index: DataFrame, width: int, k: int) -> DataFrame:
    """The k best vectors of each visited block for each of its queries."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for queries, rows, ids, data in zip(batch["queries"], batch["rows"], batch["ids"], batch["vectors"]):
                rows, ids = np.asarray(rows, np.int64), np.asarray(ids, np.int64)
                own = np.array([q["query"] for q in queries], np.int64)
                scores = _matrix([q["vector"] for q in queries], width) @ np.frombuffer(data).reshape(len(ids), width).T
                scores[own[:, None] == rows] = -np.inf
                for query, row in zip(own, scores):
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    among = np.flatnonzero((row >= least) & (row > -np.inf))
                    best = among[np.lexsort((ids[among], -row[among]))[:k]]
                    yield pd.DataFrame({"query": query, "vec_id": ids[best], "score": row[best].astype(np.int64)})

    # Many queries may want the same block; they share it among several tasks.
    parts = pairs.groupBy("block").agg(F.ceil(F.count("*") / QUERIES_TOGETHER).alias("parts"))
    dealt = pairs.join(broadcast_if_small(parts), "block").withColumn("part", F.pmod(F.xxhash64("query"), F.col("parts")))
    groups = dealt.join(queries.select(F.col("row").alias("query"), "vector"), "query").groupBy("block", "part").agg(
        F.collect_list(F.struct("query", "vector")).alias("queries")
    )
    joined = groups.join(index.select("block", "rows", "ids", "vectors"), "block").select("queries", "rows", "ids", "vectors")
    return joined.mapInPandas(scored, "query long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    """Rank the scores of each query; a query has at most k of every block."""
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query vector the k others with the largest inner product.

    ``vectors`` has vec_id and vector (whole numbers as doubles); ``is_query``
    is a condition on vec_id. Returns query_id, rank (from 1), vec_id and score;
    equal scores go by vec_id. There are fewer than k rows where there are fewer
    other vectors. Vectors of different length count as filled with zeros.
    Every row is a vector of its own, so one that is repeated is a neighbour of
    its twin, and each of the two gets an answer. Scores are exact up to 2**53.
    """
    spark = vectors.sparkSession
    # Written with their numbers, so these stay as they are from here on.
    vectors = materialize(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "vector"), "vectors")
    size = vectors.agg(F.max(F.size("vector")).alias("width"), F.count("*").alias("n")).first()
    if not size["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width, fewest = max(1, size["width"]), PIVOTS[0]
    chosen = vectors.orderBy(F.xxhash64("row"), "row").limit(min(PIVOTS[1], max(fewest, isqrt(size["n"]) // fewest)))
    pivots = _matrix(chosen.toPandas()["vector"], width)
    index = build_index(vectors, width, pivots)

    queries = vectors.where(is_query).select("row", "vec_id", "vector", F.lit(None).cast("double").alias("reached"))
    near = _rings_to_visit(queries, index, pivots, later=False)
    first = materialize(_best(_visit(near, queries, index, width, k), k), "first-rings")
    reached = first.where(F.col("rank") == k).select(F.col("query").alias("row"), F.col("score").cast("double").alias("reached"))
    others = _rings_to_visit(queries.drop("reached").join(reached, "row", "left"), index, pivots, later=True)
    found = _best(first.drop("rank").unionByName(_visit(others, queries, index, width, k)), k)
    named = queries.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"))
    return found.join(named, "query").select("query_id", "rank", "vec_id", "score")
