"""Exact search for the largest inner products, as a Voronoi join.

Inner products become distances by one more coordinate: with vectors lengthened to the
norm of the longest one and queries scaled to it, the nearest vector has the largest
product. Pivots group queries and vectors. The radius of a group of queries and the
distances of the vectors nearest to each pivot bound how far away a result
can lie, and only vectors within that bound are copied to the group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.stage import stored
from churnscope.llm.vectors import floored, matrix

FOUND = "query_id long, vec_id long, score long"

EXACT_PRODUCTS_SQL = """
WITH v AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS c FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.c::DOUBLE[], v.c::DOUBLE[])::BIGINT AS score
    FROM v AS q JOIN v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id)
SELECT query_id, rank, vec_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank FROM scored)
WHERE rank <= 5
"""


@dataclass(frozen=True)
class Settings:
    """pivots, queries_per_pivot: so many pivots at least, and one more for so many
    queries; block: vectors and queries that one task compares."""

    pivots: int = 4
    queries_per_pivot: int = 1000
    block: int = 20_000


class Pivots:
    """Distances to pivots in the space where near means a large product."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.longest = longest
        self.points = self._lengthen(vectors.astype(float))

    def _lengthen(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([x, np.sqrt(np.maximum(self.longest ** 2 - (x * x).sum(1), 0))[:, None]])

    def _distances(self, x: np.ndarray) -> np.ndarray:
        squares = (x * x).sum(1)[:, None] + (self.points ** 2).sum(1) - 2 * x @ self.points.T
        return np.sqrt(np.maximum(squares, 0))

    def of_vectors(self, x: np.ndarray) -> np.ndarray:
        return self._distances(self._lengthen(x.astype(float)))

    def of_queries(self, q: np.ndarray) -> np.ndarray:
        norm = np.sqrt((q.astype(float) ** 2).sum(1))[:, None]
        scaled = q * np.divide(self.longest, norm, out=np.zeros_like(norm), where=norm > 0)
        return self._distances(np.hstack([scaled, np.zeros((len(q), 1))]))

    def reach(self, radius: np.ndarray, near: list[tuple[int, float]], k: int) -> np.ndarray:
        """For each group of queries, how far from its pivot a vector can lie that is
        among the k nearest of some query or ties with them.

        radius: the largest distance of its queries to the pivot. near: cells of
        vectors with distances to their pivots, which hold the k nearest of each.
        """
        if len(near) < k:
            return np.full(len(radius), np.inf)
        cell, distance = np.array([c for c, _ in near]), np.array([d for _, d in near])
        reach = np.empty(len(radius))
        for i, between in enumerate(map(lambda p: self._distances(p[None])[0], self.points)):
            reach[i] = 2 * radius[i] + np.partition(between[cell] + distance, k - 1)[k - 1]
        return reach + 1e-5 * self.longest  # for rounding


def largest_products(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k rows of the largest inner product for each query but its own id, ties to
    the smaller id. Products are sums of doubles while these hold them exactly."""
    rows = rows.sort_values("vec_id")
    ids, own = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    x, q = matrix(rows["vector"]), matrix(queries["vector"])
    most = float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) * x.shape[1]
    x, q = (a.astype(float if most < 2 ** 53 else object) for a in (x, q))
    found = []
    for begin in range(0, len(q), 256):
        products = q[begin: begin + 256] @ x.T
        for i, score in enumerate(products, begin):
            others = np.flatnonzero(ids != own[i])
            score = score[others]
            if len(score) > k:
                cut = np.partition(score, len(score) - k)[len(score) - k]
                above = np.flatnonzero(score > cut)
                best = np.concatenate([above, np.flatnonzero(score == cut)[: k - len(above)]])
            else:
                best = np.arange(len(score))
            found.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[others[best]], "score": score[best].astype(np.int64)}))
    return pd.concat(found)


def exact_top_products(vectors: DataFrame, queries: Column, k: int, scale: int = 256,
                       settings: Settings = Settings()) -> DataFrame:
    """For each row of vectors (vec_id, embedding) that the condition `queries`
    selects, the k others of the largest inner product of floor(scale * x), ties to
    the smaller vec_id: query_id, rank from 1, vec_id, score. All others, if fewer.

    Vectors that are null or hold null or non-finite components take no part, nor do rows
    without an id. Of rows that share an id, the one with the smallest vector counts.
    All vectors must have the same length, and products must fit 64 bits. No queries, no rows.

    Vectors without clusters lie within reach of most groups. Then the search
    compares all queries with all vectors, block by block.
    """
    spark = vectors.sparkSession
    known = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), floored(F.col("embedding"), scale).alias("vector"),
                            F.coalesce(queries, F.lit(False)).alias("asks"))
             .where("vec_id is not null and vector is not null")
             .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks")))
    known = stored(known, "whole-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    size = known.agg(F.count_if("asks").alias("queries"), F.max(square).alias("square")).first()
    if not size["queries"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    n = settings.pivots + size["queries"] // settings.queries_per_pivot
    chosen = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).select("vector").toPandas()
    pivots = Pivots(matrix(chosen["vector"]), math.sqrt(size["square"]))

    @F.pandas_udf("struct<cell: int, distance: double>")
    def nearest_pivot(vector: pd.Series, as_query: pd.Series) -> pd.DataFrame:
        x = matrix(vector)
        d = np.where(as_query.to_numpy(bool)[:, None], pivots.of_queries(x), pivots.of_vectors(x))
        return pd.DataFrame({"cell": d.argmin(1).astype(np.int32), "distance": d.min(1)})

    placed = lambda df, as_query: df.withColumn("at", nearest_pivot("vector", F.lit(as_query))).select("vec_id", "vector", "at.*")
    asked = stored(placed(known.where("asks"), True), "placed-queries")
    # A query's own row may be among the nearest, so one more is kept in each summary.
    first = Window.partitionBy("cell").orderBy("distance")
    near = (placed(known, False).select("cell", "distance", F.row_number().over(first).alias("i")).where(F.col("i") <= k + 1)
            .select("cell", "distance").collect())
    groups = asked.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect()
    radius, parts = np.full(len(pivots.points), -np.inf), np.zeros(len(pivots.points), np.int64)
    for g in groups:
        radius[g["cell"]], parts[g["cell"]] = g["radius"], math.ceil(g["n"] / settings.block)
    reach = np.where(parts > 0, pivots.reach(radius, [tuple(r) for r in near], k + 1), -np.inf)

    @F.pandas_udf("array<struct<cell: int, part: int>>")
    def within_reach(vector: pd.Series) -> pd.Series:
        needed = pivots.of_vectors(matrix(vector)) <= reach
        return pd.Series([[{"cell": c, "part": p} for c in np.flatnonzero(row) for p in range(parts[c])] for row in needed])

    # Groups of queries meet the vectors in blocks.
    total = known.count()
    blocks = math.ceil(total / settings.block)
    rows = (known.select("vec_id", "vector", F.explode(within_reach("vector")).alias("to"))
            .select("vec_id", "vector", "to.*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")))
    split = F.array(*map(F.lit, parts.tolist()))
    asked = (asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), split[F.col("cell")]).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return largest_products(rows, queries, k)

    meet = ["cell", "part", "block"]
    found = rows.groupBy(meet).cogroup(asked.groupBy(meet)).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
