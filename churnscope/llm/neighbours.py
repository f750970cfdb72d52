"""Nearest neighbours by learned partitions.

The neighbour graph of a sample is cut into equal parts with few edges between
them. A small classifier learns the part of a vector, assigns every row to one,
and sends a query to the parts that most probably hold its neighbours, where all
rows are ranked exactly. How many parts that takes is measured on the sample.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.stage import stored

FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Settings:
    """sample: vectors that the partitions are learnt from, chosen by a hash of
    their ids; parts: a power of two; recall: the share of the sample's own
    neighbours that must lie in the parts searched, which sets how many these are;
    block: rows and queries that one task compares."""

    sample: int = 8000
    graph_neighbours: int = 10
    parts: int = 16
    recall: float = 0.97
    block: int = 20_000


def _halve(edges: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """Cut a graph of n nodes into halves: power iteration towards the smoothest
    values over the edges that aren't all alike, cut at their median."""
    a, b = np.concatenate([edges, edges[:, ::-1]]).T
    degree = np.bincount(a, minlength=n) + 1.0
    x = rng.standard_normal(n)
    for _ in range(100):
        x = (x + np.bincount(a, x[b], n)) / degree
        x -= (x * degree).sum() / degree.sum()
        x /= np.linalg.norm(x) or 1.0
    half = np.zeros(n, bool)
    half[np.argsort(x, kind="stable")[n // 2:]] = True
    return half


def partition_graph(edges: np.ndarray, n: int, parts: int, seed: int = 0) -> np.ndarray:
    """Part of each node; all parts have the same size within one for each halving."""
    part, rng = np.zeros(n, np.int64), np.random.default_rng(seed)
    for _ in range(int(math.log2(parts))):
        upper = np.zeros(n, bool)
        for p in range(part.max() + 1):
            own = np.flatnonzero(part == p)
            place = np.full(n, -1)
            place[own] = np.arange(len(own))
            inner = place[edges]
            upper[own] = _halve(inner[(inner >= 0).all(1)], len(own), rng)
        part = part * 2 + upper
    return part


class Router:
    """One hidden layer that gives the probability of each part to hold a vector's neighbours."""

    def __init__(self, x: np.ndarray, share: np.ndarray, hidden: int = 128, rounds: int = 30):
        """share: for each vector, the share of its neighbours in each part."""
        rng, parts = np.random.default_rng(1), share.shape[1]
        self.scale = 1 / (np.abs(x).mean() or 1.0)
        sizes = [(x.shape[1] + 1, hidden), (hidden + 1, parts)]
        self.w = [rng.standard_normal(s) / s[0] ** 0.5 for s in sizes]
        mean, square, t = [np.zeros(s) for s in sizes], [np.zeros(s) for s in sizes], 0
        for _ in range(rounds):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
                layers, p = self._forward(x[rows])
                p -= share[rows]
                back = (p @ self.w[1][:-1].T) * (layers[1][:, :-1] > 0)
                t += 1
                for i, error in enumerate((back, p)):  # Adam steps
                    g = layers[i].T @ error / len(rows) + 1e-4 * self.w[i]
                    mean[i] += 0.1 * (g - mean[i])
                    square[i] += 0.001 * (g * g - square[i])
                    self.w[i] -= 0.003 * (mean[i] / (1 - 0.9 ** t)) / (np.sqrt(square[i] / (1 - 0.999 ** t)) + 1e-8)

    def _forward(self, x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        one = np.ones((len(x), 1))
        x = np.hstack([x * self.scale, one])
        h = np.hstack([np.maximum(x @ self.w[0], 0), one])
        z = h @ self.w[1]
        p = np.exp(z - z.max(1, keepdims=True))
        return [x, h], p / p.sum(1, keepdims=True)

    def best(self, x: np.ndarray, n: int) -> np.ndarray:
        """The n most probable parts of each vector, the most probable first."""
        return np.argsort(-self._forward(x)[1], axis=1, kind="stable")[:, :n]


def usable(vector: Column) -> Column:
    """Vectors without null or non-finite components that are not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def nearest(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k rows of the largest inner product for each query but its own row,
    ties to the smaller vec_id, by comparing all of them."""
    x, ids, found = _matrix(rows["vector"]), rows["vec_id"].to_numpy(), []
    last = max(0, len(ids) - k - 1)  # the query's own row may be among the best
    longest = np.sqrt((x * x).sum(1).max())
    for begin in range(0, len(queries), 256):
        q, own = _matrix(queries["vector"][begin: begin + 256]), queries["vec_id"].to_numpy()[begin: begin + 256]
        rough = q @ x.T
        # Products of a matrix may differ from single ones by rounding, so all rows within that of the cut are ranked.
        margin = 4 * x.shape[1] * np.finfo(float).eps * longest * np.sqrt((q * q).sum(1))
        least = np.partition(rough, last, axis=1)[:, last] - margin
        for i in range(len(q)):
            at = np.flatnonzero(rough[i] >= least[i])
            at = at[ids[at] != own[i]]
            score = np.concatenate([(x[part] * q[i]).sum(1) for part in np.array_split(at, len(at) // 4096 + 1)])
            best = np.lexsort((ids[at], -score))[:k]
            found.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[at][best], "score": score[best]}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, settings: Settings = Settings()) -> DataFrame:
    """The k nearest rows found for each row of vectors (vec_id, embedding) that
    the condition `queries` selects: query_id, rank from 1, vec_id, score.

    Nearness is the inner product in double precision. Vectors that are null or
    zero, or hold null or non-finite components, take no part; all others must
    have the same length. Of equal vectors only the k + 1 with the smallest ids
    are indexed, as no other can be among the nearest. With fewer rows than one
    part could fill, all parts are searched. No usable vectors, no rows.
    """
    known = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                           F.coalesce(queries, F.lit(False)).alias("asks")).where(usable(F.col("vector")))
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(settings.sample).select("vector").toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    x = np.unique(_matrix(sample["vector"]), axis=0)
    parts = settings.parts if len(x) >= 50 * settings.parts else 1
    if parts > 1:
        near = np.concatenate([np.argpartition(-(x[i: i + 250] @ x.T), settings.graph_neighbours, axis=1)
                               [:, : settings.graph_neighbours + 1] for i in range(0, len(x), 250)])
        edges = np.stack([np.repeat(np.arange(len(x)), near.shape[1]), near.ravel()], 1)
        part = partition_graph(edges[edges[:, 0] != edges[:, 1]], len(x), parts)
        router = Router(x, np.eye(parts)[part[near]].mean(1))
        order = router.best(x, parts)
        rank = np.argsort(order, 1)[np.arange(len(x))[:, None], order[near, 0]]  # of each neighbour's part
        itself = near == np.arange(len(x))[:, None]
        probes = int(np.quantile(rank[~itself], settings.recall, method="higher")) + 1
    else:
        router, probes = None, 1

    @F.pandas_udf("array<int>")
    def route(vector: pd.Series) -> pd.Series:
        best = router.best(_matrix(vector), probes) if router else np.zeros((len(vector), 1), np.int64)
        return pd.Series(list(best.astype(np.int32)))

    routed = stored(known.withColumn("parts", route("vector")), "routed-vectors")
    first = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    base = (routed.withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= k + 1)
            .select("vec_id", "vector", F.col("parts")[0].alias("part")))
    asked = routed.where("asks").select("vec_id", "vector", F.explode("parts").alias("part"))

    # Parts are compared in blocks of rows against blocks of queries.
    def blocks(rows: DataFrame) -> Column:
        sizes = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
        return F.element_at(F.create_map(*(F.lit(v) for p in range(parts) for v in (
            p, max(1, math.ceil(sizes.get(p, 0) / settings.block))))), F.col("part"))

    of_rows, of_queries = blocks(base), blocks(asked)
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    base = base.withColumn("i", F.pmod(F.xxhash64("vec_id"), of_rows).cast("int")).withColumn("j", every(of_queries))
    asked = asked.withColumn("j", F.pmod(F.xxhash64("vec_id"), of_queries).cast("int")).withColumn("i", every(of_rows))

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(rows, queries, k)

    cell = ["part", "i", "j"]
    found = base.groupBy(cell).cogroup(asked.groupBy(cell)).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
