"""Short codes for vectors: each part of a vector becomes the index of its nearest
entry in a learned codebook.

The nearest entry is found by slice and intersect. For each dimension, the entries'
coordinates are sorted, and each place in that order has a mask of the entries before it.
A first radius, the distance to some entry, selects a range in each dimension. Two masks give
the entries in the range, and the masks of all dimensions, ANDed, give every entry that can
be nearest. Whole numbers keep all sums and distances exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.stage import stored
from churnscope.llm.vectors import floored, matrix

#: Squared distances of parts of up to 512 dimensions with components below this fit 64 bits.
LARGEST = 1 << 26


class Codebook:
    """Entries for one part of the vectors, 64 at most, with their masks."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0)
        self.before = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        self.before[1:] = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
        self.widest = int(np.ptp(entries, axis=0).argmax()) if entries.size else None
        self.along = order[:, self.widest] if entries.size else None

    def candidates(self, x: np.ndarray) -> np.ndarray:
        """For each row, a mask of the entries that can be nearest, ties included."""
        every = np.uint64((1 << len(self.entries)) - 1)
        masks = np.full(len(x), every)
        if self.widest is None:
            return masks
        # The first radius is the distance to an entry that is close along the widest dimension.
        place = np.searchsorted(self.sorted[:, self.widest], x[:, self.widest])
        first = self.along[np.minimum(place, len(self.entries) - 1)]
        radius = np.ceil(np.sqrt(((x - self.entries[first]) ** 2).sum(1).astype(float))).astype(np.int64) + 1
        for d in range(x.shape[1]):
            low = np.searchsorted(self.sorted[:, d], x[:, d] - radius)
            high = np.searchsorted(self.sorted[:, d], x[:, d] + radius, side="right")
            masks &= self.before[high, d] & ~self.before[low, d]
        return masks

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each row, ties to the lower one, and its squared distance."""
        bits = self.candidates(x)[:, None] >> np.arange(len(self.entries), dtype=np.uint64) & np.uint64(1)
        row, entry = np.nonzero(bits)
        distances = np.full(bits.shape, np.iinfo(np.int64).max)
        distances[row, entry] = ((x[row] - self.entries[entry]) ** 2).sum(1)
        return distances.argmin(1), distances.min(1)


@dataclass(frozen=True)
class Codebooks:
    """One codebook for each of the equal, consecutive parts of a vector."""

    books: list[Codebook]
    scale: int

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes and squared distances, one column for each part."""
        found = [book.nearest(part) for book, part in zip(self.books, np.split(x, len(self.books), axis=1))]
        return np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    def sha256(self) -> str:
        """Digest of all components by part, entry and position, as decimals joined by commas."""
        return hashlib.sha256(",".join(str(c) for b in self.books for c in b.entries.ravel()).encode()).hexdigest()


def _whole(vectors: DataFrame, scale: int, *keep: str) -> DataFrame:
    return vectors.select(*keep, floored(F.col("embedding"), scale).alias("vector")).where("vector is not null")


def _bounded(vectors: pd.Series) -> np.ndarray:
    x = matrix(vectors)
    if np.abs(x).max(initial=0) >= LARGEST:
        raise ValueError(f"a component times the scale reaches {LARGEST}; choose a smaller scale")
    return x


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> Codebooks | None:
    """Learn codebooks from all vectors (vec_id, embedding), by Lloyd's rounds from the
    vectors with the smallest ids.

    In each round, a task sums up the parts that it assigns to each entry, and only these
    sums leave it. An entry moves to the floored mean of its parts; one without parts
    stays. Vectors that are null or hold null or non-finite components don't count; None if
    no others are left. Vectors must have one length, a multiple of `parts`.
    """
    if not 1 <= entries <= 64:
        raise ValueError("a mask holds 1 to 64 entries")
    known = stored(_whole(vectors, scale, "vec_id"), "whole-vectors")
    first = known.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toPandas()
    if first.empty:
        return None
    start = _bounded(first["vector"])
    if start.shape[1] % parts:
        raise ValueError(f"vectors of length {start.shape[1]} can't be cut into {parts} equal parts")
    books = Codebooks([Codebook(x) for x in np.split(start, parts, axis=1)], scale)
    width = start.shape[1] // parts

    for _ in range(rounds):
        def sums(batches: Iterator[pd.DataFrame], books: Codebooks = books) -> Iterator[pd.DataFrame]:
            total = np.zeros((parts, len(first), width + 1), np.int64)
            for batch in batches:
                x = _bounded(batch["vector"])
                for p, (code, part) in enumerate(zip(books.nearest(x)[0].T, np.split(x, parts, axis=1))):
                    np.add.at(total[p], code, np.hstack([part, np.ones((len(x), 1), np.int64)]))
            part, entry, position = np.nonzero(total)
            yield pd.DataFrame({"part": part, "entry": entry, "position": position, "total": total[part, entry, position]})

        totals = (known.select("vector").mapInPandas(sums, "part int, entry int, position int, total long")
                  .groupBy("part", "entry", "position").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
        found = {(r["part"], r["entry"], r["position"]): int(r["total"]) for r in totals}
        moved = [book.entries.copy() for book in books.books]
        for p, e, position in found:
            if position == width:  # the number of parts
                moved[p][e] = [found.get((p, e, i), 0) // found[p, e, width] for i in range(width)]
        books = Codebooks([Codebook(m) for m in moved], scale)
    return books


def encode(vectors: DataFrame, books: Codebooks, *keep: str) -> DataFrame:
    """The code of each vector, one index for each part, and the squared distance
    between the vector and the entries that stand for it: the columns `keep`, code, error.
    Vectors that are null or hold null or non-finite components have no row."""
    @F.pandas_udf("struct<code: array<int>, error: long>")
    def coded(vector: pd.Series) -> pd.DataFrame:
        code, distance = books.nearest(_bounded(vector))
        return pd.DataFrame({"code": list(code.astype(np.int32)), "error": distance.sum(1)})

    return _whole(vectors, books.scale, *keep).withColumn("coded", coded("vector")).select(*keep, "coded.*")


def code_report(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Learn codebooks and encode all vectors (vec_id, embedding, label): vec_id, code as
    two hex digits for each part, error, label_error, the sum of errors over all vectors with
    the same label, and codebooks_sha256. Rows that repeat each have a row. No vectors, no rows.
    """
    books = learn_codebooks(vectors, parts, entries, rounds, scale)
    if books is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = stored(encode(vectors, books, "vec_id", "label"), "vector-codes")
    # Spark broadcasts the sums where they are small, and splits frequent labels otherwise.
    by_label = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digits = F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0")))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")))
