"""Documents whose sets of word n-grams are nearly the same.

All members of the sets have one order: rare ones by their hashes, then frequent ones
by how many documents have them. Two similar sets share a member within a short prefix of
both, as neither can lack more. A rare member of the prefix is a signature by
itself. If all that two sets share is frequent, the prefix is extended until they share
several members there, and combinations of two are the signatures. Sketches rule out most
dissimilar candidates; all others are verified on the whole sets.

Of two sets, the smaller one can lack fewer members than the larger one. So each set has
a short prefix for meeting larger sets and a longer one for meeting smaller ones, and
a signature counts only where one set has it in its short prefix. That keeps documents apart that
share a template but differ in the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.components import components
from churnscope.llm.stage import scratch, slices, stored
from churnscope.llm.words import mix, words

SETS = ("doc_id long, n_shingles long, set_key long, set_check long, sketch array<long>, wide_sketch binary, "
        "short array<long>, long array<long>")
#: Frequent members stand in so many documents at least.
LEAST_SEEN = 48
#: Members are first counted together in so many buckets, which are summed in blocks. Only buckets
#: with so many times the average tell frequent members from rare ones.
BUCKETS, BLOCK, FULL = 1 << 22, 1 << 12, 2
#: Bits of a set's small sketch. The wide one has two to four for each member.
SKETCH = 512


def losses(size: int, percent: int) -> int:
    """Members of a set of this size that a similar one may lack."""
    return size - -(-size * percent // 100)


def losses_to_larger(size: int, percent: int) -> int:
    """Members that a similar set of the same size or a larger one may lack."""
    return size - -(-2 * size * percent // (100 + percent))


def band_of(size: int) -> int:
    """Bands of sizes reach from a power of two to the next."""
    return size.bit_length()


def _parts(band: int, percent: int) -> int:
    """Frequent members are combined within one of so many parts, which keeps the
    combinations of a set in proportion to its size."""
    return max(1, losses(1 << band >> 1, percent) // 3)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each whole text's distinct windows of `size` words, A to Z lower-cased,
    as sorted hashes; a shorter text is one window, a text without words none."""
    found = words(texts, lower=True)
    starts, hashes = found.windows(size)
    bounds = np.searchsorted(starts, found.first)
    n_words, whole = np.diff(found.first), found.whole(7)
    for i in range(len(n_words)):
        yield np.unique(hashes[bounds[i]: bounds[i + 1]]) if n_words[i] >= size else whole[i: i + (n_words[i] > 0)]


def parities(members: np.ndarray, bits: int) -> np.ndarray:
    """Whether an odd number of members falls on each bit, as bytes. Two sets differ in as
    many members at least as their sketches differ in bits."""
    odd = np.bincount((members % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool))


def wide_sketch(members: np.ndarray) -> bytes:
    return parities(members, max(8, 2 << len(members).bit_length())).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """Members at least that are in only one of two sets, by their wide sketches."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):  # the halves of a sketch make up one of half the bits
        y = y[: len(y) // 2] ^ y[len(y) // 2:]
    return int(np.unpackbits(x ^ y).sum())


def _pairs(members: np.ndarray, band: int, parts: int) -> list[tuple[int, int]]:
    """Signatures of all pairs of frequent members that fall into one part, and the place
    of the later member of each. members: in their order."""
    groups: dict[int, list[int]] = {}
    for place, part in enumerate(((members >> np.uint64(7)) % np.uint64(parts)).tolist()):
        groups.setdefault(part, []).append(place)
    at = np.array([p for g in groups.values() for p in combinations(g, 2)], np.int64).reshape(-1, 2)
    a, b = members[at[:, 0]], members[at[:, 1]]
    hashes = mix(np.minimum(a, b) * np.uint64(3) + mix(np.maximum(a, b) + np.uint64(band)))
    return list(zip(hashes.view(np.int64).tolist(), at[:, 1].tolist()))


def signatures(members: np.ndarray, frequent: np.ndarray, rank: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """Signatures of a set's short prefix, and those that only its long one has.

    members: the set, sorted; frequent: the frequent members, sorted, and the rank of each.
    """
    n = len(members)
    near, far = losses_to_larger(n, percent), losses(n, percent)
    if n * (100 - percent) < percent:  # too small for a similar set that isn't equal
        return [], []
    place = np.minimum(np.searchsorted(frequent, members), max(0, len(frequent) - 1))
    known = frequent[place] == members if len(frequent) else np.zeros(n, bool)
    rare = members[~known][: far + 1].view(np.int64).tolist()
    short, long = rare[: near + 1], rare[near + 1:]
    n_rare = n - int(known.sum())
    common = members[known][np.argsort(rank[place[known]])]
    own = band_of(n)
    for band in {own, band_of(n * 100 // percent)}:
        parts = _parts(band, percent)
        reach = (far if band == own else near) + parts + 1 - n_rare
        last = near + parts - n_rare
        for signature, later in _pairs(common[: max(0, reach)], band, parts):
            (short if later <= last else long).append(signature)
    return short, long


def bucket_counts(docs: DataFrame, shingle_words: int) -> DataFrame:
    """How many members of all documents fall into each bucket: block, n (in the block),
    counts (of each of its buckets, as 64-bit integers). Blocks without members have no row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int32)
        for batch in slices(batches, "text"):
            for members in shingle_sets(batch.column("text"), shingle_words):
                np.add.at(counts, (members % np.uint64(BUCKETS)).astype(np.int64), np.int32(1))
        blocks = counts.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        for some in np.array_split(used, len(used) // 64 + 1):
            yield pa.record_batch([pa.array(some, pa.int64()), pa.array([blocks[i].tobytes() for i in some], pa.binary())],
                                  names=["block", "counts"])

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BLOCK, np.int64)
        for part in parts:
            for counts in part.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.int32)
        yield pa.record_batch([pa.array([key[0].as_py()]), pa.array([int(total.sum())]), pa.array([total.tobytes()])],
                              names=["block", "n", "counts"])

    return (docs.select("text").mapInArrow(count, "block long, counts binary")
            .groupBy("block").applyInArrow(add, "block long, n long, counts binary"))


def least_frequent(total: int) -> int:
    """In how many documents a member is frequent, where all sets have `total` members. Documents
    that share a rarer one are compared in pairs, so this is as low as the buckets
    allow. At most BUCKETS / FULL members reach it."""
    return max(LEAST_SEEN, -(-FULL * total // BUCKETS))


def frequent_members(docs: DataFrame, shingle_words: int, keep: Callable[[DataFrame, str], DataFrame]) -> tuple[np.ndarray, np.ndarray]:
    """Members that many documents have, sorted, and the rank of each by its exact count.

    A member is no more frequent than its bucket, so only members of full buckets are
    counted one by one. These are few, however many different members there are.
    """
    buckets = keep(bucket_counts(docs, shingle_words), "bucket-counts")
    least = least_frequent(buckets.agg(F.sum("n")).first()[0] or 0)

    @F.pandas_udf("binary")
    def reaching(counts: pd.Series) -> pd.Series:
        return counts.map(lambda c: np.packbits(np.frombuffer(c, np.int64) >= least).tobytes())

    bits = np.zeros((BUCKETS // BLOCK, BLOCK // 8), np.uint8)
    for block, full in buckets.select("block", reaching("counts")).collect():
        bits[block] = np.frombuffer(full, np.uint8)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = np.unpackbits(bits.ravel()).astype(bool)
        for batch in slices(batches, "text"):
            found = np.concatenate([*shingle_sets(batch.column("text"), shingle_words), np.zeros(0, np.uint64)])
            member, n = np.unique(found[full[found % np.uint64(BUCKETS)]], return_counts=True)
            yield pa.record_batch([pa.array(member.view(np.int64)), pa.array(n)], names=["member", "n"])

    found = (docs.select("text").mapInArrow(members, "member long, n long").groupBy("member").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least).toPandas() if bits.any() else pd.DataFrame({"member": [], "n": []}))
    member, n = found["member"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64)
    order = np.argsort(member)
    rank = np.empty(len(n), np.int64)
    rank[np.lexsort((member[order], n[order]))] = np.arange(len(n))
    return member[order], rank


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) by links between similar ones.

    Two documents link if 100 * intersection >= percent * union of their sets of
    `shingle_words`-word windows; percent must be over 50. Returns one row per document: doc_id,
    n_shingles, and component_id, the least doc_id that it reaches by links.
    Equal sets stand for one another, so copies need no comparing. A null or
    empty text has no set and links with nothing. Rows that share a doc_id get
    the group of their own text each, but are linked through one another where
    neither text has an earlier copy. Windows are equal if their 64-bit hashes are.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with scratch(docs.sparkSession, "ngram-join") as keep:
        return stored(_groups(docs, shingle_words, percent, keep), "similar-groups")


def _groups(docs: DataFrame, shingle_words: int, percent: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The result of similar_groups, which still reads tables stored with `keep`."""
    frequent, rank = frequent_members(docs, shingle_words, keep)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [(len(m), int(m.view(np.int64).sum()), int(mix(m).view(np.int64).sum()),
                     parities(m, SKETCH).view(np.int64).tolist(), wide_sketch(m),
                     *signatures(m, frequent, rank, percent)) for m in shingle_sets(batch.column("text"), shingle_words)]
            hashes = pa.list_(pa.int64())
            kinds = [pa.int64()] * 3 + [hashes, pa.binary(), hashes, hashes]
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                  names=[f.split()[0] for f in SETS.split(", ")])

    sets = keep(docs.mapInArrow(measure, SETS), "shingle-sets")
    key = ["n_shingles", "set_key", "set_check"]
    first = sets.where("n_shingles > 0").groupBy(key).agg(F.min("doc_id").alias("first_id"))
    grouped = sets.select("doc_id", *key).join(first, key, "left").withColumn("first_id", F.coalesce("first_id", "doc_id"))
    firsts = keep(sets.where("size(short) > 0").join(first, key).where("doc_id = first_id").dropDuplicates(["doc_id", *key])
                    .select("doc_id", F.col("n_shingles").alias("size"), "sketch", "wide_sketch", "short", "long"), "different-sets")

    # Signatures that two sets have, one of them in its short prefix; the smallest of these is the hub.
    tagged = lambda c: F.transform(c, lambda s: F.struct(s.alias("signature"), F.lit(c == "short").alias("is_short")))
    signed = firsts.select("doc_id", "size", F.inline(F.concat(tagged("short"), tagged("long"))))
    hubs = (signed.groupBy("signature").agg(F.min(F.when(F.col("is_short"), F.struct("size", "doc_id"))).alias("hub"), F.count("*").alias("n"))
            .where("n > 1 and hub is not null").select("signature", F.col("hub.doc_id").alias("hub")))
    shared = keep(signed.join(hubs, "signature"), "shared-signatures")

    about = firsts.select("doc_id", "size", "sketch")

    def able(a: str, b: str):
        """Whether the sizes and sketches of two sets allow them to be similar."""
        p, q = F.col(f"{a}.size"), F.col(f"{b}.size")
        differ = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH // 64))
        return (100 * F.least(p, q) >= percent * F.greatest(p, q)) & ((100 + percent) * differ <= (100 - percent) * (p + q))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch([batch.column("doc_id"), pa.array(
                [m.view(np.int64) for m in shingle_sets(batch.column("text"), shingle_words)], pa.list_(pa.int64()))],
                names=["doc_id", "members"])

    @F.pandas_udf("long")
    def differ(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([least_difference(a, b) for a, b in zip(x, y)], dtype="int64")

    def similar(pairs: DataFrame) -> DataFrame:
        """Those pairs (a, b) whose whole sets are similar. Wide sketches come first, as whole
        sets are up to thirty times as large."""
        side = lambda name, *c: firsts.select(F.col("doc_id").alias(name), *(F.col(o).alias(n) for o, n in zip(("size", "wide_sketch"), c)))
        sketched = pairs.distinct().join(side("a", "p", "x"), "a").join(side("b", "q", "y"), "b")
        pairs = keep(sketched.where((100 + percent) * differ("x", "y") <= (100 - percent) * (F.col("p") + F.col("q")))
                       .select("a", "b"), "candidates")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        full = keep(docs.join(wanted, "doc_id", "left_semi").mapInArrow(whole, "doc_id long, members array<long>"), "candidate-sets")
        both = (pairs.join(full.select(F.col("doc_id").alias("a"), F.col("members").alias("x")), "a")
                .join(full.select(F.col("doc_id").alias("b"), F.col("members").alias("y")), "b")
                .select("a", "b", F.size("x").alias("p"), F.size("y").alias("q"),
                        F.size(F.array_intersect("x", "y")).alias("i")))
        return stored(both.where(100 * F.col("i") >= percent * (F.col("p") + F.col("q") - F.col("i"))).select("a", "b"), "links")

    # First compare each document with the hub of its signatures.
    near = shared.where("doc_id != hub").select("doc_id", "hub").distinct()
    near = (near.join(about.alias("s"), "doc_id").join(about.withColumnRenamed("doc_id", "hub").alias("h"), "hub")
            .where(able("s", "h")))
    links = similar(near.select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")))

    # Then only documents that share a signature and are still in different groups.
    joined = stored(components(links), "components")
    placed = (shared.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("signature", "doc_id", "is_short", F.coalesce("component_id", "doc_id").alias("component_id")))
    open_ = placed.groupBy("signature").agg(F.min("component_id").alias("p"), F.max("component_id").alias("q")).where("p < q")
    placed = keep(placed.join(open_.select("signature"), "signature").join(about, "doc_id"), "open-signatures")
    rest = placed.where("is_short").alias("s").join(placed.alias("t"), (
        F.col("s.signature") == F.col("t.signature")) & (F.col("s.size") <= F.col("t.size"))
        & (F.col("s.component_id") != F.col("t.component_id")) & able("s", "t"))
    more = similar(rest.select(F.greatest("s.doc_id", "t.doc_id").alias("a"), F.least("s.doc_id", "t.doc_id").alias("b")))
    joined = components(links.unionAll(more))
    return (grouped.join(joined.withColumnRenamed("node", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "first_id").alias("component_id")))
