"""Audit of what sets the sources of a language apart, by chunk factorization.

Words repeat far more often than texts do. So white-space chunks are counted first,
each different chunk is split into terms once, and its terms are joined back to the
counts. Sources are then compared by how often they use each term.

A share is a whole number of billionths, one added to each count, and a difference is
the squared distance of two shares over the second one, so equal input gives equal
figures on any cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.stage import scratch, slices, stored

#: Runs of letters: A to Z, a to z and all characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
CHUNKS = "lang string, source string, chunk string, n long, documents long, first long, last long"
#: A chunk's first and last document are all it occurs in while these are fewer than three.
MOST_LEAST_DOCUMENTS = 3

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           coalesce(text, '') AS text FROM documents),
found AS (
    SELECT doc, lang, source, translate(unnest(regexp_extract_all(
               text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
               'abcdefghijklmnopqrstuvwxyz') AS term FROM docs),
kept AS (SELECT lang, term FROM found GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT g.lang, g.source, k.term, count(f.term) AS c
    FROM groups g JOIN kept k USING (lang)
    LEFT JOIN found f ON f.lang = g.lang AND f.source = g.source AND f.term = k.term GROUP BY ALL),
shares AS (
    SELECT lang, source, term, c,
           1 + (1000000000::HUGEINT * (c + 1)) // (sum(c) OVER (PARTITION BY lang, source) + v) AS p
    FROM counts JOIN sizes USING (lang)),
whole AS (
    SELECT lang, term, 1 + (1000000000::HUGEINT * (c + 1)) // (sum(c) OVER (PARTITION BY lang) + v) AS q
    FROM (SELECT lang, term, sum(c) AS c FROM counts GROUP BY ALL) JOIN sizes USING (lang)),
scored AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce(sum(((x.p - y.p) * (x.p - y.p)) // y.p), 0)::BIGINT AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (((p - q) * (p - q)) // q)::BIGINT
    FROM shares JOIN whole USING (lang, term) WHERE c > 0 AND p > q)
SELECT * FROM (SELECT *, row_number() OVER (
    PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INTEGER AS rank FROM scored)
WHERE part = 'pair' OR rank <= 200
"""


def _count_chunks(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Chunks of a batch of texts, summed for each language and source: how often
    they occur, in how many documents, and the first and last of these."""
    found = pc.ascii_split_whitespace(batch.column("text"))
    chunks = found.flatten().dictionary_encode()
    places = batch.select(["lang", "source"]).to_struct_array().to_pylist()
    order = {k: i for i, k in enumerate(dict.fromkeys((p["lang"], p["source"]) for p in places))}
    group = np.array([order[p["lang"], p["source"]] for p in places], np.int64)
    row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(found).to_numpy(zero_copy_only=False))
    size = max(1, len(chunks.dictionary))
    per_row, n = np.unique(row * size + chunks.indices.to_numpy(), return_counts=True)
    row, chunk = np.divmod(per_row, size)
    key = group[row] * size + chunk
    at = np.argsort(key, kind="stable")  # keeps the rows of a key in order
    key, first = np.unique(key[at], return_index=True)
    last = np.append(first[1:], len(at)) - 1
    group, chunk = np.divmod(key, size)
    ids = batch.column("row").to_numpy()[row[at]]
    names = [pa.array([k[i] for k in order], pa.string()).take(pa.array(group)) for i in (0, 1)]
    return pa.record_batch(
        [*names, chunks.dictionary.take(pa.array(chunk)), pa.array(np.add.reduceat(n[at], first) if len(at) else n),
         pa.array(last - first + 1), pa.array(ids[first]), pa.array(ids[last])],
        names=[f.split()[0] for f in CHUNKS.split(", ")])


def chunk_counts(docs: DataFrame) -> DataFrame:
    """White-space chunks of whole texts (row, lang, source, text) with their counts
    for each language and source."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Larger slices repeat fewer chunks, and counting them takes little memory.
        for batch in slices(batches, "text", most_bytes=1 << 22):
            yield _count_chunks(batch)

    return (docs.select("row", "lang", "source", "text").mapInArrow(count, CHUNKS).where("chunk <> ''")
            .groupBy("lang", "source", "chunk")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"), F.min("first").alias("first"), F.max("last").alias("last")))


def term_counts(docs: DataFrame, least_documents: int = MOST_LEAST_DOCUMENTS,
                keep: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """Terms in at least so many documents of their language (three at most): lang,
    term, and how often each source has it, as an array of (source, n). The result
    still reads a table stored with `keep`."""
    if not 1 <= least_documents <= MOST_LEAST_DOCUMENTS:
        raise ValueError(f"least_documents must lie between 1 and {MOST_LEAST_DOCUMENTS}")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    with scratch(docs.sparkSession, "chunks") as keep_chunks:
        counts = keep_chunks(chunk_counts(docs), "chunk-counts")
        terms = counts.select("chunk").distinct().select("chunk", F.explode(F.regexp_extract_all(
            F.translate("chunk", letters, letters.lower()), F.lit(TERM), 0)).alias("term"))
        found = keep(counts.join(terms, "chunk").drop("chunk"), "chunk-terms")
    # A chunk in enough documents settles its terms; rarer ones name all of theirs.
    enough = F.array(*(F.lit(-i - 1) for i in range(least_documents))).cast("array<long>")
    seen = F.when(F.col("documents") >= least_documents, enough).otherwise(F.array("first", "last"))
    kept = (found.select("lang", "term", F.explode(seen).alias("document")).distinct()
            .groupBy("lang", "term").count().where(F.col("count") >= least_documents).drop("count"))
    by_source = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
    return (by_source.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"))
            .join(kept, ["lang", "term"], "left_semi"))


def billionths(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(1e9 * count / total) in whole numbers, for totals below 9e15."""
    share, rest = 0, count
    for _ in range(3):
        whole, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + whole
    return share + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class Shares:
    """Shares of terms in each source of a language and in the whole language."""

    def __init__(self, sizes: list):
        """sizes: for each source of a language, its occurrences of kept terms (n)
        and the number of kept terms of the language (terms)."""
        self.sources: dict[str, list[str]] = {}
        self.totals: dict[str, np.ndarray] = {}
        for lang in {r["lang"] for r in sizes}:
            rows = sorted((r for r in sizes if r["lang"] == lang), key=lambda r: r["source"])
            self.sources[lang] = [r["source"] for r in rows]
            n = np.array([r["n"] for r in rows], np.int64)
            self.totals[lang] = np.append(n, n.sum()) + rows[0]["terms"]

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str], np.ndarray, np.ndarray]]:
        """For each language of a batch: its terms, their counts by source and
        their shares by source, with the whole language as last column."""
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                rows = batch.take(pa.array(np.flatnonzero(langs == lang)))
                place = {s: i for i, s in enumerate(self.sources[lang])}
                counts = np.zeros((rows.num_rows, len(place) + 1), np.int64)
                lists = rows.column("counts")
                row = np.repeat(np.arange(rows.num_rows), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
                source, n = lists.flatten().flatten()
                counts[row, [place[s] for s in source.to_pylist()]] = n.to_numpy()
                counts[:, -1] = counts.sum(1)
                yield lang, rows.column("term").to_pylist(), counts, billionths(counts + 1, self.totals[lang])


def source_divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """How the sources of each language differ (text, lang, source): lang, source,
    part, item, value, rank from 1, by falling value and then by item.

    Part `pair` has every other source of the language as item, and as value the
    differences of all kept terms, summed. Part `term` has the terms that the source uses more
    than its language does, up to rank `top_terms`.

    Each row is a document, also where ids repeat. Null texts, languages and
    sources count as ''. A source without kept terms has the share of zero counts
    everywhere. A language without kept terms has pairs of value 0. No documents, no
    rows. One row for each source reaches the driver, and each task sums the pairs of
    sources, which are as many as the rows of part `pair`.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"),
                       *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    with scratch(docs.sparkSession, "source-terms") as keep:
        terms = stored(term_counts(docs, least_documents, keep), "term-counts")
    groups = docs.select("lang", "source").distinct()
    used = (terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n")))
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = stored(groups.join(used, ["lang", "source"], "left").join(kept, "lang", "left").na.fill(0), "source-sizes")
    shares = Shares(groups.collect())

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for lang, _, _, p in shares.read(batches):
            p = p[:, :-1]
            sums.setdefault(lang, np.zeros((p.shape[1],) * 2, np.int64))
            for i in range(p.shape[1]):
                sums[lang][i] += difference(p[:, i: i + 1], p).sum(0)
        for lang, values in sums.items():
            names = shares.sources[lang]
            for i, source in enumerate(names):
                yield pa.record_batch([pa.array([lang] * len(names)), pa.array([source] * len(names)), pa.array(names),
                                       pa.array(values[i])], names=["lang", "source", "item", "value"])

    def overused(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, names, counts, p in shares.read(batches):
            row, source = np.nonzero((counts[:, :-1] > 0) & (p[:, :-1] > p[:, -1:]))
            yield pa.record_batch([
                pa.array([lang] * len(row), pa.string()), pa.array(shares.sources[lang], pa.string()).take(pa.array(source)),
                pa.array(names, pa.string()).take(pa.array(row)), pa.array(difference(p[row, source], p[row, -1]))],
                names=["lang", "source", "item", "value"])

    scored = "lang string, source string, item string, value long"
    summed = terms.mapInArrow(pairs, scored).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pair = (groups.select("lang", "source").join(others, "lang").where("source <> item")
            .join(summed, ["lang", "source", "item"], "left").na.fill(0, ["value"]))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pair, "pair").unionByName(
        ranked(terms.mapInArrow(overused, scored), "term").where(F.col("rank") <= top_terms))
