"""Removal of passages that already stand in an earlier document.

Windows are compared level by level. At half the length, each full window is
stood for by the smallest hash of the half windows in it, so only a few of them
need comparing; windows whose half repeats in no other document are out. The
others alone are extended to the full length and compared there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.stage import slices, stored
from churnscope.llm.words import Words, words

MARKS = "doc_id long, text_key long, copy_key long, copy_check long, anchors array<long>"
WINDOWS = "window long, doc_id long, text_key long, starts array<int>"


def _anchors(found: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window, and the smallest hash of its half windows."""
    half = window // 2
    starts, _ = found.windows(window)
    at, hashes = found.windows(half)
    least = np.full(len(found.hashes), np.iinfo(np.uint64).max, np.uint64)
    least[at] = hashes
    reach, need = 1, window - half + 1  # half windows in a window
    while reach * 2 <= need:
        least = np.minimum(least, np.append(least[reach:], np.full(min(reach, len(least)), least[-1:].sum(), np.uint64)))
        reach *= 2
    return starts, np.minimum(least[starts], least[starts + need - reach]).view(np.int64)


def _lists(values: np.ndarray, text: np.ndarray, n: int) -> pa.ListArray:
    """Values, sorted by text, as one list for each of n texts."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), pa.array(values))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Windows of `window` words that also start in a document with a smaller
    doc_id: doc_id, text_key (xxhash64 of the text) and `starts`, their first words in order.

    Only documents with such a window have a row. Copies of a whole document
    are found by their words alone and have `starts` null: all their windows
    repeat. Windows are equal if their 64-bit hashes are.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = words(batch.column("text"))
            starts, anchors = _anchors(found, window)
            pairs = np.unique(np.stack([found.text_of_words()[starts], anchors], 1), axis=0) if len(starts) else \
                np.zeros((0, 2), np.int64)
            whole = [pa.array(found.whole(seed).view(np.int64)) for seed in (0, 1)]
            out = pa.record_batch([batch.column("doc_id"), batch.column("text_key"), *whole,
                                   _lists(pairs[:, 1], pairs[:, 0], batch.num_rows)],
                                  names=["doc_id", "text_key", "copy_key", "copy_check", "anchors"])
            yield out.filter(pa.array(np.diff(found.first) >= window))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = words(batch.column("text"))
            starts, anchors = _anchors(found, window)
            text = found.text_of_words()[starts]
            kept = np.zeros(len(starts), bool)
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
            for i, survivors in enumerate(batch.column("anchors")):
                a, b = bounds[i], bounds[i + 1]
                kept[a:b] = np.isin(anchors[a:b], survivors.values.to_numpy())
            hashes = found.windows(window)[1][kept].view(np.int64)
            text, starts = text[kept], starts[kept]
            # One row for each different window of a text, however often it occurs there.
            order = np.lexsort((starts, hashes, text))
            text, starts, hashes = text[order], starts[order], hashes[order]
            first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)])
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(text)), pa.int32()),
                                             pa.array((starts - found.first[text]).astype(np.int32)))
            rows = pa.array(text[first])
            yield pa.record_batch([pa.array(hashes[first]), batch.column("doc_id").take(rows),
                                   batch.column("text_key").take(rows), lists],
                                  names=["window", "doc_id", "text_key", "starts"])

    keyed = _keyed(docs)
    marks = stored(keyed.mapInArrow(mark, MARKS), "window-marks")
    copy = ["copy_key", "copy_check"]
    marks = marks.join(marks.groupBy(copy).agg(F.min("doc_id").alias("original")), copy)
    copies = marks.where("doc_id > original").select("doc_id", "text_key", F.lit(None).cast("array<int>").alias("starts"))

    anchors = marks.where("doc_id = original").select("doc_id", "text_key", F.explode("anchors").alias("anchor"))
    repeated = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    survivors = (anchors.join(repeated.select("anchor"), "anchor")
                 .groupBy("doc_id", "text_key").agg(F.collect_set("anchor").alias("anchors")))

    windows = stored(keyed.join(survivors, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "anchors")
                     .mapInArrow(extend, WINDOWS), "repeated-windows")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    late = windows.join(first.select("window", "a"), "window").where("doc_id > a")
    return late.groupBy("doc_id", "text_key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("starts")))).alias("starts")).unionAll(copies)


def remove_repeated(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut from each text the words in windows that an earlier document has too.

    Returns all rows and columns of `docs`, with `text` cut and n_words (before)
    and n_removed added or replaced. White space before a removed passage stays.
    A text without a repeat is unchanged; a null text stays null with no words.
    Windows are judged on the texts as they came in. Rows that share a doc_id
    are documents of the same rank, so none of them loses words to another; rows
    without a doc_id come after no document and keep all words.
    """
    from pyspark.sql import types as T

    docs = docs.drop("n_words", "n_removed")
    columns = docs.columns
    cut_schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = words(batch.column("text"))
            n_words = np.diff(found.first)
            n_removed, texts = np.zeros(len(n_words), np.int64), {}
            for i in np.flatnonzero(batch.column("_repeats").to_numpy(zero_copy_only=False)):
                starts, a, b = batch.column("_starts")[i], found.first[i], found.first[i + 1]
                gone = np.ones(b - a, bool)
                if starts.is_valid:
                    steps = np.zeros(b - a + 1, np.int64)
                    starts = starts.values.to_numpy()
                    steps[starts] += 1
                    steps[starts + window] -= 1
                    gone = np.cumsum(steps)[:-1] > 0
                n_removed[i] = gone.sum()
                # Cut from the first word of each removed run to the next word that stays.
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                text = batch.column("text")[i].as_py().encode()
                offset = found.begins[a] - (len(text) - len(text.lstrip(b" \t\n\r\x0b\x0c")))
                points = np.append(found.begins[a:b] - offset, len(text))[edges]
                bounds = [0, *points.tolist(), len(text)]
                texts[i] = b"".join(text[p:q] for p, q in zip(bounds[::2], bounds[1::2])).decode()
            text = batch.column("text")
            if texts:
                text = pa.array([texts.get(i, t) for i, t in enumerate(text.to_pylist())], text.type)
            yield pa.record_batch([*(text if c == "text" else batch.column(c) for c in columns),
                                   pa.array(n_words), pa.array(n_removed)], names=cut_schema.names)

    found = repeated_windows(docs, window).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), F.col("starts").alias("_starts"),
        F.lit(True).alias("_repeats"))
    same = (F.col("doc_id").cast("long") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_key"))
    return (docs.join(found, same, "left").select(*columns, "_starts", F.coalesce("_repeats", F.lit(False)).alias("_repeats"))
            .mapInArrow(cut, cut_schema))


def word_digests(cut: DataFrame) -> DataFrame:
    """Per document of remove_repeated, the SHA-256 of its remaining words joined by one space."""
    one_space = F.regexp_replace(F.coalesce("text", F.lit("")), "[\\t-\\r ]+", " ")
    return cut.select(F.col("doc_id").cast("long").alias("doc_id"), "n_words", "n_removed",
                      F.sha2(F.trim(one_space), 256).alias("kept_sha256"))
