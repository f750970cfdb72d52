"""Quality rules on whole texts, the last of them on repetition.

A suffix array over a text's words, sorted by doubling, gives the longest
common prefix of neighbouring suffixes. Its intervals are the maximal repeated
substrings; the union of their spans is the part of a text that repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.stage import slices
from churnscope.llm.words import Words, mix, text_bytes, words

SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, repeated_fraction double, longest_repeat long")


@dataclass(frozen=True)
class QualityRules:
    """Limits of a text that is kept.

    A repeat is a run of at least `repeat_words` words that occurs twice or more
    in the text. Repeats may cover `most_repeated` of its words, and one may be
    `longest_repeat` words long. Symbols may be `most_symbols` of the
    characters in words, and words average 2 to 20 characters.
    """

    least_words: int = 50
    most_repeated_windows: float = 0.5
    repeat_words: int = 8
    most_repeated: float = 0.4
    longest_repeat: int = 100
    most_symbols: float = 0.05
    word_length: tuple[float, float] = (2.0, 20.0)


def repeat_lengths(found: Words, level: int = 0) -> np.ndarray:
    """For each word, how many words long the longest repeat is that starts
    there: the larger of the common prefixes that its suffix has with its two
    neighbours in the suffix array of its own text. Repeats of fewer than
    2^level words count as 0."""
    n = len(found.hashes)
    if not n:
        return np.zeros(0, np.int64)
    text, stop = found.text_of_words(), np.repeat(found.first[1:], np.diff(found.first))
    # Any order of words will do, so they are sorted by hash, and apart by text.
    key, old = found.hashes ^ mix(text.astype(np.uint64)), np.zeros(n, np.int64)
    active, rank, levels, span = np.arange(n), np.zeros(n, np.int64), [], 1
    while True:
        # Rank: where the group of suffixes with the same first words begins.
        order = np.argsort(key)
        active, key, old = active[order], key[order], old[order]
        at = np.arange(len(active))
        first = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), at, 0))
        before = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), at, 0))
        rank[active] = old + first - before
        levels.append(rank.astype(np.int32))
        shared = np.bincount(first, minlength=len(active))[first] > 1
        active = active[shared]
        if not len(active):
            break
        follow, old = active + span, rank[active]
        key = old * np.int64(n + 1) + np.where(follow < stop[active], rank[np.minimum(follow, n - 1)] + 1, 0)
        span *= 2

    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    longest = np.zeros(n, np.int64)
    if level >= len(levels):
        return longest
    near = np.flatnonzero(levels[level][order[:-1]] == levels[level][order[1:]])
    a, b = order[near], order[near + 1]
    common, ends = np.zeros(len(a), np.int64), np.minimum(stop[a] - a, stop[b] - b)
    for k in range(len(levels) - 1, -1, -1):
        left = common < ends
        same = levels[k][np.minimum(a + common, n - 1)] == levels[k][np.minimum(b + common, n - 1)]
        common += np.where(left & same, 1 << k, 0)
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of values over each text's words or bytes."""
    return np.diff(np.append(0, np.cumsum(values))[first])


def _duplicate_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def measure(batch: pa.RecordBatch, rules: QualityRules) -> pa.RecordBatch:
    texts = batch.column("text")
    found = words(texts)
    data, bytes_at = text_bytes(texts)
    n_words = np.diff(found.first)
    # Code points are the bytes that continue none.
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    word_chars = _per_text(points[found.ends] - points[found.begins], found.first)
    symbols = _per_text(SYMBOLS[data], bytes_at)
    repeat = repeat_lengths(found, level=1)
    at = np.arange(len(repeat))
    triple = np.maximum.accumulate(np.where(repeat >= 3, at + 3, 0)) > at
    n_repeat = _per_text(triple, found.first)
    long = np.where(repeat >= rules.repeat_words, repeat, 0)
    covered = _per_text(np.maximum.accumulate(np.where(long > 0, at + long, 0)) > at, found.first)
    longest = np.zeros(len(n_words), np.int64)
    np.maximum.at(longest, found.text_of_words(), long)
    fraction = covered / np.maximum(n_words, 1)
    failed = (n_words < rules.least_words) | (n_repeat > rules.most_repeated_windows * n_words)
    length = word_chars / np.maximum(n_words, 1)
    kept = (~failed & (fraction <= rules.most_repeated) & (longest <= rules.longest_repeat)
            & (symbols <= rules.most_symbols * word_chars)
            & (length >= rules.word_length[0]) & (length <= rules.word_length[1]))
    return pa.record_batch([
        batch.column("doc_id"), *map(pa.array, (n_words, word_chars, symbols)),
        pa.array(map(_duplicate_lines, texts.to_pylist()), pa.int64()), pa.array(n_repeat),
        pa.array(failed), pa.array(kept), pa.array(fraction), pa.array(longest)],
        names=[f.split()[0] for f in SCHEMA.split(", ")])


def quality_verdicts(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Measure the whole `text` of every document (doc_id, text) and judge it.

    A null or empty text has no words and fails. Rows with the same doc_id are
    judged one by one. No documents, no rows; other columns are not read.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield measure(batch, rules)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judge, SCHEMA)


def good_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of documents that the rules keep, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(measure(batch, rules).column("kept"))

    return docs.mapInArrow(keep, docs.schema)
