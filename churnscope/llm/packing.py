"""Packing documents into training sequences of a fixed number of tokens.

Sum-of-squares packing: each piece goes where the sum, over all residual gaps,
of the squared count of open sequences with that gap becomes smallest. That
keeps the gaps varied, so that later pieces find one that they fill.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.llm.stage import slices, stored
from churnscope.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Tokens packed by one task: some 16,000 sequences of 4096, of which a few stay part empty.
GROUP_TOKENS = 1 << 26


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode whole texts, append `end_id`, and cut only documents of more than
    `capacity` tokens, into pieces of that length and a last shorter one. A null
    or empty text is the end token alone."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encoder(tokenizer).encode(batch.column("text").to_pylist())):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start: start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part)))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, PIECES)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first.

    Moving an open sequence from gap g to g - s changes the sum of squares by
    2 (n[g - s] - n[g] + 1); a full sequence is no longer open. Ties go to the
    smallest gap.
    """
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        s = int(lengths[i])
        change = 2 * (count[: capacity + 1 - s] - count[s:] + 1)
        change[0] -= 1
        change[count[s:] == 0] = np.iinfo(np.int64).max
        change[capacity - s] = 2 * count[capacity - s] + 1 if s < capacity else 0  # a new sequence
        rest = int(change.argmin())
        gap = rest + s
        if gap == capacity:
            number, opened = opened, opened + 1
        else:
            number = waiting[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if rest:
            waiting[rest].append(number)
            count[rest] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length, ...) so that
    each sequence holds at most `capacity` tokens without gaps.

    Pieces are dealt by a hash to groups of about `group_tokens` tokens, whose
    number follows from the total, and each group is packed on its own. Each
    length must lie between 1 and `capacity`. No pieces, no sequences. Columns
    named sequence_id or offset are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / group_tokens))
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"]).reset_index(drop=True)
        sequence, rows["offset"] = place(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = (key[0] << 40) + sequence
        return rows[schema.names]

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.groupBy(group.alias("group")).applyInPandas(fill, schema)


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Encode, cut and pack whole documents; one row per piece."""
    return pack(stored(token_pieces(docs, tokenizer, end_id, capacity), "token-pieces"), capacity)
