"""Token files for training: Arrow IPC files of equal-length sequences.

A file holds record batches with two fixed-size-list columns: `ids`, the
tokens, and `mask`, true for tokens and false for the padding after a file's
last one. Nothing is compressed, so any sequence of a memory-mapped file can be
used in place. Beside each file lies an index of its documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.ipc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.stage import new_folder, slices, stored
from churnscope.llm.tokens import encoder

INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
MANIFEST = "first_doc_id long, file string, n_tokens long, n_docs long"


def _fs(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)


def sequence_schema(sequence_length: int, vocabulary: int) -> pa.Schema:
    """Ids take two bytes where the vocabulary allows it, else four."""
    kind = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(kind, sequence_length)), ("mask", pa.list_(pa.bool_(), sequence_length))])


class SequenceWriter:
    """Cuts a stream of tokens into equal sequences and writes them batch by batch."""

    def __init__(self, sink, schema: pa.Schema, batch_sequences: int = 256):
        self.schema, self.length = schema, schema.field("ids").type.list_size
        self.dtype = schema.field("ids").type.value_type.to_pandas_dtype()
        self.room, self.parts, self.held = batch_sequences * self.length, [], 0
        self.writer = pa.ipc.new_file(sink, schema)

    def add(self, ids: np.ndarray) -> None:
        while len(ids):
            part = ids[: self.room - self.held].astype(self.dtype)
            self.parts.append(part)
            self.held += len(part)
            ids = ids[len(part):]
            if self.held == self.room:
                self._write()

    def _write(self) -> None:
        ids = np.concatenate(self.parts)
        padding = -len(ids) % self.length
        mask = np.arange(len(ids) + padding) < len(ids)
        ids = np.concatenate([ids, np.zeros(padding, self.dtype)])
        self.writer.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)], schema=self.schema))
        self.parts, self.held = [], 0

    def close(self) -> None:
        if self.held:
            self._write()
        self.writer.close()


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str,
                      sequence_length: int = 2048) -> DataFrame:
    """Encode the whole `text` of every document, append `end_id` to each and
    write all tokens in ascending doc_id order.

    Returns one row per file: its first doc_id, path, tokens and documents.
    Files in the order of first_doc_id hold the corpus in order. A null text is
    empty; a null doc_id comes first; documents with the same doc_id follow one
    another in the order of their texts. No documents, no files. Only files
    named in the result count: a task that is repeated writes new ones.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        first = next(batches, None)
        while first is not None and not first.num_rows:
            first = next(batches, None)
        if first is None:
            return
        code = encoder(tokenizer)
        fs, base = _fs(folder)
        fs.create_dir(base, recursive=True)
        name = f"tokens-{uuid.uuid4().hex}.arrow"
        total = n_docs = 0
        with fs.open_output_stream(f"{base}/{name}") as sink, fs.open_output_stream(f"{base}/{name}.index") as aside:
            sequences = SequenceWriter(sink, sequence_schema(sequence_length, code.tokenizer.get_vocab_size()))
            with pa.ipc.new_file(aside, INDEX) as index:
                def rest():
                    yield first
                    yield from batches

                for batch in slices(rest(), "text"):
                    lengths = []
                    for ids in code.encode(batch.column("text").to_pylist()):
                        ids = np.append(ids, np.uint32(end_id))
                        sequences.add(ids)
                        lengths.append(len(ids))
                    lengths = np.array(lengths, np.int64)
                    index.write_batch(pa.record_batch(
                        [batch.column("doc_id"), pa.array(total + np.cumsum(lengths) - lengths), pa.array(lengths)],
                        schema=INDEX))
                    total, n_docs = total + int(lengths.sum()), n_docs + len(lengths)
            sequences.close()
        yield pa.record_batch([pa.array([first.column("doc_id")[0].as_py()], pa.int64()),
                               pa.array([f"{folder}/{name}"]), pa.array([total], pa.int64()),
                               pa.array([n_docs], pa.int64())], names=["first_doc_id", "file", "n_tokens", "n_docs"])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


class TokenFile:
    """Random access to the tokens of one file, by position or by sequence."""

    def __init__(self, path: str):
        fs, at = _fs(path)
        local = isinstance(fs, pyarrow.fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(at) if local else fs.open_input_file(at))
        with fs.open_input_file(f"{at}.index") as f:
            self.documents = pa.ipc.open_file(f).read_all()
        self.length = self.reader.schema.field("ids").type.list_size
        self.per_batch = self.reader.get_batch(0).num_rows * self.length
        self.held = (-1, None)

    def _batch(self, i: int) -> pa.RecordBatch:
        if self.held[0] != i:
            self.held = (i, self.reader.get_batch(i))
        return self.held[1]

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of the i-th sequence; the ids are a view of the file."""
        batch, row = self._batch(i * self.length // self.per_batch), i % (self.per_batch // self.length)
        return (batch.column("ids")[row].values.to_numpy(),
                batch.column("mask")[row].values.to_numpy(zero_copy_only=False))

    def tokens(self, start: int, length: int) -> Iterator[np.ndarray]:
        """The tokens from `start` on, as views of one batch after another."""
        while length:
            i, at = divmod(start, self.per_batch)
            part = self._batch(i).column("ids").flatten().to_numpy()[at: at + length]
            yield part
            start, length = start + len(part), length - len(part)


def read_documents(manifest: DataFrame) -> DataFrame:
    """Read every document back from the files of a manifest: doc_id, start
    (tokens of all documents before it), n_tokens and ids_crc32, the checksum of
    its ids as little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            file = TokenFile(row["file"])
            for index in file.documents.to_batches():
                sums = []
                for start, length in zip(index.column("start").to_pylist(), index.column("n_tokens").to_pylist()):
                    crc = 0
                    for part in file.tokens(start, length):
                        crc = zlib.crc32(part.astype("<u4"), crc)
                    sums.append(crc)
                yield pa.record_batch([index.column("doc_id"), pa.compute.add(index.column("start"), row["before"]),
                                       index.column("n_tokens"), pa.array(sums, pa.int64())],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file, so a running total over all of them is small.
    before = Window.orderBy(F.col("first_doc_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return (files.repartition(max(1, manifest.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_documents(docs: DataFrame, tokenizer: str, end_id: int, sequence_length: int = 2048) -> DataFrame:
    """Write the documents' tokens to a new shared folder and read them back."""
    folder = new_folder(docs.sparkSession, "token-files")
    return read_documents(write_token_files(docs, tokenizer, end_id, folder, sequence_length))
