"""Tables kept between the steps of a job, and batches of bounded size inside tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

from churnscope.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's own files under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to the shared checkpoint folder and read them from there,
    so that a lost executor costs no more than the step in hand."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function that works like `stored`, for tables that only one job needs. They lie in a
    new folder, which is removed when the block ends, so results must be stored elsewhere."""
    folder = new_folder(spark, name)

    def keep(df: DataFrame, table: str) -> DataFrame:
        path = f"{folder}/{table}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the named text column of each holds about `most_bytes`
    at most; a single longer text stays whole. Hashing a text takes some thirty times
    its size in memory."""
    for batch in batches:
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_pylist()
        begin = size = 0
        for i, n in enumerate(lengths):
            if size and size + n > most_bytes:
                yield batch.slice(begin, i - begin)
                begin, size = i, 0
            size += n
        if begin < len(lengths):
            yield batch.slice(begin)
