"""Writing result tables and listing what was written."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for `name` under the cluster's shared checkpoint folder.

    The folder comes from `spark.checkpoint.dir`, which a cluster points at
    shared storage, so written tables survive the loss of any executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    base = base.removeprefix("file:")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the session's checkpoint folder and continue from the
    written copy, cutting its lineage.

    Used where one intermediate result feeds several branches of a plan, so
    the work behind it runs once. The copy lives in `spark.checkpoint.dir`
    (shared storage on a cluster), so it survives the loss of an executor. It is
    Parquet: compressed, and each branch reads only the columns that it needs.
    """
    from churnscope.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    path = work_dir(df.sparkSession, "kept")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Columns that hold the month of a signup cohort; exported tables show it as text.
COHORT_COLUMNS = ("signup_cohort", "cohort")


def month_text(df: DataFrame) -> DataFrame:
    """Render signup cohorts as 'YYYY-MM' text, for readers that group by it."""
    cohorts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DateType) and f.name in COHORT_COLUMNS]
    return df.withColumns({c: F.date_format(c, "yyyy-MM") for c in cohorts})


def write_table(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "overwrite") -> None:
    """Write one table as Parquet. With `partition_by`, rows are first brought together by
    that column, so a partition gets as many files as its size asks for, not one from each task."""
    if partition_by:
        df = df.hint("rebalance", partition_by)
    w = df.write.mode(mode)
    (w.partitionBy(partition_by) if partition_by else w).parquet(path)


def table_manifest(spark: SparkSession, paths: dict) -> DataFrame:
    """Name, row count and column count of each written table, read back
    from storage so the counts describe what was actually written."""
    parts = []
    for name, path in paths.items():
        df = spark.read.parquet(path)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(len(df.columns)).cast("int").alias("column_count")))
    return reduce(DataFrame.unionByName, parts)
