"""Reading the raw exports with declared schemas.

The exports arrive as Parquet or as CSV with a header. Either way every
column of the two exports is declared as text, so nothing is inferred and
the audit sees exactly what was delivered.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnscope import schemas
from churnscope.sources.csv_files import read_csv


def read_table(spark: SparkSession, path: str, schema, fmt: str | None = None) -> DataFrame:
    """Read one export with a declared schema; damaged CSV rows are kept, with
    NULL for what they lack. `fmt` is 'parquet' or 'csv';
    by default it follows the path's extension (a folder means Parquet)."""
    if (fmt or ("csv" if path.endswith(".csv") else "parquet")) == "csv":
        return read_csv(spark, path, schema, strict=False)
    return spark.read.schema(schema).parquet(path)


@dataclass
class RawInputs:
    """The raw exports and the small lookup tables of one data folder."""

    accounts: DataFrame
    activity: DataFrame
    aliases: DataFrame
    weights: DataFrame
    kpi_reports: DataFrame


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder, on any store that Spark can read."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _path(spark: SparkSession, data_dir: str, name: str) -> str:
    candidates = [os.path.join(data_dir, f) for f in (f"{name}.parquet", f"{name}.csv", name)]
    return next((p for p in candidates if path_exists(spark, p)), candidates[0])


def load_inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    """Lazily open every input table under `data_dir`."""
    read = lambda name, schema: read_table(spark, _path(spark, data_dir, name), schema)
    return RawInputs(
        accounts=read("accounts_raw", schemas.ACCOUNTS_RAW), activity=read("activity_raw", schemas.ACTIVITY_RAW),
        aliases=read("label_aliases", schemas.LABEL_ALIASES), weights=read("risk_weights", schemas.RISK_WEIGHTS),
        kpi_reports=read("kpi_reports", schemas.KPI_REPORTS))
