"""CSV files that give back exactly what was written.

Fields are quoted where needed, with quotes doubled, as spreadsheets do. An
empty field is NULL, and `""` is an empty text. Text may hold separators,
quotes, backslashes, line breaks and outer white space. Because a quoted
line break is part of a field, one task reads each file; write large tables as
many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Timestamps keep all their digits, and those with a time zone keep their offset.
_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_COMMON = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
           "timestampNTZFormat": _TIME, "timestampFormat": _TIME + "XXX"}
WRITE_OPTIONS = _COMMON | {"nullValue": "", "emptyValue": '""'}
#: Spark takes a field for NULL that equals this text, which it also reads from an empty
#: field. Private-use characters keep it apart from real text.
_READ_NULL = "null"
READ_OPTIONS = _COMMON | {"multiLine": True, "nullValue": _READ_NULL, "emptyValue": "", "maxCharsPerColumn": -1,
                          "enforceSchema": False}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as CSV files with a header. A table of one column is refused,
    as its NULL rows would be blank lines, which readers skip."""
    if len(df.columns) < 2:
        raise ValueError("a CSV table needs two columns or more")
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema, strict: bool = True) -> DataFrame:
    """Read CSV files whose header matches a declared schema. With `strict`, a value
    that doesn't fit its type, or a row of another length, fails the read instead of
    leaving NULL."""
    return spark.read.schema(schema).options(**READ_OPTIONS, mode="FAILFAST" if strict else "PERMISSIVE").csv(path)


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row (rows_left, rows_right, rows_differing): how many rows of each side
    have no equal row on the other, repeats counted and NULL equal to NULL."""
    columns = left.columns
    tagged = left.withColumn("_side", F.lit(1)).unionByName(right.withColumn("_side", F.lit(-1)))
    counts = tagged.groupBy(*columns).agg(F.count_if(F.col("_side") > 0).alias("_l"), F.count_if(F.col("_side") < 0).alias("_r"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return counts.agg(total(F.col("_l")).alias("rows_left"), total(F.col("_r")).alias("rows_right"),
                      total(F.abs(F.col("_l") - F.col("_r"))).alias("rows_differing"))
