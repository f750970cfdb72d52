"""Exact quantiles with linear interpolation, by selection instead of sorting.

A quantile at probability p of n sorted values is v[k] + f * (v[k+1] - v[k])
with k = floor(p * (n - 1)) and f the fractional part, so it takes two values
at known ranks. Spark's built-in `percentile` merges a map of every distinct
value into one task per group; here no task holds more than a fixed number:

1. a quantile sketch of each group gives two values close to a wanted rank;
2. counting the rows below and up to them shows whether one of them is the
   value at that rank, or between which two values it lies;
3. both steps are repeated on what lies between, until that is short enough to
   be sorted in one task.

Each repetition keeps under a hundredth of the rows, so three are enough for
10^11 rows. Equal values need no repetition: counting finds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.sources.sinks import materialize

#: The most values that one task sorts.
SORTED_AT_ONCE = 100_000
SKETCH_STEPS = 500
SKETCH_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, value: str, probs, group_cols=(), names=None, most: int = SORTED_AT_ONCE) -> DataFrame:
    """Exact linearly interpolated quantiles of `value` per group.

    Returns the group columns, `n` (values that are neither null nor NaN) and one
    double column per probability (named by `names`, default q0, q1, ...). Groups
    without values are absent. Groups are a short list, such as measures: the driver
    holds a few numbers for each.
    """
    return quantiles_of(numeric_values(df, value, group_cols), probs, group_cols, names, most)


def numeric_values(df: DataFrame, value: str, group_cols=()) -> DataFrame:
    """The group columns and `value` as double `_v`, without nulls and NaN, written
    once to the checkpoint folder, as selection reads it several times."""
    values = df.select(*group_cols, F.col(value).cast("double").alias("_v"))
    return materialize(values.filter(F.col("_v").isNotNull() & ~F.isnan("_v")))


def quantiles_of(values: DataFrame, probs, group_cols=(), names=None, most: int = SORTED_AT_ONCE) -> DataFrame:
    """Exact quantiles per group of `numeric_values` (see `exact_quantiles`)."""
    keys = list(group_cols)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    counts = values.groupBy(*keys).agg(F.count("*").alias("n")).filter("n > 0").collect()
    rows = {tuple(r[k] for k in keys): r["n"] for r in counts}
    positions = {group: [p * (n - 1) for p in probs] for group, n in rows.items()}
    ranks = {group: {r for at in ats for r in (int(at), min(int(at) + 1, rows[group] - 1))} for group, ats in positions.items()}
    found = values_at_ranks(values, rows, ranks, keys, most)

    def interpolated(group, at):
        low, high = found[group, int(at)], found[group, min(int(at) + 1, rows[group] - 1)]
        return low if low == high else low + (high - low) * (at - int(at))

    schema = T.StructType([values.schema[k] for k in keys] + [T.StructField("n", T.LongType())]
                          + [T.StructField(name, T.DoubleType()) for name in names])
    result = [(*group, n, *[interpolated(group, at) for at in positions[group]]) for group, n in rows.items()]
    return values.sparkSession.createDataFrame(result, schema).coalesce(1)


def values_at_ranks(values: DataFrame, rows: dict, ranks: dict, keys=(), most: int = SORTED_AT_ONCE) -> dict:
    """The value at each wanted rank (from 0) of each group's sorted values `_v`.

    `rows` gives the number of values per group, `ranks` the wanted ranks; groups are
    tuples of the key columns. Returns {(group, rank): value}.
    """
    counted = {group: {} for group in rows}  # value -> (rows below it, rows up to it)
    while True:
        found, gaps = {}, {}
        for group, wanted in ranks.items():
            for rank in wanted:
                value, gap = _locate(counted[group], rows[group], rank)
                if gap is None:
                    found[group, rank] = value
                else:
                    gaps.setdefault((group, *gap), []).append(rank)
        wide = [gap for gap in gaps if gap[4] > most]
        if not wide:
            break
        sketch = F.percentile_approx("_v", [i / SKETCH_STEPS for i in range(SKETCH_STEPS + 1)], SKETCH_ACCURACY)
        edges = set()
        for row in _between(values, wide, keys).groupBy("_gap").agg(sketch.alias("cuts")).collect():
            group, _, _, before, inside = gap = wide[row["_gap"]]
            for rank in gaps[gap]:
                step = (rank - before) * SKETCH_STEPS // inside
                edges |= {(group, row["cuts"][max(step - 1, 0)]), (group, row["cuts"][min(step + 2, SKETCH_STEPS)])}
        edges = sorted(edges, key=repr)
        with_edges = _beside(values, [(*group, i, edge) for i, (group, edge) in enumerate(edges)], "_edge int, _at double", keys)
        for row in with_edges.groupBy("_edge").agg(F.count_if(F.col("_v") < F.col("_at")).alias("below"),
                                                   F.count_if(F.col("_v") <= F.col("_at")).alias("upto")).collect():
            group, edge = edges[row["_edge"]]
            counted[group][edge] = (row["below"], row["upto"])
    short = list(gaps)
    if short:
        # At most `most` values for each gap.
        lists = _between(values, short, keys).groupBy("_gap").agg(F.sort_array(F.collect_list("_v")).alias("sorted"))
        offsets = [(i, rank, rank - gap[3]) for i, gap in enumerate(short) for rank in gaps[gap]]
        wanted = values.sparkSession.createDataFrame(offsets, "_gap int, rank long, offset int")
        for row in lists.join(F.broadcast(wanted), "_gap").select("_gap", "rank", F.get("sorted", "offset").alias("value")).collect():
            found[short[row["_gap"]][0], row["rank"]] = row["value"]
    return found


def _locate(counted: dict, n: int, rank: int):
    """The value at a rank if it is a counted one; else the gap between counted values
    that the rank lies in: both ends (None: open), the rows before it and in it."""
    low, before = None, 0
    for value, (below, upto) in sorted(counted.items()):
        if rank < below:
            return None, (low, value, before, below - before)
        if rank < upto:
            return value, None
        low, before = value, upto
    return None, (low, None, before, n - before)


def _between(values: DataFrame, gaps: list, keys) -> DataFrame:
    """The values within each gap, with the gap's number."""
    ends = [(*group, i, low, high) for i, (group, low, high, _, _) in enumerate(gaps)]
    beside = _beside(values, ends, "_gap int, _low double, _high double", keys)
    return beside.filter("(_low IS NULL OR _v > _low) AND (_high IS NULL OR _v < _high)")


def _beside(values: DataFrame, few: list, columns: str, keys) -> DataFrame:
    """Each value with the few given rows of its group."""
    schema = T.StructType([T.StructField(f"_k{i}", values.schema[k].dataType) for i, k in enumerate(keys)]
                          + T.StructType.fromDDL(columns).fields)
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    # A few rows for each wanted quantile of each group.
    return values.join(F.broadcast(values.sparkSession.createDataFrame(few, schema)), same)


def text_at_rank(df: DataFrame, column: str, rank: int, most: int = SORTED_AT_ONCE) -> str:
    """The text at a rank (from 0) of the sorted non-null texts of a column.

    Texts are counted by their first characters, one more each time, until few enough
    share the beginning that the wanted one has.
    """
    texts, start = df.select(F.col(column).alias("_t")).filter("_t IS NOT NULL"), ""
    while True:
        shared = texts.filter(F.col("_t").startswith(start))
        counts = sorted((r["_s"].encode(), r["_s"], r["n"]) for r in
                        shared.groupBy(F.substring("_t", 1, len(start) + 1).alias("_s")).agg(F.count("*").alias("n")).collect())
        for _, longer, n in counts:
            if rank < n:
                break
            rank -= n
        if longer == start:  # the text itself: it has no further character
            return start
        start = longer
        if n <= most:
            return (texts.filter(F.col("_t").startswith(start))
                    .agg(F.get(F.sort_array(F.collect_list("_t")), F.lit(rank)).alias("_t")).first()["_t"])


def stack_columns(df: DataFrame, columns, name_col: str = "measure", value_col: str = "value",
                  keep=()) -> DataFrame:
    """Long form (name, value) of several numeric columns, inside one scan."""
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col)) for c in columns
    ])).alias("_s")).select(*keep, f"_s.{name_col}", f"_s.{value_col}")
