"""Approximate aggregates for populations too large for exact answers.

They run in one pass with fixed-size sketches per group: HyperLogLog for
distinct counts and a quantile sketch for percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions import parse_month, trim_ws
from churnscope.operators.cleaning import normalize_null_tokens
from churnscope.operators.quantiles import stack_columns

HLL_LG_K = 14


def distinct_active_approx(raw_act: DataFrame, clean_act: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct accounts per month, sketched straight from the raw
    feed (no deduplication shuffle: repeats and restatements of one account
    and month hash to the same value), next to the exact clean row count.
    The HyperLogLog sketch keeps small sets exactly; with lg_k 14 the
    relative standard error for large sets is about 0.8%."""
    raw = normalize_null_tokens(raw_act, ["customer_id", "month_start"])
    keyed = raw.select(trim_ws("customer_id").alias("customer_id"),
                       parse_month(trim_ws("month_start")).alias("month_start")).filter(F.col("month_start").isNotNull())
    sketches = keyed.groupBy("month_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("active_customers_approx"))
    rows = clean_act.groupBy("month_start").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(sketches, "month_start", "left").select(
        "month_start", "rows", F.col("active_customers_approx").cast("bigint").alias("active_customers_approx"))


APPROX_MEASURES = ["mrr", "adoption_rate", "support_tickets", "nps_score"]


def signal_quantiles_approx(act: DataFrame, measures=APPROX_MEASURES, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per activity measure (rank error at most
    n / accuracy) with exact counts."""
    long = stack_columns(act, measures).filter(F.col("value").isNotNull())
    q = long.groupBy("measure").agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    spine = act.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    return spine.join(q, "measure", "left").select(
        "measure", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"))
