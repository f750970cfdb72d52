"""The history of each account as spells in one MRR band."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.features import MRR_BAND_EDGES, mrr_band


def subscription_history(act: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per spell: a longest run of consecutive calendar months of one
    account in the same MRR band. `latest` is one row with the latest month.

    A month without MRR has no band, which counts as a band of its own. The
    change is 'new', 'return' after a gap, or 'upgrade' or 'downgrade'
    against the spell before, NULL where one of the two has no band. Clean activity has one
    row per account and month, so the windows are bounded by the reporting
    period, and all steps use one shuffle by account.
    """
    months = Window.partitionBy("customer_id").orderBy("month_start")
    number = F.year("month_start") * 12 + F.month("month_start")
    rows = act.select("customer_id", "month_start", "mrr", mrr_band("mrr").alias("mrr_band"), number.alias("_month"))
    gap = F.col("_month") - F.lag("_month").over(months)
    follows = (gap <= 1) & F.col("mrr_band").eqNullSafe(F.lag("mrr_band").over(months))
    rows = (rows.withColumn("_after_gap", gap > 1).withColumn("_starts", F.when(follows, 0).otherwise(1))
            .withColumn("_spell", F.sum("_starts").over(months)))
    spells = rows.groupBy("customer_id", "_spell").agg(
        F.min("month_start").alias("valid_from"), F.max("month_start").alias("valid_to"),
        F.first("mrr_band").alias("mrr_band"), F.count(F.lit(1)).cast("int").alias("months"),
        F.coalesce(F.sum("mrr"), F.lit(0)).cast("decimal(28,2)").alias("total_mrr"),
        F.max(F.coalesce("_after_gap", F.lit(False))).alias("_after_gap"))
    order = Window.partitionBy("customer_id").orderBy("_spell")
    bands = F.array(*[F.lit(label) for label, _ in MRR_BAND_EDGES], F.lit("Enterprise"))
    step = F.array_position(bands, F.col("mrr_band")) - F.array_position(bands, F.lag("mrr_band").over(order))
    change = (F.when(F.col("_spell") == 1, "new").when(F.col("_after_gap"), "return")
              .when(step > 0, "upgrade").when(step < 0, "downgrade"))
    last = latest.select(F.col(latest.columns[0]).alias("_latest"))  # one row
    return (spells.withColumn("change", change).crossJoin(F.broadcast(last))
            .select("customer_id", "valid_from", "valid_to", "mrr_band", "months", "total_mrr", "change",
                    (F.col("valid_to") == F.col("_latest")).alias("is_current")))


# DuckDB statement of the expected result, over the clean-layer CTEs.
SUBSCRIPTION_HISTORY_SQL = """
WITH b AS (
  SELECT customer_id, month_start, mrr, date_diff('month', DATE '2000-01-01', month_start) AS m,
         CASE WHEN mrr IS NULL THEN 0 WHEN mrr <= 200 THEN 1 WHEN mrr <= 800 THEN 2 WHEN mrr <= 2000 THEN 3 ELSE 4 END AS band
  FROM clean_activity),
runs AS (SELECT *, m - row_number() OVER (PARTITION BY customer_id, band ORDER BY m) AS run FROM b),
s AS (
  SELECT customer_id, band, min(month_start) AS valid_from, max(month_start) AS valid_to, min(m) AS first_m, max(m) AS last_m,
         count(*)::INTEGER AS months, coalesce(sum(mrr), 0) AS total_mrr
  FROM runs GROUP BY customer_id, band, run),
p AS (SELECT *, lag(band) OVER w AS was, lag(last_m) OVER w AS ended FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY first_m))
SELECT customer_id, valid_from, valid_to, ['Starter', 'Growth', 'Business', 'Enterprise'][nullif(band, 0)] AS mrr_band,
       months, total_mrr,
       CASE WHEN was IS NULL THEN 'new' WHEN ended < first_m - 1 THEN 'return' WHEN band = 0 OR was = 0 THEN NULL
            WHEN band > was THEN 'upgrade' ELSE 'downgrade' END AS change,
       valid_to = (SELECT max(month_start) FROM clean_activity) AS is_current
FROM p
"""
