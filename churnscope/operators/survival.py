"""Censored life tables and the measures read from them.

Accounts are first reduced to a histogram of tenure (per segment, if any);
at-risk counts are then a reverse running sum over that histogram. The
windows below run over tenure rows, whose number is the longest tenure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import pct
from churnscope.operators.features import is_churned


def life_table(acc: DataFrame, group_cols=()) -> DataFrame:
    """One row per tenure month t from 0 to the longest tenure minus 1 (per
    group): accounts at risk (tenure above t), cancellations (churned with
    tenure t + 1), hazard, share of all accounts at risk, 1 - hazard and the
    Kaplan-Meier survival after month t. Active accounts are censored."""
    group_cols = list(group_cols)
    hist = (acc.filter(F.col("tenure_months").isNotNull())
            .groupBy(*group_cols, F.col("tenure_months").alias("_tenure"))
            .agg(F.count(F.lit(1)).alias("_n"), F.count_if(is_churned()).alias("_churned")))
    totals = acc.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_all"),
                                          F.max("tenure_months").alias("_max"))
    grid = (totals.filter(F.col("_max") >= 1)
            .withColumn("tenure_month", F.explode(F.sequence(F.lit(0), F.col("_max") - 1))))
    cells = grid.join(hist.withColumn("tenure_month", F.col("_tenure") - 1).drop("_tenure"),
                      group_cols + ["tenure_month"], "left")
    order = Window.partitionBy(*group_cols).orderBy("tenure_month")
    ahead = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = F.sum(F.coalesce("_n", F.lit(0))).over(ahead)
    cells = cells.withColumn("at_risk_subscribed", at_risk.cast("bigint")).withColumn(
        "cancelled_this_month", F.coalesce("_churned", F.lit(0)).cast("bigint"))
    hazard = F.try_divide(F.col("cancelled_this_month").cast("double"), F.col("at_risk_subscribed").cast("double"))
    cells = cells.withColumn("_keep", F.lit(1.0) - hazard)
    # Exact running product of (1 - hazard), multiplied in tenure order.
    km = F.aggregate(F.collect_list("_keep").over(so_far), F.lit(1.0), lambda a, x: a * x)
    cells = cells.withColumn("km_survival_pct", F.lit(100.0) * km)
    return cells.select(
        *group_cols,
        F.col("tenure_month").cast("int").alias("tenure_month"),
        "at_risk_subscribed", "cancelled_this_month",
        pct("cancelled_this_month", "at_risk_subscribed").alias("monthly_churn_pct"),
        pct("at_risk_subscribed", "_all").alias("retention_pct"),
        (F.lit(100.0) - pct("cancelled_this_month", "at_risk_subscribed")).alias("period_survival_pct"),
        "km_survival_pct",
    )


def survival_table(acc: DataFrame) -> DataFrame:
    return life_table(acc)


def km_survival_by_segment(acc: DataFrame, dimensions=("billing_cycle", "plan_tier")) -> DataFrame:
    """Censored survival curves per segment of each listed dimension."""
    stacked = acc.select(
        "tenure_months", "status",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment"))
                            for d in dimensions])).alias("_d"),
    ).select("tenure_months", "status", "_d.dimension", "_d.segment").filter(F.col("segment").isNotNull())
    return life_table(stacked, ["dimension", "segment"]).select(
        "dimension", "segment", "tenure_month", "at_risk_subscribed", "cancelled_this_month",
        "monthly_churn_pct", "km_survival_pct")


def _spine(spark, months):
    return spark.createDataFrame([(int(m),) for m in months], "tenure_month int")


def survival_milestones(life: DataFrame, months=(3, 6, 12)) -> DataFrame:
    """Share of all signups still subscribed, and Kaplan-Meier survival, at
    each listed tenure month."""
    return _spine(life.sparkSession, months).join(
        life.select("tenure_month", F.col("retention_pct").alias("survival_pct"), "km_survival_pct"),
        "tenure_month", "left")


def hazard_peaks(life: DataFrame, renewal=(12, 18)) -> DataFrame:
    """First-month hazard, the highest hazard and its month, and the highest
    hazard inside the inclusive renewal range (earliest month on ties)."""
    h, t = F.col("monthly_churn_pct"), F.col("tenure_month")
    order = F.struct(h, -t)
    in_range = t.between(renewal[0], renewal[1])
    return life.agg(
        F.max(F.when(t == 0, h)).alias("first_month_hazard_pct"),
        F.max(h).alias("peak_hazard_pct"),
        F.max_by(t, order).alias("peak_hazard_month"),
        F.max(F.when(in_range, h)).alias("renewal_peak_hazard_pct"),
        F.max_by(F.when(in_range, t), F.when(in_range & h.isNotNull(), order)).alias("renewal_peak_month"),
    )


def retention_window_drops(life: DataFrame, width: int = 3) -> DataFrame:
    """Retention lost over consecutive `width`-month windows of tenure; flags
    the worst window (earliest on ties) and whether it starts by month 3."""
    start = life.select(F.col("tenure_month").alias("window_start"), F.col("retention_pct").alias("_a"))
    end = life.select(F.col("tenure_month").alias("window_end"), F.col("retention_pct").alias("_b"))
    pairs = (start.filter(F.col("window_start") % width == 0)
             .withColumn("window_end", F.col("window_start") + width)
             .join(end, "window_end", "inner")
             .withColumn("retention_drop_pts", F.col("_a") - F.col("_b")))
    w = Window.orderBy(F.col("retention_drop_pts").desc(), F.col("window_start"))
    ranked = pairs.withColumn("_rank", F.row_number().over(w))
    worst_start = F.max(F.when(F.col("_rank") == 1, F.col("window_start"))).over(Window.partitionBy())
    return ranked.select(
        F.col("window_start").cast("int").alias("window_start"),
        F.col("window_end").cast("int").alias("window_end"),
        "retention_drop_pts",
        (F.col("_rank") == 1).alias("is_worst"),
        (worst_start <= 3).alias("front_loaded"),
    )


def early_churn_share(life: DataFrame, months: int = 3) -> DataFrame:
    """Share of all cancellations in the first `months` tenure months."""
    c = F.col("cancelled_this_month")
    out = life.agg(
        F.coalesce(F.sum(F.when(F.col("tenure_month") < months, c)), F.lit(0)).cast("bigint").alias("early_cancellations"),
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("all_cancellations"))
    return out.withColumn("early_share_pct", pct("early_cancellations", "all_cancellations"))


def churn_timing(acc: DataFrame, within=(3, 6)) -> DataFrame:
    """Among churned accounts: the share leaving within each listed number of
    months, and the median tenure."""
    churned = acc.filter(is_churned())
    n = F.count(F.lit(1))
    return churned.agg(
        n.alias("churned_accounts"),
        *[pct(F.count_if(F.col("tenure_months") <= m), n).alias(f"within_{m}_pct") for m in within],
        F.percentile(F.col("tenure_months"), 0.5).alias("median_tenure"),
    )


# DuckDB statements of the expected results, over the clean-layer CTEs
# (see cleaning.with_clean_layer).
_LIFE_CTES = """
t AS (SELECT unnest(range(0, (SELECT max(tenure_months) FROM clean_accounts))) AS tenure_month),
c AS (SELECT t.tenure_month,
             (SELECT count(*) FROM clean_accounts WHERE tenure_months > t.tenure_month) AS at_risk,
             (SELECT count(*) FROM clean_accounts WHERE status = 'Churned' AND tenure_months = t.tenure_month + 1) AS cancelled
      FROM t),
h AS (SELECT *, cancelled::DOUBLE / at_risk AS hz FROM c),
life AS (
  SELECT tenure_month::INTEGER AS tenure_month, at_risk AS at_risk_subscribed, cancelled AS cancelled_this_month,
         100.0 * hz AS monthly_churn_pct, 100.0 * at_risk / (SELECT count(*) FROM clean_accounts) AS retention_pct,
         100.0 - 100.0 * hz AS period_survival_pct,
         CASE WHEN max(hz) OVER w >= 1 THEN 0.0 ELSE 100.0 * exp(sum(ln(1 - hz)) OVER w) END AS km_survival_pct
  FROM h WINDOW w AS (ORDER BY tenure_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

SURVIVAL_TABLE_SQL = "WITH " + _LIFE_CTES + "SELECT * FROM life"

CHURN_TIMING_SQL = """
SELECT count(*) AS churned_accounts, 100.0 * count(*) FILTER (WHERE tenure_months <= 3) / count(*) AS within_3_pct,
       100.0 * count(*) FILTER (WHERE tenure_months <= 6) / count(*) AS within_6_pct,
       quantile_cont(tenure_months, 0.5) AS median_tenure
FROM clean_accounts WHERE status = 'Churned'
"""

SURVIVAL_MILESTONES_SQL = "WITH " + _LIFE_CTES + """,
m(tenure_month) AS (VALUES (3), (6), (12))
SELECT m.tenure_month, life.retention_pct AS survival_pct, life.km_survival_pct
FROM m LEFT JOIN life USING (tenure_month)
"""

HAZARD_PEAKS_SQL = "WITH " + _LIFE_CTES + """
SELECT (SELECT monthly_churn_pct FROM life WHERE tenure_month = 0) AS first_month_hazard_pct,
       (SELECT max(monthly_churn_pct) FROM life) AS peak_hazard_pct,
       (SELECT tenure_month FROM life ORDER BY monthly_churn_pct DESC, tenure_month LIMIT 1) AS peak_hazard_month,
       (SELECT max(monthly_churn_pct) FROM life WHERE tenure_month BETWEEN 12 AND 18) AS renewal_peak_hazard_pct,
       (SELECT tenure_month FROM life WHERE tenure_month BETWEEN 12 AND 18
        ORDER BY monthly_churn_pct DESC, tenure_month LIMIT 1) AS renewal_peak_month
"""

RETENTION_WINDOW_DROPS_SQL = "WITH " + _LIFE_CTES + """,
w AS (SELECT a.tenure_month AS window_start, b.tenure_month AS window_end, a.retention_pct - b.retention_pct AS d
      FROM life a JOIN life b ON b.tenure_month = a.tenure_month + 3 WHERE a.tenure_month % 3 = 0),
worst AS (SELECT window_start AS ws FROM w ORDER BY d DESC, window_start LIMIT 1)
SELECT window_start, window_end, d AS retention_drop_pts, window_start = (SELECT ws FROM worst) AS is_worst,
       (SELECT ws FROM worst) <= 3 AS front_loaded
FROM w
"""

EARLY_CHURN_SHARE_SQL = """
WITH c AS (SELECT tenure_months - 1 AS t FROM clean_accounts WHERE status = 'Churned' AND tenure_months >= 1)
SELECT count(*) FILTER (WHERE t < 3) AS early_cancellations, count(*) AS all_cancellations,
       100.0 * count(*) FILTER (WHERE t < 3) / nullif(count(*), 0) AS early_share_pct
FROM c
"""
