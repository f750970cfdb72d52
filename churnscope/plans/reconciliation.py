"""Cross-checks between the DataFrame operators and the SQL layer.

Each check is one measure computed both ways, compared with an absolute
tolerance. The run fails when any check is out of tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import cohorts, integrity, kpis, reconcile, revenue, segments, survival, trend
from churnscope.plans.layers import Layers
from churnscope.plans.sql_layer import VIEWS, run_result_queries

# Absolute tolerance per check family: counts and percents, money, means and scores.
COUNT_TOL, MONEY_TOL, ADOPTION_TOL, NPS_TOL, SCORE_TOL = 0.51, 1.0, 0.005, 0.02, 0.01

# Accounts that cleaning should leave unique, and churned ones without a usable date.
INTEGRITY_QUERY = """
    SELECT (SELECT COUNT(*) - COUNT(DISTINCT customer_id) FROM {clean_accounts}) AS duplicate_accounts,
           COUNT_IF(churn_date IS NULL) AS null_churn_date,
           COUNT_IF(churn_date < p.first_month OR churn_date > p.last_month) AS outside_period
    FROM {clean_accounts} CROSS JOIN (SELECT MIN(month_start) AS first_month, MAX(month_start) AS last_month FROM {clean_activity}) p
    WHERE status = 'Churned'"""


def _long(df: DataFrame, prefix: str, cols, key=None) -> DataFrame:
    """(check, value) rows from the given columns of `df`, one per row and
    column, named prefix[.key].column."""
    label = (F.concat(F.lit(prefix + "."), F.col(key).cast("string"), F.lit(".")) if key
             else F.lit(prefix + "."))
    rows = F.array(*[F.struct(F.concat(label, F.lit(c)).alias("check"), F.col(c).cast("double").alias("value"))
                     for c in cols])
    return df.select(F.inline(rows))


def layer_checks(spark: SparkSession, lay: Layers) -> DataFrame:
    """Every check as (check, left_value, right_value, abs_gap, tolerance, ok);
    left is the DataFrame operators, right the SQL layer."""
    sql = run_result_queries(spark, lay, prefix="recon_")
    views = {v: f"recon_{v}" for v in VIEWS}
    head = kpis.headline_kpis(lay.accounts, lay.activity)
    head_cols = ["total_customers", "churned_customers", "active_customers", "latest_mrr", "arr",
                 "mrr_per_active_account"]
    t = trend.monthly_trend(lay.accounts, lay.activity)
    life = survival.survival_table(lay.accounts).filter(F.col("tenure_month") <= 5)
    plan = segments.churn_by(lay.accounts, "plan_tier")
    nrr = revenue.net_revenue_retention(lay.activity)
    grid = cohorts.cohort_retention(lay.accounts, lay.activity, 35).filter("is_observable")
    grid_sql = sql["cohort_retention"]
    cell_gap = (grid.join(grid_sql.withColumnRenamed("retention_pct", "_r"), ["cohort", "tenure_month"], "left")
                .agg(F.coalesce(F.max(F.abs(F.col("retention_pct") - F.coalesce("_r", F.lit(0.0)))), F.lit(0.0))
                     .alias("max_cell_gap")))
    summary = lay.risk_summary
    band_cols = ["customers", "total_mrr", "avg_adoption", "avg_nps"]
    # Each account's score and band; keys on one side, other bands and score gaps should all be none.
    accounts = reconcile.reconcile_tables(lay.risk_bands, spark.table(views["v_risk_bands"]))
    account_cols = ["left_only", "right_only", "band_mismatches", "max_score_gap"]
    reach = cohorts.cohort_eligibility(grid, lay.latest_month).filter("by_reach > 0").withColumnRenamed("by_reach", "cohorts")
    integrity_cols = ["duplicate_accounts", "null_churn_date", "outside_period"]
    dates = integrity.churn_date_in_period(lay.accounts, lay.activity).withColumn("duplicate_accounts", F.lit(0))
    months = t.agg(F.count(F.lit(1)).alias("months"), F.sum("mrr").alias("total_mrr"),
                   F.sum("churned_this_month").alias("churn_total"))
    months_sql = sql["monthly_trend"].agg(F.count(F.lit(1)).alias("months"), F.sum("mrr").alias("total_mrr"),
                                          F.sum("churned_this_month").alias("churn_total"))
    left = (_long(head, "headline", head_cols)
            .unionByName(_long(months, "trend", ["months", "total_mrr", "churn_total"]))
            .unionByName(_long(life, "survival", ["at_risk_subscribed", "cancelled_this_month"], "tenure_month"))
            .unionByName(_long(plan, "plan", ["customers", "churned", "churn_pct"], "plan_tier"))
            .unionByName(_long(nrr, "nrr", ["nrr_pct"]))
            .unionByName(_long(cell_gap, "cohort", ["max_cell_gap"]))
            .unionByName(_long(summary, "band", band_cols, "risk_band"))
            .unionByName(_long(accounts, "risk", account_cols))
            .unionByName(_long(reach, "eligible", ["cohorts"], "tenure_month"))
            .unionByName(_long(dates, "accounts", integrity_cols)))
    right = (_long(sql["headline_kpis"], "headline", head_cols)
             .unionByName(_long(months_sql, "trend", ["months", "total_mrr", "churn_total"]))
             .unionByName(_long(sql["survival"].filter(F.col("tenure_month") <= 5), "survival",
                                ["at_risk_subscribed", "cancelled_this_month"], "tenure_month"))
             .unionByName(_long(sql["churn_by_plan"], "plan", ["customers", "churned", "churn_pct"], "plan_tier"))
             .unionByName(_long(sql["net_revenue_retention"], "nrr", ["nrr_pct"]))
             .unionByName(_long(cell_gap.select(F.lit(0.0).alias("max_cell_gap")), "cohort", ["max_cell_gap"]))
             .unionByName(_long(sql["risk_summary"], "band", band_cols, "risk_band"))
             .unionByName(_long(spark.range(1).select(*[F.lit(0).alias(c) for c in account_cols]), "risk", account_cols))
             .unionByName(_long(sql["cohort_average"], "eligible", ["cohorts"], "tenure_month"))
             .unionByName(_long(spark.sql(INTEGRITY_QUERY.format(**views)), "accounts", integrity_cols)))
    compared = reconcile.reconcile_metrics(left, right, tolerance=float("inf"))
    money = F.col("check").rlike(r"(mrr|arr)$") | F.col("check").contains("total_mrr")
    tol = (F.when(money, MONEY_TOL).when(F.col("check").endswith("avg_adoption"), ADOPTION_TOL)
           .when(F.col("check").endswith("avg_nps"), NPS_TOL).when(F.col("check").endswith("score_gap"), SCORE_TOL)
           .otherwise(COUNT_TOL))
    order = reconcile.band_order_check(summary).select(
        F.lit("band.order").alias("check"), F.col("passed").cast("double").alias("left_value"),
        F.lit(1.0).alias("right_value"))
    checks = compared.select("check", "left_value", "right_value").unionByName(order)
    gap = F.abs(F.col("left_value") - F.col("right_value"))
    return checks.select("check", "left_value", "right_value", gap.alias("abs_gap"), tol.alias("tolerance"),
                         F.coalesce(gap <= tol, F.lit(False)).alias("ok"))


def layer_reconciliation_run(spark: SparkSession, lay: Layers, fail: bool = True) -> DataFrame:
    """Run every check over one written copy of the clean tables; raise when any is
    out of tolerance (with `fail`), else return the checks. The check table is small:
    one row per measure."""
    checks = layer_checks(spark, lay.stored())
    rows = checks.collect()
    bad = [r["check"] for r in rows if not r["ok"]]
    if bad and fail:
        raise RuntimeError(f"{len(bad)} reconciliation checks out of tolerance: {', '.join(bad[:20])}")
    return spark.createDataFrame(rows, checks.schema)
