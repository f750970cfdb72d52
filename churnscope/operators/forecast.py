"""What remains of today's accounts and revenue if churn goes on as before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.features import is_churned
from churnscope.operators.survival import life_table


def mrr_runoff_forecast(acc: DataFrame, act: DataFrame, latest: DataFrame, horizon: int = 12) -> DataFrame:
    """Expected accounts and MRR by billing cycle for the latest month and the
    `horizon` months after it, without new accounts and with today's MRR.

    `latest` is one row with the latest month. Each account faces, month by month, the
    hazard that its billing cycle had at that tenure; past the longest known tenure,
    the cycle's overall hazard. Accounts without a cycle face the hazards of
    all accounts. Accounts are summed up by cycle and tenure first, so
    everything after that runs on a few rows.
    """
    segment = acc.filter(F.col("billing_cycle").isNotNull())
    columns = ["billing_cycle", "tenure_month", "at_risk_subscribed", "cancelled_this_month"]
    life = life_table(segment, ["billing_cycle"]).select(*columns).unionByName(
        life_table(acc).withColumn("billing_cycle", F.lit(None).cast("string")).select(*columns))
    share = lambda cancelled, at_risk: F.try_divide(cancelled.cast("double"), at_risk.cast("double"))
    hazard = life.select(F.col("billing_cycle").alias("_cycle"), F.col("tenure_month").alias("_month"),
                         share(F.col("cancelled_this_month"), F.col("at_risk_subscribed")).alias("_hazard"))
    overall = life.groupBy(F.col("billing_cycle").alias("_all_cycle")).agg(
        share(F.sum("cancelled_this_month"), F.sum("at_risk_subscribed")).alias("_overall"))

    last = latest.select(F.col(latest.columns[0]).alias("_latest"))  # one row
    today = act.join(F.broadcast(last), F.col("month_start") == F.col("_latest")).select("customer_id", "mrr", "_latest")
    groups = (acc.filter(~is_churned()).join(today, "customer_id").groupBy("_latest", "billing_cycle", "tenure_months")
              .agg(F.count(F.lit(1)).alias("_accounts"), F.coalesce(F.sum("mrr"), F.lit(0)).cast("double").alias("_mrr")))
    ahead = groups.withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    faced = (ahead.join(hazard, F.col("billing_cycle").eqNullSafe(F.col("_cycle"))
                        & (F.col("_month") == F.col("tenure_months") + F.col("_step") - 2), "left")
             .join(overall, F.col("billing_cycle").eqNullSafe(F.col("_all_cycle")), "left"))
    stay = F.struct("_step", (1 - F.coalesce("_hazard", "_overall", F.lit(0.0))).alias("stay"))
    chances = (faced.groupBy("_latest", "billing_cycle", "tenure_months", "_accounts", "_mrr")
               .agg(F.array_sort(F.collect_list(stay)).alias("_stay"))
               .withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
               .withColumn("_chance", F.aggregate(F.slice("_stay", F.lit(1), F.col("_k")), F.lit(1.0), lambda p, s: p * s["stay"])))
    return chances.groupBy(F.expr("add_months(_latest, _k)").alias("forecast_month"), "billing_cycle").agg(
        F.sum(F.col("_chance") * F.col("_accounts")).alias("expected_accounts"),
        F.sum(F.col("_chance") * F.col("_mrr")).alias("expected_mrr"))


# DuckDB statement of the expected result, account by account, over the clean-layer CTEs.
MRR_RUNOFF_FORECAST_SQL = """
WITH latest AS (SELECT max(month_start) AS l FROM clean_activity),
cycles AS (SELECT DISTINCT billing_cycle AS cycle FROM clean_accounts UNION SELECT NULL),
members AS (SELECT c.cycle, a.tenure_months AS n, a.status FROM cycles c
            JOIN clean_accounts a ON c.cycle IS NULL OR a.billing_cycle = c.cycle),
life AS (
  SELECT cycle, t, count(*) FILTER (WHERE n > t) AS at_risk, count(*) FILTER (WHERE n = t + 1 AND status = 'Churned') AS lost
  FROM members, range(0, 200) r(t) GROUP BY ALL HAVING at_risk > 0),
overall AS (SELECT cycle, sum(lost) / sum(at_risk) AS h FROM life GROUP BY ALL),
today AS (
  SELECT a.customer_id, a.billing_cycle, a.tenure_months AS n, coalesce(m.mrr, 0)::DOUBLE AS mrr
  FROM clean_accounts a JOIN clean_activity m USING (customer_id)
  WHERE m.month_start = (SELECT l FROM latest) AND a.status IS DISTINCT FROM 'Churned'),
chance AS (
  SELECT t.customer_id, t.billing_cycle, t.mrr, k,
         coalesce(product(1 - coalesce(life.lost / life.at_risk, o.h)) FILTER (WHERE s.s IS NOT NULL), 1.0) AS p
  FROM today t CROSS JOIN range(0, 13) r(k)
  LEFT JOIN range(1, 13) s(s) ON s.s <= k
  LEFT JOIN life ON life.cycle IS NOT DISTINCT FROM t.billing_cycle AND life.t = t.n - 2 + s.s
  LEFT JOIN overall o ON o.cycle IS NOT DISTINCT FROM t.billing_cycle GROUP BY ALL)
SELECT ((SELECT l FROM latest) + to_months(k::INTEGER))::DATE AS forecast_month, billing_cycle,
       sum(p) AS expected_accounts, sum(p * mrr) AS expected_mrr
FROM chance GROUP BY ALL
"""
