"""Revenue and accounts as known at month close against today's figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions import parse_decimal, parse_month, parse_timestamp
from churnscope.functions.parse import ISO_DATETIME
from churnscope.operators import cleaning

TOLERANCE = 0.51


def known_at_close(month: str = "_month", extracted: str = "_extracted_at", months_open: int = 2) -> Column:
    """True for rows exported before the first day of the `months_open`-th month
    after their own; unreadable export times count as late."""
    at = F.when(F.col(extracted).rlike(ISO_DATETIME), parse_timestamp(extracted, day_first=False))
    closes = F.add_months(F.trunc(month, "month"), months_open)
    return F.coalesce(at < closes.cast("timestamp_ntz"), F.lit(False))


def activity_versions(raw_activity: DataFrame) -> DataFrame:
    """Two versions of each account-month's MRR from one aggregation of the raw
    rows: customer_id, month_start, current_mrr, close_mrr and in_close, whether
    a row was known at close. Each version keeps the row that cleaning alone would."""
    text = cleaning.prepared_text(raw_activity)
    keyed = text.withColumn("_month", parse_month("month_start")).filter(F.col("_month").isNotNull())
    row = cleaning.latest_activity_row()
    best = keyed.groupBy("customer_id", "_month").agg(
        F.min(row).alias("_current"), F.min(F.when(known_at_close(), row)).alias("_close"))
    return best.select("customer_id", F.col("_month").alias("month_start"),
                       parse_decimal(F.col("_current.mrr")).alias("current_mrr"),
                       parse_decimal(F.col("_close.mrr")).alias("close_mrr"),
                       F.col("_close").isNotNull().alias("in_close"))


def close_restatement_report(raw_activity: DataFrame, raw_accounts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per month, plan and region: MRR and accounts as known at month close and
    today, the gap, and whether both agree within rounding.

    Labels are compared in upper case. Activity without an account, or
    whose account lacks a label, is a group of its own, so each month's
    current MRR adds up to the monthly trend.
    """
    accounts = cleaning.type_accounts(cleaning.dedupe_accounts(cleaning.prepared_text(raw_accounts)), aliases)
    labels = accounts.select("customer_id", F.upper("plan_tier").alias("plan_tier"), F.upper("region").alias("region"))
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
    sums = (activity_versions(raw_activity).join(labels, "customer_id", "left").groupBy("month_start", "plan_tier", "region")
            .agg(money("close_mrr").alias("close_mrr"), money("current_mrr").alias("current_mrr"),
                 F.count_if("in_close").alias("close_accounts"), F.count("customer_id").alias("current_accounts")))
    gap = (F.col("current_mrr") - F.col("close_mrr")).cast("decimal(29,2)")
    same = (F.abs(gap) <= TOLERANCE) & (F.col("close_accounts") == F.col("current_accounts"))
    return sums.withColumn("mrr_gap", gap).withColumn(
        "status", F.when(F.col("close_accounts") == 0, "no_counterpart").when(same, "ok").otherwise("mismatch"))


# DuckDB statement of the expected result, over the clean-layer CTEs. The rows known
# at close are ranked on their own.
CLOSE_RESTATEMENT_REPORT_SQL = """
WITH early AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, m
      ORDER BY _extracted_at DESC, month_start NULLS LAST, month_number NULLS LAST, "year" NULLS LAST,
               tenure_month NULLS LAST, mrr NULLS LAST, seats NULLS LAST, active_users NULLS LAST,
               adoption_rate NULLS LAST, support_tickets NULLS LAST, nps_score NULLS LAST, is_active NULLS LAST) AS place
  FROM act_ranked WHERE m IS NOT NULL
    AND try_strptime(_extracted_at, '%Y-%m-%d %H:%M:%S') < date_trunc('month', m) + INTERVAL 2 MONTH),
g AS (
  SELECT c.month_start, upper(a.plan_tier) AS plan_tier, upper(a.region) AS region,
         coalesce(sum(CASE WHEN lenient(e.mrr) THEN TRY_CAST(e.mrr AS DECIMAL(18,2)) END), 0) AS close_mrr,
         coalesce(sum(c.mrr), 0) AS current_mrr, count(e.customer_id) AS close_accounts, count(c.customer_id) AS current_accounts
  FROM clean_activity c LEFT JOIN clean_accounts a USING (customer_id)
  LEFT JOIN early e ON e.place = 1 AND e.customer_id = c.customer_id AND e.m = c.month_start
  GROUP BY ALL)
SELECT *, current_mrr - close_mrr AS mrr_gap,
       CASE WHEN close_accounts = 0 THEN 'no_counterpart'
            WHEN abs(current_mrr - close_mrr) <= 0.51 AND close_accounts = current_accounts THEN 'ok' ELSE 'mismatch' END AS status
FROM g
"""
