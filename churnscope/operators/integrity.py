"""Integrity checks on the clean tables. Each returns counts, or the
offending rows, instead of only printing a warning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.features import is_churned


def business_rule_checks(acc: DataFrame) -> DataFrame:
    """Accounts breaking lifecycle rules, one row per rule."""
    status = F.col("status")
    counts = acc.agg(
        F.count_if((status == "Active") & F.col("churn_date").isNotNull()).alias("active_with_churn_date"),
        F.count_if((status == "Churned") & F.col("churn_date").isNull()).alias("churned_without_churn_date"),
        F.count_if(F.col("tenure_months") < 1).alias("tenure_below_one"),
    )
    return counts.unpivot([], ["active_with_churn_date", "churned_without_churn_date", "tenure_below_one"],
                          "rule", "violations")


def last_active_months(act: DataFrame) -> DataFrame:
    return act.groupBy("customer_id").agg(F.max("month_start").alias("last_active_month"))


def churn_date_consistency(acc: DataFrame, act: DataFrame) -> DataFrame:
    """Churned accounts whose churn month is not the month after their last
    active month; a missing side is a mismatch."""
    j = acc.filter(is_churned()).select("customer_id", "churn_date").join(
        last_active_months(act), "customer_id", "left")
    expected = F.add_months("last_active_month", 1)
    same = F.coalesce(F.trunc("churn_date", "month") == expected, F.lit(False))
    return j.filter(~same).select("customer_id", "churn_date", "last_active_month",
                                  expected.alias("expected_churn_date"))


def activity_period(act: DataFrame) -> DataFrame:
    """One row: the first and last clean activity month."""
    return act.agg(F.min("month_start").alias("first_month"), F.max("month_start").alias("last_month"))


def churn_date_in_period(acc: DataFrame, act: DataFrame) -> DataFrame:
    """Churned accounts, those without a churn date, and those dated outside
    the activity period."""
    # One-row period frame, broadcast.
    j = acc.filter(is_churned()).crossJoin(F.broadcast(activity_period(act)))
    d = F.col("churn_date")
    return j.agg(
        F.count(F.lit(1)).alias("churned_accounts"),
        F.count_if(d.isNull()).alias("null_churn_date"),
        F.count_if((d < F.col("first_month")) | (d > F.col("last_month"))).alias("outside_period"),
    )


def tenure_mismatch(acc_with_reported: DataFrame) -> DataFrame:
    """Accounts whose reported tenure differs from the rebuilt one; a missing
    reported tenure counts as different."""
    rep, reb = F.col("reported_tenure"), F.col("tenure_months")
    return acc_with_reported.filter(~F.coalesce(rep == reb, F.lit(False))).select(
        "customer_id", rep.alias("reported_tenure"), reb.alias("rebuilt_tenure"))


def key_coverage(acc: DataFrame, act: DataFrame) -> DataFrame:
    """Distinct keys in each table, in both, and on one side only."""
    a = acc.select("customer_id").distinct().withColumn("_a", F.lit(True))
    b = act.select("customer_id").distinct().withColumn("_b", F.lit(True))
    j = a.join(b, "customer_id", "full")
    ina, inb = F.coalesce("_a", F.lit(False)), F.coalesce("_b", F.lit(False))
    return j.agg(
        F.count_if(ina).alias("account_keys"), F.count_if(inb).alias("activity_keys"),
        F.count_if(ina & inb).alias("keys_in_both"), F.count_if(inb & ~ina).alias("orphan_activity_keys"),
        F.count_if(ina & ~inb).alias("accounts_without_activity"))


def orphan_activity(acc: DataFrame, act: DataFrame) -> DataFrame:
    """Activity for account keys missing from the account table."""
    orphans = act.join(acc.select("customer_id"), "customer_id", "left_anti")
    return orphans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
        F.coalesce(F.sum("mrr"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_mrr"))


def _table_checks(name, raw, clean, keys, money):
    dup = (clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
           .agg(F.count(F.lit(1)).alias("duplicate_keys_remaining")))
    before = raw.agg(F.count(F.lit(1)).alias("rows_before"))
    after = clean.agg(F.count(F.lit(1)).alias("rows_after"),
                      F.count_if(F.col(money) < 0).alias("negative_mrr_remaining"))
    return (before.crossJoin(after).crossJoin(dup)
            .select(F.lit(name).alias("table_name"), "rows_before", "rows_after",
                    (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
                    "duplicate_keys_remaining", "negative_mrr_remaining"))


def post_clean_checks(raw_acc: DataFrame, acc: DataFrame, raw_act: DataFrame, act: DataFrame) -> DataFrame:
    """Rows before and after cleaning, rows removed, and duplicate keys or
    negative money left in the clean tables (one-row aggregates joined)."""
    return _table_checks("accounts", raw_acc, acc, ["customer_id"], "mrr_at_signup").unionByName(
        _table_checks("activity", raw_act, act, ["customer_id", "month_start"], "mrr"))


def reporting_period(acc: DataFrame, act: DataFrame) -> DataFrame:
    """Months covered and value ranges of the clean data."""
    a = act.agg(F.min("month_start").alias("first_month"), F.max("month_start").alias("last_month"),
                F.count_distinct("month_start").alias("months"),
                F.min("adoption_rate").alias("min_adoption"), F.max("adoption_rate").alias("max_adoption"))
    b = acc.agg(F.min("signup_date").alias("first_signup"), F.max("signup_date").alias("last_signup"),
                F.min("tenure_months").alias("min_tenure"), F.max("tenure_months").alias("max_tenure"))
    return a.crossJoin(b).select("first_month", "last_month", "months", "first_signup", "last_signup",
                                 "min_tenure", "max_tenure", "min_adoption", "max_adoption")


# DuckDB statements of the expected results, over the clean-layer CTEs
# (see cleaning.with_clean_layer).
BUSINESS_RULE_CHECKS_SQL = """
SELECT 'active_with_churn_date' AS rule, count(*) FILTER (WHERE status = 'Active' AND churn_date IS NOT NULL) AS violations FROM clean_accounts
UNION ALL SELECT 'churned_without_churn_date', count(*) FILTER (WHERE status = 'Churned' AND churn_date IS NULL) FROM clean_accounts
UNION ALL SELECT 'tenure_below_one', count(*) FILTER (WHERE tenure_months < 1) FROM clean_accounts
"""

CHURN_DATE_CONSISTENCY_SQL = """
WITH l AS (SELECT customer_id, max(month_start) AS last_active_month FROM clean_activity GROUP BY 1)
SELECT a.customer_id, a.churn_date, l.last_active_month, (l.last_active_month + INTERVAL 1 MONTH)::DATE AS expected_churn_date
FROM clean_accounts a LEFT JOIN l USING (customer_id)
WHERE a.status = 'Churned' AND (a.churn_date IS NULL OR l.last_active_month IS NULL
      OR date_trunc('month', a.churn_date)::DATE <> (l.last_active_month + INTERVAL 1 MONTH)::DATE)
"""

CHURN_DATE_IN_PERIOD_SQL = """
WITH p AS (SELECT min(month_start) AS f, max(month_start) AS l FROM clean_activity)
SELECT count(*) AS churned_accounts, count(*) FILTER (WHERE churn_date IS NULL) AS null_churn_date,
       count(*) FILTER (WHERE churn_date < p.f OR churn_date > p.l) AS outside_period
FROM clean_accounts, p WHERE status = 'Churned'
"""

TENURE_MISMATCH_SQL = """
SELECT customer_id, reported_tenure, tenure_months AS rebuilt_tenure FROM clean_accounts
WHERE reported_tenure IS NULL OR reported_tenure <> tenure_months
"""

KEY_COVERAGE_SQL = """
WITH a AS (SELECT DISTINCT customer_id FROM clean_accounts), b AS (SELECT DISTINCT customer_id FROM clean_activity)
SELECT (SELECT count(*) FROM a) AS account_keys, (SELECT count(*) FROM b) AS activity_keys,
       (SELECT count(*) FROM a JOIN b USING (customer_id)) AS keys_in_both,
       (SELECT count(*) FROM b WHERE customer_id NOT IN (SELECT customer_id FROM a)) AS orphan_activity_keys,
       (SELECT count(*) FROM a WHERE customer_id NOT IN (SELECT customer_id FROM b)) AS accounts_without_activity
"""

ORPHAN_ACTIVITY_SQL = """
SELECT customer_id, count(*) AS rows, min(month_start) AS first_month, max(month_start) AS last_month,
       coalesce(sum(mrr), 0) AS total_mrr
FROM clean_activity WHERE customer_id NOT IN (SELECT customer_id FROM clean_accounts) GROUP BY 1
"""

POST_CLEAN_CHECKS_SQL = """
SELECT 'accounts' AS table_name, (SELECT count(*) FROM accounts_raw) AS rows_before, (SELECT count(*) FROM clean_accounts) AS rows_after,
       (SELECT count(*) FROM accounts_raw) - (SELECT count(*) FROM clean_accounts) AS rows_removed,
       (SELECT count(*) FROM (SELECT customer_id FROM clean_accounts GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys_remaining,
       (SELECT count(*) FROM clean_accounts WHERE mrr_at_signup < 0) AS negative_mrr_remaining
UNION ALL
SELECT 'activity', (SELECT count(*) FROM activity_raw), (SELECT count(*) FROM clean_activity),
       (SELECT count(*) FROM activity_raw) - (SELECT count(*) FROM clean_activity),
       (SELECT count(*) FROM (SELECT customer_id, month_start FROM clean_activity GROUP BY 1, 2 HAVING count(*) > 1)),
       (SELECT count(*) FROM clean_activity WHERE mrr < 0)
"""

REPORTING_PERIOD_SQL = """
SELECT min(month_start) AS first_month, max(month_start) AS last_month, count(DISTINCT month_start) AS months,
       (SELECT min(signup_date) FROM clean_accounts) AS first_signup, (SELECT max(signup_date) FROM clean_accounts) AS last_signup,
       (SELECT min(tenure_months) FROM clean_accounts) AS min_tenure, (SELECT max(tenure_months) FROM clean_accounts) AS max_tenure,
       min(adoption_rate) AS min_adoption, max(adoption_rate) AS max_adoption
FROM clean_activity
"""
