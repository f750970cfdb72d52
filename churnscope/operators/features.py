"""Per-account features and the enriched activity table.

Clean activity holds one row per account and month, so any per-account group
has at most one row per calendar month: windows partitioned by account are
bounded by the length of the reporting period, never by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import mean, ratio

ENGAGEMENT_BANDS = [
    # (label, lower bound exclusive, upper bound inclusive) on lifetime mean adoption
    ("Low (<30% seats used)", -0.01, 0.30),
    ("Medium (30-45%)", 0.30, 0.45),
    ("High (>45%)", 0.45, 1.01),
]

# Upper edges (inclusive) of signup MRR for the plan bands; above the last is Enterprise.
MRR_BAND_EDGES = [("Starter", 200), ("Growth", 800), ("Business", 2000)]


def churn_flag(status="status"):
    return F.when(F.col(status) == "Churned", 1).otherwise(0).cast("int")


def is_churned(status="status"):
    """True for status 'Churned'; NULL status counts as not churned."""
    return F.coalesce(F.col(status) == "Churned", F.lit(False))


def mrr_band(c="mrr_at_signup"):
    c = F.col(c)
    out = None
    for label, edge in MRR_BAND_EDGES:
        out = (F.when(c <= edge, label) if out is None else out.when(c <= edge, label))
    return out.when(c.isNotNull(), "Enterprise")


def engagement_band(c):
    out = None
    for label, lo, hi in ENGAGEMENT_BANDS:
        cond = (c > lo) & (c <= hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def lifetime_adoption(act: DataFrame) -> DataFrame:
    """Mean adoption over each account's whole clean activity."""
    return act.groupBy("customer_id").agg(F.avg("adoption_rate").alias("lifetime_adoption"))


def final_window_features(act: DataFrame, n: int = 3) -> DataFrame:
    """Means of adoption, tickets, NPS, MRR and seats over each account's own
    last `n` activity months. Spark applies the row limit per partition
    before the shuffle, so only n rows per account cross the network."""
    w = Window.partitionBy("customer_id").orderBy(F.col("month_start").desc())
    last = act.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return last.groupBy("customer_id").agg(
        F.avg("adoption_rate").alias("final_adoption"),
        F.avg("support_tickets").cast("double").alias("final_tickets"),
        F.avg("nps_score").alias("final_nps"),
        mean("mrr").alias("final_mrr"),
        F.avg("seats").cast("double").alias("final_seats"),
        F.count(F.lit(1)).cast("int").alias("months_used"),
    )


def seat_estimate(seat_fallback: str = "seats_current", mrr_per_seat: float = 40.0):
    """Seats bought, else the fallback: current seats (default) or signup
    MRR divided by a list price per seat ('mrr')."""
    if seat_fallback == "mrr":
        guess = F.greatest(F.lit(1), F.round(F.col("mrr_at_signup") / mrr_per_seat)).cast("int")
        return F.coalesce(F.col("seats"), guess)
    return F.coalesce("seats", seat_fallback)


def with_account_features(acc: DataFrame, act: DataFrame, seat_fallback: str = "seats_current") -> DataFrame:
    """Clean accounts with their lifecycle flag, signup cohort, seat estimate, unit
    economics, MRR band and lifetime engagement band."""
    seat_estimate_col = seat_estimate(seat_fallback)
    mrr = F.col("mrr_at_signup")
    joined = acc.join(lifetime_adoption(act), "customer_id", "left")
    return joined.select(
        *acc.columns,
        churn_flag().alias("churn_flag"),
        F.trunc("signup_date", "month").alias("signup_cohort"),
        seat_estimate_col.cast("int").alias("seat_estimate"),
        F.col("seats").isNull().alias("is_seat_data_missing"),
        ratio(F.when(mrr != 0, mrr), F.when(seat_estimate_col != 0, seat_estimate_col)).alias("arpu"),
        (mrr * 12).cast("decimal(21,2)").alias("arr"),
        (mrr * F.col("tenure_months")).cast("decimal(29,2)").alias("lifetime_value"),
        mrr_band().alias("plan_band_by_mrr"),
        engagement_band(F.col("lifetime_adoption")).alias("engagement_band"),
    )


def account_features(acc: DataFrame, act: DataFrame, seat_fallback: str = "seats_current") -> DataFrame:
    """The features of `with_account_features` alone, per customer_id."""
    featured = with_account_features(acc, act, seat_fallback)
    return featured.select("customer_id", *[c for c in featured.columns if c not in acc.columns])


def enrich_activity(act: DataFrame, acc: DataFrame) -> DataFrame:
    """Each clean activity row with its account's cohort, plan, region, channel,
    billing cycle and churn flag (NULL for orphans), the month and the ARR
    run rate."""
    attrs = acc.select(
        "customer_id",
        F.trunc("signup_date", "month").alias("signup_cohort"),
        "plan_tier", "region", "acquisition_channel", "billing_cycle",
        churn_flag().alias("churn_flag"),
    )
    return (act.join(attrs, "customer_id", "left")
            .withColumn("month", F.col("month_start"))
            .withColumn("arr_run_rate", (F.col("mrr") * 12).cast("decimal(21,2)"))
            .select(*act.columns, "signup_cohort", "plan_tier", "region", "acquisition_channel",
                    "billing_cycle", "churn_flag", "month", "arr_run_rate"))


# DuckDB statements of the expected results, over the clean-layer CTEs
# (see cleaning.with_clean_layer).
FINAL_WINDOW_FEATURES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY month_start DESC) AS rn FROM clean_activity)
SELECT customer_id, avg(adoption_rate) AS final_adoption, avg(support_tickets)::DOUBLE AS final_tickets,
       avg(nps_score) AS final_nps, avg(mrr)::DOUBLE AS final_mrr, avg(seats)::DOUBLE AS final_seats,
       count(*)::INTEGER AS months_used
FROM r WHERE rn <= 3 GROUP BY 1
"""

ACCOUNT_FEATURES_SQL = """
WITH e AS (SELECT customer_id, avg(adoption_rate) AS a FROM clean_activity GROUP BY 1)
SELECT c.customer_id, CASE WHEN c.status = 'Churned' THEN 1 ELSE 0 END AS churn_flag,
       date_trunc('month', c.signup_date)::DATE AS signup_cohort, coalesce(c.seats, c.seats_current) AS seat_estimate,
       c.seats IS NULL AS is_seat_data_missing,
       nullif(c.mrr_at_signup, 0)::DOUBLE / nullif(coalesce(c.seats, c.seats_current), 0) AS arpu,
       12 * c.mrr_at_signup AS arr, c.mrr_at_signup * c.tenure_months AS lifetime_value,
       CASE WHEN c.mrr_at_signup IS NULL THEN NULL WHEN c.mrr_at_signup <= 200 THEN 'Starter'
            WHEN c.mrr_at_signup <= 800 THEN 'Growth' WHEN c.mrr_at_signup <= 2000 THEN 'Business' ELSE 'Enterprise' END
         AS plan_band_by_mrr,
       CASE WHEN e.a > -0.01 AND e.a <= 0.30 THEN 'Low (<30% seats used)'
            WHEN e.a > 0.30 AND e.a <= 0.45 THEN 'Medium (30-45%)'
            WHEN e.a > 0.45 AND e.a <= 1.01 THEN 'High (>45%)' END AS engagement_band
FROM clean_accounts c LEFT JOIN e USING (customer_id)
"""

ENRICH_ACTIVITY_SQL = """
SELECT t.*, date_trunc('month', a.signup_date)::DATE AS signup_cohort, a.plan_tier, a.region, a.acquisition_channel,
       a.billing_cycle, CASE WHEN a.customer_id IS NULL THEN NULL WHEN a.status = 'Churned' THEN 1 ELSE 0 END AS churn_flag,
       t.month_start AS month, 12 * t.mrr AS arr_run_rate
FROM clean_activity t LEFT JOIN clean_accounts a USING (customer_id)
"""
