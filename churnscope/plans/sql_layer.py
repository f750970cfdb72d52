"""The SQL entry point: the clean layers, NRR and risk bands as named views,
and the twelve result queries written in Spark SQL over them.

Analysts who prefer SQL get the same figures as the DataFrame operators;
`reconciliation.layer_checks` compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import risk
from churnscope.plans.layers import Layers
from churnscope.sources import materialize

VIEWS = ("clean_accounts", "clean_activity", "v_nrr", "v_risk_bands", "v_risk_weights", "v_risk_bounds")


# Net revenue retention at the latest month, stated in SQL so that it can be compared
# with the DataFrame operator.
NRR_QUERY = """
    WITH m AS (SELECT MAX(month_start) AS as_of_month, add_months(MAX(month_start), -12) AS base_month FROM {clean_activity})
    SELECT m.as_of_month, m.base_month, COUNT(*) AS base_accounts, COUNT(n.customer_id) AS retained_accounts,
           COALESCE(SUM(b.mrr), 0) AS start_mrr, COALESCE(SUM(n.mrr), 0) AS end_mrr,
           100 * try_divide(CAST(COALESCE(SUM(n.mrr), 0) AS DOUBLE), CAST(SUM(b.mrr) AS DOUBLE)) AS nrr_pct
    FROM m JOIN {clean_activity} b ON b.month_start = m.base_month
    LEFT JOIN {clean_activity} n ON n.month_start = m.as_of_month AND n.customer_id = b.customer_id
    GROUP BY m.as_of_month, m.base_month"""


# Churn-risk scores of active accounts, stated in SQL: features, scaling and weights are computed
# here; only the percentile bounds come from the operator.
RISK_SCORE_QUERY = """
    WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY month_start DESC) AS rn FROM {clean_activity}),
    f AS (SELECT customer_id, AVG(adoption_rate) AS final_adoption, AVG(support_tickets) AS final_tickets,
                 AVG(nps_score) AS final_nps, try_divide(CAST(SUM(mrr) AS DOUBLE), COUNT(mrr)) AS final_mrr
          FROM r WHERE rn <= 3 GROUP BY customer_id),
    p AS (SELECT a.customer_id, a.tenure_months, a.discount_pct, f.final_adoption, f.final_tickets, f.final_nps, f.final_mrr
          FROM {clean_accounts} a LEFT JOIN f ON a.customer_id = f.customer_id WHERE a.status IS DISTINCT FROM 'Churned'),
    s AS (SELECT customer_id, stack(6, 'final_adoption', CAST(final_adoption AS DOUBLE), 'final_tickets', CAST(final_tickets AS DOUBLE),
                                    'final_nps', CAST(final_nps AS DOUBLE), 'final_mrr', final_mrr,
                                    'tenure_months', CAST(tenure_months AS DOUBLE), 'discount_pct', CAST(discount_pct AS DOUBLE))
                                    AS (signal, value)
          FROM p)
    SELECT s.customer_id, SUM(w.weight * CASE WHEN s.value IS NULL OR b.lo IS NULL OR b.lo = b.hi THEN 0.5
                              ELSE (LEAST(GREATEST(s.value, b.lo), b.hi) - b.lo) / (b.hi - b.lo) END) AS risk_score
    FROM s JOIN {v_risk_weights} w ON s.signal = w.signal JOIN {v_risk_bounds} b ON s.signal = b.signal GROUP BY s.customer_id"""


def register_views(lay: Layers, prefix: str = "") -> dict:
    """Create temporary views over the clean accounts and activity, the NRR
    row and the risk bands, with the weights and bounds behind them; returns the view names."""
    spark = lay.activity.sparkSession
    names = {v: f"{prefix}{v}" for v in VIEWS}
    lay.accounts.createOrReplaceTempView(names["clean_accounts"])
    lay.activity.createOrReplaceTempView(names["clean_activity"])
    spark.sql(NRR_QUERY.format(**names)).createOrReplaceTempView(names["v_nrr"])
    lay.raw.weights.createOrReplaceTempView(names["v_risk_weights"])
    lay.risk_bounds.createOrReplaceTempView(names["v_risk_bounds"])
    scores = materialize(spark.sql(RISK_SCORE_QUERY.format(**names)))
    risk.risk_bands_quantile(scores).createOrReplaceTempView(names["v_risk_bands"])
    return names


# The twelve result queries, in Spark SQL over the views above.
RESULT_QUERIES = {
    "headline_kpis": """
        WITH m AS (SELECT month_start, SUM(mrr) AS mrr, COUNT(*) AS n FROM {clean_activity} GROUP BY month_start),
        latest AS (SELECT * FROM m WHERE month_start = (SELECT MAX(month_start) FROM m))
        SELECT COUNT(*) AS total_customers, COUNT_IF(status = 'Churned') AS churned_customers,
               COUNT(*) - COUNT_IF(status = 'Churned') AS active_customers,
               100.0 * COUNT_IF(status = 'Churned') / COUNT(*) AS logo_churn_pct,
               (SELECT mrr FROM latest) AS latest_mrr, 12 * (SELECT mrr FROM latest) AS arr,
               (SELECT try_divide(CAST(mrr AS DOUBLE), n) FROM latest) AS mrr_per_active_account,
               AVG(nps_score) AS avg_nps
        FROM {clean_accounts}""",
    "monthly_trend": """
        WITH m AS (SELECT month_start, SUM(mrr) AS mrr, COUNT(DISTINCT customer_id) AS active_customers
                   FROM {clean_activity} GROUP BY month_start),
        n AS (SELECT trunc(signup_date, 'MM') AS month_start, COUNT(*) AS c FROM {clean_accounts} GROUP BY 1),
        c AS (SELECT trunc(churn_date, 'MM') AS month_start, COUNT(*) AS c FROM {clean_accounts}
              WHERE status = 'Churned' AND churn_date IS NOT NULL GROUP BY 1)
        SELECT m.month_start, m.mrr, m.active_customers, COALESCE(n.c, 0) AS new_customers,
               COALESCE(c.c, 0) AS churned_this_month
        FROM m LEFT JOIN n ON m.month_start = n.month_start LEFT JOIN c ON m.month_start = c.month_start""",
    "survival": """
        WITH h AS (SELECT tenure_months, COUNT(*) AS n, COUNT_IF(status = 'Churned') AS churned
                   FROM {clean_accounts} GROUP BY tenure_months),
        t AS (SELECT explode(sequence(0, (SELECT MAX(tenure_months) FROM {clean_accounts}) - 1)) AS tenure_month)
        SELECT t.tenure_month,
               (SELECT COALESCE(SUM(n), 0) FROM h WHERE h.tenure_months > t.tenure_month) AS at_risk_subscribed,
               (SELECT COALESCE(SUM(churned), 0) FROM h WHERE h.tenure_months = t.tenure_month + 1) AS cancelled_this_month
        FROM t""",
    "cohort_retention": """
        WITH mem AS (SELECT customer_id, trunc(signup_date, 'MM') AS cohort FROM {clean_accounts}
                     WHERE signup_date IS NOT NULL),
        size AS (SELECT cohort, COUNT(*) AS cohort_size FROM mem GROUP BY cohort),
        ret AS (SELECT mem.cohort, a.tenure_month, COUNT(DISTINCT a.customer_id) AS retained
                FROM {clean_activity} a JOIN mem ON a.customer_id = mem.customer_id GROUP BY mem.cohort, a.tenure_month)
        SELECT ret.cohort, ret.tenure_month, size.cohort_size, ret.retained,
               100.0 * ret.retained / size.cohort_size AS retention_pct
        FROM ret JOIN size ON ret.cohort = size.cohort""",
    "cohort_average": """
        WITH mem AS (SELECT customer_id, trunc(signup_date, 'MM') AS cohort FROM {clean_accounts}
                     WHERE signup_date IS NOT NULL),
        size AS (SELECT cohort, COUNT(*) AS cohort_size FROM mem GROUP BY cohort),
        ret AS (SELECT mem.cohort, a.tenure_month, COUNT(DISTINCT a.customer_id) AS retained
                FROM {clean_activity} a JOIN mem ON a.customer_id = mem.customer_id GROUP BY mem.cohort, a.tenure_month),
        reach AS (SELECT cohort, MAX(tenure_month) AS mx FROM ret GROUP BY cohort)
        SELECT ret.tenure_month, AVG(100.0 * ret.retained / size.cohort_size) AS avg_retention_pct, COUNT(*) AS cohorts
        FROM ret JOIN size ON ret.cohort = size.cohort JOIN reach ON ret.cohort = reach.cohort
        WHERE ret.tenure_month IN (1, 3, 6, 12, 18) AND ret.tenure_month <= reach.mx
        GROUP BY ret.tenure_month""",
    "churn_by_plan": """
        SELECT plan_tier, COUNT(*) AS customers, COUNT_IF(status = 'Churned') AS churned,
               100.0 * COUNT_IF(status = 'Churned') / COUNT(*) AS churn_pct,
               COALESCE(SUM(mrr_at_signup), 0) AS total_mrr,
               COALESCE(SUM(CASE WHEN status = 'Churned' THEN mrr_at_signup END), 0) AS mrr_lost
        FROM {clean_accounts} WHERE plan_tier IS NOT NULL GROUP BY plan_tier""",
    "channel_value": """
        SELECT acquisition_channel, COUNT(*) AS customers, 100.0 * COUNT_IF(status = 'Churned') / COUNT(*) AS churn_pct,
               CAST(AVG(mrr_at_signup) AS DOUBLE) AS avg_mrr, AVG(discount_pct) AS avg_discount,
               CAST(AVG(mrr_at_signup * tenure_months) AS DOUBLE) AS avg_ltv,
               RANK() OVER (ORDER BY 100.0 * COUNT_IF(status = 'Churned') / COUNT(*) DESC) AS churn_rank,
               RANK() OVER (ORDER BY AVG(mrr_at_signup * tenure_months)) AS ltv_rank
        FROM {clean_accounts} WHERE acquisition_channel IS NOT NULL GROUP BY acquisition_channel""",
    "warning_signals": """
        WITH r AS (SELECT customer_id, adoption_rate, support_tickets, nps_score,
                          ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY month_start DESC) AS rn
                   FROM {clean_activity}),
        f AS (SELECT customer_id, AVG(adoption_rate) AS final_adoption, AVG(support_tickets) AS final_tickets,
                     AVG(nps_score) AS final_nps FROM r WHERE rn <= 3 GROUP BY customer_id)
        SELECT COALESCE(a.status = 'Churned', FALSE) AS churned, AVG(f.final_adoption) AS final_adoption,
               AVG(f.final_tickets) AS final_tickets, AVG(f.final_nps) AS final_nps, AVG(a.discount_pct) AS discount_pct
        FROM {clean_accounts} a LEFT JOIN f ON a.customer_id = f.customer_id
        GROUP BY COALESCE(a.status = 'Churned', FALSE)""",
    "net_revenue_retention": """
        SELECT as_of_month, base_month, base_accounts, retained_accounts, start_mrr, end_mrr, nrr_pct FROM {v_nrr}""",
    "risk_summary": """
        WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY month_start DESC) AS rn
                   FROM {clean_activity}),
        f AS (SELECT customer_id, CAST(AVG(mrr) AS DOUBLE) AS final_mrr, AVG(adoption_rate) AS final_adoption,
                     AVG(nps_score) AS final_nps FROM r WHERE rn <= 3 GROUP BY customer_id)
        SELECT b.risk_band, COUNT(*) AS customers, COALESCE(SUM(f.final_mrr), 0) AS total_mrr, AVG(b.risk_score) AS avg_score,
               AVG(f.final_adoption) AS avg_adoption, AVG(f.final_nps) AS avg_nps
        FROM {v_risk_bands} b LEFT JOIN f ON b.customer_id = f.customer_id GROUP BY b.risk_band""",
    "new_business_by_cohort": """
        SELECT trunc(signup_date, 'MM') AS signup_cohort, COUNT(*) AS accounts,
               CAST(AVG(mrr_at_signup) AS DOUBLE) AS avg_signup_mrr, AVG(seats) AS avg_seats,
               100.0 * COUNT_IF(plan_tier = 'Starter') / COUNT(*) AS starter_share_pct
        FROM {clean_accounts} WHERE signup_date IS NOT NULL GROUP BY 1""",
    "period_comparison": """
        WITH b AS (SELECT MIN(trunc(signup_date, 'MM')) AS f, MAX(trunc(signup_date, 'MM')) AS l FROM {clean_accounts}),
        t AS (SELECT a.*, CASE WHEN trunc(a.signup_date, 'MM') < add_months(b.f, 12) THEN 'early'
                               WHEN trunc(a.signup_date, 'MM') > add_months(b.l, -12) THEN 'late' END AS period
              FROM {clean_accounts} a CROSS JOIN b)
        SELECT period, COUNT(*) AS accounts, CAST(AVG(mrr_at_signup) AS DOUBLE) AS avg_signup_mrr,
               AVG(seats) AS avg_seats, 100.0 * COUNT_IF(plan_tier = 'Starter') / COUNT(*) AS starter_share_pct
        FROM t WHERE period IS NOT NULL GROUP BY period""",
}


def run_result_queries(spark: SparkSession, lay: Layers, prefix: str = "") -> dict:
    """Register the views and return each result query as a DataFrame."""
    names = register_views(lay, prefix)
    return {name: spark.sql(sql.format(**names)) for name, sql in RESULT_QUERIES.items()}


def sql_layer_run(spark: SparkSession, lay: Layers) -> DataFrame:
    """Run the twelve result queries over one written copy of the clean tables;
    returns (query_name, row_count)."""
    results = run_result_queries(spark, lay.stored())
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("query_name"), "row_count")
             for n, df in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
