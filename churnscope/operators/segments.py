"""Churn by segment, channel value, churn reasons and warning signals.

Segments are few (plans, channels, sizes), so accounts are aggregated per
segment with map-side partial aggregation and every window below runs over
the handful of segment rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import descending_text_key, mean, pct
from churnscope.operators.features import is_churned
from churnscope.operators.quantiles import numeric_values, quantiles_of

SUM_MONEY = "decimal(28,2)"


def _zero():
    return F.lit(0).cast(SUM_MONEY)


def _money_sum(e):
    return F.coalesce(F.sum(e), _zero()).cast(SUM_MONEY)


def _churn_measures(mrr_col="mrr_at_signup"):
    return [
        F.count(F.lit(1)).alias("customers"),
        F.count_if(is_churned()).alias("churned"),
        _money_sum(F.col(mrr_col)).alias("total_mrr"),
        _money_sum(F.when(is_churned(), F.col(mrr_col))).alias("mrr_lost"),
    ]


def with_share_of_total(df: DataFrame, value: str, share: str, partition=()) -> DataFrame:
    """Add 100 * value / (sum of value over the partition). The totals are a
    separate aggregate (one row per partition key) joined back, so no window
    gathers all segment rows in one task however many segments there are."""
    keys = list(partition)
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    # One row per partition key: a short list of dimensions, or a single row.
    joined = df.join(F.broadcast(totals), keys, "inner") if keys else df.crossJoin(F.broadcast(totals))
    return joined.withColumn(share, pct(value, "_total")).drop("_total")


def _finish_churn(df: DataFrame, partition=()) -> DataFrame:
    return with_share_of_total(df.withColumn("churn_pct", pct("churned", "customers")),
                               "mrr_lost", "share_of_all_losses", partition)


def churn_by(acc: DataFrame, dim: str, mrr_col: str = "mrr_at_signup") -> DataFrame:
    """Accounts, churned accounts, churn percent, summed signup MRR, signup MRR
    lost to churn and each segment's share of all losses; NULL segments are
    left out."""
    agg = acc.filter(F.col(dim).isNotNull()).groupBy(dim).agg(*_churn_measures(mrr_col))
    return _finish_churn(agg).select(dim, "customers", "churned", "churn_pct", "total_mrr", "mrr_lost",
                                     "share_of_all_losses")


def churn_by_all_dimensions(acc: DataFrame, dims=("plan_tier", "billing_cycle", "acquisition_channel",
                                                  "company_size", "engagement_band")) -> DataFrame:
    """Segment churn for several dimensions in one scan of the accounts: each
    account is expanded to one (dimension, segment) row per dimension inside
    the scan, then aggregated with partial aggregation."""
    stacked = acc.select(
        "status", "mrr_at_signup",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment"))
                            for d in dims])).alias("_d"),
    ).select("status", "mrr_at_signup", "_d.dimension", "_d.segment").filter(F.col("segment").isNotNull())
    agg = stacked.groupBy("dimension", "segment").agg(*_churn_measures())
    return _finish_churn(agg, ["dimension"]).select(
        "dimension", "segment", "customers", "churned", "churn_pct", "total_mrr", "mrr_lost",
        "share_of_all_losses")


def segment_extremes(by_dim: DataFrame) -> DataFrame:
    """Per dimension: best and worst segment by churn percent (ties to the
    first segment in text order), the gap, the worst segment's share of
    accounts and of losses, and the unweighted mean churn percent. Picked
    with aggregates, so segments are combined map-side."""
    seg, churn = F.col("segment"), F.col("churn_pct")
    best_key = F.struct(churn, seg)
    worst_key = F.struct(churn, descending_text_key(seg))
    worst = F.struct("segment", "churn_pct", "customers", "share_of_all_losses")
    out = by_dim.groupBy("dimension").agg(
        F.min_by(F.struct("segment", "churn_pct"), best_key).alias("_b"),
        F.max_by(worst, worst_key).alias("_w"),
        F.sum("customers").alias("_all_n"),
        F.avg("churn_pct").alias("mean_churn_pct"),
    )
    return out.select(
        "dimension", F.col("_b.segment").alias("best_segment"), F.col("_w.segment").alias("worst_segment"),
        (F.col("_w.churn_pct") - F.col("_b.churn_pct")).alias("gap_pts"),
        pct(F.col("_w.customers"), "_all_n").alias("worst_share_of_accounts_pct"),
        F.col("_w.share_of_all_losses").alias("worst_share_of_losses_pct"), "mean_churn_pct",
    )


def channel_value(acc: DataFrame, dim: str = "acquisition_channel") -> DataFrame:
    """Per channel: accounts, churn percent, mean signup MRR, mean discount
    and mean lifetime value (signup MRR x tenure)."""
    return (acc.filter(F.col(dim).isNotNull()).groupBy(dim).agg(
        F.count(F.lit(1)).alias("customers"),
        pct(F.count_if(is_churned()), F.count(F.lit(1))).alias("churn_pct"),
        mean("mrr_at_signup").alias("avg_mrr"),
        F.avg("discount_pct").alias("avg_discount"),
        mean(F.col("mrr_at_signup") * F.col("tenure_months")).alias("avg_ltv"),
    ))


def segment_ranks(value: DataFrame, dim: str = "acquisition_channel") -> DataFrame:
    """Rank segments by churn (1 is highest) and lifetime value (1 is lowest),
    and flag those below the median lifetime value."""
    median = value.agg(F.percentile("avg_ltv", 0.5).alias("_median"))
    return value.crossJoin(F.broadcast(median)).select(
        dim, "churn_pct", "avg_ltv",
        F.rank().over(Window.orderBy(F.col("churn_pct").desc())).cast("int").alias("churn_rank"),
        F.rank().over(Window.orderBy(F.col("avg_ltv").asc())).cast("int").alias("ltv_rank"),
        (F.col("avg_ltv") < F.col("_median")).alias("below_median_ltv"),
    )


def churn_reasons(acc: DataFrame, include_null: bool = False) -> DataFrame:
    """Per stated churn reason: churned accounts, signup MRR lost, and each
    reason's share of accounts and of MRR. Free-text reasons make this grow
    with the data, so the totals come from a one-row aggregate."""
    churned = acc.filter(is_churned())
    if not include_null:
        churned = churned.filter(F.col("churn_reason").isNotNull())
    agg = churned.groupBy("churn_reason").agg(F.count(F.lit(1)).alias("customers"),
                                              _money_sum(F.col("mrr_at_signup")).alias("mrr_lost"))
    out = with_share_of_total(with_share_of_total(agg, "customers", "share_pct"), "mrr_lost", "mrr_share_pct")
    return out.select("churn_reason", "customers", "mrr_lost", "share_pct", "mrr_share_pct")


def churn_reason_trend(acc: DataFrame) -> DataFrame:
    """Stated churn reasons by churn month, with each reason's share of the
    month's churned accounts. Accounts without a churn date form a month of their own (NULL)."""
    stated = acc.filter(is_churned() & F.col("churn_reason").isNotNull())
    agg = stated.groupBy(F.trunc("churn_date", "MM").alias("churn_month"), "churn_reason").agg(
        F.count(F.lit(1)).alias("customers"), _money_sum(F.col("mrr_at_signup")).alias("mrr_lost"))
    months = agg.groupBy(F.col("churn_month").alias("_month")).agg(F.sum("customers").alias("_total"))
    return agg.join(months, F.col("churn_month").eqNullSafe(F.col("_month"))).select(
        "churn_month", "churn_reason", "customers", "mrr_lost", pct("customers", "_total").alias("share_pct"))


def revenue_loss_by_segment(acc: DataFrame, dim: str = "plan_tier",
                            segments=("Starter", "Growth", "Business", "Enterprise")) -> DataFrame:
    """Churned accounts and signup MRR lost for each listed segment, zero-filled,
    with its share of the listed total."""
    spark = acc.sparkSession
    spine = spark.createDataFrame([(s,) for s in segments], "segment string")
    lost = (acc.filter(is_churned() & F.col(dim).isin(list(segments)))
            .groupBy(F.col(dim).alias("segment"))
            .agg(F.count(F.lit(1)).alias("churned_accounts"), _money_sum(F.col("mrr_at_signup")).alias("mrr_lost")))
    out = spine.join(lost, "segment", "left").select(
        "segment", F.coalesce("churned_accounts", F.lit(0)).alias("churned_accounts"),
        F.coalesce("mrr_lost", _zero()).cast(SUM_MONEY).alias("mrr_lost"))
    total = F.sum("mrr_lost").over(Window.partitionBy())
    return out.select("segment", "churned_accounts", "mrr_lost",
                      pct("mrr_lost", total).alias("share_pct"),
                      total.cast(SUM_MONEY).alias("total_mrr_lost"))


WARNING_SIGNALS = ["final_adoption", "final_tickets", "final_nps", "discount_pct"]


def warning_signal_frame(acc: DataFrame, final: DataFrame) -> DataFrame:
    """Accounts with their outcome and the warning signals."""
    return acc.select("customer_id", "status", "discount_pct").join(
        final.select("customer_id", "final_adoption", "final_tickets", "final_nps"), "customer_id", "left")


def warning_signals(frame: DataFrame, signals=WARNING_SIGNALS) -> DataFrame:
    """Churned against all other accounts: mean of each signal, the gap and
    the gap relative to the non-churned mean. Each account weighs the same."""
    aggs = []
    for s in signals:
        aggs += [F.avg(F.when(is_churned(), F.col(s))).alias(f"{s}__c"),
                 F.avg(F.when(~is_churned(), F.col(s))).alias(f"{s}__a")]
    wide = frame.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(f"{s}__c").cast("double").alias("churned_mean"),
                              F.col(f"{s}__a").cast("double").alias("active_mean")) for s in signals])
    long = wide.select(F.inline(rows)).withColumn("gap", F.col("churned_mean") - F.col("active_mean"))
    return long.withColumn("relative_gap_pct", pct("gap", "active_mean"))


def signal_distribution(frame: DataFrame, signals=WARNING_SIGNALS) -> DataFrame:
    """Count, minimum, median, mean and maximum of each signal for churned
    and for active accounts. The exact median is selected by counting, so no
    group of accounts is gathered in one task."""
    stacked = frame.select(
        F.when(is_churned(), "churned").otherwise("active").alias("outcome"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("value"))
                            for s in signals])).alias("_s"),
    ).select("outcome", "_s.signal", "_s.value")
    keys = ["signal", "outcome"]
    values = numeric_values(stacked, "value", keys)
    stats = values.groupBy(*keys).agg(F.avg("_v").alias("mean"), F.min("_v").alias("min"), F.max("_v").alias("max")).join(
        quantiles_of(values, [0.5], keys, names=["median"]), keys)
    spark = frame.sparkSession
    spine = spark.createDataFrame([(s, o) for s in signals for o in ("churned", "active")],
                                  "signal string, outcome string")
    return spine.join(stats, keys, "left").select(
        "signal", "outcome", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "min", "median", "mean", "max")

# DuckDB statements of the expected results, over the clean-layer CTEs
# (see cleaning.with_clean_layer).
def _churn_by_sql(dim: str) -> str:
    return f"""
WITH g AS (SELECT {dim}, count(*) AS customers, count(*) FILTER (WHERE status = 'Churned') AS churned,
                  coalesce(sum(mrr_at_signup), 0) AS total_mrr,
                  coalesce(sum(mrr_at_signup) FILTER (WHERE status = 'Churned'), 0) AS mrr_lost
           FROM clean_accounts WHERE {dim} IS NOT NULL GROUP BY 1)
SELECT {dim}, customers, churned, 100.0 * churned / customers AS churn_pct, total_mrr, mrr_lost,
       100.0 * mrr_lost::DOUBLE / nullif(sum(mrr_lost) OVER (), 0)::DOUBLE AS share_of_all_losses
FROM g
"""


CHURN_BY_PLAN_SQL = _churn_by_sql("plan_tier")
CHURN_BY_CHANNEL_SQL = _churn_by_sql("acquisition_channel")

CHANNEL_VALUE_SQL = """
SELECT acquisition_channel, count(*) AS customers, 100.0 * count(*) FILTER (WHERE status = 'Churned') / count(*) AS churn_pct,
       avg(mrr_at_signup)::DOUBLE AS avg_mrr, avg(discount_pct) AS avg_discount,
       avg(mrr_at_signup * tenure_months)::DOUBLE AS avg_ltv
FROM clean_accounts WHERE acquisition_channel IS NOT NULL GROUP BY 1
"""

CHURN_REASONS_SQL = """
WITH g AS (SELECT churn_reason, count(*) AS customers, coalesce(sum(mrr_at_signup), 0) AS mrr_lost
           FROM clean_accounts WHERE status = 'Churned' AND churn_reason IS NOT NULL GROUP BY 1)
SELECT churn_reason, customers, mrr_lost, 100.0 * customers / sum(customers) OVER () AS share_pct,
       100.0 * mrr_lost::DOUBLE / nullif(sum(mrr_lost) OVER (), 0)::DOUBLE AS mrr_share_pct
FROM g
"""

CHURN_REASON_TREND_SQL = """
SELECT date_trunc('month', churn_date)::DATE AS churn_month, churn_reason, count(*) AS customers,
       coalesce(sum(mrr_at_signup), 0) AS mrr_lost,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY date_trunc('month', churn_date)) AS share_pct
FROM clean_accounts WHERE status = 'Churned' AND churn_reason IS NOT NULL GROUP BY date_trunc('month', churn_date), churn_reason
"""

REVENUE_LOSS_BY_SEGMENT_SQL = """
WITH s(segment) AS (VALUES ('Starter'), ('Growth'), ('Business'), ('Enterprise')),
g AS (SELECT s.segment, count(a.customer_id) AS churned_accounts, coalesce(sum(a.mrr_at_signup), 0) AS mrr_lost
      FROM s LEFT JOIN clean_accounts a ON a.plan_tier = s.segment AND a.status = 'Churned' GROUP BY 1)
SELECT segment, churned_accounts, mrr_lost, 100.0 * mrr_lost::DOUBLE / nullif(sum(mrr_lost) OVER (), 0)::DOUBLE AS share_pct,
       sum(mrr_lost) OVER () AS total_mrr_lost
FROM g
"""

CHURN_BY_ALL_DIMENSIONS_SQL = """
WITH eng AS (SELECT customer_id, avg(adoption_rate) AS a FROM clean_activity GROUP BY 1),
acc AS (SELECT c.*, CASE WHEN e.a > -0.01 AND e.a <= 0.30 THEN 'Low (<30% seats used)'
                         WHEN e.a > 0.30 AND e.a <= 0.45 THEN 'Medium (30-45%)'
                         WHEN e.a > 0.45 AND e.a <= 1.01 THEN 'High (>45%)' END AS engagement_band
        FROM clean_accounts c LEFT JOIN eng e USING (customer_id)),
long AS (SELECT 'plan_tier' AS dimension, plan_tier AS segment, status, mrr_at_signup FROM acc
         UNION ALL SELECT 'billing_cycle', billing_cycle, status, mrr_at_signup FROM acc
         UNION ALL SELECT 'acquisition_channel', acquisition_channel, status, mrr_at_signup FROM acc
         UNION ALL SELECT 'company_size', company_size, status, mrr_at_signup FROM acc
         UNION ALL SELECT 'engagement_band', engagement_band, status, mrr_at_signup FROM acc),
g AS (SELECT dimension, segment, count(*) AS customers, count(*) FILTER (WHERE status = 'Churned') AS churned,
             coalesce(sum(mrr_at_signup), 0) AS total_mrr,
             coalesce(sum(mrr_at_signup) FILTER (WHERE status = 'Churned'), 0) AS mrr_lost
      FROM long WHERE segment IS NOT NULL GROUP BY 1, 2)
SELECT dimension, segment, customers, churned, 100.0 * churned / customers AS churn_pct, total_mrr, mrr_lost,
       100.0 * mrr_lost::DOUBLE / nullif(sum(mrr_lost) OVER (PARTITION BY dimension), 0)::DOUBLE AS share_of_all_losses
FROM g
"""

_FINAL_SIGNALS_SQL = """
fw AS (SELECT customer_id, avg(adoption_rate) AS final_adoption, avg(support_tickets)::DOUBLE AS final_tickets,
              avg(nps_score) AS final_nps
       FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY month_start DESC) AS rn FROM clean_activity)
       WHERE rn <= 3 GROUP BY 1),
sig AS (SELECT a.customer_id, coalesce(a.status = 'Churned', false) AS churned, fw.final_adoption, fw.final_tickets,
               fw.final_nps, a.discount_pct FROM clean_accounts a LEFT JOIN fw USING (customer_id)),
long AS (SELECT 'final_adoption' AS signal, churned, final_adoption AS v FROM sig
         UNION ALL SELECT 'final_tickets', churned, final_tickets FROM sig
         UNION ALL SELECT 'final_nps', churned, final_nps FROM sig
         UNION ALL SELECT 'discount_pct', churned, discount_pct FROM sig)
"""

WARNING_SIGNALS_SQL = "WITH " + _FINAL_SIGNALS_SQL + """,
m AS (SELECT signal, avg(v) FILTER (WHERE churned) AS churned_mean, avg(v) FILTER (WHERE NOT churned) AS active_mean
      FROM long GROUP BY 1)
SELECT signal, churned_mean, active_mean, churned_mean - active_mean AS gap,
       100.0 * (churned_mean - active_mean) / nullif(active_mean, 0) AS relative_gap_pct
FROM m
"""

SIGNAL_DISTRIBUTION_SQL = "WITH " + _FINAL_SIGNALS_SQL + """,
spine AS (SELECT s.signal, o.outcome FROM (SELECT DISTINCT signal FROM long) s,
          (VALUES ('churned'), ('active')) o(outcome)),
st AS (SELECT signal, CASE WHEN churned THEN 'churned' ELSE 'active' END AS outcome, count(v) AS n, min(v) AS mn,
              quantile_cont(v, 0.5) AS md, avg(v) AS mean, max(v) AS mx FROM long GROUP BY 1, 2)
SELECT spine.signal, spine.outcome, coalesce(st.n, 0) AS n, st.mn AS min, st.md AS median, st.mean, st.mx AS max
FROM spine LEFT JOIN st USING (signal, outcome)
"""

SEGMENT_RANKS_SQL = """
WITH v AS (SELECT acquisition_channel, 100.0 * count(*) FILTER (WHERE status = 'Churned') / count(*) AS churn_pct,
                  avg(mrr_at_signup * tenure_months)::DOUBLE AS avg_ltv
           FROM clean_accounts WHERE acquisition_channel IS NOT NULL GROUP BY 1)
SELECT acquisition_channel, churn_pct, avg_ltv, (rank() OVER (ORDER BY churn_pct DESC))::INTEGER AS churn_rank,
       (rank() OVER (ORDER BY avg_ltv))::INTEGER AS ltv_rank,
       avg_ltv < (SELECT quantile_cont(avg_ltv, 0.5) FROM v) AS below_median_ltv
FROM v
"""

SEGMENT_EXTREMES_SQL = CHURN_BY_ALL_DIMENSIONS_SQL.strip().replace(
    "SELECT dimension, segment, customers, churned, 100.0 * churned / customers AS churn_pct,",
    ", seg AS (SELECT dimension, segment, customers, churned, 100.0 * churned / customers AS churn_pct,", 1) + """)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY churn_pct, segment) AS b,
                   row_number() OVER (PARTITION BY dimension ORDER BY churn_pct DESC, segment) AS w FROM seg)
SELECT dimension, max(segment) FILTER (WHERE b = 1) AS best_segment, max(segment) FILTER (WHERE w = 1) AS worst_segment,
       max(churn_pct) FILTER (WHERE w = 1) - max(churn_pct) FILTER (WHERE b = 1) AS gap_pts,
       100.0 * max(customers) FILTER (WHERE w = 1) / sum(customers) AS worst_share_of_accounts_pct,
       max(share_of_all_losses) FILTER (WHERE w = 1) AS worst_share_of_losses_pct, avg(churn_pct) AS mean_churn_pct
FROM ranked GROUP BY dimension
"""
