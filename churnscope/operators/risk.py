"""Explainable churn-risk scoring of active accounts.

Six signals are clipped to their 5th-95th percentile range, rescaled to 0-1
and combined with signed weights; bands come from exact score terciles or
from equal-count splits. Bounds, weights and cut points are one-row frames,
broadcast to the tasks that score accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import pct
from churnscope.operators.features import is_churned
from churnscope.operators.quantiles import SORTED_AT_ONCE, exact_quantiles, stack_columns, text_at_rank, values_at_ranks

SIGNALS = ["final_adoption", "final_tickets", "final_nps", "final_mrr", "tenure_months", "discount_pct"]
BANDS = ["Low risk", "Medium risk", "High risk"]
SCORE_DECIMALS = 9


def risk_population(acc: DataFrame, final: DataFrame) -> DataFrame:
    """Accounts not churned (NULL status included) with their six signals;
    the final-window signals are NULL for accounts without activity."""
    active = acc.filter(~is_churned()).select("customer_id", "tenure_months", "discount_pct")
    fw = final.select("customer_id", "final_adoption", "final_tickets", "final_nps", "final_mrr")
    return active.join(fw, "customer_id", "left").select(
        "customer_id", *[F.col(s).cast("double").alias(s) for s in SIGNALS])


def percentile_bounds(pop: DataFrame, signals=SIGNALS, lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """Exact interpolated lower and upper percentiles of each signal, with its
    count of non-null values; NULL bounds for a signal with no values."""
    long = stack_columns(pop, signals, "signal", "value")
    q = exact_quantiles(long, "value", [lo, hi], ["signal"], names=["lo", "hi"])
    spine = pop.sparkSession.createDataFrame([(s,) for s in signals], "signal string")
    return spine.join(q, "signal", "left").select(
        "signal", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "lo", "hi")


def approx_percentile_bounds(pop: DataFrame, signals=SIGNALS, lo: float = 0.05, hi: float = 0.95,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate bounds from a quantile sketch: rank error at most n / accuracy."""
    long = stack_columns(pop, signals, "signal", "value").filter(F.col("value").isNotNull())
    q = long.groupBy("signal").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("value", [lo, hi], accuracy).alias("_q"))
    spine = pop.sparkSession.createDataFrame([(s,) for s in signals], "signal string")
    return spine.join(q, "signal", "left").select(
        "signal", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"))


def _wide_bounds(bounds: DataFrame, signals) -> DataFrame:
    cols = []
    for s in signals:
        cols += [F.max(F.when(F.col("signal") == s, F.col("lo"))).alias(f"{s}__lo"),
                 F.max(F.when(F.col("signal") == s, F.col("hi"))).alias(f"{s}__hi")]
    return bounds.agg(*cols)


def scale_signal(x, lo, hi, fill: float = 0.5):
    """Clip to [lo, hi] and rescale to 0-1; a missing value or bound, or a
    zero range, gives `fill`."""
    clipped = F.when(x < lo, lo).when(x > hi, hi).otherwise(x)
    usable = x.isNotNull() & lo.isNotNull() & hi.isNotNull() & (hi != lo)
    return F.when(usable, (clipped - lo) / (hi - lo)).otherwise(F.lit(fill))


def scaled_signals(pop: DataFrame, bounds: DataFrame, signals=SIGNALS) -> DataFrame:
    """Each account's signals clipped to the bounds and rescaled to 0-1."""
    wide = _wide_bounds(bounds, signals)
    # `wide` is a single row of bounds.
    joined = pop.crossJoin(F.broadcast(wide))
    return joined.select("customer_id", *[
        scale_signal(F.col(s), F.col(f"{s}__lo"), F.col(f"{s}__hi")).alias(f"scaled_{s}") for s in signals])


def risk_score(scaled: DataFrame, weights: DataFrame, signals=SIGNALS) -> DataFrame:
    """Weighted sum of the scaled signals; the weight's sign carries the
    direction, so no signal is inverted again. Higher is riskier."""
    w = weights.agg(*[F.max(F.when(F.col("signal") == s, F.col("weight"))).alias(f"{s}__w") for s in signals])
    # `w` is a single row of weights.
    joined = scaled.crossJoin(F.broadcast(w))
    score = None
    for s in signals:
        term = F.coalesce(F.col(f"{s}__w"), F.lit(0.0)) * F.col(f"scaled_{s}")
        score = term if score is None else score + term
    return joined.select("customer_id", score.alias("risk_score"))


def rounded_scores(scored: DataFrame) -> DataFrame:
    return scored.select("customer_id", F.round("risk_score", SCORE_DECIMALS).alias("risk_score"))


def score_cuts(rounded: DataFrame) -> DataFrame:
    """One row: the exact terciles of the rounded scores."""
    return exact_quantiles(rounded, "risk_score", [1 / 3, 2 / 3], names=["_q1", "_q2"]).drop("n")


def bands_by_cuts(rounded: DataFrame, cuts: DataFrame, labels=BANDS) -> DataFrame:
    """Low, Medium and High risk by given cut points (right-closed)."""
    # `cuts` is a single row.
    banded = rounded.crossJoin(F.broadcast(cuts))
    band = (F.when(F.col("risk_score") <= F.col("_q1"), labels[0])
            .when(F.col("risk_score") <= F.col("_q2"), labels[1]).otherwise(labels[2]))
    return banded.select("customer_id", "risk_score", band.alias("risk_band"))


def risk_bands_quantile(scored: DataFrame, labels=BANDS) -> DataFrame:
    """Low, Medium and High risk by exact score terciles, so equal scores
    always share a band."""
    s = rounded_scores(scored)
    return bands_by_cuts(s, score_cuts(s), labels)


def risk_bands_ntile(scored: DataFrame, labels=BANDS, most: int = SORTED_AT_ONCE) -> DataFrame:
    """Three equal-count bands by score, then customer_id; the first bands
    take the remainder.

    Only the last account of the first two bands is looked up, by counting. Every
    account is then compared with these two, so accounts are neither sorted nor
    numbered, also where all scores are equal. `scored` is read several times.
    """
    s = rounded_scores(scored)
    n = s.count()
    if not n:
        return s.select("customer_id", "risk_score", F.lit(labels[0]).alias("risk_band"))
    last = [(n + 2) // 3 - 1, (n + 2) // 3 + (n + 1) // 3 - 1]
    scores = values_at_ranks(s.select(F.col("risk_score").alias("_v")), {(): n}, {(): set(last)}, most=most)
    within = []
    for rank in last:
        score = F.lit(scores[(), rank])
        below = s.filter(F.col("risk_score") < score).count()
        customer = text_at_rank(s.filter(F.col("risk_score") == score), "customer_id", rank - below, most)
        within.append((F.col("risk_score") < score) | ((F.col("risk_score") == score) & (F.col("customer_id") <= customer)))
    band = F.when(within[0], labels[0]).when(within[1], labels[1]).otherwise(labels[2])
    return s.select("customer_id", "risk_score", band.alias("risk_band"))


def risk_summary(banded: DataFrame, final: DataFrame) -> DataFrame:
    """Per band: accounts, summed final-window MRR and its share, and mean
    score, adoption, NPS and tickets."""
    j = banded.join(final.select("customer_id", "final_mrr", "final_adoption", "final_nps", "final_tickets"),
                    "customer_id", "left")
    agg = j.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("final_mrr"), F.lit(0.0)).alias("total_mrr"),
        F.avg("risk_score").alias("avg_score"), F.avg("final_adoption").alias("avg_adoption"),
        F.avg("final_nps").alias("avg_nps"), F.avg("final_tickets").alias("avg_tickets"))
    return agg.withColumn("share_of_active_mrr", pct("total_mrr", F.sum("total_mrr").over(Window.partitionBy())))


def top_risk_accounts(banded: DataFrame, k: int = 200) -> DataFrame:
    """The k highest scores, ties by customer_id, with their position."""
    top = banded.orderBy(F.col("risk_score").desc(), F.col("customer_id")).limit(k)
    w = Window.orderBy(F.col("risk_score").desc(), F.col("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "risk_score", "risk_band")


WORKLIST_PROFILE = ["customer_id", "plan_tier", "region", "industry", "acquisition_channel", "billing_cycle",
                    "company_size", "signup_date", "tenure_months"]


def risk_worklist(acc: DataFrame, final: DataFrame, scored: DataFrame, banded: DataFrame) -> DataFrame:
    """Active accounts with profile, final-window features, full score and band."""
    prof = acc.filter(~is_churned()).select(*WORKLIST_PROFILE, "discount_pct")
    fw = final.select("customer_id", "final_mrr", "final_adoption", "final_tickets", "final_nps")
    return (prof.join(fw, "customer_id", "left").join(scored, "customer_id", "left")
            .join(banded.select("customer_id", "risk_band"), "customer_id", "left")
            .select(*WORKLIST_PROFILE, "final_mrr", "final_adoption", "final_tickets", "final_nps",
                    "discount_pct", "risk_score", "risk_band"))


def score_accounts(acc: DataFrame, final: DataFrame, weights: DataFrame) -> DataFrame:
    """Population, bounds, scaling and weighting in one step."""
    pop = risk_population(acc, final)
    return risk_score(scaled_signals(pop, percentile_bounds(pop)), weights)


# DuckDB statements of the expected results, over the clean-layer CTEs
# (see cleaning.with_clean_layer).
RISK_POPULATION_SQL = """
fw AS (SELECT customer_id, avg(adoption_rate) AS final_adoption, avg(support_tickets)::DOUBLE AS final_tickets,
              avg(nps_score) AS final_nps, avg(mrr)::DOUBLE AS final_mrr
       FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY month_start DESC) AS rn FROM clean_activity)
       WHERE rn <= 3 GROUP BY 1),
pop AS (SELECT a.customer_id, fw.final_adoption, fw.final_tickets, fw.final_nps, fw.final_mrr,
               a.tenure_months::DOUBLE AS tenure_months, a.discount_pct
        FROM clean_accounts a LEFT JOIN fw USING (customer_id) WHERE a.status IS DISTINCT FROM 'Churned'),
long AS (UNPIVOT pop ON final_adoption, final_tickets, final_nps, final_mrr, tenure_months, discount_pct
         INTO NAME signal VALUE v),
bounds AS (SELECT signal, count(v) AS n, quantile_cont(v, 0.05) AS lo, quantile_cont(v, 0.95) AS hi FROM long GROUP BY 1),
scaled AS (""" + "\n    UNION ALL ".join(
    f"SELECT p.customer_id, '{c}' AS signal, CASE WHEN p.{c} IS NULL OR b.lo IS NULL OR b.hi = b.lo THEN 0.5 "
    f"ELSE (least(greatest(p.{c}, b.lo), b.hi) - b.lo) / (b.hi - b.lo) END AS s "
    f"FROM pop p, bounds b WHERE b.signal = '{c}'" for c in SIGNALS) + """),
scores AS (SELECT s.customer_id, sum(w.weight * s.s) AS risk_score FROM scaled s JOIN risk_weights w USING (signal) GROUP BY 1)
"""

RISK_PERCENTILE_BOUNDS_SQL = "WITH " + RISK_POPULATION_SQL + "SELECT signal, n, lo, hi FROM bounds"

RISK_SCORE_SQL = "WITH " + RISK_POPULATION_SQL + "SELECT customer_id, risk_score FROM scores"

RISK_BANDS_QUANTILE_SQL = "WITH " + RISK_POPULATION_SQL + """,
r AS (SELECT customer_id, round(risk_score, 9) AS risk_score FROM scores),
q AS (SELECT quantile_cont(risk_score, 1.0 / 3) AS q1, quantile_cont(risk_score, 2.0 / 3) AS q2 FROM r)
SELECT customer_id, risk_score, CASE WHEN risk_score <= q1 THEN 'Low risk' WHEN risk_score <= q2 THEN 'Medium risk'
                                     ELSE 'High risk' END AS risk_band
FROM r, q
"""

RISK_BANDS_NTILE_SQL = "WITH " + RISK_POPULATION_SQL + """,
r AS (SELECT customer_id, round(risk_score, 9) AS risk_score FROM scores)
SELECT customer_id, risk_score, CASE ntile(3) OVER (ORDER BY risk_score, customer_id) WHEN 1 THEN 'Low risk'
                                     WHEN 2 THEN 'Medium risk' ELSE 'High risk' END AS risk_band
FROM r
"""

RISK_SCALED_SIGNALS_SQL = "WITH " + RISK_POPULATION_SQL + """
SELECT customer_id, """ + ", ".join(f"max(s) FILTER (WHERE signal = '{c}') AS scaled_{c}" for c in SIGNALS) + """
FROM scaled GROUP BY customer_id
"""

_BANDED_SQL = RISK_BANDS_QUANTILE_SQL.replace(
    "SELECT customer_id, risk_score, CASE WHEN risk_score <= q1",
    ", banded AS (SELECT customer_id, risk_score, CASE WHEN risk_score <= q1", 1).replace(
    "FROM r, q\n", "FROM r, q)\n", 1)

RISK_SUMMARY_SQL = _BANDED_SQL + """
, g AS (SELECT b.risk_band, count(*) AS customers, coalesce(sum(p.final_mrr), 0) AS total_mrr, avg(b.risk_score) AS avg_score,
              avg(p.final_adoption) AS avg_adoption, avg(p.final_nps) AS avg_nps, avg(p.final_tickets) AS avg_tickets
       FROM banded b JOIN pop p USING (customer_id) GROUP BY 1)
SELECT *, 100.0 * total_mrr / sum(total_mrr) OVER () AS share_of_active_mrr FROM g
"""

TOP_RISK_ACCOUNTS_SQL = _BANDED_SQL + """
SELECT (row_number() OVER (ORDER BY risk_score DESC, customer_id))::INTEGER AS rank, customer_id, risk_score, risk_band
FROM banded ORDER BY risk_score DESC, customer_id LIMIT 200
"""

RECONCILE_TABLES_SQL = "WITH " + RISK_POPULATION_SQL + """,
r AS (SELECT customer_id, round(risk_score, 9) AS risk_score FROM scores),
q AS (SELECT quantile_cont(risk_score, 1.0 / 3) AS q1, quantile_cont(risk_score, 2.0 / 3) AS q2 FROM r),
a AS (SELECT customer_id, risk_score, CASE WHEN risk_score <= q1 THEN 'Low risk' WHEN risk_score <= q2 THEN 'Medium risk'
                                           ELSE 'High risk' END AS band FROM r, q),
b AS (SELECT customer_id, risk_score, CASE ntile(3) OVER (ORDER BY risk_score, customer_id) WHEN 1 THEN 'Low risk'
                                           WHEN 2 THEN 'Medium risk' ELSE 'High risk' END AS band FROM r)
SELECT (SELECT count(*) FROM a) AS left_rows, (SELECT count(*) FROM b) AS right_rows,
       count(*) FILTER (WHERE a.customer_id IS NOT NULL AND b.customer_id IS NOT NULL) AS matched_keys,
       count(*) FILTER (WHERE b.customer_id IS NULL) AS left_only, count(*) FILTER (WHERE a.customer_id IS NULL) AS right_only,
       count(*) FILTER (WHERE a.customer_id IS NOT NULL AND b.customer_id IS NOT NULL AND a.band IS DISTINCT FROM b.band)
         AS band_mismatches,
       coalesce(max(abs(a.risk_score - b.risk_score)), 0.0)::DOUBLE AS max_score_gap
FROM a FULL JOIN b USING (customer_id)
"""

BAND_ORDER_CHECK_SQL = RISK_SUMMARY_SQL.replace(
    "SELECT *, 100.0 * total_mrr / sum(total_mrr) OVER () AS share_of_active_mrr FROM g",
    """SELECT *, adoption_ok AND nps_ok AND mrr_ok AS passed FROM (
  SELECT coalesce(max(avg_adoption) FILTER (WHERE risk_band = 'High risk')
                  < max(avg_adoption) FILTER (WHERE risk_band = 'Low risk'), false) AS adoption_ok,
         coalesce(max(avg_nps) FILTER (WHERE risk_band = 'High risk')
                  < max(avg_nps) FILTER (WHERE risk_band = 'Low risk'), false) AS nps_ok,
         coalesce(max(total_mrr) FILTER (WHERE risk_band = 'High risk')
                  > max(total_mrr) FILTER (WHERE risk_band = 'Low risk'), false) AS mrr_ok
  FROM g)""")
