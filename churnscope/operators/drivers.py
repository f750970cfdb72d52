"""What lies behind a change: price or seats, customer mix or value, and how
accounts behaved before they left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import ratio
from churnscope.operators.features import is_churned

SUM_MONEY = "decimal(28,2)"


def seat_price_attribution(act: DataFrame) -> DataFrame:
    """Per month: MRR expansion and contraction of continuing accounts, each split into
    what changed seats explain at the old price per seat, what the changed price
    explains, and what can't be split because seats are missing or below 1."""
    by_account = Window.partitionBy("customer_id").orderBy("month_start")
    mrr = F.coalesce("mrr", F.lit(0).cast("decimal(18,2)"))
    rows = act.select("customer_id", "month_start", mrr.alias("mrr"), "seats")
    rows = rows.withColumn("before", F.lag(F.struct("month_start", "mrr", "seats")).over(by_account))
    continued = F.col("before.month_start") == F.add_months("month_start", -1)
    change = F.when(continued, F.col("mrr") - F.col("before.mrr"))
    known = (F.col("seats") >= 1) & (F.col("before.seats") >= 1)
    by_seats = F.when(known, (F.col("seats") - F.col("before.seats")) * F.col("before.mrr").cast("double") / F.col("before.seats"))
    parts = rows.select("month_start", change.alias("change"), by_seats.alias("seats"))
    whole = F.col("change").cast("double")

    def sums(name, moved):
        def total(value):
            return F.coalesce(F.sum(F.when(moved, value)), F.lit(0))
        return [total(F.col("change")).cast(SUM_MONEY).alias(f"{name}_mrr"),
                total(F.col("seats")).cast("double").alias(f"{name}_seats"),
                total(whole - F.col("seats")).cast("double").alias(f"{name}_price"),
                total(F.when(F.col("seats").isNull(), whole)).cast("double").alias(f"{name}_unattributed")]

    return parts.groupBy("month_start").agg(*sums("expansion", F.col("change") > 0), *sums("contraction", F.col("change") < 0))


DRIVER_DIMENSIONS = ("plan_tier", "company_size", "acquisition_channel", "region")


def new_business_value_drivers(acc: DataFrame, months: int = 12, dims=DRIVER_DIMENSIONS) -> DataFrame:
    """Why mean signup MRR changed between the first and the last `months` signup months.

    Per segment, `mix_effect` is what its changed share of new accounts explains and
    `value_effect` what its changed mean explains. Within a dimension both add up to
    the whole change. A segment without accounts in one period takes the other's mean.
    """
    cohort = F.trunc("signup_date", "month")
    bounds = acc.agg(F.min(cohort).alias("_first"), F.max(cohort).alias("_last"))
    early, late = cohort < F.add_months("_first", months), cohort > F.add_months("_last", -months)
    # `bounds` is a single row.
    won = acc.filter(F.col("mrr_at_signup").isNotNull()).crossJoin(F.broadcast(bounds)).select(
        early.alias("early"), late.alias("late"), "mrr_at_signup",
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in dims])))
    segments = won.filter("early OR late").groupBy("dimension", "segment").agg(*[
        c for p in ("early", "late") for c in (F.count_if(p).alias(f"{p}_accounts"), F.sum(F.when(F.col(p), F.col("mrr_at_signup"))).alias(f"{p}_mrr"))])
    # A dimension has a few segments.
    whole = Window.partitionBy("dimension")
    for p in ("early", "late"):
        accounts = F.sum(f"{p}_accounts").over(whole)
        segments = segments.withColumns({
            f"{p}_mean": ratio(f"{p}_mrr", f"{p}_accounts"), f"{p}_share": ratio(F.col(f"{p}_accounts"), accounts),
            f"{p}_overall": ratio(F.sum(f"{p}_mrr").over(whole), accounts)})
    before, after = F.coalesce("early_mean", "late_mean"), F.coalesce("late_mean", "early_mean")
    usual = (F.col("early_overall") + F.col("late_overall")) / 2
    return segments.select(
        "dimension", "segment", "early_accounts", "late_accounts", "early_mean", "late_mean",
        ((F.col("late_share") - F.col("early_share")) * ((before + after) / 2 - usual)).alias("mix_effect"),
        ((after - before) * (F.col("early_share") + F.col("late_share")) / 2).alias("value_effect"))


LEAD_UP_SIGNALS = ("adoption_rate", "support_tickets", "nps_score")


def churn_lead_up(acc: DataFrame, act: DataFrame, months: int = 12, signals=LEAD_UP_SIGNALS) -> DataFrame:
    """Mean signals of accounts in their last months before leaving, against accounts
    that stayed, of the same plan and tenure in the same calendar month.

    Activity is summed once per month, tenure, plan and months before leaving; leavers
    and stayers are compared on these sums, so no account is joined to another.
    """
    alike = ["month_start", "tenure_month", "plan_tier"]
    last = F.max("month_start").over(Window.partitionBy("customer_id"))
    rows = (act.select("customer_id", "month_start", "tenure_month", *signals)
            .join(acc.select("customer_id", "plan_tier", is_churned().alias("left")), "customer_id")
            .withColumn("months_before", F.when(F.col("left"), F.months_between(last, "month_start").cast("int"))))
    sums = (rows.filter(~F.col("left") | (F.col("months_before") < months)).dropna(subset=alike).groupBy(*alike, "months_before")
            .agg(*[c for s in signals for c in (F.count(s).alias(f"{s}_n"), F.sum(F.col(s).cast("double")).alias(f"{s}_sum"))]))
    stayed, same = F.col("months_before").isNull(), Window.partitionBy(*alike)
    sums = sums.withColumns({f"{s}_stayer": F.try_divide(
        F.sum(F.when(stayed, F.col(f"{s}_sum"))).over(same), F.sum(F.when(stayed, F.col(f"{s}_n"))).over(same)) for s in signals})
    compared = sums.select("months_before", F.inline(F.array(*[F.struct(
        F.lit(s).alias("signal"), F.col(f"{s}_n").alias("n"), F.col(f"{s}_sum").alias("total"), F.col(f"{s}_stayer").alias("stayer"))
        for s in signals])))
    means = compared.filter("months_before IS NOT NULL AND n > 0 AND stayer IS NOT NULL").groupBy("signal", "months_before").agg(
        F.sum("n").alias("leavers"), F.sum("total").alias("total"), F.sum(F.col("n") * F.col("stayer")).alias("stayers"))
    spine = acc.sparkSession.range(months).select(
        F.explode(F.array(*[F.lit(s) for s in signals])).alias("signal"), F.col("id").cast("int").alias("months_before"))
    leaver, stayer = F.col("total") / F.col("leavers"), F.col("stayers") / F.col("leavers")
    return spine.join(means, ["signal", "months_before"], "left").select(
        "signal", "months_before", F.coalesce("leavers", F.lit(0)).cast("bigint").alias("leavers"),
        leaver.alias("leaver_mean"), stayer.alias("stayer_mean"), (leaver - stayer).alias("gap"))


# DuckDB statements of the expected results, over the clean-layer CTEs
# (see cleaning.with_clean_layer).
SEAT_PRICE_ATTRIBUTION_SQL = """
WITH c AS (SELECT n.month_start, coalesce(n.mrr, 0) - coalesce(p.mrr, 0) AS d,
                  CASE WHEN n.seats >= 1 AND p.seats >= 1 THEN (n.seats - p.seats) * coalesce(p.mrr, 0)::DOUBLE / p.seats END AS s
           FROM clean_activity n JOIN clean_activity p
             ON p.customer_id = n.customer_id AND p.month_start = (n.month_start - INTERVAL 1 MONTH)::DATE)
SELECT m.month_start,
       coalesce(sum(d) FILTER (WHERE d > 0), 0) AS expansion_mrr, coalesce(sum(s) FILTER (WHERE d > 0), 0) AS expansion_seats,
       coalesce(sum(d::DOUBLE - s) FILTER (WHERE d > 0), 0) AS expansion_price,
       coalesce(sum(d::DOUBLE) FILTER (WHERE d > 0 AND s IS NULL), 0) AS expansion_unattributed,
       coalesce(sum(d) FILTER (WHERE d < 0), 0) AS contraction_mrr, coalesce(sum(s) FILTER (WHERE d < 0), 0) AS contraction_seats,
       coalesce(sum(d::DOUBLE - s) FILTER (WHERE d < 0), 0) AS contraction_price,
       coalesce(sum(d::DOUBLE) FILTER (WHERE d < 0 AND s IS NULL), 0) AS contraction_unattributed
FROM (SELECT DISTINCT month_start FROM clean_activity) m LEFT JOIN c USING (month_start) GROUP BY 1
"""

NEW_BUSINESS_VALUE_DRIVERS_SQL = """
WITH b AS (SELECT min(date_trunc('month', signup_date))::DATE AS f, max(date_trunc('month', signup_date))::DATE AS l FROM clean_accounts),
t AS (SELECT a.*, mrr_at_signup::DOUBLE AS v, period FROM clean_accounts a, b, (VALUES ('e'), ('l')) p(period)
      WHERE mrr_at_signup IS NOT NULL AND CASE period WHEN 'e' THEN date_trunc('month', signup_date) < b.f + INTERVAL 12 MONTH
            ELSE date_trunc('month', signup_date) > b.l - INTERVAL 12 MONTH END),
o AS (SELECT count(*) FILTER (WHERE period = 'e') AS ne, count(*) FILTER (WHERE period = 'l') AS nl,
             avg(v) FILTER (WHERE period = 'e') AS oe, avg(v) FILTER (WHERE period = 'l') AS ol FROM t),
d AS (SELECT 'plan_tier' AS dimension, plan_tier AS segment, period, v FROM t UNION ALL SELECT 'company_size', company_size, period, v FROM t
      UNION ALL SELECT 'acquisition_channel', acquisition_channel, period, v FROM t UNION ALL SELECT 'region', region, period, v FROM t),
s AS (SELECT dimension, segment, count(*) FILTER (WHERE period = 'e') AS ce, count(*) FILTER (WHERE period = 'l') AS cl,
             avg(v) FILTER (WHERE period = 'e') AS me, avg(v) FILTER (WHERE period = 'l') AS ml FROM d GROUP BY 1, 2)
SELECT dimension, segment, ce AS early_accounts, cl AS late_accounts, me AS early_mean, ml AS late_mean,
       (cl / nullif(nl, 0) - ce / nullif(ne, 0)) * ((coalesce(me, ml) + coalesce(ml, me)) / 2 - (oe + ol) / 2) AS mix_effect,
       (coalesce(ml, me) - coalesce(me, ml)) * (cl / nullif(nl, 0) + ce / nullif(ne, 0)) / 2 AS value_effect
FROM s, o
"""

CHURN_LEAD_UP_SQL = """
WITH r AS (SELECT a.customer_id, month_start, tenure_month, plan_tier, status IS NOT DISTINCT FROM 'Churned' AS gone, signal, v
           FROM (SELECT customer_id, month_start, tenure_month, 'adoption_rate' AS signal, adoption_rate AS v FROM clean_activity
                 UNION ALL SELECT customer_id, month_start, tenure_month, 'support_tickets', support_tickets FROM clean_activity
                 UNION ALL SELECT customer_id, month_start, tenure_month, 'nps_score', nps_score FROM clean_activity) a
           JOIN clean_accounts USING (customer_id)),
st AS (SELECT signal, month_start, tenure_month, plan_tier, avg(v) AS sv FROM r WHERE NOT gone GROUP BY ALL),
la AS (SELECT customer_id, max(month_start) AS last FROM clean_activity GROUP BY 1),
j AS (SELECT signal, date_diff('month', month_start, last) AS k, v, sv FROM r JOIN la USING (customer_id)
      JOIN st USING (signal, month_start, tenure_month, plan_tier) WHERE gone AND v IS NOT NULL AND sv IS NOT NULL)
SELECT g.signal, g.k::INTEGER AS months_before, count(v) AS leavers, avg(v) AS leaver_mean, avg(sv) AS stayer_mean, avg(v) - avg(sv) AS gap
FROM (SELECT s.signal, m.k FROM (VALUES ('adoption_rate'), ('support_tickets'), ('nps_score')) s(signal), range(12) m(k)) g
LEFT JOIN j ON j.signal = g.signal AND j.k = g.k GROUP BY 1, 2
"""
