"""Revenue and account trend by month and year, growth and new business.

Activity is reduced to one row per month first; the windows without a
partition below only ever run over those month rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import mean, pct
from churnscope.operators.features import is_churned

SUM_MONEY = "decimal(28,2)"


def _month_counts(acc: DataFrame, group_cols=()):
    """Signups and cancellations per month (and group) in one pass over the
    accounts: each account contributes a signup event and, if churned with a
    date, a cancellation event."""
    events = F.array(
        F.struct(F.trunc("signup_date", "month").alias("month_start"), F.lit(1).alias("n"), F.lit(0).alias("c")),
        F.struct(F.when(is_churned(), F.trunc("churn_date", "month")).alias("month_start"),
                 F.lit(0).alias("n"), F.lit(1).alias("c")))
    rows = acc.select(*group_cols, F.inline(events)).filter(F.col("month_start").isNotNull())
    return rows.groupBy("month_start", *group_cols).agg(
        F.sum("n").cast("bigint").alias("new_customers"), F.sum("c").cast("bigint").alias("churned_this_month"))


def monthly_trend(acc: DataFrame, act: DataFrame) -> DataFrame:
    """Per clean activity month: MRR, distinct active accounts (clean activity
    has one row per account and month, so a row count is a distinct count),
    signups,
    cancellations and net new accounts; absent counts are 0."""
    months = act.groupBy("month_start").agg(
        F.coalesce(F.sum("mrr"), F.lit(0)).cast(SUM_MONEY).alias("mrr"),
        F.count(F.lit(1)).alias("active_customers"))
    out = months.join(_month_counts(acc), "month_start", "left")
    return out.select(
        "month_start", "mrr", "active_customers",
        F.coalesce("new_customers", F.lit(0)).alias("new_customers"),
        F.coalesce("churned_this_month", F.lit(0)).alias("churned_this_month"),
    ).withColumn("net_new_customers", F.col("new_customers") - F.col("churned_this_month"))


def monthly_trend_by_region(acc: DataFrame, act: DataFrame) -> DataFrame:
    """The monthly trend per account region; orphan activity and accounts
    without a region form the NULL region. Activity, signups and
    cancellations are aggregated to (month, region) rows first and then
    combined with one union and one small aggregation."""
    regions = acc.select("customer_id", "region")
    zero = F.lit(0).cast("bigint")
    activity = act.join(regions, "customer_id", "left").groupBy("month_start", "region").agg(
        F.coalesce(F.sum("mrr"), F.lit(0)).cast(SUM_MONEY).alias("mrr"),
        F.count(F.lit(1)).alias("active_customers")).withColumns(
        {"new_customers": zero, "churned_this_month": zero})
    counts = _month_counts(acc, ["region"]).withColumns(
        {"mrr": F.lit(None).cast(SUM_MONEY), "active_customers": zero})
    cols = ["month_start", "region", "mrr", "active_customers", "new_customers", "churned_this_month"]
    stacked = activity.select(*cols).unionByName(counts.select(*cols))
    months = act.select("month_start").distinct()
    out = stacked.join(months, "month_start", "left_semi").groupBy("month_start", "region").agg(
        F.coalesce(F.sum("mrr"), F.lit(0)).cast(SUM_MONEY).alias("mrr"),
        F.sum("active_customers").alias("active_customers"),
        F.sum("new_customers").alias("new_customers"),
        F.sum("churned_this_month").alias("churned_this_month"))
    return out.withColumn("net_new_customers", F.col("new_customers") - F.col("churned_this_month"))


def mom_growth(trend: DataFrame) -> DataFrame:
    """Month-over-month MRR growth in percent; NULL for the first month or
    after a month of zero MRR."""
    w = Window.orderBy("month_start")
    prev = F.lag("mrr").over(w)
    return trend.select("month_start", "mrr", prev.alias("previous_mrr")).withColumn(
        "mom_growth_pct",
        F.lit(100.0) * (F.try_divide(F.col("mrr").cast("double"),
                                     F.col("previous_mrr").cast("double")) - 1))


def _peak(value, month):
    """Highest value and its month, earliest month on ties."""
    order = F.struct(F.col(value), -F.unix_date(F.col(month)))
    return F.max(F.col(value)), F.max_by(F.col(month), order)


def peak_analysis(trend: DataFrame) -> DataFrame:
    """MRR and active-account peaks, the latest month against each, months
    since each peak, the annualised revenue gap and whether the latest
    month is the MRR peak."""
    peak_mrr, peak_mrr_month = _peak("mrr", "month_start")
    peak_act, peak_act_month = _peak("active_customers", "month_start")
    peaks = trend.agg(
        peak_mrr.alias("peak_mrr"), peak_mrr_month.alias("peak_mrr_month"),
        F.max_by("mrr", "month_start").alias("latest_mrr"),
        peak_act.alias("peak_active"), peak_act_month.alias("peak_active_month"),
        F.max_by("active_customers", "month_start").alias("latest_active"),
        F.max("month_start").alias("_last"),
    )
    since = trend.crossJoin(F.broadcast(peaks.select("peak_mrr_month", "peak_active_month"))).agg(
        F.count_if(F.col("month_start") > F.col("peak_mrr_month")).cast("int").alias("months_since_mrr_peak"),
        F.count_if(F.col("month_start") > F.col("peak_active_month")).cast("int").alias("months_since_active_peak"),
    )
    out = peaks.crossJoin(since)
    return out.select(
        "peak_mrr", "peak_mrr_month", "latest_mrr",
        (F.lit(100.0) * (F.try_divide(F.col("latest_mrr").cast("double"),
                                      F.col("peak_mrr").cast("double")) - 1)).alias("latest_vs_peak_mrr_pct"),
        "months_since_mrr_peak",
        ((F.col("peak_mrr") - F.col("latest_mrr")) * 12).cast("decimal(31,2)").alias("mrr_gap_annualised"),
        "peak_active", "peak_active_month", "latest_active",
        (F.lit(100.0) * (F.try_divide(F.col("latest_active").cast("double"),
                                      F.col("peak_active").cast("double")) - 1)).alias("latest_vs_peak_active_pct"),
        "months_since_active_peak",
        (F.col("_last") == F.col("peak_mrr_month")).alias("at_peak"),
    )


def growth_regime(trend: DataFrame, n: int = 6, threshold: float = 2.0) -> DataFrame:
    """Early (trend rows 2 to n+1) against late (last n rows) mean monthly
    growth, labelled 'declining' when the latest MRR is at least `threshold`
    percent below its peak, else 'stalled'."""
    g = mom_growth(trend)
    w_up = Window.orderBy("month_start")
    w_down = Window.orderBy(F.col("month_start").desc())
    g = g.withColumn("_up", F.row_number().over(w_up)).withColumn("_down", F.row_number().over(w_down))
    rates = g.agg(
        F.avg(F.when(F.col("_up").between(2, n + 1), F.col("mom_growth_pct"))).alias("early_growth_pct"),
        F.avg(F.when(F.col("_down") <= n, F.col("mom_growth_pct"))).alias("late_growth_pct"),
    )
    peak = peak_analysis(trend).select("latest_vs_peak_mrr_pct", "at_peak")
    return rates.crossJoin(peak).select(
        "early_growth_pct", "late_growth_pct", "latest_vs_peak_mrr_pct",
        F.when(F.col("latest_vs_peak_mrr_pct") <= -threshold, "declining").otherwise("stalled").alias("regime"),
        "at_peak",
    )


def trailing_net_adds(trend: DataFrame, n: int = 6) -> DataFrame:
    """Accounts added, lost and net over the last n trend months."""
    w = Window.orderBy(F.col("month_start").desc())
    last = trend.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return last.agg(
        F.count(F.lit(1)).cast("int").alias("months_covered"),
        F.coalesce(F.sum("new_customers"), F.lit(0)).cast("bigint").alias("added"),
        F.coalesce(F.sum("churned_this_month"), F.lit(0)).cast("bigint").alias("lost"),
    ).withColumn("net", F.col("added") - F.col("lost"))


def yearly_growth_vs_churn(acc: DataFrame) -> DataFrame:
    """By calendar year: accounts and signup MRR won against accounts and
    signup MRR lost, and both nets (one pass over the accounts)."""
    mrr = F.col("mrr_at_signup")
    events = F.array(
        F.struct(F.year("signup_date").alias("year"), F.lit(1).alias("won"), mrr.alias("won_mrr"),
                 F.lit(0).alias("lost"), F.lit(None).cast("decimal(18,2)").alias("lost_mrr")),
        F.struct(F.when(is_churned(), F.year("churn_date")).alias("year"), F.lit(0).alias("won"),
                 F.lit(None).cast("decimal(18,2)").alias("won_mrr"), F.lit(1).alias("lost"), mrr.alias("lost_mrr")))
    rows = acc.select(F.inline(events)).filter(F.col("year").isNotNull())
    zero = F.lit(0).cast(SUM_MONEY)
    out = rows.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.sum("won").cast("bigint").alias("new_customers"),
        F.coalesce(F.sum("won_mrr").cast(SUM_MONEY), zero).alias("mrr_added"),
        F.sum("lost").cast("bigint").alias("churned"),
        F.coalesce(F.sum("lost_mrr").cast(SUM_MONEY), zero).alias("mrr_lost"))
    return out.withColumns({
        "net_new_customers": F.col("new_customers") - F.col("churned"),
        "net_mrr_change": (F.col("mrr_added") - F.col("mrr_lost")).cast("decimal(29,2)"),
    })


def _business_measures(entry_plan):
    return [
        F.count(F.lit(1)).alias("accounts"),
        mean("mrr_at_signup").alias("avg_signup_mrr"),
        F.avg("seats").cast("double").alias("avg_seats"),
        pct(F.count_if(F.col("plan_tier") == entry_plan), F.count(F.lit(1))).alias("starter_share_pct"),
    ]


def new_business_quality(acc: DataFrame, entry_plan: str = "Starter") -> DataFrame:
    """Per signup cohort: accounts won, mean signup MRR, mean seats and the
    share entering on the entry plan."""
    return (acc.filter(F.col("signup_date").isNotNull())
            .groupBy(F.trunc("signup_date", "month").alias("signup_cohort"))
            .agg(*_business_measures(entry_plan)))


def period_comparison(acc: DataFrame, months: int = 12, entry_plan: str = "Starter") -> DataFrame:
    """New-business measures for the first and the last `months` signup
    months, with the percent change from early to late."""
    cohort = F.trunc("signup_date", "month")
    bounds = acc.agg(F.min(cohort).alias("_first"), F.max(cohort).alias("_last"))
    # One-row bounds, broadcast to every task.
    tagged = acc.crossJoin(F.broadcast(bounds)).withColumn("_cohort", cohort)
    early = F.col("_cohort") < F.add_months("_first", months)
    late = F.col("_cohort") > F.add_months("_last", -months)
    measures = []
    for label, cond in (("early", early), ("late", late)):
        measures += [
            F.count_if(cond).cast("double").alias(f"accounts_{label}"),
            mean(F.when(cond, F.col("mrr_at_signup"))).alias(f"avg_signup_mrr_{label}"),
            F.avg(F.when(cond, F.col("seats"))).cast("double").alias(f"avg_seats_{label}"),
            pct(F.count_if(cond & (F.col("plan_tier") == entry_plan)), F.count_if(cond)).alias(f"starter_share_pct_{label}"),
        ]
    wide = tagged.agg(*measures)
    names = ["accounts", "avg_signup_mrr", "avg_seats", "starter_share_pct"]
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_early").alias("early_value"),
                              F.col(f"{m}_late").alias("late_value")) for m in names])
    long = wide.select(F.inline(rows))
    change = F.lit(100.0) * (F.try_divide(F.col("late_value"), F.when(F.col("early_value") != 0, F.col("early_value"))) - 1)
    return long.withColumn("change_pct", change)


def movements(act: DataFrame, value: str = "mrr", label: str = "mrr", out_type: str = SUM_MONEY) -> DataFrame:
    """Monthly bridge of a per-account measure: starting, new, expansion,
    contraction, churned and ending totals, NULL taken as 0. Each activity
    row is paired with the same account's row of the next calendar month by
    one aggregation over one reading, so no self-join is needed."""
    in_type = act.schema[value].dataType.simpleString()
    v0 = F.coalesce(F.col(value), F.lit(0).cast(in_type))
    none = F.lit(None).cast(in_type)
    own = F.struct("month_start", v0.alias("cur"), none.alias("prev"))
    following = F.struct(F.add_months("month_start", 1).alias("month_start"), none.alias("cur"), v0.alias("prev"))
    pairs = act.select("customer_id", F.inline(F.array(own, following))).groupBy("customer_id", "month_start").agg(
        F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    cur, prev = F.col("cur"), F.col("prev")
    both = cur.isNotNull() & prev.isNotNull()
    diff = cur - prev
    zero = F.lit(0).cast(out_type)

    def total(e):
        return F.coalesce(F.sum(e), zero).cast(out_type)

    return pairs.groupBy("month_start").agg(
        total(prev).alias(f"starting_{label}"),
        total(F.when(prev.isNull(), cur)).alias(f"new_{label}"),
        total(F.when(both & (diff > 0), diff)).alias(f"expansion_{label}"),
        total(F.when(both & (diff < 0), diff)).alias(f"contraction_{label}"),
        total(F.when(cur.isNull(), -prev)).alias(f"churned_{label}"),
        total(cur).alias(f"ending_{label}"),
        F.count(cur).alias("_rows"),
    ).filter("_rows > 0").drop("_rows")  # the month after the last one has no activity of its own


def mrr_movements(act: DataFrame) -> DataFrame:
    """Monthly MRR bridge: starting, new, expansion, contraction, churned and
    ending MRR. Law: starting + new + expansion + contraction + churned = ending."""
    return movements(act, "mrr", "mrr", SUM_MONEY)


def seat_movements(act: DataFrame) -> DataFrame:
    """Monthly seat bridge: seats held at the start, seats of new accounts,
    seats added and removed by continuing accounts, seats of accounts that
    left, and seats at the end."""
    return movements(act, "seats", "seats", "bigint")

# DuckDB statements of the expected results, over the clean-layer CTEs
# (see cleaning.with_clean_layer).
MONTHLY_TREND_SQL = """
WITH m AS (SELECT month_start, coalesce(sum(mrr), 0) AS mrr, count(DISTINCT customer_id) AS active_customers
           FROM clean_activity GROUP BY 1),
n AS (SELECT date_trunc('month', signup_date)::DATE AS month_start, count(*) AS c FROM clean_accounts
      WHERE signup_date IS NOT NULL GROUP BY 1),
c AS (SELECT date_trunc('month', churn_date)::DATE AS month_start, count(*) AS c FROM clean_accounts
      WHERE status = 'Churned' AND churn_date IS NOT NULL GROUP BY 1)
SELECT m.month_start, m.mrr, m.active_customers, coalesce(n.c, 0) AS new_customers,
       coalesce(c.c, 0) AS churned_this_month, coalesce(n.c, 0) - coalesce(c.c, 0) AS net_new_customers
FROM m LEFT JOIN n USING (month_start) LEFT JOIN c USING (month_start)
"""

MONTHLY_TREND_BY_REGION_SQL = """
WITH a AS (SELECT t.month_start, r.region, coalesce(sum(t.mrr), 0) AS mrr, count(DISTINCT t.customer_id) AS act
           FROM clean_activity t LEFT JOIN clean_accounts r USING (customer_id) GROUP BY 1, 2),
n AS (SELECT date_trunc('month', signup_date)::DATE AS month_start, region, count(*) AS c FROM clean_accounts
      WHERE signup_date IS NOT NULL GROUP BY 1, 2),
c AS (SELECT date_trunc('month', churn_date)::DATE AS month_start, region, count(*) AS c FROM clean_accounts
      WHERE status = 'Churned' AND churn_date IS NOT NULL GROUP BY 1, 2),
k AS (SELECT month_start, region FROM a UNION SELECT month_start, region FROM n UNION SELECT month_start, region FROM c)
SELECT k.month_start, k.region, coalesce(a.mrr, 0) AS mrr, coalesce(a.act, 0) AS active_customers,
       coalesce(n.c, 0) AS new_customers, coalesce(c.c, 0) AS churned_this_month,
       coalesce(n.c, 0) - coalesce(c.c, 0) AS net_new_customers
FROM k LEFT JOIN a ON a.month_start = k.month_start AND a.region IS NOT DISTINCT FROM k.region
LEFT JOIN n ON n.month_start = k.month_start AND n.region IS NOT DISTINCT FROM k.region
LEFT JOIN c ON c.month_start = k.month_start AND c.region IS NOT DISTINCT FROM k.region
WHERE k.month_start IN (SELECT month_start FROM clean_activity)
"""

MOM_GROWTH_SQL = """
WITH t AS (SELECT month_start, coalesce(sum(mrr), 0) AS mrr FROM clean_activity GROUP BY 1)
SELECT month_start, mrr, lag(mrr) OVER (ORDER BY month_start) AS previous_mrr,
       100.0 * (mrr::DOUBLE / nullif(lag(mrr) OVER (ORDER BY month_start), 0)::DOUBLE - 1) AS mom_growth_pct
FROM t
"""

YEARLY_GROWTH_VS_CHURN_SQL = """
WITH w AS (SELECT year(signup_date) AS year, count(*) AS n, sum(mrr_at_signup) AS m FROM clean_accounts
           WHERE signup_date IS NOT NULL GROUP BY 1),
l AS (SELECT year(churn_date) AS year, count(*) AS n, sum(mrr_at_signup) AS m FROM clean_accounts
      WHERE status = 'Churned' AND churn_date IS NOT NULL GROUP BY 1)
SELECT coalesce(w.year, l.year)::INTEGER AS year, coalesce(w.n, 0) AS new_customers, coalesce(w.m, 0) AS mrr_added,
       coalesce(l.n, 0) AS churned, coalesce(l.m, 0) AS mrr_lost, coalesce(w.n, 0) - coalesce(l.n, 0) AS net_new_customers,
       coalesce(w.m, 0) - coalesce(l.m, 0) AS net_mrr_change
FROM w FULL JOIN l ON w.year = l.year
"""

NEW_BUSINESS_QUALITY_SQL = """
SELECT date_trunc('month', signup_date)::DATE AS signup_cohort, count(*) AS accounts,
       avg(mrr_at_signup)::DOUBLE AS avg_signup_mrr, avg(seats)::DOUBLE AS avg_seats,
       100.0 * count(*) FILTER (WHERE plan_tier = 'Starter') / count(*) AS starter_share_pct
FROM clean_accounts WHERE signup_date IS NOT NULL GROUP BY 1
"""

_MOVEMENTS_SQL = """
WITH a AS (SELECT customer_id, month_start, coalesce({col}, 0) AS mrr FROM clean_activity),
months AS (SELECT DISTINCT month_start FROM clean_activity),
cur AS (SELECT m.month_start, a.customer_id, a.mrr FROM months m JOIN a USING (month_start)),
prev AS (SELECT m.month_start, a.customer_id, a.mrr FROM months m JOIN a ON a.month_start = m.month_start - INTERVAL 1 MONTH),
pairs AS (SELECT coalesce(c.month_start, p.month_start) AS month_start, c.mrr AS cur, p.mrr AS prev
          FROM cur c FULL JOIN prev p ON c.month_start = p.month_start AND c.customer_id = p.customer_id)
SELECT month_start, coalesce(sum(prev), 0) AS starting_{lab}, coalesce(sum(cur) FILTER (WHERE prev IS NULL), 0) AS new_{lab},
       coalesce(sum(cur - prev) FILTER (WHERE cur > prev), 0) AS expansion_{lab},
       coalesce(sum(cur - prev) FILTER (WHERE cur < prev), 0) AS contraction_{lab},
       coalesce(-sum(prev) FILTER (WHERE cur IS NULL), 0) AS churned_{lab}, coalesce(sum(cur), 0) AS ending_{lab}
FROM pairs GROUP BY 1
"""

MRR_MOVEMENTS_SQL = _MOVEMENTS_SQL.format(col="mrr", lab="mrr")
SEAT_MOVEMENTS_SQL = _MOVEMENTS_SQL.format(col="seats", lab="seats")

TRAILING_NET_ADDS_SQL = """
WITH m AS (SELECT month_start FROM clean_activity GROUP BY 1),
n AS (SELECT date_trunc('month', signup_date)::DATE AS month_start, count(*) AS c FROM clean_accounts
      WHERE signup_date IS NOT NULL GROUP BY 1),
c AS (SELECT date_trunc('month', churn_date)::DATE AS month_start, count(*) AS c FROM clean_accounts
      WHERE status = 'Churned' AND churn_date IS NOT NULL GROUP BY 1),
t AS (SELECT m.month_start, coalesce(n.c, 0) AS a, coalesce(c.c, 0) AS l
      FROM m LEFT JOIN n USING (month_start) LEFT JOIN c USING (month_start) ORDER BY m.month_start DESC LIMIT 6)
SELECT count(*)::INTEGER AS months_covered, sum(a)::BIGINT AS added, sum(l)::BIGINT AS lost, (sum(a) - sum(l))::BIGINT AS net
FROM t
"""

_TREND_CTE = """
tr AS (SELECT month_start, coalesce(sum(mrr), 0) AS mrr, count(*) AS active FROM clean_activity GROUP BY 1)
"""

PEAK_ANALYSIS_SQL = "WITH " + _TREND_CTE + """,
pm AS (SELECT month_start, mrr FROM tr ORDER BY mrr DESC, month_start LIMIT 1),
pa AS (SELECT month_start, active FROM tr ORDER BY active DESC, month_start LIMIT 1),
l AS (SELECT month_start, mrr, active FROM tr ORDER BY month_start DESC LIMIT 1)
SELECT pm.mrr AS peak_mrr, pm.month_start AS peak_mrr_month, l.mrr AS latest_mrr,
       100.0 * (l.mrr::DOUBLE / pm.mrr::DOUBLE - 1) AS latest_vs_peak_mrr_pct,
       (SELECT count(*) FROM tr WHERE month_start > pm.month_start)::INTEGER AS months_since_mrr_peak,
       12 * (pm.mrr - l.mrr) AS mrr_gap_annualised,
       pa.active AS peak_active, pa.month_start AS peak_active_month, l.active AS latest_active,
       100.0 * (l.active::DOUBLE / pa.active - 1) AS latest_vs_peak_active_pct,
       (SELECT count(*) FROM tr WHERE month_start > pa.month_start)::INTEGER AS months_since_active_peak,
       l.month_start = pm.month_start AS at_peak
FROM pm, pa, l
"""

GROWTH_REGIME_SQL = "WITH " + _TREND_CTE + """,
g AS (SELECT month_start, mrr, 100.0 * (mrr::DOUBLE / nullif(lag(mrr) OVER (ORDER BY month_start), 0)::DOUBLE - 1) AS gr,
             row_number() OVER (ORDER BY month_start) AS up, row_number() OVER (ORDER BY month_start DESC) AS down FROM tr),
pm AS (SELECT month_start, mrr FROM tr ORDER BY mrr DESC, month_start LIMIT 1),
l AS (SELECT month_start, mrr FROM tr ORDER BY month_start DESC LIMIT 1),
v AS (SELECT 100.0 * (l.mrr::DOUBLE / pm.mrr::DOUBLE - 1) AS vs, l.month_start = pm.month_start AS at_peak FROM pm, l)
SELECT (SELECT avg(gr) FROM g WHERE up BETWEEN 2 AND 7) AS early_growth_pct,
       (SELECT avg(gr) FROM g WHERE down <= 6) AS late_growth_pct, v.vs AS latest_vs_peak_mrr_pct,
       CASE WHEN v.vs <= -2 THEN 'declining' ELSE 'stalled' END AS regime, v.at_peak
FROM v
"""

PERIOD_COMPARISON_SQL = """
WITH b AS (SELECT min(date_trunc('month', signup_date))::DATE AS f, max(date_trunc('month', signup_date))::DATE AS l
           FROM clean_accounts),
t AS (SELECT a.*, date_trunc('month', a.signup_date)::DATE < (b.f + INTERVAL 12 MONTH) AS early,
             date_trunc('month', a.signup_date)::DATE > (b.l - INTERVAL 12 MONTH) AS late
      FROM clean_accounts a, b),
m AS (SELECT count(*) FILTER (WHERE early)::DOUBLE AS ae, count(*) FILTER (WHERE late)::DOUBLE AS al,
             avg(mrr_at_signup) FILTER (WHERE early)::DOUBLE AS me, avg(mrr_at_signup) FILTER (WHERE late)::DOUBLE AS ml,
             avg(seats) FILTER (WHERE early)::DOUBLE AS se, avg(seats) FILTER (WHERE late)::DOUBLE AS sl,
             100.0 * count(*) FILTER (WHERE early AND plan_tier = 'Starter') / nullif(count(*) FILTER (WHERE early), 0) AS pe,
             100.0 * count(*) FILTER (WHERE late AND plan_tier = 'Starter') / nullif(count(*) FILTER (WHERE late), 0) AS pl
      FROM t),
long AS (SELECT 'accounts' AS measure, ae AS early_value, al AS late_value FROM m
         UNION ALL SELECT 'avg_signup_mrr', me, ml FROM m UNION ALL SELECT 'avg_seats', se, sl FROM m
         UNION ALL SELECT 'starter_share_pct', pe, pl FROM m)
SELECT measure, early_value, late_value, 100.0 * (late_value / nullif(early_value, 0) - 1) AS change_pct FROM long
"""
