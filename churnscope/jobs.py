"""Runnable jobs: each takes a Spark session and the folder holding the input
tables, and returns its result as a DataFrame.

Every job starts from the raw exports (accounts_raw, activity_raw) and the
small lookup tables (label_aliases, risk_weights, kpi_reports), so its
work grows with the exports. Jobs that write tables put them under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import (
    approx, audit, cohorts, drivers, features, forecast, hazards, history, integrity, kpis, outreach, reconcile, repair, restatements, revenue,
    risk, segments, survival, trend,
)
from churnscope.plans.layers import Layers
from churnscope.sources import materialize

COHORT_HORIZON = 35
COHORT_MONTHS = (1, 3, 6, 12, 18)
#: Activity columns behind the risk signals and the lists made from them.
RISK_MEASURES = ("mrr", "adoption_rate", "support_tickets", "nps_score", "seats")


def _layers(spark: SparkSession, data_dir: str) -> Layers:
    return Layers.from_dir(spark, data_dir)


def _latest_month(lay: Layers):
    """The latest month of activity as a date, None without activity. As a literal it
    keeps other months out of the deduplication."""
    return lay.latest_month.first()["latest_month"]


# Audit of the raw exports

def duplicate_profile(spark, data_dir):
    """Surplus identical rows and surplus rows per key in each raw export."""
    raw = _layers(spark, data_dir).raw
    return audit.duplicate_profile(raw.accounts, raw.activity)


def label_profile(spark, data_dir):
    """Distinct raw spellings per account label column, first eight sorted."""
    return audit.label_profile(_layers(spark, data_dir).raw.accounts)


def noncanonical_labels(spark, data_dir):
    """Raw labels not in canonical form, and those written as an alias."""
    raw = _layers(spark, data_dir).raw
    return audit.noncanonical_labels(raw.accounts, raw.aliases)


def nonnumeric_profile(spark, data_dir):
    """Missing, non-numeric and dollar-prefixed values per numeric raw column."""
    raw = _layers(spark, data_dir).raw
    return audit.nonnumeric_profile(raw.accounts, raw.activity)


def date_format_profile(spark, data_dir):
    """ISO, slash-written, other and missing values per raw date column."""
    raw = _layers(spark, data_dir).raw
    return audit.date_format_profile(raw.accounts, raw.activity)


def missing_profile(spark, data_dir):
    """Nulls per raw column, with nulls expected by design counted apart."""
    raw = _layers(spark, data_dir).raw
    return audit.missing_profile(raw.accounts, raw.activity)


def range_violations(spark, data_dir):
    """Negative money and impossible seat counts in the raw exports."""
    raw = _layers(spark, data_dir).raw
    return audit.range_violations(raw.accounts, raw.activity)


def scale_mix_profile(spark, data_dir):
    """Adoption values stored as a percent versus as a fraction."""
    return audit.scale_mix_profile(_layers(spark, data_dir).raw.activity)


def quality_audit_report(spark, data_dir):
    """The twelve-row data-quality issue log."""
    raw = _layers(spark, data_dir).raw
    return audit.quality_audit_report(raw.accounts, raw.activity)


def date_parse_yield(spark, data_dir):
    """Date values in, parsed and lost per raw date column."""
    raw = _layers(spark, data_dir).raw
    return audit.date_parse_yield(raw.accounts, raw.activity)


def activity_quality_by_month(spark, data_dir):
    """Raw activity defects per reported month."""
    return audit.activity_quality_by_month(_layers(spark, data_dir).raw.activity)


def activity_restatements(spark, data_dir):
    """Account-months delivered in more than one version."""
    lay = _layers(spark, data_dir)
    return audit.activity_restatements(lay.raw.activity, lay.activity)


def kpi_report_values(spark, data_dir):
    """Reported KPI display strings as numbers, text kept apart."""
    return kpis.kpi_report_values(_layers(spark, data_dir).raw.kpi_reports)


# Integrity of the clean tables

def business_rule_checks(spark, data_dir):
    """Clean accounts breaking lifecycle rules."""
    return integrity.business_rule_checks(_layers(spark, data_dir).accounts)


def churn_date_consistency(spark, data_dir):
    """Churned accounts whose churn date is not the month after their last active month."""
    lay = _layers(spark, data_dir)
    return integrity.churn_date_consistency(lay.accounts, lay.activity)


def churn_date_in_period(spark, data_dir):
    """Churned accounts with a missing churn date or one outside the activity period."""
    lay = _layers(spark, data_dir)
    return integrity.churn_date_in_period(lay.accounts, lay.activity)


def tenure_mismatch(spark, data_dir):
    """Accounts whose reported tenure differs from their active months."""
    return integrity.tenure_mismatch(_layers(spark, data_dir).accounts_with_reported_tenure)


def key_coverage(spark, data_dir):
    """How account keys and activity keys match."""
    lay = _layers(spark, data_dir)
    return integrity.key_coverage(lay.accounts, lay.activity)


def post_clean_checks(spark, data_dir):
    """Rows before and after cleaning, and any duplicate keys or negative money left."""
    lay = _layers(spark, data_dir)
    return integrity.post_clean_checks(lay.raw.accounts, lay.accounts, lay.raw.activity, lay.activity)


def reporting_period(spark, data_dir):
    """Months covered and value ranges of the clean data."""
    lay = _layers(spark, data_dir)
    return integrity.reporting_period(lay.accounts, lay.activity)


def orphan_activity(spark, data_dir):
    """Activity of account keys missing from the account table."""
    lay = _layers(spark, data_dir)
    return integrity.orphan_activity(lay.accounts, lay.activity)


# Features

def account_features(spark, data_dir):
    """Per-account lifecycle flags, cohort, seat estimate, unit economics and bands."""
    return _layers(spark, data_dir).account_features


def final_window_features(spark, data_dir):
    """Per-account means over the last three activity months."""
    return _layers(spark, data_dir).final_window


def enrich_activity(spark, data_dir):
    """Activity rows with their account's attributes and an ARR run rate."""
    lay = _layers(spark, data_dir)
    return features.enrich_activity(lay.activity, lay.accounts)


# KPIs and descriptive statistics

def headline_kpis(spark, data_dir):
    """One row of headline figures."""
    lay = _layers(spark, data_dir).with_stored_activity("mrr")
    return kpis.headline_kpis(lay.accounts, lay.activity)


def numeric_summary(spark, data_dir):
    """Count, mean, std, min, exact quartiles and max of nine measures."""
    lay = _layers(spark, data_dir).with_stored_activity(*kpis.ACTIVITY_MEASURES)
    return kpis.numeric_summary(lay.accounts, lay.activity)


def category_counts(spark, data_dir):
    """Frequencies of six account label columns, NULL included."""
    return kpis.category_counts(_layers(spark, data_dir).accounts)


# Trend and growth

def _trend(lay):
    return trend.monthly_trend(lay.accounts, lay.activity)


def monthly_trend(spark, data_dir):
    """Per activity month: MRR, active accounts, signups, cancellations, net adds."""
    return _trend(_layers(spark, data_dir))


def monthly_trend_by_region(spark, data_dir):
    """The monthly trend split by account region."""
    lay = _layers(spark, data_dir)
    return trend.monthly_trend_by_region(lay.accounts, lay.activity)


def mom_growth(spark, data_dir):
    """Month-over-month MRR growth."""
    return trend.mom_growth(_trend(_layers(spark, data_dir)))


def peak_analysis(spark, data_dir):
    """MRR and account peaks against the latest month."""
    return trend.peak_analysis(materialize(_trend(_layers(spark, data_dir))))


def growth_regime(spark, data_dir):
    """Early against late growth and the declining or stalled label."""
    return trend.growth_regime(materialize(_trend(_layers(spark, data_dir))))


def trailing_net_adds(spark, data_dir):
    """Accounts added, lost and net over the last six months."""
    return trend.trailing_net_adds(_trend(_layers(spark, data_dir)))


def yearly_growth_vs_churn(spark, data_dir):
    """Accounts and signup MRR won against lost, per calendar year."""
    return trend.yearly_growth_vs_churn(_layers(spark, data_dir).accounts)


def new_business_quality(spark, data_dir):
    """Per signup cohort: accounts won, signup MRR, seats and entry-plan share."""
    return trend.new_business_quality(_layers(spark, data_dir).accounts)


def period_comparison(spark, data_dir):
    """New business of the first and the last twelve signup months compared."""
    return trend.period_comparison(_layers(spark, data_dir).accounts)


def mrr_movements(spark, data_dir):
    """Monthly MRR bridge: new, expansion, contraction and churned MRR."""
    return trend.mrr_movements(_layers(spark, data_dir).activity)


def seat_price_attribution(spark, data_dir):
    """Monthly MRR expansion and contraction, split into seat and price changes."""
    return drivers.seat_price_attribution(_layers(spark, data_dir).activity)


def new_business_value_drivers(spark, data_dir):
    """Why new accounts are worth more or less than before: customer mix or value."""
    return drivers.new_business_value_drivers(_layers(spark, data_dir).accounts)


def churn_lead_up(spark, data_dir):
    """Adoption, tickets and NPS before accounts left, against accounts that stayed."""
    lay = _layers(spark, data_dir).with_stored_activity("tenure_month", *drivers.LEAD_UP_SIGNALS)
    return drivers.churn_lead_up(lay.accounts, lay.activity)


def seat_movements(spark, data_dir):
    """Monthly seat bridge: new, added, removed and churned seats."""
    return trend.seat_movements(_layers(spark, data_dir).activity)


# Cohorts and survival

def _grid(lay, group_cols=()):
    return cohorts.cohort_retention(lay.accounts, lay.activity, COHORT_HORIZON, group_cols)


def cohort_retention(spark, data_dir):
    """Dense signup-cohort by tenure-month retention grid."""
    return _grid(_layers(spark, data_dir).with_stored_activity("tenure_month"))


def cohort_retention_by_plan(spark, data_dir):
    """The cohort retention grid within each plan tier."""
    return _grid(_layers(spark, data_dir).with_stored_activity("tenure_month"), ["plan_tier"])


def cohort_matrix(spark, data_dir):
    """Wide cohort retention matrix, unobservable cells empty."""
    return cohorts.cohort_matrix(_grid(_layers(spark, data_dir).with_stored_activity("tenure_month")), COHORT_HORIZON)


def cohort_revenue_retention(spark, data_dir):
    """Net MRR retained per signup cohort and tenure month, leavers counting as zero."""
    lay = _layers(spark, data_dir).with_stored_activity("tenure_month", "mrr")
    return cohorts.cohort_revenue_retention(lay.accounts, lay.activity, COHORT_HORIZON)


def cohort_average(spark, data_dir):
    """Unweighted mean retention over observable cohorts at selected months."""
    return cohorts.cohort_average(_grid(_layers(spark, data_dir).with_stored_activity("tenure_month")), COHORT_MONTHS)


def cohort_eligibility(spark, data_dir):
    """Observable cohorts by reach and by calendar at selected months."""
    lay = _layers(spark, data_dir).with_stored_activity("tenure_month")
    end = lay.activity.agg(F.max("month_start").alias("data_end"))
    return cohorts.cohort_eligibility(_grid(lay), end, COHORT_MONTHS)


def _life(lay):
    return survival.survival_table(lay.accounts)


def survival_table(spark, data_dir):
    """Censored life table by tenure month."""
    return _life(_layers(spark, data_dir))


def km_survival_by_segment(spark, data_dir):
    """Censored survival curves per billing cycle and plan tier."""
    return survival.km_survival_by_segment(_layers(spark, data_dir).accounts)


def survival_milestones(spark, data_dir):
    """Share still subscribed at tenure months 3, 6 and 12."""
    return survival.survival_milestones(_life(_layers(spark, data_dir)))


def hazard_peaks(spark, data_dir):
    """First-month, overall and renewal-range hazard peaks."""
    return survival.hazard_peaks(_life(_layers(spark, data_dir)))


def retention_window_drops(spark, data_dir):
    """Retention lost over consecutive three-month tenure windows."""
    return survival.retention_window_drops(_life(_layers(spark, data_dir)))


def early_churn_share(spark, data_dir):
    """Share of cancellations in the first three tenure months."""
    return survival.early_churn_share(_life(_layers(spark, data_dir)))


def churn_timing(spark, data_dir):
    """Share of churned accounts leaving within three and six months, and median tenure."""
    return survival.churn_timing(_layers(spark, data_dir).accounts)


def churn_hazard_ratios(spark, data_dir):
    """How discount, billing cycle, plan and channel each change the monthly churn risk."""
    return hazards.churn_hazard_ratios(_layers(spark, data_dir).accounts)


def mrr_runoff_forecast(spark, data_dir):
    """Accounts and MRR expected to remain over the next twelve months, by billing cycle."""
    lay = _layers(spark, data_dir)
    return forecast.mrr_runoff_forecast(lay.accounts, lay.activity, lay.latest_month)


def subscription_history(spark, data_dir):
    """Each account's spells in one MRR band, with upgrades, downgrades and returns."""
    lay = _layers(spark, data_dir)
    return history.subscription_history(lay.activity, lay.latest_month)


# Segments and warning signals

def churn_by_plan(spark, data_dir):
    """Segment churn and MRR lost per plan tier."""
    return segments.churn_by(_layers(spark, data_dir).accounts, "plan_tier")


def churn_by_channel(spark, data_dir):
    """Segment churn and MRR lost per acquisition channel."""
    return segments.churn_by(_layers(spark, data_dir).accounts, "acquisition_channel")


def churn_by_all_dimensions(spark, data_dir):
    """Segment churn for five dimensions in one long table."""
    return segments.churn_by_all_dimensions(_layers(spark, data_dir).with_stored_activity("adoption_rate").accounts_featured)


def segment_extremes(spark, data_dir):
    """Best and worst segment per dimension."""
    lay = _layers(spark, data_dir).with_stored_activity("adoption_rate")
    return segments.segment_extremes(segments.churn_by_all_dimensions(lay.accounts_featured))


def channel_value(spark, data_dir):
    """Per channel: accounts, churn, signup MRR, discount and lifetime value."""
    return segments.channel_value(_layers(spark, data_dir).accounts)


def segment_ranks(spark, data_dir):
    """Channels ranked by churn and by lifetime value."""
    return segments.segment_ranks(segments.channel_value(_layers(spark, data_dir).accounts))


def churn_reasons(spark, data_dir):
    """Churned accounts and MRR lost per stated reason."""
    return segments.churn_reasons(_layers(spark, data_dir).accounts)


def churn_reason_trend(spark, data_dir):
    """Stated churn reasons by churn month, with their share of each month."""
    return segments.churn_reason_trend(_layers(spark, data_dir).accounts)


def revenue_loss_by_segment(spark, data_dir):
    """Churn and MRR lost per listed plan, zero-filled."""
    return segments.revenue_loss_by_segment(_layers(spark, data_dir).accounts)


def _signal_frame(lay):
    return segments.warning_signal_frame(lay.accounts, lay.final_window)


def warning_signals(spark, data_dir):
    """Churned against active means of the warning signals."""
    return segments.warning_signals(_signal_frame(_layers(spark, data_dir)))


def signal_distribution(spark, data_dir):
    """Distribution of each warning signal by outcome."""
    return segments.signal_distribution(_signal_frame(_layers(spark, data_dir)))


# Revenue retention

def net_revenue_retention(spark, data_dir):
    """Twelve-month net revenue retention at the latest month."""
    lay = _layers(spark, data_dir)
    return revenue.net_revenue_retention(lay.activity, _latest_month(lay))


def nrr_bridge(spark, data_dir):
    """NRR split into expansion and churn points."""
    lay = _layers(spark, data_dir)
    return revenue.nrr_bridge(lay.activity, _latest_month(lay))


def nrr_monthly_series(spark, data_dir):
    """NRR and its bridge for every month with a base month."""
    return revenue.nrr_monthly_series(_layers(spark, data_dir).activity)


def nrr_by_segment(spark, data_dir):
    """NRR at the latest month per base account plan tier."""
    lay = _layers(spark, data_dir)
    return revenue.nrr_by_segment(lay.activity, lay.accounts)


# Risk scoring

def risk_percentile_bounds(spark, data_dir):
    """Exact 5th and 95th percentiles of the risk signals."""
    return _layers(spark, data_dir).risk_bounds


def risk_bounds_approx(spark, data_dir):
    """Approximate 5th and 95th percentiles of the risk signals."""
    return risk.approx_percentile_bounds(_layers(spark, data_dir).risk_population)


def risk_scaled_signals(spark, data_dir):
    """Risk signals clipped and rescaled to 0-1."""
    return _layers(spark, data_dir).scaled_signals


def risk_score(spark, data_dir):
    """Weighted churn-risk score per active account."""
    return _layers(spark, data_dir).risk_scores


def risk_bands_quantile(spark, data_dir):
    """Risk bands by score terciles."""
    return _layers(spark, data_dir).risk_bands


def risk_bands_ntile(spark, data_dir):
    """Risk bands of equal size."""
    return risk.risk_bands_ntile(_layers(spark, data_dir).risk_scores)


def risk_summary(spark, data_dir):
    """Accounts, MRR at stake and signal means per risk band."""
    return _layers(spark, data_dir).risk_summary


def top_risk_accounts(spark, data_dir):
    """The 200 highest-risk active accounts."""
    return risk.top_risk_accounts(_layers(spark, data_dir).risk_bands, 200)


# Reconciliation

def control_totals(spark, data_dir):
    """Monthly trend tied out against the clean tables."""
    lay = _layers(spark, data_dir)
    return reconcile.control_totals(_trend(lay), lay.accounts, lay.activity)


def band_order_check(spark, data_dir):
    """High risk band worse than Low on adoption, NPS and MRR at stake."""
    return reconcile.band_order_check(_layers(spark, data_dir).risk_summary)


def reconcile_tables(spark, data_dir):
    """Tercile bands against equal-count bands, per account."""
    lay = _layers(spark, data_dir)
    return reconcile.reconcile_tables(lay.risk_bands, risk.risk_bands_ntile(lay.risk_scores))


def computed_kpis(lay: Layers) -> DataFrame:
    """Long (measure, value) table of the computed headline figures."""
    head = kpis.headline_kpis(lay.accounts, lay.activity)
    life = _life(lay)
    peaks = trend.peak_analysis(_trend(lay)).select("peak_mrr", "peak_active")
    nrr = revenue.net_revenue_retention(lay.activity).select("nrr_pct")
    nrr_row = lay.activity.sparkSession.range(1).join(nrr, how="left").drop("id")
    surv = survival.survival_milestones(life, (6, 12)).agg(
        F.max(F.when(F.col("tenure_month") == 6, F.col("survival_pct"))).alias("survival_6"),
        F.max(F.when(F.col("tenure_month") == 12, F.col("survival_pct"))).alias("survival_12"))
    removed = integrity.post_clean_checks(lay.raw.accounts, lay.accounts, lay.raw.activity, lay.activity).agg(
        F.sum("rows_removed").alias("rows_removed"))
    measures = ["total_customers", "churned_customers", "active_customers", "logo_churn_pct", "latest_mrr", "arr",
                "mrr_per_active_account", "avg_nps"]
    wide = (head.select(*[F.col(m).cast("double").alias(m) for m in measures])
            .crossJoin(peaks.select(*[F.col(c).cast("double").alias(c) for c in peaks.columns]))
            .crossJoin(nrr_row).crossJoin(surv).crossJoin(removed.select(F.col("rows_removed").cast("double"))))
    cols = measures + ["peak_mrr", "peak_active", "nrr_pct", "survival_6", "survival_12", "rows_removed"]
    return wide.select(*[F.col(c).cast("double") for c in cols]).unpivot([], cols, "measure", "value")


def reconcile_kpis(spark, data_dir):
    """Reported KPI figures reconciled against the computed ones."""
    lay = _layers(spark, data_dir)
    return reconcile.reconcile_kpis(kpis.kpi_report_values(lay.raw.kpi_reports), computed_kpis(lay))


def close_restatement_report(spark, data_dir):
    """Revenue and accounts as known at month close against today's figures."""
    raw = _layers(spark, data_dir).raw
    return restatements.close_restatement_report(raw.activity, raw.accounts, raw.aliases)


def booked_billed_reconciliation(spark, data_dir):
    """Accounts whose MRR or seats booked at signup differ from what was first billed."""
    lay = _layers(spark, data_dir)
    return reconcile.booked_billed_reconciliation(lay.accounts, lay.activity)


# Lists for customer success

def new_high_risk_accounts(spark, data_dir):
    """Accounts that entered the High risk band this month, with the signal behind it."""
    lay = _layers(spark, data_dir).with_stored_activity(*RISK_MEASURES)
    return outreach.new_high_risk(lay.activity, lay.latest_month, lay.risk_population, lay.risk_bounds, lay.raw.weights,
                                  lay.risk_scores, lay.risk_bands)


def renewal_outreach_list(spark, data_dir):
    """Write the annual contracts that renew in the next three months; returns the table read back."""
    import os
    from churnscope.sources import write_table
    lay = _layers(spark, data_dir).with_stored_activity(*RISK_MEASURES)
    path = os.path.join(_out(spark, "renewal-outreach"), "renewals")
    write_table(outreach.renewal_outreach(lay.accounts, lay.activity, lay.latest_month, lay.risk_bands), path)
    return spark.read.parquet(path)


# Approximate aggregates

def distinct_active_approx(spark, data_dir):
    """Approximate distinct active accounts per month from the raw feed."""
    lay = _layers(spark, data_dir)
    return approx.distinct_active_approx(lay.raw.activity, lay.activity)


def signal_quantiles_approx(spark, data_dir):
    """Approximate quartiles of the activity measures."""
    return approx.signal_quantiles_approx(_layers(spark, data_dir).activity)


# Jobs that write tables, and the composite runs

def _out(spark, name):
    from churnscope.session import ensure_checkpoint_dir
    from churnscope.sources import work_dir
    ensure_checkpoint_dir(spark)
    return work_dir(spark, name)


def build_clean_activity(spark, data_dir):
    """Write the clean activity table partitioned by month; returns it read back."""
    from churnscope.plans.batch_run import build_clean_activity as build
    lay = _layers(spark, data_dir)
    return build(spark, lay.raw.activity, _out(spark, "clean-activity")).table


def restore_lost_activity(spark, data_dir):
    """Write the clean activity table with the rows put back whose month couldn't be
    read; returns what became of these rows, per account and month."""
    import os
    from churnscope.sources import write_table
    groups = materialize(repair.activity_with_lost_rows(_layers(spark, data_dir).raw.activity))
    path = os.path.join(_out(spark, "repaired-activity"), "customer_monthly_repaired")
    write_table(repair.repaired_activity(groups), path, partition_by="month_start")
    return repair.lost_activity(groups)


def build_clean_accounts(spark, data_dir):
    """Write the clean account table with rebuilt tenure; returns it read back."""
    from churnscope.plans.batch_run import build_clean_accounts as build
    lay = _layers(spark, data_dir)
    return build(spark, lay.raw, lay.activity, _out(spark, "clean-accounts")).table


def risk_scoring_export(spark, data_dir):
    """Write the risk worklist of active accounts; returns it read back."""
    import os
    from churnscope.plans.batch_run import risk_worklist_table
    from churnscope.sources import write_table
    path = os.path.join(_out(spark, "risk-worklist"), "churn_risk_scoring")
    write_table(risk_worklist_table(_layers(spark, data_dir).with_stored_activity(*RISK_MEASURES)), path)
    return spark.read.parquet(path)


def churn_analysis_run(spark, data_dir):
    """The whole batch: audit, clean, analyse, write thirteen tables; returns the manifest."""
    from churnscope.plans.batch_run import churn_analysis_run as run
    return run(spark, _layers(spark, data_dir).raw, _out(spark, "churn-analysis"))


def csv_export_readback(spark, data_dir):
    """Export the thirteen result tables as CSV and prove that they read back unchanged."""
    import os
    from churnscope.plans.batch_run import export_csv, write_analysis
    out = _out(spark, "csv-export")
    return export_csv(spark, write_analysis(spark, _layers(spark, data_dir).raw, out), os.path.join(out, "csv"))


def kpi_summary_export(spark, data_dir):
    """The sixteen headline KPIs as label, display value, unit and number."""
    from churnscope.plans.kpi_summary import kpi_summary
    return kpi_summary(_layers(spark, data_dir).stored("mrr"))


def sql_layer_run(spark, data_dir):
    """Register the SQL views and run the twelve result queries; returns their row counts."""
    from churnscope.plans.sql_layer import sql_layer_run as run
    return run(spark, _layers(spark, data_dir))


def layer_reconciliation_run(spark, data_dir):
    """Cross-check the DataFrame operators against the SQL layer; fails when out of tolerance."""
    from churnscope.plans.reconciliation import layer_reconciliation_run as run
    return run(spark, _layers(spark, data_dir))


def risk_backtest(spark, data_dir):
    """Score accounts six months back and measure churn per band in the six months after."""
    from churnscope.plans.backtest import risk_backtest as run
    lay = _layers(spark, data_dir)
    return run(lay.accounts, lay.activity, lay.raw.weights)


def churn_probability_model(spark, data_dir):
    """Chance of each account to leave within three months: a tested month and today's accounts."""
    from churnscope.plans.churn_model import churn_probability_run as run
    lay = _layers(spark, data_dir).with_stored_activity("mrr", "adoption_rate", "support_tickets", "nps_score")
    latest = lay.latest_month.first()["latest_month"]
    return run(lay.accounts, lay.activity, latest, _out(spark, "churn-model")).scores
