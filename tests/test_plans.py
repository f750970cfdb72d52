"""Plan shape and run-level checks on the small tables."""

import pytest

from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.plans.layers import Layers
from churnscope.operators import risk
from churnscope.plans import sql_layer

PLAN_QUERIES = ["monthly_trend", "cohort_retention", "survival_table", "churn_by_all_dimensions",
                "net_revenue_retention", "final_window_features", "quality_audit_report", "mrr_movements"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_in_plans(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = jobs.churn_reasons(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "FileScan parquet" in plan


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    before = sorted(map(tuple, jobs.monthly_trend(spark, sf0001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, jobs.monthly_trend(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_batch_run_manifest(spark, sf0001):
    manifest = {r["table_name"]: r for r in jobs.churn_analysis_run(spark, sf0001).collect()}
    assert len(manifest) == 13
    assert manifest["customer_monthly_clean"]["row_count"] == jobs.build_clean_activity(spark, sf0001).count()
    assert manifest["customers_clean"]["column_count"] == 28
    assert manifest["kpi_summary"]["row_count"] == 16
    assert manifest["analysis_cohort_retention"]["column_count"] == 38


def test_layers_reconcile(spark, sf0001):
    checks = jobs.layer_reconciliation_run(spark, sf0001).collect()
    assert checks and all(r["ok"] for r in checks)


def test_reconciliation_notices_a_wrong_retention(spark, sf0001, monkeypatch):
    """Leavers must count as zero; an inner join would leave them out."""
    monkeypatch.setattr(sql_layer, "NRR_QUERY", sql_layer.NRR_QUERY.replace("LEFT JOIN", "JOIN"))
    with pytest.raises(RuntimeError, match="nrr"):
        jobs.layer_reconciliation_run(spark, sf0001)


def test_reconciliation_notices_a_flipped_weight(spark, sf0001, monkeypatch):
    score = risk.risk_score
    flipped = F.when(F.col("signal") == "final_nps", -F.col("weight")).otherwise(F.col("weight"))
    monkeypatch.setattr(risk, "risk_score", lambda scaled, weights: score(scaled, weights.withColumn("weight", flipped)))
    with pytest.raises(RuntimeError, match="risk.max_score_gap"):
        jobs.layer_reconciliation_run(spark, sf0001)


def test_laws(spark, sf0001):
    t = {r["month_start"]: r for r in jobs.mrr_movements(spark, sf0001).collect()}
    for r in t.values():
        total = (r["starting_mrr"] + r["new_mrr"] + r["expansion_mrr"] + r["contraction_mrr"] + r["churned_mrr"])
        assert total == r["ending_mrr"]
    for r in jobs.nrr_monthly_series(spark, sf0001).collect():
        assert r["nrr_pct"] == pytest.approx(100 + r["expansion_pts"] + r["churn_pts"])
    shares = jobs.churn_by_plan(spark, sf0001).collect()
    assert sum(r["share_of_all_losses"] for r in shares) == pytest.approx(100.0)


def test_approximate_queries_stay_in_bounds(spark, sf001):
    import numpy as np
    exact = {r["month_start"]: r["active_customers"] for r in jobs.monthly_trend(spark, sf001).collect()}
    for r in jobs.distinct_active_approx(spark, sf001).collect():
        e = exact[r["month_start"]]
        assert r["rows"] == e
        if e < 100:
            assert r["active_customers_approx"] == e
        assert abs(r["active_customers_approx"] - e) <= 0.02 * e
    act = jobs.enrich_activity(spark, sf001).select("mrr").toPandas()["mrr"].dropna().astype(float).to_numpy()
    v = np.sort(act)
    q = {r["measure"]: r for r in jobs.signal_quantiles_approx(spark, sf001).collect()}["mrr"]
    n = len(v)
    for p, got in ((0.25, q["q25"]), (0.5, q["median"]), (0.75, q["q75"])):
        lo = v[max(1, int(np.floor((p - 0.001) * n))) - 1]
        hi = v[min(n, int(np.ceil((p + 0.001) * n))) - 1]
        assert lo <= got <= hi


def test_results_read_the_activity_export_once(spark, sf001, monkeypatch):
    """Each job that needs activity twice cleans it once; retention leaves the other months out before deduplication."""
    from churnscope import jobs
    from churnscope.operators import cleaning
    cleaned, clean = [], cleaning.clean_activity
    monkeypatch.setattr(cleaning, "clean_activity", lambda raw: cleaned.append(1) or clean(raw))
    for job in (jobs.headline_kpis, jobs.churn_by_all_dimensions, jobs.peak_analysis):
        cleaned.clear()
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert len(cleaned) == 1 and "_extracted_at" not in plan
    plan = jobs.net_revenue_retention(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    deduplication = plan[plan.rindex("Aggregate [customer_id"):]
    assert "IN (2025-09-01,2024-09-01)" in deduplication, deduplication


def _reads_raw_activity(df):
    return any("activity_raw" in f for f in df.inputFiles())


def test_sql_layer_cleans_the_exports_once_for_all_queries(spark, sf0001):
    assert not _reads_raw_activity(jobs.sql_layer_run(spark, sf0001))


def test_reconciliation_cleans_the_exports_once_for_all_checks(spark, sf0001, monkeypatch):
    from churnscope.plans import reconciliation
    seen, checks = [], reconciliation.layer_checks
    monkeypatch.setattr(reconciliation, "layer_checks", lambda s, lay: seen.append(lay) or checks(s, lay))
    jobs.layer_reconciliation_run(spark, sf0001)
    assert not _reads_raw_activity(seen[0].activity) and not _reads_raw_activity(seen[0].accounts)


@pytest.mark.parametrize("name", ["mrr_movements", "seat_movements", "nrr_monthly_series"])
def test_months_are_paired_in_one_reading(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_sorts_packed_rows_and_limits_each_key_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.seat_movements(spark, sf0001))
    assert "WindowGroupLimit" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("name", ["activity_quality_by_month", "activity_restatements"])
def test_audit_compares_packed_rows(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    keys = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert keys and not any("active_users" in line or "support_tickets" in line for line in keys)


@pytest.mark.parametrize("name", ["risk_scoring_export", "new_high_risk_accounts", "renewal_outreach_list", "kpi_summary_export"])
def test_jobs_clean_the_activity_once(spark, sf0001, name, monkeypatch):
    seen = []
    keep = Layers.with_stored_activity
    monkeypatch.setattr(Layers, "with_stored_activity", lambda self, *c: seen.append(c) or keep(self, *c))
    getattr(jobs, name)(spark, sf0001)
    assert len(seen) == 1 and "mrr" in seen[0]


@pytest.mark.parametrize("name", ["cohort_retention", "cohort_retention_by_plan", "cohort_matrix", "cohort_revenue_retention",
                                  "cohort_average", "cohort_eligibility"])
def test_cohort_grids_clean_the_activity_once(spark, sf0001, name):
    assert not _reads_raw_activity(getattr(jobs, name)(spark, sf0001))
