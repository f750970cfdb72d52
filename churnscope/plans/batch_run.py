"""The batch run: audit, clean, derive features, compute the analysis tables
and write them all, returning a manifest of what was written.

The clean tables are written first and every analysis table is computed
from the written copies, so a lost executor never forces the cleaning to
run again and each analysis plan starts from typed Parquet.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnscope import schemas
from churnscope.operators import audit, cleaning, cohorts, risk, segments, survival, trend
from churnscope.plans.kpi_summary import kpi_summary
from churnscope.plans.layers import Layers
from churnscope.sources import RawInputs, differing_rows, read_csv, table_manifest, write_csv, write_table
from churnscope.sources.sinks import month_text


@dataclass
class CleanBuild:
    """A written clean table and the rows set aside while building it."""

    table: DataFrame
    path: str
    quarantined: int = 0


def build_clean_activity(spark: SparkSession, raw_activity: DataFrame, out_dir: str) -> CleanBuild:
    """Write the clean activity table, partitioned by month, and set aside
    the raw rows whose month does not parse in a quarantine folder."""
    quarantine_path = os.path.join(out_dir, "activity_quarantine")
    write_table(cleaning.unparseable_months(raw_activity), quarantine_path)
    quarantined = spark.read.parquet(quarantine_path).count()
    path = os.path.join(out_dir, "customer_monthly_clean")
    write_table(cleaning.clean_activity(raw_activity), path, partition_by="month_start")
    table = spark.read.parquet(path).select(*schemas.CLEAN_ACTIVITY.fieldNames())
    return CleanBuild(table, path, quarantined)


def build_clean_accounts(spark: SparkSession, raw: RawInputs, activity: DataFrame, out_dir: str,
                         with_features: bool = False, name: str = "customers_clean") -> CleanBuild:
    """Write the clean account table (optionally with the feature columns),
    with tenure rebuilt from the given clean activity."""
    from churnscope.operators import features
    acc = cleaning.clean_accounts(raw.accounts, activity, raw.aliases)
    if with_features:
        acc = features.with_account_features(acc, activity)
    path = os.path.join(out_dir, name)
    write_table(month_text(acc), path)
    return CleanBuild(spark.read.parquet(path), path)


def risk_worklist_table(lay: Layers) -> DataFrame:
    return risk.risk_worklist(lay.accounts, lay.final_window, lay.risk_scores, lay.risk_bands)


def analysis_tables(lay: Layers, horizon: int = 35) -> dict:
    """The eleven analysis tables of the run, as lazy DataFrames."""
    t = trend.monthly_trend(lay.accounts, lay.activity)
    grid = cohorts.cohort_retention(lay.accounts, lay.activity, horizon)
    return {
        "churn_risk_scoring": risk_worklist_table(lay),
        "analysis_monthly_trend": t,
        "analysis_yearly_growth_vs_churn": trend.yearly_growth_vs_churn(lay.accounts),
        "analysis_cohort_retention": cohorts.cohort_matrix(grid, horizon),
        "analysis_retention_by_tenure": survival.survival_table(lay.accounts),
        "analysis_churn_by_plan": segments.churn_by(lay.accounts, "plan_tier"),
        "analysis_churn_by_channel": segments.churn_by(lay.accounts, "acquisition_channel"),
        "analysis_channel_value": segments.channel_value(lay.accounts),
        "analysis_churn_reasons": segments.churn_reasons(lay.accounts),
        "analysis_risk_summary": lay.risk_summary,
        "kpi_summary": kpi_summary(lay),
    }


def write_analysis(spark: SparkSession, raw: RawInputs, out_dir: str) -> dict:
    """Run the whole batch: write the audit log and the thirteen result tables;
    returns the path of each table by name."""
    write_table(audit.quality_audit_report(raw.accounts, raw.activity), os.path.join(out_dir, "quality_audit_log"))
    act = build_clean_activity(spark, raw.activity, out_dir)
    acc = build_clean_accounts(spark, raw, act.table, out_dir, with_features=True)
    paths = {"customers_clean": acc.path, "customer_monthly_clean": act.path}
    for name, df in analysis_tables(Layers(raw, accounts=acc.table, activity=act.table)).items():
        paths[name] = os.path.join(out_dir, name)
        write_table(month_text(df), paths[name])
    return paths


def churn_analysis_run(spark: SparkSession, raw: RawInputs, out_dir: str) -> DataFrame:
    """Run the whole batch and return the manifest of written tables
    (table_name, row_count, column_count)."""
    return table_manifest(spark, write_analysis(spark, raw, out_dir))


def export_csv(spark: SparkSession, tables: dict, out_dir: str) -> DataFrame:
    """Write tables, given by name as stored Parquet folders, as CSV under
    `out_dir`, read each back with its declared types and compare all rows.

    Returns one row per table: rows_written, rows_read, and rows_differing, the
    rows of either side without an equal row on the other. Raises when a table differs.
    """
    report = []
    for name, stored in tables.items():
        table, path = spark.read.parquet(stored), os.path.join(out_dir, name)
        write_csv(table, path)
        report.append((name, *differing_rows(table, read_csv(spark, path, table.schema)).first()))
    bad = [name for name, written, read, differing in report if differing or written != read]
    if bad:
        raise RuntimeError(f"tables changed on their way through CSV: {', '.join(bad)}")
    return spark.createDataFrame(report, "table_name string, rows_written bigint, rows_read bigint, rows_differing bigint")
