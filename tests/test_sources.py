"""CSV and Parquet sources and sinks. The rows are made up for the test."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest

from churnscope import jobs, schemas
from churnscope.operators import cleaning
from churnscope.plans.batch_run import build_clean_activity, export_csv
from churnscope.sources import differing_rows, load_inputs, read_csv, read_table, table_manifest, write_csv, write_table
from churnscope.sources.sinks import month_text
from tests.helpers import raw_inputs

ROWS = [{"customer_id": "A", "signup_date": "2024-01-05", "plan_tier": " growth  ", "region": "EMEA ",
         "mrr_at_signup": "$1,000.00", "status": "Active", "seats": "n/a", "churn_reason": 'said "no",\nthen left'},
        {"customer_id": "B", "signup_date": "01/02/2024", "plan_tier": "\tStarter", "status": "churned",
         "churn_date": "2024-03-01 00:00:00", "churn_reason": ""}]
TEXTS = ["a,b", 'say "no", left', "\\", '\\"', '"\\', "x\ny", "x\r\ny", "\r", "\n", " pad ", "\t", "", None, '"', '""', "#c", "é",
         "null", "\\N", "'", "a\\", "\x00", "﻿", " ", "1", "  "]


def test_csv_keeps_padding_and_text(spark, scratch_dir):
    raw = raw_inputs(spark, ROWS, [])
    path = os.path.join(scratch_dir, "accounts_raw.csv")
    write_csv(raw.accounts, path)
    back = read_table(spark, path, schemas.ACCOUNTS_RAW)
    assert sorted(map(str, back.collect())) == sorted(map(str, raw.accounts.collect()))
    clean = {r["customer_id"]: r for r in cleaning.clean_accounts(
        back, spark.createDataFrame([], schemas.CLEAN_ACTIVITY), raw.aliases).collect()}
    assert clean["A"]["plan_tier"] == "Growth" and clean["A"]["region"] == "Europe"
    assert clean["B"]["status"] == "Churned" and str(clean["B"]["signup_date"]) == "2024-02-01"


def test_csv_gives_back_every_value(spark, scratch_dir):
    rows = [(t, i, i / 3, Decimal(i) / 100, dt.date(2024, 2, 29), dt.datetime(2024, 1, 2, 3, 4, 5, 678901),
             dt.datetime(2024, 1, 2, 3, 4, 5, 600000), t) for i, t in enumerate(TEXTS)] + [(None,) * 8] * 2
    df = spark.createDataFrame(rows, "t string, i int, d double, m decimal(28,2), day date, at timestamp_ntz, moment timestamp, u string")
    write_csv(df, scratch_dir)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert tuple(differing_rows(df, read_csv(spark, scratch_dir, df.schema)).first()) == (len(rows), len(rows), 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    with pytest.raises(ValueError):
        write_csv(df.select("t"), scratch_dir)


def test_differing_rows_counts_repeats(spark):
    make = lambda *v: spark.createDataFrame([(x, None) for x in v], "a string, b int")
    assert tuple(differing_rows(make("x", "x", "y", None), make("x", "z", None)).first()) == (4, 3, 3)


def test_csv_export_fails_when_a_table_changes(spark, scratch_dir, monkeypatch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    write_table(df, os.path.join(scratch_dir, "t"))
    tables = {"t": os.path.join(scratch_dir, "t")}
    assert tuple(export_csv(spark, tables, os.path.join(scratch_dir, "csv")).first()) == ("t", 2, 2, 0)
    monkeypatch.setattr("churnscope.plans.batch_run.write_csv", lambda t, path: write_csv(t.limit(1), path))
    with pytest.raises(RuntimeError, match="t"):
        export_csv(spark, tables, os.path.join(scratch_dir, "csv"))


def test_all_result_tables_survive_csv(spark, sf0001):
    report = jobs.csv_export_readback(spark, sf0001).collect()
    assert len(report) == 13 and all(r["rows_written"] == r["rows_read"] and not r["rows_differing"] for r in report)
    assert {r["table_name"]: r["rows_written"] for r in report}["kpi_summary"] == 16


def test_load_inputs_from_csv_folder(spark, scratch_dir):
    raw = raw_inputs(spark, ROWS, [{"customer_id": "A", "month_start": "2024-01-01", "mrr": "10",
                                    "_extracted_at": "2024-02-01 00:00:00"}])
    for name, df in (("accounts_raw", raw.accounts), ("activity_raw", raw.activity), ("label_aliases", raw.aliases),
                     ("risk_weights", raw.weights), ("kpi_reports", raw.kpi_reports)):
        write_csv(df, os.path.join(scratch_dir, f"{name}.csv"))
    inputs = load_inputs(spark, f"file://{scratch_dir}")
    assert inputs.accounts.count() == 2 and inputs.activity.count() == 1


def test_manifest_counts_written_rows(spark, scratch_dir):
    df = spark.createDataFrame([("2024-01-01", 1), ("2024-02-01", 2)], "m string, v int").selectExpr(
        "to_date(m) AS month_start", "to_date(m) AS cohort", "v")
    path = os.path.join(scratch_dir, "t")
    write_table(month_text(df), path)
    m = table_manifest(spark, {"t": path}).first()
    assert (m["table_name"], m["row_count"], m["column_count"]) == ("t", 2, 3)
    row = spark.read.parquet(path).orderBy("v").first()
    assert row["cohort"] == "2024-01" and row["month_start"] == dt.date(2024, 1, 1)


def test_clean_activity_has_few_files_for_each_month(spark, sf001, scratch_dir):
    raw = load_inputs(spark, sf001).activity.repartition(40)
    built = build_clean_activity(spark, raw, scratch_dir)
    months = glob.glob(f"{built.path}/month_start=*")
    assert len(months) == 36 and all(len(glob.glob(f"{m}/*.parquet")) == 1 for m in months)
