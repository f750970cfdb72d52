"""Fitted churn models against plain calculations, and spells and forecasts on
small made-up accounts."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.operators import forecast, history
from churnscope.plans.layers import Layers

ACCOUNT = ("customer_id string, tenure_months int, status string, discount_pct double, billing_cycle string, "
           "plan_tier string, acquisition_channel string")
ACTIVITY = "customer_id string, month_start date, mrr decimal(18,2)"


def test_spells_on_made_up_months(spark):
    months = {"A": [(1, 100), (2, 100), (3, 900), (5, 900), (6, 150)], "B": [(4, None), (5, None), (6, 3000)]}
    act = spark.createDataFrame([(c, dt.date(2024, m, 1), v) for c, rows in months.items() for m, v in rows],
                                "customer_id string, month_start date, mrr int").withColumn("mrr", F.col("mrr").cast("decimal(18,2)"))
    latest = act.agg(F.max("month_start").alias("latest"))
    rows = history.subscription_history(act, latest).orderBy("customer_id", "valid_from").collect()
    assert [(r["customer_id"], r["valid_from"].month, r["valid_to"].month, r["mrr_band"], r["change"], r["is_current"]) for r in rows] == [
        ("A", 1, 2, "Starter", "new", False), ("A", 3, 3, "Business", "upgrade", False), ("A", 5, 5, "Business", "return", False),
        ("A", 6, 6, "Starter", "downgrade", True), ("B", 4, 5, None, "new", False), ("B", 6, 6, "Enterprise", None, True)]
    assert [float(r["total_mrr"]) for r in rows] == [200, 900, 900, 150, 0, 3000]
    assert history.subscription_history(act.limit(0), latest).count() == 0


def test_forecast_on_made_up_accounts(spark):
    # Monthly accounts: one of four leaves in the first month, one of two in the second.
    acc = spark.createDataFrame([("a", 1, "Churned", "Monthly"), ("b", 2, "Churned", "Monthly"), ("c", 2, "Active", "Monthly"),
                                 ("d", 1, "Active", "Monthly")],
                                "customer_id string, tenure_months int, status string, billing_cycle string")
    act = spark.createDataFrame([("c", dt.date(2024, 3, 1), None), ("d", dt.date(2024, 3, 1), None), ("b", dt.date(2024, 2, 1), None)], ACTIVITY)
    act = act.withColumn("mrr", F.when(F.col("customer_id") == "c", 100).cast("decimal(18,2)"))
    rows = {r["forecast_month"].month: r for r in
            forecast.mrr_runoff_forecast(acc, act, act.agg(F.max("month_start").alias("m")), horizon=2).collect()}
    later = 1 - 2 / 6  # past the last month: two of six account-months at risk ended
    assert rows[3]["expected_accounts"] == 2 and rows[3]["expected_mrr"] == 100
    # c has stayed two months and d one, so their next month is the last one with a hazard of its own or the one before.
    assert rows[4]["expected_accounts"] == pytest.approx(0.5 + 0.75)
    assert rows[5]["expected_accounts"] == pytest.approx(0.5 * later + 0.75 * 0.5)
    assert rows[5]["expected_mrr"] == pytest.approx(100 * 0.5 * later)


def test_spells_cover_all_activity(spark, sf0001):
    act = Layers.from_dir(spark, sf0001).activity
    spells = jobs.subscription_history(spark, sf0001).agg(F.sum("months"), F.sum("total_mrr")).first()
    assert tuple(spells) == tuple(act.agg(F.count("*"), F.sum("mrr")).first())


def test_close_report_adds_up_to_the_trend(spark, sf0001):
    by_month = lambda df, c: {r[0]: r[1] for r in df.groupBy("month_start").agg(F.sum(c)).collect()}
    assert by_month(jobs.close_restatement_report(spark, sf0001), "current_mrr") == by_month(jobs.monthly_trend(spark, sf0001), "mrr")
