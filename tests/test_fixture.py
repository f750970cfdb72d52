"""A small hand-worked fixture with the defects of the raw exports: padded
and aliased labels, money as text, null tokens, day-first and date-time
churn dates, a repeated account row, a repeated activity row and adoption
stored as a percent. The accounts and figures are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnscope.operators import features, risk, segments, survival, trend
from churnscope.plans.layers import Layers
from tests.helpers import raw_inputs

ACC_COLS = ["customer_id", "signup_date", "plan_tier", "region", "seats", "seats_current", "discount_pct",
            "mrr_at_signup", "status", "churn_date", "churn_reason"]
ACCOUNTS = [
    ["A", "2024-01-05", " starter  ", "EMEA ", "n/a", "5", "0", "$1,000.00", "Active", "", ""],
    ["B", "2024-01-10", "Growth", "north america", "10", "10", "5", "200", "Churned", "01/03/2024", "Too expensive"],
    ["B", "2024-01-10", "Growth", "north america", "10", "10", "5", "200", "Churned", "01/03/2024", "Too expensive"],
    ["C", "2024-01-20", "Starter", "Europe", "50000", "1", "15", "-50", "Churned", "2024-02-01 00:00:00", ""],
    ["D", "2024-02-03", "Business", "Europe", "20", "15", "10", "400", "Active", "", ""],
    ["E", "2024-02-15", "Starter", "Asia Pacific", "2", "2", "25", "100", "Churned", "2024-03-01", "Missing features"],
    ["F", "2024-04-02", "Growth", "Europe", "4", "4", "20", "150", "Active", "", ""],
]
ACT_COLS = ["customer_id", "month_start", "tenure_month", "mrr", "adoption_rate", "support_tickets", "nps_score"]
ACTIVITY = [
    ["A", "2024-01-01", "0", "1000", "0.80", "0", "9"], ["A", "2024-02-01", "1", "1000", "70.0", "1", "9"],
    ["A", "2024-03-01", "2", "1100", "0.60", "0", "8"], ["A", "2024-04-01", "3", "1200", "0.50", "2", "7"],
    ["B", "2024-01-01", "0", "200", "0.30", "2", "6"], ["B", "2024-02-01", "1", "200", "0.20", "4", "4"],
    ["C", "2024-01-01", "0", "50", "0.10", "3", "3"], ["D", "2024-02-01", "0", "400", "0.40", "1", "7"],
    ["D", "2024-03-01", "1", "400", "0.40", "1", "7"], ["D", "2024-03-01", "1", "400", "40.0", "1", "7"],
    ["D", "2024-04-01", "2", "300", "0.25", "4", "4"], ["E", "2024-02-01", "0", "100", "1", "0", "10"],
    ["F", "2024-04-01", "0", "150", "0.30", "0", ""],
]


@pytest.fixture(scope="module")
def lay(spark):
    accounts = [dict(zip(ACC_COLS, r)) for r in ACCOUNTS]
    activity = [dict(zip(ACT_COLS, r), _extracted_at="2024-05-02 08:00:00") for r in ACTIVITY]
    return Layers(raw_inputs(spark, accounts, activity))


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_cleaning(lay):
    acc = by_key(lay.accounts, "customer_id")
    assert sorted(acc) == list("ABCDEF")
    assert lay.activity.count() == 12
    assert acc["B"]["churn_date"] == dt.date(2024, 3, 1)
    assert acc["C"]["churn_date"] == dt.date(2024, 2, 1)
    assert acc["C"]["mrr_at_signup"] is None and acc["C"]["seats"] is None
    assert acc["A"]["plan_tier"] == "Starter" and acc["A"]["region"] == "Europe"
    assert acc["A"]["mrr_at_signup"] == 1000 and acc["A"]["seats"] is None
    assert acc["B"]["region"] == "North America"
    assert [acc[k]["tenure_months"] for k in "ABCDEF"] == [4, 2, 1, 3, 1, 1]
    d_march = lay.activity.filter((F.col("customer_id") == "D") & (F.col("month_start") == "2024-03-01")).first()
    assert d_march["adoption_rate"] == pytest.approx(0.40)


def test_monthly_trend(lay):
    t = trend.monthly_trend(lay.accounts, lay.activity).orderBy("month_start").collect()
    assert [float(r["mrr"]) for r in t] == [1250, 1700, 1500, 1650]
    assert [r["active_customers"] for r in t] == [3, 4, 2, 3]
    assert [r["new_customers"] for r in t] == [3, 2, 0, 1]
    assert [r["churned_this_month"] for r in t] == [0, 1, 2, 0]


def test_survival_table(lay):
    life = survival.survival_table(lay.accounts).orderBy("tenure_month").collect()
    assert [r["at_risk_subscribed"] for r in life] == [6, 3, 2, 1]
    assert [r["cancelled_this_month"] for r in life] == [2, 1, 0, 0]
    assert [round(r["retention_pct"], 1) for r in life] == [100.0, 50.0, 33.3, 16.7]
    assert [round(r["km_survival_pct"], 1) for r in life] == [66.7, 44.4, 44.4, 44.4]


def test_churn_by_plan(lay):
    g = by_key(segments.churn_by(lay.accounts, "plan_tier"), "plan_tier")
    assert (g["Starter"]["customers"], g["Starter"]["churned"], float(g["Starter"]["mrr_lost"])) == (3, 2, 100)
    assert (g["Growth"]["customers"], g["Growth"]["churned"], float(g["Growth"]["mrr_lost"])) == (2, 1, 200)
    assert (g["Business"]["customers"], g["Business"]["churned"], float(g["Business"]["mrr_lost"])) == (1, 0, 0)


def test_final_window_mean_not_last_value(lay):
    a = by_key(features.final_window_features(lay.activity), "customer_id")["A"]
    assert a["final_adoption"] == pytest.approx(0.6)
    assert a["final_tickets"] == pytest.approx(1.0)
    assert a["final_nps"] == pytest.approx(8.0)
    assert a["final_mrr"] == pytest.approx(1100.0)
    assert a["months_used"] == 3


def test_risk_scores_and_bands(lay):
    bands = by_key(lay.risk_bands, "customer_id")
    assert sorted(bands) == ["A", "D", "F"]
    assert bands["A"]["risk_score"] == pytest.approx(-2.5, abs=1e-4)
    assert bands["F"]["risk_score"] == pytest.approx(0.0, abs=1e-4)
    assert bands["D"]["risk_score"] == pytest.approx(0.6614, abs=1e-4)
    assert [bands[k]["risk_band"] for k in "AFD"] == ["Low risk", "Medium risk", "High risk"]
    scaled = by_key(lay.scaled_signals, "customer_id")
    assert scaled["F"]["scaled_final_nps"] == 0.5


def test_engagement_and_mrr_bands(lay):
    f = by_key(lay.account_features, "customer_id")
    assert f["C"]["plan_band_by_mrr"] is None
    assert f["B"]["plan_band_by_mrr"] == "Starter" and f["A"]["plan_band_by_mrr"] == "Business"
    assert f["A"]["seat_estimate"] == 5 and f["A"]["is_seat_data_missing"] is True
    assert f["B"]["engagement_band"] == "Low (<30% seats used)"
    assert f["A"]["engagement_band"] == "High (>45%)"
    assert f["D"]["engagement_band"] == "Medium (30-45%)"


def test_risk_uses_signed_weights_once(lay):
    """Lower adoption must raise the score: the weight's sign is the direction."""
    bounds = by_key(lay.risk_bounds, "signal")
    assert bounds["final_adoption"]["n"] == 3
    scores = by_key(lay.risk_scores, "customer_id")
    assert scores["A"]["risk_score"] < scores["D"]["risk_score"]
    assert risk.SIGNALS[0] == "final_adoption"


def test_churn_reasons_can_keep_missing_reasons(lay):
    kept = {r["churn_reason"]: r["customers"] for r in segments.churn_reasons(lay.accounts, include_null=True).collect()}
    assert kept == {"Too expensive": 1, "Missing features": 1, None: 1}
    dropped = segments.churn_reasons(lay.accounts).collect()
    assert sum(r["share_pct"] for r in dropped) == pytest.approx(100.0)


def test_seat_fallback_from_mrr(lay):
    f = by_key(features.account_features(lay.accounts, lay.activity, seat_fallback="mrr"), "customer_id")
    assert f["A"]["seat_estimate"] == 25 and f["A"]["arpu"] == pytest.approx(40.0)


def test_segment_extremes_ties_go_to_first_segment(spark):
    rows = [("d", "b", 10, 5, 50.0, 1.0, 1.0, 50.0), ("d", "a", 10, 5, 50.0, 1.0, 1.0, 50.0),
            ("d", "c", 10, 1, 10.0, 1.0, 1.0, 0.0)]
    df = spark.createDataFrame(rows, "dimension string, segment string, customers long, churned long, "
                                     "churn_pct double, total_mrr double, mrr_lost double, share_of_all_losses double")
    r = segments.segment_extremes(df).first()
    assert (r["best_segment"], r["worst_segment"], r["gap_pts"]) == ("c", "a", 40.0)
