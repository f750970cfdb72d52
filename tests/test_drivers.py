"""Hand-worked cases of the driver analyses and of restored activity rows."""

import datetime

import pytest

from churnscope.functions import parse_month
from churnscope.operators import cleaning, drivers, repair
from tests.helpers import raw_inputs

JAN, FEB, MAR = (datetime.date(2025, m, 1) for m in (1, 2, 3))


def activity(spark, rows):
    return raw_inputs(spark, [], [dict(zip(("customer_id", "month_start", "month_number", "year", "mrr", "seats", "_extracted_at"), r))
                                  for r in rows]).activity


def test_mrr_change_splits_into_seats_and_price(spark):
    raw = activity(spark, [
        ("a", "2025-01-01", "1", "2025", "100", "10", "x"), ("a", "2025-02-01", "2", "2025", "240", "12", "x"),
        ("b", "2025-01-01", "1", "2025", "50", None, "x"), ("b", "2025-02-01", "2", "2025", "70", "5", "x"),
        ("c", "2025-01-01", "1", "2025", "90", "3", "x"), ("c", "2025-02-01", "2", "2025", "60", "2", "x"),
        ("d", "2025-01-01", "1", "2025", "90", "3", "x"), ("d", "2025-03-01", "3", "2025", "10", "2", "x")])
    rows = {r["month_start"]: r for r in drivers.seat_price_attribution(cleaning.clean_activity(raw)).collect()}
    feb = rows[FEB]
    assert (float(feb["expansion_mrr"]), feb["expansion_seats"], feb["expansion_price"], feb["expansion_unattributed"]) == (160, 20, 120, 20)
    assert (float(feb["contraction_mrr"]), feb["contraction_seats"], feb["contraction_price"]) == (-30, pytest.approx(-30), pytest.approx(0))
    assert not any(v for k, v in rows[MAR].asDict().items() if k != "month_start")  # d skipped a month


def test_lost_rows_return_to_the_month_they_name(spark):
    raw = activity(spark, [
        ("a", "2025-01-01", "1", "2025", "10", "1", "2025-02-01"),
        ("a", "pending", "1", "2025", "11", "1", "2025-03-01"),  # later than the row above: takes its place
        ("a", "2025-02-01", "2", "2025", "20", "1", "2025-03-01"),
        ("a", "n/a", "2", "2025", "21", "1", "2025-03-01"),  # not later: the old row stays
        ("a", None, "3", "2025", "30", "1", "2025-04-01"), ("a", None, "3", "2025", "31", "1", "2025-04-01"),
        ("a", "2025-02-30", "13", "2025", "40", "1", "2025-04-01")])
    groups = repair.activity_with_lost_rows(raw)
    report = {r["month_start"]: (r["lost_rows"], int(r["mrr"]), r["outcome"]) for r in repair.lost_activity(groups).collect()}
    assert report == {JAN: (1, 11, "restated"), FEB: (1, 21, "superseded"), MAR: (2, 31, "restored"), None: (1, 40, "unplaced")}
    assert sum(r[0] for r in report.values()) == cleaning.unparseable_months(raw).count()
    repaired = repair.repaired_activity(groups)
    assert repaired.schema.names == cleaning.clean_activity(raw).schema.names
    assert {r["month_start"]: int(r["mrr"]) for r in repaired.collect()} == {JAN: 11, FEB: 20, MAR: 31}


def test_without_lost_rows_the_clean_table_stays_as_it_is(spark, sf001):
    from churnscope.sources import load_inputs
    readable = cleaning.prepared_text(load_inputs(spark, sf001).activity).filter(parse_month("month_start").isNotNull())
    repaired, clean = repair.repaired_activity(repair.activity_with_lost_rows(readable)), cleaning.clean_activity(readable)
    assert repaired.exceptAll(clean).count() == clean.exceptAll(repaired).count() == 0


def test_signup_value_effects_add_up_to_the_change(spark, sf001):
    from churnscope import jobs
    change = next(r["late_value"] - r["early_value"] for r in jobs.period_comparison(spark, sf001).collect() if r["measure"] == "avg_signup_mrr")
    totals = {}
    for r in jobs.new_business_value_drivers(spark, sf001).collect():
        totals[r["dimension"]] = totals.get(r["dimension"], 0) + r["mix_effect"] + r["value_effect"]
    assert len(totals) == 4 and all(t == pytest.approx(change, abs=1e-6) for t in totals.values())
