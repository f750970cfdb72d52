"""Streaming ingest and trend against the batch results, with files arriving
in waves, restatements out of order and a restart between waves. The rows
are made up for the test."""

import os

import pytest

from churnscope import schemas
from churnscope.operators import cleaning, trend
from churnscope.streaming.activity_ingest import ingest_available, quarantined_rows
from churnscope.streaming.trend_stream import trend_streams
from tests.helpers import assert_same_rows, raw_inputs
ACCOUNTS = [
    {"customer_id": "A", "signup_date": "2024-01-05", "status": "Active", "plan_tier": "starter"},
    {"customer_id": "B", "signup_date": "2024-01-10", "status": "Churned", "churn_date": "01/03/2024"},
    {"customer_id": "B", "signup_date": "2024-01-10", "status": "Churned", "churn_date": "01/03/2024"},
    {"customer_id": "C", "signup_date": "2024-02-20", "status": "Active"},
]
ACTIVITY = [
    ("A", "2024-01-01", "100", "2024-02-03 10:00:00"), ("A", "2024-02-01", "100", "2024-03-03 10:00:00"),
    ("A", "2024-02-01", "120", "2024-05-01 10:00:00"),  # restated later with new MRR
    ("B", "2024-01-01", "50", "2024-02-03 10:00:00"), ("B", "2024-02-01", "50", "2024-03-03 10:00:00"),
    ("B", "2024-02-01", "50", "2024-03-03 10:00:00"),  # exact repeat
    ("C", "2024-02-01", "70", "2024-03-03 10:00:00"), ("C", "2024-03-01 00:00:00", "75", "2024-04-02 10:00:00"),
    ("C", "pending", "75", "2024-04-02 10:00:00"),  # no parseable month
    ("X", "2024-03-01", "10", "2024-04-02 10:00:00"),  # account missing from the account table
]


def _activity_rows():
    return [{"customer_id": c, "month_start": m, "mrr": v, "_extracted_at": e, "is_active": "1"}
            for c, m, v, e in ACTIVITY]


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_ingest_equals_batch_after_restart(spark, scratch_dir):
    raw = raw_inputs(spark, ACCOUNTS, _activity_rows())
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    rows = [tuple(r) for r in raw.activity.collect()]
    late_first = [rows[2], rows[8]]
    rest = [r for i, r in enumerate(rows) if i not in (2, 8)]
    _write(spark, late_first, schemas.ACTIVITY_RAW, landing)
    ingest_available(spark, landing, state)
    _write(spark, rest[:4], schemas.ACTIVITY_RAW, landing)
    _write(spark, rest[4:], schemas.ACTIVITY_RAW, landing)
    out = ingest_available(spark, landing, state, max_files_per_trigger=1)
    ingest_available(spark, landing, state)  # nothing new: a no-op
    assert_same_rows(out.collect(), cleaning.clean_activity(raw.activity).collect())
    assert quarantined_rows(spark, state) == 1


def test_trend_stream_equals_batch(spark, scratch_dir):
    raw = raw_inputs(spark, ACCOUNTS, _activity_rows())
    acc_landing, act_landing = os.path.join(scratch_dir, "acc"), os.path.join(scratch_dir, "act")
    state = os.path.join(scratch_dir, "state")
    acc_rows = [tuple(r) for r in raw.accounts.collect()]
    act_rows = [tuple(r) for r in raw.activity.collect()]
    _write(spark, act_rows[:5], schemas.ACTIVITY_RAW, act_landing)
    _write(spark, acc_rows[:1], schemas.ACCOUNTS_RAW, acc_landing)
    trend_streams(spark, acc_landing, act_landing, state, raw.aliases)
    _write(spark, act_rows[5:], schemas.ACTIVITY_RAW, act_landing)
    _write(spark, acc_rows[1:], schemas.ACCOUNTS_RAW, acc_landing)
    out = trend_streams(spark, acc_landing, act_landing, state, raw.aliases)
    act = cleaning.clean_activity(raw.activity)
    expected = trend.monthly_trend(cleaning.clean_accounts(raw.accounts, act, raw.aliases), act)
    assert_same_rows(out.collect(), expected.collect())
