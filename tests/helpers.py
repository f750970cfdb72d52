"""Shared helpers: build raw tables from rows, run DuckDB statements and
compare results as multisets with a float tolerance."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from churnscope import schemas
from churnscope.operators.cleaning import CLEAN_LAYER_MACROS, with_clean_layer
from churnscope.sources import RawInputs

TABLES = ["accounts_raw", "activity_raw", "label_aliases", "risk_weights", "kpi_reports"]

ALIASES = [
    ("region", "emea", "Europe"), ("region", "europe", "Europe"), ("region", "apac", "Asia Pacific"),
    ("region", "asia pacific", "Asia Pacific"), ("region", "latam", "Latin America"),
    ("region", "latin america", "Latin America"), ("region", "north america", "North America"),
    ("plan_tier", "starter", "Starter"), ("plan_tier", "growth", "Growth"),
    ("billing_cycle", "monthly", "Monthly"), ("status", "active", "Active"), ("status", "churned", "Churned"),
]

WEIGHTS = [("final_adoption", -2.0, "a"), ("final_tickets", 1.0, "t"), ("final_nps", -1.2, "n"),
           ("final_mrr", 1.0, "m"), ("tenure_months", -0.8, "u"), ("discount_pct", 0.6, "d")]


def raw_inputs(spark, accounts: list[dict], activity: list[dict], aliases=ALIASES, weights=WEIGHTS) -> RawInputs:
    """Raw inputs from dict rows; missing columns are NULL text."""
    acc = spark.createDataFrame([tuple(r.get(c) for c in schemas.ACCOUNT_COLUMNS) for r in accounts],
                                schemas.ACCOUNTS_RAW)
    act = spark.createDataFrame([tuple(r.get(c) for c in schemas.ACTIVITY_COLUMNS) for r in activity],
                                schemas.ACTIVITY_RAW)
    return RawInputs(
        accounts=acc, activity=act,
        aliases=spark.createDataFrame(aliases, schemas.LABEL_ALIASES),
        weights=spark.createDataFrame(weights, schemas.RISK_WEIGHTS),
        kpi_reports=spark.createDataFrame([], schemas.KPI_REPORTS),
    )


def duckdb_rows(data_dir: str, sql: str, clean: bool = True):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    for stmt in CLEAN_LAYER_MACROS.split(";"):
        if stmt.strip():
            con.execute(stmt)
    cur = con.execute(with_clean_layer(sql) if clean else sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-6):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.date) and not isinstance(b, datetime.datetime):
        return a.date() == b
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)


def assert_same_rows(actual, expected, rel=1e-6):
    """Rows equal as multisets, floats within a relative tolerance."""
    a = sorted((tuple(r) for r in actual), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
