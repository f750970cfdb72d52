"""Exact quantiles, equal-count bands and sketches against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.operators.quantiles import exact_quantiles, text_at_rank
from churnscope.operators.risk import risk_bands_ntile


def brute(values, p):
    v = np.sort(np.asarray(values, dtype=float))
    pos = p * (len(v) - 1)
    k = int(np.floor(pos))
    hi = min(k + 1, len(v) - 1)
    return v[k] + (pos - k) * (v[hi] - v[k])


@pytest.mark.parametrize("most", [1, 40, 100_000])
def test_exact_quantiles_match_brute_force(spark, most):
    rng = np.random.default_rng(7)
    rows = []
    for g in ("a", "b", "c"):
        n = {"a": 1, "b": 2, "c": 3001}[g]
        vals = rng.normal(size=n).round(3)
        if g == "c":
            vals[:1000] = 0.5  # one value holding a third of the group
        rows += [(g, float(x)) for x in vals]
    rows += [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.05, 1 / 3, 0.5, 2 / 3, 0.95]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"], most=most).collect()}
    for g in ("a", "b", "c"):
        vals = [v for gg, v in rows if gg == g and v is not None]
        assert got[g]["n"] == len(vals)
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(brute(vals, p), abs=1e-12)


@pytest.mark.parametrize("most", [3, 100_000])
@pytest.mark.parametrize("levels", [1, 4, 100])
def test_equal_count_bands_with_ties(spark, levels, most):
    rows = [(f"k{i}", float(i % levels)) for i in range(100)]
    scored = spark.createDataFrame(rows, "customer_id string, risk_score double")
    out = risk_bands_ntile(scored, most=most).collect()
    expected = {}
    for pos, (k, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0]))):
        expected[k] = "Low risk" if pos < 34 else ("Medium risk" if pos < 67 else "High risk")
    assert {r["customer_id"]: r["risk_band"] for r in out} == expected


@pytest.mark.parametrize("accounts, bands", [(0, []), (1, ["Low risk"]), (2, ["Low risk", "Medium risk"])])
def test_equal_count_bands_of_few_accounts(spark, accounts, bands):
    scored = spark.createDataFrame([(f"k{i}", 0.5) for i in range(accounts)], "customer_id string, risk_score double")
    assert [r["risk_band"] for r in risk_bands_ntile(scored).orderBy("customer_id").collect()] == bands


def test_text_at_rank_counts_beginnings(spark):
    texts = ["a", "a", "ab", "abc", "b", "ü", "", "abd", "\U0001f600", "\uffee"]
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
    assert [text_at_rank(df, "t", i, most=1) for i in range(len(texts))] == sorted(texts, key=str.encode)


def test_quantiles_of_a_null_group_and_of_no_rows(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), ("a", float("nan"))], "g string, v double")
    assert [tuple(r) for r in exact_quantiles(df, "v", [0.5], ["g"], most=1).collect()] == [(None, 2, 1.5)]
    assert exact_quantiles(df.limit(0), "v", [0.5]).collect() == []


def test_sketch_distinct_counts_exact_for_small_sets(spark):
    from churnscope.operators.approx import HLL_LG_K
    df = spark.createDataFrame([(f"c{i}", i % 3) for i in range(250)], "k string, g int")
    est = df.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("k", HLL_LG_K)).alias("e")).collect()
    assert sorted(int(r["e"]) for r in est) == [83, 83, 84]
