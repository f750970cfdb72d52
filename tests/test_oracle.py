"""Each query against an independently written DuckDB statement of its
result, over the same raw tables."""

import pytest

from churnscope import jobs
from churnscope.operators import (
    audit, features,
    
)
from tests.helpers import assert_same_rows, duckdb_rows


def test_quality_audit_counts(spark, sf001):
    df = jobs.quality_audit_report(spark, sf001)
    _, expected = duckdb_rows(sf001, audit.QUALITY_AUDIT_REPORT_COUNTS_SQL, clean=False)
    assert_same_rows(df.select("issue", "rows_affected").collect(), expected)
    assert df.count() == 12
