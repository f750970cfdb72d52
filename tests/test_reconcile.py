"""Reconciliation statuses and label aliases on small made-up tables."""

from churnscope.operators.cleaning import with_alias


def test_many_aliases(spark):
    aliases = spark.range(20_000).selectExpr("'region' column_name", "concat('s', id) spelling", "concat('C', id) canonical")
    df = spark.createDataFrame([("S19999",), ("none",), (None,)], "region string")
    got = {r[0]: r[1] for r in with_alias(df, aliases, "region", df["region"]).collect()}
    assert got == {"S19999": "C19999", "none": None, None: None}
