"""Activity rows that cleaning drops because their month can't be read, and the
clean activity with them put back.

Such a row still names its month as a number and a year. All raw rows are grouped
once by account and month, readable or rebuilt, so that each lost row meets the row
that cleaning kept for the same month, if there is one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions import descending_text_key, parse_decimal, parse_month, parse_whole
from churnscope.operators.cleaning import ACTIVITY_TIE_COLUMNS, latest_activity_row, ordered_row, prepared_text, type_activity

_TEXT = [*ACTIVITY_TIE_COLUMNS, "_extracted_at"]


def activity_with_lost_rows(raw_activity: DataFrame) -> DataFrame:
    """One row per account and month: `kept`, the row that cleaning keeps, `lost`, the
    latest row whose month can't be read (ties to the highest MRR), the number of
    `lost_rows`, and the `outcome`: what becomes of them. It is NULL where none was lost.
    """
    number, year = parse_whole("month_number"), parse_whole("year")
    rebuilt = F.when(number.between(1, 12) & year.between(1, 9999), F.make_date(year, number, F.lit(1)))
    rows = prepared_text(raw_activity).withColumn("_read", parse_month("month_start"))
    is_lost = F.col("_read").isNull()
    mrr = parse_decimal("mrr")
    latest = ordered_row([("_latest", descending_text_key("_extracted_at")), ("_no_mrr", mrr.isNull()), ("_mrr", -mrr)], _TEXT)
    kept = F.struct(latest_activity_row().alias("row"), F.col("_extracted_at"))
    groups = rows.groupBy("customer_id", F.coalesce("_read", rebuilt).alias("month_start")).agg(
        F.min(F.when(~is_lost, kept)).alias("kept"), F.min(F.when(is_lost, latest)).alias("lost"), F.count_if(is_lost).alias("lost_rows"))
    outcome = (F.when(F.col("lost_rows") == 0, None).when(F.col("month_start").isNull(), "unplaced")
               .when(F.col("kept").isNull(), "restored")
               .when(F.col("kept._extracted_at") < F.col("lost._extracted_at"), "restated").otherwise("superseded"))
    return groups.withColumn("outcome", outcome)


def lost_activity(groups: DataFrame) -> DataFrame:
    """What became of the lost rows of each account and month."""
    return groups.filter("lost_rows > 0").select(
        "customer_id", "month_start", "lost_rows", parse_decimal("lost.mrr").alias("mrr"), "outcome")


def repaired_activity(groups: DataFrame) -> DataFrame:
    """Clean activity with restored rows added and restated ones in place of the old."""
    from_lost = F.coalesce(F.col("outcome").isin("restored", "restated"), F.lit(False))
    text = [F.when(from_lost, F.col(f"lost.{c}")).otherwise(F.col(f"kept.row.{c}")).alias(c)
            for c in ACTIVITY_TIE_COLUMNS if c != "month_start"]
    placed = groups.filter(F.col("month_start").isNotNull())
    return type_activity(placed.select("customer_id", F.col("month_start").alias("_parsed_month"), *text))


# DuckDB statement of the expected result, over the raw tables.
LOST_ACTIVITY_SQL = """
WITH p AS (SELECT trim(nullif_tok(customer_id), ws()) AS customer_id, iso_date(trim(nullif_tok(month_start), ws())) AS m,
                  whole(trim(nullif_tok(month_number), ws())) AS mn, whole(trim(nullif_tok(year), ws())) AS y,
                  CASE WHEN lenient(trim(nullif_tok(mrr), ws())) THEN TRY_CAST(trim(nullif_tok(mrr), ws()) AS DECIMAL(18,2)) END AS mrr,
                  trim(nullif_tok(_extracted_at), ws()) AS exported
           FROM activity_raw),
lost AS (SELECT *, CASE WHEN mn BETWEEN 1 AND 12 AND y BETWEEN 1 AND 9999 THEN make_date(y, mn, 1) END AS month_start FROM p WHERE m IS NULL),
ranked AS (SELECT *, count(*) OVER k AS lost_rows,
                  row_number() OVER (PARTITION BY customer_id, month_start ORDER BY exported DESC, mrr DESC NULLS LAST) AS i
           FROM lost WINDOW k AS (PARTITION BY customer_id, month_start)),
kept AS (SELECT customer_id, date_trunc('month', m)::DATE AS month_start, max(exported) AS exported FROM p WHERE m IS NOT NULL GROUP BY 1, 2)
SELECT r.customer_id, r.month_start, r.lost_rows, r.mrr,
       CASE WHEN r.month_start IS NULL THEN 'unplaced' WHEN k.month_start IS NULL THEN 'restored'
            WHEN k.exported < r.exported THEN 'restated' ELSE 'superseded' END AS outcome
FROM ranked r LEFT JOIN kept k ON k.customer_id IS NOT DISTINCT FROM r.customer_id AND k.month_start = r.month_start
WHERE i = 1
"""
