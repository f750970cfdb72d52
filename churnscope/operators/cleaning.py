"""Cleaning the raw exports into typed tables with one row per key.

Deduplication keeps the first row of each key by the tie-break rules. Spark limits each
map task to one row per key before the shuffle, so a key holding a large share of
the rows never lands in one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope import schemas
from churnscope.functions import (
    descending_text_key, map_null_tokens, pack_text, packed_text, parse_date, parse_decimal,
    parse_money, parse_month, parse_number, parse_timestamp, parse_whole, title_case, trim_ws,
)

MAX_SEATS = 10000


def normalize_null_tokens(raw: DataFrame, columns=None) -> DataFrame:
    """Replace null tokens ('', 'n/a', 'N/A', 'NA', 'null', 'None') by NULL."""
    columns = columns or raw.columns
    return raw.withColumns({c: map_null_tokens(c) for c in columns})


def trim_text(df: DataFrame, columns=None) -> DataFrame:
    """Trim white space, tabs included, from text columns."""
    columns = columns or df.columns
    return df.withColumns({c: trim_ws(c) for c in columns})


def prepared_text(raw: DataFrame) -> DataFrame:
    """Null tokens mapped, then every value trimmed: the text the cleaning
    rules and tie-breaks look at."""
    return trim_text(normalize_null_tokens(raw))


def ordered_row(order_fields: list, columns: list) -> Column:
    """A struct of `columns` that sorts by `order_fields`, (name, column) pairs,
    then by the columns themselves (ascending, NULL last)."""
    fields = [c.alias(n) for n, c in order_fields]
    for c in columns:
        fields += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    return F.struct(*fields)


def keep_one_per_key(df: DataFrame, keys: list, order: list, columns: list) -> DataFrame:
    """Keep one row per key: the one that comes first by `order`, pairs of a
    column and its sort function, and then by the text `columns` (ascending, NULL last).

    Spark picks the first row of a key in each map task and then among those, so
    heavily repeated keys are reduced before the shuffle. The columns travel packed
    into one text, as sorting and shuffling these rows is most of the cost of cleaning.
    """
    fields = {f"_order_{i}": c for i, c in enumerate(order)}
    rows = df.select(*keys, *[c.alias(n) for n, (c, _) in fields.items()], pack_text(columns).alias("_row"))
    first = Window.partitionBy(*keys).orderBy(*[sort(n) for n, (_, sort) in fields.items()], "_row")
    kept = rows.withColumn("_place", F.row_number().over(first)).filter(F.col("_place") == 1)
    return kept.select(*keys, *[packed_text("_row", i).alias(c) for i, c in enumerate(columns)])


ACTIVITY_TIE_COLUMNS = [c for c in schemas.ACTIVITY_COLUMNS if c not in ("customer_id", "_extracted_at")]


def latest_activity_row() -> Column:
    """The row of prepared activity text as a struct that sorts first for the
    version to keep: the latest `_extracted_at` text, ties to the row whose other
    columns sort first as text."""
    return ordered_row([("_latest", descending_text_key("_extracted_at"))], ACTIVITY_TIE_COLUMNS)


def latest_month(raw_activity: DataFrame) -> DataFrame:
    """One row with the latest month of the raw activity. Deduplication keeps
    every account-month, so this needs only one column and no shuffle of rows."""
    return prepared_text(raw_activity.select("month_start")).agg(F.max(parse_month("month_start")).alias("latest_month"))


def keep_latest_activity(keyed: DataFrame, month_col: str = "_month", keep_time: bool = False) -> DataFrame:
    """One row per (customer_id, month_col): the latest `_extracted_at` text
    wins, remaining ties go to the row whose other columns sort first as text
    in schema order (NULL last). Input is prepared text with a parsed month.
    `_extracted_at` itself is left out unless `keep_time` is set."""
    order = [(F.col("_extracted_at"), F.desc_nulls_first)]
    columns = ACTIVITY_TIE_COLUMNS + ["_extracted_at"] * keep_time
    return keep_one_per_key(keyed, ["customer_id", month_col], order, columns)


def dedupe_activity(prepared: DataFrame) -> DataFrame:
    """Deduplicated activity text rows with their parsed month; rows without
    a parseable month are dropped."""
    keyed = prepared.withColumn("_month", parse_month("month_start")).filter(F.col("_month").isNotNull())
    return keep_latest_activity(keyed).withColumnRenamed("_month", "_parsed_month")


def type_activity(text: DataFrame) -> DataFrame:
    """Typed clean activity from deduplicated text rows."""
    adoption = parse_number("adoption_rate")
    month = F.col("_parsed_month") if "_parsed_month" in text.columns else parse_month("month_start")
    return text.select(
        F.col("customer_id"),
        month.alias("month_start"),
        parse_whole("month_number").alias("month_number"),
        parse_whole("year").alias("year"),
        parse_whole("tenure_month").alias("tenure_month"),
        parse_decimal("mrr").alias("mrr"),
        parse_whole("seats").alias("seats"),
        parse_whole("active_users").alias("active_users"),
        F.when(adoption > 1, adoption / 100).otherwise(adoption).alias("adoption_rate"),
        parse_whole("support_tickets").alias("support_tickets"),
        parse_number("nps_score").alias("nps_score"),
        parse_whole("is_active").alias("is_active"),
    )


def clean_activity(raw_activity: DataFrame) -> DataFrame:
    """Clean monthly activity: null tokens, trimming, one row per account and
    month, lenient typing, percent-scale adoption rescaled, helper columns
    (names starting with '_') dropped. Orphan accounts are kept."""
    return type_activity(dedupe_activity(prepared_text(raw_activity)))


def unparseable_months(raw_activity: DataFrame) -> DataFrame:
    """Raw activity rows (after null-token mapping) whose month does not parse."""
    prepared = prepared_text(raw_activity)
    return prepared.filter(parse_month("month_start").isNull())


def dedupe_accounts(prepared: DataFrame) -> DataFrame:
    """One row per customer_id: earliest parsed signup date (NULL last), then
    the row whose other columns sort first as text in schema order."""
    others = [c for c in schemas.ACCOUNT_COLUMNS if c != "customer_id"]
    signup = parse_date("signup_date")
    order = [(signup, F.asc_nulls_last)]
    return keep_one_per_key(prepared, ["customer_id"], order, others)


def with_alias(df: DataFrame, aliases: DataFrame, column_name: str, value) -> DataFrame:
    """Add `_alias_<column_name>`: the canonical label of the lower-case value by
    the alias table's rows for that column, NULL where it lists none."""
    found = (aliases.filter(F.col("column_name") == column_name).groupBy(F.col("spelling").alias("_spelling"))
             .agg(F.min("canonical").alias(f"_alias_{column_name}")))
    return df.join(found, F.lower(value) == F.col("_spelling"), "left").drop("_spelling")


def type_accounts(text: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed account columns from deduplicated, trimmed text rows."""
    text = with_alias(text, aliases, "region", F.col("region"))
    seats = parse_whole("seats")
    mrr = parse_money("mrr_at_signup")
    signup = parse_date("signup_date")
    churn = parse_date("churn_date")
    return text.select(
        F.col("customer_id"),
        signup.alias("signup_date"),
        title_case("plan_tier").alias("plan_tier"),
        F.col("industry"),
        F.col("country"),
        F.coalesce("_alias_region", "region").alias("region"),
        F.upper("company_size").alias("company_size"),
        F.when(seats <= MAX_SEATS, seats).alias("seats"),
        title_case("billing_cycle").alias("billing_cycle"),
        F.col("acquisition_channel"),
        parse_number("discount_pct").alias("discount_pct"),
        F.when(mrr >= 0, mrr).alias("mrr_at_signup"),
        title_case("status").alias("status"),
        F.when(~F.coalesce(churn < signup, F.lit(False)), churn).alias("churn_date"),
        F.col("churn_reason"),
        parse_whole("tenure_months").alias("reported_tenure"),
        parse_number("nps_score").alias("nps_score"),
        parse_timestamp("last_login_date").alias("last_login_date"),
        parse_whole("seats_current").alias("seats_current"),
    )


def activity_months(clean_act: DataFrame) -> DataFrame:
    """Distinct active months per account (clean activity has one row per
    account and month, so a count is a distinct count)."""
    return clean_act.groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("active_months"))


def clean_accounts(raw_accounts: DataFrame, clean_act: DataFrame, aliases: DataFrame,
                   keep_reported_tenure: bool = False) -> DataFrame:
    """Clean accounts: null tokens, trimming, one row per account, label casing
    and aliases, money, seats and dates parsed, invalid values nulled, and
    tenure rebuilt as the number of distinct clean activity months (0 if none)."""
    typed = type_accounts(dedupe_accounts(prepared_text(raw_accounts)), aliases)
    joined = typed.join(activity_months(clean_act), "customer_id", "left")
    out = joined.withColumn("tenure_months", F.coalesce("active_months", F.lit(0)).cast("int"))
    cols = schemas.ACCOUNT_COLUMNS + (["reported_tenure"] if keep_reported_tenure else [])
    return out.select(*cols)


# DuckDB statement of the clean layer, written from the same rules as the
# operators above: CTEs `clean_activity` and `clean_accounts` over the raw
# tables `activity_raw`, `accounts_raw` and `label_aliases`. Used as an
# independent statement of the expected results in tests.
CLEAN_LAYER_SQL = r"""
act_text AS (
  SELECT
    trim(nullif_tok(customer_id), ws()) AS customer_id, trim(nullif_tok(month_start), ws()) AS month_start,
    trim(nullif_tok(month_number), ws()) AS month_number, trim(nullif_tok("year"), ws()) AS "year",
    trim(nullif_tok(tenure_month), ws()) AS tenure_month, trim(nullif_tok(mrr), ws()) AS mrr,
    trim(nullif_tok(seats), ws()) AS seats, trim(nullif_tok(active_users), ws()) AS active_users,
    trim(nullif_tok(adoption_rate), ws()) AS adoption_rate, trim(nullif_tok(support_tickets), ws()) AS support_tickets,
    trim(nullif_tok(nps_score), ws()) AS nps_score, trim(nullif_tok(is_active), ws()) AS is_active,
    trim(nullif_tok(_extracted_at), ws()) AS _extracted_at
  FROM activity_raw
),
act_ranked AS (
  SELECT *, iso_date(month_start) AS m,
    row_number() OVER (PARTITION BY customer_id, iso_date(month_start)
      ORDER BY _extracted_at DESC, month_start NULLS LAST, month_number NULLS LAST, "year" NULLS LAST,
               tenure_month NULLS LAST, mrr NULLS LAST, seats NULLS LAST, active_users NULLS LAST,
               adoption_rate NULLS LAST, support_tickets NULLS LAST, nps_score NULLS LAST, is_active NULLS LAST) AS rn
  FROM act_text
),
clean_activity AS (
  SELECT customer_id, m AS month_start, whole(month_number) AS month_number, whole("year") AS "year",
    whole(tenure_month) AS tenure_month,
    CASE WHEN lenient(mrr) THEN TRY_CAST(mrr AS DECIMAL(18,2)) END AS mrr,
    whole(seats) AS seats, whole(active_users) AS active_users,
    CASE WHEN num(adoption_rate) > 1 THEN num(adoption_rate) / 100 ELSE num(adoption_rate) END AS adoption_rate,
    whole(support_tickets) AS support_tickets, num(nps_score) AS nps_score, whole(is_active) AS is_active
  FROM act_ranked WHERE m IS NOT NULL AND rn = 1
),
acc_text AS (
  SELECT
    trim(nullif_tok(customer_id), ws()) AS customer_id, trim(nullif_tok(signup_date), ws()) AS signup_date,
    trim(nullif_tok(plan_tier), ws()) AS plan_tier, trim(nullif_tok(industry), ws()) AS industry,
    trim(nullif_tok(country), ws()) AS country, trim(nullif_tok(region), ws()) AS region,
    trim(nullif_tok(company_size), ws()) AS company_size, trim(nullif_tok(seats), ws()) AS seats,
    trim(nullif_tok(billing_cycle), ws()) AS billing_cycle,
    trim(nullif_tok(acquisition_channel), ws()) AS acquisition_channel,
    trim(nullif_tok(discount_pct), ws()) AS discount_pct, trim(nullif_tok(mrr_at_signup), ws()) AS mrr_at_signup,
    trim(nullif_tok(status), ws()) AS status, trim(nullif_tok(churn_date), ws()) AS churn_date,
    trim(nullif_tok(churn_reason), ws()) AS churn_reason, trim(nullif_tok(tenure_months), ws()) AS tenure_months,
    trim(nullif_tok(nps_score), ws()) AS nps_score, trim(nullif_tok(last_login_date), ws()) AS last_login_date,
    trim(nullif_tok(seats_current), ws()) AS seats_current
  FROM accounts_raw
),
acc_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY any_date(signup_date) NULLS LAST, signup_date NULLS LAST, plan_tier NULLS LAST, industry NULLS LAST,
               country NULLS LAST, region NULLS LAST, company_size NULLS LAST, seats NULLS LAST,
               billing_cycle NULLS LAST, acquisition_channel NULLS LAST, discount_pct NULLS LAST,
               mrr_at_signup NULLS LAST, status NULLS LAST, churn_date NULLS LAST, churn_reason NULLS LAST,
               tenure_months NULLS LAST, nps_score NULLS LAST, last_login_date NULLS LAST,
               seats_current NULLS LAST) AS rn
  FROM acc_text
),
activity_months AS (
  SELECT customer_id, count(*) AS n FROM clean_activity GROUP BY customer_id
),
clean_accounts AS (
  SELECT a.customer_id, any_date(a.signup_date) AS signup_date, title(a.plan_tier) AS plan_tier,
    a.industry, a.country, coalesce(al.canonical, a.region) AS region, upper(a.company_size) AS company_size,
    CASE WHEN whole(a.seats) <= 10000 THEN whole(a.seats) END AS seats, title(a.billing_cycle) AS billing_cycle,
    a.acquisition_channel, num(a.discount_pct) AS discount_pct,
    CASE WHEN money(a.mrr_at_signup) >= 0 THEN money(a.mrr_at_signup) END AS mrr_at_signup,
    title(a.status) AS status,
    CASE WHEN any_date(a.churn_date) < any_date(a.signup_date) THEN NULL ELSE any_date(a.churn_date) END AS churn_date,
    a.churn_reason, CAST(coalesce(m.n, 0) AS INTEGER) AS tenure_months, num(a.nps_score) AS nps_score,
    any_ts(a.last_login_date) AS last_login_date, whole(a.seats_current) AS seats_current,
    whole(a.tenure_months) AS reported_tenure
  FROM acc_ranked a
  LEFT JOIN (SELECT DISTINCT spelling, canonical FROM label_aliases WHERE column_name = 'region') al
    ON al.spelling = lower(a.region)
  LEFT JOIN activity_months m ON m.customer_id = a.customer_id
  WHERE a.rn = 1
)
"""

# DuckDB macros used by CLEAN_LAYER_SQL; run once per connection.
CLEAN_LAYER_MACROS = r"""
CREATE OR REPLACE MACRO nullif_tok(x) AS CASE WHEN x IN ('', 'n/a', 'N/A', 'NA', 'null', 'None') THEN NULL ELSE x END;
CREATE OR REPLACE MACRO ws() AS ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11);
CREATE OR REPLACE MACRO lenient(x) AS regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?');
CREATE OR REPLACE MACRO num(x) AS CASE WHEN lenient(x) THEN TRY_CAST(x AS DOUBLE) END;
CREATE OR REPLACE MACRO whole(x) AS CASE WHEN num(x) = floor(num(x)) THEN TRY_CAST(num(x) AS INTEGER) END;
CREATE OR REPLACE MACRO money(x) AS CASE WHEN lenient(regexp_replace(x, '[^0-9.\-]', '', 'g'))
  THEN TRY_CAST(regexp_replace(x, '[^0-9.\-]', '', 'g') AS DECIMAL(18,2)) END;
CREATE OR REPLACE MACRO any_ts(x) AS CASE
  WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(x, '%Y-%m-%d')
  WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(x, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(x, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(x, '%d/%m/%Y') END;
CREATE OR REPLACE MACRO any_date(x) AS CAST(any_ts(x) AS DATE);
CREATE OR REPLACE MACRO iso_date(x) AS CAST(CASE
  WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(x, '%Y-%m-%d')
  WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(x, '%Y-%m-%d %H:%M:%S') END AS DATE);
CREATE OR REPLACE MACRO title(x) AS array_to_string(list_transform(string_split(lower(x), ' '),
  lambda w: upper(w[1]) || w[2:]), ' ');
"""


def with_clean_layer(sql: str) -> str:
    """Prefix a DuckDB query over `clean_accounts` / `clean_activity` with the
    clean-layer CTEs; the query may add CTEs of its own after a comma."""
    body = sql.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + CLEAN_LAYER_SQL + ",\n" + body[5:]
    return "WITH " + CLEAN_LAYER_SQL + "\n" + body
