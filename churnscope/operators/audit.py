"""Data-quality audit of the raw exports, before any deduplication.

Every profile is one conditional aggregate over a table (plus one
aggregation for duplicate counts), not one pass per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope import schemas
from churnscope.functions import (
    is_plain_number, is_valid_date_text, pack_text, parse_decimal, parse_money, parse_month, parse_number, pct, title_case,
    trim_ws,
)
from churnscope.operators.cleaning import normalize_null_tokens, with_alias

ACCOUNT_LABELS = ["plan_tier", "industry", "country", "region", "company_size", "billing_cycle",
                  "acquisition_channel", "status", "churn_reason"]
ACCOUNT_NUMERIC = ["seats", "discount_pct", "mrr_at_signup", "tenure_months", "nps_score", "seats_current"]
ACTIVITY_NUMERIC = ["month_number", "year", "tenure_month", "mrr", "seats", "active_users", "adoption_rate",
                    "support_tickets", "nps_score", "is_active"]
DATE_COLUMNS = [("accounts_raw", "signup_date"), ("accounts_raw", "churn_date"),
                ("accounts_raw", "last_login_date"), ("activity_raw", "month_start")]
ISO_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _long(df: DataFrame, table: str, columns, metrics) -> DataFrame:
    """One aggregate over `df` computing `metrics(col)` for each column,
    returned as one row per (table_name, column_name)."""
    aggs, names = [], None
    for c in columns:
        m = metrics(c)
        names = [n for n, _ in m]
        aggs += [e.alias(f"{c}__{n}") for n, e in m]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                              *[F.col(f"{c}__{n}").alias(n) for n in names]) for c in columns])
    return wide.select(F.inline(rows))


def duplicate_counts(raw: DataFrame, table: str, key) -> DataFrame:
    """Rows, surplus identical rows, distinct keys (NULL is one value) and
    surplus rows per key, on null-token-mapped text without trimming. One
    grouping by row content feeds all three counts: distinct keys of the
    rows are the distinct keys of the distinct rows."""
    mapped = normalize_null_tokens(raw)
    by_content = mapped.groupBy(*mapped.columns).agg(F.count(F.lit(1)).alias("_c"))
    rows = by_content.agg(F.sum("_c").alias("total_rows"), F.count(F.lit(1)).alias("_distinct"))
    keys = by_content.select(*key).distinct().agg(F.count(F.lit(1)).alias("distinct_keys"))
    out = rows.crossJoin(keys).select(
        F.lit(table).alias("table_name"), F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        "_distinct", "distinct_keys")
    return out.select(
        "table_name", "total_rows", (F.col("total_rows") - F.col("_distinct")).alias("duplicate_rows"),
        "distinct_keys", (F.col("total_rows") - F.col("distinct_keys")).alias("duplicate_key_rows"))


def duplicate_profile(raw_acc: DataFrame, raw_act: DataFrame) -> DataFrame:
    return duplicate_counts(raw_acc, "accounts_raw", ["customer_id"]).unionByName(
        duplicate_counts(raw_act, "activity_raw", ["customer_id", "month_start"]))


def label_profile(raw_acc: DataFrame, columns=ACCOUNT_LABELS, n: int = 8) -> DataFrame:
    """Distinct raw spellings per label column and the first n in code-point
    order. Only n values per column and partition survive the partial limit
    before the shuffle."""
    from pyspark.sql import Window
    mapped = normalize_null_tokens(raw_acc, columns)
    long = mapped.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("_s")
    ).select("_s.*").filter(F.col("value").isNotNull()).distinct()
    counts = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    w = Window.partitionBy("column_name").orderBy("value")
    first = (long.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
             .groupBy("column_name").agg(F.array_sort(F.collect_list("value")).alias("first_values")))
    spine = raw_acc.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return spine.join(counts, "column_name", "left").join(first, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        F.coalesce("first_values", F.array().cast("array<string>")).alias("first_values"))


CASED = {"plan_tier": "title", "billing_cycle": "title", "status": "title", "company_size": "upper"}


def noncanonical_labels(raw_acc: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw label values that differ from their canonical spelling, and those
    written as a known alias of another spelling."""
    mapped = normalize_null_tokens(raw_acc)
    columns = ["plan_tier", "billing_cycle", "status", "company_size", "region"]
    for c in columns:
        mapped = with_alias(mapped, aliases, c, trim_ws(c))

    def canonical(c):
        t = trim_ws(c)
        if c == "region":
            return F.coalesce(F.col("_alias_region"), t)
        return F.upper(t) if CASED[c] == "upper" else title_case(t)

    def metrics(c):
        v = F.col(c)
        t = trim_ws(c)
        alias_hit = F.coalesce(F.col(f"_alias_{c}") != t, F.lit(False))
        return [("noncanonical_rows", F.count_if(v.isNotNull() & (v != canonical(c)))),
                ("alias_rows", F.count_if(v.isNotNull() & alias_hit))]

    return _long(mapped, "accounts_raw", columns, metrics).drop("table_name")


def nonnumeric_profile(raw_acc: DataFrame, raw_act: DataFrame) -> DataFrame:
    """Per numeric raw column: missing values, non-null values that are not
    plain numbers, and values written with a leading '$'."""
    def metrics(c):
        v = F.col(c)
        return [("missing", F.count_if(v.isNull())),
                ("unparseable", F.count_if(v.isNotNull() & ~is_plain_number(v))),
                ("dollar_prefixed", F.count_if(trim_ws(v).startswith("$")))]

    return _long(normalize_null_tokens(raw_acc), "accounts_raw", ACCOUNT_NUMERIC, metrics).unionByName(
        _long(normalize_null_tokens(raw_act), "activity_raw", ACTIVITY_NUMERIC, metrics))


def _date_tables(raw_acc, raw_act):
    return {"accounts_raw": normalize_null_tokens(raw_acc), "activity_raw": normalize_null_tokens(raw_act)}


def date_format_profile(raw_acc: DataFrame, raw_act: DataFrame) -> DataFrame:
    """Per raw date column: ISO-form values, slash-written values, other text
    and missing values (form only, not calendar validity)."""
    def metrics(c):
        t = trim_ws(c)
        iso = t.rlike(ISO_FORM)
        slash = ~iso & t.contains("/")
        return [("iso_values", F.count_if(iso)), ("slash_values", F.count_if(slash)),
                ("other_values", F.count_if(t.isNotNull() & ~iso & ~slash)),
                ("missing_values", F.count_if(t.isNull()))]

    tables = _date_tables(raw_acc, raw_act)
    parts = [_long(tables["accounts_raw"], "accounts_raw", ["signup_date", "churn_date", "last_login_date"], metrics),
             _long(tables["activity_raw"], "activity_raw", ["month_start"], metrics)]
    return parts[0].unionByName(parts[1])


def date_parse_yield(raw_acc: DataFrame, raw_act: DataFrame) -> DataFrame:
    """Per raw date column: values in, values that are real dates in an
    accepted format, and values lost."""
    def metrics(c):
        t = trim_ws(c)
        return [("values_in", F.count_if(t.isNotNull())), ("parsed", F.count_if(is_valid_date_text(t)))]

    tables = _date_tables(raw_acc, raw_act)
    out = _long(tables["accounts_raw"], "accounts_raw", ["signup_date", "churn_date", "last_login_date"], metrics)
    out = out.unionByName(_long(tables["activity_raw"], "activity_raw", ["month_start"], metrics))
    return out.withColumn("unparseable", F.col("values_in") - F.col("parsed"))


def missing_profile(raw_acc: DataFrame, raw_act: DataFrame) -> DataFrame:
    """Null count and percent per raw column; nulls expected by design (the
    churn date and reason of an active account) are counted apart."""
    acc = normalize_null_tokens(raw_acc)
    act = normalize_null_tokens(raw_act)
    active = F.lower(trim_ws("status")) == "active"
    expected_cols = {"churn_date", "churn_reason"}

    def acc_metrics(c):
        v = F.col(c)
        exp = F.count_if(v.isNull() & F.coalesce(active, F.lit(False))) if c in expected_cols else F.lit(0).cast("bigint")
        return [("_nulls", F.count_if(v.isNull())), ("expected_missing", exp), ("_rows", F.count(F.lit(1)))]

    def act_metrics(c):
        return [("_nulls", F.count_if(F.col(c).isNull())), ("expected_missing", F.lit(0).cast("bigint")),
                ("_rows", F.count(F.lit(1)))]

    out = _long(acc, "accounts_raw", schemas.ACCOUNT_COLUMNS, acc_metrics).unionByName(
        _long(act, "activity_raw", schemas.ACTIVITY_COLUMNS, act_metrics))
    missing = F.col("_nulls") - F.col("expected_missing")
    return out.select("table_name", "column_name", missing.alias("missing"),
                      pct(missing, "_rows").alias("missing_pct"), "expected_missing")


def range_violations(raw_acc: DataFrame, raw_act: DataFrame) -> DataFrame:
    """Negative money and seat counts above 10,000 in the raw exports."""
    def counts(df, table, money):
        m = normalize_null_tokens(df)
        wide = m.agg(F.count_if(parse_money(money) < 0).alias("negative_mrr"),
                     F.count_if(parse_number(trim_ws("seats")) > 10000).alias("oversized_seats"))
        return wide.unpivot([], ["negative_mrr", "oversized_seats"], "rule", "violations").select(
            F.lit(table).alias("table_name"), "rule", "violations")

    return counts(raw_acc, "accounts_raw", "mrr_at_signup").unionByName(counts(raw_act, "activity_raw", "mrr"))


def scale_mix_profile(raw_act: DataFrame) -> DataFrame:
    """Adoption values stored as a percent (above 1), as a fraction (0 to 1)
    and anything else."""
    m = normalize_null_tokens(raw_act, ["adoption_rate"])
    v = parse_number(trim_ws("adoption_rate"))
    return m.agg(F.count_if(v > 1).alias("percent_scale"), F.count_if((v >= 0) & (v <= 1)).alias("fraction_scale"),
                 F.count_if(~F.coalesce(v >= 0, F.lit(False))).alias("other"))


TREATMENTS = {
    "account_duplicates": "Removed: one row kept per account",
    "activity_duplicates": "Removed: one row kept per account and month",
    "plan_spelling": "Trimmed and title-cased",
    "mrr_text": "Symbols stripped and parsed; unparseable left missing",
    "seats_text": "Parsed as whole numbers; missing seats fall back to current seats",
    "slash_churn_dates": "Parsed day-first (d/M/yyyy)",
    "active_blank_reason": "Expected: active accounts have no churn reason",
    "missing_nps": "Left missing; ignored in means",
    "missing_last_login": "Left missing",
    "negative_mrr": "Set to missing",
    "oversized_seats": "Seats above 10,000 set to missing",
    "percent_adoption": "Divided by 100",
}


def _issue_counts(raw: DataFrame, duplicates: str, issues: dict) -> DataFrame:
    """One row: surplus identical rows, and the rows for which each condition holds."""
    rows = normalize_null_tokens(raw)
    content = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return content.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias(duplicates),
                       *[F.coalesce(F.sum(F.when(c, F.col("_copies"))), F.lit(0)).alias(i) for i, c in issues.items()])


#: Issues that stand for blanks expected by design.
EXPECTED_ISSUES = ["active_blank_reason"]


def quality_audit_report(raw_acc: DataFrame, raw_act: DataFrame) -> DataFrame:
    """The twelve-row issue log: area, issue, rows affected and treatment.
    Each raw table is read once: rows are counted by their content, and every issue
    is a sum over these counts."""
    plan = F.col("plan_tier")
    adoption = parse_number(trim_ws("adoption_rate"))
    wide = _issue_counts(raw_acc, "account_duplicates", {
        "plan_spelling": plan.isNotNull() & (plan != title_case(trim_ws(plan))),
        "mrr_text": F.col("mrr_at_signup").isNull() | ~is_plain_number("mrr_at_signup"),
        "seats_text": F.col("seats").isNull() | ~is_plain_number("seats"),
        "slash_churn_dates": F.col("churn_date").contains("/"),
        "active_blank_reason": (F.lower(trim_ws("status")) == "active") & F.col("churn_reason").isNull(),
        "missing_nps": F.col("nps_score").isNull(),
        "missing_last_login": F.col("last_login_date").isNull(),
        "negative_mrr": parse_money("mrr_at_signup") < 0,
        "oversized_seats": parse_number(trim_ws("seats")) > 10000,
    }).crossJoin(_issue_counts(raw_act, "activity_duplicates", {"percent_adoption": adoption > 1}))
    order = ["account_duplicates", "activity_duplicates", "plan_spelling", "mrr_text", "seats_text",
             "slash_churn_dates", "active_blank_reason", "missing_nps", "missing_last_login", "negative_mrr",
             "oversized_seats", "percent_adoption"]
    area = {i: ("activity" if i in ("activity_duplicates", "percent_adoption") else "accounts") for i in order}
    rows = F.array(*[F.struct(F.lit(area[i]).alias("area"), F.lit(i).alias("issue"),
                              F.col(i).cast("bigint").alias("rows_affected"),
                              F.lit(TREATMENTS[i]).alias("treatment")) for i in order])
    return wide.select(F.inline(rows))


def _parsed_raw_activity(raw_act: DataFrame) -> DataFrame:
    act = normalize_null_tokens(raw_act)
    return act.withColumn("_month", parse_month(trim_ws("month_start")))


def activity_quality_by_month(raw_act: DataFrame) -> DataFrame:
    """Per reported month (NULL for unparseable months): raw rows, surplus
    identical rows, restated account keys, percent-scale adoption, missing
    NPS and rows delivered two or more months after their month."""
    act = _parsed_raw_activity(raw_act)
    cols = schemas.ACTIVITY_COLUMNS
    adoption = parse_number(trim_ws("adoption_rate"))
    extracted = F.try_to_timestamp(trim_ws("_extracted_at"), F.lit("yyyy-MM-dd HH:mm:ss"))
    late = F.coalesce(extracted >= F.trunc(F.add_months(F.col("_month"), 2), "month").cast("timestamp"),
                       F.lit(False))
    # Packed, equal rows meet at a fraction of the cost of thirteen columns.
    versions = act.groupBy("customer_id", "_month", pack_text(cols).alias("_row")).agg(
        F.count(F.lit(1)).alias("_c"),
        F.first(adoption > 1).alias("_pct"), F.first(F.col("nps_score").isNull()).alias("_nonps"),
        F.first(late).alias("_late"))
    per_month = versions.groupBy("_month").agg(
        F.sum("_c").alias("raw_rows"), F.sum(F.col("_c") - 1).alias("duplicate_rows"),
        F.sum(F.when(F.col("_pct"), F.col("_c")).otherwise(0)).alias("percent_adoption"),
        F.sum(F.when(F.col("_nonps"), F.col("_c")).otherwise(0)).alias("missing_nps"),
        F.sum(F.when(F.col("_late"), F.col("_c")).otherwise(0)).alias("late_rows"))
    restated = (versions.groupBy("_month", "customer_id").agg(F.count(F.lit(1)).alias("_v"))
                .groupBy("_month").agg(F.count_if(F.col("_v") > 1).alias("restated_keys")))
    out = per_month.join(restated, per_month["_month"].eqNullSafe(restated["_month"]), "left").select(
        per_month["_month"].alias("month"), "raw_rows", "duplicate_rows",
        F.coalesce("restated_keys", F.lit(0)).alias("restated_keys"),
        "percent_adoption", "missing_nps", "late_rows")
    return out.select("month", *[F.col(c).cast("bigint").alias(c) for c in
                                 ["raw_rows", "duplicate_rows", "restated_keys", "percent_adoption",
                                  "missing_nps", "late_rows"]])


def activity_restatements(raw_act: DataFrame, clean_act: DataFrame) -> DataFrame:
    """Account-months delivered in more than one distinct version: how many,
    the span of delivery times, the MRR range and the MRR that was kept."""
    act = _parsed_raw_activity(raw_act).filter(F.col("_month").isNotNull())
    own = ["customer_id", "_month", "_extracted_at", "mrr"]
    rest = [c for c in schemas.ACTIVITY_COLUMNS if c not in own]
    versions = act.select(*own, pack_text(rest).alias("_rest")).distinct()
    money = parse_decimal(trim_ws("mrr"))
    keyed = versions.groupBy(trim_ws("customer_id").alias("customer_id"), F.col("_month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_extracted_at").alias("first_extracted_at"), F.max("_extracted_at").alias("last_extracted_at"),
        F.min(money).alias("min_mrr"), F.max(money).alias("max_mrr")).filter(F.col("versions") > 1)
    kept = clean_act.select("customer_id", "month_start", F.col("mrr").alias("kept_mrr"))
    return keyed.join(kept, ["customer_id", "month_start"], "left")


# DuckDB statements of the expected results over the raw tables, using the
# clean-layer macros (see cleaning.CLEAN_LAYER_MACROS).
def _mapped_sql(table, columns):
    return "SELECT " + ", ".join(f'nullif_tok("{c}") AS "{c}"' for c in columns) + f" FROM {table}"


_MAPPED_CTES = (f"WITH a AS ({_mapped_sql('accounts_raw', schemas.ACCOUNT_COLUMNS)}),\n"
                f"t AS ({_mapped_sql('activity_raw', schemas.ACTIVITY_COLUMNS)})")

DUPLICATE_PROFILE_SQL = _MAPPED_CTES + """
SELECT 'accounts_raw' AS table_name, (SELECT count(*) FROM a) AS total_rows,
       (SELECT count(*) FROM a) - (SELECT count(*) FROM (SELECT DISTINCT * FROM a)) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM a)) AS distinct_keys,
       (SELECT count(*) FROM a) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM a)) AS duplicate_key_rows
UNION ALL
SELECT 'activity_raw', (SELECT count(*) FROM t), (SELECT count(*) FROM t) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)),
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, month_start FROM t)),
       (SELECT count(*) FROM t) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, month_start FROM t))
"""

RANGE_VIOLATIONS_SQL = """
SELECT 'accounts_raw' AS table_name, 'negative_mrr' AS rule, count(*) FILTER (WHERE money(nullif_tok(mrr_at_signup)) < 0) AS violations FROM accounts_raw
UNION ALL SELECT 'accounts_raw', 'oversized_seats', count(*) FILTER (WHERE num(trim(nullif_tok(seats), ws())) > 10000) FROM accounts_raw
UNION ALL SELECT 'activity_raw', 'negative_mrr', count(*) FILTER (WHERE money(nullif_tok(mrr)) < 0) FROM activity_raw
UNION ALL SELECT 'activity_raw', 'oversized_seats', count(*) FILTER (WHERE num(trim(nullif_tok(seats), ws())) > 10000) FROM activity_raw
"""

SCALE_MIX_PROFILE_SQL = """
WITH v AS (SELECT num(trim(nullif_tok(adoption_rate), ws())) AS x FROM activity_raw)
SELECT count(*) FILTER (WHERE x > 1) AS percent_scale, count(*) FILTER (WHERE x >= 0 AND x <= 1) AS fraction_scale,
       count(*) FILTER (WHERE x IS NULL OR x < 0) AS other FROM v
"""

DATE_PARSE_YIELD_SQL = """
WITH a AS (SELECT trim(nullif_tok(signup_date), ws()) AS s, trim(nullif_tok(churn_date), ws()) AS c,
                  trim(nullif_tok(last_login_date), ws()) AS l FROM accounts_raw),
t AS (SELECT trim(nullif_tok(month_start), ws()) AS m FROM activity_raw)
SELECT 'accounts_raw' AS table_name, 'signup_date' AS column_name, count(s) AS values_in, count(any_ts(s)) AS parsed,
       count(s) - count(any_ts(s)) AS unparseable FROM a
UNION ALL SELECT 'accounts_raw', 'churn_date', count(c), count(any_ts(c)), count(c) - count(any_ts(c)) FROM a
UNION ALL SELECT 'accounts_raw', 'last_login_date', count(l), count(any_ts(l)), count(l) - count(any_ts(l)) FROM a
UNION ALL SELECT 'activity_raw', 'month_start', count(m), count(any_ts(m)), count(m) - count(any_ts(m)) FROM t
"""

QUALITY_AUDIT_REPORT_COUNTS_SQL = _MAPPED_CTES + """
SELECT 'account_duplicates' AS issue, (SELECT count(*) FROM a) - (SELECT count(*) FROM (SELECT DISTINCT * FROM a)) AS rows_affected
UNION ALL SELECT 'activity_duplicates', (SELECT count(*) FROM t) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t))
UNION ALL SELECT 'plan_spelling', count(*) FILTER (WHERE plan_tier <> title(trim(plan_tier, ws()))) FROM a
UNION ALL SELECT 'mrr_text', count(*) FILTER (WHERE mrr_at_signup IS NULL
        OR NOT regexp_full_match(trim(mrr_at_signup, ws()), '[+-]?[0-9]+(\\.[0-9]+)?')) FROM a
UNION ALL SELECT 'seats_text', count(*) FILTER (WHERE seats IS NULL
        OR NOT regexp_full_match(trim(seats, ws()), '[+-]?[0-9]+(\\.[0-9]+)?')) FROM a
UNION ALL SELECT 'slash_churn_dates', count(*) FILTER (WHERE churn_date LIKE '%/%') FROM a
UNION ALL SELECT 'active_blank_reason', count(*) FILTER (WHERE lower(trim(status, ws())) = 'active' AND churn_reason IS NULL) FROM a
UNION ALL SELECT 'missing_nps', count(*) FILTER (WHERE nps_score IS NULL) FROM a
UNION ALL SELECT 'missing_last_login', count(*) FILTER (WHERE last_login_date IS NULL) FROM a
UNION ALL SELECT 'negative_mrr', count(*) FILTER (WHERE money(mrr_at_signup) < 0) FROM a
UNION ALL SELECT 'oversized_seats', count(*) FILTER (WHERE num(trim(seats, ws())) > 10000) FROM a
UNION ALL SELECT 'percent_adoption', count(*) FILTER (WHERE num(trim(adoption_rate, ws())) > 1) FROM t
"""

LABEL_PROFILE_SQL = _MAPPED_CTES + ",\nlong AS (" + "\n  UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM a WHERE {c} IS NOT NULL" for c in ACCOUNT_LABELS) + """),
spine(column_name) AS (VALUES """ + ", ".join(f"('{c}')" for c in ACCOUNT_LABELS) + """),
g AS (SELECT column_name, count(*) AS n, list(value ORDER BY value COLLATE "C")[1:8] AS firsts FROM long GROUP BY 1)
SELECT spine.column_name, coalesce(g.n, 0) AS distinct_values, coalesce(g.firsts, []::VARCHAR[]) AS first_values
FROM spine LEFT JOIN g USING (column_name)
"""

_CANON = {
    "plan_tier": "title(trim(plan_tier, ws()))", "billing_cycle": "title(trim(billing_cycle, ws()))",
    "status": "title(trim(status, ws()))", "company_size": "upper(trim(company_size, ws()))",
    "region": "coalesce((SELECT max(canonical) FROM label_aliases l WHERE l.column_name = 'region' "
              "AND l.spelling = lower(trim(region, ws()))), trim(region, ws()))",
}

NONCANONICAL_LABELS_SQL = _MAPPED_CTES + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> {canon}) AS noncanonical_rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND EXISTS (SELECT 1 FROM label_aliases l WHERE l.column_name = '{c}' "
    f"AND l.spelling = lower(trim({c}, ws())) AND l.canonical <> trim({c}, ws()))) AS alias_rows FROM a"
    for c, canon in _CANON.items()) + "\n"

_PLAIN = "'[+-]?[0-9]+(\\.[0-9]+)?'"

NONNUMERIC_PROFILE_SQL = _MAPPED_CTES + "\n" + "\nUNION ALL ".join(
    [f"SELECT '{tbl}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS missing, "
     f"count(*) FILTER (WHERE \"{c}\" IS NOT NULL AND NOT regexp_full_match(trim(\"{c}\", ws()), {_PLAIN})) "
     f"AS unparseable, count(*) FILTER (WHERE starts_with(trim(\"{c}\", ws()), '$')) AS dollar_prefixed FROM {alias}"
     for tbl, alias, cols in (("accounts_raw", "a", ACCOUNT_NUMERIC), ("activity_raw", "t", ACTIVITY_NUMERIC))
     for c in cols]) + "\n"

_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?'"

DATE_FORMAT_PROFILE_SQL = _MAPPED_CTES + "\n" + "\nUNION ALL ".join(
    f"SELECT '{tbl}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE regexp_full_match(trim({c}, ws()), {_ISO})) AS iso_values, "
    f"count(*) FILTER (WHERE NOT regexp_full_match(trim({c}, ws()), {_ISO}) AND contains(trim({c}, ws()), '/')) "
    f"AS slash_values, count(*) FILTER (WHERE NOT regexp_full_match(trim({c}, ws()), {_ISO}) "
    f"AND NOT contains(trim({c}, ws()), '/')) AS other_values, count(*) FILTER (WHERE {c} IS NULL) AS missing_values "
    f"FROM {alias}"
    for tbl, alias, c in (("accounts_raw", "a", "signup_date"), ("accounts_raw", "a", "churn_date"),
                          ("accounts_raw", "a", "last_login_date"), ("activity_raw", "t", "month_start"))) + "\n"

MISSING_PROFILE_SQL = _MAPPED_CTES + "\n" + "\nUNION ALL ".join(
    [f"SELECT 'accounts_raw' AS table_name, '{c}' AS column_name, "
     + (f"count(*) FILTER (WHERE \"{c}\" IS NULL AND NOT coalesce(lower(trim(status, ws())) = 'active', false))"
        if c in ("churn_date", "churn_reason") else f"count(*) FILTER (WHERE \"{c}\" IS NULL)") + " AS missing, "
     + (f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL AND NOT coalesce(lower(trim(status, ws())) = 'active', false))"
        if c in ("churn_date", "churn_reason") else f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL)")
     + " / count(*) AS missing_pct, "
     + (f"count(*) FILTER (WHERE \"{c}\" IS NULL AND lower(trim(status, ws())) = 'active')"
        if c in ("churn_date", "churn_reason") else "0") + " AS expected_missing FROM a"
     for c in schemas.ACCOUNT_COLUMNS]
    + [f"SELECT 'activity_raw', '{c}', count(*) FILTER (WHERE \"{c}\" IS NULL), "
       f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*), 0 FROM t" for c in schemas.ACTIVITY_COLUMNS]) + "\n"

ACTIVITY_QUALITY_BY_MONTH_SQL = _MAPPED_CTES + """,
m AS (SELECT *, iso_date(trim(month_start, ws())) AS mo FROM t),
v AS (SELECT *, count(*) AS c FROM m GROUP BY ALL)
SELECT mo AS month, sum(c)::BIGINT AS raw_rows, sum(c - 1)::BIGINT AS duplicate_rows,
       (SELECT count(*) FROM (SELECT customer_id FROM v v2 WHERE v2.mo IS NOT DISTINCT FROM v.mo
                               GROUP BY customer_id HAVING count(*) > 1))::BIGINT AS restated_keys,
       coalesce(sum(c) FILTER (WHERE num(trim(adoption_rate, ws())) > 1), 0)::BIGINT AS percent_adoption,
       coalesce(sum(c) FILTER (WHERE nps_score IS NULL), 0)::BIGINT AS missing_nps,
       coalesce(sum(c) FILTER (WHERE try_strptime(trim(_extracted_at, ws()), '%Y-%m-%d %H:%M:%S')
                                  >= date_trunc('month', mo + INTERVAL 2 MONTH)), 0)::BIGINT AS late_rows
FROM v GROUP BY mo
"""

ACTIVITY_RESTATEMENTS_SQL = _MAPPED_CTES + """,
m AS (SELECT DISTINCT *, iso_date(trim(month_start, ws())) AS mo FROM t),
k AS (SELECT trim(customer_id, ws()) AS customer_id, mo AS month_start, count(*) AS versions,
             min(_extracted_at) AS first_extracted_at, max(_extracted_at) AS last_extracted_at,
             min(CASE WHEN lenient(trim(mrr, ws())) THEN TRY_CAST(trim(mrr, ws()) AS DECIMAL(18,2)) END) AS min_mrr,
             max(CASE WHEN lenient(trim(mrr, ws())) THEN TRY_CAST(trim(mrr, ws()) AS DECIMAL(18,2)) END) AS max_mrr
      FROM m WHERE mo IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
SELECT k.*, c.mrr AS kept_mrr FROM k LEFT JOIN clean_activity c USING (customer_id, month_start)
"""
