"""Declared schemas of the raw exports and the clean tables.

The raw exports are read with every column as a nullable string: nothing is
inferred, so the audit sees the values exactly as they were delivered.
"""

from pyspark.sql import types as T

ACCOUNT_COLUMNS = [
    "customer_id", "signup_date", "plan_tier", "industry", "country", "region",
    "company_size", "seats", "billing_cycle", "acquisition_channel", "discount_pct",
    "mrr_at_signup", "status", "churn_date", "churn_reason", "tenure_months",
    "nps_score", "last_login_date", "seats_current",
]

ACTIVITY_COLUMNS = [
    "customer_id", "month_start", "month_number", "year", "tenure_month", "mrr",
    "seats", "active_users", "adoption_rate", "support_tickets", "nps_score",
    "is_active", "_extracted_at",
]


def all_text(columns):
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


ACCOUNTS_RAW = all_text(ACCOUNT_COLUMNS)
ACTIVITY_RAW = all_text(ACTIVITY_COLUMNS)

LABEL_ALIASES = T.StructType([
    T.StructField("column_name", T.StringType(), True),
    T.StructField("spelling", T.StringType(), True),
    T.StructField("canonical", T.StringType(), True),
])

RISK_WEIGHTS = T.StructType([
    T.StructField("signal", T.StringType(), True),
    T.StructField("weight", T.DoubleType(), True),
    T.StructField("note", T.StringType(), True),
])

KPI_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("kpi", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("unit", T.StringType(), True),
])

MONEY = T.DecimalType(18, 2)

CLEAN_ACCOUNTS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("plan_tier", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("company_size", T.StringType()),
    T.StructField("seats", T.IntegerType()),
    T.StructField("billing_cycle", T.StringType()),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("discount_pct", T.DoubleType()),
    T.StructField("mrr_at_signup", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("churn_date", T.DateType()),
    T.StructField("churn_reason", T.StringType()),
    T.StructField("tenure_months", T.IntegerType()),
    T.StructField("nps_score", T.DoubleType()),
    T.StructField("last_login_date", T.TimestampNTZType()),
    T.StructField("seats_current", T.IntegerType()),
])

CLEAN_ACTIVITY = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("month_start", T.DateType()),
    T.StructField("month_number", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("tenure_month", T.IntegerType()),
    T.StructField("mrr", MONEY),
    T.StructField("seats", T.IntegerType()),
    T.StructField("active_users", T.IntegerType()),
    T.StructField("adoption_rate", T.DoubleType()),
    T.StructField("support_tickets", T.IntegerType()),
    T.StructField("nps_score", T.DoubleType()),
    T.StructField("is_active", T.IntegerType()),
])
