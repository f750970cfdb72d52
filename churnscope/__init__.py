"""churnscope: subscription analytics on Spark DataFrames.

Audit and clean raw account and monthly-activity exports, derive per-account
features, and compute revenue trends, cohort retention, censored survival,
segment churn, net revenue retention and explainable risk scores. Every
operator is a lazy DataFrame transformation built from Spark's own functions.
"""

__version__ = "0.1.0"
