"""The clean layers every analysis starts from, built once per plan."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import cleaning, features, risk
from churnscope.sources import RawInputs, load_inputs, materialize


class Layers:
    """Raw inputs and the clean and feature layers derived from them.

    Each layer is a lazy DataFrame created on first use and reused by every
    result built from this object, so one Spark plan shares its scans and
    exchanges. Pass `accounts` and `activity` to start from clean tables
    already written to storage instead of the raw exports.
    """

    def __init__(self, raw: RawInputs, accounts: DataFrame | None = None, activity: DataFrame | None = None):
        self.raw = raw
        self._accounts = accounts
        self._activity = activity

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "Layers":
        return cls(load_inputs(spark, data_dir))

    def with_stored_activity(self, *columns: str) -> "Layers":
        """The same layers over one written copy of the clean activity with the given
        columns. For results that read activity both for the accounts' tenure and for
        themselves, and would otherwise clean it twice."""
        return Layers(self.raw, activity=materialize(self.activity.select("customer_id", "month_start", *columns)))

    def stored(self, *columns: str) -> "Layers":
        """The same layers over one written copy of both clean tables, of activity only with
        the given columns, if any. For runs of many results, each of which would otherwise
        clean the exports again."""
        activity = self.with_stored_activity(*columns).activity if columns else materialize(self.activity)
        return Layers(self.raw, activity=activity, accounts=materialize(Layers(self.raw, activity=activity).accounts))

    @cached_property
    def activity(self) -> DataFrame:
        if self._activity is not None:
            return self._activity
        return cleaning.clean_activity(self.raw.activity)

    @cached_property
    def latest_month(self) -> DataFrame:
        """One row: the latest month with clean activity."""
        if self._activity is not None:
            return self._activity.agg(F.max("month_start").alias("latest_month"))
        return cleaning.latest_month(self.raw.activity)

    @cached_property
    def accounts_with_reported_tenure(self) -> DataFrame:
        return cleaning.clean_accounts(self.raw.accounts, self.activity, self.raw.aliases,
                                       keep_reported_tenure=True)

    @cached_property
    def accounts(self) -> DataFrame:
        if self._accounts is not None:
            from churnscope.schemas import ACCOUNT_COLUMNS
            return self._accounts.select(*ACCOUNT_COLUMNS)
        return self.accounts_with_reported_tenure.drop("reported_tenure")

    @cached_property
    def account_features(self) -> DataFrame:
        return features.account_features(self.accounts, self.activity)

    @cached_property
    def accounts_featured(self) -> DataFrame:
        return features.with_account_features(self.accounts, self.activity)

    @cached_property
    def final_window(self) -> DataFrame:
        return features.final_window_features(self.activity)

    @cached_property
    def risk_population(self) -> DataFrame:
        # One row per active account, read by the bounds, the scaling and the
        # banding: written once rather than recomputed for each.
        return materialize(risk.risk_population(self.accounts, self.final_window))

    @cached_property
    def risk_bounds(self) -> DataFrame:
        return risk.percentile_bounds(self.risk_population)

    @cached_property
    def scaled_signals(self) -> DataFrame:
        return risk.scaled_signals(self.risk_population, self.risk_bounds)

    @cached_property
    def risk_scores(self) -> DataFrame:
        return materialize(risk.risk_score(self.scaled_signals, self.raw.weights))

    @cached_property
    def risk_bands(self) -> DataFrame:
        return risk.risk_bands_quantile(self.risk_scores)

    @cached_property
    def risk_summary(self) -> DataFrame:
        # The banded accounts are the risk population, whose final-window
        # signals are already written; no second pass over the activity.
        return risk.risk_summary(self.risk_bands, self.risk_population)
