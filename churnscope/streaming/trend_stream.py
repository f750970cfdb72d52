"""Keeping the monthly trend table current as account and activity exports
arrive, late and restated rows included.

Both exports are read as file streams. Each micro-batch is stored in a folder of its
own and then recomputes the trend rows of exactly the months whose figures it can
have changed: the activity months it delivered, and the old and new signup and
cancellation months of its accounts. These rows go to a folder of the batch
too, and a reader takes the newest row of each month. A batch that is repeated after a stop
finds the same earlier batches and writes the same rows again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope import schemas
from churnscope.functions import parse_date, title_case
from churnscope.operators import trend
from churnscope.operators.cleaning import type_accounts
from churnscope.streaming.activity_ingest import clean_activity_from_stage
from churnscope.streaming.stage import (
    ACCOUNT_STAGE, batches_written, open_stream, read_batches, stage_accounts, stage_activity, staged_accounts, write_batch,
)

#: A trend row and its version: how many batches it takes into account.
TREND = T.StructType([
    T.StructField("month_start", T.DateType()), T.StructField("mrr", T.DecimalType(28, 2)),
    *[T.StructField(c, T.LongType()) for c in
      ("active_customers", "new_customers", "churned_this_month", "net_new_customers", "version")]])
TREND_COLUMNS = TREND.fieldNames()[:-1]


class TrendState:
    """Folders of one trend stream: stages, trend rows and checkpoints."""

    def __init__(self, state_dir: str):
        self.activity_stage = os.path.join(state_dir, "activity_stage")
        self.account_stage = os.path.join(state_dir, "account_stage")
        self.quarantine = os.path.join(state_dir, "activity_quarantine")
        self.trends = {source: os.path.join(state_dir, f"trend_by_{source}") for source in ("accounts", "activity")}
        self.checkpoints = os.path.join(state_dir, "checkpoint")


def account_months(spark: SparkSession, stage_path: str, batch_id: int) -> list:
    """Signup and churn months of the accounts of one batch, in its version and in those of earlier batches."""
    rows = read_batches(spark, stage_path, ACCOUNT_STAGE).filter(F.col("batch") <= batch_id)
    touched = rows.filter(F.col("batch") == batch_id).select("customer_id")
    months = rows.join(touched, "customer_id", "left_semi").select(F.explode(F.array(
        F.trunc(parse_date("signup_date"), "month"),
        F.when(title_case("status") == "Churned", F.trunc(parse_date("churn_date"), "month")))).alias("m"))
    return [r["m"] for r in months.filter(F.col("m").isNotNull()).distinct().collect()]  # as many as the calendar has


def refresh_months(spark: SparkSession, state: TrendState, months: list, aliases: DataFrame, source: str, batch_id: int) -> None:
    """Compute the trend rows of `months` from the stages and store them for the batch."""
    act = clean_activity_from_stage(spark, state.activity_stage, months)
    acc = type_accounts(staged_accounts(spark, state.account_stage), aliases)
    version = batches_written(spark, state.activity_stage) + batches_written(spark, state.account_stage)
    fresh = trend.monthly_trend(acc, act).filter(F.col("month_start").isin(months))
    fresh = fresh.withColumn("version", F.lit(version)).select(*[F.col(f.name).cast(f.dataType) for f in TREND.fields])
    write_batch(fresh.coalesce(1), state.trends[source], batch_id)


def trend_streams(spark: SparkSession, accounts_landing: str, activity_landing: str, state_dir: str,
                  aliases: DataFrame, fmt: str = "parquet"):
    """Run the account stream, then the activity stream, each over the files
    that have arrived, updating the trend after every micro-batch. Progress
    is saved under `state_dir/checkpoint`, so a later call resumes."""
    state = TrendState(state_dir)

    def on_accounts(batch: DataFrame, batch_id: int) -> None:
        stage_accounts(batch, state.account_stage, batch_id)
        refresh_months(spark, state, account_months(spark, state.account_stage, batch_id), aliases, "accounts", batch_id)

    def on_activity(batch: DataFrame, batch_id: int) -> None:
        months = stage_activity(batch, state.activity_stage, state.quarantine, batch_id)
        refresh_months(spark, state, months, aliases, "activity", batch_id)

    for name, schema, landing, fn in (("accounts", schemas.ACCOUNTS_RAW, accounts_landing, on_accounts),
                                      ("activity", schemas.ACTIVITY_RAW, activity_landing, on_activity)):
        (open_stream(spark, landing, schema, fmt).writeStream.foreachBatch(fn)
         .option("checkpointLocation", os.path.join(state.checkpoints, name))
         .trigger(availableNow=True).start().awaitTermination())
    return read_trend(spark, state_dir)


def read_trend(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest row of each month."""
    by_accounts, by_activity = (read_batches(spark, path, TREND) for path in TrendState(state_dir).trends.values())
    return (by_accounts.unionByName(by_activity).groupBy("month_start")
            .agg(F.max_by(F.struct(*TREND_COLUMNS), "version").alias("row")).select("row.*"))
