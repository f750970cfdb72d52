"""Streaming ingest of monthly activity exports into the clean activity table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnscope import schemas
from churnscope.operators.cleaning import type_activity
from churnscope.streaming.stage import open_stream, read_batches, stage_activity, staged_activity


def clean_activity_from_stage(spark: SparkSession, stage_path: str, months: list | None = None) -> DataFrame:
    """The typed clean activity table over the staged batches, or some months of it."""
    return type_activity(staged_activity(spark, stage_path, months).withColumnRenamed("month", "_parsed_month"))


def activity_ingest_stream(spark: SparkSession, landing_dir: str, state_dir: str, fmt: str = "parquet",
                           max_files_per_trigger: int | None = None):
    """Start the stream that reads activity export files from `landing_dir`
    as they arrive and stores them in the stage under `state_dir`.

    Progress is kept in `state_dir/checkpoint`, so a stopped stream resumes
    with the first file it has not committed. Returns the streaming query.
    """
    stage = os.path.join(state_dir, "activity_stage")
    quarantine = os.path.join(state_dir, "activity_quarantine")

    def store(batch: DataFrame, batch_id: int) -> None:
        stage_activity(batch, stage, quarantine, batch_id)

    return (open_stream(spark, landing_dir, schemas.ACTIVITY_RAW, fmt, max_files_per_trigger).writeStream.foreachBatch(store)
            .option("checkpointLocation", os.path.join(state_dir, "checkpoint", "activity"))
            .trigger(availableNow=True).start())


def ingest_available(spark: SparkSession, landing_dir: str, state_dir: str, **kw) -> DataFrame:
    """Process every file that has arrived, then return the clean table."""
    activity_ingest_stream(spark, landing_dir, state_dir, **kw).awaitTermination()
    return clean_activity_from_stage(spark, os.path.join(state_dir, "activity_stage"))


def quarantined_rows(spark: SparkSession, state_dir: str) -> int:
    return read_batches(spark, os.path.join(state_dir, "activity_quarantine"), schemas.ACTIVITY_RAW).count()
