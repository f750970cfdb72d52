"""Incremental maintenance of the clean activity table and the monthly trend
as export files arrive, with Structured Streaming and idempotent upserts."""
