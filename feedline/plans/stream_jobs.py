"""Streaming queries over the contact change feed, run until the backlog is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedline.plans import runs as R
from feedline.plans.landing_jobs import with_record_intact
from feedline.session import fresh_dir
from feedline.sources.tables import load
from feedline.streaming import jobs as S


def _feed_path(tables: str) -> str:
    return f"{tables.rstrip('/')}/contact_versions.parquet"


def incremental_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Land the change feed as a resumable stream and read back what trusted batches landed."""
    root = fresh_dir(spark, "incremental_stream")
    store = R.FeedStore.under(root).create(spark)
    S.land_change_feed(spark, _feed_path(tables), store, f"{root}/checkpoint")
    landed = R.read_trusted(spark, store)
    source = load(spark, tables, "contact_versions").select("version_id", "record")
    return with_record_intact(landed, source, keep=("version_id", "id", "modified_ms", "batch_id")).select(
        "version_id", "id", "modified_ms", "record_intact", "batch_id")


def stream_hourly_change_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct versions and contacts per hour of modification, counted as the feed streams."""
    root = fresh_dir(spark, "stream_hourly_change_counts")
    S.hourly_change_counts(spark, _feed_path(tables), f"{root}/counts", f"{root}/checkpoint")
    return S.read_hourly_counts(spark, f"{root}/counts", f"{root}/checkpoint")


def stream_late_version_report(spark: SparkSession, tables: str) -> DataFrame:
    """Versions that arrived after the feed's running mark of modification time had passed them."""
    root = fresh_dir(spark, "stream_late_version_report")
    S.late_version_report(spark, _feed_path(tables), f"{root}/report", f"{root}/checkpoint")
    return S.read_late_versions(spark, f"{root}/report")
