"""Jobs over scan requests and the transport log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.text import retry_after_seconds, retry_after_valid
from feedline.functions.timefmt import format_run_id
from feedline.operators import transport as X
from feedline.sources.tables import load


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "transport_log")


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "scan_requests")


def search_requests(spark: SparkSession, tables: str) -> DataFrame:
    return X.search_request_bodies(_requests(spark, tables))


def fetch_with_retry(spark: SparkSession, tables: str) -> DataFrame:
    return X.replay_fetch(_log(spark, tables), _requests(spark, tables))


def transport_health(spark: SparkSession, tables: str) -> DataFrame:
    return X.transport_health(_log(spark, tables))


def cursor_chain_walk(spark: SparkSession, tables: str) -> DataFrame:
    return X.walk_chains(_requests(spark, tables), _log(spark, tables))


def retry_after_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Wait in seconds for every distinct Retry-After text seen on a 429 response."""
    texts = _log(spark, tables).where(F.col("status") == 429).select("retry_after").distinct()
    return texts.select("retry_after", retry_after_seconds("retry_after").alias("wait_s"),
                        retry_after_valid("retry_after").alias("valid"))


def format_run_id_job(spark: SparkSession, tables: str) -> DataFrame:
    """Compact run id of every distinct send time."""
    t = _log(spark, tables).select("sent_at").distinct()
    return t.select("sent_at", format_run_id("sent_at").alias("run_id"))
