"""Whole incremental runs over the change feed, and audits of daily run schedules."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.layout import OBJECT_NAME, PAGE_SIZE, SOURCE_LABEL
from feedline.operators import versions as V
from feedline.operators.ledger import read_watermarks
from feedline.operators.records import backlog, properties_struct, window_filter
from feedline.operators.snapshot import merge, read_current
from feedline.plans import runs as R
from feedline.session import fresh_dir
from feedline.sinks import ledger as ledger_store
from feedline.sinks.landing import epoch_ms, landed_files, utc
from feedline.sources.tables import load

DAY_MS = 86_400_000
BATCH_COLUMNS = ["version_id", "id", "modified_ms", "record"]


def _versions(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "contact_versions").select(*BATCH_COLUMNS)


def _seeded_store(spark: SparkSession, tables: str, name: str) -> R.FeedStore:
    """A fresh feed store whose ledger starts as the given run ledger table."""
    store = R.FeedStore.under(fresh_dir(spark, name)).create(spark)
    ledger_store.seed(load(spark, tables, "run_ledger"), store.ledger)
    return store


def incremental_run(spark: SparkSession, tables: str, clock_text: str = "2024-04-01T00:00:00Z") -> DataFrame:
    """One run of the contacts feed from its ledger watermark up to the clock."""
    store = _seeded_store(spark, tables, "incremental_run")
    res = R.incremental_run(spark, store, R.versions_between(_versions(spark, tables)), utc(clock_text))
    return R.results_frame(spark, [res]).select("source", "run_id", "status", "records_extracted", "since_ms",
                                                "until_ms", "path")


def next_run_backlog(spark: SparkSession, tables: str, clock_text: str = "2024-04-01T00:00:00Z") -> DataFrame:
    """What the next run of the contacts feed would pull if it ran at the clock.

    From the feed's ledger watermark: the pending records, the search
    requests they need at 100 records per request, the oldest and newest
    pending modified times, and how far the landed data trails the clock.
    A feed whose latest successful row has no usable watermark would fail,
    so it has no pending figures.  The watermark is one value per feed, so
    it is read first and becomes a filter the Parquet scan pushes down.
    """
    until = epoch_ms(utc(clock_text))
    feed = read_watermarks(load(spark, tables, "run_ledger")).where(
        (F.col("source") == SOURCE_LABEL) & (F.col("object") == OBJECT_NAME)).first()
    state, since = ("full_load", None) if feed is None else (feed["state"], feed["watermark_ms"])
    if state == "unreadable":
        figures = spark.createDataFrame([(None, None, None, None)], "pending_records BIGINT, search_requests BIGINT, "
                                        "oldest_pending_ms BIGINT, newest_pending_ms BIGINT")
    else:
        figures = backlog(_versions(spark, tables), since, until, PAGE_SIZE)
    since_col = F.lit(since).cast("long")
    return figures.select(
        F.lit(SOURCE_LABEL).alias("source"), F.lit(OBJECT_NAME).alias("object"), F.lit(state).alias("state"),
        since_col.alias("watermark_ms"), F.lit(until).cast("long").alias("until_ms"),
        "pending_records", "search_requests", "oldest_pending_ms", "newest_pending_ms",
        (F.lit(until).cast("long") - since_col).alias("staleness_ms"))


def multi_feed_incremental(spark: SparkSession, tables: str, clock_text: str = "2024-04-01T00:00:00Z") -> DataFrame:
    """The run cycle for every feed of the ledger at once; only contacts carry records here."""
    store = _seeded_store(spark, tables, "multi_feed_incremental")
    results = R.multi_feed_run(spark, store, {"contacts": R.versions_between(_versions(spark, tables))},
                               utc(clock_text))
    return R.results_frame(spark, results).select("source", "object", "since_ms", "status", "records_extracted")


def skip_empty_batch(spark: SparkSession, tables: str, first_day: str = "2024-03-27T00:00:00Z",
                     runs: int = 10) -> DataFrame:
    """Consecutive one-day runs; empty windows succeed with 0 and leave no files and no ledger row."""
    store = R.FeedStore.under(fresh_dir(spark, "skip_empty_batch")).create(spark)
    versions = _versions(spark, tables)
    start = utc(first_day)
    rows = []
    for k in range(runs):
        lo, clock = start + timedelta(days=k), start + timedelta(days=k + 1)
        batch = window_filter(versions, epoch_ms(lo), epoch_ms(clock)).where(F.col("modified_ms").isNotNull())
        res = R.run_window(spark, store, batch, clock, epoch_ms(lo))
        rows.append((k, res.run_id, res.status, res.records_extracted))
    runs_df = spark.createDataFrame(rows, "k INT, run_id STRING, status STRING, records_extracted BIGINT")
    files = landed_files(spark, store.landing_for(SOURCE_LABEL, OBJECT_NAME)).select(
        F.regexp_extract("file_path", r"run_id=([^/]+)/", 1).alias("run_id"), "file_path")
    per_run_files = files.groupBy("run_id").agg(F.count(F.lit(1)).alias("files_written"))
    ledger_rows = ledger_store.read(spark, store.ledger).groupBy("run_id").agg(F.count(F.lit(1)).alias("ledger_rows"))
    out = runs_df.join(per_run_files, "run_id", "left").join(ledger_rows, "run_id", "left")
    return out.select("k", "run_id", "status", "records_extracted",
                      F.coalesce("files_written", F.lit(0)).cast("long").alias("files_written"),
                      F.coalesce("ledger_rows", F.lit(0)).cast("int").alias("ledger_rows"))


def contact_snapshot_merge(spark: SparkSession, tables: str, batch_days: int = 7) -> DataFrame:
    """Upsert the change feed into a current-state contacts table, one weekly batch at a time."""
    versions = _versions(spark, tables).where(F.col("modified_ms").isNotNull())
    root = fresh_dir(spark, "contact_snapshot_merge")
    # Batches are aligned to UTC Mondays (epoch day 4 was a Monday); only periods that have rows are merged.
    span, monday = batch_days * DAY_MS, 4 * DAY_MS
    periods = versions.select(F.floor((F.col("modified_ms") - monday) / span).alias("period")).distinct()
    current = None
    for row in periods.orderBy("period").collect():
        lo = row["period"] * span + monday
        current = merge(spark, root, window_filter(versions, lo, lo + span), current)
    current = read_current(spark, root)
    props = properties_struct(F.col("record"), ["email", "firstname", "lastname", "student_status"])
    return current.select("id", "version_id", "modified_ms", *[props.getField(p).alias(p) for p in
                                                               ["email", "firstname", "lastname", "student_status"]])


def late_arrival_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Versions that nightly runs from 2024-01-02 to 2024-04-01 would never read."""
    return V.late_arrivals(load(spark, tables, "contact_versions"), epoch_ms(utc("2024-01-02T00:00:00Z")),
                           epoch_ms(utc("2024-04-01T00:00:00Z")))


def lookback_rescan(spark: SparkSession, tables: str, lookback_hours: int = 6) -> DataFrame:
    """Reads per version for nightly runs over 2024-01-01 .. 2024-04-01 with a six-hour lookback."""
    start = epoch_ms(utc("2024-01-01T00:00:00Z"))
    runs = (epoch_ms(utc("2024-04-01T00:00:00Z")) - start) // DAY_MS
    return V.lookback_reads(load(spark, tables, "contact_versions"), start, runs, lookback_hours * 3_600_000)
