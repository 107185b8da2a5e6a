"""The checkpointed run cycle of a feed: watermark, batch, landing, manifest, ledger, result.

One run of a feed:

1. read the feed's watermark from the ledger (only ``Success`` rows count);
2. fix the interval ``[watermark, clock)`` before reading anything, so changes
   made while the run is busy fall into the next run;
3. land the batch under the upload date of the clock, in its own run folder,
   counting rows while writing (the batch is read once);
4. an empty batch ends the run as a success with count 0 and writes neither a
   file nor a ledger row;
5. otherwise write the manifest of the landed files, then append a ``Success``
   ledger row whose watermark is the clock.

Any error, of the ledger too, is returned as a ``Failed`` result and recorded as a ``Failed``
ledger row, which does not move the watermark, so the next run repeats the
interval.  Only watermarks and run results reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.text import normalize_source
from feedline.layout import LEDGER_SCHEMA, OBJECT_NAME, SOURCE_LABEL
from feedline.operators.ledger import read_watermarks
from feedline.operators.records import window_filter
from feedline.sinks import claims
from feedline.sinks import ledger as ledger_store
from feedline.sinks.landing import (epoch_ms, files_with_counts, iso_utc_text, land_partitioned, read_landed,
                                    run_id_for)

RESULT_SCHEMA = (
    "source STRING, object STRING, run_id STRING, status STRING, records_extracted BIGINT, "
    "since_ms BIGINT, until_ms BIGINT, path STRING, error STRING"
)
LANDED_COLUMNS = ["source", "version_id", "id", "modified_ms", "batch_id", "record"]
LANDED_DDL = "source STRING, version_id BIGINT, id STRING, modified_ms BIGINT, batch_id BIGINT, record STRING"

NO_WATERMARK = "the latest successful ledger row has no usable watermark"

Batch = DataFrame | Callable[[int | None, int], DataFrame]


@dataclass(frozen=True)
class FeedStore:
    """Where a feed keeps its landing zone, manifest and ledger (shared storage)."""

    landing: str
    manifest: str
    ledger: str
    claims: str

    @classmethod
    def under(cls, root: str) -> "FeedStore":
        root = root.rstrip("/")
        return cls(f"{root}/landing", f"{root}/manifest", f"{root}/ledger", f"{root}/claims")

    def create(self, spark: SparkSession) -> "FeedStore":
        """Write the empty ledger and manifest tables, so readers never meet a missing path."""
        for path, ddl in ((self.ledger, LEDGER_SCHEMA), (self.manifest, ledger_store.MANIFEST_SCHEMA)):
            if ledger_store.read_if_present(lambda p=path: spark.read.parquet(p)) is None:
                spark.createDataFrame([], ddl).write.mode("append").parquet(path)
        return self

    def landing_for(self, source: str, obj: str) -> str:
        """Every feed has a folder of its own: two sources may hold the same kind of object."""
        return f"{self.landing}/{source}/{obj}"


@dataclass
class RunResult:
    source: str
    object: str
    run_id: str
    status: str
    records_extracted: int
    since_ms: int | None
    until_ms: int
    path: str | None
    error: str | None


def results_frame(spark: SparkSession, results: list[RunResult]) -> DataFrame:
    return spark.createDataFrame([astuple(r) for r in results], RESULT_SCHEMA)


def feed_watermark(spark: SparkSession, store: FeedStore, source: str = SOURCE_LABEL,
                   obj: str = OBJECT_NAME) -> tuple[str, int | None]:
    """(state, watermark_ms) of one feed: 'full_load', 'unreadable' or 'incremental'."""
    wm = read_watermarks(ledger_store.read(spark, store.ledger))
    row = wm.where((F.col("source") == source) & (F.col("object") == obj)).first()
    if row is None:
        return "full_load", None
    return row["state"], row["watermark_ms"]


def _ledger_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def commit_success(spark: SparkSession, store: FeedStore, source: str, obj: str, run_id: str, clock: datetime,
                   records: int, batch_id: int | None = None, refuse_collisions: bool = True) -> None:
    row = (source, obj, run_id, iso_utc_text(clock), epoch_ms(clock), "Success", records, batch_id, None)
    ledger_store.append(spark, store.ledger, _ledger_rows(spark, [row]), refuse_collisions)


def commit_failure(spark: SparkSession, store: FeedStore, source: str, obj: str, run_id: str, error: str,
                   batch_id: int | None = None) -> None:
    row = (source, obj, run_id, None, None, "Failed", 0, batch_id, error)
    ledger_store.append(spark, store.ledger, _ledger_rows(spark, [row]), refuse_collisions=False)


def land_run(spark: SparkSession, store: FeedStore, batch: DataFrame, run_id: str, clock: datetime,
             source: str = SOURCE_LABEL, obj: str = OBJECT_NAME) -> tuple[int, str]:
    """Land a batch in its run folder and write its manifest; returns (records, run folder).

    The manifest has a row per landed file, with the record count observed
    while writing, so the landed data is never read back.  Nothing is written
    to it for an empty batch.
    """
    root = store.landing_for(source, obj)
    cols = [F.lit(source).alias("source")] + [F.col(c) for c in LANDED_COLUMNS[1:] if c in batch.columns]
    landed = land_partitioned(batch.select(*cols), root, run_id, clock)
    if landed.records:
        files = files_with_counts(spark, landed).withColumn("source", F.lit(source)).withColumn("run_id", F.lit(run_id))
        ledger_store.append_manifest(files, store.manifest)
    return landed.records, landed.path


def _failed(spark: SparkSession, store: FeedStore, source: str, obj: str, run_id: str, since_ms: int | None,
            until_ms: int, error: str) -> RunResult:
    """A failed run's result, also recorded in the ledger where that can still be written."""
    try:
        commit_failure(spark, store, source, obj, run_id, error)
    except Exception as exc:  # the ledger itself may be what is broken
        error = f"{error} (not recorded in the ledger: {type(exc).__name__})"
    return RunResult(source, obj, run_id, "Failed", 0, since_ms, until_ms, None, error)


def run_window(spark: SparkSession, store: FeedStore, batch: Batch, clock: datetime, since_ms: int | None,
               source: str = SOURCE_LABEL, obj: str = OBJECT_NAME, run_id: str | None = None) -> RunResult:
    """Land, manifest and commit one run over an already chosen interval.

    A run id that already succeeded is refused before anything is written, so
    a committed landing is never overwritten; one that failed may run again.
    While another run of the feed is busy, none starts.
    """
    plan = RunPlan(source, obj, run_id or run_id_for(clock), clock, "chosen", since_ms, epoch_ms(clock), None)
    return _in_turn(spark, store, plan, batch)


def versions_between(versions: DataFrame, lookback_ms: int = 0) -> Callable[[int | None, int], DataFrame]:
    """Batch provider over a change-feed table: rows of ``[since - lookback, until)``; full load when since is null."""
    def provide(since_ms: int | None, until_ms: int) -> DataFrame:
        lo = None if since_ms is None else since_ms - lookback_ms
        return window_filter(versions, lo, until_ms)
    return provide


def incremental_run(spark: SparkSession, store: FeedStore, batch: Batch, clock: datetime,
                    source: str = SOURCE_LABEL, obj: str = OBJECT_NAME, run_id: str | None = None) -> RunResult:
    """One checkpointed run of a feed from its ledger watermark up to ``clock``.

    ``batch`` is a provider ``(since_ms, until_ms) -> DataFrame`` (a null
    ``since_ms`` asks for a full load) or a DataFrame already cut to the
    interval.
    """
    run_id = run_id or run_id_for(clock)
    try:
        plan = plan_run(spark, store, clock, source, obj, run_id)
    except Exception as exc:  # only a missing ledger is a first run; one that can't be read is an error
        return _failed(spark, store, source, obj, run_id, None, epoch_ms(clock), f"{type(exc).__name__}: {exc}")
    return execute_run(spark, store, plan, batch)


def multi_feed_run(spark: SparkSession, store: FeedStore, batches: dict[str, Batch], clock: datetime
                   ) -> list[RunResult]:
    """The run cycle for every feed in the ledger, each from its own watermark.

    All watermarks come from one ledger aggregate (one row per feed).
    ``batches`` maps an object name to its batch provider; feeds whose object
    has none have no records and succeed with 0.
    """
    feeds = read_watermarks(ledger_store.read(spark, store.ledger)).collect()
    results = []
    for f in sorted(feeds, key=lambda r: (r["source"], r["object"])):
        source, obj, state, since_ms = f["source"], f["object"], f["state"], f["watermark_ms"]
        run_id = run_id_for(clock)
        if state == "unreadable":
            results.append(_failed(spark, store, source, obj, run_id, None, epoch_ms(clock), NO_WATERMARK))
        elif obj not in batches:
            results.append(RunResult(source, obj, run_id, "Success", 0, since_ms, epoch_ms(clock), None, None))
        else:
            results.append(run_window(spark, store, batches[obj], clock, since_ms, source, obj, run_id))
    return results


def trusted_runs(spark: SparkSession, store: FeedStore, source: str = SOURCE_LABEL, obj: str = OBJECT_NAME) -> DataFrame:
    """Run ids with a Success ledger row for the feed."""
    led = ledger_store.read(spark, store.ledger)
    return (led.where((normalize_source("source") == source) & (F.col("object") == obj)
                      & (F.col("last_run_status") == "Success"))
            .select("run_id").distinct())


def read_trusted(spark: SparkSession, store: FeedStore, source: str = SOURCE_LABEL, obj: str = OBJECT_NAME) -> DataFrame:
    """Landed rows of the feed's trusted runs only; orphan folders of crashed runs are left out."""
    landed = read_landed(spark, store.landing_for(source, obj), LANDED_DDL)
    return landed.join(trusted_runs(spark, store, source, obj), "run_id", "left_semi")


@dataclass
class RunPlan:
    """A run that has its turn and has read its watermark, but not landed anything yet."""

    source: str
    object: str
    run_id: str
    clock: datetime
    state: str
    since_ms: int | None
    until_ms: int
    turn: claims.Turn | None


def plan_run(spark: SparkSession, store: FeedStore, clock: datetime, source: str = SOURCE_LABEL,
             obj: str = OBJECT_NAME, run_id: str | None = None) -> RunPlan:
    """Take the feed's next turn, if no other run has one, and read its watermark."""
    turn = claims.take(spark, store.claims, source, obj)
    try:
        state, since_ms = feed_watermark(spark, store, source, obj)
    except Exception:
        if turn:
            claims.finish(spark, turn)
        raise
    return RunPlan(source, obj, run_id or run_id_for(clock), clock, state, since_ms, epoch_ms(clock), turn)


def execute_run(spark: SparkSession, store: FeedStore, plan: RunPlan, batch: Batch) -> RunResult:
    """Land and commit a planned run, unless a concurrent run has the feed's turn.

    A run without a turn stops before landing and writes nothing.  One whose
    turn expired and was taken over while it was landing does not commit: its
    folder stays an untrusted orphan, and the other run repeats the interval.
    """
    if plan.turn is None:
        return _refused(plan, "the feed is claimed by a concurrent run")
    try:
        if plan.state == "unreadable":
            return _failed(spark, store, plan.source, plan.object, plan.run_id, None, plan.until_ms, NO_WATERMARK)
        return _land_and_commit(spark, store, plan, batch)
    finally:
        claims.finish(spark, plan.turn)


def _in_turn(spark: SparkSession, store: FeedStore, plan: RunPlan, batch: Batch) -> RunResult:
    try:
        turn = claims.take(spark, store.claims, plan.source, plan.object)
    except Exception as exc:
        return _failed(spark, store, plan.source, plan.object, plan.run_id, plan.since_ms, plan.until_ms,
                       f"{type(exc).__name__}: {exc}")
    return execute_run(spark, store, replace(plan, turn=turn), batch)


def _refused(plan: RunPlan, error: str) -> RunResult:
    return RunResult(plan.source, plan.object, plan.run_id, "Failed", 0, plan.since_ms, plan.until_ms, None, error)


def _land_and_commit(spark: SparkSession, store: FeedStore, plan: RunPlan, batch: Batch) -> RunResult:
    source, obj, run_id, since_ms, until_ms = plan.source, plan.object, plan.run_id, plan.since_ms, plan.until_ms
    try:
        if ledger_store.is_committed(spark, store.ledger, source, obj, run_id):
            return _refused(plan, f"run id {run_id} is already committed")
        frame = batch(since_ms, until_ms) if callable(batch) else batch
        records, path = land_run(spark, store, frame, run_id, plan.clock, source, obj)
        if records == 0:
            return RunResult(source, obj, run_id, "Success", 0, since_ms, until_ms, None, None)
        if not claims.holds(spark, plan.turn):
            return _refused(plan, "a concurrent run took over while this one was landing")
        commit_success(spark, store, source, obj, run_id, plan.clock, records, refuse_collisions=False)
        return RunResult(source, obj, run_id, "Success", records, since_ms, until_ms, path, None)
    except Exception as exc:  # a run reports its error instead of raising
        return _failed(spark, store, source, obj, run_id, since_ms, until_ms, f"{type(exc).__name__}: {exc}")
