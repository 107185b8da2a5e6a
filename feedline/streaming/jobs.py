"""Streaming jobs over the contact change feed.

* ``land_change_feed``: lands every micro-batch as raw records under its upload
  date, in its own run folder, and commits one ledger row per non-empty
  batch carrying the batch id.  A batch id already committed is skipped, so a
  replay after a crash never lands a batch twice for readers.
* ``hourly_change_counts``: distinct versions and contacts per hour of
  modification, with event-time state bounded by an allowed lateness.
* ``late_version_report``: versions that arrive after the feed's running mark
  of modification time already passed them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedline.functions.text import normalize_source
from feedline.layout import OBJECT_NAME, SOURCE_LABEL
from feedline.operators.ordering import prefix_max_before
from feedline.plans import runs as R
from feedline.sinks import ledger as ledger_store
from feedline.sinks.landing import run_id_for
from feedline.sources.tables import read_if_present

HOUR_MS = 3_600_000
MARKS_SCHEMA = "at_us BIGINT, before BIGINT, after BIGINT"
FEED_SCHEMA = "version_id BIGINT, id STRING, modified_ms BIGINT, visible_at TIMESTAMP, record STRING"


def read_change_feed(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The change-feed table at ``path``, a Parquet file or a folder of them, as a stream.

    Every file is read once, whenever it arrives and however old its rows are.
    ``max_files`` cuts a long backlog into batches of that many files.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")  # as a pattern, since the stream takes no plain path to one file


def _run(stream_writer, checkpoint: str, available_now: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    query = writer.start()
    query.awaitTermination()
    return query


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """Short name of the stream a checkpoint belongs to; it survives restarts."""
    return spark.read.json(f"{checkpoint}/metadata").first()["id"][:8]


def batch_committed(spark: SparkSession, store: R.FeedStore, stream: str, batch_id: int, source: str = SOURCE_LABEL,
                    obj: str = OBJECT_NAME) -> bool:
    """Whether this very stream has committed the batch; other streams number theirs from 0 too."""
    led = ledger_store.read(spark, store.ledger)
    hit = led.where((F.col("batch_id") == batch_id) & F.col("run_id").endswith(f"_{stream}_b{batch_id}")
                    & (F.col("last_run_status") == "Success")
                    & (normalize_source("source") == source) & (F.col("object") == obj))
    return hit.limit(1).count() > 0


def land_micro_batch(spark: SparkSession, store: R.FeedStore, checkpoint: str, batch: DataFrame, batch_id: int, now: datetime,
                     seen: datetime | None = None, after_land: Callable[[int], None] | None = None) -> None:
    """Land a micro-batch in a run folder of its own and commit its ledger row, unless that was done before.

    The feed's watermark moves to ``seen``, by default the latest visible time
    in the batch: later changes are still to come.  It never moves back, so an
    old file that arrives late doesn't make the next run repeat what is landed.
    """
    stream = stream_name(spark, checkpoint)
    if batch_committed(spark, store, stream, batch_id):
        return
    run_id = f"{run_id_for(now)}_{stream}_b{batch_id}"
    visible = Observation("visible")
    if seen is None:
        batch = batch.observe(visible, F.unix_millis(F.max("visible_at")).alias("latest"))
    records, _ = R.land_run(spark, store, batch.withColumn("batch_id", F.lit(batch_id).cast("long")), run_id, now)
    if after_land:
        after_land(batch_id)
    if records:
        if seen is None:
            latest = visible.get["latest"]
            seen = now if latest is None else datetime.fromtimestamp(latest / 1000, timezone.utc)
        _, before = R.feed_watermark(spark, store)
        if before is not None:
            seen = max(seen, datetime.fromtimestamp(before / 1000, timezone.utc))
        R.commit_success(spark, store, SOURCE_LABEL, OBJECT_NAME, run_id, seen, records, batch_id=batch_id)


def land_change_feed(spark: SparkSession, feed_path: str, store: R.FeedStore, checkpoint: str,
                     clock: Callable[[], datetime] | None = None,
                     after_land: Callable[[int], None] | None = None) -> None:
    """Land the change feed from its stream checkpoint until the backlog is consumed (available-now).

    ``clock`` gives the upload time of a batch (default: now, UTC);
    ``after_land`` is called between landing a batch and committing it.
    """
    def land_batch(batch: DataFrame, batch_id: int) -> None:
        now = clock() if clock else datetime.now(timezone.utc)
        land_micro_batch(spark, store, checkpoint, batch, batch_id, now, after_land=after_land)

    _run(read_change_feed(spark, feed_path).writeStream.foreachBatch(land_batch), checkpoint)


def hourly_change_counts(spark: SparkSession, feed_path: str, out: str, checkpoint: str, lateness_hours: int = 6,
                         max_files: int | None = None) -> None:
    """Distinct versions and contacts per hour of modification, as the feed streams.

    Each row becomes two keys, ``('v', version_id)`` and ``('c', id)``, under
    its hour; one watermarked de-duplication and one count per (hour, kind)
    follow, so state is spread over the keys.  An hour is written once, when
    even its last row would be older than the lateness limit, and its state is
    dropped.  Hours that are still open are in the stream's state only.
    """
    feed = read_change_feed(spark, feed_path, max_files).where(F.col("modified_ms").isNotNull())
    hour = F.timestamp_millis(F.floor(F.col("modified_ms") / HOUR_MS) * HOUR_MS)
    keys = feed.select(hour.alias("hour_start"), F.explode(F.array(
        F.struct(F.lit("v").alias("kind"), F.col("version_id").cast("string").alias("key")),
        F.struct(F.lit("c").alias("kind"), F.col("id").alias("key")))).alias("k")).select("hour_start", "k.*")
    counts = (keys.withWatermark("hour_start", f"{lateness_hours + 1} hours").dropDuplicates(["hour_start", "kind", "key"])
              .groupBy("hour_start", "kind").count())

    def write_closed(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))

    _run(counts.writeStream.outputMode("append").foreachBatch(write_closed), checkpoint)


def closed_hours(spark: SparkSession, out: str) -> DataFrame:
    """Final counts ``hour_start, kind, count`` of the hours that late rows can no longer change."""
    schema = "hour_start TIMESTAMP, kind STRING, count BIGINT"
    found = read_if_present(lambda: spark.read.schema(schema).parquet(out))
    return spark.createDataFrame([], schema) if found is None else found.drop("batch_id")


def open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Counts so far of the hours still open, from the state of the stream."""
    operators = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'")
    state = spark.read.format("statestore").option("operatorId", operators.first()["operatorId"]).load(checkpoint)
    return state.select("key.hour_start", "key.kind", "value.count")


def read_hourly_counts(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """``hour_start, versions, contacts`` of all hours, closed or still open."""
    counts = closed_hours(spark, out).unionByName(open_hours(spark, checkpoint))

    def of(kind: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("count"))), F.lit(0))

    return counts.groupBy("hour_start").agg(of("v").alias("versions"), of("c").alias("contacts"))


def late_version_report(spark: SparkSession, feed_path: str, out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Flag versions arriving below the running mark of modification time.

    The mark at a version's arrival is the largest modified time among
    versions visible strictly earlier: the marks carried from earlier batches
    combined with a distributed prefix max inside the batch.  Carried are the
    last instant seen, the mark before it and the mark after it, since the next
    batch may bring more rows of that instant.  Versions seen in earlier
    batches are left out by their ids, which are kept per batch.  Everything is
    written under the batch id, so a replayed batch rewrites only its own
    output.
    """
    flagged_path, marks_path, seen_path = f"{out}/flagged", f"{out}/marks", f"{out}/seen"

    def earlier(path: str, columns: str, batch_id: int) -> DataFrame | None:
        found = read_if_present(lambda: spark.read.schema(f"{columns}, batch_id BIGINT").parquet(path))
        return None if found is None else found.where(F.col("batch_id") < batch_id)

    def write(rows: DataFrame, batch_id: int, path: str) -> None:
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

    def report(batch: DataFrame, batch_id: int) -> None:
        v = batch.where(F.col("modified_ms").isNotNull()).select(
            "version_id", "id", "modified_ms", "visible_at").dropDuplicates(["version_id"])
        seen = earlier(seen_path, "version_id BIGINT", batch_id)
        if seen is not None:
            v = v.join(seen, "version_id", "left_anti")
        marks = earlier(marks_path, MARKS_SCHEMA, batch_id)
        last = None if marks is None else marks.orderBy(F.desc("batch_id")).first()
        last_at, before_last, after_last = (last["at_us"], last["before"], last["after"]) if last else (None, None, None)
        at = F.unix_micros("visible_at")
        carried = F.when(at > F.lit(last_at), F.lit(after_last).cast("long")).otherwise(F.lit(before_last).cast("long"))
        before = prefix_max_before(v, "visible_at", "modified_ms", "_pm")
        flagged = v.join(before, "visible_at").select("version_id", "id", "modified_ms", "visible_at", (
            F.greatest(F.col("_pm"), carried) - F.col("modified_ms")).alias("behind_ms"))
        write(flagged.where(F.col("behind_ms") > 0), batch_id, flagged_path)
        write(v.select("version_id"), batch_id, seen_path)
        newest = v.agg(F.max(at)).first()[0]
        if newest is None or (last_at is not None and newest < last_at):
            newest = last_at
        low, high = v.agg(F.max(F.when(at < F.lit(newest), F.col("modified_ms"))), F.max("modified_ms")).first()
        largest = lambda *known: max((m for m in known if m is not None), default=None)
        state = (newest, largest(low, before_last if newest == last_at else after_last), largest(high, after_last))
        write(spark.createDataFrame([state], MARKS_SCHEMA), batch_id, marks_path)

    _run(read_change_feed(spark, feed_path, max_files).writeStream.foreachBatch(report), checkpoint)


def read_late_versions(spark: SparkSession, out: str) -> DataFrame:
    schema = "version_id BIGINT, id STRING, modified_ms BIGINT, visible_at TIMESTAMP, behind_ms BIGINT"
    flagged = read_if_present(lambda: spark.read.schema(schema).parquet(f"{out}/flagged"))
    return spark.createDataFrame([], schema) if flagged is None else flagged.drop("batch_id")
