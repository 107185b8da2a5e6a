"""Operators over the run ledger: feeds, watermarks, run histories and audits.

A ledger row records one committed run of a feed ``(source, object)``.  Source
labels drift in spelling, so every operator keys feeds on the trimmed,
lower-cased label.  Replayed commits repeat a whole row; operators that count
runs or compare rows drop identical rows first.

The ledger is small next to the record tables (one row per run), but every
operator here is still a grouped aggregate or a position join, so no feed is
ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.functions.text import normalize_source
from feedline.functions.timefmt import MS_PER_DAY, iso_to_epoch_ms, run_id_ms
from feedline.layout import LEDGER_COLUMNS, OBJECT_NAME, SOURCE_LABEL
from feedline.operators.ordering import with_neighbours, with_position

FEED = ["source", "object"]


def with_feed(ledger: DataFrame) -> DataFrame:
    """Ledger rows with ``source`` normalised and the raw label kept as ``source_raw``."""
    return ledger.withColumn("source_raw", F.col("source")).withColumn("source", normalize_source("source"))


def row_watermark(watermark_ms: Column = None, text: Column = None) -> Column:
    """A row's watermark: ``watermark_ms``, else its ISO text as epoch ms, else null (unusable)."""
    wm = F.col("watermark_ms") if watermark_ms is None else watermark_ms
    tx = F.col("last_extracted_at") if text is None else text
    return F.coalesce(wm, iso_to_epoch_ms(tx))


def is_success(status: Column = None) -> Column:
    return (F.col("last_run_status") if status is None else status) == "Success"


def latest_success(ledger: DataFrame) -> DataFrame:
    """Per feed, the Success row with the largest run_id (ties: largest watermark).

    Returns ``source, object, run_id, watermark_ms`` (null when that row's
    watermark is unusable).  ``max`` over a struct is a partial aggregate.
    """
    s = with_feed(ledger).where(is_success()).withColumn("_wm", row_watermark())
    best = s.groupBy(*FEED).agg(F.max(F.struct("run_id", "_wm")).alias("_b"))
    return best.select(*FEED, F.col("_b.run_id").alias("run_id"), F.col("_b._wm").alias("watermark_ms"))


def read_watermarks(ledger: DataFrame) -> DataFrame:
    """Current watermark of every feed: ``source, object, watermark_ms, state``.

    ``state`` is 'full_load' without a Success row, 'unreadable' when the
    latest Success row has no usable watermark, else 'incremental'.  Failed
    rows never count.
    """
    feeds = with_feed(ledger).select(*FEED).distinct()
    latest = latest_success(ledger).withColumnRenamed("run_id", "_run")
    out = feeds.join(latest, FEED, "left")
    state = (F.when(F.col("_run").isNull(), "full_load")
             .when(F.col("watermark_ms").isNull(), "unreadable")
             .otherwise("incremental"))
    return out.select(*FEED, "watermark_ms", state.alias("state"))


def freshness(ledger: DataFrame, clock_ms: int, limit_hours: float) -> DataFrame:
    """Per feed: hours since its last successful run, hours its watermark lags, and whether it is stalled.

    A feed is stalled if either exceeds the limit or is unknown.
    """
    hours = lambda ms: (F.lit(clock_ms) - ms) / 3_600_000
    out = with_feed(ledger).select(*FEED).distinct().join(latest_success(ledger), FEED, "left").select(
        *FEED, hours(run_id_ms("run_id")).alias("run_hours"), hours(F.col("watermark_ms")).alias("watermark_hours"))
    fresh = (F.col("run_hours") <= limit_hours) & (F.col("watermark_hours") <= limit_hours)
    return out.withColumn("stalled", ~F.coalesce(fresh, F.lit(False)))


def feed_run_history(ledger: DataFrame) -> DataFrame:
    """Per feed: runs, successes, failures, records, stream batches and the latest successful run."""
    d = with_feed(ledger.dropDuplicates()).drop("source_raw")
    per_run = d.groupBy(*FEED, "run_id").agg(
        F.max(is_success().cast("int")).alias("_ok"),
        F.sum(F.when(is_success(), F.col("records_extracted"))).alias("_records"),
    )
    runs = per_run.groupBy(*FEED).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("_ok") == 1, 1)).alias("successes"),
        F.count(F.when(F.col("_ok") == 0, 1)).alias("failures"),
        F.sum("_records").cast("long").alias("records"),
        F.max(F.when(F.col("_ok") == 1, F.col("run_id"))).alias("last_success_run"),
    )
    batches = d.groupBy(*FEED).agg(F.count_distinct("batch_id").alias("stream_batches"))
    return runs.join(batches, FEED).select(
        *FEED, "runs", "successes", "failures", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        "stream_batches", "last_success_run")


def run_id_collisions(ledger: DataFrame) -> DataFrame:
    """Run ids committed with two or more distinct rows for one feed."""
    d = with_feed(ledger.dropDuplicates()).drop("source_raw")
    g = d.groupBy(*FEED, "run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_join(F.array_sort(F.collect_set("last_run_status")), ",").alias("statuses"),
    )
    return g.where(F.col("rows") >= 2)


def watermark_regressions(ledger: DataFrame) -> DataFrame:
    """Success rows whose watermark moves backwards or more than a day past their run id's instant.

    Rows of a feed are ordered by run_id then watermark through a global
    position (one range shuffle), so a feed with most of the rows is still
    spread over all tasks; the previous row comes from a join on position.
    """
    d = with_feed(ledger.dropDuplicates()).drop("source_raw")
    s = d.where(is_success()).withColumn("_wm", row_watermark()).where(F.col("_wm").isNotNull())
    p = with_position(s, ["source", "object", "run_id", "_wm"], name="_pos")
    p = with_neighbours(p, ["source", "object", "_wm"], pos="_pos", prev=True)
    same_feed = F.coalesce((F.col("prev_source") == F.col("source")) & (F.col("prev_object") == F.col("object")),
                           F.lit(False))
    backwards = same_feed & (F.col("_wm") < F.col("prev__wm"))
    ahead = F.coalesce(F.col("_wm") > run_id_ms(F.col("run_id")) + MS_PER_DAY, F.lit(False))
    problem = F.when(backwards, "backwards").when(ahead, "ahead")
    return p.select(*FEED, "run_id", F.col("_wm").alias("watermark_ms"), problem.alias("problem")).where(
        F.col("problem").isNotNull())


def source_labels(ledger: DataFrame) -> DataFrame:
    """Each raw source spelling, its normalised label and how many rows carry it."""
    return ledger.groupBy(F.col("source").alias("source_raw")).agg(F.count(F.lit(1)).alias("rows")).select(
        "source_raw", normalize_source("source_raw").alias("source"), "rows")


def feed_runs(ledger: DataFrame, source: str = SOURCE_LABEL, obj: str = OBJECT_NAME) -> DataFrame:
    """Per run of one feed: ``run_id, ledger_status, ledger_count``.

    'Success' if the run has any Success row (its count is the largest
    ``records_extracted`` among them), 'Failed' if it has only Failed rows.
    """
    f = with_feed(ledger).where((F.col("source") == source) & (F.col("object") == obj))
    g = f.groupBy("run_id").agg(
        F.max(is_success().cast("int")).alias("_ok"),
        F.max(F.when(is_success(), F.col("records_extracted"))).alias("ledger_count"),
    )
    return g.select("run_id", F.when(F.col("_ok") == 1, "Success").otherwise("Failed").alias("ledger_status"),
                    "ledger_count")


def run_statuses(ledger: DataFrame) -> DataFrame:
    """Per run ``(source, object, run_id)``: status, records extracted and error."""
    d = with_feed(ledger.dropDuplicates()).drop("source_raw")
    g = d.groupBy(*FEED, "run_id").agg(
        F.max(is_success().cast("int")).alias("_ok"),
        F.max(F.when(is_success(), F.col("records_extracted"))).alias("_records"),
        F.min("error").alias("_error"),
    )
    ok = F.col("_ok") == 1
    return g.select(*FEED, "run_id", F.when(ok, "Success").otherwise("Failed").alias("status"),
                    F.when(ok, F.col("_records")).otherwise(F.lit(0)).cast("long").alias("records_extracted"),
                    F.when(~ok, F.col("_error")).alias("error"))


def ledger_row(source: Column, obj: Column, run_id: Column, last_extracted_at: Column, watermark_ms: Column,
               status: Column, records: Column, batch_id: Column, error: Column) -> list[Column]:
    """Columns of one ledger row, in ledger order and types."""
    cols = [source, obj, run_id, last_extracted_at, watermark_ms, status, records, batch_id, error]
    types = ["string", "string", "string", "string", "bigint", "string", "bigint", "bigint", "string"]
    return [c.cast(t).alias(n) for c, t, n in zip(cols, types, LEDGER_COLUMNS)]
