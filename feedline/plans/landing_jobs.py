"""Jobs that land contact versions and read them back.

Each job takes a session and the folder holding the feed tables, lands into a
fresh folder under the session's work folder and returns what it reads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions import jsonx
from feedline.functions.timefmt import format_iso_utc, iso_to_epoch_ms
from feedline.layout import CONTACT_PROPERTIES
from feedline.operators.records import incremental_filter, project_properties, window_filter
from feedline.session import fresh_dir
from feedline.sinks import envelopes as E
from feedline.sinks.landing import epoch_ms, iso_utc_text, land_partitioned, read_landed, run_id_for, utc
from feedline.sinks.objects import land_objects, read_objects, read_objects_manifest
from feedline.sources.tables import load

PROPERTY_DDL = ", ".join(f"{p} STRING" for p in CONTACT_PROPERTIES)


def land_since(spark: SparkSession, versions: DataFrame, watermark_text: str, clock_text: str,
               root: str) -> DataFrame:
    """Land every version modified at or after the watermark, projected to the requested properties."""
    clock = utc(clock_text)
    run_id = run_id_for(clock)
    wm = iso_to_epoch_ms(F.lit(watermark_text))
    batch = project_properties(incremental_filter(versions, wm), keep=("id", "modified_ms"))
    land_partitioned(batch, root, run_id, clock, raw_cols=())
    landed = read_landed(spark, root, f"id STRING, modified_ms BIGINT, {PROPERTY_DDL}")
    return landed.select("year", "month", "day", "run_id", "id", "modified_ms", *CONTACT_PROPERTIES)


def entry_minimum_slice(spark: SparkSession, tables: str) -> DataFrame:
    """Smallest end-to-end run: land everything modified since 2024-01-15 with the clock at 2024-01-31."""
    versions = load(spark, tables, "contact_versions")
    return land_since(spark, versions, "2024-01-15T00:00:00Z", "2024-01-31T00:00:00Z",
                      fresh_dir(spark, "entry_minimum_slice"))


def land_range(spark: SparkSession, versions: DataFrame, since_text: str, until_text: str,
               clock_text: str, root: str) -> DataFrame:
    """Land the raw records of ``[since, until)`` under the clock's date and read them back.

    The returned ``record_intact`` compares each landed record with its input
    record as parsed JSON values.
    """
    clock = utc(clock_text)
    run_id = run_id_for(clock)
    batch = window_filter(versions, epoch_ms(utc(since_text)), epoch_ms(utc(until_text))).where(
        F.col("modified_ms").isNotNull())
    batch = batch.select("version_id", "id", "modified_ms", "record")
    land_partitioned(batch, root, run_id, clock)
    landed = read_landed(spark, root, "version_id BIGINT, id STRING, modified_ms BIGINT, record STRING")
    return with_record_intact(landed.where(F.col("run_id") == run_id), batch)


def with_record_intact(landed: DataFrame, source: DataFrame,
                       keep=("year", "month", "day", "run_id", "version_id", "id", "modified_ms")) -> DataFrame:
    """Flag each landed row whose record equals its source version's record as a parsed JSON value.

    Records are landed as their raw text, so the texts almost always match
    exactly: equal text hashes settle those rows without parsing.  Only where
    texts differ are both sides read again, narrowed to those rows, and parsed
    into canonical JSON.  Copies of one version are identical, so the source
    side is reduced to one hash per version before each join; adaptive
    execution splits a hot version on the landed side.  ``keep`` includes
    ``version_id``.
    """
    def per_version(df: DataFrame, h) -> DataFrame:
        hashed = df.select("version_id", h.alias("h"))
        return hashed.groupBy("version_id").agg(F.min("h").alias("h1"), F.max("h").alias("h2"))

    def same(col: str):
        return F.coalesce((F.col(col) == F.col("h1")) & (F.col("h1") == F.col("h2")), F.lit(False))

    raw = landed.withColumn("_raw", F.xxhash64("record"))
    by_text = raw.join(per_version(source, F.xxhash64("record")), "version_id", "left").select(
        *keep, "_raw", same("_raw").alias("record_intact")).checkpoint()
    settled = by_text.where("record_intact").drop("_raw")
    unsure = by_text.where(~F.col("record_intact")).select(F.col("version_id").alias("_version"), F.col("_raw").alias("_text")).distinct()
    if unsure.isEmpty():
        return settled
    differ = raw.join(unsure, F.col("version_id").eqNullSafe(F.col("_version")) & (F.col("_raw") == F.col("_text")), "left_semi")
    suspects = source.join(unsure, F.col("version_id") == F.col("_version"), "left_semi")
    parsed = differ.withColumn("_canon", F.xxhash64(jsonx.canonical("record"))).join(
        per_version(suspects, F.xxhash64(jsonx.canonical("record"))), "version_id", "left")
    return settled.unionByName(parsed.select(*keep, same("_canon").alias("record_intact")))


def land_partitioned_job(spark: SparkSession, tables: str) -> DataFrame:
    """Land one week of versions (2024-02-01 to 2024-02-08) with the upload clock at its end."""
    versions = load(spark, tables, "contact_versions")
    return land_range(spark, versions, "2024-02-01T00:00:00Z", "2024-02-08T00:00:00Z",
                      "2024-02-08T00:00:00Z", fresh_dir(spark, "land_partitioned"))


def backfill_range(spark: SparkSession, tables: str) -> DataFrame:
    """Re-land two weeks of February under its own run folder; the ledger is not touched."""
    versions = load(spark, tables, "contact_versions")
    return land_range(spark, versions, "2024-02-01T00:00:00Z", "2024-02-15T00:00:00Z",
                      "2024-04-02T00:00:00Z", fresh_dir(spark, "backfill_range"))


def land_envelopes(batch: DataFrame, root: str, manifest: str, clock_text: str, prefix: str = "", **options) -> str:
    """Land a batch as envelope objects in the clock's date folder; returns the run id.

    Records keep the order they are read in.  Missing folders are created.
    """
    clock = utc(clock_text)
    run_id = run_id_for(clock)
    land_objects(batch.select(
        F.lit(f"{prefix}year={clock:%Y}/month={clock:%m}/day={clock:%d}").alias("folder"), F.lit(run_id).alias("run_id"),
        F.lit(iso_utc_text(clock)).alias("extracted_at"), F.monotonically_increasing_id().alias("seq"), "record"),
        root, manifest, **options)
    return run_id


def land_local(spark: SparkSession, tables: str) -> DataFrame:
    """Land one week of versions in the local envelope dialect and read the envelopes back."""
    versions = load(spark, tables, "contact_versions")
    batch = window_filter(versions, epoch_ms(utc("2024-02-01T00:00:00Z")), epoch_ms(utc("2024-02-08T00:00:00Z")))
    batch = batch.where(F.col("modified_ms").isNotNull())
    folder = fresh_dir(spark, "land_local")
    root, manifest = f"{folder}/z_test_data", f"{folder}/manifest"
    land_envelopes(batch, root, manifest, "2024-02-08T00:00:00Z", dialect="local")
    back = E.explode_records(read_objects(spark, root, manifest), keep=())
    meta = F.col("metadata")
    return back.select(
        F.try_element_at(meta, F.lit("run_id")).alias("run_id"),
        F.try_element_at(meta, F.lit("object")).alias("object"),
        F.try_element_at(meta, F.lit("extracted_at")).alias("extracted_at"),
        jsonx.scalar_text(jsonx.parse(F.col("record")), "$.id").alias("id"),
        "record")


FIRST_WEEK_MS, WEEK_MS = 1704067200000, 7 * 86_400_000  # 2024-01-01T00:00:00Z


def tagged_envelope_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Land 13 weekly runs as tagged objects, and compare the manifest and the objects with what was to be landed."""
    week = F.floor((F.col("modified_ms") - FIRST_WEEK_MS) / WEEK_MS)
    clock = F.timestamp_millis((week + 1) * WEEK_MS + FIRST_WEEK_MS)
    batch = load(spark, tables, "contact_versions").where(week.between(0, 12)).select(
        F.date_format(clock, "'raw/crmhub/year='yyyy'/month='MM'/day='dd").alias("folder"),
        F.date_format(clock, "yyyyMMdd_HHmmss").alias("run_id"), format_iso_utc(clock).alias("extracted_at"),
        F.monotonically_increasing_id().alias("seq"), "record")
    root = fresh_dir(spark, "tagged_envelope_landing")
    land_objects(batch, f"{root}/store", f"{root}/manifest")

    listed = read_objects_manifest(spark, f"{root}/manifest").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("record_count").alias("tagged_count"))
    back = E.explode_records(read_objects(spark, f"{root}/store", f"{root}/manifest"), keep=("run_id",))
    return compare_runs(batch, back, keep=("folder",)).join(listed, "run_id", "left").select(
        "run_id", "folder", "objects", "tagged_count", "read_count", "intact")


def compare_runs(batch: DataFrame, back: DataFrame, keep=()) -> DataFrame:
    """Per run of ``batch``, the number of records in ``back`` and whether both hold the same bag of JSON values.

    Records mostly come back as the same text, which settles a run without
    parsing them.  Only runs whose texts differ are compared by value.  ``keep``
    names columns of ``batch`` that have one value per run.
    """
    text = F.coalesce("record", F.lit("null"))
    broken = text.contains("\n") | text.contains("\r")
    same_line = F.when(broken & jsonx.is_valid(text), jsonx.one_line(text)).otherwise(text)
    value = F.coalesce(jsonx.canonical(F.when(jsonx.is_valid(text), text)), text)

    def compared(left: DataFrame, right: DataFrame, content: Column) -> DataFrame:
        def summed(rows: DataFrame, name: str, columns=()) -> DataFrame:
            return rows.groupBy("run_id", *columns).agg(
                F.count(F.lit(1)).alias(f"{name}_count"),
                F.sum(F.xxhash64(content).cast("decimal(38,0)")).alias(f"{name}_sum"))

        same = (F.col("read_count") == F.col("batch_count")) & (F.col("read_sum") == F.col("batch_sum"))
        return summed(left, "batch", keep).join(summed(right, "read"), "run_id", "left").select(
            "run_id", *keep, "batch_count", "read_count", same.alias("intact"))

    by_text = compared(batch, back, same_line).checkpoint()
    # Runs that differ in number, or came back empty, can't be equal by value.
    unsure = F.broadcast(by_text.where(~F.col("intact") & (F.col("read_count") == F.col("batch_count"))).select("run_id"))
    by_value = compared(batch.join(unsure, "run_id", "left_semi"), back.join(unsure, "run_id", "left_semi"), value)
    return by_text.join(by_value.select("run_id", F.col("intact").alias("same_values")), "run_id", "left").select(
        "run_id", *keep, "read_count", F.coalesce("same_values", "intact").alias("intact"))
