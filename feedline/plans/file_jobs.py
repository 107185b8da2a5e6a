"""Jobs over landed objects: manifests, readback, date-range reads, typed loads and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions import jsonx
from feedline.functions.timefmt import utc_date_of_ms
from feedline.operators import landed as L
from feedline.operators.erasure import without_contacts
from feedline.session import fresh_dir
from feedline.sinks import envelopes as E
from feedline.sinks import landing_tree as T
from feedline.sources.tables import load

COMPACT_FILES_PER_DAY = 4


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "landing_files")


def landing_manifest(spark: SparkSession, tables: str) -> DataFrame:
    return L.manifest(_files(spark, tables))


def partition_date_drift(spark: SparkSession, tables: str) -> DataFrame:
    return L.date_drift(_files(spark, tables))


def landing_readback(spark: SparkSession, tables: str) -> DataFrame:
    """Records of every valid landed object; partial uploads go to a quarantine table."""
    records, partial = L.readback(_files(spark, tables))
    partial.write.mode("overwrite").parquet(f"{fresh_dir(spark, 'landing_readback')}/partial_uploads")
    return records


def landing_typed_load(spark: SparkSession, tables: str) -> DataFrame:
    """Type every landed record into a contacts table partitioned by modified date.

    Records that cannot be typed and partial uploads are written to
    quarantine tables; the typed table is read back.
    """
    records, partial = L.readback(_files(spark, tables))
    typed, untyped = L.typed_records(records.select("file_path", "pos", "record"))
    root = fresh_dir(spark, "landing_typed_load")
    (typed.withColumn("modified_date", utc_date_of_ms(F.col("modified_ms"))).hint("rebalance", "modified_date")
     .write.mode("overwrite").partitionBy("modified_date").parquet(f"{root}/contacts"))
    untyped.write.mode("overwrite").parquet(f"{root}/quarantine_records")
    partial.write.mode("overwrite").parquet(f"{root}/quarantine_uploads")
    return spark.read.parquet(f"{root}/contacts").select(
        "file_path", "pos", "id", "modified_ms", "email", "firstname", "lastname", "created_ms", "archived")


def landing_privacy_erasure(spark: SparkSession, tables: str) -> DataFrame:
    """Write a landing without the contacts erased on a privacy request, and say what became of each object.

    The cleaned landing is a new tree with the same folders; the old one stays
    whole until it is complete.  Objects that are not envelopes are left out.
    """
    files = _files(spark, tables)
    erased = load(spark, tables, "contact_lifecycle").where(F.col("kind") == "erased")
    root, told = f"{fresh_dir(spark, 'landing_privacy_erasure')}/tree", ["action", "removed", "remaining", "meta_count"]
    cleaned = without_contacts(files, erased)
    T.stage(cleaned.where(F.col("action") != "dropped"), root, told)
    kept = spark.read.schema("file_path STRING, action STRING, removed BIGINT, remaining BIGINT, meta_count BIGINT").parquet(root)
    return files.select("file_path").join(kept.select("file_path", *told), "file_path", "left").withColumn(
        "action", F.coalesce("action", F.lit("dropped")))


def read_date_range(spark: SparkSession, tree_root: str, first_day: str, last_day: str) -> DataFrame:
    """Records of the landed objects whose date folder lies in ``[first_day, last_day]``.

    Only the date folders of the range are listed and opened; objects that
    are not a valid envelope give no rows.
    """
    selected = T.read_date_range(spark, tree_root, first_day, last_day)
    rows = E.explode_records(E.parse_envelopes(selected), keep=("file_path", "folder_date"))
    return rows.select("file_path", "folder_date", F.col("pos").cast("int").alias("pos"),
                       jsonx.scalar_text(jsonx.parse(F.col("record")), "$.id").alias("id"))


def read_compacted(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema("run_id STRING, id STRING, record STRING, folder_date STRING").json(out_root).select(
        "folder_date", "run_id", "id", "record")


def compact(spark: SparkSession, tree_root: str, out_root: str, files_per_day: int = COMPACT_FILES_PER_DAY) -> None:
    """Rewrite the records of each date folder's valid envelopes into at most ``files_per_day`` files.

    Rows are hash-spread over ``files_per_day`` buckets per date, and each
    (date, bucket) pair lands in one task, so a date folder gets at most that
    many files.  Dynamic partition overwrite swaps each date folder in as a
    whole; partial uploads stay where they are in the tree.
    """
    tree = spark.read.schema(T.TREE_SCHEMA).option("basePath", tree_root).parquet(tree_root)
    tree = tree.withColumn("folder_date", F.concat_ws("-", "year", "month", "day"))
    rows = E.explode_records(E.parse_envelopes(tree), keep=("file_path", "folder_date"))
    rows = rows.select("folder_date", F.try_element_at("metadata", F.lit("run_id")).alias("run_id"),
                       jsonx.scalar_text(jsonx.parse(F.col("record")), "$.id").alias("id"), "record",
                       F.pmod(F.xxhash64("file_path", "pos"), F.lit(files_per_day)).alias("_bucket"))
    (rows.repartition("folder_date", "_bucket").drop("_bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("folder_date").json(out_root))
