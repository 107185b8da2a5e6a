"""Jobs over captured search response pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions import jsonx
from feedline.functions.timefmt import format_iso_utc, iso_to_epoch_ms
from feedline.layout import MODIFIED_PROPERTY
from feedline.operators import pages as P
from feedline.session import fresh_dir
from feedline.sinks.objects import land_objects, read_objects
from feedline.sinks import envelopes as E
from feedline.sources.tables import load


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "search_pages")


def json_extract(spark: SparkSession, tables: str) -> DataFrame:
    return P.json_extract(_pages(spark, tables))


def record_count(spark: SparkSession, tables: str) -> DataFrame:
    return P.record_count(_pages(spark, tables))


def page_progress(spark: SparkSession, tables: str) -> DataFrame:
    return P.page_progress(_pages(spark, tables))


def page_chain_cutoff(spark: SparkSession, tables: str) -> DataFrame:
    return P.page_chain_cutoff(_pages(spark, tables))


def corrupt_page_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    return P.corrupt_pages(_pages(spark, tables))


def scan_chain_audit(spark: SparkSession, tables: str) -> DataFrame:
    return P.scan_chain_audit(_pages(spark, tables))


def page_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Records of every valid page; invalid bodies are written to a quarantine folder."""
    records, invalid = P.flatten_pages(_pages(spark, tables))
    invalid.write.mode("overwrite").parquet(f"{fresh_dir(spark, 'page_flatten')}/quarantine")
    return records


def envelope_pack(spark: SparkSession, tables: str, **options) -> DataFrame:
    """Pack each run's records into remote-dialect envelopes, land them and read them back.

    The manifest tells which position in its run each object starts at.
    """
    pages = _pages(spark, tables)
    recs = P.ordered_records(pages)
    at = P.run_extracted_at(pages).select("run_id", format_iso_utc("extracted_ts").alias("extracted_at"))
    root = fresh_dir(spark, "envelope_pack")
    folder = F.concat(F.lit("run_id="), F.col("run_id"))
    land_objects(recs.join(at, "run_id").withColumn("folder", folder), f"{root}/objects", f"{root}/manifest", **options)
    rows = E.explode_records(read_objects(spark, f"{root}/objects", f"{root}/manifest"), keep=("first_seq",))
    return rows.select(
        F.col("metadata")["run_id"].alias("run_id"),
        (F.col("first_seq") + F.col("pos")).alias("seq"),
        F.col("metadata")["extracted_at"].alias("extracted_at"),
        F.coalesce("record", F.lit("null")).alias("record"),
    )


def page_records(pages: DataFrame) -> DataFrame:
    """(id, modified_ms) of every results element of the valid distinct pages."""
    f = P.page_facts(P.distinct_pages(pages)).where("valid")
    r = f.select(F.explode("results").alias("_r"))
    return r.select(jsonx.scalar_text("_r", "$.id").alias("id"),
                    iso_to_epoch_ms(jsonx.text_of("_r", f"$.properties.{MODIFIED_PROPERTY}")).alias("modified_ms"))


def landed_records(files: DataFrame) -> DataFrame:
    """(id, modified_ms) of every record of every valid landed envelope."""
    rows = E.explode_records(E.parse_envelopes(files), keep=())
    v = jsonx.parse(F.col("record"))
    return rows.select(jsonx.scalar_text(v, "$.id").alias("id"),
                       iso_to_epoch_ms(jsonx.text_of(v, f"$.properties.{MODIFIED_PROPERTY}")).alias("modified_ms"))


def append_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Bag union of landed and scanned records; repeats kept."""
    landed = landed_records(load(spark, tables, "landing_files")).select(F.lit("landed").alias("origin"), "*")
    scanned = page_records(_pages(spark, tables)).select(F.lit("scanned").alias("origin"), "*")
    return landed.unionByName(scanned)
