"""Jobs over the contact change feed: projections, filters, orderings, history and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions import jsonx
from feedline.functions.text import strip_blanks
from feedline.functions.timefmt import format_iso_utc, iso_to_epoch_ms, utc_date_of_ms
from feedline.layout import PAGE_SIZE
from feedline.operators import versions as V
from feedline.operators.ordering import count_at_or_above, rank_within, with_position
from feedline.operators.records import incremental_filter, project_properties
from feedline.session import fresh_dir
from feedline.sinks.landing import epoch_ms, utc
from feedline.sources.tables import load


def _versions(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "contact_versions")


def project_properties_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 11 requested properties of every delivered version, as stored."""
    return project_properties(_versions(spark, tables), keep=("version_id", "id"))


def incremental_filter_job(spark: SparkSession, tables: str) -> DataFrame:
    """Versions modified at or after 2024-02-15T05:45:00+05:45 (inclusive)."""
    wm = iso_to_epoch_ms(F.lit("2024-02-15T05:45:00+05:45"))
    return incremental_filter(_versions(spark, tables), wm).select("version_id", "id", "modified_ms")


def full_load_fallback(spark: SparkSession, tables: str) -> DataFrame:
    """Rows each distinct request watermark would keep; null or blank means a full load."""
    versions = _versions(spark, tables)
    texts = load(spark, tables, "scan_requests").select(F.col("last_extracted_at").alias("watermark_text")).distinct()
    full = texts["watermark_text"].isNull() | (strip_blanks(texts["watermark_text"]) == "")
    texts = texts.select(
        "watermark_text", full.alias("full_load"),
        (~full & iso_to_epoch_ms("watermark_text").isNull()).alias("malformed"),
        F.when(~full, iso_to_epoch_ms("watermark_text")).alias("t"))
    counts = count_at_or_above(versions.select(F.col("modified_ms").alias("v")), texts.select("t"))
    total = versions.select(F.count(F.lit(1))).scalar()
    out = texts.join(counts, "t", "left")
    kept = (F.when(F.col("full_load"), total).when(F.col("malformed"), F.lit(0))
            .otherwise(F.coalesce(F.col("at_or_above"), F.lit(0))))
    return out.select("watermark_text", "full_load", "malformed", kept.cast("long").alias("kept"))


def sort_by_modified(spark: SparkSession, tables: str) -> DataFrame:
    """Global order by modified time, then id (byte order), then version id; 1-based rank."""
    v = _versions(spark, tables).where(F.col("modified_ms").isNotNull()).select("version_id", "id", "modified_ms")
    ranked = with_position(v, ["modified_ms", "id", "version_id"], name="rank")
    return ranked.select("rank", "version_id", "id", "modified_ms")


def paginate(spark: SparkSession, tables: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages of at most ``page_size`` rows per calendar-month slice of the modified-time order."""
    v = _versions(spark, tables).where(F.col("modified_ms").isNotNull()).select("version_id", "id", "modified_ms")
    v = v.withColumn("slice", F.date_format(utc_date_of_ms(F.col("modified_ms")), "yyyy-MM"))
    ranked = rank_within(with_position(v, ["modified_ms", "id", "version_id"]), "slice", name="r")
    return ranked.select(
        "slice",
        (F.floor((F.col("r") - 1) / page_size) + 1).cast("int").alias("page_number"),
        ((F.col("r") - 1) % page_size).cast("int").alias("pos"),
        "version_id", "id", "modified_ms")


def encode_typed(record) -> F.Column:
    """Re-serialise a record from its typed view: members as VARIANT, properties as a text map."""
    v = jsonx.parse(record)
    members = F.try_variant_get(v, "$", "map<string,variant>")
    props = F.try_variant_get(v, "$.properties", "map<string,string>")
    others = F.map_filter(members, lambda k, _: k != "properties")
    rebuilt = F.when(props.isNotNull(),
                     F.map_concat(others, F.create_map(F.lit("properties"), F.to_variant_object(props)))
                     ).otherwise(members)
    return F.when(members.isNotNull(), F.to_json(rebuilt)).otherwise(F.to_json(v))


def json_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct version's record serialised back from its typed view."""
    v = V.distinct_versions(_versions(spark, tables), "record")
    return v.select("version_id", encode_typed(F.col("record")).alias("json"))


def dedupe_versions(spark: SparkSession, tables: str) -> DataFrame:
    return V.dedupe_versions(_versions(spark, tables))


def property_fill_rates(spark: SparkSession, tables: str) -> DataFrame:
    return V.property_fill_rates(_versions(spark, tables))


def email_normalize(spark: SparkSession, tables: str) -> DataFrame:
    return V.normalize_emails(_versions(spark, tables))


def property_change_diff(spark: SparkSession, tables: str) -> DataFrame:
    return V.property_change_diff(_versions(spark, tables))


def scd2_contact_history(spark: SparkSession, tables: str) -> DataFrame:
    return V.scd2_history(_versions(spark, tables))


def schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    return V.schema_drift(_versions(spark, tables))


def record_validation_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Reason per distinct version; invalid rows go to a quarantine table, valid rows are passed on unchanged.

    Both tables take the delivered rows as they are (no shuffle of record
    text) and are written in one pass; only the narrow (version, reason)
    result is de-duplicated.
    """
    checked = V.validation_reasons(_versions(spark, tables))
    root = fresh_dir(spark, "record_validation_quarantine")
    # One pass writes both tables: outcome=quarantine (with the reason) and outcome=valid.
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(root)
    judged = spark.read.schema("version_id BIGINT, id STRING, reason STRING, outcome STRING").parquet(root)
    return V.distinct_versions(judged, "id", "reason")


def change_volume_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return V.change_volume_by_day(_versions(spark, tables))


def ingestion_lag_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    return V.ingestion_lag_percentiles(_versions(spark, tables))


def approx_distinct_contacts(spark: SparkSession, tables: str) -> DataFrame:
    return V.approx_distinct_contacts(_versions(spark, tables))


def hot_contact_topk(spark: SparkSession, tables: str) -> DataFrame:
    return V.hot_contacts(_versions(spark, tables), 20)


def slice_plan_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """16 slices of about equal row counts over 2024-01-01 .. 2024-04-01."""
    lo = epoch_ms(utc("2024-01-01T00:00:00Z"))
    hi = epoch_ms(utc("2024-04-01T00:00:00Z"))
    return V.slice_plan(_versions(spark, tables), lo, hi, 16)


def scan_slice_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per slice of the 16-slice scan over 2024-01-01 .. 2024-04-01: quantile plan against equal-width slices."""
    lo = epoch_ms(utc("2024-01-01T00:00:00Z"))
    hi = epoch_ms(utc("2024-04-01T00:00:00Z"))
    return V.slice_balance(_versions(spark, tables), lo, hi, 16)


def format_iso_utc_job(spark: SparkSession, tables: str) -> DataFrame:
    """ISO-8601 UTC text of every distinct visibility time."""
    t = _versions(spark, tables).select("visible_at").distinct()
    return t.select("visible_at", format_iso_utc("visible_at").alias("iso"))
