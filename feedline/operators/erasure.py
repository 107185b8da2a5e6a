"""Removal of erased contacts from landed objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.functions import jsonx
from feedline.operators.landed import parsed
from feedline.sinks import envelopes as E

COUNT_KEYS = ("record_count", "records_count")


def _object_text(members: Column, value_text) -> Column:
    """JSON text of a map of members, each value given by ``value_text(key, value)``."""
    return F.concat(F.lit("{"), F.array_join(F.transform(F.map_entries(members), lambda e: F.concat(
        jsonx.quote(e["key"]), F.lit(":"), value_text(e["key"], e["value"]))), ","), F.lit("}"))


def without_contacts(files: DataFrame, erased: DataFrame) -> DataFrame:
    """Landed objects without the records of the contacts in ``erased`` (column ``id``).

    Adds ``action, removed, remaining, meta_count``.  An object that held such
    records is 'rewritten': the others keep their order and values, and the
    counts in the envelope and in the object's metadata are corrected.  An
    object without any is 'kept' byte for byte.  One that is not an envelope
    may hide erased contacts; it is 'dropped', with null content and figures.

    Only record ids are matched with ``erased``; an object's text moves once.
    """
    p = parsed(files)
    found = (E.explode_records(p).select("file_path", "pos", jsonx.scalar_text(jsonx.parse("record"), "$.id").alias("id"))
             .join(erased.select("id").distinct(), "id", "left_semi")
             .groupBy("file_path").agg(F.collect_set("pos").alias("_gone")))
    p = p.join(found, "file_path", "left").withColumn("_v", F.when(F.col("_gone").isNotNull(), jsonx.parse("content")))
    total = F.size("_env.records").cast("long")
    removed = F.coalesce(F.size("_gone"), F.lit(0)).cast("long")
    remaining = total - removed
    rewritten, ok = F.col("_gone").isNotNull(), F.col("envelope_ok")

    records = F.concat(F.lit("["), F.array_join(F.transform(F.filter(
        jsonx.array_of("_v", "$.records"), lambda r, i: ~F.array_contains("_gone", i)), lambda r: F.to_json(r)), ","), F.lit("]"))
    metadata = _object_text(F.try_variant_get("_v", "$.metadata", "map<string,variant>"), lambda k, v: F.when(
        k.isin(*COUNT_KEYS), remaining.cast("string")).otherwise(F.coalesce(F.to_json(v), F.lit("null"))))
    content = _object_text(F.try_variant_get("_v", "$", "map<string,variant>"), lambda k, v: F.when(
        k == "records", records).when(k == "metadata", F.coalesce(metadata, F.to_json(v), F.lit("null"))).otherwise(
        F.coalesce(F.to_json(v), F.lit("null"))))
    content = F.when(rewritten, content).when(ok, F.col("content"))
    object_metadata = F.when(rewritten, F.transform_values("object_metadata", lambda k, v: F.when(
        k.isin(*COUNT_KEYS), remaining.cast("string")).otherwise(v))).otherwise(F.col("object_metadata"))
    old_count = E.envelope_count(F.col("_env.metadata"))
    return p.select(
        "file_path", F.when(rewritten, F.octet_length(content)).otherwise(F.col("size_bytes")).cast("long").alias("size_bytes"),
        "last_modified", object_metadata.alias("object_metadata"), content.alias("content"),
        F.when(~ok, "dropped").when(rewritten, "rewritten").otherwise("kept").alias("action"),
        F.when(ok, removed).alias("removed"), F.when(ok, remaining).alias("remaining"),
        F.when(ok, F.when(rewritten & old_count.isNotNull(), remaining).otherwise(old_count)).alias("meta_count"))
