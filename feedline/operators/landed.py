"""Operators over landed objects: ``(file_path, size_bytes, last_modified, object_metadata, content)``.

An object is one envelope ``{metadata, records}`` at
``<prefix>/year=YYYY/month=MM/day=DD/contacts_<run_id>.json``.  Envelopes are
parsed once into a metadata map and an array of raw record texts; records are
exploded only after the narrow per-object facts are settled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.functions import jsonx
from feedline.functions.timefmt import iso_to_epoch_ms, utc_date_text
from feedline.layout import MODIFIED_PROPERTY
from feedline.operators.ledger import feed_runs, run_statuses
from feedline.sinks import envelopes as E

FOLDER_PATTERN = r"year=(\d{4})/month=(\d{2})/day=(\d{2})/"
FILE_RUN_PATTERN = r"(?:^|/)contacts_([^/]*)\.json$"


def folder_date(path: Column) -> Column:
    """'YYYY-MM-DD' from the year=/month=/day= folders of a path, null when absent."""
    y, m, d = (F.regexp_extract(path, FOLDER_PATTERN, i) for i in (1, 2, 3))
    return F.when(y != "", F.concat_ws("-", y, m, d))


def file_run_id(path: Column) -> Column:
    """The ``<run_id>`` of a file named ``contacts_<run_id>.json``, null otherwise."""
    r = F.regexp_extract(path, FILE_RUN_PATTERN, 1)
    return F.when(path.rlike(FILE_RUN_PATTERN), r)


def parsed(files: DataFrame) -> DataFrame:
    """Files with ``_env`` (metadata map, record texts) and ``envelope_ok``."""
    return E.parse_envelopes(files, "content")


def manifest(files: DataFrame) -> DataFrame:
    """Source, run id and record count of each object, from its object metadata when present."""
    p = parsed(files)
    meta = F.col("object_metadata")
    env_meta = F.when(F.col("envelope_ok"), F.col("_env.metadata"))
    has_meta = meta.isNotNull()
    count = F.when(has_meta, F.try_element_at(meta, F.lit("record_count")).try_cast("long")).otherwise(
        E.envelope_count(env_meta))
    parsed_records = F.when(F.col("envelope_ok"), F.size("_env.records")).cast("long")
    return p.select(
        "file_path",
        F.when(has_meta, F.try_element_at(meta, F.lit("source"))).otherwise(
            F.try_element_at(env_meta, F.lit("source"))).alias("source"),
        F.when(has_meta, F.try_element_at(meta, F.lit("run_id"))).otherwise(
            F.try_element_at(env_meta, F.lit("run_id"))).alias("run_id"),
        count.alias("record_count"),
        parsed_records.alias("parsed_records"),
        F.coalesce(count == parsed_records, F.lit(False)).alias("consistent"),
    )


def readback(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, partial uploads).

    One row per record of every valid envelope: ``file_path, run_id, dialect,
    pos, id, record``.  Objects whose content is not a JSON object with a
    ``records`` array are returned apart with their ``file_path``.
    """
    p = parsed(files)
    partial = p.where(~F.col("envelope_ok")).select("file_path", "size_bytes", "last_modified")
    rows = E.explode_records(p, keep=("file_path",))
    v = jsonx.parse(F.col("record"))
    records = rows.select(
        "file_path",
        F.try_element_at("metadata", F.lit("run_id")).alias("run_id"),
        E.dialect_of(F.col("metadata")).alias("dialect"),
        F.col("pos").cast("int").alias("pos"),
        jsonx.scalar_text(v, "$.id").alias("id"),
        F.col("record"),
    )
    return records, partial


def date_drift(files: DataFrame) -> DataFrame:
    """Objects whose folder date differs from their run id's date or their upload date."""
    run = file_run_id(F.col("file_path"))
    run_date = F.when(run.isNotNull(), F.concat_ws("-", F.substring(run, 1, 4), F.substring(run, 5, 2),
                                                   F.substring(run, 7, 2)))
    out = files.select("file_path", folder_date(F.col("file_path")).alias("folder_date"),
                       run_date.alias("run_date"), utc_date_text(F.col("last_modified")).alias("upload_date"))
    differs = (~F.col("folder_date").eqNullSafe(F.col("run_date"))) | (~F.col("folder_date").eqNullSafe(F.col("upload_date")))
    return out.where(differs)


def orphans(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed objects that no Success row of the contacts feed vouches for."""
    runs = feed_runs(ledger)
    f = files.select("file_path", "size_bytes", file_run_id(F.col("file_path")).alias("run_id"))
    out = f.join(runs, "run_id", "left")
    state = F.when(F.col("ledger_status").isNull(), "absent").when(F.col("ledger_status") == "Failed", "failed")
    return out.where(F.coalesce(F.col("ledger_status"), F.lit("")) != "Success").select(
        "file_path", "run_id", state.alias("ledger_state"), "size_bytes")


def reconcile(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per run: ledger status and count against the landed objects' metadata and record arrays."""
    p = parsed(files)
    per_file = p.select(
        file_run_id(F.col("file_path")).alias("run_id"),
        "envelope_ok",
        F.when(F.col("envelope_ok"), E.envelope_count(F.col("_env.metadata"))).alias("_meta"),
        F.when(F.col("envelope_ok"), F.size("_env.records")).cast("long").alias("_parsed"),
    ).where(F.col("run_id").isNotNull())
    by_run = per_file.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("_meta").cast("long").alias("meta_count"),
        F.sum("_parsed").cast("long").alias("parsed_count"),
        F.count(F.when(~F.col("envelope_ok"), 1)).alias("partial_files"),
    )
    runs = feed_runs(ledger)
    out = runs.join(by_run, "run_id", "full")
    files_n = F.coalesce(F.col("files"), F.lit(0))
    ok_row = F.coalesce(F.col("ledger_status") == "Success", F.lit(False))
    verdict = (F.when((files_n > 0) & ~ok_row, "unrecorded")
               .when((files_n == 0) & ~ok_row, "failed")
               .when(ok_row & (files_n == 0), "not_landed")
               .when(F.coalesce(F.col("ledger_count") == F.col("parsed_count"), F.lit(False))
                     & (F.coalesce(F.col("partial_files"), F.lit(0)) == 0), "ok")
               .otherwise("mismatch"))
    return out.select("run_id", "ledger_status", "ledger_count", files_n.cast("long").alias("files"),
                      "meta_count", "parsed_count",
                      F.coalesce(F.col("partial_files"), F.lit(0)).cast("long").alias("partial_files"),
                      verdict.alias("verdict"))


def run_summary(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Per run of every feed: status, records, landed path, error and whether a file landed."""
    runs = run_statuses(ledger)
    landed = (files.select(file_run_id(F.col("file_path")).alias("run_id"), "file_path")
              .where(F.col("run_id").isNotNull())
              .groupBy("run_id").agg(F.min("file_path").alias("_path")))
    out = runs.join(landed, "run_id", "left")
    contacts = F.col("object") == "contacts"
    path = F.when((F.col("status") == "Success") & contacts, F.col("_path"))
    return out.select("source", "object", "run_id", "status", "records_extracted", path.alias("path"), "error",
                      (contacts & F.col("_path").isNotNull()).alias("landed"))


def typed_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed, untyped) views of landed records ``(file_path, pos, record)``.

    A record is typed when it has a text id and an ISO-8601 ``lastmodifieddate``.
    """
    v = jsonx.parse(F.col("record"))
    r = records.select(
        "file_path", "pos", "record",
        jsonx.text_of(v, "$.id").alias("id"),
        iso_to_epoch_ms(jsonx.text_of(v, f"$.properties.{MODIFIED_PROPERTY}")).alias("modified_ms"),
        jsonx.text_of(v, "$.properties.email").alias("email"),
        jsonx.text_of(v, "$.properties.firstname").alias("firstname"),
        jsonx.text_of(v, "$.properties.lastname").alias("lastname"),
        iso_to_epoch_ms(jsonx.text_of(v, "$.properties.createdate")).alias("created_ms"),
        F.when(F.schema_of_variant(jsonx.get_variant(v, "$.archived")) == "BOOLEAN",
               F.try_variant_get(v, "$.archived", "boolean")).alias("archived"),
    )
    ok = F.col("id").isNotNull() & F.col("modified_ms").isNotNull()
    typed = r.where(ok).drop("record")
    untyped = r.where(~ok).select(
        "file_path", "pos", "record",
        F.when(F.col("id").isNull(), "no_id").otherwise("bad_modified").alias("reason"))
    return typed, untyped


def trusted_records(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Records of the landed objects whose run has a Success row of the contacts feed.

    Readers use this view: objects of failed, crashed or unrecorded runs and
    partial uploads are left out.  Objects are filtered before any envelope
    is parsed.
    """
    runs = feed_runs(ledger).where(F.col("ledger_status") == "Success").select(F.col("run_id").alias("_run"))
    vouched = (files.withColumn("_run", file_run_id(F.col("file_path")))
               .join(runs, "_run", "left_semi").drop("_run"))
    records, _ = readback(vouched)
    return records.select("file_path", "run_id", "pos", "id", "record")


def duplicate_versions(records: DataFrame) -> DataFrame:
    """Contact versions landed more than once in the trusted records, to size downstream de-duplication.

    A version is a contact id with its ``lastmodifieddate``; records without
    both are left out.  Overlapping run windows, a lookback or a replayed
    page land the same version again.  One row per repeated version: its
    copies, the runs that landed it and the first and last of those runs.
    All figures are partial aggregates, so a contact landed very often is
    reduced before the shuffle.
    """
    v = jsonx.parse(F.col("record"))
    versions = records.select(
        "run_id",
        jsonx.text_of(v, "$.id").alias("id"),
        iso_to_epoch_ms(jsonx.text_of(v, f"$.properties.{MODIFIED_PROPERTY}")).alias("modified_ms"),
    ).where(F.col("id").isNotNull() & F.col("modified_ms").isNotNull())
    per_version = versions.groupBy("id", "modified_ms").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("run_id").alias("runs"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
    )
    return per_version.where(F.col("copies") > 1)
