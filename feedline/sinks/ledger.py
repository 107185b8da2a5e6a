"""The run ledger: an append-only Parquet table of committed runs.

Every finished run appends rows; nothing is overwritten, so the history of
watermarks stays auditable.  A feed's watermark is read from its latest
``Success`` row only, which is why a failed run never moves it.  Appends
refuse a run id that is already committed for the same feed, since two runs
sharing an id would land into the same folder.  Data, manifest and ledger are
committed in that order: a run whose ledger row is missing is not trusted by
readers, whatever it landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.text import normalize_source
from feedline.functions.timefmt import format_iso_utc
from feedline.layout import LEDGER_COLUMNS, LEDGER_SCHEMA
from feedline.sources.tables import read_if_present

MANIFEST_SCHEMA = "file_path STRING, source STRING, run_id STRING, record_count BIGINT"


class RunIdCollision(RuntimeError):
    """A run id is already committed for the feed."""


def read(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; an empty ledger when nothing was committed yet."""
    df = read_if_present(lambda: spark.read.schema(LEDGER_SCHEMA).parquet(path))
    return spark.createDataFrame([], LEDGER_SCHEMA) if df is None else df.select(*LEDGER_COLUMNS)


def seed(table: DataFrame, path: str) -> None:
    """Start a ledger at ``path`` from existing ledger rows (for example, one migrated from another store)."""
    table.select(*LEDGER_COLUMNS).write.mode("append").parquet(path)


def is_committed(spark: SparkSession, path: str, source: str, obj: str, run_id: str) -> bool:
    """Whether a run of the feed succeeded under this run id.  A failed one may be tried again."""
    return not read(spark, path).where(
        (normalize_source("source") == source) & (F.col("object") == obj) & (F.col("run_id") == run_id)
        & (F.col("last_run_status") == "Success")).isEmpty()


def committed_run_ids(spark: SparkSession, path: str, rows: DataFrame) -> list:
    """Run ids of ``rows`` that the ledger already holds for the same feed (at most one per row)."""
    key = [normalize_source("source").alias("_s"), F.col("object").alias("_o"), F.col("run_id").alias("_r")]
    new = rows.select(*key).distinct()
    old = read(spark, path).select(*key).distinct()
    return [r["_r"] for r in new.join(old, ["_s", "_o", "_r"]).select("_r").collect()]


def append(spark: SparkSession, path: str, rows: DataFrame, refuse_collisions: bool = True) -> None:
    """Append ledger rows; raise :class:`RunIdCollision` when a run id is already committed for its feed."""
    rows = rows.select(*LEDGER_COLUMNS)
    if refuse_collisions:
        clash = committed_run_ids(spark, path, rows)
        if clash:
            raise RunIdCollision(f"run ids already committed: {sorted(clash)}")
    rows.write.mode("append").parquet(path)


def append_manifest(manifest: DataFrame, path: str) -> None:
    manifest.select("file_path", "source", "run_id", F.col("record_count").cast("long")).write.mode(
        "append").parquet(path)


RUN_RESULT_SCHEMA = (
    "source STRING, object STRING, run_id STRING, status STRING, records_extracted BIGINT, clock TIMESTAMP, "
    "batch_id BIGINT, error STRING"
)


def rows_of_results(results: DataFrame) -> DataFrame:
    """Ledger rows for finished runs ``(source, object, run_id, status, records_extracted, clock, batch_id, error)``.

    A successful run with records commits its clock as the new watermark; a
    failed run is recorded with no watermark and 0 records; a successful
    empty run adds nothing.
    """
    ok = F.col("status") == "Success"
    keep = results.where((ok & (F.col("records_extracted") > 0)) | (F.col("status") == "Failed"))
    return keep.select(
        "source", "object", "run_id",
        F.when(ok, format_iso_utc("clock")).alias("last_extracted_at"),
        F.when(ok, F.unix_millis("clock")).alias("watermark_ms"),
        F.col("status").alias("last_run_status"),
        F.when(ok, F.col("records_extracted")).otherwise(F.lit(0)).cast("long").alias("records_extracted"),
        F.col("batch_id").cast("long"),
        F.when(~ok, F.col("error")).alias("error"),
    )


def commit_results(spark: SparkSession, path: str, results: DataFrame) -> None:
    """Append the ledger rows of finished runs; refuses run ids already committed for their feed."""
    append(spark, path, rows_of_results(results))
