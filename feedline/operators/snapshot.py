"""A current-state contacts table maintained by upserts of change-feed batches.

The table holds, per contact, its latest version by ``(modified_ms,
version_id)`` and what lifecycle notices said about it.  Both are maxima, so
batches may come in any order, an older version never replaces a newer one
and a replayed batch changes nothing.

A merge writes only its own batch's contacts, as a new part; readers combine
the parts.  When the newer parts together have grown to the size of the first
one, all are combined into a new first part, and when there are many small
ones, these are combined with each other.  A merge therefore costs what its
batch costs, and every row is rewritten only about as often as the table
doubles.

Each merge ends by appending the list of live parts to the table's log;
readers take the latest list, so a merge that dies half-way is never seen.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedline.sources.tables import read_if_present

SNAPSHOT_SCHEMA = "id STRING, modified_ms BIGINT, version_id BIGINT, record STRING"
PART_SCHEMA = (
    "id STRING, latest STRUCT<modified_ms: BIGINT, version_id: BIGINT, record: STRING>, "
    "archiving STRUCT<occurred_ms: BIGINT, event_id: BIGINT, kind: STRING>, ended BOOLEAN"
)
LOG_SCHEMA = "version BIGINT, parts ARRAY<STRUCT<path: STRING, contacts: BIGINT>>"
# Newer parts beyond this number are combined with each other.
MANY_PARTS = 16


@dataclass(frozen=True)
class Snapshot:
    """A committed state of the table: its number and live parts ``(folder, contacts)``."""

    version: int = 0
    parts: tuple[tuple[str, int], ...] = ()


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def current_version(spark: SparkSession, root: str) -> Snapshot:
    """The latest committed state; version 0 without parts before the first merge."""
    log = read_if_present(lambda: spark.read.schema(LOG_SCHEMA).parquet(_log(root)))
    row = None if log is None else log.orderBy(F.col("version").desc()).first()
    return Snapshot() if row is None else Snapshot(row["version"], tuple((p["path"], p["contacts"]) for p in row["parts"]))


def _combine(rows: DataFrame) -> DataFrame:
    """One row per contact.  A contact that has ended keeps no record."""
    return rows.groupBy("id").agg(
        F.max("latest").alias("latest"), F.max("archiving").alias("archiving"), F.max("ended").alias("ended")).select(
        "id", F.when(~F.col("ended"), F.col("latest")).alias("latest"), "archiving", "ended")


def _read_parts(spark: SparkSession, parts) -> DataFrame:
    return _combine(spark.read.schema(PART_SCHEMA).parquet(*[path for path, _ in parts]))


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every contact that has one and is not gone.

    A contact is gone once it was erased or merged away, or while its last
    archiving notice says archived.
    """
    state = current_version(spark, root)
    if not state.parts:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    there = F.col("latest").isNotNull() & ~F.col("ended") & ~F.col("archiving.kind").eqNullSafe("archived")
    return _read_parts(spark, state.parts).where(there).select("id", "latest.modified_ms", "latest.version_id", "latest.record")


def _changes(batch: DataFrame | None, notices: DataFrame | None) -> DataFrame:
    none = {name: F.lit(None).cast(kind) for name, kind in (
        ("latest", "struct<modified_ms: bigint, version_id: bigint, record: string>"),
        ("archiving", "struct<occurred_ms: bigint, event_id: bigint, kind: string>"))}
    sides = []
    if batch is not None:
        sides.append(batch.where(F.col("modified_ms").isNotNull()).select(
            "id", F.struct("modified_ms", "version_id", "record").alias("latest"), none["archiving"].alias("archiving"),
            F.lit(False).alias("ended")))
    if notices is not None:
        told = F.col("kind")
        sides.append(notices.where(told.isin("archived", "restored", "erased", "merged")).select(
            "id", none["latest"].alias("latest"),
            F.when(told.isin("archived", "restored"), F.struct("occurred_ms", "event_id", "kind")).alias("archiving"),
            told.isin("erased", "merged").alias("ended")))
    return _combine(reduce(DataFrame.unionByName, sides))


def merge(spark: SparkSession, root: str, batch: DataFrame | None = None, current: Snapshot | None = None,
          notices: DataFrame | None = None) -> Snapshot:
    """Upsert versions ``(id, version_id, modified_ms, record)``, lifecycle notices, or both.

    Returns the new state; pass it back as ``current`` to the next merge of
    the same writer to skip re-reading the log.  Versions with a null modified
    time never win.
    """
    state = current if current is not None else current_version(spark, root)
    version = state.version + 1

    def write(rows: DataFrame, name: str) -> tuple[str, int]:
        path, seen = f"{root.rstrip('/')}/version={version:08d}/{name}", Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("contacts")).write.mode("overwrite").parquet(path)
        return path, int(seen.get.get("contacts", 0))

    changed = write(_changes(batch, notices), "changes")
    if not changed[1]:
        return state
    parts = [*state.parts, changed]
    if len(parts) > 1 and sum(n for _, n in parts[1:]) >= parts[0][1]:
        parts = [write(_read_parts(spark, parts), "all")]
    elif len(parts) > MANY_PARTS:
        parts = [parts[0], write(_read_parts(spark, parts[1:]), "newer")]
    spark.createDataFrame([(version, parts)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log(root))
    return Snapshot(version, tuple(parts))
