"""The landing zone: date-partitioned JSON Lines, one folder per run.

Layout under a landing root::

    year=YYYY/month=MM/day=DD/run_id=<run_id>/part-*.json

The date is the UTC date of the upload clock, not of the records.  Each run
writes its own ``run_id=`` folder with dynamic partition overwrite, so a
rerun replaces only that folder and earlier runs stay intact.  Raw records are
spliced into each line as JSON text, unchanged, so nulls and unknown members
survive; typed columns next to them are written with nulls kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedline.functions import jsonx
from feedline.sources.tables import read_if_present

#: Up to this many tasks the records of each are counted while writing.
COUNTED_TASKS = 10_000
PARTITION_COLUMNS = ["year", "month", "day", "run_id"]
PARTITION_DDL = "year STRING, month STRING, day STRING, run_id STRING"


def run_id_for(clock: datetime) -> str:
    """Compact run id 'yyyyMMdd_HHmmss' of a UTC clock."""
    return clock.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")


def utc(text: str) -> datetime:
    """A UTC clock from ISO text such as '2024-01-31T00:00:00Z'."""
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


def epoch_ms(clock: datetime) -> int:
    delta = clock.astimezone(timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def iso_utc_text(clock: datetime) -> str:
    """ISO-8601 text ending in +00:00; microseconds only when non-zero."""
    return clock.astimezone(timezone.utc).isoformat()


def run_folder(root: str, clock: datetime, run_id: str) -> str:
    c = clock.astimezone(timezone.utc)
    return f"{root.rstrip('/')}/year={c.year:04d}/month={c.month:02d}/day={c.day:02d}/run_id={run_id}"


def json_line(df: DataFrame, raw_cols=("record",)) -> Column:
    """One JSON object per row: typed columns with nulls kept, raw JSON columns spliced in unchanged.

    Raw text that is not valid JSON is written as a JSON string and reads back as the same text.
    """
    raw = [c for c in raw_cols if c in df.columns]
    typed = [c for c in df.columns if c not in raw]
    head = F.to_json(F.struct(*typed), {"ignoreNullFields": "false"}) if typed else F.lit("{}")
    body = F.substring(head, 1, F.length(head) - 1)
    parts = [body]
    for i, c in enumerate(raw):
        sep = "," if typed or i else ""
        parts += [F.lit(f'{sep}"{c}":'), jsonx.embed(c)]
    parts.append(F.lit("}"))
    return F.concat(*parts)


@dataclass
class LandResult:
    path: str
    records: int
    by_task: dict[int, int]  # records per writing task


def land_partitioned(df: DataFrame, root: str, run_id: str, clock: datetime,
                     raw_cols=("record",)) -> LandResult:
    """Write a batch under the upload date of ``clock`` in its own run folder.

    Counts the rows during the write (no second pass), in all and per task,
    and returns the run folder and the counts.  An empty batch writes no data
    file.
    """
    c = clock.astimezone(timezone.utc)
    obs = Observation("landed")
    out = df.select(
        json_line(df, raw_cols).alias("value"),
        F.lit(f"{c.year:04d}").alias("year"),
        F.lit(f"{c.month:02d}").alias("month"),
        F.lit(f"{c.day:02d}").alias("day"),
        F.lit(run_id).alias("run_id"),
        F.spark_partition_id().alias("task"),
    ).observe(obs, F.count(F.lit(1)).alias("rows"), F.histogram_numeric("task", F.lit(COUNTED_TASKS)).alias("tasks")).drop("task")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("compression", "none").partitionBy(*PARTITION_COLUMNS).text(root))
    found = obs.get
    by_task = {int(b["x"]): int(b["y"]) for b in found.get("tasks") or []}
    return LandResult(run_folder(root, clock, run_id), int(found.get("rows", 0)), by_task)


def read_landed(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """Landed rows with the given column types plus the partition columns as zero-padded text.

    Raw record columns are declared STRING and come back as their JSON text.
    There are no rows while nothing was landed.
    """
    schema = f"{ddl}, {PARTITION_DDL}"
    landed = read_if_present(lambda: spark.read.schema(schema).json(root))
    return spark.createDataFrame([], schema) if landed is None else landed


def files_with_counts(spark: SparkSession, landed: LandResult) -> DataFrame:
    """(file_path, record_count) of every file of a landing.

    A task writes one file, named after its number, so its count is known.
    Beyond ``COUNTED_TASKS`` tasks the observed counts are no longer exact, and
    the files are counted by reading them.
    """
    if len(landed.by_task) >= COUNTED_TASKS:
        return landed_files(spark, landed.path).withColumnRenamed("records", "record_count")
    counts = spark.createDataFrame(list(landed.by_task.items()), "task INT, record_count BIGINT")
    files = spark.read.format("binaryFile").load(landed.path).select(F.col("path").alias("file_path"))  # lists, opens none
    return files.withColumn("task", F.regexp_extract("file_path", r"/part-(\d+)-[^/]*$", 1).cast("int")).join(
        F.broadcast(counts), "task").select("file_path", "record_count")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, records) of every data file under a landing folder."""
    lines = read_if_present(lambda: spark.read.text(folder))
    if lines is None:
        return spark.createDataFrame([], "file_path STRING, records BIGINT")
    return lines.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("records"))
