"""Landed envelopes as tagged objects, written by the ``crm_envelopes`` data source.

One object holds ``{"metadata": ..., "records": [...]}`` for consecutive
records of one run, up to a size limit.  Its metadata names the source, the
object, the run, its extraction time and the number of records, in one of two
dialects (remote: ``objects``, ``record_count``; local: ``object``,
``records_count``).

Every task reports path, size and record count of the objects it wrote with
its commit message, and the commit appends them to a manifest.  So the objects
of a run and their counts are known without opening one, and what an attempt
that failed left behind isn't listed.  Where the store keeps tags with an
object, they are set as well.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from feedline.functions import jsonx
from feedline.layout import OBJECT_NAME, SOURCE_LABEL
from feedline.sinks.envelopes import parse_envelopes, read_envelope_files
from feedline.sources.tables import read_if_present

OBJECT_BYTES = 16 << 20
ROW_SCHEMA = "folder STRING, run_id STRING, extracted_at STRING, seq BIGINT, record STRING"
MANIFEST_SCHEMA = ("file_path STRING, source STRING, run_id STRING, record_count BIGINT, size_bytes BIGINT, "
                   "first_seq BIGINT, written STRING")


@dataclass
class ObjectsWritten(WriterCommitMessage):
    objects: list[dict] = field(default_factory=list)


def _filesystem(uri: str):
    """The store of a path or URI, and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri.removeprefix("file:") if uri.startswith("file:/") else uri)


def _metadata(dialect: str, run_id: str, extracted_at: str, count: int) -> dict:
    if dialect == "local":
        return {"source": SOURCE_LABEL, "object": OBJECT_NAME, "extracted_at": extracted_at, "records_count": count,
                "run_id": run_id}
    return {"source": SOURCE_LABEL, "objects": OBJECT_NAME, "run_id": run_id, "extracted_at": extracted_at,
            "record_count": count}


class EnvelopeWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.options = dict(options)

    def write(self, iterator: Iterator) -> ObjectsWritten:
        """Cut a task's rows, ordered by run and position, into objects."""
        o, message = self.options, ObjectsWritten()
        store, root = _filesystem(o["path"])
        max_bytes, max_records = int(o.get("max_bytes", OBJECT_BYTES)), int(o.get("max_records", 1 << 62))
        own, held, size, first = None, [], 0, 0

        def put() -> None:
            folder, run_id, extracted_at = own
            # The run's first records are in the object with the plain name.
            path = f"{folder}/{OBJECT_NAME}_{run_id}{f'_{first}' if first else ''}.json"
            head = json.dumps(_metadata(o.get("dialect", "remote"), run_id, extracted_at, len(held)))
            data = f'{{"metadata": {head}, "records": [{", ".join(held)}]}}'.encode()
            store.create_dir(f"{root}/{folder}", recursive=True)
            tags = {"source": SOURCE_LABEL, "run_id": run_id, "record_count": str(len(held))}
            with store.open_output_stream(f"{root}/{path}", metadata=tags) as out:
                out.write(data)
            message.objects.append({"file_path": path, "source": SOURCE_LABEL, "run_id": run_id, "record_count": len(held),
                                    "size_bytes": len(data), "first_seq": first})

        for batch in iterator:
            for folder, run_id, extracted_at, seq, record in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                key = folder, run_id, extracted_at
                if held and (key != own or size + len(record) > max_bytes or len(held) >= max_records):
                    put()
                    held, size = [], 0
                if not held:
                    own, first = key, seq
                held.append(record)
                size += len(record)
        if held:
            put()
        return message

    def commit(self, messages: list[ObjectsWritten | None]) -> None:
        import pyarrow as pa
        import pyarrow.parquet as pq

        written = uuid.uuid4().hex
        rows = [{**row, "written": written} for m in messages if m for row in m.objects]
        if rows:
            store, path = _filesystem(self.options["manifest"])
            store.create_dir(path, recursive=True)
            pq.write_table(pa.Table.from_pylist(rows), f"{path}/{written}.parquet", filesystem=store)


class EnvelopeSink(DataSource):
    """``df.write.format("crm_envelopes")`` with options ``path``, ``manifest``, ``dialect``, ``max_bytes``, ``max_records``."""

    @classmethod
    def name(cls) -> str:
        return "crm_envelopes"

    def schema(self) -> str:
        return ROW_SCHEMA

    def writer(self, schema, overwrite: bool) -> EnvelopeWriter:
        return EnvelopeWriter(self.options)


def land_objects(rows: DataFrame, root: str, manifest: str, **options) -> None:
    """Land rows ``(folder, run_id, extracted_at, seq, record)`` as tagged objects under ``root``.

    ``seq`` orders the records of a run.  A record that isn't valid JSON is
    landed as a JSON string.  A rerun writes its own objects anew; of a run's
    manifest rows those written last count.
    """
    spark = rows.sparkSession
    spark.dataSource.register(EnvelopeSink)
    record = F.when(F.trim("record") == "null", F.lit("null")).otherwise(jsonx.embed("record"))
    rows = rows.select("folder", "run_id", "extracted_at", F.col("seq").cast("long").alias("seq"), "record")
    # Rows are read twice to find the ranges, so records are looked into only after that.
    ordered = rows.repartitionByRange("run_id", "seq").sortWithinPartitions("run_id", "seq").withColumn("record", record)
    ordered.write.format("crm_envelopes").mode("append").options(path=root, manifest=manifest, **options).save()


def read_objects_manifest(spark: SparkSession, manifest: str) -> DataFrame:
    """Path, source, run id, record count, size and first position of every landed object.

    Of a run that was landed again, only the last landing's objects are listed.
    """
    found = read_if_present(lambda: spark.read.schema(MANIFEST_SCHEMA).parquet(manifest).withColumn(
        "at", F.col("_metadata.file_modification_time")))
    if found is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    last = found.groupBy("run_id").agg(F.max_by("written", F.struct("at", "written")).alias("written"))
    return found.drop("at").join(last, ["run_id", "written"], "left_semi")


def read_objects(spark: SparkSession, root: str, manifest: str) -> DataFrame:
    """The listed objects of a landing, parsed, each with its manifest row."""
    listed = read_objects_manifest(spark, manifest)
    files = read_envelope_files(spark, root).select("content", F.substring_index("file_path", "/", -1).alias("name"))
    return parse_envelopes(files).join(listed.withColumn("name", F.substring_index("file_path", "/", -1)), "name")
