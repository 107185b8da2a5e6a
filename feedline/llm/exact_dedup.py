"""Exact deduplication by Grace hashing.

Records are partitioned by a hash of their content until every bucket fits an
in-memory table, and a table only ever calls two texts equal after comparing
them completely.

1. Every task first merges the copies inside windows of its own rows, so a
   text with very many copies reaches its bucket about once per window
   instead of once per row.  The merged records are written to the shared
   folder: these are the spill files.
2. Merged records are dealt into buckets by content hash.  A bucket fills an
   open-addressing table up to a fixed number of bytes.  Texts that find the
   table full are written out again and dealt anew with another hash, until
   none are left over.
3. Each row finds its group through the record it was merged into.

Two texts are equal when they are identical after every run of ASCII white
space has been replaced by one space.  A null text counts as empty.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.shared import settle, windows

WINDOW_BYTES = 24 << 20
TABLE_BYTES = 64 << 20
_NO_ID = np.iinfo(np.int64).max


def squeeze(text: bytes) -> bytes:
    """``text`` with each run of ASCII white space replaced by one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


class ContentTable:
    """Open addressing with linear probing; the keys are whole texts.

    ``place`` returns the entry number of an equal text, adds the text when
    there is none, or returns -1 when the text is new and the table full.
    """

    def __init__(self, max_bytes: float):
        self.room = max_bytes
        self.texts: list[bytes] = []
        self.hashes: list[int] = []
        self.slots = [-1] * 1024

    def place(self, text: bytes, h: int) -> int:
        slots, mask = self.slots, len(self.slots) - 1
        at = h & mask
        while (entry := slots[at]) >= 0:
            if self.hashes[entry] == h and self.texts[entry] == text:
                return entry
            at = (at + 1) & mask
        if self.texts and len(text) > self.room:
            self.room = -1  # closed, so that every later copy of this text is left over as well
            return -1
        self.room -= len(text)
        slots[at] = len(self.texts)
        self.texts.append(text)
        self.hashes.append(h)
        if 2 * len(self.texts) > len(slots):
            self._grow()
        return len(self.texts) - 1

    def _grow(self) -> None:
        slots = [-1] * (4 * len(self.slots))
        for entry, h in enumerate(self.hashes):
            at = h & (len(slots) - 1)
            while slots[at] >= 0:
                at = (at + 1) & (len(slots) - 1)
            slots[at] = entry
        self.slots = slots


def _winners(entry: np.ndarray, ids: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` entries, the position of its row with the smallest (id, row)."""
    order = np.lexsort((rows, ids, entry))
    first = np.searchsorted(entry[order], np.arange(n))
    return order[first]


def _merge_copies(id_column: str, text_column: str):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for window in windows(batches, text_column, WINDOW_BYTES):
            n, table = window.num_rows, ContentTable(math.inf)
            texts = [squeeze(t or b"") for t in window.column(text_column).cast(pa.binary()).to_pylist()]
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, n).view(np.int64)
            entry = np.fromiter(map(table.place, texts, hashes.tolist()), np.int64, n)
            ids = window.column(id_column).cast(pa.int64()).fill_null(_NO_ID).to_numpy()
            rows = np.arange(row, row + n)
            row += n
            kept = _winners(entry, ids, rows, len(table.texts))
            merged = np.zeros(n, bool)
            merged[kept] = True
            sizes = np.fromiter(map(len, texts), np.int64, n)
            record = pa.concat_arrays(window.to_struct_array().chunks)
            yield from pa.table({
                "row": rows, "merged_into": rows[kept][entry], "doc_id": pa.array(ids, mask=ids == _NO_ID),
                "content_hash": hashes, "copies": np.bincount(entry)[entry] * merged, "n_bytes": sizes * merged,
                "record": record.take(pa.array(np.arange(n), mask=~merged)),
            }).to_batches()

    return merge


def _resolve(table_bytes: int):
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, parts = ContentTable(table_bytes), []
        for batch in batches:
            n = batch.num_rows
            texts = [squeeze(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
            entry = np.fromiter(map(table.place, texts, batch.column("content_hash").to_pylist()), np.int64, n)
            left = entry < 0
            if left.any():
                over = batch.filter(pa.array(left))
                none = pa.nulls(over.num_rows, pa.int64())
                yield from pa.table({
                    **{c: over.column(c) for c in ("row", "doc_id", "content_hash", "copies")},
                    "keep_row": none, "keep_id": none, "group_size": none,
                    "text_sha256": pa.nulls(over.num_rows, pa.string()), "left": np.ones(over.num_rows, bool),
                    "text": over.column("text")}).to_batches()
            columns = [batch.column(c).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
                       for c in ("row", "doc_id", "content_hash", "copies")]
            parts.append([c[~left] for c in (entry, *columns)])
        if not table.texts:
            return
        entry, rows, ids, hashes, copies = (np.concatenate(c) for c in zip(*parts, strict=True))
        kept = _winners(entry, ids, rows, len(table.texts))[entry]
        digests = pa.array([hashlib.sha256(t).hexdigest() for t in table.texts])
        none = ids == _NO_ID
        yield from pa.table({
            "row": rows, "doc_id": pa.array(ids, mask=none), "content_hash": hashes, "copies": copies,
            "keep_row": rows[kept], "keep_id": pa.array(ids[kept], mask=none[kept]),
            "group_size": np.bincount(entry, copies).astype(np.int64)[entry],
            "text_sha256": digests.take(pa.array(entry)), "left": np.zeros(len(entry), bool),
            "text": pa.nulls(len(entry), pa.string())}).to_batches(max_chunksize=50_000)

    return resolve


def group_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 table_bytes: int = TABLE_BYTES) -> tuple[DataFrame, DataFrame]:
    """Group equal texts; returns ``(rows, records)``.

    ``rows`` has one row per input row: ``doc_id``, ``keep_id`` (id of the row
    of its group that stays), ``group_size``, ``kept`` and ``text_sha256`` (of
    the normalised text).  ``records`` has the input rows that stay, with all
    their columns.

    The row with the smallest id stays; a null id counts as the largest, and
    of rows that repeat an id one stays.  An empty table gives empty results.
    """
    spark = docs.sparkSession
    spilled = settle(docs.mapInArrow(
        _merge_copies(id_column, text_column),
        "row long, merged_into long, doc_id long, content_hash long, copies long, n_bytes long, "
        f"record {docs.schema.simpleString()}"), "exact_dedup_spill")

    text = F.col("record").getField(text_column)
    left = spilled.where("record is not null").select("row", "doc_id", "content_hash", "copies", text.alias("text"))
    left_bytes = spilled.agg(F.sum("n_bytes")).first()[0] or 0
    parts, level = [], 0
    while left_bytes or not parts:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(2 * left_bytes / table_bytes))
        found = settle(
            left.repartition(buckets, F.xxhash64(F.lit(level), "content_hash")).mapInArrow(
                _resolve(table_bytes),
                "row long, doc_id long, content_hash long, copies long, keep_row long, keep_id long, "
                "group_size long, text_sha256 string, left boolean, text string"), "exact_dedup_groups")
        parts.append(found.where("not left").select("row", "keep_row", "keep_id", "group_size", "text_sha256"))
        left = found.where("left").select("row", "doc_id", "content_hash", "copies", "text")
        left_bytes = left.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
        level += 1
    groups = reduce(DataFrame.unionByName, parts)

    rows = spilled.select(F.col("row").alias("own_row"), F.col("merged_into").alias("row"), "doc_id").join(
        groups, "row").select("doc_id", "keep_id", "group_size", (F.col("own_row") == F.col("keep_row")).alias("kept"),
                              "text_sha256")
    staying = groups.where("row = keep_row").select("row").hint("shuffle_hash")
    records = spilled.where("record is not null").join(staying, "row", "left_semi").select("record.*")
    return rows, records
