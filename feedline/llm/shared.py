"""Helpers the corpus operators share: settled tables and windows over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from feedline.session import fresh_dir


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    What is read later no longer depends on recomputing ``df``, so a lost
    executor costs no more than the tasks it was running.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def windows(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.Table]:
    """Regroup a task's Arrow batches into tables of about ``max_bytes`` in ``column``.

    A window has at least one row, so a single longer text makes a window of
    its own.
    """
    held, size = [], 0
    for batch in batches:
        start = 0
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + n > max_bytes:
                if i > start:
                    held.append(batch.slice(start, i - start))
                yield pa.Table.from_batches(held)
                held, size, start = [], 0, i
            size += n
        if len(lengths) > start:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


class Memo(dict):
    """Results of ``compute`` by key, at most twice ``limit`` of them.

    When it is full, those not asked for again while as many new ones come in
    are forgotten.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        found = self.older.get(key)
        if found is None:
            found = self.compute(key)
        self[key] = found
        return found


def byte_letters() -> dict[int, str]:
    """Letters of byte-level vocabularies: printable Latin-1 bytes are themselves, the others start at U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}
