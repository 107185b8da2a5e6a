"""Removal of passages that occur earlier in the corpus.

A passage is repeated when a window of ``window`` consecutive words also
starts earlier: in a document with a smaller id, or further up in the same
one.  Every word of such a window is removed.

Anchors find the repeats.  Each document is cut into non-overlapping blocks of
half a window, and the blocks of all documents form the index.  However a
repeated window lies, it holds one of its document's blocks completely, so
probing the index with every rolling half window meets it.

1. Documents are dealt into batches of a few megabytes.  A batch sends the
   hashes of its blocks and probes, each once, to the buckets of the index and
   gets back those that meet a block elsewhere.
2. Hits are extended to whole windows: each window around a hit goes out by its
   hash with its first place in the batch.  Batches get back the windows that
   start earlier in another one.
3. Adjoining windows make up maximal repeats, whose words are removed.

Hashes travel sorted and packed, one row per batch and bucket, so a passage of
any frequency costs each bucket at most one number per batch, and no pairs of
documents are ever formed.  All three steps read the same shuffled documents.
Windows are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20
LONG_WORD = 64
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_NO_ID = np.iinfo(np.int64).max
_HIT_BITS = 30


def _rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive entries, built from runs of half the length."""
    if size == 1:
        return hashes
    half = _rolling(hashes, size // 2)
    step = size // 2
    out = half[:len(half) - step] * np.uint64(pow(_BASE, step, 1 << 64)) + half[step:]
    return out[:-1] * np.uint64(_BASE) + hashes[size - 1:] if size % 2 else out


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ h >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)


def _word_hashes(words: pa.StringArray) -> np.ndarray:
    """Hashes of all words at once, taking in eight bytes of each per step."""
    if not len(words):
        return np.zeros(0, np.uint64)
    _, offsets, data = words.buffers()
    at = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    at, left = at[:-1], np.diff(at)
    padded = data.to_pybytes() + bytes(8)
    eights = np.ndarray(len(padded) - 7, np.dtype("<u8"), padded, strides=(1,))
    used = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    hashes = left.astype(np.uint64) * np.uint64(_BASE)
    long = np.flatnonzero(left > LONG_WORD)
    hashes[long] = [xxhash.xxh3_64_intdigest(words[i].as_py()) for i in long.tolist()]
    todo = np.flatnonzero(left <= LONG_WORD)
    while len(todo):
        hashes[todo] = _mix(hashes[todo] ^ eights[at[todo]] & used[np.minimum(left[todo], 8)])
        at[todo] += 8
        left[todo] -= 8
        todo = todo[left[todo] > 0]
    return hashes


class _Batch:
    """The documents of a batch in order, as one run of words."""

    def __init__(self, table: pa.Table):
        texts = table.column("text").combine_chunks().cast(pa.string())
        ids = table.column("doc_id").fill_null(_NO_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        if (ids[order][1:] == ids[order][:-1]).any():
            known = texts.cast(pa.binary()).to_pylist()
            order = np.array(sorted(order.tolist(), key=lambda i: (ids[i], known[i] or b"")))
        self.ids = ids[order]
        split = pc.ascii_split_whitespace(pc.fill_null(texts.take(pa.array(order)), ""))
        words, doc = split.flatten(), np.repeat(np.arange(len(ids)), pc.list_value_length(split).to_numpy())
        # White space at either end of a text leaves an empty word.
        real = pc.not_equal(pc.binary_length(words), 0)
        self.words, self.doc = words.filter(real), doc[real.to_numpy(zero_copy_only=False)]
        sizes = np.bincount(self.doc, minlength=len(ids))
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.hashes = _word_hashes(self.words)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all windows that lie within one document, and their hashes."""
        if len(self.hashes) < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.doc[size - 1:] == self.doc[:len(self.doc) - size + 1])
        return at, _mix(_rolling(self.hashes, size)[at])


def _pack(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes; sorted ones should come as differences."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int, kind) -> np.ndarray:
    size = n * np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(-1, n).T).view(kind).ravel()


def _steps(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=values.dtype.type(0))


def _by_bucket(bucket: np.ndarray) -> Iterable[tuple[int, slice]]:
    """Stretches of equal numbers in a sorted array."""
    if not len(bucket):
        return
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    for a, b in zip(starts, [*starts[1:], len(bucket)], strict=True):
        yield int(bucket[a]), slice(a, b)


def _rows(rows: list[tuple], names: str) -> pa.Table:
    kinds = {"bucket": pa.int64(), "batch": pa.int64(), "n": pa.int64()}
    columns = names.split()
    return pa.table({c: pa.array([r[i] for r in rows], kinds.get(c, pa.binary())) for i, c in enumerate(columns)})


def _place(h: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of a hash, and the bits that tell it apart there."""
    return (h >> np.uint64(_HIT_BITS)) % np.uint64(buckets), (h & np.uint64((1 << _HIT_BITS) - 1)).astype(np.uint32)


def _send_probes(block: int, buckets: int) -> Callable:
    def send(key: tuple, table: pa.Table) -> pa.Table:
        batch = _Batch(table)
        at, h = batch.windows(block)
        is_block = (at - batch.starts[batch.doc[at]]) % block == 0
        bucket, bits = _place(h, buckets)
        joint = bucket << np.uint64(32) | bits.astype(np.uint64)
        order = np.argsort(joint)
        joint, is_block = joint[order], is_block[order]
        first = np.flatnonzero(np.r_[True, joint[1:] != joint[:-1]]) if len(joint) else np.zeros(0, np.int64)
        several = np.diff(np.r_[first, len(joint)]) > 1
        indexed = np.logical_or.reduceat(is_block, first) if len(first) else is_block
        values = (joint[first] << np.uint64(2)).astype(np.uint32) | indexed.astype(np.uint32) << 1 | several.astype(np.uint32)
        return _rows([(b, key[0].as_py(), s.stop - s.start, _pack(_steps(values[s])))
                      for b, s in _by_bucket(joint[first] >> np.uint64(32))], "bucket batch n hashes")

    return send


def _meet_blocks(key: tuple, table: pa.Table) -> pa.Table:
    """Of each batch's probes, those that meet a block and are not alone with it."""
    sizes, batches = table.column("n").to_numpy(), table.column("batch").to_numpy()
    values = np.concatenate([np.cumsum(_unpack(d.as_py(), n, np.uint32), dtype=np.uint32)
                             for d, n in zip(table.column("hashes"), sizes, strict=True)])
    bits = values >> 2
    order = np.argsort(bits, kind="stable")
    first = np.flatnonzero(np.r_[True, bits[order][1:] != bits[order][:-1]])
    count = np.diff(np.r_[first, len(order)])
    meets = np.logical_or.reduceat(values[order] & 2 > 0, first) & (
        (count > 1) | np.logical_or.reduceat(values[order] & 1 > 0, first))
    hit = np.zeros(len(order), bool)
    hit[order] = np.repeat(meets, count)
    rows, start = [], 0
    for batch, n in zip(batches, sizes, strict=True):
        own = bits[start:start + n][hit[start:start + n]]
        start += n
        if len(own):
            rows.append((key[0].as_py(), int(batch), len(own), _pack(_steps(own))))
    return _rows(rows, "bucket batch n hashes")


def _send_windows(window: int, block: int, buckets: int) -> Callable:
    def send(key: tuple, table: pa.Table, hits: pa.Table) -> pa.Table:
        if not table.num_rows or not hits.num_rows:
            return _rows([], "bucket batch n hashes ids starts")
        batch = _Batch(table)
        found = np.concatenate([
            np.cumsum(_unpack(d.as_py(), n, np.uint32), dtype=np.uint32).astype(np.uint64) | np.uint64(b << 32)
            for b, n, d in zip(*(hits.column(c) if c == "hashes" else hits.column(c).to_pylist()
                                 for c in ("bucket", "n", "hashes")), strict=True)])
        at, h = batch.windows(block)
        bucket, bits = _place(h, buckets)
        hit = np.zeros(len(batch.hashes) + 1, np.int64)
        hit[at + 1] = np.isin(bucket << np.uint64(32) | bits.astype(np.uint64), found)
        hits_before = np.cumsum(hit)
        at, h = batch.windows(window)
        near = hits_before[at + window - block + 1] > hits_before[at]
        h, first = np.unique(h[near], return_index=True)
        at = at[near][first]
        doc = batch.doc[at]
        ids, starts = batch.ids[doc], (at - batch.starts[doc]).astype(np.uint32)
        bucket = h % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        h, ids, starts = h[order], ids[order], starts[order]
        return _rows([(b, key[0].as_py(), s.stop - s.start, _pack(_steps(h[s])), _pack(ids[s]), _pack(starts[s]))
                      for b, s in _by_bucket(bucket[order])], "bucket batch n hashes ids starts")

    return send


def _find_first(key: tuple, table: pa.Table) -> pa.Table:
    """Of each batch's windows, those that start earlier in another batch."""
    sizes, batches = table.column("n").to_numpy(), table.column("batch").to_numpy()
    blobs = lambda column, kind: [_unpack(d.as_py(), n, kind) for d, n in zip(table.column(column), sizes, strict=True)]
    h = np.concatenate([np.cumsum(s, dtype=np.uint64) for s in blobs("hashes", np.uint64)])
    ids, starts = np.concatenate(blobs("ids", np.int64)), np.concatenate(blobs("starts", np.uint32))
    order = np.lexsort((np.repeat(batches, sizes), starts, ids, h))
    later = np.zeros(len(h), bool)
    later[order[1:]] = h[order[1:]] == h[order[:-1]]
    rows, start = [], 0
    for batch, n in zip(batches, sizes, strict=True):
        own = h[start:start + n][later[start:start + n]]
        start += n
        if len(own):
            rows.append((int(batch), len(own), _pack(_steps(own))))
    return _rows(rows, "batch n hashes")


def _remove(window: int) -> Callable:
    def remove(table: pa.Table, lost: pa.Table) -> pa.Table:
        batch = _Batch(table)
        elsewhere = [np.cumsum(_unpack(d.as_py(), n, np.uint64), dtype=np.uint64)
                     for n, d in zip(lost.column("n").to_pylist(), lost.column("hashes"), strict=True)]
        at, h = batch.windows(window)
        repeated = np.ones(len(h), bool)
        repeated[np.unique(h, return_index=True)[1]] = False
        if elsewhere:
            repeated |= np.isin(h, np.concatenate(elsewhere))
        change = np.zeros(len(batch.hashes) + 1, np.int64)
        np.add.at(change, at[repeated], 1)
        np.add.at(change, at[repeated] + window, -1)
        gone = np.cumsum(change)[:-1] > 0
        spans = []
        for start, end in zip(batch.starts, batch.ends, strict=True):
            edges = np.flatnonzero(np.diff(gone[start:end].astype(np.int8), prepend=0, append=0)).tolist()
            spans.append([{"start": a, "length": b - a} for a, b in zip(edges[::2], edges[1::2], strict=True)])
        kept = np.cumsum(np.bincount(batch.doc[~gone], minlength=len(batch.ids)))
        texts = pa.ListArray.from_arrays(pa.array(np.r_[0, kept], pa.int32()), batch.words.filter(pa.array(~gone)))
        return pa.table({
            "doc_id": pa.array(batch.ids, mask=batch.ids == _NO_ID), "n_words": batch.ends - batch.starts,
            "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
            "kept_text": pc.binary_join(texts, " ")})

    return remove


def remove_repeats(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text",
                   batch_bytes: int = BATCH_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Remove the words of every window of ``window`` words that also starts earlier.

    Returns one row per input row: ``doc_id``, ``n_words``, ``removed`` (spans
    of removed words, ``start`` from 0 and ``length``) and ``kept_text``, the
    other words joined by one space.  Windows are judged on the input, not on
    what is left of it.  Null texts have no words.  Of rows that repeat an id
    the one with the smaller text comes first; rows without an id come last.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    batches, buckets = (max(1, math.ceil(size / b)) for b in (batch_bytes, bucket_bytes))
    key = F.coalesce(F.col(id_column).cast("string"), F.col(text_column))
    dealt = docs.select(F.pmod(F.xxhash64(key), F.lit(batches)).alias("batch"),
                        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    by_batch = dealt.groupBy("batch")
    block = window // 2
    hits = by_batch.applyInArrow(_send_probes(block, buckets), "bucket long, batch long, n long, hashes binary").groupBy(
        "bucket").applyInArrow(_meet_blocks, "bucket long, batch long, n long, hashes binary")
    lost = by_batch.cogroup(hits.groupBy("batch")).applyInArrow(
        _send_windows(window, block, buckets),
        "bucket long, batch long, n long, hashes binary, ids binary, starts binary").groupBy(
        "bucket").applyInArrow(_find_first, "batch long, n long, hashes binary")
    return by_batch.cogroup(lost.groupBy("batch")).applyInArrow(
        _remove(window), "doc_id long, n_words long, removed array<struct<start:long,length:long>>, kept_text string")
