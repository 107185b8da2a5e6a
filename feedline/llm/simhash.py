"""Near-duplicate detection: SimHash fingerprints compared at anchor points.

A document's 64-bit fingerprint has a bit set where more than half of its
shingle hashes have it set.  Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form groups.

Anchors are the words of the perfect Hamming code of length 63, whose covering
radius is 1 (the 64th bit is left out when looking for anchors; that can only
bring fingerprints closer).  Two fingerprints at distance d have a midpoint
within ceil(d / 2) of both, and the anchor nearest to it lies within
1 + ceil(d / 2) of both.  So each distinct fingerprint is copied to every
anchor that is nearest to some point within ceil(max_bits / 2) of it, at most
32 anchors for a distance of 1 or 2, and no pair is missed.  A group at an
anchor holds only fingerprints within that small ball, a few thousand at the
very most whatever the size of the corpus, and is compared completely; it
contributes one link per member, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.components import connected_components
from feedline.llm.shared import settle

_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text over its lower-cased (A-Z) word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    pieces = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, seed) for p in pieces), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _CHUNK):
        bits = np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _fingerprints(id_column: str, text_column: str, shingle: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_column).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(id_column).cast(pa.int64()),
                                              "bits": pa.array(prints.view(np.int64))})

    return apply


def _nearest_anchor(bits: Column) -> Column:
    """The Hamming codeword next to ``bits``: flip the position that the parity checks spell out."""
    syndrome = F.lit(0)
    for check in range(6):
        mask = sum(1 << (position - 1) for position in range(1, 64) if position >> check & 1)
        syndrome = syndrome + F.bit_count(bits.bitwiseAND(F.lit(mask))) % 2 * (1 << check)
    return bits.bitwiseXOR(_position(syndrome))


def _position(p: Column) -> Column:
    """Bit mask of code position 1 to 63; no bit for 0."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), p - 1).bitwiseAND(
        F.when(p > 0, F.lit((1 << 63) - 1)).otherwise(F.lit(0)))


def anchors(bits: Column, max_bits: int) -> Column:
    """Array of the anchors at which a fingerprint meets all others within ``max_bits``."""
    around = F.array(bits.bitwiseAND(F.lit((1 << 63) - 1)))
    flips = F.sequence(F.lit(0), F.lit(63))
    for _ in range((max_bits + 1) // 2):
        around = F.array_distinct(F.flatten(F.transform(
            around, lambda x: F.transform(flips, lambda p: x.bitwiseXOR(_position(p))))))
    return F.array_distinct(F.transform(around, _nearest_anchor))


def _link_runs(max_bits: int):
    """Links inside each run of equal anchors; rows arrive sorted by anchor."""

    def links(anchor: np.ndarray, bits: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        sizes = np.diff(np.r_[starts, len(anchor)])
        pairs = starts[sizes == 2]
        near = np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= max_bits
        yield ids[pairs][near], ids[pairs + 1][near]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            own, label = bits[start:start + size], np.arange(size)
            near = np.bitwise_count(own[:, None] ^ own[None, :]) <= max_bits
            while True:  # the smallest label next to each member, until nothing changes
                new = np.where(near, label[None, :], size).min(axis=1)
                new = new[new]
                if (new == label).all():
                    break
                label = new
            yield ids[start + np.flatnonzero(label != np.arange(size))], ids[start + label[label != np.arange(size)]]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            columns = [np.r_[r, batch.column(c).to_numpy()] for r, c in zip(rest, ("anchor", "bits", "id"), strict=True)]
            last = np.searchsorted(columns[0], columns[0][-1])
            rest = [c[last:] for c in columns]
            if last:
                yield from out(columns, last)
        if len(rest[0]):
            yield from out(rest, len(rest[0]))

    def out(columns: list[np.ndarray], end: int) -> Iterator[pa.RecordBatch]:
        found = list(links(*(c[:end] for c in columns)))
        a, b = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        if len(a):
            yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})

    return apply


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included.  Null, empty and wordless texts have fingerprint zero and are
    linked like any other.  Rows that repeat an id each get a row.  A row
    without an id takes part only through its fingerprint: it joins that
    fingerprint's group, or has a null component if no row with an id does.
    """
    prints = settle(docs.mapInArrow(_fingerprints(id_column, text_column, shingle), "doc_id long, bits long"),
                    "fingerprints")
    # One node per distinct fingerprint, named after its smallest document.
    nodes = prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("id"))
    placed = nodes.select(F.explode(anchors(F.col("bits"), max_bits)).alias("anchor"), "bits", "id")
    links = placed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _link_runs(max_bits), "a long, b long")
    groups = connected_components(links)
    classes = nodes.join(groups, nodes["id"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
