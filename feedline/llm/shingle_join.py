"""Similarity join of texts by the Jaccard similarity of their word shingles.

Two texts are linked when their sets of distinct shingles overlap in at least
``percent`` hundredths of their union.  Linked texts form groups.

Rare shingles come first in a global order.  Linked texts must then share one
of their first few shingles, the prefix.  Where that first shared shingle is a
frequent one, many texts that have little else in common share it too, so the
prefix is extended by one place and pairs of frequent shingles are indexed
instead of single ones.

1. Texts are dealt into batches.  A batch sends its shingles to buckets, once
   each, and gets back those that other texts have as well, and how many do.
2. With these frequencies every text finds its prefix and signatures.  Most
   shingles of most texts occur nowhere else, and so most texts have none.
3. Texts that share signatures are candidates for each other.  They meet in
   cells of bounded size, where every possible link is verified on whole sets.
   A group of candidates too large for one cell is cut into blocks, and every
   two blocks meet.  Cells hand on one link per text, never all pairs.

Equal sets count as one text throughout.  Shingles are told apart by 64-bit
hashes; two texts are only ever compared shingle by shingle, so what matters
is a collision within one pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.components import connected_components
from feedline.llm.shared import Memo, settle

BATCH_BYTES = 8 << 20
CELL_SHINGLES = 1 << 20
CACHED_WORDS = 250_000
#: A shingle that at least this many texts have is frequent.
FREQUENT = 32
#: Texts with this many shingles or more use single shingles only: their prefixes hold too many pairs.
LONG = 256
_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASHES = Memo(xxhash.xxh3_64_intdigest, CACHED_WORDS)


def _scramble(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run, one without words none."""
    words = np.fromiter(map(_HASHES.__getitem__, text.lower().split()), np.uint64)
    if not len(words):
        return words
    runs = max(1, len(words) - size + 1)
    h = np.full(runs, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        h = h * _BASE + words[i:i + runs]
    return np.unique(_scramble(h))


def _address(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket in the upper half, and in the lower the bits that tell a shingle apart there."""
    return (shingles >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | shingles & np.uint64(0xFFFFFFFF)


def _sets(table: pa.Table, size: int) -> list[np.ndarray]:
    return [shingle_set(t.as_py() or b"", size) for t in table.column("text").cast(pa.binary())]


def _send_shingles(size: int, buckets: int) -> Callable:
    def send(key: tuple, table: pa.Table) -> pa.Table:
        found, texts = np.unique(_address(np.concatenate(_sets(table, size)), buckets), return_counts=True)
        bucket = (found >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = [*starts[1:], len(found)]
        return pa.table({
            "bucket": pa.array(bucket[starts]), "batch": pa.array([key[0].as_py()] * len(starts), pa.int64()),
            "shingles": pa.array([found[a:b].astype(np.uint32).tobytes() for a, b in zip(starts, ends, strict=True)],
                                 pa.binary()),
            "texts": pa.array([np.minimum(texts[a:b], FREQUENT).astype(np.uint8).tobytes()
                               for a, b in zip(starts, ends, strict=True)], pa.binary())})

    return send


def _count_texts(key: tuple, table: pa.Table) -> pa.Table:
    """Of each batch's shingles, those of two or more texts, with that number up to ``FREQUENT``."""
    own = [np.frombuffer(s.as_py(), np.uint32) for s in table.column("shingles")]
    texts = np.concatenate([np.frombuffer(t.as_py(), np.uint8) for t in table.column("texts")])
    joined = np.concatenate(own)
    order = np.argsort(joined, kind="stable")
    first = np.flatnonzero(np.r_[True, joined[order][1:] != joined[order][:-1]])
    total = np.add.reduceat(texts[order].astype(np.int64), first)
    texts = np.empty(len(joined), np.uint8)
    texts[order] = np.repeat(np.minimum(total, FREQUENT), np.diff(np.r_[first, len(order)]))
    rows, start = [], 0
    for batch, shingles in zip(table.column("batch").to_pylist(), own, strict=True):
        n = texts[start:start + len(shingles)]
        start += len(shingles)
        if (n > 1).any():
            rows.append((key[0].as_py(), batch, shingles[n > 1].tobytes(), n[n > 1].tobytes()))
    columns = list(zip(*rows, strict=True)) or [[], [], [], []]
    return pa.table({name: pa.array(c, t) for name, c, t in zip(
        ("bucket", "batch", "shingles", "texts"), columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()),
        strict=True)})


def signatures(shingles: np.ndarray, texts: np.ndarray, percent: int) -> np.ndarray:
    """What a set is indexed by, so that any two linked sets share a signature.

    ``texts`` says how many texts have each shingle, up to ``FREQUENT``.
    Linked sets share at least ``least`` shingles.  The first of these in the
    global order is in the prefix, and the second in the prefix extended by
    one place.
    """
    n = len(shingles)
    least = -(-percent * n // 100)
    order = np.lexsort((shingles, texts))[:n - least + 2]
    shingles, texts = shingles[order], texts[order]
    prefix = slice(0, n - least + 1)
    rare = shingles[prefix][(texts[prefix] > 1) & (texts[prefix] < FREQUENT)]
    frequent = shingles[texts == FREQUENT]
    out = [rare]
    # A short set can only match sets that are hardly longer, so around LONG both kinds are needed.
    if 100 * n >= percent * LONG or least < 2:
        out.append(shingles[prefix][texts[prefix] == FREQUENT])
    if n < LONG and len(frequent) > 1:
        first, second = np.triu_indices(len(frequent), 1)
        out.append(_scramble(frequent[first] * _BASE + frequent[second]))
    return np.concatenate(out)


def _sign(size: int, percent: int, buckets: int) -> Callable:
    def sign(table: pa.Table, shared: pa.Table) -> pa.Table:
        known = [(np.frombuffer(s.as_py(), np.uint32).astype(np.uint64) | np.uint64(b << 32), np.frombuffer(n.as_py(), np.uint8))
                 for b, s, n in zip(shared.column("bucket").to_pylist(), shared.column("shingles"), shared.column("texts"),
                                    strict=True)]
        known.sort(key=lambda k: k[0][0])
        address, counts = (np.concatenate([k[i] for k in known] + [np.zeros(0, t)]) for i, t in ((0, np.uint64), (1, np.uint8)))
        sets = _sets(table, size)
        signed, stored = [], []
        for own in sets:
            texts = np.ones(len(own), np.uint8)
            if len(address) and len(own):
                wanted = _address(own, buckets)
                at = np.minimum(np.searchsorted(address, wanted), len(address) - 1)
                texts[address[at] == wanted] = counts[at[address[at] == wanted]]
            found = signatures(own, texts, percent) if len(own) else own
            signed.append(found.view(np.int64) if len(found) else None)
            stored.append(own.tobytes() if len(found) else None)
        return pa.table({
            "doc_id": table.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "content": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            "signatures": pa.array(signed, pa.list_(pa.int64())), "shingles": pa.array(stored, pa.binary())})

    return sign


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of a set it is connected with over links, the same for all that are connected.

    Compares one set after the other with all others through an index of the
    shingles, until those not compared yet are all connected already.
    """
    m = len(sets)
    sizes = np.fromiter(map(len, sets), np.int64, m)
    owner = np.repeat(np.arange(m), sizes)
    _, term = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(term, kind="stable")
    holders, counts = owner[order], np.bincount(term)
    starts, offsets = np.cumsum(counts) - counts, np.cumsum(sizes) - sizes
    label, open_ = np.arange(m), np.ones(m, bool)
    members = np.ones(m, np.int64)
    while True:
        left = np.flatnonzero(open_)
        if not len(left) or (label[left] == label[left[0]]).all():
            return label
        # A set of the smallest group: the largest one may never need to be compared from within.
        i = left[np.argmin(members[label[left]])]
        open_[i] = False
        own = term[offsets[i]:offsets[i] + sizes[i]]
        own = own[counts[own] > 1]
        if not len(own):
            continue
        n = counts[own]
        at = np.repeat(starts[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        common = np.bincount(holders[at], minlength=m)
        common[i] = sizes[i]
        linked = np.unique(label[100 * common >= percent * (sizes + sizes[i] - common)])
        if len(linked) > 1:
            joined = np.isin(label, linked)
            label[joined] = linked[0]
            members[linked[0]] = joined.sum()


def _link_cell(percent: int) -> Callable:
    def link(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("component")
        nodes, group = table.column("node").to_numpy(), table.column("component").to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")]
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        label = np.concatenate([a + link_sets(sets[a:b], percent) for a, b in zip(starts, [*starts[1:], len(sets)], strict=True)])
        apart = label != np.arange(len(nodes))
        return pa.table({"a": nodes[apart], "b": nodes[label[apart]]})

    return link


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text", batch_bytes: int = BATCH_BYTES,
                   cell_shingles: int = CELL_SHINGLES) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Words are lower-cased (A-Z).  A text of fewer than ``shingle`` words has
    one shingle, its whole sequence.  Null, empty and wordless texts have none
    and stay alone.  Rows that repeat an id are compared each and get a row
    each.  A row without an id joins the group of an equal set, or has a null
    component if no row with an id has that set.  An empty table gives an
    empty result.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    batches = max(1, math.ceil(size / batch_bytes))
    key = F.coalesce(F.col(id_column).cast("string"), F.col(text_column))
    by_batch = docs.select(F.pmod(F.xxhash64(key), F.lit(batches)).alias("batch"), F.col(id_column).cast("long").alias("doc_id"),
                           F.col(text_column).alias("text")).groupBy("batch")
    packed = "bucket long, batch long, shingles binary, texts binary"
    shared = by_batch.applyInArrow(_send_shingles(shingle, batches), packed).groupBy("bucket").applyInArrow(
        _count_texts, packed)
    signed = settle(by_batch.cogroup(shared.groupBy("batch")).applyInArrow(
        _sign(shingle, percent, batches),
        "doc_id long, n_shingles long, content binary, signatures array<long>, shingles binary"), "signed_texts")

    # One node per distinct set, named after its smallest document.
    nodes = signed.where("content is not null and doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("node"))
    first = signed.where("signatures is not null").withColumnRenamed("content", "own").join(
        nodes, (F.col("doc_id") == F.col("node")) & (F.col("own") == F.col("content")))
    indexed = settle(first.select("node", "n_shingles", "signatures", "shingles"), "indexed_sets")
    entries = indexed.select("node", F.explode("signatures").alias("signature"))
    heads = entries.groupBy("signature").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
    met = connected_components(entries.join(heads, "signature").select(F.col("node").alias("a"), F.col("head").alias("b")))

    candidates = indexed.join(met, "node")
    weight = F.sum(F.col("n_shingles") + 64)  # very many short texts must not meet in one cell either
    blocks = candidates.groupBy("component").agg(F.ceil(weight / cell_shingles).alias("blocks"))
    cells = max(1, math.ceil((candidates.agg(weight).first()[0] or 0) / cell_shingles))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = candidates.join(blocks, "component").select("node", "shingles", "component", "blocks", own.alias("own"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    cell = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(cells))).otherwise(
        F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
    links = placed.select(cell.alias("cell"), "component", "node", "shingles").groupBy("cell").applyInArrow(
        _link_cell(percent), "a long, b long")

    groups = connected_components(links)
    classes = nodes.join(groups, "node", "left").select("content", F.coalesce("component", "node").alias("component_id"))
    return signed.join(classes, "content", "left").select(
        "doc_id", "n_shingles", F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"))
