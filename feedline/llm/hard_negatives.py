"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Both searches, for an anchor's best rows of its own label and then for the best
rows of other labels below each of these, look for the largest inner products
within a range of scores.  Rows are divided by length and pruned by their
coordinates:

* Rows are sorted by length into parts, and within a part into buckets of one
  label.  A bucket's longest row bounds every score in it, so a bucket that
  can't reach an anchor's range, or beat what the anchor has already found, is
  skipped.
* Each bucket has a sorted list per coordinate.  A score of at least ``s``
  means a small angle to the anchor, and so each coordinate of a row's
  direction must lie in a range around the anchor's.  The ranges of the
  anchor's largest coordinates are cut out of their lists and intersected.
* What is left is verified with exact integer products.  Where the ranges
  exclude little, the whole bucket is.

Anchors travel to the parts in packed blocks and stream past them, so a task
holds one part and one block, and keeps a few best rows for each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.shared import settle

PART_ROWS = 100_000
BUCKET_ROWS = 2048
BLOCK_ROWS = 1024
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 3
#: Rows longer than this take no part, so that no inner product passes 64 bits.
MAX_LENGTH = 2.0 ** 31
_NONE, _NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_PACKED = "n int, ids binary, labels binary, vectors binary"


def quantised(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or null where a component is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < MAX_LENGTH))
    return F.when(usable, whole)


def _pack_rows(rows: int) -> Callable:
    """Pack a task's sorted rows, at most ``rows`` of them together."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, held, size = TaskContext.get().partitionId(), 0, [], 0

        def out(table: pa.Table) -> pa.RecordBatch:
            vectors = table.column("vector").combine_chunks()
            nonlocal place
            place += 1
            return pa.RecordBatch.from_pydict({
                "part": [part], "place": [place], "n": [table.num_rows],
                "ids": [table.column("id").to_numpy().tobytes()], "labels": [table.column("label").to_numpy().tobytes()],
                "vectors": [vectors.flatten().to_numpy().astype(np.int32).tobytes()]},
                schema=pa.schema([("part", pa.int64()), ("place", pa.int64()), ("n", pa.int32()), ("ids", pa.binary()), ("labels", pa.binary()),
                                  ("vectors", pa.binary())]))

        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            while size >= rows:
                table = pa.Table.from_batches(held)
                yield out(table.slice(0, rows))
                held = table.slice(rows).to_batches()
                size -= rows
        if size:
            yield out(pa.Table.from_batches(held))

    return apply


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.frombuffer(row["vectors"], np.int32).reshape(row["n"], -1)
    return np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64), vectors


class Bucket:
    """Rows of one label with a sorted list for each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, label: int, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # of equal scores the first one found has the smallest id
        self.ids, self.label, self.vectors = ids[order], label, vectors[order].astype(np.float64)
        lengths = np.linalg.norm(self.vectors, axis=1)
        self.longest = lengths.max()
        self.directions = (self.vectors / np.maximum(lengths, 1e-300)[:, None]).astype(np.float32)
        self.lists = np.argsort(self.directions, axis=0).astype(np.int16)
        self.sorted = np.take_along_axis(self.directions, self.lists, axis=0)

    def scores(self, anchors: np.ndarray, rows: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Exact inner products."""
        own = self.vectors[rows]
        if self.longest * np.linalg.norm(anchors, axis=1).max() < 2 ** 52:
            return (anchors @ own.T).astype(np.int64)
        return anchors.astype(np.int64) @ own.astype(np.int64).T

    def candidates(self, direction: np.ndarray, cosine: float) -> np.ndarray | None:
        """Rows whose direction may be within the angle of ``cosine``; None if the lists exclude too little."""
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        q = direction[focus]
        spread = np.sqrt(np.maximum(0, (1 - cosine ** 2) * (1 - q ** 2)))
        low = np.where(-q >= cosine, -1, q * cosine - spread) - 1e-6
        high = np.where(q >= cosine, 1, q * cosine + spread) + 1e-6
        ends = [(np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, "right"))
                for f, a, b in zip(focus, low, high, strict=True)]
        shortest = min(range(len(focus)), key=lambda i: ends[i][1] - ends[i][0])
        a, b = ends[shortest]
        if 8 * (b - a) > len(self.ids):
            return None
        rows = np.sort(self.lists[a:b, focus[shortest]])
        near = self.directions[rows][:, focus]
        return rows[((near >= low) & (near <= high)).all(axis=1)]


def _merge(scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray, k: int) -> tuple:
    """The ``k`` best of both along the last axis: highest score, then smallest id."""
    scores, ids = np.concatenate([scores, new_scores], -1), np.concatenate([ids, new_ids], -1)
    order = np.lexsort((ids, ~scores), axis=-1)[..., :k]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def _best_in_range(scores: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple:
    """Per line the ``k`` best scores in ``[low, high]``; columns are in the order of ids."""
    scores = np.where((scores >= low[:, None]) & (scores <= high[:, None]), scores, _NONE)
    lines, best, found = np.arange(len(scores)), [], []
    for _ in range(k):
        at = scores.argmax(axis=1)
        best.append(scores[lines, at])
        found.append(np.where(best[-1] == _NONE, _NO_ID, ids[at]))
        scores[lines, at] = _NONE
    return np.stack(best, -1), np.stack(found, -1)


def search(buckets: list[Bucket], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray,
           high: np.ndarray, same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor and each of its ranges ``[low, high]``, the ``k`` best scores and their ids.

    Only rows of the anchor's own label count, or only others.  An anchor is
    no match for itself.
    """
    anchors = vectors.astype(np.float64)
    lengths = np.linalg.norm(anchors, axis=1)
    directions = anchors / np.maximum(lengths, 1e-300)[:, None]
    best = np.full((*low.shape, k), _NONE), np.full((*low.shape, k), _NO_ID)
    for bucket in buckets:
        open_ = (labels == bucket.label) == same_label
        # What a score must reach to matter: an equal one may have the smaller id.
        least = np.maximum(low, best[0][..., -1])
        wanted = (low <= high) & (least <= (lengths * bucket.longest * (1 + 1e-12))[:, None] + 1)
        rows = np.flatnonzero(open_ & wanted.any(axis=1))
        whole = []
        for i in rows:
            goal = least[i][wanted[i]].min()
            bound = lengths[i] * bucket.longest
            near = bucket.candidates(directions[i], min(1.0, goal / bound)) if 0 < goal and goal > bound / 2 else None
            if near is None:
                whole.append(i)
            elif len(near):
                take([i], bucket.scores(anchors[i:i + 1], near), bucket.ids[near], ids, least, high, best, k)
        for start in range(0, len(whole), 256):
            some = whole[start:start + 256]
            take(some, bucket.scores(anchors[some]), bucket.ids, ids, least, high, best, k)
    return best


def take(rows: list[int], scores: np.ndarray, found: np.ndarray, ids: np.ndarray, least: np.ndarray, high: np.ndarray,
         best: tuple, k: int) -> None:
    """Merge verified scores of the anchors ``rows`` into what they have."""
    scores[ids[rows][:, None] == found[None, :]] = _NONE
    for r in range(least.shape[1]):
        new = _best_in_range(scores, found, np.maximum(least[rows, r], _NONE + 1), high[rows, r], k)
        better = new[0][:, 0] > _NONE
        at = np.asarray(rows)[better]
        if len(at):
            best[0][at, r], best[1][at, r] = _merge(best[0][at, r], best[1][at, r], new[0][better], new[1][better], k)


def _ranges(row: dict, percent: tuple[int, int] | None) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of scores to search: everything, or hundredths of the positives' scores."""
    if percent is None:
        return np.full((row["n"], 1), _NONE + 1), np.full((row["n"], 1), _NO_ID)
    scores = np.frombuffer(row["found_scores"], np.int64).reshape(row["n"], -1)
    known = scores > _NONE
    whole, rest = np.divmod(np.where(known, scores, 0), 100)  # so that no product passes 64 bits
    low = whole * percent[0] - (-rest * percent[0] // 100)
    high = whole * percent[1] + rest * percent[1] // 100
    return np.where(known, low, 1), np.where(known, high, 0)


def _search_parts(same_label: bool, k: int, percent: tuple[int, int] | None) -> Callable:
    """Rows come sorted by part, and within a part its buckets before the blocks of anchors."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, buckets = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    part, buckets = row["part"], []
                ids, labels, vectors = _unpack(row)
                if row["block"] is None:
                    for label in np.unique(labels):
                        own = labels == label
                        buckets.append(Bucket(ids[own], label, vectors[own]))
                    continue
                scores, found = search(buckets, ids, labels, vectors, *_ranges(row, percent), same_label, k)
                yield pa.RecordBatch.from_pydict({
                    "block": [row["block"]], "scores": [scores.tobytes()], "found": [found.tobytes()]},
                    schema=pa.schema([("block", pa.int64()), ("scores", pa.binary()), ("found", pa.binary())]))

    return apply


def _merge_blocks(k: int) -> Callable:
    """Merge what the parts found for each block; rows come sorted by block."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(block: int, best: tuple) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": [block], "found_scores": [best[0].tobytes()],
                                               "found_ids": [best[1].tobytes()]}, schema=schema)

        schema = pa.schema([("block", pa.int64()), ("found_scores", pa.binary()), ("found_ids", pa.binary())])
        block, best = None, None
        for batch in batches:
            for row in batch.to_pylist():
                new = [np.frombuffer(row[c], np.int64).reshape(-1, k) for c in ("scores", "found")]
                if row["block"] == block:
                    best = _merge(*best, *new, k)
                else:
                    if best is not None:
                        yield out(block, best)
                    block, best = row["block"], new
        if best is not None:
            yield out(block, best)

    return apply


def _search_all(parts: DataFrame, blocks: DataFrame, same_label: bool, k: int, percent: tuple[int, int] | None) -> DataFrame:
    """``blocks`` with ``found_scores`` and ``found_ids``: the ``k`` best rows of each range of each anchor."""
    n = (parts.agg(F.max("part")).first()[0] or 0) + 1
    known = blocks if percent else blocks.withColumn("found_scores", F.lit(None).cast("binary"))
    columns = ["part", "block", "n", "ids", "labels", "vectors", "found_scores"]
    sent = known.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    held = parts.withColumn("block", F.lit(None).cast("long")).withColumn("found_scores", F.lit(None).cast("binary"))
    found = held.select(*columns).unionByName(sent.select(*columns)).repartition(n, "part").sortWithinPartitions(
        "part", F.asc_nulls_first("block")).mapInArrow(
        _search_parts(same_label, k, percent), "block long, scores binary, found binary")
    merged = found.repartition("block").sortWithinPartitions("block").mapInArrow(
        _merge_blocks(k), "block long, found_scores binary, found_ids binary")
    return blocks.select("block", "n", "ids", "labels", "vectors").join(merged, "block")


def _triplets(positives: int, k: int) -> Callable:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchors = np.frombuffer(row["ids"], np.int64)
                ids, scores, near_ids, near_scores = (np.frombuffer(row[c], np.int64).reshape(len(anchors), positives, -1) for c in (
                    "positive_ids", "positive_scores", "found_ids", "found_scores"))
                a, p, r = np.nonzero(near_scores > _NONE)
                yield pa.RecordBatch.from_pydict({
                    "anchor_id": anchors[a], "positive_id": ids[a, p, 0], "rank": (r + 1).astype(np.int32),
                    "negative_id": near_ids[a, p, r], "positive_score": scores[a, p, 0], "negative_score": near_scores[a, p, r]})

    return apply


def mine_hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
                        scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label", part_rows: int = PART_ROWS) -> DataFrame:
    """Hard negatives for each row that ``anchor`` selects.

    Components are made whole numbers, ``floor(scale * x)``, and rows score by
    their inner product with the anchor; of equal scores the smaller id comes
    first.  An anchor's positives are its ``positives`` best other rows of the
    same label.  Returns for each positive the ``negatives`` best rows of other
    labels whose score is between ``percent`` hundredths of the positive's:
    ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Rows with a null id, label or vector, or with a component that is null, not
    finite or 2^31 or more after scaling take no part.  Shorter vectors count
    as followed by zeros.  Rows that repeat an id are candidates each, but none
    for their own id.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    usable = settle(rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        quantised(F.col(vector_column), scale).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ).dropna(subset=["id", "label", "vector"]).withColumn("length", F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).where(F.col("length") < MAX_LENGTH), "usable_vectors")
    n, n_anchors, width = usable.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("vector"))).first()
    padded = usable.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width or 0) - F.size("vector"))))

    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    count = max(1, math.ceil(n / part_rows), min(shuffles, n // BUCKET_ROWS))
    packed = f"part long, place long, {_PACKED}"
    parts = settle(padded.repartitionByRange(count, F.desc("length"), "id").sortWithinPartitions("label", F.desc("length")).select(
        "id", "label", "vector").mapInArrow(_pack_rows(BUCKET_ROWS), packed), "vector_parts")
    blocks = settle(padded.where("anchor").repartition(max(1, math.ceil(n_anchors / BLOCK_ROWS / 8)), "id").sortWithinPartitions(
        "label").select("id", "label", "vector").mapInArrow(_pack_rows(BLOCK_ROWS), packed).withColumn(
        "block", F.call_function("shiftleft", F.col("part"), F.lit(32)) + F.col("place")), "anchor_blocks")

    found = settle(_search_all(parts, blocks, True, positives, None), "positives")
    near = _search_all(parts, found, False, negatives, percent).join(
        found.select("block", F.col("found_ids").alias("positive_ids"), F.col("found_scores").alias("positive_scores")), "block")
    return near.mapInArrow(_triplets(positives, negatives), "anchor_id long, positive_id long, rank int, negative_id long, "
                                                            "positive_score long, negative_score long")
