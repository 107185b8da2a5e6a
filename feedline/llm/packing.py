"""Best-fit packing of tokenised documents into sequences of a fixed length.

How many pieces there are of each length says everything about a packing, so
the plan is made from that histogram alone, at most one number per length
whatever the size of the corpus:

1. Martello-Toth reduction.  Take the longest open length and look at which
   small sets it can share a sequence with.  When one such set dominates all
   others (nothing fits at all; a single partner fills the sequence exactly,
   or is the best partner where no two pieces would fit; or one partner is at
   least as long as any two that fit), that sequence is fixed for good and
   the instance shrinks.
2. Best-fit decreasing for what remains: each piece goes to the fullest
   sequence that still has room for it.

Pieces then find their places by their rank among the pieces of their length.
Ranks come from counts per block of rows and length and running sums over
the blocks, so a length that a third of all pieces share needs no single task.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.shared import Memo, byte_letters, settle

CACHED_WORDS = 500_000
_BLOCK = 50_000


@dataclass(frozen=True)
class Placement:
    """Pieces of ``length`` with ranks from ``rank`` on: ``each`` per sequence, from ``sequence`` on, at ``offset``."""

    length: int
    rank: int
    count: int
    sequence: int
    each: int
    offset: int


class _Plan:
    def __init__(self, histogram: dict[int, int], capacity: int):
        self.left = {n: c for n, c in histogram.items() if c and n}
        self.capacity, self.sequences = capacity, 0
        self.ranks = dict.fromkeys(histogram, 0)
        self.placements: list[Placement] = []

    def put(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.placements.append(Placement(length, self.ranks[length], count, sequence, each, offset))
        self.ranks[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]

    def reduce(self) -> None:
        """Fix the sequences whose contents dominate all alternatives, longest piece first."""
        lengths = sorted(self.left)
        for long in reversed(lengths[:]):
            while self.left.get(long):
                lengths = [n for n in lengths if n in self.left]
                room = self.capacity - long
                at = bisect_right(lengths, room) - 1
                if at >= 0 and lengths[at] == long and self.left[long] == 1:
                    at -= 1  # a piece can't share a sequence with itself
                if at < 0:
                    partner, count = 0, self.left[long]
                else:
                    partner = lengths[at]
                    small = lengths[0]
                    second = small if self.left[small] > 1 else (lengths[1] if len(lengths) > 1 else room + 1)
                    if partner != room and small + second <= room and self._best_two(lengths, room) > partner:
                        break
                    count = min(self.left[long], self.left[partner])
                    if partner == long:
                        count = self.left[long] // 2
                first, self.sequences = self.sequences, self.sequences + count
                if partner == long:
                    self.put(long, 2 * count, first, 2, 0)
                else:
                    self.put(long, count, first, 1, 0)
                    if partner:
                        self.put(partner, count, first, 1, long)
            if self.left.get(long):
                break  # shorter pieces have more room, and so more alternatives

    def _best_two(self, lengths: list[int], room: int) -> int:
        """The greatest sum of two open pieces that is at most ``room``."""
        best, low, high = 0, 0, bisect_right(lengths, room) - 1
        while low <= high:
            total = lengths[low] + lengths[high]
            if total > room or (low == high and self.left[lengths[low]] < 2):
                high -= 1
            else:
                best, low = max(best, total), low + 1
        return best

    def best_fit(self) -> None:
        """Best-fit decreasing; sequences in the same state are handled together."""
        rooms: list[int] = []  # sorted; groups[room] lists (first sequence, how many)
        groups: dict[int, list[tuple[int, int]]] = {}

        def add(room: int, first: int, count: int) -> None:
            if count and room:
                if room not in groups:
                    groups[room] = []
                    rooms.insert(bisect_left(rooms, room), room)
                groups[room].append((first, count))

        for length in sorted(self.left, reverse=True):
            while count := self.left.get(length, 0):
                at = bisect_left(rooms, length)
                if at == len(rooms):
                    each = self.capacity // length
                    room, first, n = self.capacity, self.sequences, -(-count // each)
                    self.sequences += n
                else:
                    room = rooms[at]
                    first, n = groups[room].pop()
                    if not groups[room]:
                        del groups[room], rooms[at]
                    each = room // length
                full, over = divmod(count, each)
                used = min(n, full)
                if used:
                    self.put(length, used * each, first, each, self.capacity - room)
                    add(room - each * length, first, used)
                if used < n and over:
                    self.put(length, over, first + used, over, self.capacity - room)
                    add(room - over * length, first + used, 1)
                    used += 1
                add(room, first + used, n - used)


def plan_packing(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Place ``histogram[length]`` pieces of each length (1 to ``capacity``) in sequences of ``capacity``."""
    plan = _Plan(histogram, capacity)
    plan.reduce()
    plan.best_fit()
    return plan.placements


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Memo:
    """Ids of words, as bytes; kept between the tasks of a worker.

    White space never joins or reaches into a token of these tokenizers, so
    the ids of a text are those of its words.  Most words are letters and
    perhaps a comma or full stop.  These go to the vocabulary's merges
    directly, the others through the whole tokenizer.
    """
    from tokenizers import Tokenizer

    tokenizer, letters = Tokenizer.from_file(tokenizer_file), byte_letters()
    merge = tokenizer.model.tokenize
    plain = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([,.]?)")

    def encode(word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if found := plain.fullmatch(text):
            part = found[1].lower()
            if not part.isascii():
                part = "".join(map(letters.__getitem__, part.encode()))
            ids = [token.id for token in merge(part)]
            if found[2]:
                ids += [token.id for token in merge(found[2])]
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    return Memo(encode, CACHED_WORDS)


def _tokenise(id_column: str, text_column: str, tokenizer_file: str, end_id: int, capacity: int, with_ids: bool):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = _encoder(tokenizer_file), np.uint32(end_id).tobytes()
        block, seen, rows = TaskContext.get().partitionId() << 24, {}, 0
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(id_column).to_pylist(),
                                    batch.column(text_column).cast(pa.binary()), strict=True):
                ids = b"".join(map(ids_of.__getitem__, (text.as_py() or b"").split())) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    length = len(own) // 4
                    nth = seen[length] = seen.get(length, -1) + 1
                    out.append((doc_id, piece, start // 4, length, zlib.crc32(own), block, nth, own if with_ids else None))
                rows += 1
                if rows % _BLOCK == 0:
                    block, seen = block + 1, {}
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()),
                        strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "block", "nth", "ids"])

    return apply


def _place(placements: list[Placement]):
    table = np.array([(p.length, p.rank, p.sequence, p.each, p.offset) for p in placements], np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    key = table[:, 0] << 48 | table[:, 1]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, sequence, each, offset = table[np.searchsorted(key, length << 48 | rank, "right") - 1].T
            nth = rank - first
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(sequence + nth // each), pa.array(offset + nth % each * length), batch.column("ids")],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"])

    return apply


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """Pack every document into as few sequences of ``capacity`` tokens as best fit finds.

    A document is its token ids followed by ``end_id``; only longer ones are
    cut.  ``tokenizer_file`` is a file of the ``tokenizers`` library with
    byte-level pieces of lower-cased words that drops white space, present on every executor.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (tokens of its document before it), ``length``, ``ids_crc32`` (of the
    little-endian 32-bit ids), ``sequence_id``, ``offset`` (its place there)
    and ``ids``, those bytes, or null without ``with_ids``.  Null texts are
    empty documents of one token.  Rows that repeat an id are packed each.
    """
    pieces = settle(docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        _tokenise("doc_id", "text", tokenizer_file, end_id, capacity, with_ids),
        "doc_id long, piece int, start long, length long, ids_crc32 long, block long, nth long, ids binary"),
        "packing_pieces")
    counts = pieces.groupBy("block", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placements = plan_packing(histogram, capacity)
    before = counts.select("block", "length", (F.sum("n").over(
        Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"))
    ranked = pieces.join(before, ["block", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    return ranked.mapInArrow(
        _place(placements), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, "
                            "offset long, ids binary")
