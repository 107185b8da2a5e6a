"""Phrase mining: how often every phrase occurs, and which ones are more than the sum of their parts.

Counting works on a suffix tree of the corpus that is cut off at the length of
the longest phrase and never exists in one place:

1. Vertical partitioning.  A first pass counts words and pairs of neighbours.
   Phrases start with a pair, so pairs are the prefixes by which the tree is
   divided.  They are grouped so that a group's subtrees fit in memory.  A
   prefix too frequent for that is divided further, by whole phrases.
2. A second pass sends the suffix at every word, cut off at the first pair that
   is too rare for any phrase to contain it, to the group of its prefix.
3. Every group builds its subtrees on its own.  Suffixes are counted at the
   leaves, and each node's count is the total of the leaves below it.

Which words and pairs are frequent is kept in a bit table of fixed size.  One
that shares its bit with a frequent one only makes some suffixes longer than
need be: phrases are counted by their words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.shared import Memo, settle, windows

WINDOW_BYTES = 2 << 20
MERGED_WINDOWS = 6
GROUP_BYTES = 4 << 20
#: A group's suffixes are added up whenever so many have come in, or as many as it has.
MERGED_ROWS = 500_000
CACHED_LANGUAGES = 1000
#: Bits by which words and pairs are told apart while their frequency is estimated.
PREFIX_BITS = 40
#: Size of the table of frequent words and pairs, as a power of two.
TABLE_BITS = 26
#: A pair is too frequent for its group from this many occurrences on, or from this share of all text.
HOT_PAIR, HOT_SHARE = 100_000, 1e-6
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LANGUAGE_SEEDS = Memo(lambda lang: xxhash.xxh3_64_intdigest(lang, 1), CACHED_LANGUAGES)
#: Whatever divides a text becomes a dot, which no word contains.
_BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)


def _added(tables: list[pa.Table]) -> pa.Table:
    """The different rows of ``tables``, with their numbers ``n`` added up."""
    keys = [c for c in tables[0].column_names if c != "n"]
    return pa.concat_tables(tables).group_by(keys).aggregate([("n", "sum")]).rename_columns([*keys, "n"])


def _packed(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Add up equal suffixes over some windows at a time and pack those of each group into one row."""
    held: list[pa.Table] = []

    def out() -> pa.RecordBatch:
        table = _added(held).sort_by([("group", "ascending"), ("suffix", "ascending")]).combine_chunks()  # neighbours compress well
        held.clear()
        group = table.column("group").to_numpy()
        starts, packed = np.flatnonzero(np.diff(group, prepend=-1)).tolist(), []
        for start, end in zip(starts, [*starts[1:], len(group)], strict=True):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(table.slice(start, end - start))
            packed.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_pydict({"group": group[starts], "suffixes": pa.array(packed, pa.binary())})

    for table in tables:
        held.append(table)
        if len(held) == MERGED_WINDOWS:
            yield out()
    if held:
        yield out()


class _Words:
    """The words of a window of texts, and which of them follow one another."""

    def __init__(self, table: pa.Table):
        self.names = table.column("lang").to_pylist()
        texts = [(text or b"").lower().translate(_BREAKS) + b"." for text in table.column("text").cast(pa.binary()).to_pylist()]
        joined = pa.array([b"".join(texts).replace(b".", b" . ").strip()]).cast(pa.string(), safe=False)
        tokens = pc.ascii_split_whitespace(joined).flatten().cast(pa.binary()).dictionary_encode()
        codes, self.vocabulary = tokens.indices.to_numpy(), tokens.dictionary
        is_word = codes != self.vocabulary.index(b".").as_py()
        piece = np.cumsum(~is_word)[is_word]
        self.codes = codes[is_word]
        self.lang = np.repeat(np.arange(len(texts)), [text.count(b".") for text in texts])[piece]
        self.joined = piece[1:] == piece[:-1]  # whether a word and its successor share a piece
        different = self.vocabulary.to_numpy(zero_copy_only=False)
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, different), np.uint64, len(different))[self.codes]
        seeds = np.array([_LANGUAGE_SEEDS[name] for name in self.names], np.uint64)
        pairs = (self.hashes[:-1] * _BASE + self.hashes[1:]) ^ seeds[self.lang[:-1]]
        short = np.uint64(64 - PREFIX_BITS)
        self.pairs = (pairs ^ pairs >> np.uint64(29)) * _BASE >> short
        self.starts = (self.hashes ^ seeds[self.lang]) * _BASE
        self.singles = self.starts >> short

    def phrases(self, at: np.ndarray, length: np.ndarray) -> pa.Array:
        """The ``length`` words from each position ``at`` on, joined by spaces."""
        ends = np.cumsum(length)
        places = np.arange(length.sum()) + np.repeat(at - ends + length, length)
        words = self.vocabulary.take(pa.array(self.codes[places]))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), words), b" ").cast(pa.string())


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for window in windows(batches, "text", WINDOW_BYTES):
        w = _Words(window)
        prefixes, n = np.unique(np.concatenate([w.pairs[w.joined], w.singles]), return_counts=True)
        yield from pa.table({"prefix": prefixes.view(np.int64), "n": n}).to_batches(max_chunksize=100_000)


def _marked(table: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    slot = prefixes >> np.uint64(PREFIX_BITS - TABLE_BITS)
    return table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) > 0


def _cut_suffixes(depth: int, frequent: bytes, hot: np.ndarray, groups: int) -> Callable:
    def cut(window: pa.Table, bits: np.ndarray) -> pa.Table:
        w = _Words(window)
        m = len(w.codes)
        goes_on = np.r_[w.joined & _marked(bits, w.pairs), np.zeros(depth, bool)]
        length, open_, key = np.ones(m, np.int64), np.ones(m, bool), w.starts.copy()
        follow = np.r_[w.hashes, np.zeros(depth, np.uint64)]
        for step in range(1, depth):
            open_ &= goes_on[step - 1:step - 1 + m]
            length += open_
            key[open_] = key[open_] * _BASE + follow[step:step + m][open_]
        key = (key ^ key >> np.uint64(31)) * _BASE + length.astype(np.uint64)
        at = np.flatnonzero((length > 1) | _marked(bits, w.singles))
        key, first, n = np.unique(key[at], return_index=True, return_counts=True)
        at = at[first]
        length = length[at]
        pair = np.r_[w.pairs, np.uint64(0)][at]
        divided = np.isin(pair, hot) | (length == 1)
        suffixes = pa.table({
            "group": (np.where(divided, key, pair) % np.uint64(groups)).astype(np.int64), "divided": divided,
            "lang": pa.array(w.names, pa.string()).take(pa.array(w.lang[at])),
            "suffix": w.phrases(at, length), "length": length.astype(np.int32), "n": n})
        totals = np.bincount(w.lang, minlength=len(w.names))
        return pa.concat_tables([suffixes, pa.table({
            "group": np.zeros(len(totals), np.int64), "divided": np.ones(len(totals), bool), "lang": pa.array(w.names, pa.string()),
            "suffix": pa.array([""] * len(totals)), "length": np.zeros(len(totals), np.int32), "n": totals})])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(pa.decompress(frequent, (1 << TABLE_BITS) // 8, codec="zstd"), np.uint64)
        return _packed(cut(window, bits) for window in windows(batches, "text", WINDOW_BYTES))

    return apply


def _count_nodes(depth: int, least: int) -> Callable:
    """Counts of all nodes of a group's subtrees; those of divided prefixes and single words are parts of a count.

    The root, an empty phrase, has the number of all words.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, new, known = [], 0, 0
        for packed in (p for batch in batches for p in batch.column("suffixes")):
            held.append(pa.ipc.open_stream(packed.as_buffer()).read_all().drop("group"))
            new += len(held[-1])
            if new > max(MERGED_ROWS, known):
                held = [_added(held)]
                new, known = 0, len(held[0])
        if not held:
            return
        leaves, longer = pa.concat_tables(held), []
        for length in range(depth, -1, -1):
            nodes = _added([leaves.filter(pc.field("length") == length).drop("length"), *longer])
            found, longer = nodes, []
            if length > 1:
                parents = pc.list_element(pc.split_pattern(nodes.column("suffix"), " ", max_splits=1, reverse=True), 0)
                longer = [nodes.set_column(nodes.column_names.index("suffix"), "suffix", parents)]
                found = nodes.filter(pc.field("divided") | (pc.field("n") >= least))
            yield from pa.table({
                "lang": found.column("lang"), "phrase": found.column("suffix"),
                "length": np.full(len(found), length, np.int32), "n": found.column("n")}).to_batches(max_chunksize=100_000)

    return apply


def count_phrases(docs: DataFrame, max_words: int = 5, min_count: int = 100, lang_column: str = "lang",
                  text_column: str = "text", group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, DataFrame]:
    """Count the phrases of 1 to ``max_words`` words within pieces of text, per language.

    Returns ``(phrases, totals)``: ``lang, phrase, length, n`` of every phrase
    found at least ``min_count`` times, and ``lang, total``, the number of all
    words of each language.  Punctuation (``.,;:!?``) and line breaks divide a
    text into pieces.  Words are lower-cased (A-Z).  A null language counts as
    ``und``.  Null and empty texts have no words; repeated rows count each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0

    frequent = settle(texts.mapInArrow(_count_prefixes, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count), "frequent_prefixes")
    slot = F.shiftright("prefix", PREFIX_BITS - TABLE_BITS)
    marks = frequent.select(F.shiftright(slot, 6).alias("place"), F.call_function(
        "shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int")).alias("bit")).groupBy("place").agg(
        F.bit_or("bit").alias("bits")).toArrow()  # at most one row per 64 bits of the table
    table = np.zeros((1 << TABLE_BITS) // 64, np.int64)
    table[marks.column("place").to_numpy()] = marks.column("bits").to_numpy()
    hot = frequent.where(F.col("n") > max(HOT_PAIR, size * HOT_SHARE)).select("prefix").toArrow().column(0).to_numpy()

    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / group_bytes))
    suffixes = texts.mapInArrow(
        _cut_suffixes(max_words, pa.compress(table.tobytes(), codec="zstd", asbytes=True), hot.view(np.uint64), groups),
        "group long, suffixes binary")
    counts = settle(suffixes.repartition(groups, "group").mapInArrow(
        _count_nodes(max_words, min_count), "lang string, phrase string, length int, n long").groupBy(
        "lang", "phrase", "length").agg(F.sum("n").alias("n")), "phrase_counts")
    totals = counts.where("length = 0").select("lang", F.col("n").alias("total"))
    return counts.where((F.col("length") > 0) & (F.col("n") >= min_count)), totals


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, covered_percent: int = 100, top: int = 2000,
                 lang_column: str = "lang", text_column: str = "text", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Each language's ``top`` phrases whose words attract each other most.

    A phrase of ``a`` occurrences is cut in two in every way.  With ``l`` and
    ``r`` occurrences of the parts and ``n`` words in all, a cut scores
    ``floor(1000 * a * n / (l * r))``, and the lowest-scoring cut counts (of
    equal ones the first).  A phrase that lies inside a longer one which occurs
    at least ``covered_percent`` hundredths as often is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ranked by score, then
    ``a``, both descending, then phrase.  See :func:`count_phrases` for what
    counts as a phrase; an empty table gives an empty result.
    """
    counts, totals = count_phrases(docs, max_words, min_count, lang_column, text_column, group_bytes)
    phrases = counts.where("length > 1").withColumn("words", F.split("phrase", " "))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    inner = phrases.where("length > 2").select(
        "lang", F.col("n").alias("n_longer"), "length", "words",
        F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size")).select(
        "lang", "n_longer", "words", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("start"))
    covering = inner.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("n_longer").alias("n_longer"))
    kept = phrases.join(covering, ["lang", "phrase"], "left").where(
        F.col("n_longer").isNull() | (100 * F.col("n_longer") < covered_percent * F.col("n")))

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", "length", F.explode(
        F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    parts = counts.select("lang", "phrase", "n")
    scored = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(totals, "lang")
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r", "total")}
    score = F.call_function("div", 1000 * whole["a"] * whole["total"], whole["l"] * whole["r"])
    best = scored.withColumn("score", score).groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
