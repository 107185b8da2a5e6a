"""Word-piece lengths of texts by a linear longest-match automaton.

Greedy longest-match cuts a word into the longest vocabulary piece that starts
it, then does the same to the rest.  The automaton is a trie over the
vocabulary's characters.  Where a word leaves the trie, a failure link leads
to the node from which matching goes on after the pieces that are then known
have been taken off, and a precomputed number says how many pieces those are.
A word is therefore read once, character by character, and only counted: no
piece is ever built, and no character is read again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.shared import Memo, byte_letters

CACHED_WORDS = 300_000
END = "\x00"


class LongestMatch:
    """Counts the pieces of words over a vocabulary.

    ``END`` in a vocabulary entry stands for the end of a word.  A word that
    can't be cut completely counts as one unknown piece.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        whole = [False]
        for entry in vocabulary:
            node = 0
            for c in entry:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][c]
            whole[node] = bool(entry)
        # Breadth first, so that a node's links can build on those of shorter prefixes.
        self.fail, self.popped = [-1] * len(whole), [0] * len(whole)
        level = [0]
        while level:
            below = []
            for parent in level:
                for c, node in self.next[parent].items():
                    below.append(node)
                    if whole[node]:
                        self.fail[node], self.popped[node] = 0, 1
                        continue
                    at, popped = self.fail[parent], self.popped[parent]
                    while at >= 0 and c not in self.next[at]:
                        popped += self.popped[at]
                        at = self.fail[at]
                    if at >= 0:
                        self.fail[node], self.popped[node] = self.next[at][c], popped
            level = below

    def count(self, word: str) -> int:
        node, n = 0, 0
        for c in word + END:
            while c not in self.next[node]:
                n += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.next[node][c]
        while node:
            n += self.popped[node]
            node = self.fail[node]
            if node < 0:
                return 1
        return n


def read_vocabulary(tokenizer_file: str, word_end: str = "</w>") -> list[str]:
    """Vocabulary of a ``tokenizers`` file whose entries end in ``word_end`` where a word ends."""
    with open(tokenizer_file, encoding="utf-8") as f:
        entries = json.load(f)["model"]["vocab"]
    return [e.removesuffix(word_end) + END if e.endswith(word_end) else e for e in entries]


@lru_cache(maxsize=1)
def _counter(tokenizer_file: str) -> Memo:
    """Pieces by word; kept between the tasks of a worker."""
    automaton, letters = LongestMatch(read_vocabulary(tokenizer_file)), byte_letters()
    parts = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")

    def pieces(word: bytes) -> int:
        found = parts.findall(word.decode("utf-8", "replace").lower())
        return sum(automaton.count("".join(map(letters.__getitem__, p.encode()))) for p in found)

    return Memo(pieces, CACHED_WORDS)


def _count(text_column: str, tokenizer_file: str):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _counter(tokenizer_file)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(text_column).cast(pa.binary()):
                own = (text.as_py() or b"").split()
                words.append(len(own))
                tokens.append(sum(map(pieces.__getitem__, own)))
            rest = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != text_column]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(np.array(words, np.int64)), pa.array(np.array(tokens, np.int64))],
                [*(n for n in batch.schema.names if n != text_column), "n_words", "n_tokens"])

    return apply


def count_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``n_tokens``, its word pieces.

    Texts are lower-cased and cut into runs of letters, single digits and runs
    of other characters; each is then cut by longest match.  Null and empty
    texts have 0 of both.  ``tokenizer_file`` must be present on every
    executor.
    """
    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(_count("text", tokenizer_file), "doc_id long, n_words long, n_tokens long")
