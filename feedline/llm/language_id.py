"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  A three-letter sequence is
bound into one vector: the letters' vectors, rotated by their position, are
multiplied.  A text's profile is the bundle (sum) of the vectors of all its
sequences, and so is the prototype of a language over its training texts.
A text gets the language whose prototype has the greatest cosine with its
profile.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.shared import settle

DIMENSIONS = 512
UNKNOWN = "und"
_CACHED_GRAMS = 50_000
_CHUNK = 1 << 20
_NOT_LETTERS = re.compile(r"[\W\d_]+")


class Profiler:
    """Bundles texts into profiles; keeps the vectors of sequences it has met."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = 7):
        self.dimensions, self.seed = dimensions, seed
        self.letters: dict[int, np.ndarray] = {}
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.int64)
        self.vectors = np.zeros((0, self.dimensions), np.float32)

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            random = np.random.default_rng((self.seed, code))
            self.letters[code] = random.choice(np.array([-1, 1], np.float32), self.dimensions)
        return self.letters[code]

    def _sequences(self, grams: np.ndarray) -> np.ndarray:
        """Row numbers of ``grams`` (sorted, distinct) in ``vectors``."""
        at = np.searchsorted(self.known, grams)
        missing = grams[self.known[np.minimum(at, len(self.known) - 1)] != grams] if len(self.known) else grams
        if len(missing):
            if len(self.known) > _CACHED_GRAMS:
                self._forget()
                missing = grams
            new = np.array([np.roll(self._letter(int(g >> 42)), 2) * np.roll(self._letter(int(g >> 21 & 0x1FFFFF)), 1)
                            * self._letter(int(g & 0x1FFFFF)) for g in missing])
            known = np.r_[self.known, missing]
            order = np.argsort(known)
            self.known, self.vectors = known[order], np.concatenate([self.vectors, new])[order]
            at = np.searchsorted(self.known, grams)
        return at

    def profile(self, text: str) -> np.ndarray | None:
        """Profile of a text as a unit vector, or None without letters."""
        total = np.zeros(self.dimensions, np.float32)
        for start in range(0, len(text), _CHUNK):  # long texts by overlapping stretches
            part = _NOT_LETTERS.sub(" ", f" {text[start:start + _CHUNK + 2].lower()} ")
            codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
            if any(map(str.isalpha, part)):  # superscript digits and the like count as word characters, but are no letters
                grams, counts = np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)
                total += counts.astype(np.float32) @ self.vectors[rows] if len(
                    rows := self._sequences(grams)) else 0
        size = float(np.sqrt(total @ total))
        return total / size if size else None


def _profiles(dimensions: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler(dimensions)
        for batch in batches:
            found = [profiler.profile(t) if (t := text.as_py()) else None for text in batch.column("text")]
            packed = [None if p is None else np.rint(p * (127 / np.abs(p).max())).astype(np.int8).tobytes() for p in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(packed, pa.binary())],
                ["doc_id", "label", "profile"])

    return apply


def _bundle(dimensions: int):
    """Per task and label, the sum of its unit profiles, one row per dimension."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, profile in zip(batch.column("label").to_pylist(), batch.column("profile").to_pylist(), strict=True):
                own = np.frombuffer(profile, np.int8).astype(np.float64)
                sums[label] = sums.get(label, 0) + np.rint(own * (1e6 / np.sqrt(own @ own))).astype(np.int64)
        for label, total in sums.items():
            yield pa.RecordBatch.from_pydict({"label": pa.array([label] * dimensions), "dimension": np.arange(dimensions),
                                              "total": total})

    return apply


def _nearest(labels: list[str], prototypes: np.ndarray):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("profile").to_pylist()
            best, score = [UNKNOWN] * len(packed), np.zeros(len(packed))
            some = [i for i, p in enumerate(packed) if p is not None] if labels else []
            if some:
                own = np.frombuffer(b"".join(packed[i] for i in some), np.int8).reshape(len(some), -1).astype(np.float32)
                cosine = own @ prototypes.T / np.linalg.norm(own, axis=1)[:, None]
                for i, k, c in zip(some, cosine.argmax(axis=1), cosine.max(axis=1), strict=True):
                    best[i], score[i] = labels[k], min(1.0, max(0.0, float(c)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(best, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return apply


def identify_languages(docs: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text",
                       label_column: str = "lang", dimensions: int = DIMENSIONS) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score`` (cosine, 0 to 1).

    Prototypes are learned from all documents for which ``train`` holds and
    whose label is not null; predictions look at the text alone.  A text that
    is null or has no letter gets ``und`` with score 0, and so does every text
    when there is nothing to learn from.  Repeated rows are learned from and
    predicted each.

    Profiles are stored once, ``dimensions`` bytes per document.  One vector
    per language reaches the driver.
    """
    label = F.when(train, F.col(label_column).cast("string"))
    profiles = settle(docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), label.alias("label")).mapInArrow(
        _profiles(dimensions), "doc_id long, label string, profile binary"), "language_profiles")
    learned = profiles.where("label is not null and profile is not null").select("label", "profile").mapInArrow(
        _bundle(dimensions), "label string, dimension long, total long").groupBy("label", "dimension").agg(
        F.sum("total").alias("total")).groupBy("label").agg(
        F.sort_array(F.collect_list(F.struct("dimension", "total"))).alias("bundle")).orderBy("label").collect()
    prototypes = np.array([[d["total"] for d in r["bundle"]] for r in learned], np.float64).reshape(-1, dimensions)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1)
    return profiles.select("doc_id", "profile").mapInArrow(
        _nearest([r["label"] for r in learned], prototypes.astype(np.float32)),
        "doc_id long, lang_pred string, score double")
