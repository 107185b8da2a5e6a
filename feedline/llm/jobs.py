"""Queries that apply the corpus operators to the ``documents`` table of a folder.

Each takes ``(spark, tables)``; ``TOKENIZER_DIR`` names the folder of
tokenizer files on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import (exact_dedup, language_id, mixing, packing, phrases, pii, quality, shingle_join, simhash,
                          substring_dedup, token_counts)
from feedline.sources.tables import load

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def pack_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens for training."""
    return packing.pack_documents(load(spark, tables, "documents"), tokenizer_file(), with_ids=False).drop("ids")


def token_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Word-piece lengths of all documents, to budget training tokens before tokenising."""
    return token_counts.count_tokens(load(spark, tables, "documents"), tokenizer_file())


def mix_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Mix the sources at weights 3, 1, 2, repeating, to one and a half times the corpus's words."""
    return mixing.mix_sources(load(spark, tables, "documents"), mixing.cycle_weights((3, 1, 2))).select(
        "doc_id", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents of equal text and say which one of each group stays."""
    return exact_dedup.group_copies(load(spark, tables, "documents"))[0]


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose SimHash fingerprints link them."""
    return simhash.near_duplicate_groups(load(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language; a quarter of the documents is held out of training."""
    docs = load(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.identify_languages(docs, train=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def base_failed(measures: Column) -> Column:
    """Too short to judge, or more than half of the words in repeated three-word windows."""
    return (measures["n_words"] < 50) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document and whether it is good enough to train on."""
    judged = quality.judge(load(spark, tables, "documents"), keep=["doc_id"])
    m = F.col("measures")
    return judged.select(
        "row.doc_id", *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed(m).alias("base_failed"), (~base_failed(m) & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")


def without_private_data(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with surrogates for the personal data and secrets in them."""
    docs = load(spark, tables, "documents").select("doc_id", "text")
    return pii.replace_private_data(docs)


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove every word of a 20-word window that also starts earlier in the corpus."""
    found = substring_dedup.remove_repeats(load(spark, tables, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["length"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents that share at least 85 % of their four-word shingles."""
    return shingle_join.similar_groups(load(spark, tables, "documents"), shingle=4, percent=85)


def typical_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return phrases.collocations(load(spark, tables, "documents"))
