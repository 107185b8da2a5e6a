"""From raw documents to packed training sequences.

``run`` filters the documents by quality, removes exact and near copies, mixes
the sources to their weights and packs what is left into sequences.  Each
stage's result is written to the shared work folder and read back as the next
one's documents.

Each stage takes ``(spark, docs, tables)``.  All but the last return documents
with the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import exact_dedup, jobs, mixing, packing, quality, simhash
from feedline.llm.shared import settle
from feedline.sources.tables import load


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules accept."""
    judged = quality.judge(docs)
    return judged.where(~jobs.base_failed(F.col("measures")) & (F.col("p_good") >= 0.5)).select("row.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id."""
    return exact_dedup.group_copies(docs)[1]


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Rows that repeat an id go only if all of them would; rows without one stay.
    """
    groups = simhash.near_duplicate_groups(docs)
    dropped = settle(groups.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays")).where(
        "not stays").select("doc_id"), "near_copies")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole number: 0, 1 or 2 times."""
    mix = mixing.mix_sources(docs, mixing.cycle_weights((3, 1, 2)))
    times = mix.where("size > 0").groupBy("doc_id").agg(
        F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("times")).where("times > 0")
    taken = docs.alias("d").join(times.alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")))
    return taken.select("d.*", F.explode(F.sequence(F.lit(1), F.col("t.times"))).alias("_copy")).drop("_copy")


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), with_ids=False).drop("ids")


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", without_exact_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = load(spark, tables, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
