"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes what the one before it kept and returns documents again; the
last returns the packed pieces.  ``run`` writes every stage as Parquet below
the session's checkpoint folder, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import read_table
from pitwall.llm.exact_dedup import drop_exact_duplicates
from pitwall.llm.packing import pack_documents
from pitwall.llm.pii import redact_personal_data
from pitwall.llm.simhash_dedup import drop_near_duplicates
from pitwall.llm.toxicity import fit_toxicity, score_toxicity
from pitwall.session import new_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic; all of them unless both kinds have labelled examples."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    if not model.informed:
        return docs
    digest = F.md5(F.coalesce("text", F.lit("")))
    scores = score_toxicity(docs.select(digest.alias("doc_id"), "text"), model)
    toxic = scores.where("score >= 0.5").select(F.col("doc_id").alias("digest")).distinct()
    return docs.join(toxic, digest == toxic["digest"], "left_anti")


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_duplicates),
    ("near duplicates", remove_near_duplicates),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
