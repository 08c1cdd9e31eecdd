"""One function per text job, each taking the session and the folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.alignment import align_tokens
from pitwall.llm.common import read_table, remainder
from pitwall.llm.exact_dedup import exact_duplicates
from pitwall.llm.fertility import judge_fertility
from pitwall.llm.packing import pack_documents
from pitwall.llm.piece_scan import encoded_documents
from pitwall.llm.pii import KINDS, find_personal_data, span_text
from pitwall.llm.quality import score_quality
from pitwall.llm.simhash_dedup import near_duplicates
from pitwall.llm.token_counts import count_prefixes, longest_prefix
from pitwall.llm.toxicity import fit_toxicity, score_toxicity
from pitwall.llm.url_rules import judge_urls, rule_table
from pitwall.llm.whitening import component_rows

# Tokens that a model reads at once.
CONTEXT_TOKENS = 4096

# Action, host and path.
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure it."""
    documents, held_out = read_table(spark, tables_dir, "documents"), remainder("doc_id", 5) == 0
    model = fit_toxicity(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k.name}")
              for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_text("base_spans"), 256).alias("base_sha256"),
                        span_text("spans").alias("spans"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed, and by which rule."""
    return judge_urls(read_table(spark, tables_dir, "pages"), rule_table(spark, URL_RULES))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out to measure it."""
    held_out = remainder("doc_id", 4) == 2
    scored = score_quality(read_table(spark, tables_dir, "documents"),
                           read_table(spark, tables_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts, tokeniser fertility and verdict of every document."""
    return judge_fertility(read_table(spark, tables_dir, "documents"))


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text again."""
    return encoded_documents(read_table(spark, tables_dir, "documents"))


def token_budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, whether they exceed a model's context, and how many characters fit in it."""
    counted = count_prefixes(read_table(spark, tables_dir, "documents"))
    return longest_prefix(counted, CONTEXT_TOKENS).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"), "fits_chars")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenisers fit together in every document."""
    return align_tokens(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest components of every embedding, uncorrelated and of variance one."""
    return component_rows(read_table(spark, tables_dir, "embeddings"))
