"""Exact duplicates by a tree-merge of digest runs.

Every document becomes a digest of its text without white space.  Digests start
in runs (chosen by document id, so copies of one text lie in all runs) and the
runs merge in rounds, as in a binomial tree: a round joins ``2**bits`` runs at a
time, and one more group of digest bits then decides in which run a digest goes
on.  After the last round each digest has met all its copies.  No merge ever
sees more than ``2**bits`` partial results per digest and map task, however
many copies a text has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import ASCII_SPACE, cut_lineage, texts


def with_digests(df: DataFrame, text: Column) -> DataFrame:
    """``df`` plus ``digest``: SHA-256 of ``text`` without white space, its length and a second hash.

    The last two verify the first: texts count as equal only if all three agree.
    """
    squeezed = F.translate(F.coalesce(text, F.lit("")), ASCII_SPACE, "")
    return df.withColumn("digest", F.struct(F.unhex(F.sha2(squeezed, 256)).alias("sha256"),
                                            F.length(squeezed).alias("length"),
                                            F.xxhash64(squeezed).alias("check")))


def merge_runs(entries: DataFrame, bits: int = 3) -> DataFrame:
    """One row per digest with ``group_size`` and ``best``, the smallest ``rank`` of its group.

    ``entries`` has ``digest`` and ``rank`` (a struct ending in ``doc_id``).
    """
    partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = max(1, math.ceil(math.log2(max(2, partitions)) / bits))
    runs = entries.select("digest", F.col("rank").alias("best"), F.lit(1).cast("long").alias("group_size"),
                          F.pmod(F.xxhash64("rank"), F.lit(1 << bits * rounds)).alias("run"))
    for k in range(rounds):
        mask = ((1 << bits) - 1) << bits * k
        goes_to = F.col("run").bitwiseAND(F.lit(~mask)).bitwiseOR(F.col("digest.check").bitwiseAND(F.lit(mask)))
        runs = (runs.withColumn("run", goes_to).groupBy("run", "digest")
                    .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size")))
    return runs.drop("run")


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they differ in ASCII white space only; a NULL text is
    empty, and all empty texts are equal.  Of equal texts the row with the
    longest original text stays, then the smallest id; a NULL id comes last.
    Rows that repeat an id and a text are returned as often as they occur, all
    marked like the first.  No documents give no rows.
    """
    docs = texts(documents, id_col, text_col)
    entries = cut_lineage(with_digests(docs, F.col("text")).select("doc_id", "digest", keeping_order()))
    best = merge_runs(entries).withColumnRenamed("digest", "merged")
    return (entries.join(best, F.col("digest") == F.col("merged"))
                   .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                           F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
                           F.lower(F.hex("digest.sha256")).alias("text_sha256")))


def keeping_order() -> Column:
    """Sorts the row that stays first: longest text, then smallest id, NULL last."""
    return F.struct((-F.length("text")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"),
                    F.col("doc_id")).alias("rank")


def drop_exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns unchanged."""
    docs = texts(documents, id_col, text_col)
    best = merge_runs(with_digests(docs, F.col("text")).select("digest", keeping_order()))
    best = best.select("digest", F.col("best.doc_id").alias("keep_id"))
    rows = with_digests(documents.select(F.struct("*").alias("row")), F.col(f"row.`{text_col}`"))
    rows = rows.withColumn("keep_id", F.col(f"row.`{id_col}`"))
    same = rows["digest"].eqNullSafe(best["digest"]) & rows["keep_id"].eqNullSafe(best["keep_id"])
    # Rows that repeat both id and text all match; one of them stays.
    return rows.join(best, same, "left_semi").dropDuplicates(["digest", "keep_id"]).select("row.*")
