"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing.

Each of the 64 fingerprint bits gets a non-zero code of ``distance + 1`` bits.
Table ``v`` (every non-zero code) keeps the fingerprint bits whose code has odd
overlap with ``v``.  Any ``distance`` codes are orthogonal to some ``v``, so two
fingerprints that differ in at most ``distance`` bits agree on everything that
table ``v`` keeps: every close pair meets in some table, none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import cut_lineage, map_texts, texts
from pitwall.llm.components import connected_components

BITS = 64
# Fingerprints of one bucket are compared in blocks of about this many.
BLOCK = 2048


def fingerprint(text: str, shingle: int = 4) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 without words.

    Words are runs without ASCII white space, A-Z in lower case.  A text of
    fewer than ``shingle`` words is one shingle.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    votes, total = np.zeros(BITS, np.int64), len(words) - shingle + 1
    for start in range(0, total, 1 << 15):
        part = words[start:start + (1 << 15) + shingle - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42)
                           for s in zip(*(part[i:] for i in range(shingle)))], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = np.packbits(2 * votes > total, bitorder="little")
    return int(bits.view(np.int64)[0])


def covering_masks(distance: int) -> list[int]:
    """Signed 64-bit masks of which any two fingerprints within ``distance`` share one masked value."""
    codes = (1 << distance + 1) - 1
    masks = [sum(1 << i for i in range(BITS) if (i % codes + 1 & v).bit_count() % 2) for v in range(1, codes + 1)]
    return [m - (1 << BITS) if m >> BITS - 1 else m for m in masks]


def spanning_links(bucket: np.ndarray, prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all close fingerprints of each bucket, without a second path between any two.

    ``bucket`` is sorted.  Row i is compared with row i + 1, then i + 2 and so
    on while both lie in one bucket.
    """
    n, root, links = len(prints), np.arange(len(prints)), []
    unsigned = prints.astype(np.int64).view(np.uint64)  # bitwise_count takes the absolute value of signed numbers

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    step, rows = 1, np.flatnonzero(bucket[1:] == bucket[:-1])
    while rows.size:
        close = np.bitwise_count(unsigned[rows] ^ unsigned[rows + step]) <= distance
        fresh = rows[close & (root[rows] != root[rows + step])]
        for i in fresh.tolist():
            a, b = find(i), find(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((int(prints[i]), int(prints[i + step])))
        while fresh.size and (root[root] != root).any():
            root = root[root]
        step += 1
        rows = rows[rows + step < n]
        rows = rows[bucket[rows] == bucket[rows + step]]
    return links


def close_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (``print``) within ``distance`` bits.

    A bucket of more than ``BLOCK`` fingerprints is cut into blocks and every
    pair of blocks compared by itself, so no task holds a whole large bucket.
    """
    masks = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(m).alias("mask")) for t, m in enumerate(covering_masks(distance))])
    rows = (prints.select("print", F.explode(masks).alias("m"))
                  .select("print", F.xxhash64("m.t", F.col("print").bitwiseAND(F.col("m.mask"))).alias("bucket")))
    shared = rows.groupBy("bucket").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    rows = (rows.join(shared, "bucket").withColumn("blocks", blocks)
                .withColumn("own", F.pmod(F.xxhash64("print"), "blocks").cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("print", F.when(F.col("blocks") == 1, F.col("bucket"))
                                  .otherwise(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
                                  .alias("bucket")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch])
            ends = int(np.searchsorted(batch["bucket"].values, batch["bucket"].values[-1])) if len(batch) else 0
            held, done = batch.iloc[ends:], batch.iloc[:ends]
            yield linked(done)
        if held is not None:
            yield linked(held)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        found = spanning_links(rows["bucket"].values, rows["print"].values, distance)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return (rows.repartition("bucket").sortWithinPartitions("bucket")
                .mapInPandas(compare, "a long, b long").distinct())


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked,
    and ``component_id`` is the smallest id that links reach.  Texts without
    words (NULL, empty) share fingerprint 0, which links like any other.
    Copies cost nothing: only distinct fingerprints are compared.  A NULL id
    counts only if its whole component has no other.  No documents give no rows.
    """
    docs = cut_lineage(map_texts(texts(documents, id_col, text_col), lambda t: (fingerprint(t, shingle),), "print long"))
    prints = cut_lineage(docs.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_links(prints.select("print"), distance))
    grouped = (prints.join(roots, prints["print"] == roots["node"], "left")
                     .select("print", "first_id", F.coalesce("root", "print").alias("root")))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = grouped.join(least, "root").select("print", "component_id")
    return docs.join(grouped, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without those linked to one of a smaller id; all columns unchanged."""
    groups = near_duplicates(documents, shingle, distance, id_col, text_col)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__dropped")).distinct()
    return documents.join(dropped, documents[id_col] == dropped["__dropped"], "left_anti")
