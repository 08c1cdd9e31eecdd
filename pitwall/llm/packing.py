"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths).  Sequences are filled one after the other: of the
pieces that fit every residual capacity, the one with the largest weighted dot
product of its needs and the residuals goes in, or the one that leaves the
smallest weighted residual norm.  Pieces of one length are alike, so a filled
sequence is repeated as long as its pieces last, and a whole group is packed in
a number of steps that depends on the lengths that occur, not on its rows.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import cut_lineage, texts
from pitwall.llm.tokens import byte_encoder, tokenizer_folder

END_OF_DOCUMENT = 2


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most.  The defaults of the last two never bind before the tokens do."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.0, 0.1)
    by_norm: bool = False


def fill_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: Capacity) -> list[tuple[int, list[int]]]:
    """(repeats, indices into ``lengths``) of the sequences that hold all pieces.

    ``lengths`` are distinct, ``counts`` how many pieces have each.
    """
    limit = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    needs = np.stack([lengths, np.ones_like(lengths), lengths * lengths], 1) / limit
    if (needs > 1).any():
        raise ValueError("a piece is larger than a whole sequence")
    weights, left, filled = np.array(capacity.weights), counts.copy(), []
    while left.any():
        rest, own = np.ones(3), np.zeros(len(lengths), np.int64)
        while (fits := np.flatnonzero((left > own) & (needs <= rest + 1e-9).all(1))).size:
            if capacity.by_norm:
                best = fits[np.argmin(((rest - needs[fits]) ** 2) @ weights)]
            else:
                best = fits[np.argmax(needs[fits] @ (weights * rest))]
            own[best] += 1
            rest = rest - needs[best]
        used = np.flatnonzero(own)
        repeats = int((left[used] // own[used]).min())
        left -= repeats * own
        filled.append((repeats, np.repeat(used, own[used]).tolist()))
    return filled


def pack_group(pieces: pd.DataFrame, capacity: Capacity) -> pd.DataFrame:
    """``pieces`` (with ``length``) in order of length, plus ``sequence_id`` and ``offset`` within the group."""
    pieces = pieces.sort_values(["length", "doc_id", "piece"], kind="stable").reset_index(drop=True)
    lengths, first, counts = np.unique(pieces["length"].values, return_index=True, return_counts=True)
    sequence, offset = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
    following, taken = 0, first.copy()
    for repeats, held in fill_sequences(lengths, counts, capacity):
        at = 0
        for i in held:
            rows = slice(taken[i], taken[i] + repeats)
            sequence[rows], offset[rows] = np.arange(following, following + repeats), at
            taken[i] += repeats
            at += int(lengths[i])
        following += repeats
    return pieces.assign(sequence_id=sequence, offset=offset)


def token_pieces(documents: DataFrame, tokens: int = 1024, tokenizers: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and an end mark, cut to ``tokens`` at most.

    Only the first piece of a longer document is shorter than ``tokens``.
    """
    folder = tokenizer_folder(tokenizers)
    docs = texts(documents, id_col, text_col)

    def cut(batches):
        encode = byte_encoder(folder)
        for batch in batches:
            rows = []
            for at, text in enumerate(batch["text"]):
                ids = np.array([*encode(text.as_py()), END_OF_DOCUMENT], "<u4").tobytes()
                total = len(ids) // 4
                stops = range(total % tokens or tokens, total + 1, tokens)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - tokens) if piece else 0
                    rows.append((at, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(columns[0]), columns[1].cast(pa.int32()), *columns[2:]],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, capacity: Capacity | None = None, tokenizers: str | None = None,
                   group_rows: int = 100_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts, how long it is and its place in a sequence.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    A NULL or empty text is one piece that holds the end mark.  Pieces are dealt
    by hash into groups of about ``group_rows`` (a few bytes each), and each
    group is packed by itself; at most its last few sequences stay unfilled.
    No documents give no rows.
    """
    capacity = capacity or Capacity()
    pieces = cut_lineage(token_pieces(documents, capacity.tokens, tokenizers, id_col, text_col))
    groups = max(1, round(pieces.count() / group_rows))
    schema = pieces.schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ")

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        packed = pack_group(rows.drop(columns="group"), capacity)
        return packed.assign(sequence_id=packed["sequence_id"] * groups + key[0])

    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
                  .groupBy("group").applyInPandas(pack, f"{schema}, sequence_id long, offset long"))
