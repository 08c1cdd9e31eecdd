"""How the tokens of two tokenisers cover the same texts.

Both tokenisers cut a text's bytes into tokens.  Tokens whose byte ranges
overlap are linked, and places where both cut part the tokens into groups.  A pair
of ids counts the documents that hold it linked; which partner an id has most
often says how one vocabulary maps to the other.

The links of a corpus outgrow any memory, so they are counted outside it.  Tasks
write them as sorted, compressed runs, dealt by the first vocabulary's ids into
parts.  The runs' pairs and document counts, not their documents, are merged
with a heap, some runs at a time, until each part has one list.  In that list all
partners of an id stand together, which gives the highest count of each.  Every
run then meets the list of its part and adds up what its own documents get.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import texts
from pitwall.llm.piece_scan import piece_bytes
from pitwall.llm.tokens import byte_encoder, byte_tokens, piece_tokenizer, tokenizer_folder
from pitwall.operators.scan import materialize

PARTS = 64               # ranges of first ids; vocabularies, not documents, bound the pairs of each
RUN_LINKS = 2_000_000    # links held before a run is written
RUN_DOCUMENTS = 1 << 16  # documents of a run, so that two bytes name one
MERGED_AT_ONCE = 64      # runs that one task merges
CHARS = 1 << 20          # characters encoded at a time

FOUND = ("run long, at int, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "part int, documents int, pairs binary, sizes binary, docs binary, times binary")


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 up, in as few bytes each as the largest needs, compressed."""
    small = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    return zstandard.compress(bytes([small.itemsize]) + small.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    raw = zstandard.decompress(data)
    return np.frombuffer(raw, f"<u{raw[0]}", offset=1).astype(np.int64)


@dataclass(frozen=True)
class Vocabularies:
    """Both vocabularies: how many bytes each id stands for, and its number as text behind each separator."""

    a_bytes: list[bytes]
    b_bytes: list[bytes]

    @property
    def partners(self) -> int:
        return len(self.b_bytes)

    def __post_init__(self) -> None:
        put = lambda name, value: object.__setattr__(self, name, value)
        put("a_sizes", np.array([len(t) for t in self.a_bytes], np.int64))
        put("b_sizes", np.array([len(t) for t in self.b_bytes], np.int64))
        numbers = [b"%d" % i for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        put("said", np.array([[mark + n for n in numbers] for mark in (b"", b",", b"|", b";")], object))


@cache
def vocabularies(folder: str) -> Vocabularies:
    return Vocabularies(byte_tokens(folder), piece_bytes(folder))


def encode_both(batch: list[str], folder: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Ids of each text by both tokenisers; none where the two do not stand for the same bytes."""
    words, encode = vocabularies(folder), byte_encoder(folder, marks=False)
    first, second, nothing = [], [], np.zeros(0, np.int64)
    for text, b in zip(batch, piece_tokenizer(folder).encode(batch, num_threads=1), strict=True):
        said = " " + text
        a = encode(said) if text else []
        whole = said.encode("utf-8")
        same = bool(text) and b"".join([words.a_bytes[i] for i in a]) == whole == b"".join([words.b_bytes[i] for i in b])
        first.append(np.array(a, np.int64) if same else nothing)
        second.append(np.array(b, np.int64) if same else nothing)
    return first, second


def align(first: list[np.ndarray], second: list[np.ndarray], words: Vocabularies) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Figures of each text, and its links as (text, pair of ids).

    All texts are laid end to end: the byte ranges between neighbouring cuts of
    either tokeniser each belong to one token of both, so each is one link.
    """
    a, b = np.concatenate(first), np.concatenate(second)
    n_a, n_b = np.array([len(x) for x in first]), np.array([len(x) for x in second])
    ends_a, ends_b = np.cumsum(words.a_sizes[a]), np.cumsum(words.b_sizes[b])
    texts_a, texts_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
    cut = np.zeros(int(ends_a[-1]) + 1 if len(a) else 1, np.int8)
    cut[ends_a] += 1
    cut[ends_b] += 2
    links = np.flatnonzero(cut)
    at_a, at_b = np.searchsorted(ends_a, links), np.searchsorted(ends_b, links)
    shared = np.cumsum(cut == 3)
    group_a, group_b = shared[ends_a] - (cut[ends_a] == 3), shared[ends_b] - (cut[ends_b] == 3)

    # Tokens in the order in which they are written down, each behind the mark that parts it from the one before.
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    ids, place = np.concatenate([a, b])[order], np.concatenate([2 * group_a, 2 * group_b + 1])[order]
    owner = np.concatenate([texts_a, texts_b])[order]
    step = np.diff(place, prepend=-1)
    marks = np.where(step == 0, 1, np.where(place % 2 == 1, 2, 3))
    marks[np.diff(owner, prepend=-1) > 0] = 0
    said, stops = words.said[marks, ids].tolist(), np.cumsum(n_a + n_b).tolist()
    digests = [hashlib.sha256(b"".join(said[low:high])).hexdigest() if high > low else ""
               for low, high in zip([0, *stops], stops)]
    count = lambda owners: np.bincount(owners, minlength=len(n_a))
    figures = pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": count(texts_a[cut[ends_a] == 3]),
                            "n_links": count(texts_a[at_a]), "groups_sha256": digests})
    return figures, texts_a[at_a], a[at_a] * words.partners + b[at_b]


def run_rows(documents: int, owners: np.ndarray, pairs: np.ndarray, words: Vocabularies) -> list[tuple]:
    """A run's links, sorted and cut by part: ``part, documents, pairs, sizes, docs, times``.

    ``pairs`` are the steps from one to the next, ``sizes`` how many documents
    each has, ``docs`` which ones and ``times`` how often each.
    """
    links, times = np.unique(pairs * RUN_DOCUMENTS + owners, return_counts=True)
    pairs, docs = links // RUN_DOCUMENTS, links % RUN_DOCUMENTS
    parts = pairs // words.partners * PARTS // len(words.a_bytes)
    stops = np.searchsorted(parts, np.arange(PARTS + 1))
    rows = []
    for part, (low, high) in enumerate(zip(stops[:-1].tolist(), stops[1:].tolist(), strict=True)):
        if high > low:
            different, sizes = np.unique(pairs[low:high], return_counts=True)
            rows.append((part, documents, pack(np.diff(different, prepend=0)), pack(sizes), pack(docs[low:high]), pack(times[low:high])))
    return rows


def slices(batch: pa.RecordBatch, chars: int) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``chars`` characters of text, one row at least."""
    start, held = 0, 0
    for i, text in enumerate(batch["text"]):
        held += len(text.as_py())
        if held >= chars or i == len(batch) - 1:
            yield batch.slice(start, i + 1 - start)
            start, held = i + 1, 0


def aligned_texts(documents: DataFrame, folder: str, id_col: str, text_col: str, run_links: int = RUN_LINKS) -> DataFrame:
    """Both what is known of each document (``at`` set) and the runs of links (``part`` set), from one pass over the texts."""
    docs = texts(documents, id_col, text_col)
    schema = docs.sparkSession.createDataFrame([], FOUND.format(kind=docs.schema["doc_id"].dataType.simpleString())).schema
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, number = vocabularies(folder), TaskContext.get().partitionId() << 32
        owners, pairs, held, taken = [], [], 0, 0

        def written() -> pa.RecordBatch:
            rows = run_rows(taken, np.concatenate(owners), np.concatenate(pairs), words) if held else []
            columns = dict(zip(names[8:], zip(*rows, strict=True), strict=True)) if rows else {}
            return filled({"run": [number] * len(rows), **columns}, len(rows))

        def filled(columns: dict, rows: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [c if isinstance(c := columns.get(name), pa.Array) else pa.array(c if c is not None else [None] * rows, kind)
                 for name, kind in zip(names, kinds, strict=True)], names)

        for batch in batches:
            kinds[names.index("doc_id")] = batch["doc_id"].type
            for part in slices(batch, CHARS):
                if taken + len(part) > RUN_DOCUMENTS or held > run_links:
                    yield written()
                    owners, pairs, held, taken, number = [], [], 0, 0, number + 1
                figures, mine, linked = align(*encode_both(part["text"].to_pylist(), folder), words)
                owners.append(mine + taken)
                pairs.append(linked)
                held += len(linked)
                yield filled({"run": [number] * len(part), "at": range(taken, taken + len(part)), "doc_id": part["doc_id"],
                              **{c: figures[c].values for c in figures}}, len(part))
                taken += len(part)
        yield written()

    from pyspark.sql.pandas.types import to_arrow_type
    kinds = [to_arrow_type(field.dataType) for field in schema]
    return docs.mapInArrow(run, schema)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]], block: int = 4096) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge sorted ``(pairs, counts)`` into one sorted list in which each pair stands once, a block at a time.

    The heap holds the last pair of each run's next block; up to the smallest of
    them every run can be taken in.
    """
    at = [0] * len(runs)
    heap = [(int(pairs[min(block, len(pairs)) - 1]), i) for i, (pairs, _) in enumerate(runs) if len(pairs)]
    heapq.heapify(heap)
    while heap:
        bound, taken = heap[0][0], []
        for _, i in heap:
            pairs, counts = runs[i]
            stop = at[i] + int(np.searchsorted(pairs[at[i]:at[i] + block], bound, "right"))
            taken.append((pairs[at[i]:stop], counts[at[i]:stop]))
            at[i] = stop
        while heap and heap[0][0] <= bound:
            _, i = heapq.heappop(heap)
            if at[i] < len(runs[i][0]):
                heapq.heappush(heap, (int(runs[i][0][min(at[i] + block, len(runs[i][0])) - 1]), i))
        pairs, counts = (np.concatenate(column) for column in zip(*taken, strict=True))
        order = np.argsort(pairs, kind="stable")
        pairs, counts = pairs[order], counts[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        yield pairs[first], np.add.reduceat(counts, first)


def merged_counts(runs: DataFrame, at_once: int = MERGED_AT_ONCE) -> DataFrame:
    """``part, pairs, counts``: one list per part of how many documents hold each pair linked."""
    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pairs, counts = zip(*merge_runs([(np.cumsum(unpack(p)), unpack(n)) for p, n in zip(rows["pairs"], rows["counts"], strict=True)]),
                            strict=True)
        return pd.DataFrame({"part": [key[0]], "lot": [key[1]], "pairs": [pack(np.diff(np.concatenate(pairs), prepend=0))],
                             "counts": [pack(np.concatenate(counts))]})

    number = runs.select("run").distinct().count()
    lists, lot = runs.select("part", F.col("run").alias("lot"), "pairs", F.col("sizes").alias("counts")), F.col("lot")
    while number > 1:
        number = -(-number // at_once)
        lists = (lists.withColumn("lot", F.pmod(F.xxhash64(lot), F.lit(number))).groupBy("part", "lot")
                      .applyInPandas(merge, "part int, lot long, pairs binary, counts binary"))
    return lists.select("part", F.col("pairs").alias("all_pairs"), F.col("counts").alias("all_counts"))


def best_of(pairs: np.ndarray, counts: np.ndarray, partners: int) -> np.ndarray:
    """TRUE for the pairs whose count is the highest of their first id, ties included."""
    first = np.flatnonzero(np.diff(pairs // partners, prepend=-1))
    return counts == np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(pairs)))


def link_totals(runs: DataFrame, counts: DataFrame, partners: int, at_once: int = MERGED_AT_ONCE) -> DataFrame:
    """``run, at, n_best, count_sum``: what the corpus-wide counts say about each document's links."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, known = None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["part"] != part:
                    pairs, totals = np.cumsum(unpack(row["all_pairs"])), unpack(row["all_counts"])
                    part, known = row["part"], (pairs, totals, best_of(pairs, totals, partners))
                pairs, totals, best = known
                place = np.repeat(np.searchsorted(pairs, np.cumsum(unpack(row["pairs"]))), unpack(row["sizes"]))
                docs, times = unpack(row["docs"]), unpack(row["times"])
                sums, bests = np.zeros((2, row["documents"]), np.int64)
                np.add.at(sums, docs, times * totals[place])
                np.add.at(bests, docs, times * best[place])
                rows.append((row["run"], pack(bests), pack(sums)))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)],
                                             ["run", "bests", "sums"])

    def total(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bests, sums = (np.sum([unpack(x) for x in rows[c]], 0) for c in ("bests", "sums"))
        return pd.DataFrame({"run": key[0], "at": np.arange(len(sums)), "n_best": bests, "count_sum": sums})

    # Runs of one part are dealt over as many tasks as their number asks for, each with the part's list.
    shares = max(1, -(-runs.select("run").distinct().count() // at_once))
    spread = counts.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    dealt = runs.withColumn("share", F.pmod(F.xxhash64("run"), F.lit(shares)).cast("int"))
    return (dealt.join(spread, ["part", "share"]).mapInArrow(add, "run long, bests binary, sums binary")
                 .groupBy("run").applyInPandas(total, "run long, at int, n_best long, count_sum long"))


def align_tokens(documents: DataFrame, tokenizers: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 run_links: int = RUN_LINKS, at_once: int = MERGED_AT_ONCE) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of each document fit together.

    Columns: ``doc_id``, tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links to the partner that the corpus links most often with the
    first token's id, ties included), ``count_sum`` (documents per pair, over all
    links) and ``groups_sha256`` (digest of the groups' ids).  Texts that are
    NULL, empty or not kept byte for byte by a tokeniser have no tokens: zeros and
    an empty digest.  Repeated rows count as documents of their own.  A run holds
    about ``run_links`` links, and a task merges about ``at_once`` runs.
    """
    folder = tokenizer_folder(tokenizers)
    found = materialize(aligned_texts(documents, folder, id_col, text_col, run_links), "aligned")
    runs = found.where("part is not null").select("run", "part", "documents", "pairs", "sizes", "docs", "times")
    totals = link_totals(runs, merged_counts(runs, at_once), vocabularies(folder).partners, at_once)
    return (found.where("part is null").join(totals, ["run", "at"], "left")
                 .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                         F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
