"""Toxicity by the nearest labelled examples.

Texts are vectors over all their words.  A word weighs its count times its
inverse document frequency, and more the better it tells toxic examples from
clean ones: by plain frequencies, texts of one language are near each other
whatever they say.

The labelled examples form an inverted index in blocks of similar examples.  Rare
words have short lists, which are added up as they are.  The long lists of common
words also keep the highest weight of each block: a block is looked at only if
these could lift one of its examples among the nearest.  Nothing that counts is
left out, so the search finds what a comparison with every example would.
"""

from __future__ import annotations

import pickle
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pitwall.llm.common import cut_lineage, texts

# Letters stay, A-Z in lower case; every other ASCII character parts words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(LETTERS).split()


def word_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the different words of a text in ascending order, and how often each occurs."""
    found = Counter(words(text))
    keys = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)).view(np.int64)
    order = np.argsort(keys)  # sorted keys are looked up several times faster
    return keys[order], np.fromiter(found.values(), np.int32, len(found))[order]


CHANCE = 10.83   # chi-square that one word in a thousand exceeds by chance
COMMON = 384     # words with the longest lists, kept by block
BLOCK = 64       # examples in a block
PROMISING = 16   # blocks that are looked at first
TEXTS = 128      # texts searched at once


@dataclass(frozen=True)
class Settings:
    """Bounds of the model, which alone decide what the driver holds and what is sent to every task."""

    examples: int = 20_000             # labelled rows used, chosen by hash
    example_words: int = 8_000_000     # different words of all examples together
    neighbours: int = 25
    prior_weight: float = 1.0          # similarity that the share among all examples counts for


class ExampleIndex:
    """Labelled examples as unit vectors in a block-max inverted index.

    ``keys`` are the sorted hashes of all their words and ``weights`` what one
    occurrence of each counts.  ``examples``, ``terms`` and ``times`` say, entry
    by entry, which example holds which word (by its place in ``keys``) how often.
    """

    def __init__(self, keys: np.ndarray, weights: np.ndarray, examples: np.ndarray, terms: np.ndarray, times: np.ndarray,
                 labels: np.ndarray, ids: list, settings: Settings, unknown_weight: float = 1.0):
        self.settings, self.keys, self.weights, self.unknown_weight = settings, keys, weights, unknown_weight
        self.prior = (float(labels.sum()) + 0.5) / (len(labels) + 1)
        lists = np.bincount(terms, minlength=len(keys))
        self.common = np.argsort(-lists, kind="stable")[:COMMON]
        parts = (times * weights[terms]).astype(np.float32)
        sizes = np.sqrt(np.bincount(examples, parts.astype(np.float64) ** 2, len(labels)))
        parts /= np.maximum(sizes, 1e-30)[examples].astype(np.float32)

        # Seats put examples of one label with the same strongest common word next to each other.
        shared = np.flatnonzero(np.isin(terms, self.common))
        shared = shared[np.lexsort((parts[shared], examples[shared]))]
        strongest = np.full(len(labels), -1)
        strongest[examples[shared]] = terms[shared]
        self.order = np.lexsort((strongest, labels))
        seat = np.empty(len(labels), np.int32)
        seat[self.order] = np.arange(len(labels), dtype=np.int32)
        self.labels, self.ids = labels[self.order].astype(float), [ids[i] for i in self.order]

        by_term = np.argsort(terms, kind="stable")
        self.at, self.parts = seat[examples[by_term]], parts[by_term]
        self.first = np.concatenate([[0], np.cumsum(lists)])
        self.blocks: np.ndarray | None = None   # laid out where searches run

    def _lay_out(self) -> None:
        """Common words' lists with a place for every example, block by block, and their highest weight per block."""
        self.seats = max(1, -(-len(self.labels) // BLOCK)) * BLOCK
        rows = np.zeros((len(self.common), self.seats), np.float32)
        self.row_of = np.full(len(self.keys), -1)
        self.row_of[self.common] = np.arange(len(self.common))
        for row, term in enumerate(self.common):
            entries = slice(self.first[term], self.first[term + 1])
            rows[row, self.at[entries]] = self.parts[entries]
        rows = rows.reshape(len(self.common), self.seats // BLOCK, BLOCK)
        self.peaks, self.blocks = rows.max(2), np.ascontiguousarray(rows.transpose(1, 0, 2))

    def __getstate__(self) -> bytes:
        """Small, as every executor gets a copy: nothing that can be laid out again."""
        return zlib.compress(pickle.dumps({k: v for k, v in vars(self).items() if k not in ("blocks", "row_of", "peaks")}), 1)

    def __setstate__(self, state: bytes) -> None:
        vars(self).update(pickle.loads(zlib.decompress(state)), blocks=None)

    def vector(self, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Known words and their parts of a text's unit vector over known words, and those words' share of its length."""
        place = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        known = self.keys[place] == keys if len(self.keys) else np.zeros(len(keys), bool)
        terms = place[known]
        parts = counts[known] * self.weights[terms]
        inside, outside = float(parts @ parts), float((counts[~known].astype(float) ** 2).sum()) * self.unknown_weight ** 2
        return terms, parts / (np.sqrt(inside) or 1.0), np.sqrt(inside / (inside + outside)) if inside else 0.0

    def search(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Cosines and seats of the examples nearest to each vector, best first, ties to the first example."""
        nearest = min(self.settings.neighbours, len(self.labels))
        if not nearest:
            return [(np.zeros(0), np.zeros(0, int))] * len(vectors)
        if self.blocks is None:
            self._lay_out()
        blocks = self.seats // BLOCK
        rare, common = np.zeros((len(vectors), self.seats), np.float32), np.zeros((len(vectors), len(self.common)), np.float32)
        for i, (terms, parts) in enumerate(vectors):
            rows = self.row_of[terms]
            common[i, rows[rows >= 0]] = parts[rows >= 0]
            start, part = self.first[terms[rows < 0]], parts[rows < 0].astype(np.float32)
            lengths = self.first[terms[rows < 0] + 1] - start
            entries = np.repeat(start - np.cumsum(lengths) + lengths, lengths)
            entries += np.arange(len(entries))
            added = self.parts.take(entries)
            added *= np.repeat(part, lengths)
            rare[i] = np.bincount(self.at.take(entries), added, self.seats)
        rare = rare.reshape(len(vectors), blocks, BLOCK)
        bound = rare.max(2) + common @ self.peaks + 1e-5
        def look(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(0)):
                who = np.flatnonzero(wanted[:, block])
                rare[who, block] += common[who] @ self.blocks[block]

        # The most promising blocks set the bar for all others.
        best = np.argpartition(-bound, min(PROMISING, blocks - 1), 1)[:, :PROMISING]
        promising = np.zeros(bound.shape, bool)
        np.put_along_axis(promising, best, True, 1)
        look(promising)
        first = np.take_along_axis(rare, best[:, :, None], 1).reshape(len(vectors), -1)
        bar = np.partition(first, -nearest, 1)[:, -nearest] if first.shape[1] >= nearest else np.zeros(len(vectors))
        wanted = promising | (bound >= bar[:, None])
        look(wanted & ~promising)

        found = []
        for row, looked, least in zip(rare, wanted, np.maximum(bar - 1e-5, 1e-9), strict=True):
            near = np.flatnonzero((row >= least) & looked[:, None])
            close = np.round(row.ravel()[near].astype(float), 5)
            best = np.lexsort((self.order[near], -close))[:nearest]
            found.append((close[best], near[best]))
        return found

    def score(self, batch: list[str]) -> list[tuple[float, list]]:
        """Share of toxic examples among the nearest of each text, weighted by cosine, and the ids of the first three."""
        vectors = [self.vector(*word_counts(text)) for text in batch]
        own, scored = self.settings.prior_weight, []
        for (_, _, share), (close, at) in zip(vectors, self.search([v[:2] for v in vectors]), strict=True):
            toxic = share * float(close @ self.labels[at])
            scored.append(((toxic + own * self.prior) / (share * float(close.sum()) + own), [self.ids[i] for i in at[:3]]))
        return scored


@dataclass(frozen=True)
class ToxicityModel:
    index: ExampleIndex
    id_type: DataType   # of the examples' ids

    @property
    def informed(self) -> bool:
        """Only examples of both kinds say anything about a text."""
        return 0 < self.index.labels.sum() < len(self.index.labels)


def _example_words(labelled: DataFrame) -> DataFrame:
    """``example, key, times``: the different words of each example."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for example, text in zip(batch["example"].to_pylist(), batch["text"], strict=True):
                keys, times = word_counts(text.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), example, np.int32)), pa.array(keys), pa.array(times)],
                                                 ["example", "key", "times"])

    return labelled.select("example", "text").mapInArrow(rows, "example int, key long, times int")


def _document_counts(docs: DataFrame, keys: np.ndarray) -> np.ndarray:
    """How many of all documents hold each of the examples' words; tasks add up what they meet."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)  # one number per word of the examples

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        held = np.zeros(len(known), np.int64)
        for whole in batches:
            for start in range(0, len(whole), 1000):  # texts share most of their words, which are then looked up once
                met: Counter = Counter()
                for text in whole["text"].slice(start, 1000):
                    met.update(set(words(text.as_py())))
                found = np.fromiter(map(xxhash.xxh64_intdigest, met), np.uint64, len(met)).view(np.int64)
                order = np.argsort(found)
                found, times = found[order], np.fromiter(met.values(), np.int64, len(met))[order]
                place = np.minimum(np.searchsorted(known, found), len(known) - 1)
                here = known[place] == found
                held[place[here]] += times[here]
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(held[some])], ["term", "held"])

    counts = np.zeros(len(keys), np.int64)
    if len(keys):
        found = docs.select("text").mapInArrow(rows, "term int, held long").groupBy("term").agg(F.sum("held").alias("held")).toArrow()
        counts[found["term"].to_numpy()] = found["held"].to_numpy()
    return counts


def _contrast(examples: np.ndarray, terms: np.ndarray, keys: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Chi-square of each word against the label, 1 where chance explains it.

    Near copies count once, or the rare words of one much copied text would
    look like indicators.  Texts that share their three least word hashes are
    taken for near copies; the first one's words stand for all.  The entries of an
    example follow one another in the order of their hashes.
    """
    first = np.flatnonzero(np.diff(examples, prepend=-1))
    sketch = np.zeros((len(labels), 3), np.int64)
    for step in range(3):
        place = np.minimum(first + step, len(examples) - 1)
        sketch[examples[first], step] = np.where(examples[place] == examples[first], keys[terms[place]], 0)
    _, speakers, copies = np.unique(sketch, axis=0, return_index=True, return_inverse=True)
    rude = np.zeros(len(labels), bool)
    rude[speakers] = np.bincount(copies.ravel(), labels) > 0
    speaks = np.zeros(len(labels), bool)
    speaks[speakers] = True
    n = np.bincount(terms[speaks[examples]], minlength=len(keys)).astype(float)
    t = np.bincount(terms[rude[examples]], minlength=len(keys)).astype(float)
    total, toxic = float(len(labels)), float(labels.sum())
    # Yates's correction keeps words of a single example from looking like indicators.
    gap = np.maximum(0, np.abs(t * (total - toxic) - (n - t) * toxic) - total / 2)
    chi = gap * gap * total / (max(1.0, toxic * (total - toxic)) * np.maximum(n, 1) * (total + 1 - n))
    return np.where(chi > CHANCE, chi, 1)


def fit_toxicity(documents: DataFrame, labels: DataFrame, settings: Settings | None = None) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic``) of ``documents``.

    Rows without a label are ignored.  Of the others, in the order of a hash, those
    are used that come before either bound of ``settings`` is reached.  Document
    frequencies come from all documents.  A word that goes with the label by more
    than chance weighs as many times more as its chi-square, and a word that no
    example holds weighs as if one document held it.  Without any labelled row
    every score is one half.
    """
    settings = settings or Settings()
    docs = texts(documents)
    chosen = (labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("long").alias("label"))
                    .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.examples))
    labelled = docs.join(F.broadcast(chosen), "doc_id")  # at most settings.examples rows of two numbers
    number = F.row_number().over(Window.orderBy(F.xxhash64("doc_id"), "doc_id")) - 1
    # Few rows, but whole texts: they are written where they are, and only their ids are put in order.
    labelled = cut_lineage(labelled.withColumn("row", F.monotonically_increasing_id()))
    listed = labelled.select("row", "doc_id", "label", number.alias("example")).limit(settings.examples)
    listed = cut_lineage(listed)
    found = cut_lineage(_example_words(labelled.join(F.broadcast(listed.select("row", "example")), "row")))
    sizes = np.zeros(settings.examples + 1, np.int64)
    for example, n in found.groupBy("example").count().collect():  # one number per example
        sizes[example] = n
    used = int(np.searchsorted(np.cumsum(sizes), settings.example_words, "right"))
    rows = listed.where(F.col("example") < used).orderBy("example").toArrow()
    entries = found.where(F.col("example") < used).toArrow()
    examples, times = entries["example"].to_numpy(), entries["times"].to_numpy()
    keys = np.unique(entries["key"].to_numpy())
    terms = np.concatenate([np.zeros(0, np.int32), *(np.searchsorted(keys, part.to_numpy()).astype(np.int32) for part in entries["key"].chunks)])
    del entries
    flags = rows["label"].to_numpy()
    held, everything = _document_counts(docs, keys), docs.count()
    rarity = lambda n: 1 + np.log((1 + everything) / (1 + n))
    weights = rarity(held) * _contrast(examples, terms, keys, flags) if len(keys) else np.zeros(0)
    return ToxicityModel(ExampleIndex(keys, weights, examples, terms, times, flags, rows["doc_id"].to_pylist(), settings, rarity(1)),
                         docs.schema["doc_id"].dataType)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, evidence``: the share of toxic examples among the nearest, weighted by cosine, and the first three.

    NULL and empty texts get the share among all examples; repeated rows are
    scored each by itself.
    """
    docs = texts(documents)
    shared = documents.sparkSession.sparkContext.broadcast(model.index)  # bounded by the model's settings
    kind = docs.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), TEXTS):
                batch = whole.slice(start, TEXTS)
                scores, evidence = zip(*shared.value.score(batch["text"].to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores), pa.array(evidence, pa.list_(id_type))],
                                                 ["doc_id", "score", "evidence"])

    from pyspark.sql.pandas.types import to_arrow_type
    id_type = to_arrow_type(model.id_type)
    return docs.mapInArrow(run, f"doc_id {kind.simpleString()}, score double, evidence array<{model.id_type.simpleString()}>")
