"""Exact token counts of every prefix of a text.

The tokens of a prefix end in one last piece, and what lies before that piece
is itself a prefix with known tokens.  So one walk along a text finds, for each
place, the piece that ends there and follows the earlier prefix's last piece as
the tokeniser would have it; its count is one more than that prefix's.  Where no
piece holds two neighbouring characters side by side, nothing reaches across, so
texts fall into short parts that are walked on their own, frequent ones only once
per process.

Stored with a text, the counts tell how many tokens any part from the start
has and where to cut for a budget, without encoding again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitwall.llm.common import texts
from pitwall.llm.piece_scan import ORIGIN, SPACE, PieceLattice, lattice
from pitwall.llm.tokens import tokenizer_folder

WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
BYTES = ORIGIN - 1         # stands for the byte pieces of a character without a piece of its own
KNOWN_PARTS = 200_000      # parts remembered per process, and as many older ones
LONG_PART = 64             # characters; longer parts are not remembered
ROWS = 500                 # rows handed back at once, as steps take as much room as texts


class PrefixCounter:
    """Token counts of the prefixes of marked texts, in which ``SPACE`` stands for a space."""

    def __init__(self, steps: PieceLattice):
        self.ids, self.longest, self.may_follow = steps.ids, steps.longest, steps.fits
        self.joined = {piece[i:i + 2] for piece in steps.ids for i in range(len(piece) - 1)}
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def walk(self, part: str) -> bytes:
        """By how much each character of ``part`` changes the number of tokens, as signed bytes."""
        last, counts, steps, ids, fits, longest = [ORIGIN], [0], [], self.ids, self.fits, self.longest
        for end in range(1, len(part) + 1):
            for start in range(end - longest if end > longest else 0, end):
                if (piece := ids.get(part[start:end])) is None:
                    continue
                pair = last[start], piece
                if (fit := fits.get(pair)) is None:
                    fit = fits[pair] = self.may_follow(*pair)
                if fit:
                    count = counts[start] + 1
                    break
            else:
                piece, count = BYTES, counts[-1] + len(part[end - 1].encode("utf-8"))
            steps.append(count - counts[-1] & 255)
            last.append(piece)
            counts.append(count)
        return bytes(steps)

    def remembered(self, part: str, walk: Callable[[str], bytes]) -> bytes:
        """``walk(part)``; the parts met last stay in memory."""
        if (steps := self.known.get(part)) is None:
            steps = self.older.get(part) or walk(part)
            if len(part) <= LONG_PART:
                if len(self.known) >= KNOWN_PARTS:
                    self.known, self.older = {}, self.known
                self.known[part] = steps
        return steps

    def word(self, word: str) -> bytes:
        """``walk`` of a word, part by part."""
        joined = self.joined
        cuts = [0, *[i for i in range(1, len(word)) if word[i - 1:i + 1] not in joined], len(word)]
        if len(cuts) == 2:
            return self.walk(word)
        return b"".join([self.remembered(word[a:b], self.walk) for a, b in pairwise(cuts)])

    def steps(self, text: str) -> bytes:
        """``walk`` of a whole text, after the space that the tokeniser puts in front."""
        if not text:
            return b""
        known, marked = self.known, SPACE + text.replace(" ", SPACE)
        return b"".join([known.get(word) or self.remembered(word, self.word) for word in WORD.findall(marked)])


@cache
def counter(folder: str) -> PrefixCounter:
    """One counter per process."""
    return PrefixCounter(lattice(folder))


def prefix_counts(steps: bytes) -> np.ndarray:
    """Tokens of the first 0, 1, 2, ... characters of the text that ``steps`` belong to."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
    return np.concatenate([[0], counts[1:]])  # the first step is the space in front, which an empty text lacks


def count_prefixes(documents: DataFrame, tokenizers: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, steps``: size, tokens and change of the count per character of every text.

    Counts are those of the SentencePiece library for the text and for each of
    its prefixes, without begin and end marks.  NULL and empty texts have no
    tokens; repeated rows are counted each by itself.
    """
    folder = tokenizer_folder(tokenizers)
    docs = texts(documents, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                steps = [counter(folder).steps(text.as_py()) for text in batch["text"]]
                totals = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pc.binary_length(batch["text"]).cast(pa.int64()), pa.array(totals, pa.int64()),
                     pa.array(steps, pa.binary())], ["doc_id", "n_bytes", "n_tokens", "steps"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, steps binary")


def _answer(counted: DataFrame, name: str, question: Callable[[pa.RecordBatch], list[int]], asked: list[str]) -> DataFrame:
    """``counted`` with the answers of ``question`` in place of its steps."""
    kept = [c for c in counted.columns if c not in ("steps", *asked)]
    types = ", ".join(f"`{c}` {counted.schema[c].dataType.simpleString()}" for c in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(question(batch), pa.int64())], [*kept, name])

    return counted.select(*kept, *asked, "steps").mapInArrow(run, f"{types}, `{name}` long")


def longest_prefix(counted: DataFrame, budget: int, name: str = "fits_chars") -> DataFrame:
    """How many characters from the start of each text fit in ``budget`` tokens, from what ``count_prefixes`` stored."""
    def fits(batch: pa.RecordBatch) -> list[int]:
        return [len(s) - 1 if n <= budget and s else int(np.flatnonzero(prefix_counts(s) <= budget)[-1]) if s else 0
                for n, s in zip(batch["n_tokens"].to_pylist(), (x.as_py() for x in batch["steps"]), strict=True)]

    return _answer(counted, name, fits, [])


def tokens_before(counted: DataFrame, chars_col: str, name: str = "tokens_before") -> DataFrame:
    """Tokens of the first ``chars_col`` characters of each text (NULL: none; beyond its end: all)."""
    def count(batch: pa.RecordBatch) -> list[int]:
        return [int(prefix_counts(s)[min(max(k or 0, 0), len(s) - 1)]) if s else 0
                for k, s in zip(batch[chars_col].to_pylist(), (x.as_py() for x in batch["steps"]), strict=True)]

    return _answer(counted, name, count, [chars_col])
