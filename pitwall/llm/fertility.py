"""Text rules from how a public tokeniser takes a text apart.

A vocabulary that knows a language needs few tokens for it.  Characters per
token, the share of characters that fall back to bytes and the entropy of a
text's tokens are measured for every document; per language, a document far
outside the range of the others is rejected.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import ASCII_SPACE, cut_lineage, map_texts, texts
from pitwall.llm.tokens import piece_tokenizer, tokenizer_folder

SYMBOLS = b"#*$%&|<>"
FERTILITY = ("chars_per_token", "byte_share", "entropy")
# Ids of single bytes in the vocabulary.
FIRST_BYTE, LAST_BYTE = 3, 258


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, first occurrences included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    hit = times[window] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i:i + len(hit)] |= hit
    return int(covered.sum())


def rule_counts(text: str) -> tuple[int, ...]:
    """Words, code points in them, symbols, repeated lines and repeated words of a text."""
    data = text.encode("utf-8")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, ASCII_SPACE)), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def fertility(ids: list[int], characters: int) -> tuple[float, float, float]:
    """Characters per token, share of byte tokens and token entropy as a share of the highest possible."""
    tokens = np.array(ids, np.int64)
    if len(tokens) < 2:
        return float(characters), 0.0, 1.0
    counts = np.bincount(tokens)
    counts = counts[counts > 0] / len(tokens)
    byte_tokens = np.count_nonzero((tokens >= FIRST_BYTE) & (tokens <= LAST_BYTE))
    return (characters / len(tokens), byte_tokens / len(tokens),
            float(-(counts * np.log(counts)).sum() / np.log(len(tokens))))


def judge_fertility(documents: DataFrame, tokenizers: str | None = None, width: float = 3.0,
                    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: the rule counts, ``base_failed``, the three measures and ``kept``.

    ``base_failed``: under 50 words, or over half of them in repeated windows.
    Per language, the band of a measure reaches ``width`` times the distance
    between its quartiles beyond these, over all documents that pass the first
    rules.  NULL languages form one group; NULL texts are empty.
    """
    folder = tokenizer_folder(tokenizers)

    def measure(text: str) -> tuple:
        return *rule_counts(text), *fertility(piece_tokenizer(folder).encode(text), len(text))

    language = documents.select(F.struct(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).alias("doc_id"),
                                F.col(text_col).alias("text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = map_texts(texts(language), measure, ", ".join([*(f"{n} long" for n in names), *(f"{n} double" for n in FERTILITY)]))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = cut_lineage(found.select(F.col("doc_id.id").alias("doc_id"), F.coalesce("doc_id.lang", F.lit("")).alias("lang"),
                                     *names, failed.alias("base_failed"), *FERTILITY))
    bands = found.where("not base_failed").groupBy("lang").agg(
        *[F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{m}_band") for m in FERTILITY])
    inside = []
    for m in FERTILITY:
        low, high = F.col(f"{m}_band")[0], F.col(f"{m}_band")[1]
        room = width * F.greatest(high - low, F.lit(0.01))
        inside.append(F.col(m).between(low - room, high + room))
    kept = ~F.col("base_failed") & F.coalesce(reduce(lambda a, b: a & b, inside), F.lit(True))
    return found.join(bands, "lang", "left").select("doc_id", *names, "base_failed", kept.alias("kept"), *FERTILITY)
