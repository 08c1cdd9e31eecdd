"""Text quality learnt from preference pairs.

A labelled good text is preferred to a labelled poor one.  As in the
Bradley-Terry model the chance of that is the logistic function of their score
difference, and a score is linear in simple measures of the text.  The cut
between good and poor is a quantile of the scores of all documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import cut_lineage, map_texts, texts

MEASURES = ("words", "word_length", "distinct", "repeats", "common", "symbols", "bars", "shouting", "capitals",
            "digits", "stops", "lines")
SYMBOLS, CAPITALS, DIGITS = b"#$%&*<>~^=@_{}[]\\", bytes(range(65, 91)), b"0123456789"


def measures(text: str) -> tuple[float, ...]:
    """The measures of one whole text; all zero without words."""
    data = text.encode("utf-8")
    words = data.split()
    if not words:
        return (0.0,) * len(MEASURES)
    n, size = len(words), len(data)

    def share(characters: bytes) -> float:
        return 1 - len(data.translate(None, characters)) / size

    distinct = set(words)
    return (np.log1p(n), size / n, len(distinct) / n ** 0.9, sum(map(bytes.__eq__, words, words[1:])) / n,
            min(1.0, 20 * len(distinct) / n), share(SYMBOLS), data.count(b"|") / n, data.count(b"!") / n, share(CAPITALS),
            share(DIGITS), data.count(b".") / n, data.count(b"\n") / n)


@dataclass(frozen=True)
class Settings:
    examples: int = 20_000  # labelled rows used, chosen by hash
    pairs: int = 200_000    # preference pairs drawn from them
    steps: int = 300
    ridge: float = 1e-3
    slack: float = 0.01     # how far from the labelled share of poor texts the cut may lie


def preference_weights(rows: np.ndarray, good: np.ndarray, settings: Settings) -> np.ndarray:
    """Weights of the measures by logistic loss on the differences of preference pairs."""
    scale = rows.std(0) + 1e-9
    draw = np.random.default_rng(7)
    better, worse = (draw.choice(np.flatnonzero(good == side), settings.pairs) for side in (1, 0))
    gaps = np.clip((rows[better] - rows[worse]) / scale, -8, 8)
    weights, speed = np.zeros(rows.shape[1]), np.zeros(rows.shape[1])
    for _ in range(settings.steps):
        wrong = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
        speed = 0.9 * speed + gaps.T @ wrong / len(gaps) - settings.ridge * weights
        weights = weights + 0.3 * speed
    return weights / scale


def score_quality(documents: DataFrame, labels: DataFrame, cut_score: float = 0.7,
                  settings: Settings | None = None) -> DataFrame:
    """``doc_id, score`` for every document; ``cut_score`` and more means good.

    Learns from ``labels`` (``doc_id, quality`` 1 or 0), of which at most
    ``settings.examples`` rows are used.  The raw score at the cut is a quantile
    over all documents: the widest gap between neighbouring quantiles near the
    labelled share of poor texts.  NULL and empty texts are scored as texts
    whose measures are all zero.  If one of the two labels is missing, every
    score is ``cut_score``.
    """
    settings = settings or Settings()
    found = cut_lineage(map_texts(texts(documents), measures, ", ".join(f"{m} double" for m in MEASURES)))
    chosen = (labels.where("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.examples))
    sample = np.array(found.join(F.broadcast(chosen), "doc_id").select("quality", *MEASURES).collect(), float)
    if len(set(sample[:, 0] if len(sample) else [])) < 2:
        return found.select("doc_id", F.lit(cut_score).alias("score"))
    weights = preference_weights(sample[:, 1:], sample[:, 0], settings)
    raw = reduce(lambda a, b: a + b, [F.col(m) * float(w) for m, w in zip(MEASURES, weights, strict=True)])
    scored = found.select("doc_id", raw.alias("raw"))
    poor = 1 - sample[:, 0].mean()
    levels = np.linspace(max(0, poor - settings.slack), min(1, poor + settings.slack), 21).tolist()
    edges = np.array(scored.agg(F.percentile_approx("raw", levels, 20_000)).first()[0])
    widest = int(np.argmax(np.diff(edges)))
    cut = float(edges[widest] + edges[widest + 1]) / 2
    steady = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.col("raw") - cut))
    return scored.select("doc_id", (1 / (1 + F.exp(-(steady + float(np.log(cut_score / (1 - cut_score))))))).alias("score"))
