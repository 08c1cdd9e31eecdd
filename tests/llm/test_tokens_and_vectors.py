"""Token counts, token alignment and whitening against plain computations, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import whitening
from pitwall.llm.alignment import align_tokens, merge_runs
from pitwall.llm.piece_scan import piece_bytes
from pitwall.llm.token_counts import count_prefixes, longest_prefix, prefix_counts, tokens_before
from pitwall.llm.tokens import byte_encoder, byte_tokenizer, byte_tokens, piece_tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id BIGINT, text STRING, run STRING, part STRING, steps STRING, n_tokens STRING"
# Made up: words, odd characters, control strings and white space in any order.
PIECES = [" the", "ing", "Straße", "aaab", "é", "中", "😀", "\n", "  ", "\t", "▁", "</s>", "<unk>", "<|endoftext|>", "\x00", "###", "1024"]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(1, 30))) for _ in range(60)]
    rows = [(i, t, "r", "p", "s", "n") for i, t in enumerate([*texts, None, "", " ", "x" * 3000, *texts[:2]])]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "r", "p", "s", "n")], SCHEMA).repartition(3)


def test_every_prefix_has_the_librarys_count(spark, documents):
    encode = piece_tokenizer(FOLDER).encode
    texts = Counter((r.doc_id, r.text or "") for r in documents.collect())
    counted = count_prefixes(documents)
    stored = counted.collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in stored) == Counter(
        {(i, len(t.encode("utf-8")), len(encode(t))): n for (i, t), n in texts.items()})
    for row in stored:
        text = next(t for i, t in texts if i == row.doc_id)
        if row.steps and len(text) < 500:
            assert prefix_counts(row.steps).tolist() == [len(encode(text[:k])) for k in range(len(text) + 1)]
    assert count_prefixes(documents.limit(0)).count() == 0


def test_budgets_are_answered_from_the_stored_counts(spark, documents):
    encode = piece_tokenizer(FOLDER).encode
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    counted = count_prefixes(documents)
    for row in longest_prefix(counted, 5).collect():
        text = texts[row.doc_id]
        assert row.fits_chars == max(k for k in range(len(text) + 1) if len(encode(text[:k])) <= 5)
    for row in tokens_before(counted.withColumn("chars", F.lit(7)), "chars").collect():
        assert row.tokens_before == len(encode(texts[row.doc_id][:7]))


def test_very_long_white_space_has_byte_level_ids():
    text = "a" + " " * 2_000_000 + "<|endoftext|>"
    for marks in (True, False):
        assert byte_encoder(FOLDER, marks)(text) == byte_tokenizer(FOLDER, marks).encode(text, add_special_tokens=False).ids


def plain_alignment(rows):
    """Walks both token lists of each text side by side and counts pairs in memory."""
    a_bytes, b_bytes = byte_tokens(FOLDER), piece_bytes(FOLDER)
    found, counts = [], Counter()
    for number, text in rows:
        said = (" " + text).encode("utf-8") if text else b""
        a = byte_tokenizer(FOLDER, False).encode(" " + text, add_special_tokens=False).ids if text else []
        b = piece_tokenizer(FOLDER).encode(text) if text else []
        if not b"".join(a_bytes[i] for i in a) == b"".join(b_bytes[i] for i in b) == said:
            a = b = []
        links, groups, i, j, at_a, at_b, group = [], [], 0, 0, 0, 0, ([], [])
        while i < len(a):
            links.append((a[i], b[j]))
            end_a, end_b = at_a + len(a_bytes[a[i]]), at_b + len(b_bytes[b[j]])
            if end_a <= end_b:
                group[0].append(a[i])
                at_a, i = end_a, i + 1
            if end_b <= end_a:
                group[1].append(b[j])
                at_b, j = end_b, j + 1
            if end_a == end_b:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                group = ([], [])
        counts.update(set(links))
        found.append((number, a, b, groups, links))
    highest = Counter()
    for (first, _), n in counts.items():
        highest[first] = max(highest[first], n)
    return Counter((number, len(a), len(b), len(groups), len(links), sum(counts[x] == highest[x[0]] for x in links),
                    sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
                   for number, a, b, groups, links in found)


def test_alignment_equals_a_plain_count(documents):
    want = plain_alignment([(r.doc_id, r.text) for r in documents.collect()])
    assert Counter(map(tuple, align_tokens(documents).collect())) == want
    # Many small runs, merged in several rounds, give the same.
    assert Counter(map(tuple, align_tokens(documents.repartition(12), run_links=50, at_once=3).collect())) == want
    assert align_tokens(documents.limit(0)).count() == 0


def test_merging_runs_adds_up_equal_pairs():
    rng = np.random.default_rng(1)
    runs = [(np.unique(rng.integers(0, 900, 400)), rng.integers(1, 9, 400)) for _ in range(7)]
    runs = [(pairs, counts[:len(pairs)]) for pairs, counts in runs] + [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    want = Counter()
    for pairs, counts in runs:
        want.update(dict(zip(pairs.tolist(), counts.tolist(), strict=True)))
    pairs, counts = map(np.concatenate, zip(*merge_runs(runs, block=16), strict=True))
    assert list(zip(pairs.tolist(), counts.tolist(), strict=True)) == sorted(want.items())


def test_whitening_is_exact_and_uncorrelated(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    odd = [None, [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf"), *vectors[0][1:]], [], [1.0]]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *vectors[:1], *odd])]
    frame = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, n STRING").repartition(5)
    found = whitening.component_rows(frame, components=4).toPandas()
    x = np.array([[int(np.floor(64 * float(c))) + 10**6 for c in v] for v in [*vectors, vectors[0]]], object)
    n, sums = len(x), x.sum(0)
    assert sorted(found["vec_id"].unique()) == list(range(n)) and set(found["n"]) == {n}
    wide = found.pivot(index="vec_id", columns="component", values="whitened")
    assert found.groupby("vec_id")["deviation"].first().tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    centred = ((n * x - sums) / n).astype(float)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(wide.to_numpy()), np.abs(want), atol=1e-9)
    assert np.allclose(found.groupby("component")["explained"].first(), values[::-1][:4] / values.sum(), rtol=1e-9)
    assert found["identity_error"].max() < 1e-9
    assert np.abs(np.cov(wide.to_numpy().T, bias=True) - np.eye(4)).max() < 1e-9


def test_vectors_without_variance_and_without_rows(spark):
    ddl = "vec_id BIGINT, embedding ARRAY<FLOAT>"
    same = whitening.component_rows(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], ddl)).toPandas()
    assert same["whitened"].isna().all() and (same["deviation"] == 0).all() and len(same) == 4
    assert whitening.component_rows(spark.createDataFrame([(1, None)], ddl)).count() == 0


def test_bit_planes_give_products_of_any_sign_and_size():
    rng = np.random.default_rng(4)
    for width in (1, 40, 2**20, 2**40):
        values = rng.integers(-width, width, (130, 3))
        want = [[int(sum(int(a) * int(b) for a, b in zip(values[:, i], values[:, j], strict=True))) for j in range(i, 3)] for i in range(3)]
        assert whitening.cross_products(values) == want
