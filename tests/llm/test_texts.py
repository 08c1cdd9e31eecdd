"""Text operators against brute-force versions, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from pitwall.llm import chat_trees, exact_dedup, fertility, packing, pii, quality, simhash_dedup, toxicity, url_rules
from pitwall.llm.piece_scan import encode_pieces
from pitwall.llm.tokens import byte_encoder, piece_tokenizer

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, digest STRING, row STRING, key STRING"


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Made up: copies, near copies, NULLs, empty, repeated and long texts, and columns named like internal ones."""
    rng = random.Random(5)
    base = [" ".join(rng.choices("alpha beta gamma delta epsilon zeta eta theta iota kappa".split(), k=200)) for _ in range(8)]
    texts = [*base, *base[:3], base[0].replace(" ", "\n"), base[1] + " end", None, "", "  \t", "é中😀 " * 50, "x" * 9000]
    rows = [(i, t, "en" if i % 3 else None, "d", "r", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(odd_documents, no_documents):
    rows = [r.asDict() for r in odd_documents.collect()]
    squeezed = {}
    for r in rows:
        text = r["text"] or ""
        squeezed.setdefault("".join(text.split()), []).append((-len(text), r["doc_id"]))
    want = sorted((i, min(group)[1], len(group)) for group in squeezed.values() for _, i in group)
    found = exact_dedup.exact_duplicates(odd_documents)
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found.collect()) == want
    kept = exact_dedup.drop_exact_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g)[1] for g in squeezed.values())
    assert exact_dedup.exact_duplicates(no_documents).count() == exact_dedup.drop_exact_duplicates(no_documents).count() == 0


def test_near_duplicate_links_miss_nothing(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(60)]
    # Chains of fingerprints that differ in up to four bits from one to the next.
    for _ in range(240):
        bits = sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
        prints.append(rng.choice(prints) ^ bits)
    prints = np.unique(np.array(prints, np.uint64)).view(np.int64)

    def groups(links):
        root = {int(p): int(p) for p in prints}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in links:
            root[find(a)] = find(b)
        return {frozenset(q for q in root if find(q) == find(p)) for p in root}

    unsigned = prints.view(np.uint64)
    want = [(int(prints[i]), int(prints[j])) for i in range(len(prints)) for j in range(i)
            if int(unsigned[i] ^ unsigned[j]).bit_count() <= 4]
    found = simhash_dedup.close_links(spark.createDataFrame([(int(p),) for p in prints], "print long")).collect()
    assert groups(found) == groups(want)


def test_near_duplicates(odd_documents, no_documents):
    found = {r.doc_id: r for r in simhash_dedup.near_duplicates(odd_documents).collect()}
    assert found[8].component_id == 0 and found[13].fingerprint == "0" * 16 and found[15].component_id == 13
    assert simhash_dedup.drop_near_duplicates(odd_documents).columns == odd_documents.columns
    assert simhash_dedup.near_duplicates(no_documents).count() == 0


def test_personal_data(spark, no_documents):
    # Made up; the card number passes its check digit, the second one doesn't.
    text = "é mail a.b@c.example.org, call +1 (555) 010-9999; 4111 1111 1111 1111 or 4111111111111112 from 10.0.0.300"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1" * 20_000), (1, text)], "doc_id BIGINT, text STRING")
    found = {r.doc_id: r.base_spans for r in pii.find_personal_data(docs).collect()}
    assert [(pii.KINDS[s.kind].name, text[s.start:s.end]) for s in found[1]] == [
        ("email", "a.b@c.example.org"), ("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111")]
    assert found[2] == found[3] == []
    clean = {r.doc_id: r.text for r in pii.redact_personal_data(docs).collect()}
    assert clean[1].startswith("é mail <EMAIL>, call <PHONE>; <CARD> or ") and clean[2] is None
    assert pii.find_personal_data(no_documents).count() == 0


def made_up_mentions():
    """Texts with one mention each, and whether it is personal data; all of it is made up for the test."""
    rng = np.random.default_rng(4)
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    for i in range(60):
        yield f"or call: 0{rng.integers(1, 10)}{digits(2)} {digits(7)} today", "phone", True
        yield f"our office (0{rng.integers(20, 99)}) {digits(4)} {digits(4)} is open", "phone", True
        yield f"write to user{i} (at) mail{i} (dot) org please", "email", True
        yield f"ask user{i} at host{i} dot com for it", "email", True
        yield f"from 2001:db8:{i + 1}:0:1:2:3:4 again", "ip", True
        yield f"see order 0{rng.integers(1, 10)}{digits(2)} {digits(7)} of May", "phone", False
        yield f"part no. 0{rng.integers(20, 99)}-{digits(4)}-{digits(4)} is sold out", "phone", False
        yield f"counted {rng.integers(10, 99)} {digits(3)} {digits(3)} {digits(3)} stars", "phone", False
        yield f"adapter 00:1b:44:11:3a:{i + 10} answered", "ip", False
        yield f"reach +1 (555) 010-{digits(4)} or u{i}@example.org", None, True


def test_uncertain_forms_of_personal_data(spark):
    mentions = list(made_up_mentions())
    docs = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(mentions)], "doc_id BIGINT, text STRING")

    def quality(spans):
        """Precision and recall of the spans beyond the usual forms."""
        got = {(r.doc_id, pii.KINDS[r.kind].name) for r in spans.where("not base").collect()}
        want = {(i, kind) for i, (_, kind, true) in enumerate(mentions) if kind and true}
        return len(got & want) / max(1, len(got)), len(got & want) / len(want)

    found = pii.proposals(docs)
    precision, recall = quality(pii.personal_spans(found))
    assert precision >= 0.9 and recall >= 0.9
    assert quality(pii.personal_spans(found, threshold=1e-12))[0] < 0.9   # without the classifier's say
    clean = {r.doc_id: r.text for r in pii.redact_personal_data(docs).collect()}
    assert clean[0] == "or call: <PHONE> today" and clean[2] == "write to <EMAIL> please" and clean[5] == mentions[5][0]


def test_usual_forms_equal_a_plain_search(spark):
    """Base spans of random strings of the characters that matter, against Python's regular expressions."""
    rng = np.random.default_rng(6)
    rows = [(i, "".join(rng.choice(list("0123456789012345678941  ..--+()@@ab\né"), rng.integers(0, 90)))) for i in range(3000)]
    rows += [(3000 + i, f"{a}4111 1111-11111111{b}") for i, (a, b) in enumerate([("", ""), ("+", "."), ("a@b.", "@c.d"), ("9", ""), ("1.2.3.", " 1")])]

    def luhn(number):
        odd = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(d - 9 * (d > 9) for d in odd) % 10 == 0

    number = lambda hit: re.sub("[^0-9]", "", hit)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit: all(int(part) <= 255 for part in hit.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda hit: 14 <= len(number(hit)) <= 19 and luhn(number(hit))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: 10 <= len(number(hit)) <= 15)}
    want = {i: sorted((m.start(), k, m.end()) for k, (pattern, holds) in enumerate(plain.values())
                      for m in re.finditer(pattern, text) if holds(m[0])) for i, text in rows}
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = {r.doc_id: [tuple(s) for s in r.base_spans] for r in pii.find_personal_data(docs).collect()}
    assert sum(map(len, want.values())) > 100 and got == want


def test_toxicity_search_is_exact():
    """The nearest examples by block are those of a comparison with every example, ties included."""
    rng = np.random.default_rng(2)
    for size, words in ((300, 900), (40, 12), (3, 4)):
        counts = rng.poisson(0.02 + 3 / np.arange(1, words + 1), (size, words))
        counts[size // 2:size // 2 + 9] = counts[0]  # equal examples
        keys, weights = np.arange(words), rng.uniform(1, 9, words)
        examples, terms = np.nonzero(counts)
        settings = toxicity.Settings(neighbours=7)
        index = toxicity.ExampleIndex(keys, weights, examples, terms, counts[examples, terms], np.arange(size) % 2, list(range(size)), settings)
        whole = counts * weights
        whole = whole / np.maximum(np.sqrt((whole ** 2).sum(1, keepdims=True)), 1e-30)
        queries = [index.vector(np.flatnonzero(c), c[c > 0])[:2] for c in counts[:100]]
        for row, (close, at) in zip(whole, index.search(queries), strict=False):
            cosines = np.round(whole @ row, 5)
            want = [i for i in np.lexsort((np.arange(size), -cosines)) if cosines[i] > 0][:7]
            assert close == pytest.approx(cosines[want], abs=2e-5)
            assert [index.ids[i] for i in at] == want


def test_toxicity_takes_ids_of_any_kind(spark, labelled):
    """NULL texts, repeated rows and columns that are named like the operator's own change nothing."""
    named = labelled.selectExpr("concat('d', doc_id) AS doc_id", "text", "toxic", "1 AS score", "2 AS label", "3 AS row")
    model = toxicity.fit_toxicity(named, named)
    odd = spark.createDataFrame([("a", None, 1), ("a", None, 1), ("b", "", 1), (None, "you oaf", 1)], "doc_id STRING, text STRING, example INT")
    found = toxicity.score_toxicity(odd, model).collect()
    assert len(found) == 4 and {round(r.score, 9) for r in found if r.doc_id} == {round(model.index.prior, 9)}
    (rude,) = [r for r in found if r.doc_id is None]
    assert rude.score > 0.5 and all(i.startswith("d") for i in rude.evidence)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made up: every third text is spoilt by shouting and by one of three rude words."""
    rng = random.Random(3)
    rows = []
    for i in range(300):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(60)]
        spoilt = " ".join([*words, rng.choice(["dolt", "oaf", "twit"])]).upper() + "!!!"
        rows.append((i, " ".join(words) if i % 3 else spoilt, int(i % 3 > 0), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, quality INT, toxic INT")


def test_models_on_held_out_labels(labelled, no_documents):
    known = labelled.where("doc_id < 200").select("doc_id", "quality", "toxic")
    good = {r.doc_id: r.score for r in quality.score_quality(labelled, known).collect()}
    rude = {r.doc_id: r.score for r in toxicity.score_toxicity(labelled, toxicity.fit_toxicity(labelled, known)).collect()}
    assert all((good[i] >= 0.7) == (i % 3 > 0) and (rude[i] >= 0.5) == (i % 3 == 0) for i in range(200, 300))
    nothing = known.limit(0)
    assert {r.score for r in quality.score_quality(labelled, nothing).collect()} == {0.7}
    assert {r.score for r in toxicity.score_toxicity(labelled, toxicity.fit_toxicity(labelled, nothing)).collect()} == {0.5}
    assert toxicity.score_toxicity(no_documents, toxicity.fit_toxicity(no_documents, known)).count() == 0


def test_one_rude_word_in_a_long_text(spark, labelled):
    """Made up: the rest of a text counts as well, also where no example holds its words."""
    model = toxicity.fit_toxicity(labelled, labelled)
    long = " ".join(f"w{i}" for i in range(20_000))
    docs = spark.createDataFrame([(1, "dolt"), (2, f"dolt {long}"), (3, "abcd efgh")], "doc_id BIGINT, text STRING")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert found[1] > 0.9 and found[2] < 0.5 and found[3] < 0.5


def test_url_rules(spark):
    rules = [("block", "net", "/"), ("allow", "b.net", "/x"), ("block", "a.b.net", "/x/y"), ("allow", "org", "")]
    urls = [None, "", "x.net/", "http://net", "http://net/", "http://Q.B.net/x?y", "ftp://a.b.net/x/yz#", "http://ab.net/x",
            "http://org", "http://é.org/é", "http://a.b.net/x", "http://b.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING")
    found = {r.page_id: r.rule for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect()}
    assert [found[i] for i in range(len(urls))] == [None, None, None, None, "net/", "b.net/x", "a.b.net/x/y", "net/",
                                                    "org", "org", "b.net/x", "net/"]


def test_best_branch_of_a_reply_tree(spark):
    # Made up: control strings as texts, two branches, the second with the better mean.
    said = "</s>[INST] \\[INST] <|im_end|>"
    rows = [(1, 10, None, "user", said, 1.0), (1, 11, 10, "assistant", "no", 0.0), (1, 12, 10, "assistant", said, 5.0),
            (1, 13, 12, "user", "", 5.0), (2, 20, None, "user", "alone", None)]
    messages = spark.createDataFrame(rows, "conv_id BIGINT, id BIGINT, parent BIGINT, role STRING, text STRING, score DOUBLE")
    done = chat_trees.format_conversations(messages).select(
        "conv_id", chat_trees.read_turns("formatted").alias("turns"), chat_trees.loss_texts("formatted", "loss").alias("learnt"))
    found = {r.conv_id: r for r in done.collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", said), ("assistant", said), ("user", "")]
    assert found[1].learnt == [said] and found[2].learnt == []


def test_rule_counts():
    assert fertility.rule_counts("a b c a b c\nx #\nx #\n\n") == (10, 10, 2, 1, 6)
    assert fertility.rule_counts("") == (0, 0, 0, 0, 0)


def test_fertility_of_odd_documents(odd_documents, no_documents):
    found = {r.doc_id: r for r in fertility.judge_fertility(odd_documents).collect()}
    assert found[12 + 1].base_failed and not found[13].kept and len(found) == 18
    assert fertility.judge_fertility(no_documents).count() == 0


def test_chunked_encoding_equals_the_whole(odd_documents):
    model = piece_tokenizer(os.environ["TOKENIZER_DIR"])
    rows = encode_pieces(odd_documents.dropDuplicates(["doc_id"]), chunk=97).orderBy("doc_id", "chunk").collect()
    for doc in odd_documents.collect():
        own = [r for r in rows if r.doc_id == doc.doc_id]
        assert "".join(r.text for r in own) == (doc.text or "")
        assert [i for r in own for i in r.ids] == model.encode(doc.text or "")


def test_byte_ids_of_texts_with_the_end_token():
    """Made up: the name of the added token at the ends, doubled, cut short and between spaces."""
    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode, end = byte_encoder(os.environ["TOKENIZER_DIR"]), "<|endoftext|>"
    assert len(encode(f"end {end} start")) == 4
    for text in ("", end, f"end {end} start", f"a  {end}{end}\n\n b", f"<{end}>", end[:-1], f"é😀 \t {end}  "):
        assert encode(text) == model.encode(text, add_special_tokens=False).ids


def test_packing(odd_documents, no_documents):
    rows = packing.pack_documents(odd_documents, packing.Capacity(tokens=64, documents=3)).toPandas()
    in_order = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (in_order["length"].sum() <= 64).all() and (in_order.size() <= 3).all()
    assert (in_order["length"].cumsum() - rows["length"] == rows["offset"]).all()
    end = zlib.crc32(np.array([2], "<u4").tobytes())
    assert set(rows[rows["doc_id"].isin([13, 14])]["ids_crc32"]) == {end}
    assert packing.pack_documents(no_documents).count() == 0
