"""Personal data in texts, found by labelers that vote.

Patterns propose spans: the usual form of each kind, and forms that look like
other things as well, such as phone numbers without a country code or written-out
addresses ("name at host dot com").  A proposal of the usual form that passes its
kind's own *test* (for example a card number's check digit) always counts.  For
the others labelers vote yes, no or nothing: that test, the *form* of the span, a
*gazetteer* of known values (domains, dialling codes, card issuers, addresses that
belong to no one) and the *context* in front of it.  Expectation-maximisation
estimates from the votes alone how reliable each labeler is; a classifier trained
on the resulting probabilities, which also sees the span's shape and surroundings,
then decides.  Everything that touches texts is a DataFrame expression; the driver
only sees how often each combination of votes and traits occurs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.common import cut_lineage, texts


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.  ``needs`` is a cheap test that holds for every text with a match.

    ``hidden`` matches its less certain forms, and ``hidden_needs`` holds for every text with one.
    """

    name: str
    pattern: str
    needs: str
    known: str      # gazetteer: forms that speak for the span
    unlikely: str   # gazetteer: forms that speak against it
    context: str    # words in front of the span that speak for it
    hidden: str = ""
    hidden_needs: str = ""


# A match never starts inside a run that an earlier start has already tried.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++", "@",
         r"(\.|\bdot[)\]]? ?)(com|org|net|edu|gov|info|io|de|fr|es|uk|it|eu)$", r"^(no-?reply|example)@",
         r"(?i)(e-?mail|contact|write to|mailto|correo|courriel)\W{0,3}$",
         r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:[(\[]at[)\]]|(?<= )at(?= )) ?[A-Za-z0-9-]++"
         r"(?: ?(?:[(\[]dot[)\]]|(?<= )dot(?= )) ?[A-Za-z0-9-]++)++", r"[(\[ ]dot[)\] ]"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         r"^[1-9][0-9]*\.|^[23][0-9A-Fa-f]{3}:", r"^(0|10|127|255)\.|^192\.168\.|^(?i:fe80|f[cd][0-9a-f]{2}):",
         r"(?i)\b(ip|host|client|server|address|from)\W{0,3}$",
         r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}::?){3,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])", r"[0-9A-Fa-f]:[0-9A-Fa-f]*:[0-9A-Fa-f]*:"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", r"(?:[0-9][ -]?){14}",
         r"^(4|5[1-5]|3[47]|6011)", r"^(0|1|9)", r"(?i)\b(card|visa|mastercard|amex|account|tarjeta|carte|karte)\W{0,3}$"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]",
         r"^\+(1|33|34|44|49|39)\b|^\(?0[1-9]", r"^\+0|^00", r"(?i)\b(phone|call|tel|mobile|fax|telefon|tel[eé]fono)\W{0,3}$",
         r"(?<![A-Za-z_])(?<![0-9)+][ ()./-]{0,2})\(?[0-9]{2,5}\)?(?:[ /-]?[0-9]){5,}+(?![A-Za-z_@]|[.:,][0-9])", r"(?:[0-9][ )/-]{0,2}){7}"),
)
# Words in front of numbers that identify something else than a person.
OTHER_NUMBERS = r"(?i)\b(order|invoice|isbn|part|serial|item|version|ticket|batch|article|ref|no|nr|id)\W{0,3}$"
LABELERS = ("test", "form", "gazetteer", "context")
TRAITS = ("hidden", "grouped", "introduced")  # a less certain form, written in groups, behind a colon or the like


def matches(number: int, pattern: str, needs: str, hidden: bool) -> Column:
    """All matches of a kind's pattern in ``text``, each with the length and the end of the text since the match before."""
    # Match i lies between pieces i and i + 1 of the text split at the matches.
    pairs = F.arrays_zip(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("hit"),
                         F.split("text", pattern, -1).alias("gap"))
    rows = F.transform(pairs, lambda p, i: F.struct(
        F.lit(number).alias("kind"), F.lit(hidden).alias("hidden"), i.alias("at"), p["hit"].alias("hit"), F.length(p["gap"]).alias("gap"),
        F.right(p["gap"], F.lit(24)).alias("before")))
    return F.when(F.col("text").rlike(needs), F.filter(rows, lambda r: r["hit"].isNotNull()))


def proposals(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, text_hash`` and ``found``, the matches of all kinds."""
    usual = [matches(i, k.pattern, k.needs, False) for i, k in enumerate(KINDS)]
    hidden = [matches(i, k.hidden, k.hidden_needs, True) for i, k in enumerate(KINDS) if k.hidden]
    found = F.array_compact(F.array(*usual, *hidden))
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.flatten(found).alias("found"))


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit of a string of digits is its check digit."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    total = F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v))
    return total % 10 == 0


def by_kind(expressions: list[Column]) -> Column:
    """The expression whose place is the row's ``kind``."""
    return F.coalesce(*[F.when(F.col("kind") == i, e) for i, e in enumerate(expressions)])


def spans_with_votes(found: DataFrame) -> DataFrame:
    """One row per match: ``start`` and ``end`` in code points, whether its kind's test holds, the votes and the traits."""
    rows = (found.select("doc_id", "text_hash", F.explode("found").alias("f")).select("doc_id", "text_hash", "f.*")
                 .repartition("doc_id", "text_hash").dropDuplicates(["doc_id", "text_hash", "kind", "hidden", "at"]))
    so_far = Window.partitionBy("doc_id", "text_hash", "kind", "hidden").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    digits = F.regexp_replace("hit", "[^0-9]", "")
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    rows = (rows.withColumn("end", F.sum(F.col("gap") + F.length("hit")).over(so_far))
                .withColumn("start", F.col("end") - F.length("hit")).withColumn("digits", digits))
    size = F.length("digits")
    test = by_kind([F.lit(True), F.col("hit").rlike(rf"^{byte}(?:\.{byte}){{3}}$"),
                    size.between(14, 19) & F.when(size <= 19, passes_luhn(F.col("digits"))), size.between(10, 15)])
    base = ~F.col("hidden") & F.coalesce(test, F.lit(False))
    # Two digits throughout are a time of day or a device's hardware address.
    form = by_kind([F.lit(1), F.when(F.col("hit").rlike("^[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2})+$"), -1).otherwise(1),
                    F.when(size.between(13, 19), 1).otherwise(-1),
                    F.when(size.between(F.when(F.col("hidden"), 9).otherwise(8), F.when(F.col("hidden"), 12).otherwise(15)), 1).otherwise(-1)])
    listed = by_kind([F.when(F.col("hit").rlike(k.unlikely), -1).when(F.col("hit").rlike(k.known), 1).otherwise(0)
                      for k in KINDS])
    context = by_kind([F.when(F.col("before").rlike(k.context), 1).when(F.col("before").rlike(OTHER_NUMBERS), -1).otherwise(0)
                       for k in KINDS])
    return rows.select("doc_id", "text_hash", "kind", "start", "end", base.alias("base"),
                       F.when(F.col("hidden"), 0).when(base, 1).otherwise(-1).alias("test"),
                       form.alias("form"), listed.alias("gazetteer"), context.alias("context"),
                       "hidden", F.col("hit").rlike(r"[0-9][ ()/-]+[0-9]").alias("grouped"),
                       F.col("before").rlike(r"[:=]\s*$").alias("introduced"))


def estimate_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """How likely each combination of votes marks personal data, by expectation-maximisation.

    ``patterns`` holds the votes and how many spans have them.  Every labeler has
    its own odds of a yes and of a no for true and for false spans.  Saying nothing
    means nothing, a yes never speaks against a span, and a no always does: without
    these bounds two labelers that agree could turn the meaning of a third around.
    """
    likely = [0.01 if -1 in votes else 0.95 for votes, _ in patterns]
    for _ in range(rounds):
        true = sum(n * p for (_, n), p in zip(patterns, likely, strict=True)) + 2
        false = sum(n * (1 - p) for (_, n), p in zip(patterns, likely, strict=True)) + 2
        odds = {}
        for j in range(len(LABELERS)):
            for vote, least, most in ((-1, -6.0, -2.0), (1, 0.0, 6.0)):
                held = [(n, p) for (votes, n), p in zip(patterns, likely, strict=True) if votes[j] == vote]
                said = math.log((sum(n * p for n, p in held) + 1) / true) - math.log((sum(n * (1 - p) for n, p in held) + 1) / false)
                odds[j, vote] = min(most, max(least, said))
        likely = [1 / (1 + math.exp(-sum(odds.get((j, v), 0.0) for j, v in enumerate(votes)))) for votes, _ in patterns]
    return likely


def features(row: dict | None) -> list:
    """What the classifier sees of a span, from a row of values or, without one, as columns."""
    one = (lambda name, value: float(row[name] == value)) if row else (lambda name, value: (F.col(name) == value).cast("double"))
    return [1.0 if row else F.lit(1.0), *(one("kind", i) for i in range(len(KINDS))),
            *(one(name, vote) for name in LABELERS for vote in (-1, 1)), *(one(name, True) for name in TRAITS)]


def train_classifier(rows: list[tuple[list[float], int, float]], steps: int = 400) -> list[float]:
    """Logistic regression weights from (features, count, probability), by gradient descent."""
    total, weights = sum(n for _, n, _ in rows) or 1, [0.0] * len(rows[0][0] if rows else features(None))
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for x, n, target in rows:
            error = 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x, strict=True)))) - target
            slope = [s + n / total * error * a for s, a in zip(slope, x, strict=True)]
        weights = [w - s for w, s in zip(weights, slope, strict=True)]
    return weights


def personal_spans(found: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Accepted spans ``doc_id, text_hash, kind, start, end, base`` of ``proposals``.

    Proposals that pass their kind's test are always accepted, others if the
    form and another labeler speak for them and the classifier agrees.
    """
    spans = cut_lineage(spans_with_votes(found))
    counted = spans.groupBy("kind", *LABELERS, *TRAITS).count().collect()  # a row per combination of votes and traits
    likely = estimate_votes([(tuple(r[c] for c in LABELERS), r["count"]) for r in counted])
    weights = train_classifier([(features(r.asDict()), r["count"], p) for r, p in zip(counted, likely, strict=True)])
    score = reduce(lambda a, b: a + b, [t * w for t, w in zip(features(None), weights, strict=True)])
    known = F.col("hidden") & (F.col("gazetteer") == 1)
    spoken_for = (F.col("form") == 1) & (F.col("gazetteer") >= 0) & ((F.col("context") == 1) | known)
    return (spans.where(F.col("base") | spoken_for & (score >= math.log(threshold / (1 - threshold))))
                 .select("doc_id", "text_hash", "kind", "start", "end", "base"))


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``spans`` and ``base_spans``, arrays of (start, kind, end).

    Positions count code points from 0, the end exclusive; ``kind`` is the
    place in ``KINDS``.  NULL and empty texts have no spans.  Rows that repeat
    an id and a text get the same spans.  No documents give no rows.
    """
    found = cut_lineage(proposals(texts(documents, id_col, text_col)))
    span = F.struct("start", "kind", "end")
    held = (personal_spans(found.where("size(found) > 0")).groupBy("doc_id", "text_hash")
            .agg(F.sort_array(F.collect_list(span)).alias("spans"),
                 F.sort_array(F.collect_list(F.when(F.col("base"), span))).alias("base_spans"))
            .withColumnsRenamed({"doc_id": "held_id", "text_hash": "held_hash"}))
    same = F.col("doc_id").eqNullSafe(F.col("held_id")) & (F.col("text_hash") == F.col("held_hash"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return found.join(held, same, "left").select(
        "doc_id", F.coalesce("spans", none).alias("spans"), F.coalesce("base_spans", none).alias("base_spans"))


def span_text(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with every span replaced by its kind in angle brackets, other columns unchanged.

    Overlapping spans become one replacement, named after the first.
    """
    docs = texts(documents, id_col, text_col)
    spans = personal_spans(proposals(docs).where("size(found) > 0"))
    in_text = Window.partitionBy("doc_id", "text_hash").orderBy("start", "kind", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("reached", F.coalesce(reached, F.lit(0)))
    names = F.array(*[F.lit(f"<{k.name.upper()}>") for k in KINDS])
    # What lies before a span goes in front of its name; a span inside an earlier one adds nothing.
    part = F.struct("start", "end", "reached", F.when(F.col("start") >= F.col("reached"), names[F.col("kind")])
                    .otherwise("").alias("name"))
    held = (spans.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(part)).alias("parts"), F.max("end").alias("last"))
                 .withColumnsRenamed({"doc_id": "held_id"}))
    rows = documents.select(F.struct("*").alias("row")).withColumn("text", F.col(f"row.`{text_col}`"))
    same = F.col(f"row.`{id_col}`").eqNullSafe(F.col("held_id")) & (F.xxhash64("text") == F.col("text_hash"))
    kept = F.transform("parts", lambda p: F.concat(
        F.substring(F.col("text"), p["reached"].cast("int") + 1,
                    F.greatest(p["start"] - p["reached"], F.lit(0)).cast("int")), p["name"]))
    tail = F.substring(F.col("text"), F.col("last").cast("int") + 1, F.length("text"))
    clean = F.when(F.col("parts").isNull(), F.col("text")).otherwise(F.concat(F.array_join(kept, ""), tail))
    return (rows.join(held, same, "left").withColumn("clean", clean)
                .select(*[F.col("clean").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in documents.columns]))
