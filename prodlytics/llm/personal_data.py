"""Find personal data: fixed rules, and a span classifier taught by labelers that vote.

Addresses, card and phone numbers that follow their rule exactly are always reported.
Looser candidates, such as mistyped card numbers, access tokens, disguised addresses and
titled names, have no labels to learn from. So patterns, word lists and context each vote
on every candidate, or abstain. Expectation-maximisation finds how reliable each labeler
is and how likely each candidate is personal, and a logistic model learns from that to judge
candidates by their looks and surroundings. Both only need to know how often each
combination of votes and features occurs, so they learn from all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlytics.llm import arrow_text as at
from prodlytics.llm.components import stored
from prodlytics.sources.tables import table_path

BASE = ["email", "ip", "card", "phone"]
KINDS = [*BASE, "address", "name", "number", "secret"]
LEAST_SCORE = 0.5
AROUND = 40  # characters before and after a candidate that labelers read

# Words before personal data, in English, German, French and Spanish.
CUES = set("""account address call card carte compte contact cuenta email iban id karte key konto licence mail
    mobile numéro nummer número pass passport password passwort personal phone private secret ssn tarjeta tel
    telefon teléfono téléphone token user""".split())
# Words beside numbers that measure or refer to something.
UNITS = set("""bytes chapter chf doi eur euro figure gbp isbn issn kapitel kb kg km mb meter mio page pages r seite
    population price section total usd v version""".split())
GIVEN_NAMES = set("""Alexander Ana Andreas Anna Anne Antonio Carlos Carmen Catherine Charles Christian Claire
    Daniel David Elena Elizabeth Emily Emma Hans Isabel James Jean John José Juan Julia Karl Laura Laurent Linda
    Louis Lucía Luis Manuel Maria María Marie Mark Mary Michael Nicolas Paul Peter Pierre Robert Sarah Sophie
    Stefan Susan Thomas William""".split())

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ./-]?[0-9])++")
_SECRET = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+")
_HIDDEN = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}+ ?[\[(]at[\])] ?[\w-]++(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]++)++")
_NAME = re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Madame|Monsieur|Señora?)\b\.? [^\W\d_a-z][\w'-]++(?: [^\W\d_a-z][\w'-]++)?")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
_DATE = re.compile(r"(?:(?:19|20)\d\d[-./ ]?[01]?\d[-./ ]?[0-3]?\d|[0-3]?\d[-./ ][01]?\d[-./ ](?:19|20)\d\d)(?!\d)")

LABELERS = ["format", "checksum", "cue", "unit", "surroundings"]
FEATURES = ["13 digits or more", "letters", "grouped", "date", "cue", "unit", "assigned", "in a row of numbers"]
SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType()), T.StructField("votes", T.IntegerType()),
                     T.StructField("features", T.IntegerType())])


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses. Each ``@`` is looked at once, so long words cost no more."""
    free, at_sign = 0, text.find("@")
    while at_sign >= 0:
        start = free + len(text[free:at_sign].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at_sign) if start < at_sign else None
        free = found.end() if found else at_sign + 1
        if found:
            yield start, free
        at_sign = text.find("@", free)


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data that follows its rule, by kind and place."""
    out = [("email", *s) for s in emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return out
    out += [("ip", *m.span()) for m in _IP.finditer(text)
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return out


def loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Candidates that no rule settles."""
    if "at]" in text or "at)" in text:
        yield from (("address", *m.span()) for m in _HIDDEN.finditer(text))
    yield from (("name", *m.span()) for m in _NAME.finditer(text))
    if not _DIGIT.search(text):
        return
    for m in _NUMBER.finditer(text):
        start, end = m.span()
        joined = text[start - 1:start].isalnum() if start else False
        if not joined and not text[end:end + 1].isalnum() and len(_digits(m[0])) >= 7:
            yield "number", start, end
    for m in _SECRET.finditer(text):
        if _DIGIT.search(m[0]) and any(c.isalpha() for c in m[0]):
            yield "secret", *m.span()


def judge(text: str, kind: str, start: int, end: int) -> tuple[int, int]:
    """Votes of the labelers (1: personal, -1: not, 0: no opinion; base 3) and the features (bits)."""
    span, before, after = text[start:end], text[max(0, start - AROUND):start], text[end:end + AROUND]
    digits = _digits(span)
    near = [w.lower() for w in _WORD.findall(before)[-3:]]
    next_to = near[-1:] + [w.lower() for w in _WORD.findall(after)[:1]]
    date = kind == "number" and bool(_DATE.match(span))
    cue = not CUES.isdisjoint(near)
    unit = not UNITS.isdisjoint(next_to) or before.rstrip()[-1:] in tuple("€$£#") or after.lstrip()[:1] in tuple("€$£%")
    assigned = before.rstrip(" \"'")[-1:] in (":", "=")
    row = before.rstrip(" \t|,;")[-1:].isdigit() or after.lstrip(" \t|,;")[:1].isdigit()
    known = kind in BASE or kind == "address" or (kind == "number" and 13 <= len(digits) <= 19 and not date) or (
        kind == "secret" and len(span) <= 128)
    votes = [-1 if date else int(known),
             int(kind == "card" or kind == "number" and len(digits) >= 13 and passes_luhn(digits)),
             int(cue or kind == "name" and not GIVEN_NAMES.isdisjoint(span.split())),
             -int(unit and kind == "number"),
             1 if assigned else -1 if row and kind == "number" else int(kind == "name" or len(digits) >= 13)]
    features = [len(digits) >= 13, any(c.isalpha() for c in span), not span.isalnum(), date, cue, unit, assigned, row]
    return sum((v + 1) * 3**i for i, v in enumerate(votes)), sum(f << i for i, f in enumerate(features))


def candidates(text: str) -> list[dict]:
    """Every candidate span; loose ones do not overlap others."""
    found = rule_spans(text)
    taken = sorted(found, key=lambda s: s[1])
    loose = []
    for kind, start, end in sorted(loose_spans(text), key=lambda s: (s[1], -s[2])):
        while taken and taken[0][2] <= start:
            taken.pop(0)
        if not (taken and taken[0][1] < end) and not (loose and loose[-1][2] > start):
            loose.append((kind, start, end))
    out = found + sorted(loose)
    return [dict(zip(SPAN.names, (*s, *judge(text, *s)))) for s in out]


def candidate_spans(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                    name: str = "personal") -> DataFrame:
    """``docs`` with an array column ``name`` of candidate spans; places count code points."""
    result = T.StructType([T.StructField("spans", T.ArrayType(SPAN))])
    arrow = at.to_arrow_type(result["spans"].dataType)

    def start():
        return lambda texts: pa.StructArray.from_arrays(
            [pa.array([candidates(t or "") for t in texts.to_pylist()], arrow)], ["spans"])
    name = at.free_name(docs, name)
    return at.annotate(docs, text, result, start, name, keep).withColumn(name, F.col(name)["spans"])


def vote_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each pattern of votes is personal, and the labelers' reliabilities.

    ``votes`` holds one row per pattern (0: not, 1: no opinion, 2: personal). A reliability
    is the chance of each vote on data that is not and that is personal. A tenth of the
    weight is a prior belief that labelers are right three times out of four when they vote,
    so that the two classes cannot swap or collapse.
    """
    chance = np.clip(0.5 + 0.2 * (votes - 1).sum(1), 0.05, 0.95)
    right = np.array([[0.375, 0.5, 0.125], [0.125, 0.5, 0.375]])
    weight = 0.1 * counts.sum()
    for _ in range(rounds):
        by_class = np.stack([1 - chance, chance]) * counts
        cast = np.stack([[(by_class * (votes[:, j] == v)).sum(1) for v in range(3)] for j in range(votes.shape[1])])
        rates = cast.transpose(0, 2, 1) + weight * right
        rates /= rates.sum(2, keepdims=True)
        prior = (by_class.sum(1) + weight / 2) / (counts.sum() + weight)
        log = np.log(prior)[None] + sum(np.log(rates[j][:, votes[:, j]]).T for j in range(votes.shape[1]))
        chance = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
    return chance, rates


@dataclass
class SpanModel:
    """A logistic model over a candidate's kind and features."""

    kinds: list[float]
    features: list[float]

    def score(self, span: Column) -> Column:
        kind = F.element_at(F.array(*map(F.lit, self.kinds)), F.array_position(F.array(*map(F.lit, KINDS)), span["kind"]).cast("int"))
        bits = [F.when(span["features"].bitwiseAND(1 << i) != 0, w).otherwise(0.0) for i, w in enumerate(self.features)]
        return 1 / (1 + F.exp(-sum(bits, kind)))


def fit_span_model(found: DataFrame, spans: str = "personal") -> SpanModel:
    """Learn from every candidate in ``found``.

    Only counts of votes and features reach the driver: 3**5 patterns of votes by 2**8 of
    features by 8 kinds at the very most, whatever the number of documents.
    """
    rows = (found.select(F.explode(spans).alias("s")).groupBy("s.kind", "s.votes", "s.features").count()).collect()
    if not rows:
        return SpanModel([0.0] * len(KINDS), [0.0] * len(FEATURES))
    votes = np.array([[r.votes // 3**j % 3 for j in range(len(LABELERS))] for r in rows])
    counts = np.array([r["count"] for r in rows], float)
    chance, _ = vote_posteriors(votes, counts)
    x = np.array([[*(r.kind == k for k in KINDS), *(r.features >> i & 1 for i in range(len(FEATURES)))] for r in rows], float)
    w, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(25):  # Newton steps on the expected log-likelihood, with a small ridge
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (share * (p - chance)) + 1e-4 * w
        w -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(w)), slope)
    return SpanModel(w[:len(KINDS)].tolist(), w[len(KINDS):].tolist())


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                       name: str = "personal") -> DataFrame:
    """``docs`` with an array column ``name``: ``kind``, ``start``, ``end``, ``score`` of each span.

    Spans of the ``BASE`` kinds follow their rule and are all there. The others are candidates
    that the classifier scores at ``LEAST_SCORE`` or more. They are in order of kind and
    place; ``end`` is the place after the span. Null and empty texts have none. Rows are judged
    one by one and the columns in ``keep`` (default: all) pass through.
    """
    name = at.free_name(docs, name)
    found = stored(candidate_spans(docs, text, keep, name), "candidates")
    model = fit_span_model(found, name)
    scored = F.transform(name, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                  s["end"].alias("end"), model.score(s).alias("score")))
    return found.withColumn(name, F.filter(scored, lambda s: s["kind"].isin(BASE) | (s["score"] >= LEAST_SCORE)))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(table_path(base_dir, "documents")), keep=["doc_id"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("personal", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE),
                        F.sha2(listed(of(*BASE)), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))
