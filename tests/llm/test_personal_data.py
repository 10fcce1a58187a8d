import random
import re

import numpy as np

from prodlytics.llm.personal_data import BASE, find_personal_data, rule_spans, vote_posteriors

# The rules as plain patterns, tried from left to right.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) <= 255
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return out


def test_rules_match_plain_patterns():
    rng = random.Random(9)
    parts = ["a", "b.c", "@", ".", "-", " ", "1", "25", "256", "007", "+", "(", ")", "_", "é", "\n", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (555) 010-9999", "x@y.z", "10.0.0.1", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert rule_spans(text) == plain_spans(text), text


def test_very_long_runs():
    nothing = ["a" * 300_000, "1" * 300_000 + "x", "1 " * 150_000 + "x", "a@" * 150_000, "+1 " * 100_000]
    assert [rule_spans(text) for text in nothing] == [[]] * 5
    assert len(rule_spans("1." * 150_000)) == 37_500


def test_labelers_and_classifier(spark):
    # Made-up personal data between made-up prose.
    rng = random.Random(4)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    personal = [lambda: f"my card {number(16)} was", lambda: f'token = "{rng.randbytes(20).hex()}" and',
                lambda: f"mail jo{number(2)}@mail.example.com or", lambda: f"call +1 (555) {number(3)}-{number(4)} now",
                lambda: f"account {number(14)} is", lambda: f"write to jo [at] example [dot] com or"]
    plain = [lambda: f"on 2024-0{rng.randint(1, 9)}-1{rng.randint(0, 9)} the", lambda: f"the total {number(8)} EUR is",
             lambda: f"population {number(7)} in", lambda: f"sold {number(7)}, {number(7)}, {number(8)} of", lambda: "no numbers"]
    rows = [(i, f"é some words {rng.choice(personal if i % 2 else plain)()} more words", 1) for i in range(600)]
    rows += [(600, None, 1), (601, "", 1), (602, "word " * 50_000 + "x@y.zz", 1)]
    out = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, personal int"))
    assert out.columns == ["doc_id", "text", "personal", "personal_"]
    found = {r.doc_id: r for r in out.collect()}
    right = [bool(found[i].personal_) == bool(i % 2) for i in range(600)]
    assert np.mean(right) > 0.98
    for r in found.values():
        assert [(s.kind, s.start, s.end) for s in r.personal_ if s.kind in BASE] == plain_spans(r.text or "")
    assert not found[600].personal_ and not found[601].personal_ and len(found[602].personal_) == 1
    assert find_personal_data(out.select("doc_id", "text").limit(0)).collect() == []


def test_reliabilities_are_recovered():
    rng = np.random.default_rng(1)
    truth = rng.random(50_000) < 0.4
    right = [0.95, 0.8, 0.7, 0.6]
    votes = np.column_stack([np.where(rng.random(len(truth)) < 0.2, 1, np.where(rng.random(len(truth)) < r, 2 * truth, 2 - 2 * truth))
                             for r in right])
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance, rates = vote_posteriors(patterns, counts.astype(float))
    assert np.mean((chance[which.ravel()] > 0.5) == truth) > 0.9
    assert list(np.argsort(-rates[:, 1, 2])) == [0, 1, 2, 3]
