import random
import re

from prodlytics.llm.licenses import SuffixAutomaton, scan_licenses
from prodlytics.llm.license_texts import NOTICES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"mit": ["mit", "license"], "apache": ["apache", "license"],
           "gpl": ["general", "public", "license"]}


def test_automaton_finds_every_longest_run():
    rng = random.Random(2)
    for _ in range(200):
        texts = [[rng.randrange(3) for _ in range(rng.randint(1, 12))] for _ in range(3)]
        words = [rng.randrange(4) for _ in range(25)]
        runs = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        longest = [max((n for n in range(i + 1) if n == 0 or tuple(words[i - n:i]) in runs))
                   for i in range(len(words) + 1)]
        want = [(i, longest[i]) for i in range(1, len(words) + 1)
                if longest[i] and (i == len(words) or longest[i + 1] <= longest[i])]
        automaton = SuffixAutomaton(texts)
        got = automaton.longest_runs(words, 1)
        assert [(i, n) for i, n, _ in got] == want
        for i, n, state in got:
            for number, end in automaton.ends[state].items():
                assert texts[number][end - n:end] == words[i - n:i]
            assert set(automaton.ends[state]) == {
                k for k, t in enumerate(texts)
                if any(t[a:a + n] == words[i - n:i] for a in range(len(t)))}


def test_phrases_and_notices(spark):
    bsd = next(t for label, t in NOTICES if label == "bsd")
    texts = [None, "", "MIT\nlicense, mit License x General public LICENSE", "mit licenses",
             "pad " * 5000 + "Apache license", "mit", "license", bsd.replace("source", "my", 1),
             " ".join(bsd.split()[:10]), "All rights reserved.", "Über-MIT license"]
    df = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)],
                               "doc_id long, text string, licenses int")
    out = scan_licenses(df)
    assert out.columns == ["doc_id", "text", "licenses", "licenses_"]
    rows = {r.doc_id: r.licenses_ for r in out.collect()}
    for i, text in enumerate(texts):
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in
             re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        at = sorted((k, label) for label, p in PHRASES.items()
                    for k in range(len(w)) if w[k:k + len(p)] == p)
        r = rows[i]
        assert (r.n_words, r.n_base) == (len(w), len(at))
        assert (r.first_word, r.last_word) == ((at[0][0], at[-1][0]) if at else (None, None))
        assert sorted(set(r.base_labels)) == sorted({label for _, label in at})
    assert [s.label for s in rows[7].spans] == ["bsd"] and rows[7].spans[0].cover > 0.8
    assert not rows[8].spans and [s.label for s in rows[9].spans] == ["all-rights-reserved"]
    assert scan_licenses(df.limit(0)).count() == 0


def test_whole_licences_without_a_paragraph(spark):
    whole = [(label, t.split("\n\n")) for label, t in NOTICES if "\n\n" in t]
    rows = []
    for label, parts in whole:
        sizes = [len(WORD.findall(p.lower())) for p in parts]
        for gone in range(len(parts)):
            if sizes[gone] < 0.35 * sum(sizes):  # enough of the licence is left
                text = "\n\n".join(p for i, p in enumerate(parts) if i != gone)
                rows.append((len(rows), f"Some file.\n{text}\nint main()", label))
    out = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label string"))
    assert len(rows) >= 8
    for r in out.collect():
        assert {s.label for s in r.licenses.spans} == {r.label}
