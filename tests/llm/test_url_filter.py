import math
import random
import re

from pyspark.sql import functions as F

from prodlytics.llm import url_filter
from prodlytics.llm.url_filter import RULES, judge_urls, path_templates


def expected(url):
    """Host, path and the longest fitting rule, read off the address step by step."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [h + p for h, p, _ in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, key=len, default=None)


URLS = [None, "", "no address", "http://", "https://WWW.Example.COM/en/1?x=/es/", "http://a.example.com/en/2",
        "http://example.com/En/", "http://x.net/es/1#/fr/", "http://x.net", "http://com", "http://x.com?y", "a://b://c/d",
        "http://xcom/", "http://É.NET/fr/é\n2", "http://x.org/" + "a/" * 3000, "http://net/es/"]


def test_rules(spark):
    df = spark.createDataFrame([(i, u, None, 0) for i, u in enumerate([*URLS, *URLS])],
                               "page_id long, url string, good int, judged int")
    out = judge_urls(df)
    assert out.columns == ["page_id", "url", "good", "judged", "judged_"] and out.count() == 2 * len(URLS)
    verdict = {h + p: v for h, p, v in RULES}
    for r in out.collect():
        host, path, rule = expected(r.url)
        assert (r.judged_.host, r.judged_.path, r.judged_.rule) == (host, path, rule), r.url
        assert r.judged_.verdict == verdict.get(rule, "allow")
    assert judge_urls(df.limit(0)).count() == 0


def test_bad_branches_are_rejected(spark):
    rows = [(f"http://x.org/{part}/{i}", int(part != "ads") if i % 2 else None)
            for part in ("en", "de", "ads") for i in range(60)]
    out = judge_urls(spark.createDataFrame(rows, "url string, good int")).collect()
    assert {(r.url.split("/")[3], r.judged.template, r.judged.verdict) for r in out} >= {("ads", "/ads/*", "block")}
    assert all(r.judged.verdict == ("block" if "/ads/" in r.url else "allow") for r in out)


def test_one_bad_section_of_many_is_rejected(spark):
    rows = [(f"http://x.org/part{part}/{i}", int(part != 7) if i % 2 else None)
            for part in range(50) for i in range(60)]
    out = judge_urls(spark.createDataFrame(rows, "url string, good int")).collect()
    assert {r.url.split("/")[3] for r in out if r.judged.verdict == "block"} == {"part7"}
    assert all(r.judged.verdict == ("block" if "/part7/" in r.url else "allow") for r in out)


def test_like_branches_that_differ_from_their_node_are_one(spark):
    bad = ("ads", "promo")
    rows = [(f"http://x.org/{part}/{i}", int(part not in bad)) for part in ("en", "de", "fr", *bad) for i in range(8)]
    out = judge_urls(spark.createDataFrame(rows, "url string, good int")).collect()
    assert {r.judged.template for r in out if r.url.split("/")[3] in bad} == {"/ads|/*"}
    assert all((r.judged.verdict == "block") == (r.url.split("/")[3] in bad) for r in out)


def templates(pages):
    """Template of every page of one host, node by node: (parts, good) in, strings out."""
    out = [""] * len(pages)

    def grow(members, level, template):
        members = [i for i in members if len(pages[i][0]) > level]
        known = {}
        for i in members:
            parts, good = pages[i]
            if good is not None:
                n, fine = known.get(parts[level], (0, 0))
                known[parts[level]] = n + 1, fine + good
        total, fine = (sum(x) for x in zip(*known.values())) if known else (0, 0)
        share = (fine + 1) / (total + 2)
        own = {s: (n, g) for s, (n, g) in known.items() if n >= url_filter.LEAST_LABELLED
               and abs(g - n * share) > url_filter.DIFFERENT * math.sqrt(n * share * (1 - share))}
        classes = {}
        for s, (n, g) in own.items():
            classes.setdefault(g * url_filter.PURITY_CLASSES // n, []).append(s)
        groups, last = [], None
        for c in sorted(classes):
            n, g = (sum(x) for x in zip(*(own[s] for s in classes[c])))
            if last:
                both = (g + last[1] + 1) / (n + last[0] + 2)
                like = abs(g / n - last[1] / last[0]) <= url_filter.DIFFERENT * math.sqrt(
                    both * (1 - both) * (1 / n + 1 / last[0]))
            if last and like:
                groups[-1] += classes[c]
            else:
                groups.append(classes[c])
            last = n, g
        name = {s: min(group) + "|" * (len(group) > 1) for group in groups for s in group}
        below = {}
        for i in members:
            out[i] = f"{template}/{name.get(pages[i][0][level], '*')}"
            below.setdefault(out[i], []).append(i)
        for t, group in below.items():
            grow(group, level + 1, t)

    grow(range(len(pages)), 0, "")
    return out


def test_tree_equals_a_plain_one(spark):
    rng = random.Random(3)
    quality = {s: rng.choice([0.05, 0.1, 0.5, 0.9, 0.95]) for s in "abcdefghij"}
    want, rows = [], []
    for host in ("x", "y"):
        pages = []
        for i in range(1500):
            parts = [rng.choice("abcdefghij") for _ in range(rng.choice([0, 1, 2, 3]))] + [str(i)] * rng.choice([0, 1])
            good = int(rng.random() < (min(quality.get(p, 1) for p in parts) if parts else 0.5))
            pages.append((parts, good if rng.random() < 0.6 else None))
        want += [(host, "/".join(p), t) for (p, _), t in zip(pages, templates(pages))]
        rows += [(host, "/".join(p), good) for p, good in pages]
    got = path_templates(spark.createDataFrame(rows, "host string, path string, good int"))
    assert sorted(map(tuple, got.select("host", "path", "template").collect())) == sorted(want)
    assert any("|" in t for _, _, t in want) and got.where(F.col("template").contains("|/")).count() > 0
