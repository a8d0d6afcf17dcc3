"""Rules, the language models against plain Python, and odd URLs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm import url_filter

RULES = ["org/", "example.org/es/", "example.org/en/1", "com/fr/", "com/de/"]

CASES = [
    (None, ("", "", None)),
    ("no scheme/path", ("", "", None)),
    ("http://A.Example.ORG/en/17?x#y", ("a.example.org", "/en/17", "example.org/en/1")),
    ("https://example.org/es/", ("example.org", "/es/", "example.org/es/")),
    ("https://example.org/ES/", ("example.org", "/ES/", "org/")),
    ("https://myexample.org/es/1", ("myexample.org", "/es/1", "org/")),
    ("https://org", ("org", "", None)),
    ("x://b.com/fr/a://c.org/", ("b.com", "/fr/a://c.org/", "com/fr/")),
    ("x://b.com?/fr/", ("b.com", "", None)),
]


def test_rules(spark):
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(CASES)], "page_id long, url string")
    judged = url_filter.judge(pages, ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"])
    got = {r["row"]["page_id"]: (r["host"], r["path"], r["rule"]) for r in judged.collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


def test_ratios_match_plain_python(spark):
    sides = [("aabab", 3, 0), ("abcab", 1, 2), ("zzzzb", 0, 4), ("aabac", 0, 0), ("qqqqq", 0, 0)]
    runs = spark.createDataFrame(sides, "run string, allowed long, blocked long")
    counts, kinds = [Counter(), Counter()], [defaultdict(set), defaultdict(set)]
    for run, *n in sides:
        for k in range(5):
            tail = run[-k - 1 :]
            for side in (0, 1):
                counts[side][tail] += n[side]
                if n[side]:
                    kinds[side][tail[:-1]].add(tail)

    def probability(run, side):
        p = 1 / url_filter.ALPHABET
        for k in range(5):
            tail = run[-k - 1 :]
            total = sum(n for t, n in counts[side].items() if t[:-1] == tail[:-1])
            t = max(1, len(kinds[side][tail[:-1]]))
            p = (counts[side][tail] + t * p) / (total + t)
        return p

    for r in url_filter.run_scores(runs).collect():
        assert r["ratio"] == pytest.approx(math.log(probability(r["run"], 0) / probability(r["run"], 1)))


def test_models_judge_urls_without_a_rule(spark):
    """Made-up hosts: the blocked ones sell, the allowed ones teach."""
    rows = [f"http://school{i % 17}.org/course/{i}" for i in range(200)]
    rows += [f"http://casino{i % 17}.com/de/win/{i}" for i in range(200)]
    rows += ["http://casino5.net/win/9", "http://school3.net/course/9"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    judged = url_filter.judge(pages, ["org/"], ["com/de/"]).where("rule is null")
    assert {r["host"]: r["verdict"] for r in judged.collect()} == {"casino5.net": "block", "school3.net": "allow"}


def test_models_read_the_whole_url(spark):
    """Made-up URLs that differ only in their query, and some without a scheme."""
    rows = [f"http://a{i % 17}.org/index.php?page=course/{i}" for i in range(200)]
    rows += [f"http://a{i % 17}.com/de/index.php?page=casino/{i}" for i in range(200)]
    want = {
        "http://b.net/index.php?page=course/7": "allow",
        "http://b.net/index.php?page=casino/7": "block",
        "b.net/index.php?page=course/7": "allow",
        "b.net/index.php?page=casino/7": "block",
    }
    pages = spark.createDataFrame(list(enumerate([*rows, *want])), "page_id long, url string")
    judged = url_filter.judge(pages, ["org/"], ["com/de/"]).where("rule is null").collect()
    assert {r["row"]["url"]: r["verdict"] for r in judged} == want


def test_case_of_the_host_does_not_matter(spark):
    urls = [(None,), ("HTTP://A.Net/B?C#D",), ("A.Net/B",), ("http://A.NET?B",), ("",)]
    texts = spark.createDataFrame(urls, "url string").select(url_filter.whole_text(F.col("url")))
    assert [r[0] for r in texts.collect()] == ["", "http://a.net/B?C#D", "A.Net/B", "http://a.net?B", ""]


def test_no_rules_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c", "x")], "page_id long, url string, rule string")
    assert [r["verdict"] for r in url_filter.judge(pages, [], []).collect()] == ["allow"]
    assert url_filter.judge(pages.where("false"), ["org/"], []).count() == 0
