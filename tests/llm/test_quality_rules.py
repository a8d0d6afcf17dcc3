"""Text measures against plain Python, and the weak-supervision estimate."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import jobs, quality_rules
from tests.llm.corpus import SCHEMA, odd_rows, prose


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_python(spark, tmp_path):
    rows = odd_rows()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.document_quality(spark, str(tmp_path)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    want = Counter()
    for doc_id, text, *_ in rows:
        m = measures(text)
        want[(doc_id, *m, m[0] < 50 or 100 * m[4] > 50 * m[0])] += 1
    assert Counter((r["doc_id"], *[r[n] for n in names], r["base_failed"]) for r in got) == want
    assert not any(r["kept"] for r in got if r["base_failed"])


def test_verdict_weighs_rules(spark):
    """Made-up texts: prose, prose with symbols on every word, prose in capitals."""
    rows = [(i, prose(i)) for i in range(60)]
    rows += [(100 + i, " ".join(w + "$$$" for w in prose(i).split())) for i in range(10)]
    rows += [(200 + i, prose(i).upper()) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r[0] for r in quality_rules.judge(quality_rules.measure(docs)).where("kept").select("row.doc_id").collect()}
    assert kept == set(range(60))


OTHER_LANGUAGES = {
    "Polish": "Rano poszliśmy na targ, żeby kupić chleb i świeże jabłka, ale nie było już nic do wyboru. "
    "Sprzedawca powiedział, że jest to zwykła sprawa w sobotę, bo ludzie wstają wcześnie. Dlatego wróciliśmy "
    "do domu przez park i usiedliśmy na ławce, gdzie dzieci karmiły kaczki oraz gołębie. Potem zaczął padać "
    "deszcz, więc schowaliśmy się pod dachem starej szkoły.",
    "Russian": "Утром мы пошли на рынок, чтобы купить хлеб и свежие яблоки, но там уже ничего не было. "
    "Продавец сказал, что это обычное дело в субботу, потому что люди встают рано. Поэтому мы вернулись домой "
    "через парк и сели на скамейку, где дети кормили уток и голубей. Потом начался дождь, и мы спрятались "
    "под крышей старой школы, как и многие другие люди из нашего района.",
    "Greek": "Το πρωί πήγαμε στην αγορά για να αγοράσουμε ψωμί και φρέσκα μήλα, αλλά δεν είχε μείνει τίποτα. "
    "Ο πωλητής είπε ότι αυτό είναι συνηθισμένο το Σάββατο, επειδή ο κόσμος ξυπνά νωρίς. Έτσι γυρίσαμε στο "
    "σπίτι μέσα από το πάρκο και καθίσαμε σε ένα παγκάκι, όπου τα παιδιά τάιζαν τις πάπιες. Μετά άρχισε να "
    "βρέχει και κρυφτήκαμε κάτω από τη στέγη του παλιού σχολείου.",
}


def test_prose_of_other_languages_stays(spark):
    """Made-up stories among English prose and word lists without any function word."""
    rows = [(i, prose(i)) for i in range(60)]
    rows += [(100 + i, " ".join(f"{w}{i}X$ " for w in prose(i).upper().split())) for i in range(20)]
    rows += [(200 + i, text) for i, text in enumerate(OTHER_LANGUAGES.values())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = quality_rules.judge(quality_rules.measure(docs)).select("row.doc_id", "kept").collect()
    kept = {r["doc_id"] for r in judged if r["kept"]}
    assert kept == {*range(60), 200, 201, 202}


def test_estimate_finds_the_unreliable_rule():
    """Two rules agree with each other; the third votes at random."""
    n = len(quality_rules.RULES)
    patterns = []
    for good in (1, -1):
        for noise in (1, -1):
            vote = [0] * n
            vote[0], vote[1], vote[2] = good, good, noise
            patterns.append((tuple(vote), 300 if good > 0 else 100))
    _, weights = quality_rules.estimate(patterns)
    for vote in (1, -1):
        assert vote * weights[0][vote] > 2 and vote * weights[1][vote] > 2
        assert abs(weights[2][vote]) < 0.5


@pytest.mark.parametrize("rows", [[], [(1, None, 5, "x")]])
def test_empty_tables_and_clashing_columns(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long, row string")
    judged = quality_rules.judge(quality_rules.measure(docs))
    assert judged.select("row.*").columns == docs.columns
    assert [r["kept"] for r in judged.select(F.col("kept")).collect()] == [False] * len(rows)
