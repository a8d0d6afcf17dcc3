"""Notices, wrapped full texts and rules that use up what they match."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.llm import jobs, license_scan
from tests.llm.corpus import SCHEMA, odd_rows, prose

S = license_scan.SENTENCES
MIT = "\n\n".join([S["mit-grant"], S["mit-notice"], f"{S['mit-warranty']}  {S['mit-liability']}"])


def wrapped(text: str, width: int = 60, sign: str = "# ") -> str:
    """The text broken into comment lines at white space, paragraphs apart."""
    out = []
    for paragraph in text.split("\n\n"):
        line = ""
        for word in paragraph.split():
            if len(line) + len(word) > width:
                out.append(line)
                line = ""
            line += f"{word} "
        out += [line, ""]
    return "\n".join(sign.strip() + " " + x if x else "" for x in out)


CASES = [
    (f"{prose(1)}\nReleased under the MIT License.", ["MIT"]),
    ("a | table | row\nLicensed under the Apache License, Version 2.0.\nMore text.", ["Apache-2.0"]),
    (f"Copyright (c) 2001 A. Nobody\n\n{MIT}", ["MIT"]),
    (wrapped(f"{S['apache-header']}\n\n{S['apache-unless']}\n\n{S['apache-see']}"), ["Apache-2.0"]),
    ("\n\n".join([S["bsd-grant"], "1. " + S["bsd-source"], "2. " + S["bsd-binary"]]), ["BSD-2-Clause"]),
    ("\n\n".join([S["bsd-grant"], "* " + S["bsd-source"], "* " + S["bsd-binary"], "* " + S["bsd-names"]]), ["BSD-3-Clause"]),
    (f"{S['mpl2']} {S['cc-by-nc']} {S['cc-by-nc']}", ["MPL-2.0", "CC-BY-NC-4.0"]),
    ("The licence to print money is not a licence.", []),
    ("# Licensed under the MIT License.\nimport os", ["MIT"]),
    ("# Licensed under the MIT License\nimport os\n", ["MIT"]),
    ("/* Released under the MIT License */\r\n42;", ["MIT"]),
    (wrapped(f"{S['mpl2'].removesuffix('.')}") + "def run():\n    pass", ["MPL-2.0"]),
    (wrapped(S["apache-header"], 48) + "x = 1", ["Apache-2.0"]),
    ("Not licensed under the MIT License\nLicensed under the MIT License of old\n", []),
]


def test_licenses(spark):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in license_scan.find_licenses(docs).select("row.doc_id", "licenses").collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


def test_every_sentence_has_a_stem(spark):
    rows = [(k, s.removesuffix(" *")) for k, s in S.items()]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found = {r[0]: r[1] for r in license_scan.find_licenses(docs).select("row.doc_id", "sentences").collect()}
    assert found == {k: [k] for k in S}


def test_odd_tables(spark, tmp_path):
    spark.createDataFrame(odd_rows(), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.document_licenses(spark, str(tmp_path)).where(F.size("licenses") == 0).count() == len(odd_rows())
