"""The whole pipeline on made-up documents, each removed by one stage."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import PASSAGE, SCHEMA, odd_rows, prose


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    rows = [(i, prose(i), "en", "s", None) for i in range(40)]
    rows += [
        (100, prose(7), "en", "s", None),
        (101, "12345 " * 80, None, "s", None),
        (102, "$$$ buy### now*** " * 40, "en", "s", None),
        (103, f"{prose(50)} {PASSAGE}", "en", "s", None),
    ]
    write(spark, tmp_path, rows)
    got = {r["doc_id"]: r["ids"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == set(range(40))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert all(library.encode(prose(i)).ids == ids for i, ids in got.items())


def test_texts_of_several_languages_stay(spark, tmp_path):
    passages = {
        "en": "The old man walked through the garden and thought about the things that he had seen there. ",
        "de": "Der alte Mann ging durch den Garten und dachte über die Dinge nach, die er dort gesehen hatte. ",
        "fr": "Le vieil homme marchait dans le jardin et pensait aux choses qu'il avait vues là-bas. ",
    }
    rows = [(i, text * 3, lang, "s", None) for i, (lang, text) in enumerate(passages.items())]
    rows += [(3, "".join(text * 3 for text in passages.values()), None, "s", None), (4, "12345 " * 80, None, "s", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3]


def test_odd_and_empty_tables(spark, tmp_path):
    write(spark, tmp_path / "odd", odd_rows())
    write(spark, tmp_path / "none", [])
    assert corpus_pipeline.run(spark, f"{tmp_path}/odd").count() > 0
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_stages_keep_the_columns(spark, tmp_path):
    write(spark, tmp_path, odd_rows())
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").selectExpr("*", "1 as row", "2 as bits", "3 as hits")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).schema.fieldNames() == docs.columns
