"""Cleaning a corpus of documents for training, in five stages.

Documents without a recognisable language go first, then those of poor quality. Of each
group of near copies one document stays. Documents with benchmark passages go, and the rest
is encoded to token ids.

Each stage takes the documents its predecessor kept and returns those that stay, with the
same columns; the last returns ``doc_id`` and ``ids``. ``run`` writes every stage's result
to shared storage and reads it again, so a lost executor repeats only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import byte_pairs, decontamination, jobs, language_id, quality_rules, simhash_groups
from starmart.session import scratch_path


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the languages that the labelled documents teach, however many of them a text mixes."""
    model = language_id.fit(docs)
    found = language_id.identify(docs, model)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    measured = _stored(quality_rules.measure(docs), "quality")
    return quality_rules.judge(measured).where("kept").select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    marked = simhash_groups.with_fingerprints(docs).withColumn("at", F.monotonically_increasing_id())
    marked = _stored(marked, "fingerprints")
    keys = marked.select("bits", F.struct("row.doc_id", "at").alias("key"))
    first = simhash_groups.groups(keys, "key").select(F.col("first.at").alias("at")).distinct()
    return marked.join(first, "at", "left_semi").select("row.*")


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontamination.remove_documents(docs, jobs.table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_pairs.encode_documents(docs.select("doc_id", "text"), jobs.vocabulary_path()).select("row.doc_id", "ids")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_near_copies),
    ("decontamination", no_benchmark_passages),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
