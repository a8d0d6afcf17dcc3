"""Runnable jobs over the tables ``documents``, ``pages`` and ``benchmark`` in one folder.

Each takes a session and the folder, and returns one row per document or page.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    byte_pairs,
    decontamination,
    hard_negatives,
    language_id,
    license_scan,
    main_text,
    quality_rules,
    repeated_passages,
    sharding,
    simhash_groups,
    token_alignment,
    token_files,
    url_filter,
)
from starmart.session import scratch_path, shared_dir

VOCABULARY = "byte_bpe_50k.json"
#: The vocabulary that the first one is aligned with.
PIECES = "piece_bpe_32k.model"
#: Ends each document in token files.
END_ID = 2
SHARDS = 40

ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    shared_dir(spark)  # checkpoints need the cluster's folder
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures, the base rule's failure and the weak-supervision verdict per document."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    measured = quality_rules.measure(docs).select(F.struct("row.doc_id").alias("row"), "measures")
    judged = quality_rules.judge(measured.checkpoint())
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("row.doc_id", *[f"measures.{n}" for n in names], "base_failed", "kept", "quality")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter is held out from fitting."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(~language_id.held_out(F.col("doc_id"))))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select(
        "row.doc_id", language_id.held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score", "spans"
    )


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the decoded text."""
    path = vocabulary_path()
    docs = table(spark, source_dir, "documents").select(F.struct("doc_id", "text").alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs.encoder(path)
        decimals = byte_pairs.Table([b",%d" % i for i in range(encoder.vocabulary.size)])
        for batch in batches:
            out = []
            for ids in encoder.encode(t.as_py() or "" for t in pc.struct_field(batch.column("row"), "text")):
                listed, decoded = decimals.join(ids)[1:], encoder.vocabulary.text.join(ids)
                out.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            n, listed, decoded = zip(*out, strict=True) if out else ((), (), ())
            columns = [pc.struct_field(batch.column("row"), "doc_id"), pa.array(n, pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    marked = simhash_groups.with_fingerprints(docs).select("row.doc_id", "bits").checkpoint()
    groups = simhash_groups.groups(marked)
    return marked.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id")
    )


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they come from."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    kept = ["doc_id", decontamination.word_count(F.col("text")).alias("n_words")]
    counted = decontamination.with_hits(docs, table(spark, source_dir, "benchmark"), kept)
    return counted.select(
        "row.doc_id",
        "row.n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that each document states, and the licence sentences found in it."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return license_scan.find_licenses(docs).select("row.doc_id", "licenses", "sentences")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard of each document by its id, its place there, and its shard if one were added."""
    docs = table(spark, source_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    sharded = docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), SHARDS).alias("shard"),
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
    slotted = sharding.number_slots(sharded.checkpoint(), ["doc_id", "text_crc32", "size"])
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the documents' token files, reads them back and describes each document's ids."""
    path = scratch_path(spark, "token-files")
    token_files.write(table(spark, source_dir, "documents"), path, vocabulary_path(), END_ID)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blobs = [b.as_buffer() for b in batch.column("ids")]
            n = pa.array([b.size // 4 for b in blobs], pa.int64())
            crc = pa.array([zlib.crc32(b) for b in blobs], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), n, crc], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return token_files.read(spark, path).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of each page."""
    found = main_text.extract(table(spark, source_dir, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the language models."""
    pages = table(spark, source_dir, "pages").select("page_id", "url")
    judged = url_filter.judge(pages, ALLOWED_URLS, BLOCKED_URLS)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "score")


def vector_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, by whole-number inner products.

    One vector in seven gets the next label, so that near neighbours of another label exist.
    """
    vectors = table(spark, source_dir, "embeddings").where(hard_negatives.whole("embedding"))
    label = F.col("label").cast("long")
    rows = vectors.select(
        F.col("vec_id").alias("id"),
        F.when(F.col("vec_id") % 7 == 0, (label + 1) % 10).otherwise(label).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"),
    )
    return hard_negatives.mine(rows, F.col("id") % 50 == 0)


def document_token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document and over the corpus."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    linked = token_alignment.link_tokens(
        docs, vocabulary_path(), vocabulary_path(PIECES), digest=lambda x: hashlib.sha256(x).hexdigest()
    )
    slim = linked.withColumn("row", F.struct("row.doc_id"))
    return token_alignment.with_counts(slim).select(
        "row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of each document once passages found elsewhere are removed."""
    found = repeated_passages.remove_repeats(table(spark, source_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return found.select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
