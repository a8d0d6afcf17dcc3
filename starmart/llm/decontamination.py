"""Finding benchmark passages in training documents.

A benchmark item is cut into windows of ten consecutive words (an item of fewer words is
one window). A document word inside any occurrence of a window is hit.

A window of ``n`` words that occurs in a document always covers a whole block of
``(n + 1) // 2`` words when the document is cut into such blocks. So the scan compares only
these blocks, a fifth as many as there are windows, with a set of the benchmark's word
runs of that length. Documents with a common block are then searched word by word for
whole windows, compared as text.

Only built-in DataFrame functions are used. The benchmark's runs are broadcast while they
number at most ``BROADCAST_ROWS``; a larger benchmark is joined by a shuffle.

Null texts have no words and are never hit. Rows that repeat a key and its text get the
same result each; rows that share only the key are told apart by their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
BROADCAST_ROWS = 1_000_000

#: Word characters: ASCII letters and digits and everything beyond ASCII.
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words(text: Column) -> Column:
    """The text's words with A-Z in lower case; other letters stay as they are."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, GAP + "+"), "")


def _runs(of: str, n: Column | int) -> Column:
    """(position, text) of every run of ``n`` consecutive words in an array column."""
    n = F.lit(n) if isinstance(n, int) else n
    starts = F.when(F.size(of) >= n, F.sequence(F.lit(0), F.size(of) - n))
    return F.transform(
        starts, lambda i: F.struct(i.alias("at"), F.array_join(F.slice(of, i + 1, n), " ").alias("run"))
    )


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, n, run): the distinct windows of each item; items without words have none."""
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w"))
        .where(F.size("w") > 0)
        .withColumn("n", F.least(F.size("w"), F.lit(WINDOW)))
        .select("item_id", "n", F.explode(_runs("w", F.col("n"))).alias("x"))
        .select("item_id", "n", F.col("x.run").alias("run"))
        .distinct()
    )


def find_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark window.

    Takes ``doc_id`` and ``text``; returns doc_id, text_hash (xxhash64 of the text), hits
    (sorted positions of the hit words, from 0) and items (sorted ids of the items found).
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    windows = benchmark_windows(benchmark).checkpoint()
    sizes = {r["n"]: r["count"] for r in windows.groupBy("n").count().collect()}
    n_windows = sum(sizes.values())

    blocks, found = {(n + 1) // 2 for n in sizes}, None
    for b in sorted(blocks):
        runs = (
            windows.where((F.col("n") + 1).cast("int").isin(2 * b, 2 * b + 1))
            .select(F.explode(_runs_of_window(b)).alias("run"))
            .select(F.xxhash64(F.lower("run")).alias("block"))
            .distinct()
        )
        pattern = f"{LETTER}++(?:{GAP}++{LETTER}++){{{b - 1}}}"
        cut = (
            docs.select("doc_id", "text_hash", F.explode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("b"))
            .select("doc_id", "text_hash", F.xxhash64(F.lower(F.regexp_replace("b", GAP + "+", " "))).alias("block"))
            .join(_small(runs, n_windows * WINDOW), "block", "left_semi")
            .select("doc_id", "text_hash")
        )
        found = cut if found is None else found.union(cut)
    if found is None:
        found = docs.select("doc_id", "text_hash").where("false")
    suspects = found.distinct().checkpoint()

    texts = docs.join(
        _small(suspects, suspects.count()),
        docs.doc_id.eqNullSafe(suspects.doc_id) & (docs.text_hash == suspects.text_hash),
        "left_semi",
    ).dropDuplicates(["doc_id", "text_hash"])
    lengths = sorted(sizes) or [WINDOW]
    spans = (
        texts.select("doc_id", "text_hash", words(F.col("text")).alias("w"))
        .select("doc_id", "text_hash", F.explode(F.array(*map(F.lit, lengths))).alias("n"), "w")
        .select("doc_id", "text_hash", "n", F.explode(_runs("w", F.col("n"))).alias("x"))
        .select("doc_id", "text_hash", "n", "x.at", "x.run")
    )
    matches = spans.join(_small(windows.select("n", "run").distinct(), n_windows), ["n", "run"], "left_semi")
    matches = matches.checkpoint()
    hits = matches.groupBy("doc_id", "text_hash").agg(
        F.sort_array(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        F.collect_set(F.struct("at", "n")), lambda x: F.sequence(x["at"], x["at"] + x["n"] - 1)
                    )
                )
            )
        ).alias("hits")
    )
    items = (
        matches.select("doc_id", "text_hash", "n", "run")
        .distinct()
        .join(_small(windows, n_windows), ["n", "run"])
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    left, right = hits.alias("l"), items.alias("r")
    return left.join(
        right,
        F.col("l.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("l.text_hash") == F.col("r.text_hash")),
        "left",
    ).select("l.doc_id", "l.text_hash", "hits", F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _runs_of_window(b: int) -> Column:
    w = F.split("run", " ")
    return F.transform(F.sequence(F.lit(0), F.size(w) - b), lambda i: F.array_join(F.slice(w, i + 1, b), " "))


def with_hits(docs: DataFrame, benchmark: DataFrame, row: list[Column | str] | None = None) -> DataFrame:
    """Every document as a struct ``row`` with its ``hits`` and ``items``, empty if clean.

    ``row`` lists what to keep of a document, by default all its columns.
    """
    found = find_hits(docs, benchmark)
    rows = docs.select(
        F.struct(*(row or docs.columns)).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("h")
    )
    return rows.join(
        found, F.col("id").eqNullSafe(found.doc_id) & (F.col("h") == found.text_hash), "left"
    ).select(
        "row",
        F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def remove_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a hit word, with their own columns."""
    return with_hits(docs, benchmark).where(F.size("hits") == 0).select("row.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with hit words and the gaps before them cut out of the texts."""
    piece = F.regexp_extract_all("row.text", F.lit(f"{GAP}*+{LETTER}++"), F.lit(0))
    tail = F.regexp_extract("row.text", f"{GAP}*$", 0)
    kept = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), "hits")
    return (
        with_hits(docs, benchmark)
        .withColumn("pieces", F.when(F.size("hits") > 0, piece))
        .withColumn(
            "clean",
            F.when(F.size("hits") == 0, F.col("row.text")).otherwise(
                F.concat(F.array_join(F.transform(kept, lambda i: F.get("pieces", i)), ""), tail)
            ),
        )
        .select(*[F.col("clean").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
    )


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(LETTER + "+")), F.lit(0)).cast("long")
