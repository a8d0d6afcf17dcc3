"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint has one bit for each of 64 positions: set if more than half of its
shingle hashes have it set. Texts whose fingerprints differ in at most ``MAX_BITS`` bits
are linked, and linked texts form groups.

Links are found with a pigeonring filter. The 64 bits lie in a ring of five segments. If
two fingerprints differ in at most four bits, some segment starts a chain in which every
prefix of ``l`` segments differs in at most ``4 * l / 5`` bits: none in the first segment,
at most one in the first two. So the two agree on one of 64 keys: a whole segment plus the
next one with one bit masked out. Only fingerprints that share such a key are compared.

Large groups of near copies share their keys, so comparing all pairs would grow with the
square of the group. Instead each key's fingerprints are first compared with a few hubs
drawn from them, which joins most of a group with one comparison per member. Only keys whose
members are still in different groups are then compared in full, and only across groups.

Equal fingerprints are one node. Null and empty texts have the fingerprint zero and are
linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE = 4
MAX_BITS = 4
SEED = 42
HUBS = 2

#: First bit and width of the ring's segments.
SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash over the text's word shingles, repeats included.

    A-Z are lower-cased; words are separated by ASCII white space. A text of fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)),
        np.uint64,
        n,
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > n).tolist())


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """The documents' columns as struct ``row`` with ``bits``, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.struct_field(batch.column("row"), text)
            bits = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(bits.view(np.int64))], ["row", "bits"])

    packed = docs.select(F.struct(*docs.columns).alias("row"))
    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, bits long")


def ring_keys() -> list[str]:
    """SQL for the 64 keys: a segment, and the next one with one of its bits masked out.

    Keys are hashed to one long. A collision only adds a comparison.
    """
    keys = []
    for i, (first, width) in enumerate(SEGMENTS):
        second, next_width = SEGMENTS[(i + 1) % len(SEGMENTS)]
        for bit in range(next_width):
            mask = ((1 << width) - 1) << first | ((1 << next_width) - 1 & ~(1 << bit)) << second
            mask = mask - (1 << 64) if mask >> 63 else mask
            keys.append(f"xxhash64({len(keys)}, bits & {mask}L)")
    return keys


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); all nodes of a component share a root.

    Every round each node points to its smallest neighbour or itself, and the edges move to
    the nodes pointed at, until none is left. The number of nodes with edges at least halves
    per round, so a component of a million nodes takes at most twenty.
    """
    edges = edges.where("a <> b").select("a", "b")
    labels = None
    while True:
        both = edges.union(edges.select("b", "a")).distinct()
        parents = both.groupBy("a").agg(F.min("b").alias("low"))
        parents = parents.select(F.col("a").alias("node"), F.least("a", "low").alias("up")).checkpoint()
        if labels is None:
            labels = parents.select("node", F.col("up").alias("root"))
        else:
            labels = (
                labels.join(parents.withColumnRenamed("node", "root"), "root", "left")
                .select("node", F.coalesce("up", "root").alias("root"))
                .checkpoint()
            )
        moved = edges.join(parents.select(F.col("node").alias("a"), F.col("up").alias("x")), "a").join(
            parents.select(F.col("node").alias("b"), F.col("up").alias("y")), "b"
        )
        edges = (
            moved.where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
            .checkpoint()
        )
        if edges.isEmpty():
            return labels


def link(nodes: DataFrame) -> DataFrame:
    """(bits, root) for the distinct fingerprints in ``nodes`` that have a link at all."""
    keys = nodes.select("bits", F.explode(F.array(*map(F.expr, ring_keys()))).alias("key"))
    hubs = [F.min_by("bits", F.xxhash64("bits", "key", F.lit(i))).alias(f"hub{i}") for i in range(HUBS)]
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), *hubs).where("n > 1")
    members = keys.join(shared, "key").select("key", "bits", "n", F.array(*[f"hub{i}" for i in range(HUBS)]).alias("hubs"))
    members = members.checkpoint()
    close = F.filter("hubs", lambda h: (h != F.col("bits")) & (F.bit_count(h.bitwiseXOR(F.col("bits"))) <= MAX_BITS))
    near = members.select(F.col("bits").alias("a"), F.explode(close).alias("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    near = near.distinct().checkpoint()
    groups = components(near)

    # What the hubs left open: keys with three or more members in at least two groups.
    labelled = (
        members.where("n > 2")
        .select("key", "bits")
        .join(groups.withColumnRenamed("node", "bits"), "bits", "left")
        .select("key", "bits", F.coalesce("root", "bits").alias("root"))
    )
    open_keys = labelled.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo <> hi")
    rest = labelled.join(open_keys.select("key"), "key", "left_semi").checkpoint()
    one, two = rest.alias("one"), rest.alias("two")
    across = (
        one.join(two, F.expr("one.key = two.key and one.root < two.root"))
        .where(F.expr(f"bit_count(one.bits ^ two.bits) <= {MAX_BITS}"))
        .select(F.col("one.root").alias("a"), F.col("two.root").alias("b"))
        .distinct()
        .checkpoint()
    )
    if across.isEmpty():
        return groups.withColumnRenamed("node", "bits")
    merged = components(across)
    known = groups.select("node", "root").union(
        merged.join(groups, "node", "left_anti").select("node", F.col("node").alias("root"))
    )
    return known.join(merged.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left").select(
        F.col("node").alias("bits"), F.coalesce("top", "root").alias("root")
    )


def groups(marked: DataFrame, key: str = "doc_id") -> DataFrame:
    """(bits, first): for every fingerprint in ``marked``, the smallest key in its group.

    ``marked`` has ``bits`` and ``key``, and is read more than once.
    """
    nodes = marked.groupBy("bits").agg(F.min(key).alias("own")).checkpoint()
    linked = nodes.join(link(nodes.select("bits")), "bits", "left").select(
        "bits", "own", F.coalesce("root", "bits").alias("root")
    )
    first = linked.groupBy("root").agg(F.min("own").alias("first"))
    return linked.join(first, "root").select("bits", "first")
