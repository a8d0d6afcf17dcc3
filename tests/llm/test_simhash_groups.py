"""Fingerprints and groups against plain Python."""

from __future__ import annotations

import random

import pytest
import xxhash

from starmart.llm import jobs, simhash_groups
from tests.llm.corpus import SCHEMA, odd_rows


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits: dict[int, int]) -> dict[int, int]:
    """Smallest reachable key for every key, over all pairs."""
    root = {k: k for k in bits}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    keys = sorted(bits)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if (bits[a] ^ bits[b]).bit_count() <= 4:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in keys}


def test_documents(spark, tmp_path):
    rows = odd_rows()[:-2]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    bits = {doc_id: plain_fingerprint(text) for doc_id, text, *_ in rows}
    want = {(k, f"{bits[k]:016x}", first) for k, first in plain_groups(bits).items()}
    assert {tuple(r) for r in jobs.document_near_copies(spark, str(tmp_path)).collect()} == want


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_of_near_fingerprints(spark, seed):
    """Clusters whose members differ in up to eight bits, chains, and strangers."""
    r = random.Random(seed)
    bits = [0, (1 << 64) - 1]
    for _ in range(6):
        centre = r.getrandbits(64)
        bits += [centre ^ sum({1 << r.randrange(64) for _ in range(r.randint(0, 5))}) for _ in range(60)]
    for _ in range(5):
        step = r.getrandbits(64)
        for _ in range(12):
            step ^= sum({1 << r.randrange(64) for _ in range(r.randint(3, 5))})
            bits.append(step)
    bits += [r.getrandbits(64) for _ in range(100)]
    keyed = dict(enumerate(bits))
    signed = [(k, b - (1 << 64) if b >> 63 else b) for k, b in keyed.items()]
    marked = spark.createDataFrame(signed, "doc_id long, bits long")
    got = {r["doc_id"]: r["first"] for r in marked.join(simhash_groups.groups(marked), "bits").collect()}
    assert got == plain_groups(keyed)


def test_empty_table(spark):
    marked = spark.createDataFrame([], "doc_id long, bits long")
    assert simhash_groups.groups(marked).count() == 0
