"""Token alignment against a plain walk over each text's bytes."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import jobs, token_alignment
from tests.llm.corpus import SCHEMA, odd_rows


def plain_groups(sizes_a: list[int], sizes_b: list[int]) -> list[tuple[list[int], list[int]]]:
    """Token positions between the bytes where both sequences end a token."""
    groups, i, j = [], 0, 0
    while i < len(sizes_a):
        a, b = [i], [j]
        x, y = sizes_a[i], sizes_b[j]
        while x != y:
            if x < y:
                a.append(a[-1] + 1)
                x += sizes_a[a[-1]]
            else:
                b.append(b[-1] + 1)
                y += sizes_b[b[-1]]
        groups.append((a, b))
        i, j = a[-1] + 1, b[-1] + 1
    return groups


@given(st.lists(st.tuples(st.booleans(), st.booleans()), max_size=60))
def test_links(cuts):
    """Any two ways of cutting the same bytes."""
    ends = [[i + 1 for i, c in enumerate(cuts) if c[side] or i == len(cuts) - 1] for side in (0, 1)]
    a, b = (np.diff([0, *e]).astype(np.int64) for e in ends)
    found = token_alignment.align(a, b)
    groups = plain_groups(a.tolist(), b.tolist())
    assert found.group_a.tolist() == [g for g, (x, _) in enumerate(groups) for _ in x]
    assert found.group_b.tolist() == [g for g, (_, y) in enumerate(groups) for _ in y]
    want = [(i, j) for x, y in groups for i in x for j in y]
    assert list(zip(found.left.tolist(), found.right.tolist(), strict=True)) == want


def test_documents(spark, tmp_path):
    rows = [*odd_rows()[:-2], (90, "a ▁ sign that one tokenizer changes", None, None, None), (91, " two  spaces ", None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    both = token_alignment.Tokenizers(jobs.vocabulary_path(), jobs.vocabulary_path(jobs.PIECES))

    library = Tokenizer.from_file(jobs.vocabulary_path())
    library.encode_special_tokens = True
    docs, counts = {}, Counter()
    for doc_id, text, *_ in rows:
        raw = b" " + (text or "").encode()
        a = library.encode(raw.decode(), add_special_tokens=False).ids if text else []
        b = both.b.encode(text) if text else []
        cut = [[table.join(np.array([i])) for i in ids] for table, ids in ((both.bytes_a, a), (both.bytes_b, b))]
        if b"".join(cut[0]) != raw or b"".join(cut[1]) != raw:
            a, b, cut = [], [], [[], []]
        groups = [([a[i] for i in x], [b[j] for j in y]) for x, y in plain_groups(*[[len(t) for t in c] for c in cut])]
        docs[doc_id] = (len(a), len(b), groups)
        counts.update({(i, j) for x, y in groups for i in x for j in y})
    top = defaultdict(int)
    for (i, _), n in counts.items():
        top[i] = max(top[i], n)

    want = set()
    for doc_id, (n_a, n_b, groups) in docs.items():
        links = [(i, j) for x, y in groups for i in x for j in y]
        spelt = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(spelt.encode()).hexdigest() if groups else ""
        best = sum(counts[link] == top[link[0]] for link in links)
        want.add((doc_id, n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), digest))
    assert {tuple(r) for r in jobs.document_token_alignment(spark, str(tmp_path)).collect()} == want
    assert docs[90][0] == 0 and docs[91][0] > 0


def test_groups_clashing_columns_and_shuffled_counts(spark, monkeypatch):
    """Large tables of counts are shuffled instead of sent to every executor."""
    paths = jobs.vocabulary_path(), jobs.vocabulary_path(jobs.PIECES)
    frame = spark.createDataFrame(odd_rows(), SCHEMA).selectExpr("*", "1 as pairs", "2 as place", "3 as n_a")
    one = token_alignment.with_counts(token_alignment.link_tokens(frame, *paths)).collect()
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 0)
    two = token_alignment.with_counts(token_alignment.link_tokens(frame, *paths)).collect()
    assert len(one) == len(odd_rows()) and Counter(one) == Counter(two)
    assert one[0]["row"]["pairs"] == 1
    assert any(r["groups"].count("|") == r["n_groups"] > 1 for r in one)
    assert token_alignment.with_counts(token_alignment.link_tokens(frame.limit(0), *paths)).count() == 0
