"""Alignment of two tokenizers over the same texts.

Each tokenizer cuts a text's bytes into tokens. Which tokens belong together follows from
products of sparse incidence matrices, held as compressed rows:

* tokens by bytes: the product of A's matrix with B's transposed has an entry for every
  pair of tokens that overlap, and its value is the number of bytes they share;
* a row of that product that shares no column with the next one ends a group: there both
  tokenizers end a token at the same byte;
* tokens by groups: the product of these matrices links all tokens of a shared group.

Links are then counted over the corpus: in how many documents a pair of ids is linked. The
counts tell which id of B is the usual partner of an id of A.

The first tokenizer is a byte-level ``tokenizers`` file and reads the text with a space
before it, the second a ``sentencepiece`` model, which adds that space itself. Special tokens
inside a text are plain text. Texts that are null or empty, or that one of the tokenizers
does not give back byte for byte, have no tokens. Repeated rows are rows of their own, and an
empty table yields an empty result.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.llm.byte_pairs import Table, blocks, gather
from starmart.llm.token_files import library_encoder
from starmart.session import StoredCopy

#: Ids of B lie below this, so that a pair of ids fits one number.
B_IDS = 1 << 24
#: A word with the spaces before it.
WORD = re.compile(" +[^ ]*")
#: Words whose ids are remembered.
MEMO_WORDS = 500_000
#: Largest table of pair counts that is sent to every executor; larger ones are shuffled.
BROADCAST_PAIRS = 1_000_000


class Rows(NamedTuple):
    """A sparse matrix: row i has the columns ``column[start[i]:start[i + 1]]``, in order."""

    start: np.ndarray
    column: np.ndarray
    value: np.ndarray
    width: int

    def transposed(self) -> Rows:
        row = np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))
        order = np.argsort(self.column, kind="stable")
        return Rows(starts(self.column, self.width), row[order], self.value[order], len(self.start) - 1)

    def times(self, other: Rows) -> Rows:
        """Gustavson's product: each entry brings in a row of ``other``, and equal columns add up."""
        size = np.diff(other.start)[self.column]
        row = np.repeat(np.repeat(np.arange(len(self.start) - 1), np.diff(self.start)), size)
        column = gather(other.column, other.start[self.column], size)
        value = np.repeat(self.value, size) * gather(other.value, other.start[self.column], size)
        key = row * other.width + column
        if (key[1:] < key[:-1]).any():
            order = np.argsort(key, kind="stable")
            key, value = key[order], value[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        row, column = np.divmod(key[first], other.width)
        value = np.add.reduceat(value, first) if first.size else value[:0]
        return Rows(starts(row, len(self.start) - 1), column, value, other.width)


def starts(index: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` rows starts if ``index`` names the row of every entry."""
    return np.concatenate(([0], np.cumsum(np.bincount(index, minlength=n))))


def incidence(size: np.ndarray) -> Rows:
    """Tokens by bytes, for tokens of the given sizes that lie one after the other."""
    start = np.concatenate(([0], np.cumsum(size)))
    return Rows(start, np.arange(start[-1]), np.ones(start[-1], np.int64), int(start[-1]))


def membership(group: np.ndarray, groups: int) -> Rows:
    """Tokens by groups, for tokens that each lie in one group."""
    return Rows(np.arange(len(group) + 1), group, np.ones(len(group), np.int64), groups)


class Alignment(NamedTuple):
    """Groups of A's and of B's tokens, and the links between them by token position."""

    group_a: np.ndarray
    group_b: np.ndarray
    left: np.ndarray
    right: np.ndarray


def align(size_a: np.ndarray, size_b: np.ndarray) -> Alignment:
    """Aligns two token sequences of the same bytes, given the tokens' sizes."""
    overlap = incidence(size_a).times(incidence(size_b).transposed())
    first, last = overlap.column[overlap.start[:-1]], overlap.column[overlap.start[1:] - 1]
    group_a = np.cumsum(np.concatenate(([False], first[1:] != last[:-1])))[: len(size_a)]
    group_b = np.zeros(len(size_b), np.int64)
    group_b[overlap.column] = np.repeat(group_a, np.diff(overlap.start))
    groups = int(group_a[-1]) + 1 if len(group_a) else 0
    links = membership(group_a, groups).times(membership(group_b, groups).transposed())
    return Alignment(group_a, group_b, np.repeat(np.arange(len(size_a)), np.diff(links.start)), links.column)


class Tokenizers:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, path_a: str, path_b: str):
        self.a = library_encoder(path_a, added=False)
        self.b = SentencePieceProcessor(model_file=path_b)
        self.memo: dict[str, bytes] = {}
        self.bytes_a = self.a.vocabulary.text
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has tokens that reach from one word into the next")
        self.bytes_b = Table(
            [
                bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in enumerate(pieces)
            ]
        )
        decimals = [b"%d" % i for i in range(max(self.bytes_a.size.size, self.bytes_b.size.size))]
        #: Each id followed by a comma, a bar or a semicolon.
        self.decimals = Table([d + end for end in (b",", b"|", b";") for d in decimals])

    def words(self, texts: list[str]) -> list[np.ndarray]:
        """B's ids. No token of B reaches across the start of a space, so words are encoded once."""
        words = [WORD.findall(" " + t) for t in texts]
        code, unique = pd.factorize(np.array([w for part in words for w in part], object))
        if len(self.memo) > MEMO_WORDS:
            self.memo = {}
        new = [w for w in unique if w not in self.memo]
        # The model adds the first space itself, but not to an empty text.
        for word, ids in zip(new, self.b.encode([w[1:] for w in new], num_threads=1), strict=True):
            ids = ids or [self.b.piece_to_id("▁")]
            self.memo[word] = struct.pack(f"<{len(ids)}I", *ids)
        found = [self.memo[w] for w in unique]
        size = np.array([len(x) // 4 for x in found], np.int64)
        ids = gather(np.frombuffer(b"".join(found), "<u4"), (np.cumsum(size) - size)[code], size[code])
        ends = np.concatenate(([0], np.cumsum(size[code])))[np.cumsum([len(w) for w in words])]
        return np.split(ids.astype(np.int64), ends[:-1])

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both for each text; none where one of them changes the text."""
        a = [x.astype(np.int64) for x in self.a.encode(" " + t for t in texts)]
        b = self.words(texts)
        none = np.zeros(0, np.int64)
        for i, text in enumerate(texts):
            raw = b" " + text.encode()
            if not text or self.bytes_a.join(a[i]) != raw or self.bytes_b.join(b[i]) != raw:
                a[i] = b[i] = none
        return a, b

    def groups_text(self, a: np.ndarray, b: np.ndarray, found: Alignment) -> np.ndarray:
        """Entries of ``decimals`` that spell all groups."""
        n = self.decimals.size.size // 3
        last_a = np.append(found.group_a[1:] != found.group_a[:-1], True)[: len(a)]
        last_b = np.append(found.group_b[1:] != found.group_b[:-1], True)[: len(b)]
        place_a = np.arange(len(a)) + starts(found.group_b, 0)[found.group_a]
        place_b = np.arange(len(b)) + starts(found.group_a, 0)[found.group_b + 1]
        entries = np.zeros(len(a) + len(b), np.int64)
        entries[place_a] = a + n * last_a
        entries[place_b] = b + 2 * n * last_b
        return entries


@functools.cache
def tokenizers(path_a: str, path_b: str) -> Tokenizers:
    return Tokenizers(path_a, path_b)


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def link_tokens(docs: DataFrame, path_a: str, path_b: str, text: str = "text", digest=None) -> DataFrame:
    """The documents' columns as struct ``row`` with the alignment of each text.

    ``groups`` lists the ids of each group, like ``1,2|7;3|8,9``; ``digest`` may shorten it.
    ``pairs`` holds the different linked pairs of ids, as ``a * B_IDS + b``, and ``times`` how
    often each is linked.
    """
    names = [f.split()[0] for f in ALIGNED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(path_a, path_b)
        for batch in batches:
            at = 0
            for block in blocks(t.as_py() or "" for t in pc.struct_field(batch.column("row"), text)):
                columns = aligned_block(both, block, digest)
                part = batch.column("row").slice(at, len(block))
                yield pa.RecordBatch.from_arrays([part, *columns], ["row", *names])
                at += len(block)

    packed = docs.select(F.struct(*docs.columns).alias("row"))
    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, {ALIGNED}")


def aligned_block(both: Tokenizers, texts: list[str], digest=None) -> list[pa.Array]:
    """The columns of ``ALIGNED`` for a block of texts, aligned as one long text."""
    a, b = both.encode(texts)
    n_a, n_b = np.array([len(x) for x in a], np.int64), np.array([len(x) for x in b], np.int64)
    ids_a, ids_b = np.concatenate(a), np.concatenate(b)
    found = align(both.bytes_a.size[ids_a], both.bytes_b.size[ids_b])
    doc_a = np.repeat(np.arange(len(texts)), n_a)

    # Texts end where both tokenizers end, so no group or link crosses from one to the next.
    opens = np.flatnonzero(np.diff(found.group_a, prepend=-1))
    n_groups = np.bincount(doc_a[opens], minlength=len(texts))
    doc = doc_a[found.left]
    n_links = np.bincount(doc, minlength=len(texts))

    entries = both.groups_text(ids_a, ids_b, found)
    listed = [both.decimals.join(x)[:-1] for x in np.split(entries, np.cumsum(n_a + n_b)[:-1])]
    shown = [(digest(x) if digest else x.decode()) if x else "" for x in listed]

    pair = ids_a[found.left] * B_IDS + ids_b[found.right]
    order = np.lexsort((pair, doc))
    new = np.flatnonzero((np.diff(doc[order], prepend=-1) != 0) | (np.diff(pair[order], prepend=-1) != 0))
    times = np.diff(np.append(new, order.size))
    cuts = pa.array(np.append(0, np.cumsum(np.bincount(doc[order[new]], minlength=len(texts)))), pa.int32())
    return [
        pa.array(n_a),
        pa.array(n_b),
        pa.array(n_groups),
        pa.array(n_links),
        pa.array(shown, pa.string()),
        pa.ListArray.from_arrays(cuts, pa.array(pair[order[new]])),
        pa.ListArray.from_arrays(cuts, pa.array(times, pa.int32())),
    ]


def pair_counts(linked: DataFrame) -> DataFrame:
    """(pair, n_docs, best) over the corpus; ``best`` marks the highest counts of an id of A."""
    counts = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    stored = StoredCopy(counts, "pair-counts").rows.withColumn("a", F.shiftright("pair", 24))
    top = stored.groupBy("a").agg(F.max("n_docs").alias("top"))
    return stored.join(top, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("top")).alias("best"))


def with_counts(linked: DataFrame) -> DataFrame:
    """Adds to the result of ``link_tokens``: ``n_best``, its links to an id's most usual
    partners, and ``count_sum``, the sum of all its links' counts."""
    stored = StoredCopy(linked.withColumn("place", F.monotonically_increasing_id()), "alignments").rows
    counts = StoredCopy(pair_counts(stored), "pair-partners").rows
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    each = stored.select("place", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    each = each.select("place", F.col("link.pairs").alias("pair"), "link.times")
    summed = each.join(counts, "pair").groupBy("place").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    )
    return stored.drop("pairs", "times").join(summed, "place", "left").drop("place").fillna(0, ["n_best", "count_sum"])
