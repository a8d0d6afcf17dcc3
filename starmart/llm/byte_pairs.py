"""Byte-pair encoding of whole texts with a byte-level vocabulary file.

A text is cut into pieces (a word with the space before it, a number, a run of other
signs, white space). Each piece starts as single bytes; the adjacent pair with the lowest
rank is merged, leftmost first, until no pair can be merged. A segment tree over the pair
ranks holds that pair in its root, and a merge changes three leaves, so each step costs the
logarithm of the piece's length.

Pieces are encoded many at a time: one array holds all trees of a size, and each step
merges one pair in each of them. Pieces seen before come from a bounded memo. Cutting,
encoding and decoding work on numpy arrays over a block of texts.

The vocabulary is a ``tokenizers`` JSON file with a byte-level BPE model. The text of an
added token, such as an end-of-text mark, becomes that token.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks between texts, and for an added token inside a text; no code point has these values.
END, ADDED = 0x110000, 0x110001
LETTER, NUMBER, SPACE, OTHER, MARK = 1, 2, 3, 4, 5
#: Pieces in each of the memo's two halves. When the newer half is full it becomes the older
#: one, so pieces that keep coming back are kept.
MEMO_PIECES = 250_000
BLOCK_CHARS = 1_000_000
NO_PAIR = np.iinfo(np.int64).max


@functools.cache
def char_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    table = np.full(0x110000 + 258, OTHER, np.uint8)
    table[0x110000:] = MARK
    every = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    text = "".join(every)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, text):
            table[ord(text[m.start()]) : ord(text[m.end() - 1]) + 1] = kind
    table[0xD800:0xE000] = OTHER
    return table


#: English contractions that form pieces of their own after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Index at which each piece begins.

    Pieces are runs of one class. A run takes in one space before it; other white space
    before it stays apart. A contraction is a piece if its apostrophe begins one.
    """
    kind = char_classes()[points]
    start = np.ones(points.size, bool)
    start[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == MARK)
    space = kind == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & (kind[1:] != MARK))
    start[last] = True
    start[last[points[last] == 0x20] + 1] = False

    quotes = np.flatnonzero((points[:-1] == 0x27) & start[:-1] & (kind[1:] == LETTER))
    padded = np.concatenate((points, [END, END])).astype(np.int64)
    one, two = padded[quotes + 1], padded[quotes + 2]
    length = np.zeros(quotes.size, np.int64)
    for c in CONTRACTIONS:
        fits = one == ord(c[0]) if len(c) == 1 else (one == ord(c[0])) & (two == ord(c[1]))
        length[fits & (length == 0)] = len(c)
    quotes, length = quotes[length > 0], length[length > 0]
    start[quotes + 1] = False
    after = quotes + 1 + length
    start[after[after < points.size]] = True
    return np.flatnonzero(start)


def gather(flat: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The slices ``flat[first : first + size]`` one after the other."""
    end = np.cumsum(size)
    if not end.size or not end[-1]:
        return flat[:0]
    return flat[np.repeat(first - (end - size), size) + np.arange(end[-1])]


class Table:
    """A byte string per token id, for decoding whole arrays of ids."""

    def __init__(self, values: list[bytes]):
        self.flat = np.frombuffer(b"".join(values), np.uint8)
        self.size = np.array([len(v) for v in values], np.int64)
        self.first = np.cumsum(self.size) - self.size

    def join(self, ids: np.ndarray) -> bytes:
        return gather(self.flat, self.first[ids], self.size[ids]).tobytes()


class Vocabulary:
    """Merge ranks, ids and bytes of a vocabulary file's tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # The file writes each byte as a visible character: itself where it has one, else
        # the next free code point from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.size = max([*ids.values(), *added.values()]) + 1
        self.bytes_of = [b""] * self.size
        for token, i in ids.items():
            self.bytes_of[i] = bytes(byte_of[c] for c in token)
        for token, i in added.items():
            self.bytes_of[i] = token.encode()
        self.added = added
        self.byte_ids = np.zeros(256, np.int64)
        for c, b in byte_of.items():
            self.byte_ids[b] = ids[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs = np.append(pairs[order], NO_PAIR)
        self.ranks = np.append(order, -1)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.text = Table(self.bytes_of)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where it can't be merged; symbol -1 stands for none."""
        pair = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], -1)


def merge_pieces(vocabulary: Vocabulary, pieces: list[bytes]) -> list[bytes]:
    """Token ids of each piece as 32-bit integers, by segment trees that advance together."""
    out = [b""] * len(pieces)
    size = np.array([len(p) for p in pieces])
    width = 1 << np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64)
    for w in np.unique(width).tolist():
        chosen = np.flatnonzero(width == w)
        for part in np.array_split(chosen, 1 + chosen.size * w // 1_000_000):
            symbols = _merge_trees(vocabulary, [pieces[i] for i in part], w)
            live = symbols >= 0
            ids, ends = symbols[live].astype("<u4").tobytes(), 4 * np.cumsum(live.sum(axis=1))
            for i, a, b in zip(part.tolist(), [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                out[i] = ids[a:b]
    return out


def _merge_trees(vocabulary: Vocabulary, pieces: list[bytes], width: int) -> np.ndarray:
    """Symbols left in each row after all merges, -1 where a merge took one away.

    Row r's tree lies in ``tree[r]``: the root at 1, the children of k at 2k and 2k + 1, the
    leaves from ``width`` on. A leaf is rank * width + position, so that the least value in
    the root is the leftmost pair of the lowest rank.
    """
    rows = len(pieces)
    raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(rows, width)
    inside = np.arange(width) < np.array([len(p) for p in pieces])[:, None]
    symbol = np.full((rows, width + 1), -1, np.int64)
    symbol[:, :width] = np.where(inside, vocabulary.byte_ids[raw], -1)
    # Neighbours among the symbols left; position ``width`` stands for none on either side.
    after = np.tile(np.minimum(np.arange(1, width + 2), width), (rows, 1))
    before = np.tile(np.concatenate(([width], np.arange(width))), (rows, 1))

    tree = np.full((rows, 2 * width), NO_PAIR, np.int64)
    rank = vocabulary.rank(symbol[:, :width], symbol[:, 1:])
    tree[:, width:] = np.where(rank >= 0, rank * width + np.arange(width), NO_PAIR)
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2

    row = np.flatnonzero(tree[:, 1] != NO_PAIR)
    while row.size:
        best = tree[row, 1]
        at = best % width
        gone = after[row, at]
        symbol[row, at] = vocabulary.merged[best // width]
        symbol[row, gone] = -1
        far, near = after[row, gone], before[row, at]
        after[row, at] = far
        before[row, far] = at
        symbol[:, width] = -1
        _set(tree, row, gone, np.full(row.size, NO_PAIR), width)
        for left, right in ((at, far), (near, at)):
            rank = vocabulary.rank(symbol[row, left], symbol[row, right])
            _set(tree, row, left, np.where(rank >= 0, rank * width + left, NO_PAIR), width)
        row = row[tree[row, 1] != NO_PAIR]
    return symbol[:, :width]


def _set(tree: np.ndarray, row: np.ndarray, leaf: np.ndarray, value: np.ndarray, width: int) -> None:
    """Point update of one leaf per row, and of the nodes above it; no leaf at ``width``."""
    real = leaf < width
    flat, root, node = tree.reshape(-1), row[real] * (2 * width), leaf[real] + width
    value = value[real]
    flat[root + node] = value
    while width > 1:
        value = np.minimum(value, flat[root + (node ^ 1)])
        node = node >> 1
        flat[root + node] = value
        width //= 2


class Encoder:
    """Encodes blocks of texts; ``merge`` turns unseen pieces into ids."""

    def __init__(self, vocabulary: Vocabulary, merge: Callable[[list[bytes]], list[bytes]] | None = None):
        self.vocabulary = vocabulary
        self.merge = merge or functools.partial(merge_pieces, vocabulary)
        self.memo: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.marks = [i.to_bytes(4, "little") for i in vocabulary.added.values()]
        self.powers = np.ones(1, np.uint64)
        self.inverse = np.ones(1, np.uint64)

    def _points(self, text: str) -> bytes:
        """The text as 32-bit code points, added tokens as single marks, and the end mark."""
        parts = [text]
        for j, token in enumerate(self.vocabulary.added):
            mark = (ADDED + j).to_bytes(4, "little")
            parts = [y for x in parts for y in (_between(x, token, mark) if isinstance(x, str) else [x])]
        return b"".join(x if isinstance(x, bytes) else x.encode("utf-32-le") for x in parts) + END.to_bytes(4, "little")

    def _fingerprints(self, points: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit polynomial hash of each piece."""
        if self.powers.size < points.size:
            base = 0x9E3779B97F4A7C15
            for name, factor in (("powers", base), ("inverse", pow(base, -1, 1 << 64))):
                steps = np.full(points.size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((points + np.uint64(1)) * self.powers[: points.size])))
        return (sums[end] - sums[first]) * self.inverse[first]

    def _block(self, texts: list[str], exact: bool) -> list[np.ndarray]:
        raw = b"".join(map(self._points, texts))
        points = np.frombuffer(raw, np.uint32)
        first = piece_starts(points)
        end = np.append(first[1:], points.size)
        if exact:
            keys = np.array([raw[4 * a : 4 * b] for a, b in zip(first.tolist(), end.tolist(), strict=True)], object)
        else:
            keys = self._fingerprints(points.astype(np.uint64), first, end)
        code, unique = pd.factorize(keys)
        sample = np.zeros(len(unique), np.int64)
        sample[code[::-1]] = np.arange(code.size)[::-1]
        pieces = [raw[4 * a : 4 * b] for a, b in zip(first[sample].tolist(), end[sample].tolist(), strict=True)]
        ids = self._lookup(pieces)
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        every = gather(flat, (np.cumsum(size) - size)[code], size[code])
        ends = np.cumsum(size[code])[np.flatnonzero(points[first] == END)]
        return np.split(every, ends[:-1])

    def _lookup(self, pieces: list[bytes]) -> list[bytes]:
        if len(self.memo) > MEMO_PIECES:
            self.memo, self.older = {}, self.memo
        found = [self.memo.get(p) for p in pieces]
        new = []
        for i, x in enumerate(found):
            if x is None:
                if (x := self.older.get(pieces[i])) is None:
                    new.append(i)
                else:
                    found[i] = self.memo[pieces[i]] = x
        plain = []
        for i in new:
            mark = int.from_bytes(pieces[i][:4], "little")
            if mark >= END:
                found[i] = self.marks[mark - ADDED] if mark >= ADDED else b""
            else:
                plain.append(i)
        if plain:
            made = self.merge([pieces[i].decode("utf-32-le").encode() for i in plain])
            for i, x in zip(plain, made, strict=True):
                found[i] = x
                if len(pieces[i]) < 256:
                    self.memo[pieces[i]] = x
        return found

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of each text, checked by decoding them."""
        for block in blocks(texts):
            coded = self._block(block, exact=False)
            # Pieces are told apart by hashes; should two ever clash, the texts don't return.
            if self.vocabulary.text.join(np.concatenate(coded)) != "".join(block).encode():
                coded = self._block(block, exact=True)
            yield from coded


def _between(text: str, token: str, mark: bytes) -> Iterator[str | bytes]:
    first, *rest = text.split(token)
    yield first
    for part in rest:
        yield mark
        yield part


def blocks(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts of about ``BLOCK_CHARS`` characters together, one at least."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def encode_documents(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """The documents' columns as struct ``row`` with the token ids of their texts; null is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() or "" for t in pc.struct_field(batch.column("row"), text))
            for rows, ids in _filled(encoder(path).encode(texts)):
                part = batch.column("row").slice(rows.start, len(rows))
                yield pa.RecordBatch.from_arrays([part, ids], ["row", "ids"])

    packed = docs.select(F.struct(*docs.columns).alias("row"))
    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, ids array<int>")


def _filled(coded: Iterator[np.ndarray], limit: int = 4_000_000) -> Iterator[tuple[range, pa.Array]]:
    """List arrays of about ``limit`` ids, each with the range of rows that it covers."""
    start, held, size = 0, [], 0
    for ids in itertools.chain(coded, [None]):
        if held and (ids is None or size + len(ids) > limit):
            ends = np.cumsum([0, *map(len, held)])
            yield range(start, start + len(held)), pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.concatenate(held), pa.int32())
            )
            start, held, size = start + len(held), [], 0
        if ids is not None:
            held.append(ids)
            size += len(ids)


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder per vocabulary file and Python worker, so that its memo lasts."""
    return Encoder(Vocabulary(path))
