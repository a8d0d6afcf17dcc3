"""Removing passages that occur more than once in a corpus.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts anywhere else, in
another text or in the same one. Texts are taken as UTF-8 bytes, and strings are judged on the
input, not on what is left.

No task sees the whole corpus, so strings that may be equal first have to meet:

* the anchor of a string is the smallest hash among its parts of ``GRAMS[0]`` bytes. Equal strings have
  equal anchors, and neighbouring strings mostly share theirs, so a text falls into pieces of a
  few hundred bytes, each under one anchor. Anchors that occur once are done with;
* equal pieces are counted, not gathered: a piece with a copy is repeated as a whole. One piece
  of each kind stands for all in what follows;
* pieces that share an anchor but differ, as at the edges of a shared passage, go to one task,
  many anchors at a time. The interval tree of their suffix array gives the maximal repeats
  with all their places;
* an anchor with very many different pieces, such as the edge of a passage that a third of all
  texts hold, is not gathered. Its pieces are treated like texts themselves, with longer parts
  for the anchors. That cuts them finer and sets aside what lies outside the passage, until
  the parts are as long as the strings and equal strings only have to be counted.

Null and empty texts, and texts shorter than ``LENGTH``, keep all they have. Repeated rows are
copies of each other. An empty table yields an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.byte_pairs import gather
from starmart.llm.suffix_intervals import Hashes, maximal_repeats
from starmart.session import StoredCopy

LENGTH = 400
#: Bytes in the parts that anchors are taken from, for all texts and then for frequent anchors.
GRAMS = (64, 300, 370, LENGTH)
#: Bytes handled at a time.
BLOCK = 1_000_000
#: Strings in one piece at most; text that repeats a short pattern has few anchors.
PIECE = 512
#: Different pieces of an anchor that are compared in one task.
GATHERED = 1_000

MARKS = "anchor long, digest binary, place long, at long, size long, twice boolean"
SPANS = "anchor long, digest binary, first long, last long"


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    n = values.size - width + 1
    if n <= 0 or width == 1:
        return values[: max(n, 0)]
    rows = np.append(values, np.full(-values.size % width, np.iinfo(values.dtype).max)).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def cut(text: np.ndarray, sizes: np.ndarray, hashes: Hashes) -> tuple[np.ndarray, ...]:
    """Pieces of a buffer of texts, none shorter than a string: (anchor, start, strings in the piece, whether its anchor recurs in it)."""
    width = LENGTH - hashes.gram + 1
    values = hashes(text)
    low = lowest(values, width)
    first, n = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
    inside = np.zeros(low.size + 1, np.int8)
    inside[first] += 1
    np.subtract.at(inside, first + n, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    new = np.ones(low.size, bool)
    new[1:] = low[1:] != low[:-1]
    new[first] = True
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, low.size))
    # A piece can be followed by strings that would reach into the next text.
    size = np.minimum(size, (first + n)[np.searchsorted(first, start, "right") - 1] - start)
    start, size = start[inside[start]], size[inside[start]]
    parts = -(-size // PIECE)
    at = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, size = np.repeat(start, parts) + at * PIECE, np.minimum(np.repeat(size, parts) - at * PIECE, PIECE)
    anchor = low[start]

    # Parts that are the anchor of some string, to find pieces that hold theirs twice.
    top = np.iinfo(np.uint64).max
    padded = np.concatenate((np.zeros(width - 1, np.uint64), low, np.zeros(width - 1, np.uint64)))
    chosen = np.flatnonzero(top - lowest(top - padded, width) == values)
    a, b = np.searchsorted(chosen, start), np.searchsorted(chosen, start + size + width - 1)
    held = gather(values[chosen], a, b - a) == np.repeat(anchor, b - a)
    twice = np.bincount(np.repeat(np.arange(start.size), b - a)[held], minlength=start.size) > 1
    return anchor, start, size, twice


def marked(texts: DataFrame, gram: int) -> DataFrame:
    """The pieces of all texts (place long, bytes binary)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes(gram)
        for place, offset, sizes, text in _buffers(batches):
            anchor, start, size, twice = cut(text, sizes, hashes)
            owner = np.searchsorted(np.cumsum(sizes), start, "right")
            view = text.data
            digests = [
                xxhash.xxh3_128_digest(view[a:b])
                for a, b in zip(start.tolist(), (start + size + LENGTH - 1).tolist(), strict=True)
            ]
            at = start - (np.cumsum(sizes) - sizes)[owner] + offset[owner]
            columns = [anchor.view(np.int64), pa.array(digests, pa.binary()), place[owner], at, size, twice]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                [f.split()[0] for f in MARKS.split(", ")],
            )

    return texts.select("place", "bytes").mapInArrow(run, MARKS)


def _buffers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts joined to buffers of about ``BLOCK`` bytes; longer ones are dealt out overlapping."""
    held, size = [], 0
    for batch in batches:
        for place, text in zip(batch.column("place").to_pylist(), batch.column("bytes"), strict=True):
            raw = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
            for at in range(0, max(raw.size - LENGTH + 1, 0), BLOCK):
                part = raw[at : at + BLOCK + LENGTH - 1]
                held.append((place, at, part))
                size += part.size
                if size >= BLOCK:
                    yield _joined(held)
                    held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[tuple[int, int, np.ndarray]]) -> tuple[np.ndarray, ...]:
    place, at, parts = zip(*held, strict=True)
    return np.array(place), np.array(at), np.array([p.size for p in parts]), np.concatenate(parts)


def merged(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that overlap or touch, joined to one; the result is in order."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.ones(first.size, bool)
    new[1:] = first[1:] > last[:-1]
    return first[new], last[np.append(new[1:], True)[: new.size]]


def repeats_among(pieces: DataFrame) -> DataFrame:
    """Repeated spans of pieces (anchor, digest, bytes) that share an anchor with others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes(LENGTH)
        for part in _anchor_groups(batches):
            blobs = [np.frombuffer(b.as_buffer(), np.uint8) for b in part["bytes"]]
            size = np.array([b.size for b in blobs])
            end = np.cumsum(size)
            # One byte apart, so that spans of neighbouring pieces never touch.
            begin = end - size
            reach = np.zeros(end[-1], np.int64)
            found = maximal_repeats(np.concatenate(blobs), np.repeat(end, size), hashes)
            for length, places in sorted(found, key=lambda x: x[0]):
                reach[places] = length
            at = np.flatnonzero(reach)
            owner = np.searchsorted(end, at, "right")
            first, last = merged(at + owner, at + owner + reach[at])
            owner = np.searchsorted(end + np.arange(size.size), first, "right")
            shift = begin[owner] + owner
            yield pa.RecordBatch.from_arrays(
                [part["anchor"].take(pa.array(owner)), part["digest"].take(pa.array(owner)), pa.array(first - shift), pa.array(last - shift)],
                ["anchor", "digest", "first", "last"],
            )

    ordered = pieces.select("anchor", "digest", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(run, SPANS)


def _anchor_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
    """Whole groups of equal anchors, as many at a time as fill a buffer."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        anchor = batch.column("anchor").to_numpy()
        groups = np.flatnonzero(np.diff(anchor)) + 1
        lengths = np.concatenate(([0], np.cumsum([len(b.as_buffer()) for b in batch.column("bytes")])))
        at = 0
        if held and anchor.size and held[-1].column("anchor")[-1].as_py() != anchor[0]:
            groups = np.append(0, groups)
        for cut_at in groups.tolist():
            if size + lengths[cut_at] - lengths[at] >= BLOCK:
                yield _columns([*held, batch.slice(at, cut_at - at)])
                held, size, at = [], 0, cut_at
        held.append(batch.slice(at))
        size += lengths[-1] - lengths[at]
    if any(b.num_rows for b in held):
        yield _columns(held)


def _columns(batches: list[pa.RecordBatch]) -> dict[str, pa.Array]:
    table = pa.Table.from_batches([b for b in batches if b.num_rows]).combine_chunks()
    return {name: table[name].chunk(0) for name in table.column_names}


def repeated_spans(texts: DataFrame, grams: tuple[int, ...] = GRAMS) -> DataFrame:
    """(place, spans) of the texts (place long, bytes binary) that hold repeated strings.

    ``texts`` is read more than once and must give every text the same place each time.
    """
    marks = StoredCopy(marked(texts, grams[0]), "pieces").rows
    again = marks.groupBy("anchor").agg(F.count("*").alias("n"), F.max("twice").alias("twice"))
    shared = marks.join(again.where("n > 1 or twice").select("anchor"), "anchor", "left_semi")
    shared = StoredCopy(shared, "shared-pieces").rows

    # One row per kind of piece. The three columns of its example come from the same row.
    example = [F.first(c).alias(c) for c in ("place", "at", "size")]
    kinds = shared.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.max("twice").alias("twice"), *example)
    kinds = StoredCopy(kinds, "kinds-of-pieces").rows
    whole = kinds.where("n > 1").select("anchor", "digest", F.lit(0).cast("long").alias("first"), (F.col("size") + LENGTH - 1).alias("last"))

    variety = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("twice").alias("recurs"), F.min("n").alias("least"))
    open_ = kinds.join(variety.where("least = 1 and (kinds > 1 or recurs)"), "anchor")
    asked = open_.groupBy("place").agg(F.collect_list(F.struct("anchor", "digest", "at", "size", "kinds")).alias("asked"))
    parts = F.transform(
        "asked",
        lambda a: F.struct(a.anchor, a.digest, a.kinds, F.substring("bytes", (a.at + 1).cast("int"), (a.size + LENGTH - 1).cast("int")).alias("bytes")),
    )
    pieces = StoredCopy(texts.join(asked, "place").select(F.inline(parts)).toDF("anchor", "digest", "kinds", "bytes"), "compared-pieces").rows

    few = F.col("kinds") <= GATHERED
    spans = whole.union(repeats_among(pieces.where(few if len(grams) > 1 else F.lit(True))))
    if len(grams) > 1 and not pieces.where(~few).isEmpty():
        spans = spans.union(repeats_in_frequent(pieces.where(~few), grams[1:]))
    spans = StoredCopy(spans, "repeated-spans").rows
    found = shared.join(spans, ["anchor", "digest"])
    return found.groupBy("place").agg(
        F.collect_list(F.struct((F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("last")).alias("last"))).alias("spans")
    )


def repeats_in_frequent(pieces: DataFrame, grams: tuple[int, ...]) -> DataFrame:
    """Repeated spans of pieces whose anchors have too many kinds of them for one task."""
    kept = StoredCopy(pieces.withColumn("place", F.monotonically_increasing_id()), "frequent-pieces").rows
    found = repeated_spans(kept.select("place", "bytes"), grams).join(kept.select("place", "anchor", "digest"), "place")
    return found.select("anchor", "digest", F.inline("spans"))


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents' columns as struct ``row`` with ``kept``, the bytes that stay, and ``removed``,
    the spans (first, last) that go. A span may begin or end inside a character."""
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("place"))
    stored = StoredCopy(packed, "texts").rows
    as_bytes = F.coalesce(F.col(f"row.{text}"), F.lit("")).cast("binary").alias("bytes")
    spans = repeated_spans(stored.select("place", as_bytes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for raw, found in zip(batch.column("bytes"), batch.column("spans"), strict=True):
                raw = raw.as_py()
                values = found.values if found.is_valid else None
                if values is None:
                    kept.append(raw)
                    removed.append([])
                    continue
                first, last = merged(*(values.field(c).to_numpy() for c in ("first", "last")))
                edges = zip([0, *last.tolist()], [*first.tolist(), len(raw)], strict=True)
                kept.append(b"".join(raw[a:b] for a, b in edges))
                removed.append([{"first": a, "last": b} for a, b in zip(first.tolist(), last.tolist(), strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, REMOVED)], ["row", "kept", "removed"]
            )

    schema = f"row {packed.schema['row'].dataType.simpleString()}, kept binary, removed array<struct<first: long, last: long>>"
    joined = stored.join(spans, "place", "left").select("row", as_bytes, "spans")
    return joined.mapInArrow(run, schema)


REMOVED = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
