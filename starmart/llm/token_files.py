"""Compact files of token ids.

Ids are replaced by their frequency rank over the whole corpus, so common tokens are small
numbers. A number takes one to four bytes. The lengths lie apart from the data, four of two
bits in a control byte; a table of all 256 control bytes gives the lengths back, and numpy
decodes a whole block at once.

A file is a Parquet file whose rows are blocks of documents: their keys and token counts,
control bytes and data. Documents lie in ascending order of their keys, across files too.
The folder ``ranks`` beside the blocks holds the ids by rank.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.byte_pairs import Encoder, Vocabulary
from starmart.session import StoredCopy

BLOCK_IDS = 1_000_000
#: Texts that a task holds as ids at a time.
TEXTS = 1_000
BROADCAST_ROWS = 1_000_000

#: Lengths of the four numbers that each control byte describes.
LENGTHS = np.array([[(control >> 2 * i & 3) + 1 for i in range(4)] for control in range(256)], np.int64)

BLOCK = "part int, block int, doc_ids array<long>, counts array<long>, control binary, data binary"


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data of an array of unsigned 32-bit numbers."""
    values = values.astype("<u4")
    length = 1 + (values >= 1 << 8) + (values >= 1 << 16) + (values >= 1 << 24)
    used = np.arange(4) < length[:, None]
    data = values.view(np.uint8).reshape(-1, 4)[used]
    codes = np.zeros(-(-values.size // 4) * 4, np.uint8)
    codes[: values.size] = length - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` was given."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < length[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


@functools.cache
def library_encoder(path: str, added: bool = True) -> Encoder:
    """Encodes with the tokenizers library, asked once per distinct piece of text.

    Without ``added``, the text of an added token is plain text.
    """
    tokenizer = Tokenizer.from_file(path)
    vocabulary = Vocabulary(path)
    if not added:
        vocabulary.added = {}
    # The library's model reads each byte as the character that stands for it in the vocabulary.
    shown = {b: tokenizer.id_to_token(int(i)) for b, i in enumerate(vocabulary.byte_ids)}

    def merge(pieces: list[bytes]) -> list[bytes]:
        ids = ([t.id for t in tokenizer.model.tokenize(p.decode("latin-1").translate(shown))] for p in pieces)
        return [struct.pack(f"<{len(x)}I", *x) for x in ids]

    return Encoder(vocabulary, merge)


def tokenize(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """(doc_id, n, ids): each text's ids with ``end_id`` after them, compressed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
            texts = (t.as_py() or "" for t in batch.column("text"))
            coded = [np.append(ids, end_id).astype("<u4") for ids in library_encoder(path).encode(texts)]
            blobs = [pa.compress(_planes(x), codec="zstd", asbytes=True) for x in coded]
            columns = [batch.column("doc_id"), pa.array(map(len, coded), pa.int64()), pa.array(blobs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, ids binary")


def _planes(ids: np.ndarray) -> bytes:
    """First bytes of all ids, then all second bytes and so on, which compress better."""
    return np.ascontiguousarray(ids.view(np.uint8).reshape(-1, 4).T).tobytes()


def _ids(blob: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(blob, 4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").reshape(-1)


def rank_ids(tokens: DataFrame) -> list[int]:
    """All ids in use, the most frequent first. The result is at most the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for n, blob in zip(batch.column("n").to_pylist(), batch.column("ids"), strict=True):
                part = np.bincount(_ids(blob.as_py(), n), minlength=total.size)
                part[: total.size] += total
                total = part
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = tokens.select("n", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return [r["id"] for r in counts.orderBy(F.desc("n"), "id").collect()]


def write(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Writes the token files of ``docs`` (doc_id, text) to the new folder ``path``."""
    spark = docs.sparkSession
    held = StoredCopy(tokenize(docs, vocabulary, end_id), "tokens")
    tokens = held.rows
    by_rank = rank_ids(tokens)
    ranks = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    shared = spark.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        for keys, ids in _blocks(batches):
            control, data = pack(shared.value[np.concatenate(ids)])
            row = [part, block, keys, [len(x) for x in ids], control, data]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, types, strict=True)],
                ["part", "block", "doc_ids", "counts", "control", "data"],
            )
            block += 1

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n", "ids")
    ordered.mapInArrow(run, BLOCK).write.option("compression", "zstd").parquet(f"{path}/blocks")
    held.remove()
    spark.createDataFrame(enumerate(by_rank), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    keys, ids, size = [], [], 0
    for batch in batches:
        for key, n, blob in zip(*(batch.column(c) for c in ("doc_id", "n", "ids")), strict=True):
            if ids and size + n.as_py() > BLOCK_IDS:
                yield keys, ids
                keys, ids, size = [], [], 0
            keys.append(key.as_py())
            ids.append(_ids(blob.as_py(), n.as_py()))
            size += n.as_py()
    if ids:
        yield keys, ids


def read(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) from token files; ``start`` counts the ids of all documents before.

    ``ids`` holds 32-bit little-endian integers.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    by_rank = [r["id"] for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()]
    shared = spark.sparkContext.broadcast(np.array(by_rank, "<u4"))

    # Sums per file are few; only they are added up in one task.
    sizes = blocks.select("part", "block", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.sum("n").over(before).alias("above"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("earlier", F.sum("n").over(inside)).join(parts, "part")
    starts = starts.select("part", "block", (F.coalesce("above", F.lit(0)) + F.coalesce("earlier", F.lit(0))).alias("start"))
    if blocks.count() <= BROADCAST_ROWS:
        starts = F.broadcast(starts)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["counts"], np.int64)
                ids = shared.value[unpack(row["control"], row["data"], counts.sum())]
                ends = np.cumsum(counts)
                start = row["start"] + ends - counts
                cut = pa.py_buffer(ids.tobytes())
                bounds = pa.py_buffer((4 * np.append(0, ends)).astype(np.int32).tobytes())
                blobs = pa.Array.from_buffers(pa.binary(), len(ends), [None, bounds, cut])
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(start), blobs]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(run, "doc_id long, start long, ids binary")
