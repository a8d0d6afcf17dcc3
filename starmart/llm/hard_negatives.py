"""Hard negatives: rows of another label that score just below an anchor's own kind.

For every anchor the best-scoring rows of its label are its positives. For each positive,
the negatives are the best rows of other labels whose score lies in a window below the
positive's: near enough to be hard, far enough not to be unlabelled positives.

Rows and anchors are packed into blocks of bounded size, and every anchor block meets every
row block in a task of its own. Within a pair of blocks the search is a threshold join:

* an inverted index lists rows by groups of dimensions, but leaves out a row's last
  dimensions once their norm is too small to reach the threshold alone;
* partial scores are added up list by list, and a pair is dropped when the norms of what
  remains cannot lift it to the threshold; only the pairs left are scored in full;
* the threshold starts high and is lowered for the anchors whose windows are not full yet,
  down to the windows' lower end.

A block keeps only its best few rows per anchor, so what the blocks send on is small.

Vectors hold whole numbers, and scores are exact up to 2**53. Shorter vectors count as
filled up with zeros. Rows with a null id, label, vector or component, or a component that is
not finite, take no part. Rows that share an id are rows of their own. Of equal scores the
smaller id comes first. An anchor without positives, or without rows in a window, yields
nothing for it; an empty table yields an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import StoredCopy

#: Rows and anchors in a block.
ROWS, ANCHORS = 16_384, 1_024
#: Anchors searched at a time, which bounds the table of partial scores.
QUERIES = 128
#: Dimensions in one list of the index.
STEP = 8
#: Thresholds for positives as shares of the highest possible score; the last takes every row.
POSITIVE_LEVELS = (0.7, 0.4, -np.inf)
#: Thresholds for negatives, from the top (1) of an anchor's windows to their lower end (0).
NEGATIVE_LEVELS = (0.6, 0.3, 0.0)

BLOCK = "block int, ids binary, places binary, labels binary, vectors binary, targets binary"
FOUND = "anchor long, anchor_id long, slot int, id long, place long, score long, positive_score long"


class Index:
    """Rows by groups of dimensions, for scores of at least ``least`` per unit of query norm."""

    def __init__(self, vectors: np.ndarray, least: float):
        tail = tail_norms(vectors)
        #: Leading groups in which a row is listed; what follows them can't reach the threshold.
        listed = (tail >= max(least, 0)).sum(axis=1) if least > 0 else np.full(len(vectors), tail.shape[1])
        listed = np.minimum(listed, tail.shape[1] - 1)
        self.order = np.argsort(-listed, kind="stable")
        self.listed = listed[self.order]
        self.vectors = vectors[self.order]
        self.rest = tail[self.order, self.listed]

    def search(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of all pairs that score at least ``least``, one value per query."""
        score = np.zeros((len(queries), len(self.vectors)))
        for group in range(self.listed.max(initial=0)):
            n = np.searchsorted(-self.listed, -group, "left")
            at = slice(group * STEP, (group + 1) * STEP)
            score[:, :n] += queries[:, at] @ self.vectors[:n, at].T
        # Scores are whole numbers, so half a point covers the rounding of the norms.
        hope = score + tail_norms(queries)[:, self.listed] * self.rest
        query, row = np.nonzero((hope >= least[:, None] - 0.5) & (self.listed > 0))
        found = score[query, row]
        part = np.flatnonzero(self.rest[row] > 0)
        for some in np.array_split(part, 1 + part.size // 65_536):
            found[some] = np.einsum("ij,ij->i", queries[query[some]], self.vectors[row[some]])
        good = found >= least[query]
        return query[good], self.order[row[good]], found[good]


def tail_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector from every group of dimensions on; the last column is zero."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], STEP), axis=1)
    tails = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.pad(tails, ((0, 0), (0, 1))))


class Block:
    """A packed block. ``targets`` holds the scores of an anchor's positives, best first."""

    def __init__(self, row: dict, prefix: str = ""):
        self.ids, self.places, self.labels = (
            np.frombuffer(row[prefix + name], np.int64) for name in ("ids", "places", "labels")
        )
        self.vectors, self.targets = (
            np.frombuffer(row[prefix + name]).reshape(len(self.ids), -1) for name in ("vectors", "targets")
        )
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))

    def widened(self, width: int) -> Block:
        """The same block with vectors of at least ``width`` components, in whole groups."""
        width = -(-max(width, self.vectors.shape[1]) // STEP) * STEP
        self.vectors = np.pad(self.vectors, ((0, 0), (0, width - self.vectors.shape[1])))
        return self


def table_of(lists: pa.ListArray, filler: float) -> np.ndarray:
    """The lists as rows of one table, shorter ones filled up."""
    length = np.diff(lists.offsets.to_numpy())
    out = np.full((len(lists), length.max(initial=0)), filler)
    out[np.arange(out.shape[1]) < length[:, None]] = lists.flatten().to_numpy()
    return out


def pack(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of about ``size`` rows (id, place, label, vector, targets), one per partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        columns = [table[name].chunk(0) for name in ("id", "place", "label", "vector", "targets")]
        blobs = [c.to_numpy().astype(np.int64) for c in columns[:3]]
        blobs += [table_of(columns[3], 0.0), table_of(columns[4], np.nan)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()), *[pa.array([b.tobytes()]) for b in blobs]],
            ["block", "ids", "places", "labels", "vectors", "targets"],
        )

    dealt = rows.select("id", "place", "label", "vector", "targets").repartition(max(1, -(-rows.count() // size)))
    return dealt.mapInArrow(run, BLOCK)


def best(k: int, group: np.ndarray, score: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Indexes of the first ``k`` entries of each group: high scores first, then small ids."""
    order = np.lexsort((places, ids, -score, group))
    new = np.flatnonzero(np.diff(group[order], prepend=-1))
    within = np.arange(order.size) - np.repeat(new, np.diff(np.append(new, order.size)))
    return order[within < k]


def positives_in(anchors: Block, rows: Block, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The best ``k`` rows of each anchor's label in a block: (anchor, slot, row, score, own score)."""
    labels, counts = np.unique(rows.labels, return_counts=True)
    at = np.minimum(np.searchsorted(labels, anchors.labels), len(labels) - 1)
    there = np.where(labels[at] == anchors.labels, counts[at], 0) - np.isin(anchors.places, rows.places)
    open_ = np.flatnonzero(there > 0)
    for level in POSITIVE_LEVELS:
        least = level * np.maximum(anchors.norms * rows.norms.max(), 1)
        left = [open_[:0]]
        for part, query, row, score in searched(anchors, rows, open_, least):
            own = (anchors.labels[query] == rows.labels[row]) & (anchors.places[query] != rows.places[row])
            query, row, score = query[own], row[own], score[own]
            full = np.bincount(query, minlength=len(there)) >= np.minimum(there, k)
            left.append(part[~full[part]])
            done = full[query]
            query, row, score = query[done], row[done], score[done]
            top = best(k, query, score, rows.ids[row], rows.places[row])
            yield query[top], np.zeros(top.size, np.int32), row[top], score[top], score[top]
        open_ = np.concatenate(left)


def negatives_in(anchors: Block, rows: Block, k: int, share: tuple[int, int]) -> Iterator[tuple[np.ndarray, ...]]:
    """The best ``k`` rows of other labels in each window, one per positive of each anchor.

    A window reaches from ``share[0]`` to ``share[1]`` per cent of its positive's score.
    """
    targets = anchors.targets
    low, high = -((-share[0] * targets) // 100), (share[1] * targets) // 100
    real = ~np.isnan(targets) & (low <= high)
    bottom, top_end = np.where(real, low, np.inf).min(axis=1), np.where(real, high, -np.inf).max(axis=1)
    open_ = np.flatnonzero(real.any(axis=1))
    for level in NEGATIVE_LEVELS:
        least = np.ceil(bottom + level * (np.where(real.any(axis=1), top_end - bottom, 0)))
        left = [open_[:0]]
        for part, query, row, score in searched(anchors, rows, open_, least):
            other = anchors.labels[query] != rows.labels[row]
            query, row, score = query[other], row[other], score[other]
            fits = real[query] & (low[query] <= score[:, None]) & (score[:, None] <= high[query])
            held = np.zeros((len(targets), targets.shape[1]), np.int64)
            np.add.at(held, query, fits)
            full = ((held >= k) | ~real | (least[:, None] <= low)).all(axis=1)
            left.append(part[~full[part]])
            for slot in range(targets.shape[1]):
                some = np.flatnonzero(fits[:, slot] & full[query])
                top = some[best(k, query[some], score[some], rows.ids[row[some]], rows.places[row[some]])]
                yield query[top], np.full(top.size, slot, np.int32), row[top], score[top], targets[query[top], slot]
        open_ = np.concatenate(left)


def searched(anchors: Block, rows: Block, chosen: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs the threshold join for the ``chosen`` anchors, a bounded number at a time."""
    if not chosen.size:
        return
    index = Index(rows.vectors, ((least[chosen] - 0.5) / np.maximum(anchors.norms[chosen], 1e-9)).min())
    for part in np.array_split(chosen, -(-chosen.size // QUERIES)):
        query, row, score = index.search(anchors.vectors[part], least[part])
        yield part, part[query], row, score


def compared(anchors: DataFrame, blocks: DataFrame, n_blocks: int, search) -> DataFrame:
    """Every anchor block against every row block; ``search`` finds the rows to keep.

    The pairs of blocks meet in a shuffle. Spark takes packed blocks for small rows, and would
    otherwise send a copy of all anchors per row block through the driver to every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                a, b = Block(row, "a_"), Block(row)
                a, b = a.widened(b.vectors.shape[1]), b.widened(a.vectors.shape[1])
                for query, slot, found, score, positive in search(a, b):
                    columns = [a.places[query], a.ids[query], slot, b.ids[found], b.places[found], score, positive]
                    names = [f.split()[0] for f in FOUND.split(", ")]
                    types = [np.int32 if n == "slot" else np.int64 for n in names]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c.astype(t)) for c, t in zip(columns, types, strict=True)], names
                    )

    named = anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns])
    spread = named.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    return spread.join(blocks.hint("shuffle_hash"), "block").mapInArrow(run, FOUND)


def first_of(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of what all blocks found per anchor and slot, with their ``rank``."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id", "place")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95)
) -> DataFrame:
    """Hard negatives of the anchors among ``rows`` (id long, label long, vector array<double>).

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score: for
    each of an anchor's ``positives`` best rows of its label, the ``negatives`` best rows of
    other labels that score between the two ``share`` values, in per cent of the positive's.
    """
    known = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0))
    marked = known.where(whole("vector")).select(
        "id", "label", "vector", is_anchor.alias("anchor"), F.monotonically_increasing_id().alias("place")
    )
    kept = StoredCopy(marked, "vectors").rows.withColumn("targets", F.array().cast("array<double>"))
    blocks = StoredCopy(pack(kept, ROWS), "vector-blocks").rows
    n_blocks = (blocks.agg(F.max("block")).first()[0] or 0) + 1

    anchors = kept.where("anchor")
    near = compared(pack(anchors, ANCHORS), blocks, n_blocks, lambda a, b: positives_in(a, b, positives))
    chosen = StoredCopy(first_of(near, positives), "positives").rows
    scores = chosen.groupBy(F.col("anchor").alias("place")).agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("score").cast("double").alias("score")))).getField("score").alias("targets")
    )
    aimed = pack(anchors.drop("targets").join(scores, "place"), ANCHORS)
    below = compared(aimed, blocks, n_blocks, lambda a, b: negatives_in(a, b, negatives, share))
    last = first_of(below, negatives).select(
        "anchor", "anchor_id", "slot", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
    named = chosen.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"))
    return last.join(named, ["anchor", "slot"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def whole(vector: str) -> Column:
    """True for a vector without null and non-finite components."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
