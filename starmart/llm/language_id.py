"""Language identification for texts that may mix languages.

Every word gets a score per language from its character n-grams. Only languages that were
seen in the word's script take part. A Viterbi pass then finds the best sequence of
languages over the words of a text, where each switch costs ``SWITCH_COST``; so a foreign
passage becomes a span of its own, while a single odd word does not.

The n-gram model is a set of log-probability tables, fitted on a bounded sample of
labelled texts: about ``SAMPLE`` per language, chosen by a hash of their key. Every text
is then scored whole, in Arrow batches on the executors.

Texts that are null or hold no letter get ``und`` with score 0. A text in scripts that no
learned language uses is still given the best learned language. Without any labelled text
every result is ``und``.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 400
SWITCH_COST = 12.0
UNKNOWN = "und"

ORDERS = (1, 2, 3, 4)
BUCKETS = 1 << 16
SMOOTHING = 0.2
#: Log-odds against a language that was never seen in a word's script.
NO_CANDIDATE = -1e4
BATCH_CHARS = 8_000_000
BLOCK_CHARS = 1_000_000

#: First and last code point of each script's main blocks. Letters elsewhere share script 1.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
MARK = 255


@functools.cache
def scripts() -> np.ndarray:
    """Script number of every code point: 0 no letter, ``MARK`` a combining mark."""
    table = np.array([chr(i).isalpha() for i in range(0x110000)], dtype=np.uint8)
    letters = table == 1
    for number, ranges in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in ranges:
            table[first : last + 1][letters[first : last + 1]] = number
    marks = [i for i in range(0x300, 0x20000) if unicodedata.category(chr(i))[0] == "M"]
    table[marks] = MARK
    return table


def _points(text: str) -> np.ndarray:
    """Code points of the text in lower case, with a space at either end."""
    return np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)


def _words(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Script of each code point; first index of each word and the index after it."""
    script = scripts()[points]
    edges = np.diff((script > 0).astype(np.int8))
    return script, np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1


def _grams(points: np.ndarray, script: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the bucket of the n-gram that ends at each code point.

    Everything between words counts as one and the same character, so n-grams know where
    words begin.
    """
    point = np.where(script > 0, points, 0).astype(np.uint64)
    key = np.zeros_like(point)
    for back, order in enumerate(ORDERS):
        shifted = np.zeros_like(point)
        shifted[back:] = point[: point.size - back]
        key = (key + shifted + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)
        yield (key >> np.uint64(48)).astype(np.int64) + back * BUCKETS


class Model:
    """Per-language log-probabilities of hashed n-grams, and the scripts each language uses."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        if not samples:
            return
        counts = np.zeros((len(ORDERS) * BUCKETS, len(samples)))
        seen = np.zeros((256, len(samples)))
        for j, language in enumerate(self.languages):
            for text in samples[language]:
                points = _points(text)
                script, _, _ = _words(points)
                inside = script > 0
                seen[:, j] += np.bincount(script, minlength=256)
                for bucket in _grams(points, script):
                    counts[:, j] += np.bincount(bucket[inside], minlength=len(counts))
        by_order = counts.reshape(len(ORDERS), BUCKETS, -1)
        smoothed = by_order + SMOOTHING
        logs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)) / len(ORDERS)
        self.table = (logs - logs.mean(axis=2, keepdims=True)).reshape(counts.shape).astype(np.float32)
        letters = np.maximum(seen[1:MARK].sum(axis=0), 1)
        used = seen / letters > 0.01
        used[~used.any(axis=1)] = True  # a script of no language rules none out
        self.barred = np.where(used, 0, NO_CANDIDATE).astype(np.float32)

    def word_scores(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and its score per language."""
        script, start, end = _words(points)
        if not start.size:
            return start, end, np.zeros((0, len(self.languages)), np.float32)
        inside = np.flatnonzero(script)
        scores = np.zeros((inside.size, len(self.languages)), np.float32)
        for bucket in _grams(points, script):
            scores += self.table[bucket[inside]]
        offsets = np.concatenate(([0], np.cumsum(end - start)[:-1]))
        return start, end, np.add.reduceat(scores, offsets, axis=0) + self.barred[script[start]]


def best_paths(scores: np.ndarray, lengths: np.ndarray, switch_cost: float = SWITCH_COST) -> np.ndarray:
    """Most likely language of every word, for many texts at once.

    ``scores`` holds the texts' words one after the other. All texts advance together, one
    word per step, the longest first, so a step works on whole arrays.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    path = np.zeros(len(scores), np.int16)
    if not len(scores):
        return path
    stay = np.zeros(scores.shape, bool)
    leader = np.zeros(len(scores), np.int16)
    live = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    total = scores[first[: live[0]]].copy()
    for step in range(1, lengths[0]):
        n, at = live[step], first[: live[step]] + step
        before = total[:n]
        best = before.argmax(axis=1)
        moved = before[np.arange(n), best][:, None] - switch_cost
        stay[at] = before >= moved
        leader[at] = best
        total[:n] = np.maximum(before, moved) + scores[at]
    state = total.argmax(axis=1)
    for step in range(lengths[0] - 1, -1, -1):
        n, at = live[step], first[: live[step]] + step
        path[at] = state[:n]
        if step:
            state[:n] = np.where(stay[at, state[:n]], state[:n], leader[at])
    return path


def label(model: Model, texts: list[str]) -> list[tuple[str, float, list[dict]]]:
    """Per text: its main language, the share of letters in it, and the labelled spans.

    A span is a run of words in one language, as start and end position in the text.
    """
    if not model.languages:
        return [(UNKNOWN, 0.0, []) for _ in texts]
    starts, ends, scores, lengths, has_letter = [], [], [], [], []
    for text in texts:
        points = _points(text)
        parts = [model.word_scores(points[a:b]) for a, b in _cuts(points)]
        shift = [a for a, _ in _cuts(points)]
        starts.append(np.concatenate([p[0] + a for p, a in zip(parts, shift, strict=True)]))
        ends.append(np.concatenate([p[1] + a for p, a in zip(parts, shift, strict=True)]))
        scores.append(np.concatenate([p[2] for p in parts]))
        lengths.append(len(starts[-1]))
        script = scripts()[points]
        has_letter.append(bool(((script > 0) & (script < MARK)).any()))
    path = best_paths(np.concatenate(scores), np.array(lengths, np.int64)) if texts else []
    out, at = [], 0
    for start, end, n, real in zip(starts, ends, lengths, has_letter, strict=True):
        if not real:
            out.append((UNKNOWN, 0.0, []))
            at += n
            continue
        own = path[at : at + n]
        at += n
        size = np.bincount(own, end - start, len(model.languages))
        cut = np.flatnonzero(np.diff(own)) + 1
        first, last = np.concatenate(([0], cut)), np.concatenate((cut, [n])) - 1
        spans = [
            {"start": int(a) - 1, "end": int(b) - 1, "lang": model.languages[k]}
            for a, b, k in zip(start[first], end[last], own[first], strict=True)
        ]
        out.append((model.languages[size.argmax()], float(size.max() / size.sum()), spans))
    return out


def _cuts(points: np.ndarray) -> list[tuple[int, int]]:
    """Blocks of about ``BLOCK_CHARS`` that end between words, to bound the working memory."""
    if points.size <= BLOCK_CHARS:
        return [(0, points.size)]
    gaps = np.flatnonzero(scripts()[points] == 0)
    wanted = np.arange(BLOCK_CHARS, points.size - 1, BLOCK_CHARS)
    inner = np.unique(gaps[np.minimum(np.searchsorted(gaps, wanted), gaps.size - 1)])
    inner = inner[(inner > 0) & (inner < points.size - 1)]
    # Both neighbours hold the gap they share: a word needs one on either side.
    return list(zip([0, *inner], [*(inner + 1), points.size], strict=True))


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> Model:
    """A model from about ``SAMPLE`` texts of each non-null language in ``labelled``.

    The texts are drawn by a hash of ``key``, so equal tables give equal models.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not counts:
        return Model({})
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, SAMPLE / n))])
    # All bits of the hash count, so that shares far below a millionth are drawn truly.
    drawn = F.xxhash64(F.lit("sample"), F.col(key)) / F.lit(2.0**64) + 0.5 < share[F.col(lang)]
    samples: dict[str, list[str]] = {k: [] for k in counts}
    for r in rows.where(drawn).select(lang, text).toLocalIterator():
        samples[r[0]].append(r[1])
    return Model({k: v for k, v in samples.items() if v})


SPANS = "array<struct<start:int,end:int,lang:string>>"


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The documents' own columns as struct ``row``, with lang_pred, score and spans."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, text, BATCH_CHARS):
                texts = [t or "" for t in pc.struct_field(batch.column("row"), text).to_pylist()]
                found = label(shared.value, texts)
                columns = [
                    batch.column("row"),
                    pa.array([x[0] for x in found], pa.string()),
                    pa.array([x[1] for x in found], pa.float64()),
                    pa.array([x[2] for x in found], span_type),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "lang_pred", "score", "spans"])

    packed = docs.select(F.struct(*docs.columns).alias("row"))
    row_type = packed.schema["row"].dataType.simpleString()
    return packed.mapInArrow(run, f"row {row_type}, lang_pred string, score double, spans {SPANS}")


def by_size(batch: pa.RecordBatch, text: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most about ``limit`` bytes of text, one row at least.

    ``text`` is a field of the struct column ``row``.
    """
    sizes = np.array(pc.binary_length(pc.struct_field(batch.column("row"), text)).fill_null(0))
    at = 0
    while at < batch.num_rows:
        n = max(1, int(np.searchsorted(np.cumsum(sizes[at:]), limit, side="right")))
        yield batch.slice(at, n)
        at += n


def held_out(key: Column) -> Column:
    """A quarter of all rows, set aside from fitting: crc32 of the key as text mod 4 is 2."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))
