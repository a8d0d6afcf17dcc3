"""Document quality by weak supervision.

Each rule looks at one measure of a text and votes good (+1), bad (-1) or abstains (0).
Expectation-maximisation over all documents estimates how accurate each rule's votes are,
without any labels, and the votes combine into a posterior probability that a document is
good. A document that trips one weak rule is therefore kept if the reliable
rules speak for it.

Only built-in DataFrame functions touch the texts. The driver sees the distinct vote
patterns with their counts: at most 3 to the power of the number of rules, however large
the corpus is.

Null texts count as empty. Empty tables give an empty result. Repeated rows and repeated
keys are judged row by row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch,
#: Swedish, Polish, Russian and Ukrainian. Running prose of more than a few sentences holds
#: several of them; lists, tables and word salad hold few.
COMMON_WORDS = (
    "the of and to in is that for it was on with as by this from "
    "der die das und ist ein eine nicht mit von zu auf den im für "
    "le la les de des et un une est que pour dans en qui au "
    "el los del y por con no se las una como para su lo al "
    "il di che è per non sono con della gli "
    "que não uma os em do da com mais ao "
    "het een van dat niet op te zijn met voor "
    "och att det som på är av för inte till "
    "na się nie do że jest to jak przez oraz "
    "и в не на что с по это как из "
    "і у не що та від до це як за"
).split()

#: Letters of scripts that none of these languages uses.
OTHER_LETTERS = r"[\p{L}&&[^\p{IsLatin}\p{IsCyrillic}]]"

#: rule: (condition for a bad vote, condition for a good vote); neither means abstain.
RULES = {
    "symbols": ("n_symbols > 0.2 * n_words", "n_symbols < 0.05 * n_words"),
    "repeated_phrases": ("n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"),
    "repeated_lines": ("n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"),
    "capitals": ("n_capital_runs > 0.3 * n_words", "n_capital_runs < 0.1 * n_words"),
    "common_words": ("n_common_words < 2 and n_other_letters < 0.1 * word_chars", "n_common_words > 4"),
    "word_length": (
        "word_chars < 3 * n_words or word_chars > 10 * n_words",
        "word_chars between 4 * n_words and 8 * n_words",
    ),
}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Before the first round: of good and of bad documents, the share with a good or bad vote.
START = {1: (0.9, 0.6), -1: (0.02, 0.3)}

#: The prior's log-odds, and for each rule the log-odds that its votes add.
Weights = tuple[float, list[dict[int, float]]]

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_capital_runs",
    "n_common_words",
    "n_other_letters",
]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents as a struct ``row`` beside a struct ``measures`` of their texts.

    ``n_repeat_words`` counts the words inside three-word windows that occur at least
    twice in the text, first occurrences included. Windows are compared by 64-bit hashes;
    only texts that repeat one are sorted.
    """
    windows = (
        "transform(slice(words, 1, greatest(size(words) - 2, 0)),"
        " (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))"
    )
    by_hash = (
        "case when size(array_distinct(windows)) < size(windows)"
        " then sort_array(transform(windows, (h, i) -> struct(h as h, i as i))) end"
    )
    repeated = (
        "size(array_distinct(flatten(transform("
        "filter(by_hash, (s, j) -> s.h = get(by_hash, j - 1).h or s.h = get(by_hash, j + 1).h),"
        " s -> array(s.i, s.i + 1, s.i + 2)))))"
    )
    common = F.array(*[F.lit(w) for w in sorted(set(COMMON_WORDS))])
    return (
        docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(text, F.lit("")).alias("t"))
        .withColumn("words", F.array_remove(F.split("t", WORD_GAP), ""))
        .withColumn("lines", F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("windows", F.expr(windows))
        .withColumn("by_hash", F.expr(by_hash))
        .select(
            "row",
            F.struct(
                F.size("words").cast("long").alias("n_words"),
                F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                F.regexp_count("t", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                F.size("lines").cast("long").alias("n_lines"),
                (F.size("lines") - F.size(F.array_distinct("lines")))
                .cast("long")
                .alias("n_dup_lines"),
                F.when(F.col("by_hash").isNull(), 0)
                .otherwise(F.expr(repeated))
                .cast("long")
                .alias("n_repeat_words"),
                F.regexp_count("t", F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_capital_runs"),
                F.size(F.array_intersect("words", common)).cast("long").alias("n_common_words"),
                F.regexp_count("t", F.lit(OTHER_LETTERS)).cast("long").alias("n_other_letters"),
            ).alias("measures"),
        )
    )


def votes() -> list[Column]:
    """One column per rule over the measures: 1 good, -1 bad, 0 abstains."""
    return [
        F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0).alias(f"vote_{rule}")
        for rule, (bad, good) in RULES.items()
    ]


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> Weights:
    """Log-odds of each vote by expectation-maximisation over the distinct vote patterns.

    ``patterns`` are vote tuples with their counts. For each rule, the shares of good and of
    bad documents that get a good vote, and a bad vote, are estimated together with each
    pattern's probability of being good. A rule's votes may lose all weight but never count
    for the other side.
    """
    total = sum(count for _, count in patterns)
    prior, shares = 0.8, [START] * len(RULES)
    for _ in range(rounds if total else 0):
        weights = _weights(prior, shares)
        good = [count * probability(weights, vote) for vote, count in patterns]
        n_good = sum(good)
        prior = min(0.99, max(0.01, n_good / total))
        shares = []
        for j in range(len(RULES)):
            cast = {v: [0.0, 0.0] for v in (1, -1)}
            for (vote, count), g in zip(patterns, good, strict=True):
                if vote[j]:
                    cast[vote[j]][0] += g
                    cast[vote[j]][1] += count - g
            shares.append(
                {v: ((g + 0.5) / (n_good + 2), (b + 0.5) / (total - n_good + 2)) for v, (g, b) in cast.items()}
            )
    return _weights(prior, shares)


def _weights(prior: float, shares: list[dict[int, tuple[float, float]]]) -> Weights:
    votes = [{v: v * max(0.0, v * math.log(g / b)) for v, (g, b) in share.items()} for share in shares]
    return math.log(prior / (1 - prior)), votes


def probability(weights: Weights, vote: tuple[int, ...]) -> float:
    prior, votes = weights
    return 1 / (1 + math.exp(-prior - sum(w[v] for w, v in zip(votes, vote, strict=True) if v)))


def judge(measured: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adds ``quality`` (posterior), ``base_failed`` and ``kept`` to rows of ``measure``.

    ``measured`` is read twice, once to estimate the rules' accuracies and once for the
    result; store it first when the texts are long.
    """
    names = [f"vote_{rule}" for rule in RULES]
    voted = measured.select("row", "measures", "measures.*").select("row", "measures", *votes(), *MEASURES)
    patterns = [
        (tuple(r[n] for n in names), r["count"]) for r in voted.groupBy(*names).count().collect()
    ]
    prior, weights = estimate(patterns)
    logit = F.lit(prior)
    for name, weight in zip(names, weights, strict=True):
        logit = logit + F.when(F.col(name) == 1, weight[1]).when(F.col(name) == -1, weight[-1]).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return (
        voted.withColumn("quality", 1 / (1 + F.exp(-logit)))
        .withColumn("base_failed", failed)
        .select(
            "row",
            "measures",
            "base_failed",
            (~failed & (F.col("quality") >= threshold)).alias("kept"),
            "quality",
        )
    )
