"""Filtering pages by their URLs.

Rules allow or block hosts and path prefixes. URLs that no rule covers are judged by two
character language models, one of allowed and one of blocked URLs, each over the whole text
with scheme, query and fragment: Markov models of variable order, which fall back on shorter contexts where a long one was rare. The verdict is the
difference of the log-likelihoods per character against a threshold calibrated on a fifth of
the ruled URLs, which the models don't learn from.

The models are tables of character runs with their counts over all URLs, so they grow with
the input and never leave the executors. Without ruled URLs everything else is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest context, in characters.
ORDER = 4
START, STOP = "\x02", "\x03"
#: Characters that the zero-order model spreads its smoothing over.
ALPHABET = 128
BINS_PER_UNIT = 100


def _lower(text: Column) -> Column:
    """The text with ASCII letters in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def whole_text(url: Column) -> Column:
    """The URL with scheme and host in lower case, as their case means nothing; empty for null."""
    start = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    return F.coalesce(F.concat(_lower(start), F.substring(url, F.char_length(start) + 1, F.char_length(url))), F.lit(""))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null and for URLs without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = _lower(F.regexp_extract(url, parts, 1))
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits, or null. A rule is a host, with its subdomains, and a path prefix."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = (host == name) | host.endswith(f".{name}")
        found = F.when(fits & path.startswith(slash + rest), rule).otherwise(found)
    return found


def _runs(text: Column) -> Column:
    """Every character of the text with the ``ORDER`` before it."""
    padded = F.concat(F.lit(START * ORDER), text, F.lit(STOP))
    return F.transform(
        F.sequence(F.lit(1), F.char_length(text) + 1), lambda i: F.substring(padded, i, F.lit(ORDER + 1))
    )


def run_scores(runs: DataFrame) -> DataFrame:
    """(run, ratio) from (run, allowed, blocked): log-likelihood difference of the last character.

    A model's probability for a character after a context mixes its share there with the
    probability after the context's end without its first character. The weight of the
    shorter one is the number of different characters seen after the context.
    """
    sides = ("allowed", "blocked")
    lengths = F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("k")
    tails = runs.select(lengths, "run", *sides).groupBy("k", F.expr("right(run, k + 1)").alias("run"))
    counts = tails.agg(*[F.sum(s).alias(s) for s in sides]).withColumn("context", F.expr("left(run, k)"))
    contexts = counts.groupBy("context").agg(
        *[F.sum(s).alias(f"{s}_total") for s in sides],
        *[F.sum((F.col(s) > 0).cast("long")).alias(f"{s}_kinds") for s in sides],
    )
    levels = counts.join(contexts, "context").checkpoint()

    def mixed(side: str, shorter: Column) -> Column:
        kinds = F.greatest(f"{side}_kinds", F.lit(1))
        return ((F.col(side) + kinds * shorter) / (F.col(f"{side}_total") + kinds)).alias(side)

    # Each context length builds on the next shorter one. No key then has more rows than there
    # are characters, while runs joined to all their ends would meet at the few shortest ones.
    scores = levels.where("k = 0").select("run", *[mixed(s, F.lit(1.0 / ALPHABET)) for s in sides])
    for k in range(1, ORDER + 1):
        ends = scores.select(F.col("run").alias("end"), *[F.col(s).alias(f"{s}_shorter") for s in sides])
        level = levels.where(F.col("k") == k).join(ends, F.expr(f"right(run, {k})") == F.col("end"))
        scores = level.select("run", *[mixed(s, F.col(f"{s}_shorter")) for s in sides])
    return scores.select("run", (F.ln("allowed") - F.ln("blocked")).alias("ratio"))


def best_threshold(bins: list[tuple[float, int, int]]) -> float:
    """Threshold with the best mean share of right verdicts, from (score, allowed, blocked)."""
    bins = sorted(bins)
    good, bad = sum(b[1] for b in bins), sum(b[2] for b in bins)
    if not good or not bad:
        return 0.0
    best, threshold, good_below, bad_below = 1.0, bins[0][0], 0, 0
    for (score, g, b), after in zip(bins, [*bins[1:], (bins[-1][0] + 1, 0, 0)], strict=True):
        good_below, bad_below = good_below + g, bad_below + b
        right = (good - good_below) / good + bad_below / bad
        if right > best:
            best, threshold = right, (score + after[0]) / 2
    return threshold


def judge(pages: DataFrame, allow: list[str], block: list[str], url: str = "url") -> DataFrame:
    """The pages' columns as struct ``row``, with host, path, rule, score and verdict.

    ``score`` is null where a rule decides.
    """
    host, path = host_and_path(F.col("address"))
    ruled = (
        pages.select(F.struct(*pages.columns).alias("row"), F.col(url).alias("address"))
        .select("row", whole_text(F.col("address")).alias("text"), host.alias("host"), path.alias("path"))
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), allow + block))
    )
    good = F.when(F.col("rule").isNotNull(), F.col("rule").isin(allow))
    texts = (
        ruled.groupBy("text", good.alias("good"))
        .agg(F.count("*").alias("n"))
        .withColumn("test", F.pmod(F.xxhash64("text"), F.lit(5)) == 0)
    )
    runs = texts.select("text", "good", "n", "test", F.explode(_runs(F.col("text"))).alias("run"))
    taught = F.when(F.col("test"), 0).otherwise(F.col("n"))
    counted = runs.groupBy("run").agg(
        F.sum(F.when(F.col("good"), taught).otherwise(0)).alias("allowed"),
        F.sum(F.when(~F.col("good"), taught).otherwise(0)).alias("blocked"),
    )
    ratios = run_scores(counted.checkpoint())
    scored = (
        runs.where(F.col("good").isNull() | F.col("test"))
        .join(ratios, "run")
        .groupBy("text", "good", "n")
        .agg(F.avg("ratio").alias("score"))
        .checkpoint()
    )
    # Rounded scores lie between about -10 and 10, so the bins are few.
    bins = (
        scored.where("good is not null")
        .groupBy((F.round(F.col("score") * BINS_PER_UNIT) / BINS_PER_UNIT).alias("score"))
        .agg(F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)), F.sum(F.when(~F.col("good"), F.col("n")).otherwise(0)))
    )
    threshold = best_threshold([tuple(r) for r in bins.collect()])
    unruled = scored.where("good is null").select("text", "score")
    by_rule = F.when(F.col("rule").isin(allow), "allow").when(F.col("rule").isNotNull(), "block")
    by_score = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    # A text with a rule is not among the unruled ones, so it finds no score.
    return ruled.join(unruled, "text", "left").select(
        "row", "host", "path", "rule", "score", F.coalesce(by_rule, by_score).alias("verdict")
    )
