"""Quality by weak supervision: rules vote, and their accuracies are estimated.

Each rule looks at one trait of a text and votes good, bad, or abstains. No rule is
decisive. Expectation-maximisation over the votes on all documents estimates how
often each rule is right on good and on bad texts, and with that the probability
that a text is good.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.session import ensure_checkpoint_dir

#: For each rule, when it votes bad and when good; between the two it abstains.
RULES = {
    "word_length": ("word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words", "word_chars BETWEEN 3 * n_words AND 9 * n_words"),
    "symbols": ("n_symbols > 0.2 * n_words", "n_symbols < 0.05 * n_words"),
    "lines": ("n_dup_lines > 0.02 * n_words", "n_dup_lines = 0"),
    "repeats": ("n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"),
    "length": ("n_words < 50", "n_words >= 100"),
}
#: How often rules vote bad, abstain and vote good on good and on bad texts, before any text was seen; it counts
#: as much as this share of all texts.
START = {"good": {-1: 0.005, 0: 0.095, 1: 0.9}, "bad": {-1: 0.4, 0: 0.1, 1: 0.5}}
START_SHARE = 0.02
#: Rules are written to find defects: on good texts they vote bad at most this often.
MOST_WRONG = 0.005
ROUNDS = 100


def add_traits(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of text to docs.

    Words are runs of anything but blanks and the controls 09 to 0D; a null text
    has none. Windows of three words are compared by 64-bit hashes, sorted with
    their positions in the lowest bits, so a text costs a sort and no pairs.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = docs.withColumns({"_words": words, "_lines": lines, "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint")})
    found = found.withColumns(
        {
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            # All bits set but those that a position in this text needs.
            "_high": F.expr("shiftleft(-1L, length(bin(size(_words))))"),
        }
    )
    windows = """if(n_words < 3, cast(array() as array<bigint>), transform(sequence(0, size(_words) - 3),
        i -> (xxhash64(_words[i], _words[i + 1], _words[i + 2]) & _high) | i))"""
    found = found.withColumn("_sorted", F.sort_array(F.expr(windows))).drop("_words", "_lines")
    repeated = """filter(_sorted, (x, k) -> (k > 0 and ((x ^ _sorted[greatest(k - 1, 0)]) & _high) = 0)
        or (k < size(_sorted) - 1 and ((x ^ _sorted[least(k + 1, size(_sorted) - 1)]) & _high) = 0))"""
    found = found.withColumn("_starts", F.expr(repeated)).drop("_sorted")
    found = found.withColumn("_starts", F.sort_array(F.expr("transform(_starts, x -> x & ~_high)")))
    covered = """aggregate(_starts, named_struct('n', 0L, 'end', 0L),
        (a, i) -> named_struct('n', a.n + i + 3 - greatest(i, a.end), 'end', i + 3), a -> a.n)"""
    return found.withColumn("n_repeat_words", F.expr(covered)).drop("_starts", "_high")


def _good(rates: dict[str, dict[str, dict[int, float]]], prior: float) -> Column:
    """Probability that a text is good, from its votes, each rule's rates and the share of good texts."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for rule, of in rates.items():
        weight = {v: F.lit(math.log(of["good"][v] / of["bad"][v])) for v in (-1, 0, 1)}
        odds += F.when(F.col(rule) == -1, weight[-1]).when(F.col(rule) == 0, weight[0]).otherwise(weight[1])
    return 1 / (1 + F.exp(-odds))


def estimate(votes: DataFrame) -> tuple[dict[str, dict[str, dict[int, float]]], float]:
    """Each rule's rates of votes on good and on bad texts, and the share of good texts.

    votes has a column for each rule (1 good, 0 abstains, -1 bad). Votes are first
    counted by pattern, of which there are at most 3 to the number of rules; each
    round sums over those and returns one row.
    """
    ensure_checkpoint_dir(votes.sparkSession)
    patterns = votes.groupBy(*RULES).agg(F.count("*").alias("n")).coalesce(1).checkpoint()
    rates, prior = dict.fromkeys(RULES, START), 0.7
    for _ in range(ROUNDS):
        good = _good(rates, prior)
        share = {"good": F.col("n") * good, "bad": F.col("n") * (1 - good)}
        sums = [F.sum(F.when(F.col(r) == v, x).otherwise(0)).alias(f"{r} {k} {v}") for r in RULES for k, x in share.items() for v in (-1, 0, 1)]
        row = patterns.agg(F.sum("n").alias("all"), *(F.sum(x).alias(k) for k, x in share.items()), *sums).first()
        if not row["all"]:
            break
        start = START_SHARE * row["all"] + 1
        old, rates = rates, {
            r: {k: {v: (row[f"{r} {k} {v}"] + start * START[k][v]) / (row[k] + start) for v in (-1, 0, 1)} for k in START} for r in RULES
        }
        for of in rates.values():
            of["good"][-1] = min(of["good"][-1], MOST_WRONG)
        prior = (row["good"] + 0.7 * start) / (row["all"] + start)
        if max(abs(rates[r][k][v] - old[r][k][v]) for r in RULES for k in START for v in (-1, 0, 1)) < 1e-3:
            break
    return rates, prior


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Traits of every row of docs (doc_id and text), base_failed, p_good and kept.

    base_failed: fewer than 50 words, or more than half of them repeated; such texts
    are not kept. Others are if they are good with a probability of least or more.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    traits = add_traits(docs.select("doc_id", "text")).drop("text").checkpoint()
    votes = {r: f"CASE WHEN n_words = 0 OR {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END" for r, (bad, good) in RULES.items()}
    voted = traits.withColumns({r: F.expr(v) for r, v in votes.items()})
    rates, prior = estimate(voted)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = voted.withColumns({"base_failed": failed, "p_good": _good(rates, prior)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least)).drop(*RULES)
