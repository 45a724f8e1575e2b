"""Quality filter by weak supervision: rules vote, and their estimated accuracies weigh the votes.

Each rule looks at one measure of a text (length, symbols, repeated lines, ...)
and votes for keeping it, against it, or abstains. No labels are needed:
expectation-maximisation finds how often each rule is right from how the rules
agree with each other over the whole table, and a text is kept when the
posterior probability that it is good reaches one half. A text under fifty
words, or with more than half of its words in repeated three-word windows, is
rejected whatever the votes say.

Only DataFrame expressions touch the texts. The estimation reads one count per
vote pattern, of which there are at most 3 ** len(RULES).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import SPACES, let, spaced_words, stored, table

# Symbols are held against the words and against the characters, so that a few too many cost one vote and a garbled text two.
#: name, measure of a text, values that speak against it, values that speak for it (SQL over the measures)
RULES = [
    ("length", "n_words < 50", "n_words >= 100"),
    ("word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words", "word_chars BETWEEN 4 * n_words AND 9 * n_words"),
    ("symbols", "10 * n_symbols > n_words", "50 * n_symbols <= n_words"),
    ("symbol_share", "20 * n_symbols > word_chars", "100 * n_symbols <= word_chars"),
    ("repeated_lines", "2 * n_dup_lines > n_lines", "4 * n_dup_lines <= n_lines"),
    ("repeated_words", "5 * n_repeat_words > 2 * n_words", "4 * n_repeat_words <= n_words"),
    ("capitals", "10 * n_capitals > 3 * word_chars", "10 * n_capitals <= word_chars"),
    ("exclamations", "5 * n_exclamations > n_words", "50 * n_exclamations <= n_words"),
]


def _covered_by_repeats(hashes: Column) -> Column:
    """Words inside three-word windows whose hash occurs twice or more."""

    def count(windows: Column) -> Column:
        twice = F.filter(
            windows,
            lambda w, i: (w["h"] == F.get(windows, i - 1)["h"]) | (w["h"] == F.get(windows, i + 1)["h"]),
        )
        starts = F.sort_array(F.transform(twice, lambda w: w["at"]))
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            starts,
            none,
            lambda a, s: F.struct((a["n"] + 3 - F.greatest(a["end"] - s, F.lit(0))).alias("n"), (s + 3).alias("end")),
            lambda a: a["n"],
        )

    by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(by_hash, count))


def text_measures(text: Column) -> Column:
    """Struct of counts over one text; null counts as empty.

    n_words, word_chars (characters in words), n_symbols (`#*$%&|<>`), n_lines
    (lines with a word), n_dup_lines (those equal to an earlier line),
    n_repeat_words, n_capitals (A-Z) and n_exclamations, all long.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    def measures(words: Column) -> Column:
        n = F.size(words)
        windows = F.transform(
            F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        )
        return F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.when(n < 3, 0).otherwise(let(windows, _covered_by_repeats)).cast("long").alias("n_repeat_words"),
        )

    return let(
        F.struct(let(spaced_words(text), measures).alias("w"), let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds"))).alias("l")),
        lambda m: F.struct(
            m["w"]["n_words"].alias("n_words"),
            m["w"]["word_chars"].alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            m["l"]["n"].cast("long").alias("n_lines"),
            (m["l"]["n"] - m["l"]["kinds"]).cast("long").alias("n_dup_lines"),
            m["w"]["n_repeat_words"].alias("n_repeat_words"),
            F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
            F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
        ),
    )


Rates = dict[int, tuple[float, float]]


def estimate_rates(patterns: list[tuple[tuple[int, ...], int]], rules: int, rounds: int = 50) -> tuple[float, list[Rates]]:
    """Share of good texts, and per rule how often good and bad texts get each vote.

    `patterns` holds each combination of votes (1 for, -1 against, 0 abstains)
    with its number of texts. Expectation-maximisation starts from texts that
    two or more rules speak against as the bad ones, and from there the rates
    are free: a rule that is often broken alone turns out unreliable and costs
    little. Before any vote a text is at least as likely good as bad.
    """
    guess = [0.02 if votes.count(-1) > 1 else 0.98 for votes, _ in patterns]
    share, rates = 0.8, []
    for _ in range(rounds):
        good = sum(p * n for p, (_, n) in zip(guess, patterns))
        bad = sum((1 - p) * n for p, (_, n) in zip(guess, patterns))
        share = min(max((good + 1) / (good + bad + 2), 0.5), 0.9)
        rates = []
        for j in range(rules):
            rate = {}
            for vote in (-1, 0, 1):
                among_good = sum(p * n for p, (votes, n) in zip(guess, patterns) if votes[j] == vote)
                among_bad = sum((1 - p) * n for p, (votes, n) in zip(guess, patterns) if votes[j] == vote)
                rate[vote] = ((among_good + 1) / (good + 3), (among_bad + 1) / (bad + 3))
            rates.append(rate)
        guess = [posterior(votes, share, rates) for votes, _ in patterns]
    return share, rates


def vote_weight(rate: Rates, vote: int) -> float:
    """What a vote adds to the log-odds of a good text: nothing if the rule abstains, and never the opposite of what it says."""
    good, bad = rate[vote]
    return vote * max(vote * math.log(good / bad), 0.0)


def posterior(votes: tuple[int, ...], share: float, rates: list[Rates]) -> float:
    """Probability that a text with these votes is good."""
    odds = math.log(share / (1 - share)) + sum(vote_weight(r, v) for v, r in zip(votes, rates))
    return 1 / (1 + math.exp(-min(max(odds, -50), 50)))


def judge_quality(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (all by default) of `docs`, and a struct column `quality`.

    `docs` needs a string column `text`. `quality` holds the measures, `failed`
    (too short or too repetitive), `probability` and `kept`. Every row is judged
    on its own text, so repeated rows get equal results; null and empty texts
    have no words and fail; an empty table stays empty. A column of `docs`
    already named `quality` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "quality"]
    measured = stored(docs.select(*[F.col(f"`{c}`") for c in keep], text_measures(F.col("text")).alias("quality")), "quality")
    fields = {f.name: F.col("quality")[f.name] for f in measured.schema["quality"].dataType}
    counts = measured.select("quality.*").select(
        *[F.expr(f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END").alias(name) for name, bad, good in RULES]
    )
    patterns = [(tuple(r[:-1]), r[-1]) for r in counts.groupBy(*counts.columns).count().collect()]
    share, rates = estimate_rates(patterns, len(RULES))

    def log_odds() -> Column:
        total = F.lit(math.log(share / (1 - share)))
        for (_, bad, good), rate in zip(RULES, rates):
            total = total + F.when(over(bad), vote_weight(rate, -1)).when(over(good), vote_weight(rate, 1)).otherwise(0.0)
        return total

    def over(condition: str) -> Column:
        for name in fields:
            condition = condition.replace(name, f"quality.{name}")
        return F.expr(condition)

    q = F.col("quality")
    failed = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    probability = 1 / (1 + F.exp(-log_odds()))
    return measured.withColumn(
        "quality", F.struct(*[c.alias(n) for n, c in fields.items()], failed.alias("failed"), probability.alias("probability"))
    ).withColumn("quality", F.col("quality").withField("kept", ~F.col("quality.failed") & (F.col("quality.probability") >= 0.5)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and the verdict of every document under `root`."""
    judged = judge_quality(table(spark, root, "documents"), ["doc_id"])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id",
        *[F.col("quality")[n].alias(n) for n in names],
        F.col("quality.failed").alias("base_failed"),
        F.col("quality.kept").alias("kept"),
        F.col("quality.probability").alias("probability"),
    )
