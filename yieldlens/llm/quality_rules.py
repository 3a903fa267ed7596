"""Document quality by weak supervision: rules vote, a label model weighs them.

Each rule calls a text good or bad or abstains. Nobody says which rules are
right: expectation-maximisation estimates from their agreement how often each
votes what when a text is good and when it is bad, and Bayes' rule turns the
votes of a text into the probability that it is good. An abstention says nothing. One unreliable rule thus
cannot reject a text alone, as it could if all rules had to pass.

Texts are measured with built-in functions only. The model is fitted on the
number of texts per combination of votes, at most 3 to the number of rules.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.columns import BLANKS, let, words_of
from yieldlens.session import materialize

WINDOW = 5
SYMBOLS = "#*$%&|<>"
BAD, GOOD, ABSTAIN = 0, 1, 2


def repeated_words(words: Column) -> Column:
    """Number of words covered by windows of five words that the text holds at least twice."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda s: F.filter(s, lambda e, j: F.coalesce(F.get(s, j - 1)["h"] == e["h"], F.lit(False))
                                               | F.coalesce(F.get(s, j + 1)["h"] == e["h"], F.lit(False))))
        starts = F.sort_array(F.transform(twice, lambda e: e["i"].cast("long")))
        zero = F.struct(F.lit(-WINDOW).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
        total = F.aggregate(starts, zero, lambda a, at: F.struct(
            at.alias("last"), (a["n"] + F.least(F.lit(WINDOW).cast("long"), at - a["last"])).alias("n")))["n"]
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), total).otherwise(F.lit(0).cast("long"))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) > WINDOW, let(windows, covered)).otherwise(F.lit(0).cast("long"))


def measures(text: Column) -> Column:
    """Figures of a text as one struct; a null text counts as empty."""

    def of_text(t: Column) -> Column:
        def without(chars: str) -> Column:
            return F.char_length(F.translate(t, chars, ""))

        lines = F.filter(F.split(t, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
        ended = F.size(F.filter(lines, lambda line: F.trim(line, F.lit(BLANKS)).rlike("[.!?:;\"')\\]]$")))
        return let(words_of(t), lambda words: let(lines, lambda held: F.struct(
            F.size(words).cast("long").alias("n_words"),
            without(BLANKS).cast("long").alias("word_chars"),
            (F.char_length(t) - without(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(held) - F.size(F.array_distinct(held))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(held).cast("long").alias("n_lines"),
            ended.cast("long").alias("n_ended_lines"),
            (F.char_length(t) - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long").alias("n_capitals"),
            (F.char_length(t) - without("!?")).cast("long").alias("n_shouts"),
            (F.char_length(t) - without(string.punctuation)).cast("long").alias("n_signs"),
        )))

    return let(F.coalesce(text, F.lit("")), of_text)


def failed_base(m: Column) -> Column:
    """Too short to judge, or largely made of repeated passages."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def vote(value: Column, per: Column, good: tuple[float, float], fair: tuple[float, float]) -> Column:
    """Good within one range of ``value`` per ``per``, bad outside a wider one, else no opinion."""
    share = value / F.greatest(per, F.lit(1))
    return F.when(share.between(*good), GOOD).when(~share.between(*fair), BAD).otherwise(ABSTAIN)


def votes(m: Column) -> list[Column]:
    """What each rule says about a text with measures ``m``."""
    words, chars, lines = m["n_words"], m["word_chars"], m["n_lines"]
    return [
        vote(m["n_symbols"], words, (0, 0.02), (0, 0.1)),
        vote(m["n_signs"], chars, (0, 0.1), (0, 0.15)),
        vote(m["n_capitals"], chars, (0, 0.12), (0, 0.3)),
        vote(m["n_shouts"], words, (0, 0.05), (0, 0.2)),
        vote(chars, words, (3.0, 8.5), (2.5, 12)),
        vote(m["n_dup_lines"], lines, (0, 0.1), (0, 0.5)),
        vote(m["n_repeat_words"], words, (0, 0.05), (0, 0.2)),
        vote(m["n_ended_lines"], lines, (0.7, 1), (0.3, 1)),
    ]


def fit(counts: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[float, list[list[float]]]:
    """Log-odds of a good text: the prior, and what each vote of each rule adds.

    ``counts`` has the number of texts per combination of votes. The first guess
    doubts every text that any rule objects to, as defects are of many kinds and
    few texts have several. It also settles which of the two classes is the good one.
    """
    belief = {v: 0.1 if BAD in v else 0.9 for v in counts}
    total = sum(counts.values())
    prior, weights = 0.0, []
    for _ in range(rounds):
        good = sum(n * belief[v] for v, n in counts.items())
        prior = math.log((good + 1) / (total - good + 1))
        weights = []
        for rule in range(len(next(iter(counts), ()))):
            seen = {BAD: [1.0, 1.0], GOOD: [1.0, 1.0]}
            for v, n in counts.items():
                if v[rule] != ABSTAIN:
                    seen[v[rule]][0] += n * belief[v]
                    seen[v[rule]][1] += n * (1 - belief[v])
            if_good, if_bad = (seen[BAD][k] + seen[GOOD][k] for k in (0, 1))
            weights.append([math.log(g / if_good) - math.log(b / if_bad) for g, b in seen.values()] + [0.0])
        before = belief
        belief = {v: 1 / (1 + math.exp(-max(-50, min(50, prior + sum(w[x] for w, x in zip(weights, v, strict=True)))))) for v in counts}
        if max((abs(belief[v] - before[v]) for v in counts), default=0) < 1e-6:
            break
    return prior, weights


def fit_rules(measured: DataFrame) -> tuple[float, list[list[float]]]:
    """Fit the label model on a table with measures ``m``, leaving out texts that fail the base rules."""
    m = F.col("m")
    said = [v.alias(f"v{i}") for i, v in enumerate(votes(m))]
    counts = measured.where(~failed_base(m)).select(*said).groupBy(*[f"v{i}" for i in range(len(said))]).count()
    return fit({tuple(r)[:-1]: r["count"] for r in counts.collect()})


def probability(m: Column, model: tuple[float, list[list[float]]]) -> Column:
    """Probability that a text with measures ``m`` is good."""
    prior, weights = model
    odds = F.lit(prior)
    for said, w in zip(votes(m), weights, strict=False):
        odds = odds + F.element_at(F.array(*map(F.lit, w)), said + 1)
    return 1 / (1 + F.exp(-odds))


def judge(docs: DataFrame) -> DataFrame:
    """Measures, base verdict, quality probability and final verdict of every row."""
    m = F.col("m")
    measured = materialize(docs.select(F.col("doc_id").cast("long"), measures(F.col("text")).alias("m")))
    quality = probability(m, fit_rules(measured))
    return measured.select(
        "doc_id", "m.*", failed_base(m).alias("base_failed"), quality.alias("good_probability"), (~failed_base(m) & (quality >= 0.5)).alias("kept")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged.

    Texts are measured once to fit the model and again to apply it, so that no
    text has to be shuffled or stored.
    """
    # Stored, as the optimizer would else measure a text anew wherever a rule mentions a figure.
    model = fit_rules(materialize(docs.select(measures(F.col("text")).alias("m"))))
    return docs.where(let(measures(F.col("text")), lambda m: ~failed_base(m) & (probability(m, model) >= 0.5)))
