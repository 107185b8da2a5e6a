"""Quality filtering by weak supervision.

Rules look at a few measures of a text, and each votes good or bad or
abstains.  No rule decides alone.  Expectation-maximisation finds how often
each rule is right when it votes, from nothing but how the rules agree over
the whole corpus, and a document stays if the posterior probability that it is
good, given all its votes, reaches a threshold.

Documents with the same votes are alike to the model, so it is fitted to the
counts of the distinct vote patterns: at most 3 to the power of the number of
rules rows, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.shared import settle

#: Greatest share of good documents that a rule may call bad.
FALSE_ALARMS = 0.002
_SPACES = " \t\n\x0b\f\r"


def measure(docs: DataFrame, text_column: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all, by default) of each row as struct ``row``, and its struct ``measures``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_capitals`` (A-Z), ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words`` (words inside three-word windows found at least twice
    in the text, the first find included).  A null text has none of anything.
    """
    text = F.coalesce(F.col("_t"), F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    # Window hashes with their positions, sorted: equal windows become neighbours.
    keyed = F.sort_array(F.transform(
        F.slice("_w", F.lit(1), F.greatest(F.size("_w") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get("_w", i + 1), F.get("_w", i + 2)).alias("h"), i.alias("i"))))
    repeated = F.sort_array(F.transform(
        F.filter(F.col("_k"), lambda k, i: (k["h"] == F.get("_k", i + 1)["h"]) | (k["h"] == F.get("_k", i - 1)["h"])),
        lambda k: k["i"]))
    covered = F.aggregate(
        repeated, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, i: F.struct((i + 3).alias("end"), (s["n"] + i + 3 - F.greatest(s["end"], i)).alias("n")),
        lambda s: s["n"])
    row = F.struct(*(docs[c] for c in (docs.columns if keep is None else keep)))
    return (
        docs.select(row.alias("row"), docs[text_column].alias("_t"))
        .withColumn("_w", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
            F.split(trimmed, r"[ \t-\r]+")))
        .withColumn("_lines", lines)
        .withColumn("_k", keyed)
        .select("row", F.struct(*(c.cast("long").alias(name) for name, c in {
            "n_words": F.size("_w"),
            "word_chars": F.length(F.array_join("_w", "")),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"[A-Z]")),
            "n_lines": F.size("_lines"),
            "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
            "n_repeat_words": covered,
        }.items())).alias("measures"))
    )


def standard_rules() -> Mapping[str, tuple[Column, Column]]:
    """Rules over ``measures``: for each, when it votes bad and when it votes good; else it abstains."""
    m = F.col("measures")
    chars, words, lines = (F.greatest(m[c], F.lit(1)) for c in ("word_chars", "n_words", "n_lines"))
    symbols, capitals = m["n_symbols"] / chars, m["n_capitals"] / chars
    repeats, copies, length = m["n_repeat_words"] / words, m["n_dup_lines"] / lines, m["word_chars"] / words
    return {
        "symbols": (symbols > 0.05, symbols < 0.01),
        "capitals": (capitals > 0.25, capitals < 0.08),
        "repeated_words": (repeats > 0.3, repeats < 0.1),
        "repeated_lines": ((copies > 0.4) & (m["n_dup_lines"] > 2), (copies == 0) & (lines > 2)),
        "word_length": ((length > 12) | (length < 2.5), length.between(3.5, 9)),
    }


def fit_votes(patterns: Mapping[tuple[int, ...], int], false_alarms: float = FALSE_ALARMS,
              rounds: int = 200) -> tuple[float, list[dict[int, tuple]]]:
    """Expectation-maximisation over vote patterns (-1 bad, 0 abstains, 1 good) and how many rows have each.

    Returns the share of good documents and, per rule, the probabilities of
    each vote given a good and given a bad document, among the documents it
    votes on: abstaining says nothing.  It starts from the guess that any bad
    vote is right, and one made-up row per vote and class keeps every
    probability above zero.  Kinds of bad documents that trip one rule each
    would otherwise look like good ones on which the other rules agree, so a
    rule's bad votes on good documents are held to at most ``false_alarms``.
    """
    good = {p: 0.05 if -1 in p else 0.95 for p in patterns}
    rules = range(len(next(iter(patterns), ())))
    for _ in range(rounds):
        total = sum(patterns.values())
        share = (sum(n * good[p] for p, n in patterns.items()) + 1) / (total + 2)
        votes = []
        for r in rules:
            seen = {v: [1.0, 1.0] for v in (-1, 1)}
            for p, n in ((p, n) for p, n in patterns.items() if p[r]):
                seen[p[r]][0] += n * good[p]
                seen[p[r]][1] += n * (1 - good[p])
            sums = [sum(s[c] for s in seen.values()) for c in (0, 1)]
            alarm = min(seen[-1][0] / sums[0], false_alarms)
            found = seen[-1][1] / sums[1]
            votes.append({-1: (alarm, max(found, alarm)), 1: (1 - alarm, 1 - max(found, alarm))})
        before = good
        good = {p: 1 / (1 + math.exp(-_log_odds(share, votes, p))) for p in patterns}
        if all(abs(good[p] - before[p]) < 1e-6 for p in patterns):
            break
    return share, votes


def _log_odds(share: float, votes: list[dict[int, tuple]], pattern: Sequence[int]) -> float:
    odds = math.log(share / (1 - share)) + sum(
        math.log(v[p][0] / v[p][1]) for v, p in zip(votes, pattern, strict=True) if p)
    return max(-700.0, min(700.0, odds))


def judge(docs: DataFrame, text_column: str = "text", keep: Sequence[str] | None = None,
          rules: Mapping[str, tuple[Column, Column]] | None = None) -> DataFrame:
    """``row``, ``measures``, ``votes`` (struct of -1, 0 or 1 per rule) and ``p_good`` for every input row.

    ``row`` holds the columns ``keep``, all by default.  Rows are measured
    once and stored; repeated rows are judged alike, an empty table gives an
    empty result.
    """
    rules = standard_rules() if rules is None else rules
    votes = F.struct(*(F.when(bad, -1).when(good, 1).otherwise(0).alias(n) for n, (bad, good) in rules.items()))
    judged = settle(measure(docs, text_column, keep).withColumn("votes", votes), "quality_votes")
    counts = judged.groupBy(*(F.col("votes")[n].alias(f"v{i}") for i, n in enumerate(rules))).count().collect()
    patterns = {tuple(r)[:-1]: r["count"] for r in counts}
    if not patterns:
        return judged.withColumn("p_good", F.lit(None).cast("double"))
    share, model = fit_votes(patterns)
    odds = F.lit(math.log(share / (1 - share)))
    for name, vote in zip(rules, model, strict=True):
        low, high = (F.lit(math.log(vote[v][0] / vote[v][1])) for v in (-1, 1))
        own = F.col("votes")[name]
        odds = odds + F.when(own < 0, low).when(own > 0, high).otherwise(0)
    return judged.withColumn("p_good", 1 / (1 + F.exp(-odds)))
