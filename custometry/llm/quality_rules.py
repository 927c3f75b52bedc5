"""Quality filtering by weak supervision, combining heuristic rules with an unsupervised label model.

Each rule is a labelling function that votes good, votes bad or abstains. Expectation-maximisation
(Dawid and Skene, 1979) estimates each rule's class-conditional vote probabilities from the agreement
between rules. Documents are then filtered by posterior probability, so a single noisy rule cannot
reject one. Documents are processed with built-in Spark functions only; the model is fitted on
aggregated vote pattern counts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.execution import materialize
from custometry.llm.corpus import (
    WORD_PATTERN,
    covered_length,
    text_or_empty,
    window_hashes,
    extract_words,
)

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PCT = 20

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that for it with as was on be
    der die das und den von zu mit ist nicht ein auf
    le la les de des et un une du en que est
    el los las y del se por con una para
""".split()


class QualityRule(NamedTuple):
    """SQL predicates over the columns of `compute_text_signals`. The rule abstains if neither is true."""

    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote as a column: -1 (bad), 0 (abstain) or 1 (good)."""
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


QUALITY_RULES = {
    "symbols": QualityRule("n_symbols > 0.1 * n_words", "n_symbols <= 0.01 * n_words"),
    "letters": QualityRule(
        "n_letters < 0.75 * word_chars", "n_letters >= 0.9 * word_chars"
    ),
    "plain_words": QualityRule(
        "n_plain_words < 0.6 * n_words", "n_plain_words >= 0.8 * n_words"
    ),
    "capitals": QualityRule("n_capitals > 0.3 * n_letters"),
    "stop_words": QualityRule(
        "n_words >= 30 AND n_stop_words < 2",
        "n_stop_words >= least(6, 1 + n_words / 20)",
    ),
    "word_length": QualityRule("word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    "variety": QualityRule(
        "n_distinct_words < pow(n_words, 0.7)", "n_distinct_words >= pow(n_words, 0.8)"
    ),
    "repeats": QualityRule(
        "n_repeat_words > 0.15 * n_words", "n_repeat_words <= 0.05 * n_words"
    ),
    "duplicate_lines": QualityRule("n_dup_lines > 0.3 * n_lines"),
}


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the words covered by duplicate n-grams. `ngrams` must be sorted by `hash`."""
    duplicates = F.filter(
        ngrams,
        lambda ngram, i: (F.get(ngrams, i - 1)["hash"] == ngram["hash"])
        | (F.get(ngrams, i + 1)["hash"] == ngram["hash"]),
    )
    return covered_length(duplicates["start"], REPEAT_WINDOW)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Compute the per-document counts used by the quality rules. Requires no shuffle."""
    text, words, lines, hashes = map(F.col, ("text", "words", "lines", "hashes"))
    indexed_hashes = F.transform(
        hashes,
        lambda ngram_hash, start: F.struct(
            ngram_hash.alias("hash"), start.alias("start")
        ),
    )
    # Skip the sort in the common case where a text has no duplicate n-grams.
    sorted_ngrams = F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(indexed_hashes)
    ).otherwise(F.array())
    parsed = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumns(
            {
                "words": extract_words(text),
                "lines": F.filter(
                    F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
                ),
            }
        )
        .withColumns(
            {
                "hashes": window_hashes(words, REPEAT_WINDOW),
                "vocabulary": F.array_distinct(words),
            }
        )
        .withColumns(
            {"windows": sorted_ngrams, "word_chars": F.length(F.array_join(words, ""))}
        )
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size(lines),
        "n_letters": F.col("word_chars") - F.regexp_count(text, F.lit(r"[^\p{L}\s]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_plain_words": F.regexp_count(
            text, F.lit(r"""(?<!\S)["(]?[\p{L}\p{M}'’-]++[.,;:!?]?[")]?(?!\S)""")
        ),
        "n_distinct_words": F.size("vocabulary"),
        "n_stop_words": F.size(F.array_intersect("vocabulary", F.lit(STOP_WORDS))),
    }
    return parsed.select(
        "doc_id", *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's vote probabilities given a good or bad document."""

    good_share: float
    on_good: Sequence[Mapping[int, float]]
    on_bad: Sequence[Mapping[int, float]]

    def _weights(self) -> list[dict[int, float]]:
        rule_probs = zip(self.on_good, self.on_bad)
        return [
            {vote: math.log(good[vote] / bad[vote]) for vote in VOTES}
            for good, bad in rule_probs
        ]

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        prior = self.good_share
        rule_probs = zip(self.on_good, self.on_bad)
        return [
            (prior * good[GOOD] + (1 - prior) * bad[BAD])
            / (1 - prior * good[ABSTAIN] - (1 - prior) * bad[ABSTAIN])
            for good, bad in rule_probs
        ]

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document is good given its votes."""
        joint_good = self.good_share * math.prod(
            probs[vote] for probs, vote in zip(self.on_good, votes)
        )
        joint_bad = (1 - self.good_share) * math.prod(
            probs[vote] for probs, vote in zip(self.on_bad, votes)
        )
        return joint_good / (joint_good + joint_bad)

    def posterior_column(self, votes: Column) -> Column:
        """Return `posterior` as a Spark expression over an array column of votes."""
        logit = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule_index, weights in enumerate(self._weights()):
            logit += F.lit([weights[vote] for vote in VOTES])[votes[rule_index] - BAD]
        return 1 / (1 + F.exp(-logit))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int, iterations: int = 100
) -> LabelModel:
    """Fit a label model by expectation-maximisation from the document count of each vote pattern.

    Vote probabilities are smoothed with pseudo-counts that assume 80% rule accuracy, which determines
    which latent class is the good one. The pseudo-counts total 1% of the corpus (at least 10), so that
    a corpus of only good documents is not split into two classes by an irrelevant difference.
    """
    prior_strength = max(10.0, sum(pattern_counts.values()) / 100)
    vote_prior = {GOOD: 0.64, ABSTAIN: 0.2, BAD: 0.16}

    def estimate_vote_probs(
        weights: Mapping[tuple[int, ...], float], label: int
    ) -> list[dict[int, float]]:
        counts = [
            {vote: prior_strength * vote_prior[vote * label] for vote in VOTES}
            for _ in range(n_rules)
        ]
        for votes, weight in weights.items():
            for rule_counts, vote in zip(counts, votes):
                rule_counts[vote] += weight
        return [
            {
                vote: count / sum(rule_counts.values())
                for vote, count in rule_counts.items()
            }
            for rule_counts in counts
        ]

    model = LabelModel(0.5, estimate_vote_probs({}, GOOD), estimate_vote_probs({}, BAD))
    for _ in range(iterations):
        expected_good = {
            votes: n * model.posterior(votes)
            for votes, n in sorted(pattern_counts.items())
        }
        expected_bad = {
            votes: pattern_counts[votes] - weight
            for votes, weight in expected_good.items()
        }
        good_share = (sum(expected_good.values()) + 1) / (
            sum(pattern_counts.values()) + 2
        )
        model = LabelModel(
            good_share,
            estimate_vote_probs(expected_good, GOOD),
            estimate_vote_probs(expected_bad, BAD),
        )
    return model


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each document's text signals, rule `votes`, `quality_probability` and `kept` flag.

    Texts with fewer than 10 words, or with over 20% of their words in duplicate n-grams, are flagged
    `base_failed` and never kept. This includes null and empty texts, whose counts are 0. The
    `min_probability` threshold is inclusive. Duplicate rows get the same result and each counts towards
    the fit. Empty input yields an empty result. At most 3 ** len(rules) vote patterns are collected
    to the driver.
    """
    signals = materialize(
        compute_text_signals(docs).withColumn(
            "votes", F.array(*(rule.vote() for rule in rules.values()))
        )
    )
    pattern_counts = {
        tuple(votes): n for votes, n in signals.groupBy("votes").count().collect()
    }
    probability = fit_label_model(pattern_counts, len(rules)).posterior_column(
        F.col("votes")
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * n_words
    )
    is_kept = ~base_failed & (probability >= min_probability)
    return signals.withColumns(
        {
            "base_failed": base_failed,
            "quality_probability": probability,
            "kept": is_kept,
        }
    )
