"""Mix data sources to target weights using deterministic hash-based sampling.

Each document gets a sampling hash (`draw`) from its id. All documents of a source are repeated for a
whole number of epochs, and those whose hash is below the source's threshold get one extra copy. The
threshold is found with a histogram of word counts over the leading hash bits, refining only the bucket
that contains the target. Documents are never sorted, and the sample for a smaller budget is always a
subset of the sample for a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custometry.execution import (
    broadcast_if_small,
    materialize_and_count,
    create_local_df,
    skew_safe_join,
    materialize,
    measure,
    union_all,
)
from custometry.functions.numeric import flag, coalesce_zero, integer_divide
from custometry.llm.corpus import pack_columns, text_or_empty, extract_words
from custometry.operators.ordering import add_rank, add_running_totals

SAMPLING_HASH_BITS = 56
BUCKET_BITS = 8

Weighting = Callable[[DataFrame], DataFrame]
"""A function that adds a `weight` column to a DataFrame of `source` and `source_size`."""


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that looks up each source in `weights`. Unlisted sources are treated as weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_local_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return skew_safe_join(
            sources, broadcast_if_small(weights_df, len(weights)), ["source"]
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `cycle` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = add_rank(sources, [], [F.asc_nulls_last("source")], "rank")
        return ranked.withColumn(
            "weight", F.lit(list(cycle))[(F.col("rank") - 1) % len(cycle)]
        )

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """Sampling quotas for each source and budget."""

    sizes: DataFrame
    """One row per document: `doc_id`, `source`, `size` (word count) and `draw` (sampling hash)."""
    quotas: DataFrame
    """One row per source and `budget`: `source_size`, `target`, full `epochs` and the `threshold` for an extra copy."""
    budgets: tuple[float, ...]
    n_sources: int
    seed: int

    def _with_copies(self, hashed_docs: DataFrame, budget: float | None) -> DataFrame:
        budget = self.budgets[-1] if budget is None else budget
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self.budgets}, not for {budget}."
            )
        quotas = broadcast_if_small(
            self.quotas.filter(F.col("budget") == budget), self.n_sources
        )
        copies = F.col("epochs") + flag(F.col("draw") < F.col("threshold"))
        return skew_safe_join(hashed_docs, quotas, ["source"], "inner").withColumn(
            "copies", copies.cast("int")
        )

    def by_document(self, budget: float | None = None) -> DataFrame:
        """Return each document's `copies` and sampled word count (`taken`). Defaults to the largest budget."""
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        with_copies = self._with_copies(self.sizes, budget)
        return with_copies.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def apply(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Return the mixed corpus, with each row of `docs` emitted unchanged once per planned copy."""
        with_copies = self._with_copies(
            pack_columns(docs, "source", _sampling_hash(self.seed)), budget
        )
        return with_copies.select(
            "row", F.explode(F.array_repeat(F.lit(0), "copies"))
        ).select("row.*")


def _sampling_hash(seed: int) -> Column:
    sampling_key = F.coalesce(
        F.col("doc_id").cast("bigint"), F.xxhash64(text_or_empty())
    )
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), sampling_key), 64 - SAMPLING_HASH_BITS
    ).alias("draw")


def _compute_capped_targets(
    sources: DataFrame, total_words: int, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute the `target` per source and `budget` by water-filling: min(cap, weight * shared level).

    Sources saturate in ascending order of cap / weight. Capping any prefix of that order and
    distributing the remaining budget by weight gives a candidate level; the true level is the maximum.
    """
    weight, cap = F.col("weight"), F.col("cap")
    sources = sources.withColumns(
        {
            "weight": F.greatest(weight, F.lit(0.0)),
            "cap": F.col("source_size") * max_epochs,
        }
    )
    running_totals = add_running_totals(
        sources.filter(weight > 0), [], [cap / weight, "source"], ["cap", "weight"]
    )
    uncapped_weight = F.greatest(F.col("weight_total") - F.col("weight_before"), weight)
    levels = running_totals.agg(
        *(
            F.max((budget * total_words - F.col("cap_before")) / uncapped_weight)
            for budget in budgets
        )
    ).first()
    targets = (
        F.struct(
            F.lit(budget).alias("budget"),
            F.least(cap.cast("double"), weight * (level or 0.0)).alias("target"),
        )
        for budget, level in zip(budgets, levels)
    )
    return sources.select("source", "source_size", F.inline(F.array(*targets)))


def _find_sampling_thresholds(
    sizes: DataFrame, targets: DataFrame, n_pending: int
) -> DataFrame:
    """For each `source` and `budget` in `targets`, find the hash threshold that samples closest to `rest` words.

    Each pass scans only the documents in the previous pass's boundary buckets. A search ends when its
    boundary bucket contains a single hash value. Window partitions have one row per bucket, 256 at most.
    """
    remaining_words = F.col("rest")
    bucket_words = F.col("words")
    words_before = F.col("before")
    preceding_buckets = (
        Window.partitionBy("source", "prefix")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = sizes.filter(F.col("size") > 0).select("source", "draw", "size")
    pending = targets.withColumn("prefix", F.lit(0).cast("bigint"))
    resolved_dfs = []
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        histogram = (
            candidates.groupBy("source", F.shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn("prefix", F.shiftright("bucket", BUCKET_BITS))
            .withColumn(
                "before", coalesce_zero(F.sum(bucket_words).over(preceding_buckets))
            )
        )
        threshold = F.when(
            F.col("low") == F.col("high"),
            F.col("low") + flag((remaining_words - words_before) * 2 > bucket_words),
        )
        boundaries = (
            skew_safe_join(
                histogram,
                broadcast_if_small(pending, n_pending),
                ["source", "prefix"],
                "inner",
            )
            .filter(
                (words_before <= remaining_words)
                & (remaining_words < words_before + bucket_words)
            )
            .withColumns(
                {
                    "prefix": F.col("bucket"),
                    "rest": remaining_words - words_before,
                    "threshold": threshold,
                }
            )
        )
        boundaries, metrics = measure(
            boundaries, unsettled=F.count_if(F.col("threshold").isNull())
        )
        resolved_dfs.append(
            boundaries.filter(F.col("threshold").isNotNull()).select(
                "source", "budget", "threshold"
            )
        )
        if not (n_pending := metrics["unsettled"]):
            break
        pending = boundaries.filter(F.col("threshold").isNull()).select(
            "source", "budget", "prefix", "rest"
        )
        bucketed = candidates.withColumn("prefix", F.shiftright("draw", shift))
        pending_buckets = broadcast_if_small(pending, n_pending)
        candidates = materialize(
            skew_safe_join(bucketed, pending_buckets, ["source", "prefix"], "left_semi")
        )
    return union_all(resolved_dfs)


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate each budget, given as a multiple of the corpus word count, across sources by weight.

    Each source is capped at `max_epochs` times its word count, and the excess is redistributed to the
    others. Documents are never split, so a source misses its target by at most half a document.

    A null source is treated as its own group. Null and negative weights count as 0. Null text has zero
    words, and a source with no words contributes nothing. Rows with the same id share a sampling hash
    and are sampled together; rows with a null id are hashed by text. Empty input yields an empty mix.
    """
    budgets = tuple(sorted(set(map(float, budgets))))
    if not budgets or budgets[0] < 0 or max_epochs < 1:
        raise ValueError("A mix needs budgets of 0 or more, and at least one epoch.")
    word_count = F.size(extract_words(text_or_empty())).cast("bigint").alias("size")
    sizes, corpus_metrics = measure(
        docs.select("doc_id", "source", word_count, _sampling_hash(seed)),
        words=F.sum("size"),
    )
    sources, n_sources = materialize_and_count(
        weighting(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )

    target_words = F.round("target").cast("bigint")
    words_per_epoch = F.greatest("source_size", F.lit(1))
    targets = _compute_capped_targets(
        sources, corpus_metrics["words"] or 0, budgets, max_epochs
    ).withColumns(
        {
            "epochs": integer_divide(target_words, words_per_epoch),
            "rest": target_words % words_per_epoch,
        }
    )
    n_targets = n_sources * len(budgets)
    thresholds = _find_sampling_thresholds(
        sizes,
        targets.filter(F.col("rest") > 0).select("source", "budget", "rest"),
        n_targets,
    )
    quotas = skew_safe_join(
        targets, broadcast_if_small(thresholds, n_targets), ["source", "budget"]
    )
    quotas = quotas.withColumn("threshold", coalesce_zero("threshold")).drop("rest")
    return MixPlan(sizes, materialize(quotas), budgets, n_sources, seed)
