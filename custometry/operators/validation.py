"""Score ranking and model validation: discrimination, calibration and buyer profiling."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.execution import materialize, measure
from custometry.functions.dates import truncate_to_day, timestamp_ntz_literal
from custometry.functions.numeric import (
    to_wide_decimal,
    coalesce_zero,
    integer_divide,
    ratio,
    rounded_ratio,
)
from custometry.functions.stats import two_sided_p_value
from custometry.operators.ordering import (
    build_cumulative_histogram,
    interpolate_quantile,
    add_rank,
    add_running_totals,
    select_top_fraction,
)

SCORE_COL = "propensity_score"


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a score in [0, 1], which also excludes null and NaN."""
    return scores.filter(F.col(SCORE_COL).between(0.0, 1.0))


def rank_by_score(
    scores: DataFrame, group_cols: Sequence[str] = (), size: str | None = None
) -> DataFrame:
    """Add `call_rank` by descending score within each group, breaking ties by ascending entity id."""
    return add_rank(
        scores,
        group_cols,
        [F.col(SCORE_COL).desc_nulls_last(), "entity_id"],
        "call_rank",
        size,
    )


def compute_roc_auc(
    scores: DataFrame,
    positives: Column,
    negatives: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return `positives`, `negatives` and the exact `auc` per group; `auc` is null if either class is missing.

    The `positives` and `negatives` arguments give each row's class counts. The AUC is the fraction of
    concordant positive-negative pairs, with ties counting as half. Aggregating by distinct score
    avoids a pairwise join and collapses heavily tied scores into a single row.
    """
    histogram = scores.groupBy(*group_cols, SCORE_COL).agg(
        F.sum(positives).alias("won"), F.sum(negatives).alias("lost")
    )
    doubled_u_statistic = F.sum(
        to_wide_decimal("won") * (2 * F.col("lost_before") + F.col("lost"))
    )
    return (
        add_running_totals(histogram, group_cols, [SCORE_COL], ["lost"])
        .groupBy(*group_cols)
        .agg(
            coalesce_zero(F.sum("won")).alias("positives"),
            coalesce_zero(F.sum("lost")).alias("negatives"),
            ratio(
                doubled_u_statistic, to_wide_decimal(F.sum("won")) * F.sum("lost") * 2
            ).alias("auc"),
        )
    )


def ntile_from_rank(rank: Column, size: Column, n_buckets: int) -> Column:
    """Map a rank to its `ntile` bucket. Bucket sizes differ by at most one, with larger buckets first."""
    base_size = integer_divide(size, n_buckets)
    n_large_buckets = size % n_buckets
    large_bucket_index = F.when(
        rank <= n_large_buckets * (base_size + 1),
        integer_divide(rank - 1, base_size + 1),
    )
    return (
        large_bucket_index.otherwise(
            integer_divide(rank - 1 - n_large_buckets, base_size)
        )
        + 1
    ).cast("int")


def compute_calibration_deciles(
    scores: DataFrame, label_col: str, n_buckets: int = 10, corrected: str | None = None
) -> DataFrame:
    """Compare the mean score with the observed rate of the binary `label_col`, bucketed by descending score.

    An `over_prediction_factor` far from 1 means the scores are poorly calibrated, even if they rank well.
    If `corrected` names a column of corrected scores, its factor over the same buckets is added as
    `corrected_factor`.
    """
    corrected_cols = [corrected] if corrected else []
    ranked = rank_by_score(
        scores.select("entity_id", SCORE_COL, label_col, *corrected_cols),
        size="n_scored",
    )
    # Sum as decimal so the result is independent of partitioning, even on a rounding tie.
    n = F.count("*")
    n_positives = F.sum(label_col)
    score_sum = F.sum(F.col(SCORE_COL).cast("decimal(18,17)"))
    return ranked.groupBy(
        ntile_from_rank(F.col("call_rank"), F.col("n_scored"), n_buckets).alias(
            "score_decile"
        )
    ).agg(
        n.alias("n"),
        _rounded_mean(score_sum, n, 4).alias("mean_predicted"),
        rounded_ratio(n_positives, n, 4).alias("observed_rate"),
        _rounded_mean(score_sum, n_positives, 2).alias("over_prediction_factor"),
        *(
            F.round(ratio(F.sum(name), n_positives), 2).alias("corrected_factor")
            for name in corrected_cols
        ),
    )


def _rounded_mean(total: Column, count: Column, digits: int) -> Column:
    """Apply `rounded_ratio` to a high-precision, non-negative decimal total.

    The total is truncated to six decimal places, as further digits cannot affect the rounded result.
    """
    return rounded_ratio(F.floor(total, 6), count, digits)


def compute_score_distribution(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return `n`, `mean_score` and the exact quartiles `p25`, `p50` and `p75` per group."""
    return (
        build_cumulative_histogram(scores, group_cols, SCORE_COL)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n"),
            (F.sum(F.col(SCORE_COL) * F.col("n")) / F.sum("n")).alias("mean_score"),
            *(
                interpolate_quantile(SCORE_COL, percentile / 100).alias(
                    f"p{percentile}"
                )
                for percentile in (25, 50, 75)
            ),
        )
    )


def profile_segments(
    entities: DataFrame,
    wins: DataFrame,
    segment_col: str,
    families: Sequence[str],
    recent_from: date,
) -> DataFrame:
    """Compute the conversion rate and the shares of all wins and recent wins per family and segment.

    `wins` is the output of `pivot_win_dates`.
    """
    count_exprs = {
        f"wins_{i}": F.count(F.col("won_on")[i]) for i in range(len(families))
    }
    count_exprs |= {
        f"recent_{i}": F.count_if(F.col("won_on")[i] >= recent_from)
        for i in range(len(families))
    }
    segment_counts, totals = measure(
        entities.join(wins, "entity_id", "left")
        .groupBy(segment_col)
        .agg(
            F.count("*").alias("n_entities"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        ),
        **{name: coalesce_zero(F.sum(name)) for name in count_exprs},
    )
    profiles = [
        F.struct(
            F.lit(family).alias("product_family"),
            segment_col,
            "n_entities",
            F.col(f"wins_{i}").alias("wins"),
            F.col(f"recent_{i}").alias("recent_wins"),
            ratio(f"wins_{i}", "n_entities").alias("conversion_rate"),
            ratio(f"wins_{i}", totals[f"wins_{i}"]).alias("share_of_wins"),
            ratio(f"recent_{i}", totals[f"recent_{i}"]).alias("share_of_recent_wins"),
        )
        for i, family in enumerate(families)
    ]
    return segment_counts.select(F.inline(F.array(*profiles)))


def classify_top_prospects(
    prospects: DataFrame,
    activities: DataFrame,
    as_of: date,
    top_fraction: float = 0.1,
    dormant_days: int = 730,
) -> DataFrame:
    """Classify the top-scoring fraction of one family's prospects by their sales contact history."""
    prospects = materialize(prospects.select("product_family", "entity_id", SCORE_COL))
    top_prospects = select_top_fraction(
        prospects,
        ["product_family"],
        SCORE_COL,
        "entity_id",
        top_fraction,
        "call_rank",
        "n_prospects",
    )
    contacts = (
        activities.filter(F.col("activity_ts") < timestamp_ntz_literal(as_of))
        .groupBy(F.col("account_id").alias("entity_id"))
        .agg(
            F.count_distinct("activity_id").alias("contacts"),
            truncate_to_day(F.max("activity_ts")).alias("last_contact_date"),
        )
    )
    contact_count = coalesce_zero("contacts")
    days_since_contact = F.datediff(F.lit(as_of), "last_contact_date")
    whitespace_class = (
        F.when(contact_count == 0, "never_contacted")
        .when(
            (contact_count == 1) & (days_since_contact > dormant_days),
            "contacted_once_dormant",
        )
        .otherwise("worked")
    )
    return top_prospects.join(contacts, "entity_id", "left").select(
        "entity_id",
        "call_rank",
        contact_count.alias("contact_count"),
        "last_contact_date",
        whitespace_class.alias("whitespace_class"),
    )


def compare_customer_bases(
    customers: DataFrame, in_a: Column, in_b: Column, segment_col: str
) -> DataFrame:
    """Run a pooled two-proportion z-test on each segment's share of two customer bases.

    `customers` must have one row per customer. The test assumes independent samples, so the overlap
    is reported as `n_shared`.
    """
    segment_counts, totals = measure(
        customers.filter(in_a | in_b)
        .groupBy(segment_col)
        .agg(
            F.count_if(in_a).alias("n_a"),
            F.count_if(in_b).alias("n_b"),
            F.count_if(in_a & in_b).alias("n_shared"),
        ),
        a=coalesce_zero(F.sum("n_a")),
        b=coalesce_zero(F.sum("n_b")),
    )
    share_a = ratio("n_a", totals["a"])
    share_b = ratio("n_b", totals["b"])
    pooled_share = ratio(F.col("n_a") + F.col("n_b"), totals["a"] + totals["b"])
    standard_error = F.sqrt(
        pooled_share
        * (1 - pooled_share)
        * (ratio(1, totals["a"]) + ratio(1, totals["b"]))
    )
    z_scores = segment_counts.withColumns(
        {
            "share_a": share_a,
            "share_b": share_b,
            "z": ratio(share_a - share_b, standard_error),
        }
    )
    return z_scores.withColumn("p_value", F.round(two_sided_p_value("z"), 4))


def compute_prior_contact_rate(wins: DataFrame, activities: DataFrame) -> DataFrame:
    """Compute the share of each family's wins that were preceded by an outbound contact.

    A high share indicates selection bias: a model learns sales targeting as much as product demand.
    """
    first_contacts = (
        activities.filter(F.col("direction") == "outbound")
        .groupBy(F.col("account_id").alias("entity_id"))
        .agg(truncate_to_day(F.min("activity_ts")).alias("first_call"))
    )
    counts = (
        wins.join(first_contacts, "entity_id", "left")
        .groupBy("product_family")
        .agg(
            F.count("*").alias("wins"),
            F.count_if(F.col("first_call") < F.col("won_on")).alias("contacted_before"),
        )
    )
    return counts.withColumn("contacted_share", ratio("contacted_before", "wins"))
