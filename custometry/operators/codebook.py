"""Profiling and consolidation of a large status codebook, based on observed usage rather than code names."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custometry.execution import (
    skew_safe_join,
    materialize,
    broadcast_aggregate_if_small,
)
from custometry.functions.levels import level_name
from custometry.functions.numeric import (
    flag,
    coalesce_zero,
    integer_divide,
    ratio,
    rounded_pct,
)
from custometry.functions.stats import mode_by_count
from custometry.operators.clustering import cluster_points, build_sparse_vectors
from custometry.operators.ordering import interpolate_quantile, add_running_totals

STATUS_TYPE_COL = "status_type_id"
UNMAPPED = "UNMAPPED"
SHORT_HOLD_DAYS = 30
RESERVATION_DAYS = 365


def add_status_durations(statuses: DataFrame, as_of: date) -> DataFrame:
    """Add `duration_days`. Open records are measured to `as_of`, as excluding them would hide the longest durations."""
    return statuses.withColumn(
        "duration_days", F.datediff(F.coalesce("valid_to", F.lit(as_of)), "valid_from")
    )


def duration_tier(days: Column) -> Column:
    """Map a duration in days to its tier label, or null if the duration is null."""
    return (
        F.when(days <= SHORT_HOLD_DAYS, "short_hold")
        .when(days <= RESERVATION_DAYS, "reservation")
        .when(days > RESERVATION_DAYS, "long_term_assignment")
    )


def profile_status_types(
    durations: DataFrame, group_cols: Sequence[str] = (STATUS_TYPE_COL,)
) -> DataFrame:
    """Compute `record_count`, dominant role and team, median and p90 days, and `duration_tier` per status type.

    Records are counted by role, by team and by duration in a single pass. Modes and exact
    percentiles are derived from those counts, so a very frequent type does not cause skew.
    """
    profile_cols = ["applied_by_role", "team", "duration_days"]

    def mask_other_columns(selected_col: str) -> Column:
        return F.struct(
            *(
                F.when(F.lit(name == selected_col), F.col(name)).alias(name)
                for name in profile_cols
            )
        )

    exploded = durations.select(
        *group_cols, F.inline(F.array(*map(mask_other_columns, profile_cols)))
    )
    counts = exploded.groupBy(*group_cols, *profile_cols).agg(F.count("*").alias("n"))
    percentiles = F.percentile("duration_days", [0.5, 0.9], F.col("n"))
    return counts.groupBy(*group_cols).agg(
        integer_divide(F.sum("n"), len(profile_cols)).alias("record_count"),
        mode_by_count("applied_by_role", "n").alias("dominant_role"),
        mode_by_count("team", "n").alias("dominant_team"),
        percentiles[0].alias("median_days"),
        percentiles[1].alias("p90_days"),
        duration_tier(percentiles[0]).alias("duration_tier"),
    )


def profile_codebook(durations: DataFrame, codebook: DataFrame) -> DataFrame:
    """Return `profile_status_types` for the codebook's used types, with individual and cumulative record shares.

    Types with equal counts get the same cumulative value. The unpartitioned window has only one row per code.
    """
    record_sum = F.sum("record_count")
    grand_total = record_sum.over(Window.partitionBy())
    running_total = record_sum.over(Window.orderBy(F.desc("record_count")))
    return (
        profile_status_types(durations)
        .join(codebook, STATUS_TYPE_COL)
        .withColumns(
            {
                "pct_of_all": rounded_pct("record_count", grand_total, 2),
                "cumulative_pct": rounded_pct(running_total, grand_total, 2),
            }
        )
    )


def build_class_mapping(durations: DataFrame, codebook: DataFrame) -> DataFrame:
    """Map each type in the codebook or the records to a `new_class` built from role, team and duration tier.

    Types that are not in the codebook, or that lack any of the three components, are 'UNMAPPED'.
    """
    class_cols = ["dominant_role", "dominant_team", "duration_tier"]
    known_types = codebook.select(STATUS_TYPE_COL, F.lit(True).alias("listed"))
    class_name = F.concat(
        class_cols[0], F.lit("/"), class_cols[1], F.lit("/"), class_cols[2]
    )
    return (
        profile_status_types(durations)
        .join(known_types, STATUS_TYPE_COL, "full")
        .select(
            STATUS_TYPE_COL,
            coalesce_zero("record_count").alias("record_count"),
            *class_cols,
            F.coalesce(F.when(F.col("listed"), class_name), F.lit(UNMAPPED)).alias(
                "new_class"
            ),
        )
    )


def remap_codes(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add the `new_class` of each record's status type, defaulting to 'UNMAPPED'."""
    mapped_types = mapping.filter(F.col("new_class") != UNMAPPED).select(
        STATUS_TYPE_COL, "new_class"
    )
    return records.join(
        broadcast_aggregate_if_small(mapped_types), STATUS_TYPE_COL, "left"
    ).fillna({"new_class": UNMAPPED})


def compute_duration_tiers(durations: DataFrame, tiers: int = 3) -> DataFrame:
    """Bin durations by exact quantiles into tiers of roughly equal size, and summarize each tier.

    Equal durations fall in the same tier, and `upper_cut` is inclusive.
    """
    days = F.col("duration_days")
    histogram = materialize(
        durations.filter(days.isNotNull())
        .groupBy(days)
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("valid_to").isNull()).alias("n_open"),
        )
    )
    cumulative_counts = add_running_totals(histogram, [], [days], ["n"])
    quantiles = cumulative_counts.agg(
        *(interpolate_quantile(days, Fraction(i, tiers)) for i in range(1, tiers))
    ).first()
    cutoffs = [F.lit(cutoff).cast("double") for cutoff in quantiles]
    return histogram.groupBy(
        sum((flag(days > cutoff) for cutoff in cutoffs), F.lit(1)).alias("tier")
    ).agg(
        F.min(
            F.coalesce(*(F.when(days <= cutoff, cutoff) for cutoff in cutoffs))
        ).alias("upper_cut"),
        F.sum("n").alias("record_count"),
        F.sum("n_open").alias("open_records"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
        ratio(F.sum(days * F.col("n")), F.sum("n")).alias("mean_days"),
    )


def cluster_codes(
    records: DataFrame,
    codebook: DataFrame,
    dimensions: Sequence[str],
    k: int,
    seed: int,
    restarts: int = 4,
) -> tuple[DataFrame, DataFrame]:
    """Cluster the codebook's used types by the distribution of their records over each dimension.

    Returns each type's `cluster_id` and `distance` to its centroid, and each cluster's `mean_share`
    of every observed `behaviour`. Types are weighted equally, regardless of record count.
    """
    counts = (
        records.join(codebook, STATUS_TYPE_COL, "left_semi")
        .groupBy(STATUS_TYPE_COL, *dimensions)
        .agg(F.count("*").alias("n"))
        .select(
            STATUS_TYPE_COL,
            "n",
            F.explode(F.array(*map(level_name, dimensions))).alias("behaviour"),
        )
        .groupBy(STATUS_TYPE_COL, "behaviour")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(counts)
    totals = counts.groupBy(STATUS_TYPE_COL).agg(
        integer_divide(F.sum("n"), len(dimensions)).alias("record_count")
    )
    shares = skew_safe_join(counts, totals, [STATUS_TYPE_COL], "inner").withColumn(
        "share", ratio("n", "record_count")
    )
    # Identical vectors have the same hash, so it serves as their deduplication and join key.
    vector_hash = F.md5(
        F.to_json(F.sort_array(F.collect_list(F.struct("behaviour", "share"))))
    ).alias("point")
    hashed_types = materialize(
        shares.groupBy(STATUS_TYPE_COL, "record_count").agg(vector_hash)
    )
    points = hashed_types.groupBy("point").agg(
        F.count("*").alias("weight"), F.min(STATUS_TYPE_COL).alias(STATUS_TYPE_COL)
    )
    entries = shares.join(points, STATUS_TYPE_COL).withColumnsRenamed(
        {"behaviour": "name", "share": "value"}
    )
    vectors = build_sparse_vectors(materialize(entries), ["point", "weight"])
    clusters = cluster_points(vectors, ["point"], k, seed, restarts).select(
        "point", "cluster_id"
    )
    clustered = materialize(hashed_types.join(clusters, "point").drop("point"))

    cluster_sizes = clustered.groupBy("cluster_id").agg(F.count("*").alias("n_types"))
    shares = shares.select(STATUS_TYPE_COL, "behaviour", "share")
    centroids = (
        shares.join(clustered.join(cluster_sizes, "cluster_id"), STATUS_TYPE_COL)
        .groupBy("cluster_id", "behaviour", "n_types")
        .agg((F.sum("share") / F.col("n_types")).alias("mean_share"))
    )
    assignments = (
        clustered.join(centroids, "cluster_id")
        .join(shares, [STATUS_TYPE_COL, "behaviour"], "left")
        .groupBy(STATUS_TYPE_COL, "record_count", "cluster_id")
        .agg(
            F.sqrt(F.sum((coalesce_zero("share") - F.col("mean_share")) ** 2)).alias(
                "distance"
            )
        )
    )
    return assignments, centroids


def summarize_type_usage(
    records: DataFrame, codebook: DataFrame, dormant_since: date
) -> DataFrame:
    """Add `last_used`, `n_uses` and `is_idle` to each type in the codebook.

    A type is idle if no record starts on or after `dormant_since`, so future-dated records keep it
    active. Records with a null start date count towards `n_uses` but not as recent usage.
    """
    usage = records.groupBy(STATUS_TYPE_COL).agg(
        F.max("valid_from").alias("last_used"), F.count("*").alias("n_uses")
    )
    is_idle = F.coalesce(F.col("last_used") < dormant_since, F.lit(True))
    return codebook.join(usage, STATUS_TYPE_COL, "left").withColumns(
        {"n_uses": coalesce_zero("n_uses"), "is_idle": is_idle}
    )
