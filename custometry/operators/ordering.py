"""Exact ranks, running totals and quantiles within groups of any size.

A window function sends each group to a single task. These operators range-partition on the group
and sort keys instead, so a large group spans many tasks. Each partition is processed independently
and then offset by the totals of the preceding partitions. The partitioned data is checkpointed
because range boundaries are resampled whenever a plan is recomputed.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from custometry.execution import (
    broadcast_if_small,
    materialize_and_count,
    skew_safe_join,
    materialize,
    broadcast_aggregate_if_small,
)
from custometry.functions.numeric import (
    as_column,
    as_fraction,
    coalesce_zero,
    integer_divide,
    ceil_share,
)

MAX_GROUP_ROWS_CONF = "spark.custometry.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

SortColumns = Sequence[Column | str]
_SKETCH_ACCURACY = 200
_SLICE, _POSITION = "_slice", "_position"


def _checkpoint_with_partition_ids(partitioned_df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint range-partitioned rows with their partition ID, and return them with the partition count.

    Adaptive query execution coalesces small partitions, so if only one remains, the data fits
    in a single task and no cross-partition offsets are needed.
    """
    checkpointed_df = materialize(
        partitioned_df.withColumn(_SLICE, F.spark_partition_id())
    )
    return checkpointed_df, checkpointed_df.rdd.getNumPartitions()


def _build_window_sums(
    window: WindowSpec, amount_cols: Sequence[str]
) -> dict[str, Column]:
    """Build `<amount>_before` and `<amount>_total` expressions over an ordered window."""
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{name}_{suffix}": coalesce_zero(F.sum(name).over(frame))
        for name in amount_cols
        for suffix, frame in frames.items()
    }


def add_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortColumns,
    rank_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Add a consecutive 1-based rank within each group as `rank_col`, and optionally the group size as `size_col`.

    `order_by` must end in a unique key, which also lets tied values span partitions. The rows
    are shuffled once.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    partitioned_df, n_partitions = _checkpoint_with_partition_ids(
        sorted_df.withColumn(_POSITION, F.monotonically_increasing_id())
    )
    partition_keys = [_SLICE, *group_cols]
    if n_partitions > 1:
        partition_stats = partitioned_df.groupBy(*partition_keys).agg(
            F.count("*").alias("_rows"), F.min(_POSITION).alias("_first")
        )
        offsets_df = partition_stats.withColumns(
            _build_window_sums(
                Window.partitionBy(*group_cols).orderBy(_SLICE), ["_rows"]
            )
        )
        partitioned_df = skew_safe_join(
            partitioned_df,
            broadcast_aggregate_if_small(offsets_df),
            partition_keys,
            "inner",
        )
        base_position = F.col("_first") - F.col("_rows_before")
        group_size = F.col("_rows_total")
    else:
        group_window = Window.partitionBy(*partition_keys)
        base_position = F.min(_POSITION).over(group_window)
        group_size = F.count("*").over(group_window)
    return partitioned_df.select(
        *df.columns,
        (F.col(_POSITION) - base_position + 1).alias(rank_col),
        *([group_size.alias(size_col)] if size_col else []),
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortColumns,
    amount_cols: Sequence[str],
) -> DataFrame:
    """For each amount column, add `<amount>_before` (the sum of the group's preceding rows) and `<amount>_total`.

    `order_by` must be unique within a group.
    """
    partitioned_df, n_partitions = _checkpoint_with_partition_ids(
        df.repartitionByRange(*group_cols, *order_by)
    )
    partition_keys = [_SLICE, *group_cols]
    local_sums = _build_window_sums(
        Window.partitionBy(*partition_keys).orderBy(*order_by), amount_cols
    )
    if n_partitions <= 1:
        return partitioned_df.withColumns(local_sums).drop(_SLICE)

    # Only groups that cross a partition boundary need an offset, so there are at most two rows per partition.
    group_window = Window.partitionBy(*group_cols)
    subtotal_cols = [f"_{name}" for name in amount_cols]
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*(F.sum(name).alias(f"_{name}") for name in amount_cols))
        .withColumns(
            {
                **_build_window_sums(group_window.orderBy(_SLICE), subtotal_cols),
                "_pieces": F.count("*").over(group_window),
            }
        )
        .filter(F.col("_pieces") > 1)
    )
    # Repartition by ID: hash partitioning would send several range partitions to one task and leave others idle.
    joined_df = skew_safe_join(
        partitioned_df.repartitionById(n_partitions, _SLICE).withColumns(local_sums),
        broadcast_aggregate_if_small(offsets_df),
        partition_keys,
    )
    return joined_df.select(
        *df.columns,
        *(
            (F.col(f"{name}_before") + coalesce_zero(f"_{name}_before")).alias(
                f"{name}_before"
            )
            for name in amount_cols
        ),
        *(
            F.coalesce(f"_{name}_total", f"{name}_total").alias(f"{name}_total")
            for name in amount_cols
        ),
    )


def add_rank_and_lead(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortColumns,
    rank_col: str,
    lead_cols: Mapping[str, str],
) -> DataFrame:
    """Add each row's rank in its group and the next row's values; `lead_cols` maps output to source columns.

    Intended for many small groups, which use a single window. Groups larger than
    `spark.custometry.maxGroupRows` are ranked separately using range partitioning.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    window_exprs = {rank_col: F.row_number().over(window).cast("bigint")}
    window_exprs |= {
        name: F.lead(source).over(window) for name, source in lead_cols.items()
    }

    max_group_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS))
    )
    group_sizes = df.groupBy(*group_cols).agg(F.count("*").alias("_rows"))
    oversized_keys, n_oversized = materialize_and_count(
        group_sizes.filter(F.col("_rows") > max_group_rows).select(*group_cols)
    )
    if not n_oversized:
        return df.withColumns(window_exprs)

    oversized_keys = broadcast_if_small(oversized_keys, n_oversized)
    large_groups_df = add_rank(
        skew_safe_join(df, oversized_keys, group_cols, "left_semi"),
        group_cols,
        order_by,
        rank_col,
    )
    lead_df = large_groups_df.select(
        *group_cols,
        (F.col(rank_col) - 1).alias(rank_col),
        *(F.col(source).alias(name) for name, source in lead_cols.items()),
    )
    small_groups_df = skew_safe_join(
        df, oversized_keys, group_cols, "left_anti"
    ).withColumns(window_exprs)
    return small_groups_df.unionByName(
        skew_safe_join(large_groups_df, lead_df, [*group_cols, rank_col])
    )


def interpolate_quantile(
    value: Column | str, quantile: float | Fraction, count_col: str = "n"
) -> Column:
    """Return an aggregate for the interpolated quantile of a histogram with `add_running_totals` on `count_col`.

    The quantile lies at position `quantile * (rows - 1)` of the ascending values. The position uses
    integer arithmetic so that a cut point that should fall exactly on a value does.
    """
    fraction = as_fraction(quantile)
    scaled_position = (F.col(f"{count_col}_total") - 1) * fraction.numerator
    position = integer_divide(scaled_position, fraction.denominator)
    value = as_column(value).cast("double")
    lower = F.max(F.when(F.col(f"{count_col}_before") <= position, value))
    upper = F.max(F.when(F.col(f"{count_col}_before") <= position + 1, value))
    return (
        lower
        + (upper - lower)
        * F.max(scaled_position % fraction.denominator)
        / fraction.denominator
    )


def build_cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and non-null value with `n`, `n_before` and `n_total`, for `interpolate_quantile`."""
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("n"))
    )
    return add_running_totals(counts, group_cols, [value_col], ["n"])


def select_top_fraction(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    key_col: str,
    fraction: float,
    rank_col: str,
    size_col: str,
) -> DataFrame:
    """Return the top `fraction` of each group, rounded up, by non-null score; break ties by ascending `key_col`.

    Adds the exact rank as `rank_col` and the full group size as `size_col`. A quantile sketch with
    bounded rank error first gives a lower bound on the qualifying scores, so rows below it are never
    shuffled. `group_cols` must not be empty. `df` is read several times and should be materialized.
    """
    safe_quantile = max(0.0, 1 - fraction - 2 / _SKETCH_ACCURACY)
    min_score = F.percentile_approx(score_col, safe_quantile, _SKETCH_ACCURACY).alias(
        "_floor"
    )
    thresholds_df = broadcast_aggregate_if_small(
        df.groupBy(*group_cols).agg(F.count("*").alias(size_col), min_score)
    )
    candidates_df = (
        skew_safe_join(df, thresholds_df, group_cols, "inner")
        .filter(F.col(score_col) >= F.col("_floor"))
        .drop("_floor")
    )
    ranked_df = add_rank(
        candidates_df, group_cols, [F.desc(score_col), key_col], rank_col, "_contenders"
    )
    target_count = ceil_share(size_col, fraction)
    sketch_error = F.raise_error(
        F.lit(
            "The quantile sketch broke its error bound, so the top share would be incomplete."
        )
    )
    max_rank = F.when(F.col("_contenders") >= target_count, target_count).otherwise(
        sketch_error
    )
    return ranked_df.filter(F.col(rank_col) <= max_rank).drop("_contenders")
