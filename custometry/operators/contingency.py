"""Contingency table statistics, computed from cell counts alone."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.execution import (
    broadcast_if_small,
    materialize_and_count,
    create_local_df,
    skew_safe_join,
)
from custometry.functions.numeric import to_wide_decimal, coalesce_zero, ratio


def chi_square(
    cells: DataFrame, group_cols: Sequence[str], row_key: str, column_key: str
) -> DataFrame:
    """Compute `n`, `n_rows`, `n_columns` and Pearson's uncorrected `chi_square` for each group's contingency table.

    `cells` has a count `n` for each observed combination. Empty cells are never generated: their
    combined contribution is the table total minus the expected counts of the non-empty cells.
    """
    cells, n_cells = materialize_and_count(cells)
    with_margins = cells
    for margin, keys in {
        "in_row": [*group_cols, row_key],
        "in_column": [*group_cols, column_key],
        "in_table": group_cols,
    }.items():
        totals = cells.groupBy(*keys).agg(F.sum("n").alias(margin))
        with_margins = skew_safe_join(
            with_margins, broadcast_if_small(totals, n_cells), keys, "inner"
        )

    n, table_total = F.col("n"), F.col("in_table")
    expected_times_total = to_wide_decimal("in_row") * F.col("in_column")
    residual = ratio(
        to_wide_decimal(n) * table_total - expected_times_total, table_total
    )
    empty_cell_term = ratio(
        to_wide_decimal(F.sum(n)) * F.sum(n) - F.sum(expected_times_total), F.sum(n)
    )
    return with_margins.groupBy(*group_cols).agg(
        F.sum(n).alias("n"),
        # Cell proportions sum to 1 within each row, so their total is the row count. Likewise for columns.
        F.round(F.sum(n / F.col("in_row"))).cast("bigint").alias("n_rows"),
        F.round(F.sum(n / F.col("in_column"))).cast("bigint").alias("n_columns"),
        (
            F.sum(residual * residual / ratio(expected_times_total, table_total))
            + empty_cell_term
        ).alias("chi_square"),
    )


def compute_pairwise_chi_square(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute chi-square and Cramer's V for each pair of `dimensions`, over rows where both are non-null."""
    pair_cols = ["dimension_a", "dimension_b"]
    pairs = list(combinations(sorted(dimensions), 2))
    pair_structs = [
        F.struct(
            F.lit(a).alias("dimension_a"),
            F.lit(b).alias("dimension_b"),
            F.col(a).cast("string").alias("a"),
            F.col(b).cast("string").alias("b"),
        )
        for a, b in pairs
    ]
    joint_counts = df.groupBy(*dimensions).agg(F.count("*").alias("_records"))
    cells = (
        joint_counts.select("_records", F.inline(F.array(*pair_structs)))
        .dropna(subset=["a", "b"])
        .groupBy(*pair_cols, "a", "b")
        .agg(F.sum("_records").alias("n"))
    )
    all_pairs = create_local_df(
        df.sparkSession, pairs, "dimension_a string, dimension_b string"
    )
    dof = coalesce_zero((F.col("n_rows") - 1) * (F.col("n_columns") - 1))
    statistic = F.when(dof > 0, F.col("chi_square"))
    return all_pairs.join(
        chi_square(cells, pair_cols, "a", "b"), pair_cols, "left"
    ).select(
        *pair_cols,
        coalesce_zero("n").alias("n"),
        dof.alias("dof"),
        statistic.alias("chi_square"),
        F.sqrt(
            ratio(statistic, F.col("n") * (F.least("n_rows", "n_columns") - 1))
        ).alias("cramers_v"),
    )


def compute_cluster_stability(
    assignments: DataFrame, before_col: str, after_col: str
) -> DataFrame:
    """Return one row with the adjusted Rand index between two non-null labelings of the same items.

    Also includes `n_items`, `classes_before`, `classes_after` and the number of items that `changed` class.
    """
    a, b = F.col(before_col), F.col(after_col)
    counts = assignments.groupingSets([[a, b], [a], [b]], a, b).agg(
        F.count("*").alias("n")
    )
    n = F.col("n")
    is_cell = a.isNotNull() & b.isNotNull()
    is_before_margin = b.isNull()
    is_after_margin = a.isNull()

    def count_ordered_pairs(condition: Column) -> Column:
        return F.sum(F.when(condition, to_wide_decimal(n) * (n - 1)))

    n_items = coalesce_zero(F.sum(F.when(is_cell, n)))
    total_pairs = to_wide_decimal(n_items) * (n_items - 1)
    scaled_expected_index = count_ordered_pairs(is_before_margin) * count_ordered_pairs(
        is_after_margin
    )
    scaled_max_index = (
        (count_ordered_pairs(is_before_margin) + count_ordered_pairs(is_after_margin))
        * total_pairs
        / 2
    )
    return counts.agg(
        n_items.alias("n_items"),
        F.count_if(is_before_margin).alias("classes_before"),
        F.count_if(is_after_margin).alias("classes_after"),
        coalesce_zero(F.sum(F.when(a != b, n))).alias("changed"),
        ratio(
            count_ordered_pairs(is_cell) * total_pairs - scaled_expected_index,
            scaled_max_index - scaled_expected_index,
        ).alias("adjusted_rand"),
    )
