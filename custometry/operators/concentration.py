"""Concentration metrics for the distribution of a total across its holders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.functions.numeric import (
    as_fraction,
    to_wide_decimal,
    coalesce_zero,
    integer_divide,
    ratio,
    ceil_share,
)
from custometry.operators.ordering import add_running_totals


def compute_gini_concentration(
    holders: DataFrame,
    amount_col: str,
    group_cols: Sequence[str] = (),
    top_share: float = 0.1,
    target_share: float = 0.5,
) -> DataFrame:
    """Compute concentration metrics per group from one row per holder with a non-negative integer amount.

    Returns `n_holders`, `total`, the `gini` coefficient, `top_holders_share` (the share held by the
    top `top_share` of holders) and `holders_for_target` (the fewest needed to reach `target_share`).
    Holders with equal amounts are aggregated into one row, and large groups are split across tasks.
    """
    amount, n = F.col(amount_col), F.col("n")
    histogram = holders.groupBy(*group_cols, amount_col).agg(
        F.count("*").alias("n"), F.sum(amount_col).alias("mass")
    )
    histogram = add_running_totals(
        histogram, group_cols, [amount.desc()], ["n", "mass"]
    )

    n_larger = F.col("n_before")
    n_smaller = F.col("n_total") - F.col("n_before") - n
    n_in_top = F.least(n, ceil_share("n_total", top_share) - n_larger)
    target = as_fraction(target_share)
    scaled_shortfall = (
        to_wide_decimal("mass_total") * target.numerator
        - to_wide_decimal("mass_before") * target.denominator
    )
    n_needed = F.least(
        n,
        integer_divide(
            scaled_shortfall - 1, to_wide_decimal(amount) * target.denominator
        )
        + 1,
    )
    total = F.sum("mass")
    return histogram.groupBy(*group_cols).agg(
        coalesce_zero(F.sum(n)).alias("n_holders"),
        coalesce_zero(total).alias("total"),
        ratio(
            F.sum(to_wide_decimal("mass") * (n_smaller - n_larger)),
            to_wide_decimal(total) * F.sum(n),
        ).alias("gini"),
        ratio(F.sum(F.when(n_in_top > 0, n_in_top * amount)), total).alias(
            "top_holders_share"
        ),
        coalesce_zero(F.sum(F.when(scaled_shortfall > 0, n_needed))).alias(
            "holders_for_target"
        ),
    )
