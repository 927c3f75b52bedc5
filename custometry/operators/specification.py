"""Model specification: parameter budgets, multicollinearity checks and feature selection."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custometry.execution import create_local_df, measure
from custometry.functions.numeric import (
    to_wide_decimal,
    coalesce_zero,
    integer_divide,
    ratio,
    rounded_pct,
)
from custometry.functions.stats import clamped_mean
from custometry.operators.contingency import chi_square

EVENTS_PER_PARAMETER = 10
SINGULARITY_TOLERANCE = 1e-9


def add_parameter_budget(
    counts: DataFrame, events_per_parameter: int = EVENTS_PER_PARAMETER
) -> DataFrame:
    """Add the base rate and maximum supported parameter count, given `positive_events` and `total_rows`.

    The budget scales with positive events rather than rows, because they limit what a model can learn about buyers.
    """
    return counts.withColumns(
        {
            "base_rate_pct": rounded_pct("positive_events", "total_rows", 3),
            "max_defensible_params": integer_divide(
                "positive_events", events_per_parameter
            ),
        }
    )


def compute_indicator_correlations(
    df: DataFrame, category: str, flags: Sequence[str]
) -> DataFrame:
    """Compute `pearson_r` between the indicator for each non-null level of `category` and each 0/1 flag.

    The correlation of two indicators depends on only four counts, so one aggregation covers all
    levels. The result is null when either indicator is constant.
    """
    level_counts = df.groupBy(category).agg(
        F.count("*").alias("members"), *(F.sum(name).alias(name) for name in flags)
    )
    level_counts, totals = measure(
        level_counts,
        **{name: coalesce_zero(F.sum(name)) for name in ["members", *flags]},
    )
    flag_counts = [
        F.struct(
            F.lit(name).alias("flag"),
            F.col(name).alias("both"),
            to_wide_decimal(totals[name]).alias("flagged"),
        )
        for name in flags
    ]
    n = to_wide_decimal(totals["members"])
    members = F.col("members")
    flagged = F.col("flagged")
    denominator = F.sqrt(
        (members * (n - members)).cast("double")
        * (flagged * (n - flagged)).cast("double")
    )
    return (
        level_counts.filter(F.col(category).isNotNull())
        .select(category, "members", F.inline(F.array(*flag_counts)))
        .select(
            category,
            "flag",
            ratio(n * F.col("both") - members * flagged, denominator).alias(
                "pearson_r"
            ),
            n.cast("bigint").alias("n"),
        )
    )


def compute_vif(covariance: np.ndarray) -> list[float | None]:
    """Return each feature's variance inflation factor (VIF), or None if it is constant or perfectly collinear."""
    stddev = np.sqrt(np.diag(covariance))
    nonconstant_indices = np.flatnonzero(stddev > 0)
    correlation = covariance[
        np.ix_(nonconstant_indices, nonconstant_indices)
    ] / np.outer(stddev[nonconstant_indices], stddev[nonconstant_indices])
    vifs: list[float | None] = [None] * len(covariance)
    for position, feature_index in enumerate(nonconstant_indices):
        others_mask = np.arange(len(nonconstant_indices)) != position
        cross_correlation = correlation[others_mask, position]
        coefficients = np.linalg.lstsq(
            correlation[np.ix_(others_mask, others_mask)],
            cross_correlation,
            rcond=1e-12,
        )[0]
        unexplained_variance = 1.0 - float(cross_correlation @ coefficients)
        if unexplained_variance > SINGULARITY_TOLERANCE:
            vifs[feature_index] = max(1.0, 1.0 / unexplained_variance)
    return vifs


def build_vif_table(
    spark: SparkSession, feature_names: Sequence[str], covariance: np.ndarray
) -> DataFrame:
    """Return the `compute_vif` results as a DataFrame of `feature_name`, `vif` and `singular`."""
    rows = [
        (name, vif, vif is None)
        for name, vif in zip(feature_names, compute_vif(covariance))
    ]
    return create_local_df(
        spark, rows, "feature_name string, vif double, singular boolean"
    )


def variance_inflation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the VIF of each numeric column, ignoring rows with a missing value in any of `columns`.

    Identical rows are pre-aggregated into counts. The driver collects the covariance matrix, whose
    size depends only on the number of columns.
    """
    n = F.col("_rows")
    value_counts, means = measure(
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").cast("double").alias("_rows")),
        **{name: coalesce_zero(clamped_mean(F.col(name), n)) for name in columns},
    )
    centred = [F.col(name) - means[name] for name in columns]
    upper_indices = np.triu_indices(len(columns))
    moments = value_counts.agg(
        *(
            coalesce_zero(F.sum(n * centred[i] * centred[j]) / F.sum(n))
            for i, j in zip(*upper_indices)
        )
    )
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = list(moments.first())
    return build_vif_table(df.sparkSession, columns, covariance)


def select_within_budget(
    df: DataFrame,
    candidates: Sequence[str],
    label: str,
    events_per_parameter: int = EVENTS_PER_PARAMETER,
) -> DataFrame:
    """Rank categorical features by chi-square per parameter, and select them in order up to the parameter budget.

    A feature costs one parameter for each level after the first. Null counts as a level.
    """
    value_counts, totals = measure(
        df.groupBy(*(F.col(name).cast("string") for name in candidates), label).agg(
            F.count("*").alias("n")
        ),
        events=coalesce_zero(F.sum(F.col("n") * F.col(label))),
    )
    cells = (
        value_counts.unpivot([label, "n"], list(candidates), "feature_name", "level")
        .groupBy("feature_name", "level", label)
        .agg(F.sum("n").alias("n"))
    )
    features = create_local_df(
        df.sparkSession, [(name,) for name in candidates], "feature_name string"
    )
    feature_stats = features.join(
        chi_square(cells, ["feature_name"], "level", label), "feature_name", "left"
    ).select(
        "feature_name",
        coalesce_zero(F.col("n_rows") - 1).alias("cost"),
        coalesce_zero("chi_square").alias("chi_square"),
    )
    # The unpartitioned window has one row per candidate. Round to 12 significant digits so summation order cannot break ties.
    score = F.format_string("%.11e", ratio("chi_square", "cost")).try_cast("double")
    rank_window = Window.orderBy(score.desc_nulls_last(), "feature_name")
    cumulative_cost = F.sum("cost").over(rank_window)
    budget = totals["events"] // events_per_parameter
    return feature_stats.withColumns(
        {
            "signal_rank": F.row_number().over(rank_window),
            "cumulative_cost": cumulative_cost,
            "budget": F.lit(budget).cast("bigint"),
            "selected": cumulative_cost <= budget,
            "events_per_param": ratio(totals["events"], cumulative_cost),
        }
    )
