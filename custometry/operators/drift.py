"""Drift detection against a series' own history. Window functions run on one row per period."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custometry.functions.dates import truncate_to_week
from custometry.functions.numeric import as_column, ratio
from custometry.functions.stats import mode_by_count

SIGMA_THRESHOLD = 3.0
_BASELINE_ENDS = {
    "all": Window.unboundedFollowing,
    "to_date": Window.currentRow,
    "prior": -1,
}
# A single outlier among ten ratios is exactly three standard deviations from the mean;
# floating-point error must not push it over the threshold.
_ROUNDING_MARGIN = 1 + 1e-9


def aggregate_weekly_metrics(
    events: DataFrame, metric_col: str, value_col: str
) -> DataFrame:
    """Sum `value_col` per non-null `metric_key` and `week_start`."""
    return (
        events.filter(F.col(metric_col).isNotNull() & F.col("event_ts").isNotNull())
        .groupBy(
            F.col(metric_col).alias("metric_key"),
            truncate_to_week("event_ts").alias("week_start"),
        )
        .agg(F.sum(value_col).alias("value"))
    )


def metric_drift(
    series: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    sigma_threshold: float = SIGMA_THRESHOLD,
    baseline: Literal["all", "to_date", "prior"] = "all",
) -> DataFrame:
    """Flag periods whose period-over-period `value` ratio is an outlier for the series.

    Adds `prev_value`, `ratio`, `verdict` and the baseline statistics `n_previous`, `n_ratios` and
    `mean_ratio`. The baseline covers all periods ('all'), those up to and including the current
    one ('to_date'), or those before it ('prior'). A ratio included in its own baseline of n ratios
    is at most sqrt(n - 1) standard deviations from the mean, so at three sigma only 'prior' can
    flag a series with fewer than eleven ratios.
    """
    period_window = Window.partitionBy(*group_cols).orderBy(period_col)
    baseline_window = period_window.rowsBetween(
        Window.unboundedPreceding, _BASELINE_ENDS[baseline]
    )
    lagged = series.withColumn("prev_value", F.lag("value").over(period_window))
    ratios = lagged.withColumn("ratio", ratio("value", "prev_value"))
    mean = F.avg("ratio").over(baseline_window)
    stddev = F.stddev_pop("ratio").over(baseline_window)
    is_outlier = (stddev > 0) & (
        F.abs(F.col("ratio") - mean) > stddev * sigma_threshold * _ROUNDING_MARGIN
    )
    if baseline != "prior":
        is_outlier &= F.count("ratio").over(baseline_window) > sigma_threshold**2 + 1
    return ratios.withColumns(
        {
            "n_previous": F.count("prev_value").over(baseline_window),
            "n_ratios": F.count("ratio").over(baseline_window),
            "mean_ratio": mean,
            "verdict": F.when(F.col("prev_value").isNull(), "NO BASELINE")
            .when(is_outlier, "INVESTIGATE")
            .otherwise("OK"),
        }
    )


def detect_default_changes(
    events: DataFrame, setting_col: str, group_col: str, weight: str | int = 1
) -> DataFrame:
    """Return the most frequent value of `setting_col` per group and week, and whether it `changed`.

    Few users override a default, so a change in the mode reveals an unannounced new default.
    `weight` is the number of events each row represents.
    """
    defaults = (
        events.filter(
            F.col("event_ts").isNotNull()
            & F.col(group_col).isNotNull()
            & F.col(setting_col).isNotNull()
        )
        .groupBy(
            group_col, truncate_to_week("event_ts").alias("week_start"), setting_col
        )
        .agg(F.sum(as_column(weight)).alias("n"))
        .groupBy(group_col, "week_start")
        .agg(
            mode_by_count(setting_col, "n").alias("default_setting"),
            ratio(F.max("n"), F.sum("n")).alias("default_share"),
        )
        .withColumn(
            "prev_setting",
            F.lag("default_setting").over(
                Window.partitionBy(group_col).orderBy("week_start")
            ),
        )
    )
    return defaults.withColumn(
        "changed",
        F.coalesce(F.col("prev_setting") != F.col("default_setting"), F.lit(False)),
    )
