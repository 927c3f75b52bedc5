"""Read-only checks on the weekly reports and the data behind them. No job here writes anything."""

import logging
from datetime import date
from functools import cache
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.functions.dates import validate_mondays, truncate_to_week
from custometry.functions.numeric import flag, rounded_ratio
from custometry.operators import drift, reports
from custometry.operators.checks import refresh_cache, run_checks
from custometry.operators.periods import filter_by_time_ranges
from custometry.plans.defaults import REPORT_WEEK, USAGE_START
from custometry.sources.extract import Extract, read_table
from custometry.sources.report_files import ReportFolder
from custometry.sources.schemas import MONEY_TOTAL

log = logging.getLogger(__name__)

COMPARED_REPORTS = ("adoption", "commercial")


def _get_report_rows(extract: Extract, origin: str) -> DataFrame:
    return extract["report_rows"].filter(F.col("origin") == origin)


def _get_metric_keys(extract: Extract) -> DataFrame:
    return extract.book("report", "report", "metric_keys", "metric_keys")


def _aggregate_weekly_units(events: DataFrame, lookback_start: date) -> DataFrame:
    return drift.aggregate_weekly_metrics(
        filter_by_time_ranges(events, "event_ts", (lookback_start, None)),
        "product_key",
        "billable_units",
    )


def _compute_drift_for_week(
    events: DataFrame, week_start: date, lookback_start: date, sigmas: float
) -> DataFrame:
    drift_results = drift.metric_drift(
        _aggregate_weekly_units(events, lookback_start),
        ["metric_key"],
        "week_start",
        sigmas,
    )
    return drift_results.filter(
        (F.col("week_start") == week_start) & (F.col("n_previous") > 0)
    )


def _find_evidence_gaps(
    extract: Extract, first_week: date, last_week: date
) -> DataFrame:
    report_files = reports.list_report_files(_get_report_rows(extract, "file"))
    evidence = _get_report_rows(extract, "evidence")
    return reports.find_evidence_gaps(
        _get_metric_keys(extract), report_files, evidence, first_week, last_week
    )


def weekly_metric_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    week_start: date = REPORT_WEEK,
    lookback_start: date = USAGE_START,
    sigmas: float = drift.SIGMA_THRESHOLD,
) -> DataFrame:
    """Flag products whose week-over-week change in units is an outlier relative to their own history.

    A fixed percentage threshold would always fire for a volatile product and never for a stable one.
    """
    validate_mondays(week_start)
    drift_results = _compute_drift_for_week(
        read_table(spark, data_dir, "usage_events"), week_start, lookback_start, sigmas
    )
    change_ratio = rounded_ratio("value", "prev_value", 3).alias("ratio")
    return drift_results.select(
        "week_start", "metric_key", "prev_value", "value", change_ratio, "verdict"
    )


def metric_drift_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_start: date = USAGE_START,
    sigmas: float = drift.SIGMA_THRESHOLD,
) -> DataFrame:
    """Backtest the drift check on every past week, using only the data up to that week."""
    weekly_units = _aggregate_weekly_units(
        read_table(spark, data_dir, "usage_events"), lookback_start
    )
    return drift.metric_drift(
        weekly_units, ["metric_key"], "week_start", sigmas, baseline="to_date"
    ).select(
        "metric_key",
        "week_start",
        "value",
        "ratio",
        "n_ratios",
        "mean_ratio",
        "verdict",
    )


def silent_default_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unannounced changes to configuration defaults, based on each product's most used setting per week."""
    return drift.detect_default_changes(
        read_table(spark, data_dir, "usage_events"), "model_setting", "product_key"
    )


def report_evidence_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    first_week: date = USAGE_START,
    last_week: date = REPORT_WEEK,
) -> DataFrame:
    """Find the weeks for which a recurring report was never produced, or was produced but not recorded."""
    validate_mondays(first_week, last_week)
    return _find_evidence_gaps(Extract(spark, data_dir), first_week, last_week)


def cross_report_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells in which the two weekly reports give different values for the same quantity."""
    left, right = COMPARED_REPORTS
    mismatches = reports.compare_reports(
        _get_report_rows(Extract(spark, data_dir), "file"), left, right
    )
    column_aliases = {
        "left_value": f"{left}_value",
        "right_value": f"{right}_value",
        "difference": "difference",
    }
    value_cols = (
        F.col(old).cast(MONEY_TOTAL).alias(new) for old, new in column_aliases.items()
    )
    return mismatches.select("week_start", "customer_id", "metric_key", *value_cols)


def latest_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of each report's latest file, based on the date in the file name.

    Modification time is unreliable because correcting an old week's file also updates it.
    """
    cells = reports.unpivot_metrics(
        reports.get_latest_snapshot(_get_report_rows(Extract(spark, data_dir), "file"))
    )
    return cells.select(
        "report", "week_start", "file_name", "customer_id", "metric_key", "metric_value"
    )


def positional_metric_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the evidence store's positional metrics to metric keys and flag mismatches with the report header."""
    extract = Extract(spark, data_dir)
    file_rows = _get_report_rows(extract, "file")
    evidence = _get_report_rows(extract, "evidence")
    return reports.align_positional_metrics(
        evidence, _get_metric_keys(extract), file_rows
    )


def report_folder_totals(spark: SparkSession, report_dir: str) -> DataFrame:
    """Sum the metrics in a folder of weekly CSV reports by header name and by the week in the file name.

    Files without a valid date in their name cannot be assigned to a week. They are excluded from
    the totals and logged so that they can be renamed.
    """
    folder = ReportFolder(spark, report_dir)
    for path in folder.undated:
        log.warning(
            "Left out, as it is no report file with a valid date in its name: %s", path
        )
    return reports.aggregate_metric_totals(folder.lines())


def _select_findings(
    df: DataFrame, subject: Column | str, findings: Column
) -> DataFrame:
    return df.select(subject, findings).toDF("subject", "findings")


def _get_file_rows_for_week(extract: Extract, week_start: date) -> DataFrame:
    return _get_report_rows(extract, "file").filter(
        F.col("file_name").endswith(f"_{week_start}.csv")
    )


def _check_evidence(extract: Extract, first_week: date, week_start: date) -> DataFrame:
    gaps_by_report = _find_evidence_gaps(extract, first_week, week_start).groupBy(
        F.col("report").alias("subject")
    )
    return gaps_by_report.agg(F.count_if(F.col("verdict") != "OK").alias("findings"))


def _aggregate_usage_by_week(events: DataFrame) -> DataFrame:
    """Aggregate events by product, setting and week. `event_ts` is the week's Monday and `n` is the event count."""
    week_start_ts = truncate_to_week("event_ts").cast("timestamp_ntz").alias("event_ts")
    agg_exprs = F.sum("billable_units").alias("billable_units"), F.count("*").alias("n")
    return events.groupBy("product_key", "model_setting", week_start_ts).agg(*agg_exprs)


def _check_drift(
    weekly_usage: DataFrame, first_week: date, week_start: date
) -> DataFrame:
    verdict = F.col("verdict")
    drift_flag = F.when(verdict != "NO BASELINE", flag(verdict == "INVESTIGATE"))
    return _select_findings(
        _compute_drift_for_week(
            weekly_usage, week_start, first_week, drift.SIGMA_THRESHOLD
        ),
        "metric_key",
        drift_flag,
    )


def _check_default_changes(weekly_usage: DataFrame, week_start: date) -> DataFrame:
    defaults = drift.detect_default_changes(
        weekly_usage, "model_setting", "product_key", weight="n"
    )
    changed_flag = F.when(F.col("prev_setting").isNotNull(), flag(F.col("changed")))
    return _select_findings(
        defaults.filter(F.col("week_start") == week_start), "product_key", changed_flag
    )


def _check_report_consistency(extract: Extract, week_start: date) -> DataFrame:
    file_rows = _get_file_rows_for_week(extract, week_start).filter(
        F.col("report").isin(*COMPARED_REPORTS)
    )
    both_exist = file_rows.agg(F.count_distinct("report")).scalar() == len(
        COMPARED_REPORTS
    )
    mismatch_count = reports.compare_reports(file_rows, *COMPARED_REPORTS).agg(
        F.count("*").alias("n")
    )
    return _select_findings(
        mismatch_count,
        F.lit("/".join(COMPARED_REPORTS)),
        F.when(both_exist, F.col("n")),
    )


def _check_key_mapping(extract: Extract, week_start: date) -> DataFrame:
    file_rows = _get_file_rows_for_week(extract, week_start)
    metric_keys = _get_metric_keys(extract)
    evidence = _get_report_rows(extract, "evidence").filter(
        F.col("week_start") == week_start
    )
    mapping_errors = reports.align_positional_metrics(
        evidence, metric_keys, file_rows
    ).filter(F.col("verdict") != "OK")
    evidence_status = reports.find_evidence_gaps(
        metric_keys,
        reports.list_report_files(file_rows),
        evidence,
        week_start,
        week_start,
    )
    error_counts = evidence_status.join(
        mapping_errors.groupBy("report").count(), "report", "left"
    ).fillna(0)
    return _select_findings(
        error_counts, "report", F.when(F.col("verdict") == "OK", F.col("count"))
    )


def monday_verification(
    spark: SparkSession,
    data_dir: str,
    *,
    week_start: date = REPORT_WEEK,
    first_week: date = USAGE_START,
) -> DataFrame:
    """Check a week's reports and source data, and list what needs investigation or cannot be verified.

    The job is read-only so that it cannot alter the data it verifies. Each check loads its own
    inputs, so a broken table fails only the checks that depend on it. The two usage checks share
    a single scan of the events.
    """
    validate_mondays(first_week, week_start)
    extract = Extract(spark, data_dir)
    cache_lock = Lock()
    load_cached_usage = cache(
        lambda: refresh_cache(_aggregate_usage_by_week(extract["usage_events"]))
    )

    def get_weekly_usage() -> DataFrame:
        with cache_lock:
            return load_cached_usage()

    return run_checks(
        spark,
        {
            "evidence_present": lambda: _check_evidence(
                extract, first_week, week_start
            ),
            "metric_drift": lambda: _check_drift(
                get_weekly_usage(), first_week, week_start
            ),
            "default_change": lambda: _check_default_changes(
                get_weekly_usage(), week_start
            ),
            "cross_report": lambda: _check_report_consistency(extract, week_start),
            "key_mapping": lambda: _check_key_mapping(extract, week_start),
        },
    )
