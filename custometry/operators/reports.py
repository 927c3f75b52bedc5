"""Data quality checks for recurring report files and the evidence store that records them.

A file's week is parsed from its name. Modification times are never used, as they only show when a
file was last saved. Window functions in this module run over file-level rows, not individual lines.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custometry.execution import skew_safe_join, broadcast_aggregate_if_small, union_all
from custometry.functions.text import extract_file_date
from custometry.sources.schemas import MONEY_TOTAL

REPORT_WEEK_KEYS = ["report", "week_start"]


def unpivot_metrics(lines: DataFrame) -> DataFrame:
    """Unpivot to one row per line and header, with `metric_key` and `metric_value` columns."""
    values = F.slice(F.coalesce("metric_values", F.array()), 1, F.array_size("headers"))
    cells = F.inline(F.arrays_zip("headers", values)).alias(
        "metric_key", "metric_value"
    )
    return lines.select("*", cells).drop("headers", "metric_values")


def aggregate_metric_totals(lines: DataFrame) -> DataFrame:
    """Return the line count, null count and total per report, non-null week and metric."""
    return (
        unpivot_metrics(lines.filter(F.col("week_start").isNotNull()))
        .groupBy(*REPORT_WEEK_KEYS, "metric_key")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("metric_value").isNull()).alias("n_empty"),
            F.sum("metric_value").cast(MONEY_TOTAL).alias("total"),
        )
    )


def list_report_files(file_lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct `report`, `file_name`, `extra_cols` and `week_start` of files with a date in their name."""
    files = file_lines.select("report", "file_name", *extra_cols).distinct()
    # explode() keeps date parsing from being pushed below distinct(), where it would run on every line.
    return files.withColumn(
        "week_start", F.explode(F.array(extract_file_date("file_name")))
    ).dropna(subset="week_start")


def get_latest_snapshot(file_lines: DataFrame) -> DataFrame:
    """Return the lines of each report's latest files, with their `week_start`."""
    files = list_report_files(file_lines).withColumn(
        "newest", F.max("week_start").over(Window.partitionBy("report"))
    )
    latest_files = broadcast_aggregate_if_small(
        files.filter(F.col("week_start") == F.col("newest")).drop("newest")
    )
    return skew_safe_join(
        file_lines.drop("week_start"), latest_files, ["report", "file_name"], "inner"
    )


def find_evidence_gaps(
    reports: DataFrame,
    produced: DataFrame,
    recorded: DataFrame,
    first_week: date,
    last_week: date,
) -> DataFrame:
    """Flag whether each expected report and week was `produced` and `recorded`, and add a `verdict`."""
    calendar = F.explode(
        F.sequence(F.lit(first_week), F.lit(last_week), F.expr("interval 7 days"))
    )
    combined = union_all(
        df.select(*REPORT_WEEK_KEYS, F.lit(is_file).alias("is_file"))
        for df, is_file in ((produced, True), (recorded, False))
    )
    actual = combined.groupBy(*REPORT_WEEK_KEYS).agg(
        F.max("is_file").alias("produced"), F.max(~F.col("is_file")).alias("recorded")
    )
    has_file = F.col("produced")
    has_record = F.col("recorded")
    verdict = (
        F.when(has_file & has_record, "OK")
        .when(has_file, "NOT_RECORDED")
        .when(has_record, "FILE_MISSING")
        .otherwise("NEVER_PRODUCED")
    )
    expected = reports.select("report", calendar.alias("week_start"))
    return (
        expected.join(actual, REPORT_WEEK_KEYS, "left")
        .fillna(False)
        .withColumn("verdict", verdict)
    )


def align_positional_metrics(
    evidence: DataFrame, mapping: DataFrame, file_lines: DataFrame
) -> DataFrame:
    """Sum the evidence per report, week and position, and validate each mapped metric name against the file header.

    The store identifies metrics by position and the files by name, so inserting one column misaligns
    all the metrics after it. `mapping` provides each report's `metric_keys`.
    """
    totals = (
        evidence.filter(F.col("week_start").isNotNull())
        .select(
            *REPORT_WEEK_KEYS, F.posexplode("metric_values").alias("position", "value")
        )
        .groupBy(*REPORT_WEEK_KEYS, "position")
        .agg(F.sum("value").cast(MONEY_TOTAL).alias("total"))
    )
    headers = (
        list_report_files(file_lines, "headers")
        .select(*REPORT_WEEK_KEYS, F.posexplode("headers").alias("position", "header"))
        .groupBy(*REPORT_WEEK_KEYS, "position")
        .agg(F.min("header").alias("file_header"))
    )
    metric_key = F.get("metric_keys", "position")
    header = F.col("file_header")
    verdict = (
        F.when(metric_key.isNull(), "UNMAPPED")
        .when(header.isNull(), "UNVERIFIABLE")
        .when(metric_key != header, "MISMATCH")
        .otherwise("OK")
    )
    return (
        skew_safe_join(totals, headers, [*REPORT_WEEK_KEYS, "position"])
        .join(mapping, "report", "left")
        .select(
            *REPORT_WEEK_KEYS,
            (F.col("position") + 1).alias("position_no"),
            metric_key.alias("metric_key"),
            header,
            "total",
            verdict.alias("verdict"),
        )
    )


def compare_cells(
    cells: DataFrame,
    is_left: Column,
    keys: Sequence[str],
    value_col: str,
    tolerance: Decimal = Decimal(0),
) -> DataFrame:
    """Return the keys whose summed `value_col` differs by more than `tolerance` between two unioned tables.

    The output has `left_value`, `right_value` and `difference` columns. A value present on only one
    side is always a mismatch, and key matching is null-safe.
    """
    totals = cells.groupBy(*keys).agg(
        F.sum(F.when(is_left, F.col(value_col))).alias("left_value"),
        F.sum(F.when(~is_left, F.col(value_col))).alias("right_value"),
    )
    left = F.col("left_value")
    right = F.col("right_value")
    return totals.filter(
        (left.isNull() != right.isNull()) | (F.abs(left - right) > tolerance)
    ).withColumn("difference", left - right)


def compare_reports(
    file_lines: DataFrame, left: str, right: str, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Run `compare_cells` by week, customer and metric, for the metrics present in both reports that week."""
    report = F.col("report")
    join_keys = ["report", "file_name", "metric_key"]
    lines = file_lines.filter(
        report.isin(left, right) & F.col("customer_id").isNotNull()
    ).drop("week_start")
    week_metric_window = Window.partitionBy("week_start", "metric_key")
    shared_metrics = (
        list_report_files(lines, "headers")
        .withColumn("metric_key", F.explode("headers"))
        .withColumn(
            "in_both",
            F.min(report).over(week_metric_window)
            != F.max(report).over(week_metric_window),
        )
        .filter("in_both")
        .select(*join_keys, "week_start")
        .distinct()
    )
    cells = unpivot_metrics(lines).join(
        broadcast_aggregate_if_small(shared_metrics), join_keys
    )
    return compare_cells(
        cells,
        report == left,
        ["week_start", "customer_id", "metric_key"],
        "metric_value",
        tolerance,
    )
