"""Idempotent scheduled loads and a reconciliation check on the history they write."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import union_all
from custometry.functions.dates import timestamp_ntz_literal
from custometry.operators import loads
from custometry.operators.periods import (
    filter_by_time_ranges,
    filter_by_dates,
    get_ranges_excluding_weeks,
)
from custometry.operators.reports import compare_cells
from custometry.operators.usage import (
    WEEKLY_KEYS,
    WEEKLY_SCHEMA,
    aggregate_weekly_totals,
)
from custometry.plans.defaults import LOAD_FROM, REPORT_HOUR
from custometry.sources.extract import Extract, read_table
from custometry.sources.partitioned import PartitionedTable
from custometry.sources.storage import list_names, resolve_output_dir

WEEKLY_RUN_DATES = (
    date(2026, 5, 11),
    date(2026, 5, 18),
    date(2026, 5, 25),
    date(2026, 6, 1),
)
FACT_COLUMNS = {
    "activity_id": "bigint",
    "account_id": "bigint",
    "activity_ts": "timestamp_ntz",
    "payload": "string",
}


def get_activity_fact_table(base_dir: str) -> loads.FactTable:
    """Return the warehouse's activity fact table, which has `account_id` as its foreign key."""
    return loads.FactTable(
        f"{base_dir}/facts", FACT_COLUMNS, "activity_id", "account_id", "activity_ts"
    )


def guarded_activity_load(
    spark: SparkSession,
    data_dir: str,
    *,
    load_from: date = LOAD_FROM,
    out_dir: str | None = None,
) -> DataFrame:
    """Load activities into the warehouse, skipping and reporting orphan rows with no matching account.

    One deleted account would otherwise fail the entire nightly load. Reruns insert no duplicates,
    and a skipped row is loaded by the first run after its account is restored. Returns the skip report.
    """
    extract = Extract(spark, data_dir)
    base_dir = resolve_output_dir(spark, out_dir, "activities")
    activities = extract["crm_activities"]
    accounts = extract["crm_accounts"]
    fact_table = get_activity_fact_table(base_dir)
    loads.append_valid_rows(activities, accounts, fact_table, load_from)
    return loads.report_skipped_rows(
        fact_table.candidates(activities, load_from),
        accounts,
        fact_table.parent_key,
        f"{base_dir}/skips",
    )


def weekly_history(spark: SparkSession, base_dir: str) -> PartitionedTable:
    """Return the weekly report's history table, partitioned by week."""
    return PartitionedTable(
        spark, f"{base_dir}/history", f"{WEEKLY_SCHEMA}, appended_on date", "week_start"
    )


def weekly_history_append(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] = WEEKLY_RUN_DATES,
    out_dir: str | None = None,
) -> DataFrame:
    """Append completed weeks to the weekly report's history, once for each run date.

    Each run includes the events received before 06:00 on its run date. Reported weeks are immutable,
    even if late events arrive. The history is backed up before each append and verified
    after it, and reruns are idempotent. Returns the stored history.
    """
    events = read_table(spark, data_dir, "usage_events")
    base_dir = resolve_output_dir(spark, out_dir, "weekly_history")
    history = weekly_history(spark, base_dir)
    for run_date in sorted(run_dates):
        week_start = run_date - timedelta(days=run_date.weekday())
        unreported_ranges = get_ranges_excluding_weeks(
            map(date.fromisoformat, history.partitions), week_start
        )
        received_events = events.filter(
            F.col("received_at")
            < timestamp_ntz_literal(datetime.combine(run_date, time(REPORT_HOUR)))
        )
        new_events = filter_by_time_ranges(
            received_events, "event_ts", *unreported_ranges
        )
        loads.append_periods(
            aggregate_weekly_totals(new_events).withColumn(
                "appended_on", F.lit(run_date)
            ),
            history,
            f"{base_dir}/backups",
        )
    return history.read()


def weekly_report_parallel_run(
    spark: SparkSession, data_dir: str, *, history_dir: str | None = None
) -> DataFrame:
    """Reconcile reported weeks against totals recomputed from current events and return the differing cells.

    Reported weeks are never overwritten, so late-arriving events show up here as differences.
    `history_dir` is the `out_dir` of `weekly_history_append` and is not modified. If it is omitted, the
    default Monday runs are first replayed into a new history table.
    """
    if not history_dir:
        history_dir = resolve_output_dir(spark, None, "parallel_run")
        weekly_history_append(spark, data_dir, out_dir=history_dir)
    elif not list_names(
        spark, resolve_output_dir(spark, history_dir, "weekly_history")
    ):
        raise FileNotFoundError(f"{history_dir} holds no history of the weekly report.")
    history = weekly_history(
        spark, resolve_output_dir(spark, history_dir, "weekly_history")
    )
    reported_dates = [
        date.fromisoformat(week) + timedelta(days=offset)
        for week in history.partitions
        for offset in range(7)
    ]
    rebuilt = aggregate_weekly_totals(
        filter_by_dates(
            read_table(spark, data_dir, "usage_events"), "event_ts", reported_dates
        )
    )
    combined = union_all(
        report.select(*rebuilt.columns, F.lit(report is rebuilt).alias("is_rebuilt"))
        for report in (rebuilt, history.read())
    )
    cells = combined.unpivot(
        [*WEEKLY_KEYS, "is_rebuilt"],
        ["request_count", "billable_units"],
        "measure",
        "value",
    )
    differences = compare_cells(
        cells, F.col("is_rebuilt"), [*WEEKLY_KEYS, "measure"], "value"
    )
    return differences.withColumnsRenamed(
        {"left_value": "rebuilt_value", "right_value": "reported_value"}
    )
