"""Usage reporting jobs: the weekly report, a pilot customer's heavy users, and consumption distributions."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import materialize, measure
from custometry.operators import usage
from custometry.operators.concentration import compute_gini_concentration
from custometry.plans.defaults import PILOT_START, REPORT_WEEK
from custometry.sources.extract import Extract, read_table
from custometry.sources.publishing import publish_tables
from custometry.sources.storage import resolve_output_dir

log = logging.getLogger(__name__)


def _load_pilot_events(extract: Extract, customer_id: int | None) -> DataFrame:
    """Load usage events for `customer_id`, defaulting to the customer with the most events."""
    events = extract["usage_events"]
    pilot_id = (
        usage.get_most_active_customer(events) if customer_id is None else customer_id
    )
    return events.filter(F.col("customer_id") == pilot_id)


def _load_domain_map(extract: Extract) -> DataFrame:
    return extract.book("email_domain", "email_domain", "sub_unit_name")


def weekly_consumption_report(
    spark: SparkSession,
    data_dir: str,
    *,
    week_start: date = REPORT_WEEK,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish one week's usage by customer and product, compared with the previous week.

    The summary sheet has totals per product and counts lapsed customers, since they have no row
    in the consumption sheet. Each week is written to its own directory. Returns the consumption sheet.
    """
    events = read_table(spark, data_dir, "usage_events")
    week_over_week = materialize(usage.aggregate_week_over_week(events, week_start))
    sheets = {
        "consumption": usage.compute_consumption_changes(week_over_week),
        "summary": usage.summarize_weekly_usage(week_over_week),
    }
    output_path = resolve_output_dir(spark, out_dir, f"weekly_report/{week_start}")
    return publish_tables(sheets, output_path, week_start=week_start).read(
        "consumption"
    )


def pilot_heavy_users(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int | None = None,
    top_n: int = 100,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank a pilot customer's heaviest users and publish the breakdown for a pricing negotiation.

    The reporting window comes from observed usage, since pilots start before their stated date.
    Publishes summary, sub-unit, top user and time series sheets. Domains without a sub-unit cannot
    be ranked and are listed in a separate sheet. Returns the top users.
    """
    extract = Extract(spark, data_dir)
    domain_map = _load_domain_map(extract)
    weekly_usage, observed_window = measure(
        usage.aggregate_weekly_user_usage(_load_pilot_events(extract, customer_id)),
        first_event=F.min("first_event").cast("string"),
        last_event=F.max("last_event").cast("string"),
    )
    log.info(
        "Observed usage runs from %(first_event)s to %(last_event)s.", observed_window
    )
    breakdown = usage.compute_usage_breakdown(weekly_usage, domain_map)

    def select_breakdown(level: str, *drop_cols: str) -> DataFrame:
        return breakdown.filter(F.col("breakdown") == level).drop(
            "breakdown", *drop_cols
        )

    window_cols = {
        name: F.lit(timestamp).cast("timestamp_ntz")
        for name, timestamp in observed_window.items()
    }
    sheets = {
        "summary": select_breakdown(
            "overall", "sub_unit_name", "week_start"
        ).withColumns(window_cols),
        "sub_units": select_breakdown("sub_unit", "week_start"),
        "top_users": usage.rank_heavy_users(weekly_usage, domain_map, top_n),
        "time_series": select_breakdown("week", "sub_unit_name"),
        "unmapped_domains": usage.unmapped_domains(weekly_usage, domain_map),
    }
    output_path = resolve_output_dir(
        spark,
        out_dir,
        f"pilot_usage/{'busiest' if customer_id is None else customer_id}",
    )
    published = publish_tables(sheets, output_path, **observed_window)
    if unmapped_count := published.rows("unmapped_domains"):
        log.warning(
            "%d active email domains have no sub-unit and are not ranked; see %s.",
            unmapped_count,
            output_path,
        )
    return published.read("top_users")


def pilot_usage_breakdown(
    spark: SparkSession, data_dir: str, *, customer_id: int | None = None
) -> DataFrame:
    """Aggregate the pilot's consumption overall, by sub-unit, by week and by both."""
    extract = Extract(spark, data_dir)
    return usage.compute_usage_breakdown(
        usage.aggregate_weekly_user_usage(_load_pilot_events(extract, customer_id)),
        _load_domain_map(extract),
    )


def unmapped_email_domains(
    spark: SparkSession, data_dir: str, *, customer_id: int | None = None
) -> DataFrame:
    """Report consumption for the pilot's active email domains that are not mapped to a sub-unit."""
    extract = Extract(spark, data_dir)
    return usage.unmapped_domains(
        usage.aggregate_weekly_user_usage(_load_pilot_events(extract, customer_id)),
        _load_domain_map(extract),
    )


def heavy_user_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int | None = None,
    top_n: int = 100,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize the events of the pilot's heaviest users.

    A few very large requests suggest long documents, while many small ones suggest a script.
    """
    events = _load_pilot_events(Extract(spark, data_dir), customer_id)
    return usage.sessionize_top_users(events, top_n, timedelta(minutes=gap_minutes))


def observed_usage_window(
    spark: SparkSession, data_dir: str, *, stated_start: date = PILOT_START
) -> DataFrame:
    """Return each customer's first and last event times and their usage before `stated_start`."""
    events = read_table(spark, data_dir, "usage_events").filter(
        F.col("customer_id").isNotNull()
    )
    return usage.compute_observed_window(events, stated_start, ["customer_id"])


def user_consumption_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each customer's consumption is among its users.

    Per-seat pricing is a poor fit when a few users account for most of the consumption.
    """
    user_totals = (
        read_table(spark, data_dir, "usage_events")
        .filter(
            F.col("customer_id").isNotNull()
            & F.col("user_id").isNotNull()
            & (F.col("metered_units") > 0)
        )
        .groupBy("customer_id", "user_id")
        .agg(F.sum("metered_units").alias("units"))
    )
    return compute_gini_concentration(
        user_totals, "units", ["customer_id"], top_share=0.1, target_share=0.5
    ).withColumnsRenamed(
        {
            "n_holders": "n_users",
            "total": "metered_units",
            "top_holders_share": "top_tenth_share",
            "holders_for_target": "users_for_half",
        }
    )


def approx_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users and customers per product, by week and over the whole period."""
    return usage.estimate_active_users(read_table(spark, data_dir, "usage_events"))


def approx_request_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of units per request by service and week to track request growth."""
    return usage.compute_request_size_quantiles(
        read_table(spark, data_dir, "usage_events")
    )
