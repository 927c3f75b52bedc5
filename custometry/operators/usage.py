"""Metered service usage aggregations by customer, user, product and week."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custometry.execution import broadcast_if_small, materialize, measure
from custometry.functions.dates import (
    truncate_to_day,
    timestamp_ntz_literal,
    validate_mondays,
    truncate_to_week,
)
from custometry.functions.numeric import (
    flag,
    coalesce_zero,
    ratio,
    rounded_pct,
    rounded_ratio,
)
from custometry.operators.periods import filter_by_time_ranges

WEEKLY_KEYS = ["week_start", "customer_id", "product_key"]
WEEKLY_SCHEMA = "week_start date, customer_id bigint, product_key string, request_count bigint, billable_units bigint"
# 2^14 registers give a standard error of 0.8% in 16 KB.
HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _units() -> Column:
    return coalesce_zero(F.sum("metered_units")).alias("metered_units")


def aggregate_weekly_totals(events: DataFrame) -> DataFrame:
    """Aggregate requests and billable units by week, customer and product. The output matches `WEEKLY_SCHEMA`."""
    return (
        events.filter(F.col("event_ts").isNotNull())
        .groupBy(
            truncate_to_week("event_ts").alias("week_start"),
            "customer_id",
            "product_key",
        )
        .agg(
            F.count("*").alias("request_count"),
            F.sum("billable_units").alias("billable_units"),
        )
    )


def aggregate_week_over_week(events: DataFrame, week_start: date) -> DataFrame:
    """Aggregate one week's totals and the previous week's units by customer and product, in a single scan.

    Customer-product pairs active only in the previous week have a `request_count` of 0.
    """
    validate_mondays(week_start)
    one_week = timedelta(days=7)
    is_current = F.col("event_ts") >= timestamp_ntz_literal(week_start)
    return (
        filter_by_time_ranges(
            events, "event_ts", (week_start - one_week, week_start + one_week)
        )
        .groupBy(F.lit(week_start).alias("week_start"), "customer_id", "product_key")
        .agg(
            F.count_if(is_current).alias("request_count"),
            F.sum(F.when(is_current, F.col("billable_units"))).alias("billable_units"),
            F.sum(F.when(~is_current, F.col("billable_units"))).alias(
                "billable_units_prev"
            ),
        )
    )


def compute_consumption_changes(totals: DataFrame) -> DataFrame:
    """Filter `aggregate_week_over_week` output to pairs active in the current week and add `pct_change`.

    Rows with a null customer or product keep their current totals but are not compared, since they
    may represent different customers or products in each week.
    """
    has_keys = F.col("customer_id").isNotNull() & F.col("product_key").isNotNull()
    previous = F.when(has_keys, F.col("billable_units_prev"))
    pct_change = rounded_pct(F.col("billable_units") - previous, previous, 1)
    active = totals.filter(F.col("request_count") > 0)
    return active.withColumns(
        {"billable_units_prev": previous, "pct_change": pct_change}
    )


def weekly_consumption(events: DataFrame, week_start: date) -> DataFrame:
    """Return one week's consumption per customer and product, with the week-over-week change."""
    return compute_consumption_changes(aggregate_week_over_week(events, week_start))


def summarize_weekly_usage(totals: DataFrame) -> DataFrame:
    """Roll up `aggregate_week_over_week` output by product. Both weeks' totals include null customers and default to 0."""
    is_active = F.col("request_count") > 0
    has_customer = F.col("customer_id").isNotNull()
    current = coalesce_zero(F.sum("billable_units"))
    previous = coalesce_zero(F.sum("billable_units_prev"))
    return totals.groupBy("week_start", "product_key").agg(
        F.count_if(has_customer & is_active).alias("active_customers"),
        F.count_if(has_customer & ~is_active).alias("lapsed_customers"),
        F.sum("request_count").alias("request_count"),
        current.alias("billable_units"),
        previous.alias("billable_units_prev"),
        rounded_pct(current - previous, previous, 1).alias("pct_change"),
    )


def get_most_active_customer(events: DataFrame) -> int | None:
    """Return the ID of the customer with the most events (lowest ID on ties), or None if no event has a customer."""
    counts = (
        events.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
    )
    top_row = counts.orderBy(F.desc("count"), "customer_id").first()
    return top_row and top_row.customer_id


def compute_observed_window(
    events: DataFrame, stated_start: date, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's first and last event timestamps and its usage before `stated_start`."""
    is_early = F.col("event_ts") < timestamp_ntz_literal(stated_start)
    days_early = F.datediff(F.lit(stated_start), truncate_to_day(F.min("event_ts")))
    return (
        events.filter(F.col("event_ts").isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.min("event_ts").alias("first_event"),
            F.max("event_ts").alias("last_event"),
            F.greatest(days_early, F.lit(0)).alias("days_before_stated"),
            F.count("*").alias("request_count"),
            _units(),
            F.count_if(is_early).alias("requests_before"),
            coalesce_zero(F.sum(F.when(is_early, F.col("metered_units")))).alias(
                "units_before"
            ),
        )
        .withColumn("share_before", ratio("units_before", "metered_units"))
    )


def aggregate_weekly_user_usage(events: DataFrame) -> DataFrame:
    """Aggregate timestamped events by user, email domain and week, the base grain for all usage sheets."""
    return (
        events.filter(F.col("event_ts").isNotNull())
        .groupBy(
            "user_id", "email_domain", truncate_to_week("event_ts").alias("week_start")
        )
        .agg(
            F.count("*").alias("request_count"),
            F.sum("metered_units").alias("metered_units"),
            F.min("event_ts").alias("first_event"),
            F.max("event_ts").alias("last_event"),
        )
    )


def _usage_measures() -> list[Column]:
    requests = coalesce_zero(F.sum("request_count")).alias("request_count")
    return [F.count_distinct("user_id").alias("active_users"), requests, _units()]


def rank_heavy_users(
    usage: DataFrame, domain_map: DataFrame, top_n: int = 100
) -> DataFrame:
    """Rank the `top_n` users in mapped domains by units, with their cumulative share of all mapped users' units.

    Expects the output of `aggregate_weekly_user_usage`. Users are identified only by rank and
    sub-unit, because the list is intended for pricing, not for monitoring staff.
    """
    users, totals = measure(
        usage.filter(F.col("user_id").isNotNull())
        .join(domain_map, "email_domain")
        .groupBy("user_id", "sub_unit_name")
        .agg(
            F.sum("request_count").alias("request_count"),
            F.sum("metered_units").alias("metered_units"),
        ),
        units=coalesce_zero(F.sum("metered_units")),
    )
    sort_cols = [
        F.desc_nulls_last("metered_units"),
        "user_id",
        F.asc_nulls_last("sub_unit_name"),
    ]
    cumulative_window = Window.orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        users.orderBy(*sort_cols)
        .limit(top_n)
        .select(
            F.row_number().over(cumulative_window).alias("consumption_rank"),
            "sub_unit_name",
            "request_count",
            "metered_units",
            rounded_ratio("metered_units", "request_count", 1).alias(
                "units_per_request"
            ),
            rounded_pct(
                F.sum("metered_units").over(cumulative_window), totals["units"], 1
            ).alias("cumulative_pct"),
        )
    )


def compute_usage_breakdown(usage: DataFrame, domain_map: DataFrame) -> DataFrame:
    """Cube `aggregate_weekly_user_usage` output by sub-unit and week, returning users, requests, units and share of units."""
    sub_unit = F.col("sub_unit_name")
    week = F.col("week_start")
    grouping_level = F.lit(["sub_unit_week", "sub_unit", "week", "overall"])[
        F.grouping_id().cast("int")
    ]
    usage_cube, totals = measure(
        usage.join(domain_map, "email_domain", "left")
        .withColumn("sub_unit_name", F.coalesce(sub_unit, F.lit("UNMAPPED")))
        .cube(sub_unit, week)
        .agg(grouping_level.alias("breakdown"), *_usage_measures()),
        units=coalesce_zero(
            F.sum(F.when(F.col("breakdown") == "overall", F.col("metered_units")))
        ),
    )
    share = ratio("metered_units", totals["units"]).alias("share_of_units")
    return usage_cube.select(
        "breakdown",
        sub_unit,
        week,
        "active_users",
        "request_count",
        "metered_units",
        share,
    )


def unmapped_domains(usage: DataFrame, domain_map: DataFrame) -> DataFrame:
    """Summarise `aggregate_weekly_user_usage` output for the email domains missing from `domain_map`."""
    domains = usage.groupBy("email_domain").agg(
        *_usage_measures(), F.max("last_event").alias("last_event")
    )
    return domains.join(domain_map, "email_domain", "left_anti")


def sessionize_top_users(
    events: DataFrame, top_n: int = 100, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize events for the `top_n` users by units. Inactivity longer than `gap` ends a session.

    Requests in the same time bucket of length `gap` always share a session, so they are pre-aggregated
    before the shuffle. Each user's window partition then has one row per bucket, which limits skew
    from high-volume scripts.
    """
    units = coalesce_zero("metered_units")
    bucket_start = F.window(
        "event_ts", f"{gap // timedelta(microseconds=1)} microseconds"
    )["start"]
    buckets = materialize(
        events.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("user_id", bucket_start.alias("slot"))
        .agg(
            F.min("event_ts").alias("start"),
            F.max("event_ts").alias("end"),
            F.count("*").alias("requests"),
            F.sum(units).alias("units"),
            F.max(units).alias("largest"),
        )
    )
    totals = buckets.groupBy("user_id").agg(F.sum("units").alias("units"))
    top_users = totals.orderBy(F.desc("units"), "user_id").limit(top_n)
    user_window = Window.partitionBy("user_id").orderBy("slot")
    return (
        buckets.join(broadcast_if_small(top_users, top_n), "user_id", "left_semi")
        .withColumn(
            "paused", flag(F.col("start") > F.lag("end").over(user_window) + F.lit(gap))
        )
        .withColumn("session", F.sum("paused").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("requests").alias("request_count"),
            F.sum("units").alias("metered_units"),
            F.max("largest").alias("max_request_units"),
            ratio(F.sum("units"), F.sum("requests")).alias("units_per_request"),
        )
        .drop("session")
    )


def estimate_active_users(events: DataFrame) -> DataFrame:
    """Return request counts and approximate distinct user and customer counts per product and week.

    A row with a null `week_start` covers the product's whole period. It is computed by merging the
    weekly HyperLogLog sketches, so events are scanned once and raw IDs are never shuffled.
    """
    id_col_by_metric = {"active_users": "user_id", "active_customers": "customer_id"}
    weekly_sketches = (
        events.filter(F.col("event_ts").isNotNull() & F.col("product_key").isNotNull())
        .groupBy("product_key", truncate_to_week("event_ts").alias("week"))
        .agg(
            F.count("*").alias("n"),
            *(
                F.hll_sketch_agg(id_col, HLL_LG_CONFIG_K).alias(id_col)
                for id_col in id_col_by_metric.values()
            ),
        )
    )

    def estimate_distinct(sketch_col: str) -> Column:
        # The estimate of an unmerged sketch depends on insertion order.
        # Merging the sketch with itself makes the estimate depend only on the set of IDs.
        merged = F.hll_union_agg(sketch_col)
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    return (
        weekly_sketches.withColumn(
            "week_start", F.explode(F.array("week", F.lit(None)))
        )
        .groupBy("product_key", "week_start")
        .agg(
            F.sum("n").alias("request_count"),
            *(
                estimate_distinct(id_col).alias(name)
                for name, id_col in id_col_by_metric.items()
            ),
        )
    )


def compute_request_size_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the request count and the maximum and approximate percentiles of units per request, by service and week."""
    quantiles = F.percentile_approx(
        "metered_units",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        events.filter(
            F.col("event_ts").isNotNull()
            & F.col("service_key").isNotNull()
            & (F.col("metered_units") > 0)
        )
        .groupBy("service_key", truncate_to_week("event_ts").alias("week_start"))
        .agg(
            F.count("*").alias("n"),
            F.max("metered_units").alias("max_units"),
            *(
                quantiles[i].alias(f"p{percentile}_units")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
