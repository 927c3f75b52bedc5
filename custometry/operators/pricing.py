"""Implied unit prices derived from charges, analyzed separately from request size.

A price cut and larger requests can cancel out in total cost, so the two are always measured
separately. All window functions run over a service's hourly aggregates, never its transactions.
"""

import sys
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custometry.execution import materialize, broadcast_aggregate_if_small, union_all
from custometry.functions.dates import (
    truncate_to_day,
    truncate_to_hour,
    timestamp_ntz_literal,
    truncate_to_week,
)
from custometry.functions.numeric import (
    exceeds_tolerance,
    to_wide_decimal,
    coalesce_zero,
    ratio,
    rounded_ratio,
)
from custometry.functions.stats import mode_by_count
from custometry.operators.audits import is_mismatch
from custometry.operators.periods import filter_by_dates

MIN_TRANSACTIONS = 5
STEP_THRESHOLD = 0.10
LIST_PRICE_TOLERANCE = 0.02
SERVICE_KEY_COL = "service_key"
HOURLY_TOTALS_SCHEMA = (
    "service_key string, hour_start timestamp_ntz, tx_count bigint, priced_count bigint, "
    "price_sum double, units_sum bigint, total_charged decimal(28,6)"
)


def add_implied_unit_price(
    events: DataFrame, keep_uncharged: bool = False
) -> DataFrame:
    """Add `implied_price` to timestamped events with positive units. Drop null amounts unless `keep_uncharged`."""
    metered_df = events.filter(
        F.col("event_ts").isNotNull() & (F.col("metered_units") > 0)
    )
    if not keep_uncharged:
        metered_df = metered_df.filter(F.col("charged_amount").isNotNull())
    return metered_df.withColumn(
        "implied_price", ratio("charged_amount", "metered_units")
    )


def aggregate_hourly_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate counts and sums per service and hour as `HOURLY_TOTALS_SCHEMA`. Totals are additive across batches."""
    return transactions.groupBy(
        SERVICE_KEY_COL, truncate_to_hour("event_ts").alias("hour_start")
    ).agg(
        F.count("*").alias("tx_count"),
        F.count("implied_price").alias("priced_count"),
        F.sum("implied_price").alias("price_sum"),
        F.sum("metered_units").alias("units_sum"),
        F.sum("charged_amount").alias("total_charged"),
    )


def _lag_by_service(value: Column | str) -> Column:
    return F.lag(value).over(Window.partitionBy(SERVICE_KEY_COL).orderBy("hour_start"))


def detect_price_volume_steps(
    hourly_totals: DataFrame,
    min_transactions: int = MIN_TRANSACTIONS,
    threshold: float = STEP_THRESHOLD,
) -> DataFrame:
    """Compare each hour that has at least `min_transactions` with the service's previous qualifying hour.

    Adds the unrounded `unit_price`, `price_ratio` and `units_ratio`, the `verdict`, and the
    previous hour's start, price, count and units. A change of exactly `threshold` is not a step.
    """
    price = ratio("price_sum", "priced_count")
    lagged_df = hourly_totals.filter(F.col("tx_count") >= min_transactions).withColumns(
        {
            "unit_price": price,
            "prev_hour": _lag_by_service("hour_start"),
            "prev_price": _lag_by_service(price),
            "prev_count": _lag_by_service("tx_count"),
            "prev_units": _lag_by_service("units_sum"),
        }
    )
    price_ratio = ratio("unit_price", "prev_price")
    # Upper bound on the floating-point summation error; a smaller difference is not a price change.
    float_error = (F.col("tx_count") + F.col("prev_count") + 8) * sys.float_info.epsilon
    price_moved = F.abs(price_ratio - 1) > threshold + float_error
    units_moved = exceeds_tolerance(*_cross_multiply_mean_units(), threshold)
    verdict = (
        F.when(F.col("prev_hour").isNull(), "no_baseline")
        .when(price_moved & units_moved, "CONFOUNDED_BOTH_MOVED")
        .when(price_moved, "PRICE_STEP")
        .when(units_moved, "VOLUME_STEP")
        .otherwise("stable")
    )
    return lagged_df.withColumns(
        {
            "price_ratio": price_ratio,
            "units_ratio": ratio(*_cross_multiply_mean_units()),
            "price_moved": price_moved,
            "verdict": verdict,
        }
    )


def _cross_multiply_mean_units() -> tuple[Column, Column]:
    """Return the current and previous hour's mean units scaled to a common denominator, for exact comparison."""
    return to_wide_decimal("units_sum") * F.col("prev_count"), to_wide_decimal(
        "prev_units"
    ) * F.col("tx_count")


def format_step_report(steps: DataFrame) -> DataFrame:
    """Round the output of `detect_price_volume_steps` for display. Verdicts are based on the unrounded values."""
    return steps.select(
        "hour_start",
        SERVICE_KEY_COL,
        "tx_count",
        F.round("unit_price", 6).alias("unit_price"),
        F.round("price_ratio", 4).alias("price_ratio"),
        rounded_ratio("units_sum", "tx_count", 1).alias("units_per_tx"),
        rounded_ratio(*_cross_multiply_mean_units(), 4).alias("units_ratio"),
        "verdict",
    )


def _aggregate_before_after(
    charges: DataFrame,
    is_before: Column,
    group_cols: list[str],
    tx_count: Column | int = 1,
) -> DataFrame:
    """Aggregate `tx_`, `units_` and `charged_` totals per group, `before` and `after` a boundary."""
    agg_exprs = []
    for suffix, condition in {"before": is_before, "after": ~is_before}.items():
        agg_exprs += [
            F.sum(F.when(condition, tx_count).otherwise(0)).alias(f"tx_{suffix}"),
            F.sum(F.when(condition, F.col("metered_units"))).alias(f"units_{suffix}"),
            F.sum(F.when(condition, F.col("charged_amount"))).alias(
                f"charged_{suffix}"
            ),
        ]
    return charges.groupBy(*group_cols).agg(*agg_exprs)


def _compute_before_after_ratios(
    numerator: str, denominator: str
) -> tuple[Column, Column]:
    return ratio(f"{numerator}_before", f"{denominator}_before"), ratio(
        f"{numerator}_after", f"{denominator}_after"
    )


def _get_largest_steps(steps: DataFrame) -> DataFrame:
    """Return `start`, `end`, `old_price` and `new_price` of the largest step for each service whose price changed."""
    step = F.struct(
        # Round so that equal-sized steps tie and the earliest is selected.
        -F.round(F.abs(F.col("price_ratio") - 1), 12),
        F.col("prev_hour").alias("start"),
        (F.col("hour_start") + F.expr("interval 1 hour")).alias("end"),
        F.col("prev_price").alias("old_price"),
        F.col("unit_price").alias("new_price"),
    )
    largest_steps = (
        steps.filter("price_moved")
        .groupBy(SERVICE_KEY_COL)
        .agg(F.min(step).alias("step"))
    )
    return largest_steps.select(
        SERVICE_KEY_COL, "step.start", "step.end", "step.old_price", "step.new_price"
    )


def _filter_to_step_dates(transactions: DataFrame, steps: DataFrame) -> DataFrame:
    """Filter to dates that overlap a step. The collected dates are bounded by the calendar, not the service count."""
    dates_df = steps.select(
        F.explode(
            F.sequence(
                truncate_to_day("start"),
                truncate_to_day(F.expr("end - interval 1 hour")),
            )
        )
    ).distinct()
    return filter_by_dates(
        transactions, "event_ts", (day for (day,) in dates_df.collect())
    )


def locate_price_change(
    transactions: DataFrame,
    min_transactions: int = MIN_TRANSACTIONS,
    threshold: float = STEP_THRESHOLD,
) -> DataFrame:
    """Find the transaction at which each service's largest hourly price step took effect.

    `effective_ts` is the first charge in the two compared hours that is closer to the new price than
    the old. Mean units and cost before and after show whether request size masked the change. Only
    transactions within a step are read a second time; all other hours use the hourly totals.
    """
    hourly_totals = materialize(aggregate_hourly_totals(transactions))
    steps = broadcast_aggregate_if_small(
        _get_largest_steps(
            detect_price_volume_steps(hourly_totals, min_transactions, threshold)
        )
    )
    event_ts = F.col("event_ts")
    during_step = (event_ts >= F.col("start")) & (event_ts < F.col("end"))
    column_mapping = {
        "hour_start": "event_ts",
        "units_sum": "metered_units",
        "total_charged": "charged_amount",
    }
    step_transactions = (
        _filter_to_step_dates(transactions, steps)
        .join(steps, SERVICE_KEY_COL)
        .filter(during_step)
    )
    step_transactions = materialize(
        step_transactions.select(
            *steps.columns, *column_mapping.values(), "implied_price"
        )
    )

    step_fraction = (F.col("implied_price") - F.col("old_price")) / (
        F.col("new_price") - F.col("old_price")
    )
    new_price_transactions = step_transactions.filter(step_fraction > 0.5 + 1e-12)
    price_changes = new_price_transactions.groupBy(steps.columns).agg(
        F.min(event_ts).alias("effective_ts")
    )

    non_step_hours = (
        hourly_totals.withColumnsRenamed(column_mapping)
        .join(steps, SERVICE_KEY_COL)
        .filter(~during_step)
    )
    charges = union_all(
        df.select(SERVICE_KEY_COL, "tx_count", *column_mapping.values())
        for df in (non_step_hours, step_transactions.withColumn("tx_count", F.lit(1)))
    )
    group_cols = [SERVICE_KEY_COL, "effective_ts", "old_price", "new_price"]
    (units_before, units_after), (cost_before, cost_after) = (
        _compute_before_after_ratios("units", "tx"),
        _compute_before_after_ratios("charged", "tx"),
    )
    return _aggregate_before_after(
        charges.join(price_changes, SERVICE_KEY_COL),
        event_ts < F.col("effective_ts"),
        group_cols,
        F.col("tx_count"),
    ).select(
        *group_cols,
        units_before.alias("units_before"),
        units_after.alias("units_after"),
        ratio(cost_after, cost_before).alias("cost_ratio"),
    )


def find_unrecorded_price_changes(
    price_changes: DataFrame, price_list: DataFrame, tolerance_days: int = 3
) -> DataFrame:
    """Return the price changes that have no matching price-list period.

    A match starts within `tolerance_days` and is closer to the new price than the old. The tolerance
    allows for a price that takes effect on a day without charges.
    """

    def matches_change(period: Column) -> Column:
        within_tolerance = (
            F.abs(F.datediff(truncate_to_day("effective_ts"), period["valid_from"]))
            <= tolerance_days
        )
        list_price = period["list_price"]
        return within_tolerance & (
            F.abs(list_price - F.col("new_price"))
            < F.abs(list_price - F.col("old_price"))
        )

    is_recorded = F.coalesce(F.exists("price_periods", matches_change), F.lit(False))
    return (
        price_changes.join(price_list, SERVICE_KEY_COL, "left")
        .filter(~is_recorded)
        .select(price_changes.columns)
    )


def find_unpriced_charges(
    events: DataFrame, price_list: DataFrame, as_of: date, include_end_day: bool = False
) -> DataFrame:
    """Return, per service, the count and first and last timestamps of charges outside all its price periods.

    Period dates are treated as midnight, so a period ends at the start of its last day unless
    `include_end_day` is set. An open-ended period ends on `as_of`. Charges are aggregated by day
    before the join with the price list.
    """
    event_date = truncate_to_day("event_ts")
    daily_charges = events.groupBy(
        SERVICE_KEY_COL,
        event_date.alias("day"),
        (F.col("event_ts") > event_date.cast("timestamp_ntz")).alias("past_midnight"),
    ).agg(
        F.min("event_ts").alias("first"),
        F.max("event_ts").alias("last"),
        F.count("*").alias("n"),
    )
    min_valid_to = (
        F.col("day")
        if include_end_day
        else F.date_add("day", F.col("past_midnight").cast("int"))
    )

    def covers_charge(period: Column) -> Column:
        return (period["valid_from"] <= F.col("day")) & (
            min_valid_to <= F.coalesce(period["valid_to"], F.lit(as_of))
        )

    return (
        daily_charges.join(price_list, SERVICE_KEY_COL, "left")
        .filter(~F.coalesce(F.exists("price_periods", covers_charge), F.lit(False)))
        .groupBy(SERVICE_KEY_COL)
        .agg(
            F.min("first").alias("first_charged"),
            F.max("last").alias("last_charged"),
            F.sum("n").alias("tx_count"),
        )
    )


def decompose_price_volume(
    transactions: DataFrame, boundary: date | datetime
) -> DataFrame:
    """Compute each service's unit price, units per call and cost per call before and after `boundary`, with ratios.

    Prices are weighted by units here, so that the price and units ratios multiply to the cost ratio.
    """
    metric_exprs, ratio_exprs = [], []
    for name, operands in {
        "price": ("charged", "units"),
        "units": ("units", "tx"),
        "cost": ("charged", "tx"),
    }.items():
        before, after = _compute_before_after_ratios(*operands)
        metric_exprs += [before.alias(f"{name}_before"), after.alias(f"{name}_after")]
        ratio_exprs.append(ratio(after, before).alias(f"{name}_ratio"))
    service_totals = _aggregate_before_after(
        transactions,
        F.col("event_ts") < timestamp_ntz_literal(boundary),
        [SERVICE_KEY_COL],
    )
    return service_totals.select(
        SERVICE_KEY_COL, "tx_before", "tx_after", *metric_exprs, *ratio_exprs
    )


def compute_laspeyres_index(
    transactions: DataFrame, boundary: date | datetime
) -> DataFrame:
    """Return one row with the Laspeyres price index, weighted by the base-period service mix, and the raw price ratio."""
    service_totals = _aggregate_before_after(
        transactions,
        F.col("event_ts") < timestamp_ntz_literal(boundary),
        [SERVICE_KEY_COL],
    )
    in_both_periods = (F.col("tx_before") > 0) & (F.col("tx_after") > 0)
    repriced_cost = F.sum(ratio("charged_after", "units_after") * F.col("units_before"))
    price_before, price_after = (
        ratio(F.sum(f"charged_{suffix}"), F.sum(f"units_{suffix}"))
        for suffix in ("before", "after")
    )
    return service_totals.agg(
        F.count_if(in_both_periods).alias("n_services"),
        ratio(
            repriced_cost, F.sum(F.when(in_both_periods, F.col("charged_before")))
        ).alias("constant_mix_ratio"),
        ratio(price_after, price_before).alias("raw_price_ratio"),
    ).withColumn("mix_effect", ratio("raw_price_ratio", "constant_mix_ratio"))


def summarize_service_mismatches(events: DataFrame) -> DataFrame:
    """Summarize `stated_service` mismatches per service: count, rate, amount and the most frequent wrong value."""
    stated_totals = events.groupBy(SERVICE_KEY_COL, "stated_service").agg(
        F.count("*").alias("n"), F.sum("charged_amount").alias("amount")
    )
    is_mismatched = is_mismatch("stated_service", SERVICE_KEY_COL)
    mismatch_count = F.sum(F.when(is_mismatched, F.col("n")).otherwise(0))
    return stated_totals.groupBy(SERVICE_KEY_COL).agg(
        F.sum("n").alias("tx_count"),
        mismatch_count.alias("mismatches"),
        ratio(mismatch_count, F.sum("n")).alias("mismatch_rate"),
        F.coalesce(F.sum(F.when(is_mismatched, F.col("amount"))), F.lit(0))
        .cast("decimal(28,6)")
        .alias("misattributed_amount"),
        mode_by_count(F.when(is_mismatched, F.col("stated_service")), "n").alias(
            "most_stated_instead"
        ),
    )


def rerate_at_list_price(
    charges: DataFrame,
    price_list: DataFrame,
    as_of: date,
    tolerance: float = LIST_PRICE_TOLERANCE,
) -> DataFrame:
    """Compare charged amounts with the amounts at the effective list price, per service and week.

    Periods match charges as in `find_unpriced_charges`. If several match, the latest start is used, then
    the lowest price. A service's periods stay in one array, so overlaps never fan out the join.
    """
    event_ts = F.col("event_ts")
    charged_amount = F.col("charged_amount")
    list_amount = F.col("list_value")

    def to_price_candidate(period: Column) -> Column:
        start = period["valid_from"]
        end = F.coalesce(period["valid_to"], F.lit(as_of))
        price = period["list_price"]
        is_effective = price.isNotNull() & event_ts.between(
            start.cast("timestamp_ntz"), end.cast("timestamp_ntz")
        )
        return F.when(
            is_effective,
            F.struct((-F.unix_date(start)).alias("age"), price.alias("price")),
        )

    def sum_as_decimal(amount: Column, precision: int) -> Column:
        return coalesce_zero(F.sum(amount)).cast(f"decimal({precision},6)")

    effective_price = F.array_min(F.transform("price_periods", to_price_candidate))[
        "price"
    ]
    rated_df = charges.join(price_list, SERVICE_KEY_COL, "left").withColumn(
        "list_value", F.col("metered_units") * effective_price
    )
    is_off_list = exceeds_tolerance(charged_amount, list_amount, tolerance)
    return rated_df.groupBy(
        SERVICE_KEY_COL, truncate_to_week(event_ts).alias("week_start")
    ).agg(
        F.count("*").alias("tx_count"),
        sum_as_decimal(charged_amount, 28).alias("total_charged"),
        F.count_if(list_amount.isNull()).alias("unlisted_count"),
        sum_as_decimal(F.when(list_amount.isNull(), charged_amount), 28).alias(
            "unlisted_amount"
        ),
        sum_as_decimal(list_amount, 38).alias("list_amount"),
        sum_as_decimal(charged_amount - list_amount, 38).alias("difference"),
        F.count_if(is_off_list).alias("off_list_count"),
        F.min(F.when(is_off_list, event_ts)).alias("first_off_list"),
    )
