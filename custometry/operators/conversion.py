"""Conversion date resolution across order channels, and out-of-time train/holdout splits."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custometry.functions.dates import in_period
from custometry.functions.numeric import flag, coalesce_zero, rounded_pct

MIN_PLAUSIBLE_DATE = date(1995, 1, 1)
WIDE_SPREAD_DAYS = 365
MIN_HOLDOUT_EVENTS = 50
TOO_FEW_EVENTS_WARNING = "TOO FEW HOLDOUT EVENTS - AUC WILL NOT BE MEANINGFUL"


@dataclass(frozen=True)
class OrderChannel:
    """An order channel, with its event date column and the SQL predicate its lines must satisfy to qualify."""

    name: str
    date_column: str
    counts_if: str = "true"


ORDER_CHANNELS = (
    OrderChannel("renewals", "first_order_date", "order_status = 'confirmed'"),
    OrderChannel("contracts", "contract_start_date", "contract_status <> 'cancelled'"),
    OrderChannel("selfservice", "order_date", "payment_status = 'paid'"),
    OrderChannel("partner", "activation_date"),
)


def build_conversion_evidence(
    order_lines: DataFrame, channels: Sequence[OrderChannel] = ORDER_CHANNELS
) -> DataFrame:
    """Return the order lines in `channels` that have an `entity_id`, adding `event_date` and the `counts` flag."""
    source_channel = F.col("source_channel")
    channel_lines = order_lines.filter(
        F.col("entity_id").isNotNull() & source_channel.isin([c.name for c in channels])
    )
    return channel_lines.withColumns(
        {
            "event_date": F.coalesce(
                *(
                    F.when(source_channel == c.name, F.col(c.date_column))
                    for c in channels
                )
            ),
            "counts": F.coalesce(
                *(
                    F.when(source_channel == c.name, F.expr(c.counts_if))
                    for c in channels
                ),
                F.lit(False)
            ),
        }
    )


def _is_valid_evidence(as_of: date, min_date: date) -> Column:
    return F.col("counts") & F.col("event_date").between(min_date, as_of)


def filter_valid_evidence(
    evidence: DataFrame, as_of: date, min_date: date = MIN_PLAUSIBLE_DATE
) -> DataFrame:
    """Return qualifying evidence dated between `min_date` and `as_of`, inclusive.

    Apply this before taking the earliest date, or a placeholder date in 1900 would become the minimum.
    """
    return evidence.filter(_is_valid_evidence(as_of, min_date))


def aggregate_evidence_dates(
    evidence: DataFrame,
    key_cols: Sequence[str],
    channels: Sequence[OrderChannel] = ORDER_CHANNELS,
) -> DataFrame:
    """Aggregate evidence per key into `converted_on`, `last_evidence` and a sorted `channel_names` array."""
    observed_channels = [
        F.when(F.max(F.col("source_channel") == name), name)
        for name in sorted(channel.name for channel in channels)
    ]
    return evidence.groupBy(*key_cols).agg(
        F.min("event_date").alias("converted_on"),
        F.max("event_date").alias("last_evidence"),
        F.array_compact(F.array(*observed_channels)).alias("channel_names"),
    )


def resolve_conversion_dates(
    evidence: DataFrame, channels: Sequence[OrderChannel] = ORDER_CHANNELS
) -> DataFrame:
    """Return each entity's earliest evidence date, its source channels, and a quality label for the date spread."""
    n_channels = F.size("channel_names")
    spread_days = F.datediff("last_evidence", "converted_on")
    quality = (
        F.when(n_channels == 1, "single_source")
        .when(spread_days > WIDE_SPREAD_DAYS, "REVIEW_wide_spread")
        .otherwise("consistent")
    )
    return aggregate_evidence_dates(evidence, ["entity_id"], channels).select(
        "entity_id",
        "converted_on",
        F.array_join("channel_names", ",").alias("channels"),
        n_channels.alias("channels_agreeing"),
        spread_days.alias("evidence_spread_days"),
        quality.alias("evidence_quality"),
    )


def measure_single_channel_bias(
    evidence: DataFrame, as_of: date, min_date: date = MIN_PLAUSIBLE_DATE
) -> DataFrame:
    """Count, per channel, the lines and entities dated later than the conversion date across all channels.

    Lines are pre-aggregated by day, so an entity's window partition has at most one row per channel and day.
    """
    event_date = F.col("event_date")
    converted_on = F.col("converted_on")
    daily_counts = evidence.groupBy("entity_id", "source_channel", "event_date").agg(
        F.count("*").alias("lines"),
        F.max(_is_valid_evidence(as_of, min_date)).alias("credible"),
    )
    with_conversion_date = daily_counts.withColumn(
        "converted_on",
        F.min(F.when(F.col("credible"), event_date)).over(
            Window.partitionBy("entity_id")
        ),
    ).filter(converted_on.isNotNull())
    per_entity = with_conversion_date.groupBy("entity_id", "source_channel").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(event_date > converted_on, F.col("lines"))).alias("late_lines"),
        (F.min(event_date) > F.min(converted_on)).alias("late"),
    )
    return per_entity.groupBy("source_channel").agg(
        F.sum("lines").alias("entities"),
        coalesce_zero(F.sum("late_lines")).alias("would_have_been_dated_too_late"),
        F.count("*").alias("distinct_entities"),
        F.count_if("late").alias("distinct_too_late"),
    )


def get_earliest_conversion(evidence: DataFrame) -> DataFrame:
    """Return each entity's earliest event date as `converted_on`, without validating status or date range."""
    dated_evidence = evidence.filter(F.col("event_date").isNotNull())
    return dated_evidence.groupBy("entity_id").agg(
        F.min("event_date").alias("converted_on")
    )


def add_out_of_time_labels(
    entities: DataFrame, conversions: DataFrame, freeze_date: date, eval_end: date
) -> DataFrame:
    """Add `y_train` (converted before `freeze_date`) and `y_holdout` (converted from then until `eval_end`).

    Entities that converted before the freeze date cannot convert again, so `holdout_eligibility`
    marks them for exclusion from the holdout.
    """
    if eval_end <= freeze_date:
        raise ValueError("The evaluation period must end after the freeze date.")
    already_converted = F.col("converted_on") < freeze_date
    return entities.join(conversions, "entity_id", "left").withColumns(
        {
            "y_train": flag(already_converted),
            "y_holdout": flag(in_period("converted_on", freeze_date, eval_end)),
            "holdout_eligibility": F.when(
                already_converted, "exclude_already_customer"
            ).otherwise("scoreable"),
        }
    )


def add_open_ended_split(labels: DataFrame, freeze_date: date) -> DataFrame:
    """Add `split`: 'holdout' for entities that converted on or after `freeze_date`, otherwise 'train'.

    This holdout contains only positives, so it can profile later buyers but cannot be used to compute AUC.
    """
    return labels.withColumn(
        "split",
        F.when(F.col("converted_on") >= freeze_date, "holdout").otherwise("train"),
    )


def check_holdout_power(
    labels: DataFrame, min_events: int = MIN_HOLDOUT_EVENTS
) -> DataFrame:
    """Return one row with the train and holdout positive counts, and whether the holdout reaches `min_events`."""
    counts = labels.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("y_train") == 1).alias("train_positives"),
        F.count_if(F.col("y_holdout") == 1).alias("holdout_positives"),
    )
    return counts.withColumns(
        {
            "train_base_rate_pct": rounded_pct("train_positives", "n_rows", 3),
            "power_verdict": F.when(
                F.col("holdout_positives") < min_events, TOO_FEW_EVENTS_WARNING
            ).otherwise("OK"),
        }
    )
