"""Jobs for resolving conversion dates and building the out-of-time validation split."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.functions.dates import in_period, truncate_to_month
from custometry.operators import conversion
from custometry.operators.drift import metric_drift
from custometry.operators.features import get_first_confirmed_order
from custometry.plans import inputs
from custometry.plans.defaults import AS_OF, EVAL_END, FLAGSHIP, FREEZE_DATE
from custometry.sources.extract import Extract, read_table
from custometry.sources.publishing import publish_tables
from custometry.sources.storage import resolve_output_dir

log = logging.getLogger(__name__)


def warn_if_underpowered(holdout_positives: int) -> None:
    """Log a warning if the holdout has too few conversions for a reliable AUC."""
    if holdout_positives < conversion.MIN_HOLDOUT_EVENTS:
        log.warning(
            "%s: %d of %d.",
            conversion.TOO_FEW_EVENTS_WARNING,
            holdout_positives,
            conversion.MIN_HOLDOUT_EVENTS,
        )


def _build_labels(
    extract: Extract, product_family: str, freeze_date: date, eval_end: date
) -> DataFrame:
    entities = inputs.load_population(extract, freeze_date).select("entity_id")
    conversions = inputs.load_family_conversions(extract, product_family)
    return conversion.add_out_of_time_labels(
        entities, conversions, freeze_date, eval_end
    )


def _load_conversion_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.build_conversion_evidence(
        read_table(spark, data_dir, "order_lines")
    )


def conversion_date_resolution(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Resolve each conversion date to the earliest valid evidence across the four order channels.

    No channel records every first order, so using only one dates some conversions too late. Entities
    whose evidence spans more than a year are flagged for review.
    """
    return conversion.resolve_conversion_dates(
        conversion.filter_valid_evidence(
            _load_conversion_evidence(spark, data_dir), as_of
        )
    )


def single_channel_dating_bias(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count the conversions that would be dated too late if only one order channel were used.

    `entities` and `would_have_been_dated_too_late` count order lines; the `distinct_` columns count
    distinct entities.
    """
    return conversion.measure_single_channel_bias(
        _load_conversion_evidence(spark, data_dir), as_of
    )


def out_of_time_split(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    eval_end: date = EVAL_END,
    product_family: str = FLAGSHIP,
    out_dir: str | None = None,
) -> DataFrame:
    """Build and publish training and holdout labels for the population as of the freeze date.

    A random split leaks the test period into training, whereas an out-of-time split evaluates the
    model on future conversions. Logs a warning if the holdout has too few conversions.
    """
    labels = _build_labels(
        Extract(spark, data_dir), product_family, freeze_date, eval_end
    )
    output_path = resolve_output_dir(
        spark, out_dir, f"split_labels/{product_family}/{freeze_date}"
    )
    tables = {"labels": conversion.add_open_ended_split(labels, freeze_date)}
    published_labels = publish_tables(
        tables, output_path, freeze_date=freeze_date, eval_end=eval_end
    ).read("labels")
    warn_if_underpowered(
        conversion.check_holdout_power(published_labels).first().holdout_positives
    )
    return published_labels


def holdout_power_check(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    eval_end: date = EVAL_END,
    product_family: str = FLAGSHIP,
    min_events: int = conversion.MIN_HOLDOUT_EVENTS,
) -> DataFrame:
    """Check that the out-of-time holdout has enough conversions for a reliable AUC."""
    labels = _build_labels(
        Extract(spark, data_dir), product_family, freeze_date, eval_end
    )
    return conversion.check_holdout_power(labels, min_events)


def holdout_distortion_check(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_from: date = date(2020, 1, 1),
    freeze_date: date = FREEZE_DATE,
    eval_end: date = EVAL_END,
    product_family: str = FLAGSHIP,
) -> DataFrame:
    """Flag holdout months whose month-over-month change in wins is an outlier.

    A campaign or bulk deal in the holdout would bias the evaluation, since the model cannot predict it.
    """
    monthly_wins = (
        get_first_confirmed_order(
            read_table(spark, data_dir, "order_lines"), product_family
        )
        .filter(in_period("converted_on", baseline_from, eval_end))
        .groupBy(truncate_to_month("converted_on").alias("period"))
        .agg(F.count("*").alias("value"))
    )
    monthly_drift = metric_drift(monthly_wins, [], "period")
    return monthly_drift.filter(F.col("period") >= freeze_date.replace(day=1)).select(
        "period", F.col("value").alias("wins"), "ratio", "verdict"
    )
