"""Jobs that derive effective unit prices of metered services from actual charges rather than the price list."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import materialize
from custometry.operators import pricing
from custometry.operators.periods import filter_by_time_ranges
from custometry.operators.pricing import SERVICE_KEY_COL
from custometry.plans.defaults import AS_OF, PRICE_BOUNDARY, USAGE_START
from custometry.sources.extract import Extract, read_table
from custometry.sources.publishing import publish_tables
from custometry.sources.storage import resolve_output_dir

log = logging.getLogger(__name__)


def _load_events_since(extract: Extract, window_start: date) -> DataFrame:
    return filter_by_time_ranges(
        extract["usage_events"], "event_ts", (window_start, None)
    )


def _load_service_transactions(extract: Extract) -> DataFrame:
    return pricing.add_implied_unit_price(
        extract["usage_events"].filter(F.col(SERVICE_KEY_COL).isNotNull())
    )


def _load_price_list(extract: Extract) -> DataFrame:
    return extract.book("service", SERVICE_KEY_COL, "price_periods", "price_periods")


def price_volume_drift_check(
    spark: SparkSession,
    data_dir: str,
    *,
    window_start: date = USAGE_START,
    min_transactions: int = pricing.MIN_TRANSACTIONS,
    threshold: float = pricing.STEP_THRESHOLD,
) -> DataFrame:
    """Detect hourly step changes in unit price and in units per transaction.

    The two can offset each other and leave total cost flat, which a check on cost alone would miss.
    """
    hourly_totals = pricing.aggregate_hourly_totals(
        pricing.add_implied_unit_price(
            _load_events_since(Extract(spark, data_dir), window_start)
        )
    )
    return pricing.format_step_report(
        pricing.detect_price_volume_steps(hourly_totals, min_transactions, threshold)
    )


def hourly_unit_price_series(
    spark: SparkSession, data_dir: str, *, window_start: date = USAGE_START
) -> DataFrame:
    """Build an hourly time series of unit price and request size per service, including low-volume hours."""
    transactions = pricing.add_implied_unit_price(
        _load_events_since(Extract(spark, data_dir), window_start), keep_uncharged=True
    )
    hourly_report = pricing.format_step_report(
        pricing.detect_price_volume_steps(
            pricing.aggregate_hourly_totals(transactions), min_transactions=1
        )
    )
    price_ratio = F.col("price_ratio").alias("price_ratio_vs_prev_hour")
    return hourly_report.select(
        "hour_start",
        SERVICE_KEY_COL,
        "tx_count",
        "unit_price",
        "units_per_tx",
        price_ratio,
    )


def unit_price_forensics(
    spark: SparkSession,
    data_dir: str,
    *,
    min_transactions: int = pricing.MIN_TRANSACTIONS,
    threshold: float = pricing.STEP_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Find when each service's unit price changed, and whether larger requests masked the change.

    The price list is used only after detection, to publish and log the changes missing from it.
    """
    extract = Extract(spark, data_dir)
    price_changes = materialize(
        pricing.locate_price_change(
            _load_service_transactions(extract), min_transactions, threshold
        )
    )
    tables = {
        "price_changes": price_changes,
        "not_in_price_list": pricing.find_unrecorded_price_changes(
            price_changes, _load_price_list(extract)
        ),
    }
    publication = publish_tables(
        tables, resolve_output_dir(spark, out_dir, "price_forensics")
    )
    if unrecorded_count := publication.rows("not_in_price_list"):
        log.warning(
            "The price list does not record %d of the price changes; see %s.",
            unrecorded_count,
            publication.folder,
        )
    return price_changes


def unpriced_services(
    spark: SparkSession,
    data_dir: str,
    *,
    window_start: date = USAGE_START,
    as_of: date = AS_OF,
    whole_end_day: bool = False,
) -> DataFrame:
    """Find services that were charged at times the official price list does not cover."""
    extract = Extract(spark, data_dir)
    return pricing.find_unpriced_charges(
        _load_events_since(extract, window_start),
        _load_price_list(extract),
        as_of,
        whole_end_day,
    )


def price_volume_decomposition(
    spark: SparkSession, data_dir: str, *, boundary: date = PRICE_BOUNDARY
) -> DataFrame:
    """Decompose each service's change in cost per call across `boundary` into price and request-size effects."""
    return pricing.decompose_price_volume(
        _load_service_transactions(Extract(spark, data_dir)), boundary
    )


def constant_mix_price_index(
    spark: SparkSession, data_dir: str, *, boundary: date = PRICE_BOUNDARY
) -> DataFrame:
    """Compute a Laspeyres index, which fixes the base-period service mix to separate price changes from mix shift."""
    return pricing.compute_laspeyres_index(
        _load_service_transactions(Extract(spark, data_dir)), boundary
    )


def service_field_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the usage log's `stated_service` column, reporting mismatches and the cost they would misattribute."""
    return pricing.summarize_service_mismatches(
        read_table(spark, data_dir, "usage_events")
    )


def list_price_rerating(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    tolerance: float = pricing.LIST_PRICE_TOLERANCE,
) -> DataFrame:
    """Re-rate each charge at the list price in effect at event time, and report deviations per service and week.

    Events delivered more than once are deduplicated. Charges with no list price are reported separately.
    """
    extract = Extract(spark, data_dir)
    columns = [
        "event_id",
        SERVICE_KEY_COL,
        "event_ts",
        "metered_units",
        "charged_amount",
    ]
    charges = (
        pricing.add_implied_unit_price(extract["usage_events"])
        .select(columns)
        .distinct()
    )
    return pricing.rerate_at_list_price(
        charges, _load_price_list(extract), as_of, tolerance
    )
