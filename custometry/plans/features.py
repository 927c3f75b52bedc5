"""Jobs that build the point-in-time feature table and audit its inputs before model training."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.functions.dates import truncate_to_day
from custometry.operators.audits import (
    collapse_rare_levels,
    audit_field_agreement,
    audit_leakage,
)
from custometry.operators.features import (
    add_conversion_label,
    get_first_confirmed_order,
    industry_group,
)
from custometry.plans import inputs
from custometry.plans.defaults import FLAGSHIP, FREEZE_DATE
from custometry.sources.extract import Extract
from custometry.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

YEARLY_FREEZE_DATES = tuple(date(year, 1, 1) for year in range(2022, 2027))


def _write_snapshots(
    table: PartitionedTable,
    extract: Extract,
    product_family: str,
    dates: Sequence[date],
) -> None:
    table.replace(inputs.build_feature_snapshots(extract, product_family, dates), dates)


def propensity_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    product_family: str = FLAGSHIP,
    out_dir: str | None = None,
) -> DataFrame:
    """Build and write point-in-time features for each entity in the addressable market on the freeze date.

    The label comes from confirmed orders, not from the CRM's customer flag, which goes stale. A
    rerun overwrites only the partition for its freeze date. Returns the stored snapshot.
    """
    table = inputs.get_feature_table(spark, out_dir, product_family)
    _write_snapshots(table, Extract(spark, data_dir), product_family, [freeze_date])
    return table.read([freeze_date])


def feature_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_dates: Sequence[date] = YEARLY_FREEZE_DATES,
    product_family: str = FLAGSHIP,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill missing feature snapshots so that models can be trained at several freeze dates.

    All missing snapshots are built in one scan of the history. Existing partitions are skipped, so a
    restart builds only the remaining ones; use `propensity_feature_table` to rebuild a single snapshot.
    Returns the history features and the label for the requested dates.
    """
    table = inputs.get_feature_table(spark, out_dir, product_family)
    missing_dates = sorted(
        {day for day in freeze_dates if str(day) not in table.partitions}
    )
    log.info("Snapshots to build: %s", ", ".join(map(str, missing_dates)) or "none")
    if missing_dates:
        _write_snapshots(table, Extract(spark, data_dir), product_family, missing_dates)
    return table.read(sorted(set(freeze_dates))).select(
        "freeze_date",
        "entity_id",
        "contact_count",
        "days_since_first_contact",
        "other_products_owned",
        "is_converted",
    )


def territory_proxy_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mismatch rate between the register's region and the sales territory, per district.

    The region looks like a valid territory key, but using it gives plausible yet incorrect regional results.
    """
    entities = inputs.load_entities_with_territory(Extract(spark, data_dir))
    agreement = audit_field_agreement(
        entities, "region_code", "territory_id", ["district_code", "territory_id"]
    )
    return agreement.withColumnRenamed("n_rows", "n_entities")


def rare_level_collapse(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    product_family: str = FLAGSHIP,
    min_events: int = 10,
) -> DataFrame:
    """Count conversions per industry code and collapse codes below `min_events` into their group or 'OTHER'."""
    extract = Extract(spark, data_dir)
    labelled = add_conversion_label(
        inputs.load_population(extract, freeze_date),
        extract["order_lines"],
        product_family,
        freeze_date,
    )
    return collapse_rare_levels(
        labelled, "industry_code", "is_converted", min_events, industry_group()
    )


def feature_leakage_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    product_family: str = FLAGSHIP,
) -> DataFrame:
    """Count the contacts and other-family orders dated on or after the freeze date or the conversion date.

    Post-conversion activity causes target leakage: it predicts a purchase perfectly in the
    training data but has no predictive value for prospects.
    """
    extract = Extract(spark, data_dir)
    orders = extract["order_lines"]
    other_orders = orders.filter(
        (F.col("order_status") == "confirmed")
        & (F.col("product_family") != product_family)
    )
    feature_sources = {
        "contacts": extract["crm_activities"].select(
            F.col("account_id").alias("entity_id"),
            truncate_to_day("activity_ts").alias("observed_on"),
        ),
        "other_products": other_orders.select(
            "entity_id", F.col("order_date").alias("observed_on")
        ),
    }
    return audit_leakage(
        feature_sources, get_first_confirmed_order(orders, product_family), freeze_date
    )
