"""Input loaders and table definitions shared by several jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.operators.conversion import (
    get_earliest_conversion,
    build_conversion_evidence,
)
from custometry.operators.features import (
    FEATURE_SCHEMA,
    filter_active_population,
    build_features,
    resolve_territory,
)
from custometry.sources.extract import Extract
from custometry.sources.partitioned import PartitionedTable
from custometry.sources.schemas import TABLES, to_ddl
from custometry.sources.storage import resolve_output_dir


def load_entities_with_territory(
    extract: Extract, keep_unmapped: bool = True
) -> DataFrame:
    """Load the register entities, enriched with their district and sales territory."""
    municipalities = extract.book("municipality", "municipality_id", "district_code")
    districts = extract.book("district", "district_code", "territory_id")
    return resolve_territory(
        extract["register_entities"], municipalities, districts, keep_unmapped
    )


def load_population(extract: Extract, freeze_date: date) -> DataFrame:
    """Load the addressable market: active, non-internal entities with a territory, registered by the freeze date."""
    excluded_ids = (
        extract["crm_accounts"]
        .filter("is_excluded")
        .select(F.col("account_id").alias("entity_id"))
    )
    return filter_active_population(
        load_entities_with_territory(extract, keep_unmapped=False),
        excluded_ids,
        freeze_date,
    )


def build_feature_snapshots(
    extract: Extract, product_family: str, freeze_dates: Sequence[date]
) -> DataFrame:
    """Build the population's point-in-time features and label for each freeze date."""
    population = load_population(extract, max(freeze_dates))
    return build_features(
        population,
        extract["crm_activities"],
        extract["order_lines"],
        product_family,
        freeze_dates,
    )


def get_feature_table(
    spark: SparkSession, out_dir: str | None, product_family: str
) -> PartitionedTable:
    """Return a product family's feature table, partitioned by freeze date."""
    table_path = resolve_output_dir(spark, out_dir, f"features/{product_family}")
    return PartitionedTable(spark, table_path, FEATURE_SCHEMA, "freeze_date")


def load_features(
    extract: Extract, product_family: str, freeze_date: date, features_dir: str | None
) -> DataFrame:
    """Read the feature snapshot from `features_dir`, or build it from the history if no directory is given."""
    if not features_dir:
        return build_feature_snapshots(extract, product_family, [freeze_date])
    table = get_feature_table(extract.spark, features_dir, product_family)
    if str(freeze_date) not in table.partitions:
        raise FileNotFoundError(f"{table.path} has no snapshot of {freeze_date}.")
    return table.read([freeze_date])


def get_score_table(spark: SparkSession, out_dir: str) -> PartitionedTable:
    """Return the current models' score table: the `legacy_scores` schema, partitioned by family and freeze date."""
    partition_expr = "concat(product_family, '_', freeze_date)"
    return PartitionedTable(
        spark,
        resolve_output_dir(spark, out_dir, "scores"),
        to_ddl(TABLES["legacy_scores"]),
        partition_expr,
    )


def scores(extract: Extract, scores_dir: str | None) -> DataFrame:
    """Read the scores from `scores_dir`, or fall back to the legacy model's scores if no directory is given."""
    if not scores_dir:
        return extract["legacy_scores"]
    table = get_score_table(extract.spark, scores_dir)
    if not table.partitions:
        raise FileNotFoundError(f"{table.path} holds no scores.")
    return table.read()


def load_family_conversions(extract: Extract, product_family: str) -> DataFrame:
    """Load each entity's earliest conversion date for the product family, across all channels."""
    order_lines = extract["order_lines"].filter(
        F.col("product_family") == product_family
    )
    return get_earliest_conversion(build_conversion_evidence(order_lines))
