"""Product catalogue audits for renames, duplicates, inactive items and double counting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.operators import catalogue
from custometry.operators.audits import audit_assignment_coverage
from custometry.plans.defaults import AS_OF
from custometry.sources.extract import Extract


def catalogue_rename_sweep(
    spark: SparkSession, data_dir: str, *, product_class: str | None = None
) -> DataFrame:
    """List every name each item was sold under, distinguishing renames from names in concurrent use."""
    extract = Extract(spark, data_dir)
    history = catalogue.build_name_history(
        extract["order_lines"], extract["catalogue_items"], product_class
    )
    return catalogue.detect_renames(history)


def renamed_history_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per product class, the order lines missed when matching on current name instead of item id."""
    extract = Extract(spark, data_dir)
    return catalogue.compare_line_counts_by_match_method(
        extract["order_lines"], extract["catalogue_items"]
    )


def catalogue_case_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product names that differ only in case or padding, which splits a product's aggregates."""
    extract = Extract(spark, data_dir)
    return catalogue.find_case_duplicates(
        {
            "n_items": extract["catalogue_items"].select("product_name"),
            "n_order_lines": extract["order_lines"].select("product_name_at_sale"),
        }
    )


def dead_catalogue_items(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, lookback_days: int = 365
) -> DataFrame:
    """List catalogue items with no confirmed sale in the lookback window, as candidates for retirement."""
    extract = Extract(spark, data_dir)
    items = extract["catalogue_items"]
    sales = extract["order_lines"].filter(F.col("order_status") == "confirmed")
    return catalogue.find_inactive_items(
        items, sales, "item_id", "order_date", as_of, lookback_days
    ).select(
        "item_id",
        "product_name",
        "product_layer",
        F.col("last_used").alias("last_sold"),
        "days_idle",
        F.col("n_uses").alias("lifetime_sales"),
    )


def item_family_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose order lines map to no product family or to more than one.

    Unassigned items are missing from all family totals; items in multiple families are double-counted.
    """
    extract = Extract(spark, data_dir)
    coverage = audit_assignment_coverage(
        extract["catalogue_items"], extract["order_lines"], "item_id", "product_family"
    )
    return coverage.withColumnsRenamed(
        {"n_classes": "n_families", "classes": "families", "n_rows": "n_order_lines"}
    )
