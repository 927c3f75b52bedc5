"""Product identity tracking. An item's id stays stable when its name is changed, respelled or retired."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custometry.execution import skew_safe_join, materialize, union_all
from custometry.functions.numeric import coalesce_zero
from custometry.functions.text import name_key


def filter_lines_by_class(
    order_lines: DataFrame, catalogue: DataFrame, product_class: str | None
) -> DataFrame:
    """Return the order lines whose `item_id` is in `product_class`, or anywhere in the catalogue if it is None."""
    items = (
        catalogue
        if product_class is None
        else catalogue.filter(F.col("product_class") == product_class)
    )
    return order_lines.join(items, "item_id", "left_semi")


def build_name_history(
    order_lines: DataFrame, catalogue: DataFrame, product_class: str | None = None
) -> DataFrame:
    """Return every name each item was sold under, trimmed and lowercased, with its first and last order date."""
    return (
        filter_lines_by_class(order_lines, catalogue, product_class)
        .groupBy(
            "item_id", F.lower(F.trim("product_name_at_sale")).alias("name_variant")
        )
        .agg(
            F.min("order_date").alias("first_seen"),
            F.max("order_date").alias("last_seen"),
            F.count("*").alias("order_count"),
        )
    )


def detect_renames(history: DataFrame) -> DataFrame:
    """Add a `verdict` of 'original', 'rename' or 'overlap' to the output of `build_name_history`.

    A name first seen after all earlier names were last seen is a rename. A name that overlaps an
    earlier one suggests that two products share an id. Names are aggregated by start date first,
    so an item's window partition has at most one row per day, however many names it has.
    """
    history = materialize(history)
    name = F.col("name_variant")
    first_seen = F.col("first_seen")
    is_classifiable = name.isNotNull() & first_seen.isNotNull()
    preceding_window = (
        Window.partitionBy("item_id")
        .orderBy("first_seen")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_starts = (
        history.filter(is_classifiable)
        .groupBy("item_id", "first_seen")
        .agg(F.min(name).alias("first_name"), F.max("last_seen").alias("used_until"))
        .withColumn("used_until", F.max("used_until").over(preceding_window))
    )
    verdict = (
        F.when(name != F.col("first_name"), "overlap")
        .when(F.col("used_until").isNull(), "original")
        .when(first_seen > F.col("used_until"), "rename")
        .otherwise("overlap")
    )
    return skew_safe_join(history, daily_starts, ["item_id", "first_seen"]).select(
        *history.columns, F.when(is_classifiable, verdict).alias("verdict")
    )


def compare_line_counts_by_match_method(
    order_lines: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Count the order lines matched `by_identifier`, `by_name` and by identifier only, per product class.

    Exact matching on the current name is the naive baseline, which misses lines sold before a rename.
    """
    items = catalogue.filter(F.col("product_class").isNotNull())
    current_names = items.select(
        "product_class", F.col("product_name").alias("sold_as")
    ).distinct()
    line_counts = order_lines.groupBy(
        "item_id", F.col("product_name_at_sale").alias("sold_as")
    ).agg(F.count("*").alias("n"))
    line_counts = materialize(line_counts)
    by_identifier = (
        line_counts.join(items, "item_id")
        .groupBy("product_class", "sold_as")
        .agg(F.sum("n").alias("by_identifier"))
    )
    by_name = current_names.join(
        line_counts.groupBy("sold_as").agg(F.sum("n").alias("by_name")),
        "sold_as",
        "left",
    )
    return (
        by_identifier.join(by_name, ["product_class", "sold_as"], "full")
        .groupBy("product_class")
        .agg(
            coalesce_zero(F.sum("by_identifier")).alias("by_identifier"),
            coalesce_zero(F.sum("by_name")).alias("by_name"),
            coalesce_zero(
                F.sum(F.when(F.col("by_name").isNull(), F.col("by_identifier")))
            ).alias("recovered"),
        )
    )


def compare_wins_by_match_method(
    order_lines: DataFrame, catalogue: DataFrame, product_class: str
) -> DataFrame:
    """Return one row counting the distinct entities with orders in a class, matched by current name and by item id."""
    items = catalogue.filter(F.col("product_class") == product_class)
    name_matches = F.col("product_name_at_sale") == F.col("product_name")
    lines_by_method = {
        "wins_by_current_name": order_lines.join(items, name_matches, "left_semi"),
        "wins_by_item_id": order_lines.join(items, "item_id", "left_semi"),
    }
    matches = union_all(
        lines.select("entity_id", F.lit(method).alias("search"))
        for method, lines in lines_by_method.items()
    )
    return matches.distinct().agg(
        *(
            F.count_if(F.col("search") == method).alias(method)
            for method in lines_by_method
        )
    )


def find_case_duplicates(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Find names with multiple spellings that differ only in case or surrounding whitespace.

    Each source is a single-column DataFrame of names. Its key is used as the name of the output
    column holding its row count.
    """
    names = union_all(
        df.toDF("name").dropna().withColumn("source", F.lit(key))
        for key, df in sources.items()
    )
    spellings = names.groupBy("name").agg(
        *(F.count_if(F.col("source") == key).alias(key) for key in sources)
    )
    return (
        spellings.groupBy(name_key("name").alias("name_key"))
        .agg(
            F.count("*").cast("int").alias("n_spellings"),
            F.sort_array(F.collect_list("name")).alias("spellings"),
            *(F.sum(key).alias(key) for key in sources),
        )
        .filter(F.col("n_spellings") > 1)
    )


def find_inactive_items(
    items: DataFrame,
    usage_events: DataFrame,
    join_key: str,
    date_col: str,
    as_of: date,
    lookback_days: int,
) -> DataFrame:
    """Return items never used or not used within `lookback_days`, with `last_used`, `days_idle` and `n_uses`."""
    usage = (
        usage_events.filter(F.col(date_col) <= as_of)
        .groupBy(join_key)
        .agg(F.max(date_col).alias("last_used"), F.count("*").alias("n_uses"))
    )
    return (
        items.join(usage, join_key, "left")
        .withColumns(
            {
                "days_idle": F.datediff(F.lit(as_of), "last_used"),
                "n_uses": coalesce_zero("n_uses"),
            }
        )
        .filter(F.col("last_used").isNull() | (F.col("days_idle") > lookback_days))
    )
