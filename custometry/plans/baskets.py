"""Market basket analysis of customer holdings, for cross-selling and bundling.

Core products, add-ons and service contracts are treated as separate catalogue layers. Mixing them
would only yield trivial associations between an add-on and its parent product.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import materialize
from custometry.operators import basket
from custometry.operators.holdings import (
    get_active_holdings,
    get_holdings_as_of,
    build_holdings_matrix,
)
from custometry.plans.defaults import ALL_FAMILIES, AS_OF, CLUSTER_SEED
from custometry.sources.extract import Extract, read_table
from custometry.sources.publishing import publish_tables
from custometry.sources.storage import resolve_output_dir

CROSS_LAYER_PAIRS = (("core", "add_on"), ("add_on", "service_contract"))
HOLDINGS_NOTE = "Figures count customers with active holdings, not revenue."


def _holdings(extract: Extract, as_of: date, layers: Sequence[str] | None) -> DataFrame:
    return get_active_holdings(
        extract["crm_contracts"], extract["catalogue_items"], as_of, layers
    )


def _load_baskets(
    spark: SparkSession, data_dir: str, as_of: date, layers: Sequence[str] | None
) -> DataFrame:
    return basket.build_customer_baskets(
        _holdings(Extract(spark, data_dir), as_of, layers)
    )


def basket_association_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    layer: str = "core",
    min_pair_count: int = 4,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute and publish pairwise association rules (support, confidence and lift) for a layer's products.

    Pairs with fewer than `min_pair_count` customers are excluded, as their lift is mostly noise.
    """
    basket_counts = basket.count_distinct_baskets(
        _load_baskets(spark, data_dir, as_of, [layer])
    )
    rules = basket.basket_rules(
        basket.count_product_pairs(basket_counts, min_pair_count)
    ).drop(basket.LAYER_COL)
    metadata = {
        "basis": HOLDINGS_NOTE,
        "layer": layer,
        "min_pair_count": min_pair_count,
    }
    output_path = resolve_output_dir(spark, out_dir, f"basket_rules/{layer}/{as_of}")
    return publish_tables({"rules": rules}, output_path, **metadata).read("rules")


def exact_basket_frequencies(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, layer: str = "core"
) -> DataFrame:
    """Count customers per exact combination of a layer's products, to size potential bundles."""
    return basket.exact_baskets(_load_baskets(spark, data_dir, as_of, [layer])).drop(
        basket.LAYER_COL
    )


def cross_sell_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    min_pair_count: int = 4,
    out_dir: str | None = None,
) -> DataFrame:
    """Run basket analysis on every catalogue layer and select the best cross-sell offer per customer and layer.

    Publishes the pairs, exact baskets and offers for all layers, and returns the offers. Customers with
    no matching rule are omitted, since a default offer could be mistaken for a recommendation.
    """
    baskets = materialize(_load_baskets(spark, data_dir, as_of, None))
    basket_counts = materialize(basket.count_distinct_baskets(baskets))
    pair_counts = basket.count_product_pairs(basket_counts, min_pair_count)
    tables = {
        "pairs": basket.basket_rules(pair_counts),
        "exact_baskets": basket.exact_baskets(baskets),
        "offers": basket.select_best_offers(baskets, basket_counts, pair_counts),
    }
    annotated_tables = {
        name: df.withColumn("basis", F.lit(HOLDINGS_NOTE))
        for name, df in tables.items()
    }
    output_path = resolve_output_dir(spark, out_dir, f"cross_sell/{as_of}")
    published = publish_tables(
        annotated_tables,
        output_path,
        basis=HOLDINGS_NOTE,
        min_pair_count=min_pair_count,
    )
    return published.read("offers").drop("basis")


def basket_size_distribution(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count customers by basket size in each catalogue layer."""
    return basket.summarize_portfolio_sizes(
        _holdings(Extract(spark, data_dir), as_of, None)
    )


def cross_layer_attach_rates(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute attach rates of add-ons to core products, and of service contracts to add-ons."""
    layers = sorted({layer for layer_pair in CROSS_LAYER_PAIRS for layer in layer_pair})
    return basket.compute_cross_layer_attach_rates(
        _holdings(Extract(spark, data_dir), as_of, layers), CROSS_LAYER_PAIRS
    )


def ownership_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    families: Sequence[str] = ALL_FAMILIES,
) -> DataFrame:
    """Build the customer-by-family ownership matrix as of a date, for association rules and clustering."""
    holdings = get_holdings_as_of(read_table(spark, data_dir, "crm_contracts"), as_of)
    return build_holdings_matrix(holdings, families).withColumnRenamed(
        "n_held", "n_families"
    )


def customer_personas(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    k: int = 5,
    seed: int = CLUSTER_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster customers into personas by core products, legal form and employee band.

    Publishes the persona profiles and customer assignments, and returns the assignments.
    """
    extract = Extract(spark, data_dir)
    firmographics = extract["register_entities"].withColumnRenamed(
        "entity_id", "customer_id"
    )
    assignments, profiles = basket.find_personas(
        _holdings(extract, as_of, ["core"]),
        firmographics,
        ["legal_form_code", "employee_band"],
        k,
        seed,
    )
    output_path = resolve_output_dir(spark, out_dir, f"personas/{as_of}")
    return publish_tables(
        {"customers": assignments, "profiles": profiles},
        output_path,
        basis=HOLDINGS_NOTE,
    ).read("customers")
