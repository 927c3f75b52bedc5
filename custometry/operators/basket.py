"""Market basket analysis of product holdings. All metrics are based on customer counts, not revenue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custometry.execution import (
    skew_safe_join,
    materialize,
    broadcast_aggregate_if_small,
)
from custometry.functions.levels import level_name
from custometry.functions.numeric import (
    to_wide_decimal,
    ratio,
    rounded_pct,
    rounded_ratio,
)
from custometry.functions.stats import mode_by_count
from custometry.operators.clustering import cluster_points, build_sparse_vectors
from custometry.operators.cooccurrence import count_co_occurrences

LAYER_COL = "product_layer"
# Sentinel added to every basket, so its count equals the customer count. It cannot collide with
# product names, which are uppercase.
_ALL_CUSTOMERS = "everyone"


def build_customer_baskets(holdings: DataFrame) -> DataFrame:
    """Collect sorted distinct products into a `basket` per customer and layer, bounded by the catalogue size."""
    return holdings.groupBy("customer_id", LAYER_COL).agg(
        F.sort_array(F.collect_set("product")).alias("basket")
    )


def count_distinct_baskets(baskets: DataFrame) -> DataFrame:
    """Return `n_customers` per layer and distinct basket in the output of `build_customer_baskets`."""
    return baskets.groupBy(LAYER_COL, "basket").agg(F.count("*").alias("n_customers"))


def count_product_pairs(basket_counts: DataFrame, min_pair_count: int) -> DataFrame:
    """Count product pairs `a < b` within a layer that are held by at least `min_pair_count` customers.

    Takes the output of `count_distinct_baskets`. Returns the number of customers holding both
    products (`n`), each product (`n_a`, `n_b`) and any product in the layer (`n_all`).
    """
    with_sentinel = basket_counts.withColumn(
        "basket", F.array_append("basket", _ALL_CUSTOMERS)
    )
    pair_counts = materialize(
        count_co_occurrences(with_sentinel, "basket", "n_customers", by=LAYER_COL)
    )
    a = F.col("a")
    b = F.col("b")
    product_counts = pair_counts.filter(a == b)
    return (
        pair_counts.filter(
            (a != b)
            & (a != _ALL_CUSTOMERS)
            & (b != _ALL_CUSTOMERS)
            & (F.col("n") >= min_pair_count)
        )
        .join(
            product_counts.select(LAYER_COL, "a", F.col("n").alias("n_a")),
            [LAYER_COL, "a"],
        )
        .join(
            product_counts.select(LAYER_COL, "b", F.col("n").alias("n_b")),
            [LAYER_COL, "b"],
        )
        .join(
            product_counts.filter(a == _ALL_CUSTOMERS).select(
                LAYER_COL, F.col("n").alias("n_all")
            ),
            LAYER_COL,
        )
    )


def basket_rules(pairs: DataFrame) -> DataFrame:
    """Compute support, confidence in both directions and lift from the output of `count_product_pairs`.

    Support counts every customer holding both products, regardless of their other holdings.
    See `exact_baskets` for exact matches.
    """
    return pairs.select(
        LAYER_COL,
        F.lit("SUPPORT").alias("semantics"),
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        F.col("n").alias("n_both"),
        rounded_pct("n", "n_all", 2).alias("support_pct"),
        rounded_pct("n", "n_a", 2).alias("confidence_a_to_b_pct"),
        rounded_pct("n", "n_b", 2).alias("confidence_b_to_a_pct"),
        rounded_ratio(
            to_wide_decimal("n") * F.col("n_all"),
            to_wide_decimal("n_a") * F.col("n_b"),
            2,
        ).alias("lift"),
    )


def exact_baskets(baskets: DataFrame) -> DataFrame:
    """Count customers per layer and exact product combination in the output of `build_customer_baskets`."""
    grouped = baskets.groupBy(
        LAYER_COL,
        F.lit("EXACT_BASKET").alias("semantics"),
        F.size("basket").alias("basket_size"),
        F.array_join("basket", " + ").alias("exact_basket"),
    )
    counts = materialize(grouped.agg(F.count("*").alias("n_customers")))
    layer_totals = broadcast_aggregate_if_small(
        counts.groupBy(LAYER_COL).agg(F.sum("n_customers").alias("n_all"))
    )
    share = rounded_pct("n_customers", "n_all", 2)
    return (
        counts.join(layer_totals, LAYER_COL)
        .withColumn("pct_of_customers", share)
        .drop("n_all")
    )


def select_best_offers(
    baskets: DataFrame, basket_counts: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Select the highest-confidence association rule with lift above 1 for each customer and layer.

    A rule applies if the customer holds its antecedent but not its consequent. Ties are broken by
    higher support, then by offered and held product name. The rule is selected once per distinct
    basket (see `count_distinct_baskets`), and each held product's rules are joined as one sorted
    array to avoid producing a row per pair.
    """
    positive_lift_pairs = pairs.filter(
        to_wide_decimal("n") * F.col("n_all") > to_wide_decimal("n_a") * F.col("n_b")
    )

    def build_rule(antecedent: str, consequent: str) -> Column:
        return F.struct(
            (-ratio("n", f"n_{antecedent}")).alias("doubt"),
            (-F.col("n")).alias("rarity"),
            F.col(consequent).alias("offered_product"),
            F.col(antecedent).alias("held_product"),
            F.col("n").alias("n_both"),
            ratio("n", f"n_{antecedent}").alias("confidence"),
            ratio(
                to_wide_decimal("n") * F.col("n_all"),
                to_wide_decimal("n_a") * F.col("n_b"),
            ).alias("lift"),
        )

    rules = (
        positive_lift_pairs.select(
            LAYER_COL,
            F.explode(F.array(build_rule("a", "b"), build_rule("b", "a"))).alias(
                "rule"
            ),
        )
        .groupBy(LAYER_COL, F.col("rule.held_product").alias("held"))
        .agg(F.sort_array(F.collect_list("rule")).alias("rules"))
    )
    applicable_rules = F.filter(
        "rules", lambda rule: ~F.array_contains("basket", rule["offered_product"])
    )
    best_rules = (
        skew_safe_join(
            basket_counts.withColumn("held", F.explode("basket")),
            rules,
            [LAYER_COL, "held"],
            "inner",
        )
        .groupBy(LAYER_COL, "basket")
        .agg(F.min(F.get(applicable_rules, 0)).alias("rule"))
        .filter(F.col("rule").isNotNull())
    )
    offers = skew_safe_join(baskets, best_rules, [LAYER_COL, "basket"], "inner")
    return offers.select("customer_id", LAYER_COL, "rule.*").drop("doubt", "rarity")


def summarize_portfolio_sizes(holdings: DataFrame) -> DataFrame:
    """Return the customer count, share and share with at least that many products per layer and `basket_size`."""
    size_counts = (
        holdings.groupBy("product_layer", "customer_id")
        .agg(F.size(F.collect_set("product")).alias("basket_size"))
        .groupBy("product_layer", "basket_size")
        .agg(F.count("*").alias("n_customers"))
    )
    layer_window = Window.partitionBy("product_layer")
    layer_total = F.sum("n_customers").over(layer_window)
    running_total = F.sum("n_customers").over(
        layer_window.orderBy(F.desc("basket_size"))
    )
    return size_counts.withColumns(
        {
            "share": ratio("n_customers", layer_total),
            "share_at_least": ratio(running_total, layer_total),
        }
    )


def compute_cross_layer_attach_rates(
    holdings: DataFrame, layer_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """For each (left, right) layer pair, compute the share of a left product's holders who hold a right product.

    Only left-by-right co-occurrences are computed, so pairs within a layer are never counted.
    """

    def collect_products(layer: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col(LAYER_COL) == layer, F.col("product")))
        )

    basket_pairs = F.array(
        *(
            F.struct(
                collect_products(left).alias("left"),
                collect_products(right).alias("right"),
            )
            for left, right in layer_pairs
        )
    )
    basket_counts = materialize(
        holdings.groupBy("customer_id")
        .agg(basket_pairs.alias("sides"))
        .select(F.posexplode("sides").alias("bridge", "held"))
        .groupBy("bridge", "held.left", "held.right")
        .count()
    )
    left_counts = (
        basket_counts.withColumn("a", F.explode("left"))
        .groupBy("bridge", "a")
        .agg(F.sum("count").alias("n_left"))
    )
    left_layer, right_layer = (
        F.lit(list(layers))[F.col("bridge")] for layers in zip(*layer_pairs)
    )
    pair_counts = count_co_occurrences(
        basket_counts, "left", "count", others="right", by="bridge"
    )
    return pair_counts.join(left_counts, ["bridge", "a"]).select(
        left_layer.alias("left_layer"),
        right_layer.alias("right_layer"),
        F.col("a").alias("left_product"),
        F.col("b").alias("right_product"),
        "n_left",
        F.col("n").alias("n_both"),
        ratio("n", "n_left").alias("attach_rate"),
    )


def find_personas(
    holdings: DataFrame,
    firmographics: DataFrame,
    trait_cols: Sequence[str],
    k: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Cluster the customers of one layer, returning their `persona_id` assignments and the persona profiles.

    Each customer is encoded as a binary vector of products and one-hot trait levels. Customers
    with identical features are clustered as a single weighted point.
    """
    feature_cols = ["basket", *trait_cols]
    enriched_baskets = build_customer_baskets(holdings).join(
        firmographics, "customer_id"
    )
    customers = materialize(enriched_baskets.select("customer_id", *feature_cols))
    product_features = F.transform(
        "basket", lambda name: F.concat(F.lit("holds "), name)
    )
    feature_names = F.concat(product_features, F.array(*map(level_name, trait_cols)))
    distinct_features = materialize(
        customers.groupBy(*feature_cols).agg(F.count("*").alias("weight"))
    )
    points = build_sparse_vectors(
        distinct_features.withColumns(
            {"name": F.explode(feature_names), "value": F.lit(1.0)}
        ),
        [*feature_cols, "weight"],
    )
    personas = cluster_points(
        points, feature_cols, k, seed, cluster="persona_id"
    ).select(*feature_cols, "weight", "persona_id")

    assignments = skew_safe_join(
        customers, personas.drop("weight"), feature_cols, "inner"
    ).select("customer_id", F.size("basket").alias("n_products"), "persona_id")
    return assignments, _build_persona_profiles(personas, trait_cols)


def _build_persona_profiles(
    personas: DataFrame, trait_cols: Sequence[str]
) -> DataFrame:
    """Return each persona's size, the mode of each trait, and the share of customers holding each product."""

    def build_entry(facet: str, value: Column) -> Column:
        return F.struct(
            F.lit(facet).alias("facet"), value.cast("string").alias("value")
        )

    entries = F.concat(
        F.array(
            build_entry("size", F.lit(None)),
            *(build_entry(trait, F.col(trait)) for trait in trait_cols),
        ),
        F.transform("basket", lambda name: build_entry("product", name)),
    )
    facet, value = F.col("facet"), F.col("value")
    profiles = (
        personas.select("persona_id", "weight", F.inline(entries))
        .groupBy("persona_id", "facet", "value")
        .agg(F.sum("weight").alias("n"))
        .groupBy("persona_id")
        .agg(
            F.sum(F.when(facet == "size", F.col("n"))).alias("n_customers"),
            *(
                mode_by_count(F.when(facet == trait, value), "n").alias(
                    f"commonest_{trait}"
                )
                for trait in trait_cols
            ),
            F.sort_array(
                F.collect_list(F.when(facet == "product", F.struct("value", "n")))
            ).alias("product_shares"),
        )
    )
    shares = F.transform_values(
        F.map_from_entries("product_shares"), lambda _, n: ratio(n, "n_customers")
    )
    return profiles.withColumn("product_shares", shares)
