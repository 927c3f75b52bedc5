import random
from collections import Counter
from itertools import product

import pandas as pd
import pytest

from custometry.execution import create_local_df
from custometry.operators.cooccurrence import count_co_occurrences
from custometry.plans import baskets
from custometry.plans.baskets_sql import HELD_PRODUCTS
from custometry.sources.publishing import get_latest_publication
from tests import brute_force
from tests.compare import assert_rows_equal, run_sql
from tests.rows import contract, entity

ITEMS = {
    1: (" a ", "core"),
    2: ("A", "core"),
    3: ("B", "core"),
    4: ("C", "core"),
    5: ("Extra", "add_on"),
}


@pytest.fixture
def five_baskets(extract):
    """Build the core baskets {A, B}, {A, B}, {A, B, C}, {A} and {C}, plus contracts that must be excluded from them."""
    items_by_customer = {
        1: [1, 2, 3],
        2: [2, 3, 5],
        3: [1, 3, 4],
        4: [1],
        5: [4],
        None: [1, 4],
    }
    contracts = [
        contract(customer, item_id=item)
        for customer, items in items_by_customer.items()
        for item in items
    ]
    inactive_contracts = [
        contract(4, valid_to="2026-06-01", item_id=3),
        contract(5, item_id=1, contract_status="cancelled"),
    ]
    return extract(
        catalogue_items=[
            {"item_id": i, "product_name": name, "product_layer": layer}
            for i, (name, layer) in ITEMS.items()
        ],
        crm_contracts=contracts + inactive_contracts,
        register_entities=[entity(i) for i in (1, 2, 3, 4)],
    )


def test_support_counts_all_customers_with_both_products(spark, five_baskets):
    rules_df = baskets.basket_association_rules(spark, five_baskets, min_pair_count=2)
    assert_rows_equal(rules_df, [("SUPPORT", "A", "B", 3, 60.0, 75.0, 100.0, 1.25)])


def test_exact_basket_frequency_excludes_supersets(spark, five_baskets):
    assert_rows_equal(
        baskets.exact_basket_frequencies(spark, five_baskets).drop("semantics"),
        [
            (2, "A + B", 2, 40.0),
            (3, "A + B + C", 1, 20.0),
            (1, "A", 1, 20.0),
            (1, "C", 1, 20.0),
        ],
    )


def test_attach_rate_denominator_is_all_customers_with_left_product(
    spark, five_baskets
):
    assert_rows_equal(
        baskets.cross_layer_attach_rates(spark, five_baskets),
        [
            ("core", "add_on", "A", "EXTRA", 4, 1, 1 / 4),
            ("core", "add_on", "B", "EXTRA", 3, 1, 1 / 3),
        ],
    )


@pytest.mark.parametrize("block_cells", [300, 1_000_000])
def test_co_occurrences_match_brute_force_pair_counts(spark, block_cells):
    rng = random.Random(2)
    names = [f"p{i}" for i in range(60)] + ["", "é", "𝒜", "Ａ"]
    itemsets = [
        (rng.sample(names, rng.choice([0, 1, 2, 3, 9])), rng.randint(1, 10**9))
        for _ in range(300)
    ]
    itemsets.append((names, 1))
    expected = Counter()
    for members, weight in itemsets:
        expected.update(
            {(a, b): weight for a, b in product(members, members) if a <= b}
        )
    df = create_local_df(
        spark, [*itemsets, (None, 1)], "members array<string>, weight bigint"
    )
    actual_df = count_co_occurrences(
        df, "members", "weight", max_block_cells=block_cells
    )
    assert_rows_equal(actual_df, [(a, b, n) for (a, b), n in expected.items()])


def test_each_distinct_vector_gets_own_persona_when_fewer_than_k(spark, five_baskets):
    personas = dict(
        baskets.customer_personas(spark, five_baskets)
        .select("customer_id", "persona_id")
        .collect()
    )
    assert personas[1] == personas[2]
    assert sorted(personas[customer] for customer in (1, 3, 4)) == [0, 1, 2]


def test_persona_kmeans_converges_and_is_deterministic(
    spark, strained, hostile, tmp_path
):
    personas_df = baskets.customer_personas(spark, hostile, out_dir=str(tmp_path))
    personas_pdf = personas_df.toPandas().set_index("customer_id")
    core_products_sql = f"from {HELD_PRODUCTS} join register_entities on entity_id = customer_id where product_layer = 'core'"
    holdings_pdf = (
        run_sql(hostile, core_products_sql)
        .df()
        .set_index("customer_id")[["product", "legal_form_code", "employee_band"]]
    )
    assert (
        personas_pdf.n_products.to_dict()
        == holdings_pdf.groupby(level=0).size().to_dict()
    )
    assert set(personas_pdf.persona_id) == set(range(5))

    vectors = pd.get_dummies(holdings_pdf, dummy_na=True).groupby(level=0).max()
    assigned_distances, min_distances = brute_force.distances_to_centroids(
        vectors, personas_pdf.persona_id
    )
    assert assigned_distances == pytest.approx(min_distances, abs=1e-6)
    assert_rows_equal(
        baskets.customer_personas(strained, hostile), personas_df.collect()
    )

    for profile in (
        get_latest_publication(spark, f"{tmp_path}/personas/2026-06-01")
        .read("profiles")
        .collect()
    ):
        members = personas_pdf.index[personas_pdf.persona_id == profile.persona_id]
        assert profile.n_customers == len(members)
        product_counts = holdings_pdf["product"][members].value_counts()
        assert profile.product_shares == pytest.approx(
            (product_counts / len(members)).to_dict()
        )
