import random
from itertools import pairwise

from custometry.execution import create_local_df
from custometry.operators.linking import connected_components
from custometry.plans import accounts, catalogue
from tests.compare import assert_rows_equal
from tests.rows import entity, order


def account(account_id, registration_no, name):
    return {
        "account_id": account_id,
        "registration_no": registration_no,
        "account_name": name,
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(150), 150)),
        *((399, leaf) for leaf in range(200, 399)),
        *((rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(130)),
    ]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    components_df = connected_components(
        create_local_df(spark, edges + edges[:9], "a bigint, b bigint"), "a", "b"
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_connected_components_converges_on_long_chain(spark):
    edges_df = create_local_df(
        spark,
        pairwise(random.Random(4).sample(range(30_000), 30_000)),
        "a bigint, b bigint",
    )
    assert connected_components(edges_df, "a", "b").groupBy(
        "root"
    ).count().collect() == [(0, 29_999)]


def test_accounts_group_transitively_by_registration_no_and_name_ignoring_blanks(
    spark, extract
):
    rows = [
        account(5, "001", "Alfa"),
        account(4, " 1 ", "Beta"),
        account(3, "2", " BETA"),
        account(9, "02", None),
        account(6, "000", " "),
        account(7, "", ""),
        account(8, None, "Béta"),
        account(10, "ALFA", "2"),
    ]
    groups_df = accounts.duplicate_account_groups(spark, extract(crm_accounts=rows))
    assert_rows_equal(
        groups_df,
        [(i, 3, 4, i == 3) for i in (3, 4, 5, 9)]
        + [(i, i, 1, True) for i in (6, 7, 8, 10)],
    )


def test_entities_join_on_registration_no_not_id(spark, extract):
    data_dir = extract(
        register_entities=[
            entity(1, registration_no="0077", entity_name="Alfa"),
            entity(2, registration_no="5"),
        ],
        crm_accounts=[
            account(2, "77", "alfa "),
            account(3, "077", "ALFA"),
            account(4, "77", None),
        ],
    )
    assert_rows_equal(
        accounts.register_crm_link(spark, data_dir),
        [(1, 2, 2, True), (1, 4, 1, None), (2, None, 0, None)],
    )


def test_rename_requires_no_overlap_with_earlier_names(spark, extract):
    sales = [
        *(("Old", "2010-01-01"), (" OLD ", "2015-01-01")),
        ("Beside", "2011-01-01"),
        ("On the last day", "2015-01-01"),
        *(("New", "2016-01-01"), ("Newer", "2016-01-01")),
        *(("Undated", None), (None, "2000-01-01")),
    ]
    lines = [
        order(1, order_date, item_id=1, product_name_at_sale=name)
        for name, order_date in sales
    ]
    result_df = catalogue.catalogue_rename_sweep(
        spark, extract(catalogue_items=[{"item_id": 1}], order_lines=lines)
    )
    assert dict(result_df.select("name_variant", "verdict").collect()) == {
        "old": "original",
        "beside": "overlap",
        "on the last day": "overlap",
        "new": "rename",
        "newer": "overlap",
        "undated": None,
        None: None,
    }
