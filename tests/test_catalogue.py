"""Tests for the catalogue, basket and lifecycle jobs, using small datasets with hand-computed results."""

from datetime import datetime, timedelta

import pytest

from custometry.plans import baskets, catalogue, lifecycle
from custometry.plans.defaults import AS_OF, MODELLED_FAMILIES
from tests.compare import assert_rows_equal
from tests.rows import activity, contract, day, order


def item(name: str | None, layer: str | None = "core", **other) -> dict:
    return {"product_name": name, "product_layer": layer, **other}


def contract_expiring_in(customer_id: int | None, days: int, **other) -> dict:
    return contract(customer_id, valid_to=AS_OF + timedelta(days), **other)


def test_lookup_by_current_name_misses_old_names_and_spelling_variants(spark, extract):
    items = [
        *[item("New", product_class="sold")] * 2,
        item("Other", product_class="idle"),
        item(None),
    ]
    sales = [(1, "New"), (1, "Old"), (2, "new"), (2, None), (None, "New"), (4, None)]
    lines = [
        {"item_id": item_id, "product_name_at_sale": name} for item_id, name in sales
    ]
    recovered_df = catalogue.renamed_history_recovery(
        spark, extract(catalogue_items=items, order_lines=lines)
    )
    assert_rows_equal(recovered_df, [("sold", 4, 2, 3), ("idle", 0, 0, 0)])


def test_duplicate_detection_ignores_case_and_padding_but_not_accents_or_inner_spaces(
    spark, extract
):
    data = extract(
        catalogue_items=list(map(item, ["Café", "Cafe", None])),
        order_lines=[
            {"product_name_at_sale": name}
            for name in (" CAFÉ", "café", "café", "Cafe", "Ca fé", None)
        ],
    )
    assert_rows_equal(
        catalogue.catalogue_case_duplicates(spark, data),
        [("CAFÉ", 3, [" CAFÉ", "Café", "café"], 1, 3)],
    )


def test_item_is_flagged_dead_366_days_after_last_sale(spark, extract):
    sales = [
        (1, "2025-06-01"),
        (2, "2025-05-31"),
        (2, "2025-05-31"),
        (2, "2026-06-02"),
        (3, None),
    ]
    lines = [order(1, order_date, item_id=item_id) for item_id, order_date in sales]
    lines.append(order(1, "2026-01-01", item_id=3, order_status="cancelled"))
    data = extract(
        catalogue_items=[item("A"), item("B"), item(None, None)], order_lines=lines
    )
    assert_rows_equal(
        catalogue.dead_catalogue_items(spark, data),
        [(2, "B", "core", day("2025-05-31"), 366, 2), (3, None, None, None, None, 0)],
    )


def test_item_requires_exactly_one_non_null_family(spark, extract):
    item_families = [
        (1, "a"),
        (1, "a"),
        (1, None),
        (2, "b"),
        (2, "B"),
        (2, None),
        (3, None),
        (9, None),
    ]
    lines = [
        {"item_id": item_id, "product_family": family}
        for item_id, family in item_families
    ]
    assert_rows_equal(
        catalogue.item_family_coverage(
            spark, extract(catalogue_items=list(map(item, "ABCD")), order_lines=lines)
        ),
        [
            (2, 2, "B,b", 3, "MULTIPLE"),
            (3, 0, None, 1, "UNASSIGNED"),
            (4, 0, None, 0, "UNASSIGNED"),
        ],
    )


def test_basket_deduplicates_products_and_uses_half_open_validity_interval(
    spark, extract
):
    holdings = [(1, 1), (1, 2), (1, 5), (2, 1), (2, 3), (3, 6), (None, 1)]
    contracts = [
        contract(customer_id, item_id=item_id) for customer_id, item_id in holdings
    ]
    contracts += [contract(3, valid_to=AS_OF, item_id=3), contract(3, AS_OF, item_id=4)]
    items = [*map(item, ["a", " A", "b", "c"]), item("x", "add_on"), item(None)]
    assert_rows_equal(
        baskets.basket_size_distribution(
            spark, extract(catalogue_items=items, crm_contracts=contracts)
        ),
        [
            ("core", 1, 2, 2 / 3, 1.0),
            ("core", 2, 1, 1 / 3, 1 / 3),
            ("add_on", 1, 1, 1.0, 1.0),
        ],
    )


@pytest.mark.parametrize(
    ("layer", "offers"),
    [("core", [(5, "core", "B", "A", 4, 0.8, 1.2)]), ("add_on", [])],
)
def test_cross_sell_requires_lift_above_one_within_layer_and_breaks_ties_by_name(
    spark, extract, layer, offers
):
    holdings = [
        *(
            (customer_id, item_id)
            for customer_id in range(1, 5)
            for item_id in (1, 2, 3)
        ),
        (5, 1),
        (6, 4),
    ]
    data = extract(
        catalogue_items=[*map(item, "acb"), item("d", layer)],
        crm_contracts=[
            contract(customer_id, item_id=item_id)
            for customer_id, item_id in [*holdings, (None, 1)]
        ],
    )
    assert_rows_equal(baskets.cross_sell_targets(spark, data), offers)


def test_earliest_expiring_contract_determines_upsell_eligibility(spark, extract):
    contracts = [
        contract_expiring_in(1, 90),
        contract_expiring_in(1, 400, product_family="forms"),
        contract_expiring_in(2, 180),
        contract_expiring_in(3, 181, product_family="forms"),
        contract_expiring_in(3, 1, product_family=None),
        *(contract(4, product_family=family) for family in MODELLED_FAMILIES),
        contract_expiring_in(5, 0),
    ]
    data = extract(
        crm_accounts=[{"customer_segment": "public"}, {}, {}, {}, {}],
        crm_contracts=contracts,
    )
    assert_rows_equal(
        lifecycle.crm_account_cards(spark, data),
        [
            (1, 90, "retention", "renewal_only", "municipal", False),
            (2, 180, "quiet", "renewal_only", "corporate", False),
            (3, 181, "open", "upsell_allowed", "flagship", True),
            (4, None, "open_ended", "upsell_allowed", None, False),
        ],
    )


def test_flags_customers_with_multiple_phases_or_only_open_ended_contracts(
    spark, extract
):
    contracts = [
        contract_expiring_in(*term)
        for term in [(1, 90), (1, 91), (2, 0), (2, 90), (4, 10), (None, 1), (None, 200)]
    ]
    contracts += [
        contract(2),
        contract(3),
        contract_expiring_in(4, 200, contract_status="cancelled"),
    ]
    assert_rows_equal(
        lifecycle.lifecycle_phase_conflicts(spark, extract(crm_contracts=contracts)),
        [(1, 2, "quiet,retention", 2, "MULTIPLE"), (3, 0, None, 1, "UNASSIGNED")],
    )


def test_timeline_spans_channels_and_reports_overlaps_as_negative_gaps(spark, extract):
    contracts = [
        contract(1, "2020-01-01", "2021-01-01", source_channel="partner"),
        contract(1, "2021-01-01", "2022-01-01", source_channel="renewals"),
        contract(1, "2021-01-01"),
        contract(1, "2022-01-01", contract_status="cancelled"),
        contract(1, None),
        contract(1, "2023-01-01", "2024-01-01"),
    ]
    timeline_df = lifecycle.contract_timeline(spark, extract(crm_contracts=contracts))
    assert_rows_equal(
        timeline_df.select(
            "contract_id", "sequence_no", "next_start", "gap_days", "open_ended"
        ),
        [
            (1, 1, day("2021-01-01"), 0, False),
            (2, 2, day("2021-01-01"), -365, False),
            (3, 3, day("2023-01-01"), None, True),
            (6, 4, None, None, False),
        ],
    )


def test_breakpoint_requires_contacts_in_both_months_and_ties_prefer_month_nearer_expiry(
    spark, extract
):
    outcomes = dict.fromkeys([0, 31, 61, 151], "accepted") | {
        30: "refused",
        60: None,
        91: "refused",
    }
    contacts = [
        activity(1, datetime(2026, 1, 1) - timedelta(days), outcome_code=outcome)
        for days, outcome in outcomes.items()
    ]
    data = extract(
        catalogue_items=[item("A")],
        crm_contracts=[contract(1, valid_to="2026-01-01", item_id=1)],
        crm_activities=[*contacts, activity(1, None, outcome_code="accepted")],
    )
    assert_rows_equal(
        lifecycle.phase_breakpoints(spark, data),
        [("flagship", 1, 3, 0.0, 1.0, 1.0), ("flagship", 2, 1, 0.5, 0.0, -0.5)],
    )
