"""Tests for stored scores and the buyer data used to evaluate them, with small hand-computed examples."""

import math

from custometry.plans import buyers, recommendations, scores, value
from tests.compare import assert_rows_equal
from tests.rows import (
    SINGLE_TERRITORY_CODEBOOK,
    activity,
    contract,
    day,
    entity,
    order,
    score,
)

FREEZE_DATE = day("2024-01-01")


def confirmed_contract(
    customer_id: int,
    contract_date: str | None,
    contract_value: int | None,
    family: str = "flagship",
) -> dict:
    fields = {
        "contract_date": contract_date,
        "contract_value": contract_value,
        "product_family": family,
    }
    return contract(customer_id, contract_status="confirmed", **fields)


def test_ranks_only_active_scored_non_customers_and_breaks_ties_by_lowest_id(
    spark, extract
):
    score_values = [0.5, 0.5, 1.0, 0.9, math.nan, None, 0.8]
    data_dir = extract(
        register_entities=[
            *map(entity, range(1, 7)),
            entity(7, status_code="dissolved"),
        ],
        legacy_scores=[
            *(score(i, score_value) for i, score_value in enumerate(score_values, 1)),
            score(4, 0.0, "municipal"),
        ],
        order_lines=[order(3, "2024-01-01"), order(4, "2023-12-31")],
    )
    expected = [
        ("flagship", 3, 1.0, 1),
        ("flagship", 1, 0.5, 2),
        ("flagship", 2, 0.5, 3),
        ("municipal", 4, 0.0, 1),
    ]
    assert_rows_equal(
        scores.scored_register_ranking(spark, data_dir),
        [(FREEZE_DATE, *row) for row in expected],
    )


def test_holdout_auc_excludes_prior_buyers_and_labels_post_window_buyers_negative(
    spark, extract
):
    score_values = [0.9, 0.5, 0.5, 0.1, 0.0, None, 1.5]
    data_dir = extract(
        legacy_scores=[
            *(score(i, score_value) for i, score_value in enumerate(score_values, 1)),
            score(1, 0.3, "municipal"),
        ],
        order_lines=[
            order(1, "2024-01-01"),
            order(2, "2025-12-31"),
            order(3, "2026-01-01"),
            order(5, "2023-12-31"),
        ],
    )
    assert_rows_equal(
        scores.holdout_auc(spark, data_dir),
        [("flagship", 2, 2, 0.875), ("municipal", 0, 1, None)],
    )


def test_score_distribution_interpolates_quartiles_and_counts_repeat_buyers_once(
    spark, extract
):
    data_dir = extract(
        legacy_scores=[
            score(i, score_value)
            for i, score_value in enumerate([0.0, 0.2, 0.2, 1.0, 0.7, None], 1)
        ],
        order_lines=[
            order(4, "2024-01-01"),
            order(5, "2023-12-31"),
            order(5, "2020-01-01"),
        ],
    )
    assert_rows_equal(
        scores.score_distribution_by_label(spark, data_dir),
        [
            (FREEZE_DATE, "flagship", 0, 4, 0.35, 0.15, 0.2, 0.4),
            (FREEZE_DATE, "flagship", 1, 1, 0.7, 0.7, 0.7, 0.7),
        ],
    )


def test_top_prospect_is_dormant_when_only_contact_is_over_two_years_old(
    spark, extract
):
    data_dir = extract(
        register_entities=list(map(entity, range(32))),
        legacy_scores=[score(i, 0.5, freeze_date="2026-01-01") for i in range(32)],
        order_lines=[order(0, "2026-05-31"), order(1, "2026-06-01")],
        crm_activities=[
            activity(1, "2026-06-01"),
            activity(1, None),
            *[activity(2, "2024-05-31T23:59", activity_id=99)] * 2,
            activity(3, "2024-06-01"),
            *[activity(4, "2010-01-01")] * 2,
        ],
    )
    assert_rows_equal(
        scores.prospect_whitespace(spark, data_dir),
        [
            (1, 1, 0, None, "never_contacted"),
            (2, 2, 1, day("2024-05-31"), "contacted_once_dormant"),
            (3, 3, 1, day("2024-06-01"), "worked"),
            (4, 4, 2, day("2010-01-01"), "worked"),
        ],
    )


def test_conversion_profile_covers_all_segments_and_excludes_repeat_orders_from_recent_wins(
    spark, extract
):
    municipalities = [
        entity(1, legal_form_code="MUNI"),
        entity(2, legal_form_code="MUNI"),
    ]
    purchases = [
        (1, "2023-12-31"),
        (1, "2025-01-01"),
        (2, "2026-06-02"),
        (3, "2024-01-01"),
        (4, "2020-01-01"),
    ]
    data_dir = extract(
        register_entities=[
            *municipalities,
            entity(3),
            entity(4, status_code="dissolved"),
        ],
        order_lines=[
            *(order(*purchase) for purchase in purchases),
            order(2, "2020-01-01", "municipal"),
        ],
    )
    assert_rows_equal(
        buyers.segment_conversion_profile(spark, data_dir),
        [
            ("flagship", "MUNI", 2, 1, 0, 0.5, 0.5, 0.0),
            ("flagship", None, 1, 1, 1, 1.0, 0.5, 1.0),
            ("municipal", "MUNI", 2, 1, 0, 0.5, 1.0, None),
            ("municipal", None, 1, 0, 0, 0.0, 0.0, None),
            ("corporate", "MUNI", 2, 0, 0, 0.0, None, None),
            ("corporate", None, 1, 0, 0, 0.0, None, None),
        ],
    )


def test_customer_base_overlap_uses_pooled_z_test(spark, extract):
    lines = [order(i, "2026-06-01") for i in (1, 1, 4, 5, 6)] + [order(2, "2026-06-02")]
    lines += [order(i, "2020-01-01", "municipal") for i in (1, 2, 3, 4)]
    entities = [
        entity(i, legal_form_code="MUNI" if i <= 3 else None) for i in range(1, 7)
    ]
    assert_rows_equal(
        buyers.customer_base_overlap_test(
            spark, extract(register_entities=entities, order_lines=lines)
        ),
        [
            ("MUNI", 1, 3, 1, 0.25, 0.75, -math.sqrt(2), 0.1573),
            (None, 3, 1, 1, 0.75, 0.25, math.sqrt(2), 0.1573),
        ],
    )


def test_prior_contact_rate_counts_only_outbound_contacts_before_win_date(
    spark, extract
):
    outbound_contacts = [
        (1, "2023-12-31T23:59"),
        (1, "2023-12-31T23:59"),
        (2, "2024-01-01T00:00"),
        (4, None),
    ]
    data_dir = extract(
        order_lines=[
            *(order(i, "2024-01-01") for i in (1, 2, 3, 4, None)),
            order(2, "2025-01-01"),
            order(5, None),
        ],
        crm_activities=[
            *(
                activity(*contact, direction="outbound")
                for contact in outbound_contacts
            ),
            activity(3, "2020-01-01", direction="inbound"),
        ],
    )
    assert_rows_equal(
        buyers.contact_before_win(spark, data_dir), [("flagship", 4, 1, 0.25)]
    )


def test_product_ladder_reports_purchase_order_for_all_and_post_launch_buyers(
    spark, extract
):
    lines = [
        order(i, order_date)
        for i, order_date in [
            (1, "2010-01-01"),
            (2, "2020-01-01"),
            (3, "2022-01-01"),
            (3, None),
        ]
    ]
    lines += [
        order(i, order_date, "municipal")
        for i, order_date in [(1, "2020-01-01"), (2, "2020-01-01"), (3, "2021-01-01")]
    ]
    data_dir = extract(
        order_lines=[
            *lines,
            order(1, "2025-01-01"),
            order(4, "2015-01-01", "corporate"),
        ]
    )
    product_pair = ("flagship", "municipal")
    assert_rows_equal(
        recommendations.product_ladder_test(spark, data_dir),
        [
            ("all", *product_pair, 3, 1, 1, 1, 1 / 3),
            ("after_launch", *product_pair, 2, 0, 1, 1, 0.0),
        ],
    )


def test_first_contract_is_selected_by_date_then_id_and_counted_when_value_is_null(
    spark, extract
):
    data_dir = extract(
        codebooks=SINGLE_TERRITORY_CODEBOOK,
        register_entities=[
            *map(entity, (1, 2, 3)),
            entity(4, legal_form_code="EDU", employee_band="0"),
        ],
        crm_contracts=[
            confirmed_contract(1, "2020-01-01", 100),
            confirmed_contract(1, "2020-01-01", 999),
            confirmed_contract(2, None, 999),
            confirmed_contract(2, "2027-01-01", 300),
            confirmed_contract(3, "2020-01-01", None),
            confirmed_contract(4, "2020-01-01", None),
            contract(4, contract_date="2010-01-01", contract_value=5),
        ],
    )
    assert_rows_equal(
        value.contract_value_cells(spark, data_dir),
        [("private", None, 3, 200.0, 100.0), ("education", "0", 1, None, None)],
    )


def test_skewness_is_null_for_constant_values_and_tail_ratio_is_null_for_zero_median(
    spark, extract
):
    contracts = [
        confirmed_contract(i, "2020-01-01", amount)
        for i, amount in enumerate([0, 0, 0, 4])
    ]
    contracts += [
        confirmed_contract(i, "2020-01-01", amount, "forms")
        for i, amount in [(0, 5), (1, 5), (2, None), (2, 7)]
    ]
    entities = [entity(i, legal_form_code="LTD" if i < 2 else None) for i in range(4)]
    assert_rows_equal(
        value.contract_value_diagnostics(
            spark, extract(register_entities=entities, crm_contracts=contracts)
        ),
        [
            ("flagship", 4, 1 / 3, 6 / 3**1.5, 0.0, None),
            ("forms", 2, None, None, 5.0, 1.0),
        ],
    )
