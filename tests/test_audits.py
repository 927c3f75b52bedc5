"""Tests for the pre-modelling audits, using small datasets with hand-computed results."""

from datetime import date

import pytest

from custometry.plans import accounts, conversions, features, specification
from tests.compare import assert_rows_equal
from tests.rows import SINGLE_TERRITORY_CODEBOOK, activity, day, entity, order


def test_null_region_matches_only_null_territory(spark, extract):
    codebooks = [
        *SINGLE_TERRITORY_CODEBOOK,
        {"code": "M2", "book": "municipality", "code_value": "D2"},
    ]
    locations = [
        ("M1", "B1"),
        ("M1", "b1"),
        ("M1", None),
        ("M2", None),
        (None, "B1"),
        ("unknown", None),
    ]
    entities = [
        {"municipality_id": municipality, "region_code": region}
        for municipality, region in locations
    ]
    assert_rows_equal(
        features.territory_proxy_mismatch(
            spark, extract(codebooks=codebooks, register_entities=entities)
        ),
        [("D1", "B1", 3, 2, 2 / 3), ("D2", None, 1, 0, 0.0), (None, None, 2, 1, 0.5)],
    )


def test_rare_codes_roll_up_to_parent_only_with_ten_positives_excluding_common_codes(
    spark, extract
):
    codes = ["2011"] * 10 + ["2012"] + ["1011"] * 10 + ["1012"] * 9 + [None] * 10
    data = extract(
        codebooks=SINGLE_TERRITORY_CODEBOOK,
        register_entities=[
            entity(i, industry_code=code) for i, code in enumerate(codes)
        ],
        order_lines=[
            order(0, "2024-01-01"),
            *(order(i, "2023-12-31") for i in range(1, len(codes))),
        ],
    )
    assert_rows_equal(
        features.rare_level_collapse(spark, data),
        [
            ("1011", 10, 10, "1011"),
            ("1012", 9, 9, "OTHER"),
            ("2011", 10, 9, "20"),
            ("2012", 1, 1, "20"),
            (None, 10, 10, "OTHER"),
        ],
    )


def test_leakage_audit_counts_rows_from_conversion_date_until_freeze_date(
    spark, extract
):
    timestamps = [
        "2021-12-31T23:59",
        "2022-01-01T00:00",
        "2022-01-01T00:00",
        "2024-01-01T00:00",
        None,
    ]
    data = extract(
        crm_activities=[
            *(activity(1, ts) for ts in timestamps),
            activity(2, "2023-01-01"),
            activity(None, None),
        ],
        order_lines=[
            order(1, "2022-01-01"),
            order(1, "2025-01-01"),
            order(1, "2023-12-31", "forms"),
            order(2, "2024-01-01", "forms"),
            order(1, "2023-01-01", None),
            order(1, "2023-01-01", "forms", order_status="pending"),
        ],
    )
    assert_rows_equal(
        features.feature_leakage_audit(spark, data),
        [("contacts", 6, 1, 1, 3, 2, 1), ("other_products", 2, 0, 1, 1, 1, 1)],
    )


def test_null_customer_flag_is_counted_as_separate_mismatch(spark, extract):
    flags = [
        ("public", True),
        ("public", True),
        ("public", False),
        ("public", None),
        (None, False),
    ]
    purchases = [
        (1, "2026-06-01"),
        (1, "2026-06-01"),
        (2, "2026-06-02"),
        (3, "2020-01-01"),
        (4, "2020-01-01"),
        (5, None),
    ]
    data = extract(
        crm_accounts=[
            {"customer_segment": segment, "is_customer": flag}
            for segment, flag in flags
        ],
        order_lines=[order(*purchase) for purchase in purchases],
    )
    assert_rows_equal(
        accounts.stale_customer_flag_audit(spark, data),
        [("public", 4, 1, 1, 1, 0.75), (None, 1, 0, 0, 0, 0.0)],
    )


def test_channel_dating_bias_uses_earliest_line_per_entity(spark, extract):
    lines = [
        order(1, None, source_channel="partner", activation_date="2020-01-01"),
        order(1, None, source_channel="partner", activation_date="2021-01-01"),
        order(1, None, source_channel="renewals", first_order_date="2020-01-02"),
        order(
            1,
            None,
            source_channel="contracts",
            contract_start_date="1994-12-31",
            contract_status="active",
        ),
        order(1, None, source_channel="selfservice", payment_status="paid"),
        order(2, "2020-01-01", source_channel="selfservice", payment_status="unpaid"),
    ]
    assert_rows_equal(
        conversions.single_channel_dating_bias(spark, extract(order_lines=lines)),
        [
            ("partner", 2, 1, 1, 0),
            ("renewals", 1, 1, 1, 1),
            ("contracts", 1, 0, 1, 0),
            ("selfservice", 1, 0, 1, 0),
        ],
    )


@pytest.mark.parametrize(
    ("events", "verdict"),
    [(49, "TOO FEW HOLDOUT EVENTS - AUC WILL NOT BE MEANINGFUL"), (50, "OK")],
)
def test_holdout_requires_fifty_conversions(spark, extract, events, verdict):
    order_dates = ["2023-12-31", "2026-01-01", None, *["2024-01-01"] * events]
    data = extract(
        codebooks=SINGLE_TERRITORY_CODEBOOK,
        register_entities=list(map(entity, range(60))),
        order_lines=[
            order(i, order_date, source_channel="selfservice")
            for i, order_date in enumerate(order_dates)
        ],
    )
    assert_rows_equal(
        conversions.holdout_power_check(spark, data), [(60, 1, events, 1.667, verdict)]
    )


def test_conversion_spike_is_compared_to_last_month_with_conversions(spark, extract):
    order_dates = [
        *(date(2023, month, 1) for month in range(1, 13)),
        "2024-01-31",
        *["2024-03-01"] * 5,
        "2026-01-01",
        None,
    ]
    lines = [
        *(order(i, order_date) for i, order_date in enumerate(order_dates)),
        order(0, "2024-02-01"),
        order(None, "2024-02-01"),
    ]
    assert_rows_equal(
        conversions.holdout_distortion_check(spark, extract(order_lines=lines)),
        [(day("2024-01-01"), 1, 1.0, "OK"), (day("2024-03-01"), 5, 5.0, "INVESTIGATE")],
    )


def test_budget_allows_one_parameter_per_ten_buyers_before_freeze_date(spark, extract):
    lines = [order(i, "2023-12-31") for i in range(19)] + [
        order(i, "2020-01-01", "forms") for i in range(20)
    ] * 2
    lines += [
        order(19, "2024-01-01"),
        order(1, None, "academy"),
        order(1, "2020-01-01", None),
    ]
    data = extract(
        codebooks=SINGLE_TERRITORY_CODEBOOK,
        register_entities=list(map(entity, range(32))),
        order_lines=lines,
    )
    assert_rows_equal(
        specification.parameter_budget(spark, data),
        [
            ("flagship", 19, 32, 59.375, 1),
            ("forms", 20, 32, 62.5, 2),
            ("academy", 0, 32, 0.0, 0),
        ],
    )


def test_correlation_is_one_for_group_identical_to_flag_and_null_for_constant_flag(
    spark, extract
):
    attributes = [("MUNI", "8411"), ("STATE", "8412"), (None, "1011"), ("LTD", None)]
    entities = [
        entity(i, legal_form_code=form, industry_code=code)
        for i, (form, code) in enumerate(attributes)
    ]
    assert_rows_equal(
        specification.collinearity_screen(
            spark,
            extract(codebooks=SINGLE_TERRITORY_CODEBOOK, register_entities=entities),
        ),
        [
            ("84", "is_public_sector", 1.0, 4),
            ("84", "is_municipal", 3**-0.5, 4),
            ("84", "is_education", None, 4),
            ("10", "is_public_sector", -(3**-0.5), 4),
            ("10", "is_municipal", -1 / 3, 4),
            ("10", "is_education", None, 4),
        ],
    )


def test_feature_selection_breaks_ties_by_name(spark, extract):
    entities = [
        entity(
            i,
            industry_code=f"{i % 2}011",
            **({"legal_form_code": "MUNI", "employee_band": "0"} if i < 10 else {}),
        )
        for i in range(20)
    ]
    lines = [
        *(order(i, "2024-12-31", "municipal") for i in range(10)),
        order(10, "2025-01-01", "municipal"),
    ]
    data = extract(
        codebooks=SINGLE_TERRITORY_CODEBOOK,
        register_entities=entities,
        order_lines=lines,
    )
    assert_rows_equal(
        specification.feature_selection_within_budget(spark, data),
        [
            ("employee_band", 1, 20.0, 1, 1, 1, True, 10.0),
            ("legal_form_code", 1, 20.0, 2, 2, 1, False, 5.0),
            ("industry_group", 1, 0.0, 3, 3, 1, False, 10 / 3),
            ("territory_id", 0, 0.0, 4, 3, 1, False, 10 / 3),
        ],
    )
