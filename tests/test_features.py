import pytest

from custometry.execution import create_local_df
from custometry.operators.audits import collapse_rare_levels
from custometry.operators.conversion import TOO_FEW_EVENTS_WARNING, check_holdout_power
from custometry.operators.features import (
    filter_active_population,
    count_prior_products,
    summarize_relationship_history,
)
from custometry.plans import conversions, features, inputs
from custometry.sources.extract import read_table
from tests.compare import assert_rows_equal
from tests.rows import SINGLE_TERRITORY_CODEBOOK, day, entity, order

FREEZE_DATE = day("2024-01-01")


def partner_line(entity_id, activation_date):
    return order(
        entity_id, None, source_channel="partner", activation_date=activation_date
    )


def selfservice_line(entity_id, order_date, status="paid"):
    return order(
        entity_id, order_date, source_channel="selfservice", payment_status=status
    )


def test_freeze_date_is_inclusive_for_registrations_and_exclusive_for_history(
    spark, extract
):
    data = extract(
        codebooks=SINGLE_TERRITORY_CODEBOOK,
        register_entities=[
            entity(1, registered_on=FREEZE_DATE),
            entity(2, legal_form_code="MUNI", industry_code="8411", founded_year=2000),
            entity(3, registered_on="2024-01-02"),
            entity(4, municipality_id="unknown"),
            entity(5, status_code="ACTIVE"),
            entity(6),
        ],
        crm_accounts=[{"account_id": 6, "is_excluded": True}, {"account_id": 2}],
        crm_activities=[
            {
                "account_id": 1,
                "activity_ts": "2024-01-01 00:00",
                "outcome_code": "refused",
                "owning_user_id": 1,
            },
            {
                "account_id": 2,
                "activity_ts": "2023-12-31 23:59",
                "outcome_code": "refused",
            },
            {"account_id": 2, "activity_ts": "2023-12-22 08:00", "owning_user_id": 9},
        ],
        order_lines=[
            order(1, FREEZE_DATE),
            order(2, "2023-12-31"),
            order(2, "2020-01-01", "forms"),
            order(2, None, "x"),
        ],
    )
    assert_rows_equal(
        features.propensity_feature_table(spark, data),
        [
            (
                1,
                FREEZE_DATE,
                None,
                None,
                None,
                None,
                0,
                0,
                0,
                "B1",
                0,
                0,
                0,
                1,
                None,
                0,
                0,
            ),
            (
                2,
                FREEZE_DATE,
                "MUNI",
                "84",
                None,
                24,
                1,
                1,
                0,
                "B1",
                2,
                1,
                1,
                0,
                10,
                1,
                1,
            ),
        ],
    )
    contacts_df = summarize_relationship_history(
        read_table(spark, data, "crm_activities"), FREEZE_DATE
    )
    assert_rows_equal(contacts_df, [(2, day("2023-12-22"), 2, 1, 1)])
    assert_rows_equal(
        count_prior_products(
            read_table(spark, data, "order_lines"), "flagship", FREEZE_DATE
        ),
        [(2, 1)],
    )


def test_null_id_in_exclusion_list_is_ignored(spark, extract):
    entities_df = read_table(
        spark, extract(register_entities=[entity(1), entity(2)]), "register_entities"
    )
    excluded_df = create_local_df(spark, [(None,), (2,)], "entity_id bigint")
    assert_rows_equal(
        filter_active_population(entities_df, excluded_df, FREEZE_DATE).select(
            "entity_id"
        ),
        [(1,)],
    )


def test_backfill_adds_missing_snapshots_and_rerun_overwrites_only_its_snapshot(
    spark, extract, tmp_path
):
    def make_extract(*ids):
        return extract(
            codebooks=SINGLE_TERRITORY_CODEBOOK,
            register_entities=[entity(i) for i in ids],
        )

    out_dir, (first, second, third) = str(tmp_path / "out"), map(
        day, ["2022-01-01", "2023-01-01", "2024-01-01"]
    )
    features.feature_snapshot_backfill(
        spark, make_extract(1), freeze_dates=[first, second], out_dir=out_dir
    )
    features.feature_snapshot_backfill(
        spark, make_extract(2), freeze_dates=[first, second, third], out_dir=out_dir
    )
    features.propensity_feature_table(
        spark, make_extract(3), freeze_date=second, out_dir=out_dir
    )
    snapshots_df = inputs.get_feature_table(spark, out_dir, "flagship").read()
    assert_rows_equal(
        snapshots_df.select("freeze_date", "entity_id"),
        [(first, 1), (second, 3), (third, 2)],
    )


def test_rare_levels_without_parent_collapse_to_other(spark):
    df = create_local_df(
        spark,
        [("a", 1), ("a", 1), ("b", 1), (None, 1), (None, 1)],
        "code string, won int",
    )
    assert_rows_equal(
        collapse_rare_levels(df, "code", "won", 2),
        [("a", 2, 2, "a"), ("b", 1, 1, "OTHER"), (None, 2, 2, "OTHER")],
    )


def test_conversion_date_resolution_filters_invalid_lines_and_classifies_by_date_spread(
    spark, extract
):
    lines = [
        *(partner_line(1, "2021-01-01"), selfservice_line(1, "2022-01-01")),
        *(partner_line(2, "2021-01-01"), selfservice_line(2, "2022-01-02")),
        *(partner_line(3, "2019-01-01"), partner_line(3, "2022-01-01")),
        *(
            partner_line(4, "1900-01-01"),
            selfservice_line(4, "2020-01-01", "refunded"),
            selfservice_line(4, "2022-01-01"),
        ),
        partner_line(None, "2021-01-01"),
    ]
    assert_rows_equal(
        conversions.conversion_date_resolution(spark, extract(order_lines=lines)),
        [
            (1, day("2021-01-01"), "partner,selfservice", 2, 365, "consistent"),
            (2, day("2021-01-01"), "partner,selfservice", 2, 366, "REVIEW_wide_spread"),
            (3, day("2019-01-01"), "partner", 1, 1096, "single_source"),
            (4, day("2022-01-01"), "selfservice", 1, 0, "single_source"),
        ],
    )


def test_split_uses_half_open_holdout_window_and_warns_on_too_few_events(
    spark, extract, caplog
):
    data = extract(
        codebooks=SINGLE_TERRITORY_CODEBOOK,
        register_entities=[entity(i) for i in (1, 2, 3, 4)],
        order_lines=[
            partner_line(1, "2023-12-31"),
            partner_line(2, FREEZE_DATE),
            partner_line(3, "2026-01-01"),
        ],
    )
    assert_rows_equal(
        conversions.out_of_time_split(spark, data).drop("converted_on"),
        [
            (1, 1, 0, "exclude_already_customer", "train"),
            (2, 0, 1, "scoreable", "holdout"),
            (3, 0, 0, "scoreable", "holdout"),
            (4, 0, 0, "scoreable", "train"),
        ],
    )
    assert TOO_FEW_EVENTS_WARNING in caplog.text
    with pytest.raises(ValueError, match="must end after"):
        conversions.out_of_time_split(spark, data, eval_end=FREEZE_DATE)


@pytest.mark.parametrize(
    ("positives", "verdict"), [(49, TOO_FEW_EVENTS_WARNING), (50, "OK")]
)
def test_holdout_power_check_requires_fifty_events(spark, positives, verdict):
    labels_df = create_local_df(
        spark, [(0, 1)] * positives, "y_train int, y_holdout int"
    )
    assert check_holdout_power(labels_df).first().power_verdict == verdict
