from datetime import timedelta

import pytest

from custometry.execution import create_local_df
from custometry.operators.lifecycle import has_one_phase_per_contract
from custometry.plans import lifecycle
from custometry.sources.publishing import get_latest_publication
from tests.compare import assert_rows_equal
from tests.rows import contract, day

TODAY, END = day("2026-06-01"), day("2024-01-01")
CORE_ITEMS = [{"item_id": 1, "product_layer": "core"}]


def test_phase_bounds_are_inclusive_and_open_ended_contracts_are_reported_separately(
    spark, extract, tmp_path
):
    phases = {
        -1: "post_contract",
        0: "retention",
        90: "retention",
        91: "quiet",
        180: "quiet",
        181: "open",
    }
    data_dir = extract(
        crm_contracts=[
            *(contract(1, valid_to=TODAY + timedelta(days)) for days in phases),
            contract(1),
        ]
    )
    assert_rows_equal(
        lifecycle.lifecycle_phase_model(spark, data_dir, out_dir=str(tmp_path)),
        [
            ("post_contract", 1, -1, "renewal_only"),
            ("retention", 2, 45, "renewal_only"),
            ("quiet", 2, 136, "renewal_only"),
            ("open", 1, 181, "upsell_allowed"),
        ],
    )
    publication = get_latest_publication(spark, f"{tmp_path}/lifecycle/{TODAY}")
    assert (
        dict(
            publication.read("phases")
            .select("days_to_end", "lifecycle_phase")
            .collect()
        )
        == phases
    )
    assert publication.rows("open_ended") == 1
    with pytest.raises(ValueError, match="retention window"):
        lifecycle.lifecycle_phase_model(spark, data_dir, retention_days=200)


@pytest.mark.parametrize(
    ("phased", "is_whole"),
    [([1, 2], True), ([1], False), ([1, 1], False), ([1, 2, 2], False)],
)
def test_detects_contracts_with_missing_or_duplicate_phases(spark, phased, is_whole):
    contracts_df = create_local_df(spark, [(1,), (2,)], "contract_id int")
    phases_df = create_local_df(
        spark, [(i, "open") for i in phased], "contract_id int, lifecycle_phase string"
    )
    assert has_one_phase_per_contract(contracts_df, phases_df) == is_whole


def test_contacts_count_once_per_contract_within_offset_window(spark, extract):
    offsets = [-361, -360, -1, -1, 0, 179, 180]
    calls = [
        {
            "activity_id": n,
            "account_id": 1,
            "activity_ts": f"{END + timedelta(n)} 23:00",
        }
        for n in offsets
    ]
    data_dir = extract(
        catalogue_items=CORE_ITEMS,
        crm_contracts=[contract(1, valid_to=END, item_id=1)] * 2,
        crm_activities=calls,
    )
    buckets_df = lifecycle.relative_clock_outcomes(spark, data_dir).select(
        "offset_bucket", "n_pairs", "n_customers"
    )
    assert_rows_equal(buckets_df, [(-12, 2, 1), (-1, 2, 1), (0, 2, 1), (5, 2, 1)])


def test_successor_within_grace_period_counts_as_renewal(spark, extract):
    def make_successor(customer_id, offset_days, product_key="P"):
        return contract(
            customer_id, END + timedelta(offset_days), product_key=product_key
        )

    expired = [
        contract(customer_id, valid_to=END, item_id=1) for customer_id in (1, 2, 3, 4)
    ]
    successors = [
        *(
            make_successor(1, 30),
            make_successor(1, -30, "Q"),
            make_successor(1, 30, "R"),
        ),
        *(make_successor(2, -5), make_successor(2, 31, "Q")),
        *(make_successor(3, 31), make_successor(3, 0, "Q")),
    ]
    rates_df = lifecycle.lifecycle_transition_rates(
        spark, extract(catalogue_items=CORE_ITEMS, crm_contracts=expired + successors)
    )
    assert_rows_equal(rates_df, [("flagship", 4, 2, 2, 1, 1, 0.5, 0.5, 0.5)])
