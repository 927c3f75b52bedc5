import pytest

from custometry.plans import pricing
from custometry.sources.publishing import get_latest_publication
from tests.compare import assert_rows_equal
from tests.rows import at, charges, day


def price_list(*periods):
    entries = [
        {"valid_from": day(start), "valid_to": end and day(end), "list_price": price}
        for start, end, price in periods
    ]
    return [{"code": "s", "book": "service", "price_periods": entries}]


def collect_verdicts(spark, data_dir):
    return [
        row.verdict
        for row in pricing.price_volume_drift_check(spark, data_dir)
        .orderBy("hour_start")
        .collect()
    ]


def test_drift_check_covers_all_verdicts_and_skips_hours_with_too_few_events(
    spark, extract
):
    events = [
        *charges(1, "1", 100),
        *charges(2, "9", 900, count=4),
        *charges(3, "1", 100),
        *charges(4, "0.8", 133),
        *charges(5, "0.6", 133),
        *charges(6, "0.6", 200),
    ]
    expected = [
        "no_baseline",
        "stable",
        "CONFOUNDED_BOTH_MOVED",
        "PRICE_STEP",
        "VOLUME_STEP",
    ]
    assert collect_verdicts(spark, extract(usage_events=events)) == expected


def test_drift_of_exactly_ten_percent_is_stable(spark, extract):
    price_volumes = [
        ("1", 100),
        ("1.1", 110),
        ("0.99", 99),
        ("1.089001", 99),
        ("0", 99),
        ("1", 99),
    ]
    events = [
        row
        for hour, price_volume in enumerate(price_volumes)
        for row in charges(hour, *price_volume, count=50)
    ]
    expected = ["no_baseline", "stable", "stable", "PRICE_STEP", "PRICE_STEP", "stable"]
    assert collect_verdicts(spark, extract(usage_events=events)) == expected


@pytest.mark.parametrize(("listed_price", "unrecorded"), [(10, 1), (6, 0)])
def test_price_change_is_traced_to_first_charge_at_new_price(
    spark, extract, tmp_path, listed_price, unrecorded
):
    events = [
        *charges(1, "10", 60),
        *charges(2, "6", 100, count=2, first_minute=40),
        *charges(3, "6", 100),
    ]
    data_dir = extract(
        usage_events=events, codebooks=price_list(("2026-01-05", None, listed_price))
    )
    changes_df = pricing.unit_price_forensics(spark, data_dir, out_dir=str(tmp_path))
    assert_rows_equal(
        changes_df, [("s", at("2026-01-05 02:40"), 10.0, 6.0, 60.0, 100.0, 1.0)]
    )
    assert (
        get_latest_publication(spark, f"{tmp_path}/price_forensics").rows(
            "not_in_price_list"
        )
        == unrecorded
    )


def test_price_period_ends_at_start_of_last_day_unless_whole_end_day_is_set(
    spark, extract
):
    timestamps = [
        at("2026-01-20 00:00"),
        at("2026-01-20 10:00"),
        at("2026-01-21 00:00"),
    ]
    data_dir = extract(
        usage_events=[{"service_key": "s", "event_ts": ts} for ts in timestamps],
        codebooks=price_list(
            ("2026-01-01", "2026-01-20", 1), ("2026-01-10", "2026-01-20", 1)
        ),
    )
    assert_rows_equal(
        pricing.unpriced_services(spark, data_dir),
        [("s", timestamps[1], timestamps[2], 2)],
    )
    assert_rows_equal(
        pricing.unpriced_services(spark, data_dir, whole_end_day=True),
        [("s", timestamps[2], timestamps[2], 1)],
    )


def test_mix_shift_does_not_change_constant_mix_price_index(spark, extract):
    sales = [("cheap", "03-17", 10, 10), ("dear", "03-17", 10, 30)]
    sales += [("cheap", "03-18", 30, 30), ("dear", "03-18", 10, 30)]
    events = [
        {
            "service_key": service,
            "event_ts": f"2026-{month_day}",
            "metered_units": units,
            "charged_amount": amount,
        }
        for service, month_day, units, amount in sales
    ]
    assert_rows_equal(
        pricing.constant_mix_price_index(spark, extract(usage_events=events)),
        [(2, 1.0, 0.75, 0.75)],
    )
