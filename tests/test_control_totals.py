"""Tests for reconciling charges, invoices and commissions, using small datasets with hand-computed results."""

from decimal import Decimal

import pytest

from custometry.plans import pricing, revenue
from tests.compare import assert_rows_equal
from tests.rows import at, day, order

JANUARY = day("2024-01-01")
FEBRUARY = day("2024-02-01")
MARCH = day("2024-03-01")


def line(document_id: int, layer: str, **other) -> dict:
    return {"document_id": document_id, "layer": layer, "line_no": 1, **other}


def invoice(
    document_id: int, document_date: str | None, net_amount: float, **other
) -> dict:
    base_fields = {
        "document_type": "invoice",
        "document_date": document_date,
        "net_amount": net_amount,
    }
    return line(document_id, "source", **(base_fields | other))


def payment(
    document_id: int,
    settlement_date: str | None,
    net_amount: float | None = None,
    **other
) -> dict:
    return line(
        document_id,
        "staging",
        settlement_date=settlement_date,
        net_amount=net_amount,
        **other
    )


def charge(
    service_key: str | None,
    event_ts: str | None,
    units: int,
    amount: float | None,
    **other
) -> dict:
    return {
        "service_key": service_key,
        "event_ts": event_ts,
        "metered_units": units,
        "charged_amount": amount,
        **other,
    }


def test_rerating_uses_latest_then_lowest_list_price_with_two_percent_tolerance(
    spark, extract
):
    periods = [
        (day("2026-01-01"), None, Decimal(1)),
        (day("2026-01-05"), day("2026-01-06"), Decimal(3)),
        (day("2026-01-05"), day("2026-01-06"), Decimal(2)),
        (day("2026-01-06"), None, None),
    ]
    events = [
        *[charge("s", "2026-01-05T10:00", 100, 204, event_id=99)] * 2,
        charge("s", "2026-01-06T00:00", 100, 205),
        charge("s", "2026-01-06T00:01", 100, 100),
        charge("s", "2026-01-06T00:02", 0, 50),
        charge(None, "2026-01-11T23:59", 1, 7),
    ]
    data = extract(
        codebooks=[{"code": "s", "book": "service", "price_periods": periods}],
        usage_events=events,
    )
    assert_rows_equal(
        pricing.list_price_rerating(spark, data),
        [
            ("s", day("2026-01-05"), 3, 509, 0, 0, 500, 9, 1, at("2026-01-06T00:00")),
            (None, day("2026-01-05"), 1, 7, 1, 7, 0, 0, 0, None),
        ],
    )


def test_cost_per_request_is_unchanged_when_price_doubles_and_request_size_halves(
    spark, extract
):
    before = [
        charge("s", "2026-03-17T23:59", *units_and_amount)
        for units_and_amount in [(10, 10), (30, 70), (0, 9), (9, None)]
    ]
    after = [
        charge(service, "2026-03-18T00:00", 10, 40) for service in ("s", "new", None)
    ]
    assert_rows_equal(
        pricing.price_volume_decomposition(
            spark, extract(usage_events=[*before, *after, charge("s", None, 1, 1)])
        ),
        [
            ("s", 2, 1, 2.0, 4.0, 20.0, 10.0, 40.0, 40.0, 2.0, 0.5, 1.0),
            ("new", 0, 1, None, 4.0, None, 10.0, None, 40.0, None, None, None),
        ],
    )


def test_null_stated_service_counts_as_mismatch_but_is_never_top_mismatched_value(
    spark, extract
):
    usage_rows = [
        ("s", "s", 16),
        ("s", "b", 1),
        ("s", "a", 2),
        ("s", None, 4),
        ("s", None, None),
        (None, None, 8),
    ]
    events = [
        charge(service, None, 1, amount, stated_service=stated)
        for service, stated, amount in usage_rows
    ]
    assert_rows_equal(
        pricing.service_field_reliability(spark, extract(usage_events=events)),
        [("s", 5, 4, 0.8, 7, "a"), (None, 1, 0, 0.0, 0, None)],
    )


def test_both_kpis_are_compared_to_invoices_net_of_credit_notes(spark, extract):
    lines = [
        invoice(1, "2024-01-01", 120),
        invoice(2, "2024-01-31", -20, document_type="credit_note"),
        invoice(3, "2024-01-10", 500, document_type="proforma"),
        invoice(4, "2023-12-31", 500),
        invoice(5, "2024-02-01", 10),
        payment(1, "2024-01-15", 120, gross_amount_before_tax=125),
        payment(5, None, 10, gross_amount_before_tax=10),
        line(1, "mart", reporting_date="2024-01-20", reported_amount=90),
    ]
    assert_rows_equal(
        revenue.kpi_vs_revenue(spark, extract(ledger_lines=lines)),
        [(JANUARY, 100, 90, 125, 90.0, 125.0), (FEBRUARY, 10, None, None, None, None)],
    )


def test_payment_lag_is_in_calendar_months_from_earliest_document_line(spark, extract):
    lines = [
        invoice(1, "2024-01-31", 1),
        invoice(1, "2024-03-01", 1, line_no=2),
        *[payment(1, "2024-02-01", 10)] * 2,
    ]
    lines += [
        payment(1, "2023-12-31", 5, line_no=2),
        payment(1, None, line_no=3),
        payment(2, "2024-02-29", 1),
    ]
    assert_rows_equal(
        revenue.accrual_cash_basis_shift(spark, extract(ledger_lines=lines)),
        [
            (JANUARY, FEBRUARY, 1, 2, 20),
            (JANUARY, day("2023-12-01"), -1, 1, 5),
            (JANUARY, None, None, 1, None),
            (None, FEBRUARY, None, 1, 1),
        ],
    )


def test_applies_most_specific_then_latest_commission_rule(spark, extract):
    sales = [("S1", 1), ("S1", 1), ("S1", 2), ("S2", 1), ("S2", 2), ("S3", 1)]
    invoices = [
        invoice(
            i,
            "2024-01-01",
            100,
            item_id=item_id,
            shares=[(seller, JANUARY, Decimal(1))],
        )
        for i, (seller, item_id) in enumerate(sales, 1)
    ]
    data = extract(
        catalogue_items=[{"product_class": "core"}, {"product_class": "extra"}],
        ledger_lines=[
            *invoices,
            invoices[3],
            payment(1, "2026-06-01"),
            payment(2, "2026-06-02"),
        ],
        commission_rules=[
            {"product_class": "core", "commission_rate": 0.01},
            {"product_class": "core", "commission_rate": 0.02},
            {"seller_code": "S1", "commission_rate": 0.1, "requires_payment": True},
            {
                "seller_code": "S1",
                "product_class": "extra",
                "commission_rate": 0.5,
                "is_excluded": True,
            },
            {"seller_code": "S3"},
        ],
    )
    commissions_df = revenue.seller_commissions(spark, data)
    assert_rows_equal(
        commissions_df.select(
            "seller_code", "product_class", "rule_id", "payable", "deferred", "status"
        ),
        [
            ("S1", "core", 3, 10, 10, "OK"),
            ("S1", "extra", 4, 0, 0, "EXCLUDED"),
            ("S2", "core", 2, 2, 0, "OK"),
            ("S2", "extra", None, None, None, "NO_RULE"),
            ("S3", "core", 5, None, None, "NO_RATE"),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [revenue.usage_billing_control_totals, revenue.charges_invoice_control_totals],
)
def test_billing_reconciliation_deduplicates_rows_and_allows_two_percent_tolerance(
    spark, extract, job
):
    event_customers = enumerate([1, 2, 3, None])
    events = [
        charge("s", "2024-01-31T23:59", 100, 100, event_id=i, customer_id=customer)
        for i, customer in event_customers
    ]
    billing_rows = [
        (1, 102, "invoice"),
        (2, 110, "invoice"),
        (2, -7, "credit_note"),
        (3, 100, "proforma"),
        (4, 5, "invoice"),
    ]
    lines = [
        invoice(
            i,
            "2024-01-31",
            units,
            customer_id=customer_id,
            billed_units=units,
            document_type=document_type,
        )
        for i, (customer_id, units, document_type) in enumerate(billing_rows)
    ]
    assert_rows_equal(
        job(spark, extract(usage_events=events * 2, ledger_lines=lines * 2)),
        [
            (1, JANUARY, 100, 102, 2, "OK"),
            (2, JANUARY, 100, 103, 3, "INVESTIGATE"),
            (3, JANUARY, 100, None, -100, "NOT_BILLED"),
            (4, JANUARY, None, 5, 5, "NO_USAGE"),
        ],
    )


def test_reconciles_orders_with_ledger_by_amount_and_customer(spark, extract):
    sales = [
        (1, "2024-01-01", 51),
        (1, "2024-01-31", 51),
        (2, FEBRUARY, 103),
        (None, MARCH, 1),
        (5, "2023-12-31", 9),
    ]
    invoice_rows = [(1, "2024-01-15"), (1, "2024-01-15"), (3, "2024-02-01")]
    data = extract(
        catalogue_items=[{"product_class": "core"}],
        order_lines=[
            order(entity_id, order_date, item_id=1, net_amount=amount)
            for entity_id, order_date, amount in sales
        ],
        ledger_lines=[
            invoice(i, document_date, 100, item_id=1, customer_id=i)
            for i, document_date in invoice_rows
        ],
    )
    assert_rows_equal(
        revenue.orders_ledger_control_totals(spark, data),
        [
            ("core", JANUARY, 2, 1, 1, 1, 102, 100, "OK"),
            ("core", FEBRUARY, 1, 1, 1, 1, 103, 100, "INVESTIGATE"),
            ("core", MARCH, 1, 0, 0, 0, 1, 0, "ONE_SIDED"),
        ],
    )
    assert_rows_equal(
        revenue.buyers_finance_control_totals(spark, data),
        [("core", 2, 2, 1, 1, "INVESTIGATE")],
    )
