from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from custometry.execution import create_local_df
from custometry.operators.allocation import allocate_amounts
from custometry.plans import revenue
from custometry.sources.schemas import TABLES
from tests.compare import assert_rows_equal
from tests.rows import day

MAX_CENTS = 10**18 - 1


def source(document_id, on, amount, kind="invoice", **other):
    line = {
        "document_id": document_id,
        "layer": "source",
        "line_no": 1,
        "document_type": kind,
    }
    return {**line, "document_date": on, "net_amount": amount, **other}


def staging(document_id, on, amount):
    return {
        "document_id": document_id,
        "layer": "staging",
        "line_no": 1,
        "settlement_date": on,
        "net_amount": amount,
    }


def mart(document_id, on, amount):
    return {
        "document_id": document_id,
        "layer": "mart",
        "line_no": 1,
        "reporting_date": on,
        "reported_amount": amount,
    }


def shares(*seller_weights):
    return [
        {"seller_code": seller, "weight": weight} for seller, weight in seller_weights
    ]


def test_reconciliation_tolerates_two_percent_and_marks_missing_month_not_comparable(
    spark, extract
):
    lines = [source(month, f"2024-0{month}-09", 100) for month in (1, 2, 3)]
    lines += [
        mart(1, "2024-01-31", 98),
        mart(2, "2024-02-01", "97.99"),
        source(4, "2024-01-09", 50, "proforma"),
    ]
    monthly_df = revenue.revenue_reconciliation(spark, extract(ledger_lines=lines))
    assert_rows_equal(
        monthly_df.select("mart_pct_of_source", "verdict", "comparable"),
        [(98.0, "OK", True), (97.99, "INVESTIGATE", True), (None, "OK", False)],
    )


def test_detects_missing_document_when_duplicate_makes_totals_match(spark, extract):
    document_date = day("2024-01-09")
    lines = [
        make_line(doc_id, document_date, 100)
        for make_line in (source, staging)
        for doc_id in (1, 2)
    ] + [mart(1, document_date, 100)] * 2
    data_dir = extract(ledger_lines=lines)
    assert (
        revenue.revenue_reconciliation(spark, data_dir).first().mart_pct_of_source
        == 100
    )
    assert_rows_equal(
        revenue.documents_missing_between_layers(spark, data_dir),
        [("missing_in_mart", 2, document_date, 100)],
    )
    assert_rows_equal(
        revenue.document_trace(spark, data_dir, document_ids=[2]),
        [("source", 2, 1, document_date, 100), ("staging", 2, 1, document_date, 100)],
    )


def test_commission_follows_allocation_net_of_credit_notes(spark, extract):
    invoice = source(
        1, "2024-01-09", 100, shares=shares(("x", 0), ("a", 1), ("b", 1), ("c", 1))
    )
    lines = [
        *(invoice, invoice),
        source(2, "2024-02-09", -10, "credit_note", shares=shares(("a", 5))),
        source(3, "2024-02-09", 7, shares=shares(("a", None))),
        source(4, "2024-02-09", 500, "proforma", shares=shares(("a", 1))),
    ]
    commission_df = revenue.commissionable_amount(spark, extract(ledger_lines=lines))
    assert_rows_equal(
        commission_df.select(
            "seller_code", "commissionable_amount", "unassigned_amount"
        ),
        [
            ("a", Decimal("23.34"), 0),
            ("b", Decimal("33.33"), 0),
            ("c", Decimal("33.33"), 0),
            (None, 0, 7),
        ],
    )


def test_line_with_many_shares_is_fully_allocated(spark, extract):
    line = source(
        1,
        "2024-01-09",
        "750.01",
        shares=shares(*((f"seller {i}", 1) for i in range(50_000))),
    )
    allocation_df = revenue.invoice_amount_allocation(
        spark, extract(ledger_lines=[line])
    )
    assert_rows_equal(
        allocation_df.groupBy("allocated_amount").agg(
            F.count_distinct("seller_code"), F.max("share_no")
        ),
        [(Decimal("0.02"), 25_001, 25_001), (Decimal("0.01"), 24_999, 50_000)],
    )


def reference_largest_remainder(cents: int, weights: list[int]) -> dict[int, int]:
    valid_weights = {
        share_no: weight for share_no, weight in enumerate(weights, 1) if weight > 0
    } or {0: 1}
    quotas = {
        share_no: Fraction(abs(cents) * weight, sum(valid_weights.values()))
        for share_no, weight in valid_weights.items()
    }
    allocations = {share_no: int(quota) for share_no, quota in quotas.items()}
    for share_no in sorted(quotas, key=lambda share_no: -(quotas[share_no] % 1))[
        : abs(cents) - sum(allocations.values())
    ]:
        allocations[share_no] += 1
    return {
        share_no: -allocated if cents < 0 else allocated
        for share_no, allocated in allocations.items()
    }


amounts = st.integers(-300, 300) | st.integers(-MAX_CENTS, MAX_CENTS)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(amounts, st.lists(amounts, max_size=12)), min_size=25))
def test_allocation_matches_exact_largest_remainder_reference(spark, lines):
    def from_cents(cents):
        return Decimal(cents).scaleb(-2)

    lines = [*lines, (MAX_CENTS, [MAX_CENTS] * 40 + [1])]
    rows = [
        (i, from_cents(cents), shares(*(("s", from_cents(w)) for w in weights)))
        for i, (cents, weights) in enumerate(lines)
    ]
    df = create_local_df(
        spark,
        rows,
        f"line int, net_amount decimal(18,2), shares {TABLES['ledger_lines']['shares']}",
    )
    assert_rows_equal(
        allocate_amounts(df, ["line"]).select("line", "share_no", "allocated_amount"),
        [
            (i, share_no, from_cents(cents))
            for i, line in enumerate(lines)
            for share_no, cents in reference_largest_remainder(*line).items()
        ],
    )
