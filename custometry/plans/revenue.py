"""Revenue reconciliation, invoice allocation and seller commission jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import skew_safe_join
from custometry.functions.dates import truncate_to_month
from custometry.functions.numeric import coalesce_zero
from custometry.operators import reconcile
from custometry.operators.allocation import (
    allocate_amounts,
    apply_commission_rules,
    compute_commission_base,
)
from custometry.operators.reconcile import (
    DEFAULT_TOLERANCE,
    Ledger,
    compare_control_totals,
    deduplicate_lines,
)
from custometry.plans.defaults import AS_OF, LEDGER_START
from custometry.sources.extract import Extract
from custometry.sources.schemas import MONEY_TOTAL


def _load_ledger(extract: Extract) -> Ledger:
    return Ledger.from_lines(extract["ledger_lines"])


def revenue_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    period_start: date = LEDGER_START,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Reconcile monthly revenue across the source, staging and mart layers.

    Each layer's total is computed independently; otherwise the totals would match by construction.
    """
    return reconcile.reconcile_periods(
        _load_ledger(Extract(spark, data_dir)), period_start, tolerance
    )


def kpi_vs_revenue(
    spark: SparkSession, data_dir: str, *, period_start: date = LEDGER_START
) -> DataFrame:
    """Compare the dashboard KPI and the staging gross amount with net revenue, per month.

    This is the management view of the reconciliation, showing which reported figure matches revenue.
    """
    return reconcile.reconcile_periods(
        _load_ledger(Extract(spark, data_dir)), period_start
    ).select(
        "period",
        F.col("source_amount").alias("erp_net_revenue"),
        F.col("mart_amount").alias("kpi_amount"),
        F.col("staging_alt_amount").alias("staging_amount"),
        F.col("mart_pct_of_source").alias("kpi_pct_of_revenue"),
        F.col("alt_column_pct_of_source").alias("staging_pct_of_revenue"),
    )


def documents_missing_between_layers(
    spark: SparkSession, data_dir: str, *, period_start: date = LEDGER_START
) -> DataFrame:
    """List the lines of documents missing from the next layer, which can happen even when totals match."""
    return reconcile.find_missing_documents(
        _load_ledger(Extract(spark, data_dir)), period_start
    )


def document_trace(
    spark: SparkSession, data_dir: str, *, document_ids: Sequence[int] | None = None
) -> DataFrame:
    """Trace the lines of the given documents through all layers, defaulting to each month's largest invoice.

    Use this to manually verify what each date and amount column contains.
    """
    ledger = _load_ledger(Extract(spark, data_dir))
    ids_to_trace = (
        reconcile.get_largest_invoice_ids(ledger.source)
        if document_ids is None
        else document_ids
    )
    return reconcile.trace_documents(ledger, ids_to_trace)


def accrual_cash_basis_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue that shifts between months when using the payment date instead of the document date."""
    return reconcile.compare_accrual_and_cash_basis(
        _load_ledger(Extract(spark, data_dir))
    )


def _build_allocations(extract: Extract, *extra_cols: str) -> DataFrame:
    revenue_lines = _load_ledger(extract).revenue.filter(
        F.col("net_amount").isNotNull()
    )
    lines = deduplicate_lines(revenue_lines, *extra_cols, "net_amount", "shares")
    return allocate_amounts(lines, ["document_id", "line_no", *extra_cols])


def invoice_amount_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each invoiced amount across products, sellers and periods, to the cent.

    Each line's allocations are validated to sum to its amount, so rounding does not change the total.
    """
    return _build_allocations(Extract(spark, data_dir), "item_id").select(
        "document_id",
        "line_no",
        "share_no",
        "item_id",
        "seller_code",
        "period_start",
        "allocated_amount",
    )


def commissionable_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the commission base per seller, item and period.

    The base is the seller's allocated share of net invoices minus their share of credit notes.
    Pro forma documents are excluded, and duplicate lines are counted once.
    """
    return compute_commission_base(
        _build_allocations(Extract(spark, data_dir), "item_id", "document_type")
    )


def seller_commissions(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Apply the commission rules to compute each seller's commission per product class and period.

    The base is the seller's allocated share of net revenue. Where a rule requires payment, only
    documents settled by `as_of` are payable, and the rest is deferred. Sales with no matching rule
    or rate are flagged for manual review.
    """
    extract = Extract(spark, data_dir)
    amount = F.col("allocated_amount")
    settled_lines = _load_ledger(extract).staging.filter(
        F.col("settlement_date") <= as_of
    )
    paid_documents = settled_lines.select(
        "document_id", F.lit(True).alias("is_paid")
    ).distinct()
    allocations = _build_allocations(extract, "item_id").filter(
        F.col("seller_code").isNotNull()
    )
    sales = (
        skew_safe_join(allocations, paid_documents, ["document_id"])
        .join(extract["catalogue_items"], "item_id", "left")
        .groupBy("seller_code", "product_class", "period_start")
        .agg(
            F.sum(amount).cast(MONEY_TOTAL).alias("net_amount"),
            coalesce_zero(F.sum(F.when(F.col("is_paid"), amount)))
            .cast(MONEY_TOTAL)
            .alias("paid_amount"),
        )
    )
    return apply_commission_rules(sales, extract["commission_rules"])


def _aggregate_monthly_by_customer(
    df: DataFrame, date_col: str, value_col: str, output_col: str
) -> DataFrame:
    is_complete = (
        F.col("customer_id").isNotNull()
        & F.col(date_col).isNotNull()
        & F.col(value_col).isNotNull()
    )
    grouped = df.filter(is_complete).groupBy(
        "customer_id", truncate_to_month(date_col).alias("period")
    )
    return grouped.agg(F.sum(value_col).alias(output_col))


def _aggregate_metered_usage(
    extract: Extract, value_col: str, output_col: str
) -> DataFrame:
    events = (
        extract["usage_events"]
        .select("event_id", "customer_id", "event_ts", value_col)
        .distinct()
    )
    return _aggregate_monthly_by_customer(events, "event_ts", value_col, output_col)


def _reconcile_with_metering(
    billed: DataFrame, metered: DataFrame, value_cols: tuple[str, str], tolerance: float
) -> DataFrame:
    join_keys, (billed_col, metered_col) = ["customer_id", "period"], value_cols
    comparison = compare_control_totals(
        billed,
        metered,
        join_keys,
        value_cols,
        tolerance,
        if_absent=("NOT_BILLED", "NO_USAGE"),
    )
    return comparison.select(
        *join_keys,
        metered_col,
        billed_col,
        (coalesce_zero(billed_col) - coalesce_zero(metered_col)).alias("difference"),
        "verdict",
    )


def usage_billing_control_totals(
    spark: SparkSession, data_dir: str, *, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Reconcile metered usage with invoiced units, per customer and month."""
    extract = Extract(spark, data_dir)
    lines = deduplicate_lines(
        _load_ledger(extract).revenue, "customer_id", "document_date", "billed_units"
    )
    billed = _aggregate_monthly_by_customer(
        lines, "document_date", "billed_units", "billed_units"
    )
    metered = _aggregate_metered_usage(extract, "metered_units", "used_units")
    return _reconcile_with_metering(
        billed, metered, ("billed_units", "used_units"), tolerance
    )


def charges_invoice_control_totals(
    spark: SparkSession, data_dir: str, *, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Reconcile usage log charges with metered invoice amounts, per customer and month.

    The price analyses read prices from the usage log, so they are valid only where the logged
    charges match the invoiced amounts.
    """
    extract = Extract(spark, data_dir)
    metered_lines = _load_ledger(extract).revenue.filter(
        F.col("billed_units").isNotNull()
    )
    lines = deduplicate_lines(
        metered_lines, "customer_id", "document_date", "net_amount"
    )
    invoiced = _aggregate_monthly_by_customer(
        lines, "document_date", "net_amount", "invoiced_amount"
    )
    charged = _aggregate_metered_usage(extract, "charged_amount", "charged_amount")
    return _reconcile_with_metering(
        invoiced, charged, ("invoiced_amount", "charged_amount"), tolerance
    )


def _load_order_and_invoice_lines(
    extract: Extract, period_start: date
) -> tuple[DataFrame, DataFrame]:
    """Return confirmed order lines and invoice lines for items that have a product class.

    Both DataFrames include `customer_id`, `product_class`, `day` and `net_amount`.
    """
    item_classes = (
        extract["catalogue_items"].select("item_id", "product_class").dropna()
    )
    orders = extract["order_lines"].filter(F.col("order_status") == "confirmed")
    invoices = _load_ledger(extract).source.filter(F.col("document_type") == "invoice")
    invoices = deduplicate_lines(
        invoices, "customer_id", "item_id", "document_date", "net_amount"
    )
    is_in_scope = (F.col("day") >= period_start) & F.col("net_amount").isNotNull()
    column_mapping = {
        "entity_id": "customer_id",
        "order_date": "day",
        "document_date": "day",
    }
    order_lines, invoice_lines = (
        lines.withColumnsRenamed(column_mapping).filter(is_in_scope)
        for lines in (orders, invoices)
    )
    return order_lines.join(item_classes, "item_id"), invoice_lines.join(
        item_classes, "item_id"
    )


def orders_ledger_control_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    period_start: date = LEDGER_START,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Reconcile confirmed orders and customer counts with the finance ledger, per product class and month."""

    def aggregate_totals(lines: DataFrame, prefix: str) -> DataFrame:
        return lines.groupBy(
            "product_class", truncate_to_month("day").alias("period")
        ).agg(
            F.count("*").alias(f"{prefix}_count"),
            F.count_distinct("customer_id").alias(f"{prefix}_customers"),
            F.sum("net_amount").cast(MONEY_TOTAL).alias(f"{prefix}_amount"),
        )

    order_lines, invoice_lines = _load_order_and_invoice_lines(
        Extract(spark, data_dir), period_start
    )
    join_keys = ["product_class", "period"]
    amount_cols = ("order_amount", "ledger_amount")
    comparison = compare_control_totals(
        aggregate_totals(order_lines, "order"),
        aggregate_totals(invoice_lines, "ledger"),
        join_keys,
        amount_cols,
        tolerance,
    )
    metric_cols = [
        f"{prefix}_{metric}"
        for metric in ("count", "customers", "amount")
        for prefix in ("order", "ledger")
    ]
    return comparison.select(
        *join_keys,
        *(coalesce_zero(name).alias(name) for name in metric_cols),
        "verdict",
    )


def buyers_finance_control_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    period_start: date = LEDGER_START,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compare customers with confirmed orders against invoiced customers, per product class.

    Model labels come from the orders, so investigate any mismatch before fitting.
    Equal counts can hide different customers, so those found in only one source are also counted.
    """
    order_lines, invoice_lines = _load_order_and_invoice_lines(
        Extract(spark, data_dir), period_start
    )
    return reconcile.compare_distinct_members(
        order_lines, invoice_lines, "product_class", "customer_id", tolerance
    ).withColumnsRenamed(
        {
            "n_checked": "order_customers",
            "n_control": "ledger_customers",
            "only_checked": "never_invoiced",
            "only_control": "never_ordered",
        }
    )
