"""Revenue reconciliation across the source, staging and mart layers. Each layer is aggregated independently."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.execution import skew_safe_join, union_all
from custometry.functions.dates import truncate_to_month
from custometry.functions.numeric import exceeds_tolerance, rounded_pct
from custometry.sources.schemas import MONEY_TOTAL

REVENUE_DOCUMENT_TYPES = ("invoice", "credit_note")
DEFAULT_TOLERANCE = 0.02


@dataclass(frozen=True)
class Ledger:
    """Billing document lines as stored in the source, staging and mart layers."""

    source: DataFrame
    staging: DataFrame
    mart: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Ledger":
        """Build a ledger by splitting `lines` on the `layer` column."""
        return cls(
            *(
                lines.filter(F.col("layer") == layer)
                for layer in ("source", "staging", "mart")
            )
        )

    @property
    def revenue(self) -> DataFrame:
        """Source lines that count as revenue. Credit notes are stored as negative amounts."""
        return self.source.filter(F.col("document_type").isin(*REVENUE_DOCUMENT_TYPES))


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Select the line key and `columns` from one layer, dropping duplicates caused by repeated loads."""
    return lines.select("document_id", "line_no", *columns).distinct()


def _prepare_layer_lines(
    lines: DataFrame,
    date_col: str,
    start: date,
    layer: str,
    amount_cols: Mapping[str, str],
) -> DataFrame:
    """Project lines from `start` onwards to `period` plus layer-prefixed row count and amount columns."""
    return lines.filter(F.col(date_col) >= start).select(
        truncate_to_month(date_col).alias("period"),
        F.lit(1).alias(f"{layer}_rows"),
        *(
            F.col(column).alias(f"{layer}_{name}")
            for name, column in amount_cols.items()
        ),
    )


def reconcile_periods(
    ledger: Ledger, period_start: date, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return each layer's total and row count per source month, and check the mart against the source.

    Months that are missing from the mart or have a zero source total cannot be compared; they are
    reported as 'OK' with `comparable` set to false. Staging's gross amount is included alongside
    its net amount because the two columns are easily confused.
    """
    net = {"amount": "net_amount"}
    gross = {"alt_amount": "gross_amount_before_tax"}
    source = _prepare_layer_lines(
        ledger.revenue, "document_date", period_start, "source", net
    )
    staging = _prepare_layer_lines(
        ledger.staging, "settlement_date", period_start, "staging", net | gross
    )
    mart = _prepare_layer_lines(
        ledger.mart,
        "reporting_date",
        period_start,
        "mart",
        {"amount": "reported_amount"},
    )
    lines = source.unionByName(staging, allowMissingColumns=True).unionByName(
        mart, allowMissingColumns=True
    )
    monthly_totals = lines.groupBy("period").agg(
        *(F.sum(name).alias(name) for name in lines.columns if name != "period")
    )

    is_comparable = F.col("mart_amount").isNotNull() & F.coalesce(
        F.col("source_amount") != 0, F.lit(False)
    )
    is_mismatch = is_comparable & exceeds_tolerance(
        "mart_amount", "source_amount", tolerance
    )
    return monthly_totals.filter(F.col("source_rows").isNotNull()).select(
        "period",
        "source_amount",
        "staging_amount",
        "staging_alt_amount",
        "mart_amount",
        rounded_pct("staging_amount", "source_amount", 2).alias(
            "staging_pct_of_source"
        ),
        rounded_pct("mart_amount", "source_amount", 2).alias("mart_pct_of_source"),
        rounded_pct("staging_alt_amount", "source_amount", 2).alias(
            "alt_column_pct_of_source"
        ),
        "source_rows",
        "staging_rows",
        "mart_rows",
        F.when(is_mismatch, "INVESTIGATE").otherwise("OK").alias("verdict"),
        is_comparable.alias("comparable"),
    )


def find_missing_documents(ledger: Ledger, period_start: date) -> DataFrame:
    """Return upstream lines from `period_start` onwards whose document is missing from the next layer.

    Comparing totals is not enough, because a duplicated document can offset a missing one.
    """
    layer_pairs = {
        "missing_in_staging": (ledger.source, "document_date", ledger.staging),
        "missing_in_mart": (ledger.staging, "settlement_date", ledger.mart),
    }
    return union_all(
        skew_safe_join(
            upstream.filter(F.col(date_col) >= period_start),
            downstream.select("document_id").distinct(),
            ["document_id"],
            "left_anti",
        ).select(
            F.lit(issue).alias("issue"),
            "document_id",
            F.col(date_col).alias("document_date"),
            "net_amount",
        )
        for issue, (upstream, date_col, downstream) in layer_pairs.items()
    )


def get_largest_invoice_ids(source: DataFrame) -> list[int]:
    """Return the ID of each month's largest invoice, breaking ties by lowest ID. Collects only one row per month."""
    invoices = source.filter(F.col("document_type") == "invoice").dropna(
        subset=["document_date", "net_amount"]
    )
    largest_invoices = (
        invoices.groupBy(
            truncate_to_month("document_date").alias("period"), "document_id"
        )
        .agg(F.sum("net_amount").alias("amount"))
        .groupBy("period")
        .agg(
            F.min(F.struct(-F.col("amount"), "document_id"))["document_id"].alias(
                "document_id"
            )
        )
    )
    return sorted(row.document_id for row in largest_invoices.collect())


def trace_documents(ledger: Ledger, document_ids: Sequence[int]) -> DataFrame:
    """Return the given documents' lines from every layer, with each layer's own date and amount.

    The ID filter supports predicate pushdown, so Parquet row groups can be skipped.
    """
    layers = {
        "source": (ledger.source, "document_date", "net_amount"),
        "staging": (ledger.staging, "settlement_date", "net_amount"),
        "mart": (ledger.mart, "reporting_date", "reported_amount"),
    }
    columns = ["layer", "document_id", "line_no", "dt", "amt"]
    lines = union_all(
        df.select(F.lit(layer), "document_id", "line_no", date_col, amount_col).toDF(
            *columns
        )
        for layer, (df, date_col, amount_col) in layers.items()
    )
    return lines.filter(F.col("document_id").isin(list(document_ids)))


def compare_accrual_and_cash_basis(ledger: Ledger) -> DataFrame:
    """Aggregate staging amounts by document month (accrual basis) and settlement month (cash basis)."""
    issued = ledger.source.groupBy("document_id").agg(
        truncate_to_month(F.min("document_date")).alias("document_month")
    )
    paid = ledger.staging.groupBy(
        "document_id", truncate_to_month("settlement_date").alias("settlement_month")
    ).agg(F.count("*").alias("n_lines"), F.sum("net_amount").alias("amount"))
    return (
        paid.join(issued, "document_id", "left")
        .groupBy("document_month", "settlement_month")
        .agg(
            F.months_between("settlement_month", "document_month")
            .cast("int")
            .alias("months_shifted"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("amount").cast(MONEY_TOTAL).alias("amount"),
        )
    )


def compare_control_totals(
    checked: DataFrame,
    control: DataFrame,
    keys: Sequence[str],
    measure_cols: tuple[str, str],
    tolerance: float = DEFAULT_TOLERANCE,
    if_absent: tuple[str, str] = ("ONE_SIDED", "ONE_SIDED"),
) -> DataFrame:
    """Full outer join two independently computed totals on `keys` and add a `verdict`.

    `measure_cols` names each side's total column, which must be non-null. `if_absent` gives the
    verdict for a key missing from the corresponding side. `tolerance` is relative to the control total.
    """
    actual, expected = map(F.col, measure_cols)
    verdict = (
        F.when(actual.isNull(), if_absent[0])
        .when(expected.isNull(), if_absent[1])
        .when(exceeds_tolerance(actual, expected, tolerance), "INVESTIGATE")
        .otherwise("OK")
    )
    return checked.join(control, list(keys), "full").withColumn("verdict", verdict)


def compare_distinct_members(
    checked: DataFrame,
    control: DataFrame,
    key: str,
    member: str,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Count each side's distinct and unmatched members per key, and add a `verdict`.

    The verdict is 'INVESTIGATE' when the unmatched count exceeds `tolerance` as a fraction of the control count.
    """
    combined = union_all(
        df.select(key, member, F.lit(side).alias("side"))
        for side, df in enumerate((checked, control))
    )
    in_checked = F.col("in_checked")
    in_control = F.col("in_control")
    n_control = F.count_if(in_control)
    n_unmatched = F.count_if(in_checked != in_control)
    is_mismatch = exceeds_tolerance(n_control + n_unmatched, n_control, tolerance)
    return (
        combined.filter(F.col(member).isNotNull())
        .groupBy(key, member)
        .agg(
            (F.min("side") == 0).alias("in_checked"),
            (F.max("side") == 1).alias("in_control"),
        )
        .groupBy(key)
        .agg(
            F.count_if(in_checked).alias("n_checked"),
            n_control.alias("n_control"),
            F.count_if(~in_control).alias("only_checked"),
            F.count_if(~in_checked).alias("only_control"),
            F.when(is_mismatch, "INVESTIGATE").otherwise("OK").alias("verdict"),
        )
    )
