"""Jobs that assign and analyse contract lifecycle phases and the sales actions permitted in each."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import VerificationError
from custometry.operators import lifecycle
from custometry.operators.audits import audit_assignment_coverage
from custometry.operators.holdings import (
    filter_binding_contracts,
    filter_contracts_in_force,
)
from custometry.operators.lifecycle import PhaseWindows
from custometry.operators.recommend import collect_families_where, rule_recommendation
from custometry.plans.defaults import AS_OF
from custometry.plans.recommendations import SEGMENT_LADDER
from custometry.sources.extract import Extract, read_table
from custometry.sources.publishing import Publication, publish_tables
from custometry.sources.storage import resolve_output_dir

log = logging.getLogger(__name__)


def _load_core_items(extract: Extract) -> DataFrame:
    """Load the core catalogue items. Only core products renew, so only their contract end dates are meaningful."""
    return extract["catalogue_items"].filter(F.col("product_layer") == "core")


def _compute_contact_outcomes(
    extract: Extract, months_before: int, months_after: int
) -> DataFrame:
    contracts = extract["crm_contracts"].join(
        _load_core_items(extract), "item_id", "left_semi"
    )
    return lifecycle.summarize_outcomes_by_offset(
        extract["crm_activities"], contracts, -months_before, months_after - 1
    )


def lifecycle_phase_model(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    retention_days: int = 90,
    quiet_days: int = 180,
    out_dir: str | None = None,
) -> DataFrame:
    """Assign each active contract a lifecycle phase by days to expiry, and flag where upselling is allowed.

    Publishes the phases for the CRM only after verifying that each contract was written with exactly one.
    Open-ended contracts have no end date and are published separately. Returns the totals per phase.
    """
    active_contracts = read_table(spark, data_dir, "crm_contracts").filter(
        F.col("contract_status") == "active"
    )
    contracts = active_contracts.select(
        "contract_id", "customer_id", "product_key", "valid_to"
    )
    fixed_term_contracts = contracts.filter(F.col("valid_to").isNotNull())
    tables = {
        "phases": lifecycle.assign_lifecycle_phases(
            fixed_term_contracts, as_of, PhaseWindows(retention_days, quiet_days)
        ),
        "open_ended": contracts.filter(F.col("valid_to").isNull()).drop("valid_to"),
    }

    def verify_phases(staged: Publication) -> None:
        if not lifecycle.has_one_phase_per_contract(
            fixed_term_contracts, staged.read("phases")
        ):
            raise VerificationError("Some contracts are in no phase or in several.")

    published = publish_tables(
        tables,
        resolve_output_dir(spark, out_dir, f"lifecycle/{as_of}"),
        verify_phases,
        as_of=as_of,
    )
    log.info(
        "%d active contracts are open-ended and in no phase.",
        published.rows("open_ended"),
    )
    return lifecycle.summarize_lifecycle_phases(published.read("phases"))


def lifecycle_phase_conflicts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    retention_days: int = 90,
    quiet_days: int = 180,
) -> DataFrame:
    """List the customers whose active contracts map to multiple phases or to none.

    Phases are assigned per contract, but sales works at the customer level, where the phase of
    these customers is ambiguous or undefined.
    """
    active_contracts = filter_binding_contracts(
        read_table(spark, data_dir, "crm_contracts")
    ).filter("contract_status = 'active'")
    contract_phases = lifecycle.assign_lifecycle_phases(
        active_contracts, as_of, PhaseWindows(retention_days, quiet_days)
    )
    contract_phases = contract_phases.withColumn(
        "phase", F.nullif("lifecycle_phase", F.lit("open_ended"))
    )
    conflicts = audit_assignment_coverage(
        active_contracts.select("customer_id").distinct(),
        contract_phases,
        "customer_id",
        "phase",
    )
    return conflicts.withColumnsRenamed(
        {"n_classes": "n_phases", "classes": "phases", "n_rows": "n_contracts"}
    )


def crm_account_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    retention_days: int = 90,
    quiet_days: int = 180,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish an account card for each current customer with its phase, permitted action and recommended product.

    The earliest-expiring contract determines the phase, since an offer can put any renewal at risk.
    """
    extract = Extract(spark, data_dir)
    customers = (
        filter_contracts_in_force(extract["crm_contracts"], as_of)
        .filter(F.col("product_family").isNotNull())
        .groupBy(F.col("customer_id").alias("account_id"))
        .agg(
            F.min("valid_to").alias("valid_to"),
            collect_families_where(SEGMENT_LADDER.families, F.lit(True)).alias("owned"),
        )
        .join(extract["crm_accounts"], "account_id")
    )
    next_product = rule_recommendation(SEGMENT_LADDER.order(), "owned")
    cards = lifecycle.assign_lifecycle_phases(
        customers, as_of, PhaseWindows(retention_days, quiet_days)
    ).select(
        "account_id",
        "days_to_end",
        "lifecycle_phase",
        "permitted_action",
        next_product.alias("next_product"),
        (
            (F.col("permitted_action") == "upsell_allowed") & next_product.isNotNull()
        ).alias("offer_now"),
    )
    return publish_tables(
        {"cards": cards},
        resolve_output_dir(spark, out_dir, "account_cards"),
        as_of=as_of,
    ).read("cards")


def contract_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each customer's sequence of contracts per product, with the gaps between them.

    A renewal through another channel continues the sequence, so it is not counted as a lapse.
    """
    contract_cols = [
        "contract_id",
        "customer_id",
        "product_key",
        "source_channel",
        "valid_from",
        "valid_to",
    ]
    timeline = lifecycle.build_timeline(
        read_table(spark, data_dir, "crm_contracts").select(
            *contract_cols, "contract_status"
        )
    )
    return timeline.select(
        *contract_cols,
        F.col("sequence_no").cast("int"),
        "next_start",
        "gap_days",
        "open_ended",
    )


def relative_clock_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    months_before: int = 12,
    months_after: int = 6,
) -> DataFrame:
    """Aggregate sales contact outcomes by month offset from the customer's contract end date.

    Contracts expire throughout the year, so grouping by calendar month would average out the pattern.
    """
    return _compute_contact_outcomes(
        Extract(spark, data_dir), months_before, months_after
    )


def phase_breakpoints(
    spark: SparkSession, data_dir: str, *, months_before: int = 12, n_breaks: int = 2
) -> DataFrame:
    """Find candidate phase boundaries per family: the months before expiry where the acceptance rate changes most."""
    return lifecycle.find_largest_rate_changes(
        _compute_contact_outcomes(Extract(spark, data_dir), months_before, 0), n_breaks
    )


def lifecycle_transition_rates(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, grace_days: int = 30
) -> DataFrame:
    """Measure renewals, lapses, win-backs and extra purchases at renewal for core products."""
    extract = Extract(spark, data_dir)
    contracts = extract["crm_contracts"].filter(F.col("valid_from") <= as_of)
    timeline = lifecycle.build_timeline(
        contracts.drop("source_channel", "contract_value", "contract_date")
    )
    return lifecycle.compute_transition_rates(
        timeline, _load_core_items(extract), as_of, grace_days
    )
