"""CRM account quality jobs: business register linkage, duplicate detection and stale flag audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.operators.audits import audit_field_agreement
from custometry.operators.features import get_first_confirmed_order
from custometry.operators.linking import find_duplicate_groups, link_entities
from custometry.plans.defaults import AS_OF
from custometry.sources.extract import Extract, read_table


def register_crm_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the business register to the CRM by registration number.

    Accounts that differ only in name formatting are deduplicated, so they do not cause join
    fan-out.
    """
    extract = Extract(spark, data_dir)
    return link_entities(extract["register_entities"], extract["crm_accounts"])


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate accounts into one group per organisation.

    One duplicate may share only the name and the next only the registration number, so matches
    on either key are followed transitively (connected components).
    """
    return find_duplicate_groups(read_table(spark, data_dir, "crm_accounts"))


def stale_customer_flag_audit(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Measure the mismatch rate between the CRM customer flag and confirmed orders, per segment."""
    extract = Extract(spark, data_dir)
    buyers = get_first_confirmed_order(extract["order_lines"]).withColumnRenamed(
        "entity_id", "account_id"
    )
    is_buyer = F.coalesce(F.col("converted_on") <= as_of, F.lit(False))
    is_flagged = F.col("is_customer")
    mismatch_conditions = {
        "flagged_not_buyer": is_flagged & ~is_buyer,
        "buyer_not_flagged": ~is_flagged & is_buyer,
        "flag_missing": is_flagged.isNull(),
    }
    mismatch_counts = [
        F.count_if(condition).alias(name)
        for name, condition in mismatch_conditions.items()
    ]
    accounts = extract["crm_accounts"].join(buyers, "account_id", "left")
    return audit_field_agreement(
        accounts, is_flagged, is_buyer, ["customer_segment"], mismatch_counts
    ).select(
        "customer_segment",
        F.col("n_rows").alias("n_accounts"),
        *mismatch_conditions,
        "mismatch_rate"
    )
