"""Buyer profiling jobs: segment conversion, customer base comparison and sales selection bias."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.operators import validation
from custometry.operators.features import get_first_wins, pivot_win_dates
from custometry.plans.defaults import (
    AS_OF,
    FLAGSHIP,
    FREEZE_DATE,
    MODELLED_FAMILIES,
    NEW_PRODUCT,
)
from custometry.sources.extract import Extract


def segment_conversion_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    recent_from: date = FREEZE_DATE,
    families: Sequence[str] = MODELLED_FAMILIES,
    segment: str = "legal_form_code",
) -> DataFrame:
    """Compare ideal customer profiles across products by conversion rate and share of wins per segment."""
    extract = Extract(spark, data_dir)
    entities = extract["register_entities"].filter(F.col("status_code") == "active")
    wins = pivot_win_dates(
        extract["order_lines"].filter(F.col("order_date") <= as_of), families
    )
    return validation.profile_segments(entities, wins, segment, families, recent_from)


def customer_base_overlap_test(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    family_a: str = FLAGSHIP,
    family_b: str = NEW_PRODUCT,
    segment: str = "legal_form_code",
) -> DataFrame:
    """Test whether each segment's share differs between the customer bases of two products.

    If the shares do not differ, the newer product does not need a separate model.
    """
    extract = Extract(spark, data_dir)
    wins = pivot_win_dates(
        extract["order_lines"].filter(F.col("order_date") <= as_of),
        [family_a, family_b],
    )
    in_a, in_b = (F.col("won_on")[i].isNotNull() for i in (0, 1))
    return validation.compare_customer_bases(
        wins.join(extract["register_entities"], "entity_id"), in_a, in_b, segment
    )


def contact_before_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure selection bias as the share of each product's wins preceded by an outbound contact."""
    extract = Extract(spark, data_dir)
    return validation.compute_prior_contact_rate(
        get_first_wins(extract["order_lines"]), extract["crm_activities"]
    )
