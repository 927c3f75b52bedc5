"""Model specification checks to run before fitting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import materialize_and_count
from custometry.functions.numeric import flag, coalesce_zero
from custometry.operators import specification
from custometry.operators.features import (
    add_conversion_label,
    summarize_relationship_history,
    add_sector_flags,
)
from custometry.plans import inputs
from custometry.plans.defaults import FREEZE_DATE, NEW_PRODUCT, NEW_PRODUCT_FREEZE_DATE
from custometry.sources.extract import Extract

SECTOR_FLAGS = ("is_municipal", "is_education", "is_public_sector")
PUBLIC_ADMINISTRATION_CODE = "84"


def parameter_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    events_per_parameter: int = specification.EVENTS_PER_PARAMETER,
) -> DataFrame:
    """Compute how many model parameters each product family's conversion count can support."""
    extract = Extract(spark, data_dir)
    population, population_size = materialize_and_count(
        inputs.load_population(extract, freeze_date).select("entity_id")
    )
    is_conversion = (F.col("order_status") == "confirmed") & (
        F.col("order_date") < freeze_date
    )
    # Non-converting lines deduplicate to one null-buyer row per family, so families without buyers are retained.
    buyers = (
        extract["order_lines"]
        .filter(F.col("product_family").isNotNull())
        .select(
            "product_family", F.when(is_conversion, F.col("entity_id")).alias("buyer")
        )
        .distinct()
    )
    event_counts = (
        buyers.join(population, F.col("buyer") == F.col("entity_id"), "left")
        .groupBy("product_family")
        .agg(
            F.count("entity_id").alias("positive_events"),
            F.lit(population_size).cast("bigint").alias("total_rows"),
        )
    )
    return specification.add_parameter_budget(event_counts, events_per_parameter)


def collinearity_screen(
    spark: SparkSession, data_dir: str, *, freeze_date: date = NEW_PRODUCT_FREEZE_DATE
) -> DataFrame:
    """Correlate each industry group with each sector flag to detect near-collinear pairs.

    Fitting such a pair together gives coefficients with opposite signs and wide confidence
    intervals, so both features appear insignificant.
    """
    population = add_sector_flags(
        inputs.load_population(Extract(spark, data_dir), freeze_date)
    )
    correlations = specification.compute_indicator_correlations(
        population, "industry_group", SECTOR_FLAGS
    )
    return correlations.withColumnRenamed("flag", "sector_flag")


def variance_inflation(
    spark: SparkSession, data_dir: str, *, freeze_date: date = NEW_PRODUCT_FREEZE_DATE
) -> DataFrame:
    """Compute the variance inflation factor (VIF) for each of seven sector, age and contact features."""
    extract = Extract(spark, data_dir)
    derived_features = {
        "is_public_admin": flag(F.col("industry_group") == PUBLIC_ADMINISTRATION_CODE),
        "entity_age_years": freeze_date.year - F.col("founded_year"),
        "contact_count": coalesce_zero("contact_count"),
        "never_contacted": flag(F.col("contact_count").isNull()),
    }
    contacts = summarize_relationship_history(extract["crm_activities"], freeze_date)
    population = add_sector_flags(inputs.load_population(extract, freeze_date)).join(
        contacts, "entity_id", "left"
    )
    return specification.variance_inflation(
        population.withColumns(derived_features), [*SECTOR_FLAGS, *derived_features]
    )


def feature_selection_within_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = NEW_PRODUCT_FREEZE_DATE,
    product_family: str = NEW_PRODUCT,
    candidates: Sequence[str] = (
        "legal_form_code",
        "employee_band",
        "territory_id",
        "industry_group",
    ),
) -> DataFrame:
    """Rank candidate features by chi-square per parameter and select the top ones within the parameter budget."""
    extract = Extract(spark, data_dir)
    population = add_sector_flags(inputs.load_population(extract, freeze_date))
    labelled = add_conversion_label(
        population, extract["order_lines"], product_family, freeze_date
    )
    return specification.select_within_budget(labelled, candidates, "is_converted")
