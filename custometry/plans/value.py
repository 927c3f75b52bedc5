"""Jobs that evaluate ranking prospects by expected value instead of by propensity alone."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import run_concurrently, materialize
from custometry.functions.numeric import ratio
from custometry.operators import value
from custometry.operators.features import sector_group
from custometry.operators.holdings import filter_binding_contracts
from custometry.operators.validation import SCORE_COL, filter_valid_scores
from custometry.operators.value import FAMILY_COL
from custometry.plans import inputs
from custometry.plans.defaults import (
    EVAL_END,
    FLAGSHIP,
    FREEZE_DATE,
    LATEST_FREEZE_DATE,
    MODELLED_FAMILIES,
)
from custometry.sources.extract import Extract
from custometry.sources.publishing import publish_tables
from custometry.sources.storage import resolve_output_dir

log = logging.getLogger(__name__)

BUYER_ATTRIBUTES = ["employee_band", "legal_form_code", "territory_id"]


def _first_confirmed_contracts(extract: Extract) -> DataFrame:
    return value.get_first_contract_values(
        extract["crm_contracts"].filter(F.col("contract_status") == "confirmed")
    )


def contract_value_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = LATEST_FREEZE_DATE,
    product_family: str = FLAGSHIP,
) -> DataFrame:
    """Profile first-contract value by sector and size.

    If within-cell variance is much larger than between-cell variance, no model based on these
    attributes will predict value.
    """
    extract = Extract(spark, data_dir)
    first_contracts = _first_confirmed_contracts(extract).filter(
        F.col(FAMILY_COL) == product_family
    )
    buyers = inputs.load_population(extract, freeze_date).join(
        first_contracts, "entity_id"
    )
    return value.aggregate_value_cells(
        buyers.withColumn("sector_group", sector_group()),
        ["sector_group", "employee_band"],
    )


def contract_value_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum variance an attribute-based value model can explain, and right-tail metrics, per product."""
    extract = Extract(spark, data_dir)
    buyers = _first_confirmed_contracts(extract).join(
        extract["register_entities"], "entity_id"
    )
    return value.compute_value_diagnostics(buyers, ["legal_form_code", "employee_band"])


def hedonic_value_model(
    spark: SparkSession,
    data_dir: str,
    *,
    families: Sequence[str] = MODELLED_FAMILIES,
    out_dir: str | None = None,
) -> DataFrame:
    """Regress first-contract value on size, legal form and territory, on both the raw and log scales.

    Publishes the coefficients by factor level and returns each model's goodness of fit.
    """
    extract = Extract(spark, data_dir)
    first_contracts = _first_confirmed_contracts(extract).filter(
        F.col(FAMILY_COL).isin(*families)
    )
    buyers = first_contracts.join(
        inputs.load_entities_with_territory(extract), "entity_id"
    )
    sheets = value.build_value_model_sheets(
        spark, value.fit_value_models(buyers, BUYER_ATTRIBUTES, with_logs=True)
    )
    return publish_tables(
        sheets, resolve_output_dir(spark, out_dir, "hedonic_value_model")
    ).read("fit")


def expected_value_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    eval_end: date = EVAL_END,
    top_share: float = 0.1,
    scores_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Test, per product, whether ranking by propensity times predicted value captures more revenue.

    The value models are trained only on contracts before `freeze_date`, and every ranking selects
    the same number of prospects. An uplift near zero favours the simpler ranking. Each model's
    R-squared is logged and published. `scores_dir` points to the output of a scoring run.
    """
    extract = Extract(spark, data_dir)
    feature_cols = [*BUYER_ATTRIBUTES, "sector_group"]
    entity_features = (
        inputs.load_entities_with_territory(extract)
        .withColumn("sector_group", sector_group())
        .select("entity_id", *feature_cols)
    )
    binding_contracts = filter_binding_contracts(extract["crm_contracts"]).filter(
        F.col("contract_date") < eval_end
    )
    entities, first_contracts = run_concurrently(
        spark,
        materialize,
        [entity_features, value.get_first_contract_values(binding_contracts)],
    )
    is_before_freeze = F.col("contract_date") < freeze_date

    models = value.fit_value_models(
        first_contracts.filter(is_before_freeze).join(entities, "entity_id"),
        feature_cols,
    )
    for model in models:
        log.info(
            "Value model for %s: R-squared %s on %d contracts.",
            model.group,
            model.r_squared,
            model.n,
        )

    holdout = (
        filter_valid_scores(inputs.scores(extract, scores_dir))
        .filter(F.col("freeze_date") == freeze_date)
        .join(first_contracts, ["entity_id", FAMILY_COL], "left")
        .filter(F.col("contract_date").isNull() | ~is_before_freeze)
        .join(entities, "entity_id")
        .withColumn("predicted_value", value.predicted_value(models))
    )
    propensity = F.col(SCORE_COL)
    predicted_value = F.col("predicted_value")
    captured_value = value.compare_rankings(
        holdout,
        {"p": propensity, "pv": propensity * predicted_value, "v": predicted_value},
        "contract_value",
        [FAMILY_COL],
        top_share,
    )
    sheets = {
        "rankings": captured_value.withColumn(
            "uplift_pct", 100 * (ratio("value_by_pv", "value_by_p") - 1)
        ),
        **value.build_value_model_sheets(spark, models),
    }
    return publish_tables(
        sheets, resolve_output_dir(spark, out_dir, f"expected_value/{freeze_date}")
    ).read("rankings")
