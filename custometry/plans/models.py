"""Propensity modelling jobs, from raw history to a validated call list.

The models are logistic regressions on binned features, because a sales director must be able to
tell from the coefficients why an organisation is on the list. If `features_dir` (the `out_dir` of
a feature job) is set, a job reads the stored feature snapshot instead of rebuilding it from history.
"""

import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import (
    run_concurrently,
    skew_safe_join,
    materialize,
    measure,
    broadcast_aggregate_if_small,
    union_all,
)
from custometry.functions.dates import truncate_to_day
from custometry.functions.numeric import flag, coalesce_zero, ratio
from custometry.functions.stats import bucket_label
from custometry.operators import propensity
from custometry.operators.audits import collapse_rare_levels
from custometry.operators.catalogue import (
    filter_lines_by_class,
    compare_wins_by_match_method,
)
from custometry.operators.conversion import add_out_of_time_labels
from custometry.operators.equations import DesignSpec
from custometry.operators.features import (
    filter_before_conversion,
    build_features,
    filter_confirmed_orders,
    add_conversion_label,
    get_first_confirmed_order,
    industry_group,
    add_sector_flags,
)
from custometry.operators.logistic import LogisticModel, fit_logistic
from custometry.operators.specification import EVENTS_PER_PARAMETER, build_vif_table
from custometry.operators.validation import SCORE_COL, compute_calibration_deciles
from custometry.plans import inputs
from custometry.plans.conversions import warn_if_underpowered
from custometry.plans.defaults import (
    AS_OF,
    EVAL_END,
    FLAGSHIP,
    FREEZE_DATE,
    NEW_PRODUCT,
    NEW_PRODUCT_FREEZE_DATE,
    RENAMED_PRODUCT,
)
from custometry.sources.extract import Extract
from custometry.sources.publishing import (
    Publication,
    get_latest_publication,
    publish_tables,
)
from custometry.sources.storage import resolve_output_dir

log = logging.getLogger(__name__)

RANKING_ONLY_NOTE = (
    "Scores rank prospects against each other. They are not forecasts of conversion."
)

# Maps each factor of the full model to the minimum number of events a level needs to get its own term.
FULL_MODEL_FACTORS = {
    "legal_form_code": 0,
    "employee_band": 0,
    "industry_group": 10,
    "territory_id": 10,
    "age_band": 1,
    "contact_band": 1,
    "ever_refused": 1,
    "other_products_band": 1,
}
REDUCED_FACTORS = (
    "legal_form_code",
    "is_public_sector",
    "size_tier",
    "industry_group",
    "territory_id",
    "never_contacted",
    "ever_refused",
    "owns_other_products",
)
LARGE_EMPLOYEE_BANDS = ("50-249", "250+")
HISTORY_FEATURES = (
    "contact_count",
    "ever_refused",
    "distinct_owners",
    "days_since_first_contact",
    "other_products_owned",
)
# Maps each factor of the ideal customer profile model to its source column.
PROFILE_FACTORS = {
    "industry": "industry_code",
    "legal_form": "legal_form_code",
    "size_band": "employee_band",
    "territory": "territory_id",
}


def with_model_factors(features: DataFrame) -> DataFrame:
    """Add the binned and collapsed columns that the models use instead of raw values."""
    employee_band = F.col("employee_band")
    return features.withColumns(
        {
            "age_band": bucket_label("entity_age_years", (2, 9, 24)),
            "contact_band": bucket_label("contact_count", (0, 1, 3, 7)),
            "other_products_band": bucket_label("other_products_owned", (0, 1)),
            "owns_other_products": flag(F.col("other_products_owned") > 0),
            "size_tier": F.when(employee_band.isin(*LARGE_EMPLOYEE_BANDS), "large")
            .when(employee_band == "10-49", "medium")
            .otherwise("small"),
        }
    )


def _load_model_features(
    extract: Extract,
    product_family: str,
    freeze_date: date,
    features_dir: str | None = None,
) -> DataFrame:
    return with_model_factors(
        inputs.load_features(extract, product_family, freeze_date, features_dir)
    )


def publish_model(
    spark: SparkSession,
    folder: str,
    model: LogisticModel,
    tables: dict[str, DataFrame],
    **notes,
) -> Publication:
    """Publish a model's coefficients along with `tables`, and record whether the fit converged."""
    if model.converged:
        log.info("The fit converged after %d iterations.", model.iterations)
    else:
        log.warning(
            "The fit did not converge in %d iterations; do not read its coefficients.",
            model.iterations,
        )
    tables = {**tables, "coefficients": model.coefficient_table(spark)}
    fit_metadata = {
        "converged": model.converged,
        "iterations": model.iterations,
        "design": asdict(model.design),
    }
    return publish_tables(tables, folder, **notes, **fit_metadata)


def load_published_model(spark: SparkSession, folder: str) -> LogisticModel:
    """Load the latest model published to `folder`."""
    publication = get_latest_publication(spark, folder)
    notes = publication.manifest["notes"]
    return LogisticModel.from_table(
        publication.read("coefficients"),
        DesignSpec(**notes["design"]),
        notes["converged"],
    )


def fit_full_model(entities: DataFrame) -> LogisticModel:
    """Fit `is_converted` on every level of `FULL_MODEL_FACTORS` that has enough events for its own term."""
    training = propensity.build_training_cells(
        entities, list(FULL_MODEL_FACTORS), "is_converted"
    )
    return propensity.fit_propensity(
        training, propensity.build_full_design(training, FULL_MODEL_FACTORS)
    )


def _publish_call_list(
    spark: SparkSession, folder: str, model: LogisticModel, entities: DataFrame
) -> DataFrame:
    scored = propensity.score_and_rank(model, entities, "is_converted").withMetadata(
        SCORE_COL, {"comment": RANKING_ONLY_NOTE}
    )
    publication = publish_model(
        spark, folder, model, {"scored_register": scored}, caution=RANKING_ONLY_NOTE
    )
    log.info(RANKING_ONLY_NOTE)
    return publication.read("scored_register")


def propensity_call_list(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    product_family: str = FLAGSHIP,
    features_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit the propensity model, score the full population, and rank non-customers into a call list.

    Publishes the named coefficients and the scored register, and returns the latter. The label is
    cumulative over all years before the freeze date, so the scores overstate the purchase probability
    for any single year. They are for ranking only, as noted in the manifest and the column comment.
    """
    features = _load_model_features(
        Extract(spark, data_dir), product_family, freeze_date, features_dir
    )
    entities = materialize(
        features.select("entity_id", "is_converted", *FULL_MODEL_FACTORS)
    )
    folder = resolve_output_dir(
        spark, out_dir, f"call_list/{product_family}/{freeze_date}"
    )
    return _publish_call_list(spark, folder, fit_full_model(entities), entities)


def current_call_list(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    as_of: date = AS_OF,
    product_family: str = FLAGSHIP,
    out_dir: str | None = None,
) -> DataFrame:
    """Score and rank the current population with a frozen model, so that sales uses the validated model.

    `model_dir` is where `propensity_call_list` or a validation job published the model. If it is
    omitted, the model is first fitted at the default freeze date.
    """
    extract = Extract(spark, data_dir)
    if model_dir:
        model = load_published_model(spark, model_dir)
    else:
        model = fit_full_model(
            _load_model_features(extract, product_family, FREEZE_DATE)
        )
    folder = resolve_output_dir(
        spark, out_dir, f"current_call_list/{product_family}/{as_of}"
    )
    return _publish_call_list(
        spark,
        folder,
        model,
        materialize(_load_model_features(extract, product_family, as_of)),
    )


def three_way_model_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    eval_end: date = EVAL_END,
    product_family: str = FLAGSHIP,
    folds: int = 5,
    features_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Check the model for overfitting by comparing in-sample, cross-validated and out-of-time AUC.

    The model is refitted on the data available at the freeze date. A good AUC does not imply
    well-calibrated scores, so the over-prediction by decile is published along with the AUCs and
    the holdout scores.
    """
    extract = Extract(spark, data_dir)
    conversions = inputs.load_family_conversions(extract, product_family)
    features = _load_model_features(extract, product_family, freeze_date, features_dir)
    labelled = add_out_of_time_labels(features, conversions, freeze_date, eval_end)
    entities = materialize(
        labelled.select("entity_id", "y_train", "y_holdout", *FULL_MODEL_FACTORS)
    )
    training = propensity.build_training_cells(
        entities, list(FULL_MODEL_FACTORS), "y_train", "y_holdout", folds
    )
    warn_if_underpowered(training.later_events)
    model, auc_metrics = propensity.fit_and_validate(
        training, lambda split: propensity.build_full_design(split, FULL_MODEL_FACTORS)
    )

    holdout = entities.filter(F.col("y_train") == 0).select(
        "entity_id", model.probability().alias(SCORE_COL), "y_holdout"
    )
    tables = {
        "auc": auc_metrics,
        "holdout_scores": holdout,
        "calibration": compute_calibration_deciles(holdout, "y_holdout"),
    }
    folder = resolve_output_dir(
        spark, out_dir, f"validation/{product_family}/{freeze_date}"
    )
    return publish_model(
        spark, folder, model, tables, holdout_positives=training.later_events
    ).read("auc")


def small_sample_propensity_model(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = NEW_PRODUCT_FREEZE_DATE,
    eval_end: date = EVAL_END,
    product_family: str = NEW_PRODUCT,
    max_params: int = 22,
    folds: int = 5,
    features_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit and validate a model for a product with few buyers, requiring at least ten events per parameter.

    The parameter budget is fixed before fitting, and term selection is repeated in each fold.
    Publishes the selected and rejected candidate terms (with reasons), variance inflation factors,
    and the coefficients with confidence intervals. Returns one row with the budget and the
    in-sample, cross-validated and out-of-time AUC.
    """
    extract = Extract(spark, data_dir)
    conversions = get_first_confirmed_order(extract["order_lines"], product_family)
    features = _load_model_features(extract, product_family, freeze_date, features_dir)
    entities = add_out_of_time_labels(features, conversions, freeze_date, eval_end)
    training = propensity.build_training_cells(
        entities, REDUCED_FACTORS, "y_train", "y_holdout", folds
    )
    warn_if_underpowered(training.later_events)

    param_budget = training.events // EVENTS_PER_PARAMETER
    selection = propensity.select_design_within_budget(
        training, min(param_budget, max_params)
    )

    def select_design(split: propensity.TrainingCells) -> DesignSpec:
        return (
            selection
            if split is training
            else propensity.select_design_within_budget(
                split, min(param_budget, max_params)
            )
        ).design

    model, auc_metrics = propensity.fit_and_validate(training, select_design)
    n_params = len(model.design.terms)
    summary = auc_metrics.agg(
        F.lit(training.rows).cast("bigint").alias("total_rows"),
        F.lit(training.events).cast("bigint").alias("positive_events"),
        F.lit(param_budget).cast("bigint").alias("max_defensible_params"),
        F.lit(n_params).alias("n_params"),
        ratio(training.events, n_params).alias("events_per_param"),
        F.lit(training.later_events).cast("bigint").alias("holdout_positives"),
        *(
            F.max(F.when(F.col("check_name") == name, F.col("auc"))).alias(
                f"{name}_auc"
            )
            for name in propensity.CHECKS
        ),
    )
    tables = {
        "summary": summary,
        "candidates": selection.decisions(),
        "variance_inflation": build_vif_table(
            spark, model.design.terms, selection.covariance
        ),
    }
    folder = resolve_output_dir(
        spark, out_dir, f"small_sample_model/{product_family}/{freeze_date}"
    )
    return publish_model(spark, folder, model, tables).read("summary")


def renamed_product_model(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    eval_end: date = EVAL_END,
    product_family: str = RENAMED_PRODUCT,
    product_class: str = "corporate_core",
    features_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Recover a renamed product's order history by item ID, then fit its model and score the population.

    Older orders use the former name, so matching by name finds too few conversions to model. Publishes
    the conversions found by each match method, the in-sample and out-of-time AUC, the coefficients
    and the scores.
    """
    extract = Extract(spark, data_dir)
    catalogue = extract["catalogue_items"]
    orders = extract["order_lines"]
    conversions = get_first_confirmed_order(
        filter_lines_by_class(orders, catalogue, product_class)
    )
    features = _load_model_features(extract, product_family, freeze_date, features_dir)
    labelled = add_out_of_time_labels(features, conversions, freeze_date, eval_end)
    entities = materialize(
        labelled.select("entity_id", "y_train", "y_holdout", *FULL_MODEL_FACTORS)
    )
    training = propensity.build_training_cells(
        entities, list(FULL_MODEL_FACTORS), "y_train", "y_holdout"
    )
    warn_if_underpowered(training.later_events)
    model = propensity.fit_propensity(
        training, propensity.build_full_design(training, FULL_MODEL_FACTORS)
    )

    tables = {
        "scores": entities.select(
            "entity_id", "y_train", "y_holdout", model.probability().alias(SCORE_COL)
        ),
        "auc": propensity.evaluate_model(training, model),
        "wins_found": compare_wins_by_match_method(
            filter_confirmed_orders(orders), catalogue, product_class
        ),
    }
    folder = resolve_output_dir(
        spark, out_dir, f"renamed_product_model/{product_class}/{freeze_date}"
    )
    return publish_model(spark, folder, model, tables, caution=RANKING_ONLY_NOTE).read(
        "scores"
    )


def propensity_coefficients(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    product_family: str = FLAGSHIP,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate which attributes predict a purchase, with standard errors and 95% confidence intervals.

    The fit is unregularised so that the confidence intervals remain valid. Convergence status is
    logged and recorded in the manifest.
    """
    extract = Extract(spark, data_dir)
    population = add_sector_flags(inputs.load_population(extract, freeze_date)).filter(
        F.col("founded_year").isNotNull()
    )
    is_large = flag(F.col("employee_band").isin(*LARGE_EMPLOYEE_BANDS))
    age = freeze_date.year - F.col("founded_year")
    terms = {
        "is_municipal": F.col("is_municipal"),
        "is_education": F.col("is_education"),
        "is_professional": flag(F.col("legal_form_code") == "LAW"),
        "is_large": is_large,
        "age": age,
        "is_large:age": is_large * age,
    }
    design = DesignSpec({}, list(terms))
    cells = (
        add_conversion_label(
            population, extract["order_lines"], product_family, freeze_date
        )
        .groupBy(*(expr.alias(name) for name, expr in terms.items()))
        .agg(F.count("*").alias("n"), F.sum("is_converted").alias("events"))
    )
    cells, totals = measure(
        cells, rows=coalesce_zero(F.sum("n")), events=coalesce_zero(F.sum("events"))
    )
    model = fit_logistic(cells, design, totals["rows"], totals["events"])
    folder = resolve_output_dir(
        spark, out_dir, f"coefficients/{product_family}/{freeze_date}"
    )
    return publish_model(spark, folder, model, {}).read("coefficients")


def leakage_free_model(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    eval_end: date = EVAL_END,
    product_family: str = FLAGSHIP,
    features_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Refit the model without post-conversion history (target leakage) and compare it with the original.

    Customers are contacted more and buy more products, so that history inflates in-sample performance
    without improving predictions for prospects. Publishes the coefficients and the in-sample and
    out-of-time AUC of both models. Returns each entity's leakage-free history features and both scores.
    """
    extract = Extract(spark, data_dir)
    label_cols = ["is_converted", "y_holdout"]
    conversions = materialize(
        get_first_confirmed_order(extract["order_lines"], product_family)
    )
    activities = filter_before_conversion(
        extract["crm_activities"],
        "account_id",
        truncate_to_day("activity_ts"),
        conversions,
    )
    orders = filter_before_conversion(
        extract["order_lines"], "entity_id", F.col("order_date"), conversions
    )
    clean_features = build_features(
        inputs.load_population(extract, freeze_date),
        activities,
        orders,
        product_family,
        [freeze_date],
    )
    original_features = inputs.load_features(
        extract, product_family, freeze_date, features_dir
    )
    variants = {"original": original_features, "clean": clean_features}

    def fit_variant(name: str) -> dict[str, DataFrame]:
        labelled = add_out_of_time_labels(
            with_model_factors(variants[name]), conversions, freeze_date, eval_end
        )
        entities = materialize(labelled.withColumn("is_converted", F.col("y_train")))
        training = propensity.build_training_cells(
            entities, list(FULL_MODEL_FACTORS), *label_cols
        )
        model = propensity.fit_propensity(
            training, propensity.build_full_design(training, FULL_MODEL_FACTORS)
        )
        metadata_cols = {"model": F.lit(name), "converged": F.lit(model.converged)}
        return {
            "scores": entities.select(
                "entity_id",
                *label_cols,
                *HISTORY_FEATURES,
                model.probability().alias(f"{name}_score"),
            ),
            "auc": propensity.evaluate_model(training, model).withColumnRenamed(
                "auc", f"{name}_auc"
            ),
            "coefficients": model.coefficient_table(spark).withColumns(metadata_cols),
        }

    original_results, clean_results = run_concurrently(spark, fit_variant, variants)
    scores = clean_results["scores"].join(
        original_results["scores"].select("entity_id", "original_score"), "entity_id"
    )
    tables = {
        "scores": scores.select(
            "entity_id", *label_cols, *HISTORY_FEATURES, "original_score", "clean_score"
        ),
        "auc": original_results["auc"].join(
            clean_results["auc"].select("check_name", "clean_auc"), "check_name"
        ),
        "coefficients": original_results["coefficients"].union(
            clean_results["coefficients"]
        ),
    }
    folder = resolve_output_dir(
        spark, out_dir, f"leakage_free_model/{product_family}/{freeze_date}"
    )
    return publish_tables(tables, folder, caution=RANKING_ONLY_NOTE).read("scores")


def industry_split_model(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    product_family: str = FLAGSHIP,
    min_events: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit the ideal customer profile model, splitting industry where volume allows, and report factor effects.

    Industry codes with too few buyers are collapsed into their industry group, and other rare values
    into 'OTHER'. The fit is unregularised. Publishes the findings per level, the value-to-level mapping
    and the scored population, and records whether the fit converged. Returns the findings.
    """
    extract = Extract(spark, data_dir)
    population = inputs.load_population(extract, freeze_date).select(
        "entity_id", *PROFILE_FACTORS.values()
    )
    population = materialize(
        add_conversion_label(
            population, extract["order_lines"], product_family, freeze_date
        )
    )

    def build_level_mapping(factor: str) -> DataFrame:
        source_col = PROFILE_FACTORS[factor]
        parent_level = industry_group() if factor == "industry" else None
        levels = collapse_rare_levels(
            population, source_col, "is_converted", min_events, parent_level
        )
        return broadcast_aggregate_if_small(
            levels.select(source_col, F.col("model_level").alias(factor))
        )

    entities, mappings = population, []
    for factor, levels in zip(
        PROFILE_FACTORS, run_concurrently(spark, build_level_mapping, PROFILE_FACTORS)
    ):
        entities = skew_safe_join(entities, levels, [PROFILE_FACTORS[factor]], "inner")
        mappings.append(
            levels.toDF("value", "level").withColumn("factor", F.lit(factor))
        )
    training = propensity.build_training_cells(
        entities, list(PROFILE_FACTORS), "is_converted"
    )
    design = propensity.build_full_design(training, dict.fromkeys(PROFILE_FACTORS, 0))
    model = fit_logistic(training.cells, design, training.rows, training.events)
    tables = {
        "findings": propensity.summarize_factor_effects(training, model),
        "level_mapping": union_all(mappings),
        "scores": entities.select(
            "entity_id", "is_converted", model.probability().alias(SCORE_COL)
        ),
    }
    folder = resolve_output_dir(
        spark, out_dir, f"industry_split_model/{product_family}/{freeze_date}"
    )
    return publish_model(spark, folder, model, tables, caution=RANKING_ONLY_NOTE).read(
        "findings"
    )
