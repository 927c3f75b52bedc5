"""Jobs that rank, evaluate and recalibrate stored propensity scores.

Jobs read the legacy model's scores unless `scores_dir` points to the `out_dir` of a scoring run.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import materialize, measure
from custometry.functions.numeric import flag
from custometry.operators import validation
from custometry.operators.calibration import (
    PROBABILITY_COL,
    calibrate,
    fit_calibration_curve,
)
from custometry.operators.conversion import add_out_of_time_labels
from custometry.operators.features import add_conversion_label, get_first_wins
from custometry.operators.validation import SCORE_COL
from custometry.plans import inputs
from custometry.plans.defaults import (
    AS_OF,
    EVAL_END,
    FLAGSHIP,
    FREEZE_DATE,
    LATEST_FREEZE_DATE,
)
from custometry.sources.extract import Extract
from custometry.sources.publishing import publish_tables
from custometry.sources.storage import resolve_output_dir

log = logging.getLogger(__name__)

SNAPSHOT_KEYS = ["freeze_date", "product_family"]


def _add_conversion_labels(scores: DataFrame, extract: Extract) -> DataFrame:
    """Return valid scores with the product family's `won_on` date and `is_converted` (won before the freeze date)."""
    first_wins = get_first_wins(extract["order_lines"])
    scores_with_wins = validation.filter_valid_scores(scores).join(
        first_wins, ["entity_id", "product_family"], "left"
    )
    return scores_with_wins.withColumn(
        "is_converted", flag(F.col("won_on") < F.col("freeze_date"))
    )


def _snapshot(
    extract: Extract, product_family: str, freeze_date: date, scores_dir: str | None
) -> DataFrame:
    scores = validation.filter_valid_scores(inputs.scores(extract, scores_dir))
    return scores.filter(
        (F.col("product_family") == product_family)
        & (F.col("freeze_date") == freeze_date)
    )


def _load_holdout(
    extract: Extract,
    product_family: str,
    freeze_date: date,
    eval_end: date,
    scores_dir: str | None,
) -> DataFrame:
    """Return scored entities that had not converted before the freeze date, labelled with `y_holdout`."""
    scores = _snapshot(extract, product_family, freeze_date, scores_dir)
    conversions = inputs.load_family_conversions(extract, product_family)
    return add_out_of_time_labels(scores, conversions, freeze_date, eval_end).filter(
        F.col("y_train") == 0
    )


def _filter_active_entities(scores: DataFrame, extract: Extract) -> DataFrame:
    return scores.join(
        extract["register_entities"].filter(F.col("status_code") == "active"),
        "entity_id",
        "left_semi",
    )


def scored_register_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact score rank of every scored, active non-customer, per product family and snapshot."""
    extract = Extract(spark, data_dir)
    prospects = _add_conversion_labels(
        _filter_active_entities(extract["legacy_scores"], extract), extract
    ).filter(F.col("is_converted") == 0)
    return validation.rank_by_score(
        prospects.select(*SNAPSHOT_KEYS, "entity_id", SCORE_COL), SNAPSHOT_KEYS
    )


def holdout_auc(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    eval_end: date = EVAL_END,
) -> DataFrame:
    """Compute the exact ROC AUC of the stored scores on the out-of-time holdout, per product family."""
    extract = Extract(spark, data_dir)
    scores = _add_conversion_labels(extract["legacy_scores"], extract)
    holdout = scores.filter(
        (F.col("freeze_date") == freeze_date) & (F.col("is_converted") == 0)
    )
    label = flag(F.col("won_on") < eval_end)
    return validation.compute_roc_auc(holdout, label, 1 - label, ["product_family"])


def calibration_deciles(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    eval_end: date = EVAL_END,
    product_family: str = FLAGSHIP,
    scores_dir: str | None = None,
) -> DataFrame:
    """Compare predicted and observed conversion rates by score decile to check calibration."""
    holdout = _load_holdout(
        Extract(spark, data_dir), product_family, freeze_date, eval_end, scores_dir
    )
    return validation.compute_calibration_deciles(holdout, "y_holdout")


def score_recalibration(
    spark: SparkSession,
    data_dir: str,
    *,
    freeze_date: date = FREEZE_DATE,
    eval_end: date = EVAL_END,
    current_freeze: date = LATEST_FREEZE_DATE,
    product_family: str = FLAGSHIP,
    scores_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit a calibration curve on the holdout and convert current prospect scores to probabilities.

    The probabilities cover a conversion window as long as the holdout period. Publishes the curve, which
    `operators.calibration.calibrate` can apply to later scores, and the holdout's over-prediction by decile
    before and after calibration. Raw and calibrated expected conversions are written to the log and manifest.
    """
    extract = Extract(spark, data_dir)
    holdout = _load_holdout(extract, product_family, freeze_date, eval_end, scores_dir)
    holdout = materialize(holdout.select("entity_id", SCORE_COL, "y_holdout"))
    curve = fit_calibration_curve(holdout, "y_holdout")

    customers = inputs.load_family_conversions(extract, product_family).filter(
        F.col("converted_on") < current_freeze
    )
    current_scores = _snapshot(
        extract, product_family, current_freeze, scores_dir
    ).join(customers, "entity_id", "left_anti")
    metric_exprs = {
        "expected_by_score": F.sum(SCORE_COL),
        "expected_by_curve": F.sum(PROBABILITY_COL),
    }
    prospects, metrics = measure(
        calibrate(current_scores.select("entity_id", SCORE_COL), curve), **metric_exprs
    )
    log.info(
        "Expected conversions: %(expected_by_score)s by raw score, %(expected_by_curve)s calibrated.",
        metrics,
    )
    deciles = validation.compute_calibration_deciles(
        calibrate(holdout, curve), "y_holdout", corrected=PROBABILITY_COL
    )
    tables = {"prospects": prospects, "curve": curve, "deciles": deciles}
    output_dir = resolve_output_dir(
        spark, out_dir, f"recalibration/{product_family}/{current_freeze}"
    )
    return publish_tables(tables, output_dir, **metrics).read("prospects")


def score_distribution_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score count, mean and exact quartiles by conversion label, to check that customers score high."""
    extract = Extract(spark, data_dir)
    return validation.compute_score_distribution(
        _add_conversion_labels(extract["legacy_scores"], extract),
        [*SNAPSHOT_KEYS, "is_converted"],
    )


def prospect_whitespace(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    freeze_date: date = LATEST_FREEZE_DATE,
    product_family: str = FLAGSHIP,
    top_share: float = 0.1,
    dormant_days: int = 730,
    scores_dir: str | None = None,
) -> DataFrame:
    """Classify top-scoring prospects as never contacted, contacted once and now dormant, or worked.

    This shows whether the opportunity is in contacting new leads or re-engaging dormant ones.
    """
    extract = Extract(spark, data_dir)
    scores = _filter_active_entities(
        _snapshot(extract, product_family, freeze_date, scores_dir), extract
    )
    labelled = add_conversion_label(
        scores, extract["order_lines"], product_family, as_of
    )
    prospects = labelled.filter(F.col("is_converted") == 0)
    return validation.classify_top_prospects(
        prospects, extract["crm_activities"], as_of, top_share, dormant_days
    )
