"""Calibration of ranking scores to probabilities, using isotonic regression on later outcomes."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.execution import materialize_and_count, create_local_df
from custometry.functions.levels import constant
from custometry.operators.validation import SCORE_COL

PROBABILITY_COL = "calibrated_probability"
CURVE_SCHEMA = f"{SCORE_COL} double, {PROBABILITY_COL} double"


def fit_calibration_curve(scored: DataFrame, label_col: str) -> DataFrame:
    """Fit an isotonic regression of the binary `label_col` on the score and return its breakpoints.

    Rows are aggregated by score first, so even a very frequent score is a single weighted point.
    Only the endpoints of each constant segment are kept.
    """
    positive_rates = scored.groupBy(SCORE_COL).agg(
        F.avg(label_col).alias("rate"), F.count("*").alias("n")
    )
    (points, n_points), breakpoints = materialize_and_count(positive_rates), []
    if n_points:
        model = IsotonicRegression(
            featuresCol=SCORE_COL, labelCol="rate", weightCol="n"
        ).fit(points)
        breakpoints = zip(
            model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()
        )
    return create_local_df(scored.sparkSession, breakpoints, CURVE_SCHEMA)


def calibrate(scored: DataFrame, curve: DataFrame) -> DataFrame:
    """Add the calibrated probability for each valid score by linear interpolation between breakpoints.

    Scores outside the curve's range take the nearest endpoint's value. An empty curve yields null.
    """
    breakpoints = sorted(curve.select(SCORE_COL, PROBABILITY_COL).collect())
    if not breakpoints:
        return scored.withColumn(PROBABILITY_COL, F.lit(None).cast("double"))
    scores, probabilities = zip(*breakpoints)
    bucketed = Bucketizer(
        splits=[-math.inf, *scores, math.inf], inputCol=SCORE_COL, outputCol="_stretch"
    ).transform(scored)
    xs = constant([scores[0] - 1, *scores, scores[-1] + 1], "array<double>")
    ys = constant(
        [probabilities[0], *probabilities, probabilities[-1]], "array<double>"
    )
    i = F.col("_stretch").cast("int")
    interpolated = ys[i] + (ys[i + 1] - ys[i]) * (F.col(SCORE_COL) - xs[i]) / (
        xs[i + 1] - xs[i]
    )
    return bucketed.withColumn(PROBABILITY_COL, F.least(interpolated, ys[i + 1])).drop(
        "_stretch"
    )
