"""Logistic regression on weighted cells, with named terms and scoring through native column expressions.

Entities with identical feature values are aggregated into one cell before fitting. The likelihood
is unchanged, and each Newton step scans the cells instead of the full entity table.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import collect_bounded, create_local_df
from custometry.functions.levels import sum_of_effects
from custometry.functions.numeric import ratio
from custometry.operators.equations import (
    DesignSpec,
    NormalEquations,
    FitSpec,
    aggregate_normal_equations,
)

log = logging.getLogger(__name__)

Z_95 = 1.959964
MAX_ITERATIONS = 30
_MAX_NEWTON_STEP = 4.0
COEFFICIENT_SCHEMA = "term string, coefficient double, std_error double, ci_low double, ci_high double, significant boolean"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. Coefficients and standard errors list the intercept first; unavailable errors are None."""

    design: DesignSpec
    coefficients: list[float]
    std_errors: list[float | None]
    converged: bool
    iterations: int = 0
    saw_both_classes: bool = True

    @classmethod
    def from_table(
        cls, coefficients_df: DataFrame, design: DesignSpec, converged: bool
    ) -> "LogisticModel":
        """Load a model from a stored `coefficient_table`."""
        terms = ["intercept", *design.terms]
        rows_by_term = {
            row.term: row
            for row in collect_bounded(coefficients_df, len(terms), "coefficients")
        }
        rows = [rows_by_term[term] for term in terms]
        return cls(
            design,
            [row.coefficient for row in rows],
            [row.std_error for row in rows],
            converged,
        )

    @property
    def by_term(self) -> dict[str, float]:
        return dict(zip(["intercept", *self.design.terms], self.coefficients))

    def probability(self) -> Column:
        """Return the predicted probability as a column expression, so scoring needs no model object."""
        return predict_probability_by_model([self], 0)

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with its 95% confidence interval and whether that interval excludes zero."""
        rows = []
        for (term, coef), std_err in zip(self.by_term.items(), self.std_errors):
            if std_err is None:
                rows.append((term, coef, None, None, None, False))
            else:
                rows.append(
                    (
                        term,
                        coef,
                        std_err,
                        coef - Z_95 * std_err,
                        coef + Z_95 * std_err,
                        abs(coef) > Z_95 * std_err,
                    )
                )
        return create_local_df(spark, rows, COEFFICIENT_SCHEMA)


def predict_probability_by_model(
    models: Sequence[LogisticModel], model_index: Column | int
) -> Column:
    """Return each row's predicted probability, using the model at `model_index`."""
    coefficients = [model.by_term for model in models]
    log_odds = sum_of_effects(
        sorted({name for model in models for name in model.design.levels}),
        coefficients,
        model_index,
    )
    for name in sorted({name for model in models for name in model.design.numeric}):
        log_odds += (
            F.col(name)
            * F.lit([by_term.get(name, 0.0) for by_term in coefficients])[model_index]
        )
    return 1.0 / (1.0 + F.exp(-log_odds))


def _build_intercept_only_model(
    design: DesignSpec, n_rows: int, n_events: int
) -> LogisticModel:
    """Build the intercept-only model, the fallback when there are no terms or only one class."""
    has_both_classes = 0 < n_events < n_rows
    smoothing = 0.0 if has_both_classes else 0.5
    intercept = math.log((n_events + smoothing) / (n_rows - n_events + smoothing))
    std_err = (
        math.sqrt(1 / n_events + 1 / (n_rows - n_events)) if has_both_classes else None
    )
    n_terms = len(design.terms)
    return LogisticModel(
        design,
        [intercept] + [0.0] * n_terms,
        [std_err] + [None] * n_terms,
        has_both_classes,
        0,
        has_both_classes,
    )


class TrainingSample(NamedTuple):
    """Training input for one model: its design, row and event totals, and the per-cell counts that sum to them."""

    design: DesignSpec
    rows: int
    events: int
    cell_rows: Column
    cell_events: Column


class _NewtonSolver:
    """Newton-Raphson state for one model, initialized at the base rate."""

    def __init__(self, sample: TrainingSample, ridge: float):
        self.fit = FitSpec(
            sample.design, sample.cell_rows, ratio(sample.cell_events, sample.cell_rows)
        )
        self.model = _build_intercept_only_model(
            sample.design, sample.rows, sample.events
        )
        self.done = not (sample.design.terms and self.model.saw_both_classes)
        self.at = np.array(self.model.coefficients)
        self._ridge, self._penalty = ridge, np.r_[0.0, np.full(len(self.at) - 1, ridge)]
        self._best, self._best_loss = self.at, math.inf

    def advance(self, equations: NormalEquations, iteration: int) -> None:
        """Take a Newton step from the current coefficients (`at`), or halve the last step if it increased the loss."""
        loss = equations.loss + self._penalty @ self.at**2 / 2
        if loss > self._best_loss * (1 + 1e-12):
            self.at = (self.at + self._best) / 2
            return
        step, variances = equations.solve(self._penalty, self.at)
        step_norm = np.abs(step).max()
        self._best, self._best_loss, self.at = (
            self.at,
            loss,
            self.at + step / max(1.0, step_norm / _MAX_NEWTON_STEP),
        )
        # The remaining error is about the step size squared, and scoring needs less precision than confidence intervals.
        converged = bool(step_norm < (0.02 if self._ridge else 1e-7))
        # Large steps that barely reduce the loss mean a coefficient is diverging (separation).
        self.done = converged or (
            not self._ridge and step_norm > 0.5 and equations.gradient @ step < 1e-4
        )
        std_errors = (
            [None] * len(step) if variances is None else np.sqrt(variances).tolist()
        )
        # Round because the last digits depend on summation order and would reorder tied prospects between runs.
        coefficients = (self.at.round(8) if self._ridge else self.at).tolist()
        self.model = LogisticModel(
            self.fit.design,
            coefficients,
            std_errors,
            converged and None not in std_errors,
            iteration,
        )


def fit_logistic_models(
    cells: DataFrame, samples: Sequence[TrainingSample], ridge: float = 0.0
) -> list[LogisticModel]:
    """Fit one model per sample, with any number of terms. All models share each scan of the materialized cells.

    `ridge` is the precision of a normal prior on each slope; it keeps the coefficient of a level
    with no positive labels from diverging. At 0 the fit is unpenalized maximum likelihood.
    """
    solvers = [_NewtonSolver(sample, ridge) for sample in samples]
    for iteration in range(1, MAX_ITERATIONS + 1):
        if not (active := [solver for solver in solvers if not solver.done]):
            break
        all_equations = aggregate_normal_equations(
            cells,
            [solver.fit for solver in active],
            [solver.at for solver in active],
            logistic=True,
        )
        for solver, equations in zip(active, all_equations):
            solver.advance(equations, iteration)
    return [solver.model for solver in solvers]


def fit_logistic(
    cells: DataFrame, design: DesignSpec, n_rows: int, n_events: int, ridge: float = 0.0
) -> LogisticModel:
    """Fit one model on cells whose `n` and `events` columns sum to `n_rows` and `n_events`."""
    return fit_logistic_models(
        cells,
        [TrainingSample(design, n_rows, n_events, F.col("n"), F.col("events"))],
        ridge,
    )[0]
