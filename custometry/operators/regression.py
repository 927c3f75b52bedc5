"""Least squares regression on categorical features, for multiple groups and targets in one pass.

With one effect per level, the count, mean and variance of each cell (combination of levels) are
sufficient statistics. Spark computes them and aggregates the normal equations, leaving a system
whose size depends only on the number of parameters. Unlike an iterative solver, this stays exact
when levels are collinear.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.execution import materialize
from custometry.functions.levels import level_name, sum_of_effects
from custometry.functions.stats import clamped_mean
from custometry.operators.equations import (
    DesignSpec,
    NormalEquations,
    FitSpec,
    aggregate_normal_equations,
)


@dataclass(frozen=True)
class EffectsModel:
    """Fitted model for one group and target. `effects` holds the mean as 'intercept' and one effect per level."""

    group: str
    target: str
    n: int
    r_squared: float | None
    effects: dict[str, float]
    factors: Sequence[str]

    def prediction(self) -> Column:
        """Return the fitted value. Levels not seen during fitting contribute zero."""
        return sum_of_effects(self.factors, [self.effects])


def _solve_effects(
    design: DesignSpec,
    equations: NormalEquations,
    initial_intercept: float,
    ss_within: float,
) -> tuple[float | None, dict]:
    """Return R-squared and centred effects, given equations evaluated at `initial_intercept` and the within-cell sum of squares."""
    effects = equations.solve().step
    counts = equations.diagonal
    ss_mean = equations.gradient[0] ** 2 / counts[0]
    ss_total = ss_within + 2 * equations.loss - ss_mean
    ss_explained = equations.gradient @ effects - ss_mean
    for indices in design.places.values():
        mean = np.average(effects[indices], weights=counts[indices])
        effects[indices] -= mean
        effects[0] += mean
    effects[0] += initial_intercept
    return float(ss_explained / ss_total) if ss_total > 0 else None, dict(
        zip(["intercept", *design.terms], effects.tolist())
    )


def fit_effects(
    df: DataFrame, group: str, factors: Sequence[str], targets: Mapping[str, Column]
) -> list[EffectsModel]:
    """Fit one unregularised model per `group` value and target, both non-null. Null factor values form their own level."""
    moments = (
        F.array(clamped_mean(y), F.var_pop(y)).alias(name)
        for name, y in targets.items()
    )
    cells = materialize(
        df.groupBy(group, *factors).agg(F.count("*").alias("n"), *moments)
    )
    means = {name: F.col(name)[0] for name in targets}
    group_stats = cells.groupBy(group).agg(
        F.sum("n"),
        F.array(
            *(F.sort_array(F.collect_set(level_name(factor))) for factor in factors)
        ),
        F.array(
            *(
                F.array(clamped_mean(means[name]), F.sum(F.col("n") * F.col(name)[1]))
                for name in targets
            )
        ),
    )
    fit_specs = []
    initial_coefs = []
    fit_metadata = []
    for name, n, levels, target_stats in sorted(group_stats.collect()):
        design = DesignSpec(dict(zip(factors, levels)))
        for target, (initial_intercept, ss_within) in zip(targets, target_stats):
            fit_specs.append(
                FitSpec(design, F.when(F.col(group) == name, F.col("n")), means[target])
            )
            initial_coefs.append(np.r_[initial_intercept, np.zeros(len(design.terms))])
            fit_metadata.append((name, target, n, initial_intercept, ss_within))
    normal_equations = (
        aggregate_normal_equations(cells, fit_specs, initial_coefs, logistic=False)
        if fit_specs
        else []
    )
    return [
        EffectsModel(
            name,
            target,
            n,
            *_solve_effects(spec.design, equations, initial_intercept, ss_within),
            factors
        )
        for (name, target, n, initial_intercept, ss_within), spec, equations in zip(
            fit_metadata, fit_specs, normal_equations
        )
    ]
