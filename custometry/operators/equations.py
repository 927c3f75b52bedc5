"""Normal equations for regressions on categorical terms, aggregated in Spark and solved on the driver.

Each task accumulates X'WX and the gradient over its partition, for any number of fits in one pass.
The levels of a factor are mutually exclusive, so the block of the widest (highest-cardinality) factor
is diagonal. It is stored as a vector and eliminated first using the Schur complement, so time and
memory scale linearly with that factor's number of levels.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.functions.levels import level_name

_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class DesignSpec:
    """Model terms: selected levels of categorical columns, followed by untransformed numeric columns.

    Unlisted levels, including null and unseen values, are scored as their column's reference
    level. Interactions must be supplied by the caller as derived columns.
    """

    levels: dict[str, list[str]]
    numeric: Sequence[str] = ()

    @property
    def terms(self) -> list[str]:
        return [
            *(name for names in self.levels.values() for name in names),
            *self.numeric,
        ]

    @property
    def places(self) -> dict[str, range]:
        """Coefficient index range for each factor's levels. Index 0 is the intercept."""
        offsets = np.cumsum([1, *map(len, self.levels.values())])
        return {
            factor: range(start, end)
            for factor, start, end in zip(self.levels, offsets, offsets[1:])
        }


class FitSpec(NamedTuple):
    """A model design, with the row count (`weight`) and mean target of each aggregated cell."""

    design: DesignSpec
    weight: Column
    target: Column


class NewtonSolution(NamedTuple):
    """A Newton step and the diagonal of the inverse Hessian, which is None if the terms are linearly dependent."""

    step: np.ndarray
    variances: np.ndarray | None


@dataclass(frozen=True)
class NormalEquations:
    """A fit's loss, negative gradient, X'WX diagonal, and the X'WX columns outside the widest factor."""

    loss: float
    gradient: np.ndarray
    diagonal: np.ndarray
    columns: np.ndarray
    is_wide: np.ndarray

    def solve(
        self, penalty: np.ndarray | float = 0.0, coefficients: np.ndarray | float = 0.0
    ) -> NewtonSolution:
        """Solve for the Newton step from `coefficients` with a ridge `penalty`, using a pseudoinverse if singular."""
        is_wide, is_narrow = self.is_wide, ~self.is_wide
        gradient = self.gradient - penalty * coefficients
        diagonal = self.diagonal + penalty
        inverse_diagonal = np.divide(
            1.0, diagonal, out=np.zeros_like(diagonal), where=diagonal > 0
        )
        cross_block = self.columns[is_wide]
        narrow_block = self.columns[is_narrow]
        np.fill_diagonal(narrow_block, diagonal[is_narrow])
        multipliers = cross_block * inverse_diagonal[is_wide, None]
        # Scale to a unit diagonal so that a level with a single row is not mistaken for a collinear one.
        scale = np.sqrt(inverse_diagonal[is_narrow])
        eigenvalues, eigenvectors = np.linalg.eigh(
            (narrow_block - cross_block.T @ multipliers) * np.outer(scale, scale)
        )
        is_nonzero = eigenvalues > _SINGULARITY_TOLERANCE
        inverse_sqrt = (
            eigenvectors[:, is_nonzero]
            * scale[:, None]
            / np.sqrt(eigenvalues[is_nonzero])
        )

        step = gradient * inverse_diagonal
        variances = inverse_diagonal.copy()
        step[is_narrow] = inverse_sqrt @ (
            inverse_sqrt.T @ (gradient[is_narrow] - multipliers.T @ gradient[is_wide])
        )
        step[is_wide] -= multipliers @ step[is_narrow]
        variances[is_narrow] = np.sum(inverse_sqrt**2, axis=1)
        variances[is_wide] += np.sum((multipliers @ inverse_sqrt) ** 2, axis=1)
        return NewtonSolution(
            step, variances if is_nonzero.all() and diagonal.all() else None
        )


def _widest_factor_mask(design: DesignSpec) -> np.ndarray:
    return np.isin(
        np.arange(len(design.terms) + 1),
        max(design.places.values(), key=len, default=[]),
    )


def aggregate_normal_equations(
    cells: DataFrame,
    fits: Sequence[FitSpec],
    coefficients: Sequence[np.ndarray],
    logistic: bool,
) -> list[NormalEquations]:
    """Compute each fit's least-squares or `logistic` normal equations at its `coefficients`, in one pass."""
    wide_masks = [_widest_factor_mask(fit.design) for fit in fits]
    levels = [
        [
            (name, design.levels[name], span.start)
            for name, span in design.places.items()
        ]
        for design, _, _ in fits
    ]
    numeric_cols = [list(fit.design.numeric) for fit in fits]

    # Closures over plain values are pickled by value, so executors do not need this package installed.
    def accumulate_batch(sums: np.ndarray, rows: pa.RecordBatch, i: int) -> None:
        entries = [(np.zeros(len(rows), np.int64), np.ones(len(rows)))]
        for factor, names, start in levels[i]:
            level_indices = (
                pc.index_in(rows[factor], pa.array(names, pa.string()))
                .fill_null(-1)
                .to_numpy()
            )
            entries.append(
                (start + level_indices.clip(0), (level_indices >= 0).astype(float))
            )
        for index, name in enumerate(numeric_cols[i], len(sums) - len(numeric_cols[i])):
            entries.append((np.full(len(rows), index), rows[name].to_numpy()))
        weight = rows[f"_weight_{i}"].to_numpy()
        target = rows[f"_target_{i}"].to_numpy()
        linear_predictor = sum(
            coefficients[i][indices] * values for indices, values in entries
        )
        if logistic:
            softplus = np.logaddexp(0.0, linear_predictor)
            fitted = np.exp(linear_predictor - softplus)
            losses = softplus - target * linear_predictor
            curvature = weight * fitted * np.exp(-softplus)
        else:
            fitted = linear_predictor
            losses = (target - linear_predictor) ** 2 / 2
            curvature = weight
        column_index = np.cumsum(~wide_masks[i]) + 2
        narrow_entries = [
            (column_index[indices], values)
            for indices, values in entries
            if not wide_masks[i][indices[0]]
        ]
        sums[0, 0] += np.sum(weight * losses)
        for indices, values in entries:
            for column, multiplier in [
                (1, weight * (target - fitted)),
                (2, curvature * values),
            ]:
                sums[:, column] += np.bincount(indices, multiplier * values, len(sums))
            row_offsets = indices * sums.shape[1]
            weighted_values = curvature * values
            for columns, narrow_values in narrow_entries:
                np.add.at(
                    sums.ravel(), row_offsets + columns, weighted_values * narrow_values
                )

    def init_sums() -> list[np.ndarray]:
        """Return a zero matrix per fit: a row per coefficient, with columns for loss, gradient, diagonal and X'WX."""
        return [np.zeros((len(mask), 3 + np.sum(~mask))) for mask in wide_masks]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = init_sums()
        for batch in batches:
            for i, sums in enumerate(totals):
                if len(rows := batch.filter(pc.greater(batch[f"_weight_{i}"], 0))):
                    accumulate_batch(sums, rows, i)
        for i, sums in enumerate(totals):
            nonzero = np.flatnonzero(sums)
            yield pa.record_batch(
                {
                    "fit": np.full(len(nonzero), i),
                    "entry": nonzero,
                    "amount": sums.flat[nonzero],
                }
            )

    input_cols = {
        factor: level_name(factor) for fit in fits for factor in fit.design.levels
    }
    input_cols |= {
        name: F.col(name).cast("double") for names in numeric_cols for name in names
    }
    for i, fit in enumerate(fits):
        input_cols |= {
            f"_weight_{i}": fit.weight.cast("double"),
            f"_target_{i}": fit.target.cast("double"),
        }
    partial_sums = cells.select(
        *(value.alias(name) for name, value in input_cols.items())
    ).mapInArrow(aggregate_partition, "fit bigint, entry bigint, amount double")
    fit_ids, entry, amount = (
        column.to_numpy()
        for column in partial_sums.groupBy("fit", "entry").sum("amount").toArrow()
    )
    totals = init_sums()
    for i, sums in enumerate(totals):
        sums.flat[entry[fit_ids == i]] = amount[fit_ids == i]
    return [
        NormalEquations(sums[0, 0], sums[:, 1], sums[:, 2], sums[:, 3:], mask)
        for sums, mask in zip(totals, wide_masks)
    ]
