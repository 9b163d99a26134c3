"""Multiplicative rate models whose expected counts match the observed marginal total of every factor level."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from refundry.operators.frames import with_columns, aggregate
from refundry.session import register_pickle_by_value
from refundry.sources.scratch import materialise

register_pickle_by_value(__name__)

_MAX_PASSES = 1000
_TOLERANCE = 1e-11
_CELLS_PER_TASK = 20_000

# Only the products of the multipliers are identifiable. A small ridge term keeps the Hessian invertible.
_RIDGE = 1e-13
# A Newton step is guaranteed to increase the likelihood if no cell's log rate increases by more than this.
_MAX_STEP_UP = 1.5
# Cap decreases too, since a cell that overshoots can only recover by _MAX_STEP_UP per iteration.
_MAX_STEP_DOWN = 15
# Relative residual at which the conjugate gradient solver stops, leaving the rest to the next Newton step.
_CG_TOLERANCE = 1e-3


class _CellBatch(NamedTuple):
    """All cells for a subset of ``groups`` (levels of the largest factor). ``member`` indexes each cell's other levels."""

    groups: np.ndarray
    member: np.ndarray
    exposure: np.ndarray
    observed: np.ndarray


class _FitState(NamedTuple):
    """Observed minus expected totals per level (``gap``), the Hessian, and the step size relative to its cap (``strain``).

    ``curvature`` holds either the full Hessian of the negative log-likelihood or only its diagonal.
    """

    gap: np.ndarray
    curvature: np.ndarray
    strain: float


def fit_rates(
    cells: DataFrame, factors: Sequence[str], matrix_levels: int = 512
) -> DataFrame:
    """Fit a Poisson model with one multiplier per factor level and return each cell's fitted ``rate``.

    ``cells`` has one row per combination of two or more non-null ``factors``, with a positive ``exposure`` and an
    ``observed`` count. Cells are never collected to the driver. The highest-cardinality factor is solved exactly
    within each of its levels. Newton's method fits the other factors' multipliers, and only those are sent to the
    executors. If the fit exists only in the limit, the cells that tend to zero shrink geometrically.

    If the other factors have at most ``matrix_levels`` levels in total, one pass over the cells computes the full
    Hessian. Otherwise each step uses matrix-free conjugate gradients, with one pass per Hessian-vector product.
    Both methods converge to the same tolerance.
    """
    cells = materialise(cells.select(*factors, "exposure", "observed"))
    counts = aggregate(
        cells, cells="count(*)", **{name: f"count(DISTINCT {name})" for name in factors}
    ).first()
    *other_factors, largest_factor = sorted(factors, key=lambda name: counts[name])
    margins = {
        name: aggregate(cells, [name], total="sum(observed)").toArrow().sort_by(name)
        for name in other_factors
    }
    totals = np.concatenate(
        [margin["total"].to_numpy() for margin in margins.values()]
    ).astype(float)
    offsets = np.cumsum([0, *map(len, margins.values())])
    blocks = with_columns(
        cells,
        block=f"pmod(xxhash64({largest_factor}), {counts.cells // _CELLS_PER_TASK + 1})",
    ).groupBy("block")
    hessian_shape = (
        (len(totals), len(totals)) if len(totals) <= matrix_levels else (len(totals),)
    )

    def to_cell_batch(block: pa.Table) -> _CellBatch:
        levels = [
            pc.index_in(block[name], margin[name]).to_numpy()
            for name, margin in margins.items()
        ]
        group_ids = (
            block[largest_factor]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        level_ids = np.column_stack(levels) + offsets[:-1]
        return _CellBatch(
            group_ids,
            level_ids,
            block["exposure"].to_numpy(),
            block["observed"].to_numpy(),
        )

    def aggregate_blocks(
        compute: Callable[[_CellBatch], np.ndarray],
        size: int,
        agg_expr: str = "sum(value)",
    ) -> np.ndarray:
        def compute_sparse_vector(block: pa.Table) -> pa.Table:
            values = compute(to_cell_batch(block))
            return pa.table(
                {"place": np.flatnonzero(values), "value": values[values != 0]}
            )

        partial_results = blocks.applyInArrow(
            compute_sparse_vector, "place BIGINT, value DOUBLE"
        )
        merged = aggregate(partial_results, ["place"], value=agg_expr).toArrow()
        values = np.zeros(size)
        values[merged["place"].to_numpy()] = merged["value"].to_numpy()
        return values

    def evaluate_step(log_multipliers: np.ndarray, step: np.ndarray) -> _FitState:
        def evaluate_batch(batch: _CellBatch) -> np.ndarray:
            fit = _evaluate_fit(batch, log_multipliers, step, hessian_shape)
            return np.concatenate(([fit.strain], fit.gap, fit.curvature.ravel()))

        values = aggregate_blocks(
            evaluate_batch,
            1 + len(log_multipliers) + np.prod(hessian_shape),
            "IF(place = 0, max(value), sum(value))",
        )
        return _FitState(
            values[1 : 1 + len(log_multipliers)],
            values[1 + len(log_multipliers) :].reshape(hessian_shape),
            values[0],
        )

    def apply_hessian(log_multipliers: np.ndarray, direction: np.ndarray) -> np.ndarray:
        return aggregate_blocks(
            lambda batch: _hessian_vector_product(batch, log_multipliers, direction),
            len(log_multipliers),
        )

    solution = _solve_newton(evaluate_step, apply_hessian, totals)

    def compute_rates(block: pa.Table) -> pa.Table:
        _, level_ids, exposure, observed = batch = to_cell_batch(block)
        rate = np.zeros(len(block))
        for rows in _iter_active_groups(batch, solution):
            rate[rows] = (
                observed[rows].sum()
                * _compute_cell_shares(solution, level_ids[rows], exposure[rows])
                / exposure[rows]
            )
        return block.select(factors).append_column("rate", pa.array(rate))

    return materialise(
        blocks.applyInArrow(
            compute_rates, cells.select(*factors).schema.add("rate", DoubleType())
        )
    )


def _solve_newton(
    evaluate_step: Callable[[np.ndarray, np.ndarray], _FitState],
    apply_hessian: Callable[[np.ndarray, np.ndarray], np.ndarray],
    totals: np.ndarray,
) -> np.ndarray:
    """Solve for the log multipliers that match the observed ``totals``. Levels with a zero total get a zero multiplier."""
    log_multipliers = np.where(totals > 0, 0.0, -np.inf)
    # Rounding error in the largest margins propagates to the smallest, which limits the achievable tolerance.
    tolerance = _TOLERANCE * totals + 64 * np.finfo(float).eps * totals.sum()
    ridge = _RIDGE * np.maximum(totals, 1) + tolerance / 16
    fit = evaluate_step(log_multipliers, np.zeros_like(log_multipliers))
    for _ in range(_MAX_PASSES):
        if (np.abs(fit.gap) <= tolerance).all():
            return log_multipliers
        if fit.curvature.ndim == 2:
            step = np.linalg.solve(fit.curvature + np.diag(ridge), fit.gap)
        else:
            step = _solve_conjugate_gradient(
                partial(apply_hessian, log_multipliers), fit, ridge, tolerance
            )
        fit = evaluate_step(log_multipliers, step)
        if fit.strain > 1:
            step /= fit.strain
            fit = evaluate_step(log_multipliers, step)
        log_multipliers = log_multipliers + step
    raise ArithmeticError(f"the rate model did not converge in {_MAX_PASSES} passes")


def _solve_conjugate_gradient(
    apply_hessian: Callable[[np.ndarray], np.ndarray],
    fit: _FitState,
    ridge: np.ndarray,
    tolerance: np.ndarray,
) -> np.ndarray:
    """Solve for a Newton step using only Hessian-vector products and a diagonal (Jacobi) preconditioner."""
    step = np.zeros_like(fit.gap)
    residual = fit.gap
    diagonal = fit.curvature + ridge
    direction = residual / diagonal
    initial_error = error = residual @ direction
    for _ in range(len(step)):
        hessian_product = apply_hessian(direction) + ridge * direction
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_error = error
        error = residual @ (residual / diagonal)
        if (
            error <= _CG_TOLERANCE**2 * initial_error
            or (np.abs(residual) <= tolerance / 2).all()
        ):
            break
        direction = residual / diagonal + error / previous_error * direction
    return step


def _hessian_vector_product(
    batch: _CellBatch, log_multipliers: np.ndarray, direction: np.ndarray
) -> np.ndarray:
    """Compute the directional derivative of a batch's expected level totals with respect to the log multipliers."""
    _, level_ids, exposure, observed = batch
    product = np.zeros(len(log_multipliers))
    for rows in _iter_active_groups(batch, log_multipliers):
        shares = _compute_cell_shares(log_multipliers, level_ids[rows], exposure[rows])
        delta = direction[level_ids[rows]].sum(axis=1)
        derivative = observed[rows].sum() * shares * (delta - delta @ shares)
        np.add.at(product, level_ids[rows], derivative[:, None])
    return product


def _evaluate_fit(
    batch: _CellBatch,
    log_multipliers: np.ndarray,
    step: np.ndarray,
    hessian_shape: tuple[int, ...],
) -> _FitState:
    """Evaluate a batch's fit after applying ``step``. ``hessian_shape`` selects the full Hessian or its diagonal."""
    _, level_ids, exposure, observed = batch
    gradient = np.zeros(len(log_multipliers))
    hessian = np.zeros(hessian_shape)
    step_ratio = 0.0
    for rows in _iter_active_groups(batch, log_multipliers):
        delta = step[level_ids[rows]].sum(axis=1)
        delta -= delta @ _compute_cell_shares(
            log_multipliers, level_ids[rows], exposure[rows]
        )
        step_ratio = max(
            step_ratio, delta.max() / _MAX_STEP_UP, -delta.min() / _MAX_STEP_DOWN
        )

        shares = _compute_cell_shares(
            log_multipliers + step, level_ids[rows], exposure[rows]
        )
        total = observed[rows].sum()
        levels, inverse_indices = np.unique_inverse(level_ids[rows])
        np.add.at(gradient, level_ids[rows], (observed[rows] - total * shares)[:, None])
        if hessian.ndim == 2:
            design = np.zeros((len(rows), len(levels)))
            np.put_along_axis(design, inverse_indices, 1, axis=1)
            design -= shares @ design
            hessian[np.ix_(levels, levels)] += (design.T * (total * shares)) @ design
        else:
            level_shares = np.bincount(
                inverse_indices.ravel(), np.repeat(shares, level_ids.shape[1])
            )
            hessian[levels] += total * level_shares * np.maximum(1 - level_shares, 0)
    return _FitState(gradient, hessian, step_ratio)


def _iter_active_groups(
    batch: _CellBatch, log_multipliers: np.ndarray
) -> Iterator[np.ndarray]:
    """Iterate over the row indices of each group with a positive observed total, skipping cells with a zero multiplier."""
    group_ids, level_ids, _, observed = batch
    active_rows = np.flatnonzero(
        np.isfinite(log_multipliers[level_ids]).all(axis=1)
        & (np.bincount(group_ids, observed)[group_ids] > 0)
    )
    active_rows = active_rows[np.argsort(group_ids[active_rows], kind="stable")]
    return filter(
        len, np.split(active_rows, np.flatnonzero(np.diff(group_ids[active_rows])) + 1)
    )


def _compute_cell_shares(
    log_multipliers: np.ndarray, level_ids: np.ndarray, exposure: np.ndarray
) -> np.ndarray:
    """Compute each cell's share of its group's total as an exposure-weighted softmax."""
    log_rates = log_multipliers[level_ids].sum(axis=1)
    weights = exposure * np.exp(log_rates - log_rates.max())
    return weights / weights.sum()
