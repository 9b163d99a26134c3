"""Tests for the rate model on high-cardinality factors, where a matrix over all levels would be too large."""

import numpy as np
import pyarrow as pa
import pytest

from refundry.operators.margins import fit_rates


def reference_proportional_fit(factors, exposure, observed):
    """Compute rates by iterative proportional fitting, using far more iterations than needed to converge."""
    expected = exposure.astype(float)
    for levels in factors * 500:
        target_totals = np.bincount(levels, observed)
        fitted_totals = np.bincount(levels, expected)
        expected *= np.divide(
            target_totals,
            fitted_totals,
            out=np.zeros_like(target_totals),
            where=fitted_totals > 0,
        )[levels]
    return expected / exposure


def test_high_cardinality_rates_match_iterative_proportional_fitting(spark):
    rng = np.random.default_rng(3)
    a, b, c = np.unique(rng.integers([3000, 2000, 3], size=(50_000, 3)), axis=0).T
    exposure = rng.integers(5, 50, len(a))
    observed = rng.poisson(exposure * 0.02 * (1 + a % 3) * (1 + b % 4)) * (b != 7)
    cells = pa.table(
        {"a": a, "b": b, "c": c, "exposure": exposure, "observed": observed}
    )

    fitted = (
        fit_rates(spark.createDataFrame(cells), ["a", "b", "c"])
        .orderBy("a", "b", "c")
        .toArrow()
    )
    np.testing.assert_allclose(
        fitted["rate"],
        reference_proportional_fit([a, b, c], exposure, observed),
        rtol=1e-8,
    )


def test_matrix_free_fit_converges_to_boundary_solution(spark):
    cells = pa.table(
        {
            "a": [1, 1, 2],
            "b": [1, 2, 2],
            "exposure": [10, 10, 10],
            "observed": [4, 0, 3],
        }
    )
    fitted = fit_rates(
        spark.createDataFrame(cells), ["a", "b"], matrix_levels=0
    ).orderBy("a", "b")
    assert [row.rate for row in fitted.collect()] == pytest.approx(
        [0.4, 0, 0.3], abs=1e-9
    )
