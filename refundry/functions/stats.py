"""SQL expression builders for proportion statistics and classification metrics."""

from refundry.functions.sql import literal, safe_divide


def wilson_interval(successes: str, trials: str, z: float = 1.96) -> dict[str, str]:
    """Return ``ci_low`` and ``ci_high`` of the Wilson (1927) score interval; both are null for zero trials."""
    k = f"CAST({successes} AS DOUBLE)"
    n = f"CAST(nullif({trials}, 0) AS DOUBLE)"
    centre = f"{k} + {literal(z * z / 2)}"
    margin = f"{literal(z)} * sqrt({k} * ({n} - {k}) / {n} + {literal(z * z / 4)})"
    denominator = f"({n} + {literal(z * z)})"
    return {
        "ci_low": f"IF({k} = 0 AND {n} > 0, 0D, ({centre} - {margin}) / {denominator})",
        "ci_high": f"IF({k} = {n}, 1D, ({centre} + {margin}) / {denominator})",
    }


def proportion_z(rate: str, expected_rate: str, trials: str) -> str:
    """Return the z-score of a rate against the expected rate, or null when the standard error is zero."""
    variance = safe_divide(f"{expected_rate} * (1 - {expected_rate})", trials)
    return safe_divide(f"{rate} - {expected_rate}", f"sqrt({variance})")


def confusion_counts(
    predicted: str, actual: str, among: str = "true"
) -> dict[str, str]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates. ``predicted`` and ``actual`` must not be null."""
    return {
        "tp": f"count_if({among} AND {predicted} AND {actual})",
        "fp": f"count_if({among} AND {predicted} AND NOT {actual})",
        "fn": f"count_if({among} AND NOT {predicted} AND {actual})",
        "tn": f"count_if({among} AND NOT {predicted} AND NOT {actual})",
    }


PRECISION_AND_RECALL = {
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
}
