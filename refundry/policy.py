"""Configuration for the support desk's business rules and planning assumptions."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path

# Confidence that a refund also came with a replacement, highest first.
FLAGGED_CLASSES = ("confirmed", "likely", "ambiguous")
REVIEW_CLASSES = (*FLAGGED_CLASSES, "not_confirmed")
POSITIVE_CLASSES = ("confirmed", "likely")


@dataclass(frozen=True)
class Policy:
    """Business parameters that finance or support can change without modifying a job."""

    # Migration: the source preferred in deduplication, and the legacy source that stored paise instead of rupees.
    preferred_source: str = "helpdesk"
    legacy_source: str = "legacy_fd"
    legacy_divisor: int = 100
    cutover: datetime = datetime(2025, 9, 14)

    # Ticket statuses, reason codes and refund limits.
    attended_statuses: Sequence[str] = ("resolved", "closed")
    catchall_code: str = "GW-OTHER"
    specific_codes: Sequence[str] = (
        "DOA-REPL",
        "LOST-TRANSIT",
        "DUP-PAYMENT",
        "CANCEL",
        "PRICE-ADJ",
        "RETURN-QC-OK",
        "WTY-BUYBACK",
    )
    goodwill_cap: int = 500
    plausible_price_multiple: int = 2

    # Classify free text with the built-in starter rules instead of the text_rules table.
    starter_rules: bool = False

    # Agent comparisons: the outlier z-score threshold, and the minimum refunds to compare reason distributions.
    outlier_z: float = 3.0
    min_agent_refunds: int = 15

    # Business case assumptions for eliminating double remedies (a refund plus a replacement).
    replacement_surcharge: int = 340
    run_rate_quarters: Sequence[str] = ("2025Q4", "2026Q1", "2026Q2")
    target_rate: float = 0.01
    scenario_rates: Sequence[float] = (0.05, 0.03, 0.02, 0.01, 0.0)

    # Manual review: sampling settings, completion threshold and cost assumptions.
    review_quotas: Mapping[str, int] = field(
        default_factory=lambda: {
            "confirmed": 10,
            "likely": 10,
            "ambiguous": 8,
            "not_confirmed": 12,
        }
    )
    review_seed: int = 2026
    complete_review_rows: int = 40
    tickets_per_week: float = 650
    weeks_per_month: float = 4.33
    minutes_per_case: float = 3
    review_cost_per_hour: float = 165

    # Pseudonymisation. Without a secret, sequential ids can be recovered by brute force; ten-digit pseudonyms
    # start to collide at about a million ids.
    pseudonym_secret: str = field(default="", repr=False)
    pseudonym_digits: int = 10

    def __post_init__(self) -> None:
        if self.legacy_divisor <= 0:
            raise ValueError("legacy_divisor must be positive")
        if not self.run_rate_quarters:
            raise ValueError("run_rate_quarters must name at least one quarter")
        if not 1 <= self.pseudonym_digits <= 64:
            raise ValueError("pseudonym_digits must lie between 1 and 64")

    @property
    def reason_codes(self) -> tuple[str, ...]:
        """All valid reason codes, the catch-all first."""
        return (self.catchall_code, *self.specific_codes)

    @classmethod
    def from_json(cls, path: str) -> Policy:
        """Load a policy from a local JSON file, using the defaults for omitted fields."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        if "cutover" in settings:
            settings["cutover"] = datetime.fromisoformat(settings["cutover"])
        return cls(**settings)


DEFAULT_POLICY = Policy()
