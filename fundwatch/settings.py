"""Tunable parameters for the attention score, alert rules and report quality check."""

import tomllib
from dataclasses import dataclass
from typing import NamedTuple


class Weights(NamedTuple):
    """Maximum points that each component contributes to the attention score, summing to 100."""

    move: float = 50
    turnover: float = 25
    trades: float = 15
    liquidity: float = 10


@dataclass(frozen=True)
class Scoring:
    """Configuration for quote metrics, scoring and alerts."""

    window_rows: int = 20
    sessions_per_year: int = 252

    # Average turnover and trade count at which the liquidity score is capped, and the points each contributes.
    liquid_turnover: float = 1_000_000
    liquid_trades: float = 1_000
    liquid_turnover_points: float = 70
    liquid_trades_points: float = 30

    # The z-score and the multiple of normal activity at which a score component is capped.
    zscore_cap: float = 4
    activity_cap: float = 10
    weights: Weights = Weights()

    # Minimum score for each attention level.
    very_high_from: float = 80
    high_from: float = 60
    moderate_from: float = 40

    # Thresholds that determine the alert type: a z-score, and multiples of normal turnover or trade count.
    abnormal_zscore: float = 3
    abnormal_activity: float = 3
    raised_activity: float = 2

    @property
    def history_rows(self) -> int:
        """The number of lookback quotes a score needs: the window plus the prior close for its first return."""
        return self.window_rows + 1


def read_scoring(path: str) -> Scoring:
    """Load `Scoring` overrides from a TOML file and apply them to the defaults. Unknown keys raise an error."""
    with open(path, "rb") as file:
        overrides = tomllib.load(file)
    return Scoring(**{**overrides, "weights": Weights(**overrides.get("weights", {}))})


@dataclass(frozen=True)
class NavTolerance:
    """Allowed deviation of reported NAV from net assets per share, and the percentage of a file's reports that may exceed it."""

    deviation_pct: float = 0.1
    inconsistent_pct: float = 5


DEFAULT_SCORING = Scoring()
DEFAULT_NAV_TOLERANCE = NavTolerance()
