"""Default job parameters."""

from dataclasses import dataclass

BAR_SECONDS = 1
LOOKBACK = 30
HORIZON = 30
MIN_HISTORY = 10
LATENESS_SECONDS = 5

MAX_RECENT_BARS = 100
MAX_RECENT_FORECASTS = 60
REFRESH_SECONDS = 10

DEFAULT_SYMBOL_COUNT = 2
FIRST_TRADES_LIMIT = 50
FRAMES_PER_RUN = 1500
CATCH_UP_FRAMES = 100_000_000


@dataclass(frozen=True)
class AnalysisConfig:
    """Configuration for computing bars, features and forecasts from ticks.

    Feature column names (``past_30``, ``sma_30``, ``vol_30``) are fixed regardless of ``lookback``,
    so consumers see a stable schema. If ``symbols`` is set, ticks are filtered to those symbols
    (case-insensitively) before any processing. If ``clean`` is true, forecasts ignore isolated
    bad prints; bars and features always include them.
    """

    bar_seconds: int = BAR_SECONDS
    lookback: int = LOOKBACK
    horizon: int = HORIZON
    lateness_seconds: int = LATENESS_SECONDS
    symbols: tuple[str, ...] | None = None
    clean: bool = True

    def __post_init__(self) -> None:
        min_values = {
            "bar_seconds": 1,
            "lookback": 2,
            "horizon": 1,
            "lateness_seconds": 0,
        }
        for name, min_value in min_values.items():
            if getattr(self, name) < min_value:
                raise ValueError(
                    f"{name} must be at least {min_value}, not {getattr(self, name)}"
                )
