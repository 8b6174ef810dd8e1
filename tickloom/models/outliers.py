"""Outlier filtering for isolated price spikes (bad prints), which would dominate squared errors."""

import numpy as np

# An outlier must deviate from the rolling median by more than both thresholds: a multiple of the
# median absolute price change, and a fraction of the price.
TYPICAL_STEPS = 10
PRICE_SHARE = 0.01


def replace_outliers(closes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Replace outliers with the centred rolling median of five closes.

    Each row holds a right-aligned series of the length given in ``lengths``. A move that persists
    for three closes is a level shift and is preserved. The last close is also preserved, since an
    outlier cannot be distinguished from a level shift without later data.
    """
    num_series, width = closes.shape
    rows = np.arange(num_series)
    starts = width - lengths
    left_edge = starts[:, None, None]
    window_indices = left_edge + abs(
        np.arange(width)[:, None] + np.arange(-2, 3) - left_edge
    )
    rolling_median = np.sort(
        closes[rows[:, None, None], np.minimum(window_indices, width - 1)]
    )[:, :, 2]

    abs_diffs = abs(np.diff(closes, axis=1, prepend=0.0))
    abs_diffs[np.arange(width) <= starts[:, None]] = np.inf
    median_abs_diff = np.sort(abs_diffs)[rows, (lengths - 1) // 2, None]

    threshold = np.maximum(
        TYPICAL_STEPS * median_abs_diff, PRICE_SHARE * abs(rolling_median)
    )
    return np.where(abs(closes - rolling_median) > threshold, rolling_median, closes)
