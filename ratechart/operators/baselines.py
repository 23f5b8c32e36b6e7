"""Centre line estimation: outlier trimming, change point detection and bootstrap intervals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratechart.operators.series import map_series

_SCORE_TOLERANCE = 1e-9
_MAX_CACHED_DRAWS = 10_000_000


def trimmed_centre_lines(
    points: DataFrame, series_cols: Sequence[str], sigmas: float = 3
) -> DataFrame:
    """Estimate each series' in-control pbar by removing out-of-limit points until none remain.

    Trimming also stops if it would remove every point, or if pbar gives no valid control limits.
    The result includes point_count, kept_points and `rounds`, the number of trimming iterations.
    """
    return map_series(
        _with_scaled_measures(points),
        series_cols,
        ["_x", "_n", "denominator"],
        _trim_outliers,
        "point_count bigint, kept_points bigint, rounds int, pbar double",
        sigmas=sigmas,
    )


def change_point_segments(
    points: DataFrame,
    series_cols: Sequence[str],
    min_points: int = 6,
    min_score: float = 16,
) -> DataFrame:
    """Split each series at its change points by binary segmentation, returning one row per segment.

    Args:
        min_points: Minimum number of points on each side of a split.
        min_score: Squared two-sample z-score that a split must exceed; 16 is four standard errors.
    """
    return map_series(
        _with_scaled_measures(points),
        series_cols,
        ["_x", "_n", "denominator"],
        _segment_series,
        "start_date date, end_date date, point_count bigint, pbar double",
        min_points=min_points,
        min_score=min_score,
    )


def bootstrap_centre_lines(
    points: DataFrame,
    series_cols: Sequence[str],
    confidence: float = 0.95,
    resamples: int = 2000,
    min_points: int = 12,
) -> DataFrame:
    """Estimate each series' pbar with a percentile bootstrap interval, pbar_low to pbar_high.

    The random seed depends only on the series length, so an interval is independent of both the
    partitioning and the other series in the input.
    """
    return map_series(
        points,
        series_cols,
        ["numerator", "denominator"],
        _BootstrapSampler(confidence, resamples, min_points),
        "point_count bigint, pbar double, pbar_low double, pbar_high double",
    )


def _with_scaled_measures(points: DataFrame) -> DataFrame:
    """Add _x and _n: the numerator and denominator scaled to integers using their decimal scale.

    Integers sum exactly as doubles, so a pooled rate of exactly 0 or 1 is detected reliably.
    """
    scale = max(
        getattr(points.schema[name].dataType, "scale", 0)
        for name in ("numerator", "denominator")
    )
    return points.withColumns(
        {"_x": F.col("numerator") * 10**scale, "_n": F.col("denominator") * 10**scale}
    )


def _trim_outliers(
    days: np.ndarray, x: np.ndarray, n: np.ndarray, sizes: np.ndarray, sigmas: float
) -> Iterator[tuple]:
    rounds = 0
    while 0 < (pbar := x.sum() / n.sum()) < 1:
        in_control = np.abs(x / n - pbar) <= sigmas * np.sqrt(pbar * (1 - pbar) / sizes)
        if in_control.all() or not in_control.any():
            break
        x = x[in_control]
        n = n[in_control]
        sizes = sizes[in_control]
        rounds += 1
    yield len(days), len(x), rounds, pbar


def _segment_series(
    days: np.ndarray,
    x: np.ndarray,
    n: np.ndarray,
    sizes: np.ndarray,
    min_points: int,
    min_score: float,
) -> Iterator[tuple]:
    pending = [(0, len(days))]
    while pending:
        start, end = pending.pop()
        segment = slice(start, end)
        if split := _find_best_split(
            x[segment], n[segment], sizes[segment], min_points, min_score
        ):
            pending += [(start, start + split), (start + split, end)]
        else:
            yield int(days[start]), int(days[end - 1]), end - start, x[
                segment
            ].sum() / n[segment].sum()


def _find_best_split(
    x: np.ndarray, n: np.ndarray, sizes: np.ndarray, min_points: int, min_score: float
) -> int | None:
    """Return the index of the best split (earliest on ties), or None if none exceeds min_score."""
    pbar = x.sum() / n.sum()
    splits = np.arange(min_points, len(x) - min_points + 1)
    if not splits.size or not 0 < pbar < 1:
        return None
    x1, n1, size1 = (np.cumsum(values)[splits - 1] for values in (x, n, sizes))
    x2, n2, size2 = (np.cumsum(values[::-1])[::-1][splits] for values in (x, n, sizes))
    scores = (x1 / n1 - x2 / n2) ** 2 / (pbar * (1 - pbar) * (1 / size1 + 1 / size2))
    if scores.max() <= min_score:
        return None
    return int(splits[np.argmax(scores >= scores.max() - _SCORE_TOLERANCE)])


@dataclass
class _BootstrapSampler:
    """Bootstraps one series at a time, caching the draws by series length within each task."""

    confidence: float
    resamples: int
    min_points: int
    _draws: dict[int, np.ndarray] = field(default_factory=dict)

    def __call__(
        self, days: np.ndarray, x: np.ndarray, n: np.ndarray
    ) -> Iterator[tuple]:
        if len(days) >= self.min_points:
            draw_counts = self._times_drawn(len(days))
            tail = (1 - self.confidence) / 2
            low, high = np.quantile(
                (draw_counts @ x) / (draw_counts @ n), [tail, 1 - tail]
            )
            yield len(days), x.sum() / n.sum(), low, high

    def _times_drawn(self, length: int) -> np.ndarray:
        """Return how often each point is drawn in each resample, for a series of this length."""
        if length not in self._draws:
            if sum(self._draws) * self.resamples > _MAX_CACHED_DRAWS:
                self._draws.clear()
            rng = np.random.default_rng(length)
            probs = np.full(length, 1 / length)
            self._draws[length] = rng.multinomial(length, probs, self.resamples).astype(
                float
            )
        return self._draws[length]
