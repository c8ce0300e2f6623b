"""Poisson bootstrap: each resample draws each row a Poisson(1) number of times.

Draws are a pure function of the seed and the row's content, so they are deterministic across task
retries and independent of partitioning. Because the sum of n Poisson(1) draws is Poisson(n),
identical rows are first aggregated into one *sample*, with the row count stored in ``copies``.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.functions.values import row_hash
from ratewood.schema import RateSpec

_POISSON_TABLE_SIZE = 32
_UNIFORM_VALUES = 1 << 16

# Generate draws in chunks that fit in the CPU cache.
_DRAWS_PER_CHUNK = 1 << 15

# Increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def to_samples(
    rows: DataFrame, by: Sequence[str], spec: RateSpec, seed: int
) -> DataFrame:
    """Group identical rows by ``by``, ``claims`` and ``exposure``; add ``copies``, ``draw_key``."""
    volumes = rows.selectExpr(
        *by, f"{spec.claims} AS claims", f"{spec.exposure} AS exposure"
    )
    samples = volumes.groupBy(*volumes.columns).agg(F.count("*").alias("copies"))
    return samples.withColumn("draw_key", row_hash(volumes.columns, seed))


def to_single_samples(
    rows: DataFrame, by: Sequence[str], spec: RateSpec, seed: int
) -> DataFrame:
    """Return one sample per row, seeded by its key, for callers that need per-row draw counts."""
    volume_exprs = (f"{spec.claims} AS claims", f"{spec.exposure} AS exposure")
    keyed_df = rows.withColumn("draw_key", row_hash([spec.key], seed))
    return keyed_df.selectExpr(*by, *volume_exprs, "1L AS copies", "draw_key")


class BootstrapSampler:
    """Computes how many times each sample is drawn in each resample."""

    def __init__(self, n_resamples: int) -> None:
        self.n_resamples = n_resamples
        self._tables = None

    def draw(self, draw_keys: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """Return counts of shape (samples, resamples). Extra resamples never alter earlier ones."""
        counts = np.empty((copies.size, self.n_resamples), order="F")
        for chunk in self._pieces(copies.size):
            counts[chunk] = self._draw_piece(draw_keys[chunk], copies[chunk])
        return counts

    def sum_runs(
        self,
        draw_keys: np.ndarray,
        copies: np.ndarray,
        values: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Sum values over runs of consecutive samples, weighted by each resample's draw counts.

        Args:
            values: Array of shape (samples, values).
            starts: Index of the first sample of each run.

        Returns:
            Sums of shape (runs, values, resamples).
        """
        run_ids = np.repeat(np.arange(starts.size), np.diff(starts, append=copies.size))
        totals = np.zeros((starts.size, values.shape[1], self.n_resamples))
        for chunk in self._pieces(copies.size):
            runs = run_ids[chunk]
            totals_view = totals[runs[0] : runs[-1] + 1]
            by_run = np.zeros((*totals_view.shape[:2], runs.size))
            by_run[runs - runs[0], :, np.arange(runs.size)] = values[chunk]
            counts = self._draw_piece(draw_keys[chunk], copies[chunk])
            totals_view += (by_run.reshape(-1, runs.size) @ counts).reshape(
                totals_view.shape
            )
        return totals

    def _pieces(self, n_samples: int) -> Iterator[slice]:
        step = min(_DRAWS_PER_CHUNK // self.n_resamples + 1, 256)
        return (slice(start, start + step) for start in range(0, n_samples, step))

    def _draw_piece(self, draw_keys: np.ndarray, copies: np.ndarray) -> np.ndarray:
        uniforms = self._uniforms(draw_keys.view(np.uint64))
        indices = (
            uniforms
            + np.minimum(copies, _POISSON_TABLE_SIZE)[:, None] * _UNIFORM_VALUES
        )
        counts = self._count_tables().take(indices).astype(float)
        for mean in np.unique(copies[copies > _POISSON_TABLE_SIZE]):
            counts[copies == mean] = _poisson_quantiles(mean, uniforms[copies == mean])
        return counts

    def _count_tables(self) -> np.ndarray:
        """Return `_poisson_quantiles` tables for small means, built lazily to avoid pickling."""
        if self._tables is None:
            uniforms = np.arange(_UNIFORM_VALUES)
            tables = (
                _poisson_quantiles(mean + 1, uniforms)
                for mean in range(_POISSON_TABLE_SIZE)
            )
            self._tables = np.concatenate([0 * uniforms, *tables]).astype(np.uint8)
        return self._tables

    def _uniforms(self, keys: np.ndarray) -> np.ndarray:
        """Generate 16-bit uniforms, four per step of a SplitMix64 stream seeded with each key."""
        steps = np.arange(1, (self.n_resamples + 3) // 4 + 1, dtype=np.uint64)
        state = keys[:, None] + steps * _INCREMENT
        for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
            state ^= state >> np.uint64(shift)
            state *= multiplier
        state ^= state >> np.uint64(31)
        return state.view(np.uint16)[:, : self.n_resamples]


class IdentitySampler(BootstrapSampler):
    """Draws every row exactly once, for trees that are trained without resampling."""

    def _draw_piece(self, draw_keys: np.ndarray, copies: np.ndarray) -> np.ndarray:
        return np.outer(copies, np.ones(self.n_resamples))


def _poisson_quantiles(mean: int, uniforms: np.ndarray) -> np.ndarray:
    """Map 16-bit uniforms to Poisson counts by inverting the CDF."""
    half_width = 6 * math.isqrt(mean) + 12
    counts = np.arange(max(mean - half_width, 0), mean + half_width)
    log_probs = np.append(0, np.log(mean / counts[1:]).cumsum())
    cum_weights = np.exp(log_probs - log_probs.max()).cumsum()
    return counts[
        cum_weights.searchsorted((uniforms + 0.5) * (cum_weights[-1] / _UNIFORM_VALUES))
    ]
