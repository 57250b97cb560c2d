"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), and LSH banding.

The probability that two weighted sets produce the same sample equals their weighted Jaccard similarity.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from runledger.llm.arrays import run_offsets, splitmix64

# Approximate number of elements per batch, small enough to stay in the CPU cache across all samples.
_BATCH_ELEMENTS = 8192
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return `n_samples` hashes for each set delimited by `offsets` in the 64-bit `elements`. Sets must be non-empty."""
    signatures = np.empty((len(offsets) - 1, n_samples), np.uint64)
    for start, end in pairwise(run_offsets(offsets[:-1] // _BATCH_ELEMENTS)):
        batch_slice = slice(offsets[start], offsets[end])
        set_starts = offsets[start:end] - offsets[start]
        seeds = splitmix64(elements[batch_slice])
        log_weights = np.log(weights[batch_slice], dtype=np.float32)
        # Pack the element index into the low 32 bits and its score into the high 32, so the min also gives the argmin.
        entries = np.arange(len(seeds), dtype="<u8")
        scores = entries.view("<f4")[1::2]
        for sample_index in range(n_samples):
            r, c, beta = _draw_random_variates(seeds, sample_index)
            steps = np.floor(log_weights / r + beta)
            scores[:] = c * np.exp(r * (beta - steps - 1))
            min_indices = np.minimum.reduceat(entries, set_starts).astype(np.uint32)
            signatures[start:end, sample_index] = seeds[min_indices] + steps[
                min_indices
            ].astype(np.int64).view(np.uint64)
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed LSH key per set and band. Sets share a key if all their samples in that band match."""
    keys = np.arange(n_bands, dtype=np.uint64) * np.uint64(_GOLDEN_GAMMA)
    for row in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = splitmix64(keys + row)
    return keys.view(np.int64)


def _draw_random_variates(
    seeds: np.ndarray, sample_index: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw two Gamma(2, 1) variates and a uniform one per element, determined only by its seed and `sample_index`."""
    bits = splitmix64(seeds + np.uint64((sample_index + 1) * _GOLDEN_GAMMA % (1 << 64)))
    uniform23 = (
        (bits.view(np.uint32) >> 9).view(np.int32).astype(np.float32) + 0.5
    ) * np.float32(2**-23)
    uniform16 = (
        splitmix64(bits).view(np.uint16).astype(np.float32) + 0.5
    ) * np.float32(2**-16)
    return (
        -np.log(uniform16[0::4] * uniform16[1::4]),
        -np.log(uniform23[0::2] * uniform23[1::2]),
        uniform16[2::4].copy(),
    )
