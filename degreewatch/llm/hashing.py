"""Vectorized 64-bit hashing of words and sliding windows."""

import numpy as np
from xxhash import xxh3_64_intdigest

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_MAX_VECTORIZED_LENGTH = 64


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def slice_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each slice ``values[start:end]``, reading eight bytes at a time."""
    data = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    starts, lengths = starts * values.itemsize, (ends - starts) * values.itemsize
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first_chunk = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix(first_chunk + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_LENGTH, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxh3_64_intdigest(data[starts[index] :][: lengths[index]])
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values, indexed by start position."""
    hashes = values.astype(np.uint64, copy=False)
    steps = _doubling_steps(width)
    multipliers = mix(np.arange(1, len(steps) + 1, dtype=np.uint64)) | 1
    for step, multiplier in zip(steps, multipliers):
        combined = hashes[:-step] * multiplier
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes = combined
    return mix(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, indexed by start position."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from 1 to ``width`` by merging shifted copies of it."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]
