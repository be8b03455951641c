"""Split text into overlapping segments so that identical windows always get the same anchor.

A window's anchor is the minimum hash of its `reach` substrings of length `window - reach + 1`, so
it depends only on the window's bytes (winnowing: Schleimer, Wilkerson and Aiken, 2003). A segment
is a run of consecutive windows with the same anchor, about `reach` / 2 windows on average.
"""

from __future__ import annotations

import numpy as np

# Long texts are processed in chunks of this many windows, which also caps the segment length.
_CHUNK_SIZE = 1 << 15
_OFFSETS = np.arange(2 * _CHUNK_SIZE, dtype=np.uint64)
_OFFSET_MASK = np.uint64(2 * _CHUNK_SIZE - 1)
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

MAX_REACH = _CHUNK_SIZE


def segments(text: bytes, window: int, reach: int) -> np.ndarray:
    """Return rows of (anchor, start, end, recurs) that cover each window of `text` exactly once.

    `recurs` is 1 if the anchor occurs at multiple offsets in the segment; only then can the
    segment contain duplicate windows.
    """
    data = np.frombuffer(text, np.uint8)
    chunk_results = [np.empty((0, 4), np.int64)]
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        hashes = _substring_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window - 1],
            window - reach + 1,
        )
        minima = _sliding_minimum(
            hashes & ~_OFFSET_MASK | _OFFSETS[: len(hashes)], reach
        )
        run_starts = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
        anchors = hashes[minima[run_starts] & _OFFSET_MASK].view(np.int64)
        anchor_changes = np.flatnonzero(
            np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        )
        bounds = np.append(run_starts, len(minima))[anchor_changes] + chunk_start
        recurs = anchor_changes[1:] - anchor_changes[:-1] > 1
        columns = [
            anchors[anchor_changes[:-1]],
            bounds[:-1],
            bounds[1:] + window - 1,
            recurs,
        ]
        chunk_results.append(np.array(columns, np.int64).T)
    return np.concatenate(chunk_results)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = data * _HASH_MULTIPLIER
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        mixed = hashes[:-step] >> np.uint64(29)
        mixed ^= hashes[:-step]
        mixed *= _HASH_MULTIPLIER
        mixed += hashes[step:]
        hashes = mixed
        current_length = current_length + step
    return hashes


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        values = np.minimum(values[:-step], values[step:])
        current_length = current_length + step
    return values
