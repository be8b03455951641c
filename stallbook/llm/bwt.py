"""Find repeated substrings in a bounded set of byte strings by merging Burrows-Wheeler transforms.

Suffixes are only sorted within small shards. The global suffix order and the longest common prefix
(LCP) array are computed by iteratively refining the interleaving of the per-shard BWTs (Holt and
McMillan, 2014; Egidi and Manzini, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# End-of-string symbol. Byte values are shifted above it, and zero is reserved for trailing padding.
_TERMINATOR = 1
_SYMBOL_BITS, _SYMBOLS_PER_KEY = 9, 7


def find_repeated_intervals(
    strings: Sequence[bytes], min_bytes: int, num_shards: int = 8
) -> np.ndarray:
    """Return (string, start, end) rows covering every repeated substring of `min_bytes` bytes."""
    # Adjacent strings tend to be similar, so round-robin sharding leaves fewer ties to resolve.
    shards = [
        range(shard_id, len(strings), num_shards)
        for shard_id in range(min(num_shards, len(strings)))
    ]
    texts = [
        encode_symbols([strings[string_id] for string_id in shard]) for shard in shards
    ]
    suffix_arrays = [build_suffix_array(text) for text in texts]
    order, lcp = merge(
        [text[starts - 1] for text, starts in zip(texts, suffix_arrays)], min_bytes
    )

    is_repeated = (lcp[:-1] == min_bytes) | (lcp[1:] == min_bytes)
    repeat_mask = np.zeros(len(order), np.int8)
    repeat_mask[_to_global_indexes(suffix_arrays)[order[is_repeated]]] = 1
    run_starts, run_ends = (
        np.flatnonzero(np.diff(repeat_mask, prepend=0)).reshape(-1, 2).T
    )

    string_ids = np.concatenate(shards)
    offsets = np.cumsum([0, *(len(strings[string_id]) + 1 for string_id in string_ids)])
    string_idx = np.searchsorted(offsets, run_starts, "right") - 1
    start = run_starts - offsets[string_idx]
    end = run_ends - 1 + min_bytes - offsets[string_idx]
    return np.column_stack([string_ids[string_idx], start, end])


def encode_symbols(strings: Sequence[bytes]) -> np.ndarray:
    """Concatenate the strings, ending each with a terminator distinct from every byte."""
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + (
        _TERMINATOR + 1
    )
    text[np.cumsum([len(string) + 1 for string in strings]) - 1] = _TERMINATOR
    return text


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of one shard by prefix doubling, re-sorting only tied suffixes."""
    size = len(text)
    padded = np.pad(text, (0, _SYMBOLS_PER_KEY))
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]

    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    starts, prefix_len = order, _SYMBOLS_PER_KEY
    while len(tied):
        by_key = np.argsort(keys)
        order[tied] = starts = starts[by_key]
        keys = keys[by_key]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[starts] = np.maximum.accumulate((tied + 1) * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = rank[starts] * (size + 1) + rank[np.minimum(starts + prefix_len, size)]
        prefix_len *= 2
    return order


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge several BWTs, ordering their rows by the first `depth` symbols of each suffix.

    Returns the global row indexes in merged order and the LCP array: the number of leading symbols
    each row shares with the previous one, capped at `depth`, followed by a zero sentinel.

    Rows with the same first h symbols form a block. Applying each row's LF mapping in merged order
    sorts the rows by h + 1 symbols. A block can only split if the block it is mapped from split in
    the previous pass, so each pass visits only those blocks.
    """
    bwt = np.concatenate(transforms)
    lf_map = _to_global_indexes([_lf_mapping(transform) for transform in transforms])

    by_symbol = np.argsort(bwt, kind="stable")
    order = lf_map[by_symbol]
    first_column = bwt[by_symbol]
    row_positions = np.empty(len(order), np.int32)
    row_positions[order] = changed = np.arange(len(order))
    lcp = np.zeros(len(order) + 1, np.min_scalar_type(depth))
    lcp[1:-1][
        (first_column[1:] == first_column[:-1]) & (first_column[1:] != _TERMINATOR)
    ] = depth

    for prefix_len in range(1, depth):
        rows = order[changed]
        symbols = bwt[rows]
        by_symbol = np.argsort(symbols, kind="stable")[
            np.count_nonzero(symbols == _TERMINATOR) :
        ]
        if not len(by_symbol):
            break
        source_blocks = np.cumsum(lcp[changed] < prefix_len, dtype=np.int32)[by_symbol]
        rows = lf_map[rows][by_symbol]
        positions = np.sort(row_positions[rows]).astype(np.intp)
        order[positions], row_positions[rows] = rows, positions

        is_block_start = lcp[positions] < prefix_len
        splits = (
            np.flatnonzero(
                (source_blocks[1:] != source_blocks[:-1]) & ~is_block_start[1:]
            )
            + 1
        )
        lcp[positions[splits]] = prefix_len
        block_ids = np.cumsum(is_block_start)
        has_split = np.zeros(block_ids[-1] + 1, bool)
        has_split[block_ids[splits]] = True
        changed = positions[has_split[block_ids]]
    return order, lcp


def _lf_mapping(transform: np.ndarray) -> np.ndarray:
    """Map each row to the row of the suffix that starts one symbol earlier."""
    rows = np.empty(len(transform), np.intp)
    rows[np.argsort(transform, kind="stable")] = np.arange(len(transform))
    return rows


def _to_global_indexes(shard_indexes: Sequence[np.ndarray]) -> np.ndarray:
    """Convert shard-local indexes to indexes into the concatenated shards."""
    offsets = np.cumsum([0, *map(len, shard_indexes)])
    return np.concatenate(
        [indexes + offset for indexes, offset in zip(shard_indexes, offsets)]
    )
