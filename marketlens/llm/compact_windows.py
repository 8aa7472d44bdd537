"""Compact windows (Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale", 2023).

In the Cartesian tree of a text's token hashes, the root is the minimum hash and its subtrees are built
from the tokens to its left and right. Every subsequence that lies within a node's range and contains
its centre has that centre as its min-hash, so one node represents all of them. For a text of n tokens,
only about 2n / w nodes have a range of at least w, and they form the top of the tree.
"""

from __future__ import annotations

import numpy as np

from marketlens.llm.arrays import RaggedArray, sizes_to_bounds, enumerate_rows

LOW_32_BITS_MASK = 2**32 - 1

# An odd multiplier for hashing positions, and its inverse modulo 2**32.
HASH_MULTIPLIER = 0x9E3779B1
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 2**32)


def find_cartesian_tree_nodes(hashes: RaggedArray, min_width: int) -> np.ndarray:
    """Return each text's tree nodes that are at least `min_width` wide, as rows of text index, low, centre and high.

    Positions are relative to the text, and `high` is exclusive. All trees are built together, level by level.
    Ties are broken by hashed position, so a run of identical tokens does not produce a deep tree.
    """
    _, position = enumerate_rows(hashes.sizes)
    position_hashes = (
        position.astype(np.uint64) * np.uint64(HASH_MULTIPLIER) & LOW_32_BITS_MASK
    )
    ranks = np.append(hashes.values >> 32 << 32 | position_hashes, np.uint64(0))
    text_idx = np.flatnonzero(hashes.sizes >= min_width)
    low = np.zeros_like(text_idx)
    high = hashes.sizes[text_idx]
    levels = [np.empty((4, 0), np.int64)]
    while len(text_idx):
        min_ranks = np.minimum.reduceat(
            ranks, (hashes.bounds[text_idx, None] + np.c_[low, high]).ravel()
        )[::2]
        centre = (
            min_ranks * np.uint64(HASH_MULTIPLIER_INVERSE) & LOW_32_BITS_MASK
        ).astype(np.int64)
        levels.append(np.stack([text_idx, low, centre, high]))
        low = np.c_[low, centre + 1].ravel()
        high = np.c_[centre, high].ravel()
        is_wide = high - low >= min_width
        text_idx = np.repeat(text_idx, 2)[is_wide]
        low = low[is_wide]
        high = high[is_wide]
    return np.concatenate(levels, axis=1)


def find_similar_spans(
    left: RaggedArray, right: RaggedArray, width: int, threshold_pct: int
) -> np.ndarray:
    """Find sliding windows in pairs of equal-length rows whose Jaccard similarity is at least `threshold_pct` percent.

    Returns rows of pair index, first and last position for each run of matching windows, trimmed to shared tokens.
    """
    pair, position = enumerate_rows(left.sizes)
    values, order = _stable_sort(
        (np.c_[left.values, right.values] + pair.view(np.uint64)[:, None]).ravel()
    )
    indices = order >> 1
    is_right = (order & 1).astype(bool)
    left_idx = np.flatnonzero(~is_right)
    right_idx = np.flatnonzero(is_right)
    duplicates = _count_duplicates_per_window(values, indices, len(pair), width)
    overlap = duplicates - sum(
        _count_duplicates_per_window(values[side], indices[side], len(pair), width)
        for side in (left_idx, right_idx)
    )
    is_similar = (100 * overlap >= threshold_pct * (2 * width - duplicates)) & (
        position + width <= left.sizes[pair]
    )
    run_bounds = np.flatnonzero(np.diff(is_similar, prepend=False, append=False))

    token_ids = sizes_to_bounds(values[1:] != values[:-1])
    occurs_in_right = np.zeros(len(values), bool)
    is_shared = np.zeros(len(pair), bool)
    occurs_in_right[token_ids[right_idx]] = True
    is_shared[indices[left_idx]] = occurs_in_right[token_ids[left_idx]]
    shared_idx = np.flatnonzero(is_shared)
    first = shared_idx[np.searchsorted(shared_idx, run_bounds[::2])]
    last = shared_idx[np.searchsorted(shared_idx, run_bounds[1::2] + width - 1) - 1]
    return np.stack([pair[first], position[first], position[last]])


def min_window_cardinality(tokens: RaggedArray, width: int) -> np.ndarray:
    """For each token, return the minimum distinct token count over the windows in its row that contain it."""
    row, position = enumerate_rows(tokens.sizes)
    cardinalities = np.where(
        position + width <= tokens.sizes[row],
        _count_distinct_per_window(tokens.values, width),
        width,
    )
    rolling_min = np.r_[np.full(width - 1, width), cardinalities]
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered_width = covered_width + step
    return rolling_min


def find_uncovered_tokens(
    tokens: RaggedArray, span_ids: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices of tokens in windows that no single span covers. `select_lookup_keys` needs their counts."""
    starts = _uncovered_window_starts(tokens, span_ids, width)
    deltas = np.zeros(len(span_ids) + 1, np.int64)
    deltas[starts] += 1
    deltas[starts + width] -= 1
    return np.flatnonzero(np.cumsum(deltas))


def select_lookup_keys(
    tokens: RaggedArray,
    candidate_counts: np.ndarray,
    min_cardinality: np.ndarray,
    span_ids: np.ndarray,
    width: int,
    threshold_pct: int,
) -> np.ndarray:
    """Select lookup tokens such that any match that reaches `threshold_pct` and adds to the known spans contains one.

    Per token, `candidate_counts` is the number of locations to compare against, `min_cardinality` is the minimum
    distinct token count of a window at those locations, and `span_ids` identifies its known span, or is 0 for none.
    A match can miss only a limited number of tokens, so it must contain one of the rarest (prefix filtering).
    Unless it joins two spans, it must also contain a token outside them. Each window uses whichever token set
    has fewer candidates. Returns rows of token index, first and last window start, and the maximum distinct
    token count of a match found through that token.
    """
    starts = _uncovered_window_starts(tokens, span_ids, width)
    cardinalities = _count_distinct_per_window(tokens.values, width)
    cumulative_hits = sizes_to_bounds(candidate_counts > 0)
    starts = starts[
        100 * (cumulative_hits[starts + width] - cumulative_hits[starts])
        >= threshold_pct * cardinalities[starts]
    ]

    _, by_value = _stable_sort(tokens.values)
    by_frequency = by_value[np.argsort(candidate_counts[by_value], kind="stable")]
    rank = np.empty(len(span_ids), np.int32)
    rank[by_frequency] = np.arange(len(span_ids))
    token_idx = by_frequency[np.sort(rank[starts[:, None] + np.arange(width)])]
    cardinality = cardinalities[starts, None]
    values = tokens.values[token_idx]
    costs = candidate_counts[token_idx]
    spans = span_ids[token_idx]
    max_overlap = cardinality - np.cumsum(
        np.diff(values, prepend=values[:, :1]) != 0, axis=1
    )
    in_prefix = 100 * max_overlap >= threshold_pct * (
        cardinality + np.maximum(min_cardinality[token_idx] - max_overlap, 0)
    )
    joins_spans = ((spans > 0) & (spans < spans.max(axis=1, keepdims=True))).any(axis=1)
    use_prefix = joins_spans | (
        costs.sum(axis=1, where=in_prefix) <= costs.sum(axis=1, where=spans == 0)
    )
    window, column = np.nonzero(
        np.where(use_prefix[:, None], in_prefix, spans == 0) & (costs > 0)
    )

    keys, first = np.unique(token_idx[window, column], return_index=True)
    _, last = np.unique(token_idx[window, column][::-1], return_index=True)
    max_overlap = np.where(
        use_prefix[:, None],
        max_overlap,
        max_overlap.max(axis=1, where=costs > 0, initial=0, keepdims=True),
    )
    max_cardinality = np.zeros(len(span_ids), np.int64)
    np.maximum.at(
        max_cardinality,
        token_idx[window, column],
        ((100 + threshold_pct) * max_overlap // threshold_pct - cardinality)[
            window, column
        ],
    )
    return np.stack(
        [keys, starts[window[first]], starts[window[::-1][last]], max_cardinality[keys]]
    )


def _uncovered_window_starts(
    tokens: RaggedArray, span_ids: np.ndarray, width: int
) -> np.ndarray:
    row, position = enumerate_rows(tokens.sizes)
    starts = np.flatnonzero(position + width <= tokens.sizes[row])
    return starts[
        (span_ids[starts] == 0) | (span_ids[starts] != span_ids[starts + width - 1])
    ]


def _count_distinct_per_window(hashes: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct hashes in the window starting at each index. Only valid for windows of the full `width`."""
    return width - _count_duplicates_per_window(
        *_stable_sort(hashes), len(hashes), width
    )


def _count_duplicates_per_window(
    values: np.ndarray, positions: np.ndarray, n_positions: int, width: int
) -> np.ndarray:
    """For the window starting at each position, count the values that duplicate an earlier value in that window.

    The inputs must be sorted by value, then by position. An occurrence counts as a duplicate
    in every window that also contains the previous occurrence.
    """
    prev_idx = np.flatnonzero(
        (values[1:] == values[:-1]) & (np.diff(positions) < width)
    )
    start_counts = np.bincount(
        np.maximum(positions[prev_idx + 1] - width + 1, 0), minlength=n_positions + 1
    )
    return np.cumsum(
        start_counts - np.bincount(positions[prev_idx] + 1, minlength=n_positions + 1)
    )[:-1]


def _stable_sort(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order and their original indices, preserving the order of ties.

    An unstable sort with the index packed into the low bits is several times faster than a stable sort. It only
    misorders hashes whose remaining bits are equal, so the stable sort that follows takes about one pass.
    """
    bits = len(hashes).bit_length()
    order = (
        np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
        & 2**bits - 1
    ).view(np.int64)
    order = order[np.argsort(hashes[order], kind="stable")]
    return hashes[order], order
