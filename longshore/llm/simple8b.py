"""Simple-8b codec (Anh and Moffat, 2010), which packs as many integers as fit in each 64-bit word.

The top 4 bits of a word select the layout of its 60-bit payload, with the first value in the lowest
bits. Values are encoded in word-aligned blocks of ``BLOCK_SIZE``, so a block can be decoded from
its offset alone.

Selector 0 encodes a run of zeros and needs no payload. A nonzero payload marks an escape word
instead, which holds no value of its own, only the top 4 bits of the next word's single value.
"""

from __future__ import annotations

import numpy as np

BLOCK_SIZE = 512

# Values per word and bits per value, indexed by selector.
VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_PAYLOAD_BITS = 60
_PAYLOAD_MASK = (1 << _PAYLOAD_BITS) - 1
_SINGLE_VALUE_SELECTOR = 15


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned integers, returning the packed words and the word count of each block."""
    selectors = _find_densest_selectors(values)
    starts = _find_word_starts(selectors)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector, indices in _group_by_selector(selectors):
        offsets = starts[indices]
        payload = np.zeros(len(indices), np.uint64)
        for slot in range(VALUES_PER_WORD[selector]):
            payload |= values[offsets + slot].astype(np.uint64) << int(
                slot * BIT_WIDTHS[selector]
            )
        words[indices] |= payload & _PAYLOAD_MASK
    overflow = values[starts].astype(np.uint64) >> _PAYLOAD_BITS
    escape_indices = np.flatnonzero(overflow)
    block_ids = np.concatenate([starts, starts[escape_indices]]) // BLOCK_SIZE
    return np.insert(words, escape_indices, overflow[escape_indices]), np.bincount(
        block_ids
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the packed words of any sequence of complete blocks."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    is_escape = (selectors == 0) & (words != 0)
    counts = np.where(is_escape, 0, VALUES_PER_WORD[selectors])
    starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), np.uint64)
    for selector, indices in _group_by_selector(selectors):
        offsets = starts[indices]
        packed = words[indices]
        width = int(BIT_WIDTHS[selector])
        for slot in range(VALUES_PER_WORD[selector]):
            values[offsets + slot] = (packed >> slot * width) & ((1 << width) - 1)
    values[starts[is_escape]] |= words[is_escape] << _PAYLOAD_BITS
    return values


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group word indices by selector, skipping selectors that have no payload."""
    used_selectors = np.flatnonzero(
        np.bincount(selectors, minlength=len(BIT_WIDTHS)) * BIT_WIDTHS
    )
    return [
        (selector, np.flatnonzero(selectors == selector)) for selector in used_selectors
    ]


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position, within its block."""
    selectors = np.full(len(values), _SINGLE_VALUE_SELECTOR, np.uint8)
    full_blocks, tail_size = divmod(len(values), BLOCK_SIZE)
    countdown = np.arange(BLOCK_SIZE, 0, -1, dtype=np.uint16)
    remaining = np.concatenate(
        [np.tile(countdown, full_blocks), countdown[BLOCK_SIZE - tail_size :]]
    )
    window_max, window_size = values.copy(), 1
    for count, width in zip(
        VALUES_PER_WORD[-2::-1].tolist(), BIT_WIDTHS[-2::-1].tolist()
    ):
        # Each count is at most twice the previous one, so two overlapping windows cover the next.
        step, window_size = count - window_size, count
        window_max[:-step] = np.maximum(window_max[:-step], window_max[step:])
        fits = (window_max < 1 << width) & (remaining >= count)
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the start index of each word under greedy packing, vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    cursors = np.arange(0, len(selectors), BLOCK_SIZE)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + VALUES_PER_WORD[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_SIZE != 0) & (cursors < len(selectors))]
    return np.flatnonzero(is_start)
