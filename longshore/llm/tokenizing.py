"""Tokenize full texts with a ``tokenizers`` file, caching the token ids of common words.

A byte-level BPE tokenizer never merges across pre-tokenizer boundaries. Texts are split into pieces
wherever adjacent bytes guarantee such a boundary, and only pieces missing from a fixed-size cache
are sent to the tokenizer. This gives the same ids as encoding the full text, many times faster.
"""

from __future__ import annotations

import json
import string
from itertools import chain, pairwise

import numpy as np
from tokenizers import Tokenizer

from longshore.llm.batches import ranges

# A cache row has four 64-bit words: three for a piece's bytes and length, and one for the pool
# offset and count of its token ids.
_KEY_BYTES = 23
_SLOT_BITS = 21
_POOL_IDS = 1 << 23
_MIXERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_PIECES_PER_LOOKUP = 1 << 17
_PIECES_PER_CALL = 256


class TextEncoder:
    """Encodes texts within a task. The cache uses up to 100 MB."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _build_token_boundary_table(json.loads(tokenizer_json))
        self._clear(_POOL_IDS)

    def _clear(self, pool_size: int) -> None:
        self._cache = np.zeros((1 << _SLOT_BITS, 4), np.uint64)
        self._pool = np.empty(pool_size, np.uint32)
        self._pooled = 0

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 texts and each text's end offset."""
        if self._cuts is None:
            ids, counts = self._ask_library(texts)
            return ids, np.cumsum(counts)
        data = b"".join(texts)
        text_ends = np.cumsum([len(text) for text in texts])
        bounds = self._boundaries(data, text_ends)
        ids, counts = [np.empty(0, np.uint32)], [[0]]
        for start in range(0, len(bounds) - 1, _PIECES_PER_LOOKUP):
            offsets = bounds[start : start + _PIECES_PER_LOOKUP + 1]
            pool_offsets, sizes = self._look_up(
                data[offsets[0] : offsets[-1]],
                offsets[:-1] - offsets[0],
                np.diff(offsets),
            )
            ids.append(self._pool[ranges(pool_offsets, sizes)])
            counts.append(sizes)
        ends = np.cumsum(np.concatenate(counts))
        return np.concatenate(ids), ends[np.searchsorted(bounds, text_ends)]

    def _ask_library(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for start in range(0, len(texts), _PIECES_PER_CALL):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _PIECES_PER_CALL]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, counts.sum()), counts

    def _boundaries(self, data: bytes, text_ends: np.ndarray) -> np.ndarray:
        codes = np.frombuffer(data, np.uint8)
        # Represent each two-byte UTF-8 character by its lead byte.
        prev_codes = codes.astype(np.uint16)
        lead_indices = np.flatnonzero(
            (codes[:-1] & 0xE0 == 0xC0) & (codes[1:] & 0xC0 == 0x80)
        )
        prev_codes[lead_indices + 1] = codes[lead_indices]
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = self._cuts[prev_codes[:-1] << 8 | codes[1:]]
        is_boundary[text_ends] = True
        return np.flatnonzero(is_boundary)

    def _look_up(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's pool offset and token count, encoding any cache misses."""
        # Each byte yields at most one token, or three if it is replaced as invalid UTF-8.
        if self._pooled + 3 * len(data) > len(self._pool):
            self._clear(max(_POOL_IDS, 3 * len(data)))
        keys = _build_cache_keys(data, starts, lengths)
        hashes = sum(
            (key ^ key >> 29) * multiplier for key, multiplier in zip(keys, _MIXERS)
        )
        slots = (hashes >> 64 - _SLOT_BITS).astype(np.intp)
        *cached_keys, entries = self._cache.take(slots, axis=0).T
        pool_offsets = (entries >> 8).astype(np.int64)
        counts = (entries & 255).astype(np.int64)
        misses = np.flatnonzero(
            np.logical_or.reduce([a != b for a, b in zip(keys, cached_keys)])
        )

        piece_to_index: dict[bytes, int] = {}
        spans = zip(
            starts[misses].tolist(), (starts[misses] + lengths[misses]).tolist()
        )
        piece_indices = [
            piece_to_index.setdefault(data[start:end], len(piece_to_index))
            for start, end in spans
        ]
        ids, new_counts = self._ask_library(list(piece_to_index))
        pool_offsets[misses] = (self._pooled + np.cumsum(new_counts) - new_counts)[
            piece_indices
        ]
        counts[misses] = new_counts[piece_indices]
        self._pool[self._pooled : self._pooled + len(ids)] = ids
        self._pooled += len(ids)

        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        entries = (pool_offsets[cacheable] << 8 | counts[cacheable]).astype(np.uint64)
        self._cache[slots[cacheable]] = np.column_stack(
            [*(key[cacheable] for key in keys), entries]
        )
        return pool_offsets, counts


def _build_cache_keys(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Pack each piece into a key of three 64-bit words. Oversized pieces' keys are never cached."""
    word_view = np.ndarray(len(data) + 16, "<u8", data + bytes(24), strides=(1,))
    keys = [
        word_view[starts + offset]
        & _LOW_BYTES.take(np.clip(lengths - offset, 0, min(8, _KEY_BYTES - offset)))
        for offset in (0, 8, 16)
    ]
    keys[2] |= np.minimum(lengths, _KEY_BYTES + 1).astype(np.uint64) << 56
    return keys


def _build_token_boundary_table(config: dict) -> np.ndarray | None:
    """Return a lookup table of byte pairs that guarantee a token boundary, or None if unknown."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or config["model"].get("dropout")
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        return None
    # Printable ASCII and the lead bytes of U+00C0 to U+07FF, none of which is whitespace.
    non_whitespace = [*range(0x21, 0x7F), *range(0xC3, 0xE0)]
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[np.ix_(non_whitespace, list(b" \t\r\n"))] = True
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in added_tokens:
        for prev_char, next_char in pairwise(token["content"]):
            is_boundary[prev_char.encode()[0], next_char.encode()[0]] = False
    return is_boundary.ravel()
