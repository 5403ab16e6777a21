"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) of 32-bit ids, with escapes and blocks.

The top 4 bits of each 64-bit word are a selector that sets how many values are packed into the
other 60, starting at the least significant bits. The widest value sets the bit width for its whole
word, so an id of ``2 ** escape_bits - 1`` or more is replaced by the escape code 0 and stored in a
second stream of words. Any other id is stored as ``id + 1``.

Words never cross the boundary between blocks of ``IDS_PER_BLOCK`` ids. Given each block's offsets
in both streams, any range of blocks can be decoded independently. Packing is vectorised across blocks.
"""

from typing import NamedTuple

import numpy as np

from spendcast.llm.arrays import lengths_to_offsets, segment_sums

IDS_PER_BLOCK = 4096
ESCAPE_BITS = 15
# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
_PAYLOAD_BITS = 60


class EncodedStreams(NamedTuple):
    """The main and escape streams with their block offsets, all as little-endian uint64 arrays."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def _choose_selectors(values: np.ndarray, max_counts: np.ndarray) -> np.ndarray:
    """For a word starting at each position, choose the selector that packs the most values, up to ``max_counts``."""
    max_widths = np.frexp(values)[1].astype(np.uint8)
    selectors = np.full(len(values), len(SELECTOR_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        extra_slots = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:-extra_slots], max_widths[extra_slots:])
        fits = (max_widths <= SELECTOR_WIDTHS[selector]) & (
            max_counts[: len(max_widths)] >= int(SELECTOR_COUNTS[selector])
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def pack(values: np.ndarray, block_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack values into 64-bit words, and return the words and each block's word offset."""
    block_offsets = lengths_to_offsets(block_sizes)
    max_counts = np.minimum(
        np.repeat(block_offsets[1:], block_sizes) - np.arange(len(values)),
        SELECTOR_COUNTS[0],
    ).astype(np.uint8)
    selectors = _choose_selectors(values, max_counts)
    is_word_start = np.zeros(len(values), bool)
    cursors = block_offsets[:-1]
    block_ends = block_offsets[1:]
    while (is_active := cursors < block_ends).any():
        cursors = cursors[is_active]
        block_ends = block_ends[is_active]
        is_word_start[cursors] = True
        cursors = cursors + SELECTOR_COUNTS[selectors[cursors]]
    word_starts = np.flatnonzero(is_word_start)
    selectors = selectors[word_starts]
    words = np.empty(len(word_starts), "<u8")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        value_starts = word_starts[word_idx]
        packed = np.full(len(word_idx), selector << _PAYLOAD_BITS, np.uint64)
        for slot in range(SELECTOR_COUNTS[selector]):
            packed |= values[value_starts + slot].astype(np.uint64) << (
                slot * SELECTOR_WIDTHS[selector]
            )
        words[word_idx] = packed
    return words, np.searchsorted(word_starts, block_offsets).astype("<u8")


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack words into their values, decoding all words with the same selector together."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    word_starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.empty(word_starts[-1], "<u4")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        value_starts = word_starts[word_idx]
        packed = words[word_idx]
        width = SELECTOR_WIDTHS[selector]
        for slot in range(SELECTOR_COUNTS[selector]):
            values[value_starts + slot] = (packed >> (slot * width)) & (
                (1 << width) - 1
            )
    return values


def encode(ids: np.ndarray, escape_bits: int = ESCAPE_BITS) -> EncodedStreams:
    """Encode unsigned 32-bit ids."""
    block_sizes = np.diff(np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids)))
    is_escaped = ids >= (1 << escape_bits) - 1
    return EncodedStreams(
        *pack(np.where(is_escaped, 0, ids + 1), block_sizes),
        *pack(ids[is_escaped], segment_sums(is_escaped, block_sizes)),
    )


def decode(
    encoded: EncodedStreams, first_block: int = 0, stop_block: int = -1
) -> np.ndarray:
    """Decode the ids from ``first_block`` up to ``stop_block`` (exclusive), or from all blocks by default."""
    words, word_offsets, escapes, escape_offsets = encoded
    ids = unpack(words[word_offsets[first_block] : word_offsets[stop_block]])
    is_escaped = ids == 0
    ids -= 1
    ids[is_escaped] = unpack(
        escapes[escape_offsets[first_block] : escape_offsets[stop_block]]
    )
    return ids
