"""Exact matching of many short phrases in texts encoded as integer term ids."""

from collections.abc import Iterator, Mapping

import numpy as np

from spendcast.llm.arrays import lengths_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOTS_PER_PHRASE = 16


def _extend_hashes(hashes: np.ndarray, terms: np.ndarray) -> None:
    """Extend each n-gram hash by one term, in place."""
    hashes += terms
    hashes *= _HASH_MULTIPLIER


class _PhraseHashTable:
    """Hashes of equal-length phrases. A bitmap indexed by their high bits cheaply rejects most non-matches."""

    def __init__(self, phrases: list[np.ndarray]) -> None:
        hashes = np.ones(len(phrases), np.uint64)
        for terms in np.transpose(phrases).astype(np.uint64):
            _extend_hashes(hashes, terms)
        n_bits = (_SLOTS_PER_PHRASE * len(phrases)).bit_length()
        self._sorted = np.unique(hashes)
        self._shift = 64 - n_bits
        self._taken = np.zeros(1 << n_bits, bool)
        self._taken[hashes >> self._shift] = True

    def places_in(self, hashes: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self._taken[(hashes >> self._shift).view(np.int64)])
        nearest = self._sorted.take(
            np.searchsorted(self._sorted, hashes[candidates]), mode="clip"
        )
        return candidates[nearest == hashes[candidates]]


class PhraseMatcher[Name]:
    """Match named phrases in texts. Each phrase must be non-empty and have the same dtype as the texts' terms."""

    def __init__(self, phrases: Mapping[Name, np.ndarray]) -> None:
        self._names: dict[bytes, list[Name]] = {}
        phrases_by_size: dict[int, list[np.ndarray]] = {}
        for name, terms in phrases.items():
            self._names.setdefault(terms.tobytes(), []).append(name)
            phrases_by_size.setdefault(len(terms), []).append(terms)
        self._hashes = {
            size: _PhraseHashTable(group) for size, group in phrases_by_size.items()
        }

    def places(
        self, terms: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, Name, int]]:
        """Yield the text index, phrase name and word offset of every match, in position order for each phrase."""
        offsets = lengths_to_offsets(lengths)
        terms_u64 = terms.astype(np.uint64)
        hashes = np.ones(len(terms) + 1, np.uint64)
        for size in range(1, max(self._hashes, default=0) + 1):
            hashes = hashes[:-1]
            _extend_hashes(hashes, terms_u64[size - 1 :])
            if size not in self._hashes:
                continue
            starts = self._hashes[size].places_in(hashes)
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            within_text = starts + size <= offsets[text_indices + 1]
            for start, text_index in zip(
                starts[within_text].tolist(), text_indices[within_text].tolist()
            ):
                for name in self._names.get(terms[start : start + size].tobytes(), ()):
                    yield text_index, name, start - int(offsets[text_index])
