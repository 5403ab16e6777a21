"""Seeded row and feature sampling for boosted trees.

The samples match MLlib's, so a given seed produces the same model with either implementation.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import rand

_INT, _LONG = (1 << 32) - 1, (1 << 64) - 1


def _to_int32(value: int) -> int:
    return ((value & _INT) ^ 1 << 31) - (1 << 31)


def _murmur3(value: int, state: int) -> int:
    data = (value & _LONG).to_bytes(8)
    for word in (data[:4], data[4:]):
        mixed = int.from_bytes(word, "little") * 0xCC9E2D51 & _INT
        state ^= (mixed << 15 | mixed >> 17) * 0x1B873593 & _INT
        state = ((state << 13 | state >> 19) * 5 + 0xE6546B64) & _INT
    state ^= len(data)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * multiplier & _INT
    return state


def _xorshift(seed: int) -> Iterator[int]:
    low = _murmur3(seed, 0x3C074A61)
    state = _murmur3(seed, low) << 32 | low
    while True:
        state ^= state << 21 & _LONG
        state ^= state >> 35
        state ^= state << 4 & _LONG
        yield state


def _iter_uniforms(seed: int) -> Iterator[float]:
    states = _xorshift(seed)
    return (
        (high % 2**26 * 2**27 + low % 2**27) / 2**53
        for high, low in zip(states, states)
    )


def _iter_java_random_longs(seed: int) -> Iterator[int]:
    """Yield the same sequence as ``java.util.Random(seed).nextLong()``."""
    state = seed ^ 0x5DEECE66D
    while True:
        high = (state * 0x5DEECE66D + 11) % 2**48
        state = (high * 0x5DEECE66D + 11) % 2**48
        yield (_to_int32(high >> 16) << 32) + _to_int32(state >> 16)


def is_sampled(seed: int, fraction: float) -> Column:
    """Return a boolean column that is true for rows in the training subsample of the tree with this seed."""
    return rand(seed + 1) < fraction


def sample_positions(
    seed: int, fraction: float, partition_sizes: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield the partition and position of each row in a sparse random sample, using gap sampling."""
    for (partition, size), partition_seed in zip(
        enumerate(partition_sizes),
        _iter_java_random_longs(_to_int32(next(_xorshift(seed)))),
    ):
        position = -1
        for uniform in _iter_uniforms(partition_seed):
            position += 1 + int(math.log(max(uniform, 5e-11)) / math.log1p(-fraction))
            if position >= size:
                break
            yield partition, position


def sample_feature_subsets(
    seed: int, fraction: float, n_features: int
) -> Iterator[list[int]]:
    """Yield a reservoir sample of candidate split features for each successive node."""
    subset_size = math.ceil(fraction * n_features)
    for node_seed in _iter_java_random_longs(seed):
        subset = list(range(subset_size))
        for feature, uniform in zip(
            range(subset_size, n_features), _iter_uniforms(node_seed)
        ):
            if (slot := int(uniform * (feature + 1))) < subset_size:
                subset[slot] = feature
        yield subset
