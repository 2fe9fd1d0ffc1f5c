"""Suffix array of a sequence of numbers, by sorting ever longer prefixes.

Suffixes are first grouped by as many of their numbers as fit into one integer. Equal ones are
then told apart by the groups of the suffixes that start where the compared part ends, which
doubles that part each time. Only suffixes that still share a group are sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_array(numbers: np.ndarray) -> list[int]:
    """Starts of all suffixes in ascending order. The last number must be smaller than all others."""
    n = len(numbers)
    different, rank = np.unique(numbers, return_inverse=True)
    bits = max(1, (len(different) - 1).bit_length())
    size = min(n, 63 // bits)
    padded, key = np.append(rank, np.zeros(size, np.int64)), np.zeros(n, np.int64)
    for i in range(size):
        key = key << bits | padded[i:i + n]

    array, group = np.empty(n, np.int64), np.empty(n, np.int64)
    places, suffixes = np.arange(n), np.arange(n)
    while True:
        order = np.argsort(key)
        suffixes, key = suffixes[order], key[order]
        array[places] = suffixes
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        counts = np.diff(np.append(first, len(key)))
        group[suffixes] = np.repeat(places[first], counts)  # a group is named by its first place
        shared = np.repeat(counts > 1, counts)
        places, suffixes = places[shared], suffixes[shared]
        if not len(places):
            return array.tolist()
        key = group[suffixes] * n + group[suffixes + size]
        size *= 2
