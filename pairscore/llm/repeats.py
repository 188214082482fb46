"""Finding the windows of a sequence that may occur elsewhere, from a few of its suffixes.

Every window of fixed length is filed under one of the short runs that it holds: the one
with the smallest hash. Equal windows hold the same runs, so they are filed alike, and
neighbouring windows mostly share their run. A window can therefore only occur twice if
its run does, and there are far fewer such runs than windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

#: Windows handled at a time, whatever the length of a text.
PIECE = 1 << 19
_PLACES = np.uint64((1 << 20) - 1)
_FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the factor and of its inverse, modulo 2^64."""
    bases = _FACTOR, pow(_FACTOR, -1, 1 << 64)
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)]) for base in bases)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: A random-looking token for each byte value.
BYTE_TOKENS = mixed(mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR)))


def run_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` tokens."""
    if len(tokens) < length:
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(12, len(tokens).bit_length()))
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * up[:len(tokens)], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * down[:len(tokens) - length + 1])


def filed_windows(tokens: np.ndarray, window: int, run: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``keys, first, end``: windows ``first`` to ``end - 1`` are filed under the run with hash ``key``."""
    for at in range(0, len(tokens) - window + 1, PIECE):
        hashes = run_hashes(tokens[at:at + PIECE + window - 1], run)
        # The low bits hold the place, so that a tie goes to the leftmost run in every copy of a window.
        least = (hashes & ~_PLACES) | np.arange(len(hashes), dtype=np.uint64)
        width, wanted = 1, window - run + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        places = (least & _PLACES).astype(np.int64)
        first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
        yield hashes[places[first]], at + first, at + np.r_[first[1:], len(places)]


def spans(flags: np.ndarray, window: int) -> list[tuple[int, int]]:
    """The stretches that the flagged windows cover, from the first window's start."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return [(int(a), int(b) - 1 + window) for a, b in zip(edges[::2], edges[1::2])]


def covered(length: int, starts, ends) -> np.ndarray:
    """Which of ``length`` places lie in a span."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, np.asarray(starts, np.int64), 1)
    np.add.at(change, np.asarray(ends, np.int64), -1)
    return np.cumsum(change[:-1]) > 0
