"""Hashes of all byte strings of one length in a text, and the positions that stand for its windows."""

from __future__ import annotations

import numpy as np

_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def window_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each string of `length` bytes, by its first byte; equal strings have equal hashes."""
    out = np.zeros(max(0, len(text) - length + 1), np.uint64)
    step = _BLOCK - length
    for at in range(0, len(out), step):
        x = _BYTES[text[at:at + _BLOCK - 1]]
        total = np.zeros(len(x) + 1, np.uint64)
        np.cumsum(x * _UP[:len(x)], out=total[1:])
        h = (total[length:] - total[:-length]) * _DOWN[:len(total) - length]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        out[at:at + step] = (h ^ (h >> np.uint64(29)))[:step]
    return out


def _least_of_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each window of `width` values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchored_stretches(text: np.ndarray, phrase: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends): the text cut by the anchors of its windows.

    A window of `window` bytes is anchored at the phrase in it with the least hash, the first of equals. Windows in a
    row that share an anchor form a stretch, which overlaps the next; every window lies in exactly one stretch. The
    anchor depends on a window's bytes alone, so equal windows, wherever they are, have anchors of equal hash.
    """
    h = window_hashes(text, phrase)
    width, place = window - phrase + 1, np.uint64(2 * _BLOCK - 1)
    hashes, starts, ends = [], [], []
    for lo in range(0, len(h) - width + 1, _BLOCK):
        part = h[lo:lo + _BLOCK + width - 1]
        owner = _least_of_windows(part & ~place | np.arange(len(part), dtype=np.uint64), width) & place
        edge = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        hashes.append(part[owner[edge].astype(np.int64)] & ~place)
        starts.append(lo + edge)
        ends.append(lo + np.r_[edge[1:], len(owner)] - 1 + window)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)
