"""Arithmetic on many one-bit rows at once: sums by carry-save addition, and selection by the sums' binary digits."""

from __future__ import annotations

import numpy as np


def add_up(levels: dict[int, list[np.ndarray]], width: int, dtype: type) -> list[np.ndarray]:
    """Count, for every bit position, the bitmaps in which it is set.

    ``levels[w]`` lists arrays of bitmaps (one to a row, ``width`` words of ``dtype`` each) that count 2**w.
    Bitmap w of the result holds digit w of all the counts. Three bitmaps at a time become a sum and a carry.
    """
    levels, digits = {w: list(v) for w, v in levels.items()}, []
    while levels:
        w = len(digits)
        rows = np.concatenate([np.zeros((0, width), dtype), *levels.pop(w, [])])
        while len(rows) > 1:
            n = max(len(rows) // 3, 1)
            a, b = rows[:n], rows[n:2 * n]
            c = rows[2 * n:3 * n] if len(rows) > 2 else np.zeros_like(a)
            half = a ^ b
            levels.setdefault(w + 1, []).append((a & b) | (half & c))
            rows = np.concatenate([half ^ c, rows[3 * n:]])
        digits.append(rows[0] if len(rows) else np.zeros(width, dtype))
    return digits


def kth_largest(digits: list[np.ndarray], among: np.ndarray, k: int) -> int:
    """The k-th largest count among the positions set in ``among``, found from the top digit down; 0 if there are fewer."""
    value = 0
    for w in reversed(range(len(digits))):
        ones = among & digits[w]
        n = int(np.bitwise_count(ones).sum())
        if n >= k:
            among, value = ones, value | 1 << w
        else:
            among, k = among & ~digits[w], k - n
    return value


def at_least(digits: list[np.ndarray], among: np.ndarray, value: int) -> np.ndarray:
    """The positions of ``among`` whose count is ``value`` or more."""
    if value >> len(digits) > 0:
        return np.zeros_like(among)
    above = np.zeros_like(among)
    for w in reversed(range(len(digits))):
        if value >> w & 1:
            among = among & digits[w]
        else:
            above |= among & digits[w]
            among = among & ~digits[w]
    return above | among
