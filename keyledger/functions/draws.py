"""Seeded draws for whole arrays of numbers at once, inside a task.

They equal :func:`keyledger.functions.hashing.seeded_draw`. Each step of MD5 runs over
all numbers together, which takes a fraction of the time of one digest after the other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

# MD5 as in RFC 1321: each step's rotation, constant and message word, and the first state.
_ROTATIONS = [r for four in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for r in four * 4]
_CONSTANTS = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]
_WORDS = [(a * i + b) % 16 for a, b, first in ((1, 0, 0), (5, 1, 16), (3, 5, 32), (7, 0, 48)) for i in range(first, first + 16)]
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_POWERS_OF_TEN = 10 ** np.arange(1, 19, dtype=np.int64)


def _first_60_bits(message: list[np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The first fifteen hex digits of each message's MD5; ``message`` has an array for each byte."""
    size = len(message)
    byte = lambda value: np.array(value, dtype=np.uint32)
    padded = [*message, byte(0x80), *[byte(0)] * (-(size + 9) % 64), *map(byte, (8 * size).to_bytes(8, "little"))]
    words = [b0 | b1 << 8 | b2 << 16 | b3 << 24 for b0, b1, b2, b3 in zip(*(padded[i::4] for i in range(4)))]
    state = [np.full(shape, s, dtype=np.uint32) for s in _START]
    mixed, turned = np.empty(shape, np.uint32), np.empty(shape, np.uint32)
    for block in range(0, len(words), 16):
        a, b, c, d = (s.copy() for s in state)
        for i in range(64):
            if i < 16:
                np.bitwise_xor(c, d, out=mixed)
                mixed &= b
                mixed ^= d
            elif i < 32:
                np.bitwise_xor(b, c, out=mixed)
                mixed &= d
                mixed ^= c
            elif i < 48:
                np.bitwise_xor(b, c, out=mixed)
                mixed ^= d
            else:
                np.invert(d, out=mixed)
                mixed |= b
                mixed ^= c
            a += mixed
            a += words[block + _WORDS[i]] + np.array([_CONSTANTS[i]], dtype=np.uint32)
            np.left_shift(a, np.uint32(_ROTATIONS[i]), out=turned)
            a >>= np.uint32(32 - _ROTATIONS[i])
            a |= turned
            a += b
            a, b, c, d = d, a, b, c
        for s, more in zip(state, (a, b, c, d)):
            s += more
    high, low = (s.byteswap().astype(np.int64) for s in state[:2])
    return high << 28 | low >> 4


def seeded_draws(seed: int | str, names: Sequence[str], modulus: int, ids: np.ndarray) -> np.ndarray:
    """One row for each of ``names``: the values in ``[0, modulus)`` drawn for ``ids``, which are not negative."""
    drawn = np.empty((len(names), len(ids)), dtype=np.int64)
    prefixes = [f"{seed}:{name}:".encode() for name in names]
    widths = np.searchsorted(_POWERS_OF_TEN, ids, side="right") + 1
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        left, digits = ids[at], []
        for _ in range(width):
            left, digit = np.divmod(left, 10)
            digits.insert(0, (digit + ord("0")).astype(np.uint32))
        for size in {len(p) for p in prefixes}:
            alike = [i for i, p in enumerate(prefixes) if len(p) == size]
            starts = np.array([list(prefixes[i]) for i in alike], dtype=np.uint32)
            message = [starts[:, [k]] for k in range(size)] + digits
            drawn[np.ix_(alike, at)] = _first_60_bits(message, (len(alike), len(at))) % int(modulus)
    return drawn
