"""Ascending numbers in little more than two bits each, beside their low digits, with access to any of them.

Each number is split: its low bits lie side by side, and its high part plus its rank
is the place of a one in a string of bits.  The ones' places come back by select: from
the nearest sampled one, whole bytes are passed by their number of ones.
"""

from __future__ import annotations

import struct

import numpy as np

HEAD = struct.Struct("<QQQQ")
#: The place of every so many-th one is kept in 32 bits.
SAMPLE = 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
ONES = _BITS.sum(axis=1, dtype=np.int64)
#: By byte, the places of its ones, in order.
PLACES = np.argsort(1 - _BITS, axis=1, kind="stable")


def encode(values: np.ndarray) -> bytes:
    """Encode ascending numbers from 0 to below 2**63; equal neighbours are allowed."""
    values = np.asarray(values, np.int64)
    n = len(values)
    low = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
    places = (values >> low) + np.arange(n)
    ones = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
    ones[places] = 1
    high = np.packbits(ones, bitorder="little").tobytes()
    lows = np.packbits((values[:, None] >> np.arange(low) & 1).astype(np.uint8).ravel(), bitorder="little").tobytes()
    samples = places[::SAMPLE].astype("<u4").tobytes()
    return HEAD.pack(n, low, len(high), len(lows)) + samples + high + lows


class Ascending:
    """Reads what ``encode`` wrote, at ``start`` in ``data``; ``end`` is where it ends."""

    def __init__(self, data: bytes | memoryview, start: int = 0):
        self.n, self.low, high, lows = HEAD.unpack_from(data, start)
        at = start + HEAD.size
        count = -(-self.n // SAMPLE)
        self.samples = np.frombuffer(data, "<u4", count, at)
        self.high = np.frombuffer(data, np.uint8, high, at + 4 * count)
        self.lows = np.frombuffer(data, np.uint8, lows, at + 4 * count + high)
        self.end = at + 4 * count + high + lows

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The numbers at these ranks, counted from 0."""
        ranks = np.asarray(ranks, np.int64)
        sampled = self.samples[ranks // SAMPLE].astype(np.int64)
        byte = sampled >> 3
        left = ranks % SAMPLE + ONES[self.high[byte] & ((1 << (sampled & 7)) - 1)]
        moving = np.arange(len(ranks))
        while len(moving):
            passed = ONES[self.high[byte[moving]]]
            beyond = left[moving] >= passed
            moving = moving[beyond]
            left[moving] -= passed[beyond]
            byte[moving] += 1
        high = byte * 8 + PLACES[self.high[byte], left] - ranks
        bits = ranks[:, None] * self.low + np.arange(self.low)
        low = (self.lows[bits >> 3].astype(np.int64) >> (bits & 7) & 1) << np.arange(self.low)
        return (high << self.low) + low.sum(axis=1)
