"""Sorted whole numbers in few bits, for files that tasks map into memory."""

from __future__ import annotations

import numpy as np

from rateweave.session import ship_with_tasks

ship_with_tasks(__name__)

_WIDEST = 56
_CHUNK = 1 << 16


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Numbers of ``width`` bits each, one after the other, as bytes."""
    shifts = np.arange(width, dtype=np.uint64)
    parts = [np.packbits((values[i:i + _CHUNK, None] >> shifts).astype(np.uint8) & 1, bitorder="little")
             for i in range(0, len(values), _CHUNK)]
    return np.concatenate([*parts, np.zeros(8, np.uint8)])  # so that eight bytes can be read from any place


class PackedNumbers:
    """What :func:`pack` wrote, read in place."""

    def __init__(self, width: int, data: np.ndarray):
        self._width, self._mask = np.int64(width), np.uint64((1 << int(width)) - 1)
        self._words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def at(self, places: np.ndarray) -> np.ndarray:
        bits = places * self._width
        return (self._words[bits >> 3] >> (bits & 7).astype(np.uint64)) & self._mask

    def find(self, begin: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Where each wanted number stands in its own sorted stretch of places; -1 if it doesn't.

        Each search halves its stretch until only the successor is left, the
        first number that is not smaller.
        """
        low, high = begin.copy(), end.copy()
        searching = np.flatnonzero(low < high)
        while len(searching):
            middle = (low[searching] + high[searching]) >> 1
            smaller = self.at(middle) < wanted[searching]
            low[searching[smaller]] = middle[smaller] + 1
            high[searching[~smaller]] = middle[~smaller]
            searching = searching[low[searching] < high[searching]]
        inside = np.flatnonzero(low < end)
        found = np.full(len(low), -1)
        inside = inside[self.at(low[inside]) == wanted[inside]]
        found[inside] = low[inside]
        return found


class EliasFano:
    """A sorted sequence in about two bits a number more than its spacing needs.

    The lower bits of each number are packed.  The upper bits are a bit vector
    with a one for each number and a zero for each step of the upper bits, so
    counting zeros finds the numbers that begin with given bits.
    """

    def __init__(self, shape: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.count, self._width = int(shape[0]), np.uint64(shape[1])
        self._low, self._high = PackedNumbers(int(shape[1]), low), high
        ones = np.bitwise_count(high).astype(np.int64)
        self._before = {True: np.append(0, np.cumsum(ones)[:-1]), False: np.append(0, np.cumsum(64 - ones)[:-1])}

    @staticmethod
    def encode(values: np.ndarray, universe_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Arrays to make an object from; ``values`` are sorted and have at most ``universe_bits`` bits."""
        width = min(max(universe_bits - max(len(values), 1).bit_length() + 1, 1), _WIDEST)
        values = values.astype(np.uint64)
        steps = 1 << max(universe_bits - width, 0)
        bits = np.zeros(-(-(len(values) + steps + 1) // 64) * 64, np.uint8)
        bits[(values >> np.uint64(width)).astype(np.int64) + np.arange(len(values))] = 1
        return (np.array([len(values), width]), pack(values & np.uint64((1 << width) - 1), width),
                np.packbits(bits, bitorder="little").view(np.uint64))

    def _select(self, ones: bool, number: np.ndarray) -> np.ndarray:
        """Place of the one (or zero) with this number, counted from 0."""
        before = self._before[ones]
        word = np.searchsorted(before, number, "right") - 1
        left = (number - before[word]).astype(np.uint64)
        bits = self._high[word] if ones else ~self._high[word]
        place = word.astype(np.uint64) << np.uint64(6)
        for half in (32, 16, 8, 4, 2, 1):
            lower = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.uint64)
            upper = left >= lower
            left = np.where(upper, left - lower, left)
            step = np.where(upper, np.uint64(half), np.uint64(0))
            bits, place = bits >> step, place + step
        return place.astype(np.int64)

    def at(self, places: np.ndarray) -> np.ndarray:
        upper = (self._select(True, places) - places).astype(np.uint64)
        return upper << self._width | self._low.at(places)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Place of each wanted number, -1 if the sequence doesn't hold it."""
        upper = (wanted >> self._width).astype(np.int64)
        end = self._select(False, upper) - upper
        begin = np.where(upper > 0, self._select(False, np.maximum(upper - 1, 0)) - upper + 1, 0)
        return self._low.find(begin, end, wanted & ~(~np.uint64(0) << self._width))
