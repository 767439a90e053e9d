"""A wavelet matrix: how often each symbol occurs before any position of a sequence, from a few bits per entry."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """Counts the set bits before a position, from packed bits and a running count for every 64 of them."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words[:-1]), dtype=np.int64)])

    def rank(self, end: int) -> int:
        word, bit = divmod(end, 64)
        return int(self.before[word]) + (int(self.words[word]) & ((1 << bit) - 1)).bit_count()


class WaveletMatrix:
    """Symbols of `width` bits. Each level holds one bit of all symbols, sorted by the bits above it."""

    def __init__(self, symbols: np.ndarray, width: int) -> None:
        self.length = len(symbols)
        self.levels: list[tuple[int, BitRanks, int]] = []
        for bit in reversed(range(width)):
            ones = (symbols >> bit & 1).astype(bool)
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
            self.levels.append((bit, BitRanks(ones), int(np.count_nonzero(~ones))))

    def rank(self, symbol: int, end: int) -> int:
        """How many of the first `end` entries are `symbol`."""
        start = 0
        for bit, ones, zeros in self.levels:
            if symbol >> bit & 1:
                start, end = zeros + ones.rank(start), zeros + ones.rank(end)
            else:
                start, end = start - ones.rank(start), end - ones.rank(end)
        return end - start
