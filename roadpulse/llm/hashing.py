"""64-bit hashes of the words of a text, all at once."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15 | 1
_BYTES = np.random.default_rng(7).integers(1, 1 << 64, 256, np.uint64)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class _Powers:
    """Powers of an odd factor and of its inverse, modulo 2**64."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up), 1 << 14)
            self.up = self._row(_FACTOR, size)
            self.down = self._row(pow(_FACTOR, -1, 1 << 64), size)
        return self.up[:n], self.down[:n]

    @staticmethod
    def _row(factor: int, size: int) -> np.ndarray:
        row = np.full(size, factor, np.uint64)
        row[0] = 1
        return np.multiply.accumulate(row)


_POWERS = _Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with all bits depending on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: bytes) -> np.ndarray:
    """A hash of each run of bytes other than ASCII white space, in order."""
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[codes], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTES[codes] * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


class RunHashes:
    """Hashes of any runs of a row of numbers, from one table of running sums."""

    def __init__(self, values: np.ndarray):
        up, self._down = _POWERS.upto(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of each run of ``width`` numbers, by its start."""
        sums = self._sums[width:] - self._sums[: max(0, len(self._sums) - width)]
        return mixed(sums * self._down[: len(sums)])


class SpanHashes(RunHashes):
    """Hashes of any spans of a byte string."""

    def __init__(self, data: bytes | np.ndarray):
        super().__init__(_BYTES[np.frombuffer(data, np.uint8) if len(data) else []])
