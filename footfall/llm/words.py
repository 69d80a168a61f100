"""Words of whole texts as NumPy arrays, found for many texts of an Arrow batch at once.

Texts are handled as UTF-8 bytes. Only A-Z is lower-cased, so a byte table does it, and every byte
of a character outside ASCII can belong to a word. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words made of letters and digits, after lower-casing.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2^64, kept for the next call."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """Words of several texts in a row.

    ``start`` and ``end`` are byte positions in ``data``, ``row`` the text of each word and
    ``bounds[i]:bounds[i + 1]`` the words of text ``i``.
    """

    def __init__(self, texts: pa.Array, keep: np.ndarray):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        self.data = LOWER[raw]
        inside = keep[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        full = ends[1:] > ends[:-1]
        first[ends[:-1][full]] = inside[ends[:-1][full]]
        last[ends[1:][full] - 1] = inside[ends[1:][full] - 1]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.start, ends)
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self._sums = None

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of byte spans (the words by default); equal bytes have equal hashes."""
        if self._sums is None:
            n = len(self.data)
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_CODES[self.data] * powers(_BASE, n), out=self._sums[1:])
        start, end = (self.start if start is None else start), (self.end if end is None else end)
        back = powers(_INVERSE, len(self.data) + 1)
        return mixed((self._sums[end] - self._sums[start]) * back[start])

    def text(self, first: int, last: int) -> str:
        """Words ``first`` up to ``last`` (exclusive), joined by blanks."""
        raw = self.data.tobytes() if last - first > 1000 else None
        part = (raw[s:e] if raw else self.data[s:e].tobytes()
                for s, e in zip(self.start[first:last], self.end[first:last], strict=True))
        return b" ".join(part).decode("utf-8", "replace")


def portions(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Cut a column into runs of whole texts of about ``most_bytes``; a longer text stands alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield texts.slice(at, upto - at)
        at = upto


def runs_of(hashes: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` successive words of one text, and the index of each one's first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
    at = np.flatnonzero(row[:count] == row[n - 1:])
    return mixed(total[at]), at
