"""Words of whole texts as arrays: boundaries and hashes, straight from Arrow buffers.

Tasks read a batch in pieces of about ``PIECE_BYTES``; a longer text is a piece
of its own and is never cut.  Hashes depend only on a word's bytes, so they
agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

#: Bytes of a word: all but the ASCII white space 0x20 and 0x09-0x0D.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of a word: digits, letters and everything beyond ASCII; upper case counts after lower-casing.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Each byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, kept for the next piece."""
    known = _powers.get(base)
    if known is None or len(known[0]) < size:
        size = max(size, PIECE_BYTES + 1)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, b & _MASK, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        known = tuple(tables)
        if size <= 4 * PIECE_BYTES:
            _powers[base] = known
    return known


class Words:
    """The words of some texts, one after another.

    ``start`` and ``end`` are byte positions in ``data``; the words of text ``i``
    are ``first[i]`` to ``first[i + 1]``.  ``cuts`` finds positions in ``data`` at which
    words are cut as well.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_byte: np.ndarray = NOT_SPACE,
        lower: bool = False,
        cuts: Callable[[np.ndarray], np.ndarray] | None = None,
    ):
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = (
            np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
        )
        self.at = at - at[0]
        if lower:
            self.data = LOWER[self.data]
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = word_byte[self.data]
        before, after = inside[:-1], inside[1:]
        cut = np.zeros(len(self.data) + 1, bool)
        cut[self.at] = True  # a word ends where the next text begins with one
        if cuts:
            cut[cuts(self.data)] = True
        self.start, self.end = np.flatnonzero(after & (cut | ~before)), np.flatnonzero(before & (cut | ~after))
        self.first = np.searchsorted(self.start, self.at)
        self.first[-1] = len(self.start)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        base = (_BASE + 2 * seed * 0x1000193) & _MASK | 1
        power, inverse = _power_tables(base, len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * power[: len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * inverse[self.start])

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.at) - 1), self.counts)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each ``length`` consecutive entries, in order."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, length):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[j : n + j]
    return mix(out)


def whole_runs(first: np.ndarray, length: int) -> np.ndarray:
    """Starts of the runs of ``length`` words that stay within one text."""
    total = int(first[-1])
    if total < length:
        return np.empty(0, np.int64)
    fits = np.zeros(total + 1, np.int32)
    some = np.diff(first) >= length
    np.add.at(fits, first[:-1][some], 1)
    np.add.at(fits, first[1:][some] - length + 1, -1)
    return np.flatnonzero(np.cumsum(fits[:-1]))


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``PIECE_BYTES`` of text, whole texts each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes.astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + PIECE_BYTES, "right")))
            yield batch.slice(begin, end - begin)
            begin = end
