"""Words, rolling hashes and whole groups over Arrow batches, in numpy.

A word is a run of bytes other than space and the ASCII controls tab to carriage return.
Texts are handled in slices of about a megabyte, so memory follows the longest text, not
the batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
SLICE_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept for the next call."""
    base %= 2**64
    if base not in _powers or len(_powers[base]) < n:
        p = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        p[0] = 1
        _powers[base] = np.cumprod(p)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each pair, by differences of one running sum."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    inverse = powers(pow(base, -1, 2**64), len(values) + 1)
    return mix((total[ends] - total[starts]) * inverse[starts])


class Texts:
    """The words of some consecutive texts: `starts`, `ends` (bytes), `bounds` (the first
    word of each text, and the number of words at the end)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int, white: np.ndarray = WHITE):
        self.data, self.offsets, self.first_row = data, offsets, first_row
        self.rows = len(offsets) - 1
        blank = white[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.ones(len(data), bool)
        before[1:] = blank[:-1]
        after = np.ones(len(data), bool)
        after[:-1] = blank[1:]
        self.starts = np.flatnonzero((before | edge[:-1]) & ~blank)
        self.ends = np.flatnonzero((after | edge[1:]) & ~blank) + 1
        self.bounds = np.searchsorted(self.starts, offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return _range_hashes(_BYTE_VALUES[self.data], self.starts, self.ends, _BYTE_BASE)


def grams(word_hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each k consecutive words, also across texts (see `inside`)."""
    at = np.arange(max(0, len(word_hashes) - k + 1))
    return _range_hashes(word_hashes, at, at + k, _WORD_BASE)


def inside(rows: np.ndarray, k: int) -> np.ndarray:
    """Whether the k words from each position belong to one text."""
    n = max(0, len(rows) - k + 1)
    return rows[:n] == rows[k - 1 : k - 1 + n]


def as_bytes(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as byte strings with 64-bit offsets; NULL becomes empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large binary array and where each value starts, without a copy."""
    n = len(column)
    if not n or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array | pa.ChunkedArray, white: np.ndarray = WHITE) -> Iterator[Texts]:
    """All texts of a column, in order, about SLICE_BYTES at a time."""
    data, offsets = buffers(as_bytes(column))
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        own = offsets[row : end + 1]
        yield Texts(data[own[0] : own[-1]], own - own[0], row, white)
        row = end


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str], rows: int = 20_000) -> Iterator[pa.Table]:
    """Cut batches sorted by `keys` into tables of about `rows` rows that split no group."""
    kept: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        kept.append(batch)
        held += batch.num_rows
        if held < rows:
            continue
        table = pa.Table.from_batches(kept)
        same = np.ones(held - 1, bool)
        for k in keys:
            column = table[k].combine_chunks()
            same &= pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(~same)
        if len(cuts):
            cut = int(cuts[-1]) + 1
            yield table.slice(0, cut)
            kept, held = table.slice(cut).combine_chunks().to_batches(), held - cut
        else:
            rows = 2 * held  # one group so far: look again once it has doubled
    if held:
        yield pa.Table.from_batches(kept)


def new_groups(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Where the groups of a table sorted by `keys` start, and the number of rows."""
    change = np.zeros(table.num_rows, bool)
    change[:1] = True
    for k in keys:
        column = table[k].combine_chunks()
        change[1:] |= ~pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.append(np.flatnonzero(change), table.num_rows)
