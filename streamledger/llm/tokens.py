"""Byte-level BPE vocabularies, and encoding each distinct piece of text only once.

A text is cut before spaces that start a word. The split patterns of byte-level BPE always
start a new match there, so the pieces can be encoded on their own and their ids joined.
Natural text repeats its pieces a lot; each worker encodes a new one once and remembers it.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from streamledger.llm.words import as_bytes, buffers

#: How the ranks in .tiktoken files of this family split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SLICE_BYTES = 2 << 20
KNOWN_PIECES = 1_200_000

# bytes that may start white space or a character like it; no cut before these
_MAYBE_WHITE = np.zeros(256, bool)
_MAYBE_WHITE[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The tokens and ranks of a .tiktoken file, from the file's content."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Encoded:
    """The ids of consecutive texts: `ids`, `bounds` (where each text's ids start, and the
    end), and `pieces`, the number of each piece in the encoder, with `piece_bounds`."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, pieces: np.ndarray, piece_bounds: np.ndarray):
        self.ids, self.bounds, self.pieces, self.piece_bounds = ids, bounds, pieces, piece_bounds


class PieceEncoder:
    """Encodes texts through `encode`, which gives the ids of distinct pieces, one after the
    other, and how many each piece has."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], known_pieces: int = KNOWN_PIECES):
        self.encode, self.limit = encode, known_pieces
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def numbers(self, pieces: list[bytes]) -> np.ndarray:
        """A number for each distinct piece, after encoding those not met before."""
        new = [p for p in pieces if p not in self.number]
        if len(self.number) + len(new) > self.limit and self.number:
            self.forget()
            new = pieces
        if new:
            ids, lengths = self.encode(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(lengths))
            self.ids = np.append(self.ids, ids)
        return np.fromiter(map(self.number.__getitem__, pieces), np.int64, len(pieces))

    def texts(self, column: pa.Array) -> Iterator[Encoded]:
        """Encode a column, NULL as empty, some megabytes at a time and in order."""
        data, offsets = buffers(as_bytes(column))
        row = 0
        while row < len(offsets) - 1:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
            yield self._slice(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
            row = end

    def _slice(self, data: np.ndarray, offsets: np.ndarray) -> Encoded:
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & ~_MAYBE_WHITE[data[1:]]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        numbers = self.numbers(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        lengths = np.diff(self.starts)[numbers]
        ends = np.append(0, np.cumsum(lengths))
        at = np.arange(ends[-1]) + np.repeat(self.starts[numbers] - ends[:-1], lengths)
        piece_bounds = np.searchsorted(cuts, offsets)
        return Encoded(self.ids[at], ends[piece_bounds], numbers, piece_bounds)
