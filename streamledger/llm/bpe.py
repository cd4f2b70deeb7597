"""Byte-level BPE encoding and decoding by recursive DuckDB queries inside Spark tasks.

Each task holds the merge table in an in-process DuckDB. For the words it has not met yet,
a recursive query joins every token position and its successor with the merges, contracts
the leftmost pair of least rank in each word, and goes on with the words that still have
such a pair. Decoding joins ids with the vocabulary and aggregates the bytes by position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamledger.llm.tables import packed, unpacked
from streamledger.llm.tokens import KNOWN_PIECES, PATTERN, Encoded, PieceEncoder, read_ranks

#: Contracts the leftmost pair of least rank in each word until no word has one left. Only the
#: latest tokens of each word are kept.
ENCODE_SQL = """
WITH RECURSIVE state(word, tokens) USING KEY (word) AS (
    SELECT word, list(token ORDER BY position) FROM symbols GROUP BY word
  UNION
    SELECT word, list_concat(list_concat(tokens[:best[2] - 1], [best[1]]), tokens[best[2] + 2:])
    FROM (
        SELECT word, any_value(tokens) AS tokens, min((merged, position)) AS best
        FROM (SELECT word, tokens, unnest(range(1, len(tokens))) AS position FROM state WHERE len(tokens) > 1)
        JOIN merges ON tokens[position] = first AND tokens[position + 1] = second
        GROUP BY word
    )
)
SELECT tokens AS ids FROM state ORDER BY word
"""

#: The bytes of each piece, from its ids in order; a byte is the character of its number.
DECODE_SQL = """
SELECT string_agg(bytes, '' ORDER BY position) AS bytes
FROM tokens JOIN vocabulary USING (id) GROUP BY piece ORDER BY piece
"""

#: The query looks at every position again after each merge, so its work grows with the
#: square of a word's length in bytes. Longer words go to the tiktoken library, for the same ids.
LONGEST_WORD = 600
#: Bytes of words in one query, and the sum of their squared lengths, which bound its memory.
QUERY_BYTES = 400_000
QUERY_SQUARES = 40_000_000


class DuckBpe:
    """Encodes words and decodes ids with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], longest_word: int = LONGEST_WORD):
        import duckdb
        import regex
        import tiktoken

        self.split = regex.compile(PATTERN).findall
        self.longest = longest_word
        self.library = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}  # ids as unsigned 32-bit integers
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": "1", "memory_limit": "400MB", "temp_directory": ""})
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        ]
        self._table("merges", **dict(zip(("first", "second", "merged"), np.array(merges, np.int32).T, strict=True)))
        self.ids = np.fromiter(ranks.values(), np.int32)
        self._table("vocabulary", id=self.ids, bytes=[t.decode("latin-1") for t in ranks])

    def _table(self, name: str, **columns) -> None:
        self.db.register("incoming", pa.table({k: pa.array(v) for k, v in columns.items()}))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS FROM incoming")
        self.db.unregister("incoming")

    def _contract(self, words: list[str]) -> None:
        data = [w.encode() for w in words]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        starts = np.cumsum(lengths) - lengths
        word = np.repeat(np.arange(len(data), dtype=np.int32), lengths)
        position = np.arange(len(word)) - np.repeat(starts, lengths)
        self._table("symbols", word=word, position=position, token=self.byte_ids[np.frombuffer(b"".join(data), np.uint8)])
        ids = self.db.sql(ENCODE_SQL).to_arrow_table()["ids"].combine_chunks()
        flat = ids.flatten().to_numpy().astype(np.uint32).tobytes()
        ends = (4 * np.cumsum(ids.value_lengths().to_numpy())).tolist()
        self.known.update(zip(words, (flat[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, as the tiktoken library gives them, and how many each has."""
        split = [self.split(p.decode()) for p in pieces]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        short, size, squares = [], 0, 0
        for w in {w for words in split for w in words if w not in self.known}:
            length = len(w.encode())
            if length > self.longest:
                self.known[w] = np.array(self.library.encode_ordinary(w), np.uint32).tobytes()
                continue
            if short and (size + length > QUERY_BYTES or squares + length**2 > QUERY_SQUARES):
                self._contract(short)
                short, size, squares = [], 0, 0
            short.append(w)
            size, squares = size + length, squares + length**2
        if short:
            self._contract(short)
        ids = [self.known[w[0]] if len(w) == 1 else b"".join(map(self.known.__getitem__, w)) for w in split]
        return np.frombuffer(b"".join(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)) // 4

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """The bytes of each run ids[starts[i]:starts[i + 1]]; no run may be empty."""
        piece = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
        self._table("tokens", piece=piece, position=np.arange(len(ids)), id=ids.astype(np.int32))
        return [x.encode("latin-1") for x in self.db.sql(DECODE_SQL).to_arrow_table()["bytes"].to_pylist()]


class RoundTrip:
    """Encodes texts and decodes their pieces again, each new piece once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.coder = DuckBpe(ranks)
        self.encoder = PieceEncoder(self.coder.encode)
        self.bytes: list[bytes] = []
        self.of = self.encoder.number

    def texts(self, column: pa.Array) -> Iterator[tuple[Encoded, list[bytes]]]:
        for part in self.encoder.texts(column):
            if self.of is not self.encoder.number:  # the encoder has started anew
                self.of, self.bytes = self.encoder.number, []
            starts = self.encoder.starts[len(self.bytes) :]
            if len(starts) > 1:
                self.bytes += self.coder.decode(self.encoder.ids[starts[0] :], starts - starts[0])
            pieces, at = part.pieces.tolist(), part.piece_bounds.tolist()
            yield part, [b"".join(map(self.bytes.__getitem__, pieces[a:b])) for a, b in zip(at, at[1:], strict=False)]


_coders: dict[str, RoundTrip] = {}


def _coder(file: str) -> RoundTrip:
    """One coder for each vocabulary file and Python worker."""
    if file not in _coders:
        with open(SparkFiles.get(file), "rb") as f:
            _coders[file] = RoundTrip(read_ranks(f.read()))
    return _coders[file]


def _round_trip(file: str, with_ids: bool):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for part, decoded in _coder(file).texts(batch.column("_text")):
                ids = [part.ids[a:b].astype("<u4", copy=False) for a, b in zip(part.bounds, part.bounds[1:], strict=False)]
                n = len(ids)
                columns = {"_others": batch.column("_others").slice(row, n), "n_tokens": pa.array([len(x) for x in ids], pa.int64())}
                if with_ids:
                    columns |= {"ids": pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())), "decoded": pa.array(decoded, pa.binary())}
                else:
                    columns |= {
                        "ids_sha256": pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids]),
                        "decoded_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in decoded]),
                    }
                yield pa.RecordBatch.from_pydict(columns)
                row += n

    return emit


def _coded(docs: DataFrame, ranks_file: str, id_col: str, text_col: str, with_ids: bool, fields: str) -> DataFrame:
    spark = docs.sparkSession
    spark.sparkContext.addFile(ranks_file)
    rows = packed(docs, id_col, text_col).select("_others", "_text")
    new = StructType.fromDDL(fields)
    coded = rows.mapInArrow(_round_trip(ranks_file.rsplit("/", 1)[-1], with_ids), StructType([rows.schema["_others"], *new.fields]))
    return unpacked(coded, docs.drop(text_col), "", new.names)


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text with the ranks of a .tiktoken file, and decode the ids again.

    Returns the columns of `docs` but the text, and `n_tokens`, `ids` and `decoded` (bytes).
    Columns of `docs` with these names are replaced. Special tokens are ordinary text. A
    NULL or empty text has no ids and decodes to no bytes. Rows are independent, so NULL and
    repeated ids and equal rows are kept as they are; an empty table gives an empty result.
    """
    return _coded(docs, ranks_file, id_col, text_col, True, "n_tokens long, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As `encode_texts`, but with SHA-256 digests of the ids (as little-endian unsigned
    32-bit integers) and of the decoded bytes in place of both: `ids_sha256` and
    `decoded_sha256`, in lowercase hex. It serves to compare two encodings of a corpus."""
    return _coded(docs, ranks_file, id_col, text_col, False, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def decode_ids(docs: DataFrame, ranks_file: str, ids_col: str = "ids") -> DataFrame:
    """`docs` with `decoded`, the bytes that the ids in the array `ids_col` stand for.

    NULL stays NULL, and an empty array gives no bytes. NULL ids and those that the vocabulary
    lacks, such as special tokens, stand for no bytes. Rows are independent; a column named
    `decoded` is replaced, and an empty table gives an empty result."""
    spark = docs.sparkSession
    spark.sparkContext.addFile(ranks_file)
    file, own = ranks_file.rsplit("/", 1)[-1], [F.col(f"`{c}`") for c in docs.columns if c != "decoded"]
    rows = docs.select(F.struct(*own).alias("_row"), F.col(f"`{ids_col}`").cast("array<long>").alias("_ids"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("_ids")
            flat = pc.fill_null(ids.flatten(), -1).to_numpy()
            row = pc.list_parent_indices(ids).to_numpy()
            coder = _coder(file).coder
            known = np.isin(flat, coder.ids)
            flat, row = flat[known], row[known]
            filled = np.flatnonzero(np.diff(row, prepend=-1))
            decoded = [None if missing else b"" for missing in ids.is_null().to_pylist()]
            if len(flat):
                for i, text in zip(row[filled].tolist(), coder.decode(flat, np.append(filled, len(flat))), strict=True):
                    decoded[i] = text
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(decoded, pa.binary())], ["_row", "decoded"])

    schema = StructType([rows.schema["_row"], *StructType.fromDDL("decoded binary").fields])
    return rows.mapInArrow(emit, schema).select("_row.*", "decoded")
