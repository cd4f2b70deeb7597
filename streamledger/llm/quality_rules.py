"""Quality rules: how far a text's make-up lies from that of its language.

Two histograms describe a text: its characters by class, and how often it uses common words
of its language. The references are the average histograms of all texts of each language
that pass the base rules. The Jensen-Shannon distance to them, 0 for equal make-up and 1 for
nothing in common, exposes symbol noise, lists, shouting and tables. Short texts vary by
chance, so the distance that is allowed grows as texts get shorter.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamledger.llm.tables import packed, unpacked
from streamledger.llm.words import Texts, as_bytes, grams, inside, slices

#: Frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be this by at are from or an not have he you which but they we",
    "de": "der die und das in den von zu ist mit sich des auf für im dem nicht ein eine als auch es an werden aus er hat dass sie nach",
    "fr": "de la le et les des en un une du que est pour qui dans par sur au plus pas ne se ce il sont avec ou son cette être",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha este sí",
}

MIN_WORDS = 50
MOST_REPEATED = 0.5
#: Long texts farther than this from their language are rejected.
CHARACTER_DISTANCE = 0.13
WORD_DISTANCE = 0.6

#: Digits count as small letters: good texts hold very different shares of numbers.
CLASSES = ["lower", "upper", "stop", "symbol", "space", "other"]
_CLASS = np.full(256, CLASSES.index("other"), np.int64)
for _name, _bytes in {
    "lower": b"abcdefghijklmnopqrstuvwxyz0123456789", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "stop": b".,;:!?'\"()-", "symbol": b"#*$%&|<>@=+/\\^_~{}[]`", "space": b" \t\n\v\f\r",
}.items():
    _CLASS[list(_bytes)] = CLASSES.index(_name)
_CLASS[0xC3:0xD0] = CLASSES.index("lower")  # letters of European languages beyond ASCII
#: Code points from here on are looked up one by one; letters end before the last.
OTHER_SCRIPTS, LAST_LETTER = 0x400, 0x33480
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter, a mark on one, or a digit."""
    return np.array([unicodedata.category(chr(c))[0] in "LM" or unicodedata.category(chr(c)) == "Nd" for c in range(LAST_LETTER)] + [False])


def _other_letters(data: np.ndarray) -> np.ndarray:
    """Where letters of scripts other than Latin and Greek start in UTF-8 text."""
    at = np.flatnonzero(data >= 0xD0)
    if not len(at):
        return at
    lead = data[at].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x7F >> size)
    for i in range(1, 4):
        more = size > i
        code[more] = code[more] << 6 | data[at[more] + i] & 0x3F
    return at[_letters()[np.minimum(code, LAST_LETTER)]]


def _repeated_words(part: Texts, k: int = 3) -> np.ndarray:
    """Words of each text inside k-word sequences that occur in it twice or more."""
    rows = part.row_of_word()
    h = grams(part.hashes(), k)
    at = np.flatnonzero(inside(rows, k))
    order = at[np.lexsort((h[at], rows[at]))]
    same = (h[order][1:] == h[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    twice = np.zeros(len(rows) + k, bool)
    for found in (order[1:][same], order[:-1][same]):
        for i in range(k):
            twice[found + i] = True
    return np.bincount(rows[twice[: len(rows)]], minlength=part.rows)


def _duplicate_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def _measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """The numbers of BASE, both histograms, as shares, and `foreign`, whether most characters
    are letters of scripts other than Latin and Greek, of each text."""
    vocabulary = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
    hashes = np.concatenate([x.hashes() for x in slices(pa.array([" ".join(vocabulary)]))])
    order = np.argsort(hashes)
    columns: dict[str, list] = {k: [] for k in [*BASE, "characters", "words", "foreign"]}
    columns["n_dup_lines"].append(np.array([_duplicate_lines(x.as_py()) for x in as_bytes(texts)], np.int64))
    for part in slices(texts):
        n = part.rows
        row = np.repeat(np.arange(n), np.diff(part.offsets))
        starts = _STARTS_CHARACTER[part.data]
        classes, other = _CLASS[part.data], _other_letters(part.data)
        classes[other] = CLASSES.index("lower")
        kinds = np.bincount((row * len(CLASSES) + classes)[starts], minlength=n * len(CLASSES)).reshape(n, -1)
        columns["foreign"].append(2 * np.bincount(row[other], minlength=n) > kinds.sum(1))
        letters = Texts(_LOWER[part.data], part.offsets, 0, _NO_LETTER)
        own = letters.hashes()
        place = np.minimum(np.searchsorted(hashes[order], own), len(hashes) - 1)
        common = np.where(hashes[order][place] == own, order[place], len(hashes))
        words = np.bincount(letters.row_of_word() * (len(hashes) + 1) + common, minlength=n * (len(hashes) + 1)).reshape(n, -1)
        columns["n_words"].append(part.counts())
        columns["word_chars"].append(kinds.sum(1) - kinds[:, CLASSES.index("space")])
        columns["n_symbols"].append(np.bincount(row[_SYMBOL[part.data]], minlength=n))
        columns["n_repeat_words"].append(_repeated_words(part))
        for k, counts in (("characters", kinds), ("words", words)):
            columns[k].append(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    return {k: np.concatenate(v) for k, v in columns.items()}


def _measure(lang_col: str | None):
    """The measures of texts that pass the base rules, for the references."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _measures(batch.column("_text"))
                good = np.flatnonzero(~_base_failed(found) & (_languages(batch, lang_col) != ""))
                shares = [pa.array(list(found[k][good].astype(np.float32)), pa.list_(pa.float32())) for k in ("characters", "words")]
                yield pa.RecordBatch.from_arrays([pa.array(_languages(batch, lang_col)[good].tolist(), pa.string()), *shares], ["language", "characters", "words"])

    return emit


def _languages(batch: pa.RecordBatch, lang_col: str | None) -> np.ndarray:
    if lang_col is None:
        return np.full(batch.num_rows, "", object)
    return np.array([x or "" for x in batch.column("_others").field(lang_col).to_pylist()], object)


def _base_failed(found: dict[str, np.ndarray]) -> np.ndarray:
    return (found["n_words"] < MIN_WORDS) | (found["n_repeat_words"] > MOST_REPEATED * found["n_words"])


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, base 2, between each row of `p` and the histogram `q`."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return np.sqrt(np.clip(parts.sum(1) / 2, 0, 1))


def allowed_distance(bar: float, size: np.ndarray, classes: int) -> np.ndarray:
    """The bar for a text of `size` items: that of long texts, widened by the distance that so
    many items drawn at random from the reference itself have on average."""
    return np.sqrt(bar**2 + (classes - 1) / (8 * np.log(2) * np.maximum(size, 1)))


References = dict[str, tuple[np.ndarray, np.ndarray]]


def _judge(batch: pa.RecordBatch, references: References, lang_col: str | None) -> dict[str, np.ndarray]:
    """The columns that `rate_quality` adds."""
    found = _measures(batch.column("_text"))
    language = _languages(batch, lang_col)
    # a text of unknown language is compared with all references, unless in a script of its own
    unknown = (language == "") & ~found["foreign"]
    compared = np.isin(language, list(references)) | (unknown & bool(references))
    for k in ("characters", "words"):
        least = compared.astype(float)
        for code, histograms in references.items():
            rows = np.flatnonzero((language == code) | unknown)
            least[rows] = np.minimum(least[rows], distance(found[k][rows], histograms[k == "words"]))
        found[k] = least
    failed = _base_failed(found)
    common = max(len(words.split()) for words in COMMON_WORDS.values())
    odd = found["characters"] > allowed_distance(CHARACTER_DISTANCE, found["word_chars"], len(CLASSES))
    odd |= found["words"] > allowed_distance(WORD_DISTANCE, found["n_words"], common + 1)
    kept = ~failed & ~odd
    return {k: found[k] for k in BASE} | {"character_distance": found["characters"], "word_distance": found["words"], "base_failed": failed, "kept": kept}


def _references(rows: DataFrame, lang_col: str | None) -> References:
    """The typical histograms of each language: one row for each that occurs."""
    good = rows.select("_others", "_text").mapInArrow(_measure(lang_col), "language string, characters array<float>, words array<float>")
    sizes = {"characters": len(CLASSES), "words": len({w for words in COMMON_WORDS.values() for w in words.split()}) + 1}
    # medians for the characters, as noise is a class of its own there; few texts use a given word
    middle = {"characters": lambda share: F.percentile_approx(share, 0.5, F.lit(1000)), "words": F.avg}
    typical = [F.array(*[middle[k](F.col(k)[i]) for i in range(n)]).alias(k) for k, n in sizes.items()]
    return {r.language: (np.array(r.characters), np.array(r.words)) for r in good.groupBy("language").agg(*typical).collect()}


def rate_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Measure each text and decide whether to keep it.

    Returns the columns of `docs` but the text, and `n_words`, `word_chars` (code points in
    words), `n_symbols` (of #*$%&|<>), `n_dup_lines` (lines with a word, equal to an earlier
    one), `n_repeat_words` (words inside three-word sequences found twice or more),
    `character_distance`, `word_distance`, `base_failed` and `kept`. A text fails the base
    rules with fewer than MIN_WORDS words or more than half of them repeated. The others are kept
    unless a distance exceeds what `allowed_distance` grants a text of their length.

    References exist for every language with a text that passes the base rules. A text of
    unknown language (NULL) is held against the nearest one; mostly in letters other than
    Latin and Greek, it is judged by the base rules alone. A NULL or empty text has no words and
    fails. Rows are judged one by one, so NULL and repeated ids and equal rows stay; columns
    of `docs` with new names are replaced; an empty table gives an empty result.
    """
    rows = packed(docs, id_col, text_col)
    lang = lang_col if lang_col in docs.columns else None
    references = _references(rows, lang)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"_others": batch.column("_others")} | _judge(batch, references, lang))

    fields = ", ".join(f"{k} long" for k in BASE) + ", character_distance double, word_distance double, base_failed boolean, kept boolean"
    new = StructType.fromDDL(fields)
    judged = rows.select("_others", "_text").mapInArrow(judge, StructType([rows.schema["_others"], *new.fields]))
    return unpacked(judged, docs.drop(text_col), "", new.names)


def keep_good_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of `docs` that `rate_quality` keeps, unchanged and without a shuffle."""
    rows = packed(docs, id_col, text_col).select("_others", "_text")
    lang = lang_col if lang_col in docs.columns else None
    references = _references(rows, lang)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_judge(batch, references, lang)["kept"]))

    return unpacked(rows.mapInArrow(select, rows.schema), docs, text_col)
