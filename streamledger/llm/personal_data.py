"""Personal data: known forms by pattern, and terms that give them away.

Removing an address is not enough if a name beside it always comes with that address. How
much a term discloses about an entity follows from the corpus: their pointwise mutual
information over the entity's own information content, log(1 / p(entity)). At 1 the term
never occurs without the entity, at 0 it says nothing. Terms above a threshold go as well.
Most addresses occur once, so the same is asked of the groups they belong to: all addresses
of a mail domain and of a network.

Three passes read the texts. The first finds entities and the terms near them; the second
counts in how many texts the terms of recurring pairs occur; the third finds the terms that
disclose too much. The last two look up terms in a bitmap of fixed size, which only saves
shuffling: a term that gets through by chance is dropped by the join behind it.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamledger.llm.tables import ROW_KEYS, packed, unpacked, written
from streamledger.llm.words import Texts, as_bytes, slices

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", "term", "number"]
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# starts only where a run of digits starts, so that a long run is read once
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")
DIGITS = re.compile(r"[0-9]+")
#: How card numbers are written: the digits of each group.
CARD_GROUPS = [*((n,) for n in range(14, 20)), (4, 4, 4, 4), (4, 4, 4, 4, 1), (4, 4, 4, 4, 2), (4, 4, 4, 4, 3), (4, 6, 4), (4, 6, 5)]

#: Terms this many words before or after an entity count as near it.
NEAR_WORDS = 8
#: Different texts that must show a term near an entity before the pair counts.
MIN_TEXTS = 3
DISCLOSURE = 0.9
BITMAP_BITS = 1 << 23
COUNTED_TERMS = 500_000

_NO_TERM = np.ones(256, bool)
_NO_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def luhn(digits: str) -> bool:
    """Whether the digits pass the check that card numbers are made for."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Where e-mail addresses stand. Each is found from its @ backwards, so the time stays
    linear for runs of letters of any length."""
    free = 0
    for host in MAIL_HOST.finditer(text):
        before = text[free : host.start()]
        if size := len(before) - len(before.rstrip(MAILBOX)):
            free = host.end()
            yield host.start() - size, free
        else:
            free = host.start() + 1


def _cards_within(text: str, start: int, end: int) -> Iterator[tuple[int, int, str]]:
    """Card numbers among the groups of digits of a longer run."""
    groups = [m.span() for m in DIGITS.finditer(text, start, end)]
    sizes = [b - a for a, b in groups]
    for i in range(len(groups)):
        for form in CARD_GROUPS:
            if tuple(sizes[i : i + len(form)]) == form:
                a, b = groups[i][0], groups[i + len(form) - 1][1]
                if luhn(digits := NO_DIGIT.sub("", text[a:b])):
                    yield a, b, digits


def _phone_within(text: str, start: int, end: int) -> Iterator[tuple[int, int, str]]:
    """The phone number that opens a longer run: as many groups of digits as it can have."""
    digits, last = "", None
    for m in DIGITS.finditer(text, start, end):
        digits += m[0]
        if len(digits) > 15:
            break
        if len(digits) >= 10:
            last = start, m.end(), digits
    if last:
        yield last


def known_forms(text: str) -> list[tuple[int, int, int, str]]:
    """Spans (start, kind, end, value without separators), leftmost first for each kind.

    Numbers written one behind another can match as one that is not valid. Card and phone
    numbers inside of it are of the kind `number`."""
    found, joined = [], []
    if "@" in text:
        found += [(start, 0, end, text[start:end].lower()) for start, end in emails(text)]
    for m in IP.finditer(text):
        if all(len(n := part.lstrip("0")) <= 3 and int(n or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end(), m[0]))
    for m in CARD.finditer(text):
        if m.end() - m.start() < 14:
            continue
        if 14 <= len(digits := NO_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end(), digits))
        elif len(digits) < m.end() - m.start():
            joined += _cards_within(text, *m.span())
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(digits := NO_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end(), digits))
            elif len(digits) > 15:
                # an address behind the number is not part of it
                end = min((s for s, *_ in found if m.start() < s < m.end()), default=m.end())
                joined += _phone_within(text, m.start(), end)
    number = KINDS.index("number")
    found += [(s, number, e, digits) for s, e, digits in joined if not any(a <= s and e <= b for a, _, b, _ in found)]
    return sorted(found)


def _number(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "big", signed=True)


def _terms(texts: pa.Array) -> Iterator[tuple[Texts, np.ndarray]]:
    """Runs of letters and digits, in lower case, with their hashes."""
    for part in slices(texts, _NO_TERM):
        folded = Texts(_LOWER[part.data], part.offsets, part.first_row, _NO_TERM)
        yield folded, folded.hashes().view(np.int64)


def _with_groups(kind: int, value: str) -> list[int]:
    """An entity and the groups it belongs to. No value looks like the name of a group."""
    names = [value]
    if KINDS[kind] == "email":
        names.append("domain " + value.rpartition("@")[2])
    elif KINDS[kind] == "ip":
        names.append("network " + value.rpartition(".")[0])
    return [_number(name) for name in names]


def _near(text: str, found: list[tuple[int, int, int, str]]) -> list[dict[str, int]]:
    """Each pair of an entity or group of the text and a term near it, once."""
    part, hashes = next(_terms(pa.array([text])))
    characters = np.append(np.flatnonzero(_STARTS_CHARACTER[part.data]), len(part.data))
    at = characters[np.array([[s, e] for s, _, e, _ in found])]
    free = np.ones(len(hashes), bool)
    first, last = np.searchsorted(part.ends, at[:, 0], "right"), np.searchsorted(part.starts, at[:, 1], "left")
    for a, b in zip(first, last, strict=True):
        free[a:b] = False
    pairs = set()
    for (_, kind, _, value), a, b in zip(found, first, last, strict=True):
        entities = _with_groups(kind, value)
        for lo, hi in ((max(0, a - NEAR_WORDS), a), (b, b + NEAR_WORDS)):
            pairs.update(product(entities, hashes[lo:hi][free[lo:hi]].tolist()))
    return [{"entity": e, "term": t} for e, t in pairs]


def _entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, near = [], []
        for text in as_bytes(batch.column("_text")):
            text = text.as_py().decode()
            found = known_forms(text)
            spans.append([{"start": s, "order": k, "end": e} for s, k, e, _ in found])
            near.append(_near(text, found) if found else [])
        span = pa.struct([("start", pa.int32()), ("order", pa.int32()), ("end", pa.int32())])
        pair = pa.struct([("entity", pa.int64()), ("term", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k) for k in ("_others", *ROW_KEYS)), pa.array(spans, pa.list_(span)), pa.array(near, pa.list_(pair))],
            ["_others", *ROW_KEYS, "_known", "_near"],
        )


def _bitmap(terms: DataFrame) -> np.ndarray:
    """BITMAP_BITS flags, set for each term: a megabyte, however many terms there are."""
    bit = F.pmod(F.col("term"), F.lit(BITMAP_BITS)) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    flags = np.zeros((BITMAP_BITS // 32768, 4096), np.uint8)
    for row in parts:
        flags[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return flags.ravel()


def _set_in(flags: np.ndarray, terms: np.ndarray) -> np.ndarray:
    bit = terms & (BITMAP_BITS - 1)
    return np.flatnonzero(flags[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)


def _as_counts(total: Counter[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], ["term", "texts"])


def _text_counts(flags: np.ndarray) -> Callable:
    """In how many texts of a task each wanted term occurs. Sums are sent on early only if a
    task has met more than COUNTED_TERMS."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for part, terms in _terms(batch.column("_text")):
                hit = _set_in(flags, terms)
                if len(hit):
                    order = np.lexsort((part.row_of_word()[hit], terms[hit]))
                    term, row = terms[hit][order], part.row_of_word()[hit][order]
                    first = np.append(True, (term[1:] != term[:-1]) | (row[1:] != row[:-1]))
                    found, n = np.unique(term[first], return_counts=True)
                    for t, k in zip(found.tolist(), n.tolist(), strict=True):
                        total[t] += k
            if len(total) > COUNTED_TERMS:
                yield _as_counts(total)
                total.clear()
        yield _as_counts(total)

    return emit


def _places(flags: np.ndarray) -> Callable:
    """Where the wanted terms stand, in code points."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(k).to_numpy() for k in ROW_KEYS]
            for part, terms in _terms(batch.column("_text")):
                hit = _set_in(flags, terms)
                characters = np.append(0, np.cumsum(_STARTS_CHARACTER[part.data])) if len(hit) else np.zeros(1, np.int64)
                row = part.row_of_word()[hit]
                start, end = (characters[x[hit]] - characters[part.offsets[row]] for x in (part.starts, part.ends))
                yield pa.RecordBatch.from_arrays(
                    [*(k[row + part.first_row] for k in keys), terms[hit], start.astype(np.int32), end.astype(np.int32)], [*ROW_KEYS, "term", "start", "end"]
                )

    return emit


def _disclosing(found: DataFrame, texts: DataFrame, min_texts: int, disclosure: float) -> DataFrame:
    """The terms that disclose an entity or a group of them, one row for each."""
    total = found.count()
    pairs = found.select("_row_text", F.explode("_near").alias("pair")).select("_row_text", "pair.*")
    often = pairs.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both"), F.count_distinct("_row_text").alias("different"))
    often = written(often.where(F.col("different") >= min_texts), "recurring_pairs")
    # an entity counts once for each text that has a term near it
    entities = found.select(F.explode(F.array_distinct(F.col("_near.entity"))).alias("entity")).groupBy("entity").agg(F.count(F.lit(1)).alias("texts_with"))
    counts = texts.mapInArrow(_text_counts(_bitmap(often)), "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
    log = lambda c: F.log(F.col(c).cast("double"))
    content = F.log(F.lit(float(max(total, 1)))) - log("texts_with")
    information = log("both") - log("texts") + content
    rated = often.join(counts, "term").join(entities, "entity")
    return rated.where((content > 0) & (information >= disclosure * content)).select("term").distinct()


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_texts: int = MIN_TEXTS, disclosure: float = DISCLOSURE
) -> DataFrame:
    """Find personal data and the terms that disclose it.

    Returns the columns of `docs` but the text, and `personal_data`: spans (start, end, kind)
    in code points, by start and then by KINDS. E-mail and IP addresses, card numbers (14 to
    19 digits that pass the Luhn check) and international phone numbers are found by their
    form; a `number` is a card or phone number written next to other numbers. A
    `term` stands near the same entity, or entities of one group, in at least `min_texts`
    different texts and discloses at least `disclosure` of its information content; it is
    marked wherever it occurs outside of other spans.

    A NULL or empty text has no spans. Each row is a text, also with a NULL or repeated id,
    but equal texts are one text for `min_texts`. A column named `personal_data` is
    replaced; an empty table gives an empty result.
    """
    return unpacked(_spans(packed(docs, id_col, text_col), min_texts, disclosure), docs.drop(text_col), "", ["personal_data"])


def _spans(rows: DataFrame, min_texts: int, disclosure: float) -> DataFrame:
    span = "array<struct<start:int,order:int,end:int>>"
    fields = StructType.fromDDL(f"{ROW_KEYS[0]} long, {ROW_KEYS[1]} long, _known {span}, _near array<struct<entity:long,term:long>>")
    found = written(rows.mapInArrow(_entities, StructType([rows.schema["_others"], *fields.fields])), "personal_data")
    terms = written(_disclosing(found, rows.select("_text"), min_texts, disclosure), "disclosing_terms")
    if terms.isEmpty():
        found = found.withColumn("_terms", F.expr(f"cast(array() as {span})"))
    else:
        places = rows.select("_text", *ROW_KEYS).mapInArrow(_places(_bitmap(terms)), f"{ROW_KEYS[0]} long, {ROW_KEYS[1]} long, term long, start int, end int")
        own = places.join(terms, "term").groupBy(*ROW_KEYS).agg(F.collect_set(F.struct("start", F.lit(KINDS.index("term")).alias("order"), "end")).alias("_terms"))
        found = found.join(own, ROW_KEYS, "left")
    apart = lambda t: ~F.exists("_known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))
    every = F.concat("_known", F.coalesce(F.filter("_terms", apart), F.expr(f"cast(array() as {span})")))
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["order"] + 1)
    named = F.transform(F.array_sort(every), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), kind(s).alias("kind")))
    return found.select("_others", *ROW_KEYS, named.alias("personal_data"))


def _replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("_text").to_pylist(), batch.column("_spans").to_pylist(), strict=True):
            parts, at = [], 0
            for span in spans or ():
                if span["start"] >= at:
                    parts += [text[at : span["start"]], f"<{span['kind']}>"]
                at = max(at, span["end"])
            texts.append("".join([*parts, text[at:]]) if spans else text)
        yield pa.RecordBatch.from_arrays([batch.column("_others"), pa.array(texts, pa.string())], ["_others", "_text"])


def remove_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_texts: int = MIN_TEXTS, disclosure: float = DISCLOSURE
) -> DataFrame:
    """`docs` with each span that `find_personal_data` finds generalised to its kind, such as
    `<email>`. Spans that overlap become one. Texts without any stay as they are."""
    rows = packed(docs, id_col, text_col)
    spans = _spans(rows, min_texts, disclosure).where(F.size("personal_data") > 0)
    spans = spans.groupBy(*ROW_KEYS).agg(F.first("personal_data").alias("_spans"))  # equal rows have equal spans
    cleaned = rows.join(spans, ROW_KEYS, "left").mapInArrow(_replace, StructType([rows.schema["_others"], *StructType.fromDDL("_text string").fields]))
    return unpacked(cleaned, docs, text_col)
