"""Secret scans: known forms by pattern, others by sliding-window entropy, in SQL functions.

A candidate is a long run of characters that keys are written in. A window slides over it;
the entropy of the window's characters follows from counts that change by one character in
and one out. The bar depends on the character class, since 16 hexadecimal digits can't carry
as much as 64 letters, digits and signs. Well-known harmless forms are suppressed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_VALUE = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "entropy"]

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: For each character class, the least bits a character in some window. A window of 20
#: different characters has 4.32.
CLASSES = [("^[0-9]+$", 99.0), ("^[0-9A-Fa-f]+$", 3.0), ("^[a-z]+$|^[A-Z]+$|^[A-Z][a-z]+$", 99.0), ("^[^0-9]+$", 4.1), ("", 3.6)]
#: Harmless forms: UUIDs, words joined by signs, paths, placeholders. Possessive quantifiers
#: keep the time linear for candidates of any length.
ALLOWED = [
    r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$",
    r"^[A-Za-z]*+[-_/=+][-_/=+A-Za-z]*+$",
    r"^[-_/=+]*+[A-Za-z]++[0-9]{0,4}+(?:[-_/]++(?:[A-Za-z]++|[0-9]{1,4}+))++[-_/=+]*+$",
    r"(?i)example|placeholder|changeme|xxxx|0123456789|abcdefgh",
]


SPANS = "array<struct<start:int,end:int,value:string>>"
NO_SPANS = f"cast(array() as {SPANS})"
#: Lists of matches are worked through in parts of this size, as appending to a list copies it.
PART = 200


def in_parts(items: Column) -> Column:
    """An array cut into arrays of at most PART items."""
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(PART))).otherwise(F.expr("cast(array() as array<int>)"))
    return F.transform(starts, lambda i: F.slice(items, i, F.lit(PART)))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, left to right: an array of (start, end, value), in code
    points. The texts between the matches tell where each one starts."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    empty = F.expr(f"named_struct('end', 0, 'parts', cast(array() as array<{SPANS}>))")

    def step(state: Column, pair: Column) -> Column:
        start = state["end"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def part(state: Column, pairs: Column) -> Column:
        start = F.struct(state["end"].alias("end"), F.expr(NO_SPANS).alias("spans"))
        return F.aggregate(pairs, start, step, lambda s: F.struct(s["end"].alias("end"), F.concat(state["parts"], F.array(s["spans"])).alias("parts")))

    pairs = F.arrays_zip(found.alias("value"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap"))
    spans = F.transform(F.array(pairs), lambda p: F.aggregate(in_parts(p), empty, part, lambda s: F.flatten(s["parts"])))[0]
    return F.when(text.rlike(pattern), spans).otherwise(F.expr(NO_SPANS))


def outside(candidates: Column, known: Column) -> Column:
    """What is left of each candidate once the known spans are cut out of it.

    Candidates are in order and apart, so those of one part are only held against the known
    spans between its first and its last."""

    def left(c: Column, near: Column) -> Column:
        cuts = F.array_sort(F.filter(near, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
        span = lambda a, b: F.struct(a.alias("start"), b.alias("end"), F.substring(c["value"], a - c["start"] + 1, b - a).alias("value"))
        start = F.struct(c["start"].alias("at"), F.expr(NO_SPANS).alias("spans"))
        add = lambda s, end: F.when(end > s["at"], F.concat(s["spans"], F.array(span(s["at"], end)))).otherwise(s["spans"])
        cut = lambda s, k: F.struct(F.greatest(s["at"], k["end"]).alias("at"), add(s, k["start"]).alias("spans"))
        return F.when(F.size(cuts) == 0, F.array(c)).otherwise(F.aggregate(cuts, start, cut, lambda s: add(s, c["end"])))

    def part(own: Column) -> Column:
        first, last = own[0]["start"], F.element_at(own, -1)["end"]
        near = F.filter(known, lambda k: (k["start"] < last) & (first < k["end"]))
        return F.transform(F.array(near), lambda n: F.flatten(F.transform(own, lambda c: left(c, n))))[0]

    return F.when(F.size(known) == 0, candidates).otherwise(F.flatten(F.transform(in_parts(candidates), part)))


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest entropy, in bits a character, of any window of a text at least as long.

    With n characters of which each c occurs k(c) times, it is log2(n) - sum(k log2 k) / n.
    Moving on by one changes the sum for the character that leaves and the one that enters."""
    term = lambda k: F.when(k > 0, k * F.log2(k.cast("double"))).otherwise(0.0)
    count = lambda text, c: F.length(text) - F.length(F.replace(text, c, F.lit("")))
    first = F.substring(value, 1, window)
    total = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0), lambda t, c: t + term(count(first, c)))
    start = F.struct(total.alias("sum"), total.alias("least"))

    def move(state: Column, i: Column) -> Column:
        shared = F.substring(value, i + 1, F.lit(window - 1))  # what both windows hold
        leaves, enters = count(shared, F.substring(value, i, F.lit(1))), count(shared, F.substring(value, i + window, F.lit(1)))
        total = state["sum"] - term(leaves + 1) + term(leaves) + term(enters + 1) - term(enters)
        return F.struct(total.alias("sum"), F.least(state["least"], total).alias("least"))

    steps = F.when(F.length(value) > window, F.sequence(F.lit(1), F.length(value) - window)).otherwise(F.expr("cast(array() as array<int>)"))
    return F.log2(F.lit(float(window))) - F.aggregate(steps, start, move, lambda s: s["least"]) / window


def highest_entropy(value: Column, window: int = WINDOW, part: int = 500) -> Column:
    """`peak_entropy` for texts of any length, such as embedded files. Finding a character takes
    time by its position, so a long text is cut into parts that share `window` - 1 characters."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(value) - window + 1, F.lit(1)), F.lit(part))
    parts = F.transform(starts, lambda i: F.substring(value, i, F.lit(part + window - 1)))
    return F.array_max(F.transform(parts, lambda p: peak_entropy(p, window)))


def _is_random(value: Column, window: int, allowed: Sequence[str]) -> Column:
    bar = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        bar = F.when(value.rlike(pattern), bits).otherwise(bar)
    harmless = F.lit(False)
    for pattern in allowed:
        harmless |= value.rlike(pattern)
    return F.when(harmless | (bar > 10), False).otherwise(highest_entropy(value, window) >= bar)


def find_secrets(docs: DataFrame, text_col: str = "text", window: int = WINDOW, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add `secrets`: spans (start, end, kind) in code points, by start and then by KINDS.

    `assign` is a value of 8 or more characters given to a password, secret, token or API
    key; `access` a cloud access key id; `hex` 32 or more lowercase hexadecimal digits.
    These stay whatever `allowed` says. `entropy` is a candidate, or what is left of it outside
    of them, in which a window reaches the bar of its character class and that fits no pattern
    of `allowed`.

    A NULL or empty text has no spans. Rows are independent, so NULL and repeated ids and
    equal rows are kept. A column named `secrets` is replaced; an empty table stays empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = docs.drop("secrets")
    rows = own.select(F.struct(*[F.col(f"`{c}`") for c in own.columns]).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    long_value = lambda s: F.length(F.regexp_extract(s["value"], ASSIGN_VALUE, 1)) >= 8
    rows = rows.select(
        "row",
        F.filter(matches(text, ASSIGN), long_value).alias("assign"),
        matches(text, "AKIA[A-Z0-9]{12,}").alias("access"),
        matches(text, "[0-9a-f]{32,}").alias("hex"),
        matches(text, CANDIDATE).alias("entropy"),
    )
    known = F.concat("assign", "access", "hex")
    random = lambda c: F.when(F.length(c["value"]) >= window, _is_random(c["value"], window, allowed)).otherwise(False)
    rows = rows.withColumn("entropy", F.filter(outside(F.col("entropy"), known), random))
    ordered = lambda k: lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("order"), s["end"].alias("end"))
    spans = [F.transform(kind, ordered(k)) for k, kind in enumerate(KINDS)]
    name = lambda k: F.element_at(F.array(*map(F.lit, KINDS)), k + 1)
    sorted_spans = F.transform(F.array_sort(F.concat(*spans)), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), name(s["order"]).alias("kind")))
    return rows.select("row.*", sorted_spans.alias("secrets"))
