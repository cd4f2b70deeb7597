"""Secret spans against Python's re and a window-by-window entropy. All secrets here are
made up for the test."""

import math
import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from streamledger.llm.secret_scan import find_secrets, peak_entropy

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def base_spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(s, e, k) for s, _, e, k in sorted(found)]


def test_base_spans(spark):
    r = random.Random(1)
    parts = ["password", "Passwd", "secret", "TOKEN", "api_key", "apikey", "=", ":", " ", "  ", '"', "'", "==", "abc", "abcdefgh", "é🙂", "\n", "AKIA", "AKIAABCDEFGH2345",
             "0123456789abcdef", "fe" * 16, "x", ".", "ſecret"]
    texts = [None, "", *("".join(r.choices(parts, k=r.randint(1, 25))) for _ in range(1500))]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [tuple(s) for s in row.secrets if s.kind != "entropy"] == base_spans(texts[row.doc_id] or ""), repr(texts[row.doc_id])


def test_entropy_is_that_of_the_best_window(spark):
    r = random.Random(2)
    texts = ["".join(r.choices("abcAB12/"[: r.randint(1, 8)], k=r.randint(20, 60))) for _ in range(100)]
    bits = lambda w: -sum(n / 20 * math.log2(n / 20) for n in Counter(w).values())
    for row in spark.createDataFrame([(t,) for t in texts], "t string").select("t", peak_entropy(F.col("t")).alias("e")).collect():
        assert abs(row.e - max(bits(row.t[i : i + 20]) for i in range(len(row.t) - 19))) < 1e-9


def test_random_strings_and_allow_list(spark):
    secret = "q9Zt3xLw8Vb2Rk7Yp4Mn6"
    texts = {f"é key {secret} end": [(6, 27, "entropy")], "Donaudampfschifffahrtsgesellschaft": [], "123e4567-e89b-12d3-a456-426614174000": [],
             "path/to/some/long-file-name/here": [], "12345678901234567890123": [], f"{secret}example": [], "token = " + secret: [(0, 29, "assign")]}
    rows = find_secrets(spark.createDataFrame([(t, 1) for t in texts], "text string, secrets int")).collect()
    assert {x.text: [tuple(s) for s in x.secrets] for x in rows} == texts


def test_secrets_joined_to_known_ones(spark):
    """Only the known part of a candidate is cut out; the keys are made up."""
    access, secret, digits = "AKIAABCDEFGH2345", "q9Zt3xLw8Vb2Rk7Yp4Mn6", "0123456789abcdef" * 2
    texts = {f"{access}/{secret}": [(0, 16, "access"), (16, 38, "entropy")], f"{secret}_{digits}_{secret}": [(0, 22, "entropy"), (22, 54, "hex"), (54, 76, "entropy")],
             f"{digits}_short": [(0, 32, "hex")]}
    rows = find_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {x.text: [tuple(s) for s in x.secrets] for x in rows} == texts


def test_many_matches_in_one_text(spark):
    """A list of checksums takes time in proportion to its length; the checksums are made up."""
    r = random.Random(4)

    def seconds(n):
        text = "\n".join(f"{r.getrandbits(160):040x}  file-{i}.txt" for i in range(n))
        docs = spark.createDataFrame([(text,)], "text string")
        start = time.perf_counter()
        assert [tuple(s) for s in find_secrets(docs).first().secrets if s.kind != "entropy"] == base_spans(text)
        return time.perf_counter() - start

    seconds(100)
    assert seconds(16_000) < 4 * seconds(8_000)


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_very_long_candidates(spark):
    """Embedded files and long rules of signs, made up for the test, take linear time."""
    blob = "".join("aZ4kQ9xB7mT2vL8nR5cW"[(i * i + i // 7) % 20] for i in range(8_000))
    texts = {"blob": blob, "dashes": "-" * 60 + "1", "path": "a-b/" * 20_000, "end": "z" * 3_000 + "aZ4kQ9xB7mT2vL8nR5cW"}
    found = find_secrets(spark.createDataFrame(list(texts.items()), "name string, text string"))
    spans = {r["name"]: [tuple(s) for s in r["secrets"]] for r in found.collect()}
    assert spans == {"blob": [(0, 8_000, "entropy")], "dashes": [], "path": [], "end": [(0, 3_020, "entropy")]}
