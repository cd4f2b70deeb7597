"""Fingerprints against exact shingle sets, and the edited copies against plain slicing."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from streamledger.llm.fingerprints import edit_sensitivity, fingerprint_documents, likeness, sketches


def made_up_text(r, n):
    return " ".join("".join(r.choices("aeinorstü", k=r.randint(1, 6))) for _ in range(n))


def test_containment_estimates_are_close():
    r = random.Random(1)
    part, rest = made_up_text(r, 3000), made_up_text(r, 40_000)
    small, large, merged = sketches(pa.array([part, rest, part + " " + rest]))
    assert likeness(small, merged) > 0.97 and likeness(large, merged) > 0.97
    assert likeness(small, large) < 0.02
    assert set(merged[1].tolist()) >= set(large[1].tolist())  # merging is the union
    half = sketches(pa.array([part[: len(part) // 2] + made_up_text(r, 1500)]))[0]
    assert abs(likeness(small, half) - 0.5) < 0.1


def test_one_fraction_for_all_lengths():
    """A short text keeps the same shingles as a long one that contains it."""
    r = random.Random(3)
    short = made_up_text(r, 120)
    few, many = sketches(pa.array([short, short + " " + made_up_text(r, 5_000)]))
    assert few[0] == many[0] and 10 < len(few[1]) < 60
    assert set(few[1].tolist()) <= set(many[1].tolist()) and likeness(few, many) == 1
    assert all(len(h) for _, h in sketches(pa.array([made_up_text(r, 1) for _ in range(50)])))


@pytest.mark.parametrize("ranges", [1, 7])
def test_edited_copies(spark, ranges):
    r = random.Random(2)
    texts = {r.randint(-(2**60), 2**60): r.choice([None, "", "x", made_up_text(r, r.randint(1, 300))]) for _ in range(90)}
    ids = sorted(texts)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = {x.doc_id: x for x in edit_sensitivity(docs, ranges=ranges).collect()}
    assert sorted(rows) == ids
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, following = texts[i] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(text)
        assert 0 <= rows[i].near_next <= 1 and 0 <= rows[i].near_edited <= 1
        if edited == text:
            assert rows[i].fingerprint == rows[i].edited_fingerprint and rows[i].near_edited == 1
    far = [x for x in rows.values() if x.n_chars > 400]
    assert np.mean([x.near_edited for x in far]) > np.mean([x.near_next for x in far]) + 0.3


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (2, "b", 1), (2, "a", 1), (2, "a", 1)], "doc_id long, text string, fingerprint int")
    rows = edit_sensitivity(docs).collect()
    assert sorted((x.doc_id or 0, x.n_chars) for x in rows) == [(0, 3), (2, 1), (2, 1), (2, 1)]
    assert edit_sensitivity(docs.limit(0)).collect() == []
    assert len({x.fingerprint for x in fingerprint_documents(docs).collect()}) == 3
    assert fingerprint_documents(docs).columns == ["doc_id", "text", "fingerprint"]
