"""Passage removal against a brute-force version over made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from streamledger.llm.substring_dedup import remove_repeated_passages, repeat_lengths


def brute_force(texts, k):
    places = [list(re.finditer(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    words = [[m[0] for m in p] for p in places]
    windows = Counter(tuple(w[i : i + k]) for w in words for i in range(len(w) - k + 1))
    out = []
    for text, p, w in zip(texts, places, words, strict=True):
        gone = {j for i in range(len(w) - k + 1) if windows[tuple(w[i : i + k])] > 1 for j in range(i, i + k)}
        cut = {c for j in gone for c in range(*p[j].span())} | {c for j in gone if j + 1 in gone for c in range(p[j].end(), p[j + 1].start())}
        if 0 in cut:  # the gap behind an opening passage loses one character
            cut.add(next(i for i in range(len(text) + 1) if i not in cut))
        out.append((len(w), len(gone), "".join(c for i, c in enumerate(text or "") if i not in cut)))
    return out


def made_up_texts():
    r = random.Random(5)
    word = lambda: r.choice("ab") * r.randint(1, 3) + r.choice(["", "é", " x", "\x1c"])
    shared = [[word() for _ in range(r.randint(5, 40))] for _ in range(6)]
    texts = [None, "", " \n\t ", "a " * 60, "one", "ab " * 13]
    for _ in range(120):
        parts = [r.choice(shared) if r.random() < 0.4 else [word() for _ in range(r.randint(1, 30))] for _ in range(r.randint(1, 6))]
        texts.append(r.choice([" ", "\n", "\t "]).join(w for p in parts for w in p))
    return texts + texts[20:25] + [" ".join(word() for _ in range(30_000))]


def test_lengths_of_repeats():
    r = random.Random(8)
    runs = [[r.randrange(3) for _ in range(r.randint(1, 12))] for _ in range(40)]
    suffixes = [run[i:] for run in runs for i in range(len(run))]
    common = lambda a, b: next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    expected = [max(common(s, t) for j, t in enumerate(suffixes) if i != j) for i, s in enumerate(suffixes)]
    assert repeat_lengths(np.array([x for run in runs for x in run]), np.array([len(s) for s in suffixes])).tolist() == expected


@pytest.mark.parametrize("group_limit", [50_000, 3])
def test_matches_brute_force(spark, group_limit):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = remove_repeated_passages(docs, min_words=12, prefix_words=4, group_limit=group_limit)
    rows = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got.collect()}
    assert [rows[i] for i in range(len(texts))] == brute_force(texts, 12)


def test_layout_stays(spark):
    clean = "  Title\n\n\tindented  line\r\nlast\n"
    passage = "\n".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, clean), (2, f"One\n\n{passage}\n\n  two\n"), (3, passage)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()} == {1: clean, 2: "One\n\n\n\n  two\n", 3: ""}


def test_null_and_repeated_ids_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text, 1, 2), (7, text + " tail", 3, 4), (7, "short", 5, 6), (7, "short", 5, 6), (None, None, 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, _text int")
    got = remove_repeated_passages(docs)
    assert got.columns == ["doc_id", "text", "_text", "n_words", "n_removed", "removed_passages"]
    assert sorted((r.text, r._text, r.n_removed) for r in got.collect()) == [
        ("", 2, 40), ("", 8, 0), ("short", 6, 0), ("short", 6, 0), ("tail", 4, 40)
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
