"""The similarity join against all pairs of small made-up texts."""

import random

import pytest

from streamledger.llm.components import connected_components
from streamledger.llm.ngram_join import choose_bands, drop_near_duplicates, near_duplicate_classes


def made_up_texts():
    r = random.Random(6)
    word = lambda: "".join(r.choices("aeinorst", k=3))
    texts = [None, "", " \n", "one", "one", "two words", "five words are one n-gram"]
    for _ in range(12):
        text = [word() for _ in range(r.randint(60, 200))]
        texts.append(" ".join(text))
        for _ in range(r.choice([0, 1, 5, 40])):  # some copies of copies drift below the threshold
            text = list(text) if r.random() < 0.3 else text
            for _ in range(r.randint(0, 3)):
                text[r.randrange(len(text))] = word()
            texts.append("\n".join(text))
    return texts


def brute_force(texts, threshold=0.8):
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    n = len(sets)
    near = [[j for j in range(n) if i != j and (sets[i] == sets[j] or len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) > 0)] for i in range(n)]
    root = list(range(n))
    for _ in range(n):
        root = [min([root[i], *(root[j] for j in near[i])]) for i in range(n)]
    return {i: (root[i], len(near[i])) for i in range(n)}


@pytest.mark.parametrize("block", [512, 7])
def test_all_links_and_classes(spark, block):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    expected = brute_force(texts)
    got = {x.doc_id: (x.class_id, x.n_links) for x in near_duplicate_classes(docs, recall=0.999999, block=block).collect()}
    assert got == expected
    if block == 512:
        assert {x.doc_id for x in drop_near_duplicates(docs, recall=0.999999).collect()} == {c for c, _ in expected.values()}


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 100
    with pytest.raises(ValueError):
        choose_bands(0.1, 0.9999, 20)


def test_components(spark):
    r = random.Random(7)
    edges = [(i, i + 1) for i in range(40)] + [(100 + r.randrange(60), 100 + r.randrange(60)) for _ in range(45)] + [(7, 7)]
    root = {x: x for e in edges for x in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    got = {x.node: x.root for x in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {a: b for a, b in root.items() if a != b}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (None, "a b", 1), (2, None, 1), (3, "", 1)], "doc_id long, text string, n_links int")
    rows = near_duplicate_classes(docs).collect()
    assert sorted((x.doc_id or 0, x.class_id or 0, x.n_links) for x in rows) == [(0, 0, 1), (0, 0, 1), (2, 2, 1), (3, 2, 1)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(x.doc_id or 0 for x in kept.collect()) == [0, 2]
    assert near_duplicate_classes(docs.limit(0)).collect() == []
