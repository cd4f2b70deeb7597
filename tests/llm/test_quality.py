"""Quality measures against brute force, and verdicts on made-up good and bad texts."""

import random
import re
from collections import Counter

import numpy as np

from streamledger.llm.importance import kth_largest, resample
from streamledger.llm.quality_rules import COMMON_WORDS, WORD_DISTANCE, distance, keep_good_texts, rate_quality


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def made_up_prose(r, n):
    """Prose-like text made up for the test."""
    word = lambda: r.choice("the of and to in is that it".split()) if r.random() < 0.4 else "".join(r.choices("aeinorstlhd", k=r.randint(2, 9)))
    return ". ".join(" ".join(word() for _ in range(12)).capitalize() for _ in range(n // 12 + 1))


def test_base_measures(spark):
    r = random.Random(1)
    parts = ["a", "b ", " ", "\n", "\n\n", "#", "é|", " x y z", "🙂", "\t", "\r\n", "\x1c", "line\n"]
    texts = [None, "", *("".join(r.choices(parts, k=r.randint(1, 60))) for _ in range(600))]
    rows = rate_quality(spark.createDataFrame([(i, t, "en", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept int")).collect()
    assert len(rows) == len(texts)
    for x in rows:
        expected = brute_force(texts[x.doc_id] or "")
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == expected, repr(texts[x.doc_id])
        assert x.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0]) and not (x.kept and x.base_failed)


def test_distance():
    p = np.array([[1.0, 0, 0], [0.5, 0.5, 0], [0, 0, 1]])
    assert np.allclose(distance(p, np.array([0.5, 0.5, 0])), [np.sqrt(0.311278), 0, 1], atol=1e-4)


def made_up_corpus(r):
    good = [made_up_prose(r, r.randint(80, 400)) for _ in range(150)]
    bad = [re.sub(" ", r.choice([" | ", "### ", "$$$ "]), made_up_prose(r, 150)) for _ in range(15)] + [made_up_prose(r, 150).upper() + "!!" for _ in range(5)]
    return [(i, t, "en" if i % 3 else None, i < 150) for i, t in enumerate(good + bad)]


def test_verdicts(spark):
    docs = spark.createDataFrame(made_up_corpus(random.Random(2)), "doc_id long, text string, lang string, good boolean")
    assert all(x.kept == x.good for x in rate_quality(docs).collect())
    assert sorted(keep_good_texts(docs).collect()) == sorted(docs.where("good").collect())


def test_other_scripts(spark):
    """Prose-like texts made up for the test, beside an English corpus."""
    r = random.Random(5)
    scripts = {"ru": "абвгдеиноркст", "ar": "ابتدرسلمنهوي", "hi": "कखगतनपमरलसािी", "zh": "的一是不了人我在有他这中"}
    prose = lambda letters: ". ".join(" ".join("".join(r.choices(letters, k=r.randint(2, 9))) for _ in range(12)) for _ in range(12))
    rows = [(i, made_up_prose(r, 150), "en", True) for i in range(30)]
    for lang, letters in scripts.items():
        rows += [(len(rows) + i, prose(letters), lang, True) for i in range(9)] + [(len(rows) + 9, prose(letters), None, True)]
        rows.append((len(rows), re.sub(" ", " ### ", prose(letters)), lang, False))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean")
    assert [x.doc_id for x in rate_quality(docs).collect() if x.kept != x.good] == []


def test_resampling_prefers_texts_like_the_target(spark):
    docs = spark.createDataFrame(made_up_corpus(random.Random(3)), "doc_id long, text string, lang string, good boolean")
    drawn = resample(docs, docs.where("good and doc_id < 60").select("doc_id"), 150 / 170).collect()
    assert len(drawn) == 150 and sum(x.good for x in drawn) >= 148
    assert resample(docs.limit(0), docs.select("doc_id"), 0.5).collect() == []
    assert len(resample(docs, docs.select("doc_id").limit(0), 0.5).collect()) == 85


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", None), (2, None, "xx"), (2, "a b", "en"), (2, "a b", "en")], "doc_id long, text string, lang string")
    assert [x.kept for x in rate_quality(docs).collect()] == [False] * 4
    assert rate_quality(docs.limit(0)).collect() == []
    assert len(resample(docs, docs.select("doc_id"), 1.0).collect()) == 4


def test_kth_largest(spark):
    r = random.Random(4)
    values = [r.gauss(0, 1) * 10 ** r.randint(-9, 9) for _ in range(3000)] + [5.0] * 500
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 700, 1200, 3500):
        assert kth_largest(df, "v", k, steps=50) == sorted(values)[-k]


def test_short_texts_may_lie_farther_off(spark):
    """Texts without a single common word: chance explains it in 55 words, but not in 900."""
    r = random.Random(8)
    common = COMMON_WORDS["en"].split()
    rare = lambda: "".join(r.choices("aehinorst", k=r.randint(5, 8)))
    texts = [" ".join(r.choice(common) if r.random() < 0.65 else rare() for _ in range(200)) for _ in range(60)]
    texts += [" ".join(rare() for _ in range(n)) for n in (55, 900)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rated = {x.doc_id: x for x in rate_quality(docs).collect()}
    assert [rated[i].kept for i in range(60)] == [True] * 60
    assert min(rated[i].word_distance for i in (60, 61)) > WORD_DISTANCE
    assert rated[60].kept and not rated[61].kept
