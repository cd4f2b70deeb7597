"""Packing: windows are filled without gaps, and the ids are those of the tokenizer."""

import os
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamledger.llm.packing import fill_windows, pack_documents


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 30), min_size=1))
def test_every_piece_gets_a_place(counts):
    fills = fill_windows(counts, 64)
    used = defaultdict(int)
    for windows, pieces in fills:
        assert windows > 0 and sum(length * n for length, n in pieces.items()) <= 64
        for length, n in pieces.items():
            used[length] += windows * n
    assert used == counts


def test_slack_is_the_least_possible():
    # 40 + 24 fills the window; taking the longest piece that fits (23 or 20) would not
    assert fill_windows({40: 1, 23: 1, 12: 2, 20: 1}, 64)[0].pieces == {40: 1, 12: 2}


def test_packing_matches_the_tokenizer(spark, folder):
    r = random.Random(4)
    texts = [None, "", "<|endoftext|>", "x" * 5000] + [
        "".join(r.choice([" ", "\n", " é", "  ", "'s ", "12"]) + "".join(r.choices("aeinorst", k=r.randint(1, 8))) for _ in range(r.randint(0, 900)))
        for _ in range(150)
    ]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), window=256, with_ids=True).collect()

    ids, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda x: x.start):
        assert row.start == len(ids[row.doc_id]) and row.length == len(row.ids)
        ids[row.doc_id] += row.ids
        sequences[row.sequence_id].append((row.offset, row.length))
    assert ids == expected
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(map(len, expected.values()))
    assert sorted(sequences) == list(range(len(sequences))) and len(sequences) <= 1.01 * total / 256 + 2


def test_odd_rows(spark, folder):
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(None, "a b", 1), (2, "a b", 1), (2, "a b", 1)], "doc_id long, text string, length int")
    rows = pack_documents(docs, ranks).collect()
    assert [r.doc_tokens for r in rows] == [3, 3, 3] and sorted(r.offset for r in rows) == [0, 3, 6]
    assert pack_documents(docs.limit(0), ranks).collect() == []
