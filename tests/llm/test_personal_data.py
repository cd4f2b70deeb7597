"""Personal data against plain re searches, and disclosing terms. All addresses and numbers
are made up for the test."""

import random
import re

from streamledger.llm.personal_data import IP, KINDS, emails, find_personal_data, known_forms, remove_personal_data


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9)
    return total % 10 == 0


def base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [(m.start(), 0, m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    out += [(m.start(), 2, m.end(), "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    out += [(m.start(), 3, m.end(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return [(s, e, k) for s, _, e, k in sorted(out)]


def test_known_forms(spark):
    r = random.Random(1)
    parts = ["a.b@c.example", "x@y", "@", "1.2.3.4", "1.2.3.400", ".", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (226) 555-1404", "+", "12", " ", "é", "🙂", "\n", "-", "word"]
    texts = [None, "", *("".join(r.choices(parts, k=r.randint(1, 12))) for _ in range(1500))]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), min_texts=10_000).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [tuple(s) for s in row.personal_data if s.kind != "number"] == base_spans(texts[row.doc_id] or ""), repr(texts[row.doc_id])


def test_numbers_next_to_other_numbers():
    """All numbers are made up for the test."""
    text = "7536784127813050 4845168114407329, +1 (843) 555-7672 170.106.47.218, 4111 1111 1111 1111 2025, 1234567812345678 1234"
    found = [(KINDS[k], text[s:e]) for s, k, e, _ in known_forms(text)]
    assert found == [("number", "7536784127813050"), ("number", "4845168114407329"), ("number", "+1 (843) 555-7672"), ("ip", "170.106.47.218"), ("number", "4111 1111 1111 1111")]


def test_terms_that_disclose_an_entity(spark):
    r = random.Random(2)
    filler = lambda: " ".join(r.choices("the of and river stone cloud paper light".split(), k=12))
    texts = [f"{filler()} Zéphyrine the writes from z@mail.example {filler()}" for _ in range(5)]
    texts += [f"{filler()} once@mail.example Onlyhere {filler()}"] * 5  # copies of one text prove nothing
    texts += [filler() for _ in range(300)] + ["Ask zéphyrine, please"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, personal_data int")
    rows = {x.doc_id: [(texts[x.doc_id][s.start : s.end], s.kind) for s in x.personal_data] for x in find_personal_data(docs).collect()}
    for i in range(5):
        assert ("Zéphyrine", "term") in rows[i] and ("z@mail.example", "email") in rows[i] and ("the", "term") not in rows[i]
    assert rows[5] == [("once@mail.example", "email")]
    assert rows[310] == [("zéphyrine", "term")] and all(rows[i] == [] for i in range(10, 310))
    cleaned = {x.doc_id: x.text for x in remove_personal_data(docs).collect()}
    assert cleaned[310] == "Ask <term>, please" and "<email>" in cleaned[0] and cleaned[20] == texts[20]


def test_terms_that_disclose_a_group(spark):
    """Names beside addresses that each occur once, of one domain or network. All are made up for the test."""
    r = random.Random(4)
    filler = lambda: " ".join(r.choices("the of and river stone cloud paper light".split(), k=12))
    texts = [f"{filler()} Quillon the box{i}@mail.example {filler()}" for i in range(5)]
    texts += [f"{filler()} Varnholt the 10.0.7.{i} {filler()}" for i in range(5)] + [filler() for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = {x.doc_id: {texts[x.doc_id][s.start : s.end] for s in x.personal_data if s.kind == "term"} for x in find_personal_data(docs).collect()}
    assert all(terms[i] == {"Quillon"} and terms[i + 5] == {"Varnholt"} for i in range(5))
    assert not any(terms[i] for i in range(10, 310))


def test_words_that_introduce_addresses_stay(spark):
    """What stands beside addresses of all kinds of people discloses none of them. The addresses are made up for the test."""
    texts = [f"Email contact: someone{i}@host{i}.example" for i in range(20)] + ["Please contact us by email"]
    cleaned = remove_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {x.doc_id: x.text for x in cleaned.collect()} == {i: "Email contact: <email>" for i in range(20)} | {20: texts[20]}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a@b.example", 1), (None, "a@b.example", 1), (2, None, 1)], "doc_id long, text string, _text int")
    cleaned = remove_personal_data(docs)
    assert cleaned.columns == docs.columns
    assert sorted(map(str, (x.text for x in cleaned.collect()))) == ["<email>", "<email>", "None"]
    assert find_personal_data(docs.limit(0)).collect() == []


def test_forms_behind_very_long_runs():
    """Long runs of letters and digits are read once. The addresses are made up for the test."""
    text = "a" * 200_000 + " x@y.example " + "1" * 200_000 + " 10.0.0.1 " + "1" * 5_000 + ".2.3.4"
    assert [(k, value) for _, k, _, value in known_forms(text)] == [(0, "x@y.example"), (1, "10.0.0.1")]


def test_forms_equal_the_plain_patterns():
    plain_email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    plain_ip = re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
    draw = random.Random(3)
    for _ in range(20_000):
        mail, ip = ("".join(draw.choices(letters, k=draw.randint(1, 24))) for letters in ("ab_@@..- é", "12....a"))
        assert list(emails(mail)) == [m.span() for m in plain_email.finditer(mail)]
        assert [m.span() for m in IP.finditer(ip)] == [m.span() for m in plain_ip.finditer(ip)]
