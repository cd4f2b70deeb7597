"""URL verdicts: rules against plain Python, the trees on held-out URLs."""

import random

from streamledger.llm.url_filter import RULES, judge_urls


def expected(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    best = None
    for verdict, rule in RULES:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start) and (best is None or len(rule) > len(best[1])):
            best = verdict, rule
    return host, path, best


def made_up_urls(r, n):
    """URLs made up for the test; those of .net have long numbers, those of .com words."""
    for _ in range(n):
        if r.random() < 0.5:
            yield f"http://{r.choice(['a', 'B.b', 'www.c'])}.example.net/{r.choice(['es', 'fr'])}/{r.randint(10**9, 10**12)}?a=1&b={r.randint(0, 9**9)}"
        else:
            yield f"https://{r.choice(['x', 'www', 'm.www'])}.example.com/{r.choice(['de/', 'en/', 'blog/'])}{''.join(r.choices('aeinorst', k=8))}"


def test_rules_and_odd_urls(spark):
    odd = [None, "", "no scheme", "://", "http://", "HTTP://COM", "http://com/", "http://example.com/en/x?a/b#c", "http://www.example.com/en/", "x://É.NET/es/1",
           "http://xnet/es/", "http://a.net?x=://b.com/", "http://a.com#/en/", "a\nb://c.com/\nd", "http://example.com/en"]
    urls = odd + list(made_up_urls(random.Random(1), 300))
    rows = judge_urls(spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, host int")).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, best = expected(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, best and best[1]), urls[row.page_id]
        assert row.verdict == best[0] if best else row.verdict in ("allow", "block")


def test_trees_on_held_out_urls(spark):
    r = random.Random(2)
    known = [(u, False) for u in made_up_urls(r, 600)]
    held_out = [(u.replace(".net/es", ".org/xx").replace(".net/fr", ".org/yy").replace(".com", ".org"), True) for u in made_up_urls(r, 200)]
    rows = judge_urls(spark.createDataFrame(known + held_out, "url string, new boolean")).where("new").collect()
    assert all(x.rule is None for x in rows)
    right = sum((x.verdict == "block") == ("?a=1" in x.url) for x in rows)
    assert right / len(rows) > 0.8


def test_urls_that_rules_leave_alone(spark):
    """Most pages of a suffix have no rule; the few that are blocked don't condemn them."""
    r = random.Random(3)
    urls = [f"http://{r.choice('abc')}.example.{end}/{lang}/{r.randint(1000, 9999)}" for end in ("net", "com") for lang in ["en"] * 6 + ["es", "fr"] for _ in range(50)]
    rows = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).where("rule is null").collect()
    assert len(rows) == 300 and sum(x.verdict == "block" for x in rows) < 30


def test_no_blocking_without_evidence(spark):
    """Ordinary pages of a suffix that no rule knows, and URLs without a host, are allowed."""
    r = random.Random(4)
    page = lambda end, lang: f"http://{r.choice('abc')}.example.{end}/{lang}/{r.randint(100, 9999)}{r.choice(['/', '?utm_source=feed'])}"
    known = [page(end, lang) for end in ("net", "com") for lang in ("en", "de", "es", "fr") for _ in range(60)]
    unknown = [None, "", "no scheme", "http:///x?a=1&b=2", *(page("org", lang) for lang in ("en", "de", "es", "fr") for _ in range(40))]
    rows = judge_urls(spark.createDataFrame([(u,) for u in known + unknown], "url string")).where("host = '' or host like '%.org'").collect()
    assert len(rows) == len(unknown) and {x.verdict for x in rows} == {"allow"}


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([("http://a.org/",), (None,), ("http://a.com/",)], "url string")
    assert [x.verdict for x in judge_urls(docs).collect()] == ["allow"] * 3
    assert judge_urls(docs.limit(0)).collect() == []
