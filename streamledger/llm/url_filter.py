"""Allow or block URLs: rules by host and path, and gradient-boosted trees for the rest.

The trees see only the form of a URL: its length, depth, share of digits, entropy, number
of parameters, and how common the host's suffix is and how often rules block it. They learn
from the URLs that the rules decide, and from those that the rules leave alone though they
know the suffix: such a URL counts as not blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamledger.llm.tables import written

#: The verdict for a host with its subdomains, and paths that start as given.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

FEATURES = ["length", "host_length", "depth", "host_depth", "digit_ratio", "entropy", "parameters", "hyphens", "secure", "suffix_share", "suffix_blocked"]
#: The score from which the trees block a URL, and that for suffixes without a URL that a rule
#: decides: there, the form of the URL is all the evidence.
BAR, UNKNOWN_BAR = 0.5, 0.75
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path. Both are empty without `://`."""
    url = F.coalesce(url, F.lit(""))
    return (
        F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER),
        F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1),
    )


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL without one."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _entropy(text: Column) -> Column:
    """Bits for each character of a text, by how often each of its characters occurs."""
    size = F.length(text)
    share = lambda c: F.length(F.regexp_replace(text, F.concat(F.lit(r"[^\Q"), c, F.lit(r"\E]")), F.lit(""))) / size
    letters = F.array_distinct(F.split(text, ""))
    return F.when(size > 0, F.aggregate(letters, F.lit(0.0), lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))).otherwise(0.0)


def judge_urls(
    pages: DataFrame,
    url_col: str = "url",
    rules: Sequence[tuple[str, str]] = RULES,
    max_training_rows: int = 20_000,
    trees: int = 10,
    depth: int = 4,
    seed: int = 7,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` (allow or block) and `block_score` (0 to 1).

    The longest rule that fits decides; it fits its host and all subdomains if the path
    starts as the rule's does. The trees judge the other URLs and give every URL its score.
    They are trained on at most about `max_training_rows` of the URLs with a rule, and as
    many of those without one whose suffix has URLs with a rule, both chosen by a hash of the
    URL; suffixes are counted over all rows.

    Where no rule knows the suffix, the trees must be surer to block (UNKNOWN_BAR). A NULL URL, or
    one without `://`, has an empty host and path; nothing speaks against it, so it is allowed.
    If the rules don't both allow and block some URL, there is nothing to learn: every other
    URL then gets the verdict that the rules gave, or `allow`. Each row is judged on its own,
    so equal rows are kept. Columns of `pages` with the new names are replaced; an empty
    table gives an empty result.
    """
    new = ["host", "path", "rule", "verdict", "block_score"]
    own = [c for c in pages.columns if c not in new]
    host, path = host_and_path(F.col(f"`{url_col}`"))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), F.coalesce(F.col(f"`{url_col}`"), F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    rule, ruled = longest_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "ruled": ruled, "suffix": F.substring_index("host", ".", -1)})

    blocked = (F.col("ruled") == "block").cast("int")
    suffixes = rows.groupBy("suffix").agg(F.count(F.lit(1)).alias("urls"), F.count("ruled").alias("known"), F.coalesce(F.sum(blocked), F.lit(0)).alias("blocked"))
    suffixes = written(suffixes, "url_suffixes")
    totals = suffixes.agg(F.sum("urls").alias("urls"), F.sum("known").alias("known"), F.sum("blocked").alias("blocked")).first()
    if not totals.known or totals.blocked in (0, totals.known):
        same = "block" if totals.blocked else "allow"
        return rows.select("row.*", "host", "path", "rule", F.coalesce("ruled", F.lit(same)).alias("verdict"), F.lit(float(same == "block")).alias("block_score"))

    # of a suffix that no rule knows, nothing is known: it gets the share blocked overall
    seen = F.col("known") > 0
    judged = suffixes.where(seen).agg(F.sum("urls").alias("urls")).first().urls
    average = totals.blocked / judged
    suffixes = suffixes.select(
        "suffix", (F.col("urls") / totals.urls).alias("suffix_share"), seen.alias("suffix_seen"),
        F.when(seen, (F.col("blocked") + 10 * average) / (F.col("urls") + 10)).otherwise(average).alias("suffix_blocked"),
    )
    url = F.col("url")
    featured = rows.join(suffixes, "suffix").withColumns({
        "length": F.length(url), "host_length": F.length("host"), "depth": _count(F.col("path"), "/"), "host_depth": _count(F.col("host"), r"\."),
        "digit_ratio": _count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)), "entropy": _entropy(F.col("host")), "hyphens": _count(F.col("host"), "-"),
        "parameters": F.when(url.contains("?"), 1 + _count(F.regexp_extract(url, r"\?([^#]*)", 1), "&")).otherwise(0), "secure": url.startswith("https").cast("int"),
    })
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(featured)
    part = lambda n: int(min(1.0, max_training_rows / max(n, 1)) * (1 << 20))
    chosen = F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(1 << 20)) < F.when(F.col("ruled").isNotNull(), part(totals.known)).otherwise(part(judged - totals.known))
    label = F.coalesce(blocked, F.lit(0)).cast("double").alias("label")
    training = written(vectors.where(F.col("suffix_seen") & chosen).select("features", label), "url_training")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(training)
    judged = model.transform(vectors)
    score = vector_to_array("probability")[1]
    sure = score > F.when(F.col("suffix_seen"), BAR).otherwise(UNKNOWN_BAR)
    trees_say = F.when(sure & (F.col("host") != ""), "block").otherwise("allow")
    return judged.select("row.*", "host", "path", "rule", F.coalesce("ruled", trees_say).alias("verdict"), score.alias("block_score"))
