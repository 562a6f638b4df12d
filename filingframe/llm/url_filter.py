"""Judging URLs by rules and, where no rule fits, by boosted trees over lexical features.

The trees are trained from labelled URLs that are made up by rule. Everything runs as column
expressions and a fitted model inside the JVM. A URL that is null or has no '://' has an empty
host and path and is allowed. Rows are judged one by one, so repeated rows, ties and other
columns change nothing; a column named like a result column is replaced.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Rule = tuple[str, str, str]  # action, host, path
ALLOW, BLOCK = "allow", "block"

# Words of which the training URLs are made up. Both kinds of hosts take words of both lists, so no single
# sign such as a hyphen tells them apart; what differs is how often each sign occurs.
WORDS = ("city", "river", "museum", "library", "garden", "school", "news", "valley", "bridge", "theatre", "archive", "recipes",
         "research", "forum", "stadt", "musik", "jardin", "maison", "casa", "libro", "shop", "health", "sport", "travel")
LURES = ("casino", "bonus", "pills", "loans", "singles", "replica", "jackpot", "free", "cheap", "win", "click", "track", "promo", "deals")
GOOD_ENDINGS = ("org", "org", "edu", "de", "fr", "es", "com", "com", "net", "example.org", "example.com", "example.de", "example.net")
BAD_ENDINGS = ("xyz", "top", "click", "win", "info", "com", "net", "org", "example.com", "example.net", "example.org", "example.es")
LABELLED_URLS = 1_200
FEATURES = ("length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "labels", "hyphens",
            "host_digits", "suffix_share")


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def split_url(url: str) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(rules: Sequence[Rule], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """The longest rule whose host and path fit, as text, and its action; null if none fits."""
    text = action = F.lit(None).cast("string")
    for does, at, below in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col(host) == at) | F.endswith(host, F.lit(f".{at}"))) & F.startswith(path, F.lit(below))
        text, action = F.when(fits, at + below).otherwise(text), F.when(fits, does).otherwise(action)
    return text, action


def _features(df: DataFrame, url: str, suffixes: dict[str, float]) -> DataFrame:
    """Adds the lexical features; ``suffixes`` has the blocked share of each host ending."""
    text, host = F.coalesce(F.col(url), F.lit("")), F.col("host")
    letters = F.array_distinct(F.split(host, ""))
    sizes = F.transform(letters, lambda c: F.length(host) - F.length(F.replace(host, c, F.lit(""))))
    spread = F.aggregate(sizes, F.lit(0.0), lambda total, n: total + F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0))
    share = reduce(lambda rest, s: F.when(F.endswith(host, F.lit(f".{s[0]}")), s[1]).otherwise(rest),
                   suffixes.items(), F.lit(0.5))
    size = F.greatest(F.length(text), F.lit(1))
    return df.withColumns({
        "length": F.length(text).cast("double"), "host_length": F.length(host).cast("double"),
        "depth": _count(F.col("path"), "/[^/]"), "digit_ratio": _count(text, "[0-9]") / size,
        "entropy": F.when(host == "", 0.0).otherwise(F.log2(F.length(host).cast("double")) - spread / F.length(host)),
        "parameters": _count(text, "[?&][^=&#]+="), "labels": _count(host, "[.]"), "hyphens": _count(host, "-"),
        "host_digits": _count(host, "[0-9]"), "suffix_share": share})


def labelled_urls(count: int = LABELLED_URLS, seed: int = 1) -> list[tuple[str, float]]:
    """Made-up URLs, every other one to be blocked (1)."""
    draw = random.Random(seed)
    chance = lambda p: draw.random() < p
    token = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=n))

    def good() -> str:
        host = draw.choice(("", "-")).join(draw.sample(WORDS + LURES[:4], draw.randint(1, 3)))
        host = f"{draw.choice(('www.', 'blog.', 'm.', '', ''))}{host}{draw.randint(1, 24) if chance(0.05) else ''}.{draw.choice(GOOD_ENDINGS)}"
        path = "".join(f"/{draw.choice(WORDS)}" if chance(0.6) else f"/{draw.randint(1, 99999)}" for _ in range(draw.randint(0, 4)))
        query = "&".join(f"{draw.choice(('page', 'ref', 'q', 'lang'))}={draw.choice(WORDS[:9])}" for _ in range(draw.choice((0, 0, 0, 1, 2))))
        return f"https://{host}{path or '/'}{draw.choice(('', '.html', '/')) if path else ''}{'?' + query if query else ''}"

    def bad() -> str:
        name = token(draw.randint(9, 18)) if chance(0.25) else draw.choice(("", "-")).join(draw.sample(LURES + WORDS[:8], draw.randint(1, 3)))
        number = draw.choice(("4u", "777", "24", "365", str(draw.randint(2, 9999)))) if chance(0.75) else ""
        host = f"{draw.choice(('www.', 'm.', 'go.', '', ''))}{name}{draw.choice(('', '-')) if number else ''}{number}.{draw.choice(BAD_ENDINGS)}"
        path = "".join(f"/{token(draw.randint(4, 20))}" if chance(0.5) else f"/{draw.choice(WORDS)}" for _ in range(draw.randint(0, 3)))
        query = "&".join(f"{draw.choice(('aff', 'cid', 'clk', 'sub', 'utm'))}={token(draw.randint(2, 16))}" for _ in range(draw.choice((0, 0, 1, 2, 4, 6))))
        return f"http{draw.choice(('', 's'))}://{host}{path or '/'}{'?' + query if query else ''}"

    return [(bad(), 1.0) if i % 2 else (good(), 0.0) for i in range(count)]


def _suffixes(labelled: Sequence[tuple[str, float]]) -> dict[str, float]:
    """The blocked share of each host ending, drawn towards a half where it is rare."""
    count: dict[str, list[int]] = {}
    for url, blocked in labelled:
        ending = url.split("/")[2].rpartition(".")[2]
        count.setdefault(ending, [0, 0])[int(blocked)] += 1
    return {e: (bad + 5) / (good + bad + 10) for e, (good, bad) in sorted(count.items())}


SUFFIX_SHARES = _suffixes(labelled_urls())


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def train(spark: SparkSession) -> GBTClassificationModel:
    """Boosted trees fitted to the labelled URLs."""
    labelled = spark.createDataFrame(labelled_urls(), "url string, label double").coalesce(1)
    host, path = split_url("url")
    ready = _assembler().transform(_features(labelled.withColumns({"host": host, "path": path}), "url", SUFFIX_SHARES))
    return GBTClassifier(maxIter=20, maxDepth=4, seed=1).fit(ready.select("features", "label"))


def judge_urls(df: DataFrame, model: GBTClassificationModel, rules: Sequence[Rule] = (), url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``risk`` (the trees' probability) and ``verdict``."""
    host, path = split_url(url)
    kept = [c for c in df.columns if c not in ("host", "path", "rule", "risk", "verdict", *FEATURES) or c == url]
    parts = df.select(*kept).withColumns({"host": host, "path": path})
    rule, action = rule_for(rules)
    scored = model.transform(_assembler().transform(_features(parts, url, SUFFIX_SHARES)))
    risk = F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("probability")[1])
    guess = F.when(F.col("risk") >= 0.5, BLOCK).otherwise(ALLOW)
    return (scored.withColumn("risk", risk)
            .select(*kept, "host", "path", rule.alias("rule"), "risk", F.coalesce(action, guess).alias("verdict")))
