"""Word pairs that missions use as phrases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.functions.text import tokenize
from filingframe.plans.datasets import LONGEST_MISSION_PER_ORG_SQL, longest_mission_per_org
from filingframe.plans.text import TOKENS_SQL
from filingframe.session import run_folder, stage

STOP_WORDS = ("a", "an", "and", "are", "as", "at", "by", "for", "from", "in", "is", "of", "on", "or", "our", "that", "the",
              "to", "we", "with")
LEAST_SCORE = 30.0


def pair_counts(texts: DataFrame, tokens: str = "tokens") -> DataFrame:
    """How often each word directly follows each other word."""
    pairs = F.zip_with(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))),
                       F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
                       lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    return texts.select(F.inline(pairs)).groupBy("first", "second").agg(F.count("*").alias("count"))


def log_likelihood(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Twice the log likelihood ratio of a word pair against two words that don't attract each other."""
    rows, columns = (first, total - first), (second, total - second)
    cells = ((both, 0, 0), (first - both, 0, 1), (second - both, 1, 0), (total - first - second + both, 1, 1))
    terms = [F.when(seen > 0, seen * F.log(seen.cast("double") * total / (rows[i].cast("double") * columns[j]))).otherwise(0.0)
             for seen, i, j in cells]
    return 2 * sum(terms[1:], terms[0])


def phrases(counts: DataFrame, stop_words: Sequence[str] = STOP_WORDS, least: float = LEAST_SCORE) -> DataFrame:
    """Pairs of ``counts`` that stand together more often than chance would have them."""
    total = F.lit(counts.agg(F.sum("count")).first()[0] or 0)
    starts = counts.groupBy("first").agg(F.sum("count").alias("starts"))
    ends = counts.groupBy("second").agg(F.sum("count").alias("ends"))
    stop = F.col("first").isin(*stop_words) | F.col("second").isin(*stop_words)
    scored = counts.where(~stop).join(starts, "first").join(ends, "second").withColumn(
        "score", log_likelihood(F.col("count"), F.col("starts"), F.col("ends"), total))
    frequent = F.col("count") * total.cast("double") > F.col("starts").cast("double") * F.col("ends")
    return scored.where(frequent & (F.col("score") > least)).select("first", "second", "count", "score")


def mission_phrases(spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Phrases of the missions, strongest first."""
    texts = longest_mission_per_org(spark, data_dir).select(tokenize(F.col("mission")).alias("tokens"))
    counts = stage(pair_counts(texts), f"{run_folder(spark, 'mission_phrases')}/counts")
    return phrases(counts, stop_words).orderBy(F.desc("score"), "first", "second")


_LONGEST = LONGEST_MISSION_PER_ORG_SQL.replace("SELECT ein, tax_year, mission,", ", longest AS (SELECT ein, tax_year, mission,", 1) + ")"
_WORDS = ", ".join(f"'{w}'" for w in STOP_WORDS)
MISSION_PHRASES_SQL = _LONGEST + f"""
, texts AS (SELECT {TOKENS_SQL} AS t FROM longest),
pairs AS (SELECT unnest(list_zip(t[:-2], t[2:])) AS p FROM texts WHERE len(t) > 1),
c AS (SELECT p[1] AS first, p[2] AS second, count(*)::BIGINT AS o FROM pairs GROUP BY ALL),
m AS (SELECT *, (sum(o) OVER (PARTITION BY first))::DOUBLE AS r, (sum(o) OVER (PARTITION BY second))::DOUBLE AS k,
             (sum(o) OVER ())::DOUBLE AS n FROM c),
s AS (SELECT first, second, o, o > r * k / n AS often,
             2 * (o * ln(o * n / (r * k))
                  + CASE WHEN r > o THEN (r - o) * ln((r - o) * n / (r * (n - k))) ELSE 0 END
                  + CASE WHEN k > o THEN (k - o) * ln((k - o) * n / ((n - r) * k)) ELSE 0 END
                  + CASE WHEN n - r - k + o > 0 THEN (n - r - k + o) * ln((n - r - k + o) * n / ((n - r) * (n - k))) ELSE 0 END) AS score
      FROM m)
SELECT first, second, o AS count, score FROM s
WHERE often AND score > {LEAST_SCORE} AND first NOT IN ({_WORDS}) AND second NOT IN ({_WORDS})
ORDER BY score DESC, first, second
"""
