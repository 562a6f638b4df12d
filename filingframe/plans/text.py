"""Mission text jobs: tokens, vocabularies, encodings, word statistics and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingframe.functions.text import tokenize
from filingframe.operators import vocabulary as voc
from filingframe.operators.ranking import rank_by_uniform
from filingframe.operators.sampling import DEFAULT_SEED
from filingframe.functions.hashing import uniform, uniform_sql
from filingframe.plans.explore import entity_rows, entity_rows_cte, sample_missions
from filingframe.plans.panel import panel
from filingframe.plans.sql import clean_panel_cte

VOCAB_SIZE = 2000
SEQUENCE_LENGTH = 50
BATCH_SIZE = 64
TREND_WORDS = ("youth", "elderly", "children", "adults", "women", "families")
TREND_YEARS = tuple(range(2009, 2020))
CHANGE_FROM, CHANGE_TO = 2010, 2018
CHANGE_IDS = (10, 199)
CLOUD_WORDS = 200
CLOUD_SAMPLE = 30000
KEYS = ("ein", "tax_year")


def tokenized_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel(spark, data_dir).select(*KEYS, tokenize(F.col("mission")).alias("tokens"))


def tokenize_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of every cleaned mission."""
    return tokenized_panel(spark, data_dir)


PUNCT_SQL = "[!\"#$%&''()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~]"
TOKENS_SQL = ("list_filter(regexp_split_to_array(regexp_replace(translate(mission, "
              "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), "
              f"'{PUNCT_SQL}', '', 'g'), '[ \\t\\n\\r\\f\\x0B]+'), lambda x: x <> '')")
TOKENIZE_MISSIONS_SQL = clean_panel_cte(["mission"]) + f"""
SELECT ein, tax_year, {TOKENS_SQL} AS tokens FROM panel
"""


def entity_texts(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One random cleaned filing per organization, tokenized."""
    return entity_rows(spark, data_dir, seed).select(*KEYS, tokenize(F.col("mission")).alias("tokens"))


def mission_vocabulary(spark: SparkSession, data_dir: str, size: int = VOCAB_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """The ranked vocabulary of one random mission per organization."""
    return voc.build_vocabulary(entity_texts(spark, data_dir, seed), "tokens", size)


_VOCAB_CTES = f"""
, toks AS (SELECT unnest({TOKENS_SQL}) AS token FROM entity),
c AS (SELECT token, count(*) AS freq FROM toks GROUP BY token),
top AS (SELECT token, freq, row_number() OVER (ORDER BY freq DESC, token) AS k FROM c)"""
_VOCAB_SELECT = f"""
SELECT 0 AS token_id, '' AS token, 0::BIGINT AS freq
UNION ALL SELECT 1, '[UNK]', 0
UNION ALL SELECT (k + 1)::INTEGER, token, freq::BIGINT FROM top WHERE k <= {VOCAB_SIZE - 2}
"""
MISSION_VOCABULARY_SQL = entity_rows_cte(["mission"]) + _VOCAB_CTES + _VOCAB_SELECT


def _encoded_sql(rows_cte: str, length: int = SEQUENCE_LENGTH) -> str:
    """CTEs ``vocab`` and ``encoded`` (ein, tax_year, ids) over the rows of ``rows_cte``."""
    return entity_rows_cte(["mission"]) + _VOCAB_CTES + f"""
, vocab AS ({_VOCAB_SELECT}),
rows_in AS ({rows_cte}),
p AS (SELECT ein, tax_year, {TOKENS_SQL}[1:{length}] AS toks FROM rows_in),
e AS (SELECT ein, tax_year, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS pos FROM p),
l AS (SELECT e.ein, e.tax_year, list(coalesce(v.token_id, 1) ORDER BY e.pos) AS ids
      FROM e LEFT JOIN vocab v ON v.token = e.token AND v.token_id > 1 GROUP BY e.ein, e.tax_year),
encoded AS (SELECT p.ein, p.tax_year, list_resize(coalesce(l.ids, []::INTEGER[]), {length}, 0)::INTEGER[] AS ids
            FROM p LEFT JOIN l ON l.ein = p.ein AND l.tax_year = p.tax_year)"""


def encode_missions(spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH, size: int = VOCAB_SIZE,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Every cleaned mission as ``length`` vocabulary ids."""
    vocab = mission_vocabulary(spark, data_dir, size, seed)
    return voc.encode(tokenized_panel(spark, data_dir), "tokens", vocab, length, KEYS)


ENCODE_MISSIONS_SQL = _encoded_sql("SELECT ein, tax_year, mission FROM panel") + """
SELECT ein, tax_year, ids FROM encoded
"""


def decode_missions(spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH, size: int = VOCAB_SIZE,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Encoded missions turned back into words."""
    vocab = mission_vocabulary(spark, data_dir, size, seed)
    encoded = voc.encode(tokenized_panel(spark, data_dir), "tokens", vocab, length, KEYS)
    return voc.decode(encoded, "ids", vocab, KEYS)


DECODE_MISSIONS_SQL = _encoded_sql("SELECT ein, tax_year, mission FROM panel") + """
, d AS (SELECT ein, tax_year, unnest(ids) AS id, unnest(range(1, len(ids) + 1)) AS pos FROM encoded)
SELECT enc.ein, enc.tax_year, coalesce(string_agg(v.token, ' ' ORDER BY d.pos), '') AS text
FROM encoded enc LEFT JOIN d ON d.ein = enc.ein AND d.tax_year = enc.tax_year AND d.id <> 0
LEFT JOIN vocab v ON v.token_id = d.id
GROUP BY enc.ein, enc.tax_year
"""


def encoded_entity_texts(spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH, size: int = VOCAB_SIZE,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """The texts the vocabulary was fitted on (one per organization), encoded."""
    texts = entity_texts(spark, data_dir, seed)
    vocab = voc.build_vocabulary(texts, "tokens", size)
    return voc.encode(texts, "tokens", vocab, length, KEYS)


def transition_probabilities(spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH,
                             size: int = VOCAB_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """First-order transition probabilities between adjacent ids, padding and unknown included."""
    return voc.transitions(encoded_entity_texts(spark, data_dir, length, size, seed), "ids")


_ENTITY_ENCODED = _encoded_sql("SELECT ein, tax_year, mission FROM entity")
_TRANSITIONS_CTE = _ENTITY_ENCODED + f"""
, pairs AS (SELECT unnest(ids[1:{SEQUENCE_LENGTH - 1}]) AS src, unnest(ids[2:{SEQUENCE_LENGTH}]) AS dst FROM encoded),
trans AS (SELECT src, dst, count(*) AS n FROM pairs GROUP BY src, dst)"""
TRANSITION_PROBABILITIES_SQL = _TRANSITIONS_CTE + """
SELECT src::INTEGER AS src, dst::INTEGER AS dst, n::BIGINT AS n, n::DOUBLE / sum(n) OVER (PARTITION BY src) AS p FROM trans
"""


def next_token_table(spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH,
                     size: int = VOCAB_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """The table a text sampler draws from: real-word targets, renormalised and cumulative."""
    return voc.next_token_table(transition_probabilities(spark, data_dir, length, size, seed))


NEXT_TOKEN_TABLE_SQL = _TRANSITIONS_CTE + """
, kept AS (SELECT * FROM trans WHERE dst > 1)
SELECT src::INTEGER AS src, dst::INTEGER AS dst, n::BIGINT AS n, n::DOUBLE / sum(n) OVER (PARTITION BY src) AS p,
       sum(n) OVER (PARTITION BY src ORDER BY dst ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE
         / sum(n) OVER (PARTITION BY src) AS cum_p
FROM kept
"""


def shifted(encoded: DataFrame, length: int) -> DataFrame:
    return encoded.select("ein", F.slice("ids", 1, length - 1).alias("input_ids"),
                          F.slice("ids", 2, length - 1).alias("target_ids"))


def shifted_pairs(spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH, size: int = VOCAB_SIZE,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Next-token training pairs: each sequence without its last id, and without its first."""
    return shifted(encoded_entity_texts(spark, data_dir, length, size, seed), length)


SHIFTED_PAIRS_SQL = _ENTITY_ENCODED + f"""
SELECT ein, ids[1:{SEQUENCE_LENGTH - 1}] AS input_ids, ids[2:{SEQUENCE_LENGTH}] AS target_ids FROM encoded
"""


def batches(pairs: DataFrame, batch_size: int = BATCH_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Shuffle rows, number full batches in that order and drop the incomplete last batch."""
    with_u = pairs.withColumn("__u", uniform(seed, "ein"))
    ranked = rank_by_uniform(with_u, "__u", ["ein"], rank_col="__rank", total_col="__n")
    full = F.floor(F.col("__n") / batch_size)
    return (ranked.where(F.floor(F.col("__rank") / batch_size) < full)
            .select("ein", F.floor(F.col("__rank") / batch_size).cast("bigint").alias("batch_id"),
                    (F.col("__rank") % batch_size).cast("int").alias("pos"), "input_ids", "target_ids"))


def training_batches(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Shuffled next-token pairs in full batches, for export to a trainer."""
    return batches(shifted_pairs(spark, data_dir, seed=seed), batch_size, seed + 7)


def word_shares(panel_df: DataFrame, words: Sequence[str], years: Sequence[int], length: int = SEQUENCE_LENGTH) -> DataFrame:
    """(word, tax_year, rows, with_word, share) for every word and year in the lists.

    One aggregate by year counts the filings and, for each word, those whose first ``length``
    tokens hold it. The list of years keeps a year without filings.
    """
    rows = (panel_df.where(F.col("tax_year").isin(*years))
            .select("tax_year", F.slice(tokenize(F.col("mission")), 1, length).alias("toks")))
    counts = rows.groupBy("tax_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*[F.count_if(F.array_contains("toks", w)) for w in words]).alias("hits"))
    listed = panel_df.sparkSession.createDataFrame([(int(y),) for y in years], "tax_year int")
    named = F.array(*map(F.lit, words))
    out = (listed.join(counts, "tax_year", "left")
           .select("tax_year", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "hits",
                   F.posexplode(named).alias("at", "word"))
           .select("word", "tax_year", "rows", F.coalesce(F.get("hits", F.col("at")), F.lit(0)).cast("bigint").alias("with_word")))
    return out.withColumn("share", F.when(F.col("rows") > 0, F.col("with_word") / F.col("rows")))


def word_popularity(spark: SparkSession, data_dir: str, word: str = "youth",
                    years: Sequence[int] = TREND_YEARS) -> DataFrame:
    """Per tax year, the share of cleaned filings whose first 50 tokens include ``word``."""
    return word_shares(panel(spark, data_dir), [word], years)


TRAINING_BATCHES_SQL = _ENTITY_ENCODED + f"""
, pairs AS (SELECT ein, ids[1:{SEQUENCE_LENGTH - 1}] AS input_ids, ids[2:{SEQUENCE_LENGTH}] AS target_ids FROM encoded),
ranked AS (SELECT *, row_number() OVER (ORDER BY {uniform_sql(DEFAULT_SEED + 7, "coalesce(ein, '')")}, ein) - 1 AS k,
                  count(*) OVER () AS n FROM pairs)
SELECT ein, (k // {BATCH_SIZE})::BIGINT AS batch_id, (k % {BATCH_SIZE})::INTEGER AS pos, input_ids, target_ids
FROM ranked WHERE k // {BATCH_SIZE} < n // {BATCH_SIZE}
"""


def _shares_sql(words: Sequence[str], years: Sequence[int]) -> str:
    wl = ", ".join(f"'{w}'" for w in words)
    yl = ", ".join(str(y) for y in years)
    return clean_panel_cte(["mission"]) + f"""
, t AS (SELECT tax_year, list_distinct({TOKENS_SQL}[1:{SEQUENCE_LENGTH}]) AS toks FROM panel WHERE tax_year IN ({yl})),
y AS (SELECT unnest([{yl}]) AS tax_year), w AS (SELECT unnest([{wl}]) AS word),
tot AS (SELECT tax_year, count(*) AS rows FROM t GROUP BY tax_year),
hit AS (SELECT t.tax_year, w.word, count(*) AS with_word FROM t, w WHERE list_contains(t.toks, w.word) GROUP BY 1, 2)
SELECT w.word, y.tax_year::INTEGER AS tax_year, coalesce(tot.rows, 0)::BIGINT AS rows,
       coalesce(hit.with_word, 0)::BIGINT AS with_word,
       CASE WHEN coalesce(tot.rows, 0) > 0 THEN coalesce(hit.with_word, 0)::DOUBLE / tot.rows END AS share
FROM y CROSS JOIN w LEFT JOIN tot ON tot.tax_year = y.tax_year
LEFT JOIN hit ON hit.tax_year = y.tax_year AND hit.word = w.word
"""


WORD_POPULARITY_SQL = _shares_sql(["youth"], TREND_YEARS)


def word_trends(spark: SparkSession, data_dir: str, words: Sequence[str] = TREND_WORDS,
                years: Sequence[int] = TREND_YEARS) -> DataFrame:
    """Year-by-word table of word popularity for the chosen words."""
    shares = word_shares(panel(spark, data_dir), words, years)
    wide = shares.groupBy("tax_year").pivot("word", list(words)).agg(F.first("share"))
    return wide.select("tax_year", *[F.col(w).cast("double").alias(w) for w in words]).orderBy("tax_year")


WORD_TRENDS_SQL = f"""
WITH s AS ({_shares_sql(TREND_WORDS, TREND_YEARS)})
SELECT tax_year, """ + ", ".join(f"max(share) FILTER (WHERE word = '{w}') AS {w}" for w in TREND_WORDS) + """
FROM s GROUP BY tax_year ORDER BY tax_year
"""


def popularity_change(spark: SparkSession, data_dir: str, size: int = VOCAB_SIZE, seed: int = DEFAULT_SEED,
                      ids: tuple[int, int] = CHANGE_IDS, years: tuple[int, int] = (CHANGE_FROM, CHANGE_TO)) -> DataFrame:
    """Relative change of word popularity between two tax years for a band of vocabulary ranks."""
    vocab = mission_vocabulary(spark, data_dir, size, seed).where(F.col("token_id").between(*ids))
    y0, y1 = years
    rows = (panel(spark, data_dir).where(F.col("tax_year").isin(y0, y1))
            .select("tax_year", F.array_distinct(F.slice(tokenize(F.col("mission")), 1, SEQUENCE_LENGTH)).alias("toks")))
    # a null token stands for the filing itself, so its counts are the years' totals
    band = vocab.select("token", F.col("token_id").cast("int").alias("token_id"))
    band = band.unionByName(spark.createDataFrame([(None, None)], "token string, token_id int"))
    counts = (rows.select("tax_year", F.explode(F.array_append("toks", F.lit(None).cast("string"))).alias("word"))
              .groupBy("word").agg(*[F.count_if(F.col("tax_year") == y).alias(f"n{y}") for y in years]))
    found = band.join(counts, band.token.eqNullSafe(counts.word), "left")
    everything = Window.partitionBy()  # as many rows as the band has words
    shares = []
    for y in years:
        total = F.max(F.when(F.col("token").isNull(), F.col(f"n{y}"))).over(everything)
        shares.append(F.when(total > 0, F.coalesce(f"n{y}", F.lit(0)) / total).alias(f"p{y}"))
    out = found.select("token", "token_id", *shares).where(F.col("token").isNotNull())
    change = F.when(F.col(f"p{y0}") > 0, (F.col(f"p{y1}") - F.col(f"p{y0}")) / F.col(f"p{y0}"))
    return out.withColumn("change", change).orderBy(F.asc_nulls_last("change"), "token")


POPULARITY_CHANGE_SQL = entity_rows_cte(["mission"]) + _VOCAB_CTES + f"""
, vocab AS ({_VOCAB_SELECT}),
band AS (SELECT token, token_id FROM vocab WHERE token_id BETWEEN {CHANGE_IDS[0]} AND {CHANGE_IDS[1]}),
docs AS (SELECT tax_year, list_distinct({TOKENS_SQL}[1:{SEQUENCE_LENGTH}]) AS toks FROM panel
         WHERE tax_year IN ({CHANGE_FROM}, {CHANGE_TO})),
tot AS (SELECT tax_year, count(*) AS n FROM docs GROUP BY tax_year),
hit AS (SELECT b.token, d.tax_year, count(*) AS h FROM docs d, band b WHERE list_contains(d.toks, b.token) GROUP BY 1, 2),
sh AS (SELECT b.token, b.token_id,
          (SELECT coalesce(max(h), 0) FROM hit WHERE hit.token = b.token AND hit.tax_year = {CHANGE_FROM})::DOUBLE
            / (SELECT n FROM tot WHERE tax_year = {CHANGE_FROM}) AS p{CHANGE_FROM},
          (SELECT coalesce(max(h), 0) FROM hit WHERE hit.token = b.token AND hit.tax_year = {CHANGE_TO})::DOUBLE
            / (SELECT n FROM tot WHERE tax_year = {CHANGE_TO}) AS p{CHANGE_TO}
       FROM band b)
SELECT token, token_id, p{CHANGE_FROM}, p{CHANGE_TO},
       CASE WHEN p{CHANGE_FROM} > 0 THEN (p{CHANGE_TO} - p{CHANGE_FROM}) / p{CHANGE_FROM} END AS change
FROM sh ORDER BY change ASC NULLS LAST, token
"""


def term_weights(spark: SparkSession, data_dir: str, n: int = CLOUD_SAMPLE, top: int = CLOUD_WORDS,
                 stop_words: Sequence[str] | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Frequency of the top words of sampled missions, scaled by the most frequent word."""
    stops = list(stop_words) if stop_words is not None else StopWordsRemover.loadDefaultStopWords("english")
    sample = sample_missions(spark, data_dir, n, seed)
    words = (sample.select(F.explode(tokenize(F.col("mission"))).alias("word"))
             .where((F.length("word") >= 2) & ~F.col("word").isin(*stops)))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    best = counts.orderBy(F.desc("count"), F.asc("word")).limit(top)
    # a window over at most ``top`` rows
    return best.select("word", "count", (F.col("count") / F.max("count").over(Window.partitionBy())).alias("weight")
                       ).orderBy(F.desc("count"), F.asc("word"))
