"""Ranked vocabularies and fixed-length id encodings of token arrays.

A vocabulary holds id 0 for padding (''), id 1 for unknown words ('[UNK]'), then the V - 2
most frequent tokens, ties broken by token in code-point order. Its size is bounded by V,
and the joins that encode and decode text leave its distribution to the optimizer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingframe.functions.text import PADDING_TOKEN, UNKNOWN_TOKEN

PAD_ID, UNK_ID = 0, 1


def build_vocabulary(texts: DataFrame, tokens_col: str, size: int) -> DataFrame:
    """(token_id int, token string, freq bigint) from token arrays, counting every occurrence.

    Token counts combine map-side; the ranking keeps a top-(size - 2) per partition before
    one bounded merge.
    """
    if size < 2:
        raise ValueError("a vocabulary has room for padding and unknown words at least")
    counts = (texts.select(F.explode(tokens_col).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("freq")))
    top = counts.orderBy(F.desc("freq"), F.asc("token")).limit(size - 2)
    # a window over at most size - 2 rows
    ranked = top.select((F.row_number().over(Window.orderBy(F.desc("freq"), F.asc("token"))) + 1).cast("int").alias("token_id"),
                        "token", F.col("freq").cast("bigint").alias("freq"))
    spark = texts.sparkSession
    specials = spark.createDataFrame([(PAD_ID, PADDING_TOKEN, 0), (UNK_ID, UNKNOWN_TOKEN, 0)],
                                     T.StructType([T.StructField("token_id", T.IntegerType(), False),
                                                   T.StructField("token", T.StringType(), False),
                                                   T.StructField("freq", T.LongType(), False)]))
    return specials.unionByName(ranked)


def encode(df: DataFrame, tokens_col: str, vocab: DataFrame, length: int, keys: Sequence[str],
           out_col: str = "ids") -> DataFrame:
    """Ids of the first ``length`` tokens (1 for unknown), right-padded with 0 to ``length``.

    Tokens are exploded with their position, looked up in the vocabulary and
    gathered back per key. When ``df`` is already partitioned by a prefix of ``keys``, as
    the clean panel is, the gathering needs no further shuffle.
    """
    words = vocab.where(F.col("token_id") > UNK_ID).select("token", "token_id")
    exploded = df.select(*keys, F.posexplode_outer(F.slice(F.col(tokens_col), 1, length)).alias("pos", "token"))
    looked_up = exploded.join(words, "token", "left")
    item = F.when(F.col("pos").isNotNull(), F.struct("pos", F.coalesce("token_id", F.lit(UNK_ID)).alias("id")))
    gathered = looked_up.groupBy(*keys).agg(F.sort_array(F.collect_list(item)).alias("__items"))
    ids = F.transform("__items", lambda s: s["id"])
    padded = F.concat(ids, F.array_repeat(F.lit(PAD_ID), F.lit(length) - F.size(ids)))
    return gathered.select(*keys, padded.cast(T.ArrayType(T.IntegerType())).alias(out_col))


def decode(df: DataFrame, ids_col: str, vocab: DataFrame, keys: Sequence[str], out_col: str = "text") -> DataFrame:
    """Space-joined tokens of the non-zero ids, in order; id 1 shows '[UNK]'."""
    exploded = df.select(*keys, F.posexplode_outer(ids_col).alias("pos", "token_id"))
    named = exploded.join(vocab.select("token_id", "token"), "token_id", "left")
    item = F.when(F.col("token_id") != PAD_ID, F.struct("pos", F.coalesce("token", F.lit(UNKNOWN_TOKEN)).alias("token")))
    gathered = named.groupBy(*keys).agg(F.sort_array(F.collect_list(item)).alias("__items"))
    return gathered.select(*keys, F.array_join(F.transform("__items", lambda s: s["token"]), " ").alias(out_col))


def adjacent_pairs(df: DataFrame, ids_col: str) -> DataFrame:
    """One row per adjacent (src, dst) id pair of every sequence."""
    ids = F.col(ids_col)
    n = F.size(ids) - 1
    pairs = F.arrays_zip(F.slice(ids, 1, n).alias("src"), F.slice(ids, 2, n).alias("dst"))
    return df.select(F.inline(pairs)).select(F.col("src").cast("int"), F.col("dst").cast("int"))


def transitions(df: DataFrame, ids_col: str) -> DataFrame:
    """(src, dst, n, p): pair counts and their share of the source's pairs.

    Per-source totals have at most one row per vocabulary id and are broadcast back.
    """
    counts = adjacent_pairs(df, ids_col).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("src").agg(F.sum("n").alias("__total"))
    return (counts.join(F.broadcast(totals), "src")
            .select("src", "dst", "n", (F.col("n") / F.col("__total")).alias("p")))


def next_token_table(trans: DataFrame) -> DataFrame:
    """Transitions to real words only (dst > 1), renormalised, with cumulative probability.

    The running sum is per source, over at most one row per vocabulary id.
    """
    kept = trans.where(F.col("dst") > UNK_ID).select("src", "dst", "n")
    totals = kept.groupBy("src").agg(F.sum("n").alias("__total"))
    with_p = kept.join(F.broadcast(totals), "src").withColumn("p", F.col("n") / F.col("__total"))
    w = Window.partitionBy("src").orderBy("dst").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # a running count over the exact total, so the last cumulative value is exactly 1
    return with_p.select("src", "dst", "n", "p", (F.sum("n").over(w) / F.col("__total")).alias("cum_p"))
