"""Organizations that describe themselves alike."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingframe.functions.text import tokenize
from filingframe.operators.joins import join_by_use
from filingframe.plans.datasets import longest_mission_per_org
from filingframe.session import run_folder, stage

NEIGHBOURS = 10
BLOCK = 1_000  # missions that are compared with each other at once
TELLING_WORDS = 8
BLOCKS_IN_TASK = 10
MATCHES = "ein string, neighbours array<string>, similarities array<double>"


def weigh_words(texts: DataFrame) -> DataFrame:
    """One row for each ``ein`` with ``words``: structs of weight, word and n, the heaviest first.

    A word counts by its number of occurrences times ln(N / n), where n of N texts hold it. Weights
    have length one. Texts whose words all weigh nothing are left out.
    """
    total = texts.count()
    uses = texts.select("ein", F.explode("tokens").alias("word")).groupBy("ein", "word").agg(F.count("*").alias("times"))
    known = uses.groupBy("word").agg(F.count("*").alias("n")).withColumn("uses", F.col("n"))
    weighed = join_by_use(uses, known, "word", total).withColumn("weight", F.col("times") * F.log(F.lit(float(total)) / F.col("n")))
    vectors = weighed.where("weight > 0").groupBy("ein").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"),
        F.sort_array(F.collect_list(F.struct("weight", "word", "n")), asc=False).alias("words"))
    unit = F.transform("words", lambda w: F.struct((w.weight / F.col("length")).alias("weight"), w.word.alias("word"), w.n.alias("n")))
    return vectors.select("ein", unit.alias("words"))


def in_order(vectors: DataFrame) -> DataFrame:
    """(key, ein, word, weight): each mission under several orders of its telling words.

    A key names the telling words from some word on, the rarest first, also with the one after that word left
    out. So missions that are alike stand close together under some key, even where one has a word of its own.
    The number of keys has a bound that does not depend on how many missions share a word.
    """
    telling = F.transform(F.array_sort(F.transform(F.slice("words", 1, TELLING_WORDS), lambda w: F.struct(w.n, w.word))), lambda w: w.word)
    rest = lambda start: F.slice("telling", start, TELLING_WORDS)
    both = lambda at: F.array(rest(at), F.concat(F.slice("telling", at, 1), rest(at + 2)))
    keys = F.transform(F.flatten(F.transform(F.sequence(F.lit(1), F.size("telling")), both)), lambda k: F.array_join(k, " "))
    return vectors.withColumn("telling", telling).select(
        F.explode(F.array_distinct(keys)).alias("key"), "ein", F.col("words.word").alias("word"), F.col("words.weight").alias("weight"))


def nearest(count: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that finds the most similar others for each mission of a block."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("ein")
        size = len(rows)
        if size < 2:
            return pd.DataFrame({"ein": [], "neighbours": [], "similarities": []}, dtype=object)
        owner = np.repeat(np.arange(size), rows["word"].map(len))
        column, _ = pd.factorize(np.concatenate(rows["word"].to_numpy()))
        weight = np.concatenate(rows["weight"].to_numpy())
        shared = np.bincount(column)[column] > 1  # a word of one mission adds to no product
        column, _ = pd.factorize(column[shared])
        matrix = np.zeros((size, column.max(initial=0) + 1))
        matrix[owner[shared], column] = weight[shared]
        alike = matrix @ matrix.T
        np.fill_diagonal(alike, -1)
        best = np.argpartition(-alike, min(count, size - 1) - 1, axis=1)[:, :count]
        ein = rows["ein"].to_numpy()
        return pd.DataFrame({"ein": ein, "neighbours": list(ein[best]),
                             "similarities": list(np.minimum(np.take_along_axis(alike, best, 1), 1.0))})

    return run


def compare_blocks(compare: Callable[[pd.DataFrame], pd.DataFrame],
                   block: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that cuts sorted missions into blocks and gives each of them to ``compare``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = None
        for batch in batches:
            rows = batch if rows is None else pd.concat([rows, batch])
            while len(rows) >= 2 * block:
                yield compare(rows[:block])
                rows = rows[block:]
        if rows is not None:
            middle = len(rows) // 2 if len(rows) > block else len(rows)
            yield compare(rows[:middle])
            yield compare(rows[middle:])

    return run


def similar_texts(texts: DataFrame, folder: str, count: int = NEIGHBOURS, block: int = BLOCK) -> DataFrame:
    """For each ``ein`` the others whose ``tokens`` are most alike, by the cosine of their word weights.

    Only missions that stand close together in an order of telling words are compared, so a few of the exact
    neighbours may be missed.
    """
    vectors = stage(weigh_words(texts), f"{folder}/vectors")
    parts = vectors.count() * 2 * TELLING_WORDS // (block * BLOCKS_IN_TASK) + 1
    ordered = in_order(vectors).repartitionByRange(parts, "key", "ein").sortWithinPartitions("key", "ein")
    found = ordered.select("ein", "word", "weight").mapInPandas(compare_blocks(nearest(count), block), MATCHES).repartition("ein")
    pairs = found.select("ein", F.inline(F.arrays_zip(F.col("neighbours").alias("neighbour"), F.col("similarities").alias("similarity"))))
    once = pairs.where("similarity > 0").groupBy("ein", "neighbour").agg(F.max("similarity").alias("similarity"))
    rank = F.row_number().over(Window.partitionBy("ein").orderBy(F.desc("similarity"), "neighbour"))
    return once.withColumn("rank", rank).where(F.col("rank") <= count).select("ein", "rank", "neighbour", "similarity")


def similar_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each organization, the ten others with the most similar missions."""
    folder = run_folder(spark, "similar_missions")
    texts = stage(longest_mission_per_org(spark, data_dir).select("ein", tokenize(F.col("mission")).alias("tokens")), f"{folder}/texts")
    return similar_texts(texts, folder)
