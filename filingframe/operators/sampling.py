"""Seeded random selection that does not depend on partitioning.

Every draw uses ``functions.hashing.uniform(seed, key)``, so reruns, retries and different
partition counts select the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingframe.functions.hashing import uniform
from filingframe.operators.ranking import rank_by_uniform

DEFAULT_SEED = 42


def sample_fraction(df: DataFrame, fraction: float, key_cols: Sequence[str], seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep each row independently with probability ``fraction``, without replacement."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(uniform(seed, *key_cols) < F.lit(fraction))


def sample_n(df: DataFrame, n: int, key_cols: Sequence[str], seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, rows) rows chosen uniformly without replacement.

    The rows with the n smallest hashes are kept. Ranking is bucketed by hash range, so only
    the buckets that can hold one of the first n rows are sorted, and no task receives more
    than its bucket.
    """
    with_u = df.withColumn("__u", uniform(seed, *key_cols))
    return rank_by_uniform(with_u, "__u", key_cols, rank_col="__rank", limit=n).drop("__u", "__rank")


def random_per_entity(df: DataFrame, entity: str = "ein", tiebreak: Sequence[str] = ("tax_year",),
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """One whole row per entity, chosen uniformly among its rows.

    ``row_number() == 1`` over the entity lets Spark insert a partial group limit before the
    shuffle, so each input partition sends at most one row per entity.
    """
    u = uniform(seed, entity, *tiebreak)
    w = Window.partitionBy(entity).orderBy(u, *[F.col(c) for c in tiebreak])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
