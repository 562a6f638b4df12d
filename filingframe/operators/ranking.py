"""Distributed global ranks and running sums.

A global row number needs a total order over the whole table; a window without a partition
would send every row to one task. Instead rows are bucketed by the range of the ordering
value, the buckets' sizes (a table of at most ``n_buckets`` rows) are turned into offsets,
and each bucket ranks its own rows. When the ordering value is the uniform hash of
``functions.hashing`` the buckets are balanced by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def _bucket(u: Column, n_buckets: int) -> Column:
    return F.least(F.lit(n_buckets - 1), F.greatest(F.lit(0), F.floor(u * F.lit(n_buckets)).cast("int")))


def bucket_offsets(df: DataFrame, u_col: str, n_buckets: int, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Rows before each bucket (``offset``) and the total (``total``), per partition key.

    The result has at most ``n_buckets`` rows per partition key.
    """
    counts = (df.select(*partition_cols, _bucket(F.col(u_col), n_buckets).alias("__bucket"))
              .groupBy(*partition_cols, "__bucket").agg(F.count(F.lit(1)).alias("__bn")))
    w = Window.partitionBy(*partition_cols).orderBy("__bucket")
    return (counts
            .withColumn("__offset", F.coalesce(F.sum("__bn").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("__total", F.sum("__bn").over(Window.partitionBy(*partition_cols))))


def rank_by_uniform(df: DataFrame, u_col: str, tiebreak: Sequence[str], rank_col: str = "rank",
                    n_buckets: int = DEFAULT_BUCKETS, partition_cols: Sequence[str] = (),
                    limit: int | None = None, total_col: str | None = None) -> DataFrame:
    """Add a 0-based rank in ascending ``u_col`` order (ties by ``tiebreak``).

    ``u_col`` must lie in [0, 1). ``limit`` keeps only ranks below it, and buckets that start
    past the limit are dropped before ranking. ``total_col`` adds the number of rows.
    """
    offsets = bucket_offsets(df, u_col, n_buckets, partition_cols)
    if limit is not None:
        offsets = offsets.where(F.col("__offset") < limit)
    # offsets hold at most n_buckets rows per partition key
    joined = (df.withColumn("__bucket", _bucket(F.col(u_col), n_buckets))
              .join(F.broadcast(offsets) if not partition_cols else offsets,
                    on=[*partition_cols, "__bucket"], how="inner"))
    w = Window.partitionBy(*partition_cols, "__bucket").orderBy(F.col(u_col), *[F.col(c) for c in tiebreak])
    ranked = joined.withColumn(rank_col, (F.col("__offset") + F.row_number().over(w) - 1).cast("bigint"))
    if limit is not None:
        ranked = ranked.where(F.col(rank_col) < limit)
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("__total"))
    return ranked.drop("__bucket", "__bn", "__offset", "__total")


def running_totals(df: DataFrame, value: str, sum_cols: Sequence[str], partition_cols: Sequence[str],
                   n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rank and inclusive running sums per key, from the largest ``value`` down.

    Adds ``rank`` (0-based), ``cum_<c>`` and ``total_<c>`` for every column of ``sum_cols``.
    Buckets follow the quantiles of the values, so crowded ranges are split as finely as
    sparse ones, and each bucket sums its own rows on top of the totals of those before it.
    """
    keys = list(partition_cols)
    shares = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*keys).agg(F.percentile_approx(value, shares, 20 * n_buckets).alias("__bounds"))
    placed = df.join(bounds, keys).withColumn(
        "__bucket", F.size(F.filter("__bounds", lambda b: b > F.col(value)))).drop("__bounds")
    sums = [F.sum(c).alias(f"__s_{c}") for c in sum_cols]
    per_bucket = placed.groupBy(*keys, "__bucket").agg(F.count(F.lit(1)).alias("__n"), *sums)
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__rows_before"),
        *[F.coalesce(F.sum(f"__s_{c}").over(before), F.lit(0)).alias(f"__off_{c}") for c in sum_cols],
        *[F.sum(f"__s_{c}").over(whole).alias(f"total_{c}") for c in sum_cols])
    ordered = Window.partitionBy(*keys, "__bucket").orderBy(F.desc(value))
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = placed.join(offsets, [*keys, "__bucket"]).withColumn(
        "rank", (F.col("__rows_before") + F.row_number().over(ordered) - 1).cast("bigint"))
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"__off_{c}") + F.sum(c).over(upto))
    return out.drop("__bucket", "__rows_before", *[f"__off_{c}" for c in sum_cols])
