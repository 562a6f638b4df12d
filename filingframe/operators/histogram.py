"""Fixed-edge histograms.

Bin i covers [edge_i, edge_{i+1}); the last bin also includes its upper edge; values outside
the edges are dropped and empty bins are returned with count 0. The bin of a value is found
with arithmetic on the first edge and the step, then corrected against the exact edges, so
fractional edges such as 10 + 0.2 * k agree with any other tool that computes them in double precision. Only
per-bin counts are shuffled, and they are combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def uniform_edges(first: float, step: float, n_bins: int) -> list[float]:
    """Edges first + step * k for k = 0..n_bins, in double precision."""
    return [first + step * k for k in range(n_bins + 1)]


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """The 0-based bin of ``value``, or null outside the edges."""
    n = len(edges) - 1
    first, last = float(edges[0]), float(edges[-1])
    step = (last - first) / n
    v = value.cast("double")
    arr = F.array(*[F.lit(float(e)) for e in edges])
    guess = F.least(F.lit(n - 1), F.greatest(F.lit(0), F.floor((v - F.lit(first)) / F.lit(step)).cast("int")))
    lo = F.element_at(arr, guess + 1)
    hi = F.element_at(arr, guess + 2)
    corrected = (F.when(v < lo, guess - 1)
                 .when((v >= hi) & (guess < n - 1), guess + 1)
                 .otherwise(guess))
    return F.when(v.isNull() | v.isNaN() | (v < first) | (v > last), F.lit(None).cast("int")).otherwise(corrected)


def bins_frame(spark: SparkSession, edges: Sequence[float], groups: Sequence[str] | None = None,
               group_col: str = "segment") -> DataFrame:
    """The bin table (bin, lo, hi), optionally for each group. Its size is set by the edges."""
    rows = [(i, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)]
    schema = T.StructType([T.StructField("bin", T.IntegerType(), False),
                           T.StructField("lo", T.DoubleType(), False),
                           T.StructField("hi", T.DoubleType(), False)])
    if groups is None:
        return spark.createDataFrame(rows, schema)
    gschema = T.StructType([T.StructField(group_col, T.StringType(), False), *schema.fields])
    return spark.createDataFrame([(g, *r) for g in groups for r in rows], gschema)


def histogram(df: DataFrame, value: str | Column, edges: Sequence[float],
              group_col: str | None = None, groups: Sequence[str] | None = None) -> DataFrame:
    """Counts per bin (and per group when ``group_col`` is given) over every bin."""
    v = F.col(value) if isinstance(value, str) else value
    keys = [group_col] if group_col else []
    binned = df.select(*keys, bin_index(v, edges).alias("bin")).where(F.col("bin").isNotNull())
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    bins = bins_frame(spark, edges, groups, group_col or "segment") if group_col else bins_frame(spark, edges)
    # both sides are bounded by the number of bins
    out = (bins.join(F.broadcast(counts), on=[*keys, "bin"], how="left")
           .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")))
    return out.select(*keys, "bin", "lo", "hi", "count")
