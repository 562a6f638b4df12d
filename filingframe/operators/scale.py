"""Feature standardization with statistics taken from the training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardize(df: DataFrame, columns: Sequence[str], stats_from: DataFrame | None = None) -> DataFrame:
    """Replace each column by (x - mean) / population standard deviation.

    The statistics come from ``stats_from`` (the training rows) or ``df``: one aggregate row
    with two numbers per column. A constant column gives 0.
    """
    src = stats_from if stats_from is not None else df
    stats = src.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                    *[F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        mean, std = stats[f"m{i}"], stats[f"s{i}"]
        if mean is None or not std:
            out[c] = F.lit(0.0)
        else:
            out[c] = (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(std))
    return df.withColumns(out)
