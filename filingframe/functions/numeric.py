"""Numeric column expressions: clipped ratios, signed logarithms and row-wise maxima."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clipped_ratio(num: Column, den: Column) -> Column:
    """num / den clipped to [-1, 1].

    A null on either side gives 0; a zero denominator gives the sign of the numerator, so
    5/0 is 1, -5/0 is -1 and 0/0 is 0. Nulls and zeros are tested before the division,
    because ``least(1, NULL)`` would give 1.
    """
    num_d = num.cast("double")
    den_d = den.cast("double")
    return (F.when(num.isNull() | den.isNull(), F.lit(0.0))
            .when(den_d == 0, F.signum(num_d))
            .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(num_d, den_d)))))


def signed_log(c: Column) -> Column:
    """sign(x) * ln(|x| + 1), as a double."""
    d = c.cast("double")
    return F.signum(d) * F.log1p(F.abs(d))


def row_max(*cols: Column | str) -> Column:
    """Largest of several columns in the same row."""
    return F.greatest(*[F.col(c) if isinstance(c, str) else c for c in cols])


def log_count(c: Column) -> Column:
    """ln(x + 1); null for a negative count."""
    return F.when(c >= 0, F.log1p(c.cast("double")))
