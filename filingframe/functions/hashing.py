"""Deterministic pseudo-random numbers.

``uniform(seed, key)`` maps a seed and a row key to a number in [0, 1) through MD5 of
``'<seed>:<key>'``: the first 15 hex digits read as an integer, divided by 16**15. Unlike
``rand()`` or ``randomSplit`` the value depends only on the row's key, so a sample, split or
shuffle is the same however the data is partitioned and whichever task retries it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_DIGITS = 15
SCALE = float(16 ** HEX_DIGITS)


def hash_key(*cols: Column | str) -> Column:
    """A text key from one or more columns, joined with '|'."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    if len(parts) == 1:
        return F.coalesce(parts[0], F.lit(""))
    return F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])


def uniform(seed: int | str, *key_cols: Column | str) -> Column:
    """A uniform number in [0, 1) fixed by ``seed`` and the key columns."""
    text = F.concat(F.lit(f"{seed}:"), hash_key(*key_cols))
    digits = F.substring(F.md5(text), 1, HEX_DIGITS)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / F.lit(SCALE)


def uniform_sql(seed: int | str, key_sql: str) -> str:
    """The same number as a DuckDB SQL expression, for checking results outside Spark."""
    return (f"(('0x' || substr(md5('{seed}:' || ({key_sql})), 1, {HEX_DIGITS}))::BIGINT"
            f" / {SCALE!r})")
