"""Cleaning the stored filing table into a panel of one row per organization and tax year.

Null missions become '', placeholder
rows of documents that were not found (EIN '0') are dropped, unnamed organizations are
counted but kept, and repeated filings of one organization and year collapse to the last
non-null value of each column in load order, ``(index_year, index_pos)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.operators.partitioning import spread

KEYS = ("ein", "tax_year")
LOAD_ORDER = ("index_year", "index_pos")
POSITION_BITS = 40
PLACEHOLDER_EIN = "0"
UNNAMED = "0"


def fill_text(df: DataFrame, columns: Sequence[str] = ("mission",), value: str = "") -> DataFrame:
    """Replace null text with ``value``; the '0' sentinel is left alone."""
    present = [c for c in columns if c in df.columns]
    return df.fillna({c: value for c in present}) if present else df


def drop_placeholders(df: DataFrame, key: str = "ein", placeholder: str = PLACEHOLDER_EIN) -> DataFrame:
    """Drop the all-zero rows stored for documents that were not found."""
    return df.where(F.col(key) != F.lit(placeholder))


def audit_unnamed(filings: DataFrame) -> DataFrame:
    """One row: non-placeholder rows, those named '0', and those with a null name."""
    rows = drop_placeholders(filings)
    name = F.col("organization_name")
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(name == F.lit(UNNAMED)).alias("unnamed"),
        F.count_if(name.isNull()).alias("null_named"),
    )


def latest_per_key(df: DataFrame, keys: Sequence[str] = KEYS,
                   order: tuple[str, str] = LOAD_ORDER) -> DataFrame:
    """One row per key: for every other column, its last non-null value in ``order``.

    A later 0 overwrites an earlier value; only nulls are skipped. Rows with a null key are
    dropped. The aggregate runs partially before the shuffle, so repeated keys inside one
    input partition are combined map-side and a hot key does not arrive in one piece.
    """
    major, minor = order
    # one number keeps the aggregate hash-based; positions in a year stay far below 2**40
    ordering = F.shiftleft(F.col(major).cast("bigint"), POSITION_BITS) + F.col(minor)
    value_cols = [c for c in df.columns if c not in keys and c not in order]
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordering)).alias(c) for c in value_cols]
    aggs.append(F.max(ordering).alias("__last"))
    not_null_keys = F.lit(True)
    for k in keys:
        not_null_keys = not_null_keys & F.col(k).isNotNull()
    out = spread(df.where(not_null_keys), *keys).groupBy(*keys).agg(*aggs)
    last = {major: F.shiftright("__last", POSITION_BITS),
            minor: F.col("__last").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))}
    return out.select(*[last[c].cast(df.schema[c].dataType).alias(c) if c in last else F.col(c) for c in df.columns])


def clean_panel(filings: DataFrame, sort: bool = False) -> DataFrame:
    """The clean panel: one row per ``(ein, tax_year)``.

    ``sort=True`` adds the ascending order by tax year (then EIN) for output; downstream
    aggregates should leave it off, since a global sort is a range shuffle of the table.
    """
    panel = latest_per_key(drop_placeholders(fill_text(filings)))
    return panel.orderBy("tax_year", "ein") if sort else panel


def duplicate_filings(filings: DataFrame) -> DataFrame:
    """Organizations with more than one stored filing for the same tax year."""
    rows = drop_placeholders(filings).select(*KEYS, *LOAD_ORDER, "total_revenue")
    # rows stored twice (same load position) are copies and count once
    distinct_rows = rows.dropDuplicates([*KEYS, *LOAD_ORDER])
    return (distinct_rows.groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("filings"),
                 F.min("index_year").alias("first_index_year"),
                 F.max("index_year").alias("last_index_year"),
                 F.count_distinct("total_revenue").alias("revenues"))
            .where(F.col("filings") > 1))


def placeholder_rate(filings: DataFrame) -> DataFrame:
    """Per index year: stored rows, placeholder rows and their share."""
    return (filings.groupBy("index_year")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("ein") == F.lit(PLACEHOLDER_EIN)).alias("placeholders"))
            .withColumn("share", F.col("placeholders").cast("double") / F.col("rows")))
