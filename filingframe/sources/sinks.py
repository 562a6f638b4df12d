"""Writing and reading stored filing tables.

Tables are Parquet by default, partitioned by index year so that a read of some years
prunes the rest. CSV is available for exchange with other tools. Writers never replace an
existing table: they fail if the target exists, or append when asked to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

YEAR = "index_year"
# Text is kept exactly: no trimming, quotes doubled, records may span lines. A control character
# that no text holds stands for null, so that null and '' stay apart.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "quoteAll": True, "nullValue": "\u0001",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (YEAR,), fmt: str = "parquet",
                mode: str = "errorifexists") -> None:
    """Write a table; CSV gets a header row and quoted fields."""
    if mode not in ("errorifexists", "append"):
        raise ValueError("write_table only creates or appends; it never replaces data")
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table; CSV needs its schema declared and is read with multi-line records."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        if schema is None:
            raise ValueError("declare the schema when reading CSV")
        reader = reader.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def load_years(spark: SparkSession, path: str, years: Sequence[int] | None = None, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """One or more index years of a stored table, or all of it; an unstored year is an error.

    The year filter prunes partitions; the presence check reads only the distinct years,
    at most one row per requested year.
    """
    df = read_table(spark, path, fmt, schema)
    if years is None:
        return df
    wanted = sorted({int(y) for y in years})
    selected = df.where(F.col(YEAR).isin(wanted))
    present = {r[0] for r in selected.select(YEAR).distinct().collect()}
    missing = [y for y in wanted if y not in present]
    if missing:
        raise ValueError(f"index years not stored: {missing}")
    return selected


def compact_year(spark: SparkSession, source: str, target: str, year: int, files: int) -> None:
    """Rewrite one index year of a stored table as ``files`` load-ordered files in a separate table.

    Repeated rows are kept. The year is written as its own partition folder of ``target``
    and the write fails if that folder exists already.
    """
    rows = spark.read.parquet(source).where(F.col(YEAR) == year).drop(YEAR)
    ordered = rows.repartitionByRange(files, "index_pos").sortWithinPartitions("index_pos")
    ordered.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/{YEAR}={year}")
