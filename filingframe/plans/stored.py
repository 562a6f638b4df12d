"""Jobs on the stored filing table itself: reading years, exporting, compacting and cleaning them."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.catalog import OFFICER_COLUMNS, Catalog
from filingframe.operators import clean
from filingframe.plans.panel import catalog
from filingframe.session import shared_dir
from filingframe.sources import sinks, tables

HEADER = ("organization_name", "ein", "tax_year", "founded_year", "mission")


def grouped(cat: Catalog) -> list[Column]:
    """A filing's columns with its flags, amounts, percentages and officer pays as arrays."""
    arrays = {"flags": cat.flag_keys(), "amounts": cat.numeric_keys(), "percents": cat.keys_of("float"),
              "officers": OFFICER_COLUMNS}
    return [*map(F.col, HEADER), *[F.array(*columns).alias(name) for name, columns in arrays.items()]]


def _new_folder(spark: SparkSession, job: str) -> str:
    return f"{shared_dir(spark)}/filingframe/{job}/{uuid.uuid4().hex}"


def load_years(spark: SparkSession, data_dir: str, years: Sequence[int] | None = None) -> DataFrame:
    """The stored rows of the chosen index years, or of all; a year that is not stored is an error."""
    rows = sinks.load_years(spark, tables.table_path(data_dir, tables.FILINGS), years)
    return rows.select(*grouped(catalog(spark, data_dir)), "index_year", "index_pos")


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the filing table as CSV files by index year and reads them back unchanged."""
    filings, path = tables.filings(spark, data_dir), _new_folder(spark, "write_table")
    sinks.write_table(filings, path, fmt="csv")
    rows = sinks.read_table(spark, path, "csv", filings.schema)
    return rows.select(*grouped(catalog(spark, data_dir)), "index_year", "index_pos")


def compact_year(spark: SparkSession, data_dir: str, years: Sequence[int] | None = None,
                 files: int = 4) -> DataFrame:
    """Rewrites index years as ``files`` files each, in load order, and reads them back.

    ``file`` names the file that holds the row; the files' names ascend with their rows.
    """
    source, target = tables.table_path(data_dir, tables.FILINGS), _new_folder(spark, "compact_year")
    stored = sinks.load_years(spark, source, years)
    for row in stored.select("index_year").distinct().orderBy("index_year").collect():  # one row per year
        sinks.compact_year(spark, source, target, row.index_year, files)
    rows = spark.read.parquet(target).withColumn("file", F.element_at(F.split(F.input_file_name(), "/"), -1))
    return rows.select(*grouped(catalog(spark, data_dir)), F.col("index_year").cast("int").alias("index_year"),
                       "index_pos", "file")


def index_year_panel(spark: SparkSession, data_dir: str, years: Sequence[int] | None = None) -> DataFrame:
    """The clean panel of each chosen index year on its own, in order of index year and tax year."""
    rows = sinks.load_years(spark, tables.table_path(data_dir, tables.FILINGS), years)
    rows = clean.drop_placeholders(clean.fill_text(rows)).withColumn("listed", F.col("index_year"))
    panel = clean.latest_per_key(rows, keys=("listed", *clean.KEYS))
    return (panel.select("index_year", *grouped(catalog(spark, data_dir)))
            .orderBy("index_year", "tax_year", "ein"))
