"""Access to the project's stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` below a data folder. Readers
return lazy DataFrames; Parquet supplies the schema from its footer, so no inference pass
runs, and Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FIELD_CATALOG = "field_catalog"
INDEX_CHUNKS = "index_chunks"
FILING_DOCS = "filing_docs"
FILINGS = "filings"
MISSION_SCORES = "mission_scores"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at ``path``, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILINGS)


def filing_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILING_DOCS)


def index_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INDEX_CHUNKS)


def mission_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MISSION_SCORES)


def field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FIELD_CATALOG)
