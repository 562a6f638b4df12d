"""Structured Streaming ingest of landed XML documents.

New Parquet files in a landing folder are read as a stream, each document is parsed once
into its version and raw field texts, and every micro-batch appends the documents whose URL
the output table does not hold yet. The checkpoint records which files were processed, and
the anti join on URL keeps a rerun from adding rows again, so the job can be restarted at
any point. ``availableNow`` processes what has landed and stops, which suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from filingframe.catalog import Catalog
from filingframe.operators import extract
from filingframe.sources import tables

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("xml", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def append_new(batch: DataFrame, output_path: str, keys: Sequence[str], partition_by: Sequence[str] = ()) -> None:
    """Append the rows of one batch whose keys are not stored yet, each once."""
    fresh = batch.dropDuplicates([*keys])
    if tables.exists(batch.sparkSession, output_path):
        stored = batch.sparkSession.read.schema(batch.schema).parquet(output_path).select(*keys)  # it may hold no file yet
        fresh = fresh.join(stored, [*keys], "left_anti")
    fresh.write.mode("append").partitionBy(*partition_by).parquet(output_path)


def start_document_ingest(spark: SparkSession, landing_dir: str, catalog: Catalog, output_path: str,
                          checkpoint_path: str, files_per_batch: int = 100) -> StreamingQuery:
    """Start the ingest over everything landed so far; the query stops when it is done."""
    stream = (spark.readStream.schema(DOCUMENT_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    parsed = extract.parse_documents(stream, catalog)
    return (parsed.writeStream
            .foreachBatch(lambda batch, _id: append_new(batch, output_path, ["url"]))
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start())
