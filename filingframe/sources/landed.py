"""Readers for index files and filing documents as they land in folders.

An index file is named ``index_<year>_<first position>.json``. A document lies where a mirroring
download puts it: below the folder, at its URL without ``https://``. Files are read whole and
unchanged, and a file that landed twice, also under another folder of the index, is one piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingframe.sources import documents

INDEX_NAME = r"index_(\d+)_(\d+)\.json$"
SCHEME = "https://"
DOCUMENT = ".xml"
BATCH_BYTES = 8 << 20  # of documents that a task holds at once


def _qualified(spark: SparkSession, folder: str):
    """The folder's full URI, a Java object."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri()


def _whole_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    # the reader of binary files opens a small file several times faster than that of whole texts
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(folder)
    return files.select(F.col("content").cast("string").alias("value"), F.col("_metadata.file_path").alias("path"))


def index_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, index_year, first_pos, body) of every landed index file."""
    files = _whole_files(spark, folder, "index_*.json")
    part = lambda i: F.regexp_extract("path", INDEX_NAME, i)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), part(1).cast("int").alias("index_year"),
                        part(2).cast("bigint").alias("first_pos"), F.col("value").alias("body"))


def document_files(spark: SparkSession, folder: str) -> DataFrame:
    """(url, xml) of every landed document."""
    root = _qualified(spark, folder).getRawPath().rstrip("/") + "/"
    below = F.substring("path", F.instr("path", root) + len(root), F.length("path"))
    return _whole_files(spark, folder, f"*{DOCUMENT}").select(F.concat(F.lit(SCHEME), below).alias("url"), F.col("value").alias("xml"))


def _content(root: str, url: str | None) -> bytes | None:
    """The file of ``url`` below ``root``, or None where there is none."""
    if not url or not url.startswith(SCHEME) or not url.endswith(DOCUMENT):
        return None
    path = f"{root}/{url.removeprefix(SCHEME)}"
    if os.path.normpath(path) != path or not os.path.isfile(path):  # a URL with '..' could leave the folder
        return None
    with open(path, "rb") as file:
        return file.read()


def attach_documents(records: DataFrame, folder: str) -> DataFrame:
    """Each record with its landed document in ``xml``, and whether it was ``found``.

    On a mounted file system, tasks open the files that their records name. So the folder is never
    listed, and documents that no record needs are not read. Other stores are read with Spark's reader.
    """
    spark = records.sparkSession
    place = _qualified(spark, folder)
    if place.getScheme() == "file":
        root = place.getPath().rstrip("/")

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                start, held, contents = 0, 0, []
                for i, url in enumerate(batch.column("url").to_pylist(), 1):
                    contents.append(_content(root, url))
                    held += len(contents[-1] or b"")
                    if held >= BATCH_BYTES or i == batch.num_rows:
                        yield batch.slice(start, i - start).append_column("xml", pa.array(contents, pa.binary()))
                        start, held, contents = i, 0, []

        schema = T.StructType([*records.schema, T.StructField("xml", T.BinaryType())])
        # dealt again, so that the number of tasks that parse follows the size of the documents, not of the short records
        attached = records.mapInArrow(read, schema).repartition(*records.columns).withColumn("xml", F.col("xml").cast("string"))
    else:
        attached = documents.join_by_url(records, documents.needed(document_files(spark, folder), records))
    return attached.withColumn("found", F.col("xml").isNotNull())
