"""Landed XML documents and their pairing with index records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One (url, xml) per URL. Rows with equal URL are copies, so any one stands for all."""
    return docs.select("url", "xml").dropDuplicates(["url"])


def needed(docs: DataFrame, records: DataFrame) -> DataFrame:
    """The documents that some record points to; the others' XML is not carried any further."""
    return docs.join(records.select("url").where("url is not null").distinct(), "url", "left_semi")


def join_by_url(records: DataFrame, docs: DataFrame) -> DataFrame:
    """Each index record with the columns of its document, null where there is none.

    ``docs`` has one row per URL. A record without a URL joins under a stand-in of its own,
    which no document has, so such records do not crowd one shuffle partition.
    """
    stand_in = F.concat_ws(":", F.lit("no url"), "index_year", "index_pos")
    keyed = records.withColumn("__key", F.coalesce("url", stand_in))
    return keyed.join(docs.withColumnRenamed("url", "__key"), "__key", "left").drop("__key")


def attach(records: DataFrame, docs: DataFrame) -> DataFrame:
    """Each index record with its document; records without one keep their row."""
    return join_by_url(records, distinct_documents(docs)).withColumn("found", F.col("xml").isNotNull())
