"""Spreading landed tables that come in too few files for the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

SETTING = "spark.filingframe.spread"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deals ``df`` by ``keys`` to as many partitions as the session setting names.

    The setting ``spark.filingframe.spread`` is off by default: large tables are processed
    where they are read. It helps where a table is one file with one row group.
    """
    wanted = None if df.isStreaming else df.sparkSession.conf.get(SETTING, None)
    return df.repartition(int(wanted), *keys) if wanted else df
