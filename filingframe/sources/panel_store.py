"""A stored clean panel that is brought up to date bucket by bucket.

Organizations are dealt to buckets by a hash of their EIN. An update writes its new filings, and the panel
of the buckets they fall in, under a version of its own; all files written before stay as they are. The
list of versions tells which ones each bucket has, and it grows only after all files of an update are
written, so an update that fails halfway changes nothing.

A bucket's panel is that of its last version. Its filings are those of all its versions, because a late
filing may precede stored ones in load order. A filing that is loaded again is not stored again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.operators import clean
from filingframe.sources import tables

BUCKETS = 256
VERSIONS = "bucket int, version string, number int"
POSITION = ["index_year", "index_pos"]


def _versions(spark: SparkSession, store: str) -> dict[int, list[tuple[int, str]]]:
    """The number and name of each bucket's versions, the last one at the end."""
    if not tables.exists(spark, f"{store}/versions"):
        return {}
    found: dict[int, list[tuple[int, str]]] = {}
    for row in spark.read.schema(VERSIONS).parquet(f"{store}/versions").collect():
        found.setdefault(row.bucket, []).append((row.number, row.version))
    return {bucket: sorted(versions) for bucket, versions in sorted(found.items())}


def _read(spark: SparkSession, store: str, kind: str, versions: dict[int, list[tuple[int, str]]]) -> DataFrame:
    return spark.read.parquet(*[f"{store}/{kind}/{name}/bucket={bucket}" for bucket, own in versions.items() for _, name in own])


def update(filings: DataFrame, store: str, buckets: int = BUCKETS) -> list[int]:
    """Adds the filings that the store lacks, and returns the buckets that were written.

    Placeholders and rows without an EIN are left out. ``buckets`` must stay the same for one store.
    """
    spark, store = filings.sparkSession, store.rstrip("/")
    stored = _versions(spark, store)
    bucket = F.pmod(F.xxhash64("ein"), F.lit(buckets)).cast("int")
    fresh = clean.drop_placeholders(filings).withColumn("bucket", bucket)
    if stored:
        fresh = fresh.join(_read(spark, store, "filings", stored).select(*POSITION), POSITION, "left_anti")
    version = uuid.uuid4().hex
    fresh.repartition("bucket").write.partitionBy("bucket").parquet(f"{store}/filings/{version}")
    written = spark.read.schema(fresh.schema).parquet(f"{store}/filings/{version}")
    touched = sorted(r.bucket for r in written.select("bucket").distinct().collect())  # at most ``buckets``
    if not touched:
        return []
    number = max((own[-1][0] for own in stored.values()), default=0) + 1
    rows = _read(spark, store, "filings", {b: [*stored.get(b, []), (number, version)] for b in touched})
    panel = clean.clean_panel(rows).withColumn("bucket", bucket)
    panel.repartition("bucket").write.partitionBy("bucket").parquet(f"{store}/panel/{version}")
    spark.createDataFrame([(b, version, number) for b in touched], VERSIONS).coalesce(1).write.mode("append").parquet(f"{store}/versions")
    return touched


def read_panel(spark: SparkSession, store: str) -> DataFrame:
    """The clean panel over all filings in the store."""
    store = store.rstrip("/")
    return _read(spark, store, "panel", {bucket: own[-1:] for bucket, own in _versions(spark, store).items()})
