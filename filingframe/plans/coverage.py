"""How far the field catalog covers what filing documents hold."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.catalog import Catalog
from filingframe.operators import extract
from filingframe.operators.partitioning import spread
from filingframe.plans.panel import catalog
from filingframe.session import run_folder, stage
from filingframe.sources import tables

VERSION = extract.VERSION_ATTR.removeprefix("_")
PATHS = pa.list_(pa.struct([("path", pa.string()), ("elements", pa.int64())]))


def value_paths(xml: str | None) -> tuple[str | None, Counter[str]] | None:
    """The document's version and how often each path to an element without children occurs.

    Paths start below the root and leave out namespaces. None if the text is not well-formed.
    """
    names: list[str] = []
    inner: list[bool] = []
    version: list[str | None] = []
    found: Counter[str] = Counter()

    def start(name: str, attributes: dict[str, str]) -> None:
        if inner:
            inner[-1] = True
        else:
            version.append(attributes.get(VERSION))
        names.append(name.rpartition(" ")[2])
        inner.append(False)

    def end(_: str) -> None:
        if not inner.pop() and len(names) > 1:
            found["/".join(names[1:])] += 1
        names.pop()

    parser = expat.ParserCreate("utf-8", " ")
    parser.StartElementHandler, parser.EndElementHandler = start, end
    try:
        parser.Parse((xml or "").removeprefix("\ufeff").encode(), True)
    except expat.ExpatError:
        return None
    return version[0], found


def document_paths(docs: DataFrame) -> DataFrame:
    """One row for each distinct well-formed document: url, version_text and its paths.

    Copies are dropped after parsing, so the shuffle carries counted paths instead of XML.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [(url, value_paths(xml)) for url, xml in zip(batch["url"].to_pylist(), batch["xml"].to_pylist())]
            good = [(url, *parsed) for url, parsed in read if parsed]
            paths = [[{"path": p, "elements": n} for p, n in found.items()] for _, _, found in good]
            yield pa.RecordBatch.from_pydict({"url": pa.array([g[0] for g in good], pa.string()),
                                              "version_text": pa.array([g[1] for g in good], pa.string()),
                                              "paths": pa.array(paths, PATHS)})

    schema = "url string, version_text string, paths array<struct<path: string, elements: bigint>>"
    return spread(docs.select("url", "xml"), "url").mapInArrow(run, schema).dropDuplicates(["url"])


def coverage(documents: DataFrame, fields: Catalog) -> DataFrame:
    """For each version year, every path of its ``documents`` or of the catalog, and who reads it."""
    year = extract.version_year(F.col("version_text"))
    documents = documents.withColumn("version_year", year).where("version_year is not null")
    years = documents.groupBy("version_year").agg(F.count("*").alias("total"))
    held = documents.select("version_year", F.inline("paths")).groupBy("version_year", "path").agg(
        F.count("*").alias("documents"), F.sum("elements").alias("elements"))
    reads = [(layout, f.path(layout), f.key) for f in fields.fields for layout in extract.LAYOUTS if f.path(layout)]
    reads = documents.sparkSession.createDataFrame(reads, "layout string, path string, key string")
    read = (years.select("version_year", extract.layout_of(F.col("version_year")).alias("layout")).join(F.broadcast(reads), "layout")
            .groupBy("version_year", "path").agg(F.sort_array(F.collect_list("key")).alias("keys")))
    every = held.join(read, ["version_year", "path"], "full").join(F.broadcast(years), "version_year")  # a row for each year
    count = lambda name: F.coalesce(name, F.lit(0).cast("bigint"))
    return every.select("version_year", "path", F.coalesce("keys", F.array().cast("array<string>")).alias("keys"),
                        count("documents").alias("documents"), count("elements").alias("elements"),
                        (count("documents") / F.col("total")).alias("share"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document elements the field catalog reads and misses, and which of its paths find nothing."""
    documents = stage(document_paths(tables.filing_docs(spark, data_dir)), f"{run_folder(spark, 'catalog_coverage')}/paths")
    return coverage(documents, catalog(spark, data_dir))
