"""Jobs that bring a stored filing table up to date: from landed tables, or from landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.catalog import Catalog
from filingframe.operators import clean
from filingframe.plans import ingest
from filingframe.plans.panel import catalog
from filingframe.plans.stored import grouped
from filingframe.session import run_folder, stage
from filingframe.sources import documents, index, landed, panel_store, sinks, tables
from filingframe.streaming import pairing

POSITION = ["index_year", "index_pos"]


def update_table(spark: SparkSession, data_dir: str, table_path: str, folder: str) -> int:
    """Appends the filings that the table at ``table_path`` lacks; returns how many.

    ``folder`` gets three reports: ``rejected`` documents with their reason, ``counts`` of stored
    rows and index records by year, and ``periods`` of filings whose tax year misses theirs.
    Documents are parsed once for all of it.
    """
    cat = catalog(spark, data_dir)
    docs = stage(ingest.parsed_documents(spark, data_dir, cat), f"{folder}/documents")
    records = stage(ingest.full_form_records(spark, data_dir), f"{folder}/records")
    missing = records.join(spark.read.parquet(table_path).select(*POSITION), POSITION, "left_anti")
    pairs = documents.join_by_url(missing.select(*POSITION, "ein", "url"), docs)
    added = stage(ingest.typed_filings(pairs, cat), f"{folder}/added")
    count = added.count()
    if count:
        sinks.write_table(added.drop("status"), table_path, mode="append")
    ingest.quarantine(docs, records, cat).write.parquet(f"{folder}/rejected")
    ingest.compare_counts(tables.index_chunks(spark, data_dir), spark.read.parquet(table_path)).write.parquet(f"{folder}/counts")
    ingest.tax_periods(ingest.accepted(docs, cat), records).where(~F.col("ok")).write.parquet(f"{folder}/periods")
    return count


def refresh_panel(spark: SparkSession, data_dir: str, table_path: str | None = None, folder: str | None = None) -> DataFrame:
    """Adds all new filings to the stored table and returns the clean panel over old and new ones.

    ``table_path`` names the table to keep up to date. Where nothing is stored there yet, and
    where no path is given, it starts as a copy of the filings in ``data_dir``.
    """
    folder = folder or run_folder(spark, "refresh_panel")
    table_path = table_path or f"{folder}/filings"
    if not tables.exists(spark, table_path):
        sinks.write_table(tables.filings(spark, data_dir), table_path)
    update_table(spark, data_dir, table_path, folder)
    panel = clean.clean_panel(spark.read.parquet(table_path), sort=True)
    return panel.select(*grouped(catalog(spark, data_dir)))


def load_landed_files(spark: SparkSession, index_folder: str, document_folder: str, cat: Catalog, target: str,
                      previous: str | None = None) -> DataFrame:
    """Writes the filing table of everything landed so far to ``target`` and returns it.

    ``previous`` is the table of the run before. Its rows stay, but for those whose document was
    missing; these and new records are typed from the documents there are now. So the order of
    arrival does not matter, and files that land again change nothing.
    """
    records = index.full_forms(index.scan_index(landed.index_files(spark, index_folder))).dropDuplicates(POSITION)
    open_records = records.select(*POSITION, "ein", "url")
    if previous:
        settled = spark.read.parquet(previous).where(F.col("status") != ingest.STATUS_MISSING)
        open_records = open_records.join(settled.select(*POSITION), POSITION, "left_anti")
    rows = ingest.typed_records(landed.attach_documents(open_records, document_folder), cat)
    return stage(rows.unionByName(settled) if previous else rows, target)


def stream_filings(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The filing table of all landed records, built by pairing records and documents as streams.

    ``folder`` keeps the table and the streams' progress; a later run with the same folder reads only what is new.
    """
    folder, cat = folder or run_folder(spark, "stream_filings"), catalog(spark, data_dir)
    pieces, docs = (f"{tables.table_path(data_dir, name)}*" for name in (tables.INDEX_CHUNKS, tables.FILING_DOCS))
    table = f"{folder}/filings"
    pairing.start_pairing(spark, pieces, docs, cat, table, f"{folder}/progress").awaitTermination()
    rows = pairing.settle(spark, pieces, docs, cat, table)
    return rows.select(*POSITION, *grouped(cat), "status")


def maintain_panel(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The clean panel over stored and newly landed filings, of which only the changed buckets are computed.

    ``store`` keeps the panel between runs. The first run fills it from the filing table.
    """
    folder = run_folder(spark, "maintain_panel")
    store = store or f"{folder}/store"
    if not tables.exists(spark, f"{store}/versions"):
        panel_store.update(tables.filings(spark, data_dir), store)
    landed_rows = stage(ingest.ingest_new_filings(spark, data_dir).drop("status"), f"{folder}/landed")
    panel_store.update(landed_rows, store)
    panel = panel_store.read_panel(spark, store)
    return panel.orderBy("tax_year", "ein").select(*grouped(catalog(spark, data_dir)))
