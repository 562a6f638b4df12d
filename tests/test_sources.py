import os

import pytest
from pyspark.sql import functions as F

from filingframe.catalog import Catalog
from filingframe.sources import sinks, tables
from filingframe.streaming.ingest import start_document_ingest


def test_write_and_load_years_round_trip(spark, small_dir, tmp_path):
    f = tables.filings(spark, small_dir)
    out = str(tmp_path / "filings")
    sinks.write_table(f, out)
    back = sinks.load_years(spark, out)
    assert sorted(back.select(*f.columns).collect(), key=repr) == sorted(f.collect(), key=repr)
    years = sorted(r[0] for r in f.select("index_year").distinct().collect())
    one = sinks.load_years(spark, out, [years[0]])
    assert one.count() == f.where(F.col("index_year") == years[0]).count()
    with pytest.raises(ValueError):
        sinks.load_years(spark, out, [1900])
    with pytest.raises(Exception):
        sinks.write_table(f, out)


def test_csv_round_trip_keeps_text(spark, small_dir, tmp_path):
    f = tables.filings(spark, small_dir).select("ein", "mission", "index_year", "index_pos")
    out = str(tmp_path / "csv")
    sinks.write_table(f, out, fmt="csv")
    back = sinks.read_table(spark, out, "csv", f.select("ein", "mission", "index_pos", "index_year").schema)
    assert sorted(back.select(*f.columns).collect(), key=repr) == sorted(f.collect(), key=repr)


def test_compact_year_keeps_every_row(spark, small_dir, tmp_path):
    f = tables.filings(spark, small_dir)
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    sinks.write_table(f, src)
    year = f.first().index_year
    sinks.compact_year(spark, src, dst, year, files=1)
    assert spark.read.parquet(dst).count() == f.where(F.col("index_year") == year).count()


def test_streaming_ingest_is_idempotent(spark, small_dir, tmp_path):
    docs = tables.filing_docs(spark, small_dir)
    landing = str(tmp_path / "landing")
    docs.repartition(3).write.parquet(landing)
    cat = Catalog.from_dataframe(tables.field_catalog(spark, small_dir))
    out, ck = str(tmp_path / "parsed"), str(tmp_path / "ck")
    start_document_ingest(spark, landing, cat, out, ck, files_per_batch=1).awaitTermination()
    n = spark.read.parquet(out).count()
    assert n == docs.select("url").distinct().count()
    docs.limit(5).write.mode("append").parquet(landing)
    start_document_ingest(spark, landing, cat, out, ck).awaitTermination()
    assert spark.read.parquet(out).count() == n
    assert len(os.listdir(out)) > 0


def test_incremental_append_adds_nothing_on_rerun(spark, small_dir, tmp_path):
    from filingframe.plans import ingest
    table = str(tmp_path / "filings")
    first = ingest.append_new_filings(spark, small_dir, table)
    assert first == ingest.full_form_records(spark, small_dir).count()
    assert ingest.append_new_filings(spark, small_dir, table) == 0
    stored = spark.read.parquet(table)
    assert stored.count() == first
    assert stored.select("index_year", "index_pos").distinct().count() == first
