"""Records and documents paired as streams, in several orders of arrival."""

import random

import pytest
from pyspark.sql import functions as F

from filingframe.plans import ingest, panel, refresh
from filingframe.sources import documents, tables
from filingframe.streaming import pairing


def rows(df):
    return sorted(map(repr, df.collect()))


def at_once(spark, data_dir, cat):
    records = ingest.full_form_records(spark, data_dir)
    return ingest.typed_filings(documents.join_by_url(records, ingest.parsed_documents(spark, data_dir, cat)).select(
        "*").drop("url"), cat)


@pytest.mark.parametrize("seed,window", [(41, "60 days"), (42, "1 hours")])
def test_any_order_of_arrival_gives_the_batch_result(spark, small_dir, tmp_path, seed, window):
    random.seed(seed)
    cat = panel.catalog(spark, small_dir)
    index, docs, table = (str(tmp_path / n) for n in ("index", "docs", "table"))
    draw = lambda column: F.pmod(F.xxhash64(F.lit(seed), column), F.lit(2))
    order = random.sample(range(2), 2)
    for part, other in zip(order, reversed(order)):  # records and documents land in opposite orders
        tables.index_chunks(spark, small_dir).where(draw("file_name") == part).write.mode("append").parquet(index)
        tables.filing_docs(spark, small_dir).where((draw("url") == other) | (draw("url") == 0)).write.mode("append").parquet(docs)
        pairing.start_pairing(spark, index, docs, cat, table, str(tmp_path / "progress"), window).awaitTermination()
    got = pairing.settle(spark, index, docs, cat, table)
    want = at_once(spark, small_dir, cat)
    assert rows(got.select(want.columns)) == rows(want)
    again = pairing.settle(spark, index, docs, cat, table)
    assert rows(again.select(want.columns)) == rows(want)


def test_stream_filings_covers_every_record(spark, small_dir, tmp_path):
    got = refresh.stream_filings(spark, small_dir, str(tmp_path / "run"))
    assert got.count() == ingest.index_form_filter(spark, small_dir).count()
    assert got.where("status = 'ok'").count() > 0
