"""Recovered and rechecked filings; EINs, names and documents are made up for the tests."""

import itertools

import pytest
from pyspark.sql import functions as F

from filingframe.plans import ingest, panel, recover
from filingframe.sources import tables


def mistyped(typed, ein):
    swaps = [typed[:i] + typed[i + 1] + typed[i] + typed[i + 2:] for i in range(len(typed) - 1)]
    changed = len(typed) == len(ein) and sum(a != b for a, b in zip(typed, ein)) == 1
    return ein in (typed, typed[::-1], *swaps) or changed


def test_typing_keys_meet_for_mistyped_numbers_only(spark):
    eins = ["123456789", "987654321", "123456798", "123456780", "213456789", "123456879", "000000012", "121212121", "212121212", "12345678"]
    pairs = list(itertools.product(eins, repeat=2))
    df = spark.createDataFrame(pairs, "typed string, ein string")
    got = df.select("*", F.arrays_overlap(recover.typing_keys(F.col("typed"), True), recover.typing_keys(F.col("ein"), False)).alias("m"))
    assert {(r.typed, r.ein): r.m for r in got.collect()} == {(t, e): mistyped(t, e) for t, e in pairs}


def test_documents_find_their_record(spark):
    docs = [("u1", "123456798", "The Oak Fund", 2015), ("u2", "12", "Élm & Co.", 2015), ("u3", "555555555", "Ash", 2015),
            ("u4", "444444444", "Fir", 2010), ("u5", "777777777", None, 2015), ("u6", "888888888", "Yew", 2015)]
    recs = [(2016, 1, "u1", "123456789", "THE OAK FUND.", "201512"), (2016, 2, None, "000000012", "elm co", "201606"),
            (2015, 9, None, "000000012", "Élm Co", "201512"), (2016, 3, "u3", "666666666", "Ash", "201512"),
            (2016, 4, None, "444444444", "Fir", "201512"), (2016, 5, "u5", "777777777", "Beech", "201512"),
            (2016, 6, "other", "888888888", "Yew", "201512")]
    found = recover.match_records(
        spark.createDataFrame(docs, "url string, doc_ein string, organization_name string, tax_year int"),
        spark.createDataFrame(recs, "index_year int, index_pos bigint, url string, ein string, organization_name string, tax_period string"))
    assert sorted(map(tuple, found.collect())) == [("u1", "123456789", 2016, 1), ("u2", "000000012", 2015, 9)]


def test_recovered_filings_are_written(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    report = recover.recover_rejected_filings(spark, folder, str(tmp_path / "out"))
    rejected = ingest.quarantine_bad_documents(spark, folder).where(F.col("reason").isin(*recover.RECOVERABLE))
    assert report.count() == rejected.count()
    written = spark.read.parquet(str(tmp_path / "out/filings"))
    assert written.count() == report.where("ein is not null").count()
    assert written.columns == [*panel.catalog(spark, folder).filing_columns(), "index_year", "index_pos"]


def test_changed_values_are_found(spark, small_dir):
    cat = panel.catalog(spark, small_dir)
    stored = tables.filings(spark, small_dir).where("ein <> '0' and mission is not null").dropDuplicates(recover.POSITION).limit(20)
    changed = (stored.withColumn("mission", F.concat(F.lit("  "), "mission")).withColumn("ein", F.concat("ein", F.lit("1")))
               .withColumn("profit", F.col("profit") + 1))
    assert recover.differences(stored, stored, cat).count() == 0
    got = recover.differences(stored, changed, cat).groupBy("field").count().collect()
    assert {r.field: r["count"] for r in got} == {"ein": 20, "profit": 20}
    assert recover.recheck_stored_filings(spark, small_dir).columns == [
        "index_year", "index_pos", "field", "stored_text", "document_text", "stored_number", "document_number"]


def test_a_mismatch_fails_the_strict_check(spark, tmp_path, small_dir):
    record = '[{"EIN": "123456789", "FormType": "990", "URL": "u", "TaxPeriod": "201512"}]'
    xml = '<Filing xmlns="urn:example:efile" returnVersion="2015v1.0"></Filing>'
    spark.createDataFrame([("f", 2016, 0, record)], "file_name string, index_year int, first_pos bigint, body string").write.parquet(
        str(tmp_path / "index_chunks.parquet"))
    spark.createDataFrame([("u", xml)], "url string, xml string").write.parquet(str(tmp_path / "filing_docs.parquet"))
    tables.field_catalog(spark, small_dir).write.parquet(str(tmp_path / "field_catalog.parquet"))
    assert [r.matches for r in ingest.verify_identity(spark, str(tmp_path)).collect()] == [False]
    with pytest.raises(Exception, match="EIN mismatch for u"):
        ingest.verify_identity(spark, str(tmp_path), strict=True).collect()
