import duckdb
import pytest
from pyspark.sql import functions as F

from filingframe.catalog import Catalog
from filingframe.plans import ingest
from filingframe.sources import tables
from tests import xml_reference as R

NS = 'xmlns="urn:example:efile"'

# Made-up documents in the three layouts of the catalog.
NEW_DOC = f"""<?xml version="1.0" encoding="utf-8"?>
<Filing {NS} returnVersion="2014v5.0"><Head><Filer><OrgName><NameLine1Txt>Harbor &amp; Reading Club</NameLine1Txt></OrgName>
<TaxId> 012345678 </TaxId></Filer><TaxYr>2014</TaxYr></Head><Body><Summary>
<MissionDesc>We teach adults and children to read.</MissionDesc><VotingBoardMembersCnt>7</VotingBoardMembersCnt>
<VotingBoardMembersCnt>9</VotingBoardMembersCnt><CYTotalRevenueAmt>3000000000</CYTotalRevenueAmt></Summary>
<Checklist><SchoolInd>true</SchoolInd><HospitalInd>TRUE</HospitalInd><LobbyingInd>X</LobbyingInd><ForeignInd>1</ForeignInd></Checklist>
<OfficerGrp><PayFromOrgAmt>900</PayFromOrgAmt></OfficerGrp><OfficerGrp><PersonNm>No Pay</PersonNm></OfficerGrp>
<OfficerGrp><PayFromOrgAmt>52000</PayFromOrgAmt></OfficerGrp></Body></Filing>"""
MID_DOC = NEW_DOC.replace("2014v5.0", "2013v3.0").replace("NameLine1Txt", "NameLine1")
OLD_DOC = f"""<Filing {NS} returnVersion="2012v2.1"><Head><Filer><OrgName><NameLine1>Harbor &amp; Reading Club</NameLine1></OrgName>
<TaxId>012345678</TaxId></Filer><TaxYear>2014</TaxYear></Head><Body><Summary>
<MissionDescription>We teach adults and children to read.</MissionDescription><VotingBoardMembers>7</VotingBoardMembers>
<TotalRevenueCurrentYear>3000000000</TotalRevenueCurrentYear></Summary><Checklist><School>1</School><Foreign>true</Foreign></Checklist>
""" + "".join(f"<Officer><PayFromOrg>{p}</PayFromOrg></Officer>" for p in (900, 52000, 5, 5, 7, 1, 2)) + "</Body></Filing>"
BOM_DOC = "﻿" + NEW_DOC
NO_VERSION = NEW_DOC.replace(' returnVersion="2014v5.0"', "")
TRUNCATED = NEW_DOC[:300]
EMPTY_NUMBER = NEW_DOC.replace("<VotingBoardMembersCnt>7</VotingBoardMembersCnt>", "<VotingBoardMembersCnt></VotingBoardMembersCnt>")
COMMA_NUMBER = NEW_DOC.replace("3000000000", "3,000,000,000")
HUGE_NUMBER = NEW_DOC.replace("3000000000", "99999999999999999999")
REPEATED_GROUP = (f'<Filing {NS} returnVersion="2016v1.0"><Head><TaxYr>2016</TaxYr></Head><Body>'
                  "<Summary><MissionDesc>First</MissionDesc></Summary>"
                  "<Summary><VotingBoardMembersCnt>3</VotingBoardMembersCnt><MissionDesc>Second</MissionDesc></Summary>"
                  "</Body><Body><Summary><VotingBoardMembersCnt>8</VotingBoardMembersCnt></Summary></Body></Filing>")


@pytest.fixture(scope="module")
def catalog(spark, small_dir):
    return Catalog.from_dataframe(tables.field_catalog(spark, small_dir))


def _catalog_rows(data_dir):
    con = duckdb.connect()
    cols = ["key", "category", "old_xpath", "new_xpath", "data_type", "form_schedule"]
    rows = con.execute(f"SELECT {', '.join(cols)} FROM read_parquet('{data_dir}/field_catalog.parquet')").fetchall()
    docs = dict(con.execute(f"SELECT url, any_value(xml) FROM read_parquet('{data_dir}/filing_docs.parquet') GROUP BY url").fetchall())
    return [dict(zip(cols, r)) for r in rows], docs


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_extraction_matches_standard_library(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cat_rows, docs = _catalog_rows(data_dir)
    expected = {u: R.extract(x, cat_rows) for u, x in docs.items()}
    versions = {r.url: r.version_year for r in ingest.schema_version(spark, data_dir).collect()}
    assert set(versions) == set(docs)
    for u, x in docs.items():
        parsed = R.parse(x)
        assert versions[u] == (R.version_year(parsed[0]) if parsed else None), u
    raw = {}
    for r in ingest.cast_fields(spark, data_dir).collect():
        raw.setdefault(r.url, {})[r.key] = r.raw
    for u, e in expected.items():
        assert raw.get(u, {}) == (e["raw"] if e else {}), u
    top = {r.url: r for r in ingest.top_officer_pay(spark, data_dir).collect()}
    for u, e in expected.items():
        if e is None or not all(R.INT_RE.fullmatch(p) for p in e["pay"]):
            assert u not in top
            continue
        want = sorted((int(p) for p in e["pay"]), reverse=True)[:5]
        want += [0] * (5 - len(want))
        r = top[u]
        assert [r.officer_0, r.officer_1, r.officer_2, r.officer_3, r.officer_4] == want and r.n_officers == len(e["pay"])


def test_cast_fields_flags_bad_numbers(spark, small_dir):
    rows = ingest.cast_fields(spark, small_dir)
    bad = rows.where(~F.col("ok")).collect()
    assert all(r.data_type in ("int", "float") and r.int_value is None and r.float_value is None for r in bad)
    flags = rows.where(F.col("data_type") == "bool").collect()
    assert all(r.int_value == (1 if r.raw in ("1", "true") else 0) for r in flags)


def test_quarantine_reasons_are_known(spark, small_dir):
    reasons = {r.reason for r in ingest.quarantine_bad_documents(spark, small_dir).collect()}
    assert reasons <= {"unreadable", "no_version", "bad_number", "unlisted", "ein_mismatch"}


def test_ingest_adds_each_new_record_once(spark, small_dir):
    new = ingest.ingest_new_filings(spark, small_dir)
    keys = new.select("index_year", "index_pos")
    assert keys.count() == keys.distinct().count() == ingest.new_records(spark, small_dir).count()
    stored = tables.filings(spark, small_dir).select("index_year", "index_pos")
    assert keys.join(stored, ["index_year", "index_pos"]).count() == 0


def test_extract_fields_types_every_value(spark, small_dir):
    cat_rows, docs = _catalog_rows(small_dir)
    rows = {r.url: r for r in ingest.extract_fields(spark, small_dir).collect()}
    assert rows
    for url, row in rows.items():
        e = R.extract(docs[url], cat_rows)
        for c in cat_rows:
            key, kind = c["key"], c["data_type"]
            raw = e["raw"].get(key)
            if kind == "int":
                assert row[key] == (int(raw) if raw is not None else 0), (url, key)
            elif kind == "float":
                assert row[key] == (float(raw) if raw is not None else 0.0), (url, key)
            elif kind == "bool":
                assert row[key] == (1 if raw in ("1", "true") else 0), (url, key)
            elif kind == "str":
                assert row[key] == (raw if raw is not None else "0"), (url, key)
        pays = sorted((int(p) for p in e["pay"]), reverse=True)[:5]
        assert [row[f"officer_{i}"] for i in range(5)] == pays + [0] * (5 - len(pays))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quarantine_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cat_rows, docs = _catalog_rows(data_dir)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW index_chunks AS SELECT * FROM read_parquet('{data_dir}/index_chunks.parquet')")
    recs = con.execute(f"SELECT url, ein FROM ({ingest.INDEX_RECORDS_SQL}) WHERE form_type = '990' AND url IS NOT NULL").fetchall()
    eins = {}
    for url, ein in recs:
        eins.setdefault(url, set()).add(ein)
    expected = {}
    for url, xml in docs.items():
        parsed = R.parse(xml)
        if parsed is None:
            expected[url] = "unreadable"
            continue
        if R.version_year(parsed[0]) is None:
            expected[url] = "no_version"
            continue
        e = R.extract(xml, cat_rows)
        kinds = {c["key"]: c["data_type"] for c in cat_rows}
        bad = any((kinds[k] == "int" and not R.INT_RE.fullmatch(v)) or (kinds[k] == "float" and not R.FLOAT_RE.fullmatch(v))
                  for k, v in e["raw"].items()) or any(not R.INT_RE.fullmatch(p) for p in e["pay"])
        if bad:
            expected[url] = "bad_number"
        elif url not in eins:
            expected[url] = "unlisted"
        elif e["raw"].get("ein", "0") not in eins[url]:
            expected[url] = "ein_mismatch"
    got = {r.url: r.reason for r in ingest.quarantine_bad_documents(spark, data_dir).collect()}
    assert got == expected


def test_identity_and_period_match_brute_force(spark, small_dir):
    cat_rows, docs = _catalog_rows(small_dir)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW index_chunks AS SELECT * FROM read_parquet('{small_dir}/index_chunks.parquet')")
    recs = con.execute(f"SELECT index_year, index_pos, url, ein, tax_period FROM ({ingest.INDEX_RECORDS_SQL}) "
                       "WHERE form_type = '990' AND url IS NOT NULL").fetchall()
    kinds = {c["key"]: c["data_type"] for c in cat_rows}
    want_id, want_period = {}, {}
    for year, pos, url, ein, period in recs:
        if url not in docs:
            continue
        e = R.extract(docs[url], cat_rows)
        if e is None:
            continue
        doc_ein = e["raw"].get("ein", "0")
        want_id[(year, pos)] = (ein, doc_ein, ein == doc_ein)
        bad = any((kinds[k] == "int" and not R.INT_RE.fullmatch(v)) or (kinds[k] == "float" and not R.FLOAT_RE.fullmatch(v))
                  for k, v in e["raw"].items()) or any(not R.INT_RE.fullmatch(p) for p in e["pay"])
        if bad:
            continue
        tax_year = int(e["raw"].get("tax_year", "0"))
        py = None
        if period is not None and len(period) == 6 and period.isdigit():
            py = int(period[:4]) - (1 if int(period[4:]) < 12 else 0)
        want_period[(year, pos)] = (tax_year, py, py is not None and tax_year in (py, py + 1))
    got_id = {(r.index_year, r.index_pos): (r.index_ein, r.doc_ein, r.matches) for r in ingest.verify_identity(spark, small_dir).collect()}
    got_period = {(r.index_year, r.index_pos): (r.tax_year, r.period_year, r.ok) for r in ingest.verify_period(spark, small_dir).collect()}
    assert got_id == want_id
    assert got_period == want_period


def test_strict_modes_fail_the_job(spark, small_dir):
    counts = ingest.reconcile_counts(spark, small_dir).collect()
    if any(not r.ok for r in counts):
        with pytest.raises(Exception, match="row counts differ"):
            ingest.reconcile_counts(spark, small_dir, strict=True).collect()
    ids = ingest.verify_identity(spark, small_dir).collect()
    if any(not r.matches for r in ids):
        with pytest.raises(Exception, match="EIN mismatch"):
            ingest.verify_identity(spark, small_dir, strict=True).collect()
    else:
        assert len(ingest.verify_identity(spark, small_dir, strict=True).collect()) == len(ids)
