"""Catalog coverage against a reading of every document with the standard library."""

from collections import Counter, defaultdict

from filingframe.plans import coverage
from tests import xml_reference


def leaves(element, path=""):
    for child in element:
        below = f"{path}/{child.tag.split('}')[-1]}"
        yield from leaves(child, below) if len(child) else [below[1:]]


def test_coverage_equals_a_plain_reading(spark, odd_dir):
    docs = {r.url: r.xml for r in spark.read.parquet(f"{odd_dir}/filing_docs.parquet").collect()}
    fields = [r.asDict() for r in spark.read.parquet(f"{odd_dir}/field_catalog.parquet").collect()]
    total, documents, elements, keys = Counter(), Counter(), Counter(), defaultdict(list)
    for xml in docs.values():
        parsed = xml_reference.parse(xml)
        year = parsed and xml_reference.version_year(parsed[0])
        if year:
            total[year] += 1
            found = Counter(leaves(parsed[0]))
            elements.update({(year, p): n for p, n in found.items()})
            documents.update((year, p) for p in found)
    for year in total:
        for field in fields:
            keys[year, xml_reference.path_for(field, xml_reference.layout(year))].append(field["key"])
    got = coverage.catalog_coverage(spark, odd_dir).collect()
    want = {(*k, tuple(sorted(keys.get(k, []))), documents[k], elements[k], documents[k] / total[k[0]]) for k in {*documents, *keys}}
    assert len(got) == len(want) and {(r.version_year, r.path, tuple(r["keys"]), r.documents, r.elements, r.share) for r in got} == want


def test_value_paths_of_odd_documents():
    # documents made up for the test
    assert coverage.value_paths("\ufeff<a returnVersion='2015v1' xmlns='u'><b/><c><b>1</b><b>2</b></c></a>") == (
        "2015v1", {"b": 1, "c/b": 2})
    assert coverage.value_paths("<a/>") == (None, {})
    assert coverage.value_paths("<a><b></a>") is None and coverage.value_paths("") is None and coverage.value_paths(None) is None
