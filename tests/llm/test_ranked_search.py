"""Ranked search against SQL that scores every document."""

import random

import duckdb
import pytest

from filingframe.llm import ranked_search

COLUMNS = ["item_id", "rank", "doc_id", "score"]


def rows(df):
    return sorted(tuple(r[c] for c in COLUMNS) for r in df.collect())


@pytest.mark.parametrize("segment", [7, ranked_search.SEGMENT])
def test_ranking_equals_full_scores(spark, segment, monkeypatch, tmp_path):
    monkeypatch.setattr(ranked_search, "SEGMENT", segment)
    random.seed(11)
    words = ["the", "The", "of", "é", "Éa", "中文", "x1", "rare", "b-c", "a_b", *(f"w{i}" for i in range(40))]
    text = lambda n: random.choice(" \n,;").join(random.choices(words, [60 / (i + 1) for i in range(len(words))], k=n))
    documents = [(i, text(random.randint(0, 60))) for i in range(400)] + [(500, None), (501, ""), (502, "the " * 5000)]
    documents += [(600 + i, documents[3][1]) for i in range(15)]  # ties
    asked = [(i, text(random.randint(1, 25))) for i in range(30)] + [(40, None), (41, "nowhere"), (42, "rare")]
    docs = spark.createDataFrame(documents, "doc_id bigint, text string").repartition(3)
    queries = spark.createDataFrame(asked, "item_id bigint, text string")
    docs.toPandas().to_parquet(tmp_path / "documents.parquet")
    queries.toPandas().to_parquet(tmp_path / "benchmark.parquet")
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tmp_path}/{name}.parquet'")
    want = sorted(con.execute(ranked_search.RANKED_DOCUMENTS_SQL).fetchall())
    assert rows(ranked_search.search(docs, queries)) == want and len(want) > 200
    monkeypatch.setattr(ranked_search, "QUERIES", 9)
    assert rows(ranked_search.search(docs, queries)) == want
    assert rows(ranked_search.search(docs.limit(0), queries)) == [] == rows(ranked_search.search(docs, queries.limit(0)))


def test_few_documents_are_scored_once_ten_are_known():
    # a segment whose second half can't reach the scores needed
    import numpy as np
    import pyarrow as pa
    n = 100
    table = pa.table({"doc_id": range(n), "n": [10] * n, "terms": [[0, 1] if i < 10 else [0] for i in range(n)],
                      "counts": [[1, 1] if i < 10 else [1] for i in range(n)]})
    segment = ranked_search.Segment(table, ranked_search.Statistics(n, 10 * n, np.array([5, 2000])), {(0, -1), (1, -1)})
    ids, _ = segment.search([(0, -1), (1, -1)], segment.joint[1, -1])
    assert sorted(ids.tolist()) == list(range(10))
