"""The URL trees on made-up hosts that they were not trained on."""

from filingframe.llm import url_filter


def test_trees_judge_unseen_hosts_by_several_signs(spark):
    seen = {u.split("/")[2] for u, _ in url_filter.labelled_urls()}
    unseen = [(u, y) for u, y in url_filter.labelled_urls(900, seed=2) if u.split("/")[2] not in seen]
    named = [("https://www.stadt-koeln.de/leben", 0.0), ("https://old-river-museum.org/visit", 0.0), ("http://casino777.xyz/?aff=12", 1.0),
             ("https://x9k2q7w4zt.top/r?cid=8fj2&sub=a1", 1.0)]
    model = url_filter.train(spark)
    df = spark.createDataFrame(unseen + named, "url string, wanted double")
    judged = url_filter.judge_urls(df, model).collect()
    right = [(r.verdict == "block") == bool(r.wanted) for r in judged]
    assert len(unseen) > 500 and sum(right) / len(right) > 0.85 and all(right[-len(named):])
    hyphen = lambda r: "-" in r.host
    for group in ([r for r in judged if hyphen(r) and not r.wanted], [r for r in judged if not hyphen(r) and r.wanted]):
        assert sum((r.verdict == "block") == bool(r.wanted) for r in group) / len(group) > 0.8
    assert sum(x > 0.01 for x in model.featureImportances.toArray()) >= 5
