"""Organizations with similar missions against a comparison of all pairs."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from filingframe.plans import peers
from filingframe.plans.datasets import longest_mission_per_org
from filingframe.functions.text import tokenize


def all_pairs(texts):
    """The similarity of every two texts."""
    held = Counter(w for t in texts for w in set(t))
    column = {w: i for i, w in enumerate(held)}
    matrix = np.zeros((len(texts), len(held)))
    for i, text in enumerate(texts):
        for word, times in Counter(text).items():
            matrix[i, column[word]] = times * math.log(len(texts) / held[word])
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    return matrix @ matrix.T


def recall(rows, eins, texts):
    """The share of exact rows that were found; checks everything that must hold for each row."""
    alike, place = all_pairs(texts), {e: i for i, e in enumerate(eins)}
    np.fill_diagonal(alike, 0)
    best = -np.sort(-alike, axis=1)[:, :10]
    found, last = 0, {}
    assert len({(r.ein, r.neighbour) for r in rows}) == len({(r.ein, r.rank) for r in rows}) == len(rows)
    for row in sorted(rows, key=lambda r: (r.ein, r.rank)):
        i, j = place[row.ein], place[row.neighbour]
        assert i != j and row.rank <= 10 and abs(alike[i, j] - row.similarity) < 1e-9
        assert row.similarity <= last.get(row.ein, 1)
        last[row.ein] = row.similarity
        found += row.similarity >= best[i][best[i] > 1e-12].min() - 1e-9
    return found / (best > 1e-12).sum()


def test_missions_of_the_panel(spark, mid_dir):
    texts = longest_mission_per_org(spark, mid_dir).select("ein", tokenize("mission").alias("tokens")).collect()
    rows = peers.similar_missions(spark, mid_dir).collect()
    assert recall(rows, [r.ein for r in texts], [r.tokens for r in texts]) >= 0.95


@pytest.mark.parametrize("block", [40, 150])
def test_words_that_many_missions_share(spark, tmp_path, block):
    # missions made up for the test; a third are copies of one, and few words are rare
    random.seed(41)
    texts = [[f"w{int(random.random() ** 2 * 60)}" for _ in range(12)] for _ in range(400)] + [["w1", "w2", "w3", "w50"]] * 200 + [[], ["alone"]]
    eins = [str(i) for i in range(len(texts))]
    df = spark.createDataFrame(list(zip(eins, texts)), "ein string, tokens array<string>")
    rows = peers.similar_texts(df, str(tmp_path), block=block).collect()
    assert recall(rows, eins, texts) >= 0.9


def test_few_missions(spark, tmp_path):
    schema = "ein string, tokens array<string>"
    assert peers.similar_texts(spark.createDataFrame([], schema), str(tmp_path / "a")).count() == 0
    assert peers.similar_texts(spark.createDataFrame([("1", ["a"])], schema), str(tmp_path / "b")).count() == 0


def test_common_words_add_no_comparisons(spark, tmp_path):
    # missions made up for the test, from so few words that thousands share each pair of them
    random.seed(43)
    texts = [(str(i), [f"w{w}" for w in random.sample(range(20), 9)]) for i in range(3000)]
    vectors = peers.weigh_words(spark.createDataFrame(texts, "ein string, tokens array<string>"))
    places = [r["count"] for r in peers.in_order(vectors).groupBy("ein").count().collect()]
    assert len(places) == 3000 and max(places) < 2 * peers.TELLING_WORDS
