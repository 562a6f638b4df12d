"""Links and components of embeddings that are hard to tell apart by binary codes."""

import numpy as np
import pytest

from filingframe.llm import similar_vectors


def brute(vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    component = np.arange(len(unit))
    while True:
        least = np.where(linked, component[None, :], len(unit)).min(1)
        if (least == component).all():
            return linked.sum(1) - 1, component
        component = least


@pytest.mark.parametrize("groups,size,shared", [(400, 3, 3.0), (10, 2, 0.0)])
def test_links_of_vectors_with_a_common_direction(spark, groups, size, shared):
    rng = np.random.default_rng(51)
    base = rng.normal(size=(groups, 64)) / 8 + shared * np.eye(64)[0]
    vectors = np.repeat(base, size, axis=0)
    vectors += rng.normal(size=vectors.shape) * 0.012 * np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, list(map(float, v)), 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int")
    links, component = brute(vectors)
    got = {r.vec_id: r for r in similar_vectors.similar_vectors(df).collect()}
    found = sum(r.n_links for r in got.values())
    assert links.sum() > 0 and 0.9 * links.sum() <= found <= links.sum()
    same = sum(got[i].component_id == component[i] for i in range(len(vectors)))
    assert same >= 0.9 * len(vectors)
