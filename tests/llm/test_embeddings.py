import math

import numpy as np
import pytest

from cohortlens.llm import embeddings
from cohortlens.llm.embeddings import near_embeddings, near_vectors


def _expected(rows, least=0.95):
    """Links and smallest connected id by comparing all pairs in double precision."""
    good = [i for i, (_, v) in enumerate(rows)
            if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    units = {i: np.array(rows[i][1], float) / np.linalg.norm(rows[i][1]) for i in good}
    links = {i: [] for i in range(len(rows))}
    for i in good:
        same = [j for j in good if j != i and len(rows[j][1]) == len(rows[i][1])]
        if same:
            cosines = np.stack([units[j] for j in same]) @ units[i]
            links[i] = [j for j, c in zip(same, cosines) if c >= least]
    low = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, js in links.items():
            m = min([low[i], *(low[j] for j in js)])
            if m != low[i]:
                low[i], changed = m, True
    return sorted((r[0], len(links[i]), low[i], low[i] == r[0]) for i, r in enumerate(rows))


@pytest.mark.parametrize("block", [4096, 30])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] * (1 + i % 3) + rng.normal(size=16) * rng.choice([0.1, 0.3, 1])).tolist() for i in range(240)]
    vectors += [vectors[0]] * 40 + [[2 * x for x in vectors[1]]]
    vectors = [np.array(v, "f4").astype(float).tolist() for v in vectors]
    vectors += [None, [], [0.0] * 16, [None, 1.0] * 8, [float("nan")] * 16, [float("inf"), 1.0] * 8, [1.0, 2.0], [2.0, 4.0]]
    rows = list(enumerate(vectors))[::-1]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, node string").repartition(3)
    assert sorted(tuple(r) for r in near_vectors(table).collect()) == _expected(rows)
    if block > 30:
        assert near_vectors(table.limit(0)).count() == 0


def test_all_embeddings(spark, small):
    table = spark.read.parquet(f"{small}/embeddings.parquet").collect()
    got = sorted(tuple(r) for r in near_embeddings(spark, small).collect())
    assert got == _expected([(r.vec_id, r.embedding) for r in table])
