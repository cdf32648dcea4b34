import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import hard_negatives as H


def _expected(rows, is_anchor, k=5, closeness=80):
    """Every anchor against every row, in Python integers."""
    good = [(i, label, v) for i, label, v in rows if i is not None and label is not None and v and None not in v]
    out = []
    for a, (aid, label, vector) in enumerate(good):
        if not is_anchor(aid):
            continue
        score = [sum(x * y for x, y in zip(vector, v)) if len(v) == len(vector) else None for _, _, v in good]
        first = lambda keep: sorted((j for j in range(len(good)) if score[j] is not None and keep(j)), key=lambda j: (-score[j], good[j][0]))[:k]
        for p in first(lambda j: j != a and good[j][1] == label):
            close = first(lambda j: good[j][1] != label and closeness * score[p] <= 100 * score[j] <= 100 * score[p])
            out += [(aid, good[p][0], r, good[n][0], score[p], score[n]) for r, n in enumerate(close, 1)]
    return sorted(out)


def _rows():
    rng = np.random.default_rng(12)
    centres = rng.integers(-90, 90, (6, 5))
    rows = [(i, int(i % 4), (centres[i % 6] + rng.integers(-9, 9, 5)).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[20][2]) for i in range(60)]  # equal vectors, so ties
    rows += [(500, 1, None), (520, None, [1] * 5), (540, 1, []), (560, 1, [1, None, 1, 1, 1]), (580, 2, [3, 4]), (581, 2, [3, 4]),
             (600, 1, [0] * 5), (None, 1, [9] * 5), (582, 1, [3, 4])]
    return rows


@pytest.mark.parametrize("slab, block, leaf", [(8192, 1024, 256), (70, 5, 8)])
def test_equal_brute_force(spark, monkeypatch, slab, block, leaf):
    monkeypatch.setattr(H, "SLAB", slab)
    monkeypatch.setattr(H, "BLOCK", block)
    monkeypatch.setattr(H.Tree.__init__, "__defaults__", (leaf,))
    rows = _rows()
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], "vec_id long, label int, vector array<long>, row int, slab string")
    got = H.hard_negatives(table.repartition(3), F.col("vec_id") % 20 == 0)
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows, lambda i: i % 20 == 0)


def test_nothing_to_search(spark):
    table = spark.createDataFrame([(1, 1, [1, 2]), (2, 2, [1, 2])], "vec_id long, label int, vector array<long>")
    assert H.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert H.hard_negatives(table, F.lit(False)).count() == 0


def test_search_passes_over_boxes(spark):
    """In clustered rows, few leaves are opened; scores too large for doubles stay exact."""
    rng = np.random.default_rng(3)
    vectors = (rng.integers(-10**4, 10**4, (40, 4)).repeat(50, 0) + rng.integers(-20, 20, (2000, 4))).astype(float)
    tree = H.Tree(vectors, 50)
    assert sorted(np.concatenate(tree.leaves)) == list(range(2000)) and len(tree.leaves) == 40
    opened = []

    class Counting(list):
        def __getitem__(self, box):
            opened.append(box)
            return super().__getitem__(box)

    tree.leaves = Counting(tree.leaves)
    anchor, window = vectors[7], np.array([[-np.inf, np.inf]])
    bounds = [(low[0], high[0]) for low, high in tree.bounds(anchor[None])]
    found = H.best_rows(tree, vectors, np.arange(2000), anchor, bounds, np.ones(2000, bool), window, 5)[0]
    scores = vectors @ anchor
    assert found.tolist() == np.lexsort((np.arange(2000), -scores))[:5].tolist()
    assert len(opened) < 10
    big = spark.createDataFrame([(1, 1, [10**9, 1]), (2, 1, [10**9, 1]), (3, 2, [10**9, 0]), (4, 2, [10**9, 1])], "vec_id long, label int, vector array<long>")
    assert [tuple(r) for r in H.hard_negatives(big, F.col("vec_id") == 1).orderBy("rank").collect()] == [
        (1, 2, 1, 4, 10**18 + 1, 10**18 + 1), (1, 2, 2, 3, 10**18 + 1, 10**18)]


def test_quantised(spark):
    rows = spark.createDataFrame([([0.5, -0.001],), ([None, 1.0],), ([float("nan")],), ([float("-inf")],), ([1e30],), (None,), ([],)], "v array<float>")
    assert [r[0] for r in rows.select(H.quantised(F.col("v"), 256)).collect()] == [[128, -1], None, None, None, None, None, []]
