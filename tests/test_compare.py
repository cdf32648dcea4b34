import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.calibrate import isotonic, pooled
from cohortlens.plans import evaluation, imaging


def _fitted(points):
    """Isotonic fit by its min-max formula: the largest over starts of the smallest mean over ends."""
    points = sorted(points)
    scores = sorted({p for p, _ in points})
    y = {s: [b for a, b in points if a == s] for s in scores}
    out = {}
    for i, s in enumerate(scores):
        mean = lambda a, b: np.mean([v for t in scores[a:b + 1] for v in y[t]])
        out[s] = max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1))
    return out


def test_isotonic_equals_direct_solution(spark):
    rng = np.random.default_rng(8)
    rows = [(i, m, float(round(p, 1 + (m == "b"))), int(rng.random() < p ** 2)) for i in range(160) for m in "ab" for p in [rng.random()]]
    rows += [(900, "c", 0.5, 1), (901, "a", None, 1), (902, "a", 0.4, None), (903, "c", -0.0, 0), (904, "c", 0.0, 1)]
    df = spark.createDataFrame(rows, "id int, model string, prob double, y_true int").repartition(3)
    got = isotonic(df, "model", "prob", "y_true").collect()
    want = {m: _fitted([(r[2], r[3]) for r in rows if r[1] == m and r[2] is not None and r[3] is not None]) for m in "abc"}
    assert len(got) == len(rows) - 2
    for r in got:
        assert r.calibrated == pytest.approx(want[r.model][r.prob])
    squeezed = isotonic(df.withColumn("prob", F.exp("prob") * 3), "model", "prob", "y_true").select("id", "model", "calibrated").collect()
    assert sorted(map(tuple, squeezed)) == sorted((r.id, r.model, r.calibrated) for r in got)
    assert isotonic(df.limit(0), "model", "prob", "y_true").count() == 0


def test_pools():
    assert pooled([(1, 1), (1, 0), (2, 2)]) == [[2, 1, 2], [2, 2, 1]]


def test_calibrated_scores_keep_the_mean(spark, medium):
    rows = evaluation.calibrated_scores(spark, medium).toPandas()
    known = evaluation.current_scores(spark, medium).toPandas().dropna(subset=["prob"])
    assert len(rows) == len(known)
    for _, part in rows.groupby("model"):
        assert part.calibrated.mean() == pytest.approx(part.y_true.mean())
        assert part.sort_values("prob").calibrated.is_monotonic_increasing


def test_image_jobs(spark, medium):
    found = imaging.stage_image_leakage(spark, medium).toPandas()
    images = imaging.labelled_folder_ingest(spark, medium).toPandas()
    pixels = {r.file_id: (r.split, tuple(r["shape"]), np.array(r.pixels)) for _, r in images.iterrows()}
    assert set(found.file_id) == {i for i, p in pixels.items() if p[0] == "test"}
    for r in found.itertuples():
        _, shape, own = pixels[r.file_id]
        far = [np.sqrt(((own - p) ** 2).mean()) for split, s, p in pixels.values() if split == "train" and s == shape]
        assert r.distance == pytest.approx(min(far)) and (r.copies > 0) == (r.distance == 0)
    cells = imaging.voxel_differences(spark, medium).toPandas()
    assert len(cells) == cells[["x", "y", "z"]].drop_duplicates().shape[0] * cells["shape"].map(tuple).nunique()
    assert (cells.n_healthy > 0).all() and cells.t.notna().any()
