import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.functions import tensors as TS
from cohortlens.plans import imaging as IM
from cohortlens.plans.cohorts import cohort_union
from tests.oracle import assert_same

CASES = [
    ("file_catalog", IM.file_catalog, IM.FILE_CATALOG_SQL),
    ("preferred_file", IM.preferred_file, IM.PREFERRED_FILE_SQL),
    ("missing_assets", IM.missing_assets, IM.MISSING_ASSETS_SQL),
    ("plane_ingest", IM.plane_ingest, IM.PLANE_INGEST_SQL),
    ("labelled_folder_ingest", IM.labelled_folder_ingest, IM.LABELLED_FOLDER_INGEST_SQL),
    ("image_stats", IM.image_stats, IM.IMAGE_STATS_SQL),
    ("volume_ingest", IM.volume_ingest, IM.VOLUME_INGEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


def _coded_volume(shape=(5, 7, 6)):
    # Values encode their coordinates so that any axis mix-up shows.
    i, j, k = np.indices(shape)
    return (i * 100 + j * 10 + k).astype(float)


def _tensor_df(spark, arrays):
    rows = [(n, [int(s) for s in a.shape], [float(x) for x in a.reshape(-1)]) for n, a in enumerate(arrays)]
    return spark.createDataFrame(rows, "file_id long, shape array<int>, data array<double>")


@pytest.mark.parametrize("axis", [0, 1, 2])
def test_slice_matches_numpy(spark, axis):
    vol = _coded_volume()
    df = _tensor_df(spark, [vol])
    shp, vals = TS.slice_plane(F.col("shape"), F.col("data"), axis, F.lit(3))
    r = df.select(shp.alias("s"), vals.alias("d")).first()
    want = np.take(vol, 3, axis=axis)
    assert list(r["s"]) == list(want.shape) and r["d"] == list(want.reshape(-1))


@pytest.mark.parametrize("k", [0, 1, 2, 3, 4, 5, -1])
def test_rotation_matches_numpy(spark, k):
    img = np.arange(12, dtype=float).reshape(3, 4)
    shp, vals = TS.rotate_plane(F.col("shape"), F.col("data"), k)
    r = _tensor_df(spark, [img]).select(shp.alias("s"), vals.alias("d")).first()
    want = np.rot90(img, k)
    assert list(r["s"]) == list(want.shape) and r["d"] == list(want.reshape(-1))


@pytest.mark.parametrize("box", [(1, 3, 0, 2), (0, 10, 0, 10), (5, 9, 0, 2), (-2, 2, 1, 3)])
def test_crop_matches_numpy(spark, box):
    img = np.arange(12, dtype=float).reshape(3, 4)
    shp, vals = TS.crop_box(F.col("shape"), F.col("data"), *box)
    r = _tensor_df(spark, [img]).select(shp.alias("s"), vals.alias("d")).first()
    x0, x1, y0, y1 = box
    want = img[max(y0, 0):max(y1, 0), max(x0, 0):max(x1, 0)]
    if want.size == 0:
        want = np.zeros((0, 0))
    assert list(r["s"]) == list(want.shape) and r["d"] == list(want.reshape(-1))


def _arrays_by(df, *keys):
    return {tuple(r[k] for k in keys): np.array(r["data"], dtype=object).reshape(r["shape"]) for r in df.collect()}


@pytest.mark.parametrize("axis", [0, 1, 2])
def test_slice_jobs_return_the_volumes_cells(spark, small, axis):
    volumes = _arrays_by(IM.volume_ingest(spark, small), "id", "dataset")
    slices = _arrays_by(IM.slice_volumes(spark, small, axis, 4), "id", "dataset")
    assert slices.keys() == volumes.keys()
    for key, got in slices.items():
        assert np.array_equal(got, np.take(volumes[key], 4, axis))
    near = _arrays_by(IM.neighbor_slices(spark, small, axis, 3, 1, 2), "id", "dataset", "plane")
    assert {k[2] for k in near} == {1, 2, 3, 4, 5}
    for (i, dataset, plane), got in near.items():
        assert np.array_equal(got, np.take(volumes[i, dataset], plane, axis))


def test_views_are_cut_from_volumes_of_unequal_sides(spark):
    from cohortlens.operators.imaging import view_slices

    vol = _coded_volume()
    got = _arrays_by(view_slices(_tensor_df(spark, [vol, _coded_volume((3, 7, 6))]), (4, 5, 2), ["file_id"]), "file_id", "axis")
    assert got.keys() == {(0, 0), (0, 1), (0, 2), (1, 1), (1, 2)}  # the second has no plane 4 on axis 0
    assert np.array_equal(got[0, 0], vol[4]) and np.array_equal(got[0, 1], vol[:, 5]) and np.array_equal(got[0, 2], vol[:, :, 2])


def test_image_dataset_has_every_view_scaled_by_its_scope(spark, small, tmp_path):
    volumes = _arrays_by(IM.volume_ingest(spark, small), "id", "dataset")
    rows = IM.image_dataset(spark, small, out=str(tmp_path / "images"), planes=(4, 6, 3)).collect()
    assert {(r["id"], r["dataset"], r["axis"]) for r in rows} == {(*k, a) for k in volumes for a in range(3)}
    cut = {(r["id"], r["dataset"], r["axis"]): np.take(volumes[r["id"], r["dataset"]], (4, 6, 3)[r["axis"]], r["axis"]) for r in rows}
    top = {}
    for r in rows:
        scope = r["dataset"], r["split"], r["axis"]
        top[scope] = max(top.get(scope, 0), cut[r["id"], r["dataset"], r["axis"]].max())
    for r in rows:
        want = cut[r["id"], r["dataset"], r["axis"]].astype(float) / top[r["dataset"], r["split"], r["axis"]]
        assert r["shape"] == [*want.shape, 3] and np.allclose(r["data"], np.repeat(want.reshape(-1), 3))


def test_alignment_of_a_full_size_volume(spark):
    from cohortlens.operators.volumes import align_volumes

    # A box of ones with one marked corner, off the centre of a 256-cell volume.
    vol = np.zeros((256, 256, 256), np.float32)
    vol[60:200, 80:210, 50:190] = 1
    df = spark.createDataFrame([(1, [256, 256, 256])], "file_id long, shape array<int>").selectExpr(
        "*", "transform(sequence(0, 16777215), i -> if(i div 65536 between 60 and 199 and i div 256 % 256 between 80 and 209"
        " and i % 256 between 50 and 189, 1D, 0D)) data")
    got = align_volumes(df, IM.ALIGN_FIRST, IM.ALIGN_SECOND).selectExpr("shape", "aggregate(data, 0D, (a, x) -> a + x) cells").first()
    assert got["shape"] == [176, 208, 176] and got["cells"] == vol.sum()


def test_plane_jobs_return_the_planes_cells(spark, small):
    arrays = spark.read.parquet(f"{small}/image_arrays.parquet").where("size(shape) = 2")
    planes = _arrays_by(arrays, "file_id")
    crops, turns = (_arrays_by(job(spark, small), "file_id") for job in (IM.crop_boxes, IM.reorient))
    assert crops.keys() == turns.keys() == planes.keys()
    for key, plane in planes.items():
        assert np.array_equal(crops[key], plane[2:10, 2:9])
        assert np.array_equal(turns[key], np.rot90(plane))


def test_channels_and_masks(spark):
    img = np.array([[0, 1, 2], [3, 4, 1]], dtype=float)
    df = _tensor_df(spark, [img])
    s1, v1 = TS.repeat_channels(F.col("shape"), F.col("data"), 3)
    s2, v2 = TS.class_masks(F.col("shape"), F.col("data"))
    r = df.select(s1.alias("s1"), v1.alias("v1"), s2.alias("s2"), v2.alias("v2")).first()
    assert r["v1"] == list(np.repeat(img[..., None], 3, -1).reshape(-1))
    want = np.stack([img == 1, img == 2, img == 3], -1).astype(int)
    assert list(r["s2"]) == [2, 3, 3] and r["v2"] == list(want.reshape(-1))


def test_centroid_and_empty_plane(spark):
    a = np.zeros((4, 5))
    a[1, 1] = a[2, 4] = a[3, 4] = 1
    df = _tensor_df(spark, [a, np.zeros((3, 3))])
    k, r, c = TS.foreground_centroid(F.col("shape"), F.col("data"))
    got = df.select("file_id", k.alias("k"), r.alias("r"), c.alias("c")).orderBy("file_id").collect()
    assert (got[0]["k"], got[0]["r"], got[0]["c"]) == (3, 2, 3)
    assert got[1]["r"] is None and got[1]["c"] is None


def test_normalize_by_scope(spark):
    from cohortlens.operators.imaging import normalize_by_scope

    df = spark.createDataFrame([(1, "s", [0.0, 100.0]), (2, "s", [200.0, 50.0]), (3, "z", [0.0])],
                               "file_id long, scope string, data array<double>")
    got = {r["file_id"]: r["data"] for r in normalize_by_scope(df, ["scope"]).collect()}
    assert max(got[1]) == 0.5 and max(got[2]) == 1.0 and got[3] == [None]


def test_neighbour_order():
    from cohortlens.operators.imaging import neighbour_offsets

    assert [3 + o for o in neighbour_offsets(2, 1)] == [3, 4, 2, 5, 1]


def test_aligned_volumes_hold_the_right_cells(spark):
    from cohortlens.operators import volumes as VO

    vol = _coded_volume() + 1  # every cell tells where it was; no two sides are equal
    # Both ways of aligning swap the last two axes and reverse what was the second.
    want = vol[1:4, :5, :4].transpose(0, 2, 1)[:, :, ::-1]
    df = _tensor_df(spark, [vol])
    got, = _arrays_by(VO.align_volumes(df, (3, 3, 4, 1, 2), (0, 5, 1)), "file_id").values()
    assert np.array_equal(got, want)
    got, = _arrays_by(VO.fixed_align(df, crop=[(1, 3), (0, 4), (0, 3)]), "file_id").values()
    assert got.shape == want.shape and np.allclose(got.astype(float), want / want.max())
    empty = _tensor_df(spark, [np.zeros((5, 7, 6))])
    assert VO.align_volumes(empty, (3, 3, 4, 1, 2), (0, 5, 1)).count() == 0


def test_cohort_slices_scale_each_source(spark, small, tmp_path):
    volumes = _arrays_by(IM.volume_ingest(spark, small), "id", "dataset")
    missing = str(tmp_path / "missing")
    got = _arrays_by(IM.cohort_slices(spark, small, m=4, d=2, n=1, missing_out=missing), "id", "dataset", "order", "plane")
    assert got.keys() == {(*key, order, plane) for key in volumes for order, plane in enumerate([4, 6, 2])}
    top = {source: max(v[[4, 6, 2]].max() for (_, s), v in volumes.items() if s == source) for source in ("OASIS", "ADNI")}
    for (i, source, _, plane), cells in got.items():
        assert np.allclose(cells.astype(float), volumes[i, source][plane].astype(float) / top[source])
    cohort = {(r.id, r.dataset) for r in cohort_union(spark, small).collect()}
    assert {(r.id, r.dataset) for r in spark.read.csv(missing, header=True).collect()} == cohort - volumes.keys()


def test_cohort_slices_of_aligned_and_segmented_volumes(spark, small):
    from cohortlens.operators.volumes import align_volume

    crops = (8, 8, 10, 4, 5), (6, 8, 4)
    volumes = _arrays_by(IM.volume_ingest(spark, small), "id", "dataset")
    turned = {k: align_volume(v.astype(float), *crops) for k, v in volumes.items() if k[1] == "ADNI"}
    turned = {k: v[3] for k, v in turned.items() if v is not None}
    got = _arrays_by(IM.cohort_slices(spark, small, "ADNI", m=3, align=crops), "id", "dataset")
    assert got.keys() == turned.keys() and turned
    top = max(v.max() for v in turned.values())
    assert all(np.allclose(got[k].astype(float), v / top) for k, v in turned.items())
    classes = IM.cohort_slices(spark, small, m=5, kind="segmented").collect()
    assert classes and {r.dataset for r in classes} == {"OASIS"}
    assert {round(3 * x, 6) for r in classes for x in r["data"]} <= {0, 1, 2, 3}


def test_training_views_can_have_neighbours(spark, small):
    plain = _arrays_by(IM.image_views(spark, small, planes=(4, 6, 3)), "id", "dataset", "split", "axis")
    more = IM.image_views(spark, small, planes=(4, 6, 3), n=1, d=2).select("id", "dataset", "split", "axis", "order").collect()
    want = {(*key, order) for key in plain for order in (range(3) if key[2] == "train" else [0])}
    assert len(more) == len(want) and {tuple(r) for r in more} == want


def test_ranked_images_show_both_ends(spark, small):
    from cohortlens.plans.evaluation import current_scores

    slices = _arrays_by(IM.slice_volumes(spark, small, 0, 4), "id", "dataset")
    scores = [(r.prob, r.id, r.dataset) for r in current_scores(spark, small).collect() if r.model == "cnn_three_view" and r.prob is not None]
    want = {}
    for end, sign in (("top", -1), ("bottom", 1)):
        for rank, (prob, i, source) in enumerate(sorted(scores, key=lambda s: (sign * s[0], s[1]))[:5]):
            if (i, source) in slices:
                want[end, rank, i] = prob, slices[i, source]
    got = {(r.end, r["rank"], r.id): r for r in IM.ranked_images(spark, small, k=5, plane=4).collect()}
    assert got.keys() == want.keys() and want
    for key, (prob, cells) in want.items():
        assert got[key].prob == prob and np.array_equal(np.reshape(got[key]["data"], got[key]["shape"]), cells)


def test_centroid_crop_clamps(spark):
    from cohortlens.operators.volumes import centroid_crop_volume

    vol = np.zeros((3, 10, 10))
    vol[1, 0, 0] = 1
    out = centroid_crop_volume(vol, 1, 4, 4, 2, 2)
    assert out.shape == (3, 4, 4) and out[1, 0, 0] == 1
    vol[1, 0, 0] = 0
    vol[1, 9, 9] = 1
    out = centroid_crop_volume(vol, 1, 4, 4, 2, 2)
    assert out.shape == (3, 4, 4) and out[1, 3, 3] == 1
    assert centroid_crop_volume(np.zeros((3, 10, 10)), 1, 4, 4, 2, 2) is None


def test_scale_by_max_and_median_edges(spark):
    from pyspark.sql import functions as F

    from cohortlens.functions.tensors import median, scale_by_max

    df = spark.createDataFrame(
        [(1, [2, 4, 1, 3]), (2, [0, 0]), (3, [5]), (4, [])], "k int, data array<short>"
    )
    got = {r["k"]: r for r in df.select("k", scale_by_max("data").alias("s"), median(F.col("data")).alias("m")).collect()}
    assert got[1]["s"] == [0.5, 1.0, 0.25, 0.75] and got[1]["m"] == 2.5
    assert got[2]["s"] == [None, None] and got[2]["m"] == 0.0
    assert got[3]["s"] == [1.0] and got[3]["m"] == 5.0
    assert got[4]["s"] == [] and got[4]["m"] is None


def test_mean_images_and_their_contrast(spark):
    from cohortlens.operators.imaging import compare_means, mean_images

    rows = [("A", 0, 0, [2, 1], [1, 3]), ("A", 0, 0, [2, 1], [3, 3]), ("A", 1, 0, [2, 1], [5, 0]), ("A", 0, 0, [1, 2], [9, 9]), ("B", 1, 0, [2, 1], [7, 7])]
    slices = spark.createDataFrame(rows, "dataset string, label int, axis int, shape array<int>, data array<short>")
    means = mean_images(slices, ["dataset", "label", "axis"])
    got = {(r.dataset, r.label, tuple(r.shape)): (r.n, r.data) for r in means.collect()}
    assert got == {("A", 0, (2, 1)): (2, [2.0, 3.0]), ("A", 1, (2, 1)): (1, [5.0, 0.0]), ("A", 0, (1, 2)): (1, [9.0, 9.0]), ("B", 1, (2, 1)): (1, [7.0, 7.0])}
    r, = compare_means(means, ["dataset", "axis", "shape"]).collect()  # only one group has both labels in one shape
    assert (r.dataset, r.healthy, r.impaired, r["diff"], r.max_abs_diff) == ("A", [2.0, 3.0], [5.0, 0.0], [3.0, -3.0], 3.0)


def test_cohort_mean_images_equal_numpy(spark, medium):
    slices = IM.slice_volumes(spark, medium, plane=5).toPandas()
    labels = cohort_union(spark, medium).select("id", "dataset", "label").toPandas()
    rows = slices.merge(labels, on=["id", "dataset"])
    want = {k: (len(g), np.mean([np.asarray(d, float) for d in g["data"]], axis=0))
            for k, g in rows.groupby(["dataset", "label", rows["shape"].map(tuple)])}
    got = IM.mean_image(spark, medium, plane=5).collect()
    assert len(got) == len(want)
    for r in got:
        n, mean = want[r.dataset, r.label, tuple(r.shape)]
        assert r.n == n and np.allclose(r.data, mean)
