"""Imaging jobs: find and load each cohort id's images, slice, align, normalize,
segment and summarize them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import tensors as TS
from cohortlens.operators import imaging as I
from cohortlens.operators import volumes as VO
from cohortlens.operators.compare import cell_differences, nearest_images
from cohortlens.operators.features import stratified_split as split_rows
from cohortlens.operators.ordering import top_per_group
from cohortlens.operators.segmentation import segment_slices
from cohortlens.plans.cohorts import (
    SCAN_COHORT_SQL,
    SESSION_COHORT_SQL,
    cohort_union,
    scan_rows,
    session_rows,
)
from cohortlens.session import cut_lineage, output_path
from cohortlens.sources.sinks import write_csv, write_table
from cohortlens.sources.tables import read_table

# Centroid crops of brain masks on 256-cell volumes: (plane on axis 0, height,
# width, row offset, column offset) for the first crop and (plane, width,
# column offset) for the second.
ALIGN_FIRST = (165, 176, 208, 86, 103)
ALIGN_SECOND = (130, 176, 86)

# Plane on each axis of aligned 176 x 208 x 176 volumes. Volumes of another size need planes of their own.
PLANES = (90, 110, 90)

# Box cut from every 2-D plane by default: columns 2..8 and rows 2..9.
DEFAULT_BOX = (2, 9, 2, 10)


def _files(spark, data_dir):
    return read_table(spark, data_dir, "image_files")


def _arrays(spark, data_dir):
    return read_table(spark, data_dir, "image_arrays")


def _planes(spark, data_dir) -> DataFrame:
    return _arrays(spark, data_dir).filter(F.size("shape") == 2)


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort session's masked and segmented volume file in the image store."""
    return I.file_catalog(session_rows(spark, data_dir), _files(spark, data_dir))


def preferred_file(spark: SparkSession, data_dir: str, missing_out: str | None = None) -> DataFrame:
    """Each scan-cohort subject's brain-mask volume, cross-sectional processing first.

    Subjects without a file are written as a separate CSV report to ``missing_out``
    (default: the output folder).
    """
    df = I.preferred_file(scan_rows(spark, data_dir), _files(spark, data_dir))
    write_csv(df.filter(~F.col("found")).select("id"), missing_out or output_path(spark, "preferred_file_missing"))
    return df


def missing_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort ids without a usable image file, per source and wanted kind."""
    return I.missing_assets(session_rows(spark, data_dir), scan_rows(spark, data_dir), _files(spark, data_dir))


def _chosen(spark, data_dir):
    return I.chosen_volume_files(session_rows(spark, data_dir), scan_rows(spark, data_dir), _files(spark, data_dir))


def _volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tensor rows of the chosen volume of every cohort id, as a plan (nothing written)."""
    return I.volume_rows(_chosen(spark, data_dir), _arrays(spark, data_dir))


def volume_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None, missing_out: str | None = None
) -> DataFrame:
    """Decoded volumes chosen for each cohort id as tensor rows (trailing unit axis dropped).

    Chosen files without decoded data are skipped and reported as CSV to
    ``missing_out``; the tensor rows are written as a table to ``out`` (both default
    to the output folder) and returned as stored.
    """
    chosen, arrays = _chosen(spark, data_dir), _arrays(spark, data_dir)
    write_csv(I.files_without_data(chosen, arrays), missing_out or output_path(spark, "volume_ingest_missing"))
    path = out or output_path(spark, "volume_ingest")
    write_table(I.volume_rows(chosen, arrays), path)
    return spark.read.parquet(path)


def tissue_volumes(spark: SparkSession, data_dir: str, missing_out: str | None = None) -> DataFrame:
    """Fluid, grey and white matter of each session's segmented volume, and its brain fraction against the recorded one.

    Cohort ids without a decoded segmented volume are written as CSV to ``missing_out`` (default: the output folder).
    """
    sessions = session_rows(spark, data_dir)
    out = I.tissue_volumes(sessions, _files(spark, data_dir), _arrays(spark, data_dir))
    write_csv(sessions.select("id").join(out, "id", "left_anti"), missing_out or output_path(spark, "tissue_volumes_missing"))
    return out


def plane_ingest(spark: SparkSession, data_dir: str, plane: str = "all") -> DataFrame:
    """Session preview images routed to a plane by file suffix."""
    return I.plane_previews(_files(spark, data_dir), _arrays(spark, data_dir), plane)


def labelled_folder_ingest(spark: SparkSession, data_dir: str, encoding: str = "binary") -> DataFrame:
    """Stage-labelled images from split and class folders, scaled to 0-1."""
    return I.stage_images(_files(spark, data_dir), _arrays(spark, data_dir), encoding)


def stage_image_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar training image of every test image of the stage folders, to expose copies across the split."""
    images = labelled_folder_ingest(spark, data_dir)
    whole = F.transform("pixels", lambda p: F.coalesce(F.round(p * 255), F.lit(0.0)).cast("int"))
    found = nearest_images(images.select("file_id", "split", "stage_name", "shape", whole.alias("cells")), F.col("split") == "test", F.col("split") == "train")
    return found.withColumn("distance", F.col("distance") / 255)


def voxel_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the brains of impaired and healthy subjects of the session cohort differ in intensity, cell by cell."""
    volumes = _volumes(spark, data_dir).where(F.col("dataset") == "OASIS").select("id", "shape", "normalized")
    return cell_differences(volumes.join(session_rows(spark, data_dir).select("id", "label"), "id"))


def slice_volumes(spark: SparkSession, data_dir: str, axis: int = 0, plane: int | None = None) -> DataFrame:
    """The same plane of every cohort volume along ``axis`` (default: that of ``PLANES``)."""
    return I.slice_volumes(_volumes(spark, data_dir), axis, PLANES[axis] if plane is None else plane)


def _split_labels(spark, data_dir, seed: int = 42):
    return split_rows(cohort_union(spark, data_dir).select("id", "dataset", "label"), ["dataset"], "label", ["id"], seed=seed)


def neighbor_slices(
    spark: SparkSession, data_dir: str, axis: int = 0, m: int | None = None, d: int = 1, n: int = 2
) -> DataFrame:
    """Planes around a centre plane of every training volume, each with the volume's label."""
    train = _split_labels(spark, data_dir).filter(F.col("split") == "train").select("id", "dataset", "label")
    vols = _volumes(spark, data_dir).select("id", "dataset", "shape", "data")
    out = I.neighbor_slices(vols, axis, PLANES[axis] if m is None else m, d, n)
    return out.join(train, ["id", "dataset"]).select("id", "dataset", "axis", "order", "plane", "label", "shape", "data")


def crop_boxes(spark: SparkSession, data_dir: str, box: tuple[int, int, int, int] = DEFAULT_BOX) -> DataFrame:
    """The same half-open box [x_min, x_max, y_min, y_max] cut from every 2-D plane."""
    shp, vals = TS.crop_box(F.col("shape"), F.col("data"), *box)
    return I.named_tensor(_planes(spark, data_dir), shp, TS.as_double(vals), "file_id")


def reorient(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Every 2-D plane turned by ``k`` quarter turns."""
    shp, vals = TS.rotate_plane(F.col("shape"), F.col("data"), k)
    return I.named_tensor(_planes(spark, data_dir), shp, TS.as_double(vals), "file_id")


def normalize_stack(spark: SparkSession, data_dir: str, constant: float | None = None) -> DataFrame:
    """Every image divided by the largest cell of its stack (images of the same kind)."""
    imgs = _arrays(spark, data_dir).join(_files(spark, data_dir).select("file_id", "path"), "file_id")
    imgs = imgs.select("file_id", I.file_kind(F.col("path")).alias("scope"), "shape", "data")
    return I.normalize_by_scope(imgs, ["scope"], constant).select("file_id", "scope", "shape", "data")


def foreground_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean row and column of the non-zero cells of each 2-D plane."""
    k, r, c = TS.foreground_centroid(F.col("shape"), F.col("data"))
    return _planes(spark, data_dir).select("file_id", k.alias("cells"), r.alias("row"), c.alias("col"))


def _brainmasks(spark, data_dir):
    kinds = _files(spark, data_dir).filter(F.col("path").startswith("adni/") & F.col("path").endswith(I.BRAINMASK_SUFFIX))
    return _arrays(spark, data_dir).join(kinds.select("file_id"), "file_id", "left_semi")


def centroid_crop(spark: SparkSession, data_dir: str, params: tuple = ALIGN_FIRST) -> DataFrame:
    """Brain-mask volumes cropped around the foreground centroid of a reference plane.

    ``params`` is (plane, height, width, row offset, column offset), the same for every volume.
    """
    return VO.centroid_crop(_brainmasks(spark, data_dir), *params)


def align_volumes(
    spark: SparkSession, data_dir: str, first: tuple = ALIGN_FIRST, second: tuple = ALIGN_SECOND
) -> DataFrame:
    """Brain-mask volumes brought to the masked-volume orientation and size.

    ``first`` and ``second`` are the two centroid crops, the same for every volume.
    """
    return VO.align_volumes(_brainmasks(spark, data_dir), first, second)


def fixed_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brain-mask volumes aligned by a fixed crop and fixed turns, then normalized."""
    return VO.fixed_align(_brainmasks(spark, data_dir))


def repeat_channels(spark: SparkSession, data_dir: str, c: int = 3) -> DataFrame:
    """Grey 2-D planes as c identical channels, channel last."""
    shp, vals = TS.repeat_channels(F.col("shape"), TS.as_double("data"), c)
    return _planes(spark, data_dir).select("file_id", shp.alias("shape"), vals.alias("data"))


def segment_tissue(
    spark: SparkSession, data_dir: str, classes: int = 3, beta: float = 0.1, planes: tuple = PLANES
) -> DataFrame:
    """Background and three tissue classes for every cohort slice of the three views."""
    slices = I.view_slices(_volumes(spark, data_dir), planes).drop("order")
    return segment_slices(slices, ["id", "dataset", "axis"], classes, beta)


def class_masks(spark: SparkSession, data_dir: str, plane: int = PLANES[0]) -> DataFrame:
    """Three binary class channels of one plane on axis 0 of every tissue segmentation file."""
    files = _files(spark, data_dir).filter(F.col("path").endswith(I.SEGMENTED_SUFFIX)).select("file_id")
    seg = _arrays(spark, data_dir).join(files, "file_id", "left_semi")
    vols = seg.select("file_id", TS.drop_unit_tail("shape").alias("shape"), "data")
    planes = I.slice_volumes(vols, 0, plane, keys=["file_id"])
    shp, vals = TS.class_masks(F.col("shape"), F.col("data"))
    return planes.select("file_id", shp.alias("shape"), vals.alias("data"))


def mean_image(spark: SparkSession, data_dir: str, axis: int = 0, plane: int | None = None) -> DataFrame:
    """Per-cell mean slice of each cohort group (source, label, axis, shape)."""
    labels = cohort_union(spark, data_dir).select("id", "dataset", "label")
    slices = slice_volumes(spark, data_dir, axis, plane).join(labels, ["id", "dataset"])
    return I.mean_images(slices, ["dataset", "label", "axis"]).select("dataset", "label", "axis", "shape", "n", "data")


def compare_mean_images(spark: SparkSession, data_dir: str, axis: int = 0, plane: int | None = None) -> DataFrame:
    """Mean images of impaired and healthy subjects contrasted per source and axis."""
    return I.compare_means(mean_image(spark, data_dir, axis, plane), ["dataset", "axis", "shape"]).select(
        "dataset", "axis", "shape", "healthy", "impaired", "diff", "max_abs_diff"
    )


def image_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, mean, median and size of every decoded image."""
    return I.image_stats(_arrays(spark, data_dir))


# ADNI planes on axis 2 sit 15 planes further than the masked-volume planes.
ADNI_AXIS2_SHIFT = 15


def _slice_source(spark, data_dir, kind: str, align: tuple | None) -> DataFrame:
    """Volumes to cut cohort slices from: the chosen ones, or with kind "segmented" the tissue classes of sessions.

    ``align`` holds the two centroid crops that turn brain masks to the frame of the session volumes.
    """
    if kind == "segmented":
        files = file_catalog(spark, data_dir).filter("kind = 'segmented'").select("id", F.lit("OASIS").alias("dataset"), "file_id")
        return I.volume_rows(files, _arrays(spark, data_dir)).select("id", "dataset", "shape", "data")
    volumes = _volumes(spark, data_dir).select("id", "dataset", "shape", "data")
    if align is None:
        return volumes
    masks = VO.align_volumes(volumes.filter("dataset = 'ADNI'"), *align, keys=("id", "dataset"))
    return volumes.filter("dataset <> 'ADNI'").unionByName(masks)


def cohort_slices(
    spark: SparkSession, data_dir: str, source: str = "both", axis: int = 0, m: int = 95,
    d: int = 1, n: int = 0, ids: DataFrame | None = None, missing_out: str | None = None,
    kind: str = "masked", align: tuple | None = None,
) -> DataFrame:
    """Normalized neighbouring slices of cohort ids (all cohort ids unless ``ids`` is
    given), each source scaled by its own stack maximum.

    ``kind`` "segmented" cuts the tissue classes of the sessions instead. With ``align``, such as
    ``(ALIGN_FIRST, ALIGN_SECOND)``, brain masks are first turned and cropped to the sessions' frame.
    Requested ids that have no volume are reported as CSV to ``missing_out``
    (default: the output folder).
    """
    requested = ids if ids is not None else cohort_union(spark, data_dir).select("id", "dataset")
    volumes = _slice_source(spark, data_dir, kind, align)
    if source != "both":
        requested, volumes = (df.filter(F.col("dataset") == source) for df in (requested, volumes))
    volumes = volumes.join(requested.select("id", "dataset").distinct(), ["id", "dataset"], "left_semi")
    shift = F.when((F.col("dataset") == "ADNI") & F.lit(axis == 2), F.lit(ADNI_AXIS2_SHIFT)).otherwise(F.lit(0))
    out = I.normalize_by_scope(I.neighbor_slices(volumes, axis, m, d, n, shift=shift), ["dataset"])
    have = volumes.select("id", "dataset") if kind == "segmented" else _volumes(spark, data_dir).select("id", "dataset")
    write_csv(requested.join(have, ["id", "dataset"], "left_anti"), missing_out or output_path(spark, "cohort_slices_missing"))
    return out.select("id", "dataset", "axis", "order", "plane", "shape", "data")


def image_views(
    spark: SparkSession, data_dir: str, segmented: bool = False, seed: int = 42, planes: tuple = PLANES, channels: int = 3,
    n: int = 0, d: int = 1,
) -> DataFrame:
    """Labelled train and test tensors of three views per cohort id.

    The three slices of a volume are cut in one pass over the voxels and stored; labels,
    splits and maxima are attached to the slices, so no volume is moved for them. Slices are
    normalized per (source, split, axis) and become ``channels`` identical channels, or with
    ``segmented`` three tissue masks. Train ids also get ``n`` planes on either side, ``d`` apart;
    the result then tells planes apart by ``order``, 0 for the view's own.
    """
    keys = ["id", "dataset", "axis", "order"]
    slices = I.view_slices(_volumes(spark, data_dir), planes, n=n, d=d).drop("plane")
    slices = slices.join(_split_labels(spark, data_dir, seed), ["id", "dataset"])
    slices = cut_lineage(slices.filter((F.col("order") == 0) | (F.col("split") == "train")))
    slices = I.normalize_by_scope(slices, ["dataset", "split", "axis"])
    if segmented:
        slices = slices.drop("shape", "data").join(segment_slices(slices, keys), keys)
        shp, vals = TS.class_masks(F.col("shape"), F.col("labels"))
    else:
        shp, vals = TS.repeat_channels(F.col("shape"), F.col("data"), channels)
    order = ["order"] if n else []
    return slices.select("id", "dataset", "split", "axis", *order, "label", shp.alias("shape"), TS.as_double(vals).alias("data"))


def image_dataset(
    spark: SparkSession, data_dir: str, segmented: bool = False, out: str | None = None, seed: int = 42,
    planes: tuple = PLANES, n: int = 0, d: int = 1,
) -> DataFrame:
    """Labelled train and test tensors of three views per cohort id, written.

    Under ``out`` (default: the output folder): the tensors partitioned by split and
    axis, the test ids with their labels as headered CSV without an index column,
    and the cohort ids without a volume. Returns the tensors as stored. ``n`` and ``d``
    add neighbouring planes of train ids, as in ``image_views``.
    """
    out = out or output_path(spark, "image_dataset")
    ds = image_views(spark, data_dir, segmented, seed, planes, n=n, d=d)
    write_table(ds, f"{out}/tensors", partition_by=["split", "axis"])
    stored = spark.read.schema(ds.schema).parquet(f"{out}/tensors").select(
        "id", "dataset", "split", "axis", *(["order"] if n else []), "label", "shape", "data")
    write_csv(stored.filter(F.col("split") == "test").select("id", "dataset", "label").distinct(), f"{out}/test_ids")
    vols = _volumes(spark, data_dir).select("id", "dataset")
    write_csv(_split_labels(spark, data_dir, seed).join(vols, ["id", "dataset"], "left_anti"), f"{out}/missing")
    return stored


def ranked_images(
    spark: SparkSession, data_dir: str, model: str = "cnn_three_view", k: int = 5, plane: int = PLANES[0]
) -> DataFrame:
    """The k most and k least confident predictions of a model with their slice images."""
    from cohortlens.plans.evaluation import current_scores

    cur = current_scores(spark, data_dir).filter((F.col("model") == model) & F.col("prob").isNotNull())
    both = cur.select("id", "dataset", "prob", F.explode(F.array(F.lit("top"), F.lit("bottom"))).alias("end"))
    key = F.when(F.col("end") == "top", -F.col("prob")).otherwise(F.col("prob"))
    chosen = top_per_group(both.withColumn("_k", key), ["end"], [F.col("_k"), F.col("id")], k, name="rank")
    imgs = slice_volumes(spark, data_dir, 0, plane).select("id", "dataset", "shape", "data")
    return chosen.join(imgs, ["id", "dataset"]).select(
        "end", F.col("rank").cast("int"), "id", "prob", "shape", "data"
    )


# ---- DuckDB statements of the same results -------------------------------------------------


_SESSION_FILES = """
SELECT regexp_extract(path, '^oasis/([^/]+)/', 1) AS id, file_id, path FROM image_files WHERE starts_with(path, 'oasis/')
"""

FILE_CATALOG_SQL = f"""
WITH s AS ({SESSION_COHORT_SQL}), f AS ({_SESSION_FILES}),
k AS (SELECT id, file_id, path,
        CASE WHEN starts_with(path, 'oasis/' || id || '/PROCESSED/MPRAGE/T88_111/') AND ends_with(path, 'masked_gfc.img')
             THEN 'masked'
             WHEN starts_with(path, 'oasis/' || id || '/FSL_SEG/') AND ends_with(path, 'fseg.img') THEN 'segmented'
        END AS kind FROM f WHERE id <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY id, kind ORDER BY path DESC) AS rn FROM k
      WHERE kind IS NOT NULL AND id IN (SELECT id FROM s))
SELECT id, kind, file_id, path FROM r WHERE rn = 1
"""

_BRAINMASKS = """
SELECT regexp_extract(path, '^adni/([^/]+)/', 1) AS id, file_id, path,
  CASE regexp_extract(path, '^adni/[^/]+/([^/]+)/', 1)
    WHEN 'FreeSurfer_Cross-Sectional_Processing_brainmask' THEN 1
    WHEN 'FreeSurfer_Longitudinal_Processing_brainmask' THEN 2 END AS priority
FROM image_files WHERE starts_with(path, 'adni/') AND ends_with(path, 'brainmask.mgz')
"""

PREFERRED_FILE_SQL = f"""
WITH a AS ({SCAN_COHORT_SQL}), b AS (SELECT * FROM ({_BRAINMASKS}) WHERE priority IS NOT NULL AND id <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY priority, path) AS rn FROM b)
SELECT a.id, r.file_id, r.path, r.priority, r.file_id IS NOT NULL AS found
FROM a LEFT JOIN (SELECT * FROM r WHERE rn = 1) r ON a.id = r.id
"""

MISSING_ASSETS_SQL = f"""
WITH s AS ({SESSION_COHORT_SQL}), a AS ({SCAN_COHORT_SQL}),
k AS (SELECT id, CASE WHEN starts_with(path, 'oasis/' || id || '/PROCESSED/MPRAGE/T88_111/')
        AND ends_with(path, 'masked_gfc.img') THEN 'masked'
        WHEN starts_with(path, 'oasis/' || id || '/FSL_SEG/') AND ends_with(path, 'fseg.img') THEN 'segmented' END AS kind
      FROM ({_SESSION_FILES})),
b AS (SELECT id FROM ({_BRAINMASKS}) WHERE priority IS NOT NULL),
w AS (SELECT id, 'OASIS' AS dataset, kind FROM s, (VALUES ('masked'), ('segmented')) v(kind)
      UNION ALL SELECT id, 'ADNI', 'brainmask' FROM a)
SELECT * FROM w WHERE NOT EXISTS (
  SELECT 1 FROM k WHERE k.id = w.id AND k.kind = w.kind
  UNION ALL SELECT 1 FROM b WHERE w.kind = 'brainmask' AND b.id = w.id)
"""

PLANE_INGEST_SQL = """
WITH g AS (SELECT regexp_extract(path, '^oasis/([^/]+)/', 1) AS id, file_id, path,
  CASE WHEN ends_with(path, 'masked_gfc_tra_90.gif') THEN 'mask' WHEN ends_with(path, 't88_gfc_tra_90.gif') THEN 'tra'
       WHEN ends_with(path, 't88_gfc_sag_95.gif') THEN 'sag' WHEN ends_with(path, 't88_gfc_cor_110.gif') THEN 'cor' END AS plane
  FROM image_files WHERE starts_with(path, 'oasis/') AND ends_with(path, '.gif')),
r AS (SELECT g.*, row_number() OVER (PARTITION BY id, plane ORDER BY path DESC) AS rn FROM g
      WHERE plane IN ('tra', 'sag', 'cor') AND id <> '' AND file_id IN (SELECT file_id FROM image_arrays))
SELECT id, plane, r.file_id, shape, CAST(data AS INTEGER[]) AS data FROM r JOIN image_arrays USING (file_id) WHERE rn = 1
"""

LABELLED_FOLDER_INGEST_SQL = """
WITH f AS (SELECT file_id,
  regexp_extract(path, '^dementia_stages/(train|test)/(NonDemented|VeryMildDemented|MildDemented|ModerateDemented)/[^/]+$', 1) AS split,
  regexp_extract(path, '^dementia_stages/(train|test)/(NonDemented|VeryMildDemented|MildDemented|ModerateDemented)/[^/]+$', 2) AS stage_name
  FROM image_files WHERE regexp_matches(path,
    '^dementia_stages/(train|test)/(NonDemented|VeryMildDemented|MildDemented|ModerateDemented)/[^/]+$'))
SELECT file_id, split, stage_name,
  list_position(['NonDemented', 'VeryMildDemented', 'MildDemented', 'ModerateDemented'], stage_name) - 1 AS stage,
  CASE WHEN stage_name = 'NonDemented' THEN 0.0 ELSE 1.0 END AS label, shape,
  list_transform(data, lambda x: x / 255.0) AS pixels
FROM f JOIN image_arrays USING (file_id)
"""

IMAGE_STATS_SQL = """
SELECT file_id, list_min(data)::INTEGER AS min, list_max(data)::INTEGER AS max,
  round_even(list_avg(data), 1) AS mean, list_aggregate(data, 'median')::DOUBLE AS median,
  shape[1] AS height, shape[2] AS width, shape[3] AS depth, len(data) AS cells
FROM image_arrays
"""

VOLUME_INGEST_SQL = f"""
WITH c AS ({FILE_CATALOG_SQL}), p AS ({PREFERRED_FILE_SQL}),
ch AS (SELECT id, 'OASIS' AS dataset, file_id FROM c WHERE kind = 'masked'
       UNION ALL SELECT id, 'ADNI', file_id FROM p WHERE found),
j AS (SELECT ch.*, CASE WHEN len(shape) > 3 AND shape[-1] = 1 THEN shape[1:len(shape) - 1] ELSE shape END AS shape,
        CAST(data AS DOUBLE[]) AS data FROM ch JOIN image_arrays USING (file_id))
SELECT id, dataset, file_id, shape, data,
  list_transform(data, lambda x: CASE WHEN list_max(data) = 0 THEN NULL ELSE x / list_max(data) END) AS normalized FROM j
"""

TISSUE_VOLUMES_SQL = f"""
WITH s AS ({SESSION_COHORT_SQL}),
c AS (
  SELECT s.id, s.nwbv, f.file_id, row_number() OVER (PARTITION BY s.id ORDER BY f.path DESC) AS pick
  FROM s JOIN image_files f ON starts_with(f.path, 'oasis/' || s.id || '/FSL_SEG/') AND ends_with(f.path, 'fseg.img')
),
n AS (
  SELECT c.id, c.file_id, c.nwbv, len(list_filter(data, lambda x: x = 1)) AS csf, len(list_filter(data, lambda x: x = 2)) AS grey,
    len(list_filter(data, lambda x: x = 3)) AS white
  FROM c JOIN image_arrays a USING (file_id) WHERE pick = 1 AND data IS NOT NULL
)
SELECT id, file_id, csf, grey, white, (grey + white) / nullif(csf + grey + white, 0) AS brain_fraction, nwbv,
  (grey + white) / nullif(csf + grey + white, 0) - nwbv AS gap
FROM n
"""
