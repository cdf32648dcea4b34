"""Image store jobs: find each cohort id's files, load decoded arrays as tensor rows,
and summarize planes and stacks.

The file listing is filtered on path prefixes first (pushed to the Parquet scan)
and reduced to the chosen file per id before the large voxel table is joined,
so only the needed arrays are read and moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import tensors as TS

# Cross-sectional session layout: masked volume and tissue segmentation per session.
MASKED_DIR = "PROCESSED/MPRAGE/T88_111/"
MASKED_SUFFIX = "masked_gfc.img"
SEGMENTED_DIR = "FSL_SEG/"
SEGMENTED_SUFFIX = "fseg.img"
# Processed-scan layout: brain-mask volumes, cross-sectional processing preferred.
BRAINMASK_FOLDERS = [
    ("FreeSurfer_Cross-Sectional_Processing_brainmask", 1),
    ("FreeSurfer_Longitudinal_Processing_brainmask", 2),
]
BRAINMASK_SUFFIX = "brainmask.mgz"
# 2-D previews of a session by file suffix; the masked preview is checked first.
PLANE_SUFFIXES = [
    ("masked_gfc_tra_90.gif", "mask"),
    ("t88_gfc_tra_90.gif", "tra"),
    ("t88_gfc_sag_95.gif", "sag"),
    ("t88_gfc_cor_110.gif", "cor"),
]
# Stage-labelled image folders, in stage order 0 to 3.
STAGES = ["NonDemented", "VeryMildDemented", "MildDemented", "ModerateDemented"]
ORDINAL_STAGE_LABELS = [0.0, 0.25, 0.5, 1.0]


def _first_part(path: Column, root: str) -> Column:
    return F.regexp_extract(path, f"^{root}/([^/]+)/", 1)


def session_files(files: DataFrame) -> DataFrame:
    """Masked and segmented volume files of cross-sectional sessions: (id, kind, file_id, path)."""
    path = F.col("path")
    oasis = files.filter(path.startswith("oasis/")).withColumn("id", _first_part(path, "oasis"))
    prefix = F.concat(F.lit("oasis/"), F.col("id"), F.lit("/"))
    kind = (
        F.when(path.startswith(F.concat(prefix, F.lit(MASKED_DIR))) & path.endswith(MASKED_SUFFIX), F.lit("masked"))
        .when(path.startswith(F.concat(prefix, F.lit(SEGMENTED_DIR))) & path.endswith(SEGMENTED_SUFFIX), F.lit("segmented"))
    )
    return oasis.withColumn("kind", kind).filter(F.col("kind").isNotNull() & (F.col("id") != "")).select(
        "id", "kind", "file_id", "path"
    )


def file_catalog(cohort_ids: DataFrame, files: DataFrame) -> DataFrame:
    """Per cohort id and kind, the matching file with the greatest path."""
    cand = session_files(files).join(cohort_ids.select("id").distinct(), "id", "left_semi")
    best = cand.groupBy("id", "kind").agg(F.max(F.struct("path", "file_id")).alias("b"))
    return best.select("id", "kind", F.col("b.file_id").alias("file_id"), F.col("b.path").alias("path"))


def brainmask_files(files: DataFrame) -> DataFrame:
    """Brain-mask candidates of processed scans: (id, file_id, path, priority)."""
    path = F.col("path")
    adni = files.filter(path.startswith("adni/") & path.endswith(BRAINMASK_SUFFIX))
    adni = adni.withColumn("id", _first_part(path, "adni")).withColumn(
        "_folder", F.regexp_extract(path, "^adni/[^/]+/([^/]+)/", 1)
    )
    prio = None
    for folder, p in BRAINMASK_FOLDERS:
        cond = F.col("_folder") == folder
        prio = F.when(cond, F.lit(p)) if prio is None else prio.when(cond, F.lit(p))
    return adni.withColumn("priority", prio).filter(F.col("priority").isNotNull() & (F.col("id") != "")).select(
        "id", "file_id", "path", "priority"
    )


def preferred_file(cohort_ids: DataFrame, files: DataFrame) -> DataFrame:
    """One row per cohort id: its brain-mask file of smallest priority, then path;
    ids without a candidate have null file fields and ``found`` false."""
    ids = cohort_ids.select("id").distinct()
    cand = brainmask_files(files).join(ids, "id", "left_semi")
    best = cand.groupBy("id").agg(F.min(F.struct("priority", "path", "file_id")).alias("b"))
    out = ids.join(best, "id", "left")
    return out.select(
        "id", F.col("b.file_id").alias("file_id"), F.col("b.path").alias("path"),
        F.col("b.priority").alias("priority"), F.col("b").isNotNull().alias("found"),
    )


def missing_assets(session_ids: DataFrame, scan_ids: DataFrame, files: DataFrame) -> DataFrame:
    """(id, dataset, kind) wanted by a cohort with no matching file in the store."""
    wanted_s = session_ids.select("id").distinct().select(
        "id", F.lit("OASIS").alias("dataset"), F.explode(F.array(F.lit("masked"), F.lit("segmented"))).alias("kind")
    )
    wanted_a = scan_ids.select("id").distinct().select("id", F.lit("ADNI").alias("dataset"), F.lit("brainmask").alias("kind"))
    have_s = session_files(files).select("id", "kind").distinct()
    have_a = brainmask_files(files).select("id").distinct().withColumn("kind", F.lit("brainmask"))
    return wanted_s.join(have_s, ["id", "kind"], "left_anti").unionByName(
        wanted_a.join(have_a, ["id", "kind"], "left_anti")
    ).select("id", "dataset", "kind")


def chosen_volume_files(session_ids: DataFrame, scan_ids: DataFrame, files: DataFrame) -> DataFrame:
    """The volume file chosen for each cohort id: masked files of sessions and
    preferred brain masks of scans, as (id, dataset, file_id)."""
    masked = file_catalog(session_ids, files).filter(F.col("kind") == "masked").select(
        "id", F.lit("OASIS").alias("dataset"), "file_id"
    )
    brain = preferred_file(scan_ids, files).filter("found").select("id", F.lit("ADNI").alias("dataset"), "file_id")
    return masked.unionByName(brain)


def volume_rows(chosen: DataFrame, arrays: DataFrame) -> DataFrame:
    """Tensor rows of the chosen files: shape without a trailing unit axis, cells as
    doubles, and cells divided by the volume maximum (null cells if it is 0)."""
    j = chosen.join(arrays, "file_id")
    data = TS.as_double("data")
    return j.select(
        "id", "dataset", "file_id",
        TS.drop_unit_tail("shape").alias("shape"),
        data.alias("data"),
    ).withColumn("normalized", TS.scale_by_max("data"))


def tissue_volumes(sessions: DataFrame, files: DataFrame, arrays: DataFrame) -> DataFrame:
    """Cells of fluid, grey and white matter (1, 2, 3) in each session's segmented volume, and the
    brain's share of them against the recorded one."""
    chosen = file_catalog(sessions, files).filter("kind = 'segmented'").select("id", "file_id")

    def cells(tissue: int) -> Column:
        return F.size(F.filter("data", lambda v: v == tissue)).cast("long")

    counts = chosen.join(arrays.filter(F.col("data").isNotNull()), "file_id").select(
        "id", "file_id", cells(1).alias("csf"), cells(2).alias("grey"), cells(3).alias("white"))
    brain = F.col("grey") + F.col("white")
    share = brain / F.nullif(F.col("csf") + brain, F.lit(0))
    return counts.join(sessions.select("id", "nwbv"), "id").withColumn("brain_fraction", share).select(
        "id", "file_id", "csf", "grey", "white", "brain_fraction", "nwbv", (F.col("brain_fraction") - F.col("nwbv")).alias("gap"))


def files_without_data(chosen: DataFrame, arrays: DataFrame) -> DataFrame:
    """Chosen files that have no decoded array."""
    return chosen.join(arrays.select("file_id"), "file_id", "left_anti")


def named_tensor(df: DataFrame, shape: Column, data: Column, *columns) -> DataFrame:
    """``columns`` of ``df`` with a new tensor as ``shape`` and ``data``.

    The names are given in a second step: in one, the cells' expression would read the new
    shape where it means the old one.
    """
    out = df.select(*columns, shape.alias("new_shape"), data.alias("new_data"))
    return out.withColumnsRenamed({"new_shape": "shape", "new_data": "data"})


def slice_volumes(volumes: DataFrame, axis: int, plane: int, keys=("id", "dataset"), data_col: str = "data") -> DataFrame:
    """Plane ``plane`` of every volume along ``axis``; volumes too small for it give no row."""
    v = volumes.withColumn("plane", F.lit(plane)).filter(
        (F.size("shape") == 3) & (F.col("plane") >= 0) & (F.col("plane") < F.get(F.col("shape"), axis))
    )
    shp, vals = TS.slice_plane(F.col("shape"), F.col(data_col), axis, F.col("plane"))
    return named_tensor(v, shp, vals, *keys, F.lit(axis).alias("axis"), "plane")


def cut_planes(volumes: DataFrame, keys: list[str], wanted: list[tuple[int, int, Column]], data_col: str = "data") -> DataFrame:
    """Several planes of every volume, cut in a single pass over it.

    ``wanted`` has (axis, order, plane) of each; planes outside a volume give no row.
    """
    shape, views = F.col("shape"), []
    for axis, order, plane in wanted:
        shp, vals = TS.slice_plane(shape, F.col(data_col), axis, plane)
        view = F.struct(F.lit(axis).alias("axis"), F.lit(order).alias("order"), plane.alias("plane"), shp.alias("shape"), vals.alias("data"))
        views.append(F.when((plane >= 0) & (plane < F.get(shape, axis)), view))
    cut = volumes.filter(F.size("shape") == 3).select(*keys, F.explode(F.array(*views)).alias("view"))
    return cut.filter(F.col("view").isNotNull()).select(*keys, "view.*")


def view_slices(
    volumes: DataFrame, planes: tuple[int, int, int], keys=("id", "dataset"), n: int = 0, d: int = 1
) -> DataFrame:
    """One plane along each of the three axes, and ``n`` more on either side of it, ``d`` apart.

    ``order`` is 0 for the plane itself. Planes that a volume is too small for give no row.
    """
    return cut_planes(volumes, list(keys), [
        (axis, order, F.lit(plane + off)) for axis, plane in enumerate(planes) for order, off in enumerate(neighbour_offsets(n, d))])


def neighbour_offsets(n: int, d: int) -> list[int]:
    """Offsets m, m+d, m-d, ..., m+Nd, m-Nd as a list of signed steps."""
    out = [0]
    for i in range(1, n + 1):
        out += [i * d, -i * d]
    return out


def neighbor_slices(
    volumes: DataFrame, axis: int, m: int, d: int = 1, n: int = 0, data_col: str = "data", shift: Column | None = None,
) -> DataFrame:
    """Planes around centre ``m`` in the order m, m+d, m-d, ...;
    ``order`` is the position in that list; planes outside the volume are skipped.
    ``shift`` adds a per-row plane offset."""
    centre = F.lit(m) if shift is None else F.lit(m) + shift
    rest = [c for c in volumes.columns if c not in ("shape", data_col, "normalized", "data")]
    return cut_planes(volumes, rest, [(axis, order, centre + off) for order, off in enumerate(neighbour_offsets(n, d))], data_col)


def normalize_by_scope(images: DataFrame, scope_cols: list[str], constant: float | None = None) -> DataFrame:
    """Divide every cell by the largest cell over all images of the same scope (or by
    ``constant``); a scope maximum of 0 gives null cells.

    Scopes are combinations of a few fixed names (source, split, axis, kind of file), so
    their maxima are broadcast and the images stay where they are."""
    if constant is not None:
        return images.withColumn("data", TS.scale_cells("data", F.lit(float(constant))))
    maxima = images.groupBy(*scope_cols).agg(F.max(F.array_max("data")).alias("_max"))
    return images.join(F.broadcast(maxima), scope_cols).withColumn("data", TS.scale_cells("data", F.col("_max"))).drop("_max")


def mean_images(slices: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per-cell mean image of each group (shape is part of the group), with the
    image count. Cell sums are combined map-side as vectors, so a large group
    never gathers its images in one place."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    vec = slices.withColumn("_v", array_to_vector(TS.as_double("data")))
    agg = vec.groupBy(*group_cols, "shape").agg(
        F.count(F.lit(1)).alias("n"), Summarizer.mean(F.col("_v")).alias("_m")
    )
    return agg.select(*group_cols, "shape", "n", vector_to_array("_m").alias("data"))


def compare_means(means: DataFrame, keys: list[str], label: str = "label") -> DataFrame:
    """Healthy (label 0) and impaired (label 1) mean images side by side, their
    per-cell difference and its largest absolute value."""
    h = means.filter(F.col(label) == 0).select(*keys, F.col("data").alias("healthy"))
    i = means.filter(F.col(label) == 1).select(*keys, F.col("data").alias("impaired"))
    j = h.join(i, keys)
    diff = F.zip_with("impaired", "healthy", lambda a, b: a - b)
    return j.withColumn("diff", diff).withColumn("max_abs_diff", F.array_max(F.transform("diff", F.abs)))


def image_stats(arrays: DataFrame) -> DataFrame:
    """Per image: integer min and max, mean to one decimal (half to even), median,
    height, width, depth (null for planes) and cell count."""
    s = F.col("shape")
    return arrays.select(
        "file_id",
        F.array_min("data").cast("int").alias("min"),
        F.array_max("data").cast("int").alias("max"),
        F.bround(TS.mean("data"), 1).alias("mean"),
        TS.median("data").alias("median"),
        F.get(s, 0).alias("height"),
        F.get(s, 1).alias("width"),
        F.get(s, 2).alias("depth"),
        F.size("data").cast("bigint").alias("cells"),
    )


def plane_previews(files: DataFrame, arrays: DataFrame, plane: str = "all") -> DataFrame:
    """Session preview images routed to a plane by suffix: one row per (id, plane), the
    greatest path when several match; ``all`` gives tra, sag and cor but not mask."""
    path = F.col("path")
    gifs = files.filter(path.startswith("oasis/") & path.endswith(".gif")).withColumn("id", _first_part(path, "oasis"))
    route = None
    for suffix, name in PLANE_SUFFIXES:
        cond = path.endswith(suffix)
        route = F.when(cond, F.lit(name)) if route is None else route.when(cond, F.lit(name))
    gifs = gifs.withColumn("plane", route).filter(F.col("plane").isNotNull() & (F.col("id") != ""))
    wanted = ["tra", "sag", "cor"] if plane == "all" else [plane]
    gifs = gifs.filter(F.col("plane").isin(wanted)).join(arrays.select("file_id"), "file_id", "left_semi")
    best = gifs.groupBy("id", "plane").agg(F.max(F.struct("path", "file_id")).alias("b")).select(
        "id", "plane", F.col("b.file_id").alias("file_id")
    )
    return best.join(arrays, "file_id").select("id", "plane", "file_id", "shape", F.col("data").cast("array<int>").alias("data"))


def stage_images(files: DataFrame, arrays: DataFrame, encoding: str = "binary") -> DataFrame:
    """Stage-labelled images from <split>/<class>/ folders, scaled to 0-1 and labelled by folder.

    ``encoding`` is "binary" (any dementia), "ordinal" (0 to 1), "one_hot" (an array with a 1 for the stage) or "stage" (its number).
    """
    path = F.col("path")
    pattern = "^dementia_stages/(train|test)/(" + "|".join(STAGES) + ")/[^/]+$"
    imgs = files.filter(path.startswith("dementia_stages/") & path.rlike(pattern)).select(
        "file_id",
        F.regexp_extract(path, pattern, 1).alias("split"),
        F.regexp_extract(path, pattern, 2).alias("stage_name"),
    )
    stage = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage_name")).cast("int") - 1
    imgs = imgs.withColumn("stage", stage)
    if encoding == "binary":
        label = (F.col("stage") > 0).cast("double")
    elif encoding == "ordinal":
        label = F.get(F.array(*[F.lit(x) for x in ORDINAL_STAGE_LABELS]), F.col("stage"))
    elif encoding == "one_hot":
        label = F.array(*[(F.col("stage") == i).cast("double") for i in range(len(STAGES))])
    else:
        label = F.col("stage").cast("double")
    j = imgs.join(arrays, "file_id")
    return j.select(
        "file_id", "split", "stage_name", "stage", label.alias("label"), "shape",
        TS.scale_cells("data", F.lit(255.0)).alias("pixels"),
    )


def file_kind(path: Column) -> Column:
    """Kind of an image-store file from its path."""
    return (
        F.when(path.endswith(".hdr"), F.lit("header"))
        .when(path.startswith("oasis/") & path.endswith(SEGMENTED_SUFFIX), F.lit("segmented"))
        .when(path.startswith("oasis/") & path.endswith(".img"), F.lit("masked"))
        .when(path.startswith("adni/") & path.endswith(BRAINMASK_SUFFIX), F.lit("brainmask"))
        .when(path.startswith("oasis/") & path.endswith(".gif"), F.lit("preview"))
        .when(path.startswith("dementia_stages/") & path.rlike("[.](jpg|jpeg|png)$"), F.lit("stage"))
        .otherwise(F.lit("other"))
    )
