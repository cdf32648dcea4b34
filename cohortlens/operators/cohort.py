"""Cohort building: clean, deduplicate, filter and label the three clinical tables.

Every "latest" or "first" row per key is taken with a single ``min``/``max`` over a
struct whose leading fields are the ordering keys. That is an ordinary aggregate,
so Spark combines it map-side before the shuffle: a subject that holds a large
share of all rows is reduced inside each input task instead of being gathered
into one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.scalars import (
    CENSOR_TOKENS,
    cdr_group,
    censored_to_null,
    in_set_label,
    indicator,
    normalize_sex,
)

# Session ids of the cross-sectional study: OAS1_<4-digit subject>_MR<session number>.
SESSION_ID_PATTERN = r"^OAS1_[0-9]{4}_MR[0-9]+$"

# Segmentation outputs of the scan catalog; only brain-mask scans are kept.
SEGMENTATION_DESCRIPTIONS = [
    "FreeSurfer Cross-Sectional Processing aparc+aseg",
    "FreeSurfer Longitudinal Processing aparc+aseg",
]

SESSION_COLUMNS = [
    "id", "sex", "age", "educ", "ses", "mmse", "cdr", "etiv", "nwbv", "asf",
    "label", "grp", "cn", "mci", "ad", "dataset",
]

SCAN_COLUMNS = ["id", "image_data_id", "grp", "sex", "age", "description", "acq_date", "label", "dataset"]

BASELINE_COLUMNS = [
    "id", "age", "ptgender", "pteducat", "apoe4", "abeta", "tau", "ptau", "adas11", "adas13",
    "mmse", "ravlt_immediate", "ventricles", "hippocampus", "wholebrain", "entorhinal", "label",
]

SNAPSHOT_COLUMNS = [
    "rid", "viscode", "ptid", "month", "examdate", "dx", "mmse", "hippocampus", "entorhinal",
    "ventricles", "update_stamp", "versions",
]


def pick_first(df: DataFrame, keys: list[str], order: list[Column], payload: list[str], name: str = "_pick") -> DataFrame:
    """One row per ``keys``: the row smallest in ``order`` (a list of sort expressions,
    each ascending), with ``payload`` columns taken from that row.

    Implemented as ``min(struct(order..., payload...))``, which aggregates partially
    before the shuffle, so hot keys do not concentrate raw rows in one task.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in payload]
    agg = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias(name))
    return agg.select(*keys, *[F.col(f"{name}.{c}").alias(c) for c in payload])


def valid_session_ids(sessions: DataFrame) -> DataFrame:
    """Rows whose session id is present and well formed."""
    return sessions.filter(F.col("id").isNotNull() & F.col("id").rlike(SESSION_ID_PATTERN))


def clean_sessions(
    sessions: DataFrame,
    min_age: int = 33,
    drop_contradictions: bool = True,
) -> DataFrame:
    """The labelled session cohort.

    A null CDR means healthy (0). Sessions younger than ``min_age`` go, and with
    ``drop_contradictions`` only ratings consistent with the MMSE stay:
    CDR 1 with MMSE < 29, CDR 0.5 with MMSE < 30, CDR 0 with MMSE > 26 (a null
    MMSE fails, every CDR 2 row goes). Rows equal in id are copies, so one row per
    id remains.
    """
    cdr = F.coalesce(F.col("cdr"), F.lit(0.0))
    df = valid_session_ids(sessions).withColumn("cdr", cdr).filter(F.col("age") >= min_age)
    if drop_contradictions:
        mmse = F.col("mmse")
        df = df.filter(
            ((F.col("cdr") == 1.0) & (mmse < 29))
            | ((F.col("cdr") == 0.5) & (mmse < 30))
            | ((F.col("cdr") == 0.0) & (mmse > 26))
        )
    df = df.dropDuplicates(["id"])
    grp = cdr_group(F.col("cdr"))
    return df.select(
        "id",
        normalize_sex("mf").alias("sex"),
        "age", "educ", "ses", "mmse", "cdr", "etiv", "nwbv", "asf",
        (F.col("cdr") > 0).cast("int").alias("label"),
        grp.alias("grp"),
        indicator(grp, "CN").alias("cn"),
        indicator(grp, "MCI").alias("mci"),
        indicator(grp, "AD").alias("ad"),
        F.lit("OASIS").alias("dataset"),
    )


def clean_scans(scans: DataFrame, keep_groups: list[str] | None = ("AD", "CN")) -> DataFrame:
    """One labelled brain-mask scan per subject.

    Segmentation rows go (a null description stays). Per subject the scan with
    the smallest description (binary order, nulls last), then smallest scan id,
    is chosen; only afterwards are groups outside ``keep_groups`` removed.
    Label is 1 for AD.
    """
    desc = F.col("description")
    df = scans.filter(desc.isNull() | ~desc.isin(SEGMENTATION_DESCRIPTIONS))
    first = pick_first(
        df,
        ["subject"],
        [desc.isNull(), desc, F.col("image_data_id")],
        ["image_data_id", "group", "sex", "age", "description", "acq_date"],
    )
    if keep_groups is not None:
        first = first.filter(F.col("group").isin(list(keep_groups)))
    return first.select(
        F.col("subject").alias("id"),
        "image_data_id",
        F.col("group").alias("grp"),
        "sex", "age", "description", "acq_date",
        indicator("group", "AD").alias("label"),
        F.lit("ADNI").alias("dataset"),
    )


def baseline_visits(
    visits: DataFrame, positive: list[str] = ("AD", "MCI"), protocol: str = "ADNI1", groups: list[str] | None = None,
) -> DataFrame:
    """Labelled baseline (month 0) visits of subjects enrolled in ``protocol``.

    Per subject the latest export wins; among rows sharing the latest stamp the smallest
    exam date (nulls last), then the greatest row. Label is 1 only for the exact baseline
    diagnoses in ``positive``. ``groups`` keeps subjects of these baseline diagnoses only,
    for instance AD and CN without MCI.
    """
    base = visits.filter((F.col("month") == 0) & (F.col("colprot") == protocol)).withColumn(
        "label", in_set_label("dx_bl", list(positive)))
    payload = [c for c in BASELINE_COLUMNS if c != "id"]
    # The greatest row is taken, so the digits of the date are turned round.
    early = F.translate("examdate", "0123456789", "9876543210").alias("_early")
    chosen = base.groupBy(F.col("ptid").alias("id")).agg(F.max(F.struct("update_stamp", early, *payload, "dx_bl")).alias("_pick"))
    if groups is not None:
        chosen = chosen.filter(F.col("_pick.dx_bl").isin(list(groups)))
    return chosen.select("id", *[F.col(f"_pick.{c}").alias(c) for c in payload])


def latest_visits(rows: DataFrame, *more: Column) -> DataFrame:
    """The latest row of every (rid, viscode), of equal stamps the greatest, with aggregates of all its rows."""
    payload = [c for c in SNAPSHOT_COLUMNS if c not in ("rid", "viscode", "versions")]
    snap = rows.groupBy("rid", "viscode").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct(F.col("update_stamp").alias("_o"), *[F.col(c) for c in payload])).alias("_pick"),
        *more,
    )
    return snap.select("*", *[F.col(f"_pick.{c}").alias(c) for c in payload])


def visit_snapshot(visits: DataFrame) -> DataFrame:
    """Current version of every (rid, viscode) visit.

    Exact repeats collapse first; ``versions`` counts the distinct rows of the
    visit and the row with the latest update stamp is kept.
    """
    return latest_visits(visits.dropDuplicates()).select(SNAPSHOT_COLUMNS)


def visit_changes(known: DataFrame, fresh: DataFrame) -> DataFrame:
    """The visit snapshot of both tables, and what ``fresh`` did to each visit of ``known``.

    ``action`` is inserted for a visit that ``known`` lacked, updated where its latest stamp
    became newer, and unchanged otherwise. No row is in both tables.
    """
    rows = known.dropDuplicates().withColumn("_known", F.lit(True)).unionByName(
        fresh.dropDuplicates().withColumn("_known", F.lit(False)))
    merged = latest_visits(rows, F.max("_known").alias("_had"), F.max(F.when(F.col("_known"), F.col("update_stamp"))).alias("_stamp"))
    action = F.when(~F.col("_had"), "inserted").when(F.col("update_stamp") > F.col("_stamp"), "updated").otherwise("unchanged")
    return merged.select(*SNAPSHOT_COLUMNS, action.alias("action"))


def biomarker_values(visits: DataFrame) -> DataFrame:
    """Numeric abeta, tau and ptau values; censor tokens and unparseable text are null."""
    return visits.select(
        "rid", "viscode", "update_stamp",
        *[
            censored_to_null(name, tokens).alias(f"{name}_value")
            for name, tokens in CENSOR_TOKENS.items()
        ],
    )


UNION_COLUMNS = ["id", "dataset", "sex", "age", "label", "grp", "mmse", "cdr", "image_data_id", "description"]


def union_cohorts(sessions_cohort: DataFrame, scans_cohort: DataFrame) -> DataFrame:
    """Stack session and scan cohorts, padding each side's missing columns with nulls."""
    keep = set(UNION_COLUMNS)
    a = sessions_cohort.select(*[c for c in sessions_cohort.columns if c in keep])
    b = scans_cohort.select(*[c for c in scans_cohort.columns if c in keep])
    return a.unionByName(b, allowMissingColumns=True).select(*UNION_COLUMNS)


# Contiguous age bands: young up to 33, middle up to 70, old above.
AGE_BANDS = [("young", None, 33), ("middle", 33, 70), ("old", 70, None)]


def age_band(age, bands=AGE_BANDS) -> Column:
    """Band name for ``age``: each band is (lower, upper], open at the ends."""
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for name, lo, hi in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age > lo)
        if hi is not None:
            cond = cond & (age <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def overlap_counts(left: DataFrame, right: DataFrame, key: str = "id", group: str = "grp") -> DataFrame:
    """Keys found on both sides, only on the left or only on the right, counted per
    the left side's ``group``. Each side has one row per key; nulls never match."""
    lk = left.select(F.col(key).alias("_lk"), F.col(group).alias(group)).filter(F.col("_lk").isNotNull())
    rk = right.select(F.col(key).alias("_rk")).filter(F.col("_rk").isNotNull())
    j = lk.join(rk, F.col("_lk") == F.col("_rk"), "full_outer")
    side = (
        F.when(F.col("_lk").isNotNull() & F.col("_rk").isNotNull(), F.lit("both"))
        .when(F.col("_lk").isNotNull(), F.lit("scans only"))
        .otherwise(F.lit("visits only"))
    )
    return j.groupBy(side.alias("side"), F.col(group)).agg(F.count(F.lit(1)).alias("subjects"))
