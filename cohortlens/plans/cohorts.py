"""Cohort jobs: session, scan and baseline-visit cohorts and their combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cohort as C
from cohortlens.operators.tables import add_version, table_rows
from cohortlens.sources.sinks import write_csv, write_table
from cohortlens.session import output_path, stored_table
from cohortlens.sources.tables import read_table


def session_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled session cohort as a plan (nothing written)."""
    return C.clean_sessions(read_table(spark, data_dir, "mri_sessions"))


def scan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled scan cohort as a plan (nothing written)."""
    return C.clean_scans(read_table(spark, data_dir, "scan_catalog"))


def baseline_rows(spark: SparkSession, data_dir: str, groups: list[str] | None = None) -> DataFrame:
    """The labelled baseline-visit cohort as a plan (nothing written)."""
    return C.baseline_visits(read_table(spark, data_dir, "clinical_visits"), groups=groups)


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path)


def session_cohort(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean, filter and label the cross-sectional MRI sessions into the modelling cohort.

    Sessions are read with a declared schema; rows with a null or malformed id are
    rejected. The cohort is written as a Parquet table to ``out`` (default: the
    output folder) and returned as stored.
    """
    return _stored(spark, session_rows(spark, data_dir), out or output_path(spark, "session_cohort"))


def scan_cohort(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One labelled brain-mask scan per subject of the scan catalog, AD and CN only,
    written as a table to ``out`` (default: the output folder) and returned as stored."""
    return _stored(spark, scan_rows(spark, data_dir), out or output_path(spark, "scan_cohort"))


def baseline_cohort(
    spark: SparkSession, data_dir: str, out: str | None = None, groups: list[str] | None = None,
) -> DataFrame:
    """Labelled baseline visits of first-phase subjects, unused columns dropped,
    written as a table to ``out`` (default: the output folder) and returned as stored.
    ``groups`` keeps some baseline diagnoses only."""
    return _stored(spark, baseline_rows(spark, data_dir, groups), out or output_path(spark, "baseline_cohort"))


def merge_export(export: DataFrame, table: str) -> int:
    """Add the rows of a visit export that the visit table at ``table`` lacks, as its next version.

    The table keeps every distinct row seen, so exports may come in any order and spread,
    and merging one again adds nothing. Returns the version's number.
    """
    known = table_rows(export.sparkSession, table, export.schema)
    rows = export.withColumn("_new", F.lit(True)).unionByName(known.withColumn("_new", F.lit(False)))
    # One aggregate finds distinct rows that the table lacks; a join would sort both sides by every column.
    return add_version(rows.groupBy(*export.columns).agg(F.min("_new").alias("_new")).filter("_new").drop("_new"), table)


def visit_snapshot(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Current version of every subject visit, with the number of its distinct rows.

    The export is merged into the versioned visit table ``table`` (default: the output
    folder), and the result covers all that was ever merged there.
    """
    visits = read_table(spark, data_dir, "clinical_visits")
    table = table or output_path(spark, "visit_table")
    merge_export(visits, table)
    return C.visit_snapshot(table_rows(spark, table, visits.schema))


def visit_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = "2015-01-01 00:00:00+00:00", table: str | None = None,
    report_out: str | None = None,
) -> DataFrame:
    """Merge the new visit export into a table of the visits known at ``cutoff``, and tell what changed.

    Returns every visit's latest row, its number of distinct rows and whether the export
    inserted it, updated it or left it unchanged. The numbers of inserted and updated visits
    are written as CSV to ``report_out``; earlier versions of ``table`` stay readable (both
    default to the output folder).
    """
    visits = read_table(spark, data_dir, "clinical_visits")
    table = table or output_path(spark, "visit_upsert")
    before = merge_export(visits.filter(F.col("update_stamp") <= F.lit(cutoff).cast("timestamp")), table)
    after = merge_export(visits, table)
    out = stored_table(C.visit_changes(table_rows(spark, table, visits.schema, upto=before),
                                       table_rows(spark, table, visits.schema, after=before, upto=after)), "visit-changes")
    write_csv(out.agg(*[F.count_if(F.col("action") == a).alias(a) for a in ("inserted", "updated")]),
              report_out or output_path(spark, "visit_upsert_report"))
    return out


def biomarker_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Censored fluid biomarker strings as numbers; censored values are null."""
    return C.biomarker_values(read_table(spark, data_dir, "clinical_visits"))


def cohort_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session and scan cohorts stacked into one table of ids, labels and source."""
    return C.union_cohorts(session_rows(spark, data_dir), scan_rows(spark, data_dir))


def cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan-cohort subjects and visit-export subjects matched by id: how many are in
    both, only in the scan cohort or only in the visit export, per scan diagnosis group
    (null for subjects only in the visits)."""
    scans = scan_rows(spark, data_dir).select("id", "grp")
    visits = read_table(spark, data_dir, "clinical_visits").groupBy(F.col("ptid").alias("id")).agg(
        F.count(F.lit(1)).alias("visit_rows")
    )
    return C.overlap_counts(scans, visits)


def age_subcohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and impaired sessions per contiguous age band of the session cohort."""
    df = session_rows(spark, data_dir).withColumn("band", C.age_band("age"))
    return df.groupBy("band").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("label").cast("long").alias("impaired"),
    ).withColumn("share", F.col("impaired") / F.col("sessions"))


def prevalence_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of impaired subjects per ten-year age group and source."""
    df = cohort_union(spark, data_dir).withColumn(
        "decade", (F.floor(F.col("age") / 10) * 10).cast("int")
    )
    return df.groupBy("dataset", "decade").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 1).alias("positives"),
    ).withColumn("share", F.col("positives") / F.col("n"))


SESSION_ID_CHECK = "regexp_matches(id, '^OAS1_[0-9]{4}_MR[0-9]+$')"

SESSION_COHORT_SQL = f"""
WITH s AS (
  SELECT DISTINCT id, mf, age, educ, ses, mmse, coalesce(cdr, 0) AS cdr, etiv, nwbv, asf
  FROM mri_sessions WHERE id IS NOT NULL AND {SESSION_ID_CHECK}
), f AS (
  SELECT * FROM s WHERE age >= 33
    AND ((cdr = 1 AND mmse < 29) OR (cdr = 0.5 AND mmse < 30) OR (cdr = 0 AND mmse > 26))
), g AS (
  SELECT *, CASE cdr WHEN 0 THEN 'CN' WHEN 0.5 THEN 'MCI' WHEN 1 THEN 'AD' WHEN 2 THEN 'AD' END AS grp FROM f
)
SELECT id,
  CASE WHEN lower(trim(mf)) IN ('m', 'male') THEN 'M' WHEN lower(trim(mf)) IN ('f', 'female') THEN 'F' END AS sex,
  age, educ, ses, mmse, cdr, etiv, nwbv, asf,
  CAST(cdr > 0 AS INTEGER) AS label, grp,
  CAST(coalesce(grp = 'CN', false) AS INTEGER) AS cn,
  CAST(coalesce(grp = 'MCI', false) AS INTEGER) AS mci,
  CAST(coalesce(grp = 'AD', false) AS INTEGER) AS ad,
  'OASIS' AS dataset
FROM g
"""

SCAN_COHORT_SQL = """
WITH f AS (
  SELECT * FROM scan_catalog
  WHERE description IS NULL OR description NOT IN (
    'FreeSurfer Cross-Sectional Processing aparc+aseg', 'FreeSurfer Longitudinal Processing aparc+aseg')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY description ASC NULLS LAST, image_data_id) AS rn FROM f
)
SELECT subject AS id, image_data_id, "group" AS grp, sex, age, description, acq_date,
  CAST("group" = 'AD' AS INTEGER) AS label, 'ADNI' AS dataset
FROM r WHERE rn = 1 AND "group" IN ('AD', 'CN')
"""

BASELINE_COHORT_SQL = """
WITH b AS (SELECT * FROM clinical_visits WHERE month = 0 AND colprot = 'ADNI1'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ptid ORDER BY update_stamp DESC, examdate ASC NULLS LAST,
    age DESC NULLS LAST, ptgender DESC NULLS LAST, pteducat DESC NULLS LAST, apoe4 DESC NULLS LAST, abeta DESC NULLS LAST,
    tau DESC NULLS LAST, ptau DESC NULLS LAST, adas11 DESC NULLS LAST, adas13 DESC NULLS LAST, mmse DESC NULLS LAST,
    ravlt_immediate DESC NULLS LAST, ventricles DESC NULLS LAST, hippocampus DESC NULLS LAST, wholebrain DESC NULLS LAST,
    entorhinal DESC NULLS LAST, coalesce(dx_bl IN ('AD', 'MCI'), false) DESC) AS rn FROM b
)
SELECT ptid AS id, age, ptgender, pteducat, apoe4, abeta, tau, ptau, adas11, adas13, mmse,
  ravlt_immediate, ventricles, hippocampus, wholebrain, entorhinal,
  CAST(coalesce(dx_bl IN ('AD', 'MCI'), false) AS INTEGER) AS label
FROM r WHERE rn = 1
"""

#: The visits after a merge, with the inserted and updated ones told from those known before 2015.
VISIT_UPSERT_SQL = """
WITH r AS (SELECT DISTINCT * FROM clinical_visits),
g AS (
  SELECT *, count(*) OVER v AS versions,
    max(update_stamp) FILTER (update_stamp <= TIMESTAMP '2015-01-01') OVER v AS known,
    row_number() OVER (PARTITION BY rid, viscode ORDER BY update_stamp DESC, ptid DESC NULLS LAST, month DESC NULLS LAST,
      examdate DESC NULLS LAST, dx DESC NULLS LAST, mmse DESC NULLS LAST, hippocampus DESC NULLS LAST,
      entorhinal DESC NULLS LAST, ventricles DESC NULLS LAST) AS pick
  FROM r WINDOW v AS (PARTITION BY rid, viscode)
)
SELECT rid, viscode, ptid, month, examdate, dx, mmse, hippocampus, entorhinal, ventricles, update_stamp, versions,
  CASE WHEN known IS NULL THEN 'inserted' WHEN update_stamp > known THEN 'updated' ELSE 'unchanged' END AS action
FROM g WHERE pick = 1
"""

VISIT_SNAPSHOT_SQL = """
WITH d AS (SELECT DISTINCT * FROM clinical_visits),
r AS (
  SELECT *, row_number() OVER (PARTITION BY rid, viscode ORDER BY update_stamp DESC) AS rn,
    count(*) OVER (PARTITION BY rid, viscode) AS versions
  FROM d
)
SELECT rid, viscode, ptid, month, examdate, dx, mmse, hippocampus, entorhinal, ventricles,
  update_stamp, versions
FROM r WHERE rn = 1
"""

_NUM = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _censored_sql(col: str, tokens: tuple[str, str]) -> str:
    t = f"trim({col})"
    return (
        f"CASE WHEN {t} IN ('{tokens[0]}', '{tokens[1]}') THEN NULL "
        f"WHEN regexp_matches({t}, {_NUM}) THEN CAST({t} AS DOUBLE) END AS {col}_value"
    )


BIOMARKER_VALUES_SQL = f"""
SELECT rid, viscode, update_stamp,
  {_censored_sql('abeta', ('<200', '>1700'))},
  {_censored_sql('tau', ('<80', '>1300'))},
  {_censored_sql('ptau', ('<8', '>120'))}
FROM clinical_visits
"""

COHORT_UNION_SQL = f"""
WITH s AS ({SESSION_COHORT_SQL}), a AS ({SCAN_COHORT_SQL})
SELECT id, dataset, sex, age, label, grp, mmse, cdr, NULL::VARCHAR AS image_data_id, NULL::VARCHAR AS description FROM s
UNION ALL
SELECT id, dataset, sex, age, label, grp, NULL::DOUBLE, NULL::DOUBLE, image_data_id, description FROM a
"""

AGE_SUBCOHORTS_SQL = f"""
WITH s AS ({SESSION_COHORT_SQL})
SELECT CASE WHEN age <= 33 THEN 'young' WHEN age <= 70 THEN 'middle' ELSE 'old' END AS band,
  count(*) AS sessions, sum(label)::BIGINT AS impaired, sum(label) / count(*) AS share
FROM s GROUP BY 1
"""

PREVALENCE_BY_AGE_SQL = f"""
WITH u AS ({COHORT_UNION_SQL})
SELECT dataset, CAST(floor(age / 10) * 10 AS INTEGER) AS decade, count(*) AS n,
  count(*) FILTER (WHERE label = 1) AS positives,
  (count(*) FILTER (WHERE label = 1)) / count(*) AS share
FROM u GROUP BY 1, 2
"""

COHORT_OVERLAP_SQL = f"""
WITH a AS (SELECT id, grp FROM ({SCAN_COHORT_SQL})),
v AS (SELECT ptid AS id FROM clinical_visits GROUP BY ptid)
SELECT CASE WHEN a.id IS NOT NULL AND v.id IS NOT NULL THEN 'both'
            WHEN a.id IS NOT NULL THEN 'scans only' ELSE 'visits only' END AS side,
  a.grp, count(*) AS subjects
FROM a FULL OUTER JOIN v ON a.id = v.id
GROUP BY 1, 2
"""
