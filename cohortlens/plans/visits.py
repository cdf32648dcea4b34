"""Jobs on follow-up visits: diagnosis at scan time, survival, decline, normative scores, CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import visits as V
from cohortlens.operators.cohort import latest_visits
from cohortlens.plans.cohorts import VISIT_UPSERT_SQL, baseline_rows
from cohortlens.session import cut_lineage, output_path
from cohortlens.sources.sinks import read_csv, write_table
from cohortlens.sources.tables import SCHEMAS, read_table

DECLINE_MEASURES = ["mmse", "hippocampus", "entorhinal", "ventricles"]
NORMATIVE_MEASURES = ["ventricles", "hippocampus", "wholebrain", "entorhinal"]


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_visits(read_table(spark, data_dir, "clinical_visits"))


def scan_visit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued scan with the diagnosis its subject had at the visit nearest to the scan."""
    scans = read_table(spark, data_dir, "scan_catalog").dropDuplicates(["image_data_id"])
    return V.scan_diagnoses(scans, _visits(spark, data_dir))


def dementia_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subjects still free of dementia by months since their first diagnosis."""
    return V.dementia_survival(_visits(spark, data_dir))


def decline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly change of each subject's cognitive score and brain volumes over all visits."""
    return V.yearly_changes(_visits(spark, data_dir), DECLINE_MEASURES)


def normative_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each baseline subject's brain volumes lie from those of healthy people of the same age and sex."""
    return V.normative_scores(cut_lineage(baseline_rows(spark, data_dir)), NORMATIVE_MEASURES)


def load_visit_export(spark: SparkSession, path: str, rejected_out: str | None = None) -> DataFrame:
    """Visits of the headered CSV export at ``path``, with the types of the visit table.

    Records that do not fit its columns and types are written as text to ``rejected_out``
    (default: the output folder).
    """
    visits, rejected = read_csv(spark, path, SCHEMAS["clinical_visits"])
    write_table(rejected, rejected_out or output_path(spark, "visit_export_rejected"))
    return visits


SCAN_VISIT_MATCH_SQL = f"""
WITH v AS (SELECT *, CAST(try_strptime(examdate, '%Y-%m-%d') AS DATE) AS exam FROM ({VISIT_UPSERT_SQL}) WHERE dx IS NOT NULL),
s AS (SELECT DISTINCT image_data_id, subject, "group" AS grp, CAST(try_strptime(acq_date, '%m/%d/%Y') AS DATE) AS scan_date FROM scan_catalog),
j AS (
  SELECT s.*, v.viscode, v.dx, v.exam - s.scan_date AS days,
    row_number() OVER (PARTITION BY image_data_id ORDER BY abs(v.exam - s.scan_date), v.exam, v.rid, v.viscode) AS pick
  FROM s LEFT JOIN v ON s.subject = v.ptid AND v.exam IS NOT NULL AND s.scan_date IS NOT NULL
)
SELECT image_data_id, subject, grp, scan_date, viscode, dx, days FROM j WHERE pick = 1
"""

DEMENTIA_SURVIVAL_SQL = f"""
WITH v AS (SELECT *, list_position(['CN', 'MCI', 'Dementia'], dx) AS severity FROM ({VISIT_UPSERT_SQL}) WHERE dx IN ('CN', 'MCI', 'Dementia')),
s AS (
  SELECT rid, first(dx ORDER BY month, severity DESC) AS start_dx, min(month) AS first_month,
    min(month) FILTER (dx = 'Dementia') AS event, max(month) AS last_month
  FROM v GROUP BY rid
),
t AS (SELECT start_dx, coalesce(event, last_month) - first_month AS months, event FROM s WHERE start_dx <> 'Dementia'),
r AS (
  SELECT start_dx, months, (SELECT count(*) FROM t u WHERE u.start_dx = t.start_dx AND u.months >= t.months) AS at_risk,
    count(event) AS events
  FROM t GROUP BY start_dx, months HAVING count(event) > 0
)
SELECT *, product(1 - events / at_risk) OVER (PARTITION BY start_dx ORDER BY months) AS survival FROM r
"""

DECLINE_RATES_SQL = f"""
WITH l AS (
  UNPIVOT (SELECT rid, month, mmse, hippocampus, entorhinal, ventricles FROM ({VISIT_UPSERT_SQL}))
  ON mmse, hippocampus, entorhinal, ventricles INTO NAME measure VALUE v
)
SELECT rid, measure, count(*) AS n, min(month) AS first_month, max(month) AS last_month, 12 * regr_slope(v, month) AS yearly_change
FROM l WHERE NOT isnan(v) GROUP BY rid, measure HAVING min(month) < max(month)
"""
