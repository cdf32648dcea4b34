"""Exploratory jobs: table profiles, cohort counts and shares, bins, densities and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import profile as PR
from cohortlens.operators import stats as ST
from cohortlens.plans.cohorts import (
    COHORT_UNION_SQL,
    SESSION_COHORT_SQL,
    cohort_union,
    session_rows,
    baseline_rows,
)
from cohortlens.sources.tables import SCHEMAS, read_table
from pyspark.sql import types as T

# Visit-table columns whose distinct values are reviewed before modelling.
DIAGNOSIS_COLUMNS = ["dx_bl", "dx", "colprot", "viscode"]
# Session measures summarized per diagnosis group and paired in joint distributions.
SESSION_MEASURES = ["age", "mmse", "etiv", "nwbv", "asf"]
# Baseline clinical measures with bootstrap intervals per label.
BASELINE_MEASURES = [
    "age", "adas11", "adas13", "mmse", "ravlt_immediate", "ventricles", "hippocampus", "wholebrain", "entorhinal",
]
# Scan-catalog columns kept when a subject's rows are collapsed.
COLLAPSE_COLUMNS = ["subject", "image_data_id", "group", "sex", "age", "description", "acq_date"]


def table_info(spark: SparkSession, data_dir: str, table: str = "clinical_visits") -> DataFrame:
    """Row count, column types and non-null counts of a clinical table."""
    return PR.table_info(read_table(spark, data_dir, table))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the visit table, with their share of rows."""
    return PR.null_counts(read_table(spark, data_dir, "clinical_visits"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per column of the scan catalog."""
    return PR.distinct_counts(read_table(spark, data_dir, "scan_catalog"))


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric session column."""
    return PR.describe(read_table(spark, data_dir, "mri_sessions"))


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age range and mean age of the session cohort and of its impaired and healthy subsets."""
    df = session_rows(spark, data_dir)
    subsets = [("all", F.lit(True)), ("impaired", F.col("label") == 1), ("healthy", F.col("label") == 0)]
    wide = df.agg(*[
        e
        for name, cond in subsets
        for e in (
            F.count_if(cond).alias(f"n_{name}"),
            F.min(F.when(cond, F.col("age"))).alias(f"min_{name}"),
            F.max(F.when(cond, F.col("age"))).alias(f"max_{name}"),
            F.avg(F.when(cond, F.col("age"))).alias(f"mean_{name}"),
        )
    ])
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("subset"),
            F.col(f"n_{name}").cast("bigint").alias("n"),
            F.col(f"min_{name}").cast("int").alias("min_age"),
            F.col(f"max_{name}").cast("int").alias("max_age"),
            F.col(f"mean_{name}").alias("mean_age"),
        )
        for name, _ in subsets
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def prune_columns(spark: SparkSession, data_dir: str, max_null_share: float = 0.5) -> DataFrame:
    """Visit columns to drop: single-valued or mostly null."""
    return PR.prune_columns(read_table(spark, data_dir, "clinical_visits"), max_null_share)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values (null included) of the visit diagnosis columns with row counts."""
    return PR.distinct_values(read_table(spark, data_dir, "clinical_visits"), DIAGNOSIS_COLUMNS)


def _catalog(spark, data_dir):
    # Rows equal in scan id are copies: one row per scan id.
    return read_table(spark, data_dir, "scan_catalog").dropDuplicates(["image_data_id"])


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans and subjects per diagnosis group and sex, and scans per subject."""
    df = _catalog(spark, data_dir)
    return df.groupBy(F.col("group").alias("grp"), "sex").agg(
        F.count_distinct("image_data_id").alias("scans"),
        F.count_distinct("subject").alias("subjects"),
    ).withColumn("scans_per_subject", F.col("scans") / F.col("subjects"))


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each diagnosis group among scan-catalog subjects (most frequent group per subject)."""
    from cohortlens.operators.cohort import pick_first

    df = _catalog(spark, data_dir).filter(F.col("group").isNotNull())
    per = df.groupBy("subject", F.col("group").alias("grp")).agg(F.count(F.lit(1)).alias("n"))
    chosen = pick_first(per, ["subject"], [-F.col("n"), F.col("grp")], ["grp"])
    counts = chosen.groupBy("grp").agg(F.count(F.lit(1)).alias("subjects"))
    return ST.share_within(counts, [], "subjects")


def pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort sessions per education level and label, in long form."""
    return session_rows(spark, data_dir).groupBy("educ", "label").agg(F.count_distinct("id").alias("sessions"))


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Healthy-control sessions at each education level of the session cohort."""
    return session_rows(spark, data_dir).groupBy("educ").agg(F.count_if(F.col("grp") == "CN").alias("controls"))


def ratio_to_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per education level, sessions of each diagnosis group per healthy control."""
    return ST.ratio_to_control(session_rows(spark, data_dir), "educ", "grp")


def shares_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sex within each source and diagnosis group of the combined cohort."""
    counts = cohort_union(spark, data_dir).groupBy("dataset", "grp", "sex").agg(F.count(F.lit(1)).alias("n"))
    return ST.share_within(counts, ["dataset", "grp"])


def group_mean_sd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population sd of age and brain measures per diagnosis group."""
    return ST.group_mean_sd(session_rows(spark, data_dir), "grp", SESSION_MEASURES)


def group_mean_ci(spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = 7) -> DataFrame:
    """Baseline group means of nine clinical measures with 95% bootstrap intervals."""
    return ST.bootstrap_mean_ci(baseline_rows(spark, data_dir), "label", "id", BASELINE_MEASURES, replicates, seed)


def histogram(
    spark: SparkSession, data_dir: str, lo: float | None = None, hi: float | None = None, width: float | None = None
) -> DataFrame:
    """Cohort ages counted per source, label and equal-width bin (automatic width by default)."""
    df = cohort_union(spark, data_dir)
    if width is None:
        a_lo, a_hi, bins = ST.auto_bin_width(df, "age")
        lo = a_lo if lo is None else lo
        hi = a_hi if hi is None else hi
        width = (hi - lo) / bins if hi > lo else 1.0
    return ST.histogram(df, ["dataset", "label"], "age", float(lo), float(hi), float(width))


def equal_width_bins(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Right-closed equal-width age bins over the observed range of the session cohort."""
    df = session_rows(spark, data_dir).select("id", "age")
    return ST.equal_width_bins(df, "age", k).select("id", "age", "bin", "lower", "upper")


def density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of age per source and label, scaled to counts."""
    return ST.kernel_density(cohort_union(spark, data_dir), ["dataset", "label"], "age")


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of normalized whole-brain volume on age per diagnosis group and overall."""
    return ST.linear_trend(session_rows(spark, data_dir), "grp", "age", "nwbv")


def trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of ``linear_trend`` at 20 ages each, with a 95% bootstrap band."""
    return ST.trend_band(session_rows(spark, data_dir), "grp", "id", "age", "nwbv")


def pairwise_relations(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Joint binned counts of each pair of session measures by label."""
    return ST.pairwise_bins(session_rows(spark, data_dir), SESSION_MEASURES, "label", bins).select(
        "x_measure", "y_measure", "label", "x_bin", "y_bin", "n"
    )


def collapse_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scan subject with every catalog column maximized separately."""
    df = read_table(spark, data_dir, "scan_catalog").select(*COLLAPSE_COLUMNS)
    return PR.collapse_max(df, "subject").withColumnRenamed("group", "grp")


# ---- DuckDB statements of the same results -------------------------------------------------

def _q(c: str) -> str:
    return f'"{c}"'


def _is_double(table: str, c: str) -> bool:
    return isinstance(SCHEMAS[table][c].dataType, T.DoubleType)


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_q(c)} IS NULL"
    + (f" OR isnan({_q(c)})" if _is_double("clinical_visits", c) else "")
    + f") AS nulls, (count(*) FILTER (WHERE {_q(c)} IS NULL"
    + (f" OR isnan({_q(c)})" if _is_double("clinical_visits", c) else "")
    + ")) / count(*) AS share FROM clinical_visits"
    for c in SCHEMAS["clinical_visits"].names
)

DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_q(c)}) AS \"distinct\" FROM scan_catalog"
    for c in SCHEMAS["scan_catalog"].names
)

_SESSION_NUMERIC = [f.name for f in SCHEMAS["mri_sessions"].fields if not isinstance(f.dataType, T.StringType)]

DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"max({c})::DOUBLE AS max FROM mri_sessions"
    for c in _SESSION_NUMERIC
)

GLOBAL_STATS_SQL = f"""
WITH s AS ({SESSION_COHORT_SQL})
SELECT 'all' AS subset, count(*) AS n, min(age) AS min_age, max(age) AS max_age, avg(age) AS mean_age FROM s
UNION ALL
SELECT 'impaired', count(*), min(age), max(age), avg(age) FROM s WHERE label = 1
UNION ALL
SELECT 'healthy', count(*), min(age), max(age), avg(age) FROM s WHERE label = 0
"""

PRUNE_COLUMNS_SQL = "WITH p AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_q(c)}) AS d, (count(*) FILTER (WHERE {_q(c)} IS NULL"
    + (f" OR isnan({_q(c)})" if _is_double("clinical_visits", c) else "")
    + ")) / count(*) AS null_share FROM clinical_visits"
    for c in SCHEMAS["clinical_visits"].names
) + """
)
SELECT column_name, CASE WHEN d <= 1 THEN 'single_valued' ELSE 'null_heavy' END AS reason,
  d AS "distinct", null_share
FROM p WHERE d <= 1 OR null_share > 0.5
"""

DISTINCT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM clinical_visits GROUP BY {c}"
    for c in DIAGNOSIS_COLUMNS
)

GROUP_COUNTS_SQL = """
SELECT "group" AS grp, sex, count(DISTINCT image_data_id) AS scans, count(DISTINCT subject) AS subjects,
  count(DISTINCT image_data_id) / count(DISTINCT subject) AS scans_per_subject
FROM scan_catalog GROUP BY 1, 2
"""

VALUE_SHARES_SQL = """
WITH d AS (SELECT DISTINCT * FROM scan_catalog WHERE "group" IS NOT NULL),
c AS (SELECT subject, "group" AS grp, count(*) AS n FROM d GROUP BY 1, 2),
p AS (SELECT subject, grp, row_number() OVER (PARTITION BY subject ORDER BY n DESC, grp) AS rn FROM c)
SELECT grp, count(*) AS subjects, count(*) / sum(count(*)) OVER () AS share FROM p WHERE rn = 1 GROUP BY grp
"""

PIVOT_COUNTS_SQL = f"""
WITH s AS ({SESSION_COHORT_SQL})
SELECT educ, label, count(DISTINCT id) AS sessions FROM s GROUP BY 1, 2
"""

CONDITIONAL_COUNTS_SQL = f"""
WITH s AS ({SESSION_COHORT_SQL})
SELECT educ, count(*) FILTER (WHERE grp = 'CN') AS controls FROM s GROUP BY 1
"""

RATIO_TO_CONTROL_SQL = f"""
WITH s AS ({SESSION_COHORT_SQL}),
c AS (SELECT educ, grp, count(*) AS n FROM s GROUP BY 1, 2),
k AS (SELECT educ, coalesce(max(n) FILTER (WHERE grp = 'CN'), 0) AS controls FROM c GROUP BY 1)
SELECT c.educ, c.grp, c.n, k.controls, CASE WHEN k.controls > 0 THEN c.n / k.controls END AS ratio
FROM c JOIN k ON c.educ IS NOT DISTINCT FROM k.educ
"""

SHARES_WITHIN_GROUP_SQL = f"""
WITH u AS ({COHORT_UNION_SQL}),
c AS (SELECT dataset, grp, sex, count(*) AS n FROM u GROUP BY 1, 2, 3)
SELECT *, n / sum(n) OVER (PARTITION BY dataset, grp) AS share FROM c
"""

GROUP_MEAN_SD_SQL = f"WITH s AS ({SESSION_COHORT_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT grp, '{m}' AS measure, count({m}) AS n, avg({m}) AS mean, stddev_pop({m}) AS sd FROM s GROUP BY grp"
    for m in SESSION_MEASURES
)

HISTOGRAM_SQL = f"""
WITH u AS ({COHORT_UNION_SQL}),
v AS (SELECT * FROM u WHERE age IS NOT NULL),
s AS (SELECT min(age)::DOUBLE AS lo, max(age)::DOUBLE AS hi, count(*) AS n,
        quantile_cont(age, 0.75) - quantile_cont(age, 0.25) AS iqr FROM v),
w AS (SELECT lo, hi, CASE WHEN hi <= lo THEN 1 ELSE greatest(1, ceil((hi - lo) / CASE WHEN iqr > 0
        THEN least(2 * iqr * pow(n, -1 / 3), (hi - lo) / (log2(n) + 1)) ELSE (hi - lo) / (log2(n) + 1) END)) END AS k
      FROM s),
p AS (SELECT lo, hi, k::INTEGER AS k, CASE WHEN hi > lo THEN (hi - lo) / k ELSE 1.0 END AS width FROM w),
g AS (SELECT DISTINCT dataset, label FROM u),
grid AS (SELECT g.dataset, g.label, b.bin::INTEGER AS bin FROM g, p, range(0, p.k) AS b(bin)),
c AS (SELECT v.dataset, v.label, least(floor((v.age - p.lo) / p.width), p.k - 1)::INTEGER AS bin, count(*) AS n
      FROM v, p WHERE v.age >= p.lo AND v.age <= p.hi GROUP BY 1, 2, 3)
SELECT grid.dataset, grid.label, grid.bin, p.lo + grid.bin * p.width AS lower,
  p.lo + (grid.bin + 1) * p.width AS upper, coalesce(c.n, 0) AS n
FROM grid CROSS JOIN p LEFT JOIN c ON grid.dataset = c.dataset AND grid.label IS NOT DISTINCT FROM c.label
  AND grid.bin = c.bin
"""


def _ewb_sql(k: int) -> str:
    interior = " + ".join(f"CAST(lo + (hi - lo) * {i} / {k} < age AS INTEGER)" for i in range(1, k))
    return f"""
WITH s AS ({SESSION_COHORT_SQL}),
m AS (SELECT min(age)::DOUBLE AS lo, max(age)::DOUBLE AS hi FROM s),
b AS (SELECT s.id, s.age, m.lo, m.hi, CASE WHEN age IS NOT NULL THEN {interior} END AS bin FROM s, m)
SELECT id, age, bin, lo + (hi - lo) * bin / {k} AS lower, lo + (hi - lo) * (bin + 1) / {k} AS upper FROM b
"""


EQUAL_WIDTH_BINS_SQL = _ewb_sql(6)

DENSITY_SQL = f"""
WITH u AS ({COHORT_UNION_SQL}),
v AS (SELECT dataset, label, age::DOUBLE AS a FROM u WHERE age IS NOT NULL),
g AS (SELECT dataset, label, count(*) AS n, stddev_samp(a) AS sd, min(a) AS lo, max(a) AS hi FROM v
      GROUP BY 1, 2 HAVING count(*) >= 2 AND stddev_samp(a) > 0),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM g),
p AS (SELECT h.*, pt.point::INTEGER AS point,
        (lo - 3 * h) + pt.point * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS x FROM h, range(0, 200) AS pt(point))
SELECT p.dataset, p.label, p.point, p.x,
  sum(exp(-((p.x - v.a) / p.h) * ((p.x - v.a) / p.h) / 2) / (p.h * sqrt(2 * pi()))) AS value
FROM p JOIN v ON p.dataset = v.dataset AND p.label IS NOT DISTINCT FROM v.label
GROUP BY p.dataset, p.label, p.point, p.x
"""

LINEAR_TREND_SQL = f"""
WITH s AS ({SESSION_COHORT_SQL}),
v AS (SELECT grp, age::DOUBLE AS x, nwbv AS y FROM s WHERE age IS NOT NULL AND nwbv IS NOT NULL),
g AS (SELECT grp, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, var_pop(x) AS vx
      FROM v GROUP BY grp
      UNION ALL
      SELECT 'all', count(*), regr_slope(y, x), regr_intercept(y, x), var_pop(x) FROM v)
SELECT grp, n, CASE WHEN n >= 2 AND vx > 0 THEN slope END AS slope,
  CASE WHEN n >= 2 AND vx > 0 THEN intercept END AS intercept FROM g
"""


def _pairwise_sql(bins: int = 10) -> str:
    ms = SESSION_MEASURES
    stats = ", ".join(f"min({m})::DOUBLE AS lo_{m}, max({m})::DOUBLE AS hi_{m}" for m in ms)

    def b(m):
        return (f"least(CASE WHEN hi_{m} > lo_{m} THEN floor(({m} - lo_{m}) / (hi_{m} - lo_{m}) * {bins}) "
                f"ELSE 0 END, {bins - 1})::INTEGER")

    parts = []
    for i, a in enumerate(ms):
        for c in ms[i + 1:]:
            parts.append(
                f"SELECT '{a}' AS x_measure, '{c}' AS y_measure, label, {b(a)} AS x_bin, {b(c)} AS y_bin "
                f"FROM j WHERE {a} IS NOT NULL AND {c} IS NOT NULL"
            )
    return (
        f"WITH s AS ({SESSION_COHORT_SQL}), m AS (SELECT {stats} FROM s), j AS (SELECT * FROM s, m),\n"
        f"c AS ({' UNION ALL '.join(parts)})\n"
        "SELECT x_measure, y_measure, label, x_bin, y_bin, count(*) AS n FROM c GROUP BY ALL"
    )


PAIRWISE_RELATIONS_SQL = _pairwise_sql(10)

COLLAPSE_MAX_SQL = """
SELECT subject, max(image_data_id) AS image_data_id, max("group") AS grp, max(sex) AS sex, max(age) AS age,
  max(description) AS description, max(acq_date) AS acq_date
FROM scan_catalog GROUP BY subject
"""
