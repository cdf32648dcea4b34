import pytest
from pyspark.errors import AnalysisException

from cohortlens.plans import cohorts as P
from cohortlens.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    ("session_cohort", P.session_cohort, P.SESSION_COHORT_SQL),
    ("scan_cohort", P.scan_cohort, P.SCAN_COHORT_SQL),
    ("baseline_cohort", P.baseline_cohort, P.BASELINE_COHORT_SQL),
    ("biomarker_values", P.biomarker_values, P.BIOMARKER_VALUES_SQL),
    ("cohort_union", P.cohort_union, P.COHORT_UNION_SQL),
    ("age_subcohorts", P.age_subcohorts, P.AGE_SUBCOHORTS_SQL),
    ("prevalence_by_age", P.prevalence_by_age, P.PREVALENCE_BY_AGE_SQL),
    ("visit_upsert", P.visit_upsert, P.VISIT_UPSERT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_visit_snapshot(spark, request, which):
    d = request.getfixturevalue(which)
    got = P.visit_snapshot(spark, d)
    assert_same(got, d, P.VISIT_SNAPSHOT_SQL, ["rid", "viscode", "update_stamp", "versions"])
    n = got.count()
    assert n == got.select("rid", "viscode").distinct().count()


def test_exports_merged_in_turn_equal_all_at_once(spark, odd, tmp_path):
    from cohortlens.operators.cohort import visit_snapshot
    from cohortlens.operators.tables import add_version, latest_version, table_rows

    visits = read_table(spark, odd, "clinical_visits")
    table = str(tmp_path / "visits")
    old = visits.filter("year(update_stamp) < 2014")
    for export in (visits.subtract(old), old, old):
        P.merge_export(export, table)
    got, want = visit_snapshot(table_rows(spark, table, visits.schema)), visit_snapshot(visits)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert table_rows(spark, table, visits.schema, after=2).count() == 0  # the third export brought nothing
    # A write that never ended is passed over, and no version is written twice.
    (tmp_path / "visits" / "v=000004").mkdir()
    assert latest_version(spark, table) == 3 and P.merge_export(old, table) == 5
    with pytest.raises(AnalysisException):
        add_version(old, table, 5)


def test_upserting_again_changes_nothing(spark, medium, tmp_path):
    first, again = (
        P.visit_upsert(spark, medium, table=str(tmp_path / "visits"), report_out=str(tmp_path / f"report{i}")) for i in range(2))
    assert first.filter("action != 'unchanged'").count() > 0
    assert again.filter("action != 'unchanged'").count() == 0
    report = spark.read.option("header", True).csv(str(tmp_path / "report1")).first()
    assert (report["inserted"], report["updated"]) == ("0", "0")


def test_upsert_works_its_result_out_once(spark, tmp_path):
    """The report and the result come from the same stored rows."""
    from datetime import datetime

    from cohortlens.sources.tables import SCHEMAS

    schema, old, new = SCHEMAS["clinical_visits"], datetime(2014, 1, 1), datetime(2016, 1, 1)
    visits = [(1, old), (1, old), (2, old), (2, new), (3, new), (None, old)]
    rows = [tuple({"rid": rid, "viscode": "bl", "update_stamp": stamp}.get(c) for c in schema.names) for rid, stamp in visits]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "clinical_visits.parquet"))
    got = P.visit_upsert(spark, str(tmp_path), table=str(tmp_path / "visits"), report_out=str(tmp_path / "report"))
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    report = spark.read.option("header", True).csv(str(tmp_path / "report")).first()
    assert (report["inserted"], report["updated"]) == ("1", "1")
    assert {r.rid: (r.action, r.versions) for r in got.collect()} == {
        1: ("unchanged", 1), 2: ("updated", 2), 3: ("inserted", 1), None: ("unchanged", 1)}


def test_session_rules(spark):
    from cohortlens.operators.cohort import clean_sessions
    from cohortlens.sources.tables import SCHEMAS

    rows = [
        # id, mf, hand, age, educ, ses, mmse, cdr, etiv, nwbv, asf, delay
        ("OAS1_0001_MR1", " male ", "R", 32, 1, 1, 28.0, 0.0, 1.0, 1.0, 1.0, None),
        ("OAS1_0002_MR1", "F", "R", 33, 1, 1, 27.0, 0.0, 1.0, 1.0, 1.0, None),
        ("OAS1_0003_MR1", "f", "R", 70, 1, 1, 29.0, 0.5, 1.0, 1.0, 1.0, None),
        ("OAS1_0004_MR1", "x", "R", 71, 1, 1, 28.0, 1.0, 1.0, 1.0, 1.0, None),
        ("OAS1_0005_MR1", "M", "R", 71, 1, 1, 26.0, 0.0, 1.0, 1.0, 1.0, None),
        ("OAS1_0006_MR1", "M", "R", 71, 1, 1, 30.0, 0.5, 1.0, 1.0, 1.0, None),
        ("OAS1_0007_MR1", "M", "R", 71, 1, 1, 29.0, 1.0, 1.0, 1.0, 1.0, None),
        ("OAS1_0008_MR1", "M", "R", 71, 1, 1, 15.0, 2.0, 1.0, 1.0, 1.0, None),
        ("OAS1_0009_MR1", "M", "R", 71, 1, 1, None, 0.0, 1.0, 1.0, 1.0, None),
        ("OAS1_0010_MR1", "M", "R", 71, 1, 1, 28.0, None, 1.0, 1.0, 1.0, None),
        ("bad id", "M", "R", 71, 1, 1, 28.0, None, 1.0, 1.0, 1.0, None),
        ("OAS1_0002_MR1", "F", "R", 33, 1, 1, 27.0, 0.0, 1.0, 1.0, 1.0, None),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["mri_sessions"])
    out = {r["id"]: r for r in clean_sessions(df).collect()}
    assert sorted(out) == ["OAS1_0002_MR1", "OAS1_0003_MR1", "OAS1_0004_MR1", "OAS1_0010_MR1"]
    assert out["OAS1_0004_MR1"]["sex"] is None and out["OAS1_0004_MR1"]["grp"] == "AD"
    assert out["OAS1_0010_MR1"]["cdr"] == 0.0 and out["OAS1_0010_MR1"]["label"] == 0
    assert out["OAS1_0003_MR1"]["sex"] == "F" and out["OAS1_0003_MR1"]["mci"] == 1


def test_biomarker_tokens(spark):
    from pyspark.sql import functions as F
    from cohortlens.functions.scalars import censored_to_null

    df = spark.createDataFrame([("<8",), (">120",), ("23.5",), (" 7 ",), ("",), ("abc",), (None,)], "p string")
    got = [r[0] for r in df.select(censored_to_null(F.col("p"), ["<8", ">120"])).collect()]
    assert got == [None, None, 23.5, 7.0, None, None, None]


def test_visit_snapshot_rerun_changes_nothing(spark, odd, tmp_path):
    table = str(tmp_path / "visit-table")
    a = P.visit_snapshot(spark, odd, table)
    b = P.visit_snapshot(spark, odd, table)
    assert a.count() == b.count() == a.select("rid", "viscode").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_cohort_overlap_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(P.cohort_overlap(spark, d), d, P.COHORT_OVERLAP_SQL)


def test_overlap_counts_edge_cases(spark):
    from cohortlens.operators.cohort import overlap_counts

    left = spark.createDataFrame([("a", "AD"), ("b", "CN"), (None, "CN")], "id string, grp string")
    right = spark.createDataFrame([("a",), ("c",), (None,)], "id string")
    got = {(r["side"], r["grp"]): r["subjects"] for r in overlap_counts(left, right).collect()}
    assert got == {("both", "AD"): 1, ("scans only", "CN"): 1, ("visits only", None): 1}
