import numpy as np
import pytest

from cohortlens.operators import visits as O
from cohortlens.plans import imaging, visits as P
from cohortlens.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (P.scan_visit_match, P.SCAN_VISIT_MATCH_SQL), (P.dementia_survival, P.DEMENTIA_SURVIVAL_SQL),
    (P.decline_rates, P.DECLINE_RATES_SQL), (imaging.tissue_volumes, imaging.TISSUE_VOLUMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


def test_nearest_visit(spark):
    scans = spark.createDataFrame(
        [("a", "s", "AD", "3/5/2010"), ("b", "s", None, "2/30/2010"), ("c", "t", "CN", "03/05/2010"), ("d", "s", "CN", None)],
        "image_data_id string, subject string, group string, acq_date string")
    visits = spark.createDataFrame(
        [(1, "m06", "s", "2010-03-07", "MCI"), (1, "bl", "s", "2010-03-03", "CN"), (1, "m12", "s", "2010-03-05", None), (2, "bl", "t", "soon", "CN")],
        "rid long, viscode string, ptid string, examdate string, dx string")
    got = {r.image_data_id: (r.viscode, r.dx, r.days) for r in O.scan_diagnoses(scans, visits).collect()}
    assert got == {"a": ("bl", "CN", -2), "b": (None,) * 3, "c": (None,) * 3, "d": (None,) * 3}


def test_normative_scores_match_least_squares(spark, medium):
    rows = [r for r in P.baseline_rows(spark, medium).collect() if r.age is not None and r.ptgender in ("Male", "Female")]
    got = {(r.id, r.measure): r for r in P.normative_scores(spark, medium).collect()}
    assert len(got) == sum(r[m] is not None for r in rows for m in P.NORMATIVE_MEASURES)
    for m in P.NORMATIVE_MEASURES:
        known = [r for r in rows if r[m] is not None]
        x = np.array([[1, r.age, r.ptgender == "Male"] for r in known], float)
        y, healthy = np.array([r[m] for r in known]), np.array([r.label == 0 for r in known])
        fit = np.linalg.lstsq(x[healthy], y[healthy], rcond=None)[0]
        s = np.sqrt(((y - x @ fit)[healthy] ** 2).sum() / (healthy.sum() - 3))
        for r, want in zip(known, x @ fit):
            assert got[r.id, m].expected == pytest.approx(want, rel=1e-8)
            assert got[r.id, m].z == pytest.approx((r[m] - want) / s, abs=1e-6)


def test_normative_scores_without_a_fit(spark):
    def scores(*rows):
        df = spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], "id string, label int, age double, ptgender string, v double")
        return [(r.expected is None, r.z) for r in O.normative_scores(df, ["v"]).orderBy("id").collect()]

    assert scores((0, 60.0, "Male", 1.0), (0, 70.0, "Male", 2.0), (1, 70.0, "Female", 2.0)) == [(True, None)] * 3
    exact = [(0, a, g, a) for a in (60.0, 65.0, 71.0) for g in ("Male", "Female")]
    assert scores(*exact, (1, 70.0, "Male", 9.0)) == [(False, None)] * 7
    assert scores((1, 60.0, "Male", 1.0)) == [(True, None)]


def test_visits_come_back_from_csv(spark, odd, tmp_path):
    visits = read_table(spark, odd, "clinical_visits")
    visits.write.options(header=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                         timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(str(tmp_path / "export"))
    got = P.load_visit_export(spark, str(tmp_path / "export"), str(tmp_path / "rejected"))
    assert got.exceptAll(visits).count() == visits.exceptAll(got).count() == 0
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == 0
