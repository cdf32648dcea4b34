"""Jobs that write tables and reports leave them where they were asked to."""

import os

from pyspark.sql import functions as F

from cohortlens.plans import cohorts as P
from cohortlens.plans import evaluation as V
from cohortlens.plans import imaging as IM


def test_cohorts_written_as_tables(spark, odd, tmp_path):
    for name, job in (("s", P.session_cohort), ("a", P.scan_cohort), ("b", P.baseline_cohort)):
        out = str(tmp_path / name)
        got = job(spark, odd, out=out)
        stored = spark.read.parquet(out)
        assert stored.columns == got.columns and stored.count() == got.count()


def test_session_cohort_rejects_bad_ids(spark, tmp_path):
    from cohortlens.operators.cohort import clean_sessions
    from cohortlens.sources.tables import SCHEMAS

    rows = [
        (None, "M", "R", 70, 2, 2, 28.0, 0.0, 1.0, 0.7, 1.2, None),
        ("OAS1_12_MR1", "M", "R", 70, 2, 2, 28.0, 0.0, 1.0, 0.7, 1.2, None),
        ("OAS1_0012_MR1", "M", "R", 70, 2, 2, 28.0, 0.0, 1.0, 0.7, 1.2, None),
    ]
    got = clean_sessions(spark.createDataFrame(rows, SCHEMAS["mri_sessions"])).collect()
    assert [r["id"] for r in got] == ["OAS1_0012_MR1"]


def test_volume_ingest_writes_tensors_and_missing_report(spark, odd, tmp_path):
    out, missing = str(tmp_path / "tensors"), str(tmp_path / "missing")
    got = IM.volume_ingest(spark, odd, out=out, missing_out=missing)
    assert spark.read.parquet(out).count() == got.count() > 0
    assert os.path.exists(os.path.join(missing, "_SUCCESS"))
    reported = {int(r["file_id"]) for r in spark.read.option("header", True).csv(missing).collect()}
    loaded = {r["file_id"] for r in got.select("file_id").collect()}
    assert reported and not reported & loaded


def test_preferred_file_reports_missing(spark, odd, tmp_path):
    missing = str(tmp_path / "missing")
    df = IM.preferred_file(spark, odd, missing_out=missing)
    want = {r["id"] for r in df.filter(~F.col("found")).collect()}
    got = {r["id"] for r in spark.read.option("header", True).csv(missing).collect()}
    assert got == want


def test_image_dataset_layout(spark, small, tmp_path):
    out = str(tmp_path / "ds")
    ds = IM.image_dataset(spark, small, out=out, planes=(4, 6, 3))
    parts = sorted(os.listdir(os.path.join(out, "tensors")))
    assert "split=test" in parts and "split=train" in parts
    assert any(p.startswith("axis=") for p in os.listdir(os.path.join(out, "tensors", "split=train")))
    test_ids = spark.read.option("header", True).csv(os.path.join(out, "test_ids"))
    assert test_ids.columns == ["id", "dataset", "label"]
    assert test_ids.count() == ds.filter(F.col("split") == "test").select("id", "dataset").distinct().count()
    assert os.path.exists(os.path.join(out, "missing", "_SUCCESS"))


def test_run_history_appends_once(spark, small, tmp_path):
    table = str(tmp_path / "runs")
    first = V.run_history(spark, small, table=table).count()
    V.run_history(spark, small, table=table)
    assert spark.read.parquet(table).count() == first
