import pytest

from cohortlens.plans import evaluation as V
from tests.oracle import assert_same, duck

CASES = [
    ("current_scores", V.current_scores, V.CURRENT_SCORES_SQL),
    ("outcome_tags", V.outcome_tags, V.OUTCOME_TAGS_SQL),
    ("confusion_matrix", V.confusion_matrix, V.CONFUSION_MATRIX_SQL),
    ("classification_metrics", V.classification_metrics, V.CLASSIFICATION_METRICS_SQL),
    ("classification_report", V.classification_report, V.CLASSIFICATION_REPORT_SQL),
    ("pr_curve", V.pr_curve, V.PR_CURVE_SQL),
    ("error_slices", V.error_slices, V.ERROR_SLICES_SQL),
    ("soft_vote", V.soft_vote, V.SOFT_VOTE_SQL),
    ("prediction_changes", V.prediction_changes, V.PREDICTION_CHANGES_SQL),
    ("compare_models", V.compare_models, V.COMPARE_MODELS_SQL),
    ("global_rank", V.global_rank, V.GLOBAL_RANK_SQL),
    ("examples_per_group", V.examples_per_group, V.EXAMPLES_PER_GROUP_SQL),
    ("run_history", V.run_history, V.RUN_HISTORY_SQL),
    ("learning_curves", V.learning_curves, V.LEARNING_CURVES_SQL),
    ("best_epochs", V.best_epochs, V.BEST_EPOCHS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


def _tags(spark, rows):
    return spark.createDataFrame(rows, "id string, model string, dataset string, prob double, y_true int")


def test_metrics_from_counts(spark):
    from cohortlens.operators.evaluate import classification_metrics, outcome_tags

    rows = ([("a", "m", "X", 0.9, 1)] * 163 + [("b", "m", "X", 0.9, 0)] * 60
            + [("c", "m", "X", 0.1, 0)] * 81 + [("d", "m", "X", 0.5, 1)] * 13)
    got = classification_metrics(outcome_tags(_tags(spark, rows))).filter("dataset = 'all'").first()
    assert (round(got["accuracy"], 4), round(got["recall"], 4), round(got["precision"], 4)) == (0.7697, 0.9261, 0.7309)


def test_no_positive_prediction(spark):
    from cohortlens.operators.evaluate import classification_metrics, confusion_matrix, outcome_tags

    tags = outcome_tags(_tags(spark, [("a", "m", "X", 0.2, 1), ("b", "m", "X", 0.5, 0)]))
    cells = {(r["y_true"], r["pred"]): r["n"] for r in confusion_matrix(tags).collect()}
    assert cells == {(0, 0): 1, (0, 1): 0, (1, 0): 1, (1, 1): 0}
    assert classification_metrics(tags).filter("dataset = 'all'").first()["precision"] == 0.0


def test_soft_vote_half_to_even(spark):
    from cohortlens.operators.evaluate import soft_vote

    df = spark.createDataFrame(
        [("a", "img", 0.25, 1), ("a", "tab", 0.75, 1), ("b", "img", 0.9, 0), ("b", "tab", None, 0)],
        "id string, model string, prob double, y_true int",
    )
    got = soft_vote(df, "img", "tab").collect()
    assert len(got) == 1 and got[0]["prob"] == 0.5 and got[0]["pred"] == 0


def test_rank_ignores_partitioning(spark):
    from pyspark.sql import functions as F
    from cohortlens.operators.ordering import row_rank

    # Many ties on a few values exercise both the bucket offsets and the tie order.
    df = spark.range(5000).select(
        F.col("id").cast("string").alias("id"), (F.col("id") % 7 / 7).alias("prob"), F.lit("m").alias("model")
    )
    a = row_rank(df.repartition(13), ["model"], -F.col("prob"), [F.col("id")]).toPandas()
    b = df.toPandas().sort_values(["prob", "id"], ascending=[False, True]).reset_index(drop=True)
    b["want"] = range(len(b))
    m = a.merge(b[["id", "want"]], on="id")
    assert (m["rank"] == m["want"]).all() and len(m) == 5000


def test_sample_is_stable(spark, medium):
    a = {r["id"] for r in V.sample_rows(spark, medium, 10, 3).collect()}
    b = {r["id"] for r in V.sample_rows(spark, medium, 10, 3).collect()}
    assert a == b and len(a) == 10


def test_append_metrics_once(spark, medium, tmp_path):
    table = str(tmp_path / "runs")
    V.run_history(spark, medium, table)
    V.run_history(spark, medium, table)
    n = duck(medium, V.RUN_HISTORY_SQL).shape[0]
    assert spark.read.parquet(table).count() == n


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_label_audit_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(V.label_audit(spark, d), d, V.LABEL_AUDIT_SQL)


def test_label_audit_statuses(spark):
    from cohortlens.operators.evaluate import label_audit

    current = spark.createDataFrame(
        [("a", "m", "X", 0.9, 1), ("b", "m", "X", 0.1, 1), ("c", "m", "X", 0.4, 0), ("a", "m", "Y", 0.2, 0)],
        "id string, model string, dataset string, prob double, y_true int",
    )
    cohort = spark.createDataFrame([("a", "X", 1), ("b", "X", 0)], "id string, dataset string, label int")
    got = {(r["id"], r["dataset"]): r["status"] for r in label_audit(current, cohort).collect()}
    assert got == {("a", "X"): "agrees", ("b", "X"): "disagrees", ("c", "X"): "not in cohort",
                   ("a", "Y"): "not in cohort"}
