"""Evaluation jobs over the model scoring log and the training history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import evaluate as E
from cohortlens.operators import history as H
from cohortlens.operators.calibrate import isotonic
from cohortlens.operators.ordering import exact_sample
from cohortlens.plans.cohorts import COHORT_UNION_SQL, SESSION_COHORT_SQL, cohort_union, session_rows
from cohortlens.session import output_path
from cohortlens.sources.tables import read_table

IMAGE_MODEL = "cnn_three_view"
TABULAR_MODEL = "forest_numeric"


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest score per id and model from the scoring log."""
    return E.current_scores(read_table(spark, data_dir, "model_scores"))


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current score turned into the share of impaired subjects that scores like it stand for, by model."""
    known = current_scores(spark, data_dir).where("prob is not null").select("id", "model", "prob", "y_true")
    return isotonic(known, "model", "prob", "y_true")


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current prediction's stored truth checked against the subject's cohort label.

    ``status`` is ``agrees`` or ``disagrees`` for ids in the combined cohort of the
    same source, and ``not in cohort`` otherwise; disagreements point at labels
    attached to the wrong rows.
    """
    return E.label_audit(current_scores(spark, data_dir), cohort_union(spark, data_dir))


def outcome_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current prediction tagged TP, FP, TN or FN at the 0.5 threshold."""
    return E.outcome_tags(current_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of every truth and prediction pair per model."""
    return E.confusion_matrix(outcome_tags(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, recall, precision and balanced accuracy per model and source."""
    return E.classification_metrics(outcome_tags(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted means per model."""
    return E.classification_report(outcome_tags(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each model at every distinct threshold until full recall."""
    return E.pr_curve(current_scores(spark, data_dir))


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction outcomes by age band, score band, source, sex and label."""
    demo = cohort_union(spark, data_dir).select("id", "dataset", "age", "sex")
    tags = outcome_tags(spark, data_dir).join(demo, ["id", "dataset"], "left")
    return E.error_slices(tags)


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean probability of the image and tabular models for ids scored by both."""
    return E.soft_vote(current_scores(spark, data_dir), IMAGE_MODEL, TABULAR_MODEL)


def prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared ids whose class the ensemble changed relative to the image model."""
    return E.prediction_changes(soft_vote(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image model, tabular model and ensemble compared on the same shared ids."""
    return E.compare_models(soft_vote(spark, data_dir))


def global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based rank of every prediction of a model by probability."""
    return E.global_rank(current_scores(spark, data_dir))


def examples_per_group(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first k predictions of each model and outcome, most telling first."""
    return E.examples_per_group(outcome_tags(spark, data_dir), k)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly n cohort sessions chosen reproducibly from a seed."""
    return exact_sample(session_rows(spark, data_dir).select("id", "age", "label"), n, seed, ["id"])


def _epochs(spark, data_dir):
    return H.epoch_rows(read_table(spark, data_dir, "training_history"))


def run_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Per-epoch metrics of every run in long form, resumed runs merged.

    Rows not yet stored are appended to the (run, step, metric, value) table
    ``table`` (default: the output folder's run table), so a rerun adds nothing.
    """
    df = H.long_metrics(_epochs(spark, data_dir))
    H.append_new_metrics(spark, df, table or output_path(spark, "run_history"))
    return df


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation accuracy and log10 loss per epoch of every run."""
    return H.learning_curves(_epochs(spark, data_dir))


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the best validation epoch and the final epoch's metrics."""
    return H.best_epochs(_epochs(spark, data_dir))


# ---- DuckDB statements of the same results -------------------------------------------------

CURRENT_SCORES_SQL = """
SELECT id, model, dataset, prob, y_true, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id, model ORDER BY scored_at DESC, prob DESC NULLS LAST) AS rn
  FROM model_scores) WHERE rn = 1
"""

OUTCOME_TAGS_SQL = f"""
WITH c AS ({CURRENT_SCORES_SQL}),
p AS (SELECT *, CAST(prob > 0.5 AS INTEGER) AS pred FROM c)
SELECT id, model, dataset, prob, y_true, pred,
  CASE WHEN pred = 1 AND y_true = 1 THEN 'TP' WHEN pred = 1 AND y_true = 0 THEN 'FP'
       WHEN pred = 0 AND y_true = 0 THEN 'TN' WHEN pred = 0 AND y_true = 1 THEN 'FN' END AS outcome
FROM p
"""

CONFUSION_MATRIX_SQL = f"""
WITH t AS ({OUTCOME_TAGS_SQL}), r AS (SELECT * FROM t WHERE pred IS NOT NULL),
m AS (SELECT model, count(*) AS total FROM r GROUP BY model),
g AS (SELECT m.model, m.total, y.y_true, p.pred FROM m, (VALUES (0), (1)) y(y_true), (VALUES (0), (1)) p(pred)),
c AS (SELECT model, y_true, pred, count(*) AS n FROM r GROUP BY ALL)
SELECT g.model, g.y_true, g.pred, coalesce(c.n, 0) AS n, coalesce(c.n, 0) / g.total AS share
FROM g LEFT JOIN c USING (model, y_true, pred)
"""

_COUNTS = """count(*) FILTER (WHERE pred = 1 AND y_true = 1) AS tp, count(*) FILTER (WHERE pred = 1 AND y_true = 0) AS fp,
  count(*) FILTER (WHERE pred = 0 AND y_true = 0) AS tn, count(*) FILTER (WHERE pred = 0 AND y_true = 1) AS fn"""


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a}) / ({b}) END"


CLASSIFICATION_METRICS_SQL = f"""
WITH t AS ({OUTCOME_TAGS_SQL}), r AS (SELECT * FROM t WHERE pred IS NOT NULL),
c AS (SELECT model, dataset, count(*) AS n, {_COUNTS} FROM r GROUP BY model, dataset
      UNION ALL SELECT model, 'all', count(*), {_COUNTS} FROM r GROUP BY model)
SELECT model, dataset, n, {_div('tp + tn', 'n')} AS accuracy, {_div('tp', 'tp + fn')} AS recall,
  {_div('tp', 'tp + fp')} AS precision, ({_div('tp', 'tp + fn')} + {_div('tn', 'tn + fp')}) / 2 AS balanced_accuracy
FROM c
"""


def _f1(p: str, r: str) -> str:
    return f"CASE WHEN ({p}) + ({r}) > 0 THEN 2 * ({p}) * ({r}) / (({p}) + ({r})) ELSE 0.0 END"


CLASSIFICATION_REPORT_SQL = f"""
WITH t AS ({OUTCOME_TAGS_SQL}), r AS (SELECT * FROM t WHERE pred IS NOT NULL),
c AS (SELECT model, {_COUNTS} FROM r GROUP BY model),
k AS (SELECT model, {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0, {_div('tp', 'tp + fp')} AS p1,
        {_div('tp', 'tp + fn')} AS r1, tn + fp AS s0, tp + fn AS s1, tp + fp + tn + fn AS n,
        {_div('tp + tn', 'tp + fp + tn + fn')} AS acc FROM c),
f AS (SELECT *, {_f1('p0', 'r0')} AS f0, {_f1('p1', 'r1')} AS f1 FROM k)
SELECT model, '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model, 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model, 'weighted', {_div('p0 * s0 + p1 * s1', 'n')}, {_div('r0 * s0 + r1 * s1', 'n')},
  {_div('f0 * s0 + f1 * s1', 'n')}, n FROM f
UNION ALL SELECT model, 'accuracy', acc, acc, acc, n FROM f
"""

PR_CURVE_SQL = f"""
WITH c AS ({CURRENT_SCORES_SQL}), s AS (SELECT * FROM c WHERE prob IS NOT NULL),
per AS (SELECT model, prob, count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true <> 1) AS neg
        FROM s GROUP BY ALL),
run AS (SELECT *, sum(pos) OVER (PARTITION BY model ORDER BY prob DESC) AS tp,
          sum(neg) OVER (PARTITION BY model ORDER BY prob DESC) AS fp,
          sum(pos) OVER (PARTITION BY model) AS total_pos FROM per)
SELECT model, prob AS threshold, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'total_pos')} AS recall
FROM run WHERE tp - pos < total_pos OR total_pos = 0
UNION ALL
SELECT DISTINCT model, NULL::DOUBLE, 1.0, 0.0 FROM s
"""

ERROR_SLICES_SQL = f"""
WITH t AS ({OUTCOME_TAGS_SQL}), u AS ({COHORT_UNION_SQL}),
j AS (SELECT t.*, u.age, u.sex FROM t LEFT JOIN u ON t.id = u.id AND t.dataset = u.dataset),
l AS (
  SELECT model, outcome, 'age_band' AS slice, CAST(CAST(floor(age / 10) * 10 AS BIGINT) AS VARCHAR) AS value FROM j
  UNION ALL SELECT model, outcome, 'score_band', CAST(least(floor(prob * 10), 9) / 10 AS VARCHAR) FROM j
  UNION ALL SELECT model, outcome, 'dataset', dataset FROM j
  UNION ALL SELECT model, outcome, 'sex', sex FROM j
  UNION ALL SELECT model, outcome, 'y_true', CAST(y_true AS VARCHAR) FROM j),
c AS (SELECT model, slice, value, outcome, count(*) AS n FROM l GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY model, slice, value) AS share FROM c
"""

SOFT_VOTE_SQL = f"""
WITH c AS ({CURRENT_SCORES_SQL}),
a AS (SELECT id, prob AS prob_image, y_true FROM c WHERE model = '{IMAGE_MODEL}' AND prob IS NOT NULL),
b AS (SELECT id, prob AS prob_tabular FROM c WHERE model = '{TABULAR_MODEL}' AND prob IS NOT NULL)
SELECT a.id, prob_image, prob_tabular, (prob_image + prob_tabular) / 2 AS prob,
  CAST((prob_image + prob_tabular) / 2 > 0.5 AS INTEGER) AS pred, y_true
FROM a JOIN b USING (id)
"""

PREDICTION_CHANGES_SQL = f"""
WITH v AS ({SOFT_VOTE_SQL})
SELECT id, CAST(prob_image > 0.5 AS INTEGER) AS image_pred, pred, y_true, pred = y_true AS fixed_error
FROM v WHERE pred <> CAST(prob_image > 0.5 AS INTEGER)
"""


def _cmp(name: str, pred: str) -> str:
    return f"""SELECT '{name}' AS model, count(*) FILTER (WHERE {pred} = 1 AND y_true = 1) AS tp,
  count(*) FILTER (WHERE {pred} = 1 AND y_true = 0) AS fp, count(*) FILTER (WHERE {pred} = 0 AND y_true = 0) AS tn,
  count(*) FILTER (WHERE {pred} = 0 AND y_true = 1) AS fn FROM v"""


COMPARE_MODELS_SQL = f"""
WITH v AS ({SOFT_VOTE_SQL}),
c AS ({_cmp('image', 'CAST(prob_image > 0.5 AS INTEGER)')} UNION ALL
      {_cmp('tabular', 'CAST(prob_tabular > 0.5 AS INTEGER)')} UNION ALL {_cmp('ensemble', 'pred')})
SELECT model, tp, fp, tn, fn, {_div('tp + tn', 'tp + fp + tn + fn')} AS accuracy, {_div('tp', 'tp + fn')} AS recall,
  {_div('tp', 'tp + fp')} AS precision FROM c
"""

GLOBAL_RANK_SQL = f"""
WITH c AS ({CURRENT_SCORES_SQL})
SELECT model, id, prob, row_number() OVER (PARTITION BY model ORDER BY prob DESC, id) - 1 AS rank
FROM c WHERE prob IS NOT NULL
"""

EXAMPLES_PER_GROUP_SQL = f"""
WITH t AS ({OUTCOME_TAGS_SQL}),
r AS (SELECT model, outcome, id, prob, row_number() OVER (PARTITION BY model, outcome
        ORDER BY CASE WHEN outcome IN ('TP', 'FP') THEN -prob ELSE prob END, id) - 1 AS position
      FROM t WHERE outcome IS NOT NULL)
SELECT model, outcome, position::INTEGER AS position, id, prob FROM r WHERE position < 10
"""

_EPOCHS_SQL = """
SELECT run_id, epoch, loss, accuracy, val_loss, val_accuracy, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rn FROM training_history)
WHERE rn = 1
"""

RUN_HISTORY_SQL = f"""
WITH e AS ({_EPOCHS_SQL})
SELECT run_id, epoch, 'loss' AS metric, loss AS value, logged_at FROM e
UNION ALL SELECT run_id, epoch, 'accuracy', accuracy, logged_at FROM e
UNION ALL SELECT run_id, epoch, 'val_loss', val_loss, logged_at FROM e
UNION ALL SELECT run_id, epoch, 'val_accuracy', val_accuracy, logged_at FROM e
"""

LEARNING_CURVES_SQL = f"""
WITH e AS ({_EPOCHS_SQL})
SELECT run_id, epoch, 'train' AS series, accuracy, CASE WHEN loss > 0 THEN log10(loss) END AS log_loss FROM e
UNION ALL
SELECT run_id, epoch, 'validation', val_accuracy, CASE WHEN val_loss > 0 THEN log10(val_loss) END FROM e
"""

BEST_EPOCHS_SQL = f"""
WITH e AS ({_EPOCHS_SQL}),
b AS (SELECT run_id, epoch AS best_epoch, val_accuracy AS best_val_accuracy FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY val_accuracy DESC NULLS LAST, epoch) AS rn FROM e)
  WHERE rn = 1),
l AS (SELECT run_id, epoch AS last_epoch, accuracy AS last_accuracy, val_accuracy AS last_val_accuracy,
  loss AS last_loss, val_loss AS last_val_loss FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC) AS rn FROM e) WHERE rn = 1)
SELECT * FROM b JOIN l USING (run_id)
"""

LABEL_AUDIT_SQL = f"""
WITH c AS ({CURRENT_SCORES_SQL}), u AS ({COHORT_UNION_SQL})
SELECT c.model, c.dataset, c.id, c.y_true, u.label AS cohort_label,
  CASE WHEN u.label IS NULL THEN 'not in cohort' WHEN u.label = c.y_true THEN 'agrees' ELSE 'disagrees' END AS status
FROM c LEFT JOIN u ON c.id = u.id AND c.dataset = u.dataset
"""
