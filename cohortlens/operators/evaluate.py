"""Evaluation of binary predictions: outcomes, confusion counts, metrics, curves,
error slices and a two-model soft vote.

All metrics are built from counts aggregated per model (and slice), so the
work is one partial aggregate per result; zero denominators give 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.scalars import safe_ratio, threshold_class
from cohortlens.operators.cohort import pick_first
from cohortlens.operators.ordering import join_per_group, prefix_sums, row_rank, top_per_group

SCORE_COLUMNS = ["dataset", "prob", "y_true", "scored_at"]


def current_scores(scores: DataFrame) -> DataFrame:
    """Latest score per (id, model); among rows sharing that time the larger prob
    (nulls last). Repeats and rescoring merge into one row."""
    prob = F.col("prob")
    chosen = pick_first(
        scores,
        ["id", "model"],
        [-F.unix_micros("scored_at"), prob.isNull(), -prob],
        SCORE_COLUMNS,
    )
    return chosen.select("id", "model", *SCORE_COLUMNS)


def outcome(pred: Column, truth: Column) -> Column:
    """TP, FP, TN or FN; null when the prediction is null."""
    return (
        F.when((pred == 1) & (truth == 1), F.lit("TP"))
        .when((pred == 1) & (truth == 0), F.lit("FP"))
        .when((pred == 0) & (truth == 0), F.lit("TN"))
        .when((pred == 0) & (truth == 1), F.lit("FN"))
    )


def outcome_tags(current: DataFrame) -> DataFrame:
    """Class at the 0.5 threshold (0.5 gives 0) and its outcome per (id, model)."""
    pred = threshold_class("prob")
    return current.select(
        "id", "model", "dataset", "prob", "y_true",
        pred.alias("pred"),
        outcome(pred, F.col("y_true")).alias("outcome"),
    )


def _counts(pred: Column, truth: Column) -> list[Column]:
    return [
        F.count_if((pred == 1) & (truth == 1)).alias("tp"),
        F.count_if((pred == 1) & (truth == 0)).alias("fp"),
        F.count_if((pred == 0) & (truth == 0)).alias("tn"),
        F.count_if((pred == 0) & (truth == 1)).alias("fn"),
    ]


def _metrics(prefix: str = "") -> dict[str, Column]:
    tp, fp, tn, fn = (F.col(f"{prefix}{c}") for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    recall = safe_ratio(tp, tp + fn)
    return {
        "accuracy": safe_ratio(tp + tn, n),
        "recall": recall,
        "precision": safe_ratio(tp, tp + fp),
        "balanced_accuracy": (recall + safe_ratio(tn, tn + fp)) / 2,
    }


def confusion_matrix(tags: DataFrame) -> DataFrame:
    """Counts and shares of all four (truth, prediction) cells per model, zeros included."""
    rows = tags.filter(F.col("pred").isNotNull())
    counts = rows.groupBy("model").agg(*_counts(F.col("pred"), F.col("y_true")))
    cells = F.array(*[
        F.struct(F.lit(t).alias("y_true"), F.lit(p).alias("pred"), F.col(c).alias("n"))
        for t, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
    ])
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    out = counts.select("model", total.alias("_total"), F.explode(cells).alias("c"))
    return out.select(
        "model", "c.y_true", "c.pred", F.col("c.n").cast("bigint").alias("n"),
        safe_ratio(F.col("c.n"), F.col("_total")).alias("share"),
    )


def classification_metrics(tags: DataFrame, all_label: str = "all") -> DataFrame:
    """Accuracy, recall, precision and balanced accuracy per (model, dataset) and per model."""
    rows = tags.filter(F.col("pred").isNotNull())
    agg = rows.rollup("model", "dataset").agg(
        F.grouping("model").alias("_gm"), F.grouping("dataset").alias("_gd"),
        F.count(F.lit(1)).alias("n"), *_counts(F.col("pred"), F.col("y_true")),
    ).filter(F.col("_gm") == 0)
    m = _metrics()
    return agg.select(
        "model",
        F.when(F.col("_gd") == 1, F.lit(all_label)).otherwise(F.col("dataset")).alias("dataset"),
        "n", *[m[k].alias(k) for k in ("accuracy", "recall", "precision", "balanced_accuracy")],
    )


def classification_report(tags: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, macro and weighted means, and accuracy, per model."""
    rows = tags.filter(F.col("pred").isNotNull())
    c = rows.groupBy("model").agg(*_counts(F.col("pred"), F.col("y_true")))
    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")

    def f1(p, r):
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    c = c.select("model", p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                 s0.alias("s0"), s1.alias("s1"), n.alias("n"), safe_ratio(tp + tn, n).alias("acc"))
    c = c.withColumns({"f0": f1(F.col("p0"), F.col("r0")), "f1": f1(F.col("p1"), F.col("r1"))})

    def wmean(a, b):
        return safe_ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))

    rows_ = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("macro", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted", wmean("p0", "p1"), wmean("r0", "r1"), wmean("f0", "f1"), F.col("n")),
        row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), F.col("n")),
    )
    return c.select("model", F.explode(rows_).alias("r")).select("model", "r.*")


def pr_curve(current: DataFrame) -> DataFrame:
    """Precision and recall per model at every distinct score threshold (score >= t is
    positive), from the highest threshold down to the first that reaches full
    recall, plus an end point (null threshold, precision 1, recall 0).

    Rows collapse to one per (model, score) with positive and negative counts;
    running totals over descending scores come from bucketed prefix sums.
    """
    scored = current.filter(F.col("prob").isNotNull())
    per = scored.groupBy("model", "prob").agg(
        F.count_if(F.col("y_true") == 1).alias("pos"), F.count_if(F.col("y_true") != 1).alias("neg")
    ).withColumn("_k", -F.col("prob"))
    run = prefix_sums(per, ["model"], "_k", ["pos", "neg"])
    totals = per.groupBy("model").agg(F.sum("pos").alias("_P"))
    run = join_per_group(run, totals, ["model"])
    tp = F.col("before_pos") + F.col("pos")
    fp = F.col("before_neg") + F.col("neg")
    kept = run.filter((F.col("before_pos") < F.col("_P")) | (F.col("_P") == 0))
    curve = kept.select(
        "model", F.col("prob").alias("threshold"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, F.col("_P")).alias("recall"),
    )
    ends = totals.select("model", F.lit(None).cast("double").alias("threshold"),
                         F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return curve.unionByName(ends)


def error_slices(tags_with_demo: DataFrame) -> DataFrame:
    """Outcome counts per model and slice value (age band, score band, dataset, sex,
    label), with each outcome's share within its (model, slice, value)."""
    age_band = (F.floor(F.col("age") / 10) * 10).cast("bigint").cast("string")
    score_band = (F.least(F.floor(F.col("prob") * 10), F.lit(9)) / 10).cast("string")
    slices = F.array(
        F.struct(F.lit("age_band").alias("slice"), age_band.alias("value")),
        F.struct(F.lit("score_band").alias("slice"), score_band.alias("value")),
        F.struct(F.lit("dataset").alias("slice"), F.col("dataset").cast("string").alias("value")),
        F.struct(F.lit("sex").alias("slice"), F.col("sex").cast("string").alias("value")),
        F.struct(F.lit("y_true").alias("slice"), F.col("y_true").cast("string").alias("value")),
    )
    long_df = tags_with_demo.select("model", "outcome", F.explode(slices).alias("s"))
    counts = long_df.groupBy("model", "s.slice", "s.value", "outcome").agg(F.count(F.lit(1)).alias("n"))
    from cohortlens.operators.stats import share_within

    return share_within(counts, ["model", "slice", "value"]).select("model", "slice", "value", "outcome", "n", "share")


def soft_vote(current: DataFrame, image_model: str = "cnn_three_view", tabular_model: str = "forest_numeric") -> DataFrame:
    """Mean probability of two models for ids scored (non-null) by both; the label is the image model's."""
    m = F.col("model")
    per = current.filter(m.isin(image_model, tabular_model) & F.col("prob").isNotNull()).groupBy("id").agg(
        F.max(F.when(m == image_model, F.col("prob"))).alias("prob_image"),
        F.max(F.when(m == tabular_model, F.col("prob"))).alias("prob_tabular"),
        F.max(F.when(m == image_model, F.col("y_true"))).alias("y_true"),
    ).filter(F.col("prob_image").isNotNull() & F.col("prob_tabular").isNotNull())
    prob = (F.col("prob_image") + F.col("prob_tabular")) / 2
    return per.select("id", "prob_image", "prob_tabular", prob.alias("prob"),
                      threshold_class(prob).alias("pred"), "y_true")


def prediction_changes(votes: DataFrame) -> DataFrame:
    """Ids whose ensemble class differs from the image model's, and whether that fixed an error."""
    image_pred = threshold_class("prob_image")
    return votes.withColumn("image_pred", image_pred).filter(F.col("pred") != F.col("image_pred")).select(
        "id", "image_pred", "pred", "y_true", (F.col("pred") == F.col("y_true")).alias("fixed_error")
    )


def compare_models(votes: DataFrame) -> DataFrame:
    """Confusion counts and metrics of the image model, the tabular model and the ensemble on shared ids."""
    truth = F.col("y_true")
    preds = {
        "image": threshold_class("prob_image"),
        "tabular": threshold_class("prob_tabular"),
        "ensemble": F.col("pred"),
    }
    aggs = []
    for name, p in preds.items():
        aggs += [c.alias(f"{name}_{c_name}") for c, c_name in zip(_counts(p, truth), ("tp", "fp", "tn", "fn"))]
    wide = votes.agg(*aggs)
    rows = []
    for name in preds:
        m = _metrics(f"{name}_")
        rows.append(F.struct(
            F.lit(name).alias("model"),
            *[F.col(f"{name}_{c}").cast("bigint").alias(c) for c in ("tp", "fp", "tn", "fn")],
            m["accuracy"].alias("accuracy"), m["recall"].alias("recall"), m["precision"].alias("precision"),
        ))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def global_rank(current: DataFrame) -> DataFrame:
    """Zero-based rank of every scored prediction per model: highest prob first, ties by id."""
    scored = current.filter(F.col("prob").isNotNull()).select("model", "id", "prob")
    return row_rank(scored, ["model"], -F.col("prob"), [F.col("id")]).select("model", "id", "prob", "rank")


def examples_per_group(tags: DataFrame, k: int = 10) -> DataFrame:
    """The k most telling predictions per (model, outcome): highest prob for TP and FP,
    lowest for TN and FN, ties by smaller id."""
    rows = tags.filter(F.col("outcome").isNotNull())
    key = F.when(F.col("outcome").isin("TP", "FP"), -F.col("prob")).otherwise(F.col("prob"))
    top = top_per_group(rows.withColumn("_k", key), ["model", "outcome"], [F.col("_k"), F.col("id")], k)
    return top.select("model", "outcome", F.col("position").cast("int"), "id", "prob")


def label_audit(current: DataFrame, cohort: DataFrame) -> DataFrame:
    """Stored truth of each prediction against the cohort label of the same id and
    source: ``agrees``, ``disagrees`` or ``not in cohort``. The cohort has one row
    per (id, dataset)."""
    labels = cohort.select("id", "dataset", F.col("label").alias("cohort_label"))
    j = current.select("model", "dataset", "id", "y_true").join(labels, ["id", "dataset"], "left")
    status = (
        F.when(F.col("cohort_label").isNull(), F.lit("not in cohort"))
        .when(F.col("cohort_label") == F.col("y_true"), F.lit("agrees"))
        .otherwise(F.lit("disagrees"))
    )
    return j.select("model", "dataset", "id", "y_true", "cohort_label", status.alias("status"))
