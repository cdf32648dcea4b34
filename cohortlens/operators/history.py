"""Training-run history: merge resumed runs, reshape to long form, summarize."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cohort import pick_first

METRICS = ["loss", "accuracy", "val_loss", "val_accuracy"]


def epoch_rows(history: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the latest log of that epoch (resumed runs merged)."""
    return pick_first(history, ["run_id", "epoch"], [-F.unix_micros("logged_at")], METRICS + ["logged_at"])


def long_metrics(epochs: DataFrame) -> DataFrame:
    """One row per (run_id, epoch, metric) with its value and log time."""
    items = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])
    return epochs.select("run_id", "epoch", F.explode(items).alias("m"), "logged_at").select(
        "run_id", "epoch", "m.metric", "m.value", "logged_at"
    )


def learning_curves(epochs: DataFrame) -> DataFrame:
    """Train and validation accuracy and log10 loss per epoch (null for a non-positive loss)."""

    def log_loss(c):
        return F.when(F.col(c) > 0, F.log10(F.col(c)))

    items = F.array(
        F.struct(F.lit("train").alias("series"), F.col("accuracy").alias("accuracy"), log_loss("loss").alias("log_loss")),
        F.struct(F.lit("validation").alias("series"), F.col("val_accuracy").alias("accuracy"),
                 log_loss("val_loss").alias("log_loss")),
    )
    return epochs.select("run_id", "epoch", F.explode(items).alias("s")).select(
        "run_id", "epoch", "s.series", "s.accuracy", "s.log_loss"
    )


def best_epochs(epochs: DataFrame) -> DataFrame:
    """Per run: the epoch of best validation accuracy (ties to the earliest) and the last epoch's metrics."""
    va = F.col("val_accuracy")
    agg = epochs.groupBy("run_id").agg(
        F.min(F.struct(va.isNull().alias("a"), (-va).alias("b"), F.col("epoch").alias("epoch"), va.alias("v"))).alias("best"),
        F.max(F.struct(F.col("epoch").alias("epoch"), *[F.col(m) for m in METRICS])).alias("last"),
    )
    return agg.select(
        "run_id",
        F.col("best.epoch").alias("best_epoch"), F.col("best.v").alias("best_val_accuracy"),
        F.col("last.epoch").alias("last_epoch"),
        F.col("last.accuracy").alias("last_accuracy"), F.col("last.val_accuracy").alias("last_val_accuracy"),
        F.col("last.loss").alias("last_loss"), F.col("last.val_loss").alias("last_val_loss"),
    )


def append_new_metrics(spark, long_rows: DataFrame, table: str) -> int:
    """Append (run, step, metric, value) rows not yet in the Parquet table at ``table``.

    Rows already stored (same run_id, epoch, metric and logged_at) are skipped,
    so repeating an append adds nothing. Returns the number of rows appended.
    """
    from cohortlens.operators.tables import file_system

    fs, p = file_system(spark, table)
    keys = ["run_id", "epoch", "metric", "logged_at"]
    new = long_rows
    if fs.exists(p):
        new = long_rows.join(spark.read.parquet(table).select(*keys), keys, "left_anti")
    new = new.cache()
    n = new.count()
    if n:
        new.write.mode("append").parquet(table)
    new.unpersist()
    return n
