"""What follow-up visits tell: diagnoses at scan time, time to dementia, yearly change and
how far a subject lies from healthy people of the same age and sex.

Visits here are one row per (rid, viscode), the latest export of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Diagnoses from mild to severe.
SEVERITY = ["CN", "MCI", "Dementia"]


def _date(text: str, form: str, parts: str) -> Column:
    """``text`` as a date where it has exactly this form and names a real day, else null."""
    return F.when(F.col(text).rlike(parts), F.try_to_date(text, form))


def _long(df: DataFrame, measures: list[str], *columns) -> DataFrame:
    """One row per row and measure with a value."""
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return df.select(*columns, F.explode(values).alias("_m")).select("*", "_m.*").drop("_m").filter(F.col("value").isNotNull())


def scan_diagnoses(scans: DataFrame, visits: DataFrame) -> DataFrame:
    """Each scan with the diagnosis from its subject's visit nearest to the scan date.

    Of equally near visits the earlier counts, then the smallest rid and viscode. Scans without
    a date or a diagnosed visit stay, with nulls. A subject's visits are first reduced to one
    for each day, so that what is gathered per subject is bounded by the days of the study.
    """
    dated = visits.withColumn("exam", _date("examdate", "yyyy-M-d", "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"))
    days = dated.filter(F.col("exam").isNotNull() & F.col("dx").isNotNull()).groupBy("ptid", "exam").agg(
        F.min(F.struct("rid", "viscode", "dx")).alias("v"))
    known = days.groupBy("ptid").agg(F.collect_list(F.struct("exam", "v.rid", "v.viscode", "v.dx")).alias("_visits"))
    scans = scans.withColumn("scan_date", _date("acq_date", "M/d/yyyy", "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"))
    away = F.transform("_visits", lambda v: F.struct(
        F.abs(F.datediff(v["exam"], F.col("scan_date"))).alias("away"), v["exam"].alias("exam"), v["rid"].alias("rid"),
        v["viscode"].alias("viscode"), v["dx"].alias("dx")))
    near = scans.join(known, F.col("subject") == F.col("ptid"), "left").withColumn(
        "_near", F.when(F.col("scan_date").isNotNull(), F.array_min(away)))
    return near.select(
        "image_data_id", "subject", F.col("group").alias("grp"), "scan_date", F.col("_near.viscode").alias("viscode"),
        F.col("_near.dx").alias("dx"), F.datediff("_near.exam", "scan_date").alias("days"))


def dementia_survival(visits: DataFrame) -> DataFrame:
    """Kaplan-Meier share of subjects still free of dementia, by months since their first diagnosis.

    One row per first diagnosis and time with an event. Subjects who begin with dementia are left out.
    """
    severity = F.array_position(F.array(*map(F.lit, SEVERITY)), F.col("dx"))
    subjects = visits.filter(F.col("dx").isin(SEVERITY)).groupBy("rid").agg(
        F.min(F.struct("month", (-severity).alias("severity"), "dx")).alias("start"),
        F.min(F.when(F.col("dx") == SEVERITY[-1], F.col("month"))).alias("event"), F.max("month").alias("last"))
    times = subjects.filter(F.col("start.dx") != SEVERITY[-1]).groupBy(
        F.col("start.dx").alias("start_dx"), (F.coalesce("event", "last") - F.col("start.month")).alias("months"),
    ).agg(F.count(F.lit(1)).alias("n"), F.count("event").alias("events"))
    # These windows see one row per first diagnosis and month.
    by_time = Window.partitionBy("start_dx").orderBy("months")
    later = by_time.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = times.withColumn("at_risk", F.sum("n").over(later)).filter("events > 0")
    free = F.product(1 - F.col("events") / F.col("at_risk")).over(by_time)
    return at_risk.select("start_dx", "months", "at_risk", "events", free.alias("survival"))


def yearly_changes(visits: DataFrame, measures: list[str]) -> DataFrame:
    """Twelve times the least-squares slope on month of each subject's measures seen in two months or more."""
    lines = _long(visits, measures, "rid", "month").groupBy("rid", "measure").agg(
        F.count("value").alias("n"), F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.covar_pop(F.col("month").cast("double"), "value").alias("_cov"), F.var_pop("month").alias("_var"))
    return lines.filter("first_month < last_month").withColumn("yearly_change", 12 * F.col("_cov") / F.col("_var")).drop("_cov", "_var")


def normative_scores(baseline: DataFrame, measures: list[str]) -> DataFrame:
    """Each subject's measures against those expected of controls (label 0) of the same age and sex.

    ``expected`` is the controls' least-squares fit on age and sex, null if they do not determine
    it. ``z`` is in units of their residual deviation, null without one. Only a row of
    fitted values per measure is broadcast.
    """
    male = (F.col("ptgender") == "Male").cast("double").alias("male")
    rows = _long(baseline.filter(F.col("age").isNotNull() & F.col("ptgender").isin("Male", "Female")),
                 measures, "id", "label", F.col("age").cast("double").alias("age"), male)
    controls = rows.filter("label = 0")
    fit = controls.groupBy("measure").agg(
        *[F.avg(c).alias(f"mean_{c}") for c in ("age", "male", "value")],
        F.var_pop("age").alias("aa"), F.var_pop("male").alias("mm"), F.covar_pop("age", "male").alias("am"),
        F.covar_pop("age", "value").alias("av"), F.covar_pop("male", "value").alias("mv"))
    det = F.expr("aa * mm - am * am")
    fit = fit.withColumn("det", F.when(det > 1e-12 * F.col("aa") * F.col("mm"), det)).select(
        "measure", "mean_age", "mean_male", "mean_value",
        F.expr("(av * mm - mv * am) / det").alias("by_age"), F.expr("(mv * aa - av * am) / det").alias("by_male"))
    expected = F.expr("mean_value + by_age * (age - mean_age) + by_male * (male - mean_male)")
    fitted = rows.join(F.broadcast(fit), "measure", "left").withColumn("expected", expected)
    left = F.sum(F.pow(F.col("value") - F.col("expected"), 2))
    exact = left <= 1e-24 * F.sum(F.col("value") * F.col("value"))  # nothing but rounding is left
    spread = fitted.filter("label = 0").groupBy("measure").agg(
        F.when((F.count("expected") > 3) & ~exact, F.sqrt(left / F.nullif(F.count("expected") - 3, F.lit(0)))).alias("s"))
    return fitted.join(F.broadcast(spread), "measure", "left").select(
        "id", "measure", "value", "expected", ((F.col("value") - F.col("expected")) / F.col("s")).alias("z"))
