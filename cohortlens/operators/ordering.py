"""Order-dependent operators that stay distributed.

A window with no partition key (or a few large ones) runs in a single task. The
operators here avoid that. Running sums cut rows into value-range buckets whose
bounds come from an approximate quantile sketch, order each bucket on its own,
and add bucket offsets from a small per-bucket total table; repeated keys are
collapsed to one row with a count first, so a value held by a large share of
rows costs one row. Ranks range-partition on the full order and add per-task
offsets. Exact results follow, with work spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

DEFAULT_BUCKETS = 64


def _group_key(df: DataFrame, group_cols: list[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def join_per_group(df: DataFrame, per_group: DataFrame, group_cols: list[str], how: str = "inner") -> DataFrame:
    """Attach ``per_group``, which has one row per group, to all rows of ``df``.

    Each group's row is copied once for each shuffle partition and rows are dealt to the copies
    by their content, so that a group with most of the rows is spread over all tasks.
    """
    copies = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = per_group.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    dealt = df.withColumn("_copy", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(copies)).cast("int"))
    return dealt.join(spread, [*group_cols, "_copy"], how).drop("_copy")


def with_buckets(df: DataFrame, group_cols: list[str], key: str, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_bucket``: a value-range bucket of numeric ``key`` within each group,
    non-decreasing in ``key``."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(key).cast("double"), probs, 10000).alias("_bounds")
    )
    k = F.col(key).cast("double")
    return join_per_group(df, bounds, group_cols).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < k))
    ).drop("_bounds")


def prefix_sums(
    df: DataFrame,
    group_cols: list[str],
    key: str,
    sum_cols: list[str],
    n_buckets: int | None = None,
) -> DataFrame:
    """For each row add ``before_<c>``: the sum of ``c`` over rows of the same group
    with a strictly smaller ``key``. ``key`` must be numeric and unique per group
    (aggregate repeated keys first).

    ``n_buckets`` value ranges per group (default: the session's shuffle partition
    count, at least 64) keep each ordered window a small share of the group.
    """
    if n_buckets is None:
        n_buckets = max(DEFAULT_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    df, groups = _group_key(df, group_cols)
    b = with_buckets(df, groups, key, n_buckets)
    local_w = Window.partitionBy(*groups, "_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumns({f"_local_{c}": F.coalesce(F.sum(c).over(local_w), F.lit(0)) for c in sum_cols})
    totals = b.groupBy(*groups, "_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    off_w = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_tot_{c}").over(off_w), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    out = local.join(offsets, [*groups, "_bucket"]).withColumns(
        {f"before_{c}": F.col(f"_off_{c}") + F.col(f"_local_{c}") for c in sum_cols}
    )
    drop = ["_bucket"] + [f"_local_{c}" for c in sum_cols] + [f"_off_{c}" for c in sum_cols]
    if not group_cols:
        drop.append("_all")
    return out.drop(*drop)


def row_rank(
    df: DataFrame,
    group_cols: list[str],
    key: Column,
    tiebreak: list[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Zero-based position of every row within its group, ordered by numeric ``key``
    ascending (nulls first) and then ``tiebreak``; ranks are 0..n-1 without gaps.

    Rows are range-partitioned on the whole order (group, key, tiebreak), so a
    group or a single key value holding a large share of all rows is spread over
    many tasks instead of landing in one. Each task sorts its range and numbers
    its rows; a count per (task, group) then gives every range its offset within
    the group. That table has at most one row per task and group boundary, so only
    it, never a raw row, is ordered across tasks. The numbered rows are
    checkpointed once (an eager job) before the counts are taken.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_key", key.cast("double"))
    order = [*[F.col(g).asc_nulls_first() for g in group_cols], F.col("_key").asc_nulls_first(), *tiebreak]
    ranged = (
        keyed.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
    )
    # The numbering depends on how rows fell into tasks, so it is materialized
    # once in the shared checkpoint folder; the per-task counts and the rows then
    # read the same numbers even if a task is recomputed after an executor loss.
    ranged = cut_lineage(ranged.drop("_key"))
    runs = ranged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    runs = runs.select("_pid", "_m0", "_off", *[F.col(g).alias(f"_g_{g}") for g in group_cols])
    if not group_cols:
        runs = F.broadcast(runs)  # one row per task of the range shuffle
    cond = F.col("_pid") == F.col("_rpid")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    out = ranged.join(runs.withColumnRenamed("_pid", "_rpid"), cond)
    return out.withColumn(name, F.col("_off") + F.col("_mid") - F.col("_m0")).drop(
        "_mid", "_pid", "_rpid", "_m0", "_off", *[f"_g_{g}" for g in group_cols]
    )


def top_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with a zero-based position.

    ``row_number() < k`` is planned with a partial group limit before the shuffle,
    so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w) - 1).filter(F.col(name) < k)


def seeded_hash(seed: int, *cols) -> Column:
    """A reproducible 64-bit pseudo-random key from a seed and key columns."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def exact_sample(df: DataFrame, n: int, seed: int, key_cols: list[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen by a seeded hash of ``key_cols``.

    The same seed and rows give the same sample under any partitioning; the
    ordered limit keeps at most ``n`` rows per task before the final merge.
    """
    h = seeded_hash(seed, *[F.col(c) for c in key_cols])
    return df.withColumn("_h", h).orderBy("_h", *key_cols).limit(n).drop("_h")
