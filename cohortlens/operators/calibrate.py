"""Isotonic calibration: the non-decreasing step function of a score that fits 0/1 outcomes best.

Neighbouring values are pooled while their means fall (pool adjacent violators). Pooling can be done in
parts: first within ranges of the score, one task each, then over the pools that are left. Pools of 0/1
outcomes have different means, and there are few fractions with small denominators, so n rows leave
on the order of n^(2/3) pools at most; these fit in one task for each group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import stored_table


def pooled(values: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Pools of (rows, positives) pairs in order: each as rows, positives and how many pairs it holds."""
    pools: list[list[int]] = []
    for n, positives in values:
        pools.append([n, positives, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return pools


def _with_pools(part: pd.DataFrame) -> pd.DataFrame:
    """Adds each row's ``pool``, numbered by its first row's ``score``, and the pool's counts."""
    pools = pooled(zip(part["n"].tolist(), part["positives"].tolist()))
    n, positives, size = zip(*pools)
    at = pd.Series(range(len(pools))).repeat(size).to_numpy()
    first = pd.Series(size).cumsum().shift(fill_value=0).to_numpy()
    return part.assign(pool=part["score"].to_numpy()[first[at]], pool_n=[n[i] for i in at], pool_positives=[positives[i] for i in at])


def isotonic(df: DataFrame, group: str, score: str, outcome: str, name: str = "calibrated") -> DataFrame:
    """``df`` with ``name``: per ``group``, the non-decreasing function of ``score`` nearest to ``outcome`` (0 or 1) in squares.

    Every row weighs the same; equal scores get equal values. Rows with a null score, outcome or group are left out.
    """
    rows = df.where(F.col(score).isNotNull() & F.col(outcome).isNotNull() & F.col(group).isNotNull())
    value = F.col(score).cast("double") + F.lit(0.0)  # so that both zeros are one value
    points = rows.groupBy(F.col(group).alias("group"), value.alias("score")).agg(
        F.count("*").alias("n"), F.sum(F.col(outcome).cast("long")).alias("positives"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = points.repartitionByRange(parts, "group", "score").sortWithinPartitions("group", "score")

    def pool_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.concat([*batches, pd.DataFrame({"group": [], "score": [], "n": [], "positives": []})[:0]])  # one range of scores
        for _, part in held.groupby("group", sort=False):
            yield _with_pools(part)

    kind = points.schema["group"].dataType.simpleString()
    local = stored_table(ranged.mapInPandas(
        pool_ranges, f"group {kind}, score double, n long, positives long, pool double, pool_n long, pool_positives long"), "pools")
    pools = local.groupBy("group", "pool").agg(F.max("pool_n").alias("n"), F.max("pool_positives").alias("positives"))

    def pool_all(part: pd.DataFrame) -> pd.DataFrame:
        part = _with_pools(part.rename(columns={"pool": "score"}).sort_values("score"))
        return pd.DataFrame({"group": part["group"], "pool": part["score"], "value": part["pool_positives"] / part["pool_n"]})

    final = pools.groupBy("group").applyInPandas(pool_all, f"group {kind}, pool double, value double")
    values = local.select("group", "score", "pool").join(final, ["group", "pool"]).select(
        F.col("group").alias("_group"), F.col("score").alias("_score"), F.col("value").alias(name))
    return rows.join(values, (F.col(group) == F.col("_group")) & (value == F.col("_score"))).drop("_group", "_score")
