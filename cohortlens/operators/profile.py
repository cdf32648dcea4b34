"""Table profiles: shape, types, null and distinct counts, summaries, pruning lists.

Each profile is one or two aggregates over the table (partial aggregation per
task, one small result row), then reshaped to one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.ordering import join_per_group, prefix_sums

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _stack(row_df: DataFrame, names: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn one wide row with columns ``<field>__<i>`` into one row per column name."""
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(i).alias("position"),
            *[F.col(f"{f}__{i}").cast(t).alias(f) for f, t in fields.items()],
        )
        for i, name in enumerate(names)
    ]
    return row_df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def table_info(df: DataFrame) -> DataFrame:
    """Row count, Spark type and non-null count of every column, in table order."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(F.col(f"`{c}`")).alias(f"non_null__{i}") for i, c in enumerate(names)]
    wide = df.agg(*aggs)
    wide = wide.select(
        "*", *[F.col("rows").alias(f"rows__{i}") for i in range(len(names))],
        *[F.lit(df.schema[c].dataType.simpleString()).alias(f"data_type__{i}") for i, c in enumerate(names)],
    )
    out = _stack(wide, names, {"data_type": "string", "rows": "bigint", "non_null": "bigint"})
    return out.select("column_name", F.col("position").cast("int"), "data_type", "rows", "non_null")


def _is_missing(df: DataFrame, c: str):
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls (NaN included) per column and their share of all rows."""
    names = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_is_missing(df, c)).alias(f"nulls__{i}") for i, c in enumerate(names)],
    )
    wide = wide.select("*", *[(F.col(f"nulls__{i}") / F.col("_rows")).alias(f"share__{i}") for i in range(len(names))])
    return _stack(wide, names, {"nulls": "bigint", "share": "double"}).select("column_name", "nulls", "share")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-null values of every column (byte-exact strings)."""
    names = df.columns
    wide = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(f"distinct__{i}") for i, c in enumerate(names)])
    return _stack(wide, names, {"distinct": "bigint"}).select("column_name", "distinct")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def exact_quantiles(long_df: DataFrame, group_col: str, value_col: str, probs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation (position p * (n - 1), zero-based)
    per group of a long (group, value) table.

    Repeated values are counted first, so each distinct value is one row; prefix
    sums of those counts place every order statistic without a global sort.
    """
    vals = long_df.filter(F.col(value_col).isNotNull())
    counts = vals.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_c"))
    placed = prefix_sums(counts, [group_col], value_col, ["_c"])
    n = counts.groupBy(group_col).agg(F.sum("_c").alias("_n"))
    placed = join_per_group(placed, n, [group_col])
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        for side, fn in (("lo", F.floor), ("hi", F.ceil)):
            k = fn(pos)
            hit = (F.col("before__c") <= k) & (k < F.col("before__c") + F.col("_c"))
            aggs.append(F.max(F.when(hit, F.col(value_col))).alias(f"_{side}{i}"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"_frac{i}"))
    q = placed.groupBy(group_col).agg(*aggs)
    return q.select(
        group_col,
        *[
            (F.col(f"_lo{i}") + F.col(f"_frac{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
            for i in range(len(probs))
        ],
    )


def describe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of numeric columns."""
    cols = columns or numeric_columns(df)
    long_df = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value"))
            for c in cols
        ])).alias("r")
    ).select("r.*")
    basic = long_df.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long_df, "column_name", "value", [0.25, 0.5, 0.75])
    names = F.array(*[F.lit(c) for c in cols])
    order = df.sparkSession.range(1).select(
        F.posexplode(names).alias("_pos", "column_name")
    )
    out = order.join(basic, "column_name", "left").join(q, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"),
        "max",
    )


def prune_columns(df: DataFrame, max_null_share: float = 0.5) -> DataFrame:
    """Columns to drop: at most one distinct non-null value (single_valued) or a null
    share above ``max_null_share`` (null_heavy); single_valued wins.

    A first aggregate finds min, max and null counts of every column (min = max
    means one value); the exact distinct count is computed only for the columns
    flagged null-heavy.
    """
    names = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(names)],
        *[F.min(F.col(f"`{c}`")).alias(f"lo{i}") for i, c in enumerate(names)],
        *[F.max(F.col(f"`{c}`")).alias(f"hi{i}") for i, c in enumerate(names)],
    ).first()
    rows = wide["_rows"]
    flagged = []
    heavy = []
    for i, c in enumerate(names):
        share = (wide[f"n{i}"] / rows) if rows else 0.0
        lo, hi = wide[f"lo{i}"], wide[f"hi{i}"]
        if lo is None or lo == hi:
            flagged.append((c, "single_valued", 0 if lo is None else 1, float(share)))
        elif share > max_null_share:
            heavy.append((c, float(share)))
    if heavy:
        counts = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(f"d{i}") for i, (c, _) in enumerate(heavy)]).first()
        for i, (c, share) in enumerate(heavy):
            flagged.append((c, "null_heavy", int(counts[f"d{i}"]), share))
    schema = "column_name string, reason string, distinct bigint, null_share double"
    return df.sparkSession.createDataFrame(flagged, schema)


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every distinct value (null included) of each listed column with its row count."""
    long_df = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
            for c in columns
        ])).alias("r")
    ).select("r.*")
    return long_df.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def collapse_max(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` with every other column maximized on its own."""
    return df.groupBy(key).agg(*[F.max(F.col(f"`{c}`")).alias(c) for c in df.columns if c != key])
