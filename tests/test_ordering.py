import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.ordering import exact_sample, prefix_sums, row_rank, top_per_group


def _hot_rows(n=3000, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        g = None if i % 17 == 0 else ("a" if i % 3 else "b")
        v = 0.5 if i % 3 == 0 else float(rng.integers(0, 50)) / 50  # a third of rows share one value
        if i % 29 == 0:
            v = None
        rows.append((g, f"id{i:05d}", v))
    return rows


@pytest.mark.parametrize("parts", [1, 4, 13])
def test_row_rank_with_hot_value_and_null_group(spark, parts):
    rows = _hot_rows()
    df = spark.createDataFrame(rows, "g string, id string, v double").repartition(7)
    got = row_rank(df, ["g"], F.col("v"), [F.col("id")], partitions=parts).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "id", "v"])
    pdf["gk"] = pdf["g"].fillna("\u0000null")
    pdf = pdf.sort_values(["gk", "v", "id"], na_position="first")
    pdf["want"] = pdf.groupby("gk").cumcount()
    m = got.merge(pdf[["id", "want"]], on="id")
    assert len(m) == len(rows)
    assert (m["rank"] == m["want"]).all()


def test_row_rank_without_groups(spark):
    df = spark.createDataFrame([(f"k{i}", float(i % 4)) for i in range(100)], "id string, v double")
    got = row_rank(df, [], -F.col("v"), [F.col("id")], partitions=6).toPandas()
    assert sorted(got["rank"]) == list(range(100))
    top = got.sort_values("rank").head(25)
    assert (top["v"] == 3.0).all() and list(top["id"]) == sorted(top["id"])


def test_prefix_sums(spark):
    df = spark.createDataFrame([("x", float(i), i) for i in range(200)] + [("y", 1.0, 5)], "g string, k double, c long")
    got = {(r["g"], r["k"]): r["before_c"] for r in prefix_sums(df, ["g"], "k", ["c"], n_buckets=8).collect()}
    assert got[("x", 0.0)] == 0 and got[("x", 10.0)] == sum(range(10)) and got[("y", 1.0)] == 0


def test_top_per_group_and_sample(spark):
    df = spark.createDataFrame([("a" if i < 90 else "b", i) for i in range(100)], "g string, v int")
    top = top_per_group(df, ["g"], [F.col("v").desc()], 3).toPandas()
    assert sorted(top[top.g == "a"].v) == [87, 88, 89] and len(top[top.g == "b"]) == 3
    s1 = exact_sample(df, 10, 3, ["v"]).toPandas()
    s2 = exact_sample(df.repartition(5), 10, 3, ["v"]).toPandas()
    assert len(s1) == 10 and set(s1.v) == set(s2.v)


def test_rows_of_one_group_are_spread(spark):
    from cohortlens.operators.ordering import join_per_group, prefix_sums

    rows = spark.range(5000).selectExpr("if(id < 4990, 'hot', 'cold') AS g", "id AS k", "1L AS n")
    sizes = rows.groupBy("g").count()
    got = join_per_group(rows.hint("merge"), sizes, ["g"])
    assert got.columns == ["g", "k", "n", "count"]
    assert {(r["g"], r["count"]) for r in got.collect()} == {("hot", 4990), ("cold", 10)} and got.count() == 5000
    plan = got._jdf.queryExecution().toString()
    assert "hashpartitioning(g" in plan and "_copy" in plan.split("SortMergeJoin")[-1]
    before = prefix_sums(rows, ["g"], "k", ["n"]).collect()
    assert all(r.before_n == (r.k if r.g == "hot" else r.k - 4990) for r in before)
