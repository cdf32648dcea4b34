import math

import pytest

from cohortlens.plans import explore as X
from tests.oracle import assert_same, duck

CASES = [
    ("null_counts", X.null_counts, X.NULL_COUNTS_SQL),
    ("distinct_counts", X.distinct_counts, X.DISTINCT_COUNTS_SQL),
    ("describe", X.describe, X.DESCRIBE_SQL),
    ("global_stats", X.global_stats, X.GLOBAL_STATS_SQL),
    ("prune_columns", X.prune_columns, X.PRUNE_COLUMNS_SQL),
    ("distinct_values", X.distinct_values, X.DISTINCT_VALUES_SQL),
    ("group_counts", X.group_counts, X.GROUP_COUNTS_SQL),
    ("value_shares", X.value_shares, X.VALUE_SHARES_SQL),
    ("pivot_counts", X.pivot_counts, X.PIVOT_COUNTS_SQL),
    ("conditional_counts", X.conditional_counts, X.CONDITIONAL_COUNTS_SQL),
    ("ratio_to_control", X.ratio_to_control, X.RATIO_TO_CONTROL_SQL),
    ("shares_within_group", X.shares_within_group, X.SHARES_WITHIN_GROUP_SQL),
    ("group_mean_sd", X.group_mean_sd, X.GROUP_MEAN_SD_SQL),
    ("histogram", X.histogram, X.HISTOGRAM_SQL),
    ("equal_width_bins", X.equal_width_bins, X.EQUAL_WIDTH_BINS_SQL),
    ("density", X.density, X.DENSITY_SQL),
    ("linear_trend", X.linear_trend, X.LINEAR_TREND_SQL),
    ("pairwise_relations", X.pairwise_relations, X.PAIRWISE_RELATIONS_SQL),
    ("collapse_max", X.collapse_max, X.COLLAPSE_MAX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


def test_table_info(spark, medium):
    got = X.table_info(spark, medium).orderBy("position").collect()
    assert got[0]["column_name"] == "rid" and got[0]["data_type"] == "bigint"
    n = duck(medium, "SELECT count(*) AS n, count(mmse) AS m FROM clinical_visits").iloc[0]
    mm = [r for r in got if r["column_name"] == "mmse"][0]
    assert mm["rows"] == n["n"] and mm["non_null"] == n["m"]
    assert [r["position"] for r in got] == list(range(len(got)))


def test_quartiles_interpolate(spark):
    from cohortlens.operators.profile import describe

    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    r = describe(df).first()
    assert (r["count"], r["q25"], r["q50"], r["q75"]) == (4, 1.75, 2.5, 3.25)
    one = describe(spark.createDataFrame([(5.0,)], "v double")).first()
    assert one["std"] is None and one["q50"] == 5.0
    empty = describe(spark.createDataFrame([(None,)], "v double")).first()
    assert empty["count"] == 0 and empty["mean"] is None


def test_bootstrap_interval(spark, medium):
    got = X.group_mean_ci(spark, medium).toPandas()
    assert len(got) == 18
    for r in got.itertuples():
        if r.n < 2:
            assert r.ci_low is None or math.isnan(r.ci_low)
            continue
        assert r.ci_low <= r.mean <= r.ci_high
    want = duck(medium, f"WITH b AS ({__import__('cohortlens.plans.cohorts', fromlist=['x']).BASELINE_COHORT_SQL}) "
                "SELECT label, stddev_samp(mmse) AS sd, count(mmse) AS n, avg(mmse) AS m FROM b GROUP BY label")
    for w in want.itertuples():
        r = got[(got.label == w.label) & (got.measure == "mmse")].iloc[0]
        se = w.sd / math.sqrt(w.n)
        assert abs(r.ci_low - (w.m - 1.96 * se)) <= 0.5 * se
        assert abs(r.ci_high - (w.m + 1.96 * se)) <= 0.5 * se
