from pyspark.sql import functions as F

from cohortlens.functions.scalars import (
    CENSOR_TOKENS,
    censored_to_null,
    one_hot_decode,
    recode,
    threshold_class,
)


def test_recode_keeps_unmapped_values(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "v int")
    got = [r["g"] for r in df.select(recode(F.col("v").cast("string"), {"0": "CN", "1": "AD"}).alias("g")).collect()]
    assert got == ["CN", "AD", "2", None]


def test_one_hot_decode_first_set(spark):
    df = spark.createDataFrame([(1, 0, 0), (0, 1, 1), (0, 0, 0), (None, None, 1)], "cn int, mci int, ad int")
    got = [r["g"] for r in df.select(one_hot_decode([("cn", "CN"), ("mci", "MCI"), ("ad", "AD")]).alias("g")).collect()]
    assert got == ["CN", "MCI", None, "AD"]


def test_censored_tokens_and_threshold(spark):
    df = spark.createDataFrame([("<8",), (">120",), ("23.5",), (" 7 ",), ("",), (None,)], "ptau string")
    got = [r["v"] for r in df.select(censored_to_null("ptau", CENSOR_TOKENS["ptau"]).alias("v")).collect()]
    assert got == [None, None, 23.5, 7.0, None, None]
    p = spark.createDataFrame([(0.5,), (0.5000001,), (None,)], "p double")
    assert [r["c"] for r in p.select(threshold_class("p").alias("c")).collect()] == [0, 1, None]
