import corpus_pipeline


def test_every_stage_takes_effect(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    secret = docs.where("text rlike 'token = '").count()
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, medium).persist()
        counts.append(out.count())
        if name != "packing":
            assert out.columns == columns
            assert out.where("n_chars <> length(text)").count() == 0
        if name == "secrets":
            assert secret and out.where("text rlike 'token = '").count() == 0
        docs = out
    all_, good, single, redacted, mixed, pieces = counts
    assert all_ > good > single == redacted
    assert single < mixed <= 2 * single
    assert pieces > mixed


def test_empty_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small)
    assert docs.count() == 0
