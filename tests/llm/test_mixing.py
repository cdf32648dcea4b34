import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.mixing import apportion, document_mix, mix, mixed_texts, targets


def test_seats_go_to_the_highest_quotients():
    rng = random.Random(4)
    for _ in range(200):
        claims = {i: rng.choice([0, 1, 1, 5, rng.random() * 50]) for i in range(rng.randint(1, 8))}
        seats = rng.randint(0, 40)
        most = {i: rng.choice([1, 3, 99]) for i in claims}
        want = dict.fromkeys(claims, 0)
        for _ in range(seats):
            open_ = [i for i in claims if want[i] < most[i] and claims[i] > 0]
            if open_:
                want[max(open_, key=lambda i: (claims[i] / (2 * want[i] + 1), -i))] += 1
        got = apportion(claims, seats, most)
        assert sum(got.values()) == sum(want.values())
        assert got == want or sorted(claims[i] / (2 * n + 1) for i, n in got.items()) == pytest.approx(
            sorted(claims[i] / (2 * n + 1) for i, n in want.items()))


def test_targets_reshare_what_caps_leave():
    assert targets({"a": 100, "b": 100, "c": 100}, (3, 1, 2)) == {"a": 200.0, "b": pytest.approx(250 / 3), "c": pytest.approx(500 / 3)}
    assert targets({"a": 0, "b": 10}, (3, 1, 2)) == {"a": 0.0, "b": 15.0}
    assert targets({}, (3, 1)) == {}


def test_every_source_comes_near_its_target(spark, odd):
    for _ in range(2):  # the second run under another partitioning
        rows = document_mix(spark, odd).collect()
        seen = Counter(map(tuple, rows))
        sources = {}
        for r in rows:
            assert 0 <= r.taken <= 2 * r.size
            sources.setdefault((r.source_size, r.target), []).append(r)
        for (size, target), group in sources.items():
            assert sum(r.size for r in group) == size
            assert abs(sum(r.taken for r in group) - target) <= 40
            assert target <= 2 * size
        assert sum(t for _, t in sources) == pytest.approx(1.5 * sum(s for s, _ in sources))
        if _:
            assert seen == before
        before = seen
        spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()


def test_texts_hold_the_words_taken(spark):
    rows = [(i, f" w{i} " + "x\ny  z " * (i % 7), f"s{i % 3}", "clash") for i in range(90)] + [(None, None, None, "clash"), (90, "", "s9", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mixed_texts(docs)
    assert got.columns == docs.columns
    words = Counter()
    for r in got.collect():
        words[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
        assert dict((r[0], r[1]) for r in rows)[r.doc_id].startswith(r.text.rstrip())
    sized = docs.withColumn("n", F.regexp_count("text", F.lit("[^ \\t-\\r]+"))).fillna(0, "n")
    taken = {r.doc_id: r.mix_taken for r in mix(
        sized, F.col("source"), F.xxhash64("doc_id", "text"), F.col("n").cast("long"), shard_rows=20_000).collect()}
    assert {k: v for k, v in taken.items() if v} == dict(words)
    several = mix(sized, F.col("source"), F.xxhash64("doc_id"), F.col("n").cast("long"), shard_rows=7)
    assert abs(several.agg(F.sum("mix_taken")).first()[0] - 1.5 * sum(r.n for r in sized.collect())) < 16
    assert mixed_texts(docs.limit(0)).count() == 0
