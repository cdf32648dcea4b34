import hashlib
import random

import pytest

from cohortlens.llm import repeats
from cohortlens.llm.repeats import documents_without_repeats, remove_repeats


def _expected(rows, length):
    """Removed bytes from a table of all strings of the length."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = {}
    for _, data in texts:
        for a in range(len(data) - length + 1):
            seen[data[a:a + length]] = seen.get(data[a:a + length], 0) + 1
    out = []
    for i, data in texts:
        gone = bytearray(len(data))
        for a in range(len(data) - length + 1):
            if seen[data[a:a + length]] > 1:
                gone[a:a + length] = b"\1" * length
        spans = sum(1 for a, b in zip(b"\0" + gone, gone) if b and not a)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        out.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def _made_up(rng):
    """Random texts that share, repeat and overlap passages of lengths around the threshold."""
    def words(n):
        return "".join(rng.choice("abcdé ") for _ in range(n))

    shared = [words(n) for n in (30, 39, 40, 41, 60, 150)]
    rows = [(i, "".join(rng.choice([words(rng.randint(1, 60)), rng.choice(shared)]) for _ in range(rng.randint(1, 9)))) for i in range(60)]
    rows += [(60, "a" * 39), (61, "a" * 40), (62, "b" * 41), (63, "ab" * 60), (64, None), (65, ""), (66, shared[5] * 2), (66, shared[5] * 2)]
    return rows + [(70 + i, rows[0][1]) for i in range(5)]


@pytest.mark.parametrize("chunk", [2 << 20, 100])
def test_equals_a_table_of_all_strings(spark, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    rows = _made_up(random.Random(chunk))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string").repartition(3)
    assert sorted((tuple(r) for r in remove_repeats(docs, 40).collect()), key=str) == _expected(rows, 40)
    if chunk > 100:
        assert remove_repeats(docs.limit(0), 40).count() == 0


def test_no_task_gathers_the_runs_of_a_piece(spark):
    rng = random.Random(3)
    line = "a line of a licence that many texts have"  # made up, and shorter than what is removed
    words = lambda: "".join(rng.choice("abcdef ") for _ in range(50))
    rows = [(i, words() + line + words()) for i in range(200)] + [(200 + i, words() + line + " again, to the end") for i in range(3)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 48)
    assert "REPARTITION_BY_COL" not in got._jdf.queryExecution().toString()
    assert sorted((tuple(r) for r in got.collect()), key=str) == _expected(rows, 48)


def test_all_documents(spark, small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    assert sorted((tuple(r) for r in documents_without_repeats(spark, small).collect()), key=str) == _expected(rows, 400)
