import re

import pytest

from cohortlens.llm.quality import COUNTS, Rule, document_quality, keep_good, score

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    """The counts of one text, written out directly."""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def _check(got, texts):
    for r in got:
        want = _counts(texts[r.doc_id] or "")
        assert tuple(r[c] for c in COUNTS[:1] + COUNTS[1:]) == want, r.doc_id
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_counts_of_odd_texts(spark):
    eight = "one two three four five six seven eight"
    texts = [None, "", " \n\t ", "a", "a " * 7, "a " * 8, "a " * 9, eight, f"{eight} {eight}", f"{eight} x {eight} y {eight}",
             "same line\nsame line\n same line\n\n\nother", "\x0bv\x0cf\rr\x85n b 日本 é#*$%&|<>", "word " * 30000,
             " ".join(map(str, range(50000))), f"{eight} nine {eight[:-5]} {eight} nine"]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = score(docs).collect()
    assert len(got) == len(texts)
    _check(got, dict(enumerate(texts)))


def test_all_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in docs.collect()}
    _check(score(docs.select("doc_id", "text")).collect(), texts)


def test_rules_are_a_table(spark):
    text = " ".join(f"word{i} the" for i in range(40))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert score(docs).first().kept
    assert not score(docs, (Rule("n_words", least=81),)).first().kept
    assert score(docs, (Rule("n_words", least=80, most=80),)).first().kept
    assert score(docs.limit(0)).count() == 0


def test_languages_without_listed_function_words(spark):
    russian = " ".join(f"{w}{i}" for i in "абвгд" for w in ("слово", "город", "река", "дом", "лес"))
    polish = " ".join(f"{w}{i}" for i in "abcde" for w in ("miasto", "rzeka", "dom", "las", "most"))
    rows = [(1, russian, "ru"), (2, russian, None), (3, polish, "pl"), (4, polish, "en"), (5, polish, "de-AT"), (6, polish, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_good(docs).collect()) == [1, 2, 3]
    assert [r.doc_id for r in score(docs.drop("lang")).where("kept").orderBy("doc_id").collect()] == [1, 2]


@pytest.mark.parametrize("label", [0, 1])
def test_clean_documents_stay_and_junk_goes(spark, medium, label):
    labels = spark.read.parquet(f"{medium}/labels.parquet").where(f"quality = {label}")
    rows = document_quality(spark, medium).join(labels, "doc_id").collect()
    share = sum(r.kept for r in rows) / len(rows)
    assert share > 0.97 if label else share < 0.5


def test_kept_rows_have_their_own_columns(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert kept.exceptAll(docs).count() == 0
