import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import katz
from cohortlens.llm.katz import discounts, document_scores, score_texts


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


class Model:
    """The same model, token by token."""

    def __init__(self, texts):
        self.words, self.pairs, self.before = Counter(), Counter(), Counter()
        self.after = defaultdict(set)
        for text in texts:
            tokens = _tokens(text)
            self.words.update(tokens)
            for a, b in zip(["\r", *tokens], tokens):
                self.pairs[a, b] += 1
                self.before[a] += 1
                self.after[a].add(b)
        self.n = sum(self.words.values())
        sizes = Counter(self.pairs.values())
        self.discount = discounts([sizes[r] for r in range(1, 7)])

    def single(self, word):
        return (self.words[word] + 1) / (self.n + len(self.words) + 1)

    def given(self, before, word):
        def kept(w):
            c = self.pairs[before, w]
            return (c * self.discount[c - 1] if c <= 5 else c) / (self.before[before] + 1)

        if self.pairs[before, word]:
            return kept(word)
        seen = self.after[before]
        return (1 - sum(map(kept, seen))) / (1 - sum(map(self.single, seen))) * self.single(word)


def _check(got, rows, held_out):
    model = Model([t for i, t in rows if not held_out(i)])
    want = []
    for i, text in rows:
        tokens = _tokens(text)
        want.append((i, held_out(i), len(tokens), sum(model.words[t] > 0 for t in tokens), model.n,
                     sum(math.log10(model.single(t)) for t in tokens),
                     sum(math.log10(model.given(a, b)) for a, b in zip(["\r", *tokens], tokens))))
    key = lambda r: (str(r[0]), r[2], r[5])
    assert len(got) == len(want)
    for g, w in zip(sorted(map(tuple, got), key=key), sorted(want, key=key)):
        assert g[:5] == w[:5]
        assert g[5:] == pytest.approx(w[5:], rel=1e-9)
    return model


def test_odd_texts(spark):
    texts = ["a b c a b", "A b\tC d", None, "", "a b a b a b a b a b a b a b a b", "É é x\x0by", "c a b z new words", "z z", "b " * 3000] * 2
    rows = list(enumerate(texts)) + [(None, "a b c"), (3, "a b c"), (3, "a b c")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_tokens int").repartition(3)
    held_out = lambda i: i is None or i % 3 == 0
    model = _check(score_texts(docs, F.col("doc_id") % 3 != 0).collect(), rows, held_out)
    for before in ["a", "b", "\r", "never"]:  # all words and one unknown one
        assert sum(model.given(before, w) for w in [*model.words, "unknown"]) == pytest.approx(1)
    alone = score_texts(docs, F.lit(False)).collect()
    assert all(r.train_tokens == 0 and r.score == pytest.approx(0) for r in alone)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_no_task_gathers_a_frequent_word(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "b " * 50) for i in range(20)], "doc_id long, text string")
    plans, store = [], katz.stored_alone
    monkeypatch.setattr(katz, "stored_alone", lambda df, *a, **k: plans.append(df) or store(df, *a, **k))
    plans.append(score_texts(docs, F.lit(True)))
    plan = "".join(df._jdf.queryExecution().toString() for df in plans)
    assert "HashAggregate" in plan and "InPandas" in plan
    assert "GroupsInPandas" not in plan


def test_frequent_words_take_no_row_each(spark, monkeypatch):
    rows, store = [], katz.stored_alone

    def counted(df, *args, **options):
        table = store(df, *args, **options)
        rows.append(table.count())
        return table

    monkeypatch.setattr(katz, "stored_alone", counted)
    docs = spark.createDataFrame([(i, "a b " * 2000) for i in range(10)], "doc_id long, text string")
    assert sum(r.n_tokens for r in score_texts(docs, F.lit(True)).collect()) == 40_010
    assert sum(rows) < 1000


def test_many_blocks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(katz, "CHUNK", 40)
    monkeypatch.setattr(katz, "BUCKET", 20)
    rows = [(i, " ".join("abcdefghijkl"[(i * k + k * k // 3) % (3 + i % 10)] for k in range(i % 13))) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    _check(score_texts(docs, F.col("doc_id") % 4 != 0).collect(), rows, lambda i: i % 4 == 0)


def test_three_words_back_off_twice(spark, monkeypatch):
    monkeypatch.setattr(katz, "NUMBERED", 3)  # most words go by their hash
    rows = [(i, " ".join("abcdefgh"[(i * k * k + i // 3) % 8] for k in range(1 + i % 9))) for i in range(60)]
    learned = [_tokens(text) for i, text in rows if i % 4]
    counts = [Counter(tuple((["\r"] * n + t)[i:i + n + 1]) for t in learned for i in range(len(t))) for n in range(3)]
    discount = []
    for seen in counts:
        sizes = Counter(seen.values())
        discount.append(discounts([sizes[r] for r in range(1, 7)]))
    n_events = sum(counts[0].values()) + len(counts[0]) + 1

    def p(*words):
        n = len(words) - 1
        if n == 0:
            return (counts[0][words] + 1) / n_events
        after = {w: c for w, c in counts[n].items() if w[:-1] == words[:-1]}
        kept = {w: (c * discount[n][c - 1] if c <= 5 else c) / (sum(after.values()) + 1) for w, c in after.items()}
        if words in kept:
            return kept[words]
        return (1 - sum(kept.values())) / (1 - sum(p(*w[1:]) for w in after)) * p(*words[1:])

    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 4 != 0, order=3).collect()
    assert len(got) == len(rows)
    for r in got:
        t = ["\r", "\r", *_tokens(dict(rows)[r.doc_id])]
        assert r.score == pytest.approx(sum(math.log10(p(*t[i:i + 3])) for i in range(len(t) - 2)), rel=1e-9)


def test_all_documents(spark, small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    got = document_scores(spark, small).collect()
    _check(got, rows, lambda i: zlib.crc32(str(i).encode()) % 7 == 2)
    held = [r for r in got if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)
