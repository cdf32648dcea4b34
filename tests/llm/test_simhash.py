import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cohortlens.llm.components import components
from cohortlens.llm.simhash import anchors, fingerprint, fingerprints, keep_one_of_each, linked, near_groups


def _groups(nodes, links):
    """Smallest node each node is connected to, by plain union and find."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = np.random.default_rng(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(0, i) for i in range(1, 60)] + [(7, 7), (3, 0), (-5, 200), (200, 200)]
    links += [tuple(map(int, x)) for x in rng.integers(300, 420, (60, 2))]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == _groups(nodes, [x for x in links if x[0] != x[1]])
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_counts_every_shingle():
    for text in [None, "", " \t", "One", "one TWO three", "a b c d e f", "É é İ x\x0by\x85z", "word " * 70000, "p q r s p q r s"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert fingerprint(text) == want, text


def test_near_parts_share_an_anchor():
    rng = np.random.default_rng(2)
    for _ in range(300):
        x = int(rng.integers(0, 1 << 31))
        y = x
        for bit in rng.choice(31, rng.integers(0, 3), replace=False):
            y ^= 1 << int(bit)
        index, words = anchors(np.array([x, y], "<u8"))
        assert set(words[index == 0]) & set(words[index == 1])
        assert len(words) <= 32


def _planted(rng, n):
    """Made-up fingerprints: random ones, and chains and clouds of near ones."""
    fps = [int(x) for x in rng.integers(0, 1 << 63, n, dtype=np.uint64)]
    for _ in range(3 * n):
        x = fps[int(rng.integers(0, len(fps)))] if rng.random() < 0.5 else fps[0]
        for bit in rng.choice(64, rng.integers(0, 7), replace=False):
            x ^= 1 << int(bit)
        fps.append(x)
    return fps


@pytest.mark.parametrize("crowd", [1 << 14, 20])
def test_groups_equal_brute_force(spark, crowd):
    fps = [0, 0, 3, *_planted(np.random.default_rng(3), 120)]
    signed = np.array(fps, "<u8").view("<i8").tolist()
    rows = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fp long")
    got = {r.doc_id: r.component_id for r in near_groups(rows, 4, crowd).collect()}
    links = [(i, j) for i, a in enumerate(fps) for j, b in enumerate(fps[:i]) if (a ^ b).bit_count() <= 4]
    assert got == _groups(range(len(fps)), links)
    a, b = linked(np.array(fps, "<u8"), 4)
    assert len(a) == len(set(fps)) - len(set(_groups(range(len(fps)), links).values()))


def test_one_row_of_each_group_stays(spark):
    base = " ".join(f"w{i}" for i in range(3000))
    rows = [(4, base, "x"), (2, base + " tail", "x"), (2, base + " tail", "x"), (9, "another text " * 9, "y"), (None, base, "z"),
            (None, "unnamed words here today", "z"), (None, "unnamed words here today", "z"), (5, None, "n"), (6, "", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = keep_one_of_each(docs)
    assert got.columns == docs.columns
    assert sorted((str(r.doc_id), (r.text or "")[:7]) for r in got.collect()) == [
        ("2", "w0 w1 w"), ("5", ""), ("9", "another"), ("None", "unnamed")]
    assert keep_one_of_each(docs.limit(0)).count() == 0
    assert fingerprints(docs).count() == len(rows)
