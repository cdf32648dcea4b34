import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from cohortlens.llm.packing import NEW_WINDOW, pack, packed_documents, unpadded_lengths, window_ends
from cohortlens.llm.tokens import tokenizer_file


def _cost(ends, penalties, cuts, longest):
    at, total = 0, 0
    for cut in cuts:
        length = cut - at
        assert 0 < length <= longest
        total += NEW_WINDOW + penalties[ends.index(cut)] + (0 if length in unpadded_lengths(longest) else longest - length)
        at = cut
    return total


def test_windows_cost_least_among_all_choices():
    rng = random.Random(3)
    for _ in range(150):
        ends = np.cumsum([rng.randint(1, 12) for _ in range(rng.randint(1, 10))]).tolist()
        penalties = [rng.choice([0, 3, 9]) for _ in ends]
        got = window_ends(ends, penalties, 16)
        inner = ends[:-1]
        costs = []
        for pick in range(1 << len(inner)):
            cuts = [e for i, e in enumerate(inner) if pick >> i & 1] + ends[-1:]
            if all(b - a <= 16 for a, b in zip([0, *cuts], cuts)):
                costs.append(_cost(ends, penalties, cuts, 16))
        assert got[-1] == ends[-1]
        assert _cost(ends, penalties, got, 16) == min(costs)


def _check(docs, pieces, longest):
    """Every id lies in one piece, and sequences have no gap."""
    encoder = Tokenizer.from_file(tokenizer_file())
    texts = {r.doc_id: np.array(encoder.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4") for r in docs}
    at = dict.fromkeys(texts, 0)
    for p in sorted(pieces, key=lambda p: (str(p.doc_id), p.start)):
        ids = texts[p.doc_id]
        assert (p.start, p.doc_tokens) == (at[p.doc_id], len(ids))
        assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
        at[p.doc_id] += p.length
    assert at == {k: len(v) for k, v in texts.items()}
    sizes = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes.get(p.sequence_id, 0)
        sizes[p.sequence_id] = p.offset + p.length
    assert max(sizes.values()) <= longest
    return sizes


def test_odd_texts_in_small_blocks(spark):
    texts = ["One. Two! Three?", None, "", "no stop " * 400, "A sentence. " * 300, "x", "y. " * 90]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "id unknown.", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(2)
    _check(docs.collect(), pack(docs, tokenizer_file(), max_length=64, block_tokens=200).collect(), 64)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file()).count() == 0


def test_little_padding_on_the_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    sizes = _check(docs.collect(), packed_documents(spark, medium).collect(), 2048)
    padded = sum(0 if n & (n - 1) == 0 else 2048 - n for n in sizes.values())
    assert padded < 0.01 * sum(sizes.values())
