import zlib

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from cohortlens.llm.storage import make_folder
from cohortlens.llm.token_files import TokenFile, read_token_files, token_file, write_token_files
from cohortlens.llm.tokens import WordEncoder, tokenizer_file


def test_file_gives_back_every_id_and_range():
    rng = np.random.default_rng(5)
    for n in (0, 1, 511, 512, 513, 5000):
        ids = (rng.integers(0, 2**32, n, dtype=np.uint64) >> rng.integers(0, 33, n).astype(np.uint64)).astype("<u4")
        file = TokenFile(token_file(ids, np.array([0, n]), pd.Series([3], dtype="Int64")))
        assert [file.token(i) for i in range(n)] == ids.tolist()
        for a, b in [(0, n), (n // 3, n // 2), (n, n), (n // 2, n)]:
            assert file.tokens(a, b).tolist() == ids[a:b].tolist()


def test_cached_words_give_the_ids_of_whole_texts():
    encoder = WordEncoder(tokenizer_file(), keep=20)  # so small that it is emptied on the way
    texts = ["don't I'LL x", "ΑΣ Σ. ΟΔΥΣΣΕΥΣ", "a\x1cb\x85c d\tq", "<|endoftext|> x", "É. İstanbul 123abc", "  ", "\n\n", "",
             "가 ́a", "日本語。 a_b c-d, x... (y)", "ſs K Å", "w" * 9000 + " end!!", "Tail,, TAIL,, tail"]
    for text in texts:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def test_round_trip_in_order_of_id(spark):
    rows = [(9, "The last one.", 1), (2, None, 1), (2, "two words", 1), (2, "two words", 1), (5, "", 1), (None, "no id", 1),
            (7, "long " * 20000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    got = read_token_files(write_token_files(docs, make_folder(spark, "t"), tokenizer_file())).orderBy("start").collect()
    encoder = Tokenizer.from_file(tokenizer_file())
    ids = {r[:2]: encoder.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in rows}
    want = sorted(((i is not None, i or 0), len(v), zlib.crc32(np.array(v, "<u4").tobytes()))
                  for (i, _), v in [(r[:2], ids[r[:2]]) for r in rows])
    assert sorted(((r.doc_id is not None, r.doc_id or 0), r.n_tokens, r.ids_crc32) for r in got) == want
    assert [r.doc_id for r in got] == [None, 2, 2, 2, 5, 7, 9]
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(docs, make_folder(spark, "t"), tokenizer_file())).count() == 0
