"""Score texts with a Katz backoff model of word sequences, learned from the same corpus.

A word's probability after others is its Good-Turing discounted count there. What discounts
save, and one count set aside for the unseen, goes to words never seen there, in proportion to
their probability after one word less and exactly normalised.

Texts are held in blocks of numbered words, and Spark shuffles packed arrays instead of a row for each word:

1. Each block sends every different sequence once, with its count there, to a bucket that the
   sequence decides. So a frequent word costs a bucket no more than one entry from each block.
2. Buckets add up the counts and send the sums back to the blocks, which then know the
   probability of all words but those never seen after the words before them.
3. Only these need what their context leaves for the unseen. Spark sums that up by context and joins it to them.

Buckets, blocks and contexts are dealt to a few parts that are shuffled one after another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.storage import documents, stored_alone

DISCOUNTED = 5  # counts up to this are discounted
CHUNK = 1_000_000  # a block of texts ends once it has as many tokens,
NUMBERED = 1 << 18  # or as many different words
BUCKET = 2_000_000  # tokens of the corpus for each bucket of sequences
PARTS = 4  # only one part of the buckets, blocks or contexts is shuffled at a time

START, END = b"\r", b"\n"  # no word has white space
_NAME, _BUCKET, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xC2B2AE3D27D4EB4F)


def _tokens(text: str) -> list[bytes]:
    return [*text.encode().lower().split(), END]


def _small(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes each as the largest takes."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _wide(data: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that ``_small`` packed."""
    return np.frombuffer(data, f"u{len(data) // size}").astype(np.int64)


def _blocks(chunk: int, numbered: int):
    """Texts side by side, as numbers of the block's own list of words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh64_intdigest

        def flush() -> pd.DataFrame:
            ids, has_id, train, places = zip(*texts)
            return pd.DataFrame({
                "ids": [np.array(ids, np.int64).tobytes()], "has_id": [np.array(has_id, bool).tobytes()],
                "train": [np.array(train, bool).tobytes()], "sizes": [np.array([len(p) for p in places], np.int64).tobytes()],
                "names": [np.fromiter(map(xxh64_intdigest, words), np.uint64).tobytes()], "words": [np.concatenate(places).tobytes()],
                "n_tokens": [size], "n_learned": [sum(train)]})

        texts, words, size = [], defaultdict(), 0
        words.default_factory = words.__len__
        for batch in batches:
            for doc_id, has_id, train, text in zip(batch["doc_id"], batch["has_id"], batch["train"], batch["text"]):
                tokens = _tokens(text)
                texts.append((doc_id, has_id, train, np.fromiter(map(words.__getitem__, tokens), np.int32, len(tokens))))
                size += len(tokens)
                if size >= chunk or len(words) >= numbered:
                    yield flush()
                    texts, size = [], 0
                    words.clear()
        if texts:
            yield flush()

    return run


class _Block:
    """A block's tokens: the hash of each one's word, its place in its text, and whether it is learned from."""

    def __init__(self, row):
        self.sizes = np.frombuffer(row.sizes, np.int64)
        self.words = np.frombuffer(row.names, np.uint64)[np.frombuffer(row.words, np.int32)]
        self.place = np.arange(len(self.words)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.train = np.repeat(np.frombuffer(row.train, bool), self.sizes)

    def sequences(self, length: int, factor: np.uint64) -> np.ndarray:
        """A hash of the ``length`` words up to each token; another ``factor`` gives an independent one."""
        from xxhash import xxh64_intdigest

        out = np.zeros(len(self.words), np.uint64)
        for back in range(length - 1, -1, -1):
            word = np.roll(self.words, back)
            word[self.place < back] = xxh64_intdigest(START)
            out *= factor
            out ^= out >> np.uint64(32)
            out += word
            out *= _MIX
            out ^= out >> np.uint64(29)
        return out

    def buckets(self, length: int, n_buckets: int) -> np.ndarray:
        out = (self.sequences(length, _BUCKET) >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
        return out.astype(np.min_scalar_type(n_buckets))


def _different(names: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different sequence, by bucket and name, and which of them is at each place."""
    order = np.argsort(names)
    order = order[np.argsort(buckets[order], kind="stable")]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(names[order]) != 0) | (np.diff(buckets[order]) != 0)
    at = np.empty(len(order), np.int64)
    at[order] = np.cumsum(new) - 1
    return order[new], at


def _sent(order: int, n_buckets: int, part: range):
    """Each block's different sequences of up to ``order`` words in the buckets of ``part``, with their counts in training texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block, out = _Block(row), []
                for length in range(1, order + 1):
                    buckets = block.buckets(length, n_buckets)
                    here = np.flatnonzero((buckets >= part.start) & (buckets < part.stop))
                    names, buckets = block.sequences(length, _NAME)[here], buckets[here]
                    first, at = _different(names, buckets)
                    n = np.bincount(at, block.train[here], len(first))
                    names, ends = names[first], np.searchsorted(buckets[first], np.arange(part.start, part.stop + 1))
                    out += [(row.block, length, b, names[i:j].tobytes(), _small(n[i:j])) for b, i, j in zip(part, ends, ends[1:]) if i < j]
                yield pd.DataFrame(out, columns=["block", "length", "bucket", "names", "n"])

    return run


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each block's sequences twice their count in all blocks, plus one in a single block of those that have it.

    ``sizes`` tells of each bucket how many tokens and different sequences training has, and how many occur 1 to 6 times.
    """
    held = list(batches)
    for (length, bucket), rows in pd.concat(held).groupby(["length", "bucket"]) if held else ():
        sizes = [len(names) // 8 for names in rows["names"]]
        n = np.concatenate([_wide(n, size) for n, size in zip(rows["n"], sizes)])
        _, first, at = np.unique(np.frombuffer(b"".join(rows["names"]), np.uint64), return_index=True, return_inverse=True)
        total = np.bincount(at, n).astype(np.int64)
        counts = 2 * total[at]
        counts[first] += 1
        often = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
        yield pd.DataFrame({
            "block": rows["block"].to_numpy(), "length": length, "bucket": bucket, "size": sizes,
            "counts": [_small(c) for c in np.split(counts, np.cumsum(sizes)[:-1])],
            "sizes": [[int(total.sum()), int(often[1:].sum()), *often[1:-1].tolist()]] + [None] * (len(sizes) - 1)})


def discounts(counts: list[int]) -> list[float]:
    """Good-Turing discounts for counts of 1 to 5, from how many pairs occur 1 to 6 times.

    A discount that these numbers do not support (not above 0 and at most 1) is left at 1.
    """
    k, n = DISCOUNTED, [0, *counts]
    out = []
    for r in range(1, k + 1):
        rest = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
        d = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest != 1 else 1.0
        out.append(d if 0 < d <= 1 else 1.0)
    return out


#: Rows of what a block's scores are made of: a text, a token never seen after its context, or a context's share in this block.
TEXT, UNSEEN, CONTEXT = range(3)
SCORED = {
    "kind": "int", "block": "long", "text": "int", "context": "long", "doc_id": "long", "has_id": "boolean", "held_out": "boolean",
    "n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double", "saved": "double", "mass": "double"}


def _scored(order: int, n_buckets: int, n_events: int, n_learned: int, discount: dict[int, list[float]]):
    """Scores of each text but for the weights of contexts, the tokens that need one, and what these weights are made of."""

    def rows(kind: int, **columns: np.ndarray | int) -> pd.DataFrame:
        empty = {"boolean": False, "double": 0.0}
        return pd.DataFrame({name: columns.get(name, empty.get(of, 0)) for name, of in SCORED.items()} | {"kind": kind})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = _Block(row)
                text = np.repeat(np.arange(len(block.sizes)), block.sizes)
                for length in range(1, order + 1):
                    if length > 1:  # which shorter sequence, or start of a text, lies before each token
                        before = np.where(block.place > 0, np.roll(at, 1), len(first))
                        contexts = (np.append(names[first], np.uint64(0)) + np.uint64(length)).view(np.int64)
                        total = np.append(counts >> 1, n_learned)[before] + 1
                    names = block.sequences(length, _NAME)
                    first, at = _different(names, block.buckets(length, n_buckets))
                    counts = np.concatenate([_wide(f["counts"], f["size"]) for f in row.found if f["length"] == length])
                    n = (counts >> 1)[at]
                    if length == 1:
                        p = (n + 1) / n_events
                        score = base = np.log10(p)
                        known = n > 0
                        continue
                    kept = n * np.array([1.0, *discount[length], 1.0])[np.minimum(n, DISCOUNTED + 1)]
                    own = first[(counts & 1 == 1) & (counts > 1)]
                    add = lambda values: np.bincount(before[own], values, len(contexts))
                    some = np.flatnonzero(add(None))
                    yield rows(CONTEXT, context=contexts[some], saved=add((n - kept)[own])[some], mass=add(p[own])[some])
                    # After words that training never saw together, the shorter sequence decides alone.
                    unseen = np.flatnonzero((n == 0) & (total > 1))
                    yield rows(UNSEEN, block=row.block, text=text[unseen], context=contexts[before[unseen]])
                    p = np.where(n > 0, kept / total, p)
                    score = np.where(n > 0, np.log10(p), score - np.log10(total))
                add = lambda values: np.bincount(text, values, len(block.sizes))
                yield rows(TEXT, block=row.block, text=np.arange(len(block.sizes)), doc_id=np.frombuffer(row.ids, np.int64),
                           has_id=np.frombuffer(row.has_id, bool), held_out=~np.frombuffer(row.train, bool), n_tokens=block.sizes,
                           n_known=add(known).astype(np.int64), base_score=add(base), score=add(score))

    return run


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 2) -> DataFrame:
    """Log10 probabilities of all texts under a model learned from the rows where ``train`` holds.

    A-Z are lower-cased, words lie between blanks, and each text ends with a token of its own.
    The model has sequences of up to ``order`` words. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens of words seen in training), ``train_tokens``,
    ``base_score`` (single words, one added to each count) and ``score``.

    A null text has the end token alone; where ``train`` is null a row is held out; repeated
    rows count each. With nothing to learn from, all words are equally unknown. An empty
    table gives an empty result.
    """
    doc_id = F.col(id_col).cast("long")
    blocks = docs.select(
        F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNotNull().alias("has_id"), F.coalesce(train, F.lit(False)).alias("train"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInPandas(
        _blocks(CHUNK, NUMBERED), "ids binary, has_id binary, train binary, sizes binary, names binary, words binary, n_tokens long, n_learned long")
    blocks = stored_alone(blocks.withColumn("block", F.monotonically_increasing_id()).withColumn("part", (F.col("block") % PARTS).cast("int")),
                          "word-blocks", partitionBy="part")
    n_blocks, n_tokens, n_learned = blocks.agg(
        F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_learned"), F.lit(0))).first()

    each = 1 + n_tokens // (BUCKET * PARTS)
    found = reduce(DataFrame.unionByName, [stored_alone(
        blocks.mapInPandas(_sent(order, each * PARTS, range(i * each, (i + 1) * each)), "block long, length int, bucket int, names binary, n binary")
        .repartitionById(each, F.col("bucket") - i * each)
        .mapInPandas(_added, "block long, length int, bucket int, size int, counts binary, sizes array<long>")
        .withColumn("part", (F.col("block") % PARTS).cast("int")), "sequence-counts", partitionBy="part") for i in range(PARTS)])
    sizes = {r[0]: r[1:] for r in found.groupBy("length").agg(*[F.sum(F.col("sizes")[i]) for i in range(DISCOUNTED + 3)]).collect()}
    train_tokens, n_words = sizes[1][:2] if sizes else (0, 0)
    discount = {length: discounts(list(n[2:])) for length, n in sizes.items()}

    score = _scored(order, each * PARTS, train_tokens + n_words + 1, n_learned, discount)
    spread = lambda df, i: df.where(F.col("part") == i).repartition(1 + n_blocks // PARTS, "block")
    scored = reduce(DataFrame.unionByName, [stored_alone(
        spread(blocks, i).join(spread(found, i).groupBy("block").agg(
            F.sort_array(F.collect_list(F.struct("length", "bucket", "size", "counts"))).alias("found")), "block")
        .mapInPandas(score, ", ".join(f"{name} {kind}" for name, kind in SCORED.items()))
        .withColumn("part", F.pmod("context", F.lit(PARTS)).cast("int")), "block-scores", partitionBy="part") for i in range(PARTS)])

    weights = []
    for i in range(PARTS):
        here = scored.where(F.col("part") == i)
        weight = here.where(F.col("kind") == CONTEXT).groupBy("context").agg(
            F.log10((F.sum("saved") + 1) / (1 - F.sum("mass"))).alias("weight"))
        weights.append(stored_alone(here.where(F.col("kind") == UNSEEN).select("block", "text", "context").join(weight, "context")
                                    .groupBy("block", "text").agg(F.sum("weight").alias("weight")), "unseen-weights"))
    weights = reduce(DataFrame.union, weights).groupBy("block", "text").agg(F.sum("weight").alias("weight"))
    return scored.where(F.col("kind") == TEXT).join(weights, ["block", "text"], "left").select(
        F.when(F.col("has_id"), F.col("doc_id")).alias("doc_id"), "held_out", "n_tokens", "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", (F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a seventh of them, by a checksum of the id, is held out from learning."""
    return score_texts(documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
