"""Remove passages of bytes that occur more than once anywhere in a corpus, by prefix doubling.

Prefix doubling names a string of 2 n bytes by the pair of its halves' names. Done for every
position of a corpus it would sort all positions several times. Here the rounds run on ever
fewer strings:

1. Every string of the removed length is filed under one of its own 32-byte pieces, the one
   with the smallest name. Neighbouring strings mostly share it, so a text falls into a few
   hundred-byte runs. Equal strings always meet under the same piece.
2. Spark groups the runs by that piece. A run whose piece is unique holds no repeat, and one
   that occurs again as a whole is all repeats; neither is looked at further.
3. Only runs that differ but share half a string next to their piece get their bytes back. Names double within each
   run until they span the full length, and Spark counts them: equal names are the repeats. So
   no task needs all runs of a piece, however many texts have it.

Names are 64-bit hashes instead of dense ranks, so they need no sort of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import documents, row_key, stored_alone

PIECE = 32
CHUNK = 2 << 20  # bytes named at once
_LETTERS = np.random.default_rng(400).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of pairs of names."""
    out = left * _LEFT
    out ^= out >> np.uint64(31)
    out += right
    out *= _RIGHT
    out ^= out >> np.uint64(29)
    return out


def names(data: np.ndarray, length: int) -> np.ndarray:
    """A name for the string of ``length`` bytes at each position of ``data``, doubling from single bytes."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    out, size = _LETTERS[data], 1
    while 2 * size <= length:
        out = _pair(out[:-size], out[size:])
        size *= 2
    return _pair(out[:len(data) - length + 1], out[length - size:]) if size < length else out


def runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops of runs of neighbouring strings filed under the same piece, the piece's name, and its place.

    ``data`` holds texts side by side that end at ``ends``; no string crosses an end. A run
    covers all bytes of its strings.
    """
    piece = names(data, PIECE)
    low = np.uint64(0xFFFFFFFF)
    smallest = (piece & ~low) | np.arange(len(piece), dtype=np.uint64)  # of equal names the first in a string
    span, size = length - PIECE + 1, 1
    if len(piece) < span:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, int)
    while 2 * size <= span:
        smallest = np.minimum(smallest[:-size], smallest[size:])
        size *= 2
    smallest = np.minimum(smallest[:len(piece) - span + 1], smallest[span - size:])
    place = (smallest & low).astype(np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    inside = text[:len(place)] == text[length - 1:length - 1 + len(place)]
    change = np.flatnonzero((np.diff(place) != 0) | (np.diff(text[:len(place)]) != 0)) + 1
    first = np.concatenate([[0], change])
    last = np.concatenate([change, [len(place)]])
    # Within one text, strings that fit come first; those that would cross its end are cut off.
    fits = np.concatenate([[0], np.cumsum(inside)])
    good = fits[last] - fits[first]
    first, good = first[good > 0], good[good > 0]
    return first, first + good + length - 1, piece[place[first]], place[first]


def _filed(length: int):
    """The runs of each text; ``after`` and ``before`` name the ``half`` bytes from their piece on and up to its end, 0 if the run has fewer.

    Next to the piece's own name, 32 bits are enough to tell most of them apart; a chance match only costs a look.
    """
    half = (length + PIECE) // 2

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh64_intdigest

        held, size = [], 0

        def flush() -> pd.DataFrame:
            joined = b"".join(part for _, _, part in held)
            ends = np.cumsum([len(part) for _, _, part in held])
            start, stop, piece, place = runs(np.frombuffer(joined, np.uint8), ends, length)
            part = np.searchsorted(ends, start, "right")
            shift = np.array([at for _, at, _ in held]) - (ends - np.diff(ends, prepend=0))
            bounds = list(zip(start.tolist(), stop.tolist(), place.tolist()))
            whole = np.array([xxh64_intdigest(joined[a:b]) for a, b, _ in bounds], np.uint64)
            after = np.array([xxh64_intdigest(joined[p:p + half]) | 1 if p + half <= b else 0 for _, b, p in bounds], np.uint64)
            before = np.array([xxh64_intdigest(joined[p + PIECE - half:p + PIECE]) | 1 if p + PIECE - half >= a else 0 for a, _, p in bounds], np.uint64)
            return pd.DataFrame({"key": np.array([k for k, _, _ in held])[part], "start": start + shift[part],
                                 "size": (stop - start).astype("int32"), "piece": piece.view("i8"), "whole": whole.view("i8"),
                                 "place": place + shift[part], "after": after.view("i8").astype("i4"), "before": before.view("i8").astype("i4")})

        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                data = text.encode()
                for at in range(0, max(1, len(data) - length + 1), CHUNK):  # a string lies whole in one part of a long text
                    held.append((key, at, data[at:at + CHUNK + length - 1]))
                    size += len(held[-1][2])
                    if size >= CHUNK:
                        yield flush()
                        held, size = [], 0
        if held:
            yield flush()

    return run


def _named(length: int):
    """The name and place of every string in the runs that ``wanted`` lists of a text."""

    def flush(held: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        key, start, parts = zip(*held)
        sizes = np.array([len(part) for part in parts])
        found = names(np.frombuffer(b"".join(parts), np.uint8), length)
        first, n = np.cumsum(sizes) - sizes, sizes - length + 1
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return pd.DataFrame({"name": found[np.repeat(first, n) + within].view("i8"), "key": np.repeat(key, n),
                             "start": np.repeat(start, n) + within})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for key, text, wanted in zip(batch["key"], batch["text"], batch["wanted"]):
                data = text.encode()
                for w in wanted:
                    held.append((key, w["start"], data[w["start"]:w["start"] + w["size"]]))
                    size += w["size"]
                    if size >= CHUNK // 8:
                        yield flush(held)
                        held, size = [], 0
        if held:
            yield flush(held)

    return run


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            data, at, kept, removed, n = text.encode(), 0, hashlib.sha256(), 0, 0
            end = -1
            for start, stop in ((s["start"], s["stop"]) for s in (spans if spans is not None else ())):
                if start > end:
                    n += 1
                if start > at:
                    kept.update(data[at:start])
                removed += max(0, stop - max(at, start))
                at = end = max(at, stop)
            kept.update(data[at:])
            rows.append((len(data), removed, n, kept.hexdigest()))
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True), out], axis=1)


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``key``, ``start``, ``stop``: bytes of ``text`` covered by strings of ``length`` that start anywhere else too.

    ``key`` tells texts apart; equal rows may share it. Spans of a text can overlap and repeat.
    """
    filed = stored_alone(docs.select("key", "text").mapInPandas(
        _filed(length), "key long, start long, size int, piece long, whole long, place long, after int, before int"), "runs")
    kinds = stored_alone(filed.groupBy("piece", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "size", "place", "after", "before")).alias("one")), "run-kinds")
    repeated = filed.join(kinds.where("n > 1").select("piece", "whole"), ["piece", "whole"]).select(
        "key", "start", (F.col("start") + F.col("size")).alias("stop"))
    # A string holds half of its bytes from its piece on, or else up to the piece's end. Where no other run has that half,
    # the string has no repeat.
    last, farthest = F.col("one.start") + F.col("one.size") - length, F.col("one.place") - (length - (length + PIECE) // 2)
    halves = F.array(
        F.struct(F.col("one.after").alias("half"), F.greatest("one.start", farthest).alias("first"), F.least("one.place", last).alias("last")),
        F.struct(F.col("one.before").alias("half"), F.col("one.start").alias("first"), F.least(farthest - 1, last).alias("last")))
    sides = kinds.select("piece", "one.key", F.posexplode(halves).alias("side", "of")).select("piece", "key", "side", "of.*").where("half != 0")
    shared = sides.groupBy("piece", "side", "half").agg(F.count("*").alias("kinds")).where("kinds > 1").drop("kinds")
    wanted = stored_alone(sides.where("first <= last").join(shared, ["piece", "side", "half"]).groupBy("key").agg(
        F.collect_list(F.struct(F.col("first").alias("start"), (F.col("last") - F.col("first") + length).cast("int").alias("size"))).alias("wanted")), "wanted-runs")
    named = docs.select("key", "text").join(wanted, "key").mapInPandas(_named(length), "name long, key long, start long")
    again = named.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    # Neighbouring strings have the same distance to their rank, which makes one span of them.
    rank = F.dense_rank().over(Window.partitionBy("key").orderBy("start"))
    partly = named.join(again, "name").select("key", "start", (F.col("start") - rank).alias("span")).groupBy("key", "span").agg(
        F.min("start").alias("start"), (F.max("start") + length).alias("stop")).drop("span")
    return stored_alone(repeated, "repeated-runs").unionByName(stored_alone(partly, "repeated-strings"))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each text, one row for each row of ``docs``, when repeated strings of ``length`` bytes go.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept_sha256``.
    Null texts are empty, texts shorter than ``length`` stay whole, equal rows repeat each
    other, and an empty table gives an empty result. Other columns play no part.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("key"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = stored_alone(repeated_spans(rows, length).groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")), "repeated-spans")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(spans, "key", "left").select("doc_id", "text", "spans").mapInPandas(
        _cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every byte of the documents that a repeated string of 400 bytes covers."""
    return remove_repeats(documents(spark, data_dir))
