"""Near-duplicate texts by SimHash fingerprints that meet at anchor points of a covering code.

Two of a fingerprint's 31-bit parts are looked at. If two fingerprints differ in at most
four bits, they differ in at most two within one of the parts. The Hamming code of length 31
covers all 31-bit words with radius 1: the point midway between two such parts has a code
word next to it, which is then at most two bits from both. So each part is sent to every
anchor (code word) within the covering radius plus half the threshold, sixteen at most, and
fingerprints are compared with those at the same anchor only. No pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.storage import documents, row_key, stored

PART = 31
LOW = np.uint64((1 << PART) - 1)
CROWD = 1 << 14  # fingerprints at one anchor that one task compares; more are dealt to several


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the text's word shingles: a bit is set if most shingles' hashes have it set."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    first = min(shingle, len(words)) - 1
    starts = [0, *(stops[:len(words) - first - 1] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops[first:].tolist())], "<u8")
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``key`` (of id and text) and the signed 64-bit fingerprint ``fp`` of every row, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], "<u8").view("<i8")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], pa.array(fps)], ["doc_id", "key", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    return stored(rows.mapInArrow(run, "doc_id long, key long, fp long"), "fingerprints")


def anchors(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code words within two bits of each 31-bit part: the part's index and the code word.

    The syndrome of a part is the XOR of the places (1 to 31) of its set bits. Zero means a
    code word; otherwise flipping bits whose places give the syndrome leads to one.
    """
    syndrome = np.zeros(len(parts), np.uint64)
    for place in range(1, PART + 1):
        syndrome ^= (parts >> np.uint64(place - 1) & np.uint64(1)) * np.uint64(place)
    one = np.uint64(1)
    index, words = [np.arange(len(parts))], [np.where(syndrome > 0, parts ^ (one << (np.maximum(syndrome, one) - one)), parts)]
    for place in range(1, PART + 1):
        other = syndrome ^ np.uint64(place)
        i = np.flatnonzero((syndrome > 0) & (other > place))
        index.append(i)
        words.append(parts[i] ^ (one << np.uint64(place - 1)) ^ (one << (other[i] - one)))
    return np.concatenate(index), np.concatenate(words)


def _at_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fps = batch["fp"].to_numpy("<i8").view("<u8")
        for part in (0, 1):
            index, words = anchors(fps >> np.uint64(part * PART) & LOW)
            yield pd.DataFrame({"anchor": (words << np.uint64(1) | np.uint64(part)).astype("<i8"), "fp": fps[index].view("<i8")})


def linked(fps: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what pairs at most ``most`` bits apart connect: one fewer than each group has members."""
    left, ends = np.unique(fps), [[], []]
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= most
            if near.any():
                ends[0].append(np.full(near.sum(), one))
                ends[1].append(left[near])
                reached.extend(left[near])
                left = left[~near]
    return tuple(np.concatenate(e) if e else np.zeros(0, "<u8") for e in ends)


def _compare(most: int, crowd: int):
    """Compares fingerprints that lie at one anchor, which Spark has sorted side by side."""

    def links(keys: np.ndarray, fps: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
        sizes = np.diff(starts, append=len(keys))
        a, b, n = [], [], np.repeat(sizes, sizes)
        small = n <= 16
        for step in range(1, 16):  # all small groups at once, by the distance between rows
            same = small[step:] & (keys[step:] == keys[:-step])
            i = np.flatnonzero(same)
            i = i[np.bitwise_count(fps[i] ^ fps[i + step]) <= most]
            a.append(fps[i])
            b.append(fps[i + step])
        crowded = []
        for start, size in zip(starts[sizes > 16].tolist(), sizes[sizes > 16].tolist()):
            if size > crowd:
                crowded.append(slice(start, start + size))
                continue
            x, y = linked(fps[start:start + size], most)
            a.append(x)
            b.append(y)
        a, b = np.concatenate(a), np.concatenate(b)
        out = [pd.DataFrame({"a": a.view("<i8"), "b": b.view("<i8"), "anchor": pd.array([None] * len(a), "Int64"), "size": 0})]
        out += [pd.DataFrame({"a": fps[s].view("<i8"), "b": fps[s].view("<i8"), "anchor": pd.array(keys[s], "Int64"),
                              "size": s.stop - s.start}) for s in crowded]
        return pd.concat(out)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, fps = np.zeros(0, "<i8"), np.zeros(0, "<u8")
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            k, f = batch["anchor"].to_numpy("<i8"), batch["fp"].to_numpy("<i8").view("<u8")
            if not len(k):
                continue
            held.append((k, f))
            if held[0][0][0] == k[-1] or sum(len(x) for x, _ in held) < 1 << 17:
                continue  # one anchor so far, or few rows
            keys, fps = (np.concatenate(x) for x in zip(*held))
            last = int(np.searchsorted(keys, keys[-1]))
            held = [(keys[last:], fps[last:])]
            yield links(keys[:last], fps[:last])
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    return run


def near_links(fps: DataFrame, most: int = 4, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``fp`` that connect all those at most ``most`` bits apart.

    An anchor with more than ``crowd`` fingerprints is cut into blocks, and every pair of
    blocks is compared in a group of its own.
    """
    if most > 5:
        raise ValueError("anchors at two bits from each part find distances up to 5")
    schema = "a long, b long, anchor long, size long"
    placed = fps.mapInPandas(_at_anchors, "anchor long, fp long")
    found = stored(placed.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_compare(most, crowd), schema), "near")
    blocks = F.ceil(2 * F.col("size") / crowd).cast("int")
    mine = F.pmod(F.xxhash64("a"), blocks).cast("int")
    other = found.where("size > 0").select(
        "anchor", F.col("a").alias("fp"), mine.alias("mine"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    cells = other.select(F.xxhash64("anchor", F.least("mine", "other"), F.greatest("mine", "other")).alias("anchor"), "fp")
    dealt = cells.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_compare(most, 1 << 62), schema)
    return found.where("size = 0").select("a", "b").unionByName(dealt.select("a", "b"))


def near_groups(rows: DataFrame, most: int = 4, crowd: int = CROWD) -> DataFrame:
    """Adds ``component_id`` to ``rows`` (``doc_id``, ``fp``): the smallest id that links reach, itself included.

    ``root``, the smallest fingerprint reached, names the group too.
    Equal fingerprints are one node, however many rows have them. Null ids take part but
    are never a group's smallest id unless it has no other.
    """
    nodes = rows.groupBy("fp").agg(F.min("doc_id").alias("low"))
    root = components(near_links(nodes.select("fp"), most, crowd)).withColumnRenamed("node", "fp")
    rooted = stored(nodes.join(root, "fp", "left").withColumn("root", F.coalesce("root", "fp")), "rooted")
    low = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    return rows.join(rooted.join(low, "root").select("fp", "root", "component_id"), "fp")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    grouped = near_groups(fingerprints(documents(spark, data_dir)))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, most: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id (null ids last)."""
    grouped = near_groups(fingerprints(docs, shingle, id_col, text_col), most)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    kept = grouped.groupBy("root").agg(first.alias("first"))
    keyed = docs.withColumn("key_of_row", row_key(id_col, text_col))
    chosen = kept.select(F.col("first.key").alias("key_of_row"))
    return keyed.join(chosen, "key_of_row", "left_semi").dropDuplicates(["key_of_row"]).select(*docs.columns)
