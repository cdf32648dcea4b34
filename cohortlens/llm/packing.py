"""Pack documents into training sequences of a fixed length, in order, with few padded tokens.

The tokens of a run of documents form one stream. A window may end at the end of a
document or of a sentence. Dynamic programming picks the window ends that minimise
padding plus a penalty for each cut inside a document; since padding is linear in the
window's start, the best start for each end is the smallest key in a sliding range,
which a monotone queue holds.
"""

from __future__ import annotations

import re
import zlib
from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.storage import documents
from cohortlens.llm.tokens import tokenizer_file, word_encoder

SENTENCE_CUT = 8  # penalty in tokens of a window that ends at a sentence inside a document
HARD_CUT = 256  # and inside a sentence, which only one longer than a window needs
NEW_WINDOW = 4  # keeps windows long where padding alone would not
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def unpadded_lengths(max_length: int) -> list[int]:
    """Lengths that are stored as they are: powers of two, from an eighth of the maximum on."""
    return [n for n in (max_length >> 3, max_length >> 2, max_length >> 1) if n & (n - 1) == 0 and n > 0]


def window_ends(ends: list[int], penalties: list[int], max_length: int) -> list[int]:
    """Cut 0..ends[-1] into windows of at most ``max_length`` at some of ``ends``, at the least total cost.

    ``ends`` ascends, with steps of at most ``max_length``; cutting at ``ends[i]`` costs
    ``penalties[i]``, and each window its padding, which is none at an unpadded length.
    """
    free = unpadded_lengths(max_length)
    places, best, back = [0, *ends], [0], [0]
    index = {0: 0}
    queue: deque[int] = deque()  # starts in reach, their keys (cost + position) ascending
    keys: list[int] = []
    for i, end in enumerate(ends, 1):
        key = best[i - 1] + places[i - 1]
        keys.append(key)
        while queue and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(i - 1)
        while places[queue[0]] < end - max_length:
            queue.popleft()
        start = queue[0]
        cost = keys[start] + max_length - end
        for length in free:
            j = index.get(end - length)
            if j is not None and best[j] < cost:
                start, cost = j, best[j]
        best.append(cost + penalties[i - 1] + NEW_WINDOW)
        back.append(start)
        index[end] = i
    chosen, i = [], len(ends)
    while i:
        chosen.append(places[i])
        i = back[i]
    return chosen[::-1]


def _allowed_cuts(sentence_ends: np.ndarray, doc_ends: np.ndarray, max_length: int) -> tuple[list[int], list[int]]:
    """Places where windows may end, with their penalties; overlong sentences get places inside."""
    ends = np.union1d(sentence_ends, doc_ends)
    gaps = np.diff(ends, prepend=0)
    step = max(1, max_length // 8)
    inside = [np.arange(ends[i] - gaps[i] + step, ends[i], step) for i in np.flatnonzero(gaps > max_length)]
    places = np.union1d(ends, np.concatenate(inside)) if inside else ends
    costs = np.where(np.isin(places, doc_ends), 0, np.where(np.isin(places, ends), SENTENCE_CUT, HARD_CUT))
    return places.tolist(), costs.tolist()


def pack(
    docs: DataFrame, tokenizer: str, max_length: int = 2048, end_id: int = 1, block_tokens: int = 1 << 20,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pieces of documents with their places in sequences of at most ``max_length`` tokens.

    Each whole text is encoded and followed by ``end_id`` (a null text is that id alone).
    Documents keep the order in which each partition of ``docs`` stores them, and nothing is
    shuffled. Windows are chosen over blocks of about ``block_tokens``; the last window of
    a block is left open for the next one, so only a partition's last sequence may be short.
    Repeated rows and null ids are packed like others; an empty table gives no piece.
    Sequence ids are unique, gapless per partition only. Other columns play no part.
    """

    def run(batches):
        encoder = word_encoder(tokenizer)
        stops = np.zeros(encoder.tokenizer.get_vocab_size(), bool)
        for token, i in encoder.tokenizer.get_vocab().items():
            stops[i] = bool(re.fullmatch(r"[^A-Za-z0-9]*[.!?][^A-Za-z0-9]*</w>", token))
        end = np.array([end_id], "<u4").tobytes()
        names, texts, done, size, part, sequence = [], [], [], 0, 0, 0  # done: ids of a document that earlier blocks packed

        def flush(last: bool) -> pd.DataFrame:
            nonlocal names, texts, done, size, sequence
            ids = b"".join(t[4 * d:] for t, d in zip(texts, done))
            doc_ends = np.cumsum([len(t) // 4 - d for t, d in zip(texts, done)])
            sentence_ends = np.flatnonzero(stops[np.minimum(np.frombuffer(ids, "<u4"), len(stops) - 1)]) + 1
            cuts = window_ends(*_allowed_cuts(sentence_ends, doc_ends, max_length), max_length)
            kept = cuts if last else cuts[:-1]
            packed = kept[-1] if kept else 0
            doc_starts = np.concatenate([[0], doc_ends[:-1]])
            starts = np.union1d(doc_starts[doc_starts < packed], np.array([0, *kept[:-1]], int))
            stops_at = np.append(starts[1:], packed)
            doc = np.searchsorted(doc_ends, starts, "right")
            window = np.searchsorted(kept, starts, "right")
            opened = np.array([0, *kept])[window]
            out = pd.DataFrame({
                "doc_id": pd.array([names[d] for d in doc], "Int64"),
                "start": starts - doc_starts[doc] + np.array(done)[doc],
                "length": stops_at - starts,
                "ids_crc32": [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, stops_at)],
                "doc_tokens": np.array([len(t) // 4 for t in texts])[doc],
                "sequence_id": (part << 40) + sequence + window,
                "offset": starts - opened,
            })
            sequence += len(kept)
            first = int(np.searchsorted(doc_ends, packed, "right"))
            left = [d + max(0, packed - s) for d, s in zip(done[first:], doc_starts[first:].tolist())]
            names, texts, done, size = names[first:], texts[first:], left, int(doc_ends[-1]) - packed
            return out

        for batch in batches:
            for part, name, text in zip(batch["_part"], batch["_id"], batch["_text"]):
                names.append(None if pd.isna(name) else int(name))
                texts.append(encoder.encode(text) + end)
                done.append(0)
                size += len(texts[-1]) // 4
                if size >= block_tokens:
                    yield flush(False)
        if texts:
            yield flush(True)

    rows = docs.select(
        F.spark_partition_id().alias("_part"), F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    return rows.mapInPandas(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens and list their pieces."""
    return pack(documents(spark, data_dir), tokenizer_file())
