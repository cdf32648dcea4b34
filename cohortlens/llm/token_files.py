"""Token ids in files of directly addressable codes: any token can be read without decoding a block.

An id is cut into chunks of eight bits. The lowest chunks of all ids form the first level,
the next chunks of those ids that need one form the second, and so on. Beside each level
lies a bitmap that says which ids continue, and a rank directory that counts the
continuing ids before every 512th position. The place of an id's next chunk is the rank
of its bit, so one token costs one lookup per level.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import documents, make_folder, new_file, read_file, row_key, stored, write_file
from cohortlens.llm.tokens import tokenizer_file, word_encoder

_MAGIC = b"DAC1"
_SPAN = 512  # positions per entry of a rank directory


class TokenFile:
    """Reads ids from the bytes of one file: single ids, ranges, and the documents' places."""

    def __init__(self, data: bytes):
        magic, n_docs, n_levels = struct.unpack_from("<4sqq", data)
        if magic != _MAGIC:
            raise ValueError("not a file of directly addressable token ids")
        at = 20
        self.starts = np.frombuffer(data, "<i8", n_docs + 1, at)
        at += 8 * (n_docs + 1)
        values, missing = np.frombuffer(data, "<i8", n_docs, at), np.frombuffer(data, bool, n_docs, at + 8 * n_docs)
        self.doc_ids = pd.arrays.IntegerArray(values.copy(), missing.copy())
        at += 9 * n_docs
        self.levels = []
        for _ in range(n_levels):
            (n,) = struct.unpack_from("<q", data, at)
            at += 8
            chunks = np.frombuffer(data, np.uint8, n, at)
            at += n
            bits = np.frombuffer(data, np.uint8, -(-n // 8), at)
            at += len(bits)
            ranks = np.frombuffer(data, "<i8", n // _SPAN + 1, at)
            at += 8 * len(ranks)
            self.levels.append((chunks, bits, ranks))

    def token(self, i: int) -> int:
        """Id at position ``i``, from one chunk per level."""
        value = shift = 0
        for chunks, bits, ranks in self.levels:
            value |= int(chunks[i]) << shift
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            i = self._rank(bits, ranks, i)
            shift += 8
        return value

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids at positions ``start`` to ``stop`` - 1; each level's chunks lie side by side."""
        value = np.zeros(max(0, stop - start), "<u4")
        into = np.arange(len(value))
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            if not len(into):
                break
            value[into] |= chunks[start:stop].astype("<u4") << np.uint32(8 * level)
            first = start >> 3
            flags = np.unpackbits(bits[first:-(-stop // 8)], bitorder="little")[start - 8 * first:stop - 8 * first]
            into = into[flags.view(bool)]
            start = self._rank(bits, ranks, start)
            stop = start + len(into)
        return value

    @staticmethod
    def _rank(bits: np.ndarray, ranks: np.ndarray, i: int) -> int:
        """Number of continuing ids before position ``i``."""
        span = i // _SPAN
        between = int.from_bytes(bits[span * _SPAN // 8:(i + 7) // 8].tobytes(), "little")
        return int(ranks[span]) + (between & ((1 << (i - span * _SPAN)) - 1)).bit_count()


def token_file(ids: np.ndarray, starts: np.ndarray, doc_ids: pd.Series) -> bytes:
    """The file of ``ids`` (unsigned 32-bit) of the documents ``doc_ids`` that begin at ``starts``; its last entry is the end."""
    levels, rest = [], ids
    while len(rest) or not levels:
        goes_on = rest > 255
        ones = np.add.reduceat(goes_on, np.arange(0, len(rest), _SPAN), dtype="<i8") if len(rest) else np.zeros(0, "<i8")
        ranks = np.concatenate([[0], np.cumsum(ones)])[:len(rest) // _SPAN + 1].astype("<i8")
        levels += [struct.pack("<q", len(rest)), rest.astype(np.uint8).tobytes(),
                   np.packbits(goes_on, bitorder="little").tobytes(), ranks.tobytes()]
        rest = rest[goes_on] >> 8
    head = struct.pack("<4sqq", _MAGIC, len(doc_ids), len(levels) // 4)
    names = [doc_ids.fillna(0).to_numpy("<i8").tobytes(), doc_ids.isna().to_numpy(bool).tobytes()]
    return b"".join([head, starts.astype("<i8").tobytes(), *names, *levels])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts and write their ids, with ``end_id`` after each, in ascending order of id.

    Documents are dealt by ranges of (id, content), so repeats of one id can lie in several
    files; null ids come first and null texts hold the end id alone. Returns one row per
    file: ``path``, ``file_start`` (ids in all earlier files), ``n_ids``.
    An empty table gives no file. Other columns play no part.
    """

    def write(batches):
        names, parts, lengths, part = [], [], [], None
        encoder = word_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            part = int(batch["_part"].iloc[0]) if len(batch) else part
            names.append(batch["_id"].astype("Int64"))
            for text in batch["_text"]:
                ids = encoder.encode(text) + end
                parts.append(ids)
                lengths.append(len(ids) // 4)
        if lengths:
            starts = np.concatenate([[0], np.cumsum(lengths)])
            path = new_file(folder, ".tokens")
            write_file(path, token_file(np.frombuffer(b"".join(parts), "<u4"), starts, pd.concat(names)))
            yield pd.DataFrame({"part": [part], "path": [path], "n_ids": [int(starts[-1])]})

    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    ordered = rows.withColumn("_key", row_key("_id", "_text")).repartitionByRange("_id", "_key")
    written = ordered.sortWithinPartitions("_id", "_key").select("_id", "_text").withColumn(
        "_part", F.spark_partition_id())
    files = stored(written.mapInPandas(write, "part int, path string, n_ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("file_start"), "n_ids")


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents read back from ``files``: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``."""

    def read(batches):
        for batch in batches:
            for path, before in zip(batch["path"], batch["file_start"]):
                file = TokenFile(read_file(path))
                at = file.starts
                ids = file.tokens(0, int(at[-1])).tobytes()
                yield pd.DataFrame({
                    "doc_id": file.doc_ids,
                    "start": before + at[:-1],
                    "n_tokens": np.diff(at),
                    "ids_crc32": [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(at[:-1], at[1:])],
                })

    spread = files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.select("path", "file_start").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to addressable files and report what the files hold per document."""
    folder = make_folder(spark, "tokens")
    return read_token_files(write_token_files(documents(spark, data_dir), folder, tokenizer_file()))
