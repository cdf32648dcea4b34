"""Web archives (WARC) with each record compressed on its own, under a dictionary that the file carries.

An archive begins with a skippable Zstandard frame that holds a dictionary trained on the
archive's own records. Every record follows as one frame, so it can be read alone, and short
records compress nearly as well as in one stream. A payload that occurs again is stored
once: its other records are revisits, which name the record that has it.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.storage import make_folder, new_file, row_key, stored

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20  # of an archive's first records, from which its dictionary is trained
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(name: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the response's headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _dictionary(samples: list[bytes]):
    """A dictionary trained on ``samples``, or their own bytes where they are too few to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        joined = b"".join(samples)[-DICTIONARY_BYTES:]
        return zstandard.ZstdCompressionDict(joined, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of an archive of ``records``, the dictionary's first."""
    import zstandard

    held, size = [], 0
    for one in records:
        held.append(one)
        size += len(one)
        if size >= SAMPLE_BYTES:
            break
    if not held:
        return
    trained = _dictionary(held)
    stored_dictionary = zstandard.ZstdCompressor().compress(trained.as_bytes())
    yield struct.pack("<II", DICTIONARY_FRAME, len(stored_dictionary)) + stored_dictionary
    compressor = zstandard.ZstdCompressor(dict_data=trained)
    for one in held:
        yield compressor.compress(one)
    for one in records:
        yield compressor.compress(one)


def read_records(source) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record of an open archive file."""
    import zstandard

    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    raw = zstandard.ZstdDecompressor().decompress(source.read(size))
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw)).stream_reader(source, read_across_frames=True)
    lines = io.BufferedReader(reader, 1 << 20)

    def headers(from_lines) -> dict[str, str]:
        out = {}
        while (line := from_lines.readline().rstrip(b"\r\n")):
            key, _, value = line.decode().partition(": ")
            out[key] = value
        return out

    while lines.readline():  # the version
        head = headers(lines)
        body = io.BytesIO(lines.read(int(head["Content-Length"])))
        lines.read(4)
        body.readline()  # the status
        yield head, headers(body), body.read()


def write_archives(
    pages: DataFrame, folder: str, least_revisit: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write one record per row of ``pages`` and return the archives' ``path`` and ``n_records``.

    Of records with equal payloads of at least ``least_revisit`` bytes, that with the largest id is the
    response and the others revisit it. A null page is an empty payload. Repeated rows
    with the largest id are all responses, null ids are the smallest, and where all are null
    each row is a response. An empty table gives no archive. Other columns play no part.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"))
    keyed = rows.withColumn("key", row_key("id", "html"))
    # Only digests are grouped; a payload that very many pages share is one row after the partial aggregate.
    narrow = keyed.select("id", "key", F.sha1("html").alias("digest"), F.octet_length("html").alias("size")).where(
        F.col("size") >= least_revisit)
    response = narrow.groupBy("digest", "size").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = narrow.join(response, ["digest", "size"]).where(~F.col("id").eqNullSafe(F.col("refers_to"))).select(
        "key", "refers_to").dropDuplicates(["key"])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        count = 0

        def records() -> Iterator[bytes]:
            nonlocal count
            for batch in batches:
                for name, url, text, refers_to in zip(batch["id"], batch["url"], batch["html"], batch["refers_to"]):
                    count += 1
                    yield record(name or "", url, text.encode(), refers_to, date)

        frames = archive_frames(records())
        first = next(frames, None)
        if first is None:
            return
        path = new_file(folder, ".warc.zst")
        store, name = fs.FileSystem.from_uri(path)
        with store.open_output_stream(name, compression=None) as out:
            out.write(first)
            for frame in frames:
                out.write(frame)
        yield pd.DataFrame({"path": [path], "n_records": [count]})

    described = keyed.join(revisits, "key", "left").select(
        F.col("id").cast("string").alias("id"), "url", "html", F.col("refers_to").cast("string").alias("refers_to"))
    return stored(described.mapInPandas(write, "path string, n_records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """What the archives hold: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url``.

    A response's digest is that of the payload read; a revisit has only the one it was written with.
    """

    def page(urn: str | None) -> int | None:
        name = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(name) if name else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for path in (p for batch in batches for p in batch["path"]):
            store, name = fs.FileSystem.from_uri(path)
            rows = []
            with store.open_input_file(name) as source:
                for head, http, payload in read_records(source):
                    revisit = head["WARC-Type"] == "revisit"
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload)
                    rows.append((page(head["WARC-Record-ID"]), int(http["Content-Length"]) if revisit else len(payload), digest,
                                 head["WARC-Type"], page(head.get("WARC-Refers-To")), head.get("WARC-Target-URI")))
            out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"])
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    spread = archives.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.select("path").mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages and list the records read back."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return read_archives(write_archives(pages, make_folder(spark, "warc")))
