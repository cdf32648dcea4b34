import base64
import hashlib
import io

from cohortlens.llm.archives import archive_frames, archived_pages, read_archives, read_records, record, write_archives
from cohortlens.llm.storage import make_folder


def _expected(rows, least=0):
    """Page, size, digest, type and referred page of each record, from the rows themselves."""
    payloads = [(i, (html or "").encode()) for i, html in rows]
    out = []
    for i, p in payloads:
        largest = max((j for j, q in payloads if q == p and j is not None), default=None)
        visits = len(p) >= least and i != largest
        out.append((i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "revisit" if visits else "response",
                    largest if visits else None))
    return sorted(out, key=str)


def test_frames_give_back_every_record():
    for n in (1, 3, 4000):
        records = [record(str(i), f"http://x/{i}\r\nä", f"<p>page {i}</p>\r\n\r\n".encode() * (i % 50), None, "2020-01-01T00:00:00Z")
                   for i in range(n)]
        got = list(read_records(io.BytesIO(b"".join(archive_frames(iter(records))))))
        assert [p for _, _, p in got] == [f"<p>page {i}</p>\r\n\r\n".encode() * (i % 50) for i in range(n)]
        assert got[0][0]["WARC-Target-URI"] == "http://x/0%0D%0Aä"
    assert list(archive_frames(iter([]))) == []


def test_equal_payloads_are_stored_once(spark):
    rows = [(1, "same"), (5, "same"), (3, "same"), (5, "same"), (2, None), (4, ""), (7, "é\nother"), (None, "same"), (None, "lone"),
            (8, "long " * 300000)]
    pages = spark.createDataFrame([(*r, None, "clash") for r in rows], "page_id long, html string, url string, digest string")
    for least in (0, 5):
        got = read_archives(write_archives(pages.repartition(3), make_folder(spark, "w"), least)).collect()
        assert sorted((tuple(r)[:5] for r in got), key=str) == _expected(rows, least)
    assert read_archives(write_archives(pages.limit(0), make_folder(spark, "w"))).count() == 0


def test_all_pages(spark, odd):
    rows = [(r.page_id, r.html) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    assert sorted((tuple(r)[:5] for r in archived_pages(spark, odd).collect()), key=str) == _expected(rows)
