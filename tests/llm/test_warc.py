import gzip
import hashlib
import os
import random

import pytest

from tests.llm.rows import odd_documents
from trustgraph.llm import warc

MAGIC = "\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 7\r\n\r\n"


def record(payload: bytes, name: str) -> bytes:
    return (f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <{name}>\r\ncontent-length: {len(payload)}"
            "\r\n\r\n").encode() + payload + b"\r\n\r\n"


def payloads(rng, n):
    """Made-up page contents that often hold the start of a record, whole records and line ends."""
    parts = [MAGIC, "\r\n\r\n", "WARC/1.", "\n", "text ", "é", record(b"inner", "x").decode(), "x" * 90]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(9))) for _ in range(n)]


def test_pages_come_back_with_equal_payloads_stored_once(spark, workdir):
    rng = random.Random(1)
    texts = payloads(rng, 300) + [None, "", "y" * 99, "y" * 99, "z" * 100, "z" * 100, "z" * 100]
    rows = [(i, f"https://example.com/{i}\r\n", t, "clash") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    warc.write_archives(pages, f"{workdir}/a")
    got = {r.page_id: r for r in warc.archive_index(warc.read_archives(spark, f"{workdir}/a")).collect()}
    assert sorted(got) == list(range(len(texts)))
    first = {}
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        holder = first.setdefault(payload, i) if len(payload) >= 100 else i
        expected = ("response", None) if holder == i else ("revisit", holder)
        assert (got[i].record_type, got[i].refers_to) == expected
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())


@pytest.mark.parametrize("split, chunk", [(333, 3), (2000, 100_000)])
def test_records_of_split_files_are_found_by_their_lengths(spark, workdir, monkeypatch, split, chunk):
    monkeypatch.setattr(warc, "CHUNK", chunk)
    rng, expected = random.Random(split), []
    for file in range(2):
        contents = [t.encode() + bytes([0, 255]) for t in payloads(rng, 20)]
        expected += [(f"<{file}-{i}>", c) for i, c in enumerate(contents)]
        with open(f"{workdir}/{file}.warc", "wb") as out:
            out.write(b"".join(record(c, f"{file}-{i}") for i, c in enumerate(contents)))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, split)
    try:
        got = [(r.record_id, bytes(r.payload)) for r in warc.read_archives(spark, workdir).collect()]
    finally:
        spark.conf.set(key, before)
    assert sorted(got) == sorted(expected)


def test_compressed_and_damaged_files(spark, workdir):
    with open(f"{workdir}/a.warc.gz", "wb") as out:
        out.write(gzip.compress(record(b"one", "1")) + gzip.compress(record(MAGIC.encode(), "2")))
    with open(f"{workdir}/b.warc", "wb") as out:  # made-up damage: the second length is wrong
        out.write(record(b"three", "3") + record(b"four", "4").replace(b": 4", b": 5") + record(b"five", "5"))
    with open(f"{workdir}/c.warc", "wb") as out:
        out.write(b"not an archive" + record(b"six", "6"))
    os.mkdir(f"{workdir}/empty")
    got = {r.record_id: bytes(r.payload) for r in warc.read_archives(spark, workdir).collect()}
    assert got == {"<1>": b"one", "<2>": MAGIC.encode(), "<3>": b"three", "<4>": b"four\r"}
    assert not warc.read_archives(spark, f"{workdir}/empty").collect()


def test_odd_rows_and_empty_tables(spark, workdir):
    pages = odd_documents(spark).selectExpr("doc_id page_id", "source url", "text html", "matches first")
    warc.write_archives(pages, f"{workdir}/odd")
    got = warc.archive_index(warc.read_archives(spark, f"{workdir}/odd"))
    assert got.count() == pages.count()
    warc.write_archives(pages.limit(0), f"{workdir}/none")
    assert not warc.read_archives(spark, f"{workdir}/none").collect()
