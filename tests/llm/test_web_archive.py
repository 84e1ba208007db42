import base64
import hashlib
import struct
import time

import pytest
import zstandard

from cardlens.llm import web_archive


def test_round_trip_with_repeated_and_odd_pages(spark):
    html = "<html>" + "text " * 50
    pages = [(k, f"http://a.example/{k}", html if k % 3 else f"{html}{k}") for k in range(2, 60)]
    pages += [(60, None, None), (61, "http://b.example/\r\nX: y", ""), (None, "u", html), (62, "ü", "é😀" * 40_000), (5, "again", html)]
    frame = spark.createDataFrame([(*p, "x", "y") for p in pages], "page_id long, url string, html string, digest string, payload string")
    got = sorted(tuple(r)[0:1] + tuple(r)[2:6] for r in web_archive.archive_round_trip(frame).collect() if r["page_id"] is not None)
    firsts = {}
    for i, _, text in pages:
        if i is not None:
            firsts[text or ""] = min(i, firsts.get(text or "", i))
    want = []
    for i, _, text in pages:
        data, first = (text or "").encode(), firsts.get(text or "")
        if i is not None:
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            want.append((i, len(data), digest, "response" if first == i else "revisit", None if first == i else first))
    assert [tuple(r) for r in got] == sorted(want, key=lambda r: r[:4])


def test_small_payloads_can_stay_responses(spark):
    pages = spark.createDataFrame([(1, "a", "short"), (2, "b", "short"), (3, "c", "l" * 99), (4, "d", "l" * 99)], "page_id long, url string, html string")
    got = {r["page_id"]: r["refers_to"] for r in web_archive.archive_round_trip(pages, least_bytes=10).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 3}


def test_no_pages(spark):
    assert web_archive.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_damaged_records_are_refused():
    record = web_archive._record(1, "u", b"payload", None, False)
    assert web_archive.parse_record(record)[6] == "payload"
    for damaged in (record[:-1], record.replace(b"payload", b"PAYLOAD"), record.replace(b"WARC-Type", b"WARC-Kind"), b"GARC" + record[4:]):
        with pytest.raises(ValueError):
            web_archive.parse_record(damaged)


def test_reading_takes_time_in_proportion():
    """Twice the records take about twice as long, and an archive that ends early is an error."""
    record = web_archive._record(1, "http://a.example/", b"text " * 100, None, False)
    pack = zstandard.ZstdCompressor().compress
    head = struct.pack("<II", web_archive.DICTIONARY_FRAME, 0)
    seconds = []
    for count in (4000, 16_000):
        archive = head + pack(record) * count
        began = time.perf_counter()
        assert sum(1 for _ in web_archive.read_archive(archive)) == count
        seconds.append(time.perf_counter() - began)
    assert seconds[1] < 10 * seconds[0]
    with pytest.raises(ValueError, match="ends inside"):
        list(web_archive.read_archive(archive[:-3]))
