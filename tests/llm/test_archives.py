import base64
import hashlib
import io
import struct

import pytest
import zstandard

from skyledger.llm import archives


def test_pages_come_back(spark):
    html = "<p>" + "made-up page " * 50
    pages = [(i, f"http://x.example/{i}", html + str(i // 2)) for i in range(100)] + [(200, None, None), (201, "a\r\nb", ""), (202, "u", "é" * 3_000_000)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, path string")
    found = {int(r.record_id[10:-1]): r for r in archives.read_archives(archives.write_archives(table)).collect()}
    first = {}
    for i, _, h in pages:
        first.setdefault(h or "", i)
    assert len(found) == len(pages)
    for i, _, h in pages:
        r, data = found[i], (h or "").encode()
        assert r.error is None and r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        if first[h or ""] == i:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"<urn:page:{first[h or '']}>", None)


def test_pages_with_null_and_repeated_ids(spark):
    pages = [(None, "only here"), (None, "shared"), (1, "shared"), (2, "one"), (2, "other"), (3, "other"), (4, "twice"), (4, "twice")]
    table = spark.createDataFrame([(i, "u", h) for i, h in pages], "page_id long, url string, html string")
    records = archives.read_archives(archives.write_archives(table)).collect()
    names = [r.record_id for r in records if r.record_id.startswith("<urn:uuid:")]
    assert len(names) == len(set(names)) == 2
    found = sorted((r.record_id if r.record_id not in names else "", r.payload_digest, r.refers_to or "", bytes(r.payload or b"")) for r in records)
    row = lambda i, h, to=None: (f"<urn:page:{i}>" if i else "", archives.payload_digest(h.encode()), f"<urn:page:{to}>" if to else "", b"" if to else h.encode())
    refers = {1: 1, 5: 2}
    assert found == sorted(row(i, h, refers.get(k)) for k, (i, h) in enumerate(pages))


def test_empty_table(spark):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    assert archives.read_archives(archives.write_archives(table)).count() == 0


@pytest.mark.parametrize("packed", [False, True])
def test_dictionary_frame(packed):
    words = [f"made-up sample {i} {i * i} of a record ".encode() * 9 for i in range(400)]
    dictionary = zstandard.train_dictionary(4096, words).as_bytes()
    pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    held = zstandard.compress(dictionary) if packed else dictionary
    data = struct.pack("<II", archives.DICTIONARY_FRAME, len(held)) + held + b"".join(map(pack.compress, words))
    assert list(archives._frames(io.BytesIO(data))) == [(w, None) for w in words]
    broken = list(archives._frames(io.BytesIO(data[:-3])))
    assert broken[:-1] == [(w, None) for w in words[:-1]] and broken[-1][1]


def test_bad_records_are_reported():
    good = archives.page_record(1, "u", b"payload", None, "1970-01-01T00:00:00Z")
    assert archives.parse_record(good)["error"] is None
    assert "length" in archives.parse_record(good[:-1])["error"]
    assert "digest" in archives.parse_record(good.replace(b"payload\r", b"paxload\r"))["error"]
    assert "warc-date" in archives.parse_record(good.replace(b"WARC-Date", b"Other"))["error"]
    assert "header" in archives.parse_record(b"HTTP/1.1 200 OK\r\n\r\n")["error"]
