"""Web archives (WARC) compressed with Zstandard and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; then comes
one frame per record.  Archives are read as streams, so a task's memory is
bounded by its largest record, not by the file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import cut, new_work_dir

#: Magic number of the skippable frame that holds the dictionary, and of any Zstandard frame.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
#: Pages that the dictionary is trained on, at most, and bytes of each.
SAMPLE_PAGES, SAMPLE_BYTES = 300, 65_536
DICTIONARY_BYTES = 32_768
READ_BYTES = 1 << 20

REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORD = ("path string, record_type string, record_id string, refers_to string, target_uri string, date string, "
          "payload_digest string, payload_bytes long, payload binary, error string")


def _open(path: str):
    fs, name = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return fs, name


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in headers)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if an earlier page has the same one.

    A page without an id gets a random record id.
    """
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{name}>"),
               ("WARC-Date", date), ("Content-Type", "application/http; msgtype=response"),
               ("WARC-Payload-Digest", "sha1:" + payload_digest(payload))]
    if url is not None:
        headers.append(("WARC-Target-URI", url))
    if refers_to is not None:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    return _record(headers, http + (payload if refers_to is None else b""))


def _write(folder: str, dictionary: bytes, date: str):
    def run(batches):
        out, n = None, 0
        for b in batches:
            for row in b.to_pylist():
                if out is None:
                    task = TaskContext.get()
                    # Each attempt has its own file, and only a finished attempt's path is returned.
                    path = f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.zst"
                    fs, name = _open(path)
                    fs.create_dir(name.rpartition("/")[0])
                    out = fs.open_output_stream(name, compression=None)
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                    pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
                payload = (row["html"] or "").encode("utf-8", "replace")
                refers_to = row["first_id"] if row["first_id"] != row["page_id"] else None
                out.write(pack.compress(page_record(row["page_id"], row["url"], payload, refers_to, date)))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})
    return run


def _dictionary(pages: DataFrame) -> bytes:
    """A dictionary trained on the first pages; none if they are too few or too short."""
    rows = pages.select(F.substring("html", 1, SAMPLE_BYTES).alias("html")).where("html != ''").limit(SAMPLE_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r.html.encode() for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page and return (path, records) for each archive.

    ``pages`` has page_id, url and html.  The payload is the html in UTF-8; null is
    empty.  Of equal payloads the page with the least page_id becomes a response
    record, the others become revisits that refer to it.  Archives lie in the
    shared checkpoint folder.  Other columns are ignored.

    Rows that share a page_id share its record id, and a revisit's payload digest
    tells which of their payloads it means; those that also share the payload are
    all responses.  A page without an id is a revisit if a page with an id has its
    payload, else a response.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    digested = pages.withColumn("digest", F.sha2(F.coalesce("html", F.lit("")), 256))
    first = digested.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    rows = digested.join(first, "digest").drop("digest")
    folder = new_work_dir(pages.sparkSession, "archives")
    return cut(rows.mapInArrow(_write(folder, _dictionary(pages), date), "path string, records long"))


def _frames(source):
    """The dictionary's decompressor applied to one frame after another: (record, error) pairs."""
    data, unpack = source.read(READ_BYTES), zstandard.ZstdDecompressor()
    while data:
        while len(data) < 8 and (more := source.read(READ_BYTES)):
            data += more
        magic, size = struct.unpack("<II", data[:8]) if len(data) >= 8 else (0, 0)
        if magic >> 4 == DICTIONARY_FRAME >> 4:
            while len(data) < 8 + size and (more := source.read(READ_BYTES)):
                data += more
            held, data = data[8:8 + size], data[8 + size:]
            if magic == DICTIONARY_FRAME:
                if held[:4] == ZSTD_FRAME:
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
        else:
            frame, parts = unpack.decompressobj(), []
            try:
                while True:
                    parts.append(frame.decompress(data))
                    if frame.eof:
                        break
                    data = source.read(READ_BYTES)
                    if not data:
                        yield b"", "the archive ends inside a frame"
                        return
            except zstandard.ZstdError as e:
                yield b"", f"not a Zstandard frame: {e}"
                return
            data = frame.unused_data
            yield b"".join(parts), None
        data = data or source.read(READ_BYTES)


def parse_record(record: bytes) -> dict:
    """The fields of one record; ``error`` says what is wrong with its headers, lengths or digest."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    out = {"record_type": headers.get("warc-type"), "record_id": headers.get("warc-record-id"),
           "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri"),
           "date": headers.get("warc-date"), "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    missing = [h for h in REQUIRED if h not in headers]
    length = headers.get("content-length", "")
    if not found or not re.fullmatch(r"WARC/1\.[01]", lines[0]):
        return out | {"error": "no WARC/1.0 or WARC/1.1 header"}
    if missing:
        return out | {"error": "missing " + ", ".join(missing)}
    if not re.fullmatch("[0-9]{1,18}", length) or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"error": f"the block does not have the stated length {length}"}
    block = rest[:-4]
    http = headers.get("content-type", "").startswith("application/http")
    top, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
    stated = re.search(rb"(?im)^content-length: *([0-9]{1,18})\r?$", top)
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": int(stated[1]) if stated else None, "error": None}
    out |= {"payload": payload, "payload_bytes": len(payload), "error": None}
    if stated and int(stated[1]) != len(payload):
        out["error"] = "the payload does not have the length that its HTTP header states"
    elif out["payload_digest"] and out["payload_digest"] != payload_digest(payload):
        out["error"] = "the payload does not have the stated digest"
    return out


def _read(with_payload: bool):
    def run(batches):
        schema = pa.schema([(n, {"payload_bytes": pa.int64(), "payload": pa.binary()}.get(n, pa.string()))
                            for n in (x.split()[0] for x in RECORD.split(", "))])
        for b in batches:
            for path in b.column(0).to_pylist():
                rows, size = [], 0
                fs, name = _open(path)
                with fs.open_input_stream(name, compression=None) as source:
                    for record, error in _frames(source):
                        row = {"path": path} | ({"error": error} if error else parse_record(record))
                        if not with_payload:
                            row.pop("payload", None)
                        rows.append(row)
                        size += len(row.get("payload") or b"") + 500
                        if size > 16 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives whose ``path`` is given, one row each.

    A record with a bad header, length or digest keeps its row, with the reason in
    ``error``.  After a broken frame nothing more can be read from its archive, so
    that row is the archive's last.  A revisit's payload_bytes is the length that
    its HTTP header states.
    """
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(tasks, "path").mapInArrow(_read(with_payload), RECORD)
