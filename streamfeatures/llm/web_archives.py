"""Web archives packed in ZIP files, written and read in parallel.

An archive is a ZIP file with two stored members: a WARC file, compressed
record by record, and an index of where each record lies. The reader finds the
members through the ZIP directory (ZIP64 too) and fetches just the byte ranges
it needs, so nothing is extracted and one large archive is read by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.config import new_run_dir, reliable_checkpoint
from streamfeatures.sources.tables import read_table

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20
MIN_REVISIT_BYTES = 0
#: WARC needs a date; pages carry none, and a fixed one keeps archives reproducible.
CAPTURED = "1970-01-01T00:00:00Z"
RECORD_SCHEMA = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def page_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Decide which pages are stored in full and which refer to an equal one.

    ``pages`` has page_id, url and html; a null html is an empty payload. Of
    equal payloads of at least ``min_revisit_bytes``, the page with the smallest
    id is the response and the others revisit it. A null id comes last, and rows
    that repeat the smallest id are all responses.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    # Stored first: adaptive execution splits the pages of a common payload over
    # tasks only if no aggregate stands between the shuffle and the join.
    firsts = reliable_checkpoint(rows.groupBy(F.col("sha1").alias("own")).agg(F.min("page_id").alias("first")))
    joined = rows.join(firsts, F.col("sha1") == F.col("own"))
    revisits = (F.length("payload") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    return joined.select(
        "page_id", "url", F.length("payload").cast("long").alias("payload_bytes"), "sha1",
        F.when(~revisits, F.col("payload")).alias("payload"),
        F.when(revisits, F.col("first")).alias("refers_to"),
    )


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(record: dict) -> bytes:
    """One compressed WARC record; a revisit keeps the headers of its response only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}\r\n\r\n"
    block = http.encode() + (record["payload"] or b"")
    first = record["refers_to"]
    headers = {
        "WARC-Type": "revisit" if first is not None else "response",
        "WARC-Record-ID": _urn(record["page_id"]),
        "WARC-Date": CAPTURED,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(record["sha1"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if record["url"] is not None:
        headers["WARC-Target-URI"] = quote(record["url"], safe="!#$%&'()*+,/:;=?@[]~")
    if first is not None:
        headers["WARC-Refers-To"] = _urn(first)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write the result of ``page_records`` as archives in a shared folder.

    Returns their paths. Each task attempt writes files of its own, and only
    those of attempts that succeeded are returned, so lost executors and repeated
    tasks do no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        row, part = next(rows, None), 0
        while row:
            name = f"pages-{TaskContext.get().taskAttemptId()}-{part}.wacz"
            index, offset = [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
                with archive.open(WARC_MEMBER, "w", force_zip64=True) as member:
                    while row and offset < archive_bytes:
                        packed = warc_record(row)
                        member.write(packed)
                        index.append(json.dumps({"offset": offset, "length": len(packed)}))
                        offset += len(packed)
                        row = next(rows, None)
                archive.writestr(INDEX_MEMBER, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})
            part += 1

    return reliable_checkpoint(records.mapInArrow(write, "path string"))


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Stored members of a ZIP file: where their data starts, and its length.

    Reads only the directory at the end and the members' own headers. Compressed
    members are left out, as no range of them can be read on its own.
    """
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail_at + end - 20
    if locator >= 0 and file.read_at(4, locator) == b"PK\x06\x07":
        (end64,) = struct.unpack("<Q", file.read_at(8, locator + 8))
        length, start = struct.unpack("<QQ", file.read_at(16, end64 + 40))
    directory, at, members = file.read_at(length, start), 0, {}
    while at < length:
        method, packed, full, name, extra, comment = struct.unpack_from("<10xH8xIIHHH", directory, at)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        own = directory[at + 46 : at + 46 + name].decode()
        fields, place = directory[at + 46 + name : at + 46 + name + extra], 0
        while place + 4 <= len(fields):
            kind, width = struct.unpack_from("<HH", fields, place)
            if kind == 1:  # the ZIP64 field holds just the values that did not fit
                wide = iter(struct.unpack_from(f"<{width // 8}Q", fields, place + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            place += 4 + width
        if method == 0:
            members[own] = (header + 30 + sum(struct.unpack("<HH", file.read_at(4, header + 26))), packed)
        at += 46 + name + extra + comment
    return members


def record_ranges(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Split archives (column path) into runs of whole records to be read together."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = open_store(path)
            with store.open_input_file(name) as file:
                members = zip_members(file)
                (warc, _), (index, length) = members[WARC_MEMBER], members[INDEX_MEMBER]
                entries = [json.loads(line) for line in file.read_at(length, index).splitlines()]
            starts, sizes, begun = [], [], 0
            for entry in entries:
                if not starts or entry["offset"] - begun >= range_bytes:
                    begun = entry["offset"]
                    starts.append(warc + begun)
                    sizes.append([])
                sizes[-1].append(entry["length"])
            lists = pa.array(sizes, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(starts), pa.string()), pa.array(starts, pa.int64()), lists], ["path", "start", "sizes"])

    return archives.mapInArrow(split, "path string, start bigint, sizes array<bigint>")


def parse_record(packed: bytes) -> dict:
    """A record's fields from its compressed bytes; a payload is checked against its digest."""
    head, _, block = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    (length,) = re.findall(rb"Content-Length: (\d+)", http)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda urn: int(urn[10:-1]) if urn and urn[10:-1] else None
    response = headers["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} does not have its digest")
    return {
        "page_id": page(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"), "payload_bytes": int(length),
        "payload_digest": digest, "record_type": headers["WARC-Type"], "refers_to": page(headers.get("WARC-Refers-To")),
        "payload": payload if response else None,
    }


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of archives (column path), as RECORD_SCHEMA says.

    A revisit has no payload but the length and digest of the one it refers to.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            store, name = open_store(part["path"])
            with store.open_input_file(name) as file:
                data, at, rows = file.read_at(sum(part["sizes"]), part["start"]), 0, []
            for size in part["sizes"]:
                record = parse_record(data[at : at + size])
                rows.append(record if with_payload else record | {"payload": None})
                at += size
            yield pa.RecordBatch.from_pylist(rows, schema)

    # A range takes few bytes until it is read, so without a stated number
    # adaptive execution would give all of them to one task.
    ranges = reliable_checkpoint(record_ranges(archives))
    tasks = min(ranges.count(), int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return ranges.repartition(max(1, tasks)).mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each record holds."""
    records = page_records(read_table(spark, data_dir, "pages"))
    archives = write_archives(records, new_run_dir(spark, "web_archives"))
    return read_archives(archives, with_payload=False).drop("url", "payload")
