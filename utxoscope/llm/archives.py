"""Web archives packaged as ZIP files, written and read by Spark tasks.

Each package stores, uncompressed, one WARC file of separately compressed records
and an index of where each record lies. A reader takes the package's central
directory (ZIP64 included) from the end of the file, finds the stored members in
it, and reads single records by byte range; nothing is extracted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.llm.frames import sliced, store
from utxoscope.session import run_folder

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it (``file:/x`` included)."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def _record(page: dict, when: str) -> bytes:
    payload = (page["html"] or "").encode()
    revisit = page["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = {"WARC-Type": page["record_type"], "WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": when,
            "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if page["url"] is not None:
        head["WARC-Target-URI"] = re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", page["url"])
    if revisit:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{page['refers_to']}>"}
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Writes (page_id, url, html, record_type, refers_to) rows as packages under
    ``folder``; returns (package, records) for each. Names are new at every
    attempt and only finished packages are returned, so a repeated task leaves no
    record twice."""
    def write(batches):
        parts = (row for b in sliced(batches, "html") for row in b.to_pylist())
        page = next(parts, None)
        while page is not None:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            files, name = _open(path)
            files.create_dir(name.rpartition("/")[0], recursive=True)
            index, at = [], 0
            with files.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(WARC_MEMBER, "w", force_zip64=True) as warc:
                    while page is not None and at < package_bytes:
                        data = gzip.compress(_record(page, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")), 6)
                        warc.write(data)
                        index.append(json.dumps({"url": page["url"], "offset": at, "length": len(data)}))
                        at += len(data)
                        page = next(parts, None)
                with package.open(INDEX_MEMBER, "w", force_zip64=True) as lines:
                    lines.write("\n".join(index).encode())
            yield pa.RecordBatch.from_pylist([{"package": path, "records": len(index)}])

    return pages.mapInArrow(write, "package string, records long")


def members(file) -> dict[str, tuple[int, int]]:
    """(start, length) of the data of every stored member of an open ZIP file."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no central directory")
    count, length, start = struct.unpack("<HII", tail[end + 10: end + 20])
    if tail[end - 20: end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack("<Q", tail[end - 12: end - 4])[0])
        count, length, start = struct.unpack("<QQQ", file.read(56)[32:56])
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10: at + 12])
        packed, full, n, extra, comment = struct.unpack("<IIHHH", directory[at + 20: at + 34])
        offset, = struct.unpack("<I", directory[at + 42: at + 46])
        name = directory[at + 46: at + 46 + n].decode()
        more = directory[at + 46 + n: at + 46 + n + extra]
        while len(more) >= 4:
            kind, m = struct.unpack("<HH", more[:4])
            if kind == 1:  # ZIP64: a 64-bit value for each field that is full, in this order
                values = iter(struct.unpack(f"<{m // 8}Q", more[4: 4 + m // 8 * 8]))
                full, packed, offset = (next(values) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            more = more[4 + m:]
        if method == 0:
            file.seek(offset + 26)
            skip = sum(struct.unpack("<HH", file.read(4)))
            found[name] = (offset + 30 + skip, packed)
        at += 46 + n + extra + comment
    return found


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:] if ": " in line)


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def read_packages(packages: DataFrame, payload: bool = True) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest,
    payload) for every record of the ``package`` files. The digest is the hex
    SHA-1 of the payload: a response's is computed from what was read and must
    equal the stored one; a revisit's is the stored one, as its payload lies in
    the record it refers to."""
    def ranges(batches):
        for b in batches:
            for path in b.column("package").to_pylist():
                files, name = _open(path)
                with files.open_input_file(name) as file:
                    where = members(file)
                    start, length = where[INDEX_MEMBER]
                    file.seek(start)
                    begin, sizes, held = 0, [], 0
                    out = []
                    for line in file.read(length).splitlines():
                        n = json.loads(line)["length"]
                        sizes.append(n)
                        held += n
                        if held >= RANGE_BYTES:
                            out.append({"package": path, "start": where[WARC_MEMBER][0] + begin, "sizes": sizes})
                            begin, sizes, held = begin + held, [], 0
                    if sizes:
                        out.append({"package": path, "start": where[WARC_MEMBER][0] + begin, "sizes": sizes})
                yield pa.RecordBatch.from_pylist(out, pa.schema(
                    {"package": pa.string(), "start": pa.int64(), "sizes": pa.list_(pa.int64())}))

    kinds = pa.schema({"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
                       "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()})

    def read(batches):
        for b in batches:
            for part in b.to_pylist():
                files, name = _open(part["package"])
                with files.open_input_file(name) as file:
                    file.seek(part["start"])
                    data, at, out = file.read(sum(part["sizes"])), 0, []
                for n in part["sizes"]:
                    head, _, block = gzip.decompress(data[at: at + n]).partition(b"\r\n\r\n")
                    at += n
                    warc = _headers(head)
                    http, _, body = block[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
                    digest = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    response = warc["WARC-Type"] == "response"
                    if response and hashlib.sha1(body).hexdigest() != digest:
                        raise ValueError(f"damaged record {warc['WARC-Record-ID']} in {part['package']}")
                    out.append({"page_id": _page(warc["WARC-Record-ID"]), "url": warc.get("WARC-Target-URI"),
                                "record_type": warc["WARC-Type"], "refers_to": _page(warc.get("WARC-Refers-To")),
                                "payload_bytes": len(body) if response else int(_headers(http)["Content-Length"]),
                                "payload_digest": digest, "payload": body if payload and response else None})
                yield pa.RecordBatch.from_pylist(out, kinds)

    found = packages.select("package").mapInArrow(ranges, "package string, start long, sizes array<long>")
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return found.repartition(tasks).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
              "payload binary")


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """(page_id, url, html, record_type, refers_to): of equal pages of at least
    ``least_bytes`` bytes, the one with the largest id is a response and the
    others revisit it; smaller ones are all responses. Null html is empty. Rows
    repeated under the largest id are all responses, as are null ids among
    themselves."""
    html = F.coalesce(F.col("html"), F.lit(""))
    src = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    repeated = store(src.where(F.octet_length("html") >= least_bytes).groupBy("digest")
                     .agg(F.count("*").alias("n"), F.max("page_id").alias("newest")).where("n > 1 AND newest IS NOT NULL")
                     .select("digest", "newest"), "archive-repeats")
    revisit = F.col("newest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("newest"))
    return src.join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("newest")).alias("refers_to"))


def archive(pages: DataFrame) -> DataFrame:
    """Writes all pages to packages in the shared checkpoint folder and returns
    (package, records)."""
    folder = run_folder(pages.sparkSession, "web-archives")
    return store(write_packages(with_revisits(pages), folder), "archive-packages")
