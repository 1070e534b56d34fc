"""Web archives packed in ZIP files: written by the tasks, read back by byte ranges.

Each ZIP file stores, without compressing again, one archive of gzipped WARC records and
an index of them.  A reader parses the directory at the end of the file, finds both
members, and fetches runs of records by their offsets; nothing is unpacked to disk.
Files are reached through Arrow's file systems, so the folder may be on any store that
all executors share.
"""

import hashlib
import itertools
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.text import filled
from tollgate.session import ship_package

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
RUN_BYTES = 4 << 20  # records are fetched in runs of about this size
SMALLEST_REVISIT = 100  # payloads of fewer bytes are always stored
RECORDS = "id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"


# ---- writing

def _record(page_id: str | None, url: str | None, payload: bytes, size: int, digest: str, original: str | None) -> bytes:
    """One gzipped record; a revisit keeps the response's header but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", "WARC-Date: 1970-01-01T00:00:00Z"]
    if page_id is not None:
        head.append(f"WARC-Record-ID: <urn:page:{page_id}>")
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if original is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{original}>"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _write_task(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        # A repeated task writes another file; only the files of finished tasks are listed.
        path = f"{root}/{uuid.uuid4().hex}.zip"
        index, offset = [], 0
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as packed:
            with packed.open(ARCHIVE, "w", force_zip64=True) as archive:
                for batch in itertools.chain([first], batches):
                    for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                        data = _record(*row)
                        archive.write(data)
                        index.append((offset, len(data)))
                        offset += len(data)
            with packed.open(INDEX, "w", force_zip64=True) as listing:
                for start, length in index:
                    listing.write(json.dumps({"offset": start, "length": length}).encode() + b"\n")
        yield pa.RecordBatch.from_pydict({"file": [path.rpartition("/")[2]], "records": [len(index)]})

    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one record per page into ZIP files under ``folder`` and return their list.

    ``folder`` is a new folder that all executors share.  Of pages with equal payloads of
    at least ``SMALLEST_REVISIT`` bytes, that with the smallest identifier is stored as
    ``response`` and the others become ``revisit`` records that refer to it.  Pages that
    repeat the smallest identifier are responses too.  A NULL payload is empty; a page
    without an identifier is always a response, and none refers to it.

    Returns ``file`` (name in ``folder``) and ``records``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    payloads = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.encode(filled(F.col(payload_col)), "UTF-8").alias("payload"))
    payloads = payloads.withColumn("size", F.octet_length("payload")).withColumn("digest", F.sha2("payload", 256))

    # Only identifiers and digests meet here, so a payload that most pages share costs little.
    keys = payloads.filter((F.col("size") >= SMALLEST_REVISIT) & F.col("id").isNotNull()).select("id", "digest")
    originals = keys.groupBy("digest").agg(F.min("id").alias("original"), F.count("*").alias("pages")).filter("pages > 1")
    revisits = keys.join(originals, "digest").filter("id != original").select("id", "digest", "original").distinct()
    records = payloads.join(revisits, ["id", "digest"], "left").select(
        F.col("id").cast("string"), "url", F.when(F.col("original").isNull(), F.col("payload")).alias("payload"),
        "size", "digest", F.col("original").cast("string"))

    listing = f"{folder}/files"
    records.mapInArrow(_write_task(folder), "file string, records bigint").write.parquet(listing)
    return spark.read.parquet(listing)


# ---- reading

def zip_members(source, size: int) -> dict[str, tuple[int, int]]:
    """Name to (offset, length) of the stored members, from the directory of a ZIP file.

    Reads the end of the file, the ZIP64 directory where the file has one, the central
    directory and the local header of each member.
    """
    def read(at: int, length: int) -> bytes:
        source.seek(at)
        return source.read(length)

    tail_at = max(0, size - (1 << 16) - 22)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\x06\x07":
        length, start = struct.unpack("<QQ", read(struct.unpack_from("<Q", tail, locator + 8)[0], 56)[40:56])
    directory, at, members = read(start, length), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        method, packed, full, n_name, n_extra, n_comment, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra, end = at + 46 + n_name, at + 46 + n_name + n_extra
        while extra + 4 <= end:
            tag, n = struct.unpack_from("<HH", directory, extra)
            if tag == 1:  # the 64-bit values of those fields that are all ones, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", directory, extra + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra += 4 + n
        if method == zipfile.ZIP_STORED:
            name_length, extra_length = struct.unpack("<HH", read(offset + 26, 4))
            members[name] = (offset + 30 + name_length + extra_length, packed)
        at = end + n_comment
    return members


def _locate_task(folder: str):
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.column("file").to_pylist():
                runs = []
                with store.open_input_file(f"{root}/{file}") as source:
                    members = zip_members(source, source.size())
                    base = members[ARCHIVE][0]
                    source.seek(members[INDEX][0])
                    for line in source.read(members[INDEX][1]).splitlines():
                        entry = json.loads(line)
                        if not runs or runs[-1][1] >= RUN_BYTES:
                            runs.append([base + entry["offset"], 0])
                        runs[-1][1] += entry["length"]
                yield pa.RecordBatch.from_pydict({"file": [file] * len(runs), "start": [r[0] for r in runs], "length": [r[1] for r in runs]})

    return locate


def _parse(record: bytes, with_payload: bool) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    page = [fields[name][10:-1] if name in fields else None for name in ("WARC-Record-ID", "WARC-Refers-To")]
    kind = fields["WARC-Type"]
    if kind == "response" and len(payload) != size:
        raise ValueError(f"the record of page {page[0]} is cut short")
    digest = fields["WARC-Payload-Digest"].partition(":")[2]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {page[0]} differs from its digest")
    return (page[0], fields.get("WARC-Target-URI"), kind, page[1], size, digest,
            payload if with_payload and kind == "response" else None)


def _read_task(folder: str, with_payload: bool):
    names = ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, start, length in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "length")), strict=True):
                with store.open_input_file(f"{root}/{file}") as source:
                    source.seek(start)
                    data, rows = source.read(length), []
                while data:
                    unpacker = zlib.decompressobj(31)
                    rows.append(_parse(unpacker.decompress(data), with_payload))
                    data = unpacker.unused_data
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return fetch


def read_archives(files: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the listed ZIP files, fetched in runs by byte ranges.

    Returns ``id``, ``url``, ``record_type``, ``refers_to`` (identifier of the response that a
    revisit repeats), ``payload_bytes`` and ``payload_digest`` of the full payload, and
    ``payload`` (NULL for revisits, or throughout unless asked for).  A response whose payload
    does not have the digest of its header is an error.
    """
    ship_package(files.sparkSession)
    runs = files.mapInArrow(_locate_task(folder), "file string, start bigint, length bigint")
    partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartition(partitions, "file", "start").mapInArrow(_read_task(folder, with_payload), RECORDS)
