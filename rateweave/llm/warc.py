"""Web archives (WARC 1.1): writing pages as compressed records and reading them back.

Every record is a gzip member of its own, so archives can be joined and cut
at record borders.  Each write task makes one archive in a shared folder and
reports its name; only reported archives are read, so what a failed or
repeated task leaves behind is ignored.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateweave.llm.tables import load
from rateweave.plans.outputs import materialize
from rateweave.session import fresh_dir, ship_with_tasks

ship_with_tasks(__name__)

_CHUNK = 1 << 20
_ROWS_PER_BATCH = 500
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None,
                 date: str) -> bytes:
    """One compressed record; with ``refers_to``, a revisit that has the HTTP header but not the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{quote(page_id or '', safe='')}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{quote(refers_to, safe='')}>"),
        ("WARC-Profile", None if refers_to is None else _REVISIT_PROFILE),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    header = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    member = zlib.compressobj(wbits=31)
    return member.compress(b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n") + member.flush()


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, one after the other, with one record in memory at a time.

    Raises ValueError if a record is cut off, is not framed by its stated
    length, or holds a payload that doesn't match its digest.
    """
    data = stream.read(_CHUNK)
    while data:
        member, record = zlib.decompressobj(wbits=31), bytearray()
        while not member.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            record += member.decompress(data)
            data = member.unused_data or stream.read(_CHUNK)
        head, _, rest = bytes(record).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        if not version.startswith("WARC/") or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is not framed by its length")
        block = rest[:length]
        if fields["WARC-Type"] == "response":
            payload = block.partition(b"\r\n\r\n")[2]
            if f"sha256:{hashlib.sha256(payload).hexdigest()}" != fields["WARC-Payload-Digest"]:
                raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
        yield fields, block


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 100,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` below ``folder``; return the archives' ``path`` and ``records``.

    The payload is ``html`` in UTF-8, empty for null.  Of pages with equal
    payloads of at least ``least_revisit_bytes`` bytes, the one with the
    smallest ``page_id`` is written in full and the others refer to it.
    Repeated rows of that page are all written in full.  ``date`` is what
    records state as capture time, as pages have none.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = (pages.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    repeated = materialize(pages.sparkSession, repeated, "repeated-pages")  # so that the join can split a frequent page
    revisits = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    records = pages.join(repeated, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "payload", "digest", revisits.cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, count = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    out.write(record_bytes(*(value.as_py() for value in row), date))
                    count += 1
        yield pa.RecordBatch.from_pydict({"path": [name], "records": [count]})

    return materialize(pages.sparkSession, records.mapInArrow(write, "path string, records bigint"), "archives")


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all ``archives`` that :func:`write_archives` made in ``folder``, one task for each archive.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also
    for revisits; ``payload`` itself is null for these.
    """
    def page_id(urn: str | None) -> str | None:
        return unquote(urn[len("<urn:page:"):-1]) or None if urn else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(path, compression=None) as stream:
                    rows = []
                    for fields, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        whole = fields["WARC-Type"] == "response" and with_payload
                        rows.append((page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), length,
                                     fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"],
                                     page_id(fields.get("WARC-Refers-To")), payload if whole else None))
                        if len(rows) == _ROWS_PER_BATCH:
                            yield packed(rows)
                            rows = []
                    if rows:
                        yield packed(rows)

    return archives.select("path").repartition(max(archives.count(), 1)).mapInArrow(
        read, "page_id string, url string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to string, payload binary")


def archived_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and list the records."""
    folder = fresh_dir(spark, "warc")
    archives = write_archives(load(spark, data_dir, "pages"), folder)
    return read_archives(archives, folder, with_payload=False).select(
        F.col("page_id").cast("bigint"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint"))
