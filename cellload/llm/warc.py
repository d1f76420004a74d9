"""Write pages to WARC archives, and put captures together from archives.

A capture is three records: the request, the response (or a revisit, if the
same payload is archived under another page) and metadata.  Request and
metadata name the response in ``WARC-Concurrent-To``; reading joins the records
through it, in whatever files they lie, and gives one nested row a capture.

Each task writes one archive of gzip members into a shared folder and reports
its name, and only reported archives are read, so a repeated task adds nothing.
Reading goes record by record.

A null page is an empty payload; a null address leaves out ``WARC-Target-URI``.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import mounted, new_folder, stored

SHARED_BYTES = 1000
DATE = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_KINDS = {"request": 1, "response": 2, "revisit": 2, "metadata": 3}

RECORD = ("record_id string, kind string, concurrent_to string, refers_to string, target_uri string, "
          "payload_digest string, payload_bytes long, fields map<string,string>")


def _record_id(page_id: int, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page/{page_id}/{_KINDS[kind]}')}>"


def record_bytes(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    head = {"WARC-Type": kind, "WARC-Date": DATE, **headers, "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _one_line(text: str | None) -> str | None:
    return None if text is None else "".join(text.splitlines())


def capture_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """Request, response or revisit, and metadata of a page."""
    url, kind = _one_line(url), "response" if refers_to is None else "revisit"
    own = _record_id(page_id, kind)
    digest = f"sha1:{hashlib.sha1(payload).hexdigest()}"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    joined = {"WARC-Target-URI": url, "WARC-Concurrent-To": own}
    return b"".join((
        record_bytes("request", {"WARC-Record-ID": _record_id(page_id, "request"), **joined,
                                 "Content-Type": "application/http; msgtype=request"},
                     f"GET {url or '/'} HTTP/1.1\r\n\r\n".encode()),
        record_bytes(kind, {
            "WARC-Record-ID": own, "WARC-Target-URI": url, "WARC-Payload-Digest": digest,
            "WARC-Refers-To": None if refers_to is None else _record_id(refers_to, "response"),
            "WARC-Profile": None if refers_to is None else PROFILE, "Content-Type": "application/http; msgtype=response",
        }, http + (payload if refers_to is None else b"")),
        record_bytes("metadata", {"WARC-Record-ID": _record_id(page_id, "metadata"), **joined,
                                  "Content-Type": "application/warc-fields"},
                     f"page-id: {page_id}\r\npayload-bytes: {len(payload)}\r\n".encode()),
    ))


def shared_payloads(pages: DataFrame) -> DataFrame:
    """``page_id, refers_to`` of the pages whose payload is archived under a larger id."""
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    sums = stored(pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
                  .where(F.col("size") >= SHARED_BYTES).drop("size"), "payload-digests")
    # Small groups first, so that a payload shared by a third of all pages is added up in parts.
    latest = stored(sums.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"), "shared-digests")
    return stored(sums.join(latest, "digest").where("page_id <> refers_to").select("page_id", "refers_to"), "revisits")


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive every page (``page_id, url, html``); one row an archive, ``path`` and ``captures``."""
    folder = mounted(folder or new_folder(pages.sparkSession, "archives"))

    def write(batches):
        os.makedirs(folder, exist_ok=True)
        path, n = os.path.join(folder, f"{uuid.uuid4().hex}.warc.gz"), 0
        with open(path, "wb") as out:
            for batch in batches:
                for page, url, html, refers in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    out.write(capture_bytes(page, url, (html or "").encode(), refers))
                    n += 1
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())], ["path", "captures"])

    rows = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    rows = rows.join(shared_payloads(pages), "page_id", "left")
    return stored(rows.mapInArrow(write, "path string, captures long"), "archive-list")


def read_records(path: str) -> Iterator[dict]:
    """Records of one archive, one at a time."""
    with gzip.open(path, "rb") as source:
        while line := source.readline():
            if not line.strip():
                continue
            head = {}
            while (line := source.readline()).strip():
                name, _, value = line.decode().partition(":")
                head[name.lower()] = value.strip()
            block = source.read(int(head["content-length"]))
            kind, fields, size = head["warc-type"], {}, None
            digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
            if kind == "response":
                payload = block.partition(b"\r\n\r\n")[2]
                size = len(payload)
                if digest and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"{path}: {head['warc-record-id']} doesn't match its digest")
            elif kind == "metadata":
                fields = dict(x.split(": ", 1) for x in block.decode().splitlines() if ": " in x)
            yield {"record_id": head["warc-record-id"], "kind": kind, "concurrent_to": head.get("warc-concurrent-to"),
                   "refers_to": head.get("warc-refers-to"), "target_uri": head.get("warc-target-uri"),
                   "payload_digest": digest, "payload_bytes": size, "fields": list(fields.items())}


def read_captures(archives: DataFrame) -> DataFrame:
    """One row a capture, with its ``request``, ``response`` and ``metadata`` nested in it."""
    schema = archives.sparkSession.createDataFrame([], RECORD).schema

    def read(batches):
        from pyspark.sql.pandas.types import to_arrow_schema
        kind = to_arrow_schema(schema)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held = []
                for record in read_records(path):
                    held.append(record)
                    if len(held) == 5000:
                        yield pa.RecordBatch.from_pylist(held, kind)
                        held = []
                yield pa.RecordBatch.from_pylist(held, kind)

    # As many tasks as archives: each is as much as one task wrote.
    paths = archives.select("path").repartition(max(1, archives.count()))
    records = paths.mapInArrow(read, RECORD)
    capture = F.when(F.col("kind").isin("response", "revisit"), F.col("record_id")).otherwise(F.col("concurrent_to"))
    row = F.struct(*schema.names)
    part = lambda name, *kinds: F.first(F.when(F.col("kind").isin(*kinds), row), ignorenulls=True).alias(name)
    return records.groupBy(capture.alias("capture")).agg(
        part("request", "request"), part("response", "response", "revisit"), part("metadata", "metadata"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages, read them back, and say for each what was archived.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``; the
    last is the page whose response a revisit stands for.
    """
    captures = read_captures(write_archives(pages)).select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        F.coalesce("response.payload_bytes", F.col("metadata.fields")["payload-bytes"].cast("long")).alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.kind").alias("record_type"),
        F.col("response.record_id").alias("record_id"), F.col("response.refers_to").alias("refers_to_record"))
    captures = stored(captures, "captures")
    originals = captures.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"))
    revisits = captures.where("record_type = 'revisit'").join(originals, "refers_to_record", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    rest = captures.where("record_type <> 'revisit'").withColumn("refers_to", F.lit(None).cast("long"))
    return rest.select(*columns).unionByName(revisits.select(*columns))
