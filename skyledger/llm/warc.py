"""Write web pages as WARC archives and read them back.

Pages are sorted by id within shards whose borders follow from the ids and sizes alone, so equal input gives equal
files. A file is closed once it has reached a compressed size. Of pages with equal content the first is stored in
full; the others are revisit records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, UUID, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import storage
from skyledger.llm.weighted_splits import Tree, grown

#: Compressed bytes after which a file is closed.
FILE_BYTES = 64 << 20
#: Bytes of pages in a shard, on average; one task writes a shard.
SHARD_BYTES = 64 << 20
#: The time in every record, as the pages have none.
CAPTURE_DATE = "2025-01-01T00:00:00Z"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_OWN_IDS = int.from_bytes(b"webpag")
RECORDS = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
           "refers_to bigint")


def record_id(page_id: int | None, url: str, digest: str) -> str:
    """A record's urn, which holds the page id; without one it is made from the url and the content."""
    if page_id is None:
        return uuid5(NAMESPACE_URL, f"{url} {digest}").urn
    number = page_id & (1 << 64) - 1
    return UUID(int=_OWN_IDS << 80 | 8 << 76 | (number >> 62) << 64 | 2 << 62 | number & (1 << 62) - 1).urn


def page_of(urn: str) -> int | None:
    """The page id in a record's urn."""
    value = UUID(urn.removeprefix("<").removesuffix(">")).int
    if value >> 76 & 15 != 8:
        return None
    number = (value >> 64 & 3) << 62 | value & (1 << 62) - 1
    return number - (1 << 64) if number >> 63 else number


def digest_of(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record: the page as an HTTP response, or a revisit of an earlier page with the same content."""
    digest, target = digest_of(payload), quote(url or "", safe=":/?#[]@!$&'()*+,;=%-._~")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record_id(page_id, target, digest)}>",
        "WARC-Date": CAPTURE_DATE, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{digest_of(block)}", "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{record_id(refers_to, '', '')}>"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value != "") + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, refers_to) of the pages whose content an earlier page has too."""
    narrow = pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.unhex(F.sha1("html")).alias("digest"))
    first = narrow.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    return narrow.join(first.where("copies > 1"), "digest").where("page_id > refers_to").select(
        "page_id", "refers_to").distinct()


def _place() -> Column:
    """Where a page is sorted: by its id, or anywhere if it has none."""
    return F.array(F.shiftright(F.coalesce("page_id", F.xxhash64("url", "html")), 1)).alias("points")


def _shards(pages: DataFrame, shard_bytes: int) -> tuple[Tree, int]:
    """Shards of pages with neighbouring ids and nearly equal bytes, and how many there are."""
    sizes = pages.select((F.octet_length("html") + 512).cast("bigint").alias("size"), _place()).checkpoint()
    count = -(-(sizes.agg(F.sum("size")).first()[0] or 0) // shard_bytes) or 1
    return grown(sizes, count), count


def write(pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES,
          shard_bytes: int = SHARD_BYTES) -> None:
    """Write all pages (page_id, url, html) to `folder`, with a manifest that names every file.

    Pages of at least `least_bytes` with equal content refer to the one with the smallest page_id. A null html is an
    empty page. Pages without page_id are written in full. Other columns are ignored. Only files in the manifest
    count: it is written last, so a stopped run leaves nothing that looks complete.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    tree, shards = _shards(pages, shard_bytes)
    nothing = F.lit(None).cast("string")
    marks = _revisits(pages, least_bytes).withColumns({"url": nothing, "html": nothing})
    rows = pages.withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(marks)
    ordered = tree.placed(rows.withColumn("points", _place()), part="shard").select("shard", "page_id", "refers_to", "url", "html").repartitionById(
        shards, "shard").sortWithinPartitions(
        "shard", "page_id", F.desc_nulls_last("refers_to"), "url", "html")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draft, shard, number, size, count, mark = None, None, 0, 0, 0, (None, None)

        def closed() -> pa.RecordBatch:
            name = f"pages-{shard:06d}-{number:04d}.warc.gz"
            draft.commit(name)
            return pa.record_batch([[name], [count], [size]], ["file", "records", "bytes"])

        for batch in batches:
            for at, page_id, refers_to, url, html in zip(*batch.columns, strict=True):
                page_id = page_id.as_py()
                if refers_to.is_valid:
                    mark = (page_id, refers_to.as_py())
                    continue
                if draft and (at.as_py() != shard or size >= file_bytes):
                    yield closed()
                    draft, number = None, number + 1 if at.as_py() == shard else 0
                if draft is None:
                    draft, shard, size, count = storage.Draft(folder), at.as_py(), 0, 0
                data = record(page_id, url.as_py(), html.as_py().encode("utf-8", "surrogatepass"),
                              mark[1] if page_id is not None and mark[0] == page_id else None)
                draft.out.write(data)
                size, count = size + len(data), count + 1
        if draft:
            yield closed()

    ordered.mapInArrow(written, "file string, records bigint, bytes bigint").write.json(f"{folder}/manifest")


def records(source: BinaryIO) -> Iterator[tuple]:
    """The records of an archive with the columns of RECORDS; raises ValueError where content and digest differ."""
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        fields = {}
        while (line := source.readline().rstrip(b"\r\n")) != b"":
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        http, _, payload = source.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
        source.read(4)
        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
        if kind == "response" and digest_of(payload) != digest:
            raise ValueError(f"the content of {fields['WARC-Record-ID']} does not match its digest")
        size = next(int(h.split(b":")[1]) for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:"))
        refers = fields.get("WARC-Refers-To")
        yield (page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest, kind,
               refers and page_of(refers))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives that the folder's manifest names.

    payload_bytes and payload_digest (SHA-1 in base32) are those of the whole page, for revisits too.
    """
    files = spark.read.schema("file string, records bigint, bytes bigint").json(f"{folder}/manifest")

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in RECORDS.split(", ")]
        types = [pa.string() if column.endswith("string") else pa.int64() for column in RECORDS.split(", ")]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                files, path = storage.opened(f"{folder}/{name}")
                with files.open_input_stream(path, compression=None) as raw, gzip.open(raw) as source:
                    found = records(source)
                    while some := list(islice(found, 10_000)):
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some, strict=True), types, strict=True)],
                                              names)

    return files.select("file").repartition(max(1, files.count())).mapInArrow(unpacked, RECORDS)
