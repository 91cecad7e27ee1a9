"""Web archives (WARC): written from a page table and read back from files.

Pages are stored as HTTP responses with chunked transfer framing. Long records
are split into segments, each a record of its own; the reader groups them by the
identifier of the first one, puts them in order, checks the total length and
undoes the framing. A payload stored before becomes a revisit record that only
names the earlier one.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.common import cut, small_side

CRLF = "\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK = 8192  # bytes of payload in a chunk of the transfer framing
RECORD = ("record_id string, record_type string, refers_to string, digest string, segment long, "
          "total long, block binary")


def revisited(pages: DataFrame, least: int) -> DataFrame:
    """``(copy, of, refers_to)``: keys with the digest of a payload of ``least`` bytes or more that a smaller key has too."""
    long = cut(pages.filter(F.octet_length("payload") >= least).select("key", F.sha2("payload", 256).alias("digest")).distinct())
    first = long.groupBy("digest").agg(F.min("key").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return cut(long.join(first, "digest").filter("key > refers_to").select(F.col("key").alias("copy"), F.col("digest").alias("of"), "refers_to"))


def binary(text: Column | str) -> Column:
    return (F.lit(text) if isinstance(text, str) else text).cast("binary")


def chunked(payload: Column) -> Column:
    """The payload in chunked transfer framing."""
    chunk = F.transform(F.sequence(F.lit(0), F.floor((F.octet_length(payload) - 1) / CHUNK).cast("int")),
                        lambda i: payload.substr(i * CHUNK + 1, F.lit(CHUNK)))
    framed = F.transform(chunk, lambda c: F.concat(binary(F.hex(F.octet_length(c))), binary(CRLF), c, binary(CRLF)))
    body = F.aggregate(framed, binary(""), lambda done, c: F.concat(done, c))
    return F.concat(F.when(F.octet_length(payload) > 0, body).otherwise(binary("")), binary("0\r\n\r\n"))


def write_pages(df: DataFrame, key: Column, url: Column, payload: Column, path: str, date: str,
                least_revisit: int = 100, segment_bytes: int = 16_384, per_archive: int = 4_000) -> None:
    """Write one record per row of ``df`` to gzip archives in the new folder ``path``.

    ``key`` is a number that becomes the record's identifier
    ``<urn:page:KEY>``; rows without a key are not written. Each row with a key
    that others share is a record too, with the identifier ``<urn:page:KEY:N>``
    for some number N, and revisits refer to such a page without it. Null
    payloads are empty ones. ``date`` is the capture time. Of equal payloads of at least ``least_revisit`` bytes, the one with the
    smallest key is stored and the others revisit it. Segments hold at most
    ``segment_bytes`` and archives ``per_archive`` records, which bounds the
    memory that reading one takes.
    """
    pages = df.select(key.cast("long").alias("key"), F.coalesce(url, F.lit("")).alias("url"),
                      F.coalesce(payload.cast("binary"), binary("")).alias("payload")).filter("key is not null")
    copies = small_side(revisited(pages, least_revisit), 96)
    shared = small_side(cut(pages.groupBy(F.col("key").alias("shared")).count().filter("count > 1").select("shared")), 16)
    rows = (pages.withColumn("digest", F.sha2("payload", 256))
            .join(copies, (F.col("key") == F.col("copy")) & (F.col("digest") == F.col("of")), "left")
            .join(shared, F.col("key") == F.col("shared"), "left"))
    is_copy = F.col("refers_to").isNotNull()
    blocks = rows.select(
        F.concat_ws(":", "key", F.when(F.col("shared").isNotNull(), F.monotonically_increasing_id())).alias("key"),
        "url", "refers_to", "digest",
        F.when(is_copy, binary("")).otherwise(F.concat(binary(HTTP_HEAD), chunked(F.col("payload")))).alias("block"))
    last = F.greatest(F.lit(1), F.ceil(F.octet_length("block") / segment_bytes)).cast("int")
    segments = blocks.withColumn("last", last).withColumn("segment", F.explode(F.sequence(F.lit(1), "last")))
    part = F.col("block").substr((F.col("segment") - 1) * segment_bytes + 1, F.lit(segment_bytes))

    def line(name: str, value: Column | str, when: Column | None = None) -> Column:
        text = F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(CRLF))
        return text if when is None else F.when(when, text).otherwise("")

    first, split = F.col("segment") == 1, F.col("last") > 1
    name = F.concat(F.lit("<urn:page:"), "key", F.lit(">"))
    clean_url = F.regexp_replace("url", r"[\r\n]", "")
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(~first, "continuation").when(is_copy, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.when(first, name).otherwise(F.concat(F.lit("<urn:page:"), "key", F.lit("#"), "segment", F.lit(">")))),
        line("WARC-Date", date), line("WARC-Target-URI", clean_url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"), first),
        line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", is_copy),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "refers_to", F.lit(">")), is_copy),
        line("WARC-Segment-Number", F.col("segment").cast("string"), split),
        line("WARC-Segment-Origin-ID", name, ~first),
        line("WARC-Segment-Total-Length", F.octet_length("block").cast("string"), split & (F.col("segment") == F.col("last"))),
        line("Content-Length", F.octet_length("part").cast("string")), F.lit(CRLF))
    # The text writer stores bytes as they are and ends each record as the format asks.
    (segments.withColumn("part", part).select(F.concat(binary(head), F.col("part")).cast("string").alias("value"))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", per_archive).text(path))


def records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an open archive."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        yield head, archive.read(int(head["content-length"]))


def payload_of(block: bytes) -> bytes:
    """The body of an HTTP response, with chunked transfer framing undone."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def parse_archives(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """Records that are segments of longer ones, or those that are not, by ``segmented``."""
    names = [c.split()[0] for c in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for head, block in records(gzip.open(io.BytesIO(content.as_py()))):
                    if ("warc-segment-number" in head) != segmented:
                        continue
                    kind = head["warc-type"]
                    rows.append((head.get("warc-segment-origin-id", head["warc-record-id"]), kind,
                                 head.get("warc-refers-to"), head.get("warc-payload-digest"),
                                 int(head.get("warc-segment-number", 1)),
                                 int(head["warc-segment-total-length"]) if "warc-segment-total-length" in head else None,
                                 block if segmented or kind != "response" else payload_of(block)))
                    held += len(block)
                    if held > 8 << 20:
                        yield to_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 4 + [pa.int64()] * 2 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def reassemble(segments: DataFrame) -> DataFrame:
    """One row per origin record: its segments in order, joined and checked.

    A record with a missing segment, or whose length is not the stated total, has a null payload.
    """
    grouped = segments.groupBy("record_id").agg(
        F.max(F.when(F.col("segment") == 1, F.struct("record_type", "refers_to", "digest"))).alias("head"),
        F.max("total").alias("total"),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"))

    @F.udf("binary", useArrow=True)
    def joined(numbers, blocks, total):
        block = b"".join(blocks)
        if list(numbers) != list(range(1, len(blocks) + 1)) or len(block) != total:
            return None
        return payload_of(block)

    return grouped.select("record_id", "head.*", joined("parts.segment", "parts.block", "total").alias("payload"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """``(record_id, record_type, refers_to, digest, payload)`` of every record in the folder ``path``.

    Revisit records have an empty payload; ``digest`` is that of the full one.
    """
    columns = ["record_id", "record_type", "refers_to", "digest"]
    whole = parse_archives(spark, path, segmented=False).select(*columns, F.col("block").alias("payload"))
    return whole.unionByName(reassemble(parse_archives(spark, path, segmented=True)).select(*columns, "payload"))
