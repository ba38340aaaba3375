"""WARC archives of web pages in which each payload is stored once.

Headers are grouped by payload digest; the record with the smallest page id keeps
the payload as a response, and the others become revisit records that refer to it.
Archives are gzipped text with the record separator as line end, written and
committed by Spark, so they can lie in any store that Spark writes to.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm.frames import prepared

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: each 5 hex digits make 4 of base 32."""
    code = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(code, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit("")) for name, value in fields])


def _name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(spark: SparkSession, pages: DataFrame, path: str, min_payload: int = 0) -> None:
    """Write one record per page (page_id, url, html) into a new folder of archives.

    Of pages with equal payloads of at least `min_payload` bytes, the one with the
    smallest page_id is the response.  A null html is an empty payload.  Rows that
    repeat the smallest page_id are all responses, and so are rows without an id.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20]", "%20").alias("url"), payload.alias("payload"), F.octet_length(payload).alias("size"), sha1_base32(payload.cast("binary")).alias("digest"))
    firsts = rows.where((F.col("size") >= min_payload) & F.col("page_id").isNotNull()).groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("first"))
    original = F.col("page_id").isNull() | (F.col("size") < min_payload) | F.col("first").isNull() | (F.col("page_id") == F.col("first.page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    body = F.when(F.col("original"), F.col("payload")).otherwise("")
    revisited = ~F.col("original")
    header = _lines(
        ("WARC-Type", F.when(F.col("original"), "response").otherwise("revisit")),
        ("WARC-Record-ID", _name(F.col("page_id"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.coalesce("url", F.lit("about:blank"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisited, PROFILE)),
        ("WARC-Refers-To", F.when(revisited, _name(F.col("first.page_id")))),
        ("WARC-Refers-To-Target-URI", F.when(revisited, F.col("first.url"))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", (F.octet_length("http") + F.octet_length("body")).cast("string")),
    )
    joined = rows.join(firsts, "digest", "left").withColumn("original", original)
    records = joined.withColumns({"http": http, "body": body}).select(F.concat(F.lit("WARC/1.1"), header, F.lit(END), "http", "body").alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").text(path)


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, from an archive cut at blank lines."""
    end = END.encode()
    for piece in pieces:
        if not (head := piece.lstrip(b"\r\n")):
            continue
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size, block = int(fields["Content-Length"]), bytearray()
        while len(block) < size:
            block += next(pieces) + end
        yield fields, bytes(block[:size])


def read_archives(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """The records of a folder of archives, payloads checked against their digests.

    Returns page_id, url, record_type, payload (null for revisits), payload_bytes
    and payload_digest, both of the full payload, and refers_to.
    """
    prepared(spark)
    names = ["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string()]

    def number(name: str | None) -> str | None:
        return (name or "")[len("<urn:page:") : -1] or None

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for fields, block in records(x.as_py() for batch in batches for x in batch.column(0)):
            http, _, payload = block.partition(END.encode())
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            size = int(http.rpartition(b"Content-Length: ")[2])
            response = fields["WARC-Type"] == "response"
            if response and (len(payload), b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
                raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
            rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], payload if response else None, size, digest, number(fields.get("WARC-Refers-To"))))
            held += len(payload)
            if held > 4 << 20 or len(rows) >= 5000:
                yield made(rows)
                rows, held = [], 0
        if rows:
            yield made(rows)

    pieces = spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary").alias("piece"))
    found = pieces.mapInArrow(read, "page_id string, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string")
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})
