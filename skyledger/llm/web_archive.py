"""WARC archives: a writer that stores equal pages once, and a reader that salvages damaged files.

Each record is a gzip member of its own. The reader checks every member and record; where
one fails it searches for the next gzip member (or version line, in a plain file) that
holds a valid record, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common import read_table, read_whole, spread_files, task_name, write_whole
from skyledger.session import new_work_dir, ship_package

LEAST_REVISIT = 1000
ARCHIVE_BYTES = 32 << 20
VERSION = b"WARC/1.1"
MEMBER = b"\x1f\x8b\x08"
_LINE = re.compile(rb"WARC/1\.[01]\r?\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = "file string, offset long, length long, record_type string, headers map<string,string>, payload binary"


def make_record(headers: dict[str, object], payload: bytes, kind: str) -> bytes:
    """One uncompressed WARC record with its digest and length."""
    lines = [VERSION, b"WARC-Type: " + kind.encode()]
    lines += [f"{k}: {v}".replace("\r", " ").replace("\n", " ").encode() for k, v in headers.items() if v is not None]
    body = b"" if kind == "revisit" else payload
    lines.append(b"WARC-Block-Digest: sha1:" + hashlib.sha1(body).hexdigest().encode())
    lines.append(b"Content-Length: " + str(len(body)).encode())
    return b"\r\n".join(lines) + b"\r\n\r\n" + body + b"\r\n\r\n"


def pack_member(record: bytes, level: int = 1) -> bytes:
    press = zlib.compressobj(level, wbits=31)
    return press.compress(record) + press.flush()


def header_value(headers: dict[str, str], name: str) -> str:
    """The value of a header, whatever the case of its name; empty where there is none."""
    return headers.get(name) or next((v for k, v in headers.items() if k.lower() == name.lower()), "")


def _digest_holds(digest: str, body: bytes) -> bool:
    """Whether a SHA-1 digest, hexadecimal or base32, is that of ``body``; other algorithms are not checked."""
    kind, _, value = digest.partition(":")
    if kind.lower() != "sha1":
        return True
    own = hashlib.sha1(body)
    return value.lower() == own.hexdigest() or value.upper() == b32encode(own.digest()).decode()


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, body and end of the record at ``at``; None unless it is whole and its digest holds."""
    head = data.find(b"\r\n\r\n", at)
    if head < 0 or not _LINE.match(data, at):
        return None
    pairs = [line.partition(b":") for line in data[at:head].split(b"\r\n")[1:]]
    headers = {k.decode("utf-8", "replace").strip(): v.decode("utf-8", "replace").strip() for k, _, v in pairs}
    length = header_value(headers, "Content-Length")
    if not length.isdecimal():
        return None
    end = head + 4 + int(length)
    body = data[head + 4 : end]
    if data[end : end + 4] != b"\r\n\r\n" or not _digest_holds(header_value(headers, "WARC-Block-Digest"), body):
        return None
    return headers, body, end + 4


def _open_member(data: bytes, at: int, step: int = 1 << 16) -> tuple[bytes, int] | None:
    """Content and end of the gzip member at ``at``; None where its stream or checksum fails."""
    unpack, parts = zlib.decompressobj(wbits=31), []
    try:
        while not unpack.eof and at < len(data):
            parts.append(unpack.decompress(data[at : at + step]))
            at += step
    except zlib.error:
        return None
    return (b"".join(parts), min(at, len(data)) - len(unpack.unused_data)) if unpack.eof else None


def _records(data: bytes, at: int = 0) -> tuple[list[tuple[dict[str, str], bytes]], bool]:
    """The valid records of an unpacked member, and whether they fill it."""
    found, whole = [], True
    while at < len(data):
        if record := parse_record(data, at):
            found.append(record[:2])
            at = record[2]
        else:
            whole, line = False, _LINE.search(data, at + 1)
            at = line.start() if line else len(data)
    return found, whole and bool(found)


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """(offset, length, headers, body) of every valid record of an archive, in order.

    Bytes that belong to no valid record come as gaps whose headers are None; so does a
    member that is damaged in part, after the records saved from it.
    """
    at, gap = 0, None
    while at < len(data):
        found, whole, end = [], True, at
        if data.startswith(MEMBER, at):
            if member := _open_member(data, at):
                (found, whole), end = _records(member[0]), member[1]
        elif record := parse_record(data, at):
            found, end = [record[:2]], record[2]
        if found:
            if gap is not None:
                yield gap, at - gap, None, b""
                gap = None
            for headers, body in found:
                yield at, end - at, headers, body
            if not whole:
                yield at, end - at, None, b""
            at = end
            continue
        gap = at if gap is None else gap
        member, line = data.find(MEMBER, at + 1), _LINE.search(data, at + 1)
        at = min([x for x in (member, line.start() if line else -1) if x >= 0], default=len(data))
    if gap is not None:
        yield gap, len(data) - gap, None, b""


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes records (headers map, payload binary, kind) to archives under ``folder``; returns their names.

    Each task attempt writes files of its own names, so only those of finished attempts are listed.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, held, size, number = task_name(), [], 0, 0
        for batch in batches:
            for headers, payload, kind in zip(batch["headers"], batch["payload"], batch["kind"], strict=True):
                held.append(pack_member(make_record(dict(headers), payload, kind)))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield pd.DataFrame({"file": [write_whole(folder, f"pages-{name}-{number:05d}.warc.gz", b"".join(held))]})
                    held, size, number = [], 0, number + 1
        if held:
            yield pd.DataFrame({"file": [write_whole(folder, f"pages-{name}-{number:05d}.warc.gz", b"".join(held))]})

    return records.select("headers", "payload", "kind").mapInPandas(write, "file string")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives named in ``files`` (column file), damaged parts skipped.

    Rows whose record_type is ``gap`` log the quarantined bytes: file, offset, length.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch["file"]:
                held, size = [], 0
                for offset, length, headers, body in salvage(read_whole(folder, file)):
                    held.append((file, offset, length, header_value(headers, "WARC-Type") if headers else "gap", headers or {}, body))
                    size += len(body) + 500
                    if size > 4 << 20:
                        yield pd.DataFrame(held, columns=["file", "offset", "length", "record_type", "headers", "payload"])
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held, columns=["file", "offset", "length", "record_type", "headers", "payload"])

    return spread_files(files).mapInPandas(read, RECORD_FIELDS)


def _record_uri(name: Column) -> Column:
    """A record id made from ``name``, so that other records can refer to it; NULL for NULL."""
    return F.regexp_replace(F.md5(name), "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>")


def page_records(pages: DataFrame, least: int = LEAST_REVISIT, written: dt.datetime | None = None) -> DataFrame:
    """WARC records of ``pages`` (page_id, url, html): headers, payload, kind.

    Of pages with equal payloads of ``least`` bytes or more, the one with the largest page_id
    is stored as a response and the others revisit it. A NULL html is an empty payload; rows
    without page_id are responses, and so is every row with the largest page_id where several
    rows have it. ``written`` (UTC, now by default) dates the records.
    """
    written = written or dt.datetime.now(dt.UTC)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"size": F.octet_length("payload"), "digest": F.sha1("payload")}
    )
    stored = (
        rows.where((F.col("size") >= least) & F.col("page_id").isNotNull())
        .groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "original")
    )
    revisit = (F.col("original") != F.col("page_id")) & (F.col("size") >= least)
    joined = rows.join(stored, "digest", "left").withColumn("revisit", F.coalesce(revisit, F.lit(False)))
    again = lambda value: F.when(F.col("revisit"), value)
    own_id = F.coalesce(_record_uri(F.col("page_id").cast("string")), _record_uri(F.concat_ws(" ", "url", "digest")))
    fields = {
        "WARC-Record-ID": own_id, "WARC-Date": F.lit(written.strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.col("url").cast("string"), "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": again(F.lit(REVISIT_PROFILE)), "WARC-Refers-To": again(_record_uri(F.col("original").cast("string"))),
        "Payload-Length": F.col("size").cast("string"), "Page-ID": F.col("page_id").cast("string"),
        "Refers-To-Page": again(F.col("original").cast("string")),
    }
    headers = F.map_from_arrays(F.array(*map(F.lit, fields)), F.array(*fields.values()))
    return joined.select(
        headers.alias("headers"),
        F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        F.when(F.col("revisit"), "revisit").otherwise("response").alias("kind"),
    )


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archives ``pages`` in the shared work folder and lists the records read back from there."""
    ship_package(spark)
    folder = new_work_dir(spark, "archives")
    write_archives(page_records(pages), f"{folder}/warc").write.parquet(f"{folder}/files")
    records = read_archives(spark.read.parquet(f"{folder}/files"), f"{folder}/warc")
    header = F.col("headers").getItem
    return records.where("record_type != 'gap'").select(
        header("Page-ID").cast("long").alias("page_id"),
        header("Payload-Length").cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "response", F.sha1("payload"))
        .otherwise(F.substring_index(header("WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        "record_type",
        header("Refers-To-Page").cast("long").alias("refers_to"),
        "file", "offset", "length",
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page as WARC, equal pages once, and lists the records read back."""
    return archive_pages(spark, read_table(spark, folder, "pages"))
