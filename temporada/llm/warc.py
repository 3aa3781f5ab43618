"""Web archives: writing WARC files from Spark, and a reader that salvages damaged ones.

Every record is a gzip member of its own. The reader checks each record
(compression checksum, header, length, digests). After a failed check it
searches for the next gzip member or version line that passes, goes on from
there, and reports the bytes in between as a gap. Inside a gzip member, too, it
goes on with the next sound record, even if the compression breaks part-way.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import logging
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporada.llm.shared import pick

log = logging.getLogger(__name__)

#: An empty gzip member. It stands between records, where Spark's text writer needs a separator.
BETWEEN = gzip.compress(b"", mtime=0)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.\d\r\n")
VERSION = re.compile(rb"WARC/1\.\d\r\n")
#: Rows given to Spark's text writer hold records of about this many compressed bytes, ...
ROW_BYTES = 1 << 20
#: ... and an archive has this many rows. The reader holds one archive in memory.
PER_ARCHIVE = 64
#: Payload bytes in a batch of the reader's result, about.
BATCH_BYTES = 64 << 20
#: Compressed bytes given to the decompressor at once; what lies behind a record's end is copied at most this far.
STEP = 1 << 14


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _lines(*pairs: tuple[str, object]) -> bytes:
    clean = ((k, re.sub(r"[\r\n]+", " ", str(v))) for k, v in pairs if v is not None)
    return "".join(f"{k}: {v}\r\n" for k, v in clean).encode("utf-8", "replace")


def record(page_id: int | str, url: str | None, payload: bytes, refers_to: int | str | None, date: str) -> bytes:
    """A response record, or a revisit record if ``refers_to`` names the page with the same payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload)))
    block = http + b"\r\n" + (payload if refers_to is None else b"")
    head = _lines(
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
        ("WARC-Profile", None if refers_to is None else SAME_PAYLOAD),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    )
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def _rows(members: Iterable[bytes], row_bytes: int) -> Iterator[bytes]:
    """``members`` joined to rows, so that the number of rows measures their bytes.

    A row reaches ``row_bytes`` with its last member. After a larger one come
    empty rows, one for each ``row_bytes``; so only the last record of an
    archive can take it over its size.
    """
    row, size = [], 0
    for member in members:
        row.append(member)
        size += len(member)
        if size >= row_bytes:
            yield BETWEEN.join(row)
            yield from [b""] * (size // row_bytes - 1)
            row, size = [], 0
    if row:
        yield BETWEEN.join(row)


def write_archives(pages: DataFrame, folder: str, date: str, at_least: int = 0, row_bytes: int = ROW_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives in ``folder``.

    Of pages with equal payloads of ``at_least`` bytes or more, the one with
    the largest page_id becomes a response and the others revisit it. A null
    html is an empty payload. A page without an id revisits a page with one,
    but none revisits it. An archive has at most ``PER_ARCHIVE`` times
    ``row_bytes`` compressed bytes and one record more. Spark's own writer makes the files, so any file
    system works and lost tasks leave nothing behind.
    """
    rows = pick(pages, "page_id", "url", "html")
    rows = rows.withColumn("html", F.coalesce("html", F.lit(""))).withColumn("sha", F.unhex(F.sha1(F.encode("html", "UTF-8"))))
    long_enough = F.octet_length("html") >= at_least
    first = rows.where(long_enough).groupBy("sha").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    # A payload that many pages share is spread over several partitions.
    first = first.where("n > 1").select("sha", "first", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("salt"))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(16)).cast("int"))
    joined = salted.join(first, ["sha", "salt"], "left")
    refers_to = F.when(long_enough & ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pages = (page for b in batches for page in zip(b["page_id"], b["url"], b["html"], b["refers_to"]))
        packed = (gzip.compress(record(i, u, h.encode(), r, date), 6, mtime=0) for i, u, h, r in pages)
        for row in _rows(packed, row_bytes):
            yield pd.DataFrame({"member": [row]})

    # As text, ids stay exact in pandas where some are null.
    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    found = joined.select(
        page_id.alias("page_id"), "url", "html", refers_to.cast("string").alias("refers_to")
    ).mapInPandas(members, "member binary")
    writer = found.select(F.col("member").cast("string")).write
    writer.option("encoding", "ISO-8859-1").option("lineSep", BETWEEN.decode("ISO-8859-1")).option(
        "maxRecordsPerFile", PER_ARCHIVE
    ).text(folder)


class Found(NamedTuple):
    """A record, or a gap between records (then ``gap`` says which check failed).

    What lies inside a gzip member, records and gaps, has the place of the member.
    """

    offset: int
    length: int
    gap: str | None
    headers: dict[str, str]
    payload: bytes


def _headers(data: bytes, at: int) -> tuple[int, dict[str, str]]:
    """Where the block behind the header lines at ``at`` starts, and the headers by lower-case name.

    The first line that is no header ends the search. Otherwise, each of many
    damaged records would be read up to the next sound one.
    """
    headers: dict[str, str] = {}
    while not data.startswith(b"\r\n", at):
        end = data.find(b"\r\n", at)
        name, colon, value = data[at : max(at, end)].decode("utf-8", "replace").partition(":")
        if not colon and name[:1] not in (" ", "\t"):  # a header may go on after a blank
            raise ValueError("header not closed")
        headers[name.strip().lower()] = value.strip()
        at = end + 2
    return at + 2, headers


def _record(data: bytes, at: int) -> tuple[int, dict[str, str], bytes]:
    """The end, headers and payload of the record at ``at``; ValueError says which check failed."""
    version = VERSION.match(data, at)
    if not version:
        raise ValueError("no version line")
    end, headers = _headers(data, version.end())
    size = headers.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        raise ValueError("no content length")
    block_end = end + int(size)
    if data[block_end : block_end + 4] != b"\r\n\r\n":
        raise ValueError("record not closed at its length")
    block = data[end:block_end]
    payload = block.partition(b"\r\n\r\n")[2] if "application/http" in headers.get("content-type", "") else block
    whole = headers.get("warc-type") != "revisit"
    for name, part in (("warc-block-digest", block), ("warc-payload-digest", payload if whole else None)):
        told = headers.get(name, "").removeprefix("sha1:")
        if part is not None and name in headers and len(told) == 32 and told != digest(part):
            raise ValueError(f"wrong {name}")
    if not whole:
        length = re.search(rb"(?im)^content-length: *(\d+)", block)
        headers["payload-length"] = length[1].decode() if length else ""
    return block_end + 4, headers, payload


def _unpack(data: bytes, at: int) -> tuple[int, bytes, str | None]:
    """The end of the gzip member at ``at``, what it holds up to its first damage, and what is wrong with it."""
    unzip, parts, end = zlib.decompressobj(31), [], at
    try:
        while end < len(data) and not unzip.eof:
            parts.append(unzip.decompress(data[end : end + STEP]))
            end = min(end + STEP, len(data))
    except zlib.error:
        # The failed step gave nothing back. Byte by byte it gives all that precedes the damage.
        unzip = zlib.decompressobj(31)
        for start in range(at, end, STEP):
            unzip.decompress(data[start : start + STEP])
        try:
            while True:
                parts.append(unzip.decompress(data[end : end + 1]))
                end += 1
        except zlib.error:
            return end, b"".join(parts), "damaged gzip member"
    return end - len(unzip.unused_data), b"".join(parts), None if unzip.eof else "gzip member cut off"


def _member(data: bytes, at: int) -> tuple[int, list[tuple[dict[str, str], bytes]], str | None, bool]:
    """The end of the gzip member at ``at``, its sound records, the first check that failed, and whether the end is certain."""
    end, inside, damage = _unpack(data, at)
    records, place, why, seen = [], 0, None, set()
    while place < len(inside):
        try:
            start, (place, headers, payload) = place, _record(inside, place)
            # Damaged compression can repeat what precedes it, whole records included.
            same = hashlib.sha1(inside[start:place]).digest() if damage else None
            if same is None or same not in seen:
                records.append((headers, payload))
            seen.add(same)
        except ValueError as error:
            why = why or str(error)
            following = VERSION.search(inside, place + 1)
            place = following.start() if following else len(inside)
    if damage == "damaged gzip member" and not why and len(records) == 1:
        records = []  # the damage is in the only record's header, which has no digest
    return end, records, damage or why, not damage


def salvage(data: bytes) -> Iterator[Found]:
    """All sound records of an archive in their order, and the gaps between them."""
    at, gap, why, unpacked = 0, -1, "", 0
    while at < len(data):
        failed, certain = None, True
        if data.startswith(b"\x1f\x8b", at):
            end, records, failed, certain = _member(data, at)
        else:
            try:
                end, *one = _record(data, at)
                records = [tuple(one)]
            except ValueError as error:
                end, records, failed, certain = at, [], str(error), False
        if gap >= 0 and records:
            yield Found(gap, at - gap, why, {}, b"")
            gap = -1
        for headers, payload in records:
            yield Found(at, end - at, None, headers, payload)
        if failed and gap < 0:
            gap, why = at, failed
        if certain:
            if failed and records:
                yield Found(gap, end - gap, why, {}, b"")
                gap = -1
            at = end
            continue
        if records:
            unpacked = end
        # Version lines in a member whose records were found are these records again, stored without compression.
        starts = (m.start() for m in START.finditer(data, at + 1) if m.start() >= unpacked or m[0][:1] == b"\x1f")
        at = next(starts, len(data))
    if gap >= 0:
        yield Found(gap, len(data) - gap, why, {}, b"")


COLUMNS = (
    "archive string, offset long, length long, gap string, record_type string, record_id string, url string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``, plain or compressed, and every gap.

    Rows with a ``gap`` stand for quarantined bytes: which archive, from which
    offset, how many, and the check that failed. They are also logged. A gap
    inside a gzip member has the member's offset and length, as its records do. A
    revisit has no payload, but the size and digest of the one it refers to.
    Without ``payloads`` that column is null. Each archive is read by one
    task and held in memory.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, data in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for x in salvage(data):
                    if x.gap:
                        log.warning("%s: %d bytes from %d quarantined: %s", archive, x.length, x.offset, x.gap)
                        rows.append((archive, x.offset, x.length, x.gap, *[None] * 7))
                        continue
                    h = x.headers
                    revisit = h.get("warc-type") == "revisit"
                    size = int(h["payload-length"]) if revisit and h["payload-length"] else None if revisit else len(x.payload)
                    told = h.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(x.payload)
                    names = [h.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-target-uri", "warc-refers-to")]
                    rows.append((archive, x.offset, x.length, None, h.get("warc-type"), *names, told, size, x.payload if payloads else None))
                    held += len(x.payload) if payloads else 0
                    if len(rows) >= 2000 or held >= BATCH_BYTES:
                        yield _frame(rows)
                        rows, held = [], 0
                yield _frame(rows)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInPandas(run, COLUMNS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")])
    return frame.astype({"payload_bytes": "Int64"})


def archived_pages(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Archive ``pages`` in ``folder`` and return an index of what can be read back.

    Columns: page_id (null for pages without one), payload_bytes, payload_digest, record_type, refers_to
    (the page_id of the response that a revisit refers to), archive, offset
    and length.
    """
    write_archives(pages, folder, date)
    found = read_archives(pages.sparkSession, folder, payloads=False).where("gap is null")
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    return found.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"), "archive", "offset", "length",
    )
