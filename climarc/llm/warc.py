"""WARC archives with an index, and reading of selected records.

Each task writes its pages as one archive of gzip members, and returns an
index row for each record: file, offset, length, URL and digest.  A reader
takes any selection of index rows, joins nearby byte ranges of a file into few
reads, and parses only those.  An archive counts only if the index names it,
so files of lost or repeated tasks do no harm."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climarc.llm.shared import bound_batches, new_folder, stored, utf8, whole_groups, whole_row

INDEX = "page_id bigint, file string, offset bigint, length bigint, url string, digest string"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
#: An archive is closed once it has this many bytes.
FILE_BYTES = 256 << 20
#: Unwanted bytes that are read rather than skipped, and the largest read.
GAP, READ_BYTES = 64 << 10, 8 << 20
#: What a task reads, and the most tasks that share the work.
TASK_BYTES, TASKS = 32 << 20, 20_000
#: Every record carries its page's id in such a name.
NAME = "urn:page:{}"


def digest(payload: bytes) -> str:
    """Bare base-32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None) -> bytes:
    """One record.  A response holds the payload after an HTTP head, as readers
    of such files expect; a revisit leaves it out and names its original.
    Control characters in a URL are percent-encoded."""
    link = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{NAME.format('' if page_id is None else page_id)}>",
        f"WARC-Target-URI: {link}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{sha1}",
        f"Payload-Length: {len(payload)}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{NAME.format(refers_to)}>"]
        block = b""
    else:
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """The fields of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(x) if (x := fields.get(name, "<urn:page:>")[10:-1]) else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(fields["Payload-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None,
    }


def with_originals(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """``pages(page_id, url, html)`` with ``refers_to``: for all but the
    smallest page_id with an equal payload, that page_id.  Payloads smaller
    than ``min_revisit_bytes`` stay responses.  Rows that repeat a page_id and
    payload are alike, and pages without an id neither refer nor are referred
    to."""
    payload = utf8("html")
    keyed = pages.select("page_id", F.sha2(payload, 256).alias("key"), F.octet_length(payload).alias("size"))
    keyed = keyed.where(F.col("page_id").isNotNull() & (F.col("size") >= min_revisit_bytes))
    shared = keyed.groupBy("key").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keyed.join(shared, "key").where("page_id > refers_to").select("page_id", "key", "refers_to").distinct()
    rows = pages.select(whole_row(pages).alias("row"), "page_id", F.sha2(payload, 256).alias("key"))
    found = rows.join(revisits, ["page_id", "key"], "left")
    return found.select(*[F.col(f"row.`{name}`") for name in pages.columns if name != "refers_to"], "refers_to")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages(page_id, url, html, refers_to)``
    to archives in ``folder``, and return the stored index."""
    bound_batches(pages.sparkSession)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        out, name, offset = None, "", 0
        for frame in frames:
            rows = []
            for page_id, url, html, refers_to in frame.itertuples(index=False):
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                payload, of = bytes(html), None if pd.isna(refers_to) else int(refers_to)
                sha1, page_id = digest(payload), None if pd.isna(page_id) else int(page_id)
                packed = zlib.compress(record(page_id, url, payload, sha1, of), 1, 31)
                out.write(packed)
                rows.append((page_id, name, offset, len(packed), url, sha1))
                offset += len(packed)
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in INDEX.split(", ")]).astype({"page_id": "Int64"})
        if out is not None:
            out.close()

    return stored(pages.select("page_id", "url", utf8("html").alias("html"), "refers_to").mapInPandas(write, INDEX), "warc-index")


def ranges(offsets: list[int], lengths: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Join sorted byte ranges: (first row, row after the last, start, end)."""
    first = 0
    for i in range(1, len(offsets) + 1):
        start, end = offsets[first], offsets[i - 1] + lengths[i - 1]
        if i == len(offsets) or offsets[i] > end + GAP or offsets[i] + lengths[i] - start > READ_BYTES:
            yield first, i, start, end
            first = i


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that the index rows ``selected`` point to.

    Files are cut into stretches, which are dealt to as many tasks as the
    records' bytes ask for; the index alone is too small to tell.  A revisit has
    no payload of its own."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(folder)
        for group in whole_groups(frames, ["file", "stretch"]):
            for _, rows in group.groupby(["file", "stretch"], sort=False):
                offsets, lengths = rows["offset"].tolist(), rows["length"].tolist()
                with system.open_input_file(f"{base}/{rows['file'].iloc[0]}") as source:
                    for first, after, start, end in ranges(offsets, lengths):
                        data = source.read_at(end - start, start)
                        found = [parse(zlib.decompress(data[o - start : o - start + n], 31)) for o, n in zip(offsets[first:after], lengths[first:after])]
                        yield pd.DataFrame(found).astype({"page_id": "Int64", "refers_to": "Int64"})

    rows = selected.select("file", F.floor(F.col("offset") / READ_BYTES).alias("stretch"), "offset", "length").distinct()
    total = selected.agg(F.sum("length")).first()[0] or 0
    tasks = min(-(-total // TASK_BYTES) or 1, TASKS)
    return rows.repartition(tasks, "file", "stretch").sortWithinPartitions("file", "stretch", "offset").mapInPandas(read, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read every record back."""
    pages = with_originals(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
    folder = new_folder(pages, "warc")
    folder = folder if "://" in folder else f"file://{folder}"
    records = read_records(write_archives(pages, folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
