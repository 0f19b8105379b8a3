"""Web archives: writing pages as WARC files and reading them back.

Long payloads are written as segments: a first record and continuation records
that name it as their origin.  The reader takes records in any order, groups
the segments of a record by their origin, orders them by number, checks the
total length, and undoes the chunked transfer framing of the HTTP body.

Of pages with equal payloads the one with the largest id is stored as a
``response``; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.batches import slices, texts
from roadpulse.llm.staging import staged
from roadpulse.sources.tables import new_work_dir

END = "\r\n\r\n"
LEAST_REVISIT_BYTES = 0
SEGMENT_CHARS = 1 << 17
CHUNK_CHARS = 1 << 14
RECORDS_PER_FILE = 2_000
DATE = "2024-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record_id: str, block: str, **fields: object) -> str:
    """One record without the line ends that close it."""
    names = {k.replace("_", "-"): v for k, v in fields.items() if v is not None}
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": DATE, **names}
    head["Content-Length"] = len(block.encode())
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n" + block


def response_records(
    page_id: str, record_id: str, uri: str, payload: str, digest: str, segment_chars: int = SEGMENT_CHARS
) -> list[str]:
    """A page's response record, in as many segments as its length asks for."""
    chunks = (payload[i : i + CHUNK_CHARS] for i in range(0, len(payload), CHUNK_CHARS))
    framed = "".join(f"{len(c.encode()):x}\r\n{c}\r\n" for c in chunks)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked{END}"
    block = f"{http}{framed}0{END}"
    parts = [block[i : i + segment_chars] for i in range(0, len(block), segment_chars)]
    common = {"WARC_Target_URI": uri, "Page_ID": page_id}
    fields = common | {"WARC_Payload_Digest": f"sha1:{digest}"}
    if len(parts) == 1:
        return [_record("response", record_id, block, **fields)]
    records = [_record("response", record_id, parts[0], **fields, WARC_Segment_Number=1)]
    for number, part in enumerate(parts[1:], 2):
        last = len(block.encode()) if number == len(parts) else None
        records.append(
            _record(
                "continuation",
                f"{record_id}:{number}",
                part,
                **common,
                WARC_Segment_Origin_ID=f"<{record_id}>",
                WARC_Segment_Number=number,
                WARC_Segment_Total_Length=last,
            )
        )
    return records


def revisit_record(page_id: str, record_id: str, uri: str, size: int, digest: str, refers_to: str) -> str:
    """A record that stands for a payload stored with another page."""
    return _record(
        "revisit",
        record_id,
        f"HTTP/1.1 200 OK\r\nContent-Length: {size}{END}",
        WARC_Target_URI=uri,
        Page_ID=page_id,
        WARC_Payload_Digest=f"sha1:{digest}",
        WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        WARC_Refers_To=f"<urn:page:{refers_to}>",
    )


def write_archives(pages: DataFrame, segment_chars: int = SEGMENT_CHARS) -> str:
    """Writes a record per row of ``pages`` (page_id, url, html) and returns the archives' folder.

    The files are plain WARC: each line separator that Spark's text writer puts
    after a row is the end of a record.  A null html is an empty payload.  Rows
    that repeat id and payload of the largest id are all responses; a null id
    is smaller than any other.
    """
    spark = pages.sparkSession
    page = pages.select(
        "page_id",
        F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    digest = F.sha1(F.encode("html", "UTF-8"))
    kept = staged(
        page.where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
        .groupBy(digest.alias("digest"))
        .agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and response_id is not null")
        .drop("n"),
        "warc-payloads",
    )
    marked = page.withColumn("digest", digest).join(kept, "digest", "left")
    revisits = F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    rows = marked.select(
        F.col("page_id").cast("string"),
        F.uuid().alias("record"),
        "url",
        "html",
        F.when(revisits, F.col("response_id").cast("string")).alias("refers_to"),
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for page_id, record, url, html, refers_to in zip(
                *(c.to_pylist() for c in batch.columns), strict=True
            ):
                uri = url.replace("\r", "%0D").replace("\n", "%0A")
                payload = html.encode()
                sha1 = payload_digest(payload)
                name = "" if page_id is None else page_id
                if refers_to is None:
                    out += response_records(name, f"urn:uuid:{record}", uri, html, sha1, segment_chars)
                else:
                    out.append(
                        revisit_record(name, f"urn:uuid:{record}", uri, len(payload), sha1, refers_to)
                    )
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], names=["value"])

    path = new_work_dir(spark, "warc")
    (
        rows.mapInArrow(records, "value string")
        .write.option("lineSep", END)
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )
    return path


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and the block of each record of a WARC file."""
    at = 0
    while (start := content.find(b"WARC/", at)) >= 0:
        end = content.index(END.encode(), start)
        lines = content[start:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(head["content-length"])
        yield head, content[end + 4 : at]


def http_payload(block: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the body of an HTTP response, without its transfer framing."""
    head, _, body = block.partition(END.encode())
    lines = head.decode("latin-1").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if fields.get("transfer-encoding", "").lower() != "chunked":
        return fields, body
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].split(b";")[0], 16)
        if not size:
            return fields, b"".join(parts)
        parts.append(body[line_end + 2 : line_end + 2 + size])
        at = line_end + 2 + size + 2


_RECORD = (
    "origin string, segment int, total long, kind string, page_id string, "
    "refers_to string, digest string, block binary"
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The page records of a folder of WARC files.

    Columns: ``page_id``, ``kind`` (response or revisit), ``refers_to`` (a page
    id), ``digest`` (as in the header), ``payload`` (null for revisits) and
    ``payload_bytes``.  Segments may lie in any file and order; a record whose
    segments don't add up to its total length, or whose payload doesn't match its
    digest, fails the job.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            rows = []
            for head, block in parse_records(batch.column(0)[0].as_py()):
                own = head["warc-record-id"]
                rows.append(
                    {
                        "origin": head.get("warc-segment-origin-id", own),
                        "segment": int(head.get("warc-segment-number", 0)),
                        "total": int(head.get("warc-segment-total-length", 0)) or None,
                        "kind": head["warc-type"],
                        "page_id": head.get("page-id") or None,
                        "refers_to": head.get("warc-refers-to", "").strip("<>").removeprefix("urn:page:") or None,
                        "digest": head.get("warc-payload-digest", "").removeprefix("sha1:"),
                        "block": block,
                    }
                )
            for i in range(0, len(rows), 256):
                yield pa.RecordBatch.from_pylist(rows[i : i + 256], schema=arrow)

    arrow = pa.schema(
        [
            ("origin", pa.string()),
            ("segment", pa.int32()),
            ("total", pa.int64()),
            ("kind", pa.string()),
            ("page_id", pa.string()),
            ("refers_to", pa.string()),
            ("digest", pa.string()),
            ("block", pa.binary()),
        ]
    )
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    records = staged(files.select("content").mapInArrow(parse, _RECORD), "warc-records")
    parts = F.array_sort(F.collect_list(F.struct("segment", "block")))
    joined = (
        records.where("segment > 0")
        .groupBy("origin")
        .agg(
            parts.alias("parts"),
            F.max("total").alias("total"),
            *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("kind", "page_id", "digest")],
        )
        .withColumn("block", F.expr("aggregate(parts, X'', (all, p) -> concat(all, p.block))"))
    )
    whole = F.col("total").eqNullSafe(F.octet_length("block"))
    checked = F.when(whole, F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("Segments missing of record "), F.col("origin")))
    )
    columns = ["page_id", "kind", "refers_to", "digest", "block"]
    single = records.where("segment = 0").select(columns)
    several = joined.select(
        "page_id", "kind", F.lit(None).cast("string").alias("refers_to"), "digest", checked.alias("block")
    )

    def unframe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            payloads, sizes = [], []
            for page_id, kind, _, digest, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                fields, body = http_payload(block)
                payloads.append(None if kind == "revisit" else body)
                if kind != "revisit" and payload_digest(body) != digest:
                    raise ValueError(f"Payload of {page_id} does not match its digest {digest}")
                sizes.append(int(fields["content-length"]) if kind == "revisit" else len(body))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64())],
                names=[*columns[:4], "payload", "payload_bytes"],
            )

    return single.unionByName(several).mapInArrow(
        unframe,
        "page_id string, kind string, refers_to string, digest string, payload binary, payload_bytes long",
    )
