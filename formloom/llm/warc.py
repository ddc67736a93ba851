"""Write web pages as WARC archives, read archives, and assemble their records into captures."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formloom.llm.tasks import (
    BATCH_SLICE_BYTES,
    slice_by_size,
    hash_partition_id,
    map_batches,
    materialize,
)
from formloom.llm.warc_format import (
    format_record,
    parse_records,
    sha1_base32,
    split_http,
)
from formloom.operators.joins import join_by_key
from formloom.operators.linkage import connected_components
from formloom.operators.tables import union_all
from formloom.sources.scratch import scratch_folder
from formloom.sources.storage import Storage, escape_glob_path

PAGES_PER_FILE = 2000
RECORDS_PER_ROW = 1000
MAIN_TYPES = ("response", "revisit", "resource")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_TYPES = {
    "request": "application/http;msgtype=request",
    "response": "application/http;msgtype=response",
    "revisit": "application/http;msgtype=response",
    "metadata": "application/warc-fields",
}
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://([^/?#]*))?/?([^#]*)")
_RECORD_SCHEMA = (
    "file string, position long, record_id string, record_type string, target_uri string, "
    "date string, concurrent_to array<string>, refers_to string, stated_digest string, "
    "http_head string, fields string, payload binary, payload_bytes long, payload_digest string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    pages_per_file: int = PAGES_PER_FILE,
) -> None:
    """Write pages (`page_id`, `url`, `html`) to a new folder of `.warc.gz` files.

    Each page produces a response, plus concurrent request and metadata records; the metadata holds
    the `page-id`. Identical payloads of at least `min_revisit_bytes` are deduplicated: the page
    with the largest id gets the response, and the others get a revisit record that refers to it.

    Null html defaults to an empty string and a null url to `about:blank`; characters not allowed in
    a URI are percent-encoded. Rows with a null id are dropped, and duplicate ids are merged by
    taking the maximum html and url. Other columns are ignored. Empty input writes a folder with no
    records.
    """
    spark = pages.sparkSession
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    pages = _ensure_unique_pages(pages)

    def serialize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in slice_by_size(batch["payload"]):
            serialized = [
                _format_capture(date, **page)[:-1] for page in batch[rows].to_pylist()
            ]
            yield pa.record_batch({"capture": serialized})

    with scratch_folder(spark, "warc") as scratch:
        revisits = materialize(
            _find_revisits(pages, min_revisit_bytes), "revisits", scratch
        )
        captures = map_batches(
            pages.join(revisits, "page_id", "left"), serialize_batch, "capture binary"
        )
        # Spark's text writer commits files safely on any store, but appends a separator to each
        # row. A capture ends with the gzip size field of its small final record, so its last byte
        # is zero. That byte is stripped above and restored by the NUL separator.
        writer = captures.select(F.col("capture").cast("string")).write
        writer.option("maxRecordsPerFile", pages_per_file).text(
            folder, "none", lineSep="\0"
        )
    storage = Storage(spark, folder)
    for file in storage.data_files(folder):
        storage.move(file.path, f"{file.path.removesuffix('.txt')}.warc.gz")


def _ensure_unique_pages(pages: DataFrame) -> DataFrame:
    pages = pages.where("page_id IS NOT NULL").selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(nullif(url, ''), 'about:blank') AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    if pages.groupBy("page_id").count().where("count > 1").count():
        return pages.groupBy("page_id").agg(
            *(F.max(col).alias(col) for col in ("url", "payload"))
        )
    return pages


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to the id and url of its `original` page."""
    digests = pages.where(F.octet_length("payload") >= min_bytes).select(
        "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
    )
    originals = digests.groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("original")
    )
    joined = join_by_key(digests.drop("url"), originals, ["digest"], "inner")
    return joined.where("page_id < original.page_id").select("page_id", "original")


def _format_capture(
    date: str, page_id: int, url: str, payload: bytes, original: dict | None
) -> bytes:
    uri = _as_uri(url)
    main_type = "revisit" if original else "response"

    def make_record_id(
        record_type: str, page: int = page_id, target_uri: str = uri
    ) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {date} {page} {record_type}').urn}>"

    def make_record(
        record_type: str, extra_fields: dict[str, str], block: bytes
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": make_record_id(record_type),
            "WARC-Date": date,
            **({} if record_type == "metadata" else {"WARC-Target-URI": uri}),
            "Content-Type": _CONTENT_TYPES[record_type],
        }
        return format_record(fields | extra_fields, block)

    concurrent_fields = {"WARC-Concurrent-To": make_record_id(main_type)}
    main_fields = {"WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"}
    if original:
        original_uri = _as_uri(original["url"])
        main_fields["WARC-Profile"] = _REVISIT_PROFILE
        main_fields["WARC-Refers-To"] = make_record_id(
            "response", original["page_id"], original_uri
        )
        main_fields["WARC-Refers-To-Target-URI"], main_fields["WARC-Refers-To-Date"] = (
            original_uri,
            date,
        )
    host, path = _HOST_AND_PATH.match(uri).groups("")
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    return b"".join(
        [
            make_record(
                "request",
                concurrent_fields,
                f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode(),
            ),
            make_record(
                main_type, main_fields, http_head if original else http_head + payload
            ),
            make_record("metadata", concurrent_fields, b"page-id: %d\r\n" % page_id),
        ]
    )


def _as_uri(url: str) -> str:
    return quote(url, safe="%:/?#[]@!$&'()*+,;=")


def read_records(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Recursively read the `.warc` and `.warc.gz` files in a folder, one row per record.

    `payload` is the content block without its `http_head`, and is null unless `with_payload` is
    set. `payload_bytes` and `payload_digest` (base32 SHA-1) are computed from the payload, while
    `stated_digest` comes from the record header. `fields` is the text of a WARC fields block.

    Each task loads a whole file, up to 2 GB, and decompresses it record by record. A corrupt file
    fails the job with an error that names the file.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_files(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for position, (fields, block) in enumerate(
                    parse_records(content.as_py())
                ):
                    row = _record_to_row(fields, block, with_payload)
                    rows.append({"file": path, "position": position, **row})
                    if (n_bytes := n_bytes + len(block) + 1024) > BATCH_SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
            except ValueError as error:
                raise ValueError(f"{path} is damaged: {error}") from error
        yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(
        reader.load(escape_glob_path(folder)).select("path", "content"),
        parse_files,
        _RECORD_SCHEMA,
    )


def _record_to_row(
    fields: dict[str, list[str]], block: bytes, with_payload: bool
) -> dict:
    headers = {name: values[0] for name, values in fields.items()}
    content_type = headers.get("content-type", "").lower()
    is_http = content_type.startswith("application/http")
    http_head, payload = split_http(block) if is_http else (None, block)
    is_warc_fields = content_type.startswith("application/warc-fields")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type", "").lower(),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "refers_to": headers.get("warc-refers-to"),
        "stated_digest": headers.get("warc-payload-digest"),
        "http_head": http_head,
        "fields": block.decode(errors="replace") if is_warc_fields else None,
        "payload": payload if with_payload else None,
        "payload_bytes": len(payload),
        "payload_digest": sha1_base32(payload),
    }


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Group the records of each capture, across files, into one nested row.

    Each row has a `capture_id`, the `response` (or revisit, or resource), and arrays of `requests`
    and `metadata`; each nested record keeps all its columns. Crawlers differ in which record holds
    the `WARC-Concurrent-To` link, so links are treated as undirected and transitive. A record is
    assigned to the nearest response, with ties broken by the smallest id.

    Records with no response form a capture whose `response` is null. Missing record ids are derived
    from file and position, and duplicate ids keep the first record by file and position. Other
    record types are dropped. A capture with more than `records_per_row` request and metadata
    records is split into several rows, numbered by `part`; only part 0 has the response.
    """
    keyed_records = records.where(
        F.col("record_type").isin(*MAIN_TYPES, "request", "metadata")
    ).select(
        F.expr("coalesce(record_id, file || '#' || position)").alias("record_id"),
        F.struct("*").alias("record"),
    )
    first_record = F.min_by("record", F.struct("record.file", "record.position"))
    records = materialize(
        keyed_records.groupBy("record_id").agg(first_record.alias("record")),
        "warc-records",
    )
    assignments = _assign_capture_ids(records)
    oversized = (
        assignments.groupBy("capture_id")
        .count()
        .where(F.col("count") > records_per_row)
    )
    part = hash_partition_id(F.ceil(F.col("count") / records_per_row), "record_id")
    assignments = join_by_key(assignments, oversized, ["capture_id"]).withColumn(
        "part", part
    )

    def collect_records(*record_types: str) -> Column:
        matching = F.when(
            F.col("record.record_type").isin(*record_types), F.col("record")
        )
        return F.sort_array(F.collect_list(matching))

    return (
        records.join(assignments, "record_id", "left")
        .groupBy(
            F.coalesce("capture_id", "record_id").alias("capture_id"),
            F.coalesce("part", F.lit(0)).alias("part"),
        )
        .agg(
            F.get(collect_records(*MAIN_TYPES), 0).alias("response"),
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )


def _assign_capture_ids(records: DataFrame) -> DataFrame:
    """Assign a `capture_id` to each linked request and metadata record.

    Response ids propagate breadth-first along the links until no new record is reached. Connected
    components that no response reaches use their smallest record id.
    """
    edges = records.select(
        "record_id", F.explode("record.concurrent_to").alias("other")
    )
    edges = edges.union(edges.select("other", "record_id"))
    main_ids = records.where(F.col("record.record_type").isin(*MAIN_TYPES)).select(
        "record_id"
    )
    edges = join_by_key(edges, main_ids, ["record_id"], "left_anti")
    frontier = main_ids.withColumn("capture_id", F.col("record_id"))
    assignments = []
    while not frontier.isEmpty():
        candidates = join_by_key(
            edges, frontier.toDF("other", "capture_id"), ["other"], "inner"
        )
        frontier = candidates.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )
        frontier = materialize(frontier, "warc-members")
        assignments.append(frontier)
        edges = materialize(
            join_by_key(edges, frontier, ["record_id"], "left_anti"), "warc-links"
        )
        if edges.isEmpty():
            return union_all(assignments)
    orphans = connected_components(edges).select("node", "root")
    roots = orphans.selectExpr("root AS node", "root").distinct()
    return union_all(
        [*assignments, orphans.union(roots).toDF("record_id", "capture_id")]
    )


def resolve_revisits(captures: DataFrame, *columns: Column) -> DataFrame:
    """Add an `original` struct of `columns` from the capture a revisit refers to, else null."""
    originals = captures.where("response.record_type <> 'revisit'").select(
        F.col("capture_id").alias("wanted"), F.struct(*columns).alias("original")
    )
    keyed_captures = captures.drop("original").select(
        F.struct("*").alias("capture"), F.col("response.refers_to").alias("wanted")
    )
    resolved = join_by_key(
        keyed_captures.where("wanted IS NOT NULL"), originals, ["wanted"]
    )
    combined = resolved.unionByName(
        keyed_captures.where("wanted IS NULL"), allowMissingColumns=True
    )
    return combined.select("capture.*", "original")
