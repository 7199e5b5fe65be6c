"""Write web captures as WARC files and reassemble WARC records into captures.

A *capture* is one exchange with a server. An archive stores it as a response or revisit record, with
request and metadata records linked to it by ``WARC-Concurrent-To``. These records may be in
different files, so they are reassembled with joins. All I/O uses Spark's built-in readers and
writers, which work on any file system and commit each task's output exactly once.
"""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.llm.batches import (
    SLICE_BYTES,
    arrow_struct,
    as_objects,
    iter_sliced_batches,
)
from rarescore.llm.warc_format import (
    DOUBLE_CRLF,
    format_fields,
    format_record,
    gzip_member,
    parse_fields,
    parse_records,
    payload_digest,
    split_http,
)
from rarescore.operators.joins import lookup_join
from rarescore.session import stage_to_parquet
from rarescore.sources import files

RECORD_SCHEMA = """
    record_id string, record_type string, url string, date string, concurrent_to string,
    refers_to string, first_line string, fields map<string, string>, payload_bytes bigint,
    payload_digest string, payload binary"""

# Record types that can be the main record of a capture.
MAIN_TYPES = ("response", "revisit", "resource")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    captures: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captures_per_file: int = 50_000,
    gzip_level: int = 4,
) -> None:
    """Write captures to a new directory of ``.warc.gz`` files, compressing each record separately.

    A capture has a ``capture_id``, ``url``, ``date``, ``content_type``, binary ``payload`` and the
    text of its HTTP ``request``. The id is stored in a metadata record. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the capture with the highest id (then URL, then
    date) is written as a response, and the others as revisits that refer to it.

    Null payloads default to empty, null URLs to "about:invalid" and null dates to the Unix epoch;
    other null values are omitted. Payloads are never truncated. Duplicate rows get the same record
    ids, so they reassemble into one capture. Other columns are ignored, and empty input produces
    no records.
    """
    normalized = captures.selectExpr(
        "bigint(capture_id) AS capture_id",
        "coalesce(url, 'about:invalid') AS url",
        """date_format(convert_timezone('UTC', coalesce(date, timestamp_seconds(0))),
                       "yyyy-MM-dd'T'HH:mm:ss'Z'") AS date""",
        "content_type",
        "request",
        "coalesce(payload, X'') AS payload",
    ).withColumn("content", F.sha2("payload", 256))
    payload_groups = normalized.filter(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("content")
    max_capture_key = F.max(F.struct("capture_id", "url", "date"))
    originals = payload_groups.agg(max_capture_key.alias("it"), F.count("*").alias("n"))
    originals = originals.filter("n > 1").select("content", "it.*")
    originals = originals.toDF(
        "content", "original_id", "original_url", "original_date"
    )
    joined = lookup_join(
        normalized, originals, ["content"], spread_by="capture_id", how="left"
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sliced_batches(batches, "payload"):
            lines = [
                _compress_as_line(_format_capture_records(**capture), gzip_level)
                for capture in batch.to_pylist()
            ]
            yield pa.record_batch({"value": lines})

    lines = (
        joined.drop("content")
        .mapInArrow(compress, "value binary")
        .selectExpr("string(value)")
    )
    lines.write.option("maxRecordsPerFile", captures_per_file).text(
        path, "none", lineSep="\0"
    )
    spark = captures.sparkSession
    for name in files.list_names(spark, path):
        if name.startswith("part-"):
            files.move(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
            )


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read all records from a directory of ``.warc.gz`` files, streaming each through one task.

    ``fields`` holds a record's HTTP headers or metadata. ``payload_digest`` is computed from the
    payload, except for revisits, where it comes from the WARC header. If ``payloads`` is false, the
    ``payload`` column is null. A corrupt file fails the job with an error that names the file.
    """
    record_struct = arrow_struct(RECORD_SCHEMA)

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        for batch in iter_sliced_batches(batches, "piece"):
            fragments = zip(
                as_objects(batch["file"]), as_objects(batch["piece"]), strict=True
            )
            for file_path, file_fragments in groupby(fragments, itemgetter(0)):
                yield file_path, DOUBLE_CRLF.join(
                    [*map(itemgetter(1), file_fragments), b""]
                )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_path, file_chunks in groupby(iter_chunks(batches), itemgetter(0)):
            for header, block in parse_records(
                map(itemgetter(1), file_chunks), file_path
            ):
                rows.append(_record_to_row(header, block, payloads))
                if (buffered_bytes := buffered_bytes + len(block) + 256) > SLICE_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, record_struct)
                    )
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, record_struct))

    # Gzip files are not splittable, so a single task reads all of a file's fragments in order.
    fragments = spark.read.text(
        path, lineSep=DOUBLE_CRLF.decode(), pathGlobFilter="*.warc.gz"
    )
    with_paths = fragments.selectExpr(
        "_metadata.file_path AS file", "binary(value) AS piece"
    )
    return with_paths.mapInArrow(parse_partition, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join records into one nested row per capture.

    Each row has the ``record_id`` of its ``response``, which may be a revisit or a resource, and
    its ``requests`` and ``metadata`` records sorted by id. Links are followed in both directions,
    and also indirectly through a request; ties are broken by smallest id. A request or metadata
    record with no linked response becomes a capture with a null ``response``. Records are
    deduplicated by id, and other record types are dropped.
    """
    columns = [field.name for field in arrow_struct(RECORD_SCHEMA)]
    records = stage_to_parquet(records.select(*columns).dropDuplicates(["record_id"]))
    record_struct = F.struct(*(name for name in columns if name != "concurrent_to"))
    main_records = records.filter(F.col("record_type").isin(*MAIN_TYPES))
    auxiliary_records = records.filter(F.col("record_type").isin("request", "metadata"))
    members = auxiliary_records.select("record_id", record_struct.alias("it"))
    members = members.join(
        _resolve_main_ids(records, main_records), "record_id", "left"
    )
    id_comparator = (
        "(a, b) -> if(a.record_id < b.record_id, -1, int(a.record_id > b.record_id))"
    )
    grouped_members = members.groupBy(
        F.coalesce("main_id", "record_id").alias("record_id")
    ).agg(F.expr(f"array_sort(collect_list(it), {id_comparator}) AS members"))
    responses = main_records.select("record_id", record_struct.alias("response"))
    return responses.join(grouped_members, "record_id", "full").selectExpr(
        "record_id",
        "response",
        "coalesce(filter(members, it -> it.record_type = 'request'), array()) AS requests",
        "coalesce(filter(members, it -> it.record_type = 'metadata'), array()) AS metadata",
    )


def list_captures(captures: DataFrame) -> DataFrame:
    """Index assembled captures by the ids that ``write_archives`` stored, resolving revisits.

    For a revisit, ``refers_to`` and ``payload_bytes`` are the original capture's id and payload
    size; both are null if the original is missing from the input.
    """
    summaries = captures.selectExpr(
        "record_id",
        "try_cast(array_max(transform(metadata, it -> it.fields['capture-id'])) AS bigint) AS id",
        "size(requests) AS n_requests",
        *(
            f"response.{name}"
            for name in ("record_type", "url", "refers_to", "payload_digest")
        ),
        "if(response.record_type = 'revisit', NULL, response.payload_bytes) AS own_bytes",
    )
    summaries = stage_to_parquet(summaries)
    originals = summaries.selectExpr(
        "record_id AS wanted", "id AS original", "own_bytes AS n_bytes"
    )
    # Responses join to themselves, which avoids skew from a mostly null join key.
    with_join_key = summaries.withColumn("wanted", F.coalesce("refers_to", "record_id"))
    return with_join_key.join(originals, "wanted", "left").selectExpr(
        "id AS capture_id",
        "n_bytes AS payload_bytes",
        "payload_digest",
        "record_type",
        "if(refers_to IS NULL, NULL, original) AS refers_to",
        "url",
        "n_requests",
    )


def _resolve_main_ids(records: DataFrame, main_records: DataFrame) -> DataFrame:
    """Map each record to the ``main_id`` reachable in one hop, falling back to two hops."""
    references = records.selectExpr(
        "record_id", "explode(regexp_extract_all(concurrent_to, '<([^>]*)>')) AS other"
    )
    edges = references.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (record_id, other)"
    )
    direct = edges.join(
        main_records.selectExpr("record_id AS other"), "other", "left_semi"
    )
    direct = direct.selectExpr("record_id", "other AS main_id", "1 AS steps")
    indirect = edges.join(
        direct.selectExpr("record_id AS other", "main_id", "2 AS steps"), "other"
    )
    paths_by_record = direct.unionByName(indirect.drop("other")).groupBy("record_id")
    return paths_by_record.agg(F.expr("min(struct(steps, main_id)).main_id AS main_id"))


def _format_capture_records(
    capture_id: int | None,
    url: str,
    date: str,
    content_type: str | None,
    request: str | None,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
    original_date: str | None,
) -> Iterator[bytes]:
    """Serialize one capture's records. Ids are derived from content, so reruns are deterministic."""
    digest = payload_digest(payload)

    def make_record_id(role: str, *key_parts: object) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((role, digest, *key_parts))).urn}>"
        )

    def make_record(
        record_type: str,
        record_id: str,
        media_type: str,
        block: bytes,
        extra_fields: dict,
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        fields |= {"WARC-Target-URI": url, "Content-Type": media_type}
        return format_record(fields | extra_fields, block)

    main_id = make_record_id("main", capture_id, url, date)
    http_headers = format_fields(
        {"Content-Type": content_type, "Content-Length": len(payload)}
    )
    record_type, extra_fields = "response", {"WARC-Payload-Digest": f"sha1:{digest}"}
    original_key = original_id, original_url, original_date
    if original_url is not None and original_key != (capture_id, url, date):
        record_type, payload = "revisit", b""
        extra_fields["WARC-Profile"] = REVISIT_PROFILE
        extra_fields["WARC-Refers-To"] = make_record_id("main", *original_key)
        extra_fields["WARC-Refers-To-Target-URI"] = original_url
        extra_fields["WARC-Refers-To-Date"] = original_date
    message = b"HTTP/1.1 200 OK\r\n" + http_headers + b"\r\n" + payload
    yield make_record(
        record_type,
        main_id,
        "application/http; msgtype=response",
        message,
        extra_fields,
    )
    link = {"WARC-Concurrent-To": main_id}
    if request is not None:
        request_id = make_record_id("request", main_id)
        yield make_record(
            "request",
            request_id,
            "application/http; msgtype=request",
            request.encode(),
            link,
        )
    metadata = format_fields({"capture-id": capture_id})
    yield make_record(
        "metadata",
        make_record_id("metadata", main_id),
        "application/warc-fields",
        metadata,
        link,
    )


def _compress_as_line(records: Iterator[bytes], gzip_level: int) -> bytes:
    """Gzip records and drop the final zero byte, which the text writer restores as ``lineSep``.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    nonzero, an empty member is appended to supply the zero.
    """
    members = b"".join(gzip_member(record, gzip_level) for record in records)
    return (members + gzip_member(b"", gzip_level) if members[-1] else members)[:-1]


def _record_to_row(header: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    record_type = header.get("warc-type")
    media_type = header.get("content-type", "")
    first_line, fields, payload = None, None, block
    if media_type.startswith("application/http"):
        first_line, fields, payload = split_http(block)
    elif media_type.startswith("application/warc-fields"):
        fields = parse_fields(block)
    digest = None
    if record_type == "revisit":
        digest = header.get("warc-payload-digest", "").removeprefix("sha1:") or None
    elif record_type in MAIN_TYPES:
        digest = payload_digest(payload)
    record_id, url, refers_to = (
        header[name].removeprefix("<").removesuffix(">") if name in header else None
        for name in ("warc-record-id", "warc-target-uri", "warc-refers-to")
    )
    links = header.get("warc-concurrent-to"), refers_to
    content = (
        first_line,
        fields,
        len(payload),
        digest,
        payload if with_payload else None,
    )
    return record_id, record_type, url, header.get("warc-date"), *links, *content
