"""WARC read and write tests. All captures and archives, valid or malformed, are synthetic."""

import gzip
import zlib
from datetime import datetime, timezone
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarescore.llm.warc import (
    assemble_captures,
    list_captures,
    read_records,
    write_archives,
)
from rarescore.llm.warc_format import format_record, parse_records
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_tuples

CAPTURE_SCHEMA = """capture_id long, payload binary, url string, date timestamp,
                    content_type string, request string"""

CAPTURE_TIME = datetime(2024, 5, 6, 12, tzinfo=timezone.utc)
CAPTURE_METADATA = (
    "http://example.org/",
    CAPTURE_TIME,
    "text/html",
    "GET / HTTP/1.1\r\nHost: example.org\r\n\r\n",
)


def make_captures(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, CAPTURE_SCHEMA))


def make_warc_record(record_type, record_id, *linked_ids):
    link_headers = "".join(
        f"warc-concurrent-to:\r\n <urn:{linked_id}>\r\n" for linked_id in linked_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:{record_id}>\r\n{link_headers}"
    return (
        f"{header}Content-Length: {len(record_id)}\r\n\r\n{record_id}\r\n\r\n".encode()
    )


def gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("\r\nWARC/1.", max_size=20).map(str.encode)), st.integers(1, 50)
)
def test_records_are_parsed_from_chunks_of_any_size(blocks, chunk_size):
    data = b"".join(
        format_record({"WARC-Record-ID": "<urn:a>"}, block) for block in blocks
    )
    chunks = (data[n : n + chunk_size] for n in range(0, len(data), chunk_size))
    assert [block for _, block in parse_records(chunks, "made-up")] == blocks


@pytest.mark.parametrize(
    "data",
    [
        make_warc_record("request", "abc")[:-6],
        b"junk" + make_warc_record("request", "a"),
        b"WARC/1.0\r\nA: b\r\n\r\n",
    ],
)
def test_malformed_record_error_includes_filename(data):
    with pytest.raises(ValueError, match="made-up"):
        list(parse_records([data], "made-up"))


@pytest.mark.usefixtures("as_if_large")
def test_round_trip_preserves_arbitrary_payloads(spark, rng, output):
    payloads = [
        rng.randbytes(600_000),
        make_warc_record("response", "nested"),
        b"\r\n",
        b"ends\r\n\r",
        b"",
    ]
    payloads += [
        bytes(rng.choices(b"\r\n\0x", [9, 9, 1, 1], k=40_000)) for _ in range(20)
    ]
    write_archives(
        make_captures(
            spark, [(*row, *CAPTURE_METADATA) for row in enumerate(payloads)]
        ),
        output,
        0,
        3,
    )
    captures = assemble_captures(read_records(spark, output)).collect()
    payloads_by_id = {
        int(row.metadata[0].fields["capture-id"]): row.response.payload
        for row in captures
    }
    assert payloads_by_id == dict(enumerate(payloads))
    for _, response, (request,), _ in captures:
        assert (response.date, response.first_line) == (
            "2024-05-06T12:00:00Z",
            "HTTP/1.1 200 OK",
        )
        assert (request.first_line, request.fields) == (
            "GET / HTTP/1.1",
            {"host": "example.org"},
        )
    members = gzip_members(
        b"".join(map(Path.read_bytes, Path(output).glob("*.warc.gz")))
    )
    assert [member[:10] for member in members] == [b"WARC/1.1\r\n"] * 3 * len(payloads)


def test_duplicate_payloads_become_revisits_of_max_id_unless_below_min_size(
    spark, output
):
    payloads = [
        (1, b"copy"),
        (9, b"copy"),
        (2, b"copy"),
        (2, b"copy"),
        (3, b"ab"),
        (4, b"ab"),
    ]
    rows = [(*row, *CAPTURE_METADATA) for row in payloads]
    rows += [
        (None,) * 6,
        (5, b"own", "http://example.org/\r\nWARC-Type: x", None, None, None),
    ]
    write_archives(make_captures(spark, rows), output, min_revisit_bytes=3)
    listing_df = list_captures(
        assemble_captures(read_records(spark, output, payloads=False))
    )
    assert collect_sorted_tuples(listing_df.drop("payload_digest", "url")) == [
        (1, 4, "revisit", 9, 1),
        (2, 4, "revisit", 9, 1),
        (3, 2, "response", None, 1),
        (4, 2, "response", None, 1),
        (5, 3, "response", None, 0),
        (9, 4, "response", None, 1),
        (None, 0, "response", None, 0),
    ]


def test_records_are_joined_across_files_by_links_in_either_direction(spark, tmp_path):
    records_a = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1"),
        make_warc_record("response", "r2"),
    ]
    records_a += [
        make_warc_record("metadata", "m1", "q1"),
        make_warc_record("request", "lost", "absent"),
    ]
    records_b = [
        make_warc_record("response", "r1", "q1", "m0"),
        make_warc_record("request", "q2", "r2"),
    ]
    records_b += [
        make_warc_record("metadata", "m0"),
        make_warc_record("resource", "r3"),
        make_warc_record("request", "q2", "r2"),
    ]
    for name, records in (("a", records_a), ("b", records_b)):
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    assert collect_sorted_tuples(
        captures_df, "response.payload", "requests.payload", "metadata.payload"
    ) == [
        (b"r1", [b"q1"], [b"m0", b"m1"]),
        (b"r2", [b"q2"], []),
        (b"r3", [], []),
        (None, [b"lost"], []),
    ]


def test_empty_input_returns_no_captures(spark, output):
    write_archives(make_captures(spark, []), output)
    assert assemble_captures(read_records(spark, output)).isEmpty()
