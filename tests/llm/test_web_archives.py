"""Test that ARC-to-WARC conversion preserves records. All archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from funnelfit.llm.archive_records import read_arc_records, read_warc_records
from funnelfit.llm.web_archives import convert_arc_to_warc, read_warc, resolve_revisits
from funnelfit.plans.staging import materialize
from tests.support import assert_same_rows, collect_by_key, simulate_executor_loss

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"


def make_arc_record(url, block, date="19961104142103", version=1, mime="text/html"):
    v2_fields = "200 fac069150613fe55599cc7fa88aa089d - 209 old.arc " * (version == 2)
    return (
        f"{url} 192.0.2.1 {date} {mime} {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_file(version, *records):
    version_block = make_arc_record(
        "filedesc://old.arc", b"%d 0 Test\n" % version, version=version
    )
    return b"".join([version_block, *records])


def make_archives_df(spark, rows):
    return spark.createDataFrame(rows, "path string, content binary").coalesce(2)


def digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_arc_bytes(content):
    return list(read_arc_records(io.BytesIO(content), "old.arc"))


def test_arc_v2_record_converts_to_expected_warc_record():
    _, record = parse_arc_bytes(
        make_arc_file(
            2, make_arc_record("http://a.example/x y", HTTP_HEADER + b"Hi", version=2)
        )
    )
    expected = [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: {record.fields['WARC-Record-ID']}",
        "WARC-Date: 1996-11-04T14:21:03Z",
        "WARC-Target-URI: http://a.example/x%20y",
        f"WARC-Payload-Digest: {digest(b'Hi')}",
        "Content-Type: application/http; msgtype=response",
        "WARC-IP-Address: 192.0.2.1",
        "ARC-Result-Code: 200",
        "ARC-Checksum: fac069150613fe55599cc7fa88aa089d",
        f"WARC-Block-Digest: {digest(HTTP_HEADER + b'Hi')}",
        "Content-Length: 35",
    ]
    assert (
        record.to_warc()
        == "\r\n".join(expected).encode() + b"\r\n\r\n" + HTTP_HEADER + b"Hi\r\n\r\n"
    )
    assert record.fields["WARC-Record-ID"].startswith("<urn:uuid:")


def test_parser_respects_declared_lengths_and_version_blocks():
    nested_archive = make_arc_file(
        2, make_arc_record("http://inner.example/", b"\n\nWARC/1.1\r\n\r\n", version=2)
    )
    content = b"".join(
        make_arc_file(
            version,
            make_arc_record(
                "http://a.example/",
                HTTP_HEADER + nested_archive,
                "199611041421",
                version,
            ),
            make_arc_record(
                "dns:a.example",
                b"A 192.0.2.1",
                "19961399000000",
                version,
                "text/dns; x=1 2",
            ),
            make_arc_record(
                "http://a.example/ancient", b"no head", "19961104142103999", version
            ),
        )
        for version in (1, 2, 1)
    )
    records = parse_arc_bytes(content)
    field_names = "WARC-Type", "WARC-Date", "Content-Type"
    actual = [
        (*map(r.fields.get, field_names), r.payload)
        for r in records
        if "ARC-File" not in r.fields
    ]
    assert actual == 3 * [
        (
            "response",
            "1996-11-04T14:21:00Z",
            "application/http; msgtype=response",
            nested_archive,
        ),
        ("resource", "1970-01-01T00:00:00Z", "text/dns; x=1 2", b"A 192.0.2.1"),
        ("response", "1996-11-04T14:21:03Z", "text/html", b"no head"),
    ]
    assert len({r.fields["WARC-Record-ID"] for r in records}) == 12
    assert all(
        content.startswith((b"filedesc:", b"http:", b"dns:"), r.offset) for r in records
    )
    round_tripped = read_warc_records(
        io.BytesIO(b"".join(r.to_warc() for r in records))
    )
    assert [r[2:] for r in round_tripped] == [r[2:] for r in records]


def test_corrupt_data_is_preserved_and_flagged():
    valid_record = make_arc_record("http://a.example/", HTTP_HEADER + b"whole")
    noise = b"a: 1 19961104 " * 20_000 + b"\n"
    _, unparsed, intact, truncated = parse_arc_bytes(
        make_arc_file(1, b"\xff lost\n", noise, valid_record, valid_record[:-3])
    )
    assert (unparsed.fields["WARC-Type"], unparsed.payload) == (
        "metadata",
        b"\n\xff lost\n" + noise,
    )
    assert intact.payload == b"whole" and "WARC-Truncated" not in intact.fields
    assert (truncated.payload, truncated.fields["WARC-Truncated"]) == (
        b"who",
        "unspecified",
    )


def test_read_warc_parses_folded_headers_and_detects_corruption(spark):
    headers = "warc-type: resource\r\nWARC-Target-URI: a:b\r\n\tc\r\n"
    headers += f"WARC-Block-Digest: {digest(b'x')}"
    template = f"WARC/1.0\r\n{headers}\r\nContent-Length: 1\r\n\r\n%b\r\n\r\n".encode()
    rows = read_warc(
        make_archives_df(spark, [("w", template % b"x" + template % b"y")])
    ).collect()
    actual = [(row.record_type, row.url, row.intact, row.payload) for row in rows]
    assert actual == [
        ("resource", "a:b c", True, b"x"),
        ("resource", "a:b c", False, b"y"),
    ]
    for corrupt_content in (
        template[:-6],
        b"plain text",
        gzip.compress(template % b"x")[:-12],
    ):
        with pytest.raises(Exception, match="the archive w is broken"):
            read_warc(make_archives_df(spark, [("w", corrupt_content)])).collect()


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_payloads_round_trip_and_are_deduplicated(spark, skewed, tmp_path, least_bytes):
    rng = random.Random(3)
    payloads = [
        b"",
        b"tiny",
        *[b"common page"] * 8,
        *(rng.randbytes(50) for _ in range(20)),
    ]
    captures = [
        (f"http://a.example/{i}", rng.choice(payloads), 2000 + i % 3)
        for i in range(120)
    ]
    files = []
    for file_idx, version in enumerate([1, 2, 1, 2]):
        file_captures = captures[30 * file_idx : 30 * file_idx + 30]
        content = make_arc_file(
            version,
            *(
                make_arc_record(u, HTTP_HEADER + p, f"{y}0101", version)
                for u, p, y in file_captures
            ),
        )
        files.append(
            (
                f"crawl/{file_idx}.arc",
                gzip.compress(content) if file_idx < 2 else content,
            )
        )
    warc_df = convert_arc_to_warc(
        make_archives_df(spark, files), str(tmp_path / "warc"), least_bytes
    )
    simulate_executor_loss(spark)
    records_df = resolve_revisits(
        materialize(read_warc(warc_df), "records"), "url", "payload"
    )
    rows = collect_by_key(records_df.where("record_type != 'warcinfo'"), "url")
    assert len(rows) == len(captures)
    for url, payload, _ in captures:
        original_url = min(
            (c for c in captures if c[1] == payload), key=lambda c: c[2]
        )[0]
        expected = ("revisit", b"", (original_url, payload))
        if original_url == url or len(payload) < least_bytes:
            expected = ("response", payload, None)
        row = rows[url]
        assert (row.record_type, row.payload, row.original) == expected
        assert row.intact and row.payload_digest == digest(payload)
        assert row.http_head == HTTP_HEADER.decode()


def test_output_is_split_by_size_with_one_gzip_member_per_record(spark, tmp_path):
    payloads = [
        *(random.Random(seed).randbytes(600_000) for seed in range(4)),
        b"long " * 3_500_000,
    ]
    content = make_arc_file(
        1,
        *(
            make_arc_record("http://a.example/", HTTP_HEADER + payload)
            for payload in payloads
        ),
    )
    archives_df = make_archives_df(spark, [("a.arc.gz", gzip.compress(content, 1))])
    warc_df = convert_arc_to_warc(archives_df, str(tmp_path / "warc"), file_megabytes=1)
    responses = read_warc(warc_df).where("record_type = 'response'").collect()
    assert sorted(row.payload for row in responses) == sorted(payloads)
    files = [
        data for path in tmp_path.glob("warc/part-*") if (data := path.read_bytes())
    ]
    members = []
    for remaining in files:
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(files) == 3
    assert [member.count(b"WARC/1.1\r\n") for member in members if member] == [1] * 6


def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(
    spark, tmp_path
):
    content = make_arc_file(
        1,
        *(
            make_arc_record(f"http://a.example/{i}", HTTP_HEADER + b"same")
            for i in range(2)
        ),
    )
    archives_df = make_archives_df(
        spark, [(None, content), (None, content), ("a", None), ("b", b"")]
    )
    archives_df = archives_df.withColumns(
        dict.fromkeys(["archive", "revisits", "offset", "a.b"], F.lit(1))
    )
    result_df, rerun_df, empty_df = (
        read_warc(convert_arc_to_warc(df, str(tmp_path / name))).drop("path", "offset")
        for name, df in {
            "first": archives_df,
            "again": archives_df,
            "empty": archives_df.limit(0),
        }.items()
    )
    type_counts = Counter(row.record_type for row in result_df.collect())
    assert type_counts == {"warcinfo": 2, "response": 2, "revisit": 2}
    assert_same_rows(result_df, rerun_df)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
