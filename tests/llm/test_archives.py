"""Tests for ARC-to-WARC conversion and WARC reading, using synthetic valid and corrupt archives."""

import base64
import gzip
import hashlib
import re

from refundry.llm.archives import (
    convert_archives,
    find_archives,
    read_records,
    resolve_revisits,
)
from tests.llm.corpus import table
from tests.rows import collect_by_key

HTTP_OK_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
PAGE = b"\n\nhttp://decoy.example/ 192.0.2.9 19990101000000 text/html 5\n\xff\x00\r\n\r\nWARC/1.1\r\n".ljust(
    1000, b"."
)


def make_arc_record(
    url, block, version=1, date="19961104142103", content_type="text/html"
):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(block)}\n".encode(
            "latin-1"
        )
        + block
        + b"\n"
    )


def make_arc_header(version=1):
    block = b"%d 0 Test Crawl\nURL IP-address\n" % version
    return make_arc_record(
        "filedesc://old.arc", block, version, content_type="text/plain"
    )


def convert(spark, base_dir, files, **options):
    for name, content in files.items():
        (base_dir / "arc" / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / "arc" / name).write_bytes(content)
    return convert_archives(
        find_archives(spark, str(base_dir / "arc")), str(base_dir / "warc"), **options
    )


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, tmp_path):
    v1_records = [
        make_arc_header(),
        make_arc_record(
            "http://a.example/two words/caf\xe9",
            HTTP_OK_HEADER + PAGE,
            content_type="text/html; charset=latin1",
        ),
        make_arc_record(
            "dns:a.example",
            b"19961104142103\na.example. 60 IN A 192.0.2.7",
            content_type="text/dns",
        ),
        make_arc_record(
            "ftp://a.example/empty", b"", date="19970203", content_type="no-type"
        ),
    ]
    v2_records = [
        make_arc_header(2),
        make_arc_record(
            "http://b.example/",
            b"HTTP/1.0 200 OK\n\n" + PAGE * 6000,
            2,
            "20010203040506",
        ),
    ]
    files = {
        "joined 1%.arc": b"".join(v1_records + v2_records),
        "sub/dir/x.arc.gz": b"".join(map(gzip.compress, v2_records)),
    }
    manifest = convert(spark, tmp_path, files, min_revisit_bytes=10**9)
    records = read_records(manifest).collect()
    assert sorted(
        (row.record_type, row.url, row.date, row.payload) for row in records if row.url
    ) == [
        ("resource", "ftp://a.example/empty", "1997-02-03T00:00:00Z", b""),
        (
            "response",
            "dns:a.example",
            "1996-11-04T14:21:03Z",
            b"19961104142103\na.example. 60 IN A 192.0.2.7",
        ),
        (
            "response",
            "http://a.example/two%20words/caf%E9",
            "1996-11-04T14:21:03Z",
            PAGE,
        ),
        *[("response", "http://b.example/", "2001-02-03T04:05:06Z", PAGE * 6000)] * 2,
    ]
    assert all(
        row.payload_digest == hashlib.sha1(row.payload).hexdigest()
        for row in records
        if row.url
    )
    assert all(
        row.is_intact and re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", row.record_id)
        for row in records
    )
    assert len({row.record_id for row in records}) == len(records) == 5 + 3

    (warc_path,) = tmp_path.glob("warc/x-*.warc.gz")
    _, *raw_records = gzip.decompress(warc_path.read_bytes()).split(b"WARC/1.1", 2)
    warcinfo, response = (record.partition(b"\r\n\r\n") for record in raw_records)
    headers = dict(
        line.split(": ", 1) for line in response[0].decode().strip().split("\r\n")
    )
    assert (
        b"WARC-Type: warcinfo" in warcinfo[0]
        and headers["WARC-Warcinfo-ID"].encode() in warcinfo[0]
    )
    assert (
        headers["WARC-Payload-Digest"]
        == "sha1:" + base64.b32encode(hashlib.sha1(PAGE * 6000).digest()).decode()
    )
    assert (
        headers["ARC-Checksum"] == "fac069150613fe55599cc7fa88aa089d"
        and headers["WARC-IP-Address"] == "192.0.2.7"
    )
    assert response[2][int(headers["Content-Length"]) :] == b"\r\n\r\n"


def test_duplicate_payloads_at_size_threshold_become_revisits_of_earliest_capture(
    spark, tmp_path
):
    def make_archive(host, date):
        duplicates = (
            make_arc_record(f"http://{host}/{i}", HTTP_OK_HEADER + PAGE, date=date)
            for i in range(200)
        )
        return (
            make_arc_header()
            + b"".join(duplicates)
            + make_arc_record(
                f"http://{host}/small", HTTP_OK_HEADER + PAGE[1:], date=date
            )
        )

    manifest = convert(
        spark,
        tmp_path,
        {
            "a.arc": make_archive("late", "20020101"),
            "b.arc": make_archive("early", "20010101"),
        },
    )
    records = collect_by_key(read_records(manifest).filter("url IS NOT NULL"), "url")
    response_urls = {"http://early/0", "http://early/small", "http://late/small"}
    assert {
        url for url, row in records.items() if row.record_type == "response"
    } == response_urls
    original = records["http://early/0"]
    assert {row[5:9] for url, row in records.items() if url not in response_urls} == {
        (original.record_id, original.payload_digest, HTTP_OK_HEADER.decode(), b"")
    }
    assert sorted(row[2:] for row in manifest.collect()) == [
        (201, 199, None),
        (201, 200, None),
    ]


def test_corrupt_files_are_reported_and_excluded_from_deduplication(spark, tmp_path):
    valid_arc = make_arc_header() + make_arc_record(
        "http://early/", HTTP_OK_HEADER + PAGE, date="19960101"
    )
    files = {
        "cut.arc": valid_arc + make_arc_record("http://x/", PAGE)[:-9],
        "cut.arc.gz": gzip.compress(valid_arc)[:-9],
        "short-length.arc": valid_arc
        + make_arc_record("http://x/", b"12345").replace(b" 5\n", b" 3\n"),
        "impossible-date.arc": valid_arc
        + make_arc_record("http://x/", b"", date="19961341"),
        "no-version.arc": make_arc_record("http://x/", b""),
        "version-3.arc": make_arc_header(3),
        "whole.arc": make_arc_header()
        + make_arc_record("http://late/", HTTP_OK_HEADER + PAGE),
    }
    manifest = convert(spark, tmp_path, files)
    outcomes = {
        row.source.rpartition("/")[2]: (bool(row.path), bool(row.error))
        for row in manifest.collect()
    }
    assert outcomes == dict.fromkeys(files, (False, True)) | {
        "whole.arc": (True, False)
    }
    assert collect_by_key(read_records(manifest), "url", "record_type") == {
        None: "warcinfo",
        "http://late/": "response",
    }


def test_conversion_is_deterministic_and_skips_null_and_duplicate_paths(
    spark, tmp_path
):
    (tmp_path / "a.arc").write_bytes(
        make_arc_header() + make_arc_record("http://a/", HTTP_OK_HEADER + PAGE) * 2
    )
    paths_df = table(spark, [[str(tmp_path / "a.arc")]] * 2 + [[None]], "path STRING")
    for name in ("first", "second"):
        assert [
            row[2:4]
            for row in convert_archives(paths_df, str(tmp_path / name)).collect()
        ] == [(2, 1)]
    first, second = (path.read_bytes() for path in tmp_path.glob("*/*.warc.gz"))
    assert first == second


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_records(
            convert_archives(table(spark, [], "path STRING"), str(tmp_path))
        ).collect()
        == []
    )


def test_resolve_revisits_adds_payload_size_and_selected_columns_from_original(spark):
    rows = [
        ("a", "response", None, "first", b"12345"),
        ("b", "revisit", "a", "again", b""),
    ]
    rows += [("c", "revisit", "elsewhere", "lost", b"")]
    schema = "record_id STRING, record_type STRING, refers_to STRING, url STRING, payload BINARY"
    resolved_df = resolve_revisits(table(spark, rows, schema), "url").select(
        "url", "payload_bytes", "original_url"
    )
    assert sorted(resolved_df.collect()) == [
        ("again", 5, "first"),
        ("first", 5, None),
        ("lost", None, None),
    ]
