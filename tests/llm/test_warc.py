"""Tests for WARC reading and writing. Pages and records are synthetic, and many archives are deliberately corrupt."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from quaywatch.defaults import NOW
from quaywatch.llm.warc.frames import DamagedArchiveError
from quaywatch.llm.warc.reader import build_page_index, read_archives
from quaywatch.llm.warc.records import parse_record
from quaywatch.llm.warc.writer import write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import collect_by_key, create_df, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(block: bytes, extra_headers: bytes = b"") -> bytes:
    headers = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n"
    headers += b"WARC-Target-URI: http://a.example/\r\n"
    return (
        headers
        + extra_headers
        + b"Content-Length: %d\r\n\r\n" % len(block)
        + block
        + b"\r\n\r\n"
    )


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def test_pages_round_trip_and_duplicates_become_revisits_of_max_page_id(
    spark, tmp_path
):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(1, 200_000),
        *(generate_text(i % 40, 200) for i in range(120)),
    ]
    rows = [
        (page_id, [None, "http://a.example/é b\r\nX: 1"][page_id % 2], body)
        for page_id, body in enumerate(bodies)
    ]
    output_dir = str(tmp_path / "archives [1]")
    write_archives(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)),
        output_dir,
        NOW,
        archive_bytes=20_000,
    )
    payloads = [(body or "").encode() for body in bodies]
    max_id_by_payload = {payload: page_id for page_id, payload in enumerate(payloads)}
    records_df = read_archives(spark, output_dir)
    assert collect_by_key(
        build_page_index(records_df),
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ) == {
        page_id: (
            len(payload),
            digest(payload),
            *(
                ("response", None)
                if max_id_by_payload[payload] == page_id
                else ("revisit", max_id_by_payload[payload])
            ),
        )
        for page_id, payload in enumerate(payloads)
    }
    assert sorted(
        row["payload"]
        for row in collect_rows(records_df.filter("record_type = 'response'"))
    ) == sorted(max_id_by_payload)
    assert {row["target_uri"] for row in collect_rows(records_df)} == {
        "about:blank",
        "http://a.example/%C3%A9%20b%0D%0AX:%201",
    }

    archives = [file.read_bytes() for file in tmp_path.rglob("*.warc.zst")]
    num_date_headers = 0
    for content in archives:
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
            io.BytesIO(content), read_across_frames=True
        )
        num_date_headers += stream.read().count(
            b"\r\nWARC-Date: 2026-04-01T12:00:00Z\r\n"
        )
    assert len(archives) > 1 and num_date_headers == len(rows)


def test_deduplication_handles_small_payloads_and_duplicate_or_null_ids(
    spark, tmp_path
):
    rows = [
        (1, "ab"),
        (2, "ab"),
        (3, "abc"),
        (4, "abc"),
        (4, "abc"),
        (None, "abc"),
        (None, "other"),
    ]
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(page_id, None, html) for page_id, html in rows]
    )
    write_archives(pages_df, str(tmp_path / "out"), NOW, min_revisit_bytes=3)
    index_rows = collect_rows(
        build_page_index(read_archives(spark, str(tmp_path / "out")))
    )
    assert len(index_rows) == len(rows)
    assert {
        row["page_id"]: row["refers_to"]
        for row in index_rows
        if row["record_type"] == "revisit"
    } == {3: 4, None: 4}


@pytest.mark.parametrize("count", [0, 50])
def test_archives_empty_or_all_null_input(spark, tmp_path, count):
    write_archives(
        create_df(spark, PAGES_SCHEMA, [(None, None, None)] * count),
        str(tmp_path / "out"),
        NOW,
    )
    assert (
        build_page_index(read_archives(spark, str(tmp_path / "out"))).count() == count
    )


def test_reads_third_party_archives(spark, tmp_path):
    records = [
        make_warc_record(
            generate_text(seed, 50).encode(),
            b"Note: folded\r\n\tline\r\nNote: twice\r\n",
        )
        for seed in range(60)
    ]
    dictionary = zstandard.train_dictionary(2000, records)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = [
        compressor.compress(records[0]),
        make_skippable_frame(0x184D2A51, b"extension"),
        compressor.compress(make_warc_record(b"z" * 300_000)),
    ]
    (tmp_path / "raw.warc.zst").write_bytes(
        make_skippable_frame(0x184D2A5D, dictionary.as_bytes()) + b"".join(frames)
    )
    (tmp_path / "plain.warc.zst").write_bytes(zstandard.compress(make_warc_record(b"")))
    (tmp_path / "empty.warc.zst").touch()
    results = collect_by_key(
        read_archives(spark, str(tmp_path)), "payload", "headers", "length"
    )
    assert set(results) == {generate_text(0, 50).encode(), b"z" * 300_000, b""}
    headers, length = results[generate_text(0, 50).encode()]
    assert dict(headers)["note"] == "folded line, twice" and length == len(frames[0])


def test_corrupt_records_produce_error_rows_or_fail_the_read(spark, tmp_path):
    valid_record = make_warc_record(b"hello")
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    http_content_type = b"Content-Type: application/http\r\n"
    recoverable_cases = {
        "version": compress(valid_record.replace(b"1.0", b"9.9")),
        "missing header": compress(valid_record.replace(b"WARC-Date", b"Other")),
        "missing header warc-target-uri": compress(
            valid_record.replace(b"WARC-Target-URI", b"Other")
        ),
        "missing header warc-profile": compress(
            valid_record.replace(b"resource", b"revisit")
        ),
        "malformed warc-date": compress(valid_record.replace(b"2026-01", b"2026-13")),
        "malformed warc-record-id": compress(
            valid_record.replace(b"<urn:x>", b"no uri")
        ),
        "malformed header": compress(make_warc_record(b"", b"no colon\r\n")),
        "repeated header": compress(make_warc_record(b"", b"Content-Length: 0\r\n")),
        "5 bytes, not 4": compress(valid_record.replace(b": 5", b": 4")),
        "bytes, not 5": compress(valid_record + valid_record),
        "blank line": compress(valid_record[:-2]),
        "HTTP body": compress(
            make_warc_record(
                b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\nshort", http_content_type
            )
        ),
        "digest": compress(
            make_warc_record(
                b"a", b"WARC-Payload-Digest: sha1:%s\r\n" % digest(b"b").encode()
            )
        ),
        "checksum": compress(valid_record)[:-4] + b"\0\0\0\0",
        "more than": compress(make_warc_record(b"0" * 9000)),
    }
    unrecoverable_cases = {
        "ends inside": compress(valid_record)[:-9],
        "no Zstandard frame": b"trailing rubbish",
    }
    for i, (error, content) in enumerate(
        (recoverable_cases | unrecoverable_cases).items()
    ):
        (tmp_path / f"{i:02}.warc.zst").write_bytes(
            compress(valid_record)
            + content
            + compress(valid_record) * (error in recoverable_cases)
        )
    rows = collect_rows(
        read_archives(
            spark, str(tmp_path), report_damage=True, max_record_bytes=5000
        ).orderBy("archive")
    )
    for error, row in zip(
        recoverable_cases | unrecoverable_cases,
        (row for row in rows if row["error"]),
        strict=True,
    ):
        assert error in row["error"] and row["offset"] == len(compress(valid_record))
    assert sum(row["payload"] == b"hello" for row in rows) == 2 * len(
        recoverable_cases
    ) + len(unrecoverable_cases)
    with pytest.raises(Exception, match=r"DamagedArchiveError: .*\.warc\.zst, byte"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("subject", ["block", "payload"])
@pytest.mark.parametrize("algorithm", ["md5", "sha1", "SHA-256"])
def test_verifies_hex_base32_and_base64_digests(subject, algorithm):
    raw_digest = hashlib.new(algorithm.replace("-", "").lower(), b"hello").digest()
    for encoded_digest in (
        raw_digest.hex().encode(),
        base64.b32encode(raw_digest),
        base64.b64encode(raw_digest),
    ):
        header = (
            f"WARC-{subject}-Digest: {algorithm}:".encode() + encoded_digest + b"\r\n"
        )
        assert parse_record(make_warc_record(b"hello", header))[1:] == (
            b"hello",
            digest(b"hello"),
        )
        with pytest.raises(DamagedArchiveError, match=f"the {subject} does not match"):
            parse_record(make_warc_record(b"jello", header))


@pytest.mark.parametrize("mark", [b"WARC-Segment-Number: 1", b"WARC-Truncated: length"])
def test_partial_record_preserves_full_payload_digest(mark):
    full_digest = hashlib.sha1(b"hello world").hexdigest().encode()
    headers = (
        mark
        + b"\r\nContent-Type: application/http\r\nWARC-Payload-Digest: sha1:"
        + full_digest
        + b"\r\n"
    )
    partial_record = make_warc_record(
        b"HTTP/1.1 200 OK\r\nContent-Length: 11\r\n\r\nhello", headers
    )
    assert parse_record(partial_record)[1:] == (b"hello", digest(b"hello world"))


@pytest.mark.parametrize(
    "date",
    ["2026", "2026-12-31", "2026-01-01T23:59Z", "2026-01-01T00:00:00.123456789Z"],
)
def test_accepts_any_date_precision_and_warcinfo_without_target_uri(date):
    warcinfo_record = (
        make_warc_record(b"")
        .replace(b"resource", b"warcinfo")
        .replace(b"WARC-Target-URI", b"Other")
    )
    assert (
        parse_record(warcinfo_record.replace(b"2026-01-01T00:00:00Z", date.encode()))[
            0
        ]["warc-date"]
        == date
    )
