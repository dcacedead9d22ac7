"""Write web pages as ``.warc.zst`` archives, deduplicating identical payloads."""

import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.llm.warc.frames import build_dictionary_frame, build_padding_header
from quaywatch.llm.warc.reader import SUFFIX
from quaywatch.llm.warc.records import (
    IDENTICAL_PAYLOAD_PROFILE,
    PAGE_ID_HEADER,
    compute_digest,
    build_http_record,
)
from quaywatch.operators.joins import lookup_join
from quaywatch.sources.filesystem import Folder

_DICTIONARY_BYTES = 64 * 1024
_EXAMPLE_BYTES = 8 * 1024
_MIN_EXAMPLES = 20


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{UUID(bytes=hashlib.sha1(f'{page_id} {digest}'.encode()).digest()[:16], version=5).urn}>"


def _build_record(page: dict, date: str) -> bytes:
    """Build a response record for the page, or a revisit record if ``original`` refers to another page."""
    digest = compute_digest(page["payload"])
    original_id = page.get("original")
    is_revisit = original_id is not None and original_id != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_HEADER: page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original_id, digest),
        }
    return build_http_record(
        fields, len(page["payload"]), b"" if is_revisit else page["payload"]
    )


def _train_dictionary(pages: DataFrame, date: str, sample_size: int) -> bytes | None:
    sample_pages = pages.withColumn(
        "payload", F.substring("payload", 1, _EXAMPLE_BYTES)
    ).take(sample_size)
    records = [_build_record(page.asDict(), date) for page in sample_pages]
    if len(records) < _MIN_EXAMPLES:
        return None
    return zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=200, d=8).as_bytes()


def _iter_archives(
    records: Iterable[bytes], dictionary: bytes | None, archive_bytes: int
) -> Iterator[bytes]:
    """Yield the contents of each archive file, except for the final padding byte that the text writer appends."""
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary and zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    dictionary_frame = build_dictionary_frame(dictionary) if dictionary else b""
    frames = bytearray()
    for record in records:
        frames += compressor.compress(record)
        if len(frames) >= archive_bytes:
            yield b"".join([dictionary_frame, frames, build_padding_header(1)])
            frames.clear()
    if frames:
        yield b"".join([dictionary_frame, frames, build_padding_header(1)])


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 * 1024**2,
    dictionary_examples: int = 1000,
) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) into a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits of it. Rows that tie for the largest id, or whose ids are all null, are all
    responses. Null html becomes an empty payload, a null URL becomes ``about:blank``, and other columns are ignored.
    Pages are never truncated, and empty input produces a folder with no records. ``captured_at`` is in UTC.

    Files roll over once they reach ``archive_bytes``. The compression dictionary is trained on the first few kilobytes
    of at most ``dictionary_examples`` pages and is omitted if there are too few pages; it affects only file size.
    """
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    dictionary = _train_dictionary(pages, date, dictionary_examples)
    hashed_pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed_pages.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )

    def compress_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_record(page, date) for batch in batches for page in batch.to_pylist()
        )
        for archive in _iter_archives(records, dictionary, archive_bytes):
            yield pa.record_batch({"archive": [archive]})

    pages_with_originals = lookup_join(hashed_pages, originals, ["content"]).drop(
        "content", "copies"
    )
    archives = pages_with_originals.mapInArrow(compress_pages, "archive binary").select(
        F.col("archive").cast("string")
    )
    # The text writer writes bytes unchanged to any file system and commits only one attempt per task. The line
    # separator that it appends serves as each archive's padding byte.
    archives.write.option("maxRecordsPerFile", 1).text(
        folder, compression="none", lineSep="\n"
    )
    Folder(pages.sparkSession, folder).change_suffix(".txt", SUFFIX)
