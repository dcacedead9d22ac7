"""Read a folder of ``.warc.zst`` archives, in parallel by file."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaywatch.llm.warc.frames import Archive, DamagedArchiveError
from quaywatch.llm.warc.records import PAGE_ID_HEADER, parse_record
from quaywatch.operators.joins import lookup_join
from quaywatch.sources.filesystem import escape_glob_path
from quaywatch.sources.workspace import materialize

SUFFIX = ".warc.zst"
RECORD_SCHEMA = """archive string, offset long, length long, record_type string, record_id string, target_uri string,
    headers map<string, string>, payload binary, payload_digest string, error string"""

_BATCH_BYTES, _BATCH_ROWS = 8 * 1024**2, 4096


def _parse_archive(content: memoryview, max_record_bytes: int) -> Iterator[dict]:
    end = 0
    try:
        archive = Archive(content, max_record_bytes)
        for start, end in archive.record_frames():
            location = {"offset": start, "length": end - start}
            try:
                fields, payload, digest = parse_record(archive.unpack(start, end))
            except DamagedArchiveError as error:
                yield location | {"error": str(error)}
                continue
            yield location | {
                "record_type": fields["warc-type"],
                "record_id": fields["warc-record-id"],
                "target_uri": fields.get("warc-target-uri"),
                "headers": fields,
                "payload": payload,
                "payload_digest": digest,
            }
    except DamagedArchiveError as error:
        yield {"offset": end, "length": len(content) - end, "error": str(error)}


def read_archives(
    spark: SparkSession,
    folder: str,
    report_damage: bool = False,
    max_record_bytes: int = 1024**3,
) -> DataFrame:
    """Read each record under ``folder`` as a ``RECORD_SCHEMA`` row; ``offset`` and ``length`` locate its frame.

    Validates frame checksums, version lines, header syntax, the mandatory headers of each record type, ids, dates,
    block and body lengths, and block and payload digests. Corrupt data fails the job by default. With ``report_damage``
    it produces a row with ``error`` set, and reading resumes at the next frame if that can be located. Empty files
    produce no rows.

    Each task holds one compressed file, which must be under 2 GB, and a few megabytes of records in memory at a time.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for row in _parse_archive(
                    memoryview(content.as_buffer()), max_record_bytes
                ):
                    if "error" in row and not report_damage:
                        raise DamagedArchiveError(
                            f"{path}, byte {row['offset']}: {row['error']}"
                        )
                    rows.append(row | {"archive": path})
                    buffered_bytes += len(row.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.load(
        escape_glob_path(folder),
        "binaryFile",
        pathGlobFilter=f"*{SUFFIX}",
        recursiveFileLookup=True,
    )
    return files.select("path", "content").mapInArrow(decode_archives, schema)


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. For a revisit,
    ``payload_bytes`` and ``refers_to`` are the payload size and page id of the referenced response. Both are null if
    that response is not in ``records``.
    """
    is_response = F.col("record_type") == "response"
    entries = records.where(is_response | (F.col("record_type") == "revisit")).select(
        F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.when(is_response, F.col("record_id"))
        .otherwise(F.col("headers")["warc-refers-to"])
        .alias("response"),
    )
    entries = materialize(entries, "archive-index")
    responses = entries.where(is_response)
    originals = responses.groupBy("response").agg(
        F.max("payload_bytes").alias("payload_bytes"),
        F.max("page_id").alias("refers_to"),
    )
    revisits = lookup_join(
        entries.where(~is_response).drop("payload_bytes"), originals, ["response"]
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response")
