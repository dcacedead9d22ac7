"""Build, parse and validate individual WARC records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Mapping

from quaywatch.llm.warc.frames import DamagedArchiveError

# WARC-Profile value for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Extension header that stores the page id.
PAGE_ID_HEADER = "Page-ID"

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_FIELDS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "conversion": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "continuation": (
        "warc-target-uri",
        "warc-segment-origin-id",
        "warc-segment-number",
    ),
}
# Record ids are URIs in angle brackets. Dates are in UTC, at any precision from years to nanoseconds.
_TIME_PATTERN = r"T([01]\d|2[0-3]):[0-5]\d(:([0-5]\d|60)(\.\d{1,9})?)?Z"
_FIELD_FORMATS = {
    "warc-record-id": re.compile(r"<[A-Za-z][A-Za-z0-9+.-]*:[^\s<>]+>"),
    "warc-date": re.compile(
        rf"\d{{4}}(-(0[1-9]|1[0-2])(-(0[1-9]|[12]\d|3[01])({_TIME_PATTERN})?)?)?",
        re.ASCII,
    ),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_HEADER_TERMINATOR = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):([^\r\n]*)")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE
)


def compute_digest(data: bytes) -> str:
    """Return the SHA-1 digest as upper-case Base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_http_record(
    fields: Mapping[str, str | None], payload_bytes: int, body: bytes
) -> bytes:
    """Build a WARC record for an HTML response, omitting fields that are None. Pass an empty ``body`` for a revisit."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )
    fields = {
        **fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block) + len(body),
    }
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(
        [
            "\r\n".join(lines).encode(),
            _HEADER_TERMINATOR,
            block,
            body,
            _HEADER_TERMINATOR,
        ]
    )


def _parse_fields(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _VERSIONS:
        raise DamagedArchiveError(f"unknown version line {version[:40]!r}")
    fields = {}
    for line in lines:
        if not (field := _FIELD_PATTERN.fullmatch(line)):
            raise DamagedArchiveError(f"malformed header line {line[:40]!r}")
        name, value = field[1].lower(), field[2].strip()
        if name in fields and name in _REQUIRED_FIELDS:
            raise DamagedArchiveError(f"repeated header {name}")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name in (
        *_REQUIRED_FIELDS,
        *_REQUIRED_FIELDS_BY_TYPE.get(fields.get("warc-type"), ()),
    ):
        if not fields.get(name):
            raise DamagedArchiveError(f"missing header {name}")
        if name in _FIELD_FORMATS and not _FIELD_FORMATS[name].fullmatch(fields[name]):
            raise DamagedArchiveError(f"malformed {name} {fields[name][:40]!r}")
    return fields


def _check_digest(digest_header: str, data: bytes, part_name: str) -> None:
    """Verify an ``algorithm:value`` digest in Base16, Base32 or Base64. Skip missing digests and unknown algorithms."""
    algorithm, _, expected = digest_header.rstrip("=").partition(":")
    if (algorithm := algorithm.lower().replace("-", "")) in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data, usedforsecurity=False).digest()
        encoded_digests = (
            encode(digest).decode()
            for encode in (base64.b32encode, base64.b16encode, base64.b64encode)
        )
        if not any(
            expected.upper() == encoded.rstrip("=").upper()
            for encoded in encoded_digests
        ):
            raise DamagedArchiveError(f"the {part_name} does not match its digest")


def _normalize_sha1(digest_header: str) -> str | None:
    """Convert a declared SHA-1 to the :func:`compute_digest` format. Return None for any other digest."""
    sha1_match = re.fullmatch(
        "SHA-?1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", digest_header.upper()
    )
    return sha1_match and (
        sha1_match[1] or base64.b32encode(bytes.fromhex(sha1_match[2])).decode()
    )


def _extract_http_body(block: bytes, is_complete: bool) -> bytes:
    header, _, body = block.partition(_HEADER_TERMINATOR)
    length_match = _CONTENT_LENGTH_PATTERN.search(header)
    # Responses to HEAD and conditional requests can declare a Content-Length but have no body.
    if (
        is_complete
        and body
        and length_match
        and b"transfer-encoding" not in header.lower()
        and int(length_match[1]) != len(body)
    ):
        raise DamagedArchiveError(
            f"the HTTP body has {len(body)} bytes, not {int(length_match[1])}"
        )
    return body


def parse_record(record: bytes) -> tuple[dict[str, str], bytes, str | None]:
    """Parse and validate exactly one record, returning its headers (keyed by lower-case name), payload and digest.

    The payload of an HTTP record is its raw, undecoded body. Revisit, segmented and truncated records do not contain
    the complete payload, so their payload digest is the declared SHA-1, if any.
    """
    header, _, rest = record.partition(_HEADER_TERMINATOR)
    fields = _parse_fields(header)
    block = rest.removesuffix(_HEADER_TERMINATOR)
    if len(block) == len(rest):
        raise DamagedArchiveError("the record does not end with a blank line")
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise DamagedArchiveError(
            f"the block has {len(block)} bytes, not {fields['content-length'][:40]}"
        )
    _check_digest(fields.get("warc-block-digest", ""), block, "block")
    is_complete = fields["warc-type"] != "revisit" and fields.keys().isdisjoint(
        ("warc-truncated", "warc-segment-number")
    )
    payload = (
        _extract_http_body(block, is_complete)
        if fields.get("content-type", "").startswith("application/http")
        else block
    )
    digest_header = fields.get("warc-payload-digest", "")
    digest = compute_digest(payload) if is_complete else _normalize_sha1(digest_header)
    if is_complete and digest_header != f"sha1:{digest}":
        _check_digest(digest_header, payload, "payload")
    return fields, payload, digest
