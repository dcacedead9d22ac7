"""The Zstandard container of a ``.warc.zst`` file: an optional dictionary frame, then one frame for each record."""

import struct
from collections.abc import Iterator

import zstandard

# Magic numbers from RFC 8878, plus the dictionary frame magic number from the WARC Zstandard specification.
_DATA_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_SKIPPABLE_HEADER = struct.Struct("<II")
_MAX_FRAME_HEADER_BYTES = 18
_RLE_BLOCK_TYPE = 1


class DamagedArchiveError(ValueError):
    """Raised when an archive or one of its records is corrupt or malformed."""


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build an archive's leading frame, which stores the dictionary used to compress its records."""
    compressed = zstandard.compress(dictionary)
    return _SKIPPABLE_HEADER.pack(_DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def build_padding_header(size: int) -> bytes:
    """Build a skippable frame header that makes readers ignore the next ``size`` bytes."""
    return _SKIPPABLE_HEADER.pack(_SKIPPABLE_MAGIC_RANGE[0], size)


class Archive:
    """Frame reader for one file. A frame's decompressed size is limited to ``max_record_bytes``."""

    def __init__(self, content: memoryview, max_record_bytes: int):
        self._content = content
        self._max_record_bytes = max_record_bytes
        self._decompressor = zstandard.ZstdDecompressor()
        if len(content) and self._number_at(0, 4) == _DICTIONARY_FRAME_MAGIC:
            start = _SKIPPABLE_HEADER.size
            end = self._frame_end(0)
            is_compressed = self._number_at(start, 4) == _DATA_FRAME_MAGIC
            dictionary = (
                self.unpack(start, end) if is_compressed else bytes(content[start:end])
            )
            try:
                self._decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            except zstandard.ZstdError as error:
                raise DamagedArchiveError(f"unusable dictionary: {error}") from error

    def _number_at(self, offset: int, size: int) -> int:
        if offset + size > len(self._content):
            raise DamagedArchiveError("the file ends inside a frame")
        return int.from_bytes(self._content[offset : offset + size], "little")

    def _frame_end(self, start: int) -> int:
        """Find the end offset from the frame and block headers alone, so a frame with corrupt content can be skipped."""
        magic = self._number_at(start, 4)
        if magic in _SKIPPABLE_MAGIC_RANGE:
            end = start + _SKIPPABLE_HEADER.size + self._number_at(start + 4, 4)
        else:
            try:
                header = self._content[start : start + _MAX_FRAME_HEADER_BYTES]
                checksum_bytes = 4 * zstandard.get_frame_parameters(header).has_checksum
                end, is_last = start + zstandard.frame_header_size(header), False
            except zstandard.ZstdError as error:
                raise DamagedArchiveError(
                    f"no Zstandard frame at byte {start}"
                ) from error
            while not is_last:
                block_header = self._number_at(end, 3)
                is_last = block_header & 1
                block_type = block_header >> 1 & 3
                block_size = block_header >> 3
                end += 3 + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
            end += checksum_bytes
        self._number_at(end, 0)
        return end

    def record_frames(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each non-skippable frame."""
        start = 0
        while start < len(self._content):
            end = self._frame_end(start)
            if self._number_at(start, 4) == _DATA_FRAME_MAGIC:
                yield start, end
            start = end

    def unpack(self, start: int, end: int) -> bytes:
        """Decompress one frame, validating its declared size and checksum."""
        frame = self._content[start:end]
        try:
            if zstandard.frame_content_size(frame) > self._max_record_bytes:
                raise DamagedArchiveError(
                    f"the frame holds more than {self._max_record_bytes} bytes"
                )
            return self._decompressor.decompress(
                frame, max_output_size=self._max_record_bytes
            )
        except zstandard.ZstdError as error:
            raise DamagedArchiveError(str(error)) from error
