"""Exact tokenization of very long texts in bounded memory, by resynchronising overlapping chunks.

Tokens are unreliable near a chunk's edges. Adjacent chunks are therefore spliced inside their overlap, at a proven
stable boundary where the token offsets show that both start the same token. If the overlap contains no such
boundary, it is widened.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Tokenizer

from quaywatch.llm.tokens.boundaries import STABLE_BOUNDARY

_OVERLAP_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class ChunkingConfig:
    """Texts longer than ``chunk_chars`` are encoded in chunks of that size, with initial overlap ``overlap_chars``."""

    chunk_chars: int = 16_384
    overlap_chars: int = 256

    def __post_init__(self):
        if not 0 < self.overlap_chars < self.chunk_chars:
            raise ValueError("the overlap must be positive and shorter than a chunk")


class _Chunk:
    """The tokens of ``text[start:end]``, addressed by character offsets into the full text."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int):
        self.start, self.end = start, min(end, len(text))
        self._encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        self._ids = self._encoding.ids

    def _tokens_before(self, offset: int) -> int:
        return bisect_left(
            range(len(self._ids)),
            offset - self.start,
            key=lambda i: self._encoding.token_to_chars(i)[0],
        )

    def token_from(self, offset: int) -> int | None:
        """Return the first token id at or after ``offset``, or None if there is none or a token spans the offset."""
        count = self._tokens_before(offset)
        is_inside_token = (
            count > 0
            and self.start + self._encoding.token_to_chars(count - 1)[1] > offset
        )
        return None if is_inside_token or count == len(self._ids) else self._ids[count]

    def ids_between(self, start: int, end: int) -> list[int]:
        """Return the ids of the tokens that begin in ``[start, end)``."""
        return self._ids[self._tokens_before(start) : self._tokens_before(end)]


def _find_common_boundary(
    text: str, left: _Chunk, right: _Chunk, margin: int
) -> int | None:
    for boundary in STABLE_BOUNDARY.finditer(
        text, right.start + margin, left.end - margin
    ):
        token = left.token_from(boundary.start())
        if token is not None and token == right.token_from(boundary.start()):
            return boundary.start()
    return None


def encode_in_chunks(
    tokenizer: Tokenizer, text: str, chunking: ChunkingConfig
) -> Iterator[list[int]]:
    """Yield the token ids of the full text, one list per chunk. Requires a tokenizer with stable boundaries.

    Only a span with no stable boundary, such as one very long word, has to be encoded as a single chunk.
    """
    # The margin ensures that any added token touching a splice point lies entirely within the chunk.
    margin = max(
        [
            1,
            *(
                len(token.content)
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
        ]
    )
    splice_point, overlap = 0, chunking.overlap_chars
    left = _Chunk(tokenizer, text, 0, chunking.chunk_chars)
    while left.end < len(text):
        right = _Chunk(
            tokenizer,
            text,
            max(splice_point, left.end - overlap),
            left.end + chunking.chunk_chars,
        )
        next_splice_point = _find_common_boundary(text, left, right, margin)
        if next_splice_point is None:
            overlap *= _OVERLAP_GROWTH_FACTOR
            left = _Chunk(tokenizer, text, splice_point, left.end + overlap // 2)
        else:
            yield left.ids_between(splice_point, next_splice_point)
            splice_point = next_splice_point
            overlap = chunking.overlap_chars
            left = right
    yield left.ids_between(splice_point, len(text) + 1)
