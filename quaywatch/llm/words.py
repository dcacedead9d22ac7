"""Tokenise batches of texts into flat, dictionary-encoded arrays, so each distinct word is processed only once."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quaywatch.llm.arrays import from_bytes, get_bytes_and_offsets

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    Word ``i`` is ``vocabulary[codes[i]]`` in text ``owners[i]``. Text ``t`` spans positions ``bounds[t]:bounds[t + 1]``.
    """

    vocabulary: pa.LargeStringArray
    codes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    def between(self, start: int, end: int) -> list[str]:
        """Return the words from position ``start`` (inclusive) to ``end`` (exclusive)."""
        return (
            self.vocabulary.take(self.codes[start:end])
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def split_words(texts: pa.LargeStringArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    codes = codes[is_word]
    text_indices = text_indices[is_word]
    return TokenizedTexts(
        encoded.dictionary,
        codes,
        text_indices,
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def normalize_texts(texts: pa.LargeStringArray) -> pa.LargeStringArray:
    """Lowercase texts and replace all but letters, combining marks and digits with spaces, preserving character offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    # Replace ASCII punctuation with a lookup table first, so the regex has fewer replacements to make.
    translated = from_bytes(
        data.tobytes().translate(_ASCII_PUNCTUATION_TO_SPACE), offsets
    )
    return pc.replace_substring_regex(pc.utf8_lower(translated), r"[^\pL\pM\pN ]", " ")


def word_spans(normalized_text: str) -> list[tuple[int, int]]:
    """Return the start and end character offsets of each word in a normalised text."""
    return [word.span() for word in re.finditer("[^ ]+", normalized_text)]
