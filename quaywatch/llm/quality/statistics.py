"""Language-agnostic document statistics, transformed to be roughly normal (log for sizes, square root for ratios)."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quaywatch.llm.arrays import apply_text_udf, get_bytes_and_offsets
from quaywatch.llm.words import TokenizedTexts, split_words

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "#*$%&|<>{}[]^~\\",
    "exclamations": "!?",
    "stops": ".,;:",
    "line_breaks": "\n",
}
STATISTIC_NAMES = (
    "words",
    "word_length",
    "distinct_words",
    "top_word",
    "stutters",
    "repeated_pairs",
    *_CHARACTER_CLASSES,
)

# Smoothing terms added to denominators, so one unusual character or word does not make a very short text an outlier.
_PRIOR_WORDS = 20
_PRIOR_BYTES = 120


def _count_codes_per_text(
    text_idx: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, 44-bit code) pair."""
    keys, counts = np.unique(text_idx << 44 | codes & (2**44 - 1), return_counts=True)
    return keys >> 44, counts


def _compute_word_statistics(words: TokenizedTexts) -> list[np.ndarray]:
    num_words = np.diff(words.bounds)

    def sum_per_text(
        text_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, weights, len(num_words))

    def compute_sqrt_ratio(counts: np.ndarray) -> np.ndarray:
        return np.sqrt(counts / (num_words + _PRIOR_WORDS))

    num_chars = sum_per_text(
        words.owners, pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    word_text_idx, word_freqs = _count_codes_per_text(
        words.owners, words.codes.astype(np.int64)
    )
    max_word_freqs = np.zeros(len(num_words), np.int64)
    np.maximum.at(max_word_freqs, word_text_idx, word_freqs)
    bigram_starts = np.flatnonzero(words.owners[1:] == words.owners[:-1])
    first = words.codes[bigram_starts].astype(np.int64)
    second = words.codes[bigram_starts + 1]
    bigram_text_idx, bigram_freqs = _count_codes_per_text(
        words.owners[bigram_starts], first * len(words.vocabulary) + second
    )
    return [
        np.log1p(num_words),
        np.log((num_chars + 5 * _PRIOR_WORDS) / (num_words + _PRIOR_WORDS)),
        np.log(
            (sum_per_text(word_text_idx) + _PRIOR_WORDS) / (num_words + _PRIOR_WORDS)
        ),
        compute_sqrt_ratio(max_word_freqs),
        compute_sqrt_ratio(sum_per_text(words.owners[bigram_starts], first == second)),
        compute_sqrt_ratio(sum_per_text(bigram_text_idx, bigram_freqs - 1)),
    ]


def _compute_character_statistics(texts: pa.LargeStringArray) -> list[np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    classes = np.frombuffer(data.tobytes().translate(byte_to_class.tobytes()), np.uint8)
    class_positions = (
        np.flatnonzero(classes == class_id)
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    )
    return [
        np.sqrt(
            np.diff(np.searchsorted(positions, offsets))
            / (np.diff(offsets) + _PRIOR_BYTES)
        )
        for positions in class_positions
    ]


def _compute_statistics(texts: pa.LargeStringArray) -> pa.Array:
    features = np.column_stack(
        [
            *_compute_word_statistics(split_words(texts)),
            *_compute_character_statistics(texts),
        ]
    )
    return pa.FixedSizeListArray.from_arrays(features.ravel(), len(STATISTIC_NAMES))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` array in ``STATISTIC_NAMES`` order, finite even for an empty text."""
    return docs.select(
        "doc_id",
        apply_text_udf(_compute_statistics, "array<double>").alias("statistics"),
    )
