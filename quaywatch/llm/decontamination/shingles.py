"""Weighted word shingles, exact weighted Jaccard similarity, and SimHash fingerprints of shingle ranges.

A shingle's weight is the total character count of its words, so a sequence of short, common words contributes less
than a sequence of long ones.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from quaywatch.llm.arrays import unpack_bits, sizes_to_offsets, expand_ranges, pack_bits
from quaywatch.llm.words import TokenizedTexts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RUN_BATCH_SIZE = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    product = values.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
    return product ^ product >> np.uint64(32)


@dataclass(frozen=True)
class Shingles:
    """Ordered shingles for a batch of texts. The slice ``bounds[t]:bounds[t + 1]`` belongs to text ``t``."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the SimHash of each shingle range.

        ``starts`` and ``ends`` must be in ascending order. Overlapping ranges share prefix sums.
        """
        results = [np.empty(0, np.uint64)]
        for offset in range(0, len(starts), _RUN_BATCH_SIZE):
            low = starts[offset : offset + _RUN_BATCH_SIZE]
            high = ends[offset : offset + _RUN_BATCH_SIZE]
            _, covered = expand_ranges(np.maximum(low, np.append(0, high[:-1])), high)
            sums = np.zeros((len(covered) + 1, 64), np.int64)
            signs = 2 * unpack_bits(self.hashes[covered]).view(np.int8) - 1
            np.cumsum(signs * self.weights[covered, None], axis=0, out=sums[1:])
            results.append(
                pack_bits(
                    sums[np.searchsorted(covered, high)]
                    > sums[np.searchsorted(covered, low)]
                )
            )
        return np.concatenate(results)


def build_shingles(words: TokenizedTexts, shingle_words: int) -> Shingles:
    """Build all shingles of ``shingle_words`` consecutive words that do not cross a text boundary."""
    vocab_bytes = words.vocabulary.cast("large_binary").to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64)[
        words.codes
    ]
    char_offsets = sizes_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    count = max(0, len(word_hashes) - shingle_words + 1)
    hashes = np.zeros(count, np.uint64)
    for offset in range(shingle_words):
        hashes = mix64(hashes + word_hashes[offset : offset + count])
    in_same_text = words.owners[:count] == words.owners[shingle_words - 1 :]
    weights = char_offsets[shingle_words:] - char_offsets[:count]
    shingles_per_text = np.maximum(np.diff(words.bounds) - shingle_words + 1, 0)
    return Shingles(
        hashes[in_same_text], weights[in_same_text], sizes_to_offsets(shingles_per_text)
    )


def compute_shingle_weights(words: list[str], shingle_words: int) -> dict[str, int]:
    """Map each distinct shingle string to the total weight of its occurrences."""
    counts = Counter(
        map(" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    )
    return {
        shingle: count * (len(shingle) - shingle_words + 1)
        for shingle, count in counts.items()
    }


def weighted_jaccard(left: dict[str, int], right: dict[str, int]) -> float:
    """Return the weighted Jaccard similarity of two ``compute_shingle_weights`` results."""
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)
