"""A bounded set of benchmark items, prepared for searching texts inside a task."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from quaywatch.llm.arrays import sizes_to_offsets, find_matching_indices, expand_ranges
from quaywatch.llm.decontamination.hamming_index import HammingIndex
from quaywatch.llm.decontamination.shingles import (
    Shingles,
    build_shingles,
    weighted_jaccard,
    compute_shingle_weights,
)
from quaywatch.llm.spans import remove_overlapping_spans
from quaywatch.llm.words import normalize_texts, split_words, word_spans

_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class MatchConfig:
    """When a window of a document counts as a copy of an item: fingerprints and shingles must both be close.

    Verbatim copies always are. Of windows just at a similarity of 0.8, about 97% are within 15 bits.
    """

    shingle_words: int = 5
    max_distance: int = 15
    min_similarity: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "a shingle needs a word, and min_similarity must be above 0 and at most 1"
            )


class ItemIndex:
    """The items' fingerprints by size, which is their number of shingles, and which sizes use which shingles."""

    def __init__(self, item_ids: list, texts: list[str], matching: MatchConfig):
        self._item_ids = item_ids
        self._matching = matching
        self._words = split_words(normalize_texts(pa.array(texts, pa.large_string())))
        shingles = build_shingles(self._words, matching.shingle_words)
        sizes = np.diff(shingles.bounds)
        fingerprints = shingles.fingerprints(shingles.bounds[:-1], shingles.bounds[1:])
        self._fingerprints = HammingIndex(fingerprints, sizes, matching.max_distance)
        uses = pa.table(
            {"hash": shingles.hashes, "size": np.repeat(sizes, sizes).astype(np.int32)}
        )
        uses = uses.group_by(["hash", "size"]).aggregate([]).sort_by("hash")
        self._used_hashes = uses["hash"].to_numpy()
        self._used_by_sizes = uses["size"].to_numpy()
        # A table of the hashes' leading bits spares most shingles the binary search.
        self._shift = np.uint64(64 - max(20, (4 * len(uses)).bit_length()))
        self._may_be_used = np.zeros(2 ** (64 - int(self._shift)), bool)
        self._may_be_used[self._used_hashes >> self._shift] = True

    def _windows(
        self, shingles: Shingles
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """An item size with the texts, starts and ends of windows of that size; a shorter text is one window.

        A window's similarity to an item is at most the share of its weight that items of that size use. Windows below
        the threshold even by that measure could never be verified, and are not worth a fingerprint.
        """
        suspects = np.flatnonzero(self._may_be_used[shingles.hashes >> self._shift])
        suspect, use = find_matching_indices(
            shingles.hashes[suspects], self._used_hashes
        )
        positions = suspects[suspect]
        sizes = self._used_by_sizes[use]
        weight_before = sizes_to_offsets(shingles.weights)

        def text_at(position: np.ndarray) -> np.ndarray:
            return np.searchsorted(shingles.bounds, position, "right") - 1

        for size in np.unique(sizes).tolist():
            used = positions[sizes == size]
            cause, starts = expand_ranges(
                np.maximum(used - size, np.append(-1, used[:-1])) + 1, used + 1
            )
            texts = text_at(used)[cause]
            starts = np.minimum(starts, shingles.bounds[texts + 1] - size)
            starts = np.unique(np.maximum(starts, shingles.bounds[texts]))
            texts = text_at(starts)
            ends = np.minimum(starts + size, shingles.bounds[texts + 1])
            used_before = sizes_to_offsets(shingles.weights[used])
            used_weight = (
                used_before[np.searchsorted(used, ends)]
                - used_before[np.searchsorted(used, starts)]
            )
            used_share = used_weight / (weight_before[ends] - weight_before[starts])
            hopeful = np.flatnonzero(used_share >= self._matching.min_similarity)
            for first in range(0, len(hopeful), _WINDOW_BATCH_SIZE):
                some = hopeful[first : first + _WINDOW_BATCH_SIZE]
                yield size, texts[some], starts[some], ends[some]

    def _verified(
        self, plain_texts: pa.LargeStringArray
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Text, item, first word, end word and similarity of every matching window."""
        words = split_words(plain_texts)
        width = self._matching.shingle_words
        shingles = build_shingles(words, width)

        @lru_cache(maxsize=1024)
        def item_shingles(item: int) -> dict[str, int]:
            return compute_shingle_weights(
                self._words.between(*self._words.bounds[item : item + 2]), width
            )

        for size, texts, starts, ends in self._windows(shingles):
            for window, item in self._fingerprints.search(
                shingles.fingerprints(starts, ends), size
            ).tolist():
                text = texts[window]
                start = starts[window] - shingles.bounds[text]
                end = ends[window] - shingles.bounds[text] + width - 1
                window_words = words.between(
                    words.bounds[text] + start, words.bounds[text] + end
                )
                similarity = weighted_jaccard(
                    compute_shingle_weights(window_words, width), item_shingles(item)
                )
                if similarity >= self._matching.min_similarity:
                    yield text, item, start, end, similarity

    def passages(self, texts: pa.LargeStringArray) -> list[list[tuple]]:
        """For each text: item id, start, end and similarity of its passages, in characters."""
        plain_texts = normalize_texts(texts)
        windows = defaultdict(lambda: defaultdict(list))
        for text, item, start, end, similarity in self._verified(plain_texts):
            windows[text][item].append((start, end, similarity))
        found = [[] for _ in range(len(texts))]
        for text, by_item in windows.items():
            spans = word_spans(plain_texts[text].as_py())
            for item, matches in by_item.items():
                best_first = sorted(matches, key=lambda match: (-match[2], match[0]))
                for start, end, similarity in remove_overlapping_spans(best_first):
                    found[text].append(
                        (
                            self._item_ids[item],
                            spans[start][0],
                            spans[end - 1][1],
                            similarity,
                        )
                    )
        return found
