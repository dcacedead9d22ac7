"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) to find all indexed fingerprints within a Hamming radius.

The 64 bits are split into ``radius // 2 + 1`` blocks. Fingerprints that differ by two or more bits in every block lie
outside the radius, so probing each block's exact value and all its single-bit flips gives no false negatives.
"""

import numpy as np

from quaywatch.llm.arrays import find_matching_indices
from quaywatch.llm.decontamination.shingles import mix64


class HammingIndex:
    """An index of fingerprints partitioned by an integer id. Each search is restricted to one partition."""

    def __init__(
        self, fingerprints: np.ndarray, partition_ids: np.ndarray, radius: int
    ):
        if not 0 <= radius <= 64:
            raise ValueError("the radius must be from 0 to 64 bits")
        blocks = np.arange(radius // 2 + 1)
        bit_to_block = np.arange(64) % len(blocks)
        bit_masks = np.uint64(1) << np.arange(64, dtype=np.uint64)
        self._masks = np.array(
            [bit_masks[bit_to_block == block].sum() for block in blocks]
        )
        self._probed_blocks = np.concatenate([blocks, bit_to_block])
        self._probed_flips = np.concatenate(
            [np.zeros(len(blocks), np.uint64), bit_masks]
        )
        self._fingerprints = fingerprints
        self._compartments = partition_ids
        self._radius = radius
        keys = self._keys_of(
            fingerprints[:, None], partition_ids[:, None], blocks
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = order // len(blocks)

    def _keys_of(
        self,
        fingerprints: np.ndarray,
        partition_ids: np.ndarray | int,
        blocks: np.ndarray,
    ) -> np.ndarray:
        return fingerprints & self._masks[blocks] ^ mix64(64 * partition_ids + blocks)

    def search(self, fingerprints: np.ndarray, partition_id: int) -> np.ndarray:
        """Return a (position in ``fingerprints``, position in the index) row for each pair within the radius."""
        probe_keys = self._keys_of(
            fingerprints[:, None] ^ self._probed_flips,
            partition_id,
            self._probed_blocks,
        )
        probe_indices, key_indices = find_matching_indices(
            probe_keys.ravel(), self._keys
        )
        query_indices = probe_indices // len(self._probed_flips)
        candidate_indices = self._owners[key_indices]
        within_radius = (
            np.bitwise_count(
                fingerprints[query_indices] ^ self._fingerprints[candidate_indices]
            )
            <= self._radius
        )
        return np.unique(
            np.column_stack([query_indices, candidate_indices])[
                within_radius & (self._compartments[candidate_indices] == partition_id)
            ],
            axis=0,
        )
