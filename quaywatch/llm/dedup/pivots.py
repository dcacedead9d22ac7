"""Find all fingerprint pairs within a given Hamming distance using pivot distance tables.

A fingerprint's coordinates are its distances to fixed reference fingerprints, the pivots. By the triangle inequality,
the largest difference in any coordinate is a lower bound on the distance between two fingerprints. This prunes nearly
all pairs, and only the remaining candidates are compared exactly.

A single table of all fingerprints would not fit in one task, so they are first assigned to *buckets* of bounded size.
Every matching pair shares a bucket by the pigeonhole principle: if the bits are split into ``max_distance + 1`` blocks,
two fingerprints within ``max_distance`` agree on at least one block.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.llm.dedup.components import GROUPS_SCHEMA, find_local_components
from quaywatch.sources.workspace import materialize

NUM_PIVOTS = 32

# A bucket holds the fingerprints that have the same ``value`` in the bits selected by ``mask``.
_BUCKET_KEYS = ["mask", "value"]


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return one row per fingerprint with its Hamming distance to each pivot."""
    pivots = np.random.default_rng(0).integers(2**64, size=NUM_PIVOTS, dtype=np.uint64)
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).astype(
        np.int8
    )


def iter_candidate_pairs(
    distances: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield ``(2, n)`` arrays of row index pairs that share a bucket and pass the pivot filter.

    Each bucket is scanned in order of distance to the first pivot, so pairs far apart on it are never generated.
    """
    order = np.lexsort((distances[:, 0], bucket_ids))
    distances, sort_keys = (
        distances[order],
        bucket_ids[order] * 256 + distances[order, 0],
    )
    window_sizes = np.searchsorted(
        sort_keys, sort_keys + max_distance, "right"
    ) - np.arange(len(sort_keys))
    rows = np.arange(len(sort_keys))
    for offset in range(1, window_sizes.max(initial=0)):
        rows = rows[window_sizes[rows] > offset]
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        yield np.stack([order[candidates], order[candidates + offset]])


def _link_within_buckets(members: pa.Table, max_distance: int) -> pa.Table:
    fingerprints = members["fingerprint"].to_numpy()
    _, bucket_ids = np.unique(
        np.column_stack([members[name] for name in _BUCKET_KEYS]),
        axis=0,
        return_inverse=True,
    )
    edges = [np.empty((2, 0), np.int64)]
    for pair_indices in iter_candidate_pairs(
        compute_pivot_distances(fingerprints), bucket_ids.ravel(), max_distance
    ):
        pairs = fingerprints[pair_indices]
        edges.append(
            pairs[
                :,
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance,
            ]
        )
    return find_local_components(*np.hstack(edges))


def _split_buckets(
    members: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Split each bucket's unmasked bits into blocks and assign every member to one sub-bucket per block."""

    def build_child_masks(mask: int) -> list[int]:
        free_bits = [bit for bit in range(64) if not mask >> bit & 1]
        blocks = [
            sum(1 << bit for bit in free_bits[block :: max_distance + 1])
            for block in range(max_distance + 1)
        ]
        return [((mask | block) + 2**63) % 2**64 - 2**63 for block in blocks]

    child_masks = F.map_from_arrays(
        F.lit(masks), F.lit([build_child_masks(mask) for mask in masks])
    ).cast("map<long,array<long>>")
    buckets = members.select(
        "fingerprint", F.explode(child_masks[F.col("mask")]).alias("mask")
    )
    return buckets.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))


def assign_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, max_cell: int
) -> DataFrame:
    """Assign distinct fingerprints to buckets of at most ``max_cell`` rows so that every matching pair shares a bucket.

    Oversized buckets are split again, never truncated. This terminates because a bucket with *k* unmasked bits has at
    most 2^*k* members.
    """
    if max_distance < 0 or max_cell < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, and max_cell must be at least 2 to its power"
        )
    buckets = _split_buckets(
        fingerprints.withColumn("mask", F.lit(0)), [0], max_distance
    )
    finalized = []
    while True:
        oversized = materialize(
            buckets.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > max_cell),
            "crowded-cells",
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, buckets)
        finalized.append(buckets.join(oversized, _BUCKET_KEYS, "left_anti"))
        masks = oversized.select(F.collect_set("mask")).first()[0]
        buckets = materialize(
            _split_buckets(
                buckets.join(oversized, _BUCKET_KEYS, "left_semi"), masks, max_distance
            ).distinct(),
            "cells",
        )


def group_by_hamming_distance(
    fingerprints: DataFrame,
    max_distance: int,
    max_cell: int = 2048,
    rows_per_table: int = 100_000,
) -> DataFrame:
    """Return overlapping groups (see ``components``) of fingerprints connected by Hamming distance.

    The groups have exactly the connectivity of the graph whose edges are pairs at most ``max_distance`` bits apart.
    The ``fingerprint`` column of ``fingerprints`` must be distinct; values with no edge are omitted. Each pivot table
    covers many buckets, about ``rows_per_table`` rows in total.
    """
    num_tables = max(
        1, math.ceil(fingerprints.count() * (max_distance + 1) / rows_per_table)
    )
    buckets = assign_bounded_buckets(fingerprints, max_distance, max_cell)
    by_table = buckets.withColumn(
        "table", F.pmod(F.xxhash64(*_BUCKET_KEYS), F.lit(num_tables))
    ).groupBy("table")
    return by_table.applyInArrow(
        lambda members: _link_within_buckets(members, max_distance), GROUPS_SCHEMA
    )
