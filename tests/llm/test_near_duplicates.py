import random
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quaywatch.llm.dedup.components import GROUPS_SCHEMA, find_connected_components
from quaywatch.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from quaywatch.llm.dedup.pivots import (
    assign_bounded_buckets,
    group_by_hamming_distance,
    compute_pivot_distances,
    iter_candidate_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_on_ascii_whitespace,
    create_documents_df,
    generate_text,
)
from tests.support import collect_by_key, create_df, collect_rows

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None, width: int = 3) -> int:
    words = split_on_ascii_whitespace((text or "").translate(LOWER_CASE))
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {}
    for left, right in edges:
        if right not in components.get(left, ()):
            merged = components.get(left, {left}) | components.get(right, {right})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(("width", "radius"), [(3, 2), (1, 5)])
def test_near_duplicate_groups_match_brute_force(spark, width, radius):
    base_text = generate_text(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        base_text.replace(" ", "\t ").replace("ka", "KA"),
        generate_text(2, 40_000),
        "a b c d",
    ]
    texts += [
        f"{base_text} {generate_text(3, extra_words)}"
        for extra_words in range(1, 300, 2)
    ] + [generate_text(seed, 30) for seed in range(10, 30)]
    fingerprints = [reference_simhash(text, width) for text in texts]
    doc_ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]
    component_ids = reference_connected_components(edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[component_id]) > radius
        for doc_id, component_id in component_ids.items()
    )
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), width, radius
    )
    expected = {
        doc_id: (fingerprints[doc_id], component_ids.get(doc_id, doc_id))
        for doc_id in doc_ids
    }
    assert (
        collect_by_key(groups_df, "doc_id", "fingerprint", "component_id") == expected
    )


def test_splits_oversized_buckets_without_losing_edges(spark):
    rng = random.Random(2)
    center = rng.getrandbits(64)
    cluster = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in range(700)
    }
    fingerprints = sorted(
        map(
            signed,
            cluster
            | {rng.getrandbits(64) for _ in range(200)}
            | {0, 1, 2**63, 2**64 - 1},
        )
    )
    fingerprints_df = create_df(spark, "fingerprint long", zip(fingerprints))
    bucket_sizes_df = (
        assign_bounded_buckets(fingerprints_df, 2, max_cell=60)
        .groupBy("mask", "value")
        .count()
    )
    max_bucket_size, num_masks = bucket_sizes_df.select(
        F.max("count"), F.count_distinct("mask")
    ).first()
    assert max_bucket_size <= 60 and num_masks > 12
    components_df = find_connected_components(
        group_by_hamming_distance(fingerprints_df, 2, max_cell=60, rows_per_table=500)
    )
    edges = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    assert collect_by_key(
        components_df, "node", "component"
    ) == reference_connected_components(edges)


def test_pivot_filter_prunes_most_distant_pairs_and_keeps_all_close_pairs():
    fingerprints = np.random.default_rng(4).integers(-(2**63), 2**63, 500)
    fingerprints = np.concatenate([fingerprints, fingerprints[:50] ^ 0b101])
    pairs = np.hstack(
        list(
            iter_candidate_pairs(
                compute_pivot_distances(fingerprints),
                np.zeros(len(fingerprints), np.int64),
                2,
            )
        )
    )
    candidates = {tuple(sorted(pair)) for pair in pairs.T.tolist()}
    assert candidates >= {(i, 500 + i) for i in range(50)} and len(candidates) < 60


def test_connected_components_merge_chains_and_stars_across_levels(spark):
    shuffled_nodes = random.Random(5).sample(range(1000, 1150), 150)
    edges = [
        *zip(range(150), range(1, 151)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2000, 2001 + i) for i in range(150)),
    ]
    groups_df = create_df(
        spark, GROUPS_SCHEMA, [(node, min(edge)) for edge in edges for node in edge]
    )
    assert collect_by_key(
        find_connected_components(groups_df, links_per_task=80), "node", "component"
    ) == reference_connected_components(edges)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (None, text_c),
    ]
    rows += [(7, text_d), (7, text_d + " "), (9, None), (8, "")]
    deduplicated_rows = collect_rows(
        drop_near_duplicates(create_df(spark, "doc_id long, text string", rows))
    )
    assert len(deduplicated_rows) == 5
    expected = {(3, text_a), (3, text_b), (None, text_c), (7, text_d), (8, "")}
    assert {
        (row["doc_id"], row["text"].strip()) for row in deduplicated_rows
    } == expected
