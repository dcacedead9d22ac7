"""Decontamination tests using synthetic benchmark items and documents that quote them."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quaywatch.llm.decontamination.hamming_index import HammingIndex
from quaywatch.llm.decontamination.item_index import ItemIndex, MatchConfig
from quaywatch.llm.decontamination.passages import (
    contamination_report,
    drop_contaminated,
    find_passages,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    get_physical_plan,
    collect_rows,
)

BENCHMARK_ITEMS = {
    "long": generate_text(1, 60),
    "short": generate_text(2, 5),
    "medium": generate_text(3, 25),
    "tiny": "ka lo",
    "empty": "",
    "null": None,
}


@pytest.fixture
def benchmark(spark):
    return create_df(
        spark,
        "item_id string, text string",
        [*BENCHMARK_ITEMS.items(), ("long", BENCHMARK_ITEMS["long"])],
    )


def weighted_jaccard(left: list[str], right: list[str]) -> float:
    def total_weight(shingles: Counter) -> int:
        return sum(len("".join(shingle)) * count for shingle, count in shingles.items())

    left_shingles, right_shingles = (
        Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        for words in (left, right)
    )
    return total_weight(left_shingles & right_shingles) / total_weight(
        left_shingles | right_shingles
    )


@pytest.mark.parametrize("radius", [0, 1, 6, 15, 64])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    distances = [
        distance for distance in (radius - 1, radius, radius + 1) if 0 <= distance <= 64
    ]
    queries = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        for value in fingerprints
        for distance in distances
    ]
    queries += [value ^ (1 << radius) - 1 for value in fingerprints]
    index = HammingIndex(np.array(fingerprints, np.uint64), np.arange(100) % 2, radius)
    expected = [
        [i, j]
        for i, query in enumerate(queries)
        for j in range(1, 100, 2)
        if (query ^ fingerprints[j]).bit_count() <= radius
    ]
    assert index.search(np.array(queries, np.uint64), 1).tolist() == expected


def test_item_index_matches_brute_force_window_comparison():
    rng, texts = random.Random(7), []
    items = [generate_text(seed, rng.randint(5, 90)).split() for seed in range(12)] + [
        ["la"] * 30
    ]
    for seed in range(100, 250):
        edited_item = list(rng.choice(items))
        position = rng.randrange(len(edited_item))
        edited_item[position : position + rng.randint(0, 3)] = ["edit"] * rng.randint(
            0, 2
        )
        texts.append(
            [
                *generate_text(seed, rng.choice([0, 20])).split(),
                *edited_item,
                *generate_text(-seed, rng.choice([0, 9])).split(),
            ]
        )

    def max_similarity(text: list[str], item: list[str]) -> float:
        return max(
            weighted_jaccard(text[i : i + len(item)], item)
            for i in range(max(1, len(text) - len(item) + 1))
        )

    best_scores = {
        (doc_id, item_id): max_similarity(text, item)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {pair: score for pair, score in best_scores.items() if score >= 0.8}

    def find_matches(config: MatchConfig) -> dict:
        index = ItemIndex(list(range(len(items))), list(map(" ".join, items)), config)
        passages = index.passages(pa.array(map(" ".join, texts), pa.large_string()))
        return {
            (doc_id, item_id): score
            for doc_id, doc_passages in enumerate(passages)
            for item_id, _, _, score in doc_passages
        }

    assert sum(score < 0.9 for score in expected.values()) > 20
    assert find_matches(MatchConfig(max_distance=64)) == expected
    assert find_matches(MatchConfig()).items() <= expected.items() and len(
        find_matches(MatchConfig())
    ) >= 0.95 * len(expected)


def test_locates_passages_in_original_text_and_keeps_clean_documents(spark, benchmark):
    obfuscated = " — ".join(BENCHMARK_ITEMS["medium"].upper().split())
    first_half = " ".join(BENCHMARK_ITEMS["long"].split()[:30])
    texts = [
        f"İ \N{WRENCH} {generate_text(9, 100_000)} “{BENCHMARK_ITEMS['long']}”",
        f"{obfuscated}!\n{BENCHMARK_ITEMS['short']}, {BENCHMARK_ITEMS['short']}",
        f"{generate_text(8, 40)} {first_half}",
        f"{BENCHMARK_ITEMS['long'].replace(chr(10), ' ').removeprefix(first_half)} ka lo",
        *EDGE_CASE_TEXTS,
    ]
    docs = create_documents_df(spark, texts).coalesce(1)
    passages = find_passages(docs, benchmark)
    matches = [
        (row["item_id"], texts[row["doc_id"]][row["start"] : row["end"]])
        for row in collect_rows(passages)
    ]
    assert sorted(matches) == [
        ("long", BENCHMARK_ITEMS["long"]),
        ("medium", obfuscated),
        *[("short", BENCHMARK_ITEMS["short"])] * 2,
    ]
    report = collect_by_key(
        contamination_report(docs, passages),
        "doc_id",
        "contaminated",
        "n_passages",
        "item_id",
    )
    clean_ids = range(2, len(texts))
    assert report == {0: (True, 1, "long"), 1: (True, 3, "medium")} | dict.fromkeys(
        clean_ids, (False, 0, None)
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert sorted(collect_by_key(clean_docs, "doc_id")) == list(
        clean_ids
    ) and "Exchange" not in get_physical_plan(clean_docs)

    assert_same_rows(find_passages(docs, benchmark, portion_chars=100), passages)
    assert_same_rows(drop_contaminated(docs, benchmark, portion_chars=100), clean_docs)


def test_empty_benchmark_drops_no_documents(spark, benchmark):
    assert drop_contaminated(
        create_documents_df(spark, BENCHMARK_ITEMS.values()), benchmark.limit(0)
    ).count() == len(BENCHMARK_ITEMS)
