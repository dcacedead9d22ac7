import random
import struct
from collections import defaultdict

import pytest

from quaywatch.llm.packing.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    lower_bound,
)
from quaywatch.llm.packing.sequences import (
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_LEVEL,
    assert_contiguous_packing,
    create_documents_df,
    load_reference_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, create_df, collect_rows


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count by dynamic programming over all subsets, tracking (bin count, last bin's load)."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(sizes)):
        transitions = [
            (*best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in transitions
            )
        )
    return best[-1][0]


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, num_improved = random.Random(1), 0
    for _ in range(400):
        capacity = rng.choice([10, 30, 100])
        low, high = rng.choice(
            [(1, capacity), (capacity // 5, capacity // 2), (1, capacity // 2)]
        )
        sizes = [rng.randint(low, high) for _ in range(rng.randint(1, 10))]
        bins = complete_bins(sizes, capacity, max_steps=10**6)
        assert (
            sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
            and max(map(sum, bins)) <= capacity
        )
        assert (
            lower_bound(sizes, capacity)
            <= len(bins)
            == optimal_bin_count(sizes, capacity)
        )
        num_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert num_improved >= 5


def test_bin_completion_falls_back_to_best_fit_when_max_steps_is_zero():
    sizes = [5, 4, 3, 3, 3, 2]
    assert (
        complete_bins(sizes, 10, max_steps=0)
        == best_fit_decreasing(sizes, 10)
        == [[5, 4], [3, 3, 3], [2]]
    )
    assert len(complete_bins(sizes, 10, max_steps=100)) == 2
    assert complete_bins([], 10, max_steps=100) == []


def test_packed_sequences_preserve_document_token_ids(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(1, 9000)]
    tokenizer = load_reference_tokenizer(WORD_LEVEL)
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, texts), WORD_LEVEL, 64, end_id=1
        ),
        64,
        pieces_per_pool=100,
    )
    pieces = sorted(collect_rows(packed_df), key=lambda piece: piece["piece"])
    assert_contiguous_packing(pieces, 64)
    sequences = collect_by_key(
        assemble_sequences(packed_df), "sequence_id", "token_ids"
    )
    reconstructed = defaultdict(list)
    for piece in pieces:
        assert (
            piece["start"] == len(reconstructed[piece["doc_id"]]) == 64 * piece["piece"]
        )
        token_ids = struct.unpack_from(
            f"<{piece['length']}I", sequences[piece["sequence_id"]], 4 * piece["offset"]
        )
        reconstructed[piece["doc_id"]] += token_ids
    expected = (
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    )
    assert reconstructed == dict(enumerate(expected))


def test_packing_wastes_at_most_one_sequence_per_pool_with_duplicate_rows(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, min(4096, int(rng.lognormvariate(6.3, 1)) + 1), -1)
        for doc_id in range(6000)
    ] + [(0, 333, -1)] * 3000
    pieces_df = with_conflicting_columns(
        create_df(spark, "doc_id long, length long, offset long", rows)
    )
    packed_df = pack_pieces(pieces_df, 4096, pieces_per_pool=3000)
    assert (
        assert_contiguous_packing(collect_rows(packed_df), 4096)
        <= sum(length for _, length, _ in rows) / 4096 + 3
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), pieces_df.drop("offset"))


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_null_or_out_of_range_piece_length(spark, length):
    with pytest.raises(Exception, match="from 1 to 10"):
        pack_pieces(create_df(spark, "length long", [(length,)]), 10).collect()
