import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quaywatch.llm.tokens import encoder as encoder_module
from quaywatch.llm.tokens.boundaries import has_stable_boundaries
from quaywatch.llm.tokens.counts import count_tokens
from quaywatch.llm.tokens.encoder import Encoder
from quaywatch.llm.tokens.splicing import ChunkingConfig, encode_in_chunks
from tests.llm.corpus import (
    BYTE_LEVEL,
    EDGE_CASE_TEXTS,
    WORD_LEVEL,
    create_documents_df,
    load_reference_tokenizer,
    generate_text,
)
from tests.support import collect_by_key, get_physical_plan

TEXT_FRAGMENTS = [
    *" \n\r\t\v\x1c\x85\xa0  　a1'.,-éàßİ漢、̸́\N{WRENCH}",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), min_size=40
).map("".join)


@pytest.fixture(scope="module", params=[BYTE_LEVEL, WORD_LEVEL])
def tokenizer(request):
    return load_reference_tokenizer(request.param)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    assert has_stable_boundaries(json.loads(tokenizer.to_str()))
    return Encoder(tokenizer.to_str(), ChunkingConfig())


def get_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    text=EDGE_CASE_TEXT_STRATEGY, chunk=st.integers(31, 60), overlap=st.integers(1, 30)
)
def test_chunked_and_per_word_encoding_match_full_text_encoding(
    tokenizer, encoder, text, chunk, overlap
):
    assert sum(
        encode_in_chunks(tokenizer, text * 3, ChunkingConfig(chunk, overlap)), []
    ) == get_token_ids(tokenizer, text * 3)
    texts = [text, "", text[chunk // 4 :]]
    assert encode_texts(encoder, texts) == [
        get_token_ids(tokenizer, text) for text in texts
    ]


def test_chunk_overlap_expands_over_spans_without_boundaries(tokenizer):
    long_word = "".join(random.Random(1).choices("abc", k=5000))
    text = f"{generate_text(1, 200)} {long_word}{' ' * 3000}{'<|endoftext|>' * 200}{'=' * 3001} {generate_text(2, 4000)}"
    chunks = list(encode_in_chunks(tokenizer, text, ChunkingConfig(500, 40)))
    assert sum(chunks, []) == get_token_ids(tokenizer, text) and len(chunks) > 10


def test_full_word_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(encoder_module, "_REMEMBERED_BYTES", 300)
    small_cache_encoder = Encoder(tokenizer.to_str(), ChunkingConfig())
    for text in (generate_text(seed, 400) for seed in range(4)):
        assert encode_texts(small_cache_encoder, [text]) == [
            get_token_ids(tokenizer, text)
        ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_token_counts_match_reference_tokenizer_in_single_pass(spark, name):
    texts = [generate_text(1, 40_000), "漢字、かな。" * 9000, *EDGE_CASE_TEXTS]
    tokenizer = load_reference_tokenizer(name)
    counts_df = count_tokens(create_documents_df(spark, texts), name)
    expected = {
        doc_id: (len((text or "").encode()), len(get_token_ids(tokenizer, text)))
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_key(counts_df, "doc_id", "n_bytes", "n_tokens") == expected
    chunked_df = counts_df.filter("n_chunks > 1")
    assert sorted(collect_by_key(chunked_df, "doc_id")) == [0, 1]
    assert get_physical_plan(chunked_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(chunked_df)


def test_tokenizer_without_stable_boundaries_skips_chunking_and_truncation(
    spark, tmp_path
):
    tokenizer_config = json.loads(load_reference_tokenizer(BYTE_LEVEL).to_str())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(tokenizer_config))
    text = generate_text(1, 900)
    expected = len(get_token_ids(tokenizer, text))
    tokenizer.enable_truncation(16)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    counts_df = count_tokens(
        create_documents_df(spark, [text, None]),
        str(tmp_path / "prefixing.json"),
        ChunkingConfig(100, 40),
    )
    assert collect_by_key(counts_df, "doc_id", "n_tokens", "n_chunks") == {
        0: (expected, 1),
        1: (0, 1),
    }
