"""Synthetic documents and shared assertions for the corpus tests."""

import os
import random
import re
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "Two  WORDS\n",
    "\0 nul \x1c\x1f separators\x85next\xa0line and　more  \n\n ",
    "İstanbul ΟΔΟΣ Straße é ́alone ≠ \N{WRENCH}\N{WRENCH} it's I'LL '' 's 12,345.6",
    "漢字、かな。カナ，한글 mixed<|endoftext|>with <|startoftext|> marks<|endoftext|",
]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "score kept fingerprint component row words label length value count draw number _rank _piece".split()

_SYLLABLES = "ka lo mi ren tus va pe dor ni sha ul bri e on gé zu".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded random words with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if rng.random() < 0.05 else " ") for word in words
    ).strip()


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None] | dict
) -> DataFrame:
    """Create a documents DataFrame, using dict keys or zero-based positions as ``doc_id``."""
    return create_df(
        spark,
        "doc_id long, text string",
        texts.items() if isinstance(texts, dict) else enumerate(texts),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def assert_contiguous_packing(pieces: list[dict], capacity: int) -> int:
    """Assert that each sequence is packed contiguously within ``capacity``, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)
