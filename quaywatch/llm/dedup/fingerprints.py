"""Document-level 64-bit SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from quaywatch.llm.arrays import unpack_bits, pack_bits, apply_text_udf

SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * bit_counts > len(hashes)


def simhash(shingle_words: int) -> Column:
    """Compute the SimHash fingerprint of the ``text`` column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on ASCII whitespace, and
    only A-Z are lowercased. A shingle is ``shingle_words`` consecutive words joined by spaces, and every occurrence is
    counted. A shorter text forms a single shingle; a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.LargeStringArray) -> np.ndarray:
        bits = [
            _compute_simhash_bits(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pack_bits(np.array(bits)).view(np.int64)

    return apply_text_udf(compute_fingerprints, "long")
