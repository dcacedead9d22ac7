"""Executor-side tokenizer that encodes each distinct word once."""

import json
import os
from functools import cached_property
from itertools import accumulate, chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quaywatch.llm.arrays import sizes_to_offsets, from_bytes, get_bytes_and_offsets
from quaywatch.llm.tokens.boundaries import has_stable_boundaries, find_word_boundaries
from quaywatch.llm.tokens.splicing import ChunkingConfig, encode_in_chunks

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Each call rehashes the cached words, so a batch should be larger than the cache.
ENCODE_BATCH_BYTES = 6 * 1024**2
_REMEMBERED_BYTES = 5 * 1024**2
_RUN_BYTES = 4096


class Encoder:
    """Produces the same ids as ``tokenizers`` does on full texts, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str, chunking: ChunkingConfig):
        self._definition = definition
        self._chunking = chunking
        self._can_cut = has_stable_boundaries(json.loads(definition))
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_run(self, words: list[str]) -> pa.LargeListArray:
        """Return per-word token ids for words separated by stable boundaries. One combined call is twice as fast."""
        if (
            len(words) == 1
            and self._can_cut
            and len(words[0]) > self._chunking.chunk_chars
        ):
            chunks = encode_in_chunks(self._tokenizer, words[0], self._chunking)
            ids = np.fromiter(chain.from_iterable(chunks), np.uint32)
            bounds = []
        else:
            encoded = self._tokenizer.encode("".join(words), add_special_tokens=False)
            starts = np.fromiter(map(itemgetter(0), encoded.offsets), int)
            ids = encoded.ids
            bounds = np.searchsorted(
                starts, list(accumulate(map(len, words[:-1])))
            ).tolist()
        return pa.LargeListArray.from_arrays(
            [0, *bounds, len(ids)], np.array(ids, np.uint32)
        )

    def _encode_each(self, words: pa.LargeStringArray) -> list[pa.LargeListArray]:
        data, offsets = get_bytes_and_offsets(words)
        continues_run = self._can_cut & np.isin(
            offsets[1:-1], find_word_boundaries(data)
        )
        continues_run &= offsets[:-2] // _RUN_BYTES == offsets[2:] // _RUN_BYTES
        runs = np.split(
            words.to_numpy(zero_copy_only=False), np.flatnonzero(~continues_run) + 1
        )
        return [self._encode_run(run.tolist()) for run in runs if len(run)]

    def _by_word(
        self, texts: pa.LargeStringArray
    ) -> tuple[pa.LargeListArray, np.ndarray, np.ndarray]:
        """Return token ids per distinct word, each word occurrence's dictionary index, and the texts' word offsets.

        A word includes its leading whitespace. The first words seen are cached for later calls.
        """
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._can_cut:
            is_boundary[find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, from_bytes(data, boundaries)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._word_ids, *self._encode_each(dict_encoded.dictionary[num_cached:])]
        )
        num_to_cache = (
            np.searchsorted(
                get_bytes_and_offsets(dict_encoded.dictionary)[1],
                _REMEMBERED_BYTES,
                "right",
            )
            - 1
        )
        self._words, self._word_ids = (
            dict_encoded.dictionary[:num_to_cache],
            ids[:num_to_cache],
        )
        return (
            ids,
            dict_encoded.indices.to_numpy()[num_cached:],
            np.searchsorted(boundaries, offsets),
        )

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids, and each text's start offset followed by the final end offset."""
        ids_by_word, word_indices, bounds = self._by_word(texts)
        ids = ids_by_word.take(word_indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[bounds]

    def count(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and the number of chunks it was encoded in."""
        needs_chunking = self._can_cut & (
            pc.utf8_length(texts).to_numpy() > self._chunking.chunk_chars
        )
        ids_by_word, word_indices, bounds = self._by_word(texts.filter(~needs_chunking))
        token_counts = np.zeros(len(texts), np.int64)
        chunk_counts = np.ones(len(texts), np.int64)
        token_counts[~needs_chunking] = np.diff(
            sizes_to_offsets(ids_by_word.value_lengths().to_numpy()[word_indices])[
                bounds
            ]
        )
        for i in np.flatnonzero(needs_chunking):
            chunk_sizes = list(
                map(
                    len,
                    encode_in_chunks(self._tokenizer, texts[i].as_py(), self._chunking),
                )
            )
            token_counts[i], chunk_counts[i] = sum(chunk_sizes), len(chunk_sizes)
        return token_counts, chunk_counts


def broadcast_encoder(
    spark: SparkSession,
    tokenizer_file: str,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> Broadcast:
    """Broadcast an ``Encoder`` built from a ``tokenizers`` JSON file, which only the driver needs to read.

    A relative path is resolved against the ``TOKENIZER_DIR`` environment variable, if set. The broadcast is the size
    of the file, regardless of corpus size.
    """
    definition = Path(
        os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), tokenizer_file
    ).read_text(encoding="utf-8")
    return spark.sparkContext.broadcast(Encoder(definition, chunking))
