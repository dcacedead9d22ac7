"""Build training sequences from documents: tokenize and split, bin-pack the pieces, and concatenate their token ids.

Packing only needs lengths, so ``build_packing_plan`` drops the token ids and shuffles just a few numbers per piece.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaywatch.llm.arrays import sizes_to_offsets, expand_ranges, apply_text_udf
from quaywatch.llm.packing.bin_completion import place_items
from quaywatch.llm.tokens.encoder import ENCODE_BATCH_BYTES, broadcast_encoder
from quaywatch.sources.workspace import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``max_tokens`` (the last may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and
    ``token_ids`` (little-endian uint32). A null or empty text produces one piece containing only ``end_id``.
    Rows are processed independently of their ids, and empty input gives empty output. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(texts: pa.LargeStringArray) -> pa.Array:
        ids, bounds = encoder.value.encode(texts)
        ids = np.insert(ids, bounds[1:], end_id).astype(TOKEN_ID_DTYPE, copy=False)
        bounds = bounds + np.arange(len(bounds))
        piece_counts = -(-np.diff(bounds) // max_tokens)
        text_idx, piece_idx = expand_ranges(np.zeros_like(piece_counts), piece_counts)
        offsets = TOKEN_ID_DTYPE.itemsize * np.append(
            bounds[text_idx] + piece_idx * max_tokens, len(ids)
        )
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(piece_idx),
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )
        return pa.LargeListArray.from_arrays(sizes_to_offsets(piece_counts), pieces)

    pieces = docs.select(
        "doc_id",
        F.posexplode(
            apply_text_udf(tokenize_and_split, "array<binary>", ENCODE_BATCH_BYTES)
        ).alias("piece", "ids"),
    )
    return pieces.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * max_tokens).alias("start"),
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        F.col("ids").alias("token_ids"),
    )


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int,
    pieces_per_pool: int = 16_384,
    steps_per_pool: int = 500_000,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding ``sequence_id`` and ``offset``. Pieces within a sequence are contiguous.

    Rows are hashed into pools of about ``pieces_per_pool``, independently of their ids and lengths, and each pool is
    packed by ``bin_completion`` within ``steps_per_pool``. Every pool follows the corpus's length distribution, so
    pooling costs about one extra sequence per pool. The result is deterministic for the same input and partitioning.

    Rows of equal length are placed in input order. Existing ``sequence_id`` and ``offset`` columns are overwritten and
    all others pass through. A length that is null or outside 1 to ``max_tokens`` fails the job.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = pieces.select(
        F.struct("*").alias("row"),
        "length",
        F.monotonically_increasing_id().alias("number"),
    )
    # Materialize so that row numbers, and therefore pool assignments, are stable across task retries.
    numbered = materialize(numbered, "pieces")
    num_pools = max(1, math.ceil(numbered.count() / pieces_per_pool))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        lengths = pool["length"].to_pylist()
        if not all(length and 0 < length <= max_tokens for length in lengths):
            raise ValueError(f"every length must be from 1 to {max_tokens}")
        bins, offsets = np.array(place_items(lengths, max_tokens, steps_per_pool)).T
        return pa.table(
            {
                "row": pool["row"],
                "sequence_id": bins * num_pools + pool["pool"][0].as_py(),
                "offset": offsets,
            }
        )

    pooled = numbered.withColumn(
        "pool", F.pmod(F.xxhash64("number"), F.lit(num_pools))
    ).groupBy("pool")
    output_schema = (
        StructType([numbered.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return pooled.applyInArrow(pack_pool, output_schema).select(
        "row.*", "sequence_id", "offset"
    )


def build_packing_plan(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize and pack all documents, replacing each piece's ``token_ids`` with their CRC-32, ``ids_crc32``."""
    pieces = tokenize_into_pieces(docs, tokenizer_file, max_tokens, end_id)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        max_tokens,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
