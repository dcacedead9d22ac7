"""Exact token counts of whole documents, without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.llm.arrays import apply_text_udf
from quaywatch.llm.tokens.encoder import ENCODE_BATCH_BYTES, broadcast_encoder
from quaywatch.llm.tokens.splicing import ChunkingConfig


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_chunks`` for each document.

    Counts match tokenizing the full text: no BOS or EOS tokens are added, and a special token's string in the text is
    encoded as that token. Null and empty texts have 0 bytes and 0 tokens. Documents longer than a chunk are encoded in
    overlapping chunks and spliced (see ``splicing``), unless the tokenizer has no known stable boundaries.
    Every row is counted regardless of its id, and empty input gives empty output. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, chunking)

    def count_batch(texts: pa.LargeStringArray) -> pa.Array:
        return pa.StructArray.from_arrays(
            encoder.value.count(texts), ["n_tokens", "n_chunks"]
        )

    return docs.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        F.inline(
            F.array(
                apply_text_udf(
                    count_batch,
                    "struct<n_tokens: long, n_chunks: long>",
                    ENCODE_BATCH_BYTES,
                )
            )
        ),
    )
