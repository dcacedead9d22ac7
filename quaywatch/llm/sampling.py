"""Bounded, deterministic sampling for model fitting and cost estimation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.text import evaluate_once

_HASH_RANGE = 2**53
_NUM_MINHASHES = 4


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` rows, one per ``doc_id``, taking the ids with the lowest hashes.

    The input is first counted and prefiltered to about twice ``size``, so the data reaching a single task does not
    grow with the input.
    """
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11)
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    return (
        df.filter(id_hash < int(fraction * _HASH_RANGE))
        .dropDuplicates(["doc_id"])
        .orderBy(id_hash)
        .limit(size)
    )


def downsample_near_duplicates(examples: DataFrame) -> DataFrame:
    """Downsample distinct texts so that a cluster of near-duplicates with the same ``label`` counts as about one text.

    A text is kept if it has the lowest text hash in each of its MinHash buckets, computed over three-word shingles.
    """

    def hash_shingles(words: Column) -> Column:
        return F.transform(words, lambda _, i: F.xxhash64(F.slice(words, i + 1, 3)))

    def compute_minhashes(hashes: Column) -> Column:
        def compute_minhash(seed: Column) -> Column:
            return F.array_min(
                F.transform(hashes, lambda value: F.xxhash64(seed, value))
            )

        return F.transform(F.sequence(F.lit(1), F.lit(_NUM_MINHASHES)), compute_minhash)

    hashed_examples = examples.withColumn("example", F.xxhash64("text"))
    signature = F.explode(
        evaluate_once(
            evaluate_once(F.split("text", r"\s+"), hash_shingles), compute_minhashes
        )
    )
    signatures = hashed_examples.select(
        "example", "label", signature.alias("signature")
    )
    bucket_representatives = signatures.groupBy("label", "signature").agg(
        F.min("example").alias("example")
    )
    retained_hashes = (
        bucket_representatives.groupBy("example")
        .count()
        .filter(F.col("count") == _NUM_MINHASHES)
    )
    return hashed_examples.join(retained_hashes, "example", "left_semi").drop("example")


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label``, 0 or 1, for each ``doc_id`` with a valid label. Conflicting labels resolve to 1."""
    label = F.col("label").cast("int")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))
