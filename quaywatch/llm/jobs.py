"""Job entry points that run each corpus operator on the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.defaults import NOW
from quaywatch.llm.decontamination.passages import contamination_report, find_passages
from quaywatch.llm.dedup.near_duplicates import find_near_duplicate_groups
from quaywatch.llm.licenses.scan import scan_licenses
from quaywatch.llm.packing.sequences import build_packing_plan
from quaywatch.llm.quality.classifier import fit_discriminant, score_quality
from quaywatch.llm.quality.rules import quality_report
from quaywatch.llm.quality.statistics import compute_document_statistics
from quaywatch.llm.sharding import assign_shards, get_shard_id
from quaywatch.llm.tables import (
    QUALITY_LABELS,
    TOXICITY_LABELS,
    LabelSplit,
    read_corpus_table,
)
from quaywatch.llm.tokens.counts import count_tokens
from quaywatch.llm.toxicity.scoring import fit_toxicity, score_toxicity
from quaywatch.llm.warc.reader import build_page_index, read_archives
from quaywatch.llm.warc.writer import write_archives
from quaywatch.sources.workspace import materialize, make_temp_path

# Size of the id stored alongside each record's text.
_RECORD_OVERHEAD_BYTES = 8


def _build_predictions(
    scores: DataFrame, split: LabelSplit, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        split.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document for toxicity and flag those whose labels were held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, TOXICITY_LABELS.training_labels(spark, data_dir))
    return _build_predictions(score_toxicity(docs, model), TOXICITY_LABELS, threshold)


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with the position of its best match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_passages(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = "byte_bpe_50k.json",
    token_limit: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the token limit."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file
    )
    over_limit = (F.col("n_tokens") > token_limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def license_scan(
    spark: SparkSession, data_dir: str, min_coverage: float = 0.8
) -> DataFrame:
    """Find the license notices in each document."""
    return scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), min_coverage=min_coverage
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard by id and a slot within it, and report its shard if one more were added.

    Sizes and checksums let a reader verify a shard. Null text counts as zero bytes.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    entries = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + _RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(entries, [1.0] * shards).withColumn(
        "grown_shard", get_shard_id("doc_id", [1.0] * (shards + 1))
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = "word_bpe_49k.json",
    max_tokens: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Pack all documents into training sequences and list each chunk with its position and token id checksum."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file,
        max_tokens,
        end_id,
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each document and report whether it passes the quality rules."""
    return quality_report(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document for quality and flag those whose labels were held out from training."""
    statistics = materialize(
        compute_document_statistics(read_corpus_table(spark, data_dir, "documents")),
        "statistics",
    )
    model = fit_discriminant(
        statistics, QUALITY_LABELS.training_labels(spark, data_dir)
    )
    return _build_predictions(
        score_quality(statistics, model), QUALITY_LABELS, threshold
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    min_revisit_bytes: int = 0,
    now: datetime = NOW,
) -> DataFrame:
    """Write all pages to WARC files in a new directory, then read back, validate and index the records."""
    archive_dir = archive_dir or make_temp_path(spark, "archives")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, now, min_revisit_bytes
    )
    return build_page_index(read_archives(spark, archive_dir))
