"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Cheap filters run first to reduce the input to stages that shuffle
or tokenize. In every stage, text is never truncated, null text is treated as empty, other columns may be null and have
any name, and empty input produces empty output. Filter stages return the input columns unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from quaywatch.llm.decontamination.passages import drop_contaminated
from quaywatch.llm.dedup.near_duplicates import drop_near_duplicates
from quaywatch.llm.packing.sequences import build_packing_plan
from quaywatch.llm.quality.rules import drop_rejected
from quaywatch.llm.tables import TOXICITY_LABELS, read_corpus_table
from quaywatch.llm.toxicity.scoring import drop_toxic, fit_toxicity
from quaywatch.sources.workspace import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Empty texts are dropped; duplicate rows get the same outcome."""
    return drop_rejected(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents and their training labels, and keep those that score below 0.3.

    Empty texts are kept, and identical texts get the same outcome. Without labels, only the built-in voters are used.
    """
    return drop_toxic(
        docs,
        fit_toxicity(docs, TOXICITY_LABELS.training_labels(spark, sf_dir)),
        threshold=0.3,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Empty texts form one cluster. Duplicate rows are reduced to one, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Empty texts are kept; identical texts get the same outcome."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 4,096 tokens.

    An empty text yields one chunk containing the EOS token, and duplicate rows are each packed.
    """
    return build_packing_plan(docs, "word_bpe_49k.json", max_tokens=4096, end_id=1)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
