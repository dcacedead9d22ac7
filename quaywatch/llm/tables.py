"""Read corpus tables from a data directory and split their labels into training and held-out sets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.sources.filesystem import join_path, escape_glob_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(escape_glob_path(join_path(data_dir, f"{name}.parquet")))


@dataclass(frozen=True)
class LabelSplit:
    """Holdout split for a ``labels`` column. A document is held out if ``crc32(str(doc_id)) % folds == fold``."""

    column: str
    folds: int
    fold: int

    def held_out(self) -> Column:
        """Return whether the row's ``doc_id`` is held out; false for a null id."""
        return (
            F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.folds
        ).eqNullSafe(self.fold)

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the labelled documents that are not held out."""
        labels = read_corpus_table(spark, data_dir, "labels")
        return labels.filter(~self.held_out()).select(
            "doc_id", F.col(self.column).alias("label")
        )


TOXICITY_LABELS = LabelSplit("toxic", folds=4, fold=2)
QUALITY_LABELS = LabelSplit("quality", folds=5, fold=0)
