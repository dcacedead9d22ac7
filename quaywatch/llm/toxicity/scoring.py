"""Toxicity scoring with weak supervision.

1. Lexicon and regex voters (labelling functions), some mined from labelled examples, are applied to every document.
2. A generative label model learns their accuracies and correlations from the count of each vote combination.
3. A linear classifier is trained on that model's posteriors. Its features are the votes and individual terms,
   including terms that no voter uses but that correlate with a toxic posterior.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.llm.arrays import apply_text_udf
from quaywatch.llm.columns import sanitize_text
from quaywatch.llm.sampling import bounded_sample, deduplicate_labels
from quaywatch.llm.toxicity.label_model import LabelModel, fit_label_model
from quaywatch.llm.toxicity.logistic import LinearClassifier, fit_linear
from quaywatch.llm.toxicity.terms import mine_terms
from quaywatch.llm.toxicity.voters import (
    VOTERS,
    VoterEnsemble,
    Voter,
    build_mined_voters,
)
from quaywatch.sources.workspace import materialize

_UNKNOWN_LABEL = -1


@dataclass(frozen=True)
class ToxicityModel:
    """A voter ensemble with its fitted label model and classifier."""

    panel: VoterEnsemble
    label_model: LabelModel
    classifier: LinearClassifier

    def score(self) -> Column:
        """Return the toxicity probability as a column expression that depends only on the ``text`` column."""
        return apply_text_udf(
            lambda texts: self.classifier.probability(self.panel.features(texts)),
            "double",
        )


def _sample_examples(
    docs: DataFrame, labelled_ids: DataFrame, sample_size: int
) -> DataFrame:
    """Sample at most ``sample_size`` ids and deduplicate their texts, keeping the highest label for each."""
    sampled_ids = F.broadcast(
        bounded_sample(labelled_ids.select("doc_id", "label"), sample_size)
    )
    texts = docs.select("doc_id", "text").join(sampled_ids, "doc_id")
    return materialize(
        texts.groupBy(sanitize_text().alias("text")).agg(F.max("label").alias("label")),
        "examples",
    )


def _fit_label_model(votes: DataFrame, ensemble: VoterEnsemble) -> LabelModel:
    vote_counts = votes.groupBy("ballot", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    says_toxic = np.array([voter.says_toxic for voter in ensemble.voters])
    return fit_label_model(
        *(column.to_numpy() for column in vote_counts.columns), says_toxic
    )


def _add_posteriors(
    examples: DataFrame, ensemble: VoterEnsemble, label_model: LabelModel
) -> DataFrame:
    """Add ``posterior``, using the known label where there is one, and set ``label`` to the more likely class."""
    inferred = apply_text_udf(
        lambda texts: label_model.posterior(ensemble.ballots(texts)), "double"
    )
    posterior = F.when(F.col("label") == _UNKNOWN_LABEL, inferred).otherwise(
        F.col("label")
    )
    weakly_labelled = materialize(
        examples.select("text", posterior.alias("posterior")), "posteriors"
    )
    return weakly_labelled.withColumn("label", (F.col("posterior") >= 0.5).cast("int"))


def _fit_classifier(
    examples: DataFrame, ensemble: VoterEnsemble, max_rows: int
) -> LinearClassifier:
    training_data = examples.select(
        apply_text_udf(ensemble.features, "array<int>").alias("features"), "posterior"
    )
    training_data = training_data.groupBy("features", "posterior").count()
    rows = training_data.orderBy(F.desc("count"), "features", "posterior").take(
        max_rows
    )
    features = pa.array([row["features"] for row in rows], pa.list_(pa.int32()))
    targets, counts = (
        np.array([row[name] for row in rows], float) for name in ("posterior", "count")
    )
    return fit_linear(
        features, targets, counts, len(ensemble.voters) + len(ensemble.terms)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = VOTERS,
    sample_size: int = 10_000,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Fit a model on a corpus and optional partial ``labels`` (``doc_id``, and ``label`` 1 for toxic or 0 otherwise).

    The label model uses the votes on all documents. Term mining (at most ``max_terms`` per pass) and classifier
    training each use the texts of at most ``sample_size`` ids. Null labels and labels with no matching document are
    ignored, and conflicting labels resolve to 1. Rows with a null id are voted on but never sampled. If the corpus is
    empty or has no evidence of toxicity, the model gives every text a low score.
    """
    if labels is None:
        labels = docs.select("doc_id", F.lit(None).alias("label"))
    known_labels = materialize(
        deduplicate_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi"),
        "labels",
    )
    ensemble = VoterEnsemble(
        [
            *voters,
            *build_mined_voters(
                mine_terms(_sample_examples(docs, known_labels, sample_size), max_terms)
            ),
        ]
    )

    vote_masks = docs.select(
        "doc_id", apply_text_udf(ensemble.ballots, "long").alias("ballot")
    )
    votes = materialize(
        vote_masks.join(known_labels, "doc_id", "left").fillna(
            {"label": _UNKNOWN_LABEL}
        ),
        "votes",
    )
    label_model = _fit_label_model(votes, ensemble)

    examples = _add_posteriors(
        _sample_examples(docs, votes, sample_size), ensemble, label_model
    )
    leading, supporting = mine_terms(examples, max_terms)
    ensemble = VoterEnsemble(ensemble.voters, leading + supporting)
    return ToxicityModel(
        ensemble, label_model, _fit_classifier(examples, ensemble, sample_size)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` for each document.

    Null and empty texts score the same as texts with no matching features, and long texts are not truncated. Identical
    texts get identical scores. Every row is scored regardless of its id, and empty input gives empty output. Other
    columns are ignored.
    """
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep rows that score strictly below ``threshold``, with all columns unchanged. Requires no shuffle."""
    return docs.filter(model.score() < threshold)
