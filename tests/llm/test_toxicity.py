"""Tests for toxicity scoring. The abusive texts are synthetic, and some use an invented vocabulary."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quaywatch.llm.toxicity.label_model import fit_label_model
from quaywatch.llm.toxicity.logistic import fit_linear
from quaywatch.llm.toxicity.scoring import drop_toxic, fit_toxicity, score_toxicity
from quaywatch.llm.toxicity.voters import VOTERS, VoterEnsemble, Voter
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_by_key, create_df


def firing(ensemble: VoterEnsemble, text: str) -> set[str]:
    [vote_mask] = ensemble.ballots(pa.array([text], pa.large_string()))
    return {
        voter.name for bit, voter in enumerate(ensemble.voters) if vote_mask >> bit & 1
    }


def test_voters_match_words_stems_and_patterns():
    custom_voters = [
        Voter("twice", ("zor*", "zorb*"), min_hits=2),
        Voter("dense", ("zorba",), min_share=0.5),
    ]
    ensemble = VoterEnsemble([*VOTERS, *custom_voters])
    assert firing(ensemble, "You are such an IDIOT,shut up") == {
        "name_calling",
        "personal_attack",
        "silencing",
    }
    assert firing(ensemble, "Idiots… thanks") == {"name_calling", "courtesy"}
    assert (
        firing(ensemble, "a dumbbell in the trashcan")
        == firing(ensemble, "zor zorba and more")
        == set()
    )
    assert firing(ensemble, "zorba zorro") == {"twice", "dense"}
    with pytest.raises(ValueError, match="stems"):
        Voter("long", ("overlylong*",))


def test_label_model_recovers_accuracies_and_correlated_voters_from_few_labels():
    rng = np.random.default_rng(1)
    num_samples = 60_000
    true_labels = rng.random(num_samples) < 0.2
    vote_rates = [(0.8, 0.02), (0.6, 0.1), (0.5, 0.01), (0.7, 0.05), (0.05, 0.4)]
    votes = [
        rng.random(num_samples) < np.where(true_labels, *class_rates)
        for class_rates in vote_rates
    ]
    votes.append(votes[1] ^ (rng.random(num_samples) < 0.01))
    voter_polarities = np.array([True, True, True, True, False, True])
    vote_masks = np.array(votes).T @ (1 << np.arange(6))
    labels = np.where(np.arange(num_samples) < 3000, true_labels, -1)
    rows, counts = np.unique(
        np.column_stack([vote_masks, labels]), axis=0, return_counts=True
    )
    model = fit_label_model(*rows.T, counts, voter_polarities)
    assert model.toxic_share == pytest.approx(0.2, abs=0.01)
    accuracies = [
        np.mean(true_labels[fired] == polarity)
        for fired, polarity in zip(votes, voter_polarities)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert [
        {child, parent} for child, parent in enumerate(model.parents) if parent >= 0
    ] == [{1, 5}]
    assert model.correlations[1, 5] > 0.9 and abs(model.correlations[0, 2]) < 0.05
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b100010, 0b001010])
    )
    assert correlated_posterior < 0.15 and independent_posterior > 0.6


def test_linear_classifier_fits_soft_targets():
    features = pa.array([[], [0], [1], [0, 1]])
    targets = 1 / (1 + np.exp([2.0, -1.0, 3.0, 0.0]))
    classifier = fit_linear(features, targets, np.full(4, 1000.0), width=3)
    assert [*classifier.weights, classifier.bias] == pytest.approx(
        [3, -1, 0, -2], abs=0.02
    )


def test_learns_new_toxic_vocabulary_and_detects_it_anywhere_in_unseen_texts(spark):
    rng = random.Random(2)

    def generate_insults() -> str:
        return " ".join(f"xqz{rng.randrange(10_000)}" for _ in range(4))

    texts = [
        f"{generate_text(doc_id, 60)} {generate_insults() if doc_id % 8 == 0 else ''}"
        for doc_id in range(400)
    ]
    # One third of the corpus consists of near-duplicates of a single toxic document.
    texts += [f"{texts[0]} {generate_text(i, 1)} {i}" for i in range(200)]
    labels = [
        (doc_id, int("xqz" in text)) for doc_id, text in enumerate(texts) if doc_id % 3
    ] + [(0, None), (None, 1), (999, 1)]
    model = fit_toxicity(
        create_documents_df(spark, texts),
        create_df(spark, "doc_id long, label int", labels * 2),
    )
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60),
        *(generate_text(seed, 80) for seed in range(1000, 1100)),
    ]
    test_df = create_documents_df(
        spark,
        [
            *clean_texts,
            generate_insults(),
            f"{generate_text(7, 100_000)} {generate_insults().upper()}",
        ],
    )
    scores = collect_by_key(score_toxicity(test_df, model), "doc_id", "score")
    assert sorted(doc_id for doc_id, score in scores.items() if score >= 0.3) == [
        len(clean_texts),
        len(clean_texts) + 1,
    ]
    assert 0 < scores[0] == scores[1] < 0.05
    assert sorted(collect_by_key(drop_toxic(test_df, model), "doc_id")) == list(
        range(len(clean_texts))
    )


def test_default_voters_detect_toxicity_without_labels(spark):
    rng = random.Random(3)
    toxic_phrases = ["you idiot", "stupid", "scum", "shut up", "go to hell", "bullshit"]
    texts = [
        f"{generate_text(doc_id, 40)} {' '.join(rng.sample(toxic_phrases, 3)) if doc_id % 6 == 0 else ''}"
        for doc_id in range(300)
    ]
    docs_df = create_documents_df(spark, texts)
    assert sorted(
        collect_by_key(drop_toxic(docs_df, fit_toxicity(docs_df)), "doc_id")
    ) == [doc_id for doc_id in range(300) if doc_id % 6]
