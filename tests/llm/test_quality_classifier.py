import numpy as np
import pytest

from quaywatch.llm.quality.classifier import fit_discriminant, score_quality
from quaywatch.llm.quality.statistics import (
    STATISTIC_NAMES,
    compute_document_statistics,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_by_key, create_df

LABELS_SCHEMA = "doc_id long, label int"


def test_scores_match_reference_qda_and_separate_classes_with_equal_means(spark):
    rng = np.random.default_rng(1)
    class_samples = [
        rng.normal(size=(300, 3)) * 8,
        rng.normal(size=(500, 3)) @ [[1, 0.8, 0], [0, 0.5, 0], [0, 0, 1]],
    ]
    features = np.vstack(class_samples)
    labels = [0] * 300 + [1] * 500
    statistics_df = create_df(
        spark, "doc_id long, statistics array<double>", enumerate(features.tolist())
    ).repartition(5)
    model = fit_discriminant(
        statistics_df,
        create_df(spark, LABELS_SCHEMA, enumerate(labels)),
        pooling=0.01,
        shrinkage=0.02,
    )
    scores = collect_by_key(score_quality(statistics_df, model), "doc_id", "score")

    class_covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    densities = []
    for samples, covariance in zip(class_samples, class_covariances):
        pooled_cov = (
            0.99 * covariance
            + 0.01 * (3 * class_covariances[0] + 5 * class_covariances[1]) / 8
        )
        shrunk_cov = 0.98 * pooled_cov + 0.02 * np.diag(features.var(axis=0))
        centered = features - samples.mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(shrunk_cov) * centered).sum(
            axis=1
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert [scores[doc_id] for doc_id in range(800)] == pytest.approx(
        densities[1] / sum(densities), abs=1e-9
    )
    assert (
        np.mean([(scores[doc_id] > 0.5) == labels[doc_id] for doc_id in range(800)])
        > 0.97
    )


def test_statistics_are_finite_and_independent_of_adjacent_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "a a a b a a", generate_text(1, 500)]
    results = collect_by_key(
        compute_document_statistics(
            create_documents_df(spark, texts + texts[::-1]).coalesce(1)
        ),
        "doc_id",
        "statistics",
    )
    assert all(
        np.isfinite(results[doc_id]).all()
        and results[doc_id] == results[len(results) - 1 - doc_id]
        for doc_id in results
    )
    statistics_by_name = dict(
        zip(STATISTIC_NAMES, results[len(EDGE_CASE_TEXTS)], strict=True)
    )
    assert [
        statistics_by_name[name] ** 2 * 26
        for name in ("top_word", "stutters", "repeated_pairs")
    ] == pytest.approx([5, 3, 2])


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 0.5),
        ([(0, None), (None, 1), (1, 7), (99, 0)], 0.5),
        ([(0, 1), (0, 0), (1, 1)], 0.75),
        ([(0, 0)], 1 / 3),
    ],
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, expected
):
    statistics_df = compute_document_statistics(
        create_documents_df(spark, ["one", None])
    )
    scores_df = score_quality(
        statistics_df,
        fit_discriminant(statistics_df, create_df(spark, LABELS_SCHEMA, labels)),
    )
    assert collect_by_key(scores_df, "doc_id", "score") == pytest.approx(
        {0: expected, 1: expected}
    )


def test_fits_with_one_example_per_class(spark):
    statistics_df = compute_document_statistics(
        create_documents_df(
            spark, ["$$$ ### " * 50, generate_text(1, 100), generate_text(2, 100)]
        )
    )
    model = fit_discriminant(
        statistics_df, create_df(spark, LABELS_SCHEMA, [(0, 0), (1, 1)])
    )
    scores = collect_by_key(score_quality(statistics_df, model), "doc_id", "score")
    assert scores[0] < 0.1 and scores[2] > 0.9
