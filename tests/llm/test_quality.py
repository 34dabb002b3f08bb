"""Test the quadratic discriminant against its textbook formula and on edge cases."""

import numpy as np
import pytest

from spinledger.llm.quality import (
    STATISTICS,
    Discriminant,
    score_quality,
    text_statistics,
)
from tests.llm.corpora import (
    Doc,
    collect_multiset,
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = make_documents_df(spark, [Doc(1, "Go on, 12!\nGo on, 12!\nfurther")])
    (values,) = docs_df.select(text_statistics("text")).first()
    ratios = [2 / 23, 4 / 23, 2 / 23, 2 / 23, 6 / 7, 3 / 7, 1 / 7, 1 / 7, 1 / 3]
    assert values == pytest.approx(
        [*np.log1p([7, 23 / 7, 7 / 3]), *np.arcsin(np.sqrt(ratios))]
    )


def test_scores_match_regularized_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    num_features = len(STATISTICS)
    class_samples = [
        rng.normal(0.3, 1.3, (60, num_features)),
        rng.normal(0, 1, (140, num_features)),
    ]
    points = np.vstack(class_samples)
    pooled = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in class_samples)
        / 200
    )
    densities = []
    for samples in class_samples:
        covariance = (
            len(samples) * np.cov(samples.T, bias=True) + num_features * pooled
        ) / (len(samples) + num_features)
        covariance = 0.7 * (0.8 * covariance + 0.2 * pooled) + 0.3 * np.diag(
            points.var(axis=0)
        )
        centered = points - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(covariance) ** 0.5
        )

    rows = [
        (point.tolist(), label)
        for label, samples in enumerate(class_samples)
        for point in samples
    ]
    examples_df = spark.createDataFrame(rows, "statistics array<double>, label int")
    model = Discriminant.fit(examples_df, pooling=0.2, shrinkage=0.3)
    scores = [
        score for (score,) in examples_df.select(model.score("statistics")).collect()
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-5)


def test_separates_spam_from_prose_with_edge_case_rows(spark):
    docs = [
        Doc(n, generate_text(n, 30 + n) if n % 2 else "BUY!!! " * (30 + n))
        for n in range(80)
    ]
    label_rows = [(n, n % 2) for n in range(60)] * 2 + [
        (None, 1),
        (3, None),
        (5, 7),
        (900, 1),
        (999, 0),
    ]
    scores = score_quality(
        make_documents_df(spark, docs + edge_case_documents()),
        labels(spark, label_rows),
    ).collect()
    assert len(scores) == len(docs + edge_case_documents())
    assert all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert all(round(scores_by_id[n]) == n % 2 for n in range(60, 80))
    assert scores_by_id[900] == scores_by_id[901] == scores_by_id[902] == 0


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_falls_back_to_prior_when_class_is_missing(spark, known, score):
    docs_df = make_documents_df(
        spark, [Doc(n, generate_text(n, 20 + n)) for n in range(3)]
    )
    scores = score_quality(docs_df, labels(spark, known)).collect()
    assert [row.score for row in scores] == pytest.approx([score] * 3)


def test_empty_input_returns_no_scores(spark):
    assert not collect_multiset(
        score_quality(make_documents_df(spark, []), labels(spark, [(1, 1)]))
    )
