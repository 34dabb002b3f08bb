"""Tests for the masked language model's gradient, probabilities and training."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest

from spinledger.llm.jobs import read_corpus_table
from spinledger.llm.pseudo_likelihood import MaskedLanguageModel, TrainingConfig
from spinledger.llm.window_network import WindowNetwork
from tests.llm.corpora import Doc, make_documents_df, edge_case_documents, split

# A synthetic grammar: each sentence takes one word from each list, in order.
GRAMMAR = [
    ["the"],
    ["cat", "dog"],
    ["sees", "bites", "likes"],
    ["one"],
    ["fish", "bird"],
]
NAMES = [f"name{n}" for n in range(12)]


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return [rng.choice(options) for _ in range(count) for options in GRAMMAR]


@pytest.fixture(scope="module")
def model(spark):
    docs = [Doc(n, " ".join(generate_sentences(n, 60))) for n in range(100)]
    docs += [
        Doc(100, name)
        for frequency, name in enumerate(NAMES, 1)
        for _ in range(frequency)
    ]
    return MaskedLanguageModel.fit(
        make_documents_df(spark, docs), TrainingConfig(held_words=9, batch_words=64)
    )


def scores(spark, model, texts):
    rows = model.score(
        make_documents_df(spark, [Doc(n, text) for n, text in enumerate(texts)])
    ).collect()
    return [row.log_likelihood for row in sorted(rows)]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork.initial(5, 4, 3, 6, np.full(4, 0.25), seed=0)
    point = rng.normal(size=len(network.parameters))
    contexts = rng.integers(5, size=(20, 4))
    classes = rng.integers(4, size=20)

    def loss(parameters):
        return (
            -replace(network, parameters=parameters)
            .log_probabilities(contexts, classes)
            .mean()
        )

    steps = np.eye(len(point)) * 1e-6
    numerical_gradient = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in steps
    ]
    gradient = replace(network, parameters=point).gradient(contexts, classes)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_probabilities_sum_to_one_over_common_rare_and_unseen_words(spark, model):
    vocabulary = [*sum(GRAMMAR, []), *NAMES, "unseen"]
    probabilities = dict(
        zip(vocabulary, map(math.exp, scores(spark, model, vocabulary)))
    )
    assert model.rare.count() == len(NAMES)
    assert sum(probabilities.values()) == pytest.approx(1, abs=1e-5)
    assert probabilities["name11"] / probabilities["unseen"] == pytest.approx(
        13, rel=1e-4
    )


def test_learns_word_order(spark, model):
    grammatical = generate_sentences("new", 40)
    texts = [
        grammatical,
        grammatical[::-1],
        random.Random(0).sample(grammatical, len(grammatical)),
    ]
    grammatical_score, reversed_score, shuffled_score = scores(
        spark, model, map(" ".join, texts)
    )
    entropy = 40 * sum(math.log(len(options)) for options in GRAMMAR)
    assert (
        -grammatical_score < 1.2 * entropy
        and max(reversed_score, shuffled_score) < 3 * grammatical_score
    )


def test_outperforms_unigram_baseline_on_held_out_documents_with_unseen_words(
    spark, sample_data
):
    docs_df = read_corpus_table(spark, sample_data)
    trained = MaskedLanguageModel.fit(docs_df.where("doc_id % 5 != 0"))
    num_symbols = trained.common.symbols.max() + 1
    priors = trained.common.priors
    baseline = replace(
        trained, network=WindowNetwork.initial(num_symbols, 4, 1, 1, priors, seed=0)
    )
    with_context, without_context = (
        model.score(docs_df.where("doc_id % 5 = 0"))
        .groupBy()
        .sum("log_likelihood")
        .first()[0]
        for model in (trained, baseline)
    )
    assert with_context > without_context


def test_scores_long_text_without_truncation(spark, model):
    sentence = "The cat sees one fish "
    score_two, score_three, score_many = scores(
        spark, model, [sentence * 2, sentence * 3, sentence * 100_002]
    )
    assert score_many == pytest.approx(
        score_two + 100_000 * (score_three - score_two), rel=1e-4
    )


def test_scores_every_edge_case_document(spark):
    docs_df = make_documents_df(spark, edge_case_documents())
    rows = (
        MaskedLanguageModel.fit(docs_df, TrainingConfig(held_words=100))
        .score(docs_df)
        .collect()
    )
    assert sorted(r.n_tokens for r in rows) == sorted(
        len(split(d.text)) for d in edge_case_documents()
    )
    assert len({row for row in rows if row.doc_id == 905}) == 1
    for row in rows:
        assert row.perplexity > 1 if row.n_tokens else row[2:] == (0, None)


def test_empty_input_returns_no_scores(spark):
    assert (
        MaskedLanguageModel.fit(make_documents_df(spark, []))
        .score(make_documents_df(spark, []))
        .count()
        == 0
    )
