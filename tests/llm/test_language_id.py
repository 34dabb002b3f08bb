"""Test forward-backward against path enumeration, and the tagger on synthetic languages."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from spinledger.llm.crf import LinearChain
from spinledger.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import (
    SYLLABLES,
    Doc,
    collect_multiset,
    make_documents_df,
    edge_case_documents,
    generate_text,
)

LANGUAGES = sorted(SYLLABLES)


def has_letter(doc):
    return any(map(str.isalpha, doc.text or ""))


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        Doc(n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(LANGUAGES * 15)
    ]
    return LanguageModel.fit(make_documents_df(spark, docs + edge_case_documents()))


def test_marginals_and_transitions_match_path_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 9))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((3, 9))
    transition_counts = np.zeros((3, 3))
    for positions in (range(4), range(4, 5), range(5, 9)):
        paths = list(product(range(3), repeat=len(positions)))
        logits = [
            scores[p, positions].sum() + sum(transitions[t] for t in pairwise(p))
            for p in paths
        ]
        for path, probability in zip(paths, np.exp(logits) / np.exp(logits).sum()):
            marginals[path, positions] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    chain = LinearChain.of(scores, transitions, np.isin(range(9), [0, 4, 5]))
    assert chain.marginals() == pytest.approx(marginals)
    assert chain.expected_transitions() == pytest.approx(transition_counts)


def test_evidence_propagates_across_long_sequence():
    scores = np.zeros((2, 1000))
    transitions = 8 * np.eye(2)
    scores[0, 0] = 30
    decay = np.tanh(4) ** np.arange(1000)
    marginals = LinearChain.of(scores, transitions, np.arange(1000) == 0).marginals()
    assert marginals[0] == pytest.approx((1 + decay) / 2)


def test_identifies_language_of_unseen_texts(spark, model):
    docs = [
        Doc(n, generate_text(f"new{n}", 6, lang).upper(), lang)
        for n, lang in enumerate(LANGUAGES * 9)
    ]
    predictions_df = identify_languages(make_documents_df(spark, docs), model).where(
        "score > 0.8"
    )
    assert collect_multiset(predictions_df, "doc_id", "lang") == Counter(
        (doc.doc_id, doc.lang) for doc in docs
    )


def test_detects_code_switches_at_exact_word_boundaries(spark, model):
    expected_segments = [("bb", 12), ("aa", 30), ("dd", 5), ("cc", 13)]
    text = " ".join(
        generate_text("switch", count, lang) for lang, count in expected_segments
    )
    (row,) = identify_languages(
        make_documents_df(spark, [Doc(1, text)]), model
    ).collect()
    assert [tuple(segment) for segment in row.segments] == expected_segments
    assert (row.lang, row.score) == ("aa", pytest.approx(0.5, abs=0.03))
    assert (model.tagger.transitions.argmax(axis=1) == range(4)).all()


def test_scores_long_text_without_truncation(spark, model):
    text = f"{generate_text(1, 20_000, 'bb')} {generate_text(2, 60_000, 'cc')}"
    (row,) = identify_languages(
        make_documents_df(spark, [Doc(1, text)]), model
    ).collect()
    assert (row.lang, row.score) == ("cc", pytest.approx(0.75, abs=0.01))


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = [*edge_case_documents(), Doc(1, "́́")]
    rows = identify_languages(make_documents_df(spark, docs), model).collect()
    assert [(r.doc_id, r.lang != "und") for r in rows] == [
        (d.doc_id, has_letter(d)) for d in docs
    ]
    assert all(0 <= r.score <= 1 and (r.score == 0) == (r.lang == "und") for r in rows)


def test_filter_drops_rejected_documents_and_preserves_others(spark, model):
    mixed_text = " ".join(generate_text(3, 20, lang) for lang in LANGUAGES)
    docs = [
        Doc(1, generate_text(1, 20), None),
        Doc(2, generate_text(2, 20, "dd")),
        Doc(3, mixed_text),
        Doc(4, "42"),
    ]
    docs_df = make_documents_df(spark, docs)
    assert filter_by_language(docs_df, model).dtypes == docs_df.dtypes
    assert collect_multiset(
        filter_by_language(docs_df, model), *Doc._fields
    ) == Counter(docs[:2])
    assert collect_multiset(
        filter_by_language(docs_df, model, wanted=["dd"]), "doc_id"
    ) == {(2,): 1}


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [Doc(1, "word"), Doc(2, None)])
    empty_model = LanguageModel.fit(empty_df)
    assert not collect_multiset(identify_languages(empty_df, empty_model), "lang")
    assert collect_multiset(
        identify_languages(docs_df, empty_model), "lang", "score"
    ) == {("und", 0): 2}
    assert collect_multiset(filter_by_language(docs_df, empty_model), "doc_id") == {
        (1,): 1
    }
