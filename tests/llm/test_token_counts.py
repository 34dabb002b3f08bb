"""Test the token-counting automaton against a naive greedy longest-match tokenizer."""

import base64
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from spinledger.llm.token_counts import PieceAutomaton, Vocabulary, count_tokens
from tests.llm.corpora import (
    HASH_COLLISION_PAIR,
    SYLLABLES,
    Doc,
    collect_multiset,
    make_documents_df,
    edge_case_documents,
    split,
)

VOCABULARIES = st.frozensets(
    st.text("abé", min_size=1, max_size=4).map(str.encode), max_size=14
)


def count_tokens_greedily(word, vocabulary):
    """Count tokens by greedy longest match, returning 0 if the word can't be tokenized."""
    max_length, start, count = (
        max(map(len, vocabulary.initial | vocabulary.inner), default=0),
        0,
        0,
    )
    while start < len(word):
        pieces = vocabulary.inner if start else vocabulary.initial
        ends = range(min(start + max_length, len(word)), start, -1)
        start, count = (
            next((end for end in ends if word[start:end] in pieces), 0),
            count + 1,
        )
        if not start:
            return 0
    return count


@settings(deadline=None, max_examples=300)
@given(
    VOCABULARIES,
    VOCABULARIES,
    st.lists(st.text("abé", min_size=1, max_size=12)),
    st.booleans(),
)
def test_counts_match_greedy_reference(initial, inner, words, include_letters):
    letters = {letter.encode() for letter in "abé" if include_letters}
    vocabulary = Vocabulary(initial | letters, inner | letters)
    automaton = PieceAutomaton(vocabulary)
    for word in map(str.encode, words):
        assert automaton.count(word) == count_tokens_greedily(word, vocabulary)


def test_loads_wordpiece_and_tiktoken_vocabularies(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##do\n##\n")
    assert Vocabulary.load(tmp_path / "vocab.txt") == Vocabulary(
        {b"un", b"##"}, {b"do"}
    )
    ranks = (
        base64.b64encode(p) + b" %d\n" % n for n, p in enumerate([b"x", b" un", b"do"])
    )
    (tmp_path / "ranks.tiktoken").write_bytes(b"".join(ranks))
    assert Vocabulary.load(tmp_path / "ranks.tiktoken") == Vocabulary(
        {b"un", b"x"}, {b"do", b"x"}
    )


def test_words_with_colliding_hashes_are_counted_separately(spark):
    docs = [Doc(1, " ".join(HASH_COLLISION_PAIR))]
    vocabulary = Vocabulary.of_word_pieces(HASH_COLLISION_PAIR[:1])
    assert collect_multiset(
        count_tokens(make_documents_df(spark, docs), vocabulary), "n_unknown"
    ) == {(1,): 1}


def test_counts_all_tokens_in_edge_case_documents(spark):
    syllables = [*SYLLABLES["aa"], "x", "xxx", "bada"]
    vocabulary = Vocabulary.of_word_pieces(
        syllables + [f"##{piece}" for piece in syllables[1:]]
    )
    expected = Counter()
    for doc in edge_case_documents():
        word_counts = Counter(split(doc.text))
        tokens_per_word = {
            word: count_tokens_greedily(word.encode(), vocabulary)
            for word in word_counts
        }
        num_tokens = sum(
            max(tokens_per_word[word], 1) * count for word, count in word_counts.items()
        )
        num_unknown = sum(
            count for word, count in word_counts.items() if not tokens_per_word[word]
        )
        expected[doc.doc_id, word_counts.total(), num_tokens, num_unknown] += 1
    assert (
        collect_multiset(
            count_tokens(make_documents_df(spark, edge_case_documents()), vocabulary)
        )
        == expected
    )
    assert not collect_multiset(count_tokens(make_documents_df(spark, []), vocabulary))
