"""Count WordPiece tokens with a linear-time longest-match automaton.

This is a count-only version of LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021).
The vocabulary is stored in a trie. On a mismatch, the node's failure link gives the next state,
and its pop count gives the number of greedily matched pieces completed. Pieces are never
materialized, and no byte is matched twice.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from spinledger.llm.arrays import to_struct_array
from spinledger.llm.words import TokenizedTexts, make_text_udf

_WORD_ROOT, _INNER_ROOT, _NOWHERE = 0, 1, -1

# Each distinct word is tokenized once per slice, and larger slices have fewer of them per byte.
_SLICE_BYTES = 1 << 23


@dataclass(frozen=True)
class Vocabulary:
    """UTF-8 encoded word-initial (`initial`) and continuation (`inner`) pieces."""

    initial: frozenset[bytes]
    inner: frozenset[bytes]

    @classmethod
    def of_word_pieces(cls, pieces: Iterable[str]) -> Vocabulary:
        """Build a vocabulary from WordPiece notation, where `##` marks continuation pieces."""
        encoded = {piece.encode() for piece in pieces}
        continuations = {
            piece for piece in encoded if piece.startswith(b"##") and len(piece) > 2
        }
        return cls(
            frozenset(encoded - continuations),
            frozenset(piece[2:] for piece in continuations),
        )

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a file with one word piece per line, or a byte-level `.tiktoken` rank file.

        In `.tiktoken` files, a leading space marks word-initial pieces. Any single byte can also
        start a word, so no word is out of vocabulary.
        """
        lines = Path(path).read_bytes().splitlines()
        if Path(path).suffix != ".tiktoken":
            return cls.of_word_pieces(line.decode() for line in lines)
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line}
        space_prefixed = {piece for piece in pieces if piece.startswith(b" ")}
        single_bytes = {piece for piece in pieces if len(piece) == 1}
        return cls(
            frozenset({piece[1:] for piece in space_prefixed} | single_bytes),
            frozenset(pieces - space_prefixed),
        )


class PieceAutomaton:
    """A vocabulary trie with failure links and pop counts."""

    def __init__(self, vocabulary: Vocabulary):
        children, terminal_nodes = _build_trie(vocabulary)
        self._moves = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._links = [_NOWHERE] * len(children)
        self._pops = [0] * len(children)
        queue = deque([_INNER_ROOT, _WORD_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                failure = (
                    (_INNER_ROOT, 1)
                    if node in terminal_nodes
                    else self._fail(parent, byte)
                )
                self._links[node], self._pops[node] = failure
                queue.append(node)

    def _fail(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until `byte` matches; return the next node and total pop count."""
        num_popped = 0
        while self._links[node] != _NOWHERE:
            num_popped += self._pops[node]
            node = self._links[node]
            if child := self._moves.get(node << 8 | byte):
                return child, num_popped
        return _NOWHERE, 0

    def count(self, word: bytes) -> int:
        """Count a word's greedy longest-match pieces, or return 0 if it can't be tokenized."""
        get_transition = self._moves.get
        node = _WORD_ROOT
        num_pieces = 0
        for byte in word:
            if child := get_transition(node << 8 | byte):
                node = child
                continue
            node, num_popped = self._fail(node, byte)
            if node == _NOWHERE:
                return 0
            num_pieces += num_popped
        while node > _INNER_ROOT:
            num_pieces += self._pops[node]
            node = self._links[node]
        return num_pieces if node == _INNER_ROOT else 0


def _build_trie(vocabulary: Vocabulary) -> tuple[list[dict[int, int]], set[int]]:
    """Build the trie and return each node's byte-to-child map and the set of terminal nodes."""
    children, terminal_nodes = [{}, {}], set()
    for root, pieces in (
        (_WORD_ROOT, vocabulary.initial),
        (_INNER_ROOT, vocabulary.inner),
    ):
        for piece in sorted(pieces):
            node = root
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            terminal_nodes.add(node)
    return children, terminal_nodes


def count_word_pieces(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct column with each text's `n_words`, `n_tokens` and `n_unknown`.

    Text is split on ASCII whitespace, with no limit on word length. A word that can't be tokenized
    counts as one unknown token. All counts are 0 for null and empty texts.
    """
    automaton = PieceAutomaton(vocabulary)

    def count_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        encoded = words.spelled().dictionary_encode()
        dictionary_counts = np.fromiter(
            map(automaton.count, encoded.dictionary.to_pylist()), np.int64
        )
        pieces_per_word = dictionary_counts[encoded.indices.to_numpy()]
        return to_struct_array(
            n_words=words.counts,
            n_tokens=words.sums(np.maximum(pieces_per_word, 1)).astype(np.int64),
            n_unknown=words.sums(pieces_per_word == 0).astype(np.int64),
        )

    return make_text_udf(
        count_batch, "n_words long, n_tokens long, n_unknown long", _SLICE_BYTES
    )(text)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the `count_word_pieces` fields for each row of `docs`, without a shuffle.

    Long texts are not truncated, and null and empty texts have counts of 0. Null ids and duplicate
    rows are preserved. Other columns are ignored, and empty input gives empty output.
    """
    doc_counts = docs.select(
        "doc_id", count_word_pieces("text", vocabulary).alias("counts")
    )
    return doc_counts.select("doc_id", "counts.*")
