"""Count greedy WordPiece tokens in linear time without materializing them.

The vocabulary is compiled into a trie with failure links (Song et al. 2021, "Fast WordPiece Tokenization").
The paper's automaton emits the tokens in each node's failure pops; this one stores only their count.
"""

import re
from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import sentencepiece
from pyspark.sql import DataFrame

from cohorts.llm.documents import (
    WORD_PATTERN,
    TextProcessor,
    apply_text_udf,
    with_struct_fields,
)

CONTINUATION_PREFIX = "##"
# Marks the start of a word in SentencePiece vocabularies.
WORD_START_PREFIX = "▁"
WORD_CACHE_SIZE = 2**18
MAX_CACHED_WORD_LENGTH = 64

_FIRST_PIECE, _LATER_PIECE = 0, 1


class LongestMatchAutomaton:
    """Two tries, for word-initial pieces and continuation pieces, connected by failure links.

    If a node has no transition for the next character, greedy matching counts ``popped[node]`` pieces and
    resumes at ``failure[node]``, the node for the remaining suffix. Matching never backtracks over the input.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self.failure: list[int | None] = [None] * len(self.children)
        self.popped = [0] * len(self.children)

        queue = deque([_FIRST_PIECE, _LATER_PIECE])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                link = (
                    (_LATER_PIECE, 1)
                    if node in terminal_nodes
                    else self._link_after(parent, character)
                )
                self.failure[node], self.popped[node] = link
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of greedy longest-match pieces in ``word``, or 0 if it cannot be tokenized."""
        children = self.children
        failure = self.failure
        popped = self.popped
        node, n_pieces = _FIRST_PIECE, 0
        for character in word:
            while character not in children[node]:
                node, n_pieces = failure[node], n_pieces + popped[node]
                if node is None:
                    return 0
            node = children[node][character]
        while node != _LATER_PIECE:
            node, n_pieces = failure[node], n_pieces + popped[node]
            if node is None:
                return 0
        return n_pieces

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _LATER_PIECE if is_continuation else _FIRST_PIECE
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            if character not in self.children[node]:
                self.children[node][character] = len(self.children)
                self.children.append({})
            node = self.children[node][character]
        return node

    def _link_after(self, parent: int, character: str) -> tuple[int | None, int]:
        """Follow the parent's failure links to the first node with a transition for ``character``."""
        node = self.failure[parent]
        n_pieces = self.popped[parent]
        while node is not None and character not in self.children[node]:
            node, n_pieces = self.failure[node], n_pieces + self.popped[node]
        return (None, 0) if node is None else (self.children[node][character], n_pieces)


def count_tokens(
    docs: DataFrame, vocabulary: Iterable[str], word_pattern: str = WORD_PATTERN
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` counts for the full ``text``, without a shuffle.

    Continuation pieces in ``vocabulary`` start with ``##``. Words are the matches of ``word_pattern``,
    with no length limit. A word that cannot be tokenized counts as a single unknown token.

    Rows are processed independently, so duplicate rows and null ids are preserved, and empty input gives
    empty output. All counts are zero for null or empty texts, and invalid UTF-8 bytes are decoded as
    U+FFFD. Existing columns with the same names are overwritten.
    """
    automaton = LongestMatchAutomaton(vocabulary)
    find_words = re.compile(word_pattern).findall

    def make_counter() -> TextProcessor:
        count = automaton.count
        count_cached = lru_cache(WORD_CACHE_SIZE)(automaton.count)

        def count_text(text: bytes) -> tuple[int, int, int]:
            words = find_words(text.decode(errors="replace"))
            piece_counts = [
                (
                    count_cached(word)
                    if len(word) <= MAX_CACHED_WORD_LENGTH
                    else count(word)
                )
                for word in words
            ]
            n_unknown = piece_counts.count(0)
            return len(piece_counts), sum(piece_counts) + n_unknown, n_unknown

        return count_text

    return with_struct_fields(
        docs,
        apply_text_udf(make_counter, "n_words long, n_tokens long, n_unknown long"),
    )


def word_pieces_from_sentencepiece(model_path: str) -> list[str]:
    """Convert a SentencePiece model to a WordPiece vocabulary. Any known character may start a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    vocabulary = set()
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
            or piece.endswith(WORD_START_PREFIX)
        ):
            continue
        vocabulary.add(
            piece[1:]
            if piece.startswith(WORD_START_PREFIX)
            else CONTINUATION_PREFIX + piece
        )
        if len(piece) == 1:
            vocabulary.add(piece)
    return sorted(vocabulary)
