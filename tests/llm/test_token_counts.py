"""Test the longest-match automaton against brute-force greedy matching and a WordPiece tokenizer."""

from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from cohorts.llm.queries import (
    COUNTING_VOCABULARY,
    resolve_tokenizer_path,
    word_piece_counts,
)
from cohorts.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    word_pieces_from_sentencepiece,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, rows


def count_greedy_tokens(word: str, vocabulary: set[str]) -> int:
    n_tokens = 0
    while word:
        prefix = "##" if n_tokens else ""
        match_length = next(
            (
                length
                for length in range(len(word), 0, -1)
                if prefix + word[:length] in vocabulary
            ),
            0,
        )
        if not match_length:
            return 0
        word, n_tokens = word[match_length:], n_tokens + 1
    return n_tokens


@example_settings(max_examples=400, deadline=None, database=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=5)),
    st.sets(st.text("ab", min_size=1, max_size=5)),
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=10),
)
def test_automaton_matches_greedy_reference(
    initial_pieces, continuation_pieces, input_words
):
    vocabulary = initial_pieces | {f"##{piece}" for piece in continuation_pieces}
    automaton = LongestMatchAutomaton(vocabulary)
    assert list(map(automaton.count, input_words)) == [
        count_greedy_tokens(word, vocabulary) for word in input_words
    ]


def test_failure_transition_can_emit_multiple_tokens():
    automaton = LongestMatchAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [
        automaton.count(word) for word in ["abcdz", "abcdx", "abcdy", "abcd", "##b"]
    ] == [4, 1, 3, 0, 0]


def test_counts_tokens_in_very_long_word(spark):
    counts_df = count_tokens(documents(spark, [(1, "a" * 300_001)]), ["a", "##aa"])
    assert rows(counts_df.select("n_words", "n_tokens", "n_unknown")) == [
        (1, 150_001, 0)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    vocabulary = {
        prefix + piece
        for prefix in ("", "##")
        for piece in [*"etaoinshrdl.", "th", "the", "on"]
    }
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        token_counts = [count_greedy_tokens(word, vocabulary) for word in words(text)]
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(max(n, 1) for n in token_counts),
                token_counts.count(0),
            )
        )

    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), vocabulary
    )
    assert_rows(
        counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown"), expected
    )
    assert rows(count_tokens(documents(spark, []), vocabulary)) == []


def test_query_matches_wordpiece_tokenizer(spark, small_data):
    vocabulary = word_pieces_from_sentencepiece(
        resolve_tokenizer_path(COUNTING_VOCABULARY)
    )
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    model = WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    docs = read_sample_rows(small_data)
    expected = [
        (doc["doc_id"], sum(len(model.tokenize(word)) for word in words(doc["text"])))
        for doc in docs
    ]
    assert_rows(
        word_piece_counts(spark, small_data).select("doc_id", "n_tokens"), expected
    )
