"""Test that pieces match the tokenizer's output and are packed into sequences efficiently and without loss."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohorts.llm import tokenizing
from cohorts.llm.packing import assemble_sequences, pack_pieces
from cohorts.llm.packing_plan import SumIndex, plan_patterns
from cohorts.llm.queries import (
    PACKING_TOKENIZER,
    packed_sequences,
    resolve_tokenizer_path,
)
from cohorts.llm.tokenizing import ChunkEncoder, tokenize_and_split
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows, table

TOKENIZER = resolve_tokenizer_path(PACKING_TOKENIZER)
FRAGMENTS = [
    *"aZé1.'<_ \n\t\r\x1c\x85\xa0\u1680\u2003\u3000я中😀",
    " ",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def reference_pieces(docs: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = []
    for doc_id, text, *_ in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(token_ids), 0, -capacity))])
        ):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return pieces


def count_best_fit_sequences(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        if max(free_space, default=0) < length:
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return len(free_space)


def count_contiguous_sequences(packed_rows: list, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity and set(end_offsets) == set(
        range(len(end_offsets))
    )
    return len(end_offsets)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_BYTES", 4000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = ChunkEncoder(tokenizer.to_str())
    rng = np.random.default_rng(0)
    for size in [1, 1, 1, *[40] * 200]:
        texts = [
            "".join(rng.choice(FRAGMENTS, rng.integers(size))) for _ in range(size)
        ]
        token_ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected


def test_encoding_matches_tokenizer_across_code_points():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    text = "".join(
        f" th{chr(code)}e{chr(code)} {chr(code)}  {chr(code)}" for code in range(0x3100)
    )
    token_ids, _ = ChunkEncoder(tokenizer.to_str()).encode(pa.array([text]))
    assert token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@example_settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)))
def test_patterns_include_every_piece_exactly_once(counts):
    packed_counts = Counter()
    for lengths, num_sequences in plan_patterns(counts, 40):
        assert num_sequences > 0 and 0 < sum(lengths.elements()) <= 40
        packed_counts.update(
            {length: count * num_sequences for length, count in lengths.items()}
        )
    assert packed_counts == counts


def test_sum_index_updates_when_pieces_are_consumed():
    index = SumIndex({2: 1, 3: 4, 5: 2, 9: 1}, 30)
    assert index.complete(Counter(), 4, 2) is None
    index.consume(Counter({3: 2, 5: 1}))
    assert np.array_equal(index.ways, SumIndex({2: 1, 9: 1}, 30).ways)


@pytest.mark.parametrize(
    "counts",
    [{50: 6, 30: 12, 40: 6, 25: 12}, {51: 6, 27: 6, 26: 6, 23: 12, 22: 6, 28: 3}],
)
def test_exact_fit_uses_fewer_sequences_than_best_fit(counts):
    num_sequences = sum(pattern.sequences for pattern in plan_patterns(counts, 100))
    assert num_sequences < count_best_fit_sequences(
        list(Counter(counts).elements()), 100
    )


def test_short_pieces_pack_close_to_lower_bound():
    lengths = np.random.default_rng(0).integers(250, 450, 50_000).tolist()
    assert (
        sum(pattern.sequences for pattern in plan_patterns(Counter(lengths), 2048))
        <= 1.01 * sum(lengths) / 2048
    )


def test_edge_case_rows_round_trip_through_packing(spark, either_join):
    pieces = tokenize_and_split(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), TOKENIZER, 128, 0
    )
    packed = pack_pieces(with_conflicting_columns(pieces), 128)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    packed_rows = packed.collect()
    assert count_contiguous_sequences(packed_rows, 128) == len(sequences)
    restored = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    ]
    assert_rows(restored, reference_pieces(EDGE_CASE_ROWS, 128))


def test_splits_only_documents_exceeding_capacity(spark):
    docs = documents(spark, [(size, " a" * (size - 1)) for size in (4, 5, 8)])
    pieces = tokenize_and_split(docs, TOKENIZER, 4, 0).drop("ids")
    assert rows(pieces) == [
        (4, 0, 0, 4),
        (5, 0, 0, 1),
        (5, 1, 1, 4),
        (8, 0, 0, 4),
        (8, 1, 4, 4),
    ]


def test_token_id_width_is_configurable_and_must_fit_vocabulary(spark):
    docs = documents(spark, [(1, "The informants gazed<|endoftext|>")])
    uint16_ids, uint32_ids = (
        tokenize_and_split(docs, TOKENIZER, 99, 0, id_bytes).first().ids
        for id_bytes in (2, 4)
    )
    assert (
        np.frombuffer(uint16_ids, "<u2").tolist()
        == np.frombuffer(uint32_ids, "<u4").tolist()
    )
    with pytest.raises(ValueError, match="do not fit"):
        tokenize_and_split(docs, TOKENIZER, 99, 0, id_bytes=1)


def test_handles_empty_input(spark):
    assert (
        rows(pack_pieces(tokenize_and_split(documents(spark, []), TOKENIZER, 8, 0), 8))
        == []
    )


@pytest.mark.parametrize("length", [None, 9])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            table(spark, "doc_id long, piece int, length long", [(1, 0, length)]), 8
        )


def test_query_matches_reference_and_packs_efficiently(spark, medium_data):
    expected = reference_pieces(
        [(doc["doc_id"], doc["text"]) for doc in read_sample_rows(medium_data)], 2048
    )
    packed_rows = packed_sequences(spark, medium_data).collect()
    assert_rows(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert (
        count_contiguous_sequences(packed_rows, 2048)
        <= 1.005 * sum(row.length for row in packed_rows) / 2048 + 1
    )
