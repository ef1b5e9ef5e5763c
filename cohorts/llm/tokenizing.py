"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohorts.llm.documents import text_or_empty

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
BYTES_AT_ONCE = 2**22
CACHED_BYTES = 2**25
CHUNKS_AT_ONCE = 256

_BYTE = np.arange(256)
_IS_LETTER = (_BYTE | 0x20 >= ord("a")) & (_BYTE | 0x20 <= ord("z"))
_IS_OTHER_ASCII = (_BYTE < 0x80) & ~_IS_LETTER
# In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
_STARTS_VISIBLE = (_BYTE > 0x20) & ~np.isin(_BYTE, [0xC2, 0xE1, 0xE2, 0xE3])
# Latin, Greek and Cyrillic are below this code point, where letter classification is stable in recent Unicode versions.
_SETTLED_CHARACTERS = 0x530
_PLAIN_WORD = rf"^ ?[^\PL\x{{{_SETTLED_CHARACTERS:x}}}-\x{{10ffff}}]+$"


class ChunkEncoder:
    """Caching encoder that produces the same ids as a ``tokenizers`` model but encodes each distinct word once.

    The byte-level pre-tokenizer always splits before a space that precedes a visible character, and
    between an ASCII letter and a following ASCII non-letter. Chunks between these boundaries can be encoded
    independently. Texts are not chunked if they contain an added token or the tokenizer is of another type.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._model = tokenizer.model
        self._added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._spelling = _build_byte_level_map(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the ``len(texts) + 1`` offsets that delimit each text."""
        texts = pa.concat_arrays([texts.cast(pa.large_string())])
        text_offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
        chunk_offsets = self._cuts(texts, text_offsets)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), texts.buffers()[2]
        )
        dict_encoded = chunks.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def _cuts(self, texts: pa.Array, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(text_offsets[-1] + 1, bool)
        if self._spelling and text_offsets[-1]:
            data = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])
            is_boundary[:-2] = (data[:-1] == ord(" ")) & _STARTS_VISIBLE[data[1:]]
            # Ignore the lookahead at each text's last byte, since the next byte belongs to another text.
            is_boundary[text_offsets[1:] - 1] = False
            is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_OTHER_ASCII[data[1:]]
            for token in self._added_tokens:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._ids.nbytes > CACHED_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(chunks, self._chunks).fill_null(-1).to_numpy().copy()
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._chunks) + np.arange(
            is_cache_miss.sum()
        )
        new_chunks = chunks.filter(is_cache_miss)
        encoded = map(
            self._encode,
            new_chunks.to_pylist(),
            pc.match_substring_regex(new_chunks, _PLAIN_WORD).to_pylist(),
        )
        ids = [
            pa.array(batch, self._ids.type)
            for batch in batched(encoded, CHUNKS_AT_ONCE)
        ]
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, new_chunks]
        ), pa.concat_arrays([self._ids, *ids])
        return self._ids.take(cache_indices)

    def _encode(self, chunk: str, is_plain_word: bool) -> list[int]:
        """Encode one chunk. Plain words need no splitting, so they go directly to the model in byte-level form."""
        if is_plain_word and self._spelling:
            return [
                token.id
                for token in self._model.tokenize(chunk.translate(self._spelling))
            ]
        return self._tokenizer.encode(chunk, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_bytes: int = 4
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and token ``ids``.

    The full ``text`` is encoded without special tokens, and ``end_id`` is appended. Only documents longer
    than ``capacity`` are split, and every piece except the first is full. ``tokenizer_path`` is a
    ``tokenizers`` JSON file on the machine that submits the job. No shuffle is needed. Token ids are
    unsigned little-endian integers of ``id_bytes`` bytes; ``ValueError`` is raised if the vocabulary does not fit.

    A null or empty text gives one piece containing only ``end_id``, and invalid UTF-8 bytes are decoded as
    U+FFFD. Document ids may be null or non-unique, and duplicate rows are split independently. Other columns
    are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_dtype = np.dtype(f"<u{id_bytes}")
    if (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        > np.iinfo(id_dtype).max
    ):
        raise ValueError(
            f"the ids of {tokenizer_path} do not fit into {id_bytes} bytes"
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = ChunkEncoder(tokenizer_json)
        for batch in chain.from_iterable(map(_split_batch, batches)):
            ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            yield _build_piece_batch(
                batch["doc_id"], terminated_ids, np.diff(offsets) + 1, capacity
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    return texts.mapInArrow(tokenize_partition, PIECE_SCHEMA)


def _build_byte_level_map(tokenizer: Tokenizer) -> list[str] | None:
    """Map each code point below ``_SETTLED_CHARACTERS`` to its byte-level representation.

    Return ``None`` unless ``tokenizer`` is a plain byte-level tokenizer.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if not is_byte_level or tokenizer.normalizer is not None:
        return None
    return [
        pre_tokenizer.pre_tokenize_str(chr(code_point))[0][0]
        for code_point in range(_SETTLED_CHARACTERS)
    ]


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into slices with about ``BYTES_AT_ONCE`` bytes of text each, to bound memory usage."""
    slice_ids = pc.binary_length(batch["text"]).to_numpy().cumsum() // BYTES_AT_ONCE
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
    ):
        yield batch.slice(start, end - start)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (piece_counts.cumsum() - piece_counts)[doc_indices]
    )
    end = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    offsets = np.append(0, (end - start).cumsum() * ids.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
