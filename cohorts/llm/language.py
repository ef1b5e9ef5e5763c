"""Compression-based language identification: a text compresses best with a dictionary of its own language."""

from collections.abc import Mapping

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorts.functions.frames import collect_bounded
from cohorts.functions.ranking import top_n_per_group, uniform
from cohorts.llm.documents import (
    TextProcessor,
    apply_text_udf,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_MARGIN = 0.01
# Compress in blocks; otherwise, in a long text, matches against earlier content would outweigh the dictionary.
BLOCK_BYTES = 4096

_EXTRA_SAMPLE_ROWS = 100
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
# Without padding, the compressor would store short texts uncompressed and skip the last word of every text.
_PADDING = b" " * 64


def train_language_dictionaries(
    docs: DataFrame,
    sample_rows: int = 1024,
    excerpt_chars: int = 512,
    dictionary_bytes: int = 2**18,
    seed: int = 42,
) -> dict[str, bytes]:
    """Build a raw-content dictionary of at most ``dictionary_bytes`` per ``lang``, most common language first.

    Each dictionary is built from a bounded sample: at most ``sample_rows`` distinct excerpts per language,
    each ``excerpt_chars`` characters from the middle of a randomly sampled text. Rows with a null ``lang`` or
    no letters in ``text`` are ignored. If such texts or duplicates leave fewer than half of ``sample_rows``,
    the language is resampled at a higher rate, so a single usable text is always enough to get a dictionary.
    Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(
        "doc_id",
        F.col("lang").cast("string").alias("lang"),
        text_or_empty().alias("text"),
    )
    labelled = labelled.filter("lang IS NOT NULL")
    counts = dict(
        collect_bounded(labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )

    target_rows = sample_rows + _EXTRA_SAMPLE_ROWS
    fractions = {
        lang: target_rows / counts[lang]
        for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))
    }
    samples: dict[str, list[str]] = {}
    while fractions:
        samples |= _sample_excerpts(
            labelled, fractions, sample_rows, excerpt_chars, seed
        )
        undersampled = [
            lang
            for lang, fraction in fractions.items()
            if fraction < 1 and 2 * len(samples[lang]) < sample_rows
        ]
        fractions = {
            lang: fractions[lang] * target_rows / max(len(samples[lang]), 1)
            for lang in undersampled
        }
    return {
        lang: _normalize_text(" ".join(excerpts))[:dictionary_bytes]
        for lang, excerpts in samples.items()
        if excerpts
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, based only on the full ``text``. Requires no shuffle.

    The prediction is the language whose dictionary compresses the text's lowercased words best; ties
    go to the earlier dictionary. The score, from 0 to 1, is the fraction of bytes saved relative to the
    runner-up, or 1 if there is none. Predictions scoring below ``min_margin`` are rejected: the text is too
    short to classify, or matches none of the languages.

    A text that is null or has no letters is labelled ``und``, scored 0 and rejected, as is every text when
    ``dictionaries`` is empty. Duplicate rows and null ids are preserved, and empty input gives empty output.
    The three output columns overwrite any with the same name.
    """
    dictionaries = dict(dictionaries)

    def make_classifier() -> TextProcessor:
        compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries.items()
        }

        def classify(raw: bytes) -> tuple[str, float, bool]:
            text = raw.decode(errors="replace")
            if not compressors or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, True
            normalized = _normalize_text(text)
            sizes = {
                lang: _compressed_size(normalized, compressor)
                for lang, compressor in compressors.items()
            }
            best_lang, *other_langs = sorted(sizes, key=sizes.get)
            margin = (
                1 - sizes[best_lang] / sizes[other_langs[0]] if other_langs else 1.0
            )
            return best_lang, margin, margin < min_margin

        return classify

    return with_struct_fields(
        docs,
        apply_text_udf(
            make_classifier, "lang_pred string, score double, rejected boolean"
        ),
    )


def _sample_excerpts(
    labelled: DataFrame,
    fractions: Mapping[str, float],
    sample_rows: int,
    excerpt_chars: int,
    seed: int,
) -> dict[str, list[str]]:
    """Sample up to ``sample_rows`` distinct excerpts for each language in ``fractions``, ordered by random draw.

    The sampling filter keeps only slightly more rows than needed, so the letter regex and the shuffle are cheap.
    """
    fraction = F.try_element_at(
        F.map_from_arrays(F.lit(list(fractions)), F.lit(list(fractions.values()))),
        "lang",
    )
    sampled = labelled.withColumn("draw", uniform(seed, "doc_id", "text")).filter(
        F.col("draw") < fraction
    )
    excerpt_start = (
        F.greatest(((F.length("text") - excerpt_chars) / 2).cast("int"), F.lit(0)) + 1
    )
    excerpt = F.make_valid_utf8(
        F.substring("text", excerpt_start, excerpt_chars)
    ).alias("excerpt")
    distinct_excerpts = (
        sampled.filter(F.col("text").rlike(r"\p{L}"))
        .groupBy("lang", excerpt)
        .agg(F.min("draw").alias("draw"))
    )

    samples = {lang: [] for lang in fractions}
    top_excerpts = top_n_per_group(
        distinct_excerpts, ["lang"], ["draw", "excerpt"], sample_rows
    )
    for _, lang, text in sorted(
        top_excerpts.select("rank", "lang", "excerpt").collect()
    ):
        samples[lang].append(text)
    return samples


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and collapse runs of ASCII non-letters into single spaces.

    Case, digits and markup carry no language signal, but would cause spurious matches.
    """
    return b" ".join(
        text.lower().encode().translate(_ASCII_NON_LETTERS_TO_SPACE).split()
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a zstd compressor that uses ``content`` as its dictionary.

    The minimum match is only four bytes, since languages differ in their syllables and short words.
    """
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=20,
        hash_log=17,
        chain_log=16,
        search_log=2,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(data: bytes, compressor: zstandard.ZstdCompressor) -> int:
    blocks = (
        data[start : start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)
    )
    return sum(len(compressor.compress(b" " + block + _PADDING)) for block in blocks)
