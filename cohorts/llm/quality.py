"""Filter documents line by line, and reject those that lose too much text or are too short or repetitive."""

from collections import Counter
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorts.functions.frames import with_column_no_pushdown
from cohorts.llm.documents import (
    SYMBOLS,
    WORD_PATTERN,
    apply_text_udf,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_REMOVED_FRACTION = 0.3
REPEAT_WINDOW = 8

# Terminal punctuation followed by whitespace or the end of the line, or from a script written without spaces.
SENTENCE_END_PATTERN = r"""[.!?…؟۔।։።]["'’”»)\]]*(\s|$)|[。！？]"""
# Markup characters and repeated exclamation or question marks.
NOISE_PATTERN = r"[#*$%&<>{}^~]+|[!?]{2,}"
MAX_NOISE_FRACTION = 0.1

# Separators between menu or breadcrumb entries, and link texts that appear alone on a line.
MENU_SEPARATOR_PATTERN = r"[|•·›]|\s[>»/]\s"
MAX_MENU_ENTRY_CHARS = 30
LINK_TEXTS = (
    "back to top",
    "click here",
    "home",
    "learn more",
    "log in",
    "main menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases from legal notices, banners and placeholders. Long lines that contain one are treated as prose.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)
MAX_NOTICE_CHARS = 200

LineRule = Callable[[Column], Column]


def is_navigation(line: Column) -> Column:
    """Check whether the line is a menu of short delimited entries, or a common link text."""
    num_entries = F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)) + 1
    is_menu = (num_entries >= 3) & (
        F.length(line) / num_entries <= MAX_MENU_ENTRY_CHARS
    )
    return is_menu | _restrict_to_short_lines(
        line, line.rlike(rf"(?i)^\P{{L}}*({'|'.join(LINK_TEXTS)})\P{{L}}*$")
    )


def is_boilerplate(line: Column) -> Column:
    """Check whether the line is short and contains a boilerplate phrase."""
    return _restrict_to_short_lines(
        line, F.lower(line).rlike("|".join(BOILERPLATE_PHRASES))
    )


def is_badly_punctuated(line: Column) -> Column:
    """Check whether the line has no sentence-ending punctuation, or has too many noise characters."""
    noise_chars = F.length(line) - F.length(F.regexp_replace(line, NOISE_PATTERN, ""))
    return ~line.rlike(SENTENCE_END_PATTERN) | (
        (noise_chars > 2) & (noise_chars > MAX_NOISE_FRACTION * F.length(line))
    )


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_removed_fraction: float = MAX_REMOVED_FRACTION,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add the cleaned text, quality metrics and a ``kept`` flag. Requires no shuffle.

    - ``clean_text`` omits the lines that fail any of ``rules``; blank lines are always kept.
      ``n_<rule>_lines`` counts removed lines by the first rule they fail, and ``lost_share`` is the
      fraction of characters removed, excluding newlines.
    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
      one) and ``n_repeat_words`` (words covered by a repeated 8-gram) describe the original text.
    - ``base_failed`` is true if the text has fewer than ``min_words`` words, or more than
      ``max_repeat_percent`` percent repeated words.
    - ``kept`` is true if ``base_failed`` is false and ``lost_share`` is at most ``max_removed_fraction``.

    A null text is treated as empty, and is not kept. Each row is evaluated independently on its full text,
    so duplicate rows and null ids are preserved, and empty input gives empty output. The output columns
    overwrite any with the same name.
    """

    def label_line(line: Column) -> Column:
        rule_matches = [F.when(rule(line), name) for name, rule in rules.items()]
        failed_rule = F.coalesce(*rule_matches, F.lit(None).cast("string"))
        return F.struct(
            line.alias("text"),
            F.when(line.rlike(WORD_PATTERN), failed_rule).alias("rule"),
        )

    def count_chars(lines: Column) -> Column:
        return F.aggregate(
            lines,
            F.lit(0).cast("long"),
            lambda total, line: total + F.length(line["text"]),
        )

    def count_failed_lines(rule: str) -> Column:
        return F.size(F.filter(lines_col, lambda line: line["rule"] == rule)).cast(
            "long"
        )

    lines_col = unique_column_name(docs, "lines")
    stats_schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    docs_with_stats = with_struct_fields(
        docs, apply_text_udf(lambda: _compute_text_stats, stats_schema)
    )
    removed_chars = count_chars(
        F.filter(lines_col, lambda line: line["rule"].isNotNull())
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    output_exprs = {
        "clean_text": F.array_join(
            F.filter(lines_col, lambda line: line["rule"].isNull())["text"], "\n"
        ),
        **{f"n_{rule}_lines": count_failed_lines(rule) for rule in rules},
        "lost_share": removed_chars
        / F.greatest(count_chars(F.col(lines_col)), F.lit(1)),
        "base_failed": (F.col("n_words") < min_words) | is_repetitive,
    }
    passes_checks = ~F.col("base_failed") & (
        F.col("lost_share") <= max_removed_fraction
    )
    docs_with_lines = with_column_no_pushdown(
        docs_with_stats,
        lines_col,
        F.transform(F.split(text_or_empty(), "\n"), label_line),
    )
    return (
        docs_with_lines.withColumns(output_exprs)
        .withColumn("kept", passes_checks)
        .drop(lines_col)
    )


def _restrict_to_short_lines(line: Column, condition: Column) -> Column:
    return (F.length(line) <= MAX_NOTICE_CHARS) & condition


def _compute_text_stats(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(b"".join(words).decode(errors="replace"))
    num_symbols = len(text) - len(text.translate(None, SYMBOLS.encode()))
    return (
        len(words),
        word_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams. Hashes only select candidates, which are then compared exactly."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    hash_powers = np.int64(1_000_003) ** np.arange(REPEAT_WINDOW)
    hashes = np.convolve(
        np.fromiter(map(hash, words), np.int64, len(words)), hash_powers, "valid"
    )
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    candidate_starts = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
    ngram_counts = Counter(
        b" ".join(words[start : start + REPEAT_WINDOW]) for start in candidate_starts
    )
    repeated_starts = [
        start
        for start in candidate_starts
        if ngram_counts[b" ".join(words[start : start + REPEAT_WINDOW])] > 1
    ]
    return int(np.minimum(np.diff([*repeated_starts, len(words)]), REPEAT_WINDOW).sum())
