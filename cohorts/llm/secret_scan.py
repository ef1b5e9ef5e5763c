"""Detect and redact credentials using known formats and sliding-window Shannon entropy.

All logic is built from per-row column expressions, so a scan needs no shuffle or Python UDF.
"""

import codecs
import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorts.llm.documents import text_or_empty, with_struct_fields


@dataclass(frozen=True)
class SecretFormat:
    """A known credential format.

    The credential is capture ``group`` of ``pattern``. It must end the match and have at least ``min_length``
    characters. ``hint`` is a cheaper prefilter regex that must match every text that ``pattern`` matches.
    """

    kind: str
    pattern: str
    group: int
    min_length: int
    hint: str | None = None


@dataclass(frozen=True)
class CharacterClass:
    """Entropy detection settings for an ASCII ``alphabet``.

    A run of these characters is flagged if any window of length ``window`` has at least ``min_entropy``
    bits per character.
    """

    alphabet: str
    window: int
    min_entropy: float

    @property
    def pattern(self) -> str:
        """Regex matching maximal runs of the alphabet that are at least ``window`` characters long."""
        char_pattern = f"[{re.escape(self.alphabet)}]"
        return f"(?<!{char_pattern}){char_pattern}{{{self.window},}}+"


SECRET_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        hint="[PSTApsta](?i:assw|ecret|oken|pi_?key)",
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{16,}", group=0, min_length=20),
    SecretFormat("hex", "[0-9a-f]{24,}", group=0, min_length=24),
)
ENTROPY_KIND = "entropy"

# Hexadecimal, Base32 and Base64 (standard and URL-safe). Each threshold is slightly below the
# entropy of a random window of its class.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=24, min_entropy=3.0),
    CharacterClass(string.ascii_uppercase + "234567", window=24, min_entropy=3.7),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=24, min_entropy=4.1
    ),
)

# Common false positives: strings that look random but are not secrets.
ALLOW_LIST = (
    # UUIDs.
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Words, numbers, camel-case names, and paths or slugs made of them.
    r"^[+/_-]*+(?:(?:[A-Z]++(?![a-z])|[a-z]*+(?:[A-Z][a-z]{2,}+)*+)[0-9]*+(?:[+/_-]++|$))++$",
    # Placeholders and sequential letters or digits.
    r"(?i)example|sample|placeholder|dummy|xxxxxx|abcdefgh|01234567|12345678",
    # Subresource Integrity hashes in web pages and lock files.
    r"^sha(1|256|384|512)-",
)

REDACTED = "[REDACTED]"

# Entropy terms are summed as fixed-point integers so that sliding the window does not accumulate rounding error.
_FIXED_POINT_SCALE = 2**32


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every finding in the full ``text``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Findings are sorted by start, then
    by kind in ``SECRET_FORMATS`` order with ``entropy`` last. Findings of different kinds may overlap. An
    entropy finding covers the entire run in which a window reached its class's threshold, and is suppressed
    if an ``allow_list`` regex matches within that run. Known-format findings are never suppressed. They cover
    only the credential, unless ``whole_matches`` is set to include its prefix, such as ``token=``.

    Rows are scanned independently, so duplicate rows and null ids are preserved, and empty input gives empty
    output. Null or empty texts have no findings. An existing ``secrets`` column is overwritten.
    """
    return with_struct_fields(
        docs,
        F.struct(
            _find_secret_spans(
                text_or_empty(), classes, allow_list, whole_matches
            ).alias("secrets")
        ),
    )


def redact_secrets(
    docs: DataFrame,
    marker: str = REDACTED,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with ``marker``, merging overlapping or adjacent spans.

    All rows and other columns are preserved. Null texts and texts without findings are unchanged.
    """
    text = F.col("text").cast("string")

    def redact_spans(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, F.array_join(_split_around_spans(text, spans), marker)
        ).otherwise(text)

    return with_struct_fields(
        docs,
        F.struct(
            _let(
                _find_secret_spans(text_or_empty(), classes, allow_list), redact_spans
            ).alias("text")
        ),
    )


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum window entropy of ``run`` in bits per character, or null if it is shorter than a window.

    For a window of size w with character counts c, the entropy is log2(w) - sum(c * log2(c)) / w.
    Each step changes only two counts, so the sum is updated incrementally instead of being recomputed.
    """
    window = char_class.window
    terms = [
        round(count * math.log2(max(count, 1)) * _FIXED_POINT_SCALE)
        for count in range(window + 1)
    ]
    deltas = F.array(
        *(
            F.lit(next_term - term).cast("long")
            for term, next_term in zip(terms, terms[1:])
        )
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"),
            total.cast("long").alias("total"),
            min_total.cast("long").alias("lowest"),
        )

    def find_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, pos: Column) -> Column:
            entering = symbols[pos]
            leaving = F.get(symbols, pos - window)
            counts = acc["counts"]

            def update_count(count: Column, symbol: Column) -> Column:
                return (
                    count
                    + (symbol == entering).cast("int")
                    - symbol.eqNullSafe(leaving).cast("int")
                )

            added = deltas[counts[entering]]
            removed = F.when(pos >= window, deltas[counts[leaving] - 1]).otherwise(0)
            total = acc["total"] + F.when(entering == leaving, 0).otherwise(
                added - removed
            )
            min_total = F.least(acc["lowest"], F.when(pos >= window - 1, total))
            return make_state(F.transform(counts, update_count), total, min_total)

        initial_state = make_state(
            F.array_repeat(F.lit(0), len(char_class.alphabet)), F.lit(0), F.lit(None)
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        )["lowest"]

    def encode_symbols(run_bytes: Column) -> Column:
        def get_symbol(pos: Column) -> Column:
            return (
                F.instr(
                    F.lit(char_class.alphabet),
                    F.substring(run_bytes, pos, 1).cast("string"),
                )
                - 1
            )

        return F.transform(F.sequence(F.lit(1), F.length(run_bytes)), get_symbol)

    return math.log2(window) - _let(
        _let(run.cast("binary"), encode_symbols), find_min_total
    ) / (window * _FIXED_POINT_SCALE)


def _find_secret_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    whole_matches: bool = False,
) -> Column:
    kinds = F.lit([*(fmt.kind for fmt in SECRET_FORMATS), ENTROPY_KIND])

    def find_format_spans(rank: int, fmt: SecretFormat) -> Column:
        def is_long_enough(match: Column) -> Column:
            credential = (
                F.regexp_extract(match, fmt.pattern, fmt.group)
                if whole_matches
                else match
            )
            return F.length(credential) >= fmt.min_length

        spans = _find_match_spans(
            text, fmt.pattern, 0 if whole_matches else fmt.group, rank, is_long_enough
        )
        return _prefilter_by_pattern(text, fmt.hint or fmt.pattern, spans)

    def find_entropy_spans(char_class: CharacterClass) -> Column:
        def is_likely_secret(run: Column) -> Column:
            is_allowed = (
                run.rlike("|".join(f"(?:{pattern})" for pattern in allow_list))
                if allow_list
                else F.lit(False)
            )
            return F.when(is_allowed, False).otherwise(
                max_window_entropy(run, char_class) >= char_class.min_entropy
            )

        spans = _find_match_spans(
            text, char_class.pattern, 0, len(SECRET_FORMATS), is_likely_secret
        )
        return _prefilter_by_pattern(text, char_class.pattern, spans)

    def deduplicate_sorted(spans: Column) -> Column:
        return F.filter(
            spans, lambda span, index: ~span.eqNullSafe(F.get(spans, index - 1))
        )

    def make_finding(span: Column) -> Column:
        return F.struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    span_arrays = [
        find_format_spans(rank, fmt) for rank, fmt in enumerate(SECRET_FORMATS)
    ]
    if classes:
        union_class = CharacterClass(
            "".join(c.alphabet for c in classes), min(c.window for c in classes), 0
        )
        span_arrays.append(
            _prefilter_by_pattern(
                text, union_class.pattern, F.concat(*map(find_entropy_spans, classes))
            )
        )
    return F.transform(
        _let(F.sort_array(F.concat(*span_arrays)), deduplicate_sorted), make_finding
    )


def _prefilter_by_pattern(text: Column, pattern: str, spans: Column) -> Column:
    """Evaluate ``spans`` only if ``text`` matches ``pattern``. Most texts have no secrets and need just this check."""
    return F.when(text.rlike(pattern), spans).otherwise(F.array())


def _find_match_spans(
    text: Column,
    pattern: str,
    group: int,
    rank: int,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return ``start``, ``rank`` and ``end`` for each value of capture ``group`` that satisfies ``predicate``.

    Matches are leftmost and non-overlapping. Spark returns the matched text but not its position, so offsets
    are computed from the cumulative lengths of gaps and matches.
    """
    gaps = F.split(text, pattern)
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    lengths = F.array_compact(
        F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
    )

    def make_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.when(
            predicate(value),
            F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")),
        )

    spans = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), group),
        _prefix_scan(lengths, lambda a, b: a + b),
        make_span,
    )
    return F.array_compact(spans)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the substrings of ``text`` before, between and after ``spans``, which must be sorted by start.

    Slicing uses UTF-32 for constant-time offset lookup; with UTF-8, each slice would rescan the text.
    """
    starts = F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0)
    ends = F.array_append(spans["start"], F.length(text))
    gaps = F.filter(
        F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(
                start.alias("start"), (end - start).alias("length")
            ),
        ),
        lambda gap, index: (gap["length"] > 0)
        | (index == 0)
        | (index == F.size(spans)),
    )

    def extract_gap(utf32: Column, gap: Column) -> Column:
        gap_bytes = F.substring(utf32, 4 * gap["start"] + 1, 4 * gap["length"])
        # The decoder strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

    return _let(
        F.encode(F.make_valid_utf8(text), "UTF-32"),
        lambda utf32: F.transform(gaps, lambda gap: extract_gap(utf32, gap)),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine``. Doubling the stride keeps it O(n log n)."""

    def apply_level(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, index: F.coalesce(combine(x, F.get(acc, index - stride)), x)
        )

    def get_levels(array: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))

    return _let(
        values, lambda array: F.aggregate(get_levels(array), array, apply_level)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), body)[0]
