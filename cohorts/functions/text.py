"""Text normalization and formatting that must be consistent between the app and the batch jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def default_if_empty(text: Column, default: str) -> Column:
    """Return ``text``, or ``default`` if it is null or empty."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def slug(text: Column | str, default: str = "group") -> Column:
    """Slugify ``text`` into lowercase alphanumeric runs separated by single underscores."""
    underscored = F.regexp_replace(text, r"[^\p{L}\p{N}]+", "_")
    # Lowercasing must be context-independent, but ``lower`` turns a word-final Σ into ς.
    lowercased = F.lower(F.translate(underscored, "Σ", "σ"))
    return default_if_empty(F.btrim(lowercased, F.lit("_")), default)


def format_decimal(number: Column | str, decimals: int) -> Column:
    """Format ``number`` to ``decimals`` decimal places with no thousands separator. Nulls become ``nan``."""
    # Java's formatter treats the double nearest to half a unit in the last decimal place as an exact tie.
    half_unit = float(f"5e-{decimals + 1}")
    value = F.coalesce(
        F.when(
            F.abs(number) == half_unit, F.signum(number) * round(half_unit, decimals)
        ),
        number,
    )
    return F.coalesce(
        F.translate(F.format_number(value, decimals), ",", ""), F.lit("nan")
    )
