"""Scalar column expressions over text, all built from Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from raqim.functions import patterns


def strip_space(col: Column | str) -> Column:
    """Remove Unicode white space (and U+001C..U+001F) at both ends."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(patterns.WHITE_SPACE_CHARS))


def strip_quotes(col: Column | str) -> Column:
    """Remove every leading and trailing double quote."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit('"'))


def clean_text(col: Column | str) -> Column:
    """Trim white space, then wrapping quotes; white space inside the quotes stays."""
    return strip_quotes(strip_space(col))


def all_matches(col: Column | str, pattern: str) -> Column:
    """Every non-overlapping match of ``pattern``, leftmost first (group 0)."""
    return F.regexp_extract_all(F.col(col) if isinstance(col, str) else col, F.lit(pattern), F.lit(0))


def tokens(col: Column | str) -> Column:
    """Maximal runs of non-white-space characters; case and punctuation kept."""
    return all_matches(col, patterns.TOKEN)


def sentence_matches(col: Column | str) -> Column:
    """Terminated sentences, untrimmed; an unterminated tail is dropped."""
    return all_matches(col, patterns.SENTENCE)


def elongation_matches(col: Column | str) -> Column:
    """Arabic words with one character three or more times in a row."""
    return all_matches(col, patterns.ELONGATED)


def dual_matches(col: Column | str) -> Column:
    """Arabic words ending in a dual suffix (alef-noon or yeh-noon)."""
    return all_matches(col, patterns.DUAL)


def bigrams(token_array: Column | str) -> Column:
    """Adjacent token pairs of an array, each written as 'first second'."""
    arr = F.col(token_array) if isinstance(token_array, str) else token_array
    pairs = F.greatest(F.size(arr) - 1, F.lit(0))
    return F.zip_with(
        F.slice(arr, 1, pairs),
        F.slice(arr, 2, pairs),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )


def ratio_half_up(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """numerator/denominator of two counts, rounded half-up in exact integer
    arithmetic; 0.0 when the denominator is 0."""
    scale = 10**places
    num = numerator.cast("long")
    den = denominator.cast("long")
    rounded = F.floor((num * (2 * scale) + den) / (den * 2)).cast("double") / scale
    return F.when(den == 0, F.lit(0.0)).otherwise(rounded)


def round_half_up(value: Column, places: int = 4) -> Column:
    """Round a double half-up at ``places`` decimals (Spark's decimal rounding)."""
    return F.round(value, places)
