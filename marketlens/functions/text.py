"""Column expressions for text: cleaning, tokens and n-grams.

All of them are built-in Spark expressions (regular expressions and higher-order array
functions), so they run inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An HTML-like tag: '<', then anything but '>' or a new line, then '>'.
TAG_PATTERN = r"<[^>\n]*>"
# A run of characters that are not Unicode letters, Unicode digits or '_'.
NON_WORD_PATTERN = r"[^\p{L}\p{N}_]+"
ASCII_DIGIT_PATTERN = r"[0-9]"
SPACE_RUN_PATTERN = r" {2,}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Normalise free text the way every text column of the project is cleaned.

    In order: tags become a space, runs of non-word characters become a space, ASCII digits
    are deleted, runs of spaces collapse to one, and the result is lower-cased. There is no
    trimming, so the result may start or end with one space. NULL stays NULL.
    """
    out = F.regexp_replace(_col(text), TAG_PATTERN, " ")
    out = F.regexp_replace(out, NON_WORD_PATTERN, " ")
    out = F.regexp_replace(out, ASCII_DIGIT_PATTERN, "")
    out = F.regexp_replace(out, SPACE_RUN_PATTERN, " ")
    return F.lower(out)


def spec_text(specifications: Column | str) -> Column:
    """Concatenate every attribute value of a specifications array and clean the result.

    Values are joined with no separator. A NULL array, a NULL attributes list or an
    attribute without a value makes the whole result ''.
    """
    values = F.flatten(F.transform(
        _col(specifications),
        lambda s: F.transform(s["attributes"], lambda a: a["value"]),
    ))
    broken = values.isNull() | F.exists(values, lambda v: v.isNull())
    return F.when(broken, F.lit("")).otherwise(clean_text(F.array_join(values, "")))


def tokens(text: Column | str) -> Column:
    """Split at every single space, keeping empty tokens ('' is one empty token)."""
    return F.split(_col(text), " ", -1)


def whitespace_tokens(text: Column | str) -> Column:
    """Split trimmed text at runs of white space; '' and blank text give no token."""
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"\s+", -1))


def ngrams(token_array: Column | str, n: int) -> Column:
    """Space-joined runs of n consecutive tokens; empty when there are fewer than n.

    Built by zipping n shifted slices of the array, which stays a tight loop in generated
    code (a per-position `slice` allocates an array for every n-gram and is several times
    slower).
    """
    t = _col(token_array)
    if n == 1:
        return t
    k = F.size(t) - F.lit(n - 1)
    grams = F.slice(t, 1, k)
    for j in range(2, n + 1):
        grams = F.zip_with(grams, F.slice(t, j, k), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(k >= 1, grams).otherwise(F.array().cast("array<string>"))
