"""String helpers that handle all Unicode whitespace, not just the ASCII space."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    initcap,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}\N{EN QUAD}\N{EM QUAD}\N{EN SPACE}"
    "\N{EM SPACE}\N{THREE-PER-EM SPACE}\N{FOUR-PER-EM SPACE}\N{SIX-PER-EM SPACE}\N{FIGURE SPACE}"
    "\N{PUNCTUATION SPACE}\N{THIN SPACE}\N{HAIR SPACE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
    "\N{NARROW NO-BREAK SPACE}\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# Placeholders that spreadsheets and DataFrame libraries write for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def squeeze(text: Column) -> Column:
    """Trim a string and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def is_empty(text: Column) -> Column:
    """Check whether a string is null or empty. Never returns null."""
    return text.isNull() | (text == "")


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or whitespace-only. Never returns null."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def nullify_missing_tokens(
    value: Column, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace values that exactly match one of `tokens` with null."""
    return when(~value.isin(*tokens), value) if tokens else value


def normalize_name(name: Column) -> Column:
    """Normalize whitespace and title-case each run of cased letters: "o'dal  VEY" -> "O'Dal Vey".

    Returns null for null or empty names, and an empty string for whitespace-only names.
    """
    runs = regexp_extract_all(squeeze(name), lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return when(name != "", array_join(transform(runs, lambda run: initcap(run)), ""))
