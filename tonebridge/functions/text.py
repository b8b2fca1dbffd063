"""Review text cleaning and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation removed by both cleaning profiles. The saved models were trained without it.
PUNCTUATION = ".!/_,$%^*(+\"'~@#&—！，。？、￥…（）"

HAN_FIRST, HAN_LAST = 0x4E00, 0x9FA5
HAN = f"[{chr(HAN_FIRST)}-{chr(HAN_LAST)}]"
WHITE_SPACE = r"\p{IsWhite_Space}"

# Matches a run of letters and numbers, or any other single character except space, tab, CR and LF.
WORD = r"[\p{L}\p{N}]+|[^ \t\r\n]"


def strip_compact(text: Column | str) -> Column:
    """Remove punctuation and all whitespace, preserving the ASCII closing parenthesis."""
    return F.regexp_replace(text, f"[{PUNCTUATION}{WHITE_SPACE}]+", "")


def strip_spaced(text: Column | str) -> Column:
    """Remove punctuation, including the ASCII closing parenthesis, preserving whitespace."""
    return F.regexp_replace(text, f"[{PUNCTUATION})]+", "")


def tokenize_words(text: Column | str, pattern: str = WORD) -> Column:
    """Split text into word and punctuation tokens, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def tokenize_chars(text: Column | str) -> Column:
    """Return one token per code point that ``strip_spaced`` preserves, excluding ASCII spaces."""
    return F.regexp_extract_all(text, F.lit(f"[^ {PUNCTUATION})]"), 0)


def split_white_space(text: Column | str) -> Column:
    """Split text on runs of Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITE_SPACE}]+"), 0)


def first_han_run(token: Column | str) -> Column:
    """Return the token's first run of common Han characters, or an empty string if there is none."""
    return F.regexp_extract(token, f"{HAN}+", 0)


def first_gloss(glosses: Column | str) -> Column:
    """Return the untrimmed text before the first ASCII comma. Glossaries list the primary gloss first."""
    return F.substring_index(glosses, ",", 1)


def is_non_empty(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty."""
    column = F.col(text) if isinstance(text, str) else text
    return column.isNotNull() & (column != "")


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a double, or return null. A plain cast would also accept ``NaN`` and ``3d``."""
    return F.when(
        text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"),
        text.try_cast("double"),
    )
