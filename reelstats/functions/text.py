"""Tokenisation of free text, as column expressions that stay inside the JVM.

Two tokenisers are offered:

* raw: split at every single space character, keeping case, punctuation and empty
  tokens (two adjacent spaces, or a leading or trailing space, yield ``''``).
* normalised: delete every character that is not a Unicode letter, a Unicode number,
  an underscore or white space (``don't`` -> ``dont``), lower-case by Unicode rules, then
  split on runs of white space and drop empty tokens.

Java's ``\\s`` and ``\\w`` are ASCII-only by default, so the classes are spelled out with
Unicode properties instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for tokenising: tab through carriage return, the information separators
# U+001C to U+001F, next line U+0085 and every Unicode separator (category Z, which
# includes the no-break space U+00A0).
WHITESPACE_CLASS = r"\t-\r\x{1C}-\x{1F}\x{85}\p{Z}"

# Characters deleted before splitting: anything not a letter, number, underscore or white space.
PUNCTUATION_PATTERN = r"[^\p{L}\p{N}_" + WHITESPACE_CLASS + r"]"

WHITESPACE_RUN = "[" + WHITESPACE_CLASS + "]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: Column | str) -> Column:
    """Delete punctuation and lower-case; white space is kept for splitting."""
    return F.lower(F.regexp_replace(_col(text), PUNCTUATION_PATTERN, ""))


def normalized_words(text: Column | str) -> Column:
    """Array of normalised words of a line, in order, with no empty entries."""
    parts = F.split(normalize_text(text), WHITESPACE_RUN, -1)
    return F.filter(parts, lambda w: w != F.lit(""))


def raw_tokens(text: Column | str) -> Column:
    """Array of the tokens between single spaces, empty tokens included."""
    return F.split(_col(text), " ", -1)
