"""Column expressions shared by the jobs; all are built-in Spark SQL functions."""

from reelstats.functions.hashing import split_hash, fold_of, HASH_SPACE
from reelstats.functions.parsing import (
    strip_one_cr,
    strict_decimal,
    strict_long,
    trim_chars,
)
from reelstats.functions.text import normalized_words, raw_tokens

__all__ = [
    "HASH_SPACE",
    "fold_of",
    "normalized_words",
    "raw_tokens",
    "split_hash",
    "strict_decimal",
    "strict_long",
    "strip_one_cr",
    "trim_chars",
]
