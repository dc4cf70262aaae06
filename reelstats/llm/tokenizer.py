"""Byte-level BPE with a local rank file, safe for texts of any length."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import regex
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

#: Texts beyond this many characters are cut into parts of about this length before encoding.
PART_CHARS = 50_000

#: No match of the split pattern holds a white-space character after any other character, so
#: what stands before such a place never changes how the rest splits.
SAFE_CUT = regex.compile(r"(?<=[\p{L}\p{M}\p{N}\p{P}\p{S}])(?=[ \t\r\n])")

#: White space as the split pattern sees it, in runs too long for its look-ahead.
LONG_GAP = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def rank_path(folder: str | None = None, name: str = RANK_FILE) -> str:
    """The rank file in ``folder`` (default: the folder named by ``TOKENIZER_DIR``); every worker needs it there."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a whole text, equal to those of encoding it in one piece; special tokens are ordinary text."""
    if len(text) <= PART_CHARS:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    at = 0
    for gap in LONG_GAP.finditer(text):
        # Before another character the pattern leaves the gap's last white space to the next match.
        end = gap.end() - (gap.end() < len(text))
        ids += _encode_parts(encoding, text, at, gap.start())
        ids += encoding._encode_single_piece(text[gap.start() : end])
        at = end
    return ids + _encode_parts(encoding, text, at, len(text))


def _encode_parts(encoding: tiktoken.Encoding, text: str, at: int, end: int) -> list[int]:
    ids: list[int] = []
    while at < end:
        cut = SAFE_CUT.search(text, at + PART_CHARS, end) if at + PART_CHARS < end else None
        stop = cut.start() if cut else end
        ids += encoding.encode_ordinary(text[at:stop])
        at = stop
    return ids
