"""Split texts into the pre-tokens that byte-level BPE encodes independently.

The result matches PRETOKEN_PATTERN. It is vectorised over whole batches using the classes of adjacent
characters, which is several times faster than matching one pre-token at a time.
"""

import sys
from functools import cache

import numpy as np
import tiktoken

from lendmart.llm.arrays import Ragged

# The split pattern of the public byte-level vocabularies, and the contraction suffixes it matches after an apostrophe.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@cache
def _code_point_classes() -> np.ndarray:
    """Classify every code point using tiktoken's own matcher, since newer Unicode versions add letters."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = (
        code_points[(code_points < 0xD800) | (code_points > 0xDFFF)]
        .tobytes()
        .decode("utf-32-le")
    )
    classes = np.full(1 << 21, _OTHER, np.uint8)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(matcher.encode_ordinary(characters)).decode()
        classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Return the character class for each byte. ``data`` is UTF-8 followed by three padding bytes."""
    class_lookup = _code_point_classes()
    classes = class_lookup[:256].take(data)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = (
        2
        + (data[lead_positions] >= 0xE0)
        + (data[lead_positions] >= 0xF0).astype(np.int64)
    )
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = data[starts].astype(np.int64) & (0x7F >> width)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        classes[starts[:, None] + np.arange(width)] = class_lookup[code_points, None]
    return classes


def pretoken_bounds(texts: Ragged) -> np.ndarray:
    """Return each pre-token's start offset in ``texts.values``, then the final end. No pre-token spans two texts."""
    size = len(texts.values)
    data = np.concatenate([texts.values, np.zeros(3, np.uint8)])
    classes = _byte_classes(data)
    is_text_start = np.zeros(len(data), bool)
    is_text_start[texts.offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run if more text follows. A space attaches to the next pre-token.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _SPACE) & is_boundary[1:] & ~is_text_start[1:]
    )
    is_boundary[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    for _ in range(2):
        last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
    is_boundary[last_whitespace] = True

    # A pre-token that starts with an apostrophe includes a following contraction suffix, but no further letters.
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[is_boundary[apostrophes]]
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == letter) & ~is_text_start[matches + offset]
            ]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_boundary[: size + 1])
