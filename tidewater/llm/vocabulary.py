"""Byte-level vocabularies: files of base64 tokens and ranks, and the pattern that parts a text into pieces."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

import numpy as np
import regex

#: Contractions, then letters, digits or other signs with at most one space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for ASCII texts, which Python's own module parts twice as fast.
ASCII_PATTERN = r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\r0-9A-Za-z]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"


def splitter() -> Callable[[str], list[str]]:
    """A function that parts a text into the pieces of ``SPLIT_PATTERN``."""
    plain, every = re.compile(ASCII_PATTERN).findall, regex.compile(SPLIT_PATTERN).findall
    return lambda text: plain(text) if text.isascii() else every(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their merge ranks, which are their ids too."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]) -> Callable[[str], np.ndarray]:
    """Ids of a whole text by the tiktoken library, without special tokens."""
    import tiktoken

    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: np.array(encoding.encode_ordinary(text), np.int64)
