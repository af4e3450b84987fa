"""Ids of a tokenizer whose tokens end at word ends, with a memory for words already seen."""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: Words whose ids a task remembers; then it starts anew.
REMEMBERED = 1 << 19
#: Marks the end of a word while merging.
END = "\0"
#: ASCII but for the end mark, and the letters of Latin-1: all versions of Unicode compose, lower-case and part these alike.
PLAIN = regex.compile("[\x01-\x7fÀ-ÖØ-öø-ÿ]*")


def _alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with: visible Latin-1 signs as they are, the rest from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordIds(dict):
    """Words and their ids as little-endian 32-bit integers, worked out when first asked for.

    Of ``PLAIN`` words tiktoken runs the merges, which gives the same ids as the tokenizers library
    much faster.  That library itself encodes all others, since its tables decide how their signs
    are composed, lower-cased and parted.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        special = {t["content"] for t in described["added_tokens"]}
        suffix, letters, ranks = described["model"]["end_of_word_suffix"], _alphabet(), {}
        for token, rank in described["model"]["vocab"].items():
            if token not in special:
                body = token.removesuffix(suffix)
                ranks[bytes(letters[c] for c in body) + END.encode() * (body != token)] = rank
        self.merge = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.parts = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall

    def __missing__(self, word: str) -> bytes:
        if not PLAIN.fullmatch(word):
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        else:
            pieces = self.parts(word.lower())
            found = self.merge(END.join(pieces) + END) if pieces else ()
        self[word] = ids = array("I", found).tobytes()
        return ids


def word_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function that gives the token ids of whole texts by the tokenizer file at ``path``, without special tokens.

    Special tokens' names in a text are ordinary text.  Words never reach over white space, so each
    distinct word between blanks is encoded once and remembered for as long as the function lives.
    """
    known = WordIds(path)

    def encode(text: str) -> np.ndarray:
        if len(known) > REMEMBERED:
            known.clear()
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4")

    return encode
