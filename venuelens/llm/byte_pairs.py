"""Fast encoders for byte-pair tokenizers that are defined by a ``tokenizers`` file.

The merges are handed to ``tiktoken``, which encodes several times faster.  Both libraries
merge the earliest learned pair first, so their ids are equal.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level vocabularies write bytes: printable ones as themselves, the others as the
# characters from U+0100 on, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {
    chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
# What the ``ByteLevel`` pre-tokenizer splits a text by.
_BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_WORD = "</w>"


def _ranks(definition: dict) -> dict[bytes, int]:
    """Ids by token bytes.  The end of a word is written as a space, which no word holds."""
    special = {t["content"] for t in definition["added_tokens"]}
    ends = definition["model"].get("end_of_word_suffix") == END_OF_WORD
    return {bytes(_BYTES[c] for c in (token.removesuffix(END_OF_WORD) if ends else token))
            + (b" " if ends and token.endswith(END_OF_WORD) else b""): number
            for token, number in definition["model"]["vocab"].items() if token not in special}


class TextEncoder:
    """Ids of whole texts for a byte-level tokenizer that keeps white space."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        pre = parsed["pre_tokenizer"]
        if parsed["normalizer"] or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or not pre["use_regex"]:
            raise ValueError("not a plain byte-level tokenizer")
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.encoding = tiktoken.Encoding("texts", pat_str=_BYTE_LEVEL, mergeable_ranks=_ranks(parsed),
                                          special_tokens=self.special)

    def ids(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4")
        return np.array(self.encoding.encode_ordinary(text), "<u4")


class WordEncoder:
    """Ids of single words for a lower-casing tokenizer whose tokens mark word ends.

    Words with characters other than ASCII and western European letters, and those that may
    hold a special token, go to ``tokenizers``, which knows the rules for their case and form.
    """

    PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\x09-\x0D\x20a-z0-9ß-öø-ÿ]+")
    OTHER = re.compile(r"[^\x00-\x7FÀ-ÖØ-öø-ÿ]|<\|")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_str(definition)
        ranks = _ranks(json.loads(definition))
        self.encode = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.ends_part = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_part[[number for token, number in ranks.items() if token.endswith(b" ")]] = True

    def ids(self, words: list[str]) -> dict[str, bytes]:
        """Little-endian unsigned 32-bit ids of each word."""
        plain, parts, counts, others = [], [], [0], []
        for word in words:
            if self.OTHER.search(word):
                others.append(word)
                continue
            low = word.lower()
            found = [low] if low.isalpha() else self.PARTS.findall(low)
            plain.append(word)
            parts += found
            counts.append(len(found))
        ids = np.array(self.encode(" ".join([*parts, ""])), "<u4")
        ends = np.concatenate([[0], np.flatnonzero(self.ends_part[ids]) + 1]) * 4
        cuts, data = ends[np.cumsum(counts)].tolist(), ids.tobytes()
        encoded = {word: data[a:b] for word, a, b in zip(plain, cuts, cuts[1:])}
        encoded.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(
            others, self.whole.encode_batch_fast(others, add_special_tokens=False)))
        return encoded


@lru_cache(1)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return TextEncoder(definition)
