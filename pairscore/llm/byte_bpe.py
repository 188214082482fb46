"""Byte-level BPE from a ``tokenizers`` file, encoded straight from the ranks of its pieces."""

from __future__ import annotations

import json
from functools import cache

import tiktoken

#: Where a text may be cut before merging: contractions, words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else the next one from U+0100."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(0x100 + i): b for i, b in enumerate(others)}


@cache
def pieces(definition: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of the file's pieces, as bytes, and of its special tokens."""
    file, letters = json.loads(definition), byte_letters()
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    return {bytes(letters[c] for c in piece): i for piece, i in file["model"]["vocab"].items() if piece not in special}, special


@cache
def encoding(definition: str) -> tiktoken.Encoding:
    """An encoder that gives the ids of the ``tokenizers`` file ``definition``, whose pieces are numbered in order of merging."""
    ranks, special = pieces(definition)
    return tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
