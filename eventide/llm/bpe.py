"""Encoding texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
from functools import cache

import numpy as np
import tiktoken

#: How byte-level BPE cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file or a tokenizer's ``.json``."""
    with open(path, "rb") as lines:
        if path.endswith(".tiktoken"):
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        vocabulary = json.load(lines)
    # The file writes bytes that are no visible character as the characters from 256 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"] for token in vocabulary["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, token)): i
            for token, i in vocabulary["model"]["vocab"].items() if token not in special}


def read_added(path: str) -> dict[str, int]:
    """Tokens that a tokenizer's ``.json`` adds to its vocabulary; a rank file has none."""
    if path.endswith(".tiktoken"):
        return {}
    with open(path, "rb") as file:
        tokens = json.load(file)["added_tokens"]
    for token in tokens:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"{path}: cannot match {token['content']!r} by word or with the space around it")
    return {token["content"]: token["id"] for token in tokens}


class TextEncoder:
    """Encodes texts to 32-bit ids; an added token that a text holds becomes its single id."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.bpe = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=read_added(path))

    def encode(self, text: str | None) -> np.ndarray:
        return np.array(self.bpe.encode(text, allowed_special="all") if text else [], dtype="<u4")


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python process."""
    return TextEncoder(path)
