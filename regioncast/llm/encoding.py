"""The public byte-level vocabulary as an encoder in Python workers."""

from __future__ import annotations

import base64
import os

import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = {"<|endoftext|>": 50256}

_encoders: dict[str, tiktoken.Encoding] = {}


def encoder(folder: str) -> tiktoken.Encoding:
    """The encoder of the vocabulary file in ``folder``, read once a worker."""
    if folder not in _encoders:
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encoders[folder] = tiktoken.Encoding(
            "byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT
        )
    return _encoders[folder]


def encode(folder: str, text: str) -> list[int]:
    """Token ids; the end-of-text mark counts as one token wherever a text holds it."""
    return encoder(folder).encode(text, allowed_special="all")
