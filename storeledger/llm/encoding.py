"""Texts as ids of the 50k byte-level vocabulary."""

from __future__ import annotations

import base64
import os
from functools import cached_property

import numpy as np
import tiktoken
import tokenizers

#: How the byte-level vocabulary splits text into pieces before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class TextEncoder:
    """Encodes texts; the vocabulary's special token is recognised in them.

    Both libraries give the same ids.  The quick one can't split very long white
    space, so the other one takes the texts that it refuses.
    """

    def __init__(self, tokenizer_dir: str):
        self.folder = tokenizer_dir
        with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {END_OF_TEXT: len(ranks)}
        self.quick = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def thorough(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))

    @property
    def vocabulary(self) -> int:
        """One more than the greatest id."""
        return self.quick.n_vocab

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for a null or empty one."""
        try:
            return self.quick.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:
            return np.array(self.thorough.encode(text, add_special_tokens=False).ids, np.uint32)
