"""Byte-level BPE token ids, with one encoder per Python worker."""

from __future__ import annotations

import base64
import functools
import os

import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts that the vocabulary has whole, with their ids.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


class ByteBpe:
    """Encodes text with the vocabulary ``byte_bpe_50k`` of a tokenizer folder.

    The rank file gives the ids of the JSON tokenizer about three times as
    fast. Runs of characters too long for it go to the JSON tokenizer.
    """

    def __init__(self, folder: str):
        self._json = os.path.join(folder, "byte_bpe_50k.json")
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._fast = tiktoken.Encoding(
            "byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
        )
        self._slow: Tokenizer | None = None

    def encode(self, text: str) -> list[int]:
        try:
            return self._fast.encode(text, allowed_special="all")
        except BaseException as error:  # the Rust encoder panics outside Exception
            if isinstance(error, (KeyboardInterrupt, SystemExit, MemoryError)):
                raise
            if self._slow is None:
                self._slow = Tokenizer.from_file(self._json)
            return self._slow.encode(text, add_special_tokens=False).ids


@functools.cache
def byte_bpe(folder: str) -> ByteBpe:
    return ByteBpe(folder)


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or the one that ``TOKENIZER_DIR`` names."""
    return folder or os.environ["TOKENIZER_DIR"]
