"""Public tokenisers, loaded once per process from a folder of vocabulary files."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import cache, partial

# How the byte-level vocabulary parts a text before merging.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The vocabulary's one added token, which is recognised inside texts as well.
ADDED_TOKENS = {"<|endoftext|>": 50256}


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or the one that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


@cache
def byte_encoder(folder: str, marks: bool = True) -> Callable[[str], list[int]]:
    """Turns a text into ids of the byte-level vocabulary of 50,257.

    With ``marks`` the string of an added token inside a text gives that token,
    otherwise it is ordinary text.
    """
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    model = tiktoken.Encoding("byte_bpe_50k", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)
    fast = partial(model.encode, allowed_special="all" if marks else set(), disallowed_special=())

    def encode(text: str) -> list[int]:
        try:
            return fast(text)
        except ValueError:  # the pattern gives up on about a million white-space characters in a row
            return byte_tokenizer(folder, marks).encode(text, add_special_tokens=False).ids

    return encode


@cache
def byte_tokenizer(folder: str, marks: bool):
    """The same vocabulary in a library that takes any text, but is several times slower."""
    import tokenizers

    model = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    model.encode_special_tokens = not marks
    return model


@cache
def byte_tokens(folder: str) -> list[bytes]:
    """The bytes that each id of the byte-level vocabulary stands for."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {int(b): base64.b64decode(a) for a, b in map(bytes.split, file)}
    ranks |= {number: token.encode("utf-8") for token, number in ADDED_TOKENS.items()}
    return [ranks[i] for i in range(len(ranks))]


@cache
def piece_tokenizer(folder: str):
    """The SentencePiece vocabulary of 32,000 pieces with byte fallback."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
