"""Token ids of a byte-level BPE model, as the tokenizers library gives them for a whole text."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the model's pre-tokenizer cuts a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _bytes_by_symbol() -> dict[str, int]:
    """The vocabulary file writes printable Latin-1 bytes as themselves and numbers the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(0x100)) - set(printable))
    return {chr(x): x for x in printable} | {chr(0x100 + i): x for i, x in enumerate(others)}


class ByteEncoder:
    """Encodes texts with tiktoken, which is several times as fast; what it refuses goes to the tokenizers library.

    Strings of special tokens inside a text become those tokens, the default of the tokenizers library.
    """

    def __init__(self, model: bytes):
        content = json.loads(model)
        special = {x["content"]: x["id"] for x in content["added_tokens"]}
        symbols = _bytes_by_symbol()
        ranks = {bytes(symbols[c] for c in word): i for word, i in content["model"]["vocab"].items() if word not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.model = model

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # runs of white space beyond about a million characters
            return np.array(Tokenizer.from_str(self.model.decode()).encode(text, add_special_tokens=False).ids, np.uint32)


def id_type(model: bytes, end: int) -> np.dtype:
    """The narrowest unsigned type that holds every id of a model file, and `end`."""
    content = json.loads(model)
    return np.min_scalar_type(max([end, *content["model"]["vocab"].values(), *(x["id"] for x in content["added_tokens"])])).newbyteorder("<")


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> ByteEncoder:
    """The encoder of a model file, built once in each Python worker."""
    return ByteEncoder(model)
