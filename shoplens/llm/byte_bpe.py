"""Byte-level BPE encoding of texts from a tokenizer file, with the place of every token."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import count

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies: itself, or the next free one."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = count(0x100)
    return {chr(byte if byte in printable else next(spare)): byte for byte in range(256)}


class ByteBpe:
    """Encodes like the tokenizer file does by default, without truncation, padding or added special tokens.

    The strings of the file's special tokens count as those tokens where they occur in a text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"], splitter.get("type")) != ("BPE", "ByteLevel") or splitter["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in piece): rank for piece, rank in model["vocab"].items() if piece not in special}
        merged = ["".join(merge.split(" ") if isinstance(merge, str) else merge) for merge in model["merges"]]
        order = [model["vocab"][piece] for piece in merged]
        if order != sorted(order):
            raise ValueError(f"{path} doesn't number its tokens in the order of its merges")
        self._encoding = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._path, self._slow = path, None
        self._lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for piece, rank in ranks.items():
            self._lengths[rank] = len(piece)
        for piece, rank in special.items():
            self._lengths[rank] = len(piece.encode())

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids."""
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all").astype(np.uint32, copy=False)
        except ValueError:  # a run of white space too long for this encoder's split pattern
            self._slow = self._slow or Tokenizer.from_file(self._path)
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, np.uint32)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends, in bytes of the encoded text."""
        return np.cumsum(self._lengths[ids])


@lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    """The encoder of a tokenizer file, built once in each Python process."""
    return ByteBpe(path)
