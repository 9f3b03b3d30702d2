"""Encode texts with a tokenizer file of the ``tokenizers`` library.

A byte-level BPE file whose merges are in the order of their ids is run by tiktoken,
which gives the same ids several times faster; any other file is run by the library itself.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np

# How byte-level BPE splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_tokenizer() -> str:
    return tokenizer_file("byte_bpe_50k.json")


@functools.cache
def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(path: str) -> dict[bytes, int]:
    """``bytes: id`` of a byte-level BPE file's tokens, without special ones."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters = byte_letters()
    return {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if letters.keys() >= set(token)}


def _in_merge_order(path: str) -> bool:
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, split = content["model"], content["pre_tokenizer"] or {}
    if (model["type"], split.get("type"), split.get("use_regex"), split.get("add_prefix_space")) != ("BPE", "ByteLevel", True, False):
        return False
    if content["normalizer"] or content["post_processor"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in content["added_tokens"]):
        return False
    made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    return made == sorted(made) and min(made, default=256) >= 256


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids; no special tokens are added.

    A special token's string in a text becomes that token, or with ``plain`` ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        self.fast = None
        if _in_merge_order(path):
            import tiktoken
            with open(path, encoding="utf-8") as file:
                special = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
            ranks = {token: i for token, i in token_bytes(path).items() if i not in special.values()}
            self.fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
            self.allowed = set() if plain else set(special)
        else:
            from tokenizers import Tokenizer
            self.tokenizer = Tokenizer.from_file(path)
            self.tokenizer.encode_special_tokens = plain

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if self.fast:
            return [self.fast.encode_to_numpy(t, allowed_special=self.allowed, disallowed_special=()) for t in texts]
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        return [ids.astype("<u4").tobytes() for ids in self.ids(texts)]


@functools.cache
def encoder(path: str, plain: bool = False) -> Encoder:
    """The encoder for a tokenizer file, kept by each Python worker."""
    return Encoder(path, plain)
