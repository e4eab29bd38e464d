"""Token ids of texts by a ``tokenizers`` file, at the speed a large corpus needs.

A plain byte-level BPE file is also a table of ranks, from which ``tiktoken``
gives the same ids many times faster.  Texts without two white-space
characters in a row take a split pattern without look-ahead, which is faster
again and cuts them alike.  Other files, and texts that hold special tokens,
go to ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache

import tiktoken
from tokenizers import Tokenizer

# How a byte-level pre-tokenizer cuts text; the look-ahead matters only in runs of white space.
SINGLE_SPACED = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
ANY_SPACED = SINGLE_SPACED.removesuffix(r"\s+") + r"\s+(?!\S)|\s+"

_DOUBLE_SPACE = re.compile(r"\s\s")


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(path: str) -> Tokenizer:
    """One tokenizer per Python process, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ranks(path: str) -> dict[bytes, int] | None:
    """The file's vocabulary as ranks, if it is plain byte-level BPE with ids in merge order."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    cut, model, special = spec["pre_tokenizer"] or {}, spec["model"], {t["content"] for t in spec["added_tokens"]}
    if (spec["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"]
            or model["type"] != "BPE" or model.get("ignore_merges") or model.get("dropout")):
        return None
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    order = [model["vocab"][left + right] for left, right in merges]
    if order != sorted(order):
        return None
    byte = _byte_characters()
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


class Encoder:
    """Encodes whole texts as the file's own library does, without added special tokens."""

    def __init__(self, path: str) -> None:
        self.whole = tokenizer(path)
        self.special = re.compile("|".join(
            re.escape(t.content) for t in self.whole.get_added_tokens_decoder().values()) or r"(?!)")
        ranks = _ranks(path)
        self.single, self.any = ranks and [
            tiktoken.Encoding(os.path.basename(path), pat_str=cut, mergeable_ranks=ranks, special_tokens={})
            for cut in (SINGLE_SPACED, ANY_SPACED)] or (None, None)

    def ids(self, text: str) -> list[int]:
        if self.any is None or self.special.search(text):
            return self.whole.encode(text, add_special_tokens=False).ids
        return (self.any if _DOUBLE_SPACE.search(text) else self.single).encode_ordinary(text)


@cache
def encoder(path: str) -> Encoder:
    """One encoder per Python process."""
    return Encoder(path)
