"""Token ids of whole texts under a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import tiktoken

#: How the vocabulary's texts are split before merging; possessive, so it never backtracks.
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """Build the encoder from a tokenizer file's JSON text.

    Ids must be in the order in which merges apply, as they are in vocabularies
    whose ids follow their merges. Where a text holds an added token of the file,
    such as a separator, that is one token.
    """
    data = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i
             for token, i in data["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str | None) -> array:
    """Token ids of a text, as unsigned 32-bit numbers."""
    return array("I", encoding.encode(text or "", allowed_special="all", disallowed_special=()))
