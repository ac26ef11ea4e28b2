"""Fast byte-level BPE encoding of whole texts."""

from __future__ import annotations

import functools
import json
import re

import numpy as np

#: How the byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: The same for texts in which no white space needs its context; it is faster to match.
PLAIN_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")


def byte_ranks(tokenizer_file: str) -> dict[bytes, int]:
    """The ranked byte strings of a byte-level BPE file in the ``tokenizers`` JSON format.

    Such files write each byte as one printable character: the printable Latin-1 bytes as
    themselves, the others as the characters from U+0100 on.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(byte[c] for c in token): rank
            for token, rank in content["model"]["vocab"].items() if token not in special}


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    Runs of three or more white-space characters, or of two at the end, need their context; a text
    that holds one is encoded in one go.  Others are encoded in stretches of about ``limit``
    characters, as the vocabulary never joins a word with the white space after it.

    With ``special`` the names of special tokens in a text, such as ``<|endoftext|>``, are read as
    these tokens, as ``tokenizers`` does by default; otherwise they are ordinary text.
    """

    def __init__(self, tokenizer_file: str, limit: int = 300_000, special: bool = False):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as file:
            added = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]} if special else {}
        self.special = {name: np.array([token], "<u4").tobytes() for name, token in added.items()}
        self.names = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

        ranks = byte_ranks(tokenizer_file)
        self.coder, self.plain_coder = (tiktoken.Encoding("byte_bpe", pat_str=split, mergeable_ranks=ranks, special_tokens={})
                                        for split in (SPLIT, PLAIN_SPLIT))
        self.stretch = re.compile(rf"(?s).{{1,{limit}}}[^ \n]*")

    def encode(self, text: str) -> bytes:
        if any(name in text for name in self.special):
            return b"".join(self.special[part] if part in self.special else self._ordinary(part) for part in self.names.split(text) if part)
        return self._ordinary(text)

    def _ordinary(self, text: str) -> bytes:
        coder, parts = (self.coder, [text]) if LONG_SPACE.search(text) else (self.plain_coder, self.stretch.findall(text))
        return b"".join(coder.encode_to_numpy(part, disallowed_special=()).astype("<u4").tobytes() for part in parts)


@functools.lru_cache(maxsize=1)
def byte_encoder(tokenizer_file: str, special: bool = False) -> Encoder:
    """The encoder that all tasks of a Python worker share."""
    return Encoder(tokenizer_file, special=special)
