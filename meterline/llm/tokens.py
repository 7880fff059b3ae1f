"""Token ids of whole texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache

#: How the vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
SPECIAL_ID = 50256

#: Words whose ids a worker remembers.
REMEMBERED = 500_000


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts to packed little-endian 32-bit ids, remembering the ids of words.

    The vocabulary never joins a word with what stands before its leading space. So a text's ids are
    those of its words, each with that space, one after another. Texts with other white space
    around a space, or with the special token, are encoded as a whole.
    """

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: SPECIAL_ID})
        self._words: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return _packed(self._encoding.encode(text, allowed_special={SPECIAL}))

    def __call__(self, text: str) -> bytes:
        first, *words = text.split(" ")
        packed = list(map(self._words.get, words))
        if None in packed:
            if len(self._words) > REMEMBERED:
                self._words.clear()
            for at, ids in enumerate(packed):
                if ids is None:
                    word = words[at]
                    if not word or word[0].isspace() or word[-1].isspace() or SPECIAL in word:
                        return self._whole(text)
                    packed[at] = self._words[word] = _packed(self._encoding.encode_ordinary(" " + word))
        if words and (not first or first[-1].isspace()) or SPECIAL in first:
            return self._whole(text)
        return _packed(self._encoding.encode_ordinary(first)) + b"".join(packed)


@lru_cache(maxsize=1)
def encoder(folder: str | None) -> Encoder:
    """This process's encoder; the folder defaults to the environment variable TOKENIZER_DIR."""
    return Encoder(folder or os.environ["TOKENIZER_DIR"])
