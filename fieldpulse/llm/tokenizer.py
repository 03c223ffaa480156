"""Byte-level BPE token ids from a public vocabulary file."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The vocabulary's one special token. The rank file does not list it.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
#: Splits a text into the pieces that are encoded one by one.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class ByteBpe:
    """Encodes texts. The end-of-text token written in a text is that token."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: END_OF_TEXT_ID}
        )
        self._n_bytes = np.zeros(max(END_OF_TEXT_ID, *ranks.values()) + 1, dtype=np.int64)
        self._n_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._n_bytes[END_OF_TEXT_ID] = len(END_OF_TEXT)

    def ids(self, text: str) -> np.ndarray:
        """The text's token ids, as little-endian unsigned 32-bit integers."""
        return np.array(self._encoding.encode(text, allowed_special="all"), dtype="<u4")

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each token in code points.

        A token that begins or ends within the bytes of a character covers that character.
        """
        ends = np.cumsum(self._n_bytes[self.ids(text)])
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        # The character that each byte belongs to: bytes 10xxxxxx continue one.
        char = np.cumsum((raw & 0xC0) != 0x80) - 1
        return (char[starts], char[ends - 1] + 1) if len(raw) else (starts[:0], ends[:0])


@functools.lru_cache(maxsize=2)
def load(folder: str) -> ByteBpe:
    """The tokenizer in `folder`, read once per Python process."""
    return ByteBpe(os.path.join(folder, RANK_FILE))
