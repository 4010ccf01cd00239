"""Encode texts chunk by chunk, remembering the ids of chunks seen before.

Byte-level tokenizers split a text by a pattern and merge inside each part
only. A part never crosses the point before a single space, so a text can be
cut there, and words that return are encoded once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import regex

#: The public split pattern of byte-level BPE vocabularies.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Bytes of results that one memory of a task holds, about.
MEMORY_BYTES = 48 << 20
#: Bytes that an entry takes besides its text and its result, about.
ENTRY_BYTES = 200


def chunks(text: str) -> list[str]:
    """Parts that join up to ``text`` and are split by the pattern as they are within it."""
    if not ("  " in text or "\n\n" in text or " \n" in text or "\n " in text):
        # Only texts without other white space are cut here.
        if len("".join(text.split())) == len(text) - text.count(" ") - text.count("\n"):
            return text.replace(" ", "\x1f ").replace("\n", "\x1f\n\x1f").split("\x1f")
    return SPLIT.findall(text)


class Memory(dict):
    """Results of ``work`` by argument, forgotten all at once when they take too many bytes."""

    def __init__(self, work: Callable[[str], bytes]) -> None:
        self.work, self.size = work, 0

    def __missing__(self, text: str) -> bytes:
        found = self.work(text)
        self.size += len(text) + len(found) + ENTRY_BYTES
        if self.size > MEMORY_BYTES:
            self.clear()
            self.size = 0
        self[text] = found
        return found


def encode_chunk(parts: Memory, chunk: str) -> bytes:
    if chunk.removeprefix(" ").isalpha():
        return parts[chunk]
    return b"".join(map(parts.__getitem__, SPLIT.findall(chunk)))


class ChunkEncoder:
    """Encodes texts by ``encode_part``, which gives the ids of one match of the split pattern.

    Nothing in here refers back to the encoder, so its memories go with it when
    a task ends, and do not add up in workers that serve several tasks.
    """

    def __init__(self, encode_part: Callable[[str], bytes]) -> None:
        self.chunks = Memory(partial(encode_chunk, Memory(encode_part)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return [b"".join(map(self.chunks.__getitem__, chunks(t or ""))) for t in texts]
