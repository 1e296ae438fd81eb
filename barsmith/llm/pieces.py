"""Cutting texts at places where a byte-level tokenizer always cuts them.

A byte-level tokenizer with the usual word pattern never joins a space with
what stands before it unless white space stands on both sides. A text without
such a space therefore encodes piece by piece, each piece starting at a space,
and equal pieces need to be encoded only once.

Splitting at spaces takes the space off every piece but the first. A piece is
therefore known by a key: what follows its space or, if it has no space of its
own to lose, the piece after an extra one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from itertools import chain

# Longer pieces, such as whole texts that can't be cut, hardly ever occur again.
KEPT_LENGTH = 64
KEPT_BYTES = 150_000_000
# What Python adds to the characters and ids of an entry.
ENTRY_BYTES = 150

# Most texts have no space before white space; only others need the full look.
SPACED = re.compile(r" (?:\s|\Z)")
GLUED = re.compile(r"\s \s|\s \Z")


class KnownPieces(dict[str, bytes]):
    """The ids of pieces met so far, by key, up to ``room`` bytes in all."""

    def __init__(self, room: int = KEPT_BYTES):
        super().__init__()
        self.room = room

    def forget_surplus(self, new: list[str]) -> None:
        """Drop those of the ``new`` keys that are long or for which no room is left."""
        for key in new:
            size = 4 * len(key) + len(self[key]) + ENTRY_BYTES
            if len(key) > KEPT_LENGTH or size > self.room:
                del self[key]
            else:
                self.room -= size


def added_tokens(tokenizer_file: str) -> dict[str, int]:
    """The added tokens of a ``tokenizers`` file with their ids."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}


def cut(text: str, added: list[str]) -> list[str]:
    """Keys of the pieces of a text, in order. A text that holds one of the
    ``added`` tokens, which a tokenizer looks for first, stays whole."""
    if (SPACED.search(text) and GLUED.search(text)) or any(token in text for token in added):
        return [" " + text]
    keys = text.split(" ")
    keys[0] = " " + keys[0]
    return keys


def piece(key: str) -> str:
    """The piece that a key stands for."""
    return key[1:] if key[:1] == " " else " " + key


def encode_pieces(
    texts: list[str | None], encode: Callable[[list[str]], list[bytes]], added: list[str], known: KnownPieces
) -> list[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers.

    ``encode`` takes a list of distinct pieces and returns the bytes of each.
    ``known`` keeps short pieces for later calls. A null text encodes like an
    empty one.
    """
    cuts = [cut(text or "", added) for text in texts]
    new = list(set(chain.from_iterable(cuts)).difference(known))
    known.update(zip(new, encode(list(map(piece, new)))))
    found = [b"".join(map(known.__getitem__, keys)) for keys in cuts]
    known.forget_surplus(new)
    return found
