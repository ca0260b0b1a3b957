"""Token ids of whole texts, with a memory for pieces of text that were encoded before.

Byte-pair encoders work on one stretch between white space at a time, and the same
stretches come again and again. Each worker process therefore keeps the ids of every
piece it has seen, and only new pieces reach the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer

#: Pieces that a process remembers before it starts afresh.
MOST_PIECES = 600_000
# White space as tokenizers see it; Python also counts the four separators \x1c-\x1f.
_PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_SEPARATORS = re.compile(r"[\x1c-\x1f]")
_LATIN_WORD = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

# Byte-level models spell each byte as a character: itself if printable, else the next one from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPELLED = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, from ``folder`` or from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder(dict):
    """Maps texts to ids as little-endian integers of ``width`` bytes, like the tokenizer itself."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.dtype = np.dtype(f"<u{self.width}")
        self.special = [t["content"] for t in spec.get("added_tokens") or []]
        kind, steps = spec.get("pre_tokenizer") or {}, str(spec.get("normalizer"))
        # Which texts fall apart at white space: those of plain byte-level models, whose pieces begin
        # with their white space, and those of models that lower the case and drop white space.
        self.byte_level = kind.get("type") == "ByteLevel" and kind.get("use_regex") and not kind.get("add_prefix_space") and not spec.get("normalizer")
        self.spaceless = "Lowercase" in steps and "\\\\s+" in steps and "'Removed'" in str(kind) and "ByteLevel" in str(kind)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _word(self, letters: str) -> bytes:
        spelled = letters.encode().decode("latin-1").translate(_SPELLED)
        return np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], self.dtype).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MOST_PIECES:
            self.clear()
        parts = _LATIN_WORD.fullmatch(piece)
        if not parts:
            ids = self._ids(piece)
        elif parts[3]:
            ids = self[parts[1] + parts[2]] + self._word(parts[3])
        else:
            ids = self._word(piece.lower() if self.spaceless else piece)
        self[piece] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a text without special tokens; none for a null text."""
        text = (text or b"").decode("utf-8", "replace")
        if any(s in text for s in self.special) or not (self.byte_level or self.spaceless):
            return self._ids(text)
        if self.byte_level:
            return b"".join(map(self.__getitem__, _PIECES.findall(text)))
        return self._ids(text) if _SEPARATORS.search(text) else b"".join(map(self.__getitem__, text.split()))


@cache
def encoder(definition: str) -> Encoder:
    """This process's encoder for a tokenizer definition."""
    return Encoder(definition)
