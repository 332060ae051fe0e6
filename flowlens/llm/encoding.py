"""Byte-level BPE encoding of whole texts through a cache of words.

Byte-level BPE merges inside pre-tokens only, and a single space or line break
between two visible characters always starts a new one.  So a text may be cut
there and each piece encoded on its own.  Natural text repeats its words: most
pieces come from a dictionary and only new ones reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array

TOKENIZER_FILE = "byte_bpe_50k.json"
_CUT = re.compile(r"(?<=\S)(?= \S)")
# One run of Latin letters and one of ASCII signs: exactly two pre-tokens.
_PLAIN = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
_LONGEST_CACHED = 64
_ENCODERS: dict = {}


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: visible Latin-1 signs as they are, others from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _NoSafeCut(Exception):
    """A piece has white space at its edge."""


class _Words(dict):
    """Ids of pieces that follow a space, encoded when first asked for.

    At most ``limit`` are kept.  The first to come are the frequent ones, so a
    full cache stays until many times as many others have been missing.
    """

    def __init__(self, encode, limit: int):
        super().__init__()
        self.encode, self.limit, self.missed = encode, limit, 0

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        self.missed += 1
        if self.missed > 8 * self.limit:
            self.clear()
            self.missed = 0
        if self.missed <= self.limit and len(word) <= _LONGEST_CACHED:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts to packed little-endian ids, 2 bytes each if the vocabulary allows it, else 4.

    ``max_words`` bounds the memory of the word cache.
    """

    def __init__(self, definition: str, max_words: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.width = array(self.code).itemsize
        self.words = _Words(self._word, max_words)
        self.signs = _Words(self._direct, 10_000)
        self.signs[""] = b""

    @classmethod
    def shared(cls, definition: str) -> "TextEncoder":
        """One encoder per Python worker, so later tasks find a warm cache."""
        if definition not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[definition] = cls(definition)
        return _ENCODERS[definition]

    def _direct(self, piece: str) -> bytes:
        return array(self.code, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def _word(self, piece: str) -> bytes:
        """Ids of a piece after a space, or after a line break that it then begins with."""
        if plain := _PLAIN.fullmatch(piece):
            line, letters, signs = plain.groups()
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(self.letters)
            written = letters if line else self.letters[32] + letters
            ids = array(self.code, [token.id for token in self.model.tokenize(written)]).tobytes()
            return self.signs[line] + ids + self.signs[signs] if line or signs else ids
        body = piece[1:] if piece[:1] == "\n" else piece
        if not body or body.strip() != body:
            raise _NoSafeCut
        return self._direct(piece if body is not piece else " " + piece)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; null and empty texts have none."""
        if not text:
            return b""
        if any(token in text for token in self.added):
            return self._direct(text)  # an added token is one id wherever it stands, inside words too
        first, *rest = text.replace("\n", " \n").split(" ")
        try:
            if not first or first.strip() != first:
                raise _NoSafeCut
            return self._direct(first) + b"".join(map(self.words.__getitem__, rest))
        except _NoSafeCut:
            # Cut only where both neighbours of a space are visible characters.
            return b"".join(map(self._direct, _CUT.split(text)))

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        return list(map(self.encode, texts))
