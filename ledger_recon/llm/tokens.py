"""Token ids of texts for a tokenizer of word pieces, with a cache of words.

The tokenizer (``tokenizers`` format, lower case, byte-level BPE with word ends) never
joins text across white space, so a text's ids are those of its words in turn. Most words
of a corpus have been seen before; each task keeps their ids and runs BPE for new words only.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from array import array

import regex
from tokenizers import Tokenizer

# The tokenizer's own rule for cutting lower-case text into pieces.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Texts with these go through the tokenizer whole: markers of special tokens, and characters
# that Python and the tokenizer may treat differently as white space or in lower case.
_SPECIAL = regex.compile(r"<\||[\x1c-\x1f\x85İΣ]")
_MOST_WORDS = 1_000_000


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + n) for n, b in enumerate(others)}


class WordIds(dict):
    """Maps a white-space separated word to its ids, as the bytes of unsigned 32-bit numbers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if word.isprintable():
            ids = b"".join([self.pieces.get(p) or self._piece(p) for p in _PIECES.findall(unicodedata.normalize("NFC", word))])
        else:  # control characters, and those that Python's Unicode tables do not know yet
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        self.pieces[piece] = ids = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
        return ids

    def ids(self, text: str | None) -> bytes:
        """The ids of a whole text, without special tokens; none for null."""
        if not text:
            return b""
        if _SPECIAL.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) > _MOST_WORDS:
            self.clear()
            self.pieces.clear()
        return b"".join(map(self.__getitem__, text.lower().split()))


@functools.cache
def word_ids(path: str) -> WordIds:
    """One cache per Python worker and tokenizer file."""
    return WordIds(path)


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
