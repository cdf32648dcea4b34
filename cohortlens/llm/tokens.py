"""Token ids of whole texts through the ``tokenizers`` library, with repeated words encoded once."""

from __future__ import annotations

import os
import re
import unicodedata
from array import array

# Lower-casing these two letters depends on the text around them or on the library.
_SPECIAL_CASE = re.compile("[Σİ]")
# Byte-level vocabularies write each byte as one visible character: itself, or the next one from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_PUNCTUATION = "!\"#$%&()*+,-./:;=?@[]^_`{|}~"


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder(dict):
    """Encodes texts to ids, stored as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space, lower-case, and never join characters across a
    space: the ids of a text are then those of its space-separated words in turn. Words
    are kept with their ids (at most ``keep`` of them), so a text costs one lookup a word.
    A word of letters followed by punctuation is split there, as the tokenizer itself does.
    """

    def __init__(self, path: str, keep: int = 1_000_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keep = keep

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(_PUNCTUATION)
        plain = letters.isalpha() and (
            letters.isascii() or not _SPECIAL_CASE.search(letters) and unicodedata.is_normalized("NFC", letters))
        if plain and word != (lower := letters.lower()):
            ids = self[lower] + (self[word[len(letters):]] if len(word) > len(letters) else b"")
        elif plain:
            seen = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTES)
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(seen)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= 64:
            if len(self) >= self.keep:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text``; a null text has none."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker for ``path``, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
