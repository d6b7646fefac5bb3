"""Token ids of texts by a lower-casing word tokenizer file."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np

from tagpulse.llm.pieces import PieceIds
from tagpulse.llm.shingles import LOWER

def byte_letters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte:
    printable ones stand for themselves, the others follow from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    table = {b: b for b in printable}
    for k, b in enumerate(b for b in range(256) if b not in printable):
        table[b] = 256 + k
    return table


class WordIds:
    """Encodes texts with the ``tokenizers`` file at ``path``.

    The file's normaliser lower-cases and composes characters, and its
    splitter keeps runs of letters together and drops white space.  A piece
    that is one run of lower-case letters therefore goes straight to the
    merge model; all others take the file's whole way.  Strings that look
    like special tokens are ordinary text.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.pieces = PieceIds(self._encode)

    def ids(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, firsts)``: text ``i`` has ``ids[firsts[i]:firsts[i + 1]]``."""
        return self.pieces.ids(offsets, LOWER[data])

    def _encode(self, pieces: list[str]) -> Iterator[bytes]:
        for piece in pieces:
            word = piece.strip(" \n")
            if word.isalpha() and word.isascii():
                yield array("I", [token.id for token in self.model.tokenize(word)]).tobytes()
            elif word.isalpha() and word == word.lower() and is_normalized("NFC", word):
                word = word.encode().decode("latin-1").translate(self.letters)
                yield array("I", [token.id for token in self.model.tokenize(word)]).tobytes()
            else:
                yield array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()


_opened: dict[str, WordIds] = {}


def open_word_ids(path: str) -> WordIds:
    """The encoder for ``path``, opened once per worker process."""
    if path not in _opened:
        _opened[path] = WordIds(path)
    return _opened[path]
