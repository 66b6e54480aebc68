"""Encoding of whole texts with a word-level BPE tokenizer, each distinct word only once per worker."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

#: Lower-case Latin letters, then ASCII marks other than the apostrophe: the tokenizer always parts the two.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


def _byte_characters() -> dict[int, str]:
    """Byte-level BPE writes printable Latin-1 bytes as themselves and all others as characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)}


class _Memo(dict):
    def __init__(self, make: Callable[[str], object]):
        super().__init__()
        self.make = make

    def __missing__(self, word: str):
        value = self[word] = self.make(word)
        return value


class WordEncoder:
    """Encodes texts with a tokenizer file whose tokens never cross white space, such as BPE with word ends.

    White space splits a text into words that the tokenizer would encode alike on their own, so ids are kept
    by word. Up to ``capacity`` words are remembered; then the memory starts afresh. Null encodes as empty text.
    """

    def __init__(self, path: str, capacity: int = 600_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._characters = _byte_characters()
        self._capacity = capacity
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._ids = _Memo(lambda word: np.array(self._encode(word), self.dtype).tobytes())
        self._counts = _Memo(lambda word: len(self._encode(word)))

    def _encode(self, word: str) -> list[int]:
        plain = _PLAIN.fullmatch(word.lower())
        if not plain:
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        parts = (p if p.isascii() else "".join(self._characters[b] for b in p.encode()) for p in plain.groups() if p)
        return [token.id for part in parts for token in self._model.tokenize(part)]

    def _words(self, text: str | None, memo: _Memo) -> list[str]:
        if len(memo) > self._capacity:
            memo.clear()
        return text.replace("\n", " ").split(" ") if text else []

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, packed as ``dtype``."""
        return b"".join(map(self._ids.__getitem__, self._words(text, self._ids)))

    def count(self, text: str | None) -> int:
        return sum(map(self._counts.__getitem__, self._words(text, self._counts)))


@functools.lru_cache(2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that what it has learned serves later tasks too."""
    return WordEncoder(path)


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
