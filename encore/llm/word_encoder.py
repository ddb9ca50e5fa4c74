"""Token ids of whole texts through a bounded cache of their words."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: A word of Latin letters, with or without the commonest marks behind it.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_SAMPLES = ("Word", "end.", "Straße,", "ÉTÉ.", "naïve", "don", "s", "ll,")


class WordEncoder(dict):
    """Encodes texts with a ``tokenizers`` vocabulary that drops white space
    and never joins words across it.

    Text between blanks and line breaks has the same ids wherever it stands,
    so each worker encodes it once and keeps the ids, as little-endian
    unsigned 32-bit integers, in this mapping.  If the vocabulary lower-cases
    words and parts them from their marks, plain words go straight to its
    merge model, which spares them the work that only other text needs.
    """

    def __init__(self, definition: str, cached_words: int = 1_000_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.bytes_as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.cached_words = cached_words
        self.marks = {m: self._whole(m) for m in ("", ".", ",")}
        self.plain_words = True
        self.plain_words = all(self[s] == self._whole(s) for s in _SAMPLES)
        self.clear()

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, text: str) -> bytes:
        if self.plain_words and (found := _PLAIN.fullmatch(text)):
            word = found[1].lower()
            if word != text:
                ids = self[word] + self.marks[found[2]]
            else:
                letters = word if word.isascii() else self.bytes_as_letters(word)[0][0]
                ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        else:
            ids = self._whole(text)
        self[text] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if len(self) > self.cached_words:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def shared_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, kept between tasks."""
    return WordEncoder(definition)
