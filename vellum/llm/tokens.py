"""Token ids of words, from a public tokenizer file that drops white space.

A tokenizer whose pre-tokenizer splits at white space encodes each word on its
own, so ids are looked up per distinct word and only new words are encoded.
"""

from __future__ import annotations

import os
import re
import struct

CACHE_WORDS = 400_000


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder(dict):
    """Maps a lower-cased word to its ids as little-endian unsigned 32-bit bytes.

    Holds at most ``CACHE_WORDS`` words and starts afresh beyond them.
    """

    _shared: dict[int, "WordEncoder"] = {}

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        super().__init__()
        loaded = Tokenizer.from_str(tokenizer)
        self.model, self.normalizer, self.splitter = loaded.model, loaded.normalizer, loaded.pre_tokenizer
        # Tokens such as an end-of-text mark have one id wherever a text spells them out.
        self.marks = {token.content.encode(): struct.pack("<I", token_id)
                      for token_id, token in loaded.get_added_tokens_decoder().items()}
        self.mark_pattern = re.compile(b"(" + b"|".join(map(re.escape, self.marks)) + b")") if self.marks else None

    @classmethod
    def shared(cls, tokenizer: str) -> "WordEncoder":
        """One encoder per worker process, kept between its tasks."""
        key = hash(tokenizer)
        if key not in cls._shared:
            cls._shared[key] = cls(tokenizer)
        return cls._shared[key]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            pieces = ([word.decode()] if word.isalpha() else
                      [piece for piece, _ in self.splitter.pre_tokenize_str(
                          self.normalizer.normalize_str(word.decode()))])
            found = [token.id for piece in pieces for token in self.model.tokenize(piece)]
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a whole text, four bytes each."""
        if not text:
            return b""
        if self.mark_pattern and self.mark_pattern.search(text):
            return b"".join(self.marks.get(part) or self.encode(part) for part in self.mark_pattern.split(text))
        return b"".join(map(self.__getitem__, text.lower().split()))
