"""Token ids of whole texts by a public tokenizer file, with a word cache."""

from __future__ import annotations

import os
import re
import string
import struct
from functools import lru_cache

import numpy as np

#: Words kept per generation of the cache; two generations live at once.
CACHED_WORDS = 400_000
#: Bytes of the longest word that is kept.  Longer ones rarely return, and text
#: without white space would fill the memory with them.
LONGEST_WORD = 64
#: Lower-case letters of Western European languages, each one code point.
LETTERS = string.ascii_lowercase + "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))
#: A word of such letters only, and the ASCII symbols after it.
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([{re.escape(string.punctuation)}]*)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids.

    For tokenizers that lower-case texts and drop white space, the ids of a
    text are those of its words in order, whatever surrounds them.  Words are
    therefore encoded once and looked up afterwards.  A text holding one of
    the tokenizer's special strings, in any case of letters, is encoded as a
    whole: only the exact string is special.

    The dictionary maps lower-cased UTF-8 words to the bytes of their ids.
    When it is full, it becomes the older generation and a new one starts.

    Most new words are plain letters with a comma or the like behind.  If the
    tokenizer leaves letters as they are and parts them from symbols, the
    model gets such words at once, which takes a fraction of the time of
    normalizing and splitting each.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.older: dict[bytes, bytes] = {}
        self.model, self.spelling = self.tokenizer.model, self.model_spelling()

    def model_spelling(self) -> dict[int, str] | None:
        """How the model spells each of ``LETTERS``, for ``str.translate``; None
        if the tokenizer changes them or doesn't part them from symbols."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if splitter is None or normalizer is not None and normalizer.normalize_str(LETTERS) != LETTERS:
            return None

        def pieces(text: str) -> list[str]:
            return [piece for piece, _ in splitter.pre_tokenize_str(text)]

        spelling = {ord(c): "".join(pieces(c)) for c in LETTERS}
        whole = LETTERS.translate(spelling)
        parted = all(pieces(LETTERS + s) == [whole, s] for s in (*string.punctuation, string.punctuation))
        return spelling if parted else None

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def word(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word) if self.spelling else None
        if not plain:
            return self.whole([word])[0]
        letters, symbols = plain.groups()
        found = [token.id for token in self.model.tokenize(letters.translate(self.spelling))]
        ids = struct.pack(f"<{len(found)}I", *found)
        return ids + self[symbols.encode()] if symbols else ids

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.word(word.decode())
            if len(word) > LONGEST_WORD:
                return ids
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        lower = text.encode().lower()
        if any(s in lower for s in self.special):
            return self.whole([text])[0]
        # bytes.lower() and bytes.split() touch ASCII only: words are cut at
        # white space that every such tokenizer drops.
        return b"".join(map(self.__getitem__, lower.split()))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process, kept between tasks."""
    return TextEncoder(path)
