"""Token ids of whole texts, with each distinct word encoded once.

The pre-tokenizers used here let no token run from a visible character into following white space, nor
from a letter into a following punctuation mark.  So a text may be cut there: the ids of the cuts,
joined, are the ids of the whole text.  Texts that hold the string of a special token are encoded whole.  Natural text repeats its words, which makes a word cache
several times faster than encoding texts one by one.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# Unicode's White_Space characters, which tokenizers match as \s.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
MARKS = r"!-/:-@\[-`{-~"
#: Words kept for later texts, about 80 MB.
CACHED = 400_000
#: Texts whose words are held at once: between many short-lived words the kept ones would scatter over memory.
TEXTS = 100


def tokenizer_json(path: str) -> str:
    """The tokenizer file's content, which jobs ship to their tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCachedEncoder:
    """Encodes texts to little-endian unsigned ids of ``dtype``.

    ``spaces`` tells whether the vocabulary encodes white space; without it, white space is
    dropped.  The string of a special token gives that token's id, as the plain tokenizer does.
    """

    def __init__(self, spec: str, spaces: bool):
        self.tokenizer = Tokenizer.from_str(spec)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)").search
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        before = f"[{WHITE}]*" if spaces else ""
        pattern = f"{before}[{LETTERS}]+(?![^{WHITE}{MARKS}])|{before}[^{WHITE}]+"
        self.words = re.compile(pattern + (f"|[{WHITE}]+" if spaces else "")).findall
        # Between new words stands a mark that none of them holds and whose id tells them apart.
        self.mark = "\n" if spaces else "|"
        self.between = self.mark if spaces else f" {self.mark} "
        (self.mark_id,) = self._ids(self.mark)
        # White space other than one plain space may merge with a mark before it.
        self.joins = re.compile(f" ?[^{WHITE}]").match
        self.cache: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        plain = [w for w in words if self.mark not in w and self.joins(w)]
        ids = np.array(self._ids(self.between.join(plain)), self.dtype)
        cuts = [-1, *np.flatnonzero(ids == self.mark_id).tolist(), len(ids)]
        size, data = self.dtype.itemsize, ids.tobytes()
        found = {w: data[(a + 1) * size : b * size] for w, a, b in zip(plain, cuts[:-1], cuts[1:], strict=True)} if plain else {}
        return found | {w: np.array(self._ids(w), self.dtype).tobytes() for w in words if w not in found}

    def encode(self, texts: list[str | None], end_id: int) -> list[bytes]:
        """The ids of each text (null: empty), each followed by ``end_id``."""
        end = np.array([end_id], self.dtype).tobytes()
        out = []
        for at in range(0, len(texts), TEXTS):
            some = texts[at : at + TEXTS]
            whole = {i: self._ids(t) for i, t in enumerate(some) if t and self.special(t)}
            cut = [self.words(t) if t and i not in whole else [] for i, t in enumerate(some)]
            new = self._encode_words(list(set(chain.from_iterable(cut)).difference(self.cache)))
            self.cache |= new
            out += [
                (np.array(whole[i], self.dtype).tobytes() if i in whole else b"".join(map(self.cache.__getitem__, words))) + end
                for i, words in enumerate(cut)
            ]
            if len(self.cache) > CACHED:
                for word in new:
                    del self.cache[word]
        return out


@lru_cache(maxsize=2)
def word_encoder(spec: str, spaces: bool) -> WordCachedEncoder:
    """An encoder that keeps its words for the later tasks of a worker process."""
    return WordCachedEncoder(spec, spaces)
