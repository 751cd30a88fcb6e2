"""Encoding whole texts with a tokenizer file, one lookup per word.

Byte-pair encoders cut a text into words before they merge bytes, so a word
has the same ids wherever it stands. The encoder keeps the ids of words it has
met and calls the tokenizer only for new ones; the result equals encoding the
whole text.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np

_LONGEST_KEPT_WORD = 40
_SPLIT_ONLY_BY_PYTHON = "\x1c\x1d\x1e\x1f"  # white space to str.split, but not to tokenizers


class WordCachingEncoder:
    """Token ids of texts as little-endian bytes, 2 or 4 bytes an id.

    ``kept_words`` bounds the number of words whose ids are kept in memory;
    words met after that are encoded each time.
    """

    def __init__(self, tokenizer_file: str, kept_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        size = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self._keeps_space = bool(self._ids(["a b", "a", "b"])[0] != b"".join(self._ids(["a", "b"])))
        # Byte-level vocabularies write a space as this letter.
        self._has_space = np.array([(self._tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(size)])
        self._kept_words = kept_words
        self._words: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        done = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        kind = "H" if self.dtype.itemsize == 2 else "I"
        return [array(kind, e.ids).tobytes() for e in done]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` without special tokens."""
        if not text:
            return b""
        if not self._keeps_space:
            whole = any(c in text for c in _SPLIT_ONLY_BY_PYTHON)
            return self._ids([text])[0] if whole else self._encode_words(text.split())
        first, *rest = text.split(" ")
        ids = self._encode_words(rest) if rest and _even([first]) else None
        return self._ids([text])[0] if ids is None else self._ids([first])[0] + ids

    def _encode_words(self, words: list[str]) -> bytes | None:
        """The ids of ``words``, or None where their spacing calls for the whole text."""
        ids = list(map(self._words.get, words))
        if None not in ids:
            return b"".join(ids)
        at = [n for n, i in enumerate(ids) if i is None]
        new = list({words[n] for n in at})
        if self._keeps_space and not _even(new):
            return None
        found = dict(zip(new, self._ids_after_space(new) if self._keeps_space else self._ids(new)))
        for n in at:
            ids[n] = found[words[n]]
        if len(self._words) < self._kept_words:
            self._words.update((w, i) for w, i in found.items() if len(w) <= _LONGEST_KEPT_WORD)
        return b"".join(ids)

    def _ids_after_space(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it, from one call for all words.

        Each space begins a token, which shows where a word's ids start.
        """
        joined = self._ids([" " + " ".join(words)])[0]
        width = self.dtype.itemsize
        starts = (np.flatnonzero(self._has_space[np.frombuffer(joined, self.dtype)]) * width).tolist()
        if len(starts) != len(words) or starts[0]:
            return self._ids([" " + w for w in words])
        return [joined[a:b] for a, b in pairwise([*starts, len(joined)])]


def _even(words: list[str]) -> bool:
    """Whether no space around ``words`` has other white space beside it or ends the text.

    Runs of white space are cut by rules that look beyond one word, so texts
    with such spaces are encoded whole.
    """
    return all(w and not w[0].isspace() and not w[-1].isspace() for w in words)


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> WordCachingEncoder:
    """One encoder per Python worker and tokenizer file."""
    return WordCachingEncoder(tokenizer_file)
