"""Token ids of texts, with a cache over the words that texts share.

A byte-level BPE tokenizer splits a text into words first and encodes each by itself,
so a word has the same ids wherever it stands.  Texts are cut where such a tokenizer
always cuts (before a space that precedes a non-space, and before a comma or full stop
that follows a letter or digit), and each distinct piece is encoded once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
# A space before white space or the end, or a comma or full stop after something other than a
# letter or digit, isn't always a cut.
_UNSURE_SPACE = re.compile(r" (?:\s|$)")
_UNSURE_STOP = re.compile(r"[.,](?<![^\W_].)")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pieces(text: str) -> list[str]:
    """``text`` cut at places where the tokenizer cuts too; joined, the pieces give the text."""
    if _UNSURE_SPACE.search(text):
        return re.split(r"(?= \S)", text)
    text = text.replace(" ", "\0 ")
    if not _UNSURE_STOP.search(text):
        text = text.replace(",", "\0,").replace(".", "\0.")
    return text.split("\0")


class TokenIds:
    """Encodes texts to arrays of unsigned 32-bit ids.  ``max_cached`` bounds the cache, not the result."""

    def __init__(self, path: str, max_cached: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.whole = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of each id; a token has a letter for each
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.max_cached = max_cached
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        # Texts with a token that the tokenizer looks for before it cuts are left to it.
        cut = [None if "\0" in text or any(token in text for token in self.whole) else pieces(text) for text in texts]
        distinct = set().union(*filter(None, cut))
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > self.max_cached:
            self.known.clear()
            new = distinct
        self._learn(list(new))
        return [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4") if parts is None else
                np.frombuffer(b"".join(map(self.known.__getitem__, parts)), "<u4") for text, parts in zip(texts, cut, strict=True)]

    def _learn(self, words: list[str]) -> None:
        """Encodes ``words``; those that begin with a space as one text, which the tokenizer cuts before each of them."""
        joined = [w for w in words if w[:1] == " " and not w[1:2].isspace() and len(w) > 1]
        other = set(words).difference(joined)
        for word, encoded in zip(other, self.tokenizer.encode_batch_fast(list(other), add_special_tokens=False), strict=True):
            self.known[word] = np.array(encoded.ids, "<u4").tobytes()
        if joined:
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(joined)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.cumsum([len(w) if w.isascii() else len(w.encode()) for w in joined])
            stops = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 4).tolist()
            self.known.update(zip(joined, map(ids.tobytes().__getitem__, map(slice, [0, *stops], stops)), strict=False))


@lru_cache(maxsize=1)
def shared_token_ids(path: str) -> TokenIds:
    """One encoder, with its cache, for all tasks that a Python worker runs."""
    return TokenIds(path)
