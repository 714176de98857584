"""Token ids of whole texts, each distinct word encoded once per worker.

The tokenizer must treat words apart: no token may span white space, and none
may depend on the word before it. Then the ids of a text are the ids of its
words end to end, which the tests compare with encoding the whole text.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from layerkit.llm.text import Texts, find_words, ragged

MOST_WORDS = 2_000_000
#: Words encoded in one call, and what parts them there: a word of one token.
RUN = 500
MARK = b" | "
_open: dict[str, "WordTokenizer"] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared(path: str) -> "WordTokenizer":
    """The worker's tokenizer of this file, with the words it already knows."""
    if path not in _open:
        _open[path] = WordTokenizer(path)
    return _open[path]


class WordTokenizer:
    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_file(path)
        (self.mark,) = self.model.encode(MARK.decode(), add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start = self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _ids(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words end to end, and how many each word has.

        Many words are encoded as one text, with a mark after each. Should a word hold
        the mark itself, its run of words is encoded word by word.
        """
        mark = np.frombuffer(MARK, np.uint8)
        ids, length = [], []
        runs = []
        for a in range(0, len(starts), RUN):
            size = ends[a : a + RUN] - starts[a : a + RUN] + len(mark)
            data = texts.data.take(ragged(starts[a : a + RUN], size), mode="clip")
            data[(np.cumsum(size)[:, None] - np.arange(len(mark), 0, -1))] = mark
            runs.append(data.tobytes().decode())
        for a, found in zip(range(0, len(starts), RUN), self.model.encode_batch_fast(runs, add_special_tokens=False)):
            own = np.array(found.ids, np.uint32)
            marks = np.flatnonzero(own == self.mark)
            n = len(starts[a : a + RUN])
            if len(marks) == n:
                ids.append(np.delete(own, marks))
                length.append(np.diff(marks, prepend=-1) - 1)
            else:
                words = [texts.data[x:y].tobytes().decode() for x, y in zip(starts[a : a + RUN], ends[a : a + RUN])]
                each = [e.ids for e in self.model.encode_batch_fast(words, add_special_tokens=False)]
                ids.append(np.array([i for e in each for i in e], np.uint32))
                length.append(np.array([len(e) for e in each], np.int64))
        return np.concatenate(ids), np.concatenate(length)

    def _learn(self, hashes: np.ndarray, ids: np.ndarray, length: np.ndarray) -> None:
        """Add words in the order of their hashes."""
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.start = np.insert(self.start, at, len(self.ids) + np.cumsum(length) - length)
        self.length = np.insert(self.length, at, length)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start (one more at the end)."""
        words = find_words(texts)
        if not len(words.starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts.bounds), np.int64)
        distinct, one, which = np.unique(words.hashes(texts.data), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = at == len(self.known)
        new[~new] = self.known[at[~new]] != distinct[~new]
        if new.any():
            if len(self.known) + new.sum() > MOST_WORDS:
                self._forget()
                new[:] = True
            self._learn(distinct[new], *self._ids(texts, words.starts[one[new]], words.ends[one[new]]))
            at = np.searchsorted(self.known, distinct)
        start, length = self.start[at][which], self.length[at][which]
        bounds = np.concatenate([[0], np.cumsum(length)])[words.first]
        return self.ids[ragged(start, length)], bounds
