"""Fast exact encoding with a `tokenizers` vocabulary file.

Sub-word encoding is slow and works on each white-space-delimited chunk alone,
so every distinct chunk is encoded once per worker and then looked up.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

#: Unicode white space, as the vocabularies' own patterns define it.
SPACE = "\t-\r \x85\xa0  -     　"
#: Chunks that never share a token: a word with at most one leading blank, or white space.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Chunks that a worker remembers from one batch to the next; bounds memory, not results.
CACHE_CHUNKS = 800_000


def default_tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


class _Seen(dict):
    """Numbers chunks in the order in which they first appear."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = n = len(self)
        self.new.append(chunk)
        return n


class Encoder:
    """Encodes whole texts as `Tokenizer.encode(text, add_special_tokens=False).ids` does."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Added tokens may hold or touch white space; texts with one are encoded whole.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.seen, self.ids = _Seen(), np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self) -> None:
        """Encode the chunks that are new, all in one call."""
        found = self.tokenizer.encode(self.seen.new, is_pretokenized=True, add_special_tokens=False)
        lengths = np.bincount(np.array(found.word_ids, np.int64), minlength=len(self.seen.new))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, np.array(found.ids, np.uint32)])

    def _forget(self) -> None:
        """Keep what was learnt last only while there is room."""
        if len(self.seen) > CACHE_CHUNKS:
            for chunk in self.seen.new:
                del self.seen[chunk]
            self.ends = self.ends[: len(self.seen) + 1]
            self.ids = self.ids[: self.ends[-1]]
        self.seen.new = []

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each whole text as unsigned 32-bit integers; none for null."""
        chunks = []
        for text in texts:
            whole = text and any(a in text for a in self.added)
            chunks.append(None if whole else np.fromiter(map(self.seen.__getitem__, CHUNK.findall(text or "")), np.int64))
        if self.seen.new:
            self._learn()
        ids = [self._joined(c) if c is not None else
               np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
               for text, c in zip(texts, chunks)]
        self._forget()
        return ids

    def _joined(self, chunks: np.ndarray) -> np.ndarray:
        starts = self.ends[chunks]
        lengths = self.ends[chunks + 1] - starts
        at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        return self.ids[at + np.arange(len(at))]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(path)
