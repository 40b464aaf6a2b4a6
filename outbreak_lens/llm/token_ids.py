"""Token ids of whole texts from a tokenizer file, with a memory of words already encoded.

Byte-level tokenizers never let a token run from a visible character into a following space.
Text may therefore be cut there and each part encoded by itself; most parts are words met
before, whose ids are looked up.  The ids are those of encoding the text in one piece.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer

BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Parts remembered; beyond that the later half, where rare words are, is forgotten.
MAX_PARTS = 600_000
#: Longer parts are forgotten with the batch that has them.
LONG_PART = 200

_SPACES = re.compile(r"\s\s")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
#: A word of Latin letters with its space, and the ASCII punctuation after it.
_PLAIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, int]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: b for b in own} | {b: 256 + i for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


def byte_of_letter() -> dict[int, int]:
    """The byte that each visible character of a byte-level vocabulary stands for."""
    return {letter: byte for byte, letter in _BYTE_LETTERS.items()}


def tokenizer_path(name: str = BYTE_TOKENIZER) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Words(dict):
    """Number of each text part; a tuple holds a part at a text's start, a string one after a space."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, part: str | tuple[str]) -> int:
        self.new.append(part[0] if isinstance(part, tuple) else " " + part)
        number = self[part] = len(self)
        return number


class WordEncoder:
    """Encodes lists of texts part by part; subclasses say where texts may be cut and what a part's ids are."""

    def __init__(self) -> None:
        self._has_long = False
        self._forget()

    def parts(self, text: str) -> list[str | tuple[str]]:
        """Independent parts of a text: a first one as a tuple, others without the space before them."""
        raise NotImplementedError

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        """The ids of each part, spaces in front included."""
        raise NotImplementedError

    def _forget(self, keep: int = 0) -> None:
        old = self._words if keep else {}
        self._words = _Words()
        self._words.update(islice(old.items(), keep))
        self._starts = self._starts[:keep + 1].copy() if keep else np.zeros(1, np.int64)
        self._ids = self._ids[:self._starts[-1]].copy() if keep else np.empty(1 << 16, np.uint32)

    def _learn(self) -> None:
        new, self._words.new = self._words.new, []
        if not new:
            return
        ids = self.encode_parts(new)
        ends = self._starts[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        if ends[-1] > len(self._ids):
            self._ids = np.concatenate([self._ids, np.empty(int(ends[-1]) * 3 // 2 - len(self._ids), np.uint32)])
        self._ids[self._starts[-1]:ends[-1]] = np.fromiter(chain.from_iterable(ids), np.uint32, int(ends[-1] - self._starts[-1]))
        self._starts = np.concatenate([self._starts, ends])
        self._has_long = max(map(len, new)) > LONG_PART

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many belong to each; NULL counts as empty."""
        known = len(self._words)
        numbers: list[int] = []
        counts = []
        for text in texts:
            parts = self.parts(text) if text else []
            numbers.extend(map(self._words.__getitem__, parts))
            counts.append(len(parts))
        self._learn()
        at = np.array(numbers, np.int64)
        first = self._starts[at]
        lengths = self._starts[at + 1] - first
        ends = np.cumsum(lengths)
        ids = self._ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + lengths, lengths)]
        per_text = np.diff(np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])])
        if self._has_long:
            self._forget(known)
            self._has_long = False
        elif len(self._words) > MAX_PARTS:
            self._forget(MAX_PARTS // 2)
        return ids, per_text

    def encode_with_end(self, texts: list[str | None], end: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, with one more id ``end`` closing every text."""
        ids, lengths = self.encode(texts)
        closed = np.full(len(ids) + len(lengths), end, np.uint32)
        closed[np.arange(len(ids)) + np.repeat(np.arange(len(lengths)), lengths)] = ids
        return closed, lengths + 1


class TokenEncoder(WordEncoder):
    """Ids equal to those of the tokenizer library, for a byte-level tokenizer file, without added special tokens."""

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._marks: dict[str, list[int]] = {"": []}

    def _piece(self, piece: str) -> list[int]:
        """The ids of text that the tokenizer would not split before merging."""
        if not piece.isascii():
            piece = piece.encode().decode("latin-1")
        return [token.id for token in self._tokenizer.model.tokenize(piece.translate(_BYTE_LETTERS))]

    def parts(self, text: str) -> list[str | tuple[str]]:
        if _SPACES.search(text):
            first, *rest = _BEFORE_SPACE.split(text)
            return [(first,), *(p[1:] for p in rest)]
        parts = text.split(" ")
        parts[0] = (parts[0],)
        return parts

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        ids: list[list[int]] = []
        others = []
        for part in parts:
            if plain := _PLAIN_WORD.fullmatch(part):
                word, marks = plain.groups()
                if marks not in self._marks:
                    self._marks[marks] = self._piece(marks)
                ids.append(self._piece(word) + self._marks[marks])
            else:
                others.append(len(ids))
                ids.append([])
        encoded = self._tokenizer.encode_batch_fast([parts[i] for i in others], add_special_tokens=False)
        for i, e in zip(others, encoded):
            ids[i] = e.ids
        return ids


@lru_cache(1)
def encoder(path: str) -> TokenEncoder:
    """The worker process's encoder for a tokenizer file."""
    return TokenEncoder(path)


def text_runs(texts: list[str | None], characters: int = 1 << 21) -> list[tuple[int, int]]:
    """Ranges of texts of about so many characters together, to bound what is encoded at once."""
    bounds, size = [0], 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            bounds.append(i + 1)
            size = 0
    return [(a, b) for a, b in zip(bounds, [*bounds[1:], len(texts)]) if b > a]
