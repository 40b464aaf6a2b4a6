"""Encode and decode whole texts by byte-pair merging; long text without a place to split goes by halves.

Merging a word takes longer than in proportion to its length, and text such as encoded data or
scripts written without spaces can run on for megabytes.  Such a run is cut in halves, the halves
in halves, and the short pieces are encoded together, independently of each other.  Neighbours are
then joined: a window around the cut is encoded again and grows until its first token is the one
the left side has there and its last token the one the right side has.  Every two tokens in a row
then come from a text encoded as a whole, which makes the joined tokens those of the joined text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_lens.llm.token_ids import TokenEncoder, byte_of_letter, text_runs, tokenizer_path
from outbreak_lens.llm.workers import map_batches

#: Runs longer than this many characters are halved.
LEAF = 4096
#: Characters on either side of a cut that are encoded again at first.
WINDOW = 16


class Tokens(NamedTuple):
    """Ids of a stretch of text, and where each token's characters begin and end in the whole text."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def splits(self) -> np.ndarray:
        """Which tokens begin with a character of their own, so that text can be taken from there."""
        return np.append(True, self.starts[1:] >= self.ends[:-1])


class TreeEncoder(TokenEncoder):
    """Token ids of texts, equal to the tokenizer library's, with long runs encoded by halves."""

    def __init__(self, path: str, leaf: int = LEAF) -> None:
        super().__init__(path)
        self._leaf = leaf
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]

    def vocabulary(self) -> dict[str, int]:
        """The id of every token, added ones included."""
        return self._tokenizer.get_vocab(with_added_tokens=True)

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        ids = super().encode_parts([part if len(part) <= self._leaf else "" for part in parts])
        for i, part in enumerate(parts):
            if len(part) > self._leaf:
                ids[i] = self.encode_run(part)
        return ids

    def encode_run(self, text: str) -> list[int]:
        """The ids of a text of any length, by halves."""
        cuts = self._cuts(text, 0, len(text))
        bounds = list(zip([0, *cuts], [*cuts, len(text)]))
        pieces = self._encode([text[a:b] for a, b in bounds], [a for a, _ in bounds])
        while len(pieces) > 1:
            joined = [self._join(text, *pair) for pair in zip(pieces[::2], pieces[1::2])]
            pieces = joined + pieces[len(joined) * 2:]
        return pieces[0].ids.tolist()

    def _cuts(self, text: str, start: int, end: int) -> list[int]:
        """Where to cut a stretch into halves, and these again, in order."""
        if end - start <= self._leaf:
            return []
        middle = next((at for at in range((start + end) // 2, end) if self._may_cut(text, at)), None)
        return [] if middle is None else [*self._cuts(text, start, middle), middle, *self._cuts(text, middle, end)]

    def _may_cut(self, text: str, at: int) -> bool:
        """Not in or just after a short form such as 'll, nor inside one of the tokenizer's added tokens."""
        if "'" in text[max(0, at - 3):at + 1]:
            return False
        return not any(token in text[max(0, at - len(token) + 1):at + len(token) - 1] for token in self._added)

    def _encode(self, texts: list[str], starts: list[int]) -> list[Tokens]:
        found = []
        for encoded, start in zip(self._tokenizer.encode_batch(texts, add_special_tokens=False), starts):
            offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2) + start
            found.append(Tokens(np.array(encoded.ids, np.int64), offsets[:, 0], offsets[:, 1]))
        return found

    def _join(self, text: str, left: Tokens, right: Tokens) -> Tokens:
        """The tokens of two neighbouring stretches together."""
        cut, first, last = int(left.ends[-1]), int(left.starts[0]), int(right.ends[-1])
        from_left, from_right = np.flatnonzero(left.splits()), np.flatnonzero(right.splits())
        width = WINDOW
        while True:
            i = from_left[max(0, np.searchsorted(left.starts[from_left], cut - width, "right") - 1)]
            after = np.searchsorted(right.starts[from_right], cut + width)
            j = from_right[after] if after < len(from_right) else len(right.ids)
            a, b = int(left.starts[i]), int(right.starts[j]) if j < len(right.ids) else last
            [window] = self._encode([text[a:b]], [a])
            if ((a == first or window.ids[0] == left.ids[i])
                    and (b == last or window.ids[-1] == right.ids[j - 1])):
                return Tokens(*(np.concatenate([x[:i], w, y[j:]]) for x, w, y in zip(left, window, right)))
            width *= 2


class TokenTexts:
    """The bytes and the decimal number of every token id."""

    def __init__(self, encoder: TreeEncoder) -> None:
        names = encoder.vocabulary().items()
        byte = byte_of_letter()
        self.bytes = {number: bytes(byte[ord(letter)] for letter in name) for name, number in names}
        self.decimals = {number: b",%d" % number for _, number in names}

    def decode(self, ids: list[int]) -> bytes:
        """UTF-8 of the decoded text; bytes that are no text become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace").encode()

    def listed(self, ids: list[int]) -> bytes:
        """The ids as decimal numbers joined by commas."""
        return b"".join(map(self.decimals.__getitem__, ids))[1:]


@lru_cache(1)
def _tools(path: str) -> tuple[TreeEncoder, TokenTexts]:
    encoder = TreeEncoder(path)
    return encoder, TokenTexts(encoder)


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): how many ids its text has, and digests of the ids and of their decoding.

    ``ids_sha256`` is of the decimal ids joined by commas, ``decoded_sha256`` of the decoded text in
    UTF-8.  A NULL text counts as empty and has no ids, repeated rows are encoded each, NULL ids stay
    and other columns are ignored.
    """
    tokenizer = tokenizer or tokenizer_path()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, texts = _tools(tokenizer)
        for batch in batches:
            column = batch["text"].to_pylist()
            for lo, hi in text_runs(column):
                ids, lengths = encoder.encode(column[lo:hi])
                bounds = [0, *accumulate(lengths.tolist())]
                own = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(lo, hi - lo), "n_tokens": lengths.astype(np.int64),
                    "ids_sha256": [hashlib.sha256(texts.listed(i)).hexdigest() for i in own],
                    "decoded_sha256": [hashlib.sha256(texts.decode(i)).hexdigest() for i in own]})

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), digests,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of ids and decoded texts of all documents."""
    return encode_and_decode(spark.read.parquet(f"{tables}/documents.parquet"))
