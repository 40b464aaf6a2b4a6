"""SentencePiece encoding and decoding: the most likely pieces of each word under a unigram model.

Pieces stand in a double-array trie with their log scores.  A Viterbi search finds, for every
position, the best way to reach it; it runs over many words at once, one array step for each
byte of depth.  Characters without a piece fall back to byte pieces.  A space is written as the
marker character, one is put in front of the text, and decoding takes it off again.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from outbreak_lens.llm.token_ids import WordEncoder, text_runs, tokenizer_path
from outbreak_lens.llm.workers import map_batches

PIECE_MODEL = "piece_bpe_32k.model"
MARKER = "▁"
#: An unknown character's score lies this far below the lowest piece's.
UNKNOWN_PENALTY = 10.0
_BEFORE_SPACES = re.compile(r"(?<=[^ ])(?= )")


class DoubleArrayTrie:
    """Byte strings by two arrays: from state s, byte c leads to base[s] + c if check there is s."""

    def __init__(self, keys: list[bytes]) -> None:
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for number, key in enumerate(keys):
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = number
        spans = [(min(c), max(c)) for c in children if c]
        size = 512 + sum(high - low + 1 for low, high in spans)
        self.base, self.check, self.value = np.zeros(size, np.int64), np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        free = 256
        waiting = [(0, 0)]
        while waiting:
            node, state = waiting.pop()
            self.value[state] = ends.get(node, -1)
            if own := children[node]:
                base = self.base[state] = free - min(own)
                free += max(own) - min(own) + 1
                for byte, child in own.items():
                    self.check[base + byte] = state
                    waiting.append((child, int(base) + byte))

    def matches(self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, number) of every key found in ``data`` at each start, not beyond its limit."""
        found = []
        own, state, at = np.arange(len(starts)), np.zeros(len(starts), np.int64), starts.copy()
        while len(own):
            live = at < limits[own]
            own, state, at = own[live], state[live], at[live]
            following = self.base[state] + data[at]
            live = self.check[following] == state
            own, state, at = own[live], following[live], at[live] + 1
            ends = self.value[state] >= 0
            found.append((starts[own[ends]], at[ends], self.value[state[ends]]))
        return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 3


class UnigramEncoder(WordEncoder):
    """Encodes texts with the pieces of a SentencePiece model file.

    The file's scores may be merge ranks instead of log probabilities (``ranked``); by Zipf's law,
    a piece's log score is then minus the logarithm of its rank.
    """

    def __init__(self, path: str, ranked: bool = True) -> None:
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
        self.pieces = [b"" if special[i] else model.id_to_piece(i).encode() for i in ids]
        for byte, i in enumerate(self.byte_ids):
            self.pieces[i] = bytes([byte])
        self.normal_ids = np.flatnonzero(~np.array(special))
        scores = np.array([model.get_score(int(i)) for i in self.normal_ids])
        self.scores = -np.log(2 - scores) if ranked else scores
        self.unknown_score = self.scores.min() - UNKNOWN_PENALTY
        self.trie = DoubleArrayTrie([self.pieces[i] for i in self.normal_ids])
        super().__init__()

    def parts(self, text: str) -> list[str | tuple[str]]:
        """The text with a space in front, cut before each space that follows another character."""
        if text[0] == " " or "  " in text:
            return [part[1:] for part in _BEFORE_SPACES.split(" " + text)]
        return text.split(" ")

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        encoded = [part.replace(" ", MARKER).encode() for part in parts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        begins = np.concatenate([[0], ends[:-1]])
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        limits = ends[np.searchsorted(ends, starts, "right")]
        widths = np.diff(np.concatenate([starts, [len(data)]]))
        frm, to, number = self.trie.matches(data, starts, limits)
        alone = np.ones(len(data) + 1, bool)
        alone[frm[to - frm == widths[np.searchsorted(starts, frm)]]] = False
        unknown = starts[alone[starts]]
        frm = np.concatenate([frm, unknown])
        to = np.concatenate([to, unknown + widths[alone[starts]]])
        ids = np.concatenate([self.normal_ids[number], np.full(len(unknown), -1)])
        scores = np.concatenate([self.scores[number], np.full(len(unknown), self.unknown_score)])
        return self._best(data, begins, ends, frm, to, ids, scores)

    def _best(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray, frm: np.ndarray, to: np.ndarray,
              ids: np.ndarray, scores: np.ndarray) -> list[list[int]]:
        """Viterbi over all parts in step: the candidates that end at each part's k-th byte, for growing k."""
        best = np.full(len(data) + 1, -np.inf)
        back, piece = np.zeros(len(data) + 1, np.int64), np.zeros(len(data) + 1, np.int64)
        own = np.searchsorted(ends, frm, "right")
        depth = to - begins[own]
        order = np.lexsort((frm, to, depth))
        frm, to, ids, scores, own, depth = (x[order] for x in (frm, to, ids, scores, own, depth))
        first = frm == begins[own]
        bounds = np.flatnonzero(np.diff(depth, prepend=-1, append=-1))
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            total = scores[lo:hi] + np.where(first[lo:hi], 0, best[frm[lo:hi]])
            target = np.flatnonzero(np.diff(to[lo:hi], prepend=-1))
            top = np.maximum.reduceat(total, target)
            sizes = np.diff(np.append(target, hi - lo))
            chosen = np.flatnonzero(total == np.repeat(top, sizes))[::-1]
            at = to[lo:hi][chosen]
            best[at], back[at], piece[at] = total[chosen], frm[lo:hi][chosen], ids[lo:hi][chosen]
        out: list[list[int]] = [[] for _ in ends]
        back_list, piece_list, raw = back.tolist(), piece.tolist(), data.tobytes()
        for row, begin, at in zip(out, begins.tolist(), ends.tolist()):
            while at > begin:
                before = back_list[at]
                if piece_list[at] >= 0:
                    row.append(piece_list[at])
                else:
                    row.extend(self.byte_ids[b] for b in reversed(raw[before:at]))
                at = before
            row.reverse()
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of encoded ids: markers become spaces, and the one in front goes."""
        text = b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.replace(MARKER, " ")[1:]


@lru_cache(1)
def unigram_encoder(path: str) -> UnigramEncoder:
    """The worker process's encoder for a model file."""
    return UnigramEncoder(path)


def encode_pieces(docs: DataFrame, model: str | None = None, with_ids: bool = True) -> DataFrame:
    """Piece ids of every row of ``docs`` (doc_id, text), and what they decode to.

    Columns: doc_id; n_pieces; ids_crc32, the checksum of the ids as little-endian unsigned 32-bit
    numbers; decoded_sha256 of the decoded text; restored, whether that is the text itself; and ids
    unless ``with_ids`` is off.  A NULL or empty text has no pieces.  A text that holds the marker
    character comes back with a space for it.
    """
    model = model or tokenizer_path(PIECE_MODEL)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = unigram_encoder(model)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for lo, hi in text_runs(texts):
                ids, lengths = own.encode(texts[lo:hi])
                parts = np.split(ids, np.cumsum(lengths)[:-1])
                decoded = [own.decode(p) for p in parts]
                out = {"doc_id": batch["doc_id"].slice(lo, hi - lo), "n_pieces": lengths,
                       "ids_crc32": pa.array([zlib.crc32(p.astype("<u4")) for p in parts], pa.int64()),
                       "decoded_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in decoded],
                       "restored": [a == b for a, b in zip(decoded, texts[lo:hi])]}
                if with_ids:
                    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                    out["ids"] = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.view(np.int32)))
                yield pa.record_batch(out)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(rows, encode, "doc_id long, n_pieces long, ids_crc32 long, decoded_sha256 string, restored boolean"
                           + ", ids array<int>" * with_ids)


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode all documents with the piece model."""
    return encode_pieces(spark.read.parquet(f"{tables}/documents.parquet"), with_ids=False)
