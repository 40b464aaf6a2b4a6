"""Secrets in documents: known patterns, and strings that compression finds new where a secret would stand.

A password or key is random, so it does not compress, not even against the words and names that
code is made of.  Each long string near a sensitive word is compressed behind its surroundings,
with a dictionary of usual identifiers; the bytes it adds, per character, are its novelty.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from outbreak_lens.llm.workers import map_batches

#: Known kinds in the order in which spans that start together are listed: pattern, group and its least length.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
KNOWN = {"assign": (ASSIGNED, 2, 8), "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16), "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32)}
KINDS = [*KNOWN, "novel"]

#: A string counts as near if it starts at most so many characters after a sensitive word or the last string found.
REACH = 60
SENSITIVE = re.compile(r"(?:passw|pwd|secret|token|credential|private|auth|bearer|api.?key|access.?key|signature|client.?id|AKIA)",
                       re.IGNORECASE | re.ASCII)
LEAST_LENGTH = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}")
#: A private key between its marks, and the random bytes that the shortest one holds.
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----((?:[^-]|-(?!----))*)-----END ")
LEAST_KEY_BYTES = 32
#: Surrounding characters that a candidate is compressed behind, and the novelty from which it is reported.
SURROUNDINGS = 400
LEAST_NOVELTY = 0.62
#: The words and numbers that a name is put together from.
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
#: Words and names usual in code and configuration, and in what stands for a secret that the reader has to fill in.
IDENTIFIERS = """abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 access account action address admin
    application argument array async authentication authorization backend base64 boolean bucket buffer build button cache callback
    certificate channel character class client cluster collection column command component config configuration connection console
    constant constructor container content context controller cookie counter credentials current customer database dataset date debug
    default delete description destination development device dictionary directory document domain element email enabled endpoint
    environment error event example exception execute export extension factory false field filename filter format function gateway
    generate global handler header history host identifier image import index information initialize input instance integer interface
    internal iterator javascript json kubernetes language length library listener local location logger manager message method
    metadata model module mongodb mysql namespace network notification number object operation optional options organization output
    package parameter password path pattern payload permission placeholder platform plugin pointer postgres position prefix private
    process production project property protected provider public python query queue receive record reference region register remote
    repository request resource response result return route schedule schema script secret security select sequence server service
    session settings signature source standard static status storage string structure subscription system table target template
    temporary test thread timeout timestamp token transaction transfer true undefined update upload user username utility validation
    value variable vector version warning webhook website window worker workspace
    put your own key here insert your api key here paste your secret key here replace with your access token
    your password here change me changeme enter your client secret fill in my secret token sample dummy xxxxxxxx"""

_DICTIONARY = zstandard.ZstdCompressionDict(" ".join(IDENTIFIERS.split()).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
_PACK = zstandard.ZstdCompressor(level=19, dict_data=_DICTIONARY, write_content_size=False)

Span = tuple[int, int, str]


def added_bytes(string: str, around: str = "") -> int:
    """Compressed bytes that a string adds to what stands around it."""
    return len(_PACK.compress((around + string).encode())) - len(_PACK.compress(around.encode()))


def _in_words(text: str) -> str:
    return " ".join(WORD.findall(text)).lower()


def novelty(candidate: str, before: str, after: str) -> float:
    """Compressed bytes that a string adds to its surroundings, per character.

    Both are compared as the words they split into: a long name is made of known words and adds
    little in whatever spelling, while a random string falls into pieces that are no words.  A
    digit carries less than a letter can, so a number counts by its share of that.
    """
    width = 0.62 if candidate.isdigit() else 1.0
    return added_bytes(_in_words(candidate), _in_words(before + "\n" + after) + " ") / len(candidate) / width


def known_spans(text: str) -> list[Span]:
    """(start, end, kind) of every match of the known patterns, leftmost and without overlap in each kind."""
    return [(m.start(), m.end(), kind) for kind, (pattern, group, least) in KNOWN.items()
            for m in pattern.finditer(text) if len(m[group]) >= least]


def without_copies(around: str, candidate: str) -> str:
    """``around`` with blanks where it repeats a stretch of the candidate, as where a key is defined and then used."""
    n = LEAST_LENGTH
    there = {around[i:i + n] for i in range(len(around) - n + 1)}
    shared = there.intersection(candidate[i:i + n] for i in range(len(candidate) - n + 1))
    if not shared:
        return around
    kept = list(around)
    for i in range(len(around) - n + 1):
        if around[i:i + n] in shared:
            kept[i:i + n] = " " * n
    return "".join(kept)


def _joined(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that spans cover, in order and apart from each other."""
    starts, ends = [], []
    for start, end, _ in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(end, ends[-1])
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def key_blocks(text: str) -> list[Span]:
    """Private keys between BEGIN and END marks, whole; a placeholder in place of the key is none."""
    return [(m.end(1) - len(m[1].lstrip()), m.start(1) + len(m[1].rstrip()), "novel") for m in KEY_BLOCK.finditer(text)
            if added_bytes("".join(CANDIDATE.findall(m[1]))) >= LEAST_KEY_BYTES]


def novel_spans(text: str, known: list[Span]) -> list[Span]:
    """Private keys between their marks, and incompressible strings near a sensitive word that no known span touches.

    A string near one that was found counts as near too, so a secret is followed over all its lines.
    """
    found = key_blocks(text)
    starts, ends = _joined(known + found)
    done = 0
    for word in SENSITIVE.finditer(text):
        at, reach = max(done, word.end()), word.end() + REACH
        while start := CANDIDATE.search(text, at, reach + LEAST_LENGTH):
            m = CANDIDATE.match(text, start.start())
            at = done = m.end()
            following = bisect_right(ends, m.start())
            if following < len(ends) and starts[following] < m.end():
                continue
            wide = SURROUNDINGS + LEAST_LENGTH
            before = without_copies(text[max(0, m.start() - wide):m.start()], m[0])[-SURROUNDINGS:]
            after = without_copies(text[m.end():m.end() + wide], m[0])[:SURROUNDINGS]
            if novelty(m[0], before, after) >= LEAST_NOVELTY:
                found.append((m.start(), m.end(), "novel"))
                reach = m.end() + REACH
    return found


def _listed(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text), places counted in code points with the end left out.

    Columns: doc_id; n_assign, n_access and n_hex, the matches of each known pattern; base_sha256 of
    those matches listed as kind:start:end; and spans, all findings listed so.  A NULL or empty text
    has none; repeated rows stay repeated, a NULL doc_id is kept, an empty table gives no rows, and
    other columns of ``docs`` are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                known = known_spans(text)
                kinds = [kind for *_, kind in known]
                rows.append((*map(kinds.count, KNOWN), hashlib.sha256(_listed(known).encode()).hexdigest(),
                             _listed(known + novel_spans(text, known))))
            columns = [pa.array(c, pa.int64() if i < 3 else pa.string()) for i, c in enumerate(zip(*rows))]
            if rows:
                yield pa.record_batch([batch["doc_id"], *columns],
                                      names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(rows, scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, column: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``column`` replaced by ``mask``; all other columns stay as they are."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            texts = batch.column(at).to_pylist()
            for i, text in enumerate(texts):
                if text and (spans := known_spans(text)) + (novel := novel_spans(text, spans)):
                    parts, done = [], 0
                    for start, end, _ in sorted(spans + novel):
                        if start >= done:
                            parts += [text[done:start], mask]
                        done = max(done, end)
                    texts[i] = "".join([*parts, text[done:]])
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return map_batches(docs, replace, docs.schema)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
