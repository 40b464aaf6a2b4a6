"""Unigram pieces against the library's own search over the same scores, and a plain search."""

import random

import numpy as np
import pytest

from outbreak_lens.llm.sentencepiece import MARKER, PIECE_MODEL, UnigramEncoder, encode_pieces
from outbreak_lens.llm.token_ids import tokenizer_path
from tests.llm.rows import ODD_TEXTS


@pytest.fixture(scope="module")
def own():
    return UnigramEncoder(tokenizer_path(PIECE_MODEL))


def plain_score(own, text):
    """The best total score of a text, one position at a time."""
    scores = dict(zip((own.pieces[i].decode() for i in own.normal_ids), own.scores))
    text = MARKER + text.replace(" ", MARKER)
    best = [0.0]
    for to in range(1, len(text) + 1):
        choices = [best[a] + scores[text[a:to]] for a in range(max(0, to - 16), to) if text[a:to] in scores]
        if text[to - 1] not in scores:
            choices.append(best[to - 1] + own.unknown_score)
        best.append(max(choices))
    return best[-1]


def test_pieces_are_the_most_likely(own):
    rng = random.Random(5)
    texts = [t for t in ODD_TEXTS if t] + ["".join(rng.choices("aeiounrst  é漢\n.", k=60)) for _ in range(200)]
    ids, lengths = own.encode(texts)
    by_id = dict(zip(own.normal_ids.tolist(), own.scores))
    for text, part in zip(texts, np.split(ids, np.cumsum(lengths)[:-1])):
        assert own.decode(part) == text
        known = {own.pieces[i].decode() for i in own.normal_ids}
        unknown = sum(c.replace(" ", MARKER) not in known for c in text)
        total = sum(by_id[i] for i in part.tolist() if i in by_id) + unknown * own.unknown_score
        assert total == pytest.approx(plain_score(own, text))


def test_documents(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    rows = encode_pieces(docs).orderBy("doc_id").collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.restored and r.n_pieces == len(r.ids) for r in rows)
    assert [r.n_pieces for r in rows[:2]] == [0, 0]
    assert encode_pieces(docs.limit(0)).collect() == []
