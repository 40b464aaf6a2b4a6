"""Fingerprints against exact weighted similarity, and the order of documents against a plain loop."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa

from outbreak_lens.llm.fingerprints import (document_fingerprints, edited_copy_likeness, fingerprints, likeness,
                                            weighted_samples)
from tests.llm.rows import ODD_TEXTS


def generalised_jaccard(a, b):
    a, b = (Counter(zip(t.split(), t.split()[1:])) for t in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def test_share_of_equal_picks_is_the_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for pair in range(150):
        words = [f"w{i}.{pair}" for i in rng.zipf(1.6, 300) % 40]
        other = [w if rng.random() > 0.15 else f"v{rng.integers(9)}" for w in words]
        a, b = " ".join(words), " ".join(other)
        picks = fingerprints(pa.array([a, b]))
        errors.append(likeness(picks[0], picks[1]) - generalised_jaccard(a, b))
    assert abs(np.mean(errors)) < 0.012 and np.max(np.abs(errors)) < 0.2


def test_heavier_terms_are_picked_in_proportion():
    terms = np.arange(1, 400, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    heavy = np.where(np.arange(len(terms)) < 100, 4, 1)
    same = likeness(weighted_samples(terms, heavy), weighted_samples(terms, np.ones(len(terms), int)))
    assert abs(same - len(terms) / heavy.sum()) < 0.15


def test_edited_copies_follow_descending_ids(spark):
    rows = [((i * 5) % 97, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, part int").repartition(5)
    got = {r.doc_id: r for r in edited_copy_likeness(docs).collect()}
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    for (doc_id, text), (next_id, following) in zip(ordered, ordered[1:] + ordered[:1]):
        third, row = len(text) // 3, got[doc_id]
        edited = text[:len(text) - third] + following[:third]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and (row.near_edited == 1 or edited != text)
        assert row.near_next == likeness(*(np.frombuffer(bytes.fromhex(got[i].fingerprint), ">u2") for i in (doc_id, next_id)))
    alone = {r.doc_id: r.fingerprint for r in document_fingerprints(docs).collect()}
    assert alone == {i: r.fingerprint for i, r in got.items()}


def test_single_empty_and_null_rows(spark):
    one = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    assert edited_copy_likeness(one).first().near_next == 1
    assert edited_copy_likeness(one.limit(0)).collect() == []
    odd = spark.createDataFrame([(None, "a"), (None, None), (3, "b"), (3, "b")], "doc_id long, text string")
    assert edited_copy_likeness(odd).count() == 4
