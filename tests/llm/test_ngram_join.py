"""The shingle join against a plain all-pairs comparison."""

import random
import re

import pytest

from outbreak_lens.llm import ngram_join
from outbreak_lens.llm.ngram_join import near_duplicate_groups


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return set(zip(*(words[k:] for k in range(width))))


def expected(rows, width, percent):
    sets = [shingles(t, width) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group):
        least[g] = min(doc, least.get(g, doc))
    return sorted((doc, len(s), least[g]) for (doc, _), s, g in zip(rows, sets, group))


def family_rows(seed):
    """Invented texts: families of edited copies, exact copies, short texts and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["été", "x" * 3000]
    rows = []
    for _ in range(6):
        base = rng.choices(vocabulary, k=rng.choice([3, 12, 60, 200]))
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(rng.choice([" ", "\n", "\t "]).join(copy))
    rows += ["", None, " \n", "Single", "single", "two words", "Two  WORDS", "two", "É a b c", "é a b c", "a\x1cb c d"]
    ids = rng.sample(range(1000), len(rows))
    return list(zip(ids, rows))


@pytest.mark.parametrize("width,percent,limits", [(3, 90, {}), (5, 80, {}), (3, 60, {}),
                                                  (3, 60, {"SHORT_LIST": 2, "PIECE": 3})])
def test_groups_match_all_pairs(spark, monkeypatch, width, percent, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ngram_join, name, value)
    rows = family_rows(width * percent)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = near_duplicate_groups(docs, width, percent, group_shingles=50 if limits else 2_000_000)
    assert sorted(map(tuple, got.collect())) == expected(rows, width, percent)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(5, "a b c d", 1), (5, "a b c d", 1), (5, "other text here now", 2), (None, "a b c d", 3), (7, "a b c d", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = near_duplicate_groups(docs, 3, 90).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(5, 2, 5), (5, 2, 5), (5, 2, 5), (None, 2, 5), (7, 2, 5)], key=str)
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_prefixes_of_similar_sets_share_enough():
    """Any two sets that are similar enough share the smaller k within their own prefixes."""
    rng = random.Random(4)
    import numpy as np
    for _ in range(300):
        base = rng.sample(range(500), rng.choice([5, 30, 120]))
        other = [x for x in base if rng.random() > 0.05] + rng.sample(range(500, 600), rng.randrange(4))
        a, b = sorted(base), sorted(other)
        common = len(set(a) & set(b))
        if 100 * common < 80 * len(set(a) | set(b)):
            continue
        (la, ka), (lb, kb) = (ngram_join.choose_prefix(np.array([rng.random() * 9 for _ in s]), len(s), 80) for s in (a, b))
        assert len(set(a[:la]) & set(b[:lb])) >= min(ka, kb)
