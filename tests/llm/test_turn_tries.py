"""The prefix tree against a plain dictionary of all prefixes.  Chat turns are made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pytest

from outbreak_lens.llm import turn_tries
from outbreak_lens.llm.files import new_folder
from outbreak_lens.llm.turn_tries import DoubleArrayTrie, conversation_tree, dense_numbers, shared_prefixes
from tests.conftest import sf_dir

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _expected(rows):
    own = {}
    for c, turn, role, text in rows:
        if c is not None:
            own.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        path = tuple(own.get(c - c % 5, [])[:h] + turns[h:])
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append((c, d == len(path)))
    leaves, saved, children = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, own_members in members.items():
        gain = (len(own_members) - 1) * len(path[-1][1].encode()) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += children[path] == 0
            saved[path[:d]] += gain
    return sorted(
        (min(m)[0], len(path), min(members[path[:-1]])[0] if path else None, len(m), children[path], leaves[path],
         saved[path], hashlib.sha256(",".join(str(c) for c, ends in sorted(m) if ends).encode()).hexdigest())
        for path, m in members.items())


def _tree(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    return sorted(map(tuple, conversation_tree(df, new_folder(spark, "t")).collect()))


def test_whole_table(spark):
    root = sf_dir("sf0.01")
    rows = spark.read.parquet(f"{root}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    assert sorted(map(tuple, shared_prefixes(spark, root).collect())) == _expected(rows)


@pytest.mark.parametrize("stretch", [1, 3, 256])
def test_shared_long_and_odd_conversations(spark, monkeypatch, stretch):
    monkeypatch.setattr(turn_tries, "STRETCH", stretch)
    monkeypatch.setattr(turn_tries, "SLICE", 4)
    chance = random.Random(stretch)
    rows = [(c, t, chance.choice(["user", None]), chance.choice(["ok", "é", "", None]))
            for c in range(40) for t in range(chance.randrange(1, 14))]
    rows += [(c, t, "user", f"copy {t}") for c in (50, 55, 60, 65, 100) for t in range(30 + c // 60)]
    rows += [(-3, None, "user", "a"), (-3, None, "user", "a"), (None, 1, "user", "lost"), (71, 5, "user", "alone")]
    assert _tree(spark, rows) == _expected(rows)


def test_empty_table(spark):
    assert _tree(spark, []) == []


def test_double_array_finds_every_child():
    random_numbers = np.random.default_rng(2)
    trie, nodes = DoubleArrayTrie(), np.zeros(3000, np.int64)
    for _ in range(4):
        symbols = random_numbers.integers(0, 500, len(nodes)) ** 2 // 500
        children = trie.add(nodes, symbols)
        assert (trie.check[children] == nodes).all() and (trie.base[nodes] + symbols == children).all()
        assert len(np.unique(children)) == len({*zip(nodes.tolist(), symbols.tolist())})
        nodes = children
    assert len(trie.check) < 40_000


def test_dense_numbers():
    assert dense_numbers(np.array([5, 1, 5, 5]), np.array([2, 2, 2, 9])).tolist() == [1, 0, 1, 2]
