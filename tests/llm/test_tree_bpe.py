import hashlib
import random

import pytest
from tokenizers import Tokenizer

from outbreak_lens.llm.token_ids import tokenizer_path
from outbreak_lens.llm.tree_bpe import TokenTexts, TreeEncoder, document_encodings, encode_and_decode
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return len(ids), _digest(",".join(map(str, ids))), _digest(library.decode(ids, skip_special_tokens=False))


#: Made-up texts: runs of letters, digits, marks, spaces and short forms in any order.
ALPHABETS = ["abc", "the rain", "aaaaab", "0123456789", "l'l's re've", " \n\t x", "!?'.,-s", "日本語。", "😀é漢a ", "ACGT",
             ["<|endoftext|>", "<|end", "a", " "], ["ing", "tion", "str", "ss", "'", "ll"]]


@pytest.mark.parametrize("leaf", [1, 5, 40])
def test_halves_join_to_the_ids_of_the_whole(library, leaf):
    encoder = TreeEncoder(tokenizer_path(), leaf=leaf)
    chance = random.Random(leaf)
    for n in range(1500):
        letters = ALPHABETS[n % len(ALPHABETS)] if n % 3 else [c for a in ALPHABETS for c in a]
        text = "".join(chance.choices(letters, k=chance.randrange(2, 150)))
        assert encoder.encode_run(text) == library.encode(text, add_special_tokens=False).ids, text


def test_any_ids_decode_like_the_library(library):
    texts = TokenTexts(TreeEncoder(tokenizer_path()))
    chance = random.Random(3)
    for _ in range(300):
        ids = chance.choices(range(50_257), k=chance.randrange(9))
        assert texts.decode(ids).decode() == library.decode(ids, skip_special_tokens=False)
        assert texts.listed(ids).decode() == ",".join(map(str, ids))


def test_whole_table(spark, library):
    got = {r[0]: tuple(r[1:]) for r in document_encodings(spark, sf_dir("sf0.01")).collect()}
    table = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").select("doc_id", "text").collect()
    assert got == {i: _expected(library, text) for i, text in table}


def test_odd_rows(spark, library):
    long_run = "".join(random.Random(1).choices("acgtACGT", k=30_000))
    rows = [(1, None), (1, ""), (None, "x"), (2, "a  b"), (2, "a  b"), (3, long_run), (4, "<|endoftext|>" * 700)]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, encode_and_decode(df).collect()), key=repr)
    assert got == sorted(((i, *_expected(library, t)) for i, t in rows), key=repr)
    assert encode_and_decode(df.limit(0)).count() == 0
