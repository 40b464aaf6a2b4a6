"""Token ids, their files and packed sequences against the tokenizer library itself."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from outbreak_lens.llm import simple8b, token_files
from outbreak_lens.llm.packing import pack_documents, sequences
from outbreak_lens.llm.token_files import read_token_files, write_token_files
from outbreak_lens.llm.token_ids import TokenEncoder, tokenizer_path
from tests.llm.rows import ODD_TEXTS


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in ODD_TEXTS]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_equals_library(library_ids):
    own = TokenEncoder(tokenizer_path())
    for _ in range(2):
        ids, lengths = own.encode_with_end(ODD_TEXTS)
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == library_ids


@pytest.mark.parametrize("n", [0, 1, 59, 60, 61, 1000])
def test_simple8b_round_trip(n):
    rng = np.random.default_rng(n)
    for top in (1, 2, 40, 50257, 2**32 - 1):
        ids = np.where(rng.random(n) < 0.9, rng.integers(0, min(top, 30), n), rng.integers(0, top, n)).astype(np.uint32)
        assert (simple8b.decode_block(simple8b.encode_block(ids)) == ids).all()
        assert (simple8b.unpack(simple8b.pack(ids), n) == ids).all()


def test_files_round_trip(spark, scratch, monkeypatch, library_ids):
    ids = [(7 * i) % len(ODD_TEXTS) for i in range(len(ODD_TEXTS))]
    docs = spark.createDataFrame(list(zip(ids, ODD_TEXTS)), "doc_id long, text string").repartition(3)
    files = write_token_files(docs, scratch)
    got = [tuple(r) for r in read_token_files(files).orderBy("doc_id").collect()]
    start, expected = 0, []
    for doc_id, tokens in sorted(zip(ids, library_ids)):
        expected.append((doc_id, start, len(tokens), checksum(tokens)))
        start += len(tokens)
    assert got == expected
    assert read_token_files(write_token_files(docs.limit(0), scratch)).collect() == []


def test_small_blocks(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 7)
    import pyarrow as pa
    with token_files.new_file(str(tmp_path), ".tokens") as (out, path):
        writer = token_files.TokenFileWriter(out)
        writer.add(pa.array([1, None]), np.arange(20, dtype=np.uint32), np.array([17, 3]))
        writer.add(pa.array([3]), np.arange(2, dtype=np.uint32), np.array([2]))
        writer.close()
    got = [(d, i.tolist()) for d, i in token_files.read_token_file(path)]
    assert got == [(1, list(range(17))), (None, [17, 18, 19]), (3, [0, 1])]


def test_packing(spark, scratch, library_ids):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").repartition(4)
    pieces = pack_documents(docs, f"{scratch}/packed", length=100)
    rows = pieces.orderBy("sequence_id", "offset").collect()
    assert sum(r.length for r in rows) == sum(map(len, library_ids))
    place = 0
    for r in rows:
        assert (r.sequence_id, r.offset) == divmod(place, 100)
        own = library_ids[r.doc_id]
        assert r.doc_tokens == len(own) and r.ids == own[r.start:r.start + r.length] and r.ids_crc32 == checksum(r.ids)
        place += r.length
    for doc_id, own in enumerate(library_ids):
        assert sum(r.length for r in rows if r.doc_id == doc_id) == len(own)
    lengths = [len(r.ids) for r in sequences(pieces, 100).orderBy("sequence_id").collect()]
    assert all(n == 100 for n in lengths[:-1]) and (lengths[-1] == 100 or lengths[-1] & (lengths[-1] - 1) == 0)
    assert pack_documents(docs.limit(0), f"{scratch}/none").collect() == []


def test_token_files_are_read_by_several_tasks(spark, scratch):
    docs = spark.createDataFrame([(i, "a text") for i in range(60)], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files = write_token_files(docs, scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    read = read_token_files(files)
    assert read.select(F.spark_partition_id()).distinct().count() > 2 and read.count() == 60
