"""Archives read back against the pages that went in."""

import hashlib

import zstandard
from pyspark.sql import functions as F

from outbreak_lens.llm.warc import DICTIONARY_FRAME, read_archives, write_archives


def test_round_trip(spark, scratch):
    big, other = "<p>é" + "x" * 999, "".join(f"<p>line {i}</p>\r\n\r\n" for i in range(300))
    rows = [(1, "http://a/ b\n", big), (9, None, big), (4, "http://c", big), (2, "u", "small"), (3, "u", "small"),
            (5, "u", None), (6, "u", ""), (7, "u", other), (8, "u", "y" * 999), (10, "u", "y" * 999),
            (11, "u", "z" * 1000), (11, "u", "z" * 1000), (12, "u", "\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string")
    files = write_archives(pages.repartition(3), scratch)
    got = sorted(read_archives(files).drop("url").collect(), key=lambda r: r.page_id)
    expected = []
    for page_id, _, html in sorted(rows, key=lambda r: r[0]):
        data = (html or "").encode()
        kept = max(i for i, _, h in rows if (h or "") == (html or ""))
        revisit = len(data) >= 1000 and page_id != kept
        expected.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", kept if revisit else None))
    assert [tuple(r) for r in got] == expected
    assert files.agg({"n_records": "sum"}).first()[0] == len(rows)
    assert write_archives(pages.limit(0), scratch).collect() == []


def test_records_are_frames_behind_a_dictionary(spark, scratch):
    pages = spark.range(400).selectExpr("id as page_id", "concat('http://h/', id) as url",
                                        "concat('<html><body>some page number ', id, repeat(' text', 50), '</body>') as html")
    path = write_archives(pages.coalesce(1), scratch).first().path
    data = open(path.removeprefix("file://"), "rb").read()
    assert int.from_bytes(data[:4], "little") == DICTIONARY_FRAME
    size = int.from_bytes(data[4:8], "little")
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size])).decompressobj()
    first = unpack.decompress(data[8 + size:])
    assert first.startswith(b"WARC/1.1\r\n") and first.count(b"WARC/1.1") == 1 and unpack.unused_data


def test_archives_are_read_by_several_tasks(spark, scratch):
    pages = spark.range(60).selectExpr("id as page_id", "'u' as url", "'x' as html").repartition(12)
    records = read_archives(write_archives(pages, scratch))
    assert records.select(F.spark_partition_id()).distinct().count() > 4 and records.count() == 60
