"""Near-duplicate groups of documents: an exact Jaccard self-join on word shingles.

Two documents link when their shingle sets overlap by at least ``percent`` percent of their
union.  The join follows the multi-match form of prefix filtering.  All shingles are put in one
global order, rarest first.  If two sets of n and m shingles are similar enough, the first
(n - needed + k) and (m - needed + k) shingles of both share at least k.  Each document picks
its own k: a longer prefix costs more postings, but asks for more shared shingles, so fewer
pairs reach verification.  A pair has to share the smaller of the two documents' k.

How the work is spread:

* Documents with equal shingle sets count once, under the hash of their set.
* Shingle frequencies come from a count sketch of fixed size over all documents.
* Posting lists of up to SHORT_LIST sets give pairs, which are counted; a longer list links its
  sets to one centre only, so a large family of copies never becomes all its pairs.
* The groups so connected are the only ones compared, each as a whole inside one task.  A group
  beyond ``group_shingles`` is compared posting list by posting list, in pieces of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_lens.llm.components import connected_components
from outbreak_lens.llm.shingles import mix, shingle_sets
from outbreak_lens.llm.workers import map_batches
from outbreak_lens.operators.joins import lookup_join
from outbreak_lens.session import ensure_checkpoint_dir

SKETCH_BITS = 23
STRIPE_BITS = 17
SHORT_LIST = 64
PIECE = 512
MAX_SHARED = 8
#: Cost of comparing two sets, in postings.
VERIFY_COST = 4
#: Shared shingles of a set that are counted at once, to bound memory.
MET_AT_ONCE = 1 << 20


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a sorted shingle set."""
    if not len(shingles):
        return 0
    keyed = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    return int(mix(np.array([keyed.sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, text_key, n_shingles and set_id of every row; equal shingle sets share a set_id."""

    def name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _set_id(s)) for s in shingle_sets(batch["text"], width)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_key": batch["text_key"],
                                   "n_shingles": pa.array([n for n, _ in sets], pa.int64()),
                                   "set_id": pa.array([i for _, i in sets], pa.int64())})

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return map_batches(rows, name_sets, "doc_id long, text_key long, n_shingles long, set_id long")


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
            part = np.frombuffer(unpack.decompress(counts.as_py()), np.uint64)
            total[stripe] = total[stripe] + part if stripe in total else part
    yield from _stripe_rows(total)


def _stripe_rows(total: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(1)
    for stripe, part in total.items():
        yield pa.record_batch({"stripe": pa.array([stripe], pa.int32()),
                               "counts": pa.array([pack.compress(part.astype(np.uint64).tobytes())], pa.binary())})


def shingle_sketch(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold a shingle of each of 2**SKETCH_BITS slots, over all documents.

    Counts are kept as rounded logarithms, two bytes each: the size is fixed, so the result may
    be sent to every task.
    """
    stripes = 1 << (SKETCH_BITS - STRIPE_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            for shingles in shingle_sets(batch["text"], width):
                np.add.at(slots, (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), np.uint32(1))
        yield from _stripe_rows({k: part for k, part in enumerate(slots.reshape(stripes, -1)) if part.any()})

    schema = "stripe int, counts binary"
    parts = map_batches(docs.select("text"), count, schema)
    parts = map_batches(parts.repartition(F.col("stripe"), (F.rand(3) * 16).cast("int")), _sum_stripes, schema)
    totals = map_batches(parts.repartition("stripe"), _sum_stripes, schema).collect()
    sketch = np.zeros((stripes, 1 << STRIPE_BITS), np.float32)
    for stripe, counts in totals:
        sketch[stripe] = np.frombuffer(zstandard.ZstdDecompressor().decompress(bytes(counts)), np.uint64)
    return np.rint(np.log1p(sketch.ravel()) * 16).astype(np.uint16)


def shared_needed(n: int, percent: int) -> int:
    """Shingles that a set of n shares with any partner it links to."""
    return -(-n * percent // 100)


def choose_prefix(estimates: np.ndarray, n: int, percent: int) -> tuple[int, int]:
    """Prefix length and the shared shingles it asks for, at the least estimated cost.

    ``estimates`` holds, in global order, how many other sets are expected under each shingle.
    A prefix costs its postings, and one comparison for every set met at least k times; at most
    (postings met / k) sets can be.
    """
    needed = shared_needed(n, percent)
    base = n - needed
    shared = np.arange(1, min(MAX_SHARED, needed) + 1)
    met = np.cumsum(estimates[:base + len(shared)])[base:]
    best = int(np.argmin(base + shared + met + VERIFY_COST * met / shared))
    return base + int(shared[best]), int(shared[best])


def _postings(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """shingle, set_id, size and shared of every prefix; a task names each set once."""
    levels = shingle_sketch(docs, width)
    load = float(np.expm1(levels / np.float32(16)).mean())
    others = np.maximum(np.expm1(np.arange(int(levels.max()) + 1) / 16) - 1 - load, 0) + load ** 0.5 / 8
    sent = docs.sparkSession.sparkContext.broadcast((levels, others))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, others = sent.value
        seen: set[int] = set()
        for batch in batches:
            found, about = [], []
            for shingles in shingle_sets(batch["text"], width):
                if not len(shingles) or (name := _set_id(shingles)) in seen:
                    continue
                seen.add(name)
                level = levels[(shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                order = np.argsort(level, kind="stable")
                length, shared = choose_prefix(others[level[order]], len(shingles), percent)
                found.append(shingles[order[:length]].view(np.int64))
                about.append((name, len(shingles), shared))
            if found:
                names = np.repeat(np.array(about, np.int64), [len(p) for p in found], axis=0)
                yield pa.record_batch({"shingle": np.concatenate(found), "set_id": names[:, 0].copy(),
                                       "size": names[:, 1].astype(np.int32),
                                       "shared": names[:, 2].astype(np.int32)})

    return map_batches(docs.select("text"), prefixes, "shingle long, set_id long, size int, shared int")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """(shingle, rows) of sorted postings; lone rows inside a batch, which meet nothing, are left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch[c].to_numpy().astype(np.int64) for c in
                         ("shingle", "set_id", "size", "shared")], axis=1)
        rows = rows[np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])]
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(rows[:, 0])) + 1, [len(rows)]])
        keep = np.diff(bounds) > 1
        keep[[0, -1]] = True
        for k in np.flatnonzero(keep):
            yield int(rows[bounds[k], 0]), rows[bounds[k]:bounds[k + 1]]


def _meetings(postings: DataFrame, percent: int) -> DataFrame:
    """Sets that meet in a posting list: pairs (a, b) of a short one, and each set b of a long one with its centre a.

    ``shared`` is how often a pair has to meet; 0 where meeting once in a long list is enough.
    A long list also says which of its pieces of PIECE sets b lies in.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, held, centre, told = None, np.empty((0, 4), np.int64), 0, 0

        def pairs() -> Iterator[pa.RecordBatch]:
            own = held[np.unique(held[:, 1], return_index=True)[1]]
            i, j = np.triu_indices(len(own), 1)
            sizes = own[i, 2], own[j, 2]
            near = np.minimum(*sizes) * 100 >= np.maximum(*sizes) * percent
            i, j = i[near], j[near]
            if len(i):
                yield table(own[i, 1], own[j, 1], np.minimum(own[i, 3], own[j, 3]), None, None)

        def members() -> Iterator[pa.RecordBatch]:
            if len(held):
                piece = (told + np.arange(len(held))) // PIECE
                yield table(np.full(len(held), centre), held[:, 1], np.zeros(len(held), np.int64),
                            np.full(len(held), shingle), piece)

        def table(a, b, shared, posting, piece) -> pa.RecordBatch:
            absent = pa.nulls(len(a), pa.int64())
            return pa.record_batch({
                "a": np.ascontiguousarray(a), "b": np.ascontiguousarray(b), "shared": shared,
                "posting": absent if posting is None else posting, "piece": absent if piece is None else piece})

        for now, rows in _runs(batches):
            if now != shingle:
                yield from members() if told else pairs()
                shingle, held, told = now, rows, 0
            else:
                held = np.concatenate([held, rows])
            if told or len(held) > SHORT_LIST:
                centre = centre if told else int(held[0, 1])
                yield from members()
                told, held = told + len(held), held[:0]
        yield from members() if told else pairs()

    by_list = postings.repartition("shingle").sortWithinPartitions("shingle", "set_id")
    met = map_batches(by_list, meet, "a long, b long, shared long, posting long, piece long")
    return (met.groupBy("a", "b", "posting", "piece")
            .agg(F.count("*").alias("met"), F.min("shared").alias("shared")).where("met >= shared"))


def _groups_to_compare(meetings: DataFrame, sets: DataFrame, group_shingles: int) -> DataFrame:
    """(part, set_id): every two sets that met share a part, and a part's size has a bound."""
    grouped = connected_components(meetings.select("a", "b"))
    grouped = grouped.withColumnRenamed("node", "set_id").join(sets.select("set_id", "n_shingles"), "set_id")
    total = grouped.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    grouped = grouped.join(total, "component")
    whole = grouped.where(F.col("total") <= group_shingles).select(
        F.struct("component", F.lit(None).cast("long").alias("i"), F.lit(None).cast("long").alias("j")).alias("part"),
        "set_id")
    large = meetings.join(grouped.where(F.col("total") > group_shingles).select(F.col("set_id").alias("a")), "a")
    pairs = large.where("posting is null").select(
        F.struct(F.lit(None).cast("long").alias("component"), F.col("a").alias("i"), F.col("b").alias("j")).alias("part"),
        F.explode(F.array("a", "b")).alias("set_id"))
    lists = large.where("posting is not null").select("posting", "piece", F.col("b").alias("set_id"))
    pieces = lists.groupBy("posting").agg(F.max("piece").alias("last"))
    lists = (lists.join(pieces, "posting")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
             .select(F.struct(F.col("posting").alias("component"), F.least("piece", "other").alias("i"),
                              F.greatest("piece", "other").alias("j")).alias("part"), "set_id"))
    return whole.unionByName(pairs).unionByName(lists)


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each shingle set, the index of the first set it is connected to by links."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    root = np.arange(n)
    shingles, owners = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    _, token, counts = np.unique(shingles[order], return_inverse=True, return_counts=True)
    holders, begins = owners[order], np.cumsum(counts) - counts
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    ends = np.cumsum(sizes)
    for i in range(1, n):
        own = back[ends[i] - sizes[i]:ends[i]]
        common = np.zeros(i, np.int64)
        met = np.cumsum(own - begins[token[own]])
        for at in np.split(own, np.searchsorted(met, np.arange(MET_AT_ONCE, met[-1], MET_AT_ONCE))):
            first = begins[token[at]]
            earlier = at - first
            steps = np.arange(int(earlier.sum())) - np.repeat(np.cumsum(earlier) - earlier, earlier)
            common += np.bincount(holders[np.repeat(first, earlier) + steps], minlength=i)
        linked = np.flatnonzero(common * 100 >= percent * (sizes[i] + sizes[:i] - common))
        if len(linked):
            joined = np.unique(root[linked])
            root[np.isin(root[:i], joined).nonzero()[0]] = joined[0]
            root[i] = joined[0]
    return root


def _verified_links(parts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the sets of each part as their similarity does."""

    def compare(table: pa.Table) -> pa.Table:
        names, first = np.unique(table["set_id"].to_numpy(), return_index=True)
        texts = table["text"].combine_chunks().take(pa.array(first))
        root = similar_sets(list(shingle_sets(texts, width)), percent)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": names[root[linked]], "b": names[linked]})

    return parts.groupBy("part").applyInArrow(compare, "a long, b long")


def near_duplicate_rows(docs: DataFrame, width: int = 5, percent: int = 80,
                        group_shingles: int = 2_000_000) -> DataFrame:
    """doc_id, n_shingles, component_id, text_key and group_key of every row of ``docs`` (doc_id, text).

    Documents link when 100 * common shingles >= percent * shingles of both together.
    ``component_id`` is the least doc_id that links reach, the document's own included.  A NULL
    text counts as empty; a document without words links to nothing and stands alone.  Repeated
    rows stay repeated, a NULL doc_id is kept and never names a group that has another, and other
    columns are ignored.  An empty table gives an empty result.  ``text_key`` is a hash of the text,
    which tells rows of one doc_id apart; ``group_key`` names a group of two rows or more, even
    one without ids, and is NULL for a row that stands alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    named = document_sets(docs, width).checkpoint()
    sets = named.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("n_shingles").alias("n_shingles"), F.count("*").alias("copies"),
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("pick"))
    meetings = _meetings(_postings(docs, width, percent), percent).checkpoint()
    parts = _groups_to_compare(meetings, sets, group_shingles)
    chosen = parts.join(sets.select("set_id", "pick.*"), "set_id").checkpoint()
    texts = lookup_join(
        docs.withColumn("text_key", F.xxhash64("text")).withColumn("row_key", F.xxhash64("doc_id", "text_key")),
        chosen.select("part", "set_id", F.xxhash64("doc_id", "text_key").alias("row_key")), "row_key")
    verified = _verified_links(texts.select("part", "set_id", "text"), width, percent).checkpoint()
    links = connected_components(verified)
    joined = sets.join(links.withColumnRenamed("node", "set_id"), "set_id", "left")
    joined = joined.withColumn("component", F.coalesce("component", "set_id"))
    groups = joined.groupBy("component").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("rows"))
    labels = joined.join(groups.where("rows > 1"), "component").select(
        "set_id", "component_id", F.col("component").alias("group_key"))
    return (lookup_join(named, labels, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key", "group_key"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80,
                          group_shingles: int = 2_000_000) -> DataFrame:
    """doc_id, n_shingles and component_id of every row, as ``near_duplicate_rows`` gives them."""
    return near_duplicate_rows(docs, width, percent, group_shingles).select("doc_id", "n_shingles", "component_id")


def whole_table_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by at least 90 percent."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"), width=3, percent=90)
