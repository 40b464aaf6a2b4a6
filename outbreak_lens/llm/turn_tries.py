"""The tree of all conversation prefixes, with how many conversations share each and what sharing them saves.

Conversations are cut into stretches of a bounded number of turns.  A stretch starts from the prefix
before it, named by a digest, so equal prefixes meet however long they are.  Stretches are dealt out
by their prefix; each shard packs its own into a double-array trie and returns one row per node, with
its members summed up.  Nodes that several shards share, mostly near the root, are then merged.

Sums over a node's subtree need every node counted once.  Each node belongs to its smallest member.
A conversation's own nodes are the last ones on its path, from some depth on, so their total counts
for every node above that depth: the shards add it up in a second pass over their tries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outbreak_lens.llm.files import new_folder
from outbreak_lens.llm.workers import map_batches

#: Turns of a stretch.
STRETCH = 256
#: Turn numbers, nodes of a path, or ids that are put in order together.
SLICE = 1024
#: Places tried for a node's children before they go to the end of the arrays.
TRIES = 4096
NODE = ["node1", "node2"]
PARENT = ["parent1", "parent2"]


# One shard

def dense_numbers(*columns: np.ndarray) -> np.ndarray:
    """Numbers from 0 without gaps that are equal where all ``columns`` are."""
    order = np.lexsort(columns)
    new = np.zeros(len(order), bool)
    for column in columns:
        new[1:] |= column[order[1:]] != column[order[:-1]]
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(new)
    return numbers


class DoubleArrayTrie:
    """A trie in two arrays: the child of node ``s`` by symbol ``c`` is ``t = base[s] + c`` if ``check[t] == s``."""

    def __init__(self) -> None:
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, -1, np.int64)
        self.check[0] = 0
        self._end = 1

    def _reserve(self, end: int) -> None:
        self._end = max(self._end, end)
        if self._end > len(self.check):
            more = 2 * self._end - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` unused places."""
        unused = np.flatnonzero(self.check[:self._end] < 0)[:count]
        return np.concatenate([unused, np.arange(self._end, self._end + count - len(unused))])

    def _fitting_base(self, symbols: np.ndarray) -> int:
        """A base that puts all ``symbols`` on unused places."""
        bases = self._free(max(1, TRIES // len(symbols))) - symbols[0]
        self._reserve(int(bases[-1] + symbols[-1]) + 1)
        fits = (self.check[bases[:, None] + symbols] < 0).all(axis=1)
        return int(bases[fits.argmax()]) if fits.any() else self._end - int(symbols[0])

    def add(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Give ``nodes``, which have no children yet, one by each of their ``symbols``; returns each pair's child."""
        order = np.lexsort((symbols, nodes))
        new = np.append(True, (np.diff(nodes[order]) != 0) | (np.diff(symbols[order]) != 0))
        parents, children = nodes[order][new], symbols[order][new]
        starts = np.flatnonzero(np.append(True, np.diff(parents) != 0))
        sizes = np.diff(np.append(starts, len(parents)))
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            own = children[start:start + size]
            base = self._fitting_base(own)
            self._reserve(base + int(own[-1]) + 1)
            self.base[parents[start]] = base
            self.check[base + own] = parents[start]
        only = starts[sizes == 1]
        places = self._free(len(only))
        self._reserve(int(places.max(initial=0)) + 1)
        self.base[parents[only]] = places - children[only]
        self.check[places] = parents[only]
        return self.base[nodes] + symbols


def shard_nodes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The trie nodes of a batch of stretches, with the sums over the stretches that pass each."""
    turns = batch["turns"]
    starts = turns.offsets.to_numpy()
    starts, lengths = starts[:-1] - starts[0], np.diff(starts)
    depth, digest1, digest2, n_bytes = (column.to_numpy() for column in turns.flatten().flatten())
    turn = dense_numbers(digest1, digest2)
    names = [batch[c].to_numpy().copy() for c in ("before1", "before2")]
    values = {c: batch[c].to_numpy() for c in ("saved", "leaves")}
    conv_id = batch["conv_id"].to_numpy()
    trie = DoubleArrayTrie()
    at = trie.add(np.zeros(batch.num_rows, np.int64), dense_numbers(*names))
    for step in range(int(lengths.max(initial=0))):
        active = np.flatnonzero(lengths > step)
        row = starts[active] + step
        at[active] = trie.add(at[active], turn[row])
        parents = [name[active] for name in names]
        names[0][active] ^= digest1[row]
        names[1][active] ^= digest2[row]
        _, first, group = np.unique(at[active], return_index=True, return_inverse=True)
        smallest = conv_id[active[first]]
        np.minimum.at(smallest, group, conv_id[active])
        sums = {c: np.zeros(len(first), np.int64) for c in values}
        for c, total in sums.items():
            np.add.at(total, group, values[c][active])
        yield pa.record_batch({
            "node1": names[0][active[first]], "node2": names[1][active[first]],
            "parent1": parents[0][first], "parent2": parents[1][first], "depth": depth[row[first]],
            "n_bytes": n_bytes[row[first]], "conv_id": smallest, "n_convs": np.bincount(group), **sums})


def _nodes(stretches: DataFrame) -> DataFrame:
    """Nodes of all shards; equal ones of different shards are still apart."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.Table.from_batches(shard_nodes(batch)).combine_chunks().to_batches()[0]

    # A prefix that very many conversations share is dealt out by slices of their ids.
    dealt = stretches.repartition("before1", "before2", F.slice("turns", 1, 2), F.floor(F.col("conv_id") / SLICE))
    fields = ("node1", "node2", "parent1", "parent2", "depth", "n_bytes", "conv_id", "n_convs", "saved", "leaves")
    return map_batches(dealt, search, ", ".join(f"{f} long" for f in fields))


# Conversations

def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def turns_in_order(conversations: DataFrame, folder: str) -> DataFrame:
    """(conv_id, place, turn digest, n_bytes): the turns of every conversation, numbered from 0.

    Turns go by their number, NULL first, and equal numbers by digest.  They are put in order by
    slices of turn numbers, so a very long conversation is spread over many tasks.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    runs = _written(
        conversations.where(F.col("conv_id").isNotNull())
        .select(F.col("conv_id").cast("long"), F.floor(F.col("turn") / SLICE).alias("slice"),
                F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes")).alias("t"))
        .groupBy("conv_id", "slice").agg(F.sort_array(F.collect_list("t")).alias("turns")), folder)
    earlier = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("slice")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = runs.select(F.col("conv_id").alias("c"), F.col("slice").alias("s"),
                        F.coalesce(F.sum(F.size("turns")).over(earlier), F.lit(0)).alias("ahead"))
    same = (F.col("conv_id") == F.col("c")) & F.col("slice").eqNullSafe(F.col("s"))
    return (runs.join(ahead, same).select("conv_id", "ahead", F.posexplode("turns").alias("at", "t"))
            .select("conv_id", (F.col("ahead") + F.col("at")).alias("place"), "t.digest", "t.n_bytes"))


def with_borrowed_openings(turns: DataFrame, group: int = 5, longest: int = 8) -> DataFrame:
    """(conv_id, depth, digest, n_bytes) of conversations that open like the first one of their group.

    Conversation c takes its first h turns from conversation c - c % ``group`` and goes on with its
    own turns after its first h, where h is the CRC-32 of c as decimal text, modulo ``longest`` + 1.
    Depth 0 is the start of every conversation, without a text.
    """
    h = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)).cast("int")
    turn = F.struct("place", "digest", "n_bytes")
    openings = turns.where(F.col("place") < longest).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("opening"))
    first = openings.select(F.col("conv_id").alias("first"), "opening")
    borrowed = (openings.select("conv_id", (F.col("conv_id") - F.pmod("conv_id", F.lit(group))).alias("first"))
                .join(first, "first", "left")
                .select("conv_id", F.coalesce(F.slice("opening", 1, h), F.array().cast("array<struct<place:bigint,digest:binary,n_bytes:bigint>>")).alias("opening")))
    start = F.struct(F.lit(-1).cast("long").alias("place"), F.lit(b"").alias("digest"), F.lit(0).cast("long").alias("n_bytes"))
    heads = borrowed.select("conv_id", F.explode(F.concat(F.array(start), "opening")).alias("t")).select(
        "conv_id", (F.col("t.place") + 1).alias("depth"), "t.digest", "t.n_bytes")
    tails = (turns.where(F.col("place") >= h).join(borrowed.select("conv_id", F.size("opening").alias("taken")), "conv_id")
             .select("conv_id", (F.col("place") - h + F.col("taken") + 1).alias("depth"), "digest", "n_bytes"))
    return heads.unionByName(tails)


def _stretches(paths: DataFrame) -> DataFrame:
    """Each conversation in stretches of bounded length, with the name of the prefix before each.

    A prefix is named by the exclusive or of two digests of its turns with their depths.
    """
    level = F.floor(F.col("depth") / STRETCH).alias("level")
    turns = F.sort_array(F.collect_list(F.struct("depth", "digest1", "digest2", "n_bytes"))).alias("turns")
    names = paths.groupBy("conv_id", level).agg(F.bit_xor("digest1").alias("d1"), F.bit_xor("digest2").alias("d2"))
    earlier = Window.partitionBy("conv_id").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.bit_xor(f"d{i}").over(earlier), F.lit(0).cast("long")).alias(f"before{i}") for i in (1, 2)]
    return paths.groupBy("conv_id", level).agg(turns).join(names.select("conv_id", "level", *before), ["conv_id", "level"])


def _sums_from_here_down(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``nodes`` with ``values`` summed over the deeper nodes of the same conv_id, their own included."""
    part = F.floor(F.col("depth") / SLICE)
    totals = nodes.groupBy("conv_id", part.alias("part")).agg(*[F.sum(v).alias(v) for v in values])
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    below = totals.select("conv_id", "part", *[F.coalesce(F.sum(v).over(deeper), F.lit(0)).alias(f"{v}_below") for v in values])
    inside = Window.partitionBy("conv_id", "part").orderBy(F.desc("depth"))
    others = [c for c in nodes.columns if c not in values]
    return (nodes.withColumn("part", part).join(below, ["conv_id", "part"])
            .select(*others, *[(F.sum(v).over(inside) + F.col(f"{v}_below")).alias(v) for v in values]))


def _digests_of_ends(paths: DataFrame) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ids in ascending order, joined by commas."""
    ends = paths.groupBy("conv_id").agg(F.bit_xor("digest1").alias("node1"), F.bit_xor("digest2").alias("node2"))
    pieces = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / SLICE).alias("slice"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for *this, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if this == node:
                    sha.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = this, hashlib.sha256(ids.encode())
            if done:
                yield pa.record_batch(list(map(pa.array, zip(*done))), names=[*NODE, "ends_sha256"])
        if node:
            yield pa.record_batch([[node[0]], [node[1]], [sha.hexdigest()]], names=[*NODE, "ends_sha256"])

    return map_batches(pieces.repartition(*NODE).sortWithinPartitions(*NODE, "slice").select(*NODE, "ids"), digest,
                       "node1 long, node2 long, ends_sha256 string")


def prefix_tree(turns: DataFrame, folder: str) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (conv_id, depth, digest, n_bytes).

    Columns: conv_id, the smallest member; depth; parent_conv_id; n_convs; n_children; n_leaves of
    the subtree; saved_tokens, what its texts take up beyond their first use; and ends_sha256, over
    the conversations that end there.  Every conversation has a row of depth 0, the root.
    """
    paths = _written(turns.select("conv_id", "depth", "n_bytes", F.xxhash64("depth", "digest").alias("digest1"),
                                  F.xxhash64("digest", F.lit("turn"), "depth").alias("digest2")), f"{folder}/paths")
    stretches = _written(_stretches(paths), f"{folder}/stretches")
    none = F.lit(0).cast("long")
    nodes = _written(_nodes(stretches.withColumns({"saved": none, "leaves": none})).groupBy(*NODE).agg(
        *[F.first(c).alias(c) for c in (*PARENT, "depth", "n_bytes")],
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")), f"{folder}/nodes")

    children = nodes.groupBy(F.col("parent1").alias("node1"), F.col("parent2").alias("node2")).agg(F.count("*").alias("n_children"))
    counted = (nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", none))
               .withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes"))
               .withColumn("leaves", (F.col("n_children") == 0).cast("long")))
    own = _written(_sums_from_here_down(counted, ["saved", "leaves"]), f"{folder}/own")

    owners = own.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("saved").alias("saved"), F.max("leaves").alias("leaves"))
    above = (stretches.join(owners, "conv_id").where(F.col("level") * STRETCH < F.col("top"))
             .withColumn("turns", F.slice("turns", 1, (F.col("top") - F.col("level") * STRETCH).cast("int"))))
    others = _nodes(above.drop("top")).groupBy(*NODE).agg(F.sum("saved").alias("saved_o"), F.sum("leaves").alias("leaves_o"))
    parents = nodes.select(F.col("node1").alias("parent1"), F.col("node2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    nobody = hashlib.sha256().hexdigest()
    return (own.join(others, NODE, "left").join(_digests_of_ends(paths), NODE, "left").join(parents, PARENT, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    (F.col("leaves") + F.coalesce("leaves_o", none)).alias("n_leaves"),
                    (F.col("saved") + F.coalesce("saved_o", none)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256")))


def conversation_tree(conversations: DataFrame, folder: str) -> DataFrame:
    """The prefix tree of ``conversations`` (conv_id, turn, role, text), each with a borrowed opening.

    NULL roles and texts count as empty, repeated turns count each, rows without a conv_id and other
    columns are ignored, and an empty table has no nodes.  Working tables stay in ``folder``.
    """
    return prefix_tree(with_borrowed_openings(turns_in_order(conversations, f"{folder}/turns")), folder)


def shared_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """The prefix tree of the whole conversations table."""
    return conversation_tree(spark.read.parquet(f"{tables}/conversations.parquet"), new_folder(spark, "turn-tries"))
