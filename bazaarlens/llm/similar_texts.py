"""Link documents whose sets of word shingles have a high Jaccard similarity.

An exact, size-aware join of sets, without comparing all pairs:

1. Keys. Similar small sets differ by one shingle at most, so they share a subset
   that lacks at most one: small sets enumerate those subsets. Larger sets are cut
   by hash into more parts than shingles may differ, so similar ones have some part in
   common. A part holds several shingles, so unrelated sets hardly ever share one,
   however large the corpus is.
2. Candidates. Lists of the sets with a key are scanned once if they have the same members. Parity
   sketches of the sets, which never overstate a difference, rule out members
   that can't be similar; the others form groups that no link leaves.
3. Links. The groups' texts are read again, and exact overlaps are counted from
   inverted lists within each group.

Equal sets stand for one node throughout. Lists and groups beyond a size are
dealt out as pairs of blocks, so no task holds a whole hot one. Every result row
is a link that joins two components so far apart, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from bazaarlens.llm.text import as_bytes, documents, slices
from bazaarlens.operators.graph import connected_components
from bazaarlens.session import intermediate_tables, stored

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


@dataclass(frozen=True)
class Similarity:
    """Shingle length in words, and the least Jaccard similarity in percent."""

    words: int
    percent: int

    def shingles(self, text: bytes) -> np.ndarray:
        """Sorted hashes of the text's distinct shingles; a shorter text is one shingle."""
        words = text.lower().split()
        if not words:
            return np.empty(0, np.uint64)
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        size = min(self.words, len(words))
        n = len(words) - size + 1
        runs = np.full(n, size, np.uint64)
        for i in range(size):
            runs = _mixed(runs) + hashes[i:i + n]
        return np.unique(runs)

    def difference(self, total: np.ndarray | int) -> np.ndarray | int:
        """Most shingles in only one of two similar sets with ``total`` shingles between them."""
        return total * (100 - self.percent) // (100 + self.percent)

    def sketch(self, shingles: np.ndarray) -> bytes:
        """For each of 2**k cells, whether it has an odd number of shingles.

        There are at least four cells for each shingle that may differ, so the
        sketches of unrelated sets differ about twice as much as allowed.
        """
        cells = max(64, 1 << int(4 * self.difference(2 * len(shingles)) - 1).bit_length())
        cell = (_mixed(shingles) & np.uint64(cells - 1)).astype(np.int64)
        return np.packbits((np.bincount(cell, minlength=cells) & 1).astype(np.uint8)).tobytes()

    def _size_class(self, size: int) -> tuple[int, int]:
        """First sizes of the class before that of ``size``, and of its own. Similar sets are one class apart at most."""
        before, start = 0, 1
        while (after := start * 100 // self.percent + 1) <= size:
            before, start = start, after
        return before, start

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Keys of which any two similar, unequal sets share at least one.

        Each class of sizes has parts of its own, for its sets and those of the next class.
        """
        size, mixed, found = len(shingles), _mixed(shingles), [np.empty(0, np.uint64)]
        if self.difference(size - (-size * self.percent // 100)) < 2:
            found.append(_mixed(np.append(mixed.sum() - mixed, mixed.sum())))
        if self.difference(size + size * 100 // self.percent) < 2:
            return found[-1]
        sums = np.append(np.uint64(0), np.cumsum(mixed))
        for start in self._size_class(size):
            largest = start * 100 // self.percent
            most = int(self.difference(largest + largest * 100 // self.percent))
            parts = most + most // 8 + 2
            # Shingles are sorted, so those of a part stand together.
            part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            keys = _mixed(sums[ends[1:]] - sums[ends[:-1]]
                          + _mixed(np.arange(parts, dtype=np.uint64) + np.uint64(start << 32)))
            # Empty parts say little. They count only where the others could all differ.
            filled = np.diff(ends) > 0
            found.append(keys[filled] if filled.sum() > most else keys)
        return np.concatenate(found)


def _describe(batches: Iterator[pa.RecordBatch], rule: Similarity) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = [rule.shingles(t.as_py()) for t in batch.column("text")]
        keys = [rule.keys(s) if len(s) else s for s in sets]
        yield pa.record_batch([
            batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([np.int64(np.uint64(xxh3_64_intdigest(s.tobytes())).view(np.int64)) if len(s) else None
                      for s in sets], pa.int64()),
            pa.array([rule.sketch(s) if len(s) else None for s in sets], pa.binary()),
            pa.ListArray.from_arrays(np.append(0, np.cumsum([len(k) for k in keys])).astype(np.int32),
                                     pa.array(np.concatenate(keys).view(np.int64)))],
            names=["doc_id", "text_key", "n_shingles", "node", "sketch", "keys"])


def _in_blocks(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Deal out the members of each key so that every two of them meet in some block.

    A key with up to ``most`` members is one block. A larger one is cut into parts
    of about that size, and each pair of parts is a block. ``bucket`` deals the
    blocks to tasks.
    """
    parts = F.ceil(F.col("_members") / most)
    mine = F.pmod(F.xxhash64("node", F.lit("part")), parts)
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_members"))
    buckets = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.join(sizes, key).select(
        "*", mine.alias("_mine"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("_other")) \
        .withColumn("block", F.xxhash64(key, F.least("_mine", "_other"), F.greatest("_mine", "_other"))) \
        .withColumn("bucket", F.pmod("block", F.lit(buckets))).drop("_members", "_mine", "_other")


class _Forest:
    """Union-find over the members of a block; keeps the links that joined two trees."""

    def __init__(self, n: int):
        self.parent, self.trees, self.links = list(range(n)), n, []

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def link(self, i: int, others: np.ndarray) -> None:
        for j in others.tolist():
            a, b = self.root(i), self.root(j)
            if a != b:
                self.parent[b] = a
                self.trees -= 1
                self.links.append((i, j))


def _links(rows: DataFrame, link: Callable[[pa.Table, Similarity], _Forest], rule: Similarity
           ) -> DataFrame:
    """Links within each block, as pairs of nodes."""
    def in_bucket(table: pa.Table) -> pa.Table:
        blocks = table.column("block").to_numpy()
        order = np.argsort(blocks, kind="stable")
        cuts = np.flatnonzero(np.diff(blocks[order])) + 1
        src, dst = [], []
        for rows in np.split(order, cuts):
            part = table.take(pa.array(rows))
            nodes = part.column("node").to_numpy()
            for i, j in link(part, rule).links:
                src.append(nodes[i])
                dst.append(nodes[j])
            pa.default_memory_pool().release_unused()
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return stored(rows.groupBy("bucket").applyInArrow(in_bucket, "src long, dst long"), "sets")


def _by_sketch(part: pa.Table, rule: Similarity) -> _Forest:
    """Members that may be similar. Sketches of different lengths are folded to the shorter."""
    sizes = part.column("n_shingles").to_numpy()
    sketches = part.column("sketch").to_pylist()
    lengths = np.array([len(s) for s in sketches])
    forest = _Forest(len(sizes))
    for length in np.unique(lengths):
        # Pairs of longer sketches are compared at their full length, in another turn.
        own, longer = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        rows = np.concatenate([own, longer])
        bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64)
                                               .reshape(-1, length // 8), axis=0) for i in rows])
        for at, i in enumerate(own):
            rest = rows[at + 1:]
            apart = np.bitwise_count(bits[at + 1:] ^ bits[at]).sum(axis=1, dtype=np.int64)
            forest.link(i, rest[apart <= rule.difference(sizes[rest] + sizes[i])])
    return forest


def _by_overlap(part: pa.Table, rule: Similarity) -> _Forest:
    """Members that are similar, by counting each one's overlaps from inverted lists."""
    sets = [rule.shingles(t.as_py()) for t in part.column("text")]
    sizes = np.array([len(s) for s in sets])
    forest = _Forest(len(sets))
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    _, lists, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    del sets
    lists = lists.astype(np.int32)
    members = owners[np.argsort(lists, kind="stable")]
    starts, ends = np.cumsum(lengths) - lengths, np.cumsum(sizes)

    def count(mine: np.ndarray) -> np.ndarray:
        n = lengths[mine]
        places = np.repeat(starts[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(members[places], minlength=len(sizes))

    for i in range(len(sizes) - 1):
        if forest.trees == 1:
            break
        mine = lists[ends[i] - sizes[i]:ends[i]]
        # Long lists are read in turns, half a million entries or so at a time.
        overlap = sum(map(count, np.array_split(mine, lengths[mine].sum() // 500_000 + 1)))[i + 1:]
        union = sizes[i + 1:] + sizes[i] - overlap
        forest.link(i, i + 1 + np.flatnonzero(100 * overlap >= rule.percent * union))
    return forest


def _may_be_in(keys: DataFrame, key: str, most_bitmaps: int = 4096) -> Callable[[Column], Column]:
    """A test for numbers that lets all of ``keys`` pass and few others.

    It is a bitmap of at most 16 MB (4 KB for each of ``most_bitmaps``), however many
    keys there are, so it can travel to all tasks.
    """
    size = 32768 * min(most_bitmaps, keys.count() // 2048 + 1)
    # Bitmaps are numbered from 1, as are their places.
    place = F.pmod(F.col(key), F.lit(size)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("bitmap")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((size // 32768, 4096), np.uint8)
    for row in rows:
        bits[row.bitmap - 1] = np.frombuffer(row.bits, np.uint8)
    bits = bits.reshape(-1)

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        places = values.to_numpy(np.int64) % size
        return pd.Series((bits[places >> 3] >> (places & 7) & 1).astype(bool))

    return test


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, block: int = 500) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id) for every document.

    Words are compared without the case of A-Z. ``component_id`` is the smallest
    doc_id that can be reached by links of at least ``percent`` similarity. A null
    text, or one without words, has no shingles and is linked with nothing. Equal
    rows are linked like other copies; null ids are allowed. ``text_key`` is the
    xxhash64 of the text, which tells rows with equal ids apart.
    """
    with intermediate_tables(docs.sparkSession):
        return stored(_similar_groups(docs, Similarity(words, percent), block), "similar-groups")


def _similar_groups(docs: DataFrame, rule: Similarity, block: int) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                        as_bytes("text").alias("text"))
    described = stored(texts.mapInArrow(
        partial(_describe, rule=rule),
        "doc_id long, text_key long, n_shingles long, node long, sketch binary, keys array<long>"), "sets")
    nodes = stored(described.where(F.col("node").isNotNull())
                   .select("node", "n_shingles", "sketch").dropDuplicates(["node"]), "sets")

    # Most keys belong to one set. They are told apart first, so that only shared ones move with their sets.
    entries = described.where(F.col("node").isNotNull()).select("node", F.explode("keys").alias("key"))
    several = stored(entries.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most"))
                     .where("least < most").select("key"), "sets")
    entries = stored(entries.where(_may_be_in(several, "key")(F.col("key"))).join(several, "key").distinct(), "sets")
    # Lists of equal members, as told by their number and a sum of hashes, count once.
    lists = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("members")) \
        .groupBy("n", "members").agg(F.min("key").alias("key")).select("key")
    # Blocks are dealt before sketches join, so that these move to their blocks at once.
    shared = stored(entries.join(lists, "key"), "sets")
    members = _in_blocks(shared, "key", 4 * block).drop("key").join(
        nodes.select("node", "n_shingles", "sketch"), "node")
    groups = connected_components(_links(members, _by_sketch, rule))

    # Blocks are dealt before texts are read, and only texts of a group move, each once.
    one = stored(described.join(groups, "node").groupBy("node", "component").agg(
        F.min(F.struct("text_key", "doc_id")).alias("row")).select("node", "component", "row.*"), "sets")
    in_group = _may_be_in(one, "text_key")
    wanted = _in_blocks(one, "component", block).select("node", "block", "bucket", "text_key", "doc_id")
    grouped = texts.where(in_group(F.col("text_key"))).alias("t").join(
        wanted.alias("w"), (F.col("t.text_key") == F.col("w.text_key"))
        & F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")))
    links = _links(grouped.select("node", "block", "bucket", "text"), _by_overlap, rule)

    first = described.where(F.col("node").isNotNull()).groupBy("node").agg(F.min("doc_id").alias("first"))
    labelled = first.join(connected_components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labelled.join(smallest, "component").select("node", "component_id")
    return described.join(named, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(documents(spark, tables_dir), words=3, percent=90).drop("text_key")
