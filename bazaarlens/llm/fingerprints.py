"""Document fingerprints that tell which paragraphs two versions don't share.

A fingerprint is an invertible Bloom lookup table of the text's paragraphs. Every
paragraph digest is added to three cells, each of which keeps a number and a sum.
Subtracting the tables of two versions cancels what they share. A cell left with a
single digest gives it away; taking that digest out of its other cells lays open
more of them, until all differing digests are known. Where the table is too small
for the difference, both texts are entered into a larger one.

Paragraphs end with a line, or earlier where the hash of a word says so, so an edit
changes the pieces around it and no others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from bazaarlens.llm.text import as_bytes, documents, slices
from bazaarlens.session import stored

#: Cells of a fingerprint, a multiple of three; it lays open about two thirds as many differences.
CELLS = 24
#: One word in so many ends a paragraph before its line does.
WORDS_PER_PARAGRAPH = 16
#: The low bits of a digest are a hash of the others and tell a single digest from a sum.
CHECK = np.uint64((1 << 24) - 1)
LINE_END = b"\x00"


def _mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    values = (values ^ np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _with_check(values: np.ndarray) -> np.ndarray:
    high = values & ~CHECK
    return high | (_mixed(high, 1) & CHECK)


class Paragraphs:
    """Digests of the distinct paragraphs of several texts: ``owner`` tells each one's text."""

    def __init__(self, owner: np.ndarray, digests: np.ndarray, n: int):
        self.owner, self.digests, self.sizes = owner, digests, np.bincount(owner, minlength=n)

    @classmethod
    def of(cls, texts: list[bytes]) -> "Paragraphs":
        words = [text.replace(b"\n", b" \x00 ").split() for text in texts]
        flat = [w for text in words for w in text]
        if not flat:
            return cls(np.empty(0, np.int64), np.empty(0, np.uint64), len(texts))
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in words])
        hashes = _mixed(np.fromiter(map(xxh3_64_intdigest, flat), np.uint64, len(flat)))
        line_end = hashes == _mixed(np.array([xxh3_64_intdigest(LINE_END)], np.uint64))
        ends = line_end | (hashes % np.uint64(WORDS_PER_PARAGRAPH) == 0)
        ends[:-1] |= owner[1:] != owner[:-1]
        starts = np.flatnonzero(np.append(True, ends[:-1]))
        place = np.arange(len(flat)) - np.repeat(starts, np.diff(starts, append=len(flat)))
        # Line ends count for nothing but the cut, so blank lines leave no paragraph.
        parts = np.where(line_end, np.uint64(0), _mixed(hashes + place.astype(np.uint64)))
        sums = np.add.reduceat(parts, starts)
        full = sums != 0
        owner, digests = owner[starts][full], _with_check(_mixed(sums[full]))
        order = np.lexsort((digests, owner))
        owner, digests = owner[order], digests[order]
        new = np.append(True, (owner[1:] != owner[:-1]) | (digests[1:] != digests[:-1]))[:len(owner)]
        return cls(owner[new], digests[new], len(texts))

    def only(self, texts: np.ndarray) -> "Paragraphs":
        """The given texts alone, numbered anew."""
        number = np.full(len(self.sizes), -1)
        number[texts] = np.arange(len(texts))
        mine = number[self.owner] >= 0
        return Paragraphs(number[self.owner[mine]], self.digests[mine], len(texts))


def _places(digests: np.ndarray, cells: int) -> list[np.ndarray]:
    """The three cells of each digest, one in every third of the table."""
    third = cells // 3
    return [(_mixed(digests, 16 * cells + i) % np.uint64(third)).astype(np.int64) + i * third for i in range(3)]


class Tables:
    """The tables of several texts, each with the same number of cells."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray):
        self.counts, self.sums = counts, sums

    @classmethod
    def of(cls, paragraphs: Paragraphs, cells: int = CELLS) -> "Tables":
        tables = cls(*(np.zeros((len(paragraphs.sizes), cells), t) for t in (np.int64, np.uint64)))
        tables.add(paragraphs.owner, paragraphs.digests, np.ones(len(paragraphs.owner), np.int64))
        return tables

    def add(self, owner: np.ndarray, digests: np.ndarray, times: np.ndarray) -> None:
        cells = self.counts.shape[1]
        for place in _places(digests, cells):
            np.add.at(self.counts.reshape(-1), owner * cells + place, times)
            np.add.at(self.sums.reshape(-1), owner * cells + place, digests * times.astype(np.uint64))

    def __sub__(self, other: "Tables") -> "Tables":
        return Tables(self.counts - other.counts, self.sums - other.sums)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Take out all digests that can be told: table, digest, and 1 or -1 for the side it comes from.

        The last array tells for every table whether nothing was left in it.
        """
        cells, found, idle, turn = self.counts.shape[1], [], 0, 0
        third = cells // 3
        # A digest lies in one cell of each third, so no turn finds it twice.
        while idle < 3 and turn < 3 * cells + 9:
            columns = slice(turn % 3 * third, (turn % 3 + 1) * third)
            table, cell = np.nonzero(np.abs(self.counts[:, columns]) == 1)
            sides = self.counts[:, columns][table, cell]
            digests = self.sums[:, columns][table, cell] * sides.astype(np.uint64)
            single = (_with_check(digests) == digests) & (
                _places(digests, cells)[turn % 3] == cell + turn % 3 * third)
            table, digests, sides = table[single], digests[single], sides[single]
            self.add(table, digests, -sides)
            found.append((table, digests, sides))
            idle, turn = (0 if len(table) else idle + 1), turn + 1
        done = ~(self.counts.any(axis=1) | self.sums.any(axis=1))
        return *map(np.concatenate, zip(*found)), done

    def fingerprints(self, sizes: np.ndarray) -> list[bytes]:
        """Each table as bytes: the number of paragraphs, then counts (mod 256) and sums."""
        head, counts = sizes.astype("<u4"), self.counts.astype(np.uint8)
        return [h.tobytes() + c.tobytes() + s.tobytes() for h, c, s in zip(head, counts, self.sums.astype("<u8"))]


def differences(old: Paragraphs, new: Paragraphs, cells: int = CELLS
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests that only one of two versions has: pair, digest, and 1 (old only) or -1 (new only).

    Pairs whose tables can't be told are entered into ones four times as large.
    """
    found, pairs = [], np.arange(len(old.sizes))
    while len(pairs):
        # So many differences at least would not fit in a table that is smaller.
        fits = np.abs(old.sizes[pairs] - new.sizes[pairs]) <= cells
        now, later = pairs[fits], pairs[~fits]
        if len(now):
            pair, digests, sides, done = (Tables.of(old.only(now), cells) - Tables.of(new.only(now), cells)).peel()
            good = done[pair]
            found.append((now[pair[good]], digests[good], sides[good]))
            later = np.concatenate([later, now[~done]])
        pairs, cells = later, 4 * cells
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))


def likeness(old: Paragraphs, new: Paragraphs) -> np.ndarray:
    """Share of all paragraphs of two versions that both have; 1 if neither has any."""
    apart = np.bincount(differences(old, new)[0], minlength=len(old.sizes))
    total = old.sizes + new.sizes
    return np.where(total == 0, 1.0, (total - apart) / np.maximum(total + apart, 1))


# --- versions ---------------------------------------------------------------------

CHANGES = "fingerprint binary, new_fingerprint binary, likeness double, removed array<long>, added array<long>"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(slices(batches, "old"), "new"):
        old, new = (Paragraphs.of(batch.column(side).to_pylist()) for side in ("old", "new"))
        pair, digests, sides = differences(old, new)
        lists = []
        for side in (1, -1):
            mine = sides == side
            order = np.lexsort((digests[mine], pair[mine]))
            ends = np.append(0, np.cumsum(np.bincount(pair[mine], minlength=batch.num_rows)))
            lists.append(pa.ListArray.from_arrays(ends.astype(np.int32),
                                                  pa.array(digests[mine][order].view(np.int64))))
        total, apart = old.sizes + new.sizes, np.bincount(pair, minlength=batch.num_rows)
        yield pa.record_batch(
            [batch.column("key"), pa.array(Tables.of(old).fingerprints(old.sizes), pa.binary()),
             pa.array(Tables.of(new).fingerprints(new.sizes), pa.binary()),
             pa.array(np.where(total == 0, 1.0, (total - apart) / np.maximum(total + apart, 1))), *lists],
            names=["key", *[field.split()[0] for field in CHANGES.split(", ")]])


def compare_versions(versions: DataFrame, key: str, old: str, new: str) -> DataFrame:
    """What changed between two text columns: fingerprints, likeness, and the digests of the
    paragraphs that were removed and added.

    Null texts count as empty; two texts without paragraphs have a likeness of 1. Rows
    with equal keys are compared separately, and other columns are ignored.
    """
    rows = versions.select(F.col(key).alias("key"), as_bytes(old).alias("old"), as_bytes(new).alias("new"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(_compare, f"key {kind}, {CHANGES}").withColumnRenamed("key", key)


# --- neighbours -------------------------------------------------------------------

NEIGHBOURS = ("part long, first boolean, text binary, doc_id long, n_chars long, edited_sha256 string, "
              "fingerprint binary, edited_fingerprint binary, near_edited double, near_next double")


def _edited(text: bytes, following: bytes) -> tuple[int, bytes]:
    """Length in characters, and the text with its last half replaced by the start of the next."""
    text, following = (t.decode("utf-8", "surrogateescape") for t in (text, following))
    half = len(text) // 2
    return len(text), (text[:len(text) - half] + following[:half]).encode("utf-8", "surrogateescape")


def _describe(ids: pa.Array, texts: list[bytes], following: list[bytes]) -> pa.RecordBatch:
    """One row for every text; ``texts[1:]`` are often the first of ``following``, which saves work."""
    n = len(texts)
    edits = [_edited(a, b) for a, b in zip(texts, following)]
    chained = all(a is b for a, b in zip(texts[1:], following))
    every = Paragraphs.of([*texts, *(following[-1:] if chained else following)])
    own = every.only(np.arange(n))
    after = every.only(np.arange(n) + (1 if chained else n))
    edited = Paragraphs.of([text for _, text in edits])
    return pa.record_batch(
        [pa.nulls(n, pa.int64()), pa.array(np.zeros(n, bool)), pa.nulls(n, pa.binary()), ids,
         pa.array([length for length, _ in edits], pa.int64()),
         pa.array([hashlib.sha256(text).hexdigest() for _, text in edits], pa.string()),
         pa.array(Tables.of(own).fingerprints(own.sizes), pa.binary()),
         pa.array(Tables.of(edited).fingerprints(edited.sizes), pa.binary()),
         pa.array(likeness(own, edited)), pa.array(likeness(own, after))],
        names=[field.split()[0] for field in NEIGHBOURS.split(", ")])


def _edge(part: int, first: bool, doc_id: int | None, text: bytes) -> pa.RecordBatch:
    names = [field.split()[0] for field in NEIGHBOURS.split(", ")]
    row = {"part": part, "first": first, "text": text, "doc_id": doc_id}
    types = _describe(pa.array([], pa.int64()), [], []).schema
    return pa.record_batch([pa.array([row.get(name)], types.field(name).type) for name in names], names=names)


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describe all documents but the last of a sorted partition; hand on its first and last text."""
    part, last = TaskContext.get().partitionId(), None
    for batch in slices(batches, "text"):
        ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
        if last is None:
            yield _edge(part, True, ids[0].as_py(), texts[0])
        else:
            ids, texts = pa.concat_arrays([last[0], ids]), [last[1], *texts]
        if len(texts) > 1:
            yield _describe(ids[:-1], texts[:-1], texts[1:])
        last = ids[-1:], texts[-1]
    if last is not None:
        yield _edge(part, False, last[0][0].as_py(), last[1])


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(slices(batches, "text"), "following"):
        yield _describe(batch.column("doc_id"), batch.column("text").to_pylist(),
                        batch.column("following").to_pylist())


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version, and compare it with both that and the next.

    The edited version ends with the start of the next document by doc_id (after the
    last comes the first) in place of its own second half. ``near_edited`` and
    ``near_next`` are the shares of paragraphs in common.

    Null texts count as empty; null ids come first, and rows with equal ids follow each
    other in an order set by their texts. A single document is its own next. Other
    columns are ignored.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), as_bytes("text").alias("text")) \
        .withColumn("_text", F.xxhash64("text")).repartitionByRange("doc_id", "_text") \
        .sortWithinPartitions("doc_id", "_text").drop("_text")
    rows = stored(ordered.mapInArrow(_in_order, NEIGHBOURS), "fingerprints")

    # The last document of each partition meets the first of the next one; the order is
    # found on the numbers of the partitions alone.
    edges = rows.where(F.col("part").isNotNull())
    parts = edges.where("first").select("part")
    following = F.coalesce(F.lead("part").over(Window.orderBy("part")), parts.agg(F.min("part")).scalar())
    lasts = edges.where(~F.col("first")).select("part", "doc_id", "text")
    firsts = edges.where("first").select(F.col("part").alias("next"), F.col("text").alias("following"))
    across = lasts.join(parts.select("part", following.alias("next")), "part").join(firsts, "next") \
        .select("doc_id", "text", "following").mapInArrow(_across, NEIGHBOURS)

    def name(column: str) -> Column:
        return F.lower(F.hex(column)).alias(column)
    return rows.where(F.col("part").isNull()).unionByName(across).select(
        "doc_id", "n_chars", "edited_sha256", name("fingerprint"), name("edited_fingerprint"),
        "near_edited", "near_next")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return fingerprint_neighbours(documents(spark, tables_dir))
