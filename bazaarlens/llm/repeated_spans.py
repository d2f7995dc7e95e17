"""Remove text that an earlier document already has: every repeated run of 50 bytes.

Suffixes are sorted only where texts may repeat:

1. Every string of ``length`` bytes contains an anchor, the gram with the smallest
   hash in it. Anchors with hashes of their surroundings are dealt to shards by
   anchor, packed as arrays. An anchor that has the same surroundings as one in an
   earlier document lies in repeated text. One whose anchor, but not surroundings,
   occurs elsewhere lies near the edge of a repetition and needs a closer look.
2. The surroundings of the latter meet in shards again. Each shard sorts its
   suffixes by Larsson and Sadakane's refinement of ranks, down to ``length``
   bytes, where equal ranks are common prefixes of at least that length. A shard
   too large for one array is sorted in parts, which are merged by binary search.
3. The spans found are merged per document and cut out of its bytes.

Matches are found inside documents only. A document's own repetitions stay, since
only text of a document with a smaller id counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.text import as_bytes, documents, slices
from bazaarlens.session import stored

GRAM = 16
PART = 1 << 20  # bytes sorted at once; ranks and places share 64-bit sort keys
BREAK = b"\xff"  # occurs in no UTF-8 text
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def _words(data: bytes, order: str = "<") -> np.ndarray:
    """The eight bytes from each place on, as a number."""
    return np.ndarray((len(data) - 7,), f"{order}u8", data, strides=(1,))


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values, reach = choose(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return choose(values[:-rest], values[rest:]) if rest else values


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Of each anchor: its text's number, its place, its hash and that of its surroundings."""
    reach = length - GRAM
    gap = BREAK * length
    data = gap + gap.join(texts) + gap + BREAK * 8
    words = _words(data)
    grams = _mixed(_mixed(words[:-8]) + words[8:])
    smallest = _sliding(grams, reach + 1, np.minimum)
    edge = np.zeros(reach, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, smallest, edge]), reach + 1, np.maximum) == grams)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + length) - sizes
    text = np.searchsorted(starts, at, "right") - 1
    inside = (text >= 0) & (at + GRAM <= (starts + sizes)[text]) & (sizes[text] >= length)
    at, text = at[inside], text[inside]
    around = grams[at]
    for step in [*range(-reach, length - 8, 8), length - 8]:
        around = _mixed(around + words[at + step])
    return text, at - starts[text], grams[at], around


def _pack_anchors(batches: Iterator[pa.RecordBatch], length: int, shards: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        text, place, gram, around = anchors(batch.column("text").to_pylist(), length)
        doc = batch.column("doc_id").to_numpy()[text]
        version = batch.column("version").to_numpy()[text]
        shard = (gram >> np.uint64(32)) % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        found, starts = np.unique(shard[order], return_index=True)
        packed = [gram[order].astype(np.uint32), around[order], doc[order], (version << 40 | place)[order]]
        cuts = list(zip(starts, np.append(starts[1:], len(order))))
        yield pa.record_batch(
            [pa.array(found.astype(np.int64))]
            + [pa.array([pa.compress(values[a:b].tobytes(), "zstd", asbytes=True) for a, b in cuts],
                        pa.binary()) for values in packed]
            + [pa.array([b - a for a, b in cuts], pa.int64())],
            names=["shard", "gram", "around", "doc", "place", "n"])


def _unpacked(table: pa.Table, name: str, dtype: str) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.concatenate([np.frombuffer(pa.decompress(v.as_py(), int(n) * size, "zstd"), dtype)
                           for v, n in zip(table.column(name), table.column("n").to_numpy())])


def _compare_anchors(table: pa.Table) -> pa.Table:
    """Anchors in repeated text (gram is null), and those that need a closer look."""
    gram, around = _unpacked(table, "gram", "u4"), _unpacked(table, "around", "u8")
    doc, place = _unpacked(table, "doc", "i8"), _unpacked(table, "place", "i8")
    order = np.lexsort((doc, around, gram))
    gram, around, doc, place = gram[order], around[order], doc[order], place[order]
    new_gram = np.append(True, gram[1:] != gram[:-1])
    new_around = new_gram | np.append(True, around[1:] != around[:-1])
    repeated = doc > doc[new_around][np.cumsum(new_around) - 1]
    kinds = np.add.reduceat(new_around.astype(np.int64), np.flatnonzero(new_gram))
    open_ = ~repeated & (kinds[np.cumsum(new_gram) - 1] > 1)
    keep = repeated | open_
    shard = table.column("shard")[0].as_py()
    key = pa.array(gram[keep].astype(np.int64) << 24 | shard % (1 << 24), mask=repeated[keep])
    return pa.table({"doc": doc[keep], "version": place[keep] >> 40,
                     "place": place[keep] & ((1 << 40) - 1), "gram": key})


def sorted_prefixes(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``data`` sorted by the next ``length`` bytes, and the rank of each place.

    Equal prefixes have equal ranks. Ranks of five bytes are refined to double
    the length, and only places that still share a rank are sorted again. ``data``
    must be shorter than ``PART`` and followed by nothing that matters.
    """
    n = len(data)
    keys = np.sort(((_words(data + BREAK * 8, ">")[:n] >> np.uint64(24)) << np.uint64(20))
                   | np.arange(n, dtype=np.uint64))
    places = (keys & np.uint64(PART - 1)).astype(np.int64)
    keys >>= np.uint64(20)
    first = np.append(True, keys[1:] != keys[:-1])
    rank = np.zeros(n + length, np.int64)
    rank[places] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    depth = 5
    while depth < length:
        step = min(depth, length - depth)
        ordered = rank[places]
        same = ordered[1:] == ordered[:-1]
        shared = np.flatnonzero(np.append(False, same) | np.append(same, False))
        if not len(shared):
            break
        some = places[shared]
        keys = np.sort((rank[some] << 40 | rank[some + step] << 20 | some).view(np.uint64)).view(np.int64)
        places[shared] = some = keys & (PART - 1)
        keys >>= 20
        old = keys >> 20
        at = np.arange(len(keys))
        group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), at, 0))
        part = np.maximum.accumulate(np.where(np.append(True, keys[1:] != keys[:-1]), at, 0))
        rank[some] = old + part - group
        depth += step
    return places, rank[:n]


def _sort_part(contexts: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Sorted starts of whole strings, where each new string begins, and its earliest document."""
    sizes = np.array([len(c) for c in contexts])
    data = b"".join(contexts)
    places, rank = sorted_prefixes(data, length)
    ends = np.repeat(np.cumsum(sizes), sizes)
    places = places[places + length <= ends[places]]
    groups = np.flatnonzero(np.append(True, rank[places[1:]] != rank[places[:-1]]))
    owner = np.repeat(docs, sizes)
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), length)
    return places, groups, np.minimum.reduceat(owner[places], groups), strings


def _compare_contexts(table: pa.Table, length: int) -> pa.Table:
    """Spans of the contexts that an earlier document has too."""
    table = table.sort_by("gram")
    contexts, docs = table.column("context").to_pylist(), table.column("doc").to_numpy()
    grams, begins = table.column("gram").to_numpy(), table.column("begin").to_numpy()
    sizes = np.array([len(c) for c in contexts])
    row, first, last = [], [], []
    for at, end, parts in _parts(grams, sizes):
        done = [_sort_part(contexts[a:b], docs[a:b], length) for a, b in parts]
        if len(done) > 1:
            done = _merged(done, length)
        for (a, b), (places, groups, earliest, _) in zip(parts, done):
            owner = np.repeat(np.arange(a, b), sizes[a:b])
            least = np.repeat(earliest, np.diff(np.append(groups, len(places))))
            found = np.sort(places[least < docs[owner[places]]])
            if not len(found):
                continue
            cut = np.append(True, (found[1:] != found[:-1] + 1) | (owner[found[1:]] != owner[found[:-1]]))
            starts, stops = found[cut], found[np.append(cut[1:], True)]
            rows = owner[starts]
            offset = begins[rows] - (np.cumsum(sizes[a:b]) - sizes[a:b])[rows - a]
            row.append(rows)
            first.append(starts + offset)
            last.append(stops + offset + length)
    join = lambda x: np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64)
    rows = join(row)
    return pa.table({"doc": docs[rows], "version": table.column("version").to_numpy()[rows],
                     "first": join(first), "last": join(last)})


def _parts(grams: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Rows to sort together: whole grams up to ``PART`` bytes, or one large gram in several parts."""
    cuts = np.append(np.flatnonzero(np.append(True, grams[1:] != grams[:-1])), len(grams))
    ends = np.append(0, np.cumsum(sizes))
    start = 0
    for a, b in zip(cuts, cuts[1:]):
        if ends[b] - ends[start] < PART:
            continue
        if a > start:
            yield start, a, [(start, a)]
        start = a
        if ends[b] - ends[a] >= PART:
            steps = np.searchsorted(ends, np.arange(ends[a], ends[b], PART // 2))
            steps = np.unique(np.append(np.clip(steps, a, b), b))
            yield a, b, list(zip(steps, steps[1:]))
            start = b
    if start < len(grams):
        yield start, len(grams), [(start, len(grams))]


def _merged(parts: list[tuple[np.ndarray, ...]], length: int) -> list[tuple[np.ndarray, ...]]:
    """Give the strings of sorted parts their earliest document in any part, by binary search."""
    strings = [np.ascontiguousarray(s[places[groups]]).view(f"S{length}").ravel()
               for places, groups, _, s in parts]
    known, earliest = strings[0], parts[0][2]
    for more, docs in zip(strings[1:], (p[2] for p in parts[1:])):
        at = np.minimum(np.searchsorted(known, more), len(known) - 1)
        old = known[at] == more
        earliest[at[old]] = np.minimum(earliest[at[old]], docs[old])
        place = np.searchsorted(known, more[~old])
        known, earliest = np.insert(known, place, more[~old]), np.insert(earliest, place, docs[~old])
    return [(places, groups, earliest[np.searchsorted(known, own)], s)
            for own, (places, groups, _, s) in zip(strings, parts)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            text = text.as_py()
            kept, removed, runs, at = [], 0, 0, 0
            for span in sorted((s["first"], s["last"]) for s in spans or []):
                first, last = max(span[0], 0), min(span[1], len(text))
                if last <= at:
                    continue
                if first > at or not runs:
                    runs += 1
                first = max(first, at)
                kept.append(text[at:first])
                removed, at = removed + last - first, last
            kept.append(text[at:])
            rows.append((b"".join(kept), len(text), removed, runs))
        kept = [pa.array([r[i] for r in rows], t) for i, t in
                enumerate((pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
        yield pa.record_batch([batch.column("doc_id"), *kept],
                              names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_spans(docs: DataFrame, length: int = 50, shard_bytes: int = 8 << 20) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every document.

    ``kept`` has the bytes left after removing each byte covered by a string of
    ``length`` bytes that also starts in a document with a smaller doc_id.
    ``n_spans`` counts maximal removed runs. A null text is an empty one. A null id
    comes before all others; documents with equal ids take nothing from each other.
    """
    reach = length - GRAM
    least = -(1 << 63)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("doc_id"),
                        as_bytes("text").alias("text")) \
        .withColumn("version", F.crc32("text").bitwiseAND((1 << 20) - 1))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, int(size // shard_bytes))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_anchors(batches, length, shards)

    def compare_anchors(table: pa.Table) -> pa.Table:
        return _compare_anchors(table)

    def compare_contexts(table: pa.Table) -> pa.Table:
        return _compare_contexts(table, length)

    packed = texts.mapInArrow(pack, "shard long, gram binary, around binary, doc binary, place binary, n long")
    seen = stored(packed.groupBy("shard").applyInArrow(
        compare_anchors, "doc long, version long, place long, gram long"), "repeated-spans")

    # Both joins below read this one exchange.
    by_doc = texts.repartition("doc_id", "version")
    on = [F.col("doc_id") == F.col("doc"), F.col("t.version") == F.col("s.version")]
    open_ = seen.where(F.col("gram").isNotNull()).groupBy("doc", "version").agg(
        F.collect_list(F.struct("place", "gram")).alias("places"))
    begin = F.greatest(F.col("p.place") - reach, F.lit(0))
    contexts = by_doc.alias("t").join(open_.alias("s"), on).select(
        "doc", "s.version", "text", F.explode("places").alias("p")).select(
        "doc", "version", "p.gram", begin.alias("begin"),
        F.substring("text", (begin + 1).cast("int"), (F.col("p.place") + length - begin).cast("int"))
        .alias("context"))
    found = contexts.groupBy(F.pmod(F.xxhash64("gram"), F.lit(shards))).applyInArrow(
        compare_contexts, "doc long, version long, first long, last long")
    inside = seen.where(F.col("gram").isNull()).select(
        "doc", "version", (F.col("place") - reach).alias("first"), (F.col("place") + length).alias("last"))
    spans = found.unionByName(inside).groupBy("doc", "version").agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))
    cut = by_doc.alias("t").join(spans.alias("s"), on, "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(least)))


def document_repetitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the text that earlier ones have."""
    return remove_repeated_spans(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
