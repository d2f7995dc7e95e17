"""Find benchmark items that a corpus contains, allowing for small edits.

An item may differ from its copy in a document by a number of edits, its error
budget. Cut into one piece more than the budget, at least one piece of it is in
the copy unchanged. One pass of an Aho-Corasick automaton over each text finds
the pieces, and Myers' bit-parallel edit distance then checks the text around a
hit. The items are the query set: they are shipped to the tasks in blocks of
bounded size, and each block reads the corpus once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.text import as_bytes, documents

BETWEEN_WORDS = re.compile(r"[\W_]+")


def plain(text: str) -> str:
    """Lower-case letters and digits, with one space between words."""
    return BETWEEN_WORDS.sub(" ", text.lower()).strip()


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """The item cut into ``budget + 1`` pieces of nearly equal length, with their places."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest(item: str, text: str) -> int:
    """Smallest edit distance between the item and any part of the text."""
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    plus, minus, distance = full, 0, len(item)
    best = distance
    for c in text:
        equal = places.get(c, 0)
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(across | plus) & full, plus & across
        distance += bool(up & top) - bool(down & top)
        # A match may start anywhere in the text, so nothing is carried in at the top.
        up, down = up << 1 & full, down << 1 & full
        keep = equal | minus
        plus, minus = down | ~(keep | up) & full, up & keep
        best = min(best, distance)
    return best


def _search(batches: Iterator[pa.RecordBatch], items: list[tuple[int, str, int]]
            ) -> Iterator[pa.RecordBatch]:
    import ahocorasick

    found_by: dict[str, list[tuple[int, int]]] = {}
    for i, (_, item, budget) in enumerate(items):
        for start, piece in pieces(item, budget):
            found_by.setdefault(piece, []).append((i, start))
    automaton = ahocorasick.Automaton()
    for piece, owners in found_by.items():
        automaton.add_word(piece, (len(piece), owners))
    automaton.make_automaton()

    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = f" {plain(text.as_py().decode('utf-8', 'replace'))} "
            best: dict[int, int] = {}
            checked: dict[int, set[int]] = {}
            for end, (length, owners) in automaton.iter(text):
                for i, start in owners:
                    _, item, budget = items[i]
                    # Hits of one copy begin it within a budget of the same place.
                    begin = end + 1 - length - start
                    near = checked.setdefault(i, set())
                    if best.get(i) == 0 or begin in near:
                        continue
                    near.add(begin)
                    edits = closest(item, text[max(0, begin - budget):begin + len(item) + budget])
                    if edits <= min(budget, best.get(i, budget)):
                        best[i] = edits
            rows += [(doc_id, items[i][0], edits) for i, edits in best.items()]
        yield pa.record_batch([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)],
                              names=["doc_id", "item_id", "edits"])


def _blocks(benchmark: DataFrame, error_share: float, min_chars: int, block_chars: int
            ) -> Iterator[list[tuple[int, str, int]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        item = plain(row.text or "")
        if len(item) >= min_chars:
            block.append((row.item_id, item, int(len(item) * error_share)))
        elif item:
            block.append((row.item_id, f" {item} ", 0))
        size += len(item)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_share: float = 0.05,
               min_chars: int = 30, block_chars: int = 4_000_000) -> DataFrame:
    """(doc_id, item_id, edits) of each benchmark item found in each document.

    ``error_share`` of an item's characters may be edited. Items under ``min_chars``
    plain characters must occur unchanged and as whole words. Answers of a word or two
    occur in any text, so leave them out of the benchmark. Null texts contain nothing; equal rows are reported once each; ids may be null.
    """
    rows = docs.select(F.col("doc_id").cast("long"), as_bytes("text").alias("text"))
    schema = "doc_id long, item_id long, edits long"
    result = rows.where("false").selectExpr("doc_id", "CAST(NULL AS long) AS item_id", "CAST(NULL AS long) AS edits")
    for block in _blocks(benchmark, error_share, min_chars, block_chars):
        result = result.unionByName(rows.mapInArrow(partial(_search, items=block), schema))
    return result


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the corpus."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return find_leaks(documents(spark, tables_dir), benchmark)
