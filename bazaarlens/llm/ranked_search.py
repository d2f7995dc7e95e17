"""Rank documents for queries by their words, with an index in strata of equal length.

A term counts the more, the rarer it is in the corpus, the more often it stands in
the document, and the shorter the document is. Length enters as a whole number m,
so all documents of one m form a stratum in which a term's impact depends on its
frequency alone: it's computed once per frequency, not once per posting. The
highest frequency in a stratum bounds what the stratum can score; strata are
visited by falling bounds until none can reach the best ones found.

Every task indexes its share of the documents, keeps the best of them for each
query, and Spark merges those. All arithmetic after the weights of the terms is in
whole numbers, so results don't depend on the partitioning.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarlens.llm.text import as_bytes, documents, slices
from bazaarlens.session import stored

#: Maps A-Z to lower case and every ASCII character that is no letter or digit to a space.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Postings that a task indexes at once, and documents scored between two looks at the bounds.
INDEXED_POSTINGS, SCORED_AT_ONCE = 1 << 20, 512


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(PLAIN).split()


@dataclass(frozen=True)
class Queries:
    """A block of queries: ids, the place of each known term, and the terms of each query."""

    ids: pa.Array
    places: dict[bytes, int]
    terms: list[np.ndarray]
    times: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table) -> "Queries":
        counts = [Counter(terms_of(text)) for text in rows.column("text").to_pylist()]
        places = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
        return cls(rows.column("query_id").combine_chunks(), places,
                   [np.array([places[t] for t in c], np.int64) for c in counts],
                   [np.array(list(c.values()), np.int64) for c in counts])


def _postings(batches: Iterator[pa.RecordBatch], places: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        lengths, found, times = [], [], []
        for text in batch.column("text").to_pylist():
            counts = Counter(terms_of(text))
            lengths.append(counts.total())
            known = counts.keys() & places.keys()
            found.append([places[t] for t in known])
            times.append([counts[t] for t in known])
        yield pa.record_batch([batch.column("doc_id"), pa.array(lengths, pa.int64()),
                               pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                              names=["doc_id", "n", "terms", "times"])


class StratifiedIndex:
    """Postings of some documents, sorted by term, stratum and falling frequency.

    ``cells`` are the runs of one term in one stratum. ``impacts`` has one value for
    each run of equal frequency in a cell, spread over the run's postings.
    """

    def __init__(self, docs: pa.Table, n_terms: int, documents: int, total_terms: int):
        n = docs.column("n").to_numpy()
        lengths, place = np.unique(n, return_inverse=True)
        norms = np.array([75 + 25 * length * documents // total_terms for length in lengths.tolist()])
        norms, stratum = np.unique(norms, return_inverse=True)
        self.doc_ids, self.stratum, self.n_strata = docs.column("doc_id"), stratum[place], len(norms)
        self.sizes = np.bincount(self.stratum, minlength=len(norms))

        held = docs.column("terms").combine_chunks()
        doc = np.repeat(np.arange(len(n)), held.value_lengths().to_numpy())
        terms = held.flatten().to_numpy().astype(np.int64)
        times = docs.column("times").combine_chunks().flatten().to_numpy()
        cell = terms * len(norms) + self.stratum[doc]
        order = np.lexsort((-times, cell))
        cell, times, self.docs = cell[order], times[order], doc[order]

        first = np.append(True, cell[1:] != cell[:-1])[:len(cell)]
        runs = np.flatnonzero(first | np.append(True, times[1:] != times[:-1])[:len(cell)])
        impacts = 1_000_000_000 * times[runs] // (1000 * times[runs] + 12 * norms[cell[runs] % len(norms)])
        self.impacts = np.repeat(impacts, np.diff(runs, append=len(cell)))
        self.starts = np.flatnonzero(first)
        self.ends = np.append(self.starts[1:], len(cell))[:len(self.starts)]
        self.cells = cell[self.starts] % len(norms)
        self.of_term = np.searchsorted(cell[self.starts], np.arange(n_terms + 1) * len(norms))
        self.scores = np.zeros(len(n), np.int64)

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Documents and scores, stratum by stratum; send the score that is needed from then on."""
        n = self.of_term[terms + 1] - self.of_term[terms]
        cells = np.repeat(self.of_term[terms] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        weights = np.repeat(weights, n)
        bounds = np.zeros(self.n_strata, np.int64)
        np.add.at(bounds, self.cells[cells], weights * self.impacts[self.starts[cells]])
        order = np.argsort(-bounds, kind="stable")
        groups = np.cumsum(self.sizes[order]) // SCORED_AT_ONCE
        for group in np.split(order, np.flatnonzero(np.diff(groups)) + 1):
            group = group[bounds[group] >= max(least, 1)]
            if not len(group):
                return
            visited = np.zeros(self.n_strata, bool)
            visited[group] = True
            mine = visited[self.cells[cells]]
            starts, sizes = self.starts[cells[mine]], (self.ends - self.starts)[cells[mine]]
            at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            np.add.at(self.scores, self.docs[at], np.repeat(weights[mine], sizes) * self.impacts[at])
            docs = np.flatnonzero(self.scores)
            scores = self.scores[docs]
            self.scores[docs] = 0
            good = scores >= least
            least = yield docs[good], scores[good]


FOUND = "part long, query long, query_id {}, doc_id long, score long"


def _best(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, documents: int,
          total_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best k documents of this task for every query."""
    best = [(pa.array([], pa.int64()), np.empty(0, np.int64)) for _ in queries.terms]

    def visit(held: list[pa.RecordBatch]) -> None:
        index = StratifiedIndex(pa.Table.from_batches(held), len(weights), documents, total_terms)
        for q, (terms, times) in enumerate(zip(queries.terms, queries.times)):
            ids, scores = best[q]
            least = int(scores[-1]) if len(scores) == k else 1
            visits = index.search(terms, weights[terms] * times, least)
            answer = next(visits, None)
            while answer is not None:
                docs, found = answer
                if len(docs):
                    new = index.doc_ids.take(pa.array(docs)).combine_chunks()
                    ids, scores = pa.concat_arrays([ids, new]), np.append(scores, found)
                    order = np.lexsort((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(False), -scores))[:k]
                    ids, scores = ids.take(pa.array(order)), scores[order]
                    least = int(scores[-1]) if len(scores) == k else 1
                try:
                    answer = visits.send(least)
                except StopIteration:
                    answer = None
            best[q] = ids, scores

    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch.column("terms").flatten())
        if postings >= INDEXED_POSTINGS:
            visit(held)
            held, postings = [], 0
    if postings:
        visit(held)
    query = np.repeat(np.arange(len(best)), [len(scores) for _, scores in best])
    if len(query):
        yield pa.record_batch(
            [pa.array(np.full(len(query), TaskContext.get().partitionId())), pa.array(query),
             queries.ids.take(pa.array(query)), pa.concat_arrays([ids for ids, _ in best]),
             pa.array(np.concatenate([scores for _, scores in best]))],
            names=["part", "query", "query_id", "doc_id", "score"])


def _search_block(texts: DataFrame, queries: Queries, id_type: str, k: int) -> DataFrame:
    index = stored(texts.mapInArrow(partial(_postings, places=queries.places),
                                    "doc_id long, n long, terms array<int>, times array<long>"), "search")
    documents, total_terms = index.agg(F.count(F.when(F.col("n") > 0, 1)),
                                       F.coalesce(F.sum("n"), F.lit(0))).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    in_documents = np.zeros(len(queries.places), np.int64)
    in_documents[held["term"]] = held["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                        for n in in_documents.tolist()], np.int64)
    found = index.where(F.size("terms") > 0).mapInArrow(
        partial(_best, queries=queries, weights=weights, documents=documents, total_terms=total_terms, k=k),
        FOUND.format(id_type))

    def first(rows: DataFrame, *groups: str) -> DataFrame:
        order = Window.partitionBy("query", *groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # Tasks are merged in two steps, so no task sees the results of all others.
    merged = first(first(found.withColumn("part", F.col("part") % 256), "part"))
    return stored(merged.select("query_id", "rank", "doc_id", "score"), "search")


def _blocks(queries: DataFrame, characters: int) -> Iterable[pa.Table]:
    """Parts of a table of queries with about that many characters each."""
    total = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    n = total // characters + 1
    for i in range(n):
        yield queries.where(F.pmod(F.xxhash64("text"), F.lit(n)) == i).toArrow()


def search(docs: DataFrame, queries: DataFrame, query_id: str, k: int = 20,
           block_characters: int = 4_000_000) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id``, rank, doc_id and score.

    Ranks start at 1; equal scores go by ascending doc_id, nulls last, and only
    documents with a score above 0 are returned. Equal rows of queries count once;
    queries with equal ids and different texts are ranked separately. Null and empty
    texts match nothing. Queries are read in blocks of about ``block_characters``,
    each of which reads the documents once; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), as_bytes("text").alias("text"))
    asked = queries.select(F.col(query_id).alias("query_id"), as_bytes("text").alias("text")).distinct()
    id_type = asked.schema["query_id"].dataType.simpleString()
    found = [_search_block(texts, Queries.of(block), id_type, k) for block in _blocks(asked, block_characters)]
    return reduce(DataFrame.unionAll, found).withColumnRenamed("query_id", query_id)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents closest to each item of the benchmark."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return search(documents(spark, tables_dir), items, "item_id")
