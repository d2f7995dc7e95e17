"""Ranked search against scores computed document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from bazaarlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text: str | None) -> Counter:
    return Counter(t.translate(LOWER) for t in TERM.findall(text or ""))


def _expected(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(i, _terms(text)) for i, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n_docs // max(total, 1)
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t, times in _terms(text).items() if c[t])
            if score:
                scored.append((-score, i is None, i))
        rows += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored, key=lambda x: x[:2] + (x[2] or 0,))[:k], 1)]
    return rows


@pytest.mark.parametrize("characters, postings", [(4_000_000, 1 << 20), (3000, 500)])
def test_ranks_equal_those_of_all_documents(spark, data_dir, monkeypatch, characters, postings):
    monkeypatch.setattr(ranked_search, "SCORED_AT_ONCE", 8)
    monkeypatch.setattr(ranked_search, "INDEXED_POSTINGS", postings)
    rng = random.Random(4)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(400).collect()]
    # Made up: short documents of few words, so that many scores are equal.
    docs += [(5000 + i, " ".join(rng.choices(["the", "THE", "of", "é", "x1"], k=rng.randrange(9)))) for i in range(200)]
    docs += [(None, "the rare"), (7000, "long " * 200_000 + "rare"), (7001, None), (7002, ""), (5000, docs[-200][1])]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{data_dir}/odd/benchmark.parquet").collect()]
    items = list(dict.fromkeys(items))
    items += [(900, "The the OF"), (901, None), (902, ""), (903, "absent"), (904, "rare, long x1 é")]
    got = ranked_search.search(
        spark.createDataFrame([(a, b, 1) for a, b in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame([*items, items[0]], "item_id long, text string"), "item_id", 20, characters)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]

    def key(row):
        return tuple((x is None, x or 0) for x in row)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(_expected(docs, items, 20), key=key)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ranked_search.search(none, one.withColumnRenamed("doc_id", "q"), "q").count() == 0
    assert ranked_search.search(one, none.withColumnRenamed("doc_id", "q"), "q").count() == 0
