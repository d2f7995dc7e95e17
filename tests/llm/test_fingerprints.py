"""Fingerprints: recovered differences against plain sets, and the order of documents."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from bazaarlens.llm.fingerprints import (Paragraphs, compare_versions, differences, fingerprint_neighbours,
                                         likeness)


def _sets(paragraphs: Paragraphs) -> list[set]:
    out = [set() for _ in paragraphs.sizes]
    for owner, digest in zip(paragraphs.owner.tolist(), paragraphs.digests.tolist()):
        out[owner].add(digest)
    return out


def test_differences_equal_those_of_plain_sets():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    # Made-up texts: versions that share nothing, everything, or all but a few lines.
    old = ["\n".join(" ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(rng.randrange(80)))
           for _ in range(300)]
    new = [rng.choice([t, t + "\nmore " + t[:50], t[len(t) // 3:], "", old[0], t.replace("w1", "x")]) for t in old]
    a, b = (Paragraphs.of([t.encode() for t in side]) for side in (old, new))
    got = {i: (set(), set()) for i in range(len(old))}
    for pair, digest, side in zip(*(x.tolist() for x in differences(a, b))):
        got[pair][side < 0].add(digest)
    near = likeness(a, b)
    for i, (x, y) in enumerate(zip(_sets(a), _sets(b))):
        assert got[i] == (x - y, y - x)
        assert near[i] == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0)


def test_an_edit_changes_few_paragraphs_of_a_long_line():
    words = [f"w{i}" for i in range(50_000)]
    edited = [*words[:30_000], "new", *words[30_001:]]
    pair, _, _ = differences(*(Paragraphs.of([" ".join(w).encode()]) for w in (words, edited)))
    assert 1 <= len(pair) <= 4


def test_versions_with_odd_rows(spark):
    rows = [(1, "a b\nc", "a b\nd", 0), (1, None, "", 1), (None, "same", "same", 2), (2, "x", None, 3)]
    got = compare_versions(spark.createDataFrame(rows, "id long, old string, new string, likeness int"),
                           "id", "old", "new").collect()
    assert sorted((r.id or 0, len(r.removed), len(r.added), round(r.likeness, 3)) for r in got) == [
        (0, 0, 0, 1.0), (1, 0, 0, 1.0), (1, 1, 1, 0.333), (2, 1, 0, 0.0)]
    assert all((r.fingerprint == r.new_fingerprint) == (r.likeness == 1) for r in got)


@pytest.mark.parametrize("n", [0, 1, 2, 300])
def test_neighbours_follow_in_order_of_ids(spark, data_dir, n):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(300).collect()]
    texts[:2] = [None, "é\U0001f600" * 100_000]
    ids = random.Random(6).sample(range(10 ** 6), n)
    docs = spark.createDataFrame(list(zip(ids, texts, range(n))), "doc_id long, text string, n_chars int")
    got = {r.doc_id: r for r in fingerprint_neighbours(docs.repartition(7)).collect()}
    ordered = sorted(zip(ids, (t or "" for t in texts)))
    assert sorted(got) == [i for i, _ in ordered]
    seen = {}
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        own, edit, after = (Paragraphs.of([t.encode()]) for t in (text, edited, following))
        row = got[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert np.allclose([row.near_edited, row.near_next], [likeness(own, edit)[0], likeness(own, after)[0]])
        for value, digest in ((text, row.fingerprint), (edited, row.edited_fingerprint)):
            assert seen.setdefault(value, digest) == digest


def test_equal_and_null_ids(spark):
    rows = [(None, "a"), (None, "b"), (3, "c"), (3, "c"), (3, None)]
    assert fingerprint_neighbours(spark.createDataFrame(rows, "doc_id long, text string")).count() == 5
