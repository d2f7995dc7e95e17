"""Quality rules, similar texts, repeated spans and benchmark leaks against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bazaarlens.llm import repeated_spans
from bazaarlens.llm.decontamination import closest, find_leaks
from bazaarlens.llm.quality import filter_documents, repeated_words, without_lines
from bazaarlens.llm.repeated_spans import remove_repeated_spans
from bazaarlens.llm.similar_texts import Similarity, similar_groups

DOCUMENTS = "doc_id long, text string, source string, kept string, n_words string"


def table(spark, texts, first=0):
    """Documents with two columns whose names clash with results."""
    return spark.createDataFrame([(first + i, t, f"s{i % 2}", "x", "y") for i, t in enumerate(texts)],
                                 DOCUMENTS).repartition(3)


def made_up_texts(seed: int, n: int) -> list[str | None]:
    """Random texts with edited copies, exact copies, and null, empty and short ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 9, 17, 18, 19, 20, 21, 60, 200]))) for _ in range(n)]
    for _ in range(2 * n):
        copy = rng.choice(texts).split(" ")
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy[rng.choice([0, 0, 1]):]))
    return [*texts, None, "", " \n ", "one", "One", "two words", texts[0].upper()]


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_are_the_components_of_all_links(spark, words, percent):
    texts = made_up_texts(percent, 60)
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        size = max(1, min(words, len(found)))
        sets.append({tuple(found[i:i + size]) for i in range(len(found) - size + 1)})
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    # A block size of 5 makes groups meet in several blocks.
    for block in (5, 1000):
        rows = similar_groups(table(spark, texts), words, percent, block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
            i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def earlier_spans(texts: list[str | None], length: int = 50) -> dict:
    seen, result = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        own = [data[k:k + length] for k in range(len(data) - length + 1)]
        for k, piece in enumerate(own):
            covered[k:k + length] |= piece in seen
        seen.update(own)
        runs = int((np.diff(np.append(0, covered.astype(int))) == 1).sum())
        result[i] = (bytes(np.frombuffer(data, np.uint8)[~covered]), len(data), int(covered.sum()), runs)
    return result


def test_repeated_spans_are_those_of_earlier_documents(spark):
    texts = [*made_up_texts(1, 40), "a" * 49, "a" * 50, "a" * 120, "ab" * 60]
    rows = remove_repeated_spans(table(spark, texts), shard_bytes=20_000).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows} == earlier_spans(texts)


def test_a_shard_sorted_in_parts_gives_the_same_spans(monkeypatch):
    rng = random.Random(5)
    contexts = ["".join(rng.choice("ab") for _ in range(12)) + "x" * 40 + rng.choice("abc") * 20
                for _ in range(300)]
    rows = pa.table({"gram": [1] * 300, "doc": list(range(300)), "version": [0] * 300,
                     "begin": [0] * 300, "context": [c.encode() for c in contexts]})
    whole = repeated_spans._compare_contexts(rows, 50)
    parts = lambda grams, sizes: [(0, 300, [(0, 90), (90, 91), (91, 300)])]
    monkeypatch.setattr(repeated_spans, "_parts", parts)
    assert repeated_spans._compare_contexts(rows, 50).sort_by("doc") == whole.sort_by("doc")
    assert whole.num_rows > 100


def test_repeated_words_counts_windows_found_twice():
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(25))]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 5)}
        assert repeated_words(words) == len(covered)


def test_quality_rules_remove_page_furniture_and_keep_clean_documents(spark):
    rng = random.Random(3)
    body = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    notice = "All pages of this site print these twelve words and the year "
    texts = [f"{body(40)}\n{notice}{2000 + i}" for i in range(30)]
    texts += [f"{notice}{i}\n{body(5)}" for i in range(2)] + [None, "", "a b\na b\n\n# c", "x y " * 40]
    docs = table(spark, texts).withColumn("source", table(spark, [""]).select("source").scalar())
    rows = {r.doc_id: r for r in filter_documents(docs).withColumn(
        "clean", without_lines("text", "source", "removed_lines")).collect()}
    assert all(rows[i].kept for i in range(30))
    # One document keeps the notice; the others lose it.
    assert sum(notice in r.clean for r in rows.values() if r.clean) == 1
    assert sum(rows[i].kept for i in (30, 31)) <= 1
    assert not any(rows[i].kept for i in (32, 33, 34, 35))
    assert (rows[34].n_words, rows[34].word_chars, rows[34].n_symbols, rows[34].n_dup_lines) == (6, 6, 1, 1)
    assert rows[35].base_failed and rows[35].n_repeat_words == 80


def test_large_hosts_lose_lines_that_few_of_their_documents_share(spark):
    rng = random.Random(7)
    body = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    notice = "These ten words stand at the end of some pages"
    texts = [f"{body(40)}\n{notice}" for _ in range(12)] + [f"{notice}\n{body(5)}" for _ in range(2)]
    texts += [f"{body(40)}\n{body(6)}" for _ in range(400)]
    docs = table(spark, texts).replace("s1", "s0", ["source"])
    rows = {r.doc_id: r for r in filter_documents(docs).withColumn(
        "clean", without_lines("text", "source", "removed_lines")).collect()}
    assert sum(notice in r.clean for r in rows.values()) == 1
    assert all(rows[i].kept for i in range(12)) and sum(rows[i].kept for i in (12, 13)) <= 1
    assert all(rows[i].kept and rows[i].clean == texts[i] for i in range(14, len(texts)))


def test_leaks_are_found_despite_edits(spark):
    rng = random.Random(4)
    items = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30)) for _ in range(5)]
    edited = items[1].replace("a", "z", 4)
    docs = table(spark, [f"Start, {items[0].upper()}! End", edited, items[2][:90], None, "", items[0]])
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "short")], "item_id long, text string")
    short = spark.createDataFrame([(7, "The end?"), (6, "nd")], "item_id long, text string")
    ends = table(spark, ["This is\nTHE END", "bathe ends", "the, end", None])
    assert sorted(map(tuple, find_leaks(ends, short).collect())) == [(0, 7, 0), (2, 7, 0)]
    # Small blocks of items read the documents several times.
    for block in (100, 4_000_000):
        rows = find_leaks(docs, benchmark, block_chars=block).collect()
        assert sorted(map(tuple, rows)) == [(0, 0, 0), (1, 1, 4), (5, 0, 0)]


def test_filters_and_leaks_take_one_python_worker_a_task(spark):
    docs = spark.range(20).selectExpr("id AS doc_id", "'a' AS source", "concat('some words ', id) AS text")
    kept = filter_documents(docs).where("kept").select("doc_id", "text")._jdf.queryExecution().executedPlan().toString()
    assert kept.count("ArrowEvalPython") == 1
    leaks = find_leaks(docs, docs.selectExpr("doc_id AS item_id", "text"))._jdf.queryExecution().executedPlan().toString()
    assert leaks.count("MapInArrow") == 1 and "ExistingRDD" not in leaks


def test_edit_distance_to_the_closest_part():
    rng = random.Random(6)
    for _ in range(300):
        item = "".join(rng.choices("abc", k=rng.randrange(1, 9)))
        text = "".join(rng.choices("abc", k=rng.randrange(15)))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        assert closest(item, text) == min(row)


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, ["x"]).where("false")
    for result in (similar_groups(docs), remove_repeated_spans(docs), filter_documents(docs),
                   find_leaks(docs, spark.createDataFrame([], "item_id long, text string"))):
        assert result.count() == 0


def test_unrelated_sets_share_no_keys_however_many_shingles_recur():
    rule, dice = Similarity(3, 90), np.random.default_rng(4)
    # Each set takes 200 of 4,000 shingles, so each shingle is in one of twenty sets.
    pool = np.unique(dice.integers(0, 2**64, 4000, np.uint64))
    sets = [np.sort(dice.choice(pool, 200, replace=False)) for _ in range(300)]
    keys = np.concatenate([rule.keys(s) for s in sets])
    assert len(np.unique(keys)) > 0.99 * len(keys)
    for s in sets[:100]:
        near = np.sort(np.append(s[10:], dice.integers(0, 2**64, 10, np.uint64)))
        assert np.isin(rule.keys(near), rule.keys(s)).any()
