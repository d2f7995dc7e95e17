"""What the corpus operators must leave alone: code, ordinary words, long words and unknown sites."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from bazaarlens.llm import mixing, url_filter
from bazaarlens.llm.private_data import Surrogates, replace_entities
from bazaarlens.llm.quality import filter_documents, without_lines


def test_code_keeps_its_lines_and_notices_go(spark):
    # Made-up C functions that share their last lines, and pages that share a notice.
    code = [f"int f{i}(int a{i}) {{\n  for (int i = 0; i < n; i++) {{\n    total += {i} * a{i} + rate_{i};\n  }}\n"
            f"  log_value(total, {i});\n  return 0;\n}}" for i in "abcdefghijklmnop"]
    pages = [f"Les.\nPage {w} tells about {w} {w}s and how one {w} came to be what it is\n"
             "Please read our terms of use before you go on" for w in "oak elm ash fir yew bay box fig".split()]
    docs = spark.createDataFrame([(t, "code") for t in code] + [(t, "site") for t in pages],
                                 "text string, source string")
    got = filter_documents(docs, min_words=5).withColumn("left", without_lines("text", "source", "removed_lines"))
    rows = {r.text: r for r in got.collect()}
    assert all(rows[t].left == t and rows[t].kept for t in code)
    notices = [("terms of use" in rows[t].left, rows[t].left.startswith("Les.")) for t in pages]
    assert sorted(notices) == [(False, True)] * 7 + [(True, True)]


@pytest.mark.parametrize("text", ["Why did Mark And the rest go. And then it rained.", "We met Jane The other day. The end.",
                                  "So Mark Wrote a lot, as he wrote before."])
def test_ordinary_words_are_no_surnames(text):
    out, _ = replace_entities(text, Surrogates(b"key"))
    changed = [a for a, b in zip(text.split(), out.split()) if a != b]
    assert changed in (["Mark"], ["Jane"])


@pytest.mark.parametrize("word", ["x" * 1_000_000, "Ab-" * 300_000, "a." * 500_000, "1" * 1_000_000, "A" * 1_000_000])
def test_a_word_of_a_megabyte_takes_seconds(word):
    started = time.monotonic()
    out, _ = replace_entities(f"Mail me@example.com now {word} token=", Surrogates(b"key"))
    assert "me@example.com" not in out
    assert time.monotonic() - started < 10


def test_sites_kept_from_training_are_judged_right(spark):
    labelled = url_filter.labelled_addresses(spark)
    held_out = F.pmod(F.xxhash64("site"), F.lit(5)) == 0
    model = url_filter.train(labelled.where(~held_out))
    urls = labelled.where(held_out).withColumn("url", F.concat(F.lit("http://"), "host", "path"))
    judged = url_filter.judge(urls, model, rules=(("nowhere.invalid/", "allow"),))
    wrong, total = judged.agg(F.count(F.when((F.col("verdict") == "block") != (F.col("label") == 1), 1)),
                              F.count(F.lit(1))).first()
    assert total > 150 and wrong < 0.1 * total


def test_a_site_is_judged_alike_under_all_subdomains(spark):
    model = url_filter.train(url_filter.labelled_addresses(spark))
    urls = [f"http://{sub}{site}.example.net/de/{n}" for site in ("adult-x", "free-bets", "oak-library")
            for n, sub in enumerate(("", "m.", "blog.", "www."))]
    got = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), model).collect()
    verdicts = {site: {r.verdict for r in got if site in r.url} for site in ("adult-x", "free-bets", "oak-library")}
    assert verdicts == {"adult-x": {"block"}, "free-bets": {"block"}, "oak-library": {"allow"}}


def test_mix_replaces_columns_of_its_results(spark):
    sized = spark.createDataFrame([("a", 5, 1, "x", 7)], "source string, size long, key long, target string, times int")
    assert mixing.mix_sources(sized).select("target", "times").first() == (7.5, 2)
