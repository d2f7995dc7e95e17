"""Quality rules: repetition inside a document and lines repeated across a host.

Sites print the same lines (menus, notices, footers) on many pages. Lines are
normalised and hashed; a line found in more than a share of a host's documents, or
in more than a fixed number of them however large the host is, is removed from
them, and a document that has lost most of its words is rejected. Only lines of
several plain words count: closing braces, ``return 0;`` and single words repeat by
chance. Documents of a host with equal texts count once, so copies do not make
their own lines look like page furniture, and each such line stays in one
document, so a passage never vanishes from the corpus.

Only hashes and word counts of lines are shuffled. Texts are shuffled only when
the cleaned text is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm.text import SPACES, as_bytes, count_words, documents
from bazaarlens.session import stored

SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long")


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside a window of ``window`` words that occurs twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(runs, twice))
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def _describe(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    characters = len(text.decode("utf-8", "replace"))
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return (len(words), characters - (len(text) - len(text.translate(None, SPACES))),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


def text_statistics(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Counts of words, their characters, symbols, repeated lines and repeated words."""
    names = [field.split()[0] for field in STATISTICS.split(", ")]
    for batch in texts:
        yield pd.DataFrame([_describe(t) for t in batch], columns=names, dtype="int64")


def count_plain_words(line: Column) -> Column:
    """Words of two letters or more, with at most one mark after them."""
    return F.regexp_count(line, F.lit(r"(?<!\S)\p{L}{2,}[.,;:!?]?(?!\S)"))


def line_key(line: Column, host: str) -> Column:
    """Hash of a host and a line without case, digits and outer or repeated white space."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), r"\d+", "0"), r"\s+", " ")
    return F.xxhash64(F.col(host), F.trim(plain))


def _lines(text: str, host: str, min_line_words: int) -> Column:
    """The lines of a text that have enough plain words, as (line key, words)."""
    long_enough = F.filter(F.split(F.col(text), "\n"), lambda line: count_plain_words(line) >= min_line_words)
    return F.transform(long_enough, lambda line: F.struct(
        line_key(line, host).alias("line"), count_words(line).alias("words")))


def frequent_lines(docs: DataFrame, host: str, text: str, max_share: float, min_documents: int,
                   max_documents: int, min_line_words: int) -> DataFrame:
    """(document, line, words) of the lines to remove; document hashes host and text."""
    document = F.xxhash64(host, text)
    # Equal texts of a host meet here and count once.
    texts = docs.where(F.col(text).isNotNull()).select(
        document.alias("document"), F.xxhash64(host).alias("host"), _lines(text, host, min_line_words).alias("lines")) \
        .groupBy("document", "host").agg(F.first("lines").alias("lines"))
    texts = stored(texts, "line-frequency")
    found = texts.select("document", "host", F.explode("lines").alias("x")) \
        .groupBy("host", "document", F.col("x.line").alias("line")).agg(F.sum("x.words").alias("words"))
    sizes = texts.groupBy("host").agg(F.count(F.lit(1)).alias("n_host"))
    counts = found.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"),
                                               F.min("document").alias("keeper"))
    frequent = counts.where(F.col("n") >= min_documents).join(sizes, "host") \
        .where((F.col("n") > max_documents) | (F.col("n") > F.col("n_host") * max_share)) \
        .select("line", "keeper")
    return found.join(frequent, "line").where(F.col("document") != F.col("keeper")) \
        .select("document", "line", "words")


def filter_documents(docs: DataFrame, host: str = "source", text: str = "text",
                     max_share: float = 0.05, min_documents: int = 5, max_documents: int = 10,
                     min_line_words: int = 5, min_words: int = 10, min_left: float = 0.5, max_repeated_percent: int = 20
                     ) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``kept`` and ``removed_lines`` to each document.

    ``base_failed``: under ``min_words`` words, or over ``max_repeated_percent`` % of them
    in repeated five-word windows. ``kept``: not base_failed, and after the frequent
    lines are gone at least ``min_words`` words and ``min_left`` of all are left.
    ``removed_lines`` has the keys of the lines to remove (null: none): those of at least
    ``min_line_words`` plain words in at least ``min_documents`` documents of the host, if
    these are more than ``max_share`` of them or more than ``max_documents``.

    A null text counts as empty and fails; a null host is a host of its own; equal
    rows get equal results. Columns with the names of the added ones are replaced.
    """
    names = [field.split()[0] for field in STATISTICS.split(", ")]
    # A deterministic function would run once more for a filter on ``kept``, in Python workers of its own.
    statistics = F.pandas_udf(text_statistics, STATISTICS).asNondeterministic()
    described = docs.withColumns({"_document": F.xxhash64(host, text), "_stats": statistics(as_bytes(text))}) \
        .withColumns({name: F.col(f"_stats.{name}") for name in names}).drop("_stats")
    lost = frequent_lines(docs, host, text, max_share, min_documents, max_documents, min_line_words) \
        .groupBy(F.col("document").alias("_document")).agg(
        F.sum("words").alias("_lost"), F.collect_set("line").alias("removed_lines"))
    left = F.col("n_words") - F.coalesce(F.col("_lost"), F.lit(0))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return described.drop("removed_lines").join(lost, "_document", "left").withColumns({
        "base_failed": base_failed,
        "kept": ~base_failed & (left >= min_words) & (left >= F.col("n_words") * min_left),
    }).drop("_document", "_lost")


def without_lines(text: str, host: str, removed: str) -> Column:
    """The text without the lines whose keys are in the array ``removed``; null removes none."""
    rest = F.filter(F.split(F.col(text), "\n"),
                    lambda line: ~F.array_contains(F.col(removed), line_key(line, host)))
    return F.when(F.col(removed).isNull(), F.col(text)).otherwise(F.array_join(rest, "\n"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    docs = documents(spark, tables_dir).select("doc_id", "source", "text")
    return filter_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
