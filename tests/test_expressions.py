"""Shared column expressions: rounding, ratios, text normalisation, tokens, elapsed time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bazaarlens.functions.expr import (
    elapsed_days, normalize_text, pct, ratio, round_half_even, token_set,
)


def test_round_half_even_like_numpy(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (1.005,), (-0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 0.14, 2.5, 1.0, -0.12, None]
    assert df.select(round_half_even("x", 0)).collect()[2][0] == 2.0


def test_ratio_null_on_zero_denominator(spark):
    df = spark.createDataFrame([(1, 0), (1, 3), (0, 0), (None, 2)], "a bigint, b bigint")
    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [None, 33.33, None, None]
    assert df.select(ratio("a", "b", 4)).collect()[1][0] == 0.3333


def test_normalize_text_folds_case_and_every_space(spark):
    # Made-up titles in several spellings of one template, Cyrillic included.
    titles = ["  Корм  ДЛЯ\tкота ", "корм для кота", "КОРМ для кота ", "корм для кота"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    assert {r[0] for r in df.select(normalize_text("t")).collect()} == {"корм для кота"}


def test_token_set_splits_on_non_letters(spark):
    df = spark.createDataFrame([("Pies, pies! Kot_2 -- 12kg żółw",)], "d string")
    got = sorted(df.select(token_set("d")).collect()[0][0])
    assert got == sorted(["pies", "kot", "2", "12kg", "żółw"])


def test_elapsed_days_is_time_not_date_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 23, 0), dt.datetime(2026, 1, 2, 1, 0))],
        "a timestamp_ntz, b timestamp_ntz")
    assert abs(df.select(elapsed_days("a", "b")).collect()[0][0] - 2 / 24) < 1e-12
    assert df.select(F.datediff("b", "a")).collect()[0][0] == 1


def test_normalize_text_agrees_with_python_whitespace(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    alphabet = st.sampled_from(spaces + list("abcXYZ.,-_") + list("кіїєҐЖżółŚ"))
    texts = []

    @settings(max_examples=200, database=None, deadline=None)
    @given(st.text(alphabet, max_size=20))
    def collect(s):
        texts.append(s)

    collect()
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, t string")
    got = {r.i: r.n for r in df.select("i", normalize_text("t").alias("n")).collect()}
    assert all(got[i] == " ".join(s.lower().split()) for i, s in enumerate(texts))
