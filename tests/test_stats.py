"""Statistics: exact percentiles, z-test, bootstrap, histogram and correlation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlens.operators import stats


def _pdf_rows(spark, groups):
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, v double")


def test_exact_percentile_matches_numpy_on_a_large_skewed_group(spark):
    rng = np.random.default_rng(7)
    groups = {"hot": rng.exponential(5.0, 20000).round(3), "small": rng.normal(0, 1, 7),
              "ties": np.repeat([-1.0, 2.0, 3.0], [6000, 1, 4000])}
    df = _pdf_rows(spark, groups).repartition(6)
    for p in (0.25, 0.5, 0.75, 0.99):
        got = {r.g: r.percentile for r in stats.exact_percentile(
            df, ["g"], "v", p).collect()}
        for g, vals in groups.items():
            assert got[g] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9), (g, p)


def test_median_of_even_count_is_mean_of_middle_values(spark):
    df = spark.createDataFrame([("a", 4.0), ("a", 5.0), ("b", None)], "g string, v double")
    got = {r.g: r.median for r in stats.exact_median(df, ["g"], "v").collect()}
    assert got == {"a": 4.5}


def test_ztest_reproduces_the_published_onboarding_result(spark):
    counts = spark.createDataFrame([("UA", 977, 526), ("PL", 523, 288)], "c string, n bigint, x bigint")
    row = stats.two_proportion_ztest(counts, "c", "n", "x", "UA", "PL").collect()[0]
    assert round(row.z, 3) == -0.455 and row.significant is False


def test_ztest_null_when_a_group_is_empty_or_pooled_p_is_degenerate(spark):
    empty = spark.createDataFrame([("UA", 10, 3)], "c string, n bigint, x bigint")
    row = stats.two_proportion_ztest(empty, "c", "n", "x", "UA", "PL").collect()[0]
    assert row.z is None and row.significant is None and row.p_b is None
    all_hit = spark.createDataFrame([("UA", 10, 10), ("PL", 5, 5)], "c string, n bigint, x bigint")
    assert stats.two_proportion_ztest(all_hit, "c", "n", "x", "UA", "PL").collect()[0].z is None


def _values(spark, n_a=900, n_b=500, seed=3):
    rng = np.random.default_rng(seed)
    a = np.where(rng.random(n_a) < 0.2, rng.gamma(2.0, 40.0, n_a), 0.0)
    b = np.where(rng.random(n_b) < 0.25, rng.gamma(2.0, 35.0, n_b), 0.0)
    rows = [(i, "UA", float(v)) for i, v in enumerate(a)] + \
           [(10_000 + i, "PL", float(v)) for i, v in enumerate(b)]
    return spark.createDataFrame(rows, "k bigint, c string, v double"), a, b


def test_bootstrap_matches_sampling_theory(spark):
    df, a, b = _values(spark)
    reps = stats.bootstrap_mean_diff(df, "c", "v", "UA", "PL", replicates=4000,
                                     seed=42, bucket_amounts=128).toPandas()
    assert len(reps) == 4000 and reps.replicate.min() == 1 and reps.replicate.max() == 4000
    d = a.mean() - b.mean()
    se = np.sqrt(a.var() / len(a) + b.var() / len(b))
    assert abs(reps["diff"].mean() - d) < 0.05 * se
    assert abs(reps["diff"].std() / se - 1) < 0.05


def test_bootstrap_rows_do_not_depend_on_partitioning(spark):
    df, _, _ = _values(spark, 300, 200)
    one = stats.bootstrap_mean_diff(df.coalesce(1), "c", "v", "UA", "PL", replicates=300,
                                    bucket_amounts=64, counts_per_task=200).orderBy("replicate")
    many = stats.bootstrap_mean_diff(df.repartition(7, "v"), "c", "v", "UA", "PL",
                                     replicates=300, bucket_amounts=64, counts_per_task=200)
    rows = one.collect()
    assert len(rows) == 300 and rows == many.orderBy("replicate").collect()


def test_bootstrap_of_two_amounts_counts_draws(spark):
    # One of four values is 3.10, so 400 draws take it Binomial(400, 1/4) times.
    rows = [("UA", 3.10 if i % 4 == 0 else 0.0) for i in range(400)] + [("PL", 0.05)]
    df = spark.createDataFrame(rows, "c string, v double")
    diff = stats.bootstrap_mean_diff(df, "c", "v", "UA", "PL", replicates=2000).toPandas()["diff"]
    times = (diff + 0.05) * 400 / 3.10
    assert np.allclose(times, times.round()) and times.mean() == pytest.approx(100, abs=1)
    assert times.std() == pytest.approx(75 ** 0.5, rel=0.06)


def test_bootstrap_without_a_group_gives_no_rows(spark):
    df = spark.createDataFrame([(1, "UA", 1.0)], "k bigint, c string, v double")
    assert stats.bootstrap_mean_diff(df, "c", "v", "UA", "PL", replicates=10).count() == 0


def test_interval_takes_zero_based_positions_without_interpolation(spark):
    reps = spark.range(1, 10001).select(F.col("id").cast("int").alias("replicate"),
                                        (F.col("id") * 1.0).alias("diff"))
    observed = spark.createDataFrame([(5.0,)], "observed_diff double")
    row = stats.bootstrap_interval(reps, observed).collect()[0]
    assert (row.replicates, row.lower, row.upper, row.significant) == (10000, 251.0, 9751.0, True)


def test_histogram_closes_the_last_bin_and_handles_constant_input(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 5.0, 10.0, 10.0]], "x double")
    rows = {r.bin: r for r in stats.histogram(df, "x").collect()}
    assert len(rows) == 10 and rows[10].deals == 2 and rows[1].deals == 1 and rows[2].deals == 1
    assert rows[6].deals == 1 and rows[10].upper == 10.0 and rows[1].lower == 0.0
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [tuple(r) for r in stats.histogram(const, "x").collect()] == [(1, 3.0, 3.0, 2)]
    assert stats.histogram(spark.createDataFrame([], "x double"), "x").count() == 0


def test_correlation_is_null_for_constant_or_single_pairs(spark):
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert stats.correlation(const, "x", "y").collect()[0].correlation is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert tuple(stats.correlation(one, "x", "y").collect()[0]) == (1, None)
    line = spark.createDataFrame([(1.0, 2.0), (2.0, 4.1), (3.0, 6.0)], "x double, y double")
    assert stats.correlation(line, "x", "y").collect()[0].correlation == pytest.approx(
        float(np.corrcoef([1, 2, 3], [2, 4.1, 6])[0, 1]))


def test_an_amount_on_a_bin_edge_lies_in_the_bin_it_opens(spark):
    df = spark.createDataFrame([(9.66,), (151.76,), (212.66,)], "amount double")
    rows = stats.histogram(df, "amount").collect()
    assert sorted(r.bin for r in rows if r.deals) == [1, 8, 10]
    assert next(r.lower for r in rows if r.bin == 8) <= 151.76
