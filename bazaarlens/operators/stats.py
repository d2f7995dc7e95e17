"""Statistics: exact percentiles, z-tests, bootstrap, histograms, correlation, sketches.

Exact percentiles at scale. ``percentile``/``median`` keep every distinct
value of a group in one aggregation buffer, which a group holding a third of
the rows cannot afford. ``exact_percentile`` counts the rows per distinct value
first and finds the target rank from running counts, so ties cost nothing and
no task holds a group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.functions.expr import count_if, ratio

DEFAULT_ACCURACY = 10000


def _order_bucket(v: Column, per_octave: int = 64) -> Column:
    """An integer that grows with ``v``: log-scale buckets, 1/per_octave of an octave wide.

    Negative values sort below zero and zero below positive values; each
    bucket covers about 1% of its value, so it holds few distinct amounts.
    """
    x = v.cast("double")
    def octaves(y: Column) -> Column:
        return F.floor(F.log2(y) * F.lit(per_octave))

    return (F.when(x > 0, F.lit(2_000_000) + octaves(x))
            .when(x == 0, F.lit(1_000_000))
            .otherwise(-octaves(-x))).cast("bigint")


def prefix_counts(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Distinct values per group with their count ``c``, ``below``, the rows smaller,
    and ``n``, the rows of the group.

    Two levels, so no task holds a whole group: totals per order bucket are
    accumulated over the (few thousand) buckets of a group, and rows are then
    ranked only within their bucket.
    """
    d = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c")).withColumn(
        "_bucket", _order_bucket(F.col(value)))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = d.groupBy(*keys, "_bucket").agg(F.sum("c").alias("_bc")).withColumn(
        "_before", F.coalesce(F.sum("_bc").over(earlier), F.lit(0))).withColumn(
        "n", F.sum("_bc").over(Window.partitionBy(*keys)))
    within = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    return d.join(totals.select(*keys, "_bucket", "_before", "n"), [*keys, "_bucket"]).select(
        *keys, value, "c", "n",
        (F.col("_before") + F.coalesce(F.sum("c").over(within), F.lit(0))).alias("below"))


def exact_percentile(df: DataFrame, keys: list[str], value: str | Column, p: float,
                     alias: str = "percentile", extra: dict[str, Column] | None = None) -> DataFrame:
    """Exact percentile per group, interpolating linearly at position (n - 1) * p.

    Nulls are ignored; groups with no values are absent. Returns the keys, the
    count ``n``, ``alias`` and any ``extra`` aggregates over the distinct values
    ``_v``, such as their minimum.
    """
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(*keys, v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    position = (F.col("n") - 1).cast("double") * F.lit(p)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("below") <= rank) & (rank < F.col("below") + F.col("c")), F.col("_v")))

    extra = extra or {}
    picked = prefix_counts(values, keys, "_v").groupBy(*keys, "n").agg(
        at(F.floor(position)).alias("_a"), at(F.ceil(position)).alias("_b"),
        *[column.alias(name) for name, column in extra.items()])
    part = position - F.floor(position)
    return picked.select(*keys, "n", (F.col("_a") + part * (F.col("_b") - F.col("_a"))).alias(alias), *extra)


def exact_median(df: DataFrame, keys: list[str], value: str | Column,
                 alias: str = "median") -> DataFrame:
    """Exact median per group: the mean of the two middle values for an even count."""
    return exact_percentile(df, keys, value, 0.5, alias)


def summary_with_median(df: DataFrame, keys: list[str], value: str,
                        count_name: str, prefix: str) -> DataFrame:
    """Per group: count, min, exact median and max of a non-null double column."""
    med = exact_percentile(df, keys, value, 0.5, f"median_{prefix}",
                           extra={f"min_{prefix}": F.min("_v"), f"max_{prefix}": F.max("_v")})
    return med.select(*keys, F.col("n").alias(count_name), f"min_{prefix}",
                      f"median_{prefix}", f"max_{prefix}")


# --- two-proportion z-test ---------------------------------------------------

def two_proportion_ztest(counts: DataFrame, group: str, n: str, x: str, a: str, b: str,
                         critical: float = 1.96) -> DataFrame:
    """Pooled two-proportion z-test of group ``a`` against ``b``.

    ``counts`` has one row per group with its trials ``n`` and successes ``x``.
    z = (pa - pb) / sqrt(p (1 - p) (1/na + 1/nb)) with the pooled p and no
    continuity correction; significant when |z| > critical, strictly. z is
    null when a group is empty or p is 0 or 1.
    """
    agg = counts.agg(
        F.coalesce(F.sum(F.when(F.col(group) == a, F.col(n))), F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce(F.sum(F.when(F.col(group) == a, F.col(x))), F.lit(0)).cast("bigint").alias("x_a"),
        F.coalesce(F.sum(F.when(F.col(group) == b, F.col(n))), F.lit(0)).cast("bigint").alias("n_b"),
        F.coalesce(F.sum(F.when(F.col(group) == b, F.col(x))), F.lit(0)).cast("bigint").alias("x_b"),
    )
    p_a = ratio("x_a", "n_a", None)
    p_b = ratio("x_b", "n_b", None)
    pooled = ratio(F.col("x_a") + F.col("x_b"), F.col("n_a") + F.col("n_b"), None)
    valid = (F.col("n_a") > 0) & (F.col("n_b") > 0) & (pooled > 0) & (pooled < 1)
    se = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / F.col("n_a") + F.lit(1.0) / F.col("n_b")))
    z = F.when(valid, (p_a - p_b) / se)
    return agg.select(
        F.lit(a).alias("group_a"), F.lit(b).alias("group_b"),
        "n_a", "x_a", "n_b", "x_b", p_a.alias("p_a"), p_b.alias("p_b"),
    ).withColumn("z", z).withColumn(
        "significant", F.when(F.col("z").isNotNull(), F.abs("z") > F.lit(critical)))


def chi_square_tail(statistic: Column, degrees: Column) -> Column:
    """Chance of a statistic at least as large under the chi-square distribution.

    With s = degrees / 2 and y = statistic / 2, the chance of a smaller one is
    exp(s ln y - y - ln gamma(s + 1)) times the sum of y^n / ((s + 1) ... (s + n)).
    Far out in the tail, where the sum would get long, the chance is below 1e-20.
    """
    s, y = degrees / F.lit(2.0), statistic / F.lit(2.0)
    # ln gamma(s + 1) is the sum of ln(j / 2) for j = degrees, degrees - 2, ..., and half of ln pi if odd.
    log_gamma = F.aggregate(F.sequence(degrees.cast("int"), F.lit(1), F.lit(-1)), F.lit(0.0), lambda total, j: total + F.when(
        (degrees - j) % 2 == 0, F.log(j / F.lit(2.0))).otherwise(0.0)) + F.when(degrees % 2 == 1, F.log(F.pi()) / 2).otherwise(0.0)
    terms = F.sequence(F.lit(1), (4 * s + 400).cast("int"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    series = F.aggregate(terms, start, lambda x, n: F.struct(
        (x.term * y / (s + n)).alias("term"), (x.total + x.term * y / (s + n)).alias("total")), lambda x: x.total)
    below = F.exp(s * F.log(y) - y - log_gamma) * series
    return F.when(statistic <= 0, F.lit(1.0)).when(y > 2 * s + 60, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), 1 - below))


# --- bootstrap ---------------------------------------------------------------

_COUNTS_SCHEMA = T.StructType([
    T.StructField("grp", T.StringType()), T.StructField("bucket", T.IntegerType()),
    T.StructField("replicate", T.IntegerType()), T.StructField("draws", T.LongType()),
])
_SUMS_SCHEMA = T.StructType([
    T.StructField("grp", T.StringType()), T.StructField("replicate", T.IntegerType()),
    T.StructField("total", T.LongType()),
])


def bootstrap_mean_diff(df: DataFrame, group: str, value: str, a: str, b: str,
                        replicates: int = 10000, seed: int = 42,
                        bucket_amounts: int = 4096, counts_per_task: int = 5_000_000) -> DataFrame:
    """Bootstrap replicates of mean(value | a) - mean(value | b).

    Each replicate draws n_a values of group ``a`` and n_b of group ``b``
    uniformly with replacement. How often a replicate draws each distinct amount is
    multinomial, so the cost follows the number of amounts and not that of rows. Each
    group's amounts are split into hash buckets of about ``bucket_amounts``; the draws
    that land in each bucket are counted first (per block of replicates), and each
    bucket then deals its share among its own amounts with NumPy. Randomness is keyed
    by (seed, group, bucket or block) and sums are whole cents, so partitioning never
    changes the rows. Values are rounded to cents. Returns (replicate, diff); no rows
    when a group is empty.
    """
    vals = (df.where(F.col(group).isin(a, b) & F.col(value).isNotNull())
            .groupBy(F.col(group).cast("string").alias("grp"),
                     F.round(F.col(value) * 100).cast("long").alias("cents"))
            .agg(F.count(F.lit(1)).alias("times")))
    sizes = vals.groupBy("grp").agg(F.sum("times").alias("n"), F.count(F.lit(1)).alias("amounts"))
    sizes = sizes.withColumn(
        "buckets", F.ceil(F.col("amounts") / F.lit(bucket_amounts)).cast("int"))
    sizes = sizes.withColumn("blocks", F.least(F.lit(replicates), F.greatest(F.lit(1), F.ceil(
        F.lit(replicates) * F.col("buckets") / F.lit(counts_per_task)))).cast("int"))
    sizes = sizes.withColumn("per_block", F.ceil(F.lit(replicates) / F.col("blocks")).cast("int"))
    # One row per group (two rows): the join below is bounded by construction.
    vals = vals.join(F.broadcast(sizes), "grp").withColumn(
        "bucket", F.pmod(F.xxhash64("cents", F.lit(seed)), F.col("buckets")).cast("int"))
    bucket_sizes = vals.groupBy("grp", "bucket").agg(F.sum("times").alias("size"))
    blocks = sizes.select(
        "grp", "n", "per_block",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    per_block = blocks.join(bucket_sizes, "grp")

    # The task functions below use only NumPy and pandas, so executors need
    # nothing else installed. Seeds are (seed, group label bytes, block or bucket).
    def draw_counts(pdf: pd.DataFrame) -> pd.DataFrame:
        grp = pdf["grp"].iloc[0]
        block = int(pdf["block"].iloc[0])
        n = int(pdf["n"].iloc[0])
        per_block = int(pdf["per_block"].iloc[0])
        pdf = pdf.sort_values("bucket")
        first = block * per_block + 1
        last = min(replicates, first + per_block - 1)
        count = last - first + 1
        if count <= 0:
            return pd.DataFrame({"grp": [], "bucket": [], "replicate": [], "draws": []})
        label = int.from_bytes(str(grp).encode()[:8].ljust(8, b"\0"), "little")
        rng = np.random.default_rng([seed, label, block])
        counts = rng.multinomial(n, pdf["size"].to_numpy() / n, size=count)
        reps = np.repeat(np.arange(first, last + 1, dtype=np.int32), len(pdf))
        return pd.DataFrame({
            "grp": grp, "bucket": np.tile(pdf["bucket"].to_numpy().astype(np.int32), count),
            "replicate": reps, "draws": counts.reshape(-1).astype(np.int64)})

    draws = per_block.groupBy("grp", "block").applyInPandas(draw_counts, _COUNTS_SCHEMA)

    def bucket_sums(values: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        if values.empty or counts.empty:
            return pd.DataFrame({"grp": [], "replicate": [], "total": []})
        grp = values["grp"].iloc[0]
        bucket = int(values["bucket"].iloc[0])
        values = values.sort_values("cents")
        cents, times = values["cents"].to_numpy(), values["times"].to_numpy()
        counts = counts.sort_values("replicate")
        k = counts["draws"].to_numpy()
        label = int.from_bytes(str(grp).encode()[:8].ljust(8, b"\0"), "little")
        rng = np.random.default_rng([seed, label, 1_000_000 + bucket])
        # Replicates are drawn in chunks so memory stays near four million counts.
        chunk = max(1, 4_000_000 // len(cents))
        totals = np.concatenate([rng.multinomial(k[i:i + chunk], times / times.sum()) @ cents
                                 for i in range(0, len(k), chunk)])
        return pd.DataFrame({"grp": grp, "replicate": counts["replicate"].to_numpy(),
                             "total": totals})

    sums = (vals.groupBy("grp", "bucket")
            .cogroup(draws.groupBy("grp", "bucket"))
            .applyInPandas(bucket_sums, _SUMS_SCHEMA))
    means = sums.join(F.broadcast(sizes.select("grp", "n")), "grp").groupBy("replicate").agg(
        *[(F.sum(F.when(F.col("grp") == label, F.col("total")))
           / F.max(F.when(F.col("grp") == label, F.col("n") * 100))).alias(mean)
          for label, mean in ((a, "mean_a"), (b, "mean_b"))])
    return means.where(F.col("mean_a").isNotNull() & F.col("mean_b").isNotNull()).select(
        F.col("replicate").cast("int"), (F.col("mean_a") - F.col("mean_b")).alias("diff"))


def bootstrap_interval(replicates: DataFrame, observed: DataFrame, level: float = 0.95) -> DataFrame:
    """Percentile interval of bootstrap replicates, without interpolation.

    With B replicates sorted ascending, lower is the value at zero-based
    position B * 25 div 1000 and upper at B * 975 div 1000 (for 95%).
    ``observed`` is a one-row frame with ``observed_diff``. significant is
    true when zero lies outside the closed interval. The sort holds B values,
    a parameter of the bootstrap, never data rows.
    """
    lo_per_mille = round((1.0 - level) / 2.0 * 1000)
    hi_per_mille = 1000 - lo_per_mille
    ranked = replicates.groupBy().agg(
        F.count(F.lit(1)).alias("replicates"),
        F.sort_array(F.collect_list("diff")).alias("_sorted"))
    lo_pos = F.floor(F.col("replicates") * lo_per_mille / 1000)
    hi_pos = F.floor(F.col("replicates") * hi_per_mille / 1000)
    out = ranked.where(F.col("replicates") > 0).select(
        F.col("replicates").cast("int").alias("replicates"),
        F.element_at("_sorted", (lo_pos + 1).cast("int")).alias("lower"),
        F.element_at("_sorted", (hi_pos + 1).cast("int")).alias("upper"))
    return side_by_side(out, observed).select(
        "replicates", "observed_diff", "lower", "upper",
        ((F.lit(0.0) < F.col("lower")) | (F.lit(0.0) > F.col("upper"))).alias("significant"))


def side_by_side(one_row: DataFrame, other_row: DataFrame) -> DataFrame:
    """Put the columns of two one-row frames side by side, without a join.

    Both frames are stacked and folded with ``max``, which keeps each column's
    only non-null value. No row when the first frame is empty.
    """
    left = one_row.columns
    right = other_row.columns
    stacked = (one_row.withColumn("_first", F.lit(1))
               .unionByName(other_row, allowMissingColumns=True))
    return stacked.agg(F.max("_first").alias("_first"),
                       *[F.max(c).alias(c) for c in left + right]).where(
        F.col("_first").isNotNull()).drop("_first")


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    Each column becomes a scalar subquery, computed once and used as a
    constant, so no join is planned.
    """
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})


# --- histogram and correlation ------------------------------------------------

def histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max, the last bin closed; one bin for constant input."""
    v = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"))
    # The same edges as those returned, so an amount on an edge lies in the bin it opens.
    edges = [F.col("lo") + F.lit(i) * (F.col("hi") - F.col("lo")) / F.lit(bins) for i in range(1, bins)]
    nbins = F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1))
    # One-row bounds: the broadcast is bounded by construction.
    counted = with_scalars(v, bounds).select(
        F.when(F.col("hi") > F.col("lo"),
               1 + sum(F.when(F.col("v") >= edge, 1).otherwise(0) for edge in edges))
         .otherwise(F.lit(1)).cast("int").alias("bin")).groupBy("bin").count()
    all_bins = bounds.where(F.col("n") > 0).select(
        "lo", "hi", F.explode(F.sequence(F.lit(1), nbins)).alias("bin"))
    return all_bins.join(counted, "bin", "left").select(
        F.col("bin").cast("int"),
        F.when(F.col("hi") > F.col("lo"),
               F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / F.lit(bins))
         .otherwise(F.col("lo")).alias("lower"),
        F.when(F.col("hi") > F.col("lo"),
               F.when(F.col("bin") == bins, F.col("hi"))
                .otherwise(F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(bins)))
         .otherwise(F.col("lo")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("deals"))


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson sample correlation over complete pairs; null for < 2 pairs or constant input."""
    pairs = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = pairs.agg(F.count(F.lit(1)).alias("pairs"),
                    F.covar_samp("x", "y").alias("cov"),
                    F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    corr = F.when((F.col("pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
                  F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    return agg.select(F.col("pairs").cast("bigint"), corr.alias("correlation"))


# --- sketches -----------------------------------------------------------------

def approx_quantiles(df: DataFrame, keys: list[str], value: str,
                     quantiles: dict[str, float], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per group: exact count of non-null values and approximate quantiles (rank error 1/accuracy)."""
    names = list(quantiles)
    qs = [quantiles[k] for k in names]
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), qs, accuracy).alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])


def daily_events_and_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar day: exact distinct event_ids and approximate distinct users.

    The two counts are separate day-grain aggregations joined on the day: a
    distinct count next to a HyperLogLog in one aggregation would make Spark
    keep a sketch buffer for every (day, event_id) group.
    """
    day = F.to_date("timestamp").alias("day")
    exact = events.select(day, "event_id").distinct().groupBy("day").agg(
        F.count(F.lit(1)).alias("events"))
    approx = events.groupBy(day).agg(F.approx_count_distinct("user_id", rsd).alias("users"))
    return exact.join(approx, "day").select("day", "events", "users")


__all__ = [
    "exact_percentile", "exact_median", "summary_with_median", "two_proportion_ztest",
    "bootstrap_mean_diff", "bootstrap_interval", "histogram", "correlation",
    "approx_quantiles", "daily_events_and_users", "side_by_side", "with_scalars",
]
