"""The whole marketplace study over one snapshot, written result set by result set.

The listing fact is built once and written first; every result set is then
computed from the same input tables and written under its own name with
overwrite, so a re-run replaces all of them. The returned table lists each
result set with the number of rows written, read back from the files.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.operators import facts, funnels, quality, revenue, segments, stats
from bazaarlens.operators.facts import gmv_per_user
from bazaarlens.sources.tables import MarketTables


def bootstrap_gmv_replicates(t: MarketTables, replicates: int = 10000,
                             seed: int = 42) -> DataFrame:
    """Bootstrap replicates of the UA minus PL difference in mean GMV per user."""
    gmv = gmv_per_user(t)
    return stats.bootstrap_mean_diff(gmv, "country", "gmv", "UA", "PL",
                                     replicates=replicates, seed=seed)


def bootstrap_gmv_interval(t: MarketTables, replicates: int = 10000, seed: int = 42) -> DataFrame:
    """95% bootstrap interval of the UA minus PL GMV-per-user difference."""
    gmv = gmv_per_user(t)
    observed = gmv.groupBy().agg(
        (F.avg(F.when(F.col("country") == "UA", F.col("gmv").cast("double")))
         - F.avg(F.when(F.col("country") == "PL", F.col("gmv").cast("double"))))
        .alias("observed_diff"))
    reps = bootstrap_gmv_replicates(t, replicates, seed)
    return stats.bootstrap_interval(reps, observed)


def deal_price_pairs(t: MarketTables) -> DataFrame:
    """(deal_amount, price) for each deal whose booking and listing exist."""
    return (t.deals.select("booking_id", "deal_amount")
            .join(t.view_bookings.select("booking_id", "listing_id"), "booking_id")
            .join(t.listings.select("listing_id", "price"), "listing_id"))


def study_results(t: MarketTables, fact: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    def journey() -> DataFrame:
        return funnels.user_journey(t.users, t.clickstream_events)

    return {
        "listing_deal_fact": lambda: fact,
        "join_fanout_check": lambda: quality.join_fanout_check(t, fact),
        "user_journey": journey,
        "registration_audit": lambda: quality.registration_audit(t.users, t.clickstream_events),
        "onboarding_funnel": lambda: funnels.onboarding_funnel(journey()),
        "funnel_long": lambda: funnels.funnel_long(funnels.onboarding_funnel(journey())),
        "onboarding_ztest": lambda: onboarding_ztest(journey()),
        "discount_by_pet_type": lambda: segments.discount_by_pet_type(t),
        "activity_by_profile": lambda: segments.activity_by_profile(t),
        "demand_funnel": lambda: funnels.demand_funnel(t),
        "booking_outcomes": lambda: funnels.booking_outcomes(t),
        "promotion_effect": lambda: segments.promotion_effect(t),
        "category_demand": lambda: segments.category_demand(t),
        "market_comparison": lambda: revenue.market_comparison(t),
        "gmv_per_user": lambda: facts.gmv_per_user(t),
        "bootstrap_interval": lambda: bootstrap_gmv_interval(t),
        "deal_amount_histogram": lambda: stats.histogram(t.deals, "deal_amount"),
        "revenue_sources": lambda: revenue.revenue_sources(t),
        "take_rate": lambda: revenue.take_rate(t),
        "deal_price_correlation": lambda: stats.correlation(
            deal_price_pairs(t), "deal_amount", "price"),
        "chronology_check": lambda: quality.chronology_check(t),
        "deals_on_cancelled": lambda: quality.deals_on_cancelled(t),
        "event_types": lambda: quality.event_types(t.clickstream_events),
    }


def onboarding_ztest(journey: DataFrame, a: str = "UA", b: str = "PL") -> DataFrame:
    """Two-proportion z-test of registration-to-profile conversion between two countries."""
    counts = journey.groupBy("country").agg(F.count(F.lit(1)).alias("n"),
                                            F.sum("profile_created").alias("x"))
    return stats.two_proportion_ztest(counts, "country", "n", "x", a, b)


def marketplace_study_run(spark: SparkSession, t: MarketTables, output_dir: str,
                          concurrent_jobs: int = 4) -> DataFrame:
    """Write every result set of the study under ``output_dir``; return their row counts.

    Result sets are independent Spark jobs, submitted from ``concurrent_jobs``
    threads so that small jobs share the executors instead of queueing.
    """
    out = output_dir.rstrip("/")
    facts.listing_deal_fact(t).write.mode("overwrite").parquet(f"{out}/listing_deal_fact")
    fact = spark.read.parquet(f"{out}/listing_deal_fact")
    results = study_results(t, fact)

    def write(name: str) -> None:
        results[name]().write.mode("overwrite").parquet(f"{out}/{name}")

    pending = [n for n in results if n != "listing_deal_fact"]
    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        for done in [pool.submit(write, n) for n in pending]:
            done.result()
    counts = [spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("result_name"), "row_count") for name in results]
    return reduce(DataFrame.unionByName, counts)


__all__ = ["marketplace_study_run", "study_results", "bootstrap_gmv_interval",
           "bootstrap_gmv_replicates", "deal_price_pairs", "onboarding_ztest"]
