"""What paid promotion does to bookings, by time and against matched listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.expr import count_if, elapsed_micros, pct, ratio, round_half_even
from bazaarlens.sources.tables import MarketTables

MICROS_PER_DAY = 86_400_000_000


def promotion_timing_effect(t: MarketTables, days: int = 3) -> DataFrame:
    """Per promotion type: bookings within ``days`` before and after a purchase.

    Times fall into spans of that many days. A promotion meets the bookings of its own
    span and the two next to it, so a listing's bookings spread over many join keys, and
    bookings at one moment are counted before the join. The ``full_`` columns leave out
    promotions of listings that were too new to be booked for the whole time before.
    """
    span = days * MICROS_PER_DAY
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def place(time: str) -> Column:
        return F.floor(elapsed_micros(epoch, F.col(time)) / span)

    created = t.listings.groupBy("listing_id").agg(F.min("created_at").alias("created_at"))
    promotions = t.listing_promotions.where(
        F.col("promo_type").isNotNull() & F.col("purchased_at").isNotNull()).join(created, "listing_id").select(
        "listing_id", "promo_type", "purchased_at",
        (elapsed_micros("created_at", "purchased_at") >= span).alias("full"))
    bookings = t.view_bookings.where(F.col("booked_at").isNotNull()).groupBy("listing_id", "booked_at").agg(
        F.count(F.lit(1)).alias("n")).withColumn("span", place("booked_at"))
    near = promotions.withColumn("span", F.explode(F.sequence(place("purchased_at") - 1, place("purchased_at") + 1)))
    after = elapsed_micros("purchased_at", "booked_at")
    met = near.join(bookings, ["listing_id", "span"]).select("promo_type", "full", "n", after.alias("after")) \
        .where((F.col("after") >= -span) & (F.col("after") < span))

    def booked(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")))
    counts = met.groupBy("promo_type").agg(
        booked(F.col("after") < 0).alias("before"), booked(F.col("after") >= 0).alias("after"),
        booked(F.col("full") & (F.col("after") < 0)).alias("f_before"),
        booked(F.col("full") & (F.col("after") >= 0)).alias("f_after"))
    totals = promotions.groupBy("promo_type").agg(
        F.count(F.lit(1)).alias("promotions"), count_if(F.col("full")).alias("full_promotions"))

    def known(name: str, alias: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(alias)
    return totals.join(counts, "promo_type", "left").select(
        "promo_type", "promotions", known("before", "bookings_before"), known("after", "bookings_after"),
        "full_promotions", known("f_before", "full_before"), known("f_after", "full_after")) \
        .withColumn("full_ratio", ratio("full_after", "full_before"))


def promotion_uplift_matched(t: MarketTables) -> DataFrame:
    """Booking rate of promoted against unpromoted listings of the same category, city and week.

    Every group of matching listings weighs as much as its promoted ones, so the two rates
    compare like with like. Groups without both kinds don't count.
    """
    paid = t.listing_promotions.where(F.col("amount_paid").isNotNull()).select("listing_id").distinct() \
        .withColumn("paid", F.lit(True))
    booked = t.view_bookings.select("listing_id").distinct().withColumn("booked", F.lit(True))
    listings = t.listings.select("listing_id", "category_id", "city_id", F.date_trunc("week", "created_at").alias("week")) \
        .join(paid, "listing_id", "left").join(booked, "listing_id", "left")
    is_paid, is_booked = (F.coalesce(c, F.lit(False)) for c in ("paid", "booked"))
    groups = listings.groupBy("category_id", "city_id", "week").agg(
        count_if(is_paid).alias("p"), count_if(is_paid & is_booked).alias("p_booked"),
        count_if(~is_paid).alias("u"), count_if(~is_paid & is_booked).alias("u_booked"))
    both = (F.col("p") > 0) & (F.col("u") > 0)

    def total(value: str | Column) -> Column:
        return F.coalesce(F.sum(F.when(both, value)), F.lit(0)).cast("bigint")
    sums = groups.agg(
        count_if(both).alias("groups"), total(F.col("p")).alias("promoted"), total(F.col("u")).alias("unpromoted"),
        F.coalesce(F.sum(F.when(F.col("u") == 0, F.col("p"))), F.lit(0)).cast("bigint").alias("unmatched_promoted"),
        total(F.col("p_booked")).alias("p_booked"),
        F.sum(F.when(both, 100.0 * F.col("p") * F.col("u_booked") / F.col("u"))).alias("weighted"))
    promoted, unpromoted = ratio("p_booked", "promoted", None, 100.0), ratio("weighted", "promoted", None)
    return sums.select(
        "groups", "promoted", "unpromoted", "unmatched_promoted", pct("p_booked", "promoted").alias("pct_promoted"),
        round_half_even(unpromoted).alias("pct_unpromoted"), round_half_even(promoted - unpromoted).alias("uplift"))


def promotion_repurchase(t: MarketTables, outcome_days: int = 3, return_days: int = 14) -> DataFrame:
    """Whether sellers buy promotion again after a first one that did or didn't bring a booking.

    The first promotion brought a booking if its listing got one within ``outcome_days``.
    A seller bought again within the ``return_days`` after those. Sellers for whom this
    time isn't over yet don't count.
    """
    bought = t.listing_promotions.where(F.col("amount_paid").isNotNull() & F.col("purchased_at").isNotNull()).join(
        t.listings.select("listing_id", "seller_id"), "listing_id").select("seller_id", "listing_id", "promo_id", "purchased_at")
    known, over = (F.make_dt_interval(F.lit(d)) for d in (outcome_days, outcome_days + return_days))
    first = bought.groupBy("seller_id").agg(F.min(F.struct("purchased_at", "promo_id", "listing_id")).alias("f")).select(
        "seller_id", F.col("f.purchased_at").alias("t"), F.col("f.listing_id").alias("listing_id"))
    first = first.join(F.broadcast(bought.agg(F.max("purchased_at").alias("latest"))), F.col("t") + over <= F.col("latest")).drop("latest")

    booked = t.view_bookings.select("listing_id", "booked_at").join(first, "listing_id").where(
        (F.col("booked_at") >= F.col("t")) & (F.col("booked_at") < F.col("t") + known)).select("seller_id").distinct()
    again = bought.select("seller_id", "purchased_at").join(first, "seller_id").where(
        (F.col("purchased_at") >= F.col("t") + known) & (F.col("purchased_at") < F.col("t") + over)).select("seller_id").distinct()
    sellers = first.select("seller_id").join(booked.withColumn("b", F.lit(True)), "seller_id", "left").join(
        again.withColumn("a", F.lit(True)), "seller_id", "left")
    return sellers.groupBy(F.coalesce("b", F.lit(False)).alias("brought_booking")).agg(
        F.count(F.lit(1)).alias("sellers"), count_if(F.col("a")).alias("bought_again")) \
        .withColumn("pct_again", pct("bought_again", "sellers"))
