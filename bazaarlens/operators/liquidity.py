"""Liquidity: how much of each city's and category's catalog turns into deals.

Each block is aggregated at its own grain and joined on the city key
afterwards: users by city, listings by city, deals by the city of their
listing. Bookings therefore never multiply users or listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.expr import count_if, elapsed_days, elapsed_hours, pct, round_half_even
from bazaarlens.operators.facts import bookings_by_listing
from bazaarlens.operators.stats import chi_square_tail, exact_median, summary_with_median
from bazaarlens.sources.tables import MarketTables


def is_dead() -> F.Column:
    """Inactive, or active with no views; null views and other statuses are not dead."""
    return ((F.col("status") == "inactive")
            | ((F.col("status") == "active") & (F.col("view_count") == 0)))


def deal_rows(t: MarketTables) -> DataFrame:
    """Each deal whose booking and listing exist, with the listing's attributes."""
    return (t.deals.select("deal_id", "booking_id", "closed_at")
            .join(t.view_bookings.select("booking_id", "listing_id"), "booking_id")
            .join(t.listings.select("listing_id", "seller_id", "city_id", "category_id",
                                    "created_at"), "listing_id"))


def city_activity(t: MarketTables) -> DataFrame:
    """Per city: users, listings, dead share, deals and liquidity."""
    users = t.users.groupBy("city_id").agg(F.count(F.lit(1)).alias("users"))
    stats = bookings_by_listing(t.view_bookings, t.deals).select("listing_id", "deals")
    listings = (t.listings.select("listing_id", "city_id", "status", "view_count")
                .join(stats, "listing_id", "left")
                .groupBy("city_id").agg(
                    F.count(F.lit(1)).alias("listings"),
                    count_if(is_dead()).alias("dead"),
                    F.coalesce(F.sum("deals"), F.lit(0)).cast("bigint").alias("deals")))
    out = (t.cities.select("city_id", "city_name", "country")
           .join(users, "city_id", "left").join(listings, "city_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "city_id", "city_name", "country",
        F.coalesce("users", zero).alias("users"),
        F.coalesce("listings", zero).alias("listings"),
        F.coalesce("dead", zero).alias("dead"),
        pct("dead", "listings").alias("dead_pct"),
        F.coalesce("deals", zero).alias("deals"),
        pct("deals", "listings").alias("liquidity_pct"))


def city_liquidity(t: MarketTables) -> DataFrame:
    """The activity of each city with its median days from listing to deal."""
    days = deal_rows(t).where(F.col("closed_at").isNotNull()).select(
        "city_id", elapsed_days("created_at", "closed_at").alias("days"))
    median = exact_median(days, ["city_id"], "days", "median_days_to_deal").drop("n")
    activity = city_activity(t)
    return activity.join(median, "city_id", "left").select(*activity.columns, "median_days_to_deal")


def time_to_deal(t: MarketTables) -> DataFrame:
    """Days from listing creation to deal close per seller country: min, exact median, max."""
    rows = (deal_rows(t).where(F.col("closed_at").isNotNull())
            .join(t.users.select(F.col("user_id").alias("seller_id"), "country"), "seller_id")
            .select("country", elapsed_days("created_at", "closed_at").alias("days")))
    return summary_with_median(rows, ["country"], "days", "deals", "days")


def dead_share(t: MarketTables) -> DataFrame:
    """Share of dead listings per country of the listing's city."""
    rows = t.listings.select("city_id", "status", "view_count").join(
        t.cities.select("city_id", "country"), "city_id")
    agg = rows.groupBy("country").agg(F.count(F.lit(1)).alias("listings"),
                                      count_if(is_dead()).alias("dead"))
    return agg.select("country", "listings", "dead", pct("dead", "listings").alias("dead_pct"))


def city_category_liquidity(t: MarketTables) -> DataFrame:
    """Listings, deals and liquidity for each city and category pair."""
    stats = bookings_by_listing(t.view_bookings, t.deals).select("listing_id", "deals")
    agg = (t.listings.select("listing_id", "city_id", "category_id")
           .join(stats, "listing_id", "left")
           .groupBy("city_id", "category_id").agg(
               F.count(F.lit(1)).alias("listings"),
               F.coalesce(F.sum("deals"), F.lit(0)).cast("bigint").alias("deals")))
    out = (agg.join(t.cities.select("city_id", "city_name"), "city_id", "left")
           .join(t.categories.select("category_id", "category_name"), "category_id", "left"))
    return out.select("city_id", "category_id", "city_name", "category_name", "listings",
                      "deals", pct("deals", "listings").alias("liquidity_pct"))


def segment_spread(segments: DataFrame, id_col: str, name_col: str, metric: str) -> DataFrame:
    """Best and worst segment by ``metric``, their gap and ratio; ties by name then id."""
    rows = segments.where(F.col(metric).isNotNull())
    agg = rows.agg(
        F.min_by(F.struct(id_col, name_col, metric),
                 F.struct(F.negative(F.col(metric)), F.col(name_col).cast("binary"),
                          F.col(id_col))).alias("best"),
        F.min_by(F.struct(id_col, name_col, metric),
                 F.struct(F.col(metric), F.col(name_col).cast("binary"),
                          F.col(id_col))).alias("worst"))
    b = F.col(f"best.{metric}")
    w = F.col(f"worst.{metric}")
    return agg.where(F.col("best").isNotNull()).select(
        F.col(f"best.{id_col}").alias("best_id"), F.col(f"best.{name_col}").alias("best_name"),
        b.alias("best_metric"),
        F.col(f"worst.{id_col}").alias("worst_id"),
        F.col(f"worst.{name_col}").alias("worst_name"), w.alias("worst_metric"),
        round_half_even(b - w, 2).alias("gap"),
        F.when(w != 0, round_half_even(F.try_divide(b, w), 2)).alias("ratio"))


def city_spread(t: MarketTables) -> DataFrame:
    """Best and worst city by liquidity among cities with listings."""
    cities = city_activity(t).where(F.col("listings") > 0)
    s = segment_spread(cities, "city_id", "city_name", "liquidity_pct")
    return s.select(
        F.col("best_id").alias("best_city_id"), F.col("best_name").alias("best_city"),
        F.col("best_metric").alias("best_liquidity_pct"),
        F.col("worst_id").alias("worst_city_id"), F.col("worst_name").alias("worst_city"),
        F.col("worst_metric").alias("worst_liquidity_pct"),
        F.col("gap").alias("gap_pct_points"), "ratio")


def weekly_listing_liquidity(t: MarketTables) -> DataFrame:
    """Per week of listing creation (weeks start on Monday): listings, deals and liquidity."""
    stats = bookings_by_listing(t.view_bookings, t.deals).select("listing_id", "deals")
    rows = t.listings.select(
        "listing_id", F.to_date(F.date_trunc("week", "created_at")).alias("week")).join(
        stats, "listing_id", "left")
    agg = rows.groupBy("week").agg(
        F.count(F.lit(1)).alias("listings"),
        count_if(F.col("deals") > 0).alias("listings_with_deal"),
        F.coalesce(F.sum("deals"), F.lit(0)).cast("bigint").alias("deals"))
    return agg.select("week", "listings", "listings_with_deal", "deals",
                      pct("deals", "listings").alias("liquidity_pct"))


def category_spread_by_city(t: MarketTables) -> DataFrame:
    """Per city: best and worst category by liquidity, their gap and ratio.

    Built on the city and category liquidity rows; ties go to the smaller
    category name, then the smaller category_id. A city whose categories all
    have no name is absent.
    """
    rows = city_category_liquidity(t).where(F.col("category_name").isNotNull())
    best_order = F.struct(F.negative("liquidity_pct"), "category_name", "category_id")
    worst_order = F.struct("liquidity_pct", "category_name", "category_id")
    agg = rows.groupBy("city_id", "city_name").agg(
        F.count(F.lit(1)).alias("categories"),
        F.min_by(F.struct("category_name", "liquidity_pct"), best_order).alias("best"),
        F.min_by(F.struct("category_name", "liquidity_pct"), worst_order).alias("worst"))
    b = F.col("best.liquidity_pct")
    w = F.col("worst.liquidity_pct")
    return agg.select(
        "city_id", "city_name", "categories",
        F.col("best.category_name").alias("best_category"), b.alias("best_liquidity_pct"),
        F.col("worst.category_name").alias("worst_category"), w.alias("worst_liquidity_pct"),
        round_half_even(b - w, 2).alias("gap_pct_points"),
        F.when(w != 0, round_half_even(F.try_divide(b, w), 2)).alias("ratio"))


def booking_to_deal_time(t: MarketTables) -> DataFrame:
    """Hours from booking to deal close per seller country and category.

    Each deal with a close time whose booking has a booking time, and whose
    listing, seller and category exist, gives one duration (negative values
    kept): count, min, exact median and max.
    """
    rows = (t.deals.where(F.col("closed_at").isNotNull()).select("booking_id", "closed_at")
            .join(t.view_bookings.where(F.col("booked_at").isNotNull())
                  .select("booking_id", "listing_id", "booked_at"), "booking_id")
            .join(t.listings.select("listing_id", "seller_id", "category_id"), "listing_id")
            .join(t.users.select(F.col("user_id").alias("seller_id"), "country"), "seller_id")
            .join(t.categories.select("category_id", "category_name"), "category_id")
            .select("country", "category_name", elapsed_hours("booked_at", "closed_at").alias("hours")))
    return summary_with_median(rows, ["country", "category_name"], "hours", "deals", "hours")


def liquidity_difference_tests(t: MarketTables) -> DataFrame:
    """Whether segments of listings sell more or less than chance explains, for four ways to cut them.

    Listings are cut by the seller's country, by city, by category and by paid promotion.
    Pearson's chi-square statistic compares the sold listings of each segment with the
    share sold overall. All cuts are counted in one pass over the listings.
    """
    sold = t.view_bookings.join(t.deals.select("booking_id"), "booking_id", "left_semi").select("listing_id") \
        .distinct().withColumn("sold", F.lit(1))
    paid = t.listing_promotions.where(F.col("amount_paid").isNotNull()).select("listing_id").distinct() \
        .withColumn("paid", F.lit("paid"))
    sellers = t.users.groupBy(F.col("user_id").alias("seller_id")).agg(F.min("country").alias("country"))
    listings = t.listings.select("listing_id", "seller_id", "city_id", "category_id").join(sellers, "seller_id", "left") \
        .join(sold, "listing_id", "left").join(paid, "listing_id", "left")
    cuts = {"country": F.col("country"), "city": F.col("city_id").cast("string"),
            "category": F.col("category_id").cast("string"), "promotion": F.coalesce("paid", F.lit("unpaid"))}
    segments = listings.select("sold", F.explode(F.array(*[
        F.struct(F.lit(cut).alias("cut"), segment.alias("segment")) for cut, segment in cuts.items()])).alias("c")) \
        .where(F.col("c.segment").isNotNull()).groupBy("c.cut", "c.segment").agg(
        F.count(F.lit(1)).alias("n"), F.count("sold").alias("s"))
    # The sum over segments of n (s / n - share)^2, which leaves the statistic after dividing by the variance.
    totals = segments.groupBy("cut").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("n").alias("listings"), F.sum("s").alias("sold"),
        F.collect_list(F.struct("segment", "n", "s")).alias("parts"))
    share = F.col("sold") / F.col("listings")
    spread = F.aggregate(F.array_sort("parts"), F.lit(0.0), lambda total, x: total + x.n * F.pow(x.s / x.n - share, F.lit(2)))
    valid = (F.col("segments") >= 2) & (F.col("sold") > 0) & (F.col("sold") < F.col("listings"))
    tested = totals.withColumn("chi_square", F.when(valid, spread / (share * (1 - share)))) \
        .withColumn("degrees_of_freedom", F.col("segments") - 1) \
        .withColumn("p", F.when(valid, chi_square_tail(F.col("chi_square"), F.col("degrees_of_freedom"))))
    return tested.select("cut", "segments", "listings", "sold", "chi_square", "degrees_of_freedom",
                         round_half_even("p", 6).alias("p_value"), (F.col("p") < 0.05).alias("differs"))


def listing_survival(t: MarketTables) -> DataFrame:
    """Share of active listings still waiting for a first booking, per category and day (Kaplan-Meier).

    A listing without a booking has waited until the latest time in the tables and then
    leaves the count. Listings whose bookings all lack a time are left out.
    """
    first = t.view_bookings.groupBy("listing_id").agg(F.min("booked_at").alias("first"), F.lit(True).alias("has_bookings"))
    as_of = t.listings.agg(F.max("created_at").alias("at")).unionAll(t.view_bookings.agg(F.max("booked_at"))).agg(
        F.max("at").alias("as_of"))
    counted = t.listings.where(F.col("status") == "active").select("listing_id", "category_id", "created_at").join(
        first, "listing_id", "left").where(F.col("has_bookings").isNull() | F.col("first").isNotNull())
    waited = F.floor(elapsed_days("created_at", F.coalesce("first", "as_of")))
    per_day = counted.join(F.broadcast(as_of)).groupBy("category_id", F.greatest(waited, F.lit(0)).alias("day")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count("first").alias("booked"))
    later = Window.partitionBy("category_id").orderBy(F.desc("day"))
    days = per_day.withColumn("at_risk", F.sum("leaving").over(later)).where(F.col("booked") > 0)
    so_far = Window.partitionBy("category_id").orderBy("day")
    return days.select("category_id", "day", "at_risk", "booked",
                       F.product(1 - F.col("booked") / F.col("at_risk")).over(so_far).alias("share_waiting"))
