"""Segment comparisons: promotions, categories, views, pet owners, buyers and sellers.

Each report aggregates child tables to the listing (or user) grain before it
groups by segment, so a listing with several promotions or bookings is
counted once per segment and its deals once in total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.expr import count_if, elapsed_days, money_total, pct, round_half_even
from bazaarlens.operators.facts import bookings_by_listing, deals_by_booking, listing_activity
from bazaarlens.operators.stats import summary_with_median
from bazaarlens.sources.tables import MarketTables


def promotion_effect(t: MarketTables) -> DataFrame:
    """Paid-promoted against unpromoted listings: views, bookings, deals and conversion."""
    paid = (t.listing_promotions.where(F.col("amount_paid").isNotNull())
            .select("listing_id").distinct().withColumn("_paid", F.lit(True)))
    rows = listing_activity(t, ["listing_id", "view_count"]).join(paid, "listing_id", "left")
    is_paid = F.col("_paid").isNotNull()
    parts = {}
    for name, cond in (("paid", is_paid), ("unpaid", ~is_paid)):
        parts[name] = [
            count_if(cond).alias(f"{name}_listings"),
            F.avg(F.when(cond, F.col("view_count"))).alias(f"{name}_mean_views"),
            F.coalesce(F.sum(F.when(cond, F.col("bookings"))), F.lit(0)).cast("bigint")
             .alias(f"{name}_bookings"),
            F.coalesce(F.sum(F.when(cond, F.col("deals"))), F.lit(0)).cast("bigint")
             .alias(f"{name}_deals")]
    agg = rows.agg(*parts["paid"], *parts["unpaid"])
    long = agg.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("promotion"), F.col(f"{name}_listings").alias("listings"),
                 F.col(f"{name}_mean_views").alias("mean_views"),
                 F.col(f"{name}_bookings").alias("bookings"),
                 F.col(f"{name}_deals").alias("deals"))
        for name in ("paid", "unpaid")])))
    return long.select(
        "promotion", "listings", round_half_even("mean_views", 1).alias("mean_views"),
        "bookings", "deals",
        pct("bookings", "listings").alias("pct_booked"),
        pct("deals", "listings").alias("pct_deals"))


def category_demand(t: MarketTables) -> DataFrame:
    """Per category name: listings, bookings, deals, mean price and listing-to-deal conversion."""
    listings = listing_activity(t, ["listing_id", "category_id", "price"])
    named = listings.join(t.categories.select("category_id", "category_name"), "category_id")
    agg = named.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("bookings").cast("bigint").alias("bookings"),
        F.sum("deals").cast("bigint").alias("deals"),
        F.avg(F.col("price").cast("double")).alias("mean_price"))
    return agg.select("category_name", "listings", "bookings", "deals",
                      round_half_even("mean_price", 2).alias("mean_price"),
                      pct("deals", "listings").alias("pct_deals"))


def conversion_by_views(t: MarketTables, width: int = 30) -> DataFrame:
    """Booking rate of active listings per view bucket, empty buckets included."""
    active = t.listings.where((F.col("status") == "active") & F.col("view_count").isNotNull())
    booked = t.view_bookings.select("listing_id").distinct().withColumn("_booked", F.lit(1))
    rows = active.select("listing_id", "view_count").join(booked, "listing_id", "left")
    buckets = rows.groupBy(
        (F.floor(F.col("view_count") / width) * width).cast("bigint").alias("bucket_start")
    ).agg(F.count(F.lit(1)).alias("listings"), F.count("_booked").alias("booked_listings"))
    span = buckets.agg(F.max("bucket_start").alias("hi")).where(F.col("hi").isNotNull())
    grid = span.select(F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("hi"), F.lit(width).cast("bigint"))).alias("bucket_start"))
    out = grid.join(buckets, "bucket_start", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("bucket_start", F.coalesce("listings", zero).alias("listings"),
                      F.coalesce("booked_listings", zero).alias("booked_listings"),
                      pct("booked_listings", "listings").alias("pct_booked"))


def cancellation_by_segment(t: MarketTables) -> DataFrame:
    """Booking cancellation rate per seller country and category."""
    listings = (t.listings.select("listing_id", "seller_id", "category_id")
                .join(t.users.select(F.col("user_id").alias("seller_id"), "country"), "seller_id")
                .join(t.categories.select("category_id", "category_name"), "category_id"))
    per_listing = t.view_bookings.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        count_if(F.col("status") == "cancelled").alias("cancelled"))
    agg = per_listing.join(listings, "listing_id").groupBy("country", "category_name").agg(
        F.sum("bookings").cast("bigint").alias("bookings"),
        F.sum("cancelled").cast("bigint").alias("cancelled"))
    return agg.select("country", "category_name", "bookings", "cancelled",
                      pct("cancelled", "bookings").alias("cancel_pct"))


def promotion_roi_by_type(t: MarketTables) -> DataFrame:
    """Per promotion type: spend against the deals and GMV of the promoted listings."""
    promos = t.listing_promotions.where(F.col("promo_type").isNotNull())
    spend = promos.groupBy("promo_type").agg(
        F.count(F.lit(1)).alias("promotions"), money_total("amount_paid").alias("spend"))
    promoted = (promos.select("promo_type", "listing_id").distinct()
                .join(t.listings.select("listing_id"), "listing_id", "left_semi"))
    stats = bookings_by_listing(t.view_bookings, t.deals)
    results = promoted.join(stats, "listing_id", "left").groupBy("promo_type").agg(
        F.count(F.lit(1)).alias("promoted_listings"),
        F.coalesce(F.sum("deals"), F.lit(0)).cast("bigint").alias("deals"),
        money_total("gmv").alias("gmv"))
    out = spend.join(results, "promo_type", "left")
    return out.select(
        "promo_type", "promotions", "spend",
        F.coalesce("promoted_listings", F.lit(0).cast("bigint")).alias("promoted_listings"),
        F.coalesce("deals", F.lit(0).cast("bigint")).alias("deals"),
        F.coalesce("gmv", F.lit(0).cast("decimal(20,2)")).alias("gmv"),
        F.when(F.col("spend") != 0, round_half_even(
            F.try_divide(F.col("gmv").cast("double"), F.col("spend").cast("double")), 2))
        .alias("gmv_per_spend"))


def self_bookings(t: MarketTables) -> DataFrame:
    """Bookings where the buyer is the listing's own seller."""
    return (t.view_bookings.select("booking_id", "listing_id", "buyer_id", "status")
            .join(t.listings.select("listing_id", "seller_id"), "listing_id")
            .where(F.col("buyer_id") == F.col("seller_id"))
            .select("booking_id", "listing_id", "buyer_id", "status"))


def newest_listings_per_city(t: MarketTables, n: int = 10) -> DataFrame:
    """The ``n`` most recently created listings in each city (ties: greater listing_id)."""
    w = Window.partitionBy("city_id").orderBy(F.desc("created_at"), F.desc("listing_id"))
    # row_number <= n under a partitioned window is planned with a per-partition
    # group limit before the shuffle, so a hot city ships at most n rows per task.
    top = (t.listings.select("listing_id", "city_id", "created_at", "title")
           .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n))
    return top.join(t.cities.select("city_id", "city_name"), "city_id", "left").select(
        "city_id", F.col("rank").cast("int"), "listing_id", "city_name", "created_at", "title")


def time_to_booking(t: MarketTables) -> DataFrame:
    """Days from listing creation to booking per seller country: min, exact median, max."""
    rows = (t.view_bookings.where(F.col("booked_at").isNotNull()).select("listing_id", "booked_at")
            .join(t.listings.select("listing_id", "seller_id", "created_at"), "listing_id")
            .join(t.users.select(F.col("user_id").alias("seller_id"), "country"), "seller_id")
            .select("country", elapsed_days("created_at", "booked_at").alias("days")))
    return summary_with_median(rows, ["country"], "days", "bookings", "days")


def discount_by_pet_type(t: MarketTables) -> DataFrame:
    """Among pet profiles, the share whose owner used a partner discount, per pet type."""
    users_with_discount = t.partner_discounts.select("user_id").distinct().withColumn(
        "_disc", F.lit(1))
    owners = t.user_profiles.where((F.col("has_pet_profile") == F.lit(True))
                                   & F.col("pet_type").isNotNull())
    agg = owners.select("user_id", "pet_type").join(users_with_discount, "user_id", "left") \
        .groupBy("pet_type").agg(F.count(F.lit(1)).alias("profiles"),
                                 F.count("_disc").alias("discounts"))
    return agg.select("pet_type", "profiles", "discounts",
                      pct("discounts", "profiles").alias("pct_discount"))


def activity_by_profile(t: MarketTables) -> DataFrame:
    """Buyer and seller shares of profile rows, by pet-profile flag."""
    buyers = t.view_bookings.select(F.col("buyer_id").alias("user_id")).distinct() \
        .withColumn("_buyer", F.lit(1))
    sellers = t.listings.select(F.col("seller_id").alias("user_id")).distinct() \
        .withColumn("_seller", F.lit(1))
    rows = (t.user_profiles.where(F.col("has_pet_profile").isNotNull())
            .select("user_id", "has_pet_profile")
            .join(buyers, "user_id", "left").join(sellers, "user_id", "left"))
    agg = rows.groupBy("has_pet_profile").agg(
        F.count(F.lit(1)).alias("profiles"), F.count("_buyer").alias("b"),
        F.count("_seller").alias("s"))
    return agg.select("has_pet_profile", "profiles",
                      round_half_even(F.col("b") / F.col("profiles"), 4).alias("buyer_share"),
                      round_half_even(F.col("s") / F.col("profiles"), 4).alias("seller_share"))


def partner_discount_usage(t: MarketTables) -> DataFrame:
    """Per partner: redemptions, users, users without a pet profile, first and last use."""
    pet_owners = t.user_profiles.where(F.col("has_pet_profile") == F.lit(True)) \
        .select("user_id").distinct().withColumn("_pet", F.lit(1))
    per_user = t.partner_discounts.groupBy("partner_name", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("used_at").alias("first_used"),
        F.max("used_at").alias("last_used"))
    agg = per_user.join(pet_owners, "user_id", "left").groupBy("partner_name").agg(
        F.sum("n").cast("bigint").alias("discounts"),
        F.count(F.lit(1)).alias("users"),
        count_if(F.col("_pet").isNull()).alias("users_without_pet"),
        F.min("first_used").alias("first_used"), F.max("last_used").alias("last_used"))
    return agg.select("partner_name", "discounts", "users", "users_without_pet",
                      "first_used", "last_used")


def buyer_activity(t: MarketTables) -> DataFrame:
    """Per buyer: bookings by status, deals, spend, distinct sellers and self-bookings."""
    bookings = (t.view_bookings.select("booking_id", "listing_id", "buyer_id", "status")
                .join(deals_by_booking(t.deals), "booking_id", "left")
                .join(t.listings.select("listing_id", "seller_id"), "listing_id", "left"))
    per_seller = bookings.groupBy("buyer_id", "seller_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        count_if(F.col("status") == "confirmed").alias("confirmed"),
        count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.coalesce(F.sum("deals"), F.lit(0)).alias("deals"),
        F.sum("gmv").alias("spend"))
    agg = per_seller.groupBy("buyer_id").agg(
        F.sum("bookings").cast("bigint").alias("bookings"),
        F.sum("confirmed").cast("bigint").alias("confirmed"),
        F.sum("cancelled").cast("bigint").alias("cancelled"),
        F.sum("deals").cast("bigint").alias("deals"),
        money_total("spend").alias("spend"),
        F.count("seller_id").alias("sellers"),
        F.coalesce(F.sum(F.when(F.col("seller_id") == F.col("buyer_id"), F.col("bookings"))),
                   F.lit(0)).cast("bigint").alias("self_bookings"))
    return agg


def seller_scorecard(t: MarketTables) -> DataFrame:
    """Per seller: catalog size and health, bookings, deals, GMV, complaints and copies."""
    from bazaarlens.operators.catalog import mark_copies
    from bazaarlens.operators.facts import complaints_by_listing

    stats = bookings_by_listing(t.view_bookings, t.deals)
    listings = mark_copies(
        t.listings.select("listing_id", "seller_id", "status", "created_at", "title"))
    rows = (listings.join(stats, "listing_id", "left")
            .join(complaints_by_listing(t.listing_moderation_logs), "listing_id", "left"))
    return rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("listings"),
        count_if(F.col("status") == "active").alias("active_listings"),
        count_if(F.col("bookings") > 0).alias("booked_listings"),
        F.coalesce(F.sum("deals"), F.lit(0)).cast("bigint").alias("deals"),
        money_total("gmv").alias("gmv"),
        F.coalesce(F.sum("complaints"), F.lit(0)).cast("bigint").alias("complaints"),
        F.coalesce(F.sum("open_complaints"), F.lit(0)).cast("bigint").alias("open_complaints"),
        count_if(F.col("is_copy")).alias("copies"))


def buyer_repeat_rate(t: MarketTables, window_days: int = 30) -> DataFrame:
    """Per buyer country: buyers, and those booking again within ``window_days`` of their first.

    Bookings with a time count; the first is the earliest (booked_at,
    booking_id). A buyer repeats when another booking falls at most
    ``window_days`` after the first. The first booking per buyer is a partial
    ``min`` joined back, so a very active buyer never sits whole in one task.
    """
    timed = t.view_bookings.where(F.col("booked_at").isNotNull()).select(
        "booking_id", "buyer_id", "booked_at")
    first = timed.groupBy("buyer_id").agg(F.min(F.struct("booked_at", "booking_id")).alias("f"))
    later = timed.join(first, "buyer_id").where(
        (F.col("booking_id") != F.col("f.booking_id"))
        & (F.col("booked_at") <= F.col("f.booked_at") + F.make_dt_interval(F.lit(window_days))))
    repeaters = later.select("buyer_id").distinct().withColumn("_repeat", F.lit(1))
    buyers = (first.select("buyer_id")
              .join(t.users.select(F.col("user_id").alias("buyer_id"), "country"), "buyer_id")
              .join(repeaters, "buyer_id", "left"))
    agg = buyers.groupBy("country").agg(F.count(F.lit(1)).alias("buyers"),
                                        F.count("_repeat").alias("repeat_buyers"))
    return agg.select("country", "buyers", "repeat_buyers",
                      pct("repeat_buyers", "buyers").alias("repeat_pct"))


def promotion_uplift_by_category(t: MarketTables) -> DataFrame:
    """Per category: booked share of paid-promoted against unpromoted listings, and the gap."""
    paid = (t.listing_promotions.where(F.col("amount_paid").isNotNull())
            .select("listing_id").distinct().withColumn("_paid", F.lit(True)))
    booked = t.view_bookings.select("listing_id").distinct().withColumn("_booked", F.lit(True))
    rows = (t.listings.select("listing_id", "category_id")
            .join(t.categories.select("category_id", "category_name"), "category_id")
            .join(paid, "listing_id", "left").join(booked, "listing_id", "left"))
    is_paid = F.col("_paid").isNotNull()
    is_booked = F.col("_booked").isNotNull()
    agg = rows.groupBy("category_name").agg(
        count_if(is_paid).alias("promoted"), count_if(is_paid & is_booked).alias("promoted_booked"),
        count_if(~is_paid).alias("unpromoted"),
        count_if(~is_paid & is_booked).alias("unpromoted_booked"))
    p = pct("promoted_booked", "promoted")
    u = pct("unpromoted_booked", "unpromoted")
    raw_gap = (F.try_divide(F.col("promoted_booked") * 100.0, F.col("promoted"))
               - F.try_divide(F.col("unpromoted_booked") * 100.0, F.col("unpromoted")))
    return agg.select("category_name", "promoted", "promoted_booked", p.alias("promoted_booked_pct"),
                      "unpromoted", "unpromoted_booked", u.alias("unpromoted_booked_pct"),
                      round_half_even(raw_gap, 2).alias("uplift_pct_points"))


def seller_cohort_retention(t: MarketTables) -> DataFrame:
    """Weekly seller cohorts: the share of each cohort that lists again in each later week.

    A seller's cohort is the Monday-based week of their first listing; their
    country is users.country (unknown sellers are left out). For every cohort
    and every week offset from 0 to the last week with any listing, active
    sellers are the cohort's sellers with a listing created in that week.
    """
    week = F.to_date(F.date_trunc("week", "created_at"))
    activity = t.listings.select("seller_id", week.alias("week")).distinct()
    sellers = (activity.groupBy("seller_id").agg(F.min("week").alias("cohort_week"))
               .join(t.users.select(F.col("user_id").alias("seller_id"), "country"), "seller_id"))
    active = activity.join(sellers, "seller_id").select(
        "country", "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
    counts = active.groupBy("country", "cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("active_sellers"))
    sizes = sellers.groupBy("country", "cohort_week").agg(F.count(F.lit(1)).alias("sellers"))
    last = activity.agg(F.max("week").alias("last_week"))
    grid = sizes.withColumn("last_week", last.scalar()).select(
        "country", "cohort_week", "sellers",
        F.explode(F.sequence(F.lit(0), (F.datediff("last_week", "cohort_week") / 7).cast("int")))
        .alias("week_offset"))
    out = grid.join(counts, ["country", "cohort_week", "week_offset"], "left")
    return out.select("country", "cohort_week", "week_offset", "sellers",
                      F.coalesce("active_sellers", F.lit(0).cast("bigint")).alias("active_sellers"),
                      pct(F.coalesce("active_sellers", F.lit(0)), "sellers").alias("retention_pct"))
