"""Listing-grain facts shared by the demand, revenue, catalog and liquidity reports.

Users, listings, bookings and deals are four grains. Every metric here first
aggregates each child table to its parent's key (deals to bookings, bookings
to listings) and only then joins, so a listing with two promotions or two
bookings never multiplies deals or GMV. The aggregations are partial
(map-side), so the shuffles carry one row per key rather than per child row.
``listing_deal_fact`` is the exception: it keeps the fan-out on purpose, so the
join check can see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.expr import count_if, money_total
from bazaarlens.sources.tables import MarketTables


def deals_by_booking(deals: DataFrame) -> DataFrame:
    """Per booking_id: deals rows and the sum of their non-null amounts."""
    return deals.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("deal_amount").alias("gmv"),
    )


def bookings_by_listing(bookings: DataFrame, deals: DataFrame) -> DataFrame:
    """Per listing_id: bookings, confirmed, cancelled, deals on them and their GMV."""
    per_booking = bookings.select("booking_id", "listing_id", "status").join(
        deals_by_booking(deals), "booking_id", "left")
    return per_booking.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        count_if(F.col("status") == "confirmed").alias("confirmed"),
        count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.coalesce(F.sum("deals"), F.lit(0)).cast("bigint").alias("deals"),
        money_total("gmv").alias("gmv"),
    )


def promotions_by_listing(promotions: DataFrame) -> DataFrame:
    """Per listing_id: promotion rows, rows with a payment, and the sum paid."""
    return promotions.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("promotions"),
        F.count("amount_paid").alias("paid_promotions"),
        money_total("amount_paid").alias("promo_paid"),
    )


def complaints_by_listing(logs: DataFrame) -> DataFrame:
    """Per listing_id: moderation rows and those still open (resolved = false)."""
    return logs.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("complaints"),
        count_if(F.col("resolved") == F.lit(False)).alias("open_complaints"),
    )


def listing_activity(t: MarketTables, columns: list[str] | None = None) -> DataFrame:
    """Every listing with its bookings, confirmed, cancelled, deals and GMV (0 when none)."""
    cols = columns or ["listing_id", "seller_id", "category_id", "city_id", "price",
                       "created_at", "status", "view_count"]
    stats = bookings_by_listing(t.view_bookings, t.deals)
    out = t.listings.select(*cols).join(stats, "listing_id", "left")
    return out.fillna(0, ["bookings", "confirmed", "cancelled", "deals"]).withColumn(
        "gmv", F.coalesce("gmv", F.lit(0).cast("decimal(20,2)")))


def listing_summary(t: MarketTables) -> DataFrame:
    """One row per listing with bookings, deals, GMV, promotion spend and complaints."""
    listings = t.listings.select("listing_id", "seller_id", "category_id", "city_id",
                                 "status", "view_count")
    sellers = t.users.select(F.col("user_id").alias("seller_id"), "country")
    cities = t.cities.select("city_id", "city_name")
    out = (listings
           .join(bookings_by_listing(t.view_bookings, t.deals), "listing_id", "left")
           .join(promotions_by_listing(t.listing_promotions), "listing_id", "left")
           .join(complaints_by_listing(t.listing_moderation_logs), "listing_id", "left")
           .join(sellers, "seller_id", "left")
           .join(cities, "city_id", "left"))
    zero = F.lit(0).cast("bigint")
    zero_money = F.lit(0).cast("decimal(20,2)")
    return out.select(
        "listing_id", "seller_id", "country", "city_name", "category_id", "status",
        "view_count",
        *[F.coalesce(c, zero).alias(c) for c in ("bookings", "confirmed", "cancelled", "deals")],
        F.coalesce("gmv", zero_money).alias("gmv"),
        F.coalesce("promotions", zero).alias("promotions"),
        F.coalesce("promo_paid", zero_money).alias("promo_paid"),
        F.coalesce("complaints", zero).alias("complaints"),
        F.coalesce("open_complaints", zero).alias("open_complaints"),
    )


def listing_deal_fact(t: MarketTables) -> DataFrame:
    """Listings with each booking, each deal of it and each promotion: children multiply rows."""
    bookings = t.view_bookings.select(
        "booking_id", "listing_id", "buyer_id", F.col("status").alias("booking_status"))
    deals = t.deals.select("deal_id", "booking_id", "deal_amount", "closed_at")
    sellers = t.users.select(F.col("user_id").alias("seller_id"), "country")
    cities = t.cities.select("city_id", "city_name")
    promos = t.listing_promotions.select("listing_id", "amount_paid")
    out = (t.listings
           .join(bookings, "listing_id", "left")
           .join(deals, "booking_id", "left")
           .join(sellers, "seller_id", "left")
           .join(cities, "city_id", "left")
           .join(promos, "listing_id", "left"))
    return out.select(
        "listing_id", "seller_id", "category_id", "city_id", "title", "description", "price",
        "created_at", "status", "view_count", "booking_id", "buyer_id", "booking_status",
        "deal_id", "deal_amount", "closed_at", "country", "city_name", "amount_paid")


def seller_gmv(t: MarketTables) -> DataFrame:
    """Per seller_id: deals on bookings of the seller's listings and their GMV."""
    stats = bookings_by_listing(t.view_bookings, t.deals)
    return (t.listings.select("listing_id", "seller_id")
            .join(stats, "listing_id", "inner")
            .groupBy("seller_id")
            .agg(F.sum("deals").cast("bigint").alias("deals"),
                 money_total("gmv").alias("gmv")))


def gmv_per_user(t: MarketTables) -> DataFrame:
    """Every user's GMV as a seller, 0 for users who sold nothing."""
    gmv = seller_gmv(t).select(F.col("seller_id").alias("user_id"), "gmv")
    return (t.users.select("user_id", "country")
            .join(gmv, "user_id", "left")
            .select("user_id", "country",
                    F.coalesce("gmv", F.lit(0).cast("decimal(20,2)")).alias("gmv")))


def user_summary(t: MarketTables) -> DataFrame:
    """One row per user: pet flag, discount use, selling, buying and tracked events."""
    from bazaarlens.operators.events import latest_profiles

    users = t.users.select("user_id", "country", "city_id")
    latest = latest_profiles(t.user_profiles).select(
        "user_id", F.col("has_pet_profile").alias("has_pet"))
    discounts = t.partner_discounts.select("user_id").distinct().withColumn(
        "used_discount", F.lit(True))
    listings = t.listings.groupBy(F.col("seller_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("listings"))
    bookings = t.view_bookings.groupBy(F.col("buyer_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("bookings_made"))
    sales = seller_gmv(t).select(F.col("seller_id").alias("user_id"),
                                 F.col("deals").alias("deals_as_seller"),
                                 F.col("gmv").alias("gmv_as_seller"))
    events = t.clickstream_events.select("user_id", "event_id").distinct().groupBy(
        "user_id").agg(F.count(F.lit(1)).alias("events"))
    out = (users.join(latest, "user_id", "left")
           .join(discounts, "user_id", "left")
           .join(listings, "user_id", "left")
           .join(bookings, "user_id", "left")
           .join(sales, "user_id", "left")
           .join(events, "user_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "user_id", "country", "city_id", "has_pet",
        F.coalesce("used_discount", F.lit(False)).alias("used_discount"),
        F.coalesce("listings", zero).alias("listings"),
        F.coalesce("bookings_made", zero).alias("bookings_made"),
        F.coalesce("deals_as_seller", zero).alias("deals_as_seller"),
        F.coalesce("gmv_as_seller", F.lit(0).cast("decimal(20,2)")).alias("gmv_as_seller"),
        F.coalesce("events", zero).alias("events"),
    )
