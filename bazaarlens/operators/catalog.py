"""Catalog quality: duplicate titles, quality scores, moderation and price outliers.

Duplicates are found by grouping on the normalised title, never by comparing
pairs: the kept listing per title is a partial ``min`` of (created_at,
listing_id) joined back on the title, so one template title shared by a
large share of the catalog costs one aggregate row and a skew-split join
rather than a window holding the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.expr import (
    WHITESPACE_RUN, count_if, elapsed_days, normalize_text, pct)
from bazaarlens.operators.facts import complaints_by_listing
from bazaarlens.operators.stats import exact_percentile, with_scalars
from bazaarlens.sources.tables import MarketTables

# Penalties of the five catalog problems; the score is 100 minus those that apply.
PENALTIES = {"is_copy": 40, "is_inactive": 25, "no_views": 20, "open_complaint": 20,
             "is_stale": 15}
PROBLEM_NAMES = {"is_copy": "copy", "is_inactive": "inactive", "no_views": "no_views",
                 "open_complaint": "open_complaint", "is_stale": "stale"}


def mark_copies(listings: DataFrame) -> DataFrame:
    """``listings`` (any columns, with listing_id, created_at, title) plus title_norm,
    is_copy and kept_listing_id, without joining back on listing_id."""
    normed = listings.withColumn("title_norm", normalize_text("title"))
    kept = normed.where(F.col("title_norm").isNotNull()).groupBy("title_norm").agg(
        F.min(F.struct("created_at", "listing_id")).alias("_kept"))
    out = normed.join(kept, "title_norm", "left")
    kept_id = F.coalesce(F.col("_kept.listing_id"), F.col("listing_id"))
    return out.withColumn("is_copy", kept_id != F.col("listing_id")).withColumn(
        "kept_listing_id", kept_id).drop("_kept")


def duplicate_copies(listings: DataFrame) -> DataFrame:
    """Per listing: normalised title, whether it repeats an earlier listing, and the kept one."""
    return mark_copies(listings.select("listing_id", "created_at", "title")).select(
        "listing_id", "title_norm", "is_copy", "kept_listing_id")


def duplicate_clusters(listings: DataFrame) -> DataFrame:
    """Repeated normalised titles: size, copies, distinct sellers and active listings."""
    normed = listings.select("seller_id", "status", normalize_text("title").alias("title_norm"))
    # Grouping by (title, seller) first gives distinct sellers without expanding rows.
    per_seller = normed.where(F.col("title_norm").isNotNull()).groupBy(
        "title_norm", "seller_id").agg(
        F.count(F.lit(1)).alias("n"), count_if(F.col("status") == "active").alias("a"))
    agg = per_seller.groupBy("title_norm").agg(
        F.sum("n").cast("bigint").alias("listings"),
        F.count(F.lit(1)).alias("sellers"),
        F.sum("a").cast("bigint").alias("active_listings"))
    return agg.where(F.col("listings") >= 2).select(
        "title_norm", "listings", (F.col("listings") - 1).alias("copies"), "sellers",
        "active_listings")


def _as_of(listings: DataFrame) -> DataFrame:
    return listings.agg(F.max("created_at").alias("as_of"))


def _stale_condition(stale_days: int) -> F.Column:
    return ((F.col("status") == "active") & F.col("_booked").isNull()
            & (F.col("created_at") < F.col("as_of") - F.make_dt_interval(F.lit(stale_days))))


def catalog_score(t: MarketTables, stale_days: int = 14) -> DataFrame:
    """Five problem flags per listing and the score left after their penalties."""
    listings = mark_copies(
        t.listings.select("listing_id", "title", "created_at", "status", "view_count"))
    booked = t.view_bookings.select("listing_id").distinct().withColumn("_booked", F.lit(1))
    complaints = complaints_by_listing(t.listing_moderation_logs).select(
        "listing_id", "open_complaints")
    rows = with_scalars(
        listings.join(booked, "listing_id", "left").join(complaints, "listing_id", "left"),
        _as_of(t.listings))
    flags = rows.select(
        "listing_id",
        F.coalesce("is_copy", F.lit(False)).alias("is_copy"),
        F.coalesce(F.col("status") == "inactive", F.lit(False)).alias("is_inactive"),
        F.coalesce((F.col("status") == "active") & (F.col("view_count") == 0),
                   F.lit(False)).alias("no_views"),
        F.coalesce(F.col("open_complaints") > 0, F.lit(False)).alias("open_complaint"),
        F.coalesce(_stale_condition(stale_days), F.lit(False)).alias("is_stale"))
    penalty = sum(F.when(F.col(c), F.lit(p)).otherwise(F.lit(0)) for c, p in PENALTIES.items())
    return flags.withColumn("score", (F.lit(100) - penalty).cast("int"))


def catalog_problems(scored: DataFrame) -> DataFrame:
    """Listings and catalog share per problem flag, plus any problem; flags overlap."""
    flags = list(PENALTIES)
    agg = scored.agg(F.count(F.lit(1)).alias("_all"),
                     *[count_if(F.col(c)).alias(c) for c in flags],
                     count_if(F.greatest(*[F.col(c) for c in flags])).alias("any_problem"))
    rows = agg.select("_all", F.inline(F.array(*[
        F.struct(F.lit(PROBLEM_NAMES.get(c, c)).alias("problem"), F.col(c).alias("listings"))
        for c in flags + ["any_problem"]])))
    return rows.select("problem", F.col("listings").cast("bigint"),
                       pct("listings", "_all").alias("pct_of_catalog"))


def stale_listings(t: MarketTables, stale_days: int = 14) -> DataFrame:
    """Active listings with no booking of any status, older than ``stale_days`` at as_of."""
    booked = t.view_bookings.select("listing_id").distinct().withColumn("_booked", F.lit(1))
    rows = with_scalars(
        t.listings.select("listing_id", "seller_id", "created_at", "status")
        .join(booked, "listing_id", "left"), _as_of(t.listings))
    return rows.where(_stale_condition(stale_days)).select(
        "listing_id", "seller_id", "created_at",
        elapsed_days("created_at", "as_of").alias("days_listed"))


def moderation_vs_duplicates(t: MarketTables) -> DataFrame:
    """Copies against other listings: complaints and share of listings with one."""
    copies = duplicate_copies(t.listings).select("listing_id", "is_copy")
    complaints = complaints_by_listing(t.listing_moderation_logs).select(
        "listing_id", "complaints")
    rows = copies.join(complaints, "listing_id", "left")
    parts = []
    for name, cond in (("copy", F.col("is_copy")), ("other", ~F.col("is_copy"))):
        parts += [count_if(cond).alias(f"{name}_listings"),
                  F.coalesce(F.sum(F.when(cond, F.col("complaints"))), F.lit(0)).cast("bigint")
                  .alias(f"{name}_complaints"),
                  count_if(cond & (F.col("complaints") > 0)).alias(f"{name}_with")]
    agg = rows.agg(*parts)
    long = agg.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("group"), F.col(f"{name}_listings").alias("listings"),
                 F.col(f"{name}_complaints").alias("complaints"),
                 F.col(f"{name}_with").alias("listings_with_complaint"))
        for name in ("copy", "other")])))
    return long.select("group", "listings", "complaints", "listings_with_complaint",
                       pct("listings_with_complaint", "listings").alias("pct_with_complaint"))


def moderation_backlog(logs: DataFrame) -> DataFrame:
    """Per flag reason: complaints, unresolved, unknown and the unresolved percentage."""
    agg = logs.where(F.col("flag_reason").isNotNull()).groupBy("flag_reason").agg(
        F.count(F.lit(1)).alias("complaints"),
        count_if(F.col("resolved") == F.lit(False)).alias("unresolved"),
        count_if(F.col("resolved").isNull()).alias("unknown"))
    return backlog_percentages(agg)


def backlog_percentages(agg: DataFrame) -> DataFrame:
    return agg.select("flag_reason", "complaints", "unresolved", "unknown",
                      pct("unresolved", "complaints").alias("pct_unresolved"))


def duplicate_user_emails(users: DataFrame) -> DataFrame:
    """Email addresses shared by two or more users after trimming and lower-casing."""
    normed = users.where(F.col("email").isNotNull()).select(
        "user_id", F.lower(F.regexp_replace(
            "email", f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")).alias("email_norm"))
    agg = normed.groupBy("email_norm").agg(F.count_distinct("user_id").alias("users"),
                                           F.min("user_id").alias("first_user_id"))
    return agg.where(F.col("users") >= 2)


def price_outliers_by_category(listings: DataFrame, k: float = 1.5) -> DataFrame:
    """Listings whose price lies outside the interquartile fences of their category."""
    priced = listings.where(F.col("price").isNotNull()).select(
        "listing_id", "category_id", F.col("price").cast("double").alias("price"))
    q1 = exact_percentile(priced, ["category_id"], "price", 0.25, "q1").drop("n")
    q3 = exact_percentile(priced, ["category_id"], "price", 0.75, "q3").drop("n")
    fences = q1.join(q3, "category_id")
    rows = priced.join(fences, "category_id")
    iqr = F.col("q3") - F.col("q1")
    side = (F.when(F.col("price") < F.col("q1") - F.lit(k) * iqr, F.lit("low"))
            .when(F.col("price") > F.col("q3") + F.lit(k) * iqr, F.lit("high")))
    return rows.select("listing_id", "category_id", "price", "q1", "q3",
                       side.alias("side")).where(F.col("side").isNotNull())
