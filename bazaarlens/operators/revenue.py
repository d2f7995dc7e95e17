"""Markets and money: country comparison, GMV per user, revenue, take rate, concentration.

GMV (deal amounts) is money between users, not marketplace revenue; revenue
is promotion payments plus booking fees. Money is summed as decimal and cast
to double only for ratios, so totals do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.expr import elapsed_micros, money_total, pct, ratio, round_half_even
from bazaarlens.operators.facts import gmv_per_user, listing_activity, seller_gmv
from bazaarlens.operators.stats import prefix_counts, side_by_side, two_proportion_ztest
from bazaarlens.sources.tables import MarketTables


def market_comparison(t: MarketTables) -> DataFrame:
    """Per seller country: listings, bookings, deals, GMV, users and per-user ratios."""
    sellers = t.users.select(F.col("user_id").alias("seller_id"), "country")
    listings = listing_activity(t, ["listing_id", "seller_id"]).join(sellers, "seller_id")
    by_country = listings.groupBy("country").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("bookings").cast("bigint").alias("bookings"),
        F.sum("deals").cast("bigint").alias("deals"),
        money_total("gmv").alias("gmv"))
    users = t.users.groupBy("country").agg(F.count(F.lit(1)).alias("users"))
    out = by_country.join(users, "country", "left").withColumn(
        "users", F.coalesce("users", F.lit(0).cast("bigint")))
    return out.select(
        "country", "listings", "bookings", "deals", "gmv", "users",
        ratio("listings", "users").alias("listings_per_user"),
        pct("deals", "listings").alias("pct_deals"),
        ratio("gmv", "deals").alias("average_check"),
        ratio("gmv", "users").alias("gmv_per_user"))


def revenue_totals(t: MarketTables) -> DataFrame:
    """One row: promotion payments, booking fees split by status, and GMV."""
    promos = t.listing_promotions.agg(money_total("amount_paid").alias("promotions"))
    status = F.col("status")
    fees = t.view_bookings.agg(
        money_total("booking_fee").alias("booking_fees"),
        money_total(F.when(status == "confirmed", F.col("booking_fee"))).alias("fees_confirmed"),
        money_total(F.when(status == "cancelled", F.col("booking_fee"))).alias("fees_cancelled"),
        money_total(F.when(status.isNull() | ~status.isin("confirmed", "cancelled"),
                           F.col("booking_fee"))).alias("fees_other"))
    gmv = t.deals.agg(money_total("deal_amount").alias("gmv"))
    return side_by_side(side_by_side(promos, fees), gmv)


def revenue_sources(t: MarketTables) -> DataFrame:
    """Three money flows, marking which are marketplace revenue (GMV is not)."""
    totals = revenue_totals(t)
    return totals.select(F.inline(F.array(
        F.struct(F.lit("promotions").alias("source"), F.col("promotions").alias("amount"),
                 F.lit(True).alias("is_revenue")),
        F.struct(F.lit("booking_fees").alias("source"), F.col("booking_fees").alias("amount"),
                 F.lit(True).alias("is_revenue")),
        F.struct(F.lit("gmv").alias("source"), F.col("gmv").alias("amount"),
                 F.lit(False).alias("is_revenue")))))


def take_rate(t: MarketTables) -> DataFrame:
    """Accrued take rate: promotion payments plus all booking fees over GMV."""
    totals = revenue_totals(t)
    return totals.select(
        "promotions", "booking_fees", "gmv",
        pct(F.col("promotions") + F.col("booking_fees"), F.col("gmv")).alias("take_rate_pct"))


def revenue_mix(t: MarketTables) -> DataFrame:
    """Promotions and booking fees as shares of revenue, with the total."""
    totals = revenue_totals(t).select(
        "promotions", "booking_fees",
        (F.col("promotions") + F.col("booking_fees")).cast("decimal(20,2)").alias("total"))
    rows = totals.select("total", F.inline(F.array(
        F.struct(F.lit("promotions").alias("source"), F.col("promotions").alias("amount")),
        F.struct(F.lit("booking_fees").alias("source"), F.col("booking_fees").alias("amount")),
        F.struct(F.lit("total").alias("source"), F.col("total").alias("amount")))))
    return rows.select("source", F.col("amount").cast("decimal(20,2)").alias("amount"),
                       pct("amount", "total", 1).alias("share_pct"))


def realized_take_rate(t: MarketTables) -> DataFrame:
    """Take rate with only confirmed bookings' fees, against the accrued rate."""
    totals = revenue_totals(t)
    accrued = ratio(F.col("promotions") + F.col("booking_fees"), F.col("gmv"), None, 100.0)
    realized = ratio(F.col("promotions") + F.col("fees_confirmed"), F.col("gmv"), None, 100.0)
    return totals.select(
        "promotions", "fees_confirmed", "fees_cancelled", "fees_other", "gmv",
        round_half_even(accrued, 2).alias("accrued_pct"),
        round_half_even(realized, 2).alias("realized_pct"),
        round_half_even(accrued - realized, 2).alias("gap_pct_points"))


def top_sellers_by_gmv(t: MarketTables, n: int = 100) -> DataFrame:
    """The ``n`` sellers with the largest GMV, ties by smaller user_id; rank 1 is the largest."""
    sellers = seller_gmv(t).where(F.col("gmv") > 0).join(
        t.users.select(F.col("user_id").alias("seller_id"), "country"), "seller_id")
    # orderBy + limit is a per-partition top-n merged once: no full sort or shuffle.
    top = sellers.orderBy(F.desc("gmv"), F.asc("seller_id")).limit(n)
    w = Window.orderBy(F.desc("gmv"), F.asc("seller_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.col("seller_id").alias("user_id"), "country", "gmv", "deals")


def seller_gmv_concentration(t: MarketTables, top_share: float = 0.01) -> DataFrame:
    """Per country: users, sellers with GMV, total, top-1% share and Gini over all users.

    Both figures need ranks, taken from ``prefix_counts`` over distinct GMV
    amounts with their multiplicity (all zero-GMV users collapse into one row).
    Gini = sum_ij |x_i - x_j| / (2 n^2 mean) = sum_i (2 i - n - 1) x_(i) / (n^2 mean);
    a run of c equal values starting at rank a contributes
    x * c * (2 a + c - n - 2). The top share takes from each amount the part of
    its run that falls among the k largest rows.
    """
    gmv = gmv_per_user(t).select("country", F.col("gmv").cast("decimal(20,2)").alias("gmv"))
    totals = gmv.groupBy("country").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("gmv") > 0, F.lit(1))).alias("sellers_with_gmv"),
        money_total("gmv").alias("gmv_total"))
    ranked = prefix_counts(gmv, ["country"], "gmv").join(totals, "country")
    above = F.col("users") - F.col("below") - F.col("c")
    x = F.col("gmv").cast("double")
    k = F.ceil(F.lit(top_share) * F.col("sellers_with_gmv"))
    top_part = F.when(F.col("gmv") > 0, x * F.greatest(F.lit(0), F.least(F.col("c"), k - above)))
    gini_part = x * F.col("c") * (2 * (F.col("below") + 1) + F.col("c") - F.col("users") - 2)
    agg = ranked.groupBy("country", "users", "sellers_with_gmv", "gmv_total").agg(
        F.sum(top_part).alias("_top"), F.sum(gini_part).alias("_gini"))
    total = F.col("gmv_total").cast("double")
    mean = total / F.col("users")
    return agg.select(
        "country", "users", "sellers_with_gmv", F.col("gmv_total").alias("gmv"),
        F.when(total != 0, round_half_even(F.col("_top") * 100.0 / total, 2))
        .alias("top1pct_share_pct"),
        F.when(total != 0, F.col("_gini") / (F.col("users").cast("double") ** 2 * mean))
        .alias("gini"))


def daily_marketplace_metrics(t: MarketTables) -> DataFrame:
    """Daily new users, new listings, bookings, fees, deals, GMV and promotion revenue."""
    parts = [
        t.users.select(F.to_date("registered_at").alias("day"), F.lit(1).alias("u")),
        t.listings.select(F.to_date("created_at").alias("day"), F.lit(1).alias("l")),
        t.view_bookings.select(F.to_date("booked_at").alias("day"), F.lit(1).alias("b"),
                               F.col("booking_fee").alias("fee")),
        t.deals.select(F.to_date("closed_at").alias("day"), F.lit(1).alias("d"),
                       F.col("deal_amount").alias("amount")),
        t.listing_promotions.select(F.to_date("purchased_at").alias("day"),
                                    F.col("amount_paid").alias("promo")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    daily = stacked.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.coalesce(F.sum("u"), F.lit(0)).cast("bigint").alias("new_users"),
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("new_listings"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bookings"),
        money_total("fee").alias("fees"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("deals"),
        money_total("amount").alias("gmv"),
        money_total("promo").alias("promotion_revenue"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(
        F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    out = days.join(daily, "day", "left")
    zero = F.lit(0).cast("bigint")
    zm = F.lit(0).cast("decimal(20,2)")
    return out.select(
        "day", F.coalesce("new_users", zero).alias("new_users"),
        F.coalesce("new_listings", zero).alias("new_listings"),
        F.coalesce("bookings", zero).alias("bookings"), F.coalesce("fees", zm).alias("fees"),
        F.coalesce("deals", zero).alias("deals"), F.coalesce("gmv", zm).alias("gmv"),
        F.coalesce("promotion_revenue", zm).alias("promotion_revenue"))


def market_conversion_ztest(t: MarketTables, a: str = "UA", b: str = "PL") -> DataFrame:
    """Two-proportion z-test of listing-to-deal conversion between seller countries."""
    listings = listing_activity(t, ["listing_id", "seller_id"]).join(
        t.users.select(F.col("user_id").alias("seller_id"), "country"), "seller_id")
    counts = listings.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("deals") > 0, F.lit(1))).alias("x"))
    return two_proportion_ztest(counts, "country", "n", "x", a, b)


def user_payments(t: MarketTables) -> DataFrame:
    """What users paid the marketplace, and when: promotions of their listings and fees of confirmed bookings."""
    promotions = t.listing_promotions.join(t.listings.select("listing_id", "seller_id"), "listing_id").select(
        F.col("seller_id").alias("user_id"), F.col("purchased_at").alias("paid_at"), F.col("amount_paid").alias("amount"))
    fees = t.view_bookings.where(F.col("status") == "confirmed").select("buyer_id", "booked_at", "booking_fee")
    return promotions.unionAll(fees).where(F.col("paid_at").isNotNull() & F.col("amount").isNotNull())


def lifetime_revenue(t: MarketTables) -> DataFrame:
    """Revenue by weeks since registration, in all and per user, for each country and weekly cohort.

    Every week that had begun by the latest payment has a row, unpaid ones too. Payments
    before registration or by unknown users don't count. Weeks are ``complete`` once they
    are over for the whole cohort.
    """
    week_micros = 7 * 86_400_000_000
    cohort = ["country", "cohort_week"]
    users = t.users.select("user_id", "country", "registered_at",
                           F.date_trunc("week", "registered_at").cast("date").alias("cohort_week"))
    # Payments of one user at one moment meet before the join.
    paid = user_payments(t).groupBy("user_id", "paid_at").agg(F.sum("amount").alias("amount")).join(users, "user_id").where(
        F.col("paid_at") >= F.col("registered_at"))
    week = F.floor(elapsed_micros("registered_at", "paid_at") / week_micros).cast("int")
    per_week = paid.groupBy(*cohort, week.alias("week")).agg(F.sum("amount").alias("paid"), F.max("paid_at").alias("last"))

    begun = F.floor(elapsed_micros(F.col("cohort_week").cast("timestamp_ntz"), F.col("as_of")) / week_micros).cast("int")
    weeks = users.groupBy(*cohort).agg(F.count(F.lit(1)).alias("users")).join(
        F.broadcast(per_week.agg(F.max("last").alias("as_of")))).withColumn("begun", begun).where(F.col("begun") >= 0).select(
        *cohort, "users", "begun", F.explode(F.sequence(F.lit(0), F.col("begun"))).alias("week"))
    so_far = Window.partitionBy(*cohort).orderBy("week")
    return weeks.join(per_week, [*cohort, "week"], "left").withColumn("revenue", F.coalesce("paid", F.lit(0)).cast("decimal(20,2)")) \
        .withColumn("revenue_to_date", F.sum("revenue").over(so_far).cast("decimal(20,2)")).select(
        *cohort, "week", "users", "revenue", "revenue_to_date", ratio("revenue_to_date", "users").alias("value_per_user"),
        (F.col("week") + 2 <= F.col("begun")).alias("complete"))
