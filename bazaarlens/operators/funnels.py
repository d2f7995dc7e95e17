"""Onboarding and demand funnels.

The onboarding journey is one row per user with a 0/1 flag per tracked step,
built by one partial aggregation of the clickstream per user (a pivot with
explicit step values) and a left join from users, so users without events
keep zeros. Steps in that journey are unordered; ``ordered_onboarding_funnel``
is the variant that honours event order. The demand funnel counts each step
on its own table: steps are not nested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.expr import count_if, elapsed_hours, pct
from bazaarlens.operators.stats import side_by_side, summary_with_median
from bazaarlens.session import tasks_for
from bazaarlens.sources.tables import MarketTables

# Onboarding steps as (flag column, clickstream event type), in funnel order.
ONBOARDING_STEPS = [
    ("registered", "user_registered"),
    ("profile_created", "pet_profile_created"),
    ("discount_used", "partner_discount_used"),
]


def user_journey(users: DataFrame, events: DataFrame,
                 steps: list[tuple[str, str]] = ONBOARDING_STEPS) -> DataFrame:
    """One row per user with a 0/1 flag per step; repeats, order and time are ignored."""
    types = [e for _, e in steps]
    flags = (events.where(F.col("event_type").isin(types))
             .groupBy("user_id")
             .agg(*[F.max(F.when(F.col("event_type") == e, F.lit(1))).alias(name)
                    for name, e in steps]))
    joined = users.select("user_id", "country").join(flags, "user_id", "left")
    return joined.select("user_id", "country", *[
        F.coalesce(F.col(name), F.lit(0)).cast("int").alias(name) for name, _ in steps])


def onboarding_funnel(journey: DataFrame, by: str = "country") -> DataFrame:
    """Per country: step counts and step and end-to-end conversion percentages."""
    sums = journey.groupBy(by).agg(*[
        F.sum(name).cast("bigint").alias(name) for name, _ in ONBOARDING_STEPS])
    return sums.select(
        by, "registered", "profile_created", "discount_used",
        pct("profile_created", "registered").alias("pct_profile_of_registered"),
        pct("discount_used", "profile_created").alias("pct_discount_of_profile"),
        pct("discount_used", "registered").alias("pct_discount_of_registered"))


def funnel_long(funnel: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """The onboarding funnel as (country, step_no, step, users), the data behind its chart."""
    ids = ids or ["country"]
    names = [name for name, _ in ONBOARDING_STEPS]
    long = funnel.unpivot(ids, names, "step", "users")
    step_no = F.coalesce(*[F.when(F.col("step") == n, F.lit(i + 1)) for i, n in enumerate(names)])
    return long.select(*ids, step_no.cast("int").alias("step_no"), "step",
                       F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


def funnel_dropoff(journey: DataFrame) -> DataFrame:
    """Users lost at each onboarding step and in total, over all users."""
    names = [name for name, _ in ONBOARDING_STEPS]
    totals = journey.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("step_no"), F.lit(n).alias("step"), F.col(n).alias("users"),
                 (F.col(names[i - 1]) - F.col(n) if i > 0 else F.lit(None).cast("bigint"))
                 .alias("lost_from_previous"),
                 (F.col(names[0]) - F.col(n)).alias("lost_total"))
        for i, n in enumerate(names)])
    return totals.select(F.inline(rows)).select(
        F.col("step_no").cast("int"), "step", "users", "lost_from_previous", "lost_total")


def _earliest_by_type(users: DataFrame, events: DataFrame) -> DataFrame:
    """Per user: earliest timestamp of each onboarding event type, known users only."""
    known = events.join(users.select("user_id"), "user_id", "left_semi")
    return known.where(F.col("event_type").isin([e for _, e in ONBOARDING_STEPS])).groupBy(
        "user_id").agg(*[F.min(F.when(F.col("event_type") == e, F.col("timestamp"))).alias(k)
                         for k, (_, e) in zip("rpd", ONBOARDING_STEPS)])


def ordered_onboarding_funnel(users: DataFrame, events: DataFrame) -> DataFrame:
    """Funnel that honours order: profile at or after registration, discount at or after it."""
    tasks = tasks_for(events)

    def times(step: int, name: str) -> DataFrame:
        return events.where(F.col("event_type") == ONBOARDING_STEPS[step][1]).select(
            "user_id", F.col("timestamp").alias(name)).repartition(tasks, "user_id")

    # Each step keeps one row per user with the times found so far.
    reg = times(0, "r").groupBy("user_id").agg(F.min("r").alias("r"))
    prof = reg.join(times(1, "p").withColumnRenamed("user_id", "of"), (F.col("user_id") == F.col("of"))
                    & (F.col("p") >= F.col("r")), "left").groupBy("user_id").agg(
        F.min("r").alias("r"), F.min("p").alias("p"))
    disc = prof.join(times(2, "d").withColumnRenamed("user_id", "of"), (F.col("user_id") == F.col("of"))
                     & (F.col("d") >= F.col("p")), "left").groupBy("user_id").agg(
        F.min("r").alias("r"), F.min("p").alias("p"), F.min("d").alias("d"))
    per_user = users.select("user_id", "country").join(disc, "user_id", "left")
    counts = per_user.groupBy("country").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("r").alias("registered"),
        F.count("p").alias("profile_after_registration"),
        F.count("d").alias("discount_after_profile"))
    return counts.select(
        "country", "users", "registered", "profile_after_registration",
        "discount_after_profile",
        pct("profile_after_registration", "registered").alias("pct_profile_of_registered"),
        pct("discount_after_profile", "profile_after_registration").alias(
            "pct_discount_of_profile"))


def onboarding_funnel_by_cohort(users: DataFrame, events: DataFrame) -> DataFrame:
    """Funnel per country and weekly registration cohort (weeks start on Monday)."""
    journey = user_journey(users, events).join(
        users.select("user_id", F.to_date(F.date_trunc("week", "registered_at")).alias(
            "cohort_week")), "user_id")
    sums = journey.groupBy("country", "cohort_week").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.sum(name).cast("bigint").alias(name) for name, _ in ONBOARDING_STEPS])
    return sums.select("country", "cohort_week", "users", "registered", "profile_created",
                       "discount_used",
                       pct("discount_used", "users").alias("pct_discount_of_users"))


def step_time_to_convert(users: DataFrame, events: DataFrame) -> DataFrame:
    """Hours from registration to profile and from profile to discount, per country."""
    firsts = users.select("user_id", "country").join(
        _earliest_by_type(users, events), "user_id")
    transitions = firsts.select("country", F.inline(F.array(
        F.struct(F.lit("registered_to_profile").alias("transition"),
                 F.col("r").alias("t0"), F.col("p").alias("t1")),
        F.struct(F.lit("profile_to_discount").alias("transition"),
                 F.col("p").alias("t0"), F.col("d").alias("t1")))))
    valid = transitions.where(
        F.col("t0").isNotNull() & F.col("t1").isNotNull() & (F.col("t1") >= F.col("t0"))
    ).select("country", "transition", elapsed_hours("t0", "t1").alias("hours"))
    summary = summary_with_median(valid, ["country", "transition"], "hours", "users", "hours")
    return summary.select("country", "transition", "users", "median_hours", "min_hours",
                          "max_hours")


# --- demand ----------------------------------------------------------------------

DEMAND_STEPS = ["all_listings", "active", "active_with_views", "bookings",
                "confirmed_bookings", "deals"]


def demand_funnel(t: MarketTables) -> DataFrame:
    """Six independently counted steps from all listings to deals, with percentages.

    Each table is reduced to one row per distinct key with its step flags
    (one shuffle of keys), then counted; several conditional distinct counts
    in one aggregation would instead expand every row once per count.
    """
    per_listing = t.listings.groupBy("listing_id").agg(
        F.max(F.col("status") == "active").alias("a"),
        F.max((F.col("status") == "active") & (F.col("view_count") > 0)).alias("v"))
    listings = per_listing.agg(
        F.count(F.lit(1)).alias("all_listings"), count_if(F.col("a")).alias("active"),
        count_if(F.col("v")).alias("active_with_views"))
    per_booking = t.view_bookings.groupBy("booking_id").agg(
        F.max(F.col("status") == "confirmed").alias("c"))
    bookings = per_booking.agg(F.count(F.lit(1)).alias("bookings"),
                               count_if(F.col("c")).alias("confirmed_bookings"))
    deals = t.deals.agg(F.count_distinct("deal_id").alias("deals"))
    counts = side_by_side(side_by_side(listings, bookings), deals)
    rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("step_no"), F.lit(s).alias("step"),
                 F.col(s).cast("bigint").alias("count"))
        for i, s in enumerate(DEMAND_STEPS)])))
    # Six aggregated rows: a window without partitions is bounded here.
    w = Window.orderBy("step_no")
    return rows.select(
        F.col("step_no").cast("int"), "step", "count",
        pct(F.col("count"), F.lag("count").over(w)).alias("pct_of_previous"),
        pct(F.col("count"), F.first("count").over(w)).alias("pct_of_first"))


def booking_outcomes(t: MarketTables) -> DataFrame:
    """Share of bookings cancelled, and all deals over confirmed bookings."""
    b = t.view_bookings.agg(
        F.count(F.lit(1)).alias("bookings"),
        count_if(F.col("status") == "cancelled").alias("cancelled"),
        count_if(F.col("status") == "confirmed").alias("confirmed"))
    d = t.deals.agg(F.count(F.lit(1)).alias("deals"))
    both = side_by_side(b, d)
    return both.select(
        "bookings", "cancelled", "confirmed", "deals",
        pct("cancelled", "bookings").alias("cancel_rate_pct"),
        pct("deals", "confirmed").alias("deals_per_confirmed_pct"))
