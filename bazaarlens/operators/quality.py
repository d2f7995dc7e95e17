"""Data-quality checks: joins, keys, constraints, tracking coverage and consistency.

Checks return counts and never raise. Each is a handful of partial
aggregations and anti/semi joins; all of them run over whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.expr import count_if, pct
from bazaarlens.operators.facts import listing_deal_fact
from bazaarlens.operators.stats import side_by_side, with_scalars
from bazaarlens.sources.schema import FOREIGN_KEYS, MONEY_COLUMNS, TABLE_COLUMNS, key_of
from bazaarlens.sources.tables import MarketTables

# The nine product steps a complete clickstream would log, in order.
PRODUCT_STEPS = [
    "user_registered", "pet_profile_created", "partner_discount_used", "listing_created",
    "listing_promoted", "listing_viewed", "booking_created", "booking_cancelled", "deal_closed",
]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def join_fanout_check(t: MarketTables, fact: DataFrame | None = None) -> DataFrame:
    """Listings before and after building the listing fact, and how many fanned out."""
    fact = fact if fact is not None else listing_deal_fact(t)
    per_listing = fact.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n"))
    fact = per_listing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("fact_rows"),
                           count_if(F.col("n") > 1).alias("fanned_listings"))
    base = t.listings.agg(F.count(F.lit(1)).alias("listings"))
    both = side_by_side(base, fact)
    return both.select("listings", "fact_rows",
                       (F.col("fact_rows") - F.col("listings")).alias("extra_rows"),
                       "fanned_listings", (F.col("fact_rows") == F.col("listings")).alias("ok"))


def registration_audit(users: DataFrame, events: DataFrame) -> DataFrame:
    """Users with none, one or several registration events, and events of unknown users."""
    regs = events.where(F.col("event_type") == "user_registered").groupBy("user_id").agg(
        F.count_distinct("event_id").alias("regs"))
    per_user = users.select("user_id").join(regs, "user_id", "left").agg(
        F.count(F.lit(1)).alias("users"),
        count_if(F.col("regs") >= 1).alias("registered"),
        count_if(F.col("regs") >= 2).alias("multiple_registrations"))
    unknown = events.join(users.select("user_id"), "user_id", "left_anti").agg(
        F.count_distinct("event_id").alias("unknown_user_events"))
    both = side_by_side(per_user, unknown)
    return both.select("users", "registered",
                       (F.col("users") - F.col("registered")).alias("missing_registration"),
                       "multiple_registrations", "unknown_user_events")


def chronology_check(t: MarketTables) -> DataFrame:
    """Deals closed strictly before their listing was created; nulls never count."""
    rows = (t.deals.select("booking_id", "closed_at")
            .join(t.view_bookings.select("booking_id", "listing_id"), "booking_id")
            .join(t.listings.select("listing_id", "created_at"), "listing_id"))
    return rows.agg(
        F.count("closed_at").alias("deals_checked"),
        count_if(F.col("closed_at") < F.col("created_at")).alias("deals_before_listing"))


def deals_on_cancelled(t: MarketTables) -> DataFrame:
    """Deals on cancelled bookings, on bookings without a valid status, and without a booking."""
    rows = t.deals.select("booking_id").join(
        t.view_bookings.select("booking_id", "status", F.lit(1).alias("_found")),
        "booking_id", "left")
    status = F.col("status")
    return rows.agg(
        count_if(F.col("_found").isNotNull() & (status == "cancelled")).alias("deals_on_cancelled"),
        count_if(F.col("_found").isNotNull()
                 & (status.isNull() | ~status.isin("confirmed", "cancelled"))).alias(
            "deals_on_other_status"),
        count_if(F.col("_found").isNull()).alias("deals_without_booking"))


def event_types(events: DataFrame) -> DataFrame:
    """Distinct event types as stored, with their row counts (copies included)."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))


def primary_key_check(t: MarketTables) -> DataFrame:
    """Null or repeated first-column keys per table, and whether the repeats are identical.

    Repeated keys are found from the keys alone (a partial count per key);
    only rows of those keys are then grouped by every column.
    """
    frames = []
    for table in TABLE_COLUMNS:
        df = t[table]
        key = key_of(table)
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        problems = counts.where((F.col("occurrences") > 1) | F.col(key).isNull())
        rows = df.join(problems.select(key), df[key].eqNullSafe(problems[key]), "left_semi")
        variants = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c")).groupBy(key).agg(
            F.count(F.lit(1)).alias("_variants"))
        checked = problems.join(variants, problems[key].eqNullSafe(variants[key]), "left")
        frames.append(checked.select(F.lit(table).alias("table_name"),
                                     problems[key].cast("bigint").alias("key_value"),
                                     "occurrences", (F.col("_variants") == 1).alias("identical")))
    return union_all(frames)


def foreign_key_check(t: MarketTables) -> DataFrame:
    """Rows and distinct values of each foreign key with no parent row."""
    frames = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        values = t[child].where(F.col(ccol).isNotNull()).groupBy(
            F.col(ccol).alias("_v")).agg(F.count(F.lit(1)).alias("_rows"))
        parents = t[parent].select(F.col(pcol).alias("_v")).distinct().withColumn(
            "_found", F.lit(1))
        checked = values.join(parents, "_v", "left").agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_rows"))), F.lit(0))
            .cast("bigint").alias("orphan_rows"),
            count_if(F.col("_found").isNull()).alias("orphan_keys"))
        frames.append(checked.select(F.lit(f"{child}.{ccol}").alias("child"),
                                     F.lit(f"{parent}.{pcol}").alias("parent"),
                                     "child_rows", "orphan_rows", "orphan_keys"))
    return union_all(frames)


def constraint_rules() -> list[tuple[str, str, str, int | None]]:
    """Every declared constraint as (table, column, rule, limit)."""
    rules = []
    for table, cols in TABLE_COLUMNS.items():
        for c in cols:
            if c.not_null:
                rules.append((table, c.name, "not_null", None))
            if c.max_length:
                rules.append((table, c.name, "max_length", c.max_length))
    for table, column in MONEY_COLUMNS:
        rules.append((table, column, "decimal_precision", 10))
    return rules


def violation(column: str, rule: str, limit: int | None) -> F.Column:
    c = F.col(column)
    if rule == "not_null":
        return c.isNull()
    if rule == "max_length":
        return F.char_length(c) > F.lit(limit)
    # decimal(10,2) holds at most 8 integer digits and 2 decimals.
    scaled = c.cast("decimal(38,10)")
    return c.isNotNull() & ((F.abs(scaled) >= F.lit(10 ** 8))
                            | (scaled != F.round(scaled, 2)))


def column_constraint_check(t: MarketTables) -> DataFrame:
    """Violations of NOT NULL, string length and decimal precision, one row per constraint."""
    frames = []
    by_table: dict[str, list] = {}
    for table, column, rule, limit in constraint_rules():
        by_table.setdefault(table, []).append((column, rule, limit))
    for table, rules in by_table.items():
        agg = t[table].agg(*[count_if(violation(c, r, lim)).alias(f"_{i}")
                             for i, (c, r, lim) in enumerate(rules)])
        rows = agg.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(r).alias("rule"), F.lit(lim).cast("int").alias("limit"),
                     F.col(f"_{i}").alias("violations"))
            for i, (c, r, lim) in enumerate(rules)])))
        frames.append(rows)
    return union_all(frames)


def tracking_coverage(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per event type: rows, distinct known users, and those users as a share of all users."""
    per_user = events.groupBy("event_type", "user_id").agg(F.count(F.lit(1)).alias("n"))
    known = users.select("user_id").distinct().withColumn("_known", F.lit(1))
    agg = per_user.join(known, "user_id", "left").groupBy("event_type").agg(
        F.sum("n").cast("bigint").alias("events"),
        count_if(F.col("_known").isNotNull()).alias("users"))
    total = users.agg(F.count(F.lit(1)).alias("_all"))
    return with_scalars(agg, total).select(
        "event_type", "events", "users", pct("users", "_all").alias("pct_of_users"))


def tracking_gaps(events: DataFrame, steps: list[str] = PRODUCT_STEPS) -> DataFrame:
    """Which of the expected product steps the clickstream logs at all."""
    counts = events.where(F.col("event_type").isin(steps)).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"))
    expected = counts.agg(*[
        F.coalesce(F.sum(F.when(F.col("event_type") == s, F.col("events"))), F.lit(0))
        .cast("bigint").alias(f"_{i}") for i, s in enumerate(steps)])
    rows = expected.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("step_no"), F.lit(s).alias("event_type"),
                 F.col(f"_{i}").alias("events")) for i, s in enumerate(steps)])))
    return rows.select(F.col("step_no").cast("int"), "event_type", "events",
                       (F.col("events") > 0).alias("logged"))


CONSISTENCY_CHECKS = [
    "events_without_user", "duplicate_registrations", "deals_on_cancelled_bookings",
    "booked_with_zero_views", "users_without_registration", "profile_before_registration",
    "discount_before_profile", "booking_before_listing", "deal_before_booking",
    "pet_profile_event_mismatch", "discount_event_mismatch", "discount_without_pet_profile",
    "booking_on_inactive_listing",
]


def consistency_audit(t: MarketTables) -> DataFrame:
    """Thirteen checks of the clickstream and entity tables against each other."""
    ev = t.clickstream_events
    users = t.users.select("user_id").distinct().withColumn("_user", F.lit(1))
    types = ["user_registered", "pet_profile_created", "partner_discount_used"]

    # The distinct count runs over registration rows only, and the earliest
    # times are a plain aggregation, so no row is expanded for the distinct count.
    regs = ev.where(F.col("event_type") == types[0]).groupBy("user_id").agg(
        F.count_distinct("event_id").alias("regs"))
    firsts = ev.where(F.col("event_type").isin(types)).groupBy("user_id").agg(
        F.min(F.when(F.col("event_type") == types[0], F.col("timestamp"))).alias("reg"),
        F.min(F.when(F.col("event_type") == types[1], F.col("timestamp"))).alias("prof"),
        F.min(F.when(F.col("event_type") == types[2], F.col("timestamp"))).alias("disc"))
    per_user_events = firsts.join(regs, "user_id", "left")
    owners = t.user_profiles.where(F.col("has_pet_profile") == F.lit(True)).select(
        "user_id").distinct().withColumn("_owner", F.lit(1))
    discounts = t.partner_discounts.select("user_id").distinct().withColumn("_disc_row", F.lit(1))
    per_user = (users.join(per_user_events, "user_id", "left")
                .join(owners, "user_id", "left").join(discounts, "user_id", "left"))
    user_checks = per_user.agg(
        count_if(F.col("regs") > 1).alias("duplicate_registrations"),
        count_if(F.coalesce(F.col("regs"), F.lit(0)) == 0).alias("users_without_registration"),
        count_if(F.col("prof") < F.col("reg")).alias("profile_before_registration"),
        count_if(F.col("disc") < F.col("prof")).alias("discount_before_profile"),
        count_if(F.col("_owner").isNotNull() != F.col("prof").isNotNull()).alias(
            "pet_profile_event_mismatch"),
        count_if(F.col("_disc_row").isNotNull() != F.col("disc").isNotNull()).alias(
            "discount_event_mismatch"),
        count_if(F.col("_disc_row").isNotNull() & F.col("_owner").isNull()).alias(
            "discount_without_pet_profile"))

    orphans = ev.join(users, "user_id", "left_anti").agg(
        F.count_distinct("event_id").alias("events_without_user"))

    bookings = t.view_bookings.select("booking_id", "listing_id", "booked_at", "status")
    listings = t.listings.select("listing_id", "created_at", "status", "view_count")
    booked = bookings.join(listings.withColumnRenamed("status", "listing_status"), "listing_id")
    booking_checks = booked.agg(
        count_if(F.col("booked_at") < F.col("created_at")).alias("booking_before_listing"),
        count_if(F.col("listing_status") == "inactive").alias("booking_on_inactive_listing"))
    zero_views = listings.where(F.col("view_count") == 0).join(
        bookings.select("listing_id"), "listing_id", "left_semi").agg(
        F.count(F.lit(1)).alias("booked_with_zero_views"))
    deal_checks = t.deals.select("booking_id", "closed_at").join(bookings, "booking_id").agg(
        count_if(F.col("status") == "cancelled").alias("deals_on_cancelled_bookings"),
        count_if(F.col("closed_at") < F.col("booked_at")).alias("deal_before_booking"))

    allc = reduce(side_by_side, [orphans, user_checks, deal_checks, zero_views, booking_checks])
    rows = allc.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("check_no"), F.lit(name).alias("check_name"),
                 F.col(name).cast("bigint").alias("violations"))
        for i, name in enumerate(CONSISTENCY_CHECKS)])))
    return rows.select(F.col("check_no").cast("int"), "check_name", "violations")
