"""Visits, promotion effects, completed event logs, predictions and chi-square tests."""

from __future__ import annotations

import math
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from bazaarlens import jobs, session
from bazaarlens.operators import events, funnels, likelihood, liquidity, promotions, sessions, stats
from bazaarlens.sources.extracts import default_use, load_extracts

from tables import day, frames, money


def test_gaps_copies_and_hot_users(spark):
    start = day(0) + timedelta(hours=23, minutes=50)
    rows = [(1, 5, "search_performed", start), (1, 5, "search_performed", start),
            (2, 5, "listing_viewed", start + timedelta(minutes=30)),
            (3, 5, "app_opened", start + timedelta(minutes=60, microseconds=1)),
            (4, 6, "app_opened", start)]
    # A user who is never idle for half an hour has one visit over many days.
    rows += [(100 + i, 7, "listing_viewed", day(0) + timedelta(minutes=29 * i)) for i in range(500)]
    got = sessions.user_sessions(frames(spark, clickstream_events=rows).clickstream_events.repartition(5)).collect()
    assert sorted(tuple(r) for r in got) == [
        (5, start, start + timedelta(minutes=30), 2, 1, 1),
        (5, start + timedelta(minutes=60, microseconds=1), start + timedelta(minutes=60, microseconds=1), 1, 0, 0),
        (6, start, start, 1, 0, 0), (7, day(0), day(0) + timedelta(minutes=29 * 499), 500, 0, 500)]


def _listing(i, created=0.0, category=1, price=10, status="active", views=1):
    return (i, 1, category, 1, f"t{i}", None, money(price), day(created), status, views)


def test_bookings_around_a_promotion_of_a_hot_listing(spark):
    times = [(i, 1, 2, money(1), day(10) + timedelta(hours=i - 2000), "confirmed") for i in range(4000)]
    t = frames(spark, listings=[_listing(1), _listing(2, 9)], view_bookings=times, listing_promotions=[
        (1, 1, "VIP", money(5), day(10)), (2, 1, "VIP", None, day(500)), (3, 2, "VIP", money(5), day(10)),
        (4, 99, "VIP", money(5), day(10)), (5, 1, None, money(5), day(10))])
    assert [tuple(r) for r in promotions.promotion_timing_effect(t).collect()] == [("VIP", 3, 72, 72, 2, 72, 72, 1.0)]


def test_matched_uplift_of_a_case_worked_out_by_hand(spark):
    # Category 1: 2 promoted (1 booked), 4 others (1 booked). Category 2: 1 promoted (booked),
    # 2 others (none booked). Category 3 has promoted listings alone.
    kinds = [(1, True, True), (1, True, False), *[(1, False, i == 0) for i in range(4)],
             (2, True, True), (2, False, False), (2, False, False), (3, True, True)]
    t = frames(spark, listings=[_listing(i, category=c) for i, (c, _, _) in enumerate(kinds)],
               listing_promotions=[(i, i, "VIP", money(5), day(1)) for i, (_, p, _) in enumerate(kinds) if p],
               view_bookings=[(i, i, 2, money(1), day(2), None) for i, (_, _, b) in enumerate(kinds) if b])
    # Promoted: 2 of 3. Others: (2 * 25% + 1 * 0%) / 3.
    assert tuple(promotions.promotion_uplift_matched(t).first()) == (2, 3, 6, 1, 66.67, 16.67, 50.0)
    assert tuple(promotions.promotion_uplift_matched(frames(spark)).first()) == (0, 0, 0, 0, None, None, None)


def test_completed_log_takes_each_event_once(spark, scratch):
    t = frames(spark, listings=[_listing(1)], deals=[(1, 77, money(9), day(3))],
               clickstream_events=[(1, 4, "app_opened", day(1))] * 2,
               listing_promotions=[(1, 9, "VIP", money(5), None)],
               view_bookings=[(1, 1, 2, money(1), day(2), "cancelled")])
    first = events.backfill_money_events(spark, t, scratch + "/log")
    rows = sorted(first.collect(), key=str)
    assert len(rows) == 6 and {r.event_type for r in rows if r.timestamp is None} == {"booking_cancelled", "listing_promoted"}
    again = events.backfill_money_events(spark, t, scratch + "/log")
    assert sorted(again.collect(), key=str) == rows
    later = t.replace(view_bookings=frames(spark, view_bookings=[(77, 1, 8, money(1), day(2), None)]).view_bookings)
    found = {(r.event_type, r.source_id): r for r in events.backfill_money_events(spark, later, scratch + "/log").collect()}
    assert len(found) == 7 and found["deal_closed", 1].user_id == 8


@pytest.mark.parametrize(("degrees", "statistic", "chance"), [
    # Critical values from printed chi-square tables, and points with closed forms.
    (1, 3.841459, 0.05), (2, 5.991465, 0.05), (5, 15.08627, 0.01), (10, 18.30704, 0.05), (30, 43.77297, 0.05),
    (47, 64.00111, 0.05), (100, 149.4493, 0.001), (2, 3.0, math.exp(-1.5)), (1, 1.0, math.erfc(math.sqrt(0.5))),
    (1, 0.0, 1.0), (3, 5000.0, 0.0)])
def test_chi_square_tail_matches_published_tables(spark, degrees, statistic, chance):
    got = spark.range(1).select(stats.chi_square_tail(F.lit(statistic), F.lit(degrees))).first()[0]
    assert got == pytest.approx(chance, abs=5e-7)


def test_liquidity_differs_only_where_it_should(spark):
    # 20 of 40 against 10 of 40 sold: chi-square = 80 (20 * 30 - 20 * 10)^2 / (40 * 40 * 30 * 50) = 5.3333.
    listings = [_listing(i, category=1 + i // 40) for i in range(80)]
    sold = [*range(20), *range(40, 50)]
    t = frames(spark, listings=listings, users=[(1, day(0), "UA", 1, None)],
               view_bookings=[(i, i, 2, money(1), day(2), None) for i in sold], deals=[(i, i, money(1), day(3)) for i in sold])
    got = {r.cut: r for r in liquidity.liquidity_difference_tests(t).collect()}
    assert got["category"].chi_square == pytest.approx(16 / 3) and got["category"].differs
    assert got["category"].p_value == pytest.approx(math.erfc(math.sqrt(8 / 3)), abs=1e-6)
    assert all(got[c].segments == 1 and got[c].p_value is None for c in ("country", "city", "promotion"))


def test_predictions_beat_a_constant_and_survive_odd_listings(spark, data_dir, scratch):
    scored = jobs.deal_likelihood(spark, f"{data_dir}/sf0.01").cache()
    p, y = F.col("likelihood"), F.col("had_deal").cast("double")

    def loss(p):
        return F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))
    older = spark.read.parquet(f"{data_dir}/sf0.01/listings.parquet").join(scored, "listing_id", "left_anti")
    bookings, deals = (spark.read.parquet(f"{data_dir}/sf0.01/{n}.parquet") for n in ("view_bookings", "deals"))
    sold = bookings.join(deals, "booking_id", "left_semi")
    share = F.lit(older.join(sold, "listing_id", "left_semi").count() / older.count())
    ours, constant, n = scored.agg(loss(p), loss(share), F.count(F.lit(1))).first()
    assert n > 1000 and ours < constant
    t = frames(spark, listings=[*[_listing(i, category=i % 3) for i in range(50)], (90, 1, 77, 88, "x", None, None, day(40), None, None)],
               view_bookings=[(i, i, 2, money(1), day(2), None) for i in range(0, 50, 3)], deals=[(i, i, None, None) for i in range(0, 50, 3)])
    row, = likelihood.deal_likelihood(t, scratch + "/model").collect()
    assert row.listing_id == 90 and 0 < row.likelihood < 1 and row.had_deal is False
    new = t.replace(listings=t.listings.where("listing_id = 90"))
    assert likelihood.deal_likelihood(new, scratch + "/none").first().likelihood == 0.5


def test_defaults_fill_only_absent_columns(spark, scratch):
    rows = frames(spark, listings=[_listing(1, views=None), _listing(2, views=0), _listing(3)]).listings
    paths = {"older": scratch + "/older", "current": scratch + "/current"}
    rows.where("listing_id = 3").drop("view_count", "description").withColumn("extra", F.lit(1)).write.parquet(paths["older"])
    rows.where("listing_id < 3").write.parquet(paths["current"])
    for _ in range(2):
        loaded = load_extracts(spark, paths, "listings", scratch + "/loaded")
        assert {r.listing_id: r.view_count for r in loaded.collect()} == {1: None, 2: 0, 3: 0}
        assert tuple(default_use(loaded, paths, "listings", "view_count").first()) == ("listings", "view_count", 3, 1, 2, 1)


def test_visits_of_larger_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    assert session.tasks_for(spark.range(100_000), most=1_000) == 101
    monkeypatch.setattr(sessions, "tasks_for", lambda rows: 37)
    result = sessions.user_sessions(frames(spark).clickstream_events)
    assert re.search(r"hashpartitioning\(user_id#\w+, 37\)", result._jdf.queryExecution().toString())


def test_funnels_of_larger_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(funnels, "tasks_for", lambda rows: 37)
    t = frames(spark)
    result = funnels.ordered_onboarding_funnel(t.users, t.clickstream_events)
    assert re.search(r"hashpartitioning\(user_id#\w+, 37\)", result._jdf.queryExecution().toString())
