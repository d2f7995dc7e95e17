"""The search index, alternatives to cancelled bookings, and users, listings and sellers over time."""

from __future__ import annotations

import random
import re
from datetime import timedelta

from pyspark.sql import functions as F

from bazaarlens.operators import liquidity, promotions, revenue, search, sessions, winback

from tables import day, frames, money


def _listing(i, title="t", text=None, seller=1, price=10, status="active", created=0.0, category=1):
    return (i, seller, category, 1, title, text, money(price), day(created), status, 1)


def test_index_finds_words_in_whatever_case_and_is_replaced(spark, scratch):
    rows = [_listing(1, "Кішка, cat-food", "CAT food 2 go", created=2), _listing(2, " кішка,  CAT-food", created=1, status="inactive"),
            _listing(3, "кішка, cat-food ", created=3), _listing(4, "!!", None), _listing(5, "Dog", "not a cat")]
    path = scratch + "/index"
    got = search.write_search_index(spark, frames(spark, listings=rows).listings, path)
    assert {(r.term, r.listing_id): tuple(r)[2:] for r in got.collect()} == {
        ("кішка", 1): (True, 1, 1), ("cat", 1): (True, 2, 2), ("food", 1): (True, 2, 1), ("2", 1): (False, 1, 1),
        ("go", 1): (False, 1, 1), ("dog", 5): (True, 1, 1), ("not", 5): (False, 1, 1), ("a", 5): (False, 1, 1),
        ("cat", 5): (False, 1, 2)}
    assert [r.listing_id for r in search.find_listings(spark, path, "CAT").collect()] == [1, 5]
    assert [r.listing_id for r in search.find_listings(spark, path, "cat, Dog!").collect()] == [5]
    assert search.find_listings(spark, path, "parrot").count() == 0 == search.find_listings(spark, path, " - ").count()
    search.write_search_index(spark, frames(spark, listings=rows[4:]).listings, path)
    assert search.find_listings(spark, path, "food").count() == 0 and search.find_listings(spark, path, "cat").count() == 1


def test_a_lookup_reads_one_folder_of_the_index(spark, scratch):
    path = scratch + "/index"
    search.write_search_index(spark, frames(spark, listings=[
        _listing(i, f"word{i} common") for i in range(300)]).listings, path)
    plan = search.find_listings(spark, path, "word7")._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^]]*shelf#\d+ = \d+", plan) and "EqualTo(term,word7)" in plan
    assert search.find_listings(spark, path, "common").count() == 300


def test_alternatives_match_brute_force_where_buyers_own_most_near_listings(spark):
    dice = random.Random(3)
    # Seller 1 has most listings, in long runs of prices, and books in the same place.
    listings = [_listing(i, seller=1 if i % 9 else 2 + i % 4, price=dice.choice([5, 5.01, 7, i / 10, 40 + i // 100]))
                for i in range(600)] + [_listing(900, price=None), _listing(901, price=99999999.99), _listing(902, price=-3)]
    booked = [(i, dice.choice([*range(600), 900, 901, 902]), dice.choice([1, 1, 2, 3, 77]), None, day(1),
               dice.choice(["cancelled", "cancelled", "confirmed", None])) for i in range(150)]
    deals = [(i, i, money(1), day(2)) for i in range(0, 150, 7)]
    got = winback.cancelled_booking_alternatives(frames(spark, listings=listings, view_bookings=booked, deals=deals)).collect()

    taken = {b[1] for b in booked if b[5] == "confirmed" or b[0] % 7 == 0}
    by_id, want = {x[0]: x for x in listings}, []
    for booking, listing, buyer, _, _, status in booked:
        price = by_id[listing][6]
        if status == "cancelled" and price is not None:
            near = sorted((abs(x[6] - price), x[0]) for x in listings if x[6] is not None and x[0] not in taken
                          and x[1] != buyer and x[0] != listing)
            want += [(booking, n, buyer, i, by_id[i][6] - price) for n, (_, i) in enumerate(near[:5], 1)]
    assert sorted(map(tuple, got)) == want and len(want) > 300


def test_a_listing_is_searched_in_one_block_and_near_its_borders_alone(spark, monkeypatch):
    rows, with_neighbours = [], winback._with_neighbours

    def counted(blocks, wanted):
        found = with_neighbours(blocks, wanted)
        rows.extend([blocks.count(), found.count(), blocks.select("block").distinct().count()])
        return found
    monkeypatch.setattr(winback, "_with_neighbours", counted)
    listings = [_listing(i, seller=i, price=i) for i in range(2000)]
    booked = [(i, 10 * i, 5000, None, day(1), "cancelled") for i in range(200)]
    got = winback.cancelled_booking_alternatives(frames(spark, listings=listings, view_bookings=booked))
    assert got.count() == 1000
    in_blocks, searched, blocks = rows
    assert in_blocks == 2200 and blocks > 1 and searched <= in_blocks + 2 * 12 * blocks


def test_last_event_lies_strictly_before_the_booking_however_long(spark):
    at = day(30)
    events = [(1, 5, "app_opened", at - timedelta(days=20)), (2, 5, "listing_viewed", at), (2, 5, "listing_viewed", at),
              (4, 6, "search_performed", at - timedelta(hours=1)), (3, 6, "listing_viewed", at - timedelta(hours=1))]
    t = frames(spark, clickstream_events=events, view_bookings=[
        (1, 1, 5, None, at, "cancelled"), (2, 1, 5, None, at + timedelta(microseconds=1), None), (3, 1, 6, None, at, "confirmed"),
        (4, 1, 7, None, at, "cancelled"), (5, 1, 5, None, None, "cancelled")])
    got = {r.last_event: tuple(r)[1:] for r in sessions.booking_paths(t.view_bookings, t.clickstream_events).collect()}
    assert got == {"app_opened": (1, 1, 100.0, 480.0), "listing_viewed": (1, 0, 0.0, 1 / 3.6e9),
                   "search_performed": (1, 0, 0.0, 1.0), "(none)": (1, 1, 100.0, None)}


def test_waiting_share_of_a_case_worked_out_by_hand(spark):
    # Waits in days: 1 booked, 2 booked, 2 booked, 4 never booked, 10 never booked.
    listings = [_listing(i, created=c) for i, c in enumerate([0, 0, 0, 6, 0])] + [_listing(7), _listing(8, status="inactive", created=10)]
    booked = [(1, 0, 2, None, day(1.5), None), (2, 0, 2, None, day(5), None), (3, 1, 2, None, day(2), "cancelled"),
              (4, 2, 2, None, day(2.9), None), (5, 7, 2, None, None, None)]
    rows = liquidity.listing_survival(frames(spark, listings=listings, view_bookings=booked)).orderBy("day").collect()
    assert [tuple(r)[:4] for r in rows] == [(1, 1, 5, 1), (1, 2, 4, 2)]
    assert [round(r.share_waiting, 9) for r in rows] == [0.8, 0.4]
    assert liquidity.listing_survival(frames(spark)).count() == 0


def test_revenue_per_user_covers_unpaid_weeks_and_all_payments(spark):
    # day(4) is a Monday. The fee came before registration, so it doesn't count.
    t = frames(spark, users=[(1, day(4), "UA", 1, None), (2, day(10), "UA", 1, None), (3, day(30), "PL", 1, None)],
               listings=[_listing(1)], listing_promotions=[(1, 1, "VIP", money(5), day(4)), (2, 1, "VIP", money(2), day(18)),
                                                          (3, 1, "VIP", None, day(90)), (4, 9, "VIP", money(9), day(90))],
               view_bookings=[(1, 1, 2, money(3), day(9), "confirmed"), (2, 1, 2, money(3), day(90), "cancelled")])
    rows = revenue.lifetime_revenue(t).orderBy("week").collect()
    assert [(r.week, r.users, float(r.revenue), float(r.revenue_to_date), r.value_per_user, r.complete) for r in rows] == [
        (0, 2, 5.0, 5.0, 2.5, True), (1, 2, 0.0, 5.0, 2.5, False), (2, 2, 2.0, 7.0, 3.5, False)]
    assert revenue.lifetime_revenue(frames(spark)).count() == 0


def test_sellers_return_only_after_the_outcome_is_known(spark):
    promo = [(1, 1, "VIP", money(5), day(0)), (2, 1, "VIP", money(5), day(2.9)), (3, 2, "VIP", money(5), day(0)),
             (4, 2, "VIP", money(5), day(3)), (5, 3, "VIP", money(5), day(0.1)), (6, 4, "VIP", money(5), day(17)),
             (7, 1, "VIP", None, day(5))]
    t = frames(spark, listings=[_listing(i, seller=i) for i in range(1, 5)], listing_promotions=promo,
               view_bookings=[(1, 2, 9, None, day(0), None), (2, 1, 9, None, day(3), None)])
    got = promotions.promotion_repurchase(t).orderBy("brought_booking").collect()
    assert [tuple(r) for r in got] == [(False, 1, 0, 0.0), (True, 1, 1, 100.0)]
    assert promotions.promotion_repurchase(t.replace(view_bookings=t.view_bookings.where(F.lit(False)))).first().sellers == 2
