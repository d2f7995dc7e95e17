"""Rules of individual results on small made-up tables, and the published formulas."""

from __future__ import annotations

import numpy as np
import pytest

from bazaarlens import jobs
from bazaarlens.operators import catalog, facts, funnels, revenue
from bazaarlens.sources.schema import TABLE_COLUMNS

from tables import day, frames, money


def _listing(i, seller=1, title=None, status="active", views=1, created=0.0, price=10):
    return (i, seller, 1, 1, title or f"title {i}", None, money(price), day(created), status, views)


def test_150_equal_titles_give_149_copies(spark):
    rows = [_listing(i, seller=i % 144, title=("Cat Bed" if i % 2 else " cat  bed "),
                     created=i % 5) for i in range(1, 151)]
    rows.append(_listing(500, title="Other"))
    df = catalog.duplicate_copies(frames(spark, listings=rows).listings)
    assert df.where("is_copy").count() == 149
    kept = {r.kept_listing_id for r in df.where("title_norm = 'cat bed'").collect()}
    assert kept == {5}          # earliest created_at (day 0), then the smaller id
    clusters = catalog.duplicate_clusters(frames(spark, listings=rows).listings).collect()
    assert [(c.listings, c.copies, c.sellers) for c in clusters] == [(150, 149, 144)]


def test_stale_boundary_is_strictly_more_than_fourteen_days(spark):
    rows = [_listing(1, created=20), _listing(2, created=6), _listing(3, created=5.999),
            _listing(4, created=0, status="inactive"), _listing(5, created=0)]
    bookings = [(1, 5, 9, money(2.5), day(1), "cancelled")]
    t = frames(spark, listings=rows, view_bookings=bookings)
    assert {r.listing_id for r in catalog.stale_listings(t).collect()} == {3}
    scores = {r.listing_id: r.score for r in catalog.catalog_score(t).collect()}
    assert scores == {1: 100, 2: 100, 3: 85, 4: 75, 5: 100}


def test_gmv_counts_each_deal_once_despite_two_promotions(spark):
    listings = [_listing(1, seller=7), _listing(2, seller=8)]
    users = [(7, day(0), "UA", 1, None), (8, day(0), "PL", 1, None), (9, day(0), "PL", 1, None)]
    bookings = [(10, 1, 9, money(2.5), day(1), "confirmed"), (11, 1, 9, money(2.5), day(1), "cancelled")]
    deals = [(20, 10, money(100), day(2)), (21, 11, money(None), day(2))]
    promos = [(30, 1, "VIP", money(5), day(0)), (31, 1, "HIGHLIGHT", money(10), day(0))]
    t = frames(spark, listings=listings, users=users, view_bookings=bookings, deals=deals,
               listing_promotions=promos)
    gmv = {r.user_id: float(r.gmv) for r in facts.gmv_per_user(t).collect()}
    assert gmv == {7: 100.0, 8: 0.0, 9: 0.0}
    market = {r.country: (r.listings, r.deals, float(r.gmv), r.users)
              for r in revenue.market_comparison(t).collect()}
    assert market == {"UA": (1, 2, 100.0, 1), "PL": (1, 0, 0.0, 2)}
    fact = facts.listing_deal_fact(t)
    assert fact.count() == 5    # 2 bookings x 2 promotions for listing 1, and listing 2 alone


def test_published_take_rate_and_revenue_mix(spark):
    promos = [(1, 1, "VIP", money(5440), day(0))]
    bookings = [(i, 1, 1, money(2.5), day(0), "confirmed" if i <= 300 else "cancelled")
                for i in range(1, 661)]
    deals = [(1, 1, money(37384.54), day(1))]
    t = frames(spark, listing_promotions=promos, view_bookings=bookings, deals=deals)
    assert revenue.take_rate(t).collect()[0].take_rate_pct == 18.97
    real = revenue.realized_take_rate(t).collect()[0]
    assert (real.accrued_pct, real.realized_pct) == (18.97, 16.56)
    mix = {r.source: r.share_pct for r in revenue.revenue_mix(t).collect()}
    assert mix == {"promotions": 76.7, "booking_fees": 23.3, "total": 100.0}
    outcomes = funnels.booking_outcomes(t).collect()[0]
    assert outcomes.cancel_rate_pct == 54.55


def test_gini_and_top_share_match_brute_force(spark):
    rng = np.random.default_rng(1)
    amounts = np.round(np.where(rng.random(300) < 0.3, rng.gamma(1.5, 50, 300), 0), 2)
    amounts[:5] = 77.0                       # ties
    users = [(i, day(0), "UA", 1, None) for i in range(300)]
    listings = [_listing(1000 + i, seller=i) for i in range(300) if amounts[i] > 0]
    bookings = [(1000 + i, 1000 + i, 9999, None, day(1), "confirmed") for i in range(300) if amounts[i] > 0]
    deals = [(1000 + i, 1000 + i, money(float(amounts[i])), day(2)) for i in range(300) if amounts[i] > 0]
    t = frames(spark, users=users, listings=listings, view_bookings=bookings, deals=deals)
    row = revenue.seller_gmv_concentration(t).collect()[0]
    x = np.sort(amounts)
    n = len(x)
    gini = np.abs(x[:, None] - x[None, :]).sum() / (2 * n * n * x.mean())
    k = int(np.ceil(0.01 * (x > 0).sum()))
    top = np.sort(x[x > 0])[::-1][:k].sum() / x.sum() * 100
    assert row.gini == pytest.approx(gini, rel=1e-9)
    assert row.top1pct_share_pct == round(top, 2)
    assert row.sellers_with_gmv == int((x > 0).sum())


def test_tables_register_as_views_for_sql(spark, data_dir):
    from bazaarlens.sources.tables import MarketTables

    t = MarketTables(spark, f"{data_dir}/sf0.001")
    assert "listings" in t.register_views()
    n = spark.sql("SELECT count(*) FROM listings WHERE status = 'active'").collect()[0][0]
    assert n == t.listings.where("status = 'active'").count()


def test_amounts_too_wide_for_their_column_are_counted(spark, scratch):
    t = frames(spark)
    for name in TABLE_COLUMNS:
        rows = t[name]
        if name == "deals":
            rows = spark.sql("""SELECT deal_id, deal_id AS booking_id, CAST(amount AS decimal(14,3)) AS deal_amount,
                CAST(NULL AS timestamp_ntz) AS closed_at FROM VALUES (1L, '99999999.99'), (2L, '100000000'),
                (3L, '1.005'), (4L, '1.5'), (5L, NULL) AS v(deal_id, amount)""")
        rows.write.parquet(f"{scratch}/{name}.parquet")
    found = {(r.column_name, r.rule): r.violations for r in jobs.column_constraint_check(spark, scratch).collect()}
    assert found["deal_amount", "decimal_precision"] == 2 and found["price", "decimal_precision"] == 0
