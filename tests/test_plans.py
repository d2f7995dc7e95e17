"""Plan shape: no Python in the hot path, no pairwise joins, pruned scans."""

from __future__ import annotations

import pytest

from bazaarlens import jobs

LAZY = [
    "demand_funnel", "booking_outcomes", "promotion_effect", "category_demand",
    "conversion_by_views", "time_to_booking", "cancellation_by_segment", "promotion_roi_by_type",
    "self_bookings", "newest_listings_per_city", "buyer_activity", "seller_scorecard",
    "duplicate_copies", "duplicate_clusters", "catalog_score", "catalog_problems",
    "moderation_vs_duplicates", "moderation_backlog", "stale_listings", "duplicate_user_emails",
    "price_outliers_by_category", "near_duplicate_descriptions", "city_liquidity", "time_to_deal",
    "dead_share", "city_category_liquidity", "segment_spread", "market_comparison",
    "gmv_per_user", "revenue_sources", "take_rate", "revenue_mix", "realized_take_rate",
    "market_conversion_ztest", "top_sellers_by_gmv", "seller_gmv_concentration",
    "daily_marketplace_metrics", "user_journey", "onboarding_funnel", "funnel_long",
    "discount_by_pet_type", "activity_by_profile", "onboarding_ztest", "funnel_dropoff",
    "ordered_onboarding_funnel", "onboarding_funnel_by_cohort", "step_time_to_convert",
    "partner_discount_usage", "join_fanout_check", "registration_audit", "chronology_check",
    "deals_on_cancelled", "event_types", "primary_key_check", "foreign_key_check",
    "column_constraint_check", "tracking_coverage", "tracking_gaps", "consistency_audit",
    "deal_amount_histogram", "deal_price_correlation", "approx_price_quantiles",
    "approx_distinct_users_daily", "buyer_repeat_rate", "promotion_uplift_by_category",
    "weekly_listing_liquidity", "category_spread_by_city", "seller_cohort_retention",
    "booking_to_deal_time",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def physical(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_python_or_pairwise_joins(spark, data_dir, name):
    plan = physical(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = physical(jobs.demand_funnel(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    listing_scan = [s for s in scans if "listing_id" in s and "view_count" in s][0]
    assert "title" not in listing_scan and "description" not in listing_scan


def test_top_n_per_city_is_limited_before_the_shuffle(spark, data_dir):
    df = jobs.newest_listings_per_city(spark, f"{data_dir}/sf0.001")
    assert "WindowGroupLimit" in physical(df)
