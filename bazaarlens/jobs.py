"""One job per named result: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the snapshot as ``{name}.parquet`` files. Jobs that
write tables (facts, summaries, ingest, loads, upserts, stream sinks) keep
them in a folder derived from the input folder under ``spark.checkpoint.dir``
(see ``bazaarlens.session.work_path``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.operators import (
    catalog, events, facts, funnels, graph, likelihood, liquidity, promotions, quality, revenue,
    search, segments, sessions, similarity, stats, winback,
)
from bazaarlens.plans import study
from bazaarlens.session import work_path
from bazaarlens.sources import ingest, load
from bazaarlens.sources.schema import schema_of
from bazaarlens.sources.tables import (
    MarketTables, read_with_stored_money, snapshot_id, table_files,
)
from bazaarlens.streaming import streams


def _t(spark: SparkSession, tables_dir: str) -> MarketTables:
    return MarketTables(spark, tables_dir)


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- catalog ----------------------------------------------------------------------

def duplicate_copies(spark, tables_dir):
    return catalog.duplicate_copies(_t(spark, tables_dir).listings)


def duplicate_clusters(spark, tables_dir):
    return catalog.duplicate_clusters(_t(spark, tables_dir).listings)


def catalog_score(spark, tables_dir):
    return catalog.catalog_score(_t(spark, tables_dir))


def catalog_problems(spark, tables_dir):
    return catalog.catalog_problems(catalog.catalog_score(_t(spark, tables_dir)))


def moderation_vs_duplicates(spark, tables_dir):
    return catalog.moderation_vs_duplicates(_t(spark, tables_dir))


def moderation_backlog(spark, tables_dir):
    return catalog.moderation_backlog(_t(spark, tables_dir).listing_moderation_logs)


def stale_listings(spark, tables_dir):
    return catalog.stale_listings(_t(spark, tables_dir))


def duplicate_groups_connected(spark, tables_dir):
    return graph.duplicate_groups_connected(_t(spark, tables_dir).listings)


def near_duplicate_descriptions(spark, tables_dir):
    return similarity.near_duplicate_descriptions(_t(spark, tables_dir).listings)


def duplicate_user_emails(spark, tables_dir):
    return catalog.duplicate_user_emails(_t(spark, tables_dir).users)


def price_outliers_by_category(spark, tables_dir):
    return catalog.price_outliers_by_category(_t(spark, tables_dir).listings)


def search_index(spark, tables_dir):
    path = work_path(spark, "search", tables_dir, "listings")
    return search.write_search_index(spark, _t(spark, tables_dir).listings, path)


# --- demand -----------------------------------------------------------------------

def demand_funnel(spark, tables_dir):
    return funnels.demand_funnel(_t(spark, tables_dir))


def booking_outcomes(spark, tables_dir):
    return funnels.booking_outcomes(_t(spark, tables_dir))


def promotion_effect(spark, tables_dir):
    return segments.promotion_effect(_t(spark, tables_dir))


def category_demand(spark, tables_dir):
    return segments.category_demand(_t(spark, tables_dir))


def conversion_by_views(spark, tables_dir):
    return segments.conversion_by_views(_t(spark, tables_dir))


def time_to_booking(spark, tables_dir):
    return segments.time_to_booking(_t(spark, tables_dir))


def cancellation_by_segment(spark, tables_dir):
    return segments.cancellation_by_segment(_t(spark, tables_dir))


def promotion_roi_by_type(spark, tables_dir):
    return segments.promotion_roi_by_type(_t(spark, tables_dir))


def self_bookings(spark, tables_dir):
    return segments.self_bookings(_t(spark, tables_dir))


def newest_listings_per_city(spark, tables_dir):
    return segments.newest_listings_per_city(_t(spark, tables_dir))


def buyer_activity(spark, tables_dir):
    return segments.buyer_activity(_t(spark, tables_dir))


def seller_scorecard(spark, tables_dir):
    return segments.seller_scorecard(_t(spark, tables_dir))


def buyer_repeat_rate(spark, tables_dir):
    return segments.buyer_repeat_rate(_t(spark, tables_dir))


def seller_cohort_retention(spark, tables_dir):
    return segments.seller_cohort_retention(_t(spark, tables_dir))


def promotion_uplift_by_category(spark, tables_dir):
    return segments.promotion_uplift_by_category(_t(spark, tables_dir))


def cancelled_booking_alternatives(spark, tables_dir):
    return winback.cancelled_booking_alternatives(_t(spark, tables_dir))


def booking_paths(spark, tables_dir):
    t = _t(spark, tables_dir)
    return sessions.booking_paths(t.view_bookings, t.clickstream_events)


# --- ingest, facts and state ----------------------------------------------------------

def ingest_marketplace_tables(spark, tables_dir):
    out = work_path(spark, "ingest", tables_dir)
    return ingest.ingest_marketplace_tables(spark, _t(spark, tables_dir), out)


def load_tables_append(spark, tables_dir):
    staged = work_path(spark, "ingest", tables_dir)
    ingest.ingest_marketplace_tables(spark, _t(spark, tables_dir), staged)
    conformed = ingest.conformed_tables(spark, staged)
    target = work_path(spark, "warehouse", tables_dir)
    load_id = "snapshot-" + snapshot_id(spark, tables_dir)
    return load.load_tables_append(spark, conformed, target, load_id)


def marketplace_study_run(spark, tables_dir):
    out = work_path(spark, "study", tables_dir)
    return study.marketplace_study_run(spark, _t(spark, tables_dir), out)


def listing_deal_fact(spark, tables_dir):
    path = work_path(spark, "facts", tables_dir, "listing_deal_fact")
    return _written(spark, facts.listing_deal_fact(_t(spark, tables_dir)), path)


def listing_summary(spark, tables_dir):
    path = work_path(spark, "facts", tables_dir, "listing_summary")
    return _written(spark, facts.listing_summary(_t(spark, tables_dir)), path)


def user_summary(spark, tables_dir):
    path = work_path(spark, "facts", tables_dir, "user_summary")
    return _written(spark, facts.user_summary(_t(spark, tables_dir)), path)


def rebuild_event_log(spark, tables_dir):
    path = work_path(spark, "facts", tables_dir, "rebuilt_event_log")
    return _written(spark, events.rebuild_event_log(_t(spark, tables_dir)), path)


def latest_profile_per_user(spark, tables_dir):
    t = _t(spark, tables_dir)
    target = work_path(spark, "current", tables_dir, "profiles")
    schema = schema_of("user_profiles")
    ordered = ["user_id", "profile_id", "has_pet_profile", "pet_type", "pet_name", "updated_at"]
    merged = events.merge_latest(spark, t.user_profiles, target, "user_id",
                                 events.profile_order(), schema)
    return merged.select(*ordered)


def upsert_clickstream_events(spark, tables_dir):
    t = _t(spark, tables_dir)
    target = work_path(spark, "current", tables_dir, "clickstream_events")
    return events.merge_latest(spark, t.clickstream_events, target, "event_id",
                               events.event_order(), schema_of("clickstream_events"))


def backfill_money_events(spark, tables_dir):
    target = work_path(spark, "current", tables_dir, "completed_events")
    return events.backfill_money_events(spark, _t(spark, tables_dir), target)


def user_sessions(spark, tables_dir):
    return sessions.user_sessions(_t(spark, tables_dir).clickstream_events)


# --- promotions and predictions -----------------------------------------------------

def promotion_timing_effect(spark, tables_dir):
    return promotions.promotion_timing_effect(_t(spark, tables_dir))


def promotion_uplift_matched(spark, tables_dir):
    return promotions.promotion_uplift_matched(_t(spark, tables_dir))


def promotion_repurchase(spark, tables_dir):
    return promotions.promotion_repurchase(_t(spark, tables_dir))


def deal_likelihood(spark, tables_dir):
    model = work_path(spark, "models", tables_dir, "deal_likelihood")
    return likelihood.deal_likelihood(_t(spark, tables_dir), model)


# --- liquidity --------------------------------------------------------------------

def city_liquidity(spark, tables_dir):
    return liquidity.city_liquidity(_t(spark, tables_dir))


def time_to_deal(spark, tables_dir):
    return liquidity.time_to_deal(_t(spark, tables_dir))


def dead_share(spark, tables_dir):
    return liquidity.dead_share(_t(spark, tables_dir))


def city_category_liquidity(spark, tables_dir):
    return liquidity.city_category_liquidity(_t(spark, tables_dir))


def segment_spread(spark, tables_dir):
    return liquidity.city_spread(_t(spark, tables_dir))


def booking_to_deal_time(spark, tables_dir):
    return liquidity.booking_to_deal_time(_t(spark, tables_dir))


def category_spread_by_city(spark, tables_dir):
    return liquidity.category_spread_by_city(_t(spark, tables_dir))


def weekly_listing_liquidity(spark, tables_dir):
    return liquidity.weekly_listing_liquidity(_t(spark, tables_dir))


def listing_survival(spark, tables_dir):
    return liquidity.listing_survival(_t(spark, tables_dir))


def liquidity_difference_tests(spark, tables_dir):
    return liquidity.liquidity_difference_tests(_t(spark, tables_dir))


def trade_graph_components(spark, tables_dir):
    t = _t(spark, tables_dir)
    return graph.trade_graph_components(t.view_bookings, t.listings)


# --- markets and money ------------------------------------------------------------------

def market_comparison(spark, tables_dir):
    return revenue.market_comparison(_t(spark, tables_dir))


def gmv_per_user(spark, tables_dir):
    return facts.gmv_per_user(_t(spark, tables_dir))


def revenue_sources(spark, tables_dir):
    return revenue.revenue_sources(_t(spark, tables_dir))


def take_rate(spark, tables_dir):
    return revenue.take_rate(_t(spark, tables_dir))


def revenue_mix(spark, tables_dir):
    return revenue.revenue_mix(_t(spark, tables_dir))


def realized_take_rate(spark, tables_dir):
    return revenue.realized_take_rate(_t(spark, tables_dir))


def market_conversion_ztest(spark, tables_dir):
    return revenue.market_conversion_ztest(_t(spark, tables_dir))


def top_sellers_by_gmv(spark, tables_dir):
    return revenue.top_sellers_by_gmv(_t(spark, tables_dir))


def seller_gmv_concentration(spark, tables_dir):
    return revenue.seller_gmv_concentration(_t(spark, tables_dir))


def daily_marketplace_metrics(spark, tables_dir):
    return revenue.daily_marketplace_metrics(_t(spark, tables_dir))


def lifetime_revenue(spark, tables_dir):
    return revenue.lifetime_revenue(_t(spark, tables_dir))


# --- onboarding ---------------------------------------------------------------------

def user_journey(spark, tables_dir):
    t = _t(spark, tables_dir)
    return funnels.user_journey(t.users, t.clickstream_events)


def onboarding_funnel(spark, tables_dir):
    return funnels.onboarding_funnel(user_journey(spark, tables_dir))


def funnel_long(spark, tables_dir):
    return funnels.funnel_long(onboarding_funnel(spark, tables_dir))


def discount_by_pet_type(spark, tables_dir):
    return segments.discount_by_pet_type(_t(spark, tables_dir))


def activity_by_profile(spark, tables_dir):
    return segments.activity_by_profile(_t(spark, tables_dir))


def onboarding_ztest(spark, tables_dir):
    return study.onboarding_ztest(user_journey(spark, tables_dir))


def funnel_dropoff(spark, tables_dir):
    return funnels.funnel_dropoff(user_journey(spark, tables_dir))


def ordered_onboarding_funnel(spark, tables_dir):
    t = _t(spark, tables_dir)
    return funnels.ordered_onboarding_funnel(t.users, t.clickstream_events)


def onboarding_funnel_by_cohort(spark, tables_dir):
    t = _t(spark, tables_dir)
    return funnels.onboarding_funnel_by_cohort(t.users, t.clickstream_events)


def step_time_to_convert(spark, tables_dir):
    t = _t(spark, tables_dir)
    return funnels.step_time_to_convert(t.users, t.clickstream_events)


def partner_discount_usage(spark, tables_dir):
    return segments.partner_discount_usage(_t(spark, tables_dir))


# --- quality ----------------------------------------------------------------------

def join_fanout_check(spark, tables_dir):
    return quality.join_fanout_check(_t(spark, tables_dir))


def registration_audit(spark, tables_dir):
    t = _t(spark, tables_dir)
    return quality.registration_audit(t.users, t.clickstream_events)


def chronology_check(spark, tables_dir):
    return quality.chronology_check(_t(spark, tables_dir))


def deals_on_cancelled(spark, tables_dir):
    return quality.deals_on_cancelled(_t(spark, tables_dir))


def event_types(spark, tables_dir):
    return quality.event_types(_t(spark, tables_dir).clickstream_events)


def primary_key_check(spark, tables_dir):
    return quality.primary_key_check(_t(spark, tables_dir))


def foreign_key_check(spark, tables_dir):
    return quality.foreign_key_check(_t(spark, tables_dir))


def column_constraint_check(spark, tables_dir):
    as_stored = {name: read_with_stored_money(spark, tables_dir, name) for name in MarketTables.names}
    return quality.column_constraint_check(MarketTables.of(spark, **as_stored))


def tracking_coverage(spark, tables_dir):
    t = _t(spark, tables_dir)
    return quality.tracking_coverage(t.clickstream_events, t.users)


def tracking_gaps(spark, tables_dir):
    return quality.tracking_gaps(_t(spark, tables_dir).clickstream_events)


def consistency_audit(spark, tables_dir):
    return quality.consistency_audit(_t(spark, tables_dir))


# --- statistics ---------------------------------------------------------------------

def bootstrap_replicates(spark, tables_dir):
    return study.bootstrap_gmv_replicates(_t(spark, tables_dir))


def bootstrap_interval(spark, tables_dir):
    return study.bootstrap_gmv_interval(_t(spark, tables_dir))


def deal_amount_histogram(spark, tables_dir):
    return stats.histogram(_t(spark, tables_dir).deals, "deal_amount")


def deal_price_correlation(spark, tables_dir):
    return stats.correlation(study.deal_price_pairs(_t(spark, tables_dir)), "deal_amount", "price")


def approx_price_quantiles(spark, tables_dir):
    q = stats.approx_quantiles(_t(spark, tables_dir).listings, ["category_id"], "price",
                               {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return q.select("category_id", F.col("n").alias("listings"), "p50", "p90", "p99")


def approx_distinct_users_daily(spark, tables_dir):
    return stats.daily_events_and_users(_t(spark, tables_dir).clickstream_events)


# --- streams ------------------------------------------------------------------------

def _stream_paths(spark, name, tables_dir, table="clickstream_events"):
    """Sink and checkpoint, which are kept while files are only added to the table."""
    base = work_path(spark, "streams", tables_dir, name)
    start = streams.current_start(spark, f"{base}/files-read", table_files(spark, tables_dir, table))
    return f"{base}/{start}/sink", f"{base}/{start}/checkpoint"


def stream_clickstream_ingest(spark, tables_dir):
    sink, ck = _stream_paths(spark, "clickstream_ingest", tables_dir)
    src = streams.read_table_stream(spark, tables_dir, "clickstream_events")
    return streams.stream_clickstream_ingest(spark, src, sink, ck)


def stream_hourly_event_counts(spark, tables_dir):
    sink, ck = _stream_paths(spark, "hourly_event_counts", tables_dir)
    src = streams.read_table_stream(spark, tables_dir, "clickstream_events")
    return streams.stream_hourly_event_counts(spark, src, sink, ck)


def stream_tracking_coverage(spark, tables_dir):
    sink, ck = _stream_paths(spark, "tracking_coverage", tables_dir)
    src = streams.read_table_stream(spark, tables_dir, "clickstream_events")
    return streams.stream_tracking_coverage(spark, src, _t(spark, tables_dir).users, sink, ck)


def stream_user_journey(spark, tables_dir):
    sink, ck = _stream_paths(spark, "user_journey", tables_dir)
    src = streams.read_table_stream(spark, tables_dir, "clickstream_events")
    return streams.stream_user_journey(spark, src, _t(spark, tables_dir).users, sink, ck)


def stream_moderation_backlog(spark, tables_dir):
    sink, ck = _stream_paths(spark, "moderation_backlog", tables_dir, "listing_moderation_logs")
    src = streams.read_table_stream(spark, tables_dir, "listing_moderation_logs")
    return streams.stream_moderation_backlog(spark, src, sink, ck)
