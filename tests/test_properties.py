"""Properties: results do not depend on partitioning; the copy law holds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bazaarlens.operators import catalog, facts, liquidity, revenue
from bazaarlens.sources.tables import MarketTables

from helpers import assert_same_rows

OPERATORS = {
    "market_comparison": revenue.market_comparison,
    "seller_gmv_concentration": revenue.seller_gmv_concentration,
    "city_liquidity": liquidity.city_liquidity,
    "time_to_deal": liquidity.time_to_deal,
    "catalog_score": catalog.catalog_score,
    "listing_summary": facts.listing_summary,
}


def _reshuffled(t: MarketTables, spark) -> MarketTables:
    frames = {n: t[n].repartition(7, F.rand(3)) for n in MarketTables.names}
    return MarketTables.of(spark, **frames)


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_results_survive_repartitioning(spark, data_dir, name):
    t = MarketTables(spark, f"{data_dir}/odd")
    one = MarketTables.of(spark, **{n: t[n].coalesce(1) for n in MarketTables.names})
    assert_same_rows(OPERATORS[name](_reshuffled(t, spark)).collect(),
                     OPERATORS[name](one).collect())


def test_copies_equal_listings_minus_distinct_titles(spark, data_dir):
    listings = MarketTables(spark, f"{data_dir}/odd").listings
    marked = catalog.duplicate_copies(listings)
    copies = marked.where("is_copy").count()
    assert copies == listings.count() - marked.select("title_norm").distinct().count()
