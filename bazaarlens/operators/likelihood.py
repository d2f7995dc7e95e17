"""How likely new listings are to end in a deal, learned from older ones."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.sources.tables import MarketTables

TRAITS = ["category", "city", "state", "price", "category_price", "views", "title", "description"]


def with_traits(listings: DataFrame) -> DataFrame:
    """Describe listings by their own columns alone; numbers become powers of two, nulls a value of their own."""
    def size(value: Column) -> Column:
        return F.coalesce(F.floor(F.log2(value.cast("double") + 1)).cast("string"), F.lit("none"))

    def name(column: str) -> Column:
        return F.coalesce(F.lower(F.col(column).cast("string")), F.lit("none"))
    return listings.withColumns({
        "category": name("category_id"), "city": name("city_id"), "state": name("status"), "price": size(F.col("price")),
        "category_price": F.concat_ws(" ", name("category_id"), size(F.col("price"))),
        "views": size(F.col("view_count")), "title": size(F.char_length("title")),
        "description": size(F.char_length("description"))})


def train(labelled: DataFrame, features: int = 1 << 14, prior: float = 300.0) -> PipelineModel:
    """Fit a logistic regression on listings with a 0/1 column ``label``.

    ``prior`` is the weight, in listings, of the assumption that traits don't matter; it
    keeps small tables from reading much into a few deals.
    """
    rows = with_traits(labelled).select("label", *TRAITS)
    return Pipeline(stages=[
        FeatureHasher(inputCols=TRAITS, categoricalCols=TRAITS, numFeatures=features, outputCol="features"),
        LogisticRegression(regParam=prior / max(1, labelled.count()), maxIter=50),
    ]).fit(rows)


def score(listings: DataFrame, model: PipelineModel, margin: float = 1e-6) -> DataFrame:
    """(listing_id, likelihood) for listings of any age; never null, 0 or 1."""
    scored = model.transform(with_traits(listings).select("listing_id", *TRAITS))
    likelihood = F.greatest(F.lit(margin), F.least(F.lit(1 - margin), vector_to_array("probability")[1]))
    return scored.select("listing_id", likelihood.alias("likelihood"))


def deal_likelihood(t: MarketTables, model_path: str, days: int = 14) -> DataFrame:
    """Learn from listings older than the last ``days``, save the model, and score the newer ones.

    Without older listings there is nothing to learn, and all get a likelihood of a half.
    """
    sold = t.view_bookings.join(t.deals.select("booking_id"), "booking_id", "left_semi").select("listing_id") \
        .distinct().withColumn("had_deal", F.lit(True))
    listings = t.listings.join(sold, "listing_id", "left").withColumn("had_deal", F.coalesce("had_deal", F.lit(False)))
    newest = t.listings.agg(F.max("created_at")).scalar()
    is_new = F.timestamp_diff("MICROSECOND", F.col("created_at"), newest) < days * 86_400_000_000
    older = listings.where(~is_new).withColumn("label", F.col("had_deal").cast("double"))
    new = listings.where(is_new)
    if older.isEmpty():
        return new.select("listing_id", "had_deal", F.lit(0.5).alias("likelihood"))
    model = train(older)
    model.write().overwrite().save(model_path)
    return new.select("listing_id", "had_deal").join(score(new, model), "listing_id")
