"""Search index: which listings hold a word, without inactive listings and repeated titles.

The index is a Parquet table in folders by a hash of the term, and each folder is sorted
by term. Looking a term up reads one folder, and within it only the row groups whose
range of terms holds it. A term that most listings have is spread over several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.functions.expr import NON_WORD_RUN
from bazaarlens.operators.catalog import mark_copies

SHELF = "shelf"
SHELVES = 64
INDEX = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("listing_id", T.LongType()),
    T.StructField("in_title", T.BooleanType()), T.StructField("occurrences", T.LongType()),
    T.StructField("listings_with_term", T.LongType())])


def _shelf(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(SHELVES)).cast("int")


def searchable_terms(listings: DataFrame) -> DataFrame:
    """One row per term and searchable listing, with where and how often it stands there.

    Searchable is the earliest active listing of each normalised title. Terms are runs of
    letters and decimal digits in lower case; a null title or description has none.
    """
    active = listings.where(F.col("status") == "active").select("listing_id", "created_at", "title", "description")
    found = mark_copies(active).where(~F.col("is_copy"))

    def terms(column: str, in_title: bool) -> DataFrame:
        pieces = F.explode(F.split(F.lower(column), NON_WORD_RUN)).alias("term")
        return found.select("listing_id", pieces, F.lit(in_title).alias("in_title"))
    counted = terms("title", True).unionAll(terms("description", False)).where(F.col("term") != "").groupBy(
        "term", "listing_id").agg(F.max("in_title").alias("in_title"), F.count(F.lit(1)).alias("occurrences"))
    return counted.join(counted.groupBy("term").agg(F.count(F.lit(1)).alias("listings_with_term")), "term")


def write_search_index(spark: SparkSession, listings: DataFrame, path: str) -> DataFrame:
    """Write the index of ``listings`` to ``path`` in place of the one there, and read it back."""
    (searchable_terms(listings).select(*INDEX.names, _shelf(F.col("term")).alias(SHELF))
     .repartitionByRange(SHELF, "term", "listing_id").sortWithinPartitions(SHELF, "term", "listing_id")
     .write.mode("overwrite").partitionBy(SHELF).parquet(path))
    return read_search_index(spark, path).select(*INDEX.names)


def read_search_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(T.StructType([*INDEX, T.StructField(SHELF, T.IntegerType())])).parquet(path)


def find_listings(spark: SparkSession, path: str, words: str) -> DataFrame:
    """Listings that hold every term of ``words``: those with more terms in the title come first,
    then those where the terms stand more often. Reads the folders of these terms alone."""
    asked = spark.range(1).select(F.array_distinct(F.filter(
        F.split(F.lower(F.lit(words)), NON_WORD_RUN), lambda t: t != "")).alias("terms")).first().terms
    shelves = [r[0] for r in spark.createDataFrame([(t,) for t in asked], "term string").select(
        _shelf(F.col("term"))).collect()]
    hits = read_search_index(spark, path).where(F.col(SHELF).isin(shelves) & F.col("term").isin(asked))
    return hits.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("terms"), F.count_if("in_title").alias("in_title"),
        F.sum("occurrences").alias("occurrences")).where(F.col("terms") == len(asked)).drop("terms").orderBy(
        F.desc("in_title"), F.desc("occurrences"), "listing_id")
