"""Winning back buyers whose booking was cancelled: similar listings that are still open.

The nearest prices are found without comparing bookings with listings, and without
gathering a city's whole category in one task. Open listings and asked prices are sorted
together and cut into blocks of about equal size. A booking is searched for in its own
block alone, which also gets the nearest listings of the other blocks of its place: a
short list suffices for every buyer (see ``_nearest``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.session import stored, tasks_for
from bazaarlens.sources.tables import MarketTables

PLACE = ["category_id", "city_id"]
#: Prices are below 10^8 in size with two decimals. Shifted by this many cents, they are
#: positive and have at most 35 bits.
SHIFT = 10 ** 10
PRICE_BITS = 35
OFFERS = "booking_id long, buyer_id long, listing_id long, cents_more long"


def _nearest(rows: DataFrame, keys: list[str], order: list[Column], wanted: int) -> DataFrame:
    """The first rows per key that ``wanted`` places can need, whoever the buyer is.

    A buyer sees neither the booked listing nor their own. With at most ``wanted`` + 1
    listings of each seller, twice as many in all leave enough to any buyer.
    """
    own = Window.partitionBy(*keys, "user_id").orderBy(*order)
    every = Window.partitionBy(*keys).orderBy(*order)
    few = rows.withColumn("_n", F.row_number().over(own)).where(F.col("_n") <= wanted + 1)
    return few.withColumn("_n", F.row_number().over(every)).where(F.col("_n") <= 2 * (wanted + 1)).drop("_n")


def _with_neighbours(blocks: DataFrame, wanted: int) -> DataFrame:
    """``blocks`` and, for places that lie in several, the nearest listings before and after each block."""
    parts = blocks.groupBy(*PLACE, "block").agg(F.bool_or("asked").alias("asked"))
    several = parts.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n")
    listings = blocks.where(~F.col("asked")).join(several, PLACE, "left_semi")
    searched = parts.where("asked").join(several, PLACE, "left_semi").select(*PLACE, F.col("block").alias("to"))
    for cents, lies_beyond in [(F.col("cents"), F.col("block") > F.col("to")), (-F.col("cents"), F.col("block") < F.col("to"))]:
        order = [cents, F.col("listing_id")]
        border = _nearest(listings, [*PLACE, "block"], order, wanted)
        beyond = _nearest(border.join(searched, PLACE).where(lies_beyond), [*PLACE, "to"], order, wanted)
        blocks = blocks.unionByName(beyond.drop("block").withColumnRenamed("to", "block"))
    return blocks


def _upwards(price: np.ndarray, listing: np.ndarray, user: np.ndarray, asked: np.ndarray, last: np.ndarray,
             wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of bookings, each with the row of one of the first ``wanted`` listings that its buyer may see.

    Listings are taken from the booking's ``price`` up to ``last``. The buyer's own are
    skipped a run at a time, so a booking takes few steps however many its buyer has.
    """
    booking, offers = np.flatnonzero(asked), np.flatnonzero(~asked)
    offers = offers[np.lexsort((listing[offers], price[offers]))]
    at, end = np.searchsorted(price[offers], price[booking]), np.searchsorted(price[offers], last[booking], "right")
    next_seller = np.flatnonzero(np.diff(user[offers])) + 1
    run_ends = np.append(next_seller, len(offers))
    missing, pairs = np.full(len(booking), wanted), [(booking[:0], offers[:0])]
    while len(booking):
        going = (at < end) & (missing > 0)
        booking, at, end, missing = booking[going], at[going], end[going], missing[going]
        offer = offers[at]
        own = user[offer] == user[booking]
        fits = ~own & (listing[offer] != listing[booking])
        pairs.append((booking[fits], offer[fits]))
        missing = missing - fits
        at = np.where(own, run_ends[np.searchsorted(next_seller, at, "right")], at + 1)
    bookings, found = zip(*pairs)
    return np.concatenate(bookings), np.concatenate(found)


def _search(batches: Iterator[pa.RecordBatch], wanted: int) -> Iterator[pa.RecordBatch]:
    """The nearest listings above and below each booking's price, in whole blocks."""
    batches = list(batches)
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    place = rows.select(["block", *PLACE]).to_pandas().groupby(["block", *PLACE]).ngroup().to_numpy() << PRICE_BITS
    cents, listing, user, asked = (rows[c].to_numpy() for c in ("cents", "listing_id", "user_id", "asked"))
    last = place + (1 << PRICE_BITS) - 1
    # Downwards, a booking starts a cent below its price: equal prices were found upwards.
    for price in (place + cents, place + 2 * SHIFT - cents + asked):
        booking, offer = _upwards(price, listing, user, asked, last, wanted)
        yield from pa.table({
            "booking_id": rows["booking_id"].take(pa.array(booking)), "buyer_id": user[booking],
            "listing_id": listing[offer], "cents_more": cents[offer] - cents[booking]}).to_batches(max_chunksize=1 << 16)


def cancelled_booking_alternatives(t: MarketTables, wanted: int = 5) -> DataFrame:
    """Per cancelled booking: the ``wanted`` open listings nearest in price, of the same
    category and city and not the buyer's own. Ties go to the smaller listing_id.

    Open is an active listing with a price and neither a confirmed booking nor a deal.
    """
    cents = (F.col("price") * 100).cast("bigint") + SHIFT
    priced = t.listings.dropna(subset=["price", "listing_id", *PLACE]).select(
        "listing_id", F.col("seller_id").alias("user_id"), "status", *PLACE, cents.alias("cents"))
    sold = t.view_bookings.join(t.deals.select("booking_id"), "booking_id", "left_semi").select("listing_id")
    taken = t.view_bookings.where(F.col("status") == "confirmed").select("listing_id").unionAll(sold).distinct()
    still_open = priced.where((F.col("status") == "active") & F.col("user_id").isNotNull()).drop("status").join(
        taken, "listing_id", "left_anti").withColumn("asked", F.lit(False))
    bookings = t.view_bookings.where((F.col("status") == "cancelled") & F.col("buyer_id").isNotNull()).select(
        "booking_id", F.col("buyer_id").alias("user_id"), "listing_id", F.lit(True).alias("asked")).join(
        priced.drop("user_id", "status"), "listing_id")

    # A booking comes before all listings of its price, so those follow it in its block and later ones.
    tasks = max(tasks_for(t.listings), tasks_for(t.view_bookings))
    blocks = stored(bookings.unionByName(still_open, allowMissingColumns=True).repartitionByRange(
        tasks, *PLACE, "cents", F.col("asked").desc(), "listing_id", "booking_id").withColumn(
        "block", F.spark_partition_id()), "price-blocks")
    offers = _with_neighbours(blocks, wanted).repartition(tasks, "block").mapInArrow(partial(_search, wanted=wanted), OFFERS)
    ranked = Window.partitionBy("booking_id").orderBy(F.abs("cents_more"), "listing_id")
    return offers.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= wanted).select(
        "booking_id", "rank", "buyer_id", "listing_id",
        (F.col("cents_more").cast("decimal(12,0)") / 100).cast("decimal(11,2)").alias("price_difference"))
