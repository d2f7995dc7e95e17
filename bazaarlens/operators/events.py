"""Event logs and current-state tables: rebuild, latest row per key, upsert merges.

An upsert target is a Parquet table bucketed by a hash of its key into
``buckets`` partition folders. A merge reads only the target buckets that the
incoming rows touch, keeps the winning row per key, checkpoints the result to
cut the read-from-target lineage, and overwrites just those bucket folders
(dynamic partition overwrite). Merging the same rows again picks the same
winners, so re-runs change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.session import ensure_checkpoint_dir
from bazaarlens.sources.tables import MarketTables

BUCKET = "_bucket"


def rebuild_event_log(t: MarketTables) -> DataFrame:
    """The three onboarding events that complete tracking would have logged.

    Step 0 registration at registered_at; step 1 pet profile at the earliest
    updated_at of the user's pet-owner rows; step 2 discount at the earliest
    used_at. A step whose times are all null gives an event with null time.
    event_id = 3 * user_id + step.
    """
    users = t.users.select("user_id", "registered_at")
    profiles = t.user_profiles.where(F.col("has_pet_profile") == F.lit(True)).groupBy(
        "user_id").agg(F.min("updated_at").alias("ts")).join(
        users.select("user_id"), "user_id", "left_semi")
    discounts = t.partner_discounts.groupBy("user_id").agg(F.min("used_at").alias("ts")).join(
        users.select("user_id"), "user_id", "left_semi")
    steps = [
        users.select("user_id", F.lit(0).alias("step"), F.lit("user_registered").alias(
            "event_type"), F.col("registered_at").alias("timestamp")),
        profiles.select("user_id", F.lit(1), F.lit("pet_profile_created"), "ts"),
        discounts.select("user_id", F.lit(2), F.lit("partner_discount_used"), "ts"),
    ]
    union = steps[0].unionAll(steps[1]).unionAll(steps[2])
    return union.select((F.col("user_id") * 3 + F.col("step")).cast("bigint").alias("event_id"),
                        "user_id", "event_type", "timestamp")


def _columns(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else key


def latest_by_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """The row with the greatest ``order`` per key, as a partial ``max`` of a struct.

    A struct max aggregates map-side, so a key with very many rows is reduced
    before the shuffle, unlike a window that would hold all its rows in a task.
    """
    cols = df.columns
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       F.struct(*cols).alias("_row"))
    return df.groupBy(*_columns(key)).agg(F.max(ordered).alias("_m")).select("_m._row.*")


def profile_order() -> list[Column]:
    """Later profile rows first: greatest updated_at (null oldest), then profile_id."""
    return [F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("profile_id")]


def event_order() -> list[Column]:
    """Winning clickstream row among rows with one event_id: greatest (timestamp, type, user)."""
    return [F.col("timestamp"), F.col("event_type"), F.col("user_id")]


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One current profile row per user_id."""
    return latest_by_key(profiles, "user_id", profile_order()).select(
        "user_id", "profile_id", "has_pet_profile", "pet_type", "pet_name", "updated_at")


def _bucketed(df: DataFrame, key: str | list[str], buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*_columns(key)), F.lit(buckets)).cast("int"))


def _target_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def merge_latest(spark: SparkSession, incoming: DataFrame, target_path: str, key: str | list[str],
                 order: list[Column], schema: T.StructType, buckets: int = 64) -> DataFrame:
    """Upsert ``incoming`` into the keyed table at ``target_path``; return its content.

    For every key the row that is greatest by ``order`` wins, whether it was
    already in the target or arrives now, so the merge is idempotent and a
    subset of earlier input changes nothing.
    """
    ensure_checkpoint_dir(spark)
    cols = [f.name for f in schema.fields]
    incoming = _bucketed(incoming.select(*cols), key, buckets)
    if _target_exists(spark, target_path):
        current = spark.read.schema(
            T.StructType(schema.fields + [T.StructField(BUCKET, T.IntegerType())])
        ).parquet(target_path)
        touched = incoming.select(BUCKET).distinct()
        affected = current.join(touched, BUCKET, "left_semi")
        candidates = affected.unionByName(incoming)
    else:
        candidates = incoming
    merged = latest_by_key(candidates, key, order).checkpoint()
    # One task writes each bucket, so it doesn't fall into a file per task.
    (merged.repartition(buckets, BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(target_path))
    return spark.read.schema(schema).parquet(target_path).select(*cols)


# --- money events -------------------------------------------------------------------

EVENT_KEY = ["source", "source_id", "event_type"]
COMPLETED_LOG = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("source_id", T.LongType()),
    T.StructField("event_type", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("listing_id", T.LongType()), T.StructField("timestamp", T.TimestampNTZType())])


def money_events(t: MarketTables) -> DataFrame:
    """The events that tracking never recorded, from the tables that hold what happened.

    Listings are created and promoted by their seller; bookings are made and cancelled, and
    deals closed, by the buyer. No table holds the time of a cancellation. Events whose
    listing or booking is missing stay, without the columns that it would give.
    """
    def event(rows: DataFrame, source: str, key: str, kind: str, user: str, time: str | None) -> DataFrame:
        at = F.lit(None).cast("timestamp_ntz") if time is None else F.col(time)
        return rows.select(F.lit(source).alias("source"), F.col(key).alias("source_id"), F.lit(kind).alias("event_type"),
                           F.col(user).alias("user_id"), "listing_id", at.alias("timestamp"))

    sellers = t.listings.select("listing_id", "seller_id")
    buyers = t.view_bookings.select("booking_id", "buyer_id", "listing_id")
    cancelled = t.view_bookings.where(F.col("status") == "cancelled")
    return (event(t.listings, "listings", "listing_id", "listing_created", "seller_id", "created_at")
            .unionAll(event(t.listing_promotions.join(sellers, "listing_id", "left"), "listing_promotions", "promo_id",
                            "listing_promoted", "seller_id", "purchased_at"))
            .unionAll(event(t.view_bookings, "view_bookings", "booking_id", "booking_created", "buyer_id", "booked_at"))
            .unionAll(event(cancelled, "view_bookings", "booking_id", "booking_cancelled", "buyer_id", None))
            .unionAll(event(t.deals.join(buyers, "booking_id", "left"), "deals", "deal_id", "deal_closed",
                            "buyer_id", "closed_at")))


def backfill_money_events(spark: SparkSession, t: MarketTables, target_path: str) -> DataFrame:
    """Merge the clickstream and the money events into the completed log at ``target_path``.

    An event is known by the table it comes from, that row's id and its type, so a run
    over the same or newer tables adds no event twice. Where a later run knows a time or
    user that was missing, it is filled in.
    """
    tracked = latest_by_key(t.clickstream_events, "event_id", event_order()).select(
        F.lit("clickstream_events").alias("source"), F.col("event_id").alias("source_id"), "event_type", "user_id",
        F.lit(None).cast("bigint").alias("listing_id"), "timestamp")
    order = [F.col("timestamp"), F.col("user_id"), F.col("listing_id")]
    return merge_latest(spark, tracked.unionAll(money_events(t)), target_path, EVENT_KEY, order, COMPLETED_LOG)
