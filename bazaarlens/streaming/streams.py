"""Structured Streaming jobs over the clickstream and the moderation log.

Sources are file streams read with the declared schema. Times in the tables
are wall-clock ``timestamp_ntz``; watermarks need an instant, so each stream
derives ``event_time`` as the wall clock read as UTC, independent of the
session time zone, and converts window starts back to wall clock.

The event table keeps the ids of all events ever seen as state, so copies are known
however late they come. The user journey is a table keyed by user, into which every
micro-batch is merged. Other stateful results are kept in a keyed changelog: every micro-batch writes its
updated rows into its own ``_batch`` partition (dynamic partition overwrite,
so a replayed batch replaces itself), and the current table is the row of
the latest batch per key. Together with the checkpoint, a restart at any
point neither loses nor double counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.functions.expr import pct
from bazaarlens.operators.catalog import backlog_percentages
from bazaarlens.operators.events import merge_latest
from bazaarlens.operators.funnels import ONBOARDING_STEPS
from bazaarlens.operators.stats import with_scalars
from bazaarlens.sources.schema import schema_of

BATCH = "_batch"
# Rows may arrive up to three days behind the latest time seen; the watermark
# keeps a margin beyond that so none of them is dropped.
DEFAULT_LATENESS = "4 days"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_to_instant(c: Column) -> Column:
    """A wall-clock timestamp_ntz as the instant of that wall clock in UTC."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), c))


def instant_to_wall(c: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())


def read_table_stream(spark: SparkSession, folder: str, table: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table.

    The table is a folder of part files, ``{folder}/{table}.parquet`` or
    ``{folder}/{table}``, or a single file ``{folder}/{table}.parquet``.
    """
    reader = spark.readStream.schema(schema_of(table))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder = folder.rstrip("/")
    for parts in (f"{folder}/{table}.parquet", f"{folder}/{table}"):
        if _is_dir(spark, parts):
            return reader.parquet(parts)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def current_start(spark: SparkSession, log: str, files: list[str]) -> int:
    """Number of the start to go on from: a new one if files that were read are gone or changed.

    ``log`` is a small table of the files seen by each start; files that were added since
    are entered, and the stream reads them alone.
    """
    schema = "start int, file string"
    seen = spark.read.schema(schema).parquet(log).collect() if _is_dir(spark, log) else []
    start = max((row.start for row in seen), default=0)
    before = {row.file for row in seen if row.start == start}
    if not before <= set(files):
        start, before = start + 1, set()
    new = [(start, file) for file in files if file not in before]
    if new:
        spark.createDataFrame(new, schema).coalesce(1).write.mode("append").parquet(log)
    return start


def with_event_time(events: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    return events.withColumn("event_time", wall_to_instant(F.col("timestamp"))).withWatermark(
        "event_time", lateness)


def dedup_events(events: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Drop re-delivered copies: the first arriving row per event_id is kept."""
    return with_event_time(events, lateness).dropDuplicatesWithinWatermark(["event_id"])


def run_to_completion(stream_writer) -> None:
    """Process everything available now, then stop; progress is in the checkpoint."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()


def changelog_writer(path: str):
    """foreachBatch function writing each batch's updated rows into its own partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(path))
    return write


def read_changelog(spark: SparkSession, path: str, keys: list[str],
                   columns: list[str]) -> DataFrame:
    """The current table of a changelog: per key, the row of the latest batch."""
    log = spark.read.parquet(path)
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


# --- jobs ------------------------------------------------------------------------

def stream_clickstream_ingest(spark: SparkSession, events: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append each event to a Parquet event table when it first arrives; return the table.

    The state holds the id of every event and never expires: late rows stay and late copies
    go, whatever their time. It grows with the distinct events, so large streams should keep
    it on disk (the RocksDB state store). Copies are equal rows, so any of one batch may stay.
    """
    rows = events.dropDuplicates(["event_id"]).select("event_id", "user_id", "event_type", "timestamp")
    run_to_completion(rows.writeStream.format("parquet").outputMode("append")
                      .option("path", sink).option("checkpointLocation", checkpoint))
    return spark.read.schema(schema_of("clickstream_events")).parquet(sink)


def stream_hourly_event_counts(spark: SparkSession, events: DataFrame, sink: str,
                               checkpoint: str, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Distinct events per hour and type; late rows update their own hour."""
    counts = (dedup_events(events, lateness)
              .groupBy(F.window("event_time", "1 hour").alias("w"), "event_type")
              .agg(F.count(F.lit(1)).alias("events"))
              .select(instant_to_wall(F.col("w.start")).alias("window_start"), "event_type",
                      "events"))
    run_to_completion(counts.writeStream.outputMode("update")
                      .foreachBatch(changelog_writer(sink))
                      .option("checkpointLocation", checkpoint))
    return read_changelog(spark, sink, ["window_start", "event_type"],
                          ["window_start", "event_type", "events"])


def stream_tracking_coverage(spark: SparkSession, events: DataFrame, users: DataFrame,
                             sink: str, checkpoint: str) -> DataFrame:
    """Per event type: distinct events and distinct known users, kept current.

    Every late row counts: the ids of all events seen are kept as state, without
    a watermark. Users are joined to the counts, not to the events.
    """
    per_user = (events.dropDuplicates(["event_id"]).groupBy("event_type", "user_id")
                .agg(F.count(F.lit(1)).alias("events")))
    run_to_completion(per_user.writeStream.outputMode("update")
                      .foreachBatch(changelog_writer(sink))
                      .option("checkpointLocation", checkpoint))
    known = users.select("user_id").distinct().withColumn("known", F.lit(True))
    current = read_changelog(spark, sink, ["event_type", "user_id"],
                             ["event_type", "user_id", "events"]).join(known, "user_id", "left")
    agg = current.groupBy("event_type").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count(F.when(F.col("known"), F.lit(1))).alias("users"))
    total = users.agg(F.count(F.lit(1)).alias("_all"))
    return with_scalars(agg, total).select(
        "event_type", "events", "users", pct("users", "_all").alias("pct_of_users"))


def stream_user_journey(spark: SparkSession, events: DataFrame, users: DataFrame,
                        sink: str, checkpoint: str) -> DataFrame:
    """Per-user onboarding flags, merged into a table keyed by user as events arrive.

    Flags are only ever set, so the row with more of them is the later one, and a batch that
    is replayed after a stop changes nothing. Users without events get zeros.
    """
    names = [n for n, _ in ONBOARDING_STEPS]
    flags = (events.where(F.col("event_type").isin([e for _, e in ONBOARDING_STEPS]))
             .groupBy("user_id")
             .agg(*[F.max(F.when(F.col("event_type") == e, F.lit(1)).otherwise(F.lit(0)))
                    .alias(name) for name, e in ONBOARDING_STEPS]))
    schema = T.StructType([T.StructField("user_id", T.LongType()), *[T.StructField(n, T.IntegerType()) for n in names]])

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, batch, sink, "user_id", [sum((F.col(n) for n in names), F.lit(0))], schema, buckets=16)

    run_to_completion(flags.writeStream.outputMode("update").foreachBatch(merge)
                      .option("checkpointLocation", checkpoint))
    current = spark.read.schema(schema).parquet(sink)
    out = users.select("user_id", "country").join(current, "user_id", "left")
    return out.select("user_id", "country", *[
        F.coalesce(F.col(n), F.lit(0)).cast("int").alias(n) for n in names])


def stream_moderation_backlog(spark: SparkSession, logs: DataFrame, sink: str,
                              checkpoint: str) -> DataFrame:
    """Moderation backlog per flag reason, updated as log rows arrive."""
    counts = (logs.where(F.col("flag_reason").isNotNull()).groupBy("flag_reason").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count(F.when(F.col("resolved") == F.lit(False), F.lit(1))).alias("unresolved"),
        F.count(F.when(F.col("resolved").isNull(), F.lit(1))).alias("unknown")))
    run_to_completion(counts.writeStream.outputMode("update")
                      .foreachBatch(changelog_writer(sink))
                      .option("checkpointLocation", checkpoint))
    current = read_changelog(spark, sink, ["flag_reason"],
                             ["flag_reason", "complaints", "unresolved", "unknown"])
    return backlog_percentages(current)
