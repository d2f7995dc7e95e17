"""Upserts, resumable loads, ingest with quarantine and stream restarts."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bazaarlens import jobs
from bazaarlens.operators import events, funnels, quality
from bazaarlens.sources import ingest, load
from bazaarlens.sources.schema import schema_of
from bazaarlens.sources.tables import snapshot_id
from bazaarlens.streaming import streams

from tables import day, frames


def _events(spark, rows):
    return spark.createDataFrame(rows, schema_of("clickstream_events"))


def test_upsert_keeps_latest_and_is_idempotent(spark, scratch):
    target = f"{scratch}/events"
    schema = schema_of("clickstream_events")
    first = _events(spark, [(1, 7, "app_opened", day(1)), (2, 8, "app_opened", day(1)),
                            (2, 8, "app_opened", day(1))])
    events.merge_latest(spark, first, target, "event_id", events.event_order(), schema)
    later = _events(spark, [(1, 7, "search_performed", day(1)), (3, 9, "app_opened", day(0))])
    merged = events.merge_latest(spark, later, target, "event_id", events.event_order(), schema)
    want = {(1, 7, "search_performed", day(1)), (2, 8, "app_opened", day(1)),
            (3, 9, "app_opened", day(0))}
    assert {tuple(r) for r in merged.collect()} == want
    again = events.merge_latest(spark, later.limit(1), target, "event_id", events.event_order(),
                                schema)
    assert {tuple(r) for r in again.collect()} == want


def test_latest_profile_treats_null_time_as_oldest(spark):
    rows = [(1, 5, True, "Dog", "a", None), (2, 5, False, None, None, day(1)),
            (3, 6, True, "Cat", "b", day(2)), (4, 6, False, None, None, day(2))]
    df = spark.createDataFrame(rows, schema_of("user_profiles"))
    got = {r.user_id: r.profile_id for r in events.latest_profiles(df).collect()}
    assert got == {5: 2, 6: 4}


def _tables_with_problems(spark):
    # Made-up rows with one planted problem each: a null not-null column, a
    # title over 200 characters, a key shared by two different rows, and an
    # identical copy.
    users = [(1, day(0), "UA", 1, "a@x"), (2, day(0), "PL", 1, None), (3, day(0), None, 1, None)]
    listings = [(10, 1, 1, 1, "ok", None, None, day(0), "active", 1),
                (11, 1, 1, 1, "x" * 201, None, None, day(0), "active", 1),
                (12, 1, 1, 1, "a", None, None, day(0), "active", 1),
                (12, 1, 1, 1, "b", None, None, day(0), "active", 1),
                (13, 2, 1, 1, "c", None, None, day(0), "active", 1),
                (13, 2, 1, 1, "c", None, None, day(0), "active", 1)]
    return frames(spark, users=users, listings=listings, cities=[(1, "City", "UA")])


def test_ingest_quarantines_bad_rows_and_counts_copies(spark, scratch):
    out = ingest.ingest_marketplace_tables(spark, _tables_with_problems(spark), scratch)
    got = {r.table_name: tuple(r)[1:] for r in out.collect()}
    assert got["users"] == (3, 2, 1, 0)
    assert got["listings"] == (6, 2, 3, 1)
    assert got["deals"] == (0, 0, 0, 0)
    reasons = {r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert reasons == {"not_null:country", "max_length:title", "key_conflict:listing_id"}
    again = ingest.ingest_marketplace_tables(spark, _tables_with_problems(spark), scratch)
    assert {r.table_name: tuple(r)[1:] for r in again.collect()} == got
    assert spark.read.parquet(f"{scratch}/conformed/listings").count() == 2


def test_load_resumes_after_a_stop_without_duplicates(spark, scratch):
    ingest.ingest_marketplace_tables(spark, _tables_with_problems(spark), f"{scratch}/in")
    conformed = ingest.conformed_tables(spark, f"{scratch}/in")
    target = f"{scratch}/warehouse"
    partial = load.load_tables_append(spark, conformed, target, "L1", stop_after=4)
    assert {r.table_name for r in partial.collect()} == {"cities", "categories", "users",
                                                          "user_profiles"}
    done = load.load_tables_append(spark, conformed, target, "L1")
    rerun = load.load_tables_append(spark, conformed, target, "L1")
    rows = {r.table_name: (r.load_order, r.rows_appended, r.rows_in_target) for r in rerun.collect()}
    assert rows == {r.table_name: (r.load_order, r.rows_appended, r.rows_in_target)
                    for r in done.collect()}
    assert rows["users"] == (3, 2, 2) and rows["listings"] == (5, 2, 2) and len(rows) == 11
    second = load.load_tables_append(spark, conformed, target, "L2")
    assert {r.table_name: r.rows_in_target for r in second.collect()}["users"] == 4


def _write_batch(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "event_id": pa.array([r[0] for r in rows], pa.int64()),
        "user_id": pa.array([r[1] for r in rows], pa.int64()),
        "event_type": pa.array([r[2] for r in rows], pa.string()),
        "timestamp": pa.array([r[3] for r in rows], pa.timestamp("us")),
    })
    pq.write_table(table, f"{folder}/{name}.parquet")


def test_streams_survive_restarts_with_copies_and_late_rows(spark, scratch):
    src = f"{scratch}/in/clickstream_events"
    b1 = [(1, 1, "user_registered", day(1)), (2, 1, "pet_profile_created", day(1.5)),
          (3, 2, "user_registered", day(5))]
    b2 = [(2, 1, "pet_profile_created", day(1.5)),            # a re-delivered copy
          (4, 2, "partner_discount_used", day(2.1)),          # three days late
          (5, 99, "app_opened", day(5.2))]                    # an unknown user
    users = spark.createDataFrame([(1, day(0), "UA", 1, None), (2, day(0), "PL", 1, None),
                                   (3, day(0), "PL", 1, None)], schema_of("users"))
    sinks = {}
    for step, rows in enumerate([b1, b2]):
        _write_batch(src, f"part-{step}", rows)
        stream = streams.read_table_stream(spark, f"{scratch}/in", "clickstream_events", 1)
        sinks["ingest"] = streams.stream_clickstream_ingest(
            spark, stream, f"{scratch}/s1", f"{scratch}/c1")
        stream = streams.read_table_stream(spark, f"{scratch}/in", "clickstream_events", 1)
        sinks["hourly"] = streams.stream_hourly_event_counts(
            spark, stream, f"{scratch}/s2", f"{scratch}/c2")
        stream = streams.read_table_stream(spark, f"{scratch}/in", "clickstream_events", 1)
        sinks["journey"] = streams.stream_user_journey(
            spark, stream, users, f"{scratch}/s3", f"{scratch}/c3")
        stream = streams.read_table_stream(spark, f"{scratch}/in", "clickstream_events", 1)
        sinks["coverage"] = streams.stream_tracking_coverage(
            spark, stream, users, f"{scratch}/s4", f"{scratch}/c4")
    batch = _events(spark, b1 + b2)
    assert sorted(tuple(r) for r in sinks["ingest"].collect()) == sorted(
        tuple(r) for r in batch.distinct().collect())
    assert sinks["hourly"].agg(F.sum("events")).collect()[0][0] == 5
    assert sorted(tuple(r) for r in sinks["journey"].collect()) == sorted(
        tuple(r) for r in funnels.user_journey(users, batch).collect())
    coverage = {r.event_type: (r.events, r.users) for r in sinks["coverage"].collect()}
    want = {r.event_type: (r.events, r.users)
            for r in quality.tracking_coverage(batch.distinct(), users).collect()}
    assert coverage == want


def test_moderation_backlog_stream_resumes_its_counts(spark, scratch):
    src = f"{scratch}/in/listing_moderation_logs"
    os.makedirs(src, exist_ok=True)
    batches = [
        [(1, 10, "DUPLICATE", day(1), False), (2, 11, "DUPLICATE", day(1), True),
         (3, 12, None, day(1), False)],
        [(4, 13, "FRAUD_SUSPECT", day(2), None), (5, 14, "DUPLICATE", day(2), False)],
    ]
    schema = schema_of("listing_moderation_logs")
    result = None
    for step, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        stream = streams.read_table_stream(spark, f"{scratch}/in", "listing_moderation_logs", 1)
        result = streams.stream_moderation_backlog(spark, stream, f"{scratch}/sink", f"{scratch}/ck")
    got = {r.flag_reason: tuple(r)[1:] for r in result.collect()}
    assert got == {"DUPLICATE": (3, 2, 0, 66.67), "FRAUD_SUSPECT": (1, 0, 1, 0.0)}


def test_streams_read_tables_stored_as_a_file_or_as_a_folder(spark, scratch):
    rows = [(i, i % 3, "user_registered", day(i % 4)) for i in range(20)]
    rows.append((50, 1, "app_opened", day(-10)))  # ten days late
    users = spark.createDataFrame([(i, day(0), "UA", 1, None) for i in range(3)], schema_of("users"))
    _events(spark, rows).repartition(4).write.parquet(f"{scratch}/folder/clickstream_events.parquet")
    _events(spark, rows).coalesce(1).write.parquet(f"{scratch}/one")
    part = next(f for f in os.listdir(f"{scratch}/one") if f.endswith(".parquet"))
    os.makedirs(f"{scratch}/file")
    os.rename(f"{scratch}/one/{part}", f"{scratch}/file/clickstream_events.parquet")
    results = []
    for kind in ("file", "folder"):
        def read():
            return streams.read_table_stream(spark, f"{scratch}/{kind}", "clickstream_events")

        def paths(name):
            return f"{scratch}/{kind}-{name}", f"{scratch}/{kind}-{name}-checkpoint"

        results.append([sorted(map(tuple, df.collect())) for df in (
            streams.stream_clickstream_ingest(spark, read(), *paths("ingest")),
            streams.stream_hourly_event_counts(spark, read(), *paths("hourly")),
            streams.stream_tracking_coverage(spark, read(), users, *paths("coverage")),
            streams.stream_user_journey(spark, read(), users, *paths("journey")))])
    assert results[0] == results[1]
    assert [r[:3] for r in results[0][2]] == [("app_opened", 1, 1), ("user_registered", 20, 3)]


def test_new_files_in_a_folder_are_a_new_snapshot(spark, scratch):
    path = f"{scratch}/clickstream_events.parquet"
    _events(spark, [(1, 1, "app_opened", day(1))]).write.parquet(path)
    first = snapshot_id(spark, scratch)
    assert snapshot_id(spark, scratch) == first
    _events(spark, [(2, 1, "app_opened", day(1))]).write.mode("overwrite").parquet(path)
    assert snapshot_id(spark, scratch) != first


def test_merges_keep_earlier_rows_without_success_markers(spark, scratch):
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for i in (1, 2):
            merged = events.merge_latest(
                spark, _events(spark, [(i, 1, "app_opened", day(1))]), f"{scratch}/target", "event_id",
                events.event_order(), schema_of("clickstream_events"))
        assert sorted(r.event_id for r in merged.collect()) == [1, 2]
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_late_rows_stay_and_late_copies_go_over_restarts(spark, scratch):
    # The last runs bring a row that is weeks late, and copies of rows from the first run.
    runs = [[(1, 1, "app_opened", day(1)), (2, 1, "app_opened", day(30))], [(3, 1, "app_opened", day(60))],
            [(1, 1, "app_opened", day(1)), (4, 1, "app_opened", day(2))], [(2, 1, "app_opened", day(30))], []]
    for step, rows in enumerate(runs):
        _write_batch(f"{scratch}/in/clickstream_events", f"part-{step}", rows)
        stream = streams.read_table_stream(spark, f"{scratch}/in", "clickstream_events", 1)
        table = streams.stream_clickstream_ingest(spark, stream, f"{scratch}/sink", f"{scratch}/checkpoint")
    assert sorted(map(tuple, table.collect())) == sorted({row for rows in runs for row in rows})


def test_streams_go_on_with_new_files_and_restart_when_old_ones_change(spark, scratch):
    folder, path = f"{scratch}/tables", f"{scratch}/tables/clickstream_events.parquet"
    spark.createDataFrame([(1, day(0), "UA", 1, None)], schema_of("users")).write.parquet(f"{folder}/users.parquet")
    starts = []
    for rows, mode in (([(1, 1, "app_opened", day(1))], "append"), ([(2, 1, "user_registered", day(1))], "append"),
                       ([(3, 1, "app_opened", day(1))], "overwrite")):
        _events(spark, rows).coalesce(1).write.mode(mode).parquet(path)
        found = jobs.stream_clickstream_ingest(spark, folder)
        starts.append((found.inputFiles()[0].split("/sink/")[0], sorted(r.event_id for r in found.collect())))
        assert jobs.stream_user_journey(spark, folder).first().registered == int(2 in starts[-1][1])
    assert [ids for _, ids in starts] == [[1], [1, 2], [3]]
    assert starts[0][0] == starts[1][0] != starts[2][0]
