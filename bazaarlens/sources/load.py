"""Append conformed tables to target tables, parents first, resumable per load id.

Each target is a Parquet table partitioned by ``load_id``. A load writes its
rows with dynamic partition overwrite, so it only ever replaces its own
``load_id`` partition: re-running a load id, after success or after a stop
halfway through a table, leaves exactly one copy of that load's rows. A load
log records each completed (load_id, table); a resumed load skips those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.sources.schema import LOAD_ORDER, schema_of
from bazaarlens.sources.tables import MarketTables

LOG_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def target_schema(table: str) -> T.StructType:
    return T.StructType(schema_of(table).fields + [T.StructField("load_id", T.StringType())])


def create_missing_target(spark: SparkSession, path: str, table: str) -> None:
    """Create an empty target with the declared schema when none exists."""
    if not _exists(spark, path):
        spark.createDataFrame([], target_schema(table)).write.partitionBy("load_id").parquet(path)


def completed_tables(spark: SparkSession, log_path: str, load_id: str) -> set[str]:
    """Tables the log records as complete for this load (a bounded, tiny table)."""
    if not _exists(spark, log_path):
        return set()
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("load_id") == load_id)
    return {r.table_name for r in log.select("table_name").distinct().collect()}


def load_tables_append(spark: SparkSession, tables: MarketTables, target_root: str,
                       load_id: str, stop_after: int | None = None) -> DataFrame:
    """Append every table in load order; return rows of this load and rows in each target.

    ``stop_after`` stops after that many tables, as a controlled interruption
    for resume tests.
    """
    root = target_root.rstrip("/")
    log_path = f"{root}/_load_log"
    done = completed_tables(spark, log_path, load_id)
    for i, table in enumerate(LOAD_ORDER):
        if stop_after is not None and i >= stop_after:
            break
        if table in done:
            continue
        path = f"{root}/{table}"
        create_missing_target(spark, path, table)
        rows = tables[table].select(*schema_of(table).fieldNames()).withColumn(
            "load_id", F.lit(load_id))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id").parquet(path))
        written = spark.read.schema(target_schema(table)).parquet(path).where(
            F.col("load_id") == load_id).count()
        spark.createDataFrame([(load_id, table, written)], LOG_SCHEMA).write.mode(
            "append").parquet(log_path)
    return target_counts(spark, root, load_id)


def target_counts(spark: SparkSession, target_root: str, load_id: str) -> DataFrame:
    frames = []
    for order, table in enumerate(LOAD_ORDER, start=1):
        path = f"{target_root}/{table}"
        if not _exists(spark, path):
            continue
        df = spark.read.schema(target_schema(table)).parquet(path)
        frames.append(df.agg(
            F.count(F.when(F.col("load_id") == load_id, F.lit(1))).alias("rows_appended"),
            F.count(F.lit(1)).alias("rows_in_target")).select(
            F.lit(table).alias("table_name"), F.lit(order).alias("load_order"),
            "rows_appended", "rows_in_target"))
    return reduce(DataFrame.unionByName, frames)
