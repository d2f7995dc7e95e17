"""Ingest the raw extracts: declared schemas, validation, quarantine, conformed tables.

A row is rejected when a NOT NULL column is null, a string exceeds its limit
in characters, or its key is shared with a row that differs in some column
(every such row is rejected, copies included). Rows identical in every column
load once; the extra copies are dropped. Validation is one aggregation per
table: rows are grouped by all columns (collapsing copies with their count),
then by key to count the distinct variants, so no row is compared with another.
Conformed tables and the quarantine are overwritten on every run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.sources.schema import LOAD_ORDER, TABLE_COLUMNS, key_of, schema_of
from bazaarlens.session import ensure_checkpoint_dir
from bazaarlens.sources.tables import MarketTables


def validate_table(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows of a table with their copy count and the list of failed rules."""
    cols = TABLE_COLUMNS[table]
    key = key_of(table)
    rows = df.groupBy(*[c.name for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
    variants = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_variants"))
    rows = rows.join(variants, rows[key].eqNullSafe(variants[key]), "left").drop(variants[key])
    reasons = []
    for c in cols:
        if c.not_null:
            reasons.append(F.when(F.col(c.name).isNull(), F.lit(f"not_null:{c.name}")))
        if c.max_length:
            reasons.append(F.when(F.char_length(c.name) > c.max_length,
                                  F.lit(f"max_length:{c.name}")))
    reasons.append(F.when(F.col("_variants") > 1, F.lit(f"key_conflict:{key}")))
    failed = F.filter(F.array(*reasons), lambda r: r.isNotNull())
    return rows.withColumn("_reasons", failed)


def _ingest_table(tables: MarketTables, table: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Validate one table, write its conformed rows; return its quarantine and counts."""
    staged = validate_table(tables[table], table).persist(StorageLevel.MEMORY_AND_DISK)
    checked = staged.checkpoint()
    staged.unpersist()
    names = [c.name for c in TABLE_COLUMNS[table]]
    ok = F.size("_reasons") == 0
    checked.where(ok).select(*names).write.mode("overwrite").parquet(f"{out}/conformed/{table}")
    quarantine = checked.where(~ok).select(
        F.lit(table).alias("table_name"), F.col(key_of(table)).cast("bigint").alias("key"),
        F.array_join("_reasons", ",").alias("reason"),
        F.to_json(F.struct(*names)).alias("row"), F.col("_copies").alias("copies"))
    counts = checked.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count(F.when(ok, F.lit(1))).alias("rows_loaded"),
        F.coalesce(F.sum(F.when(~ok, F.col("_copies"))), F.lit(0)).cast("bigint")
        .alias("rows_rejected"),
        F.coalesce(F.sum(F.when(ok, F.col("_copies") - 1)), F.lit(0)).cast("bigint")
        .alias("copies_dropped")).select(F.lit(table).alias("table_name"), "*")
    return quarantine, counts


def ingest_marketplace_tables(spark: SparkSession, tables: MarketTables,
                              out_dir: str, concurrent_jobs: int = 4) -> DataFrame:
    """Validate and write every table; return per-table read, loaded, rejected and dropped rows.

    Writes ``{out_dir}/conformed/{table}`` and one ``{out_dir}/quarantine``
    table holding each rejected distinct row as JSON with its table, key,
    reasons and number of copies read. Tables are independent, so they are
    validated from ``concurrent_jobs`` threads.
    """
    ensure_checkpoint_dir(spark)
    out = out_dir.rstrip("/")
    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        parts = list(pool.map(lambda name: _ingest_table(tables, name, out), LOAD_ORDER))
    reduce(DataFrame.unionByName, [q for q, _ in parts]).write.mode("overwrite").parquet(
        f"{out}/quarantine")
    reduce(DataFrame.unionByName, [c for _, c in parts]).write.mode("overwrite").parquet(
        f"{out}/ingest_summary")
    return spark.read.parquet(f"{out}/ingest_summary")


def conformed_tables(spark: SparkSession, out_dir: str) -> MarketTables:
    """The conformed tables written by ``ingest_marketplace_tables``."""
    root = out_dir.rstrip("/")
    return MarketTables.of(spark, **{
        name: spark.read.schema(schema_of(name)).parquet(f"{root}/conformed/{name}")
        for name in LOAD_ORDER})
