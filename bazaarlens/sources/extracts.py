"""Load extracts of several ages, whose files don't have the same columns, into one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.functions.expr import count_if
from bazaarlens.sources.schema import DEFAULTS, schema_of


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """An extract with all declared columns of its table, whatever columns its files have.

    A column that the extract lacks takes its declared default, or null if it has none.
    Nulls in a column that it has stay null. Columns that aren't declared are left out.
    """
    extract = spark.read.parquet(path)
    present = set(extract.columns)
    return extract.select(*[
        (F.col(f.name) if f.name in present else F.lit(DEFAULTS.get((table, f.name)))).cast(f.dataType).alias(f.name)
        for f in schema_of(table)])


def load_extracts(spark: SparkSession, extracts: dict[str, str], table: str, target: str) -> DataFrame:
    """Write named extracts (name to path) of one table to ``target``; return the table.

    Each extract has a partition of its own, so loading it again replaces its rows.
    """
    for name, path in extracts.items():
        read_extract(spark, path, table).withColumn("extract", F.lit(name)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("extract").parquet(target)
    return spark.read.schema(schema_of(table).add("extract", "string")).parquet(target)


def default_use(loaded: DataFrame, extracts: dict[str, str], table: str, column: str) -> DataFrame:
    """One row on a column with a default: rows loaded, filled by default, at the default, and null."""
    spark = loaded.sparkSession
    lacking = [name for name, path in extracts.items() if column not in spark.read.parquet(path).columns]
    return loaded.where(F.col("extract").isin(*extracts)).agg(
        F.count(F.lit(1)).alias("rows_loaded"), count_if(F.col("extract").isin(*lacking)).alias("rows_defaulted"),
        count_if(F.col(column) == F.lit(DEFAULTS[table, column])).alias("rows_at_default"),
        count_if(F.col(column).isNull()).alias("rows_null")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
