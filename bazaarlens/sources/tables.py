"""Access to the marketplace tables of one snapshot folder.

``MarketTables`` reads ``{root}/{name}.parquet`` with the declared schema on
first use, so every operator sees the same types and Catalyst still prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bazaarlens.sources.schema import TABLE_COLUMNS, schema_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_files(spark: SparkSession, root: str, name: str) -> list[str]:
    """The files that hold a table: name, size and time of each, sorted."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    if fs.exists(path):
        files = fs.listFiles(path, True)
        while files.hasNext():
            file = files.next()
            # Markers such as _SUCCESS are written anew with every file.
            if file.getPath().getName()[0] in "_.":
                continue
            found.append(f"{name}/{file.getPath().getName()} {file.getLen()} {file.getModificationTime()}")
    return sorted(found)


def snapshot_id(spark: SparkSession, root: str, names: tuple[str, ...] = tuple(TABLE_COLUMNS)) -> str:
    """A short id of the files that hold the tables: their names, sizes and times.

    New data in the same folder gets a new id; unchanged data keeps its own.
    """
    files = [table_files(spark, root, name) for name in names]
    return hashlib.sha1("".join("\n".join(found) for found in files if found).encode()).hexdigest()[:12]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table read with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def read_with_stored_money(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table with its declared schema, but money as its files hold it, so amounts that
    are too large or too fine can be seen."""
    declared, stored = schema_of(name), spark.read.parquet(table_path(root, name)).schema
    types = {f.name: f.dataType for f in stored}
    return spark.read.schema(T.StructType([
        T.StructField(f.name, types.get(f.name, f.dataType), True, f.metadata) if isinstance(f.dataType, T.DecimalType)
        else f for f in declared])).parquet(table_path(root, name))


class MarketTables:
    """The eleven tables of one snapshot, read lazily by attribute or key.

    Tables can also be supplied directly (``MarketTables.of(spark, users=df)``),
    which is how tests and the study run pass in frames they built.
    """

    names = tuple(TABLE_COLUMNS)

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "MarketTables":
        return cls(spark, None, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in TABLE_COLUMNS:
                raise KeyError(name)
            if self.root is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def register_views(self, prefix: str = "") -> list[str]:
        """Register every table as a temporary view (``{prefix}{name}``) for Spark SQL."""
        names = []
        for name in self.names:
            if self.root is not None or name in self._frames:
                self[name].createOrReplaceTempView(f"{prefix}{name}")
                names.append(f"{prefix}{name}")
        return names

    def replace(self, **frames: DataFrame) -> "MarketTables":
        """A copy with some tables swapped, for example for a persisted one."""
        merged = {n: self[n] for n in self.names if n in self._frames}
        merged.update(frames)
        return MarketTables(self.spark, self.root, merged)
