"""Session and work-folder helpers.

Jobs that write tables (facts, summaries, stream sinks, upsert targets) keep
them under the shared folder the cluster names in ``spark.checkpoint.dir``.
The setting is read from the session; only a local session without it gets a
fresh temporary folder, as in tests.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "bazaarlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, making a temporary one only for local sessions.

    A folder named by ``spark.checkpoint.dir`` comes first, then one that the
    application has set with ``setCheckpointDir``.
    """
    context = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(current)
        return current
    if context.getCheckpointDir() is not None:
        return context.getCheckpointDir()
    if not context.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster; "
            "jobs keep their written tables and checkpoints there")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="bazaarlens-"))
    return context.getCheckpointDir()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def work_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """Folder for one job's written tables, stable for the same input folder.

    Re-running a job over the same input reuses its folder, so restartable jobs
    resume and overwriting jobs replace their own earlier output. The library
    version is part of the path, so stream checkpoints of one version are never
    resumed by a changed query of another.
    """
    from bazaarlens import __version__

    root = ensure_checkpoint_dir(spark)
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return _join(root, "bazaarlens", __version__, job, tag, *parts)


def tasks_for(rows: DataFrame, most: int = 250_000) -> int:
    """Partitions that hold about ``most`` rows each, so a task's memory doesn't grow with the table."""
    return max(rows.count() // most + 1, rows.sparkSession.sparkContext.defaultParallelism)


#: Rows travel to Python workers in batches; long texts make the usual 10,000 rows too large.
#: Executors hold on to the buffers of the largest batches outside of their heap.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(1 << 20))


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    key, value = BATCH_BYTES
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


#: Folders that ``stored`` has made within each open ``intermediate_tables`` block.
_MADE: list[list[str]] = []


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared work folder and read it back.

    Cuts the lineage like a checkpoint, but keeps the rows as Parquet, so later
    steps read only the columns they need.
    """
    path = _join(ensure_checkpoint_dir(df.sparkSession), "bazaarlens", job, uuid.uuid4().hex)
    if _MADE:
        _MADE[-1].append(path)
    with _small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` wrote within the block once it ends without an error.

    A result that outlives the block must be written outside of it, or be the last
    table stored in it, which stays.
    """
    _MADE.append([])
    try:
        yield
    except BaseException:
        _MADE.pop()
        raise
    *finished, last = _MADE.pop() or [None]
    if _MADE and last:
        _MADE[-1].append(last)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for made in finished:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
        path.getFileSystem(conf).delete(path, True)
