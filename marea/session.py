"""Session-level helpers: the shared work folder and the settings jobs rely on."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Callers building their own session may
# apply them with `configure(builder)`; none is required for correctness.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by `spark.checkpoint.dir`.

    Checkpoints, staged copies and job outputs without an explicit location
    live below it. A cluster must name a shared file system here; a
    machine-local folder would lose data when an executor goes away.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder below the shared folder."""
    return f"{shared_dir(spark)}/marea/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for the queries run inside."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Shuffle files of the queries run inside go when each query ends. Spark
    else keeps them until the driver collects garbage, so the disk holds those
    of every earlier step as well."""
    return _settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


# Parts that a large shuffle is first cut into; adaptive execution joins small ones up to PART_SIZE.
MOST_PARTS = 512
PART_SIZE = "16m"
# Most of a table's files that one task reads; Parquet rows take many times as much memory as disk.
READ_SIZE = "8m"


def parts_by_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Reads and shuffles of the queries run inside are cut by the size of their
    data. The session's number of shuffle partitions else fixes the number of
    tasks, and a task that sorts its part needs memory in proportion to the table."""
    parts = max(MOST_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return _settings(spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
                             "spark.sql.adaptive.advisoryPartitionSizeInBytes": PART_SIZE,
                             "spark.sql.files.maxPartitionBytes": READ_SIZE})


def pin(df: DataFrame, prefix: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """`df` written as Parquet to a fresh folder below the shared folder and
    read back: a lineage cut that survives lost executors.

    It costs one job (an eager checkpoint of an uncached plan computes it
    twice), later reads prune columns, and filters on `partition_by` columns
    skip whole folders.
    """
    path = fresh_dir(df.sparkSession, prefix)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _short_lived_shuffles(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def pin_for_now(df: DataFrame, prefix: str) -> tuple[DataFrame, Callable[[], None]]:
    """`pin`, and a function that deletes the copy. Call it once nothing reads it any more."""
    spark = df.sparkSession
    path = fresh_dir(spark, prefix)
    with _short_lived_shuffles(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), lambda: remove_own_dir(spark, path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified_path(spark: SparkSession, path: str) -> str:
    """The absolute path within its file system, without scheme and host."""
    fs, hpath = _fs_path(spark, path)
    return fs.makeQualified(hpath).toUri().getPath()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging copies, scratch)."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below a folder, none if it is absent."""
    fs, hpath = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def write_small_text(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    """Writes a short marker file (a path, a name). It is written beside its
    place and then renamed to it, so a reader sees the old text or the new."""
    fs, hpath = _fs_path(spark, f"{path}.{uuid.uuid4().hex[:12]}")
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE if replace else rename.NONE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(hpath.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(hpath, jvm.org.apache.hadoop.fs.Path(path), how)
    finally:
        fs.delete(hpath, False)  # left only if the rename failed


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Writes a short file unless its place is taken. Says whether it did."""
    try:
        write_small_text(spark, path, text, replace=False)
    except Py4JJavaError:
        if path_exists(spark, path):
            return False
        raise
    return True


def read_small_text(spark: SparkSession, path: str) -> str:
    """A marker file's text, or "" when there is none."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return ""
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
