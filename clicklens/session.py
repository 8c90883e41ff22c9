"""Session helpers: the shared checkpoint folder and per-run output folders.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``.  On a cluster this must be shared storage that every
executor can reach; the helpers never fall back to a machine-local folder
there.  Only a local-mode session without the setting (as in unit tests) gets
a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "clicklens.output.dir"

# Stored tables have row groups of this size, so that ``small_tasks`` can split them.
SPLIT_BYTES = 16 << 20

# Intermediate folders that this process made and has not removed yet.
_SCRATCH: list[str] = []


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a
    local-mode session gets a fresh temporary folder; any other session
    raises, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder; a machine-local "
            "temporary folder cannot be used on a cluster")
    folder = tempfile.mkdtemp(prefix="clicklens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, name: str) -> str:
    """Return a new, unique folder path for the outputs of one job run.

    The base is ``clicklens.output.dir`` when set, otherwise a
    ``clicklens-output`` folder beside the shared checkpoint folder.
    """
    base = spark.conf.get(OUTPUT_CONF, None)
    if not base:
        root = checkpoint_root(spark).rstrip("/")
        parent = root.rsplit("/", 1)[0] if "/" in root else root
        base = f"{parent}/clicklens-output"
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a new path in the shared checkpoint folder for intermediate data.

    ``remove_intermediate_tables`` deletes what was written there.
    """
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    _SCRATCH.append(path)
    return path


def checkpointed(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint and survives the loss of
    the executors that computed it (unlike a cache or a local checkpoint),
    but stores the rows compressed and columnar, so later readers scan only
    the columns they use.  The schema is kept, also for an empty table.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.option("parquet.block.size", SPLIT_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_intermediate_tables(spark: SparkSession) -> int:
    """Delete the intermediate tables that this process wrote.

    Call it once the results that read them are saved.  Returns how many
    were removed; nothing that another run made is touched.
    """
    removed = 0
    while _SCRATCH:
        path = spark._jvm.org.apache.hadoop.fs.Path(_SCRATCH.pop())
        store = path.getFileSystem(spark._jsc.hadoopConfiguration())
        removed += bool(store.delete(path, True))
    return removed


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any storage that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside keep their state in RocksDB on disk, not in memory."""
    return _setting(spark, "spark.sql.streaming.stateStore.providerClass",
                    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def small_tasks(spark: SparkSession, split_bytes: int = SPLIT_BYTES) -> AbstractContextManager[None]:
    """Tables read inside are split finely, for jobs whose rows take far more room in memory than in files."""
    return _setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes))


def unsorted_folders(spark: SparkSession, folders: int) -> AbstractContextManager[None]:
    """Tables with up to so many partition folders are written inside without sorting the rows by folder first."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(folders))


def table_path(folder: str, name: str) -> str:
    """Path of a single-table Parquet dataset ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"
