"""Spark session settings for planning jobs.

Jobs take a ``SparkSession`` from the caller; ``build_session`` is a helper for
scripts and tests that want the settings the operators are designed for.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the operators rely on: adaptive execution re-plans joins from
# runtime sizes (broadcast only when a side is measured small), coalesces small
# shuffle partitions and splits skewed ones; timestamps are handled in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen cells, rows, schedule lines) lives in RocksDB on
    # local disk instead of the executor heap, and is snapshotted to the
    # checkpoint folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "plancast",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the planning defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def split_conf(input_bytes: int, cores: int, max_split: int = 128 << 20,
               min_split: int = 1 << 20) -> dict[str, str]:
    """File-split settings that give every core several scan tasks.

    The split size is the input size over three tasks per core, kept between
    ``min_split`` and ``max_split`` (128 MiB, a size an executor holds comfortably);
    on a large cluster the cap applies and splits are 128 MiB, on a small input
    they shrink so that row groups of one file are read in parallel.
    """
    split = max(min_split, min(max_split, input_bytes // max(1, 3 * cores)))
    return {"spark.sql.files.maxPartitionBytes": str(split),
            "spark.sql.files.openCostInBytes": str(min(split, 4 << 20))}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Streaming progress and lineage cuts are kept there so that they survive the
    loss of an executor. Where the session names none, a local session gets a new
    temporary folder; on a cluster that is an error, since executors would not share it.
    """
    context = spark.sparkContext
    path = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="plancast-"))
        path = context.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; streaming jobs and "
                           "lineage cuts need a shared checkpoint folder")
    return path.rstrip("/")


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), *parts)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, keep it in the shared checkpoint folder and read it from there.

    Spark deletes the files when nothing refers to them any more, if the session asks for that
    (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()
