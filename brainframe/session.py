"""Session helpers: a tuned SparkSession and the shared work and output folders."""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import SparkSession

# Session setting that names where jobs write their result tables. When unset,
# results go under the cluster's checkpoint folder.
OUTPUT_DIR_CONF = "spark.brainframe.outputDir"
LOCAL_DRIVER_MEMORY = "8g"


def build_session(master: str | None = None, app: str = "brainframe", shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with AQE on and the UI off.

    On a cluster, leave ``master`` and ``shuffle_partitions`` unset so the cluster's
    settings apply; AQE coalesces small shuffle partitions, splits skewed ones and
    turns a sort-merge join into a broadcast join when a side proves small at run time.
    ``checkpoint_dir`` is applied only when the session has none.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Stream state (listed paths, join-side voxels) lives in RocksDB on local disk
        # and in checkpoint files, not on the executor heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        # Commit only the change since the last state snapshot at each micro-batch.
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # In local mode the tasks share the driver's heap.
            builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_location(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def checkpoint_location(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    return base or None


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for intermediate tables and stream checkpoints.

    It lies under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
    else under the session's warehouse folder (``spark.sql.warehouse.dir``); both are
    settings of the cluster, never a machine-local temporary folder.
    """
    base = checkpoint_location(spark)
    if base:
        return posixpath.join(base, "brainframe", *parts)
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return posixpath.join(warehouse, "brainframe-work", *parts)


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Where result tables are written: ``spark.brainframe.outputDir``, else the work folder."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if base:
        return posixpath.join(base, *parts)
    return work_dir(spark, "output", *parts)


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder below ``output_dir`` for the results of one run; earlier runs keep theirs."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return output_dir(spark, *parts, f"{stamp}-{uuid.uuid4().hex[:8]}")


def cut_lineage(df):
    """Reliable checkpoint into the shared work folder (``spark.checkpoint.dir`` where the
    cluster names one), so that a lost executor re-reads the stored rows."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_location(df.sparkSession) or work_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint(eager=True)


def staged_copy(df):
    """Write ``df`` as Parquet under the shared work folder and read it back; returns
    the re-read DataFrame and the folder it lives in.

    Like ``cut_lineage`` this ends the plan (a lost executor re-reads the stored
    copy), but the re-read plan also starts with no inherited constraints or
    statistics, which keeps the planning of long iterative chains flat.
    """
    path = work_dir(df.sparkSession, "stages", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path), path


def written_copy(df):
    """``staged_copy`` without the folder."""
    return staged_copy(df)[0]


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``staged_copy`` wrote earlier in the same job, once no plan
    reads it any more."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
