"""Spark session settings and the shared work folder.

Every job in the library assumes three session properties:

* the session time zone is UTC, so epoch-to-text conversions are stable;
* ANSI mode is on, so parsing uses ``try_*`` functions explicitly;
* adaptive query execution is on, so shuffle partitions coalesce and
  skewed join partitions split at run time.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
}


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "reelflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  large_state: bool = False) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster, leave ``master`` unset and size ``shuffle_partitions`` to
    the data (about 128-256 MB of shuffle data per partition); AQE coalesces
    the excess at run time. ``large_state`` keeps streaming state in RocksDB
    (off-heap, spilled to local disk, checkpointed incrementally) for
    aggregations whose key count outgrows executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if large_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Set the runtime properties the jobs rely on (idempotent)."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster names a folder every executor can reach; jobs keep their
    written tables, stream checkpoints and saved models below it. Only a
    local session without the setting gets a fresh scratch folder, and the
    setting is then recorded so later calls in the session reuse it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for "
            "their tables, checkpoints and models")
    folder = tempfile.mkdtemp(prefix="reelflow-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df, job: str):
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    Cuts the lineage of an intermediate several later steps read (a split, a
    parsed feed): the steps read shared storage instead of recomputing, and
    a lost executor costs a re-read, not a re-run of the whole chain.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_concurrently(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions (writes) as concurrent jobs; return their results.

    Spark schedules jobs submitted from several threads side by side, so a
    small output does not wait behind a large one. The first failure is
    raised after all actions finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
